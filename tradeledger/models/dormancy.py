"""Predict which active accounts are about to stop trading."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from tradeledger.functions.expressions import derive, literal, aliased_columns, total
from tradeledger.functions.times import seconds_between
from tradeledger.models.fitting import predict_probability
from tradeledger.scratch import materialize

ACTIVE_DAYS = 180
DORMANT_DAYS = 90
# Offsets of the training cutoffs before the scoring cutoff. All training labels are known by the scoring cutoff.
_TRAINING_LEADS = tuple(
    timedelta(days=DORMANT_DAYS + 1 + 30 * month) for month in range(6)
)
_FEATURES = (
    "idle_s / 86400",
    "log1p(idle_s / 86400)",
    "log1p(n_days_30)",
    "log1p(n_days_90)",
    "log(n_days)",
    "log(n_trades)",
    "log(known_for_days)",
)


def predict_dormancy(trades: DataFrame, cutoff: date) -> DataFrame:
    """For accounts that traded in the 180 days before ``cutoff``, predict the probability of no trades in the next 90.

    The model is trained on snapshots at six earlier cutoffs. The returned ``went_dormant`` is the outcome
    observed so far in ``trades`` and is not used for the prediction.
    """
    cutoffs = ", ".join(
        literal(cutoff - offset) for offset in (timedelta(0), *_TRAINING_LEADS)
    )
    daily = trades.groupBy("account_id", *aliased_columns(day="date(ts)")).agg(
        *aliased_columns(n="count(*)", last_ts="max(ts)")
    )
    daily_by_cutoff = derive(
        derive(daily, cutoff=f"explode(array({cutoffs}))"), age="datediff(cutoff, day)"
    )
    snapshots = (
        daily_by_cutoff.where(f"age > {-DORMANT_DAYS} AND age <= {ACTIVE_DAYS}")
        .groupBy("account_id", "cutoff")
        .agg(
            *aliased_columns(
                last_ts="max(last_ts) FILTER (WHERE age > 0)",
                n_days="count_if(age > 0)",
                n_days_30="count_if(age BETWEEN 1 AND 30)",
                n_days_90="count_if(age BETWEEN 1 AND 90)",
                n_trades=total("n", where="age > 0"),
                known_for_days="max(age)",
                went_dormant="min(age) > 0",
            )
        )
    )
    idle_s = seconds_between("last_ts", "CAST(cutoff AS timestamp_ntz)")
    active = materialize(derive(snapshots.where("n_days > 0"), idle_s=idle_s))
    training_df, scoring_df = (
        active.where(f"cutoff {operator} {literal(cutoff)}") for operator in "<="
    )
    scored = predict_probability(
        training_df, scoring_df, _FEATURES, "went_dormant", "dormancy_probability"
    )
    return scored.select("account_id", "idle_s", "went_dormant", "dormancy_probability")
