"""Predict whether an order will be filled, using features known when it is placed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tradeledger.functions.cells import number
from tradeledger.functions.expressions import derive, literal, aliased_columns
from tradeledger.models.fitting import predict_probability
from tradeledger.scratch import prepare_lookup, materialize

_FOLDS = 5
# Smoothing weight: above this many orders, an account's or pair's fill rate outweighs the global rate.
_PRIOR_ORDERS = 15
_FEATURES = (
    "is_limit",
    "is_sale",
    "if(is_limit, account_id_habit, 0)",
    "if(is_limit, pair_habit, 0)",
)


def _with_target_encoding(
    orders: DataFrame, labeled_orders: DataFrame, key: str, base_rate: float
) -> DataFrame:
    """Target-encode ``key`` as the smoothed log-odds of a limit order filling, relative to ``base_rate``.

    Training rows are encoded out-of-fold to prevent target leakage.
    """
    folds = labeled_orders.where("is_limit").groupBy(key, "fold")
    folds = folds.agg(
        *aliased_columns(
            n="count_if(fold >= 0)", filled="count_if(fold >= 0 AND was_filled)"
        )
    )
    out_of_fold = derive(
        folds,
        **{c: f"sum({c}) OVER (PARTITION BY {key}) - {c}" for c in ("n", "filled")},
    )
    prior_filled = literal(_PRIOR_ORDERS * base_rate)
    prior_unfilled = literal(_PRIOR_ORDERS * (1 - base_rate))
    encoding_expr = f"log1p(filled / {prior_filled}) - log1p((n - filled) / {prior_unfilled}) AS {key}_habit"
    return orders.join(
        prepare_lookup(out_of_fold.selectExpr(key, "fold", encoding_expr)),
        [key, "fold"],
        "left",
    )


def predict_order_fills(latest_orders: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on closed orders placed before ``cutoff`` and score those placed at or after it."""
    closed_orders = latest_orders.where(
        "status IN ('Filled', 'Canceled', 'Expired')"
    ).selectExpr(
        *("line_id", "account_id", "pair"),
        "status = 'Filled' AS was_filled",
        "side = 'SELL' AS is_sale",
        f"({number('order_price')} > 0) IS TRUE AS is_limit",
        f"if(ts < {literal(cutoff)}, pmod(xxhash64(line_id), {_FOLDS}), -1) AS fold",
    )
    orders = closed_orders = materialize(closed_orders)
    limit_orders = closed_orders.where("is_limit AND fold >= 0")
    (base_rate,) = limit_orders.agg(
        *aliased_columns(rate="(count_if(was_filled) + 1) / (count(*) + 2)")
    ).first()
    for key in ("account_id", "pair"):
        orders = _with_target_encoding(orders, closed_orders, key, base_rate)
    training = materialize(orders.where("fold >= 0"))
    holdout = orders.where("fold < 0")
    predictions = predict_probability(
        training, holdout, _FEATURES, "was_filled", "fill_probability"
    )
    return predictions.select("line_id", "account_id", "was_filled", "fill_probability")
