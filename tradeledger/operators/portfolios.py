"""Per-account and per-coin portfolio metrics computed from valued holdings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, lit, sort_array

from tradeledger.functions.expressions import derive, literal, aliased_columns, total
from tradeledger.operators.holdings import MIN_ACTIVE_VALUE
from tradeledger.operators.ledger import HOLDING_KEY
from tradeledger.operators.quantiles import exact_quantiles
from tradeledger.scratch import prepare_lookup, materialize


def account_overview(valued_holdings: DataFrame, deposits: DataFrame) -> DataFrame:
    """Summarize each account's deposits, active holdings and total PnL as a percentage of deposits.

    Realized PnL covers every coin, including closed positions and unlisted coins.
    """
    is_active = f"market_value >= {literal(MIN_ACTIVE_VALUE)}"
    rows = valued_holdings.select(
        "account_id", "market_value", "unrealized_pnl", "realized_pnl"
    )
    rows = rows.unionByName(
        deposits.select("account_id", "usdt_amount"), allowMissingColumns=True
    )
    accounts = rows.groupBy("account_id").agg(
        *aliased_columns(
            deposited_usdt=total("usdt_amount"),
            n_holdings=f"count_if({is_active})",
            market_value=total("market_value", where=is_active),
            unrealized_pnl=total("unrealized_pnl", where=is_active),
            realized_pnl=total("realized_pnl"),
        )
    )
    return_pct = "if(deposited_usdt >= 1, 100 * (realized_pnl + unrealized_pnl) / deposited_usdt, NULL)"
    return derive(accounts, return_pct=return_pct)


def allocation_weights(active_holdings: DataFrame) -> DataFrame:
    """Compute each holding's weight and its account's effective number of holdings (inverse Herfindahl index)."""
    weighted = active_holdings.selectExpr(
        *HOLDING_KEY,
        "market_value",
        "value_rank",
        "market_value / sum(market_value) OVER (PARTITION BY account_id) AS weight",
    )
    return derive(
        weighted,
        cum_weight="sum(weight) OVER (PARTITION BY account_id ORDER BY value_rank)",
        effective_holdings="1 / sum(weight * weight) OVER (PARTITION BY account_id)",
    )


def coin_exposure(active_holdings: DataFrame) -> DataFrame:
    """Compute each coin's total exposure, holder count and concentration across all accounts."""
    sum_exprs = {name: name for name in ("position", "market_value", "cost_basis")}
    sum_exprs = {"n_in_profit": "if(unrealized_pnl > 1e-6, 1, 0)", **sum_exprs}
    coin_stats = exact_quantiles(
        active_holdings, ["coin"], "market_value", {"median_value": 0.5}, **sum_exprs
    )
    return coin_stats.selectExpr(
        "coin",
        "n AS n_holders",
        *sum_exprs,
        "median_value",
        "greatest / market_value AS largest_share",
    )


def top_holders(active_holdings: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` largest holders of each coin and their share of the total value held in it."""
    holdings = materialize(
        active_holdings.select(*HOLDING_KEY, "position", "market_value")
    )
    # Spark applies the row_number limit in each task before the shuffle, so a hot key does not cause skew.
    rank = "row_number() OVER (PARTITION BY coin ORDER BY round(market_value, 4) DESC, account_id)"
    ranked = derive(holdings, holder_rank=rank).where(
        f"holder_rank <= {literal(top_n)}"
    )
    totals = holdings.groupBy("coin").agg(
        *aliased_columns(coin_value="sum(market_value)")
    )
    return ranked.join(totals, "coin").selectExpr(
        "coin",
        "holder_rank",
        "account_id",
        "position",
        "market_value",
        "market_value / coin_value AS share",
    )


def return_percentiles(active_holdings: DataFrame) -> DataFrame:
    """Compute each holder's approximate percentile rank (0 to 100) by unrealized return within a coin.

    A mergeable sketch gives 100 quantiles per coin. A holder's rank is the number of quantiles below
    their return, with ties counting half. The result is accurate to about one percentile point.
    """
    returns = materialize(
        active_holdings.where("unrealized_pct IS NOT NULL").select(
            *HOLDING_KEY, "unrealized_pct"
        )
    )
    probabilities = ", ".join(f"{(i + 0.5) / 100}D" for i in range(100))
    coin_quantiles = returns.groupBy("coin").agg(
        *aliased_columns(
            n_holders="count(*)",
            marks=f"percentile_approx(unrealized_pct, array({probabilities}), 2000)",
        )
    )
    percentile_rank = "aggregate(marks, 0D, (below, mark) -> below + (1 + sign(unrealized_pct - mark)) / 2)"
    with_quantiles = returns.join(prepare_lookup(coin_quantiles), "coin")
    return with_quantiles.selectExpr(
        *HOLDING_KEY, "unrealized_pct", "n_holders", f"{percentile_rank} AS percentile"
    )


def value_at_risk(
    active_holdings: DataFrame,
    daily_prices: DataFrame,
    exceedance_interval_days: int = 20,
) -> DataFrame:
    """Compute each account's historical value at risk at a tail probability of ``1 / exceedance_interval_days``.

    Each coin's returns are collected into a vector with one element per day. Each account then sums one
    value-weighted vector per coin, which avoids shuffling a row per holding and day.
    """
    returns = materialize(
        daily_prices.where("return_pct IS NOT NULL").select(
            "coin", "price_date", "return_pct"
        )
    )
    dates = returns.agg(sort_array(collect_set("price_date"))).first()[0]
    date_array = f"CAST(array({', '.join(map(literal, dates))}) AS array<date>)"
    coin_returns = returns.groupBy("coin").agg(
        *aliased_columns(
            by_day="map_from_entries(collect_list((price_date, return_pct)))"
        )
    )
    return_vectors = coin_returns.selectExpr(
        "coin", f"transform({date_array}, day -> coalesce(by_day[day], 0)) AS returns"
    )

    scenario_pnls = f"""sort_array(aggregate(
        collect_list((market_value, returns)) FILTER (WHERE returns IS NOT NULL),
        array_repeat(0D, {len(dates)}),
        (sums, held) -> zip_with(sums, held.returns, (sum, pct) -> sum + held.market_value * pct / 100)))"""
    holdings = active_holdings.where(lit(bool(dates))).join(
        prepare_lookup(return_vectors), "coin", "left"
    )
    accounts = holdings.groupBy("account_id").agg(
        *aliased_columns(value="sum(market_value)", outcomes=scenario_pnls)
    )
    n_tail_days = max(1, -(-len(dates) // exceedance_interval_days))
    return accounts.selectExpr(
        "account_id",
        "value AS market_value",
        f"{len(dates)}L AS n_days",
        f"0 - outcomes[{n_tail_days - 1}] AS value_at_risk",
        f"0 - aggregate(slice(outcomes, 1, {n_tail_days}), 0D, (a, b) -> a + b) / {n_tail_days} AS expected_shortfall",
        "0 - outcomes[0] AS worst_loss",
    )
