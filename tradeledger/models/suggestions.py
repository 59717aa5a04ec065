"""Recommend coins for an account's watch list based on what similar accounts have traded."""

from __future__ import annotations

from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame

from tradeledger.functions.expressions import derive, aliased_columns
from tradeledger.models.fitting import assign_clusters
from tradeledger.scratch import prepare_lookup, materialize

_HASHED_COINS = 4096
# Smoothing weight: above this many accounts, a cluster's preferences outweigh the global prior.
_PRIOR_ACCOUNTS = 10
_GLOBAL_CLUSTER_ID = -1


def _cluster_by_coin_preference(coin_sets: DataFrame, n_clusters: int) -> DataFrame:
    """Cluster accounts by cosine similarity of their coin sets, using TF-IDF to upweight rare coins."""
    term_frequencies = HashingTF(
        inputCol="coins", outputCol="counts", numFeatures=_HASHED_COINS
    ).transform(coin_sets)
    tfidf = (
        IDF(inputCol="counts", outputCol="weights")
        .fit(term_frequencies)
        .transform(term_frequencies)
    )
    normalized = Normalizer(inputCol="weights", outputCol="features").transform(tfidf)
    return assign_clusters(
        normalized.drop("counts", "weights"), n_clusters, "taste", max_steps=15
    )


def suggest_coins(trades: DataFrame, top_k: int, n_clusters: int = 16) -> DataFrame:
    """Return, for each account, the ``top_k`` highest-scoring coins in ``trades`` that it has not traded.

    A coin's score is the share of the account's cluster that traded it, smoothed towards its
    global share. Each account joins only the top of the rankings (``top_k`` plus the number of
    coins it has traded), which avoids a cross join of accounts and coins.
    """
    coin_sets = materialize(
        trades.groupBy("account_id").agg(*aliased_columns(coins="collect_set(coin)"))
    )
    n_accounts = coin_sets.count()
    accounts = materialize(
        _cluster_by_coin_preference(coin_sets, n_clusters)
        if n_accounts
        else derive(coin_sets, taste="0")
    )

    traded_coins = accounts.selectExpr("taste", "explode(coins) AS coin")
    priors = traded_coins.groupBy("coin").agg(
        *aliased_columns(prior=f"{_PRIOR_ACCOUNTS} * count(*) / {n_accounts}")
    )
    cluster_counts = traded_coins.groupBy("taste", "coin").count().join(priors, "coin")
    smoothed_counts = cluster_counts.selectExpr(
        "taste AS list", "coin", "count + prior AS votes"
    ).unionByName(
        priors.selectExpr(f"{_GLOBAL_CLUSTER_ID} AS list", "coin", "prior AS votes")
    )
    rankings = derive(
        smoothed_counts,
        place="row_number() OVER (PARTITION BY list ORDER BY votes DESC, coin)",
    )
    cluster_sizes = accounts.groupBy("taste").agg(
        *aliased_columns(n_voters=f"count(*) + {_PRIOR_ACCOUNTS}")
    )

    account_clusters = derive(
        accounts.join(prepare_lookup(cluster_sizes), "taste"),
        list=f"explode(array(taste, {_GLOBAL_CLUSTER_ID}))",
    )
    rank_lookups = derive(
        account_clusters, place=f"explode(sequence(1, size(coins) + {top_k}))"
    )
    candidates = rank_lookups.join(prepare_lookup(rankings), ["list", "place"]).where(
        "NOT array_contains(coins, coin)"
    )
    scored = candidates.groupBy("account_id", "coin").agg(
        *aliased_columns(score="max(votes / n_voters)")
    )
    suggestions = derive(
        scored,
        suggestion_rank="row_number() OVER (PARTITION BY account_id ORDER BY score DESC, coin)",
    )
    return suggestions.where(f"suggestion_rank <= {top_k}").select(
        "account_id", "suggestion_rank", "coin", "score"
    )
