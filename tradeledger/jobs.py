"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tradeledger.plans import (
    activity,
    learning,
    ledger,
    market,
    orders,
    portfolio,
    prices,
    repairs,
    reports,
    steps,
    upkeep,
)
from tradeledger.streaming import market as market_streams
from tradeledger.streaming import orders as order_streams
from tradeledger.streaming import valuation as valuation_streams

Job = Callable[..., DataFrame]


def _discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Find the functions in ``modules`` whose first two parameters are ``spark`` and ``source``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


BATCH_JOBS = _discover_jobs(
    reports,
    orders,
    prices,
    market,
    ledger,
    upkeep,
    portfolio,
    activity,
    repairs,
    learning,
)
STREAM_JOBS = _discover_jobs(order_streams, market_streams, valuation_streams)
STEPS = _discover_jobs(steps)
JOBS = {**BATCH_JOBS, **STREAM_JOBS, **STEPS}
