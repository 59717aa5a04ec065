"""Helpers for building SQL expressions and applying them to DataFrames."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def literal(value: str | float | date | None) -> str:
    """Format ``value`` as a SQL literal. Datetimes become UTC ``TIMESTAMP_NTZ``, like all ledger timestamps."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        utc = (
            value.astimezone(timezone.utc).replace(tzinfo=None)
            if value.tzinfo
            else value
        )
        return f"TIMESTAMP_NTZ'{utc.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, str):
        # Escape the opening brace to prevent Spark variable substitution of ``${name}``.
        return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"
    if isinstance(value, float):
        return f"double('{value}')"
    return str(int(value))


def is_in(expression: str, values: Iterable) -> str:
    """Build an ``IN`` predicate for ``expression``, or ``false`` if ``values`` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"({expression} IN ({in_list}))" if in_list else "false"


def struct_expr(fields: Iterable[str]) -> str:
    """Build a struct of ``fields``. Structs compare field by field, so it also works as a composite sort key."""
    return f"struct({', '.join(fields)})"


def aliased_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for ``agg``, ``groupBy`` or ``select``."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def derive(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace one column per keyword argument."""
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})


def with_columns_evaluated_once(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add expensive columns without re-evaluating them in downstream filters.

    Catalyst inlines a projected expression into every filter that references it. It never inlines
    the output of a generator, so these columns are generated from a one-element array.
    """
    fields = struct_expr(f"{sql} AS `{name}`" for name, sql in expressions.items())
    return df.selectExpr("*", f"inline_outer(array({fields}))")


def total(expression: str, where: str | None = None) -> str:
    """Sum ``expression`` with an optional filter, returning 0 if there are no non-null values."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return f"coalesce(sum({expression}){filter_clause}, 0)"


def multiset_digest(expression: str) -> str:
    """Build an order-independent 128-bit checksum that supports partial aggregation before the shuffle."""
    return struct_expr(
        f"sum(CAST(xxhash64({salt}, {expression}) AS decimal(20, 0)))"
        for salt in (0, 1)
    )


def zero_if_negligible(quantity: str, scale: str) -> str:
    """Return ``quantity``, or 0 if its magnitude is below the rounding tolerance of ``1e-9 * scale``."""
    return f"if(abs({quantity}) < 1e-9 * ({scale}), 0D, {quantity})"
