"""Reference DuckDB SQL that defines each job's expected output from the input tables.

The statements favour readability over performance and share no code with the jobs, so that tests can
compare the two. A statement can reference another by its file name.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FOLDER = Path(__file__).parent

# Steps that return the same rows as a job without persisting them.
_STATEMENT_ALIASES = {
    "normalize_orders": "order_ingest",
    "redenominate": "booked_trades",
    "export_table": "trade_legs",
    "sort_ledger": "transaction_ledger",
    "sort_holdings": "portfolio_summary",
    "drop_dust": "active_holdings",
    "investment_metrics": "rolling_report",
    "convert_deposits": "deposit_conversion",
    "parse_ticker_snapshots": "ticker_snapshot_export",
    "parse_spot_prices": "spot_prices",
    "extract_listing_prices": "listing_prices",
    "backfill_prices": "price_backfill",
}


def list_statement_names() -> list[str]:
    """Return the sorted names of all statements, including aliases."""
    return sorted(
        [*(path.stem for path in _SQL_FOLDER.glob("*.sql")), *_STATEMENT_ALIASES]
    )


def with_dependencies(query: str) -> str:
    """Return ``query`` with every statement it depends on prepended as a CTE."""
    statement_names = set(list_statement_names())
    ctes = {}

    def collect_ctes(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in statement_names and name not in ctes:
                statement = (
                    _SQL_FOLDER / f"{_STATEMENT_ALIASES.get(name, name)}.sql"
                ).read_text()
                collect_ctes(statement)
                ctes[name] = f"{name} AS (\n{statement})"

    collect_ctes(query)
    return (
        "WITH "
        + ",\n".join([*ctes.values(), f"result AS (\n{query}\n)"])
        + "\nSELECT * FROM result"
    )


def build_query(name: str) -> str:
    """Build a runnable query for the statement ``name``."""
    if name not in list_statement_names():
        raise KeyError(name)
    return with_dependencies(f"SELECT * FROM {name}")
