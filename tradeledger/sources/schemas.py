"""Schemas of the landing zone inputs, and header-to-column mappings for export files."""

from __future__ import annotations

from collections.abc import Iterable

_TIMESTAMP_TYPE = "timestamp_ntz"


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


INPUT_SCHEMAS: dict[str, dict[str, str]] = {
    "order_exports": {
        "line_id": "bigint",
        "account_id": "bigint",
        "landed_at": _TIMESTAMP_TYPE,
        **_string_columns(
            "date_utc",
            "pair",
            "side",
            "order_price",
            "order_amount",
            "avg_trading_price",
        ),
        **_string_columns("filled", "total", "status"),
    },
    "deposit_exports": {
        "deposit_id": "bigint",
        "account_id": "bigint",
        "landed_at": _TIMESTAMP_TYPE,
        **_string_columns("date_utc", "amount"),
    },
    "manual_trades": {
        "entry_id": "bigint",
        "account_id": "bigint",
        **_string_columns("date_text", "pair", "side"),
        **dict.fromkeys(("qty", "price", "filled", "total"), "double"),
        **_string_columns("coin", "quote"),
    },
    "price_history": _string_columns("date_utc", "transaction_coin", "usd_price"),
    "quote_payloads": {
        "request_id": "bigint",
        "coin": "string",
        "epoch_s": "bigint",
        "fetched_at": _TIMESTAMP_TYPE,
        "payload": "string",
    },
    "spot_payloads": {
        "fetch_id": "bigint",
        "snapshot_ts": _TIMESTAMP_TYPE,
        "payload": "string",
    },
    "ticker_payloads": {
        "snapshot_id": "bigint",
        "snapshot_ts": _TIMESTAMP_TYPE,
        "payload": "string",
    },
    "listing_pages": {
        "page_id": "bigint",
        "url": "string",
        "fetched_at": _TIMESTAMP_TYPE,
        "html": "string",
    },
    "swap_rules": {"old_coin": "string", "new_coin": "string", "ratio": "double"},
    "cross_routes": _string_columns("coin", "via", "quote"),
}

# Maps each manually maintained input to its change log table.
EDIT_TABLES = {
    "price_history": "price_edits",
    "manual_trades": "manual_trade_edits",
    "swap_rules": "swap_rule_edits",
}
INPUT_SCHEMAS |= {
    edit_table: {
        "edit_id": "bigint",
        "edited_at": _TIMESTAMP_TYPE,
        "is_deleted": "boolean",
        **INPUT_SCHEMAS[name],
    }
    for name, edit_table in EDIT_TABLES.items()
}

# Column headers of the exchange's exports and of the manually maintained price file.
ORDER_HEADERS = {
    "Date(UTC)": "date_utc",
    "Pair": "pair",
    "Type": "side",
    "Order Price": "order_price",
    "Order Amount": "order_amount",
    "AvgTrading Price": "avg_trading_price",
    "Filled": "filled",
    "Total": "total",
    "status": "status",
}
DEPOSIT_HEADERS = {"Date(UTC)": "date_utc", "Amount": "amount"}
EXPORT_HEADERS = {"order_exports": ORDER_HEADERS, "deposit_exports": DEPOSIT_HEADERS}
PRICE_HEADERS = {
    "Date": "date_utc",
    "Transaction_coin": "transaction_coin",
    "USD_price": "usd_price",
}


def to_ddl(columns: Iterable[tuple[str, str]]) -> str:
    """Format (name, type) pairs as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns)


def input_schema(name: str) -> str:
    """Return the DDL schema of the input ``name``."""
    return to_ddl(INPUT_SCHEMAS[name].items())
