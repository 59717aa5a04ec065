"""Apply upserts and deletes to manually maintained inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradeledger.functions.cells import parse_utc_timestamp
from tradeledger.functions.expressions import aliased_columns, struct_expr

_HAS_PRICE_KEY = (
    f"{parse_utc_timestamp('date_utc')} IS NOT NULL AND transaction_coin <> ''"
)
# Maps each input to its key columns and a predicate that validates the key. A parseable timestamp has
# only one string representation, so price rows can be matched on the raw string.
_EDIT_TARGETS = {
    "price_history": (["date_utc", "transaction_coin"], _HAS_PRICE_KEY),
    "manual_trades": (["entry_id"], "entry_id IS NOT NULL"),
    "swap_rules": (["old_coin"], "old_coin IS NOT NULL"),
}


def apply_edits(df: DataFrame, edits: DataFrame, input_name: str) -> DataFrame:
    """Apply the latest edit per key as an upsert or delete, replacing or removing all rows with that key."""
    key_columns, has_valid_key = _EDIT_TARGETS[input_name]
    valid_edits = edits.where(has_valid_key)
    edit_struct = struct_expr(["is_deleted", *df.columns])
    latest_edits = (
        valid_edits.groupBy(*key_columns)
        .agg(
            *aliased_columns(edit=f"max_by({edit_struct}, struct(edited_at, edit_id))")
        )
        .select("edit.*")
    )
    unchanged = df.join(valid_edits.select(*key_columns), key_columns, "left_anti")
    return (
        latest_edits.where("is_deleted IS NOT TRUE")
        .select(*df.columns)
        .unionByName(unchanged)
    )


def find_edits_without_key(edits: DataFrame, input_name: str) -> DataFrame:
    """Return the edits to ``input_name`` that are ignored because their key is missing or invalid."""
    return edits.where(f"({_EDIT_TARGETS[input_name][1]}) IS NOT TRUE")
