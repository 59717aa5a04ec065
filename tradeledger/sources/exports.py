"""Export a table in multiple file formats."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tradeledger.sources.formats import validate_format
from tradeledger.sources.published import PublishedOutput, publish
from tradeledger.threads import map_concurrently


def resolve_export_formats(
    name: str, formats: str | Iterable[str] = ()
) -> dict[str, str]:
    """Map each output name to its format. Format names are case-insensitive.

    If ``name`` has exactly one dot, as in ``prices.txt``, its extension overrides ``formats``. Raises
    ``ValueError`` if a format is unknown or none is given.
    """
    if name.count(".") == 1:
        name, formats = name.split(".")
    validated_formats = [
        validate_format(fmt)
        for fmt in ([formats] if isinstance(formats, str) else formats)
    ]
    if not validated_formats:
        raise ValueError(f"No format given for {name!r}.")
    return {f"{name}.{fmt}": fmt for fmt in validated_formats}


def export_table(
    df: DataFrame, path: str, name: str, formats: str | Iterable[str] = ()
) -> dict[str, PublishedOutput]:
    """Write ``df`` to the plain folder ``<path>/<name>.<format>`` for each format; a rerun replaces those outputs.

    All formats are validated before anything is written.
    """
    outputs = resolve_export_formats(name, formats)
    return dict(
        zip(
            outputs,
            map_concurrently(
                lambda output: publish(df, path, output, outputs[output]), outputs
            ),
        )
    )
