"""Extract coin prices from the HTML pages of a French listing site."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradeledger.functions.cells import parse_french_number
from tradeledger.functions.expressions import derive, with_columns_evaluated_once
from tradeledger.functions.markup import extract_element_texts
from tradeledger.operators.series import as_of_join

# HTML tag and class of the elements containing a coin's name, symbol and price.
_HTML_SELECTORS = {
    "names": (
        "a",
        "d-none d-lg-flex font-bold align-items-center justify-content-between",
    ),
    "symbols": ("span", "d-none d-lg-inline font-normal text-3xs ml-2"),
    "prices": ("td", "td-price price text-right"),
}
_IS_ALIGNED = "size(names) = size(symbols) AND size(symbols) = size(prices)"


def parse_page_cells(pages: DataFrame) -> DataFrame:
    """Replace each page's HTML with ``names``, ``symbols`` and ``prices`` string arrays."""
    with_texts = pages.withColumn(
        "texts", extract_element_texts("html", list(_HTML_SELECTORS.values()))
    )
    parsed_pages = with_columns_evaluated_once(
        with_texts, **{name: f"texts[{i}]" for i, name in enumerate(_HTML_SELECTORS)}
    )
    return parsed_pages.drop("html", "texts")


def find_misaligned_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return pages whose arrays differ in length, where zipping by position would mismatch coins."""
    size_exprs = (f"size({name}) AS n_{name}" for name in _HTML_SELECTORS)
    return parsed_pages.where(f"NOT ({_IS_ALIGNED})").selectExpr(
        "page_id", "url", "fetched_at", *size_exprs
    )


def explode_listings(parsed_pages: DataFrame) -> DataFrame:
    """Explode each aligned page into one row per coin. Unparseable prices become null."""
    exploded = parsed_pages.where(_IS_ALIGNED).selectExpr(
        "page_id",
        "fetched_at",
        "posexplode(arrays_zip(names, symbols, prices)) AS (place, cell)",
    )
    return exploded.selectExpr(
        "page_id",
        "place + 1 AS row_no",
        "fetched_at",
        "cell.names AS name",
        "cell.symbols AS symbol",
        f"{parse_french_number('cell.prices')} AS usd_price",
    )


def extract_listing_prices(pages: DataFrame) -> DataFrame:
    """Extract coin names, symbols and USD prices from raw pages."""
    return explode_listings(parse_page_cells(pages))


def compare_with_ticker(listings: DataFrame, ticker: DataFrame) -> DataFrame:
    """Compare each positive listing price with the latest ticker price from the preceding 24 hours.

    ``verdict`` is ``agrees`` within a 10% tolerance, ``differs`` outside it, or ``unmatched`` without a ticker price.
    """
    listing_columns = ["page_id", "row_no", "symbol", "usd_price"]
    listing_prices = listings.where("usd_price > 0").selectExpr(
        *listing_columns, "fetched_at", "symbol || 'USDT' AS pair"
    )
    ticker_prices = ticker.where("current_price > 0 AND quote = 'USDT'")
    ticker_prices = ticker_prices.select(
        "pair", "snapshot_id", "snapshot_ts", "current_price"
    )
    matched = as_of_join(
        listing_prices,
        ticker_prices,
        ["pair"],
        "fetched_at",
        "snapshot_ts",
        "snapshot_id",
        previous="seen",
    )
    with_recent_ticker = derive(
        matched,
        seen="if(seen.snapshot_ts >= fetched_at - INTERVAL 24 HOURS, seen, NULL)",
    )
    compared = with_recent_ticker.selectExpr(
        *listing_columns,
        "seen.snapshot_ts AS ticker_ts",
        "seen.current_price AS ticker_price",
        "usd_price / seen.current_price AS price_ratio",
    )
    verdict_expr = """CASE WHEN price_ratio IS NULL THEN 'unmatched'
                      WHEN price_ratio BETWEEN 0.9D AND 1.1D THEN 'agrees' ELSE 'differs' END"""
    return derive(compared, verdict=verdict_expr)
