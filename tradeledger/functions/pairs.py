"""Split a trading pair such as ETHUSDT into its base and quote coins."""

from __future__ import annotations

from collections.abc import Iterable

from tradeledger.functions.expressions import literal

# Quote coins recognized as pair suffixes.
KNOWN_QUOTES = ("EUR", "USD", "USDT", "BTC", "ETH", "BNB", "USDC")
# Quote coins used in the market but missing from KNOWN_QUOTES.
EXTRA_QUOTES = ("VXUSD", "ZLM", "ORV")
# Quote coins whose prices are treated as USD without conversion.
DOLLAR_QUOTES = ("USDT", "USD")


def quote_coin(pair: str, quotes: Iterable[str] = KNOWN_QUOTES) -> str:
    """Return the longest suffix of ``pair`` found in ``quotes``, or null. Case- and whitespace-sensitive."""
    sorted_quotes = [literal(quote) for quote in sorted(quotes, key=len, reverse=True)]
    if not sorted_quotes:
        raise ValueError("At least one quote coin is needed to split pairs.")
    return (
        "CASE "
        + " ".join(f"WHEN endswith({pair}, {q}) THEN {q}" for q in sorted_quotes)
        + " END"
    )


def base_coin(pair: str, quote: str) -> str:
    """Strip the ``quote`` suffix from ``pair``. The result may be empty, and is null if ``quote`` is null."""
    return f"left({pair}, length({pair}) - length({quote}))"
