"""Builders for input rows. All accounts, coins, prices and malformed strings are synthetic test data."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

from tradeledger.sources.schemas import INPUT_SCHEMAS

_ARROW_TYPES = {"bigint": "int64", "timestamp_ntz": "timestamp[us]"}
NAME_CLASS = "d-none d-lg-flex font-bold align-items-center justify-content-between"
SYMBOL_CLASS = "d-none d-lg-inline font-normal text-3xs ml-2"
PRICE_CLASS = "td-price price text-right"


def deliver(input_dir: str | Path, table_name: str, rows: list[dict | tuple]) -> None:
    """Append one Parquet file to an input table. Tuple rows must follow the schema's column order."""
    schema = pa.schema(
        [
            (column, _ARROW_TYPES.get(dtype, dtype))
            for column, dtype in INPUT_SCHEMAS[table_name].items()
        ]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    table_dir = Path(input_dir) / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_dir / f"{uuid4().hex}.parquet"
    )


def write_tables(input_dir: Path, tables: dict[str, list]) -> str:
    assert tables.keys() <= INPUT_SCHEMAS.keys()
    for table_name in INPUT_SCHEMAS:
        deliver(input_dir, table_name, tables.get(table_name, []))
    return str(input_dir)


def order(
    line_id: int,
    ts: datetime | str | None,
    pair: str,
    side: str,
    qty: float,
    price: float,
    **cells,
) -> dict:
    """Build a filled market order row for account 1, with column overrides from ``cells``."""
    row = {
        "line_id": line_id,
        "account_id": 1,
        "landed_at": datetime(2024, 7, 1),
        "date_utc": ts and str(ts),
        "pair": pair,
        "side": side,
        "order_price": "0",
        "order_amount": str(qty),
        "avg_trading_price": str(price),
        "filled": str(qty),
        "total": str(qty * price),
        "status": "Filled",
    }
    return {**row, **cells}


def fill(
    line_id: int,
    ts: datetime | str,
    qty: float | str,
    price: float,
    fee: str | None,
    **cells,
) -> dict:
    """Build a fill detail row for an order of account 1, with its columns shifted as in the exports."""
    shifted = {
        "order_price": str(qty),
        "order_amount": "10",
        "avg_trading_price": fee,
        "filled": None,
        "total": None,
    }
    return order(
        line_id, None, str(ts), str(price), 0, 0, **{**shifted, "status": None, **cells}
    )


def ticker_json(**pairs: tuple) -> str:
    """Build a ticker snapshot payload from ``PAIR=(price, change)`` arguments."""
    entries = (
        {"symbol": pair, "lastPrice": str(p), "priceChangePercent": str(c)}
        for pair, (p, c) in pairs.items()
    )
    return json.dumps(list(entries))


def spot_json(pair: str, price: float) -> str:
    return json.dumps({"symbol": pair, "price": str(price)})


def listing_html(*coins: tuple[str, str, str]) -> str:
    """Build a listing page from HTML fragments for each coin's name, symbol and price."""
    rows = (
        f'<tr><td><a href="/x" class="{NAME_CLASS}">\n{name}\n</a><span class="{SYMBOL_CLASS}">\n{symbol}\n</span></td>'
        f'<td class="{PRICE_CLASS}">\n{price}\n</td></tr>'
        for name, symbol, price in coins
    )
    return f"<html><body><table>{''.join(rows)}</table></body></html>"


def epoch(ts: datetime) -> int:
    return int(ts.replace(tzinfo=timezone.utc).timestamp())


def generate_messy_tables(seed: int = 7) -> dict[str, list]:
    """Generate all input tables with frequent ties, boundary values, duplicates and malformed records.

    Orders are skewed: a third belong to a single account and pair. Quantities and prices are exactly
    representable as floats, so rounding errors cannot affect sums or break ties.
    """
    rng = random.Random(seed)

    def maybe_replace(value, *alternatives, probability=0.04):
        return rng.choice(alternatives) if rng.random() < probability else value

    def random_amount() -> float:
        return rng.randint(1, 24) / 4

    def fuzz_number(value: float) -> str | None:
        invalid_values = (None, "", "NaN", " NaN ", "--", "1,5", "1e999", "2d")
        return maybe_replace(
            str(value), *invalid_values, "0", "-1", f" {value} ", "25E-2"
        )

    def fuzz_timestamp(ts: datetime) -> str | None:
        return maybe_replace(
            str(ts),
            None,
            "",
            "2023-02-30 10:00:00",
            f"{ts:%d/%m/%Y %H:%M:%S}",
            f"{ts} ",
            ts.isoformat(),
        )

    # Cover a year boundary, the Europe/Paris DST gap, and timestamps exactly one rolling window apart.
    anchors = [
        datetime(2024, 1, 1),
        datetime(2023, 3, 26, 2, 30),
        datetime(2023, 1, 6),
        datetime(2022, 1, 11),
    ]
    anchors += [datetime(2024, 6, day, 12) for day in (3, 6, 9, 20)] + [
        datetime(2024, 7, 1),
        datetime(2023, 11, 2),
    ]
    timestamps = [
        anchor + timedelta(seconds=s)
        for anchor in anchors
        for s in (0, 1, 2, 1799, 1800, 3600, 5401, 86400)
    ]
    pairs = [
        "ETHUSDT",
        "BTCUSDT",
        "AAAUSDT",
        "AAAETH",
        "BBBBTC",
        "OLDUSDT",
        "RINGUSD",
        "CCCEUR",
        "DDDUSDC",
    ]
    edge_case_pairs = [None, "", "BTC", "EURUSDT", "AAAZLM", "éthUSDT", 'a;"\n']

    orders = []
    for line_id in rng.sample(range(1, 5000), 900):
        ts, qty, price, is_hot_key = (
            rng.choice(timestamps),
            random_amount(),
            random_amount(),
            rng.random() < 1 / 3,
        )
        row = order(
            line_id,
            fuzz_timestamp(ts),
            maybe_replace(
                "ETHUSDT" if is_hot_key else rng.choice(pairs), *edge_case_pairs
            ),
            maybe_replace(rng.choice(["BUY", "SELL"]), None, "", "buy"),
            qty,
            price,
            account_id=1 if is_hot_key else rng.randint(2, 14),
            landed_at=ts
            + timedelta(
                days=rng.choice([0, 1, 1, 7, 200]), microseconds=rng.choice([0, 0, -1])
            ),
            order_price=rng.choice(["0", str(price)]),
            order_amount=fuzz_number(qty),
            avg_trading_price=fuzz_number(price),
            filled=fuzz_number(qty),
            total=fuzz_number(qty * price),
            status=maybe_replace(
                "Filled",
                None,
                "Canceled",
                "Expired",
                "Partial Fill",
                "filled",
                probability=0.15,
            ),
        )
        orders += [row] * maybe_replace(1, 2, 5)
    orders += [
        {**row, "line_id": row["line_id"] + 5000, "status": "New"}
        for row in orders[:40]
    ]
    orders += [
        {**row, "line_id": row["line_id"] + 10000, "account_id": 20}
        for row in orders[40:70]
    ]
    orders += [
        {**row, "line_id": row["line_id"] + id_offset}
        for row in orders[70:85]
        for id_offset in (15000, 20000)
    ]
    for i, row in enumerate(orders[100:130]):
        export_metadata = {
            "account_id": row["account_id"],
            "landed_at": row["landed_at"],
        }
        orders += [
            fill(30000 + i, timestamps[i], i / 4, 2, f"{i / 8} BNB", **export_metadata)
        ] * 2

    manual_trades = []
    for entry_id in rng.sample(range(1, 5000), 60):
        coin, quote = rng.choice(
            [("ETH", "USDT"), ("OLD", "BTC"), ("AAA", "zlm"), ("EUR", "USD"), ("", "")]
        )
        raw_ts = maybe_replace(
            f"{rng.choice(timestamps):%d/%m/%Y %H:%M:%S}",
            None,
            "31/04/2023 10:00:00",
            "1/1/2023 1:00:00",
        )
        amounts = [
            maybe_replace(
                random_amount(), None, float("nan"), float("inf"), probability=0.15
            )
            for _ in range(4)
        ]
        entry = (
            entry_id,
            rng.randint(1, 4),
            raw_ts,
            coin + quote,
            rng.choice(["BUY", "SELL", None]),
            *amounts,
        )
        manual_trades.append(
            (*entry, maybe_replace(coin, None), maybe_replace(quote, None))
        )
    manual_trades += [(entry_id + 5000, *rest) for entry_id, *rest in manual_trades[:8]]

    price_timestamps = [
        ts - timedelta(seconds=lag) for ts in timestamps for lag in (0, 1)
    ]
    price_keys = [
        (ts, coin) for ts in price_timestamps for coin in ("ETH", "BTC", "EUR", "USD")
    ]
    prices = [("Date", "Transaction_coin", "USD_price")]
    for ts, coin in rng.sample(price_keys, len(price_keys) * 2 // 3):
        price = rng.randint(1, 9)
        for variant in maybe_replace(
            [price], [price, float(price)], [price, price + 1], probability=0.2
        ):
            prices.append(
                (
                    fuzz_timestamp(ts),
                    maybe_replace(coin, None, "", coin.lower()),
                    fuzz_number(variant),
                )
            )

    def fuzz_payload(payload: str) -> str | None:
        return maybe_replace(
            payload,
            None,
            "",
            payload[:-1],
            payload + "]",
            '{"code":-1}',
            "[]",
            f"[{payload}]",
            probability=0.2,
        )

    quotes = []
    for request_id, (ts, coin) in enumerate(rng.choices(price_keys, k=700)):
        rates = {
            maybe_replace(coin, coin.lower()): maybe_replace(
                2.0 ** rng.randint(-3, 1), 0, -1, "0.5", True, None, 2, probability=0.2
            )
        }
        fetched_at = ts + timedelta(days=rng.choice([-6, 0, 0, 7, 8, 14]))
        quotes.append(
            (
                request_id,
                coin,
                epoch(ts),
                fetched_at,
                fuzz_payload(json.dumps({"USD": rates, "Note": "x"})),
            )
        )

    spot_rows = []
    for fetch_id in rng.sample(range(1000), 200):
        response = {
            "symbol": maybe_replace(
                rng.choice(["EURUSDT", "EURUSDT", "ETHUSDT", "USDT"]), 5, None
            ),
            "price": maybe_replace(fuzz_number(random_amount()), 1.5, [1]),
        }
        spot_rows += [
            (fetch_id, rng.choice(timestamps[:-8]), fuzz_payload(json.dumps(response)))
        ] * maybe_replace(1, 3)

    deposits = []
    for deposit_id in range(150):
        row = (
            deposit_id,
            rng.choice([1, rng.randint(2, 17)]),
            timestamps[0],
            fuzz_timestamp(rng.choice(timestamps)),
        )
        deposits += [(*row, fuzz_number(random_amount() * 16))] * maybe_replace(1, 2)

    listed_pairs = [
        *pairs,
        "NEWUSDT",
        "BBBETH",
        "EURUSDT",
        "USDTZLM",
        "ZLMUSDT",
        "EEEZLM",
        "EEEORV",
        "FFFORV",
        "GGGVXUSD",
    ]
    snapshots = []
    for snapshot_id in rng.sample(range(1000), 90):
        entries = [
            {
                "symbol": maybe_replace(pair, 7, None, "USDT"),
                "lastPrice": maybe_replace(fuzz_number(random_amount()), 2.5, {}),
                "priceChangePercent": fuzz_number(rng.randint(-14, 14) / 2),
            }
            for pair in rng.choices(listed_pairs, k=40)
        ]
        snapshot_ts = datetime(
            2024, 6, rng.choice([1, 2, 3, 4, 6, 7, 8, 9, 10]), rng.choice([0, 12, 23])
        )
        snapshots.append(
            (
                snapshot_id,
                snapshot_ts,
                fuzz_payload(json.dumps(entries + maybe_replace([], [None], [3]))),
            )
        )
    snapshots += [
        (1000 + n, datetime(2024, 6, 10 + n % 2, 23, 30), "<html>busy</html>")
        for n in range(12)
    ]

    pages = []
    for page_id in range(30):
        cells = [
            ("<b>Pièce</b> d&#39;or", coin, f"{random_amount()} $".replace(".", ","))
            for coin in ("ETH", "AAA", "ZZZ")
        ]
        html = listing_html(
            *cells, ("A &amp; B", "BTC", rng.choice(["?", "1&nbsp;000,5 $", "0 $"]))
        )
        html = maybe_replace(
            html,
            None,
            "<p>error</p>",
            html.replace("td-price", "td-volume", 1),
            probability=0.2,
        )
        pages.append(
            (
                page_id,
                "https://listing.example/1",
                datetime(2024, 6, rng.randint(1, 13), 12),
                html,
            )
        )

    return {
        "order_exports": orders,
        "deposit_exports": deposits,
        "manual_trades": manual_trades,
        "price_history": prices,
        "quote_payloads": quotes,
        "spot_payloads": spot_rows,
        "ticker_payloads": snapshots,
        "listing_pages": pages,
        "swap_rules": [
            *[("OLD", "NEW", 4.0), ("NEW", "NEWER", 0.5), ("NEWER", "NEWEST", 8.0)],
            *[("CCC", "RING", 2.0), ("RING", "LOOP", 1.0), ("LOOP", "RING", 2.0)],
            *[
                ("AAA", "NONE", 0.0),
                ("BBB", "NONE", float("nan")),
                ("DDD", "NONE", float("inf")),
            ],
        ],
        "cross_routes": [
            (coin, via, "USDT")
            for coin in ("AAA", "BBB")
            for via in ("BTC", "ETH", "NONE")
        ]
        * 2,
    }
