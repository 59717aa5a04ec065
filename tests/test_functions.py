"""Tests for scalar functions. All malformed values, JSON payloads and HTML pages are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest

from tradeledger.functions import cells, pairs, payloads, times
from tradeledger.functions.expressions import literal, is_in
from tradeledger.functions.markup import extract_element_texts


def evaluate(session, expression, texts) -> dict:
    """Evaluate ``expression`` with ``texts`` as column ``x`` and map each input to its result."""
    df = session.createDataFrame([(text,) for text in texts], "x string")
    return dict(
        (df.selectExpr if isinstance(expression, str) else df.select)(
            "x", expression
        ).collect()
    )


def test_number_parses_only_finite_ascii_decimals(spark):
    valid = {
        "7": 7,
        "-.5": -0.5,
        "+3.": 3,
        "2E-7": 2e-7,
        "  1.25 ": 1.25,
        "1e308": 1e308,
        "007": 7,
    }
    invalid = [None, "", " ", ".", "NaN", "Infinity", "inf", "1e999", "1,5", "3 EUR"]
    invalid += ["1d", "0x1p3", "1\n", "\t1", "1e", "٣"]
    expected = {**valid, **dict.fromkeys(invalid)}
    assert evaluate(spark, cells.number("x"), expected) == expected


def test_parses_french_formatted_prices(spark):
    expected = {
        "57 600,50 $": 57600.5,
        "1\u00a0234\u202f567$": 1234567,
        "?": None,
        "1.234,5 $": None,
    }
    assert evaluate(spark, cells.parse_french_number("x"), expected) == expected


def test_timestamp_parsers_require_valid_values_and_exact_format(either_session):
    paris_dst_gap_ts = datetime(2023, 3, 26, 2, 30)
    invalid = [
        None,
        "",
        "2023-02-29 00:00:00",
        "2023-01-01 24:00:00",
        "2023-1-1 00:00:00",
        "2023-01-01T00:00:00",
    ]
    invalid += [
        "2023-01-01",
        "2023-01-01 00:00:00\n",
        "0000-01-01 00:00:00",
        "31/04/2023 00:00:00",
    ]
    text_by_parser = {
        cells.parse_utc_timestamp: "2023-03-26 02:30:00",
        cells.parse_day_first_timestamp: "26/03/2023 02:30:00",
    }
    for parser, text in text_by_parser.items():
        expected = {
            **dict.fromkeys([*invalid, *text_by_parser.values()]),
            text: paris_dst_gap_ts,
        }
        assert evaluate(either_session, parser("x"), expected) == expected


def test_time_arithmetic_ignores_session_time_zone(either_session):
    ts = literal(datetime(2023, 3, 26, 2, 30))
    just_before = literal(datetime(2023, 3, 26, 2, 29, 59, 999999))
    df = either_session.range(1).selectExpr(
        times.epoch_seconds(ts),
        times.seconds_between(ts, just_before),
        times.period_start(ts, timedelta(hours=1)),
        times.period_start(literal(datetime(1969, 12, 31, 23, 30)), timedelta(hours=1)),
        f"{ts} - {times.interval(timedelta(days=1))}",
        times.month_start(ts),
        times.as_utc("timestamp_seconds(1679797800)"),
    )
    assert tuple(df.first()) == (
        *(1679797800, -1, datetime(2023, 3, 26, 2), datetime(1969, 12, 31, 23)),
        *(datetime(2023, 3, 25, 2, 30), date(2023, 3, 1), datetime(2023, 3, 26, 2, 30)),
    )


def test_date_range_predicate_covers_all_dates_within_max_ranges(spark):
    days = [date(2023, 1, day) for day in (1, 3, 4, 12, 14, 30)]
    predicate = times.date_range_predicate("make_date(2023, 1, id)", days, max_ranges=3)
    assert [row.id for row in spark.range(1, 32).where(predicate).collect()] == [
        1,
        2,
        3,
        4,
        12,
        13,
        14,
        30,
    ]


def test_pairs_split_on_longest_known_quote_suffix(spark):
    def split_pairs(quotes, pair_names):
        quote = pairs.quote_coin("x", quotes)
        return evaluate(
            spark, f"array({pairs.base_coin('x', quote)}, {quote})", pair_names
        )

    expected = {
        "ETHUSDT": ["ETH", "USDT"],
        "BTCVXUSD": ["BTCVX", "USD"],
        "BTC": ["", "BTC"],
        "é😀EUR": ["é😀", "EUR"],
    }
    expected |= dict.fromkeys(
        ["ethusdt", "ETHUSDT ", "ETHUSDT\n", "", None], [None, None]
    )
    assert split_pairs(pairs.KNOWN_QUOTES, expected) == expected
    assert split_pairs([*pairs.KNOWN_QUOTES, "VXUSD"], ["BTCVXUSD"]) == {
        "BTCVXUSD": ["BTC", "VXUSD"]
    }
    with pytest.raises(ValueError):
        pairs.quote_coin("x", [])


def test_sql_literals_round_trip(spark):
    values = [
        "it's",
        "back\\slash'",
        "${spark.app.name}",
        "%_\n",
        0.1,
        -3,
        date(2024, 2, 29),
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
    assert literal(
        datetime(2024, 1, 1, 1, tzinfo=timezone(timedelta(hours=1)))
    ) == literal(datetime(2024, 1, 1))
    assert evaluate(spark, is_in("x", []), ["a", None]) == {"a": False, None: False}


def test_strict_json_rejects_malformed_input_and_schema_mismatches(spark):
    invalid = [
        None,
        "",
        '[{"a":1}',
        '[{"a":1}] x',
        '[{"a":1}]}',
        '{"a":1}',
        '[{"a":1},3]',
        "[{'a':1}]",
        '[{"a":NaN}]',
    ]
    invalid += ['[{"a":1}],"x":1', '[{"a":1}],"body":[]', '[{"a":1}],"complete":true}']
    expected = {
        ' [{"a":1,"b":[{}]},{"A":2}]\n': ["1", None],
        "[]": [],
        **dict.fromkeys(invalid),
    }
    assert (
        evaluate(
            spark,
            payloads.parse_strict_json("x", "array<struct<a: string>>") + ".a",
            expected,
        )
        == expected
    )


def test_json_extractors_do_not_coerce_types(spark):
    json_values = ['"1.5"', "1.5", "1e-7", "true", "null", "[1]"]
    assert evaluate(spark, payloads.json_string("parse_json(x)"), json_values) == {
        **dict.fromkeys(json_values),
        '"1.5"': "1.5",
    }
    expected_numbers = {**dict.fromkeys(json_values), "1.5": 1.5, "1e-7": 1e-7}
    assert (
        evaluate(
            spark,
            payloads.json_number("""'{"USD":{"A":' || x || '}}'""", "USD", "'A'"),
            json_values,
        )
        == expected_numbers
    )


def test_json_number_ignores_unrelated_fields(spark):
    unrelated_fields = [
        '"m":{"a":1,"a":2}',
        '"note:":"say \\"ETH\\":3"',
        '"eth":5',
        '"m":[1e999999]',
    ]
    expected = {
        '{"USD":{%s,"\\u0045TH":2},"x":[]}' % field: 2 for field in unrelated_fields
    }
    expected |= dict.fromkeys(
        ['{"USD":{"ETH":2}},"x":1', '{"usd":{"ETH":2}}', '{"USD":{"ETH":2,"m":"}}']
    )
    assert (
        evaluate(spark, payloads.json_number("x", "USD", "'ETH'"), expected) == expected
    )


def test_extracts_element_texts_by_tag_and_class(spark):
    expected = {
        '<span class="a b">\n x<span>y<span>z</span></span> w</span>tail': [" xyz w"],
        "<SPAN id=1 title='>' CLASS='a b' hidden>&eacute;&#x41;&amp;lt;<br>&lt;b&gt;</SPAN>": [
            "éA&lt;<b>"
        ],
        '<span class="a b">1</span><p><span class="a b">2</p>3<span class="a b"></span>': [
            "1",
            "2",
            "",
        ],
        '<span class="a b c">1</span><span class="A B">2</span><a class="a b">3</a>': [],
        '<span data-class="a b">1</span><span title=\' class="a b"\'>2</span><spanner class="a b">3': [],
        '<!-- <span class="a b">1</span> --><script>"<span class="a b">2</span>"</script>': [],
        '<span class="a b">1 < 2 <!-- note -->cut off': ["1 < 2 cut off"],
        None: [],
    }
    assert (
        evaluate(spark, extract_element_texts("x", [("span", "a b")])[0], expected)
        == expected
    )


def test_html_with_many_unclosed_tags_is_parsed_in_linear_time(spark):
    malformed_html = [
        "<b" * 100_000,
        "<span " * 100_000,
        '<b "' * 100_000,
        "<b" + "x" * 200_000,
    ]
    expected = {f'<span class="a">{text}': [text] for text in malformed_html}
    assert (
        evaluate(spark, extract_element_texts("x", [("span", "a")])[0], expected)
        == expected
    )


def test_html_udf_does_not_use_arrow(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.pythonUDF.arrow.enabled", "true")
    pages = session.range(0, 250, 1, 1).selectExpr(
        """'<b class="a">' || id || '</b>' AS html"""
    )
    texts = pages.select(extract_element_texts("html", [("b", "a")]))
    assert [matches for (matches,) in texts.collect()] == [
        [[str(n)]] for n in range(250)
    ]
    assert "Arrow" not in texts._jdf.queryExecution().executedPlan().toString()
