"""Test text and JSON parsing, exact rounding and calendar rules. Malformed values are synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from tillbook.functions import dates, documents, money, statistics, text
from tillbook.operators.frames import create_small_dataframe

VALID_DECIMALS = {
    "12.5": "12.5",
    " +.5 ": "0.5",
    "7.": "7",
    "1e2": "100",
    "1.5E-3": "0.0015",
    "2.00005": "2.0001",
    "-2.00005": "-2.0001",
    "99999999999999.9999": "99999999999999.9999",
    "1e-999": "0",
    "1e-10000": "0",
    "0e40": "0",
    "-0.0E999999999999": "0",
}
INVALID_DECIMALS = [
    None,
    "",
    "N/A",
    "1,299.00",
    "1e14",
    "1e999999999999",
    "NaN",
    "1d",
    "٣",
    ".",
    "1 2",
]

VALID_TIMESTAMPS = {
    "2024-01-01": datetime(2024, 1, 1),
    "2024-01-01Z": datetime(2024, 1, 1),
    " 2024-02-29 23:59:59.25 ": datetime(2024, 2, 29, 23, 59, 59, 250_000),
    "2024-01-01T03:00:00-06:00": datetime(2024, 1, 1, 3),
    "2024-10-06T02:30:00+09:30": datetime(2024, 10, 6, 2, 30),
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "2025-02-30",
    "2025-1-5",
    "2025",
    "2025-01-05T24:00:00",
    "2025-01-05T10:00",
]


def evaluate(spark, expression, values, data_type="string") -> list:
    """Load the values into a `value` column and return the expression's result for each row."""
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [result for (result,) in df.select(expression).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_read_decimal_rounds_to_four_places_or_returns_null(spark, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    parsed_col = text.read_decimal("value")
    assert evaluate(spark, parsed_col, VALID_DECIMALS) == list(
        map(Decimal, VALID_DECIMALS.values())
    )
    assert set(evaluate(spark, parsed_col, INVALID_DECIMALS)) == {None}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_read_integer_returns_null_instead_of_rounding_or_overflowing(
    spark, setting, ansi
):
    setting("spark.sql.ansi.enabled", ansi)
    values = [" -3 ", "+4", "2147483647", "2147483648", "3.7", "3.0", "1e2", ""]
    assert evaluate(spark, text.read_integer("value"), values) == [
        -3,
        4,
        2**31 - 1,
        *[None] * 5,
    ]


def test_read_time_preserves_wall_clock_time(spark):
    assert evaluate(spark, text.read_time("value"), VALID_TIMESTAMPS) == list(
        VALID_TIMESTAMPS.values()
    )
    assert set(evaluate(spark, text.read_time("value"), INVALID_TIMESTAMPS)) == {None}


def test_business_date_rolls_over_at_6am_utc(spark):
    timestamps = [
        datetime(2024, 3, 1, 5, 59, 59, 999_999),
        datetime(2024, 3, 1, 6),
        None,
    ]
    business_dates = evaluate(
        spark, dates.business_date("value"), timestamps, "timestamp_ntz"
    )
    assert business_dates == [date(2024, 2, 29), date(2024, 3, 1), None]


def test_hour_truncation_ignores_session_time_zone_dst_gap(spark):
    hours = evaluate(
        spark, dates.hour_of("value"), [datetime(2024, 10, 6, 2, 45)], "timestamp_ntz"
    )
    assert hours == [datetime(2024, 10, 6, 2)]


def test_partition_keys_match_between_spark_and_python(spark):
    days = [date(2024, 1, 31), date(987, 12, 1), None]
    month_keys = set(evaluate(spark, dates.month_key("value"), days, "date"))
    assert month_keys == dates.to_month_keys(
        evaluate(spark, dates.day_key("value"), days, "date")
    )
    assert month_keys == {"2024-01", "0987-12", "undated"}


def test_extract_json_field_is_independent_of_json_formatting(spark):
    cases = {
        '{"a":{"b":"1.5"}}': "1.5",
        '{"x":{"b":"9"},"a":{"c":"MXN","b":"-2"},"y":"z"}': "-2",
        ' { "a" : { "b" : "1.5" } } ': "1.5",
        '{"a":{"b":"1","b":"2"}}': "2",
        '{"a":{"b":"1"},"a":{"b":"2"}}': "2",
        '{"a":{"b":"1"},"a":{"c":"2"}}': None,
        '{"a":{"\\u0062":"\\u0033"}}': "3",
        '{"a":{"b":12345678901234.5678}}': "12345678901234.5678",
        '{"a":{"b":""}}': "",
        '{"a":{"b":null}}': None,
        '{"a":"b"}': None,
        '{"a":{"b":"5"},"a":7}': None,
        '{"a":{"b":"5"},"a":"{\\"b\\":6}"}': None,
        '{"a":7,"a":{"b":5}}': "5",
        '{"a":{"b":"5"}},"c":{"b":"1"}': None,
        '{"a":{"b":"5"}}},null] x': None,
        '{"a":{"b":"1"}} x': None,
        '{"a":{"b":"1"}': None,
        '[{"a":{"b":"1"}}]': None,
        "{'a':{'b':'1'}}": None,
    }
    assert evaluate(
        spark, documents.extract_json_field("value", "a", "b"), cases
    ) == list(cases.values())


def test_parse_json_array_preserves_positions_of_non_object_elements(spark):
    cases = {
        '[{"a":1},{"a":"x","b":[{"a":2}]},{}]': ["1", "x", None],
        '[7,null,[1],"{\\"a\\":1}",{"a":1.10}]': [None, None, None, None, "1.10"],
        '[{"a":"first","a":"last"}]': ["last"],
        "[]": [],
        '{"a":1}': None,
        '[{"a":1}': None,
        '[{"a":1}] []': None,
        '[{"a":1}],"note":"x"': None,
        '[{"a":1}]},null]': None,
        '[{"a":1}]] x': None,
        '1,"_document":[{"a":1}]': None,
        '[{"a":NaN}]': None,
        "null": None,
        "": None,
    }
    assert evaluate(
        spark, documents.parse_json_array("value", ["a"])["a"], cases
    ) == list(cases.values())


def test_extract_tagged_values_is_independent_of_json_formatting(spark):
    rng, arrays, expected = Random(3), [], []
    for _ in range(200):
        entries = [
            {
                "tag": rng.choice(["buy", "Buy", "rebuy"]),
                "n": rng.choice(["1", "buy", "2,5"]),
            }
            for _ in range(rng.randrange(4))
        ]
        compact = json.dumps(entries, separators=(",", ":"))
        arrays += [
            compact,
            json.dumps(entries),
            compact.replace("y", "\\u0079"),
            compact[:-1],
        ]
        expected += [[entry["n"] for entry in entries if entry["tag"] == "buy"]] * 3 + [
            []
        ]
    actual = evaluate(
        spark, documents.extract_tagged_values("value", "tag", "buy", "n"), arrays
    )
    assert [values or [] for values in actual] == expected


def test_extract_tagged_values_does_not_truncate_large_arrays(spark):
    array = json.dumps([{"tag": "buy", "n": "1"}] * 50_000, separators=(",", ":"))
    size = F.size(documents.extract_tagged_values("value", "tag", "buy", "n"))
    assert evaluate(spark, size, [array]) == [50_000]


def test_rounded_quotient_avoids_double_rounding(spark):
    rng = Random(1)
    pairs = [(1, 200), (-1, 200), (5 * 10**17 - 1, 10**20), (7652600678, 11600)]
    pairs += [
        (rng.randrange(-(10**12), 10**12), rng.randrange(1, 999)) for _ in range(300)
    ]

    def divide_half_up(numerator: int, denominator: int) -> Decimal:
        cents = int(abs(Fraction(100 * numerator, denominator)) + Fraction(1, 2))
        return Decimal(cents).copy_sign(numerator).scaleb(-2)

    amounts = [[Decimal(operand).scaleb(-4) for operand in pair] for pair in pairs]
    quotient = money.rounded_quotient(F.col("value")[0], F.col("value")[1])
    results = evaluate(spark, quotient, amounts, f"array<{money.TOTAL_TYPE}>")
    assert results == [divide_half_up(*pair) for pair in pairs]


def test_ratio_is_zero_unless_denominator_is_positive(spark):
    ratios = evaluate(
        spark, money.ratio_or_zero(F.lit(1), "value"), [8, 0, -8, None], "int"
    )
    assert ratios == [Decimal("0.13"), 0, 0, 0]


def test_quotient_sort_key_orders_values_beyond_double_precision(spark):
    base = Decimal(10**13)
    ascending = [
        [-base - 1, base],
        [-base - 2, base + 1],
        [base + 2, base + 1],
        [base + 1, base],
    ]
    sort_key = money.quotient_sort_key(F.col("value")[0], F.col("value")[1])
    keys = evaluate(spark, sort_key, ascending, f"array<{money.TOTAL_TYPE}>")
    assert all(lower < higher for lower, higher in zip(keys, keys[1:]))


@pytest.mark.parametrize(
    ("points", "fit"),
    [
        ([(1.0, 5.0), (2.0, 3.0), (3.0, 1.0)], (3, -1.0, -2.0)),
        ([(0.1, 1.0), (0.1, 2.0), (0.1, 4.0)], (3, None, None)),
        ([(1.0, 0.1), (2.0, 0.1), (4.0, 0.1)], (3, None, None)),
        ([(1.0, 2.0)], (1, None, None)),
    ],
)
def test_linear_fit_requires_variance_in_both_variables(spark, points, fit):
    result_df = create_small_dataframe(spark, points, "x double, y double").agg(
        *statistics.linear_fit_aggregates("x", "y")
    )
    assert tuple(result_df.first()) == pytest.approx(fit)


def test_classify_correlation_uses_unrounded_absolute_value(spark):
    labels = evaluate(
        spark,
        statistics.classify_correlation("value"),
        [-0.7, 0.699, 0.4, 0.399],
        "double",
    )
    assert labels == ["strong", "moderate", "moderate", "weak"]
