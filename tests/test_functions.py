"""Test column expressions for dates, numbers, CSV fields, labels and fingerprints."""

import math

import pytest
from pyspark.sql.functions import col

from barflow.functions import trends
from barflow.functions.csv_text import split_fields, split_records
from barflow.functions.dates import (
    Month,
    parse_timestamp,
    period_key,
    utc_week_start,
    with_period,
)
from barflow.functions.fingerprints import fingerprint
from barflow.functions.numbers import parse_double, parse_whole_number
from barflow.schemas import DOUBLE, TEXT, build_schema
from tests.awkward_tables import BAD_DATES
from tests.builders import make_df, collect_records, utc


def apply_to_texts(spark, column_func, texts) -> dict:
    input_df = make_df(
        spark, [{"text": text} for text in texts], build_schema(text=TEXT)
    )
    result_df = input_df.withColumn("value", column_func(col("text")))
    return {row["text"]: row["value"] for row in collect_records(result_df)}


def test_parses_iso_dates_as_utc_timestamps(spark):
    expected = {
        "2020-01-02": utc(2020, 1, 2),
        "  2020-02-29 ": utc(2020, 2, 29),
        "2020-01-31 20:00:00-05:00": utc(2020, 2, 1, 1),
        "2020-01-01T05:30:00.000+05:30": utc(2020, 1, 1),
        "2020-09-27 02:30:00": utc(2020, 9, 27, 2, 30),
        "1969-12-31T23:59:59.9999999Z": utc(1969, 12, 31, 23, 59, 59, 999_999),
        **dict.fromkeys(BAD_DATES),
    }
    assert apply_to_texts(spark, parse_timestamp, expected) == expected


def test_parses_custom_date_formats_when_specified(spark):
    expected = {"01/31/2020": utc(2020, 1, 31), "1/31/2020": None, "02/30/2020": None}
    assert (
        apply_to_texts(
            spark, lambda text: parse_timestamp(text, ["MM/dd/yyyy"]), expected
        )
        == expected
    )


def test_month_and_week_boundaries_use_utc(spark):
    dates = [
        utc(1969, 12, 31, 23, 59, 59, 1),
        utc(2020, 5, 31, 23, 59),
        utc(2020, 6, 1),
    ]
    dates_df = with_period(make_df(spark, [{"date": date} for date in dates]))
    periods_df = dates_df.select(
        period_key().alias("period"), utc_week_start("date").alias("week")
    )
    assert [tuple(row.values()) for row in collect_records(periods_df, "period")] == [
        ("1969-12", utc(1969, 12, 29)),
        ("2020-05", utc(2020, 5, 25)),
        ("2020-06", utc(2020, 6, 1)),
    ]


def test_month_keys_round_trip():
    assert (
        Month.parse(str(Month(987, 3)))
        == Month(987, 3)
        < Month(987, 12)
        < Month(2020, 1)
    )
    with pytest.raises(ValueError):
        Month.parse("2020-13")


def test_parse_double_rejects_non_decimal_formats(spark):
    expected = {
        " 1.5 ": 1.5,
        "-.5": -0.5,
        "+4.": 4.0,
        "1E-2": 0.01,
        "-Infinity": -math.inf,
    }
    expected |= dict.fromkeys(
        ["1d", "0x10", "inf", "1,204.5", "$3", "1.2.3", "-", ".", " ", "1\n"]
    )
    assert apply_to_texts(spark, parse_double, expected) == expected


def test_parse_whole_number_accepts_only_int64_in_decimal_or_scientific_notation(spark):
    expected = {
        "100": 100,
        "100.0": 100,
        " 1.5e1 ": 15,
        "-0.00": 0,
        "1200e-2": 12,
        "007": 7,
    }
    expected |= {"9223372036854775807.0": 2**63 - 1, "-9223372036854775808": -(2**63)}
    expected |= dict.fromkeys(
        ["100.5", "9223372036854775808", "1e19", "1e-30", "NaN", "1.2M"]
    )
    expected["1." + "0" * 30 + "1"] = None
    expected |= dict.fromkeys(
        ["1e-999999999", "1e999999999", "1e" + "9" * 400, "Infinity"]
    )
    expected |= {"0e-999999999": 0, "0." + "0" * 49 + "25e51": 25, "-.5E+1": -5}
    assert apply_to_texts(spark, parse_whole_number, expected) == expected


def test_fields_are_split_at_commas_outside_quotes(spark):
    expected = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","",""""," c "': ["a,b", "", '"', " c "],
        '"' + 'x""' * 20_000 + '"': ['x"' * 20_000],
    }
    assert apply_to_texts(spark, split_fields, expected) == expected


def test_split_records_preserves_quoted_line_breaks(spark):
    text = '1,"a\nb"\n2,"""\r\n"\n'
    assert apply_to_texts(spark, split_records, [text]) == {
        text: ['1,"a\nb"', '2,"""\r\n"']
    }


def test_trend_labels_at_threshold_boundaries(spark):
    cases = [
        (1000, 1001, "Neutral"),
        (1000, 999, "Neutral"),
        (100, 100.1, "Neutral"),
        (1000, 1002, "Uptrend"),
        (1000, 998, "Downtrend"),
        (0, 5, "Neutral"),
        (5, 0, "Downtrend"),
        (None, 5, "Neutral"),
        (5, math.nan, "Uptrend"),
    ]
    price_pairs = [{"old": old, "new": new} for old, new, _ in cases]
    label = trends.trend_label(trends.percent_change(col("new"), col("old")))
    labels = (
        make_df(spark, price_pairs, build_schema(old=DOUBLE, new=DOUBLE))
        .select(label)
        .collect()
    )
    assert [row[0] for row in labels] == [expected for *_, expected in cases]


def test_fingerprints_depend_on_content_but_not_row_order(spark):
    groups = {
        "base": [(1, None), (2, 3)],
        "reordered": [(2, 3), (1, None)],
        "repeated twice": [(1, None), (2, 3), (2, 3), (2, 3)],
        "null moved": [(None, 1), (2, 3)],
        "values swapped": [(1, 3), (2, None)],
    }
    rows = [
        {"group": group, "x": x, "y": y} for group in groups for x, y in groups[group]
    ]
    df = make_df(spark, rows, build_schema(group=TEXT, x=DOUBLE, y=DOUBLE))
    fingerprints = dict(df.groupBy("group").agg(fingerprint("x", "y")).collect())
    assert fingerprints["base"] == fingerprints["reordered"]
    assert len(set(fingerprints.values())) == len(groups) - 1
