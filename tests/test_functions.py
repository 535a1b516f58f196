import csv
import io
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, transform

from hemoline.functions.bands import Bands, map_to_group
from hemoline.functions.dates import clock_text, day_text, month_end, months_since_epoch
from hemoline.functions.numbers import format_percent
from hemoline.functions.text import split_csv_line, csv_value
from hemoline.rules import AGE_BANDS, FREQUENCY_BANDS
from tests.support import day, make_df


def evaluate(spark, dtype, values, column_fn):
    df = make_df(spark, f"place int, value {dtype}", enumerate(values))
    return [
        row[1] for row in sorted(df.select("place", column_fn(col("value"))).collect())
    ]


def test_age_and_frequency_band_boundaries(spark):
    age_labels = evaluate(spark, "int", [17, 18, 24, 25, 65, 66, None], AGE_BANDS.label)
    assert age_labels == [None, "17-24", "17-24", "25-29", "60-65", None, None]
    frequency_labels = evaluate(
        spark, "bigint", [0, 1, 6, 7, 10**12], FREQUENCY_BANDS.label
    )
    assert frequency_labels == [
        None,
        "New Donor",
        "4-7 Donations",
        "8+ Donations",
        "8+ Donations",
    ]


@pytest.mark.parametrize(
    "edges, labels, closed",
    [((1, 2), "ab", "left"), ((2, 2), "a", "left"), ((1, 2), "a", "both")],
)
def test_invalid_bands_are_rejected(edges, labels, closed):
    with pytest.raises(ValueError):
        Bands(edges, tuple(labels), closed)


def test_null_and_unmapped_values_use_default_group(spark):
    values = ["a", "b", None]
    groups = evaluate(
        spark, "string", values, lambda v: map_to_group(v, {"in": ["a"]}, "out")
    )
    assert groups == ["in", "out", "out"]


@pytest.mark.parametrize("decimals", [0, 1, 2])
def test_format_percent_matches_python_formatting(spark, decimals):
    numerators = list(range(-50, 4000)) + [10**9]
    denominator = lit(4000)
    formatted = evaluate(
        spark, "bigint", numerators, lambda v: format_percent(v, denominator, decimals)
    )
    assert formatted == [
        f"{numerator / 4000 * 100:.{decimals}f}" for numerator in numerators
    ]


def test_months_since_epoch_converts_to_month_end(spark):
    dates = map(day, ["1969-12-01", "2024-02-10", "2023-02-28"])
    month_ends = evaluate(
        spark, "date", dates, lambda v: month_end(months_since_epoch(v))
    )
    assert month_ends == [day("1969-12-31"), day("2024-02-29"), day("2023-02-28")]


def test_timestamp_ntz_formatting_is_unaffected_by_dst_gap(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    dst_gap_times = [datetime(2024, 3, 10, 2, 30)]
    assert evaluate(session, "timestamp_ntz", dst_gap_times, clock_text) == ["02:30"]
    assert evaluate(session, "timestamp_ntz", dst_gap_times, day_text) == ["2024-03-10"]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('ab ,"é\\', max_size=5), min_size=1, max_size=4), min_size=30
    )
)
def test_csv_lines_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = buffer.getvalue().splitlines()
    parsed = evaluate(
        spark, "string", lines, lambda v: transform(split_csv_line(v), csv_value)
    )
    assert parsed == [[field or None for field in record] for record in records]


def test_long_quoted_field_is_parsed_without_truncation(spark):
    field = 'say "hello", ' * 20_000
    line = '1,"' + field.replace('"', '""') + '"'
    parsed = evaluate(
        spark, "string", [line], lambda v: transform(split_csv_line(v), csv_value)
    )
    assert parsed == [["1", field]]
