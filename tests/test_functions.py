import csv
import datetime as dt
import io
import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snapshot_lake.functions import classes, dates, keys, numbers, text
from tests.support import utc

# Every evaluation runs a Spark job, so each example is a whole column of values.
few_large_examples = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


def column_strategy(elements):
    return st.lists(elements, min_size=40, max_size=80)


def evaluate(spark, column_fn, values, data_type=pa.string()):
    df = spark.createDataFrame(pa.table({"value": pa.array(list(values), data_type)}))
    return df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()


def assert_maps(spark, column_fn, expected, data_type=pa.string()):
    assert (
        dict(zip(expected, evaluate(spark, column_fn, expected, data_type))) == expected
    )


def test_decimal_comma(spark):
    valid = {"2,758": 2.758, "100,000": 100.0, "0.125": 0.125, "-1": -1.0, "+3,5": 3.5}
    invalid = [
        "",
        "1.234,5",
        "abc",
        "1,5d",
        "1e2",
        " 1",
        "1\n",
        ",5",
        "5,",
        "NaN",
        "٣",
        None,
    ]
    assert_maps(spark, numbers.decimal_comma, valid | dict.fromkeys(invalid))


def test_grouped_integer(spark):
    valid = {
        "4.394.835.131": 4394835131,
        "-1.000": -1000,
        "1.5": 15,
        " 12.000 ": 12000,
        "+007": 7,
    }
    invalid = [
        "",
        ".",
        "1,5",
        "1e3",
        "12 500",
        "\t5",
        "5\n",
        "5L",
        "9.223.372.036.854.775.808",
        None,
    ]
    assert_maps(spark, numbers.grouped_integer, valid | dict.fromkeys(invalid))


@few_large_examples
@given(column_strategy(st.integers(-(2**63), 2**63 - 1)))
def test_grouped_integer_round_trip(spark, values):
    assert (
        evaluate(
            spark,
            numbers.grouped_integer,
            [f"{value:,}".replace(",", ".") for value in values],
        )
        == values
    )


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        (
            "prefix",
            {
                "PNA N1": "PN",
                "PNB": "PN",
                "PNC N1": "PN",
                "ONX": "ON",
                "UNT\tN2": "UNT",
            },
        ),
        (
            "token",
            {
                "PNA N1": "PNA",
                "PNB": "PNB",
                "PNC N1": None,
                "ONX": None,
                "UNT\tN2": "UNT",
            },
        ),
    ],
)
def test_parse_share_class(spark, mode, expected):
    invalid = dict.fromkeys(["DRN", "on", " ON", "", None])
    assert_maps(
        spark,
        lambda column: classes.parse_share_class(column, mode),
        expected | invalid,
    )


def test_parse_share_class_rejects_unknown_mode(spark):
    with pytest.raises(ValueError, match="class mode"):
        classes.parse_share_class(F.lit("ON"), "fuzzy")


def test_parse_partition_date(spark):
    valid = {"20250725": dt.date(2025, 7, 25), "20240229": dt.date(2024, 2, 29)}
    invalid = [
        "20250229",
        "20251307",
        "2025072",
        "202507250",
        "00000101",
        "2025-7-5",
        "2025072 ",
        "20250725\n",
        None,
    ]
    assert_maps(spark, dates.parse_partition_date, valid | dict.fromkeys(invalid))


def test_days_since_counts_calendar_days_in_utc(spark):
    as_of = dt.date(2025, 7, 31)
    session_ages = {"20250725": 6, "20250801": -1, "20250230": None}
    assert_maps(
        spark, lambda column: dates.days_since_session(column, as_of), session_ages
    )
    upload_ages = {
        utc("2025-07-31 00:00"): 0,
        utc("2025-07-30 23:59:59.999999"): 1,
        utc("1969-12-31 23:59:59.5"): 20_301,
    }
    assert_maps(
        spark,
        lambda column: dates.days_since_timestamp(column, as_of),
        upload_ages,
        pa.timestamp("us", "UTC"),
    )


def test_builds_and_parses_snapshot_key(spark):
    key = "raw/dt_particao=20250725/I_X_2025-07-25.parquet"
    assert evaluate(
        spark,
        lambda index: keys.snapshot_key(index, F.lit(dt.date(2025, 7, 25))),
        ["I_X"],
    ) == [key]
    assert_maps(
        spark,
        keys.index_from_file_name,
        {"I_X_2025-07-25.parquet": "I_X", "part-0.parquet": None},
    )
    assert_maps(spark, keys.folder_of, {key: "raw/dt_particao=20250725/", "alone": ""})


def test_partition_from_path_uses_last_valid_segment(spark):
    expected = {
        "raw/dt_particao=1/x/dt_particao=2/f": "2",
        "dt_particao=3/dt_particao=x/f": "3",
        "raw/old_dt_particao=4/f": None,
        "raw/dt_particao=5": None,
    }
    assert_maps(spark, keys.partition_from_path, expected)


@pytest.mark.parametrize(
    "charset", ["utf-8", "cp1252", "latin-1", "iso8859-15", "ascii"]
)
def test_try_decode_matches_python(spark, charset):
    def decode(content):
        try:
            return content.decode(charset)
        except UnicodeDecodeError:
            return None

    contents = [bytes([65, byte]) for byte in range(256)]
    contents += [
        "\ufeffAção €😀".encode(),
        "é".encode()[:1],
        b"\xed\xa0\x80",
        b"\xc0\xaf",
        b"\xf4\x90\x80\x80",
    ]
    decoded = evaluate(
        spark, lambda column: text.try_decode(column, charset), contents, pa.binary()
    )
    assert decoded == [decode(content) for content in contents]


def test_try_decode_rejects_unsupported_multibyte_charset(spark):
    with pytest.raises(ValueError, match="Unsupported"):
        text.try_decode(F.lit(b"x"), "shift_jis")


@few_large_examples
@given(column_strategy(st.text("a\r\n\x85\x0c", min_size=1, max_size=8)))
def test_lines_split_only_on_cr_and_lf(spark, texts):
    expected = [
        [line.decode() for line in value.encode().splitlines()] for value in texts
    ]
    assert (
        evaluate(
            spark,
            lambda column: F.split(text.normalize_line_endings(column), "\n"),
            texts,
        )
        == expected
    )
    trimmed = evaluate(
        spark,
        lambda column: text.drop_lines(text.normalize_line_endings(column), 1, 1),
        texts,
    )
    assert trimmed == ["\n".join(lines[1:-1]) for lines in expected]


@few_large_examples
@given(
    column_strategy(st.lists(st.text('a;" \\', max_size=4), min_size=2, max_size=6)),
    st.booleans(),
)
def test_csv_fields_round_trip(spark, records, quote_all):
    def format_line(fields):
        buffer = io.StringIO()
        quoting = csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
        csv.writer(buffer, delimiter=";", lineterminator="", quoting=quoting).writerow(
            fields
        )
        return buffer.getvalue()

    def parse_line(line):
        return F.transform(
            text.split_fields(line, ";"), lambda field: text.parse_field(field)
        )

    parsed = evaluate(spark, parse_line, map(format_line, records))
    assert [fields[: len(record)] for fields, record in zip(parsed, records)] == [
        [field or None for field in record] for record in records
    ]


def test_long_quoted_field_is_not_truncated(spark):
    line = 'A;"' + 'x"";' * 100_000 + '";B'
    second_field = evaluate(
        spark,
        lambda column: text.parse_field(text.split_fields(column, ";")[1]),
        [line],
    )
    assert second_field == ['x";' * 100_000]
