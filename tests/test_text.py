"""Tests for line and CSV parsing, checked against pure Python. Malformed inputs are synthetic."""

import csv
import io
import random
import re

from pyspark.sql import functions as F

from spindrift.functions import text
from spindrift.operators.frames import create_literal_df
from tests.support import tuples

FIELDS = [
    "0",
    "007",
    "-3",
    "+4",
    "12.50",
    "-0.25",
    "2147483648",
    "9" * 400,
    "5.",
    ".5",
    "1e3",
    "0x10",
    "1.2.3",
    "--1",
    "+",
    "7,5",
    "MM",
    "NaN",
    "Infinity",
    "5d",
    "1_0",
    "٣",
    "1\v2",
    "\f",
    "4\xa05",
]


def _parse_numeric_field(field):
    number = float(field) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", field) else None
    is_integer = number is not None and "." not in field and abs(number) < 1e9
    return number, int(field) if is_integer else None


def test_bulk_and_per_field_numeric_parsing_match_python(spark):
    rng = random.Random(0)
    field_lists = [
        [],
        [],
        [],
        *(rng.choices(FIELDS, k=rng.randrange(30)) for _ in range(300)),
    ]

    def make_whitespace(min_length):
        return "".join(rng.choices(" \t\r", k=rng.randint(min_length, 3)))

    lines = [
        make_whitespace(0) + make_whitespace(1).join(fields) + make_whitespace(0)
        for fields in field_lists
    ]
    lines_df = create_literal_df(
        spark, list(enumerate(lines)), "place int, line string"
    )
    line_col = F.col("line")
    parsed_df = lines_df.select(
        "place",
        text.parse_numeric_fields(line_col),
        F.transform(text.split_fields(line_col), text.decimal_number),
        text.has_more_fields_than(line_col, 15),
    )
    for index, bulk_result, per_field_result, exceeds_field_limit in tuples(parsed_df):
        expected = [_parse_numeric_field(field) for field in field_lists[index]]
        assert (
            list(zip(bulk_result["numbers"], bulk_result["wholes"])) == expected
        ), repr(lines[index])
        assert per_field_result == bulk_result["numbers"]
        assert exceeds_field_limit == (len(expected) > 15)


def test_out_of_bounds_field_index_returns_null(spark):
    lines_df = create_literal_df(spark, [("1 2.5",), (None,)], "line string")
    fields = text.parse_numeric_fields(F.col("line"))
    value_cols = [text.number_at(fields, index) for index in (-1, 1, 2)]
    actual = tuples(lines_df.select(text.field_count(fields), *value_cols))
    assert actual == [(2, None, 2.5, None), (0, None, None, None)]


def test_invalid_utf8_nulls_only_the_affected_field(spark):
    lines_df = create_literal_df(spark, [(b"1 \xff\xfe 3",)], "line binary")
    fields = text.parse_numeric_fields(F.col("line").cast("string"))
    assert tuples(lines_df.select(fields.numbers)) == [([1.0, None, 3.0],)]


def test_csv_round_trip(spark):
    rng = random.Random(1)
    tokens = ["a", " ", ",", '"', '""', "\n", "\r\n", "ñ", "\\", "$1"]
    files = []
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        for line_terminator in ("\n", "\r\n"):
            records = [
                ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(4)]
                for _ in range(200)
            ]
            records.append(['very "long",\n' * 50_000, "", "", "last"])
            buffer = io.StringIO()
            csv.writer(
                buffer, quoting=quoting, lineterminator=line_terminator
            ).writerows(records)
            files.append((buffer.getvalue(), records))

    files_df = create_literal_df(
        spark, [(content,) for content, _ in files], "content string"
    )
    parsed_col = F.transform(
        text.split_csv_records(F.col("content")),
        lambda record: F.transform(text.split_csv_fields(record), text.csv_value),
    )
    for (actual,), (_, records) in zip(tuples(files_df.select(parsed_col)), files):
        assert actual == [[field or None for field in record] for record in records]
