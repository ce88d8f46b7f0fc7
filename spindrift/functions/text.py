"""Expressions for parsing whitespace-delimited lines and CSV content in string columns."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Only runs of spaces, tabs or carriage returns delimit fields; other whitespace does not.
_BLANK, _PRINTED = r"[ \t\r]", r"[^ \t\r]"
_OTHER_WHITE_SPACE = r"[\n\v\f]"
# A plain decimal number: optional sign, digits and an optional fractional part.
_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
_SMALL_INTEGER_PATTERN = r"\A[+-]?0*[0-9]{1,9}\z"

# A field is quoted only if it starts with a quote; embedded quotes are escaped by doubling.
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_CSV_RECORD_PATTERN = rf"({_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+)(?:\r?\n|\z)"


def split_fields(line: Column) -> Column:
    """Split a line into its whitespace-delimited fields."""
    return F.array_remove(F.split(line, f"{_BLANK}+"), "")


def get_first_field(line: Column) -> Column:
    """Return the first field of a line, or '' for a blank line."""
    return F.regexp_extract(line, f"{_PRINTED}+", 0)


def has_more_fields_than(line: Column, count: int) -> Column:
    """Check whether the line has more than count fields. Cheaper than splitting it."""
    return line.rlike(rf"\A(?:{_BLANK}*+{_PRINTED}++){{{count + 1}}}")


def parse_numeric_fields(line: Column) -> Column:
    """Parse a line's fields as numbers, for use with field_count, number_at and integer_at.

    Station data has only a few thousand distinct values, so parsing each once per Arrow batch is
    several times faster than split_fields followed by decimal_number on every field. The speedup
    outweighs Python worker startup costs in a bulk load, but not in a small micro-batch.
    """

    # Nested functions are serialized by value, so executors need PyArrow but not this package.
    def parse_batch(lines: pa.Array) -> pa.Array:
        text = pc.ascii_trim_whitespace(
            pc.replace_substring_regex(lines, _OTHER_WHITE_SPACE, "?")
        )
        fields = pc.ascii_split_whitespace(pc.if_else(pc.equal(text, ""), None, text))
        encoded = fields.values.dictionary_encode()

        def parse_as(pattern: str, data_type: pa.DataType) -> pa.Array:
            distinct = encoded.dictionary
            parseable = pc.if_else(
                pc.match_substring_regex(distinct, pattern), distinct, None
            )
            values = parseable.cast(pa.float64()).cast(data_type).take(encoded.indices)
            return pa.ListArray.from_arrays(fields.offsets, values)

        parsed_arrays = [
            parse_as(_DECIMAL_PATTERN, pa.float64()),
            parse_as(_SMALL_INTEGER_PATTERN, pa.int32()),
        ]
        return pa.StructArray.from_arrays(parsed_arrays, ["numbers", "wholes"])

    return F.arrow_udf(parse_batch, "numbers array<double>, wholes array<int>")(line)


def field_count(fields: Column) -> Column:
    """Count the fields in a parse_numeric_fields result, including unparseable ones."""
    return F.size(fields.numbers)


def number_at(fields: Column, index: Column | int) -> Column:
    """Return the parse_numeric_fields value at a zero-based index; null if missing or invalid."""
    return F.get(fields.numbers, index)


def integer_at(fields: Column, index: Column | int) -> Column:
    """Like number_at, but for integers of up to nine digits written without a decimal point."""
    return F.get(fields.wholes, index)


def decimal_number(text: Column) -> Column:
    """Parse text as a double, or return null if it is not a plain decimal number."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text).try_cast("double")


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse optionally signed digits as the given integer type; null if invalid or out of range."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text).try_cast(data_type)


def index_of(header: Column, name: Column | str) -> Column:
    """Return a name's zero-based index in a header array, or -1 (matches no field) if absent."""
    return (F.array_position(header, name) - 1).cast("int")


def split_csv_records(text: Column) -> Column:
    """Split CSV text into non-empty records. Quoted fields may span lines."""
    return F.array_remove(F.regexp_extract_all(text, F.lit(_CSV_RECORD_PATTERN), 1), "")


def split_csv_fields(record: Column) -> Column:
    """Split a CSV record into fields, preserving quotes."""
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )


def csv_value(field: Column) -> Column:
    """Unquote and unescape a CSV field. Empty fields, quoted or not, become null."""
    unquoted = F.regexp_replace(field, r'\A"((?:[^"]++|"")*+)"', "$1")
    unescaped = F.replace(unquoted, F.lit('""'), F.lit('"'))
    return F.when(
        ~field.isin("", '""'), F.when(field.startswith('"'), unescaped).otherwise(field)
    )
