"""Strict parsing of CSV lines, JSON documents and typed values stored in string columns.

Spark's built-in readers tolerate an unclosed quote or a truncated document and return a partial result. Ingestion jobs
need to distinguish malformed input from valid input, so these expressions return null for it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    transform,
    trim,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from tripstats.functions import ColumnOrName, as_column
from tripstats.functions.dates import ISO_DATE, parse_timestamp

# Field values that represent a missing value.
NULL_MARKERS = ("", "NA")

# A CSV field is either quoted with inner quotes doubled, or contains no quotes or commas. Possessive quantifiers keep
# matching linear and avoid stack overflows on long fields.
_CSV_FIELD = '"(?:[^"]++|"")*+"|[^",]*+'
_QUOTED_TEXT = '(?:[^"]++|"")*+'
_UNTERMINATED_CSV_RECORD = f'(?:(?:{_CSV_FIELD}),)*+"{_QUOTED_TEXT}'
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"
_SCIENTIFIC_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def is_blank(line: ColumnOrName) -> Column:
    """Return whether a line is null, empty or all spaces."""
    return coalesce(trim(line) == "", lit(True))


def parse_csv_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed."""
    line = as_column(line)
    is_well_formed = line.rlike(rf"\A(?:{_CSV_FIELD})(?:,(?:{_CSV_FIELD}))*+\z")
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_CSV_FIELD}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        is_well_formed, transform(fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def opens_csv_value(line: ColumnOrName) -> Column:
    """Return whether the line can start a record and end inside a quoted value."""
    return as_column(line).rlike(rf"\A{_UNTERMINATED_CSV_RECORD}\z")


def continues_csv_value(line: ColumnOrName) -> Column:
    """Return whether the line can start inside a quoted value and end inside the same or another one."""
    return as_column(line).rlike(
        rf'\A{_QUOTED_TEXT}(?:",{_UNTERMINATED_CSV_RECORD})?\z'
    )


def closes_csv_value(line: ColumnOrName) -> Column:
    """Return whether the line can start inside a quoted value and end the record."""
    return as_column(line).rlike(rf'\A{_QUOTED_TEXT}"(?:,(?:{_CSV_FIELD}))*+\z')


def normalize_field(field: ColumnOrName) -> Column:
    """Trim spaces from a field and convert null markers to null."""
    trimmed = trim(field)
    return when(~trimmed.isin(*NULL_MARKERS), trimmed)


def strict_cast(
    text: ColumnOrName, data_type: DataType, exponents: bool = False
) -> Column:
    """Cast text to ``data_type``, returning null unless the entire string is a valid literal of that type.

    A plain cast would also accept ``NaN`` or ``1d`` as a number, and a bare year as a timestamp. Fractional types
    accept scientific notation such as ``5.0E-4`` only when ``exponents`` is set.
    """
    text = as_column(text)
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, FractionalType):
        return when(
            text.rlike(_SCIENTIFIC_PATTERN if exponents else _DECIMAL_PATTERN),
            text.try_cast(data_type),
        )
    if isinstance(data_type, TimestampNTZType):
        return parse_timestamp(text)
    if isinstance(data_type, DateType):
        return parse_timestamp(text, [ISO_DATE]).cast(data_type)
    raise TypeError(f"no text form is defined for {data_type.simpleString()}")


def parse_json(text: ColumnOrName, schema: str) -> Column:
    """Parse JSON text, returning null unless the entire text is well formed and matches the schema.

    ``from_json`` ignores trailing content after the first value. To reject it, the text is parsed both as an object
    field and as the content of an array: no trailing content is valid in both contexts.
    """

    def parse_wrapped(prefix: str, suffix: str, fields_ddl: str) -> Column:
        envelope = concat(
            lit(f'{{"document":{prefix}'), text, lit(f'{suffix},"complete":true}}')
        )
        parsed = from_json(
            envelope,
            f"{fields_ddl}complete boolean, broken string",
            _STRICT_JSON_OPTIONS,
        )
        return get(
            F.filter(
                array(parsed),
                lambda result: result["complete"] & result["broken"].isNull(),
            ),
            0,
        )

    return when(
        parse_wrapped("[", "]", "").isNotNull(),
        parse_wrapped("", "", f"document {schema}, ")["document"],
    )


def parse_json_parts(text: ColumnOrName, schema: str) -> Column:
    """Like ``parse_json``, for a schema whose string fields hold nested JSON to be parsed by ``parse_json_struct``.

    Spark returns an object's raw JSON and a string's content in the same form. Escaped quotes inside strings are
    therefore replaced, so that a string can't be mistaken for an object with fields.
    """
    text = as_column(text)
    sanitized = regexp_replace(text, r'\\"|\\u0022|(\\\\)', "$1?")
    return parse_json(when(text.contains("\\"), sanitized).otherwise(text), schema)


def parse_json_struct(part: Column, schema: str) -> Column:
    """Parse a part from ``parse_json_parts`` into a struct. Missing fields and type mismatches become null."""
    return from_json(part, schema, _STRICT_JSON_OPTIONS)


def extract_file_year(file_name: ColumnOrName) -> Column:
    """Return the first four consecutive digits in a file name as an integer, or null if there are none."""
    return regexp_substr(file_name, lit("[0-9]{4}")).cast("int")
