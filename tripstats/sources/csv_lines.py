"""Parse typed rows from tables of raw CSV lines: ``file_name``, ``line_no`` (the header is 1) and ``line_text``.

Keying each line by file and line number lets jobs report exact error locations and deduplicate redelivered lines.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_position,
    array_size,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_set,
    count_if,
    get,
    inline,
    lit,
    md5,
    posexplode,
    regexp_replace,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    trim,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructType

from tripstats.functions.dates import ISO_DATE, parse_timestamp
from tripstats.functions.text import (
    parse_csv_fields,
    normalize_field,
    is_blank,
    strict_cast,
)
from tripstats.operators.columns import with_column_evaluated_once
from tripstats.operators.joins import join_lookup
from tripstats.storage.workspace import materialize

LINE_KEY = ("file_name", "line_no")
# Placeholder column name for errors that apply to a whole line.
WHOLE_LINE = "*"

# Candidate types for schema inference, narrowest first, each mapped to the value types it accepts.
_COMPATIBLE_TYPES = {
    "bigint": ("bigint",),
    "double": ("bigint", "double"),
    "date": ("date",),
    "timestamp": ("date", "timestamp"),
}


class ParsedLines(NamedTuple):
    """Deduplicated data lines, split into accepted and malformed. Headers and blank lines are excluded from both."""

    accepted: DataFrame
    broken: DataFrame


def read_by_position(
    lines: DataFrame, schema: StructType, required: Sequence[str] = ()
) -> ParsedLines:
    """Parse files by mapping their fields to the schema's columns by position.

    An unparseable value becomes null. Its row is kept unless the column is ``required``.
    """
    casts = {field.name: strict_cast(field.name, field.dataType) for field in schema}

    def parse(data_lines: DataFrame) -> DataFrame:
        rows = _with_named_fields(_split_fields(data_lines), schema)
        for name in required:
            rows = with_column_evaluated_once(rows, name, casts[name])
        return rows.withColumns(
            {name: expr for name, expr in casts.items() if name not in required}
        )

    is_valid = reduce(
        and_,
        (col(name).isNotNull() for name in required),
        _has_field_count(lit(len(schema))),
    )
    accepted = (
        parse(_deduplicate_data_lines(lines))
        .filter(is_valid)
        .select(*LINE_KEY, *schema.names)
    )
    return ParsedLines(
        accepted, _deduplicate_lines(parse(_filter_data_lines(lines)).filter(~is_valid))
    )


def read_by_header(lines: DataFrame, columns: Mapping[str, str]) -> ParsedLines:
    """Parse each file using its own header. ``columns`` maps output names to header names; values remain strings.

    Columns missing from a file are null. A line is malformed unless its field count matches its file's header.
    """
    headers = _parse_headers(lines).select(
        "file_name",
        size("names").alias("width"),
        *(
            (array_position("names", source) - 1).cast("int").alias(name)
            for name, source in columns.items()
        ),
    )
    is_valid = _has_field_count(col("width"))
    values = [normalize_field(get("fields", name)).alias(name) for name in columns]
    accepted = (
        _split_fields(_with_header(_deduplicate_data_lines(lines), headers))
        .filter(is_valid)
        .select(*LINE_KEY, *values)
    )
    return ParsedLines(
        accepted,
        _deduplicate_lines(
            _split_fields(_with_header(_filter_data_lines(lines), headers)).filter(
                ~is_valid
            )
        ),
    )


def read_by_layout(lines: DataFrame) -> tuple[DataFrame, ParsedLines]:
    """Parse files whose columns aren't known in advance. A layout is a set of column names sorted by code point.

    Returns the layouts (``layout_id``, ``names``) and the parsed lines, with their ``layout_id`` and their ``values``
    ordered to match ``names``. If a header is missing, malformed, or has an empty or duplicate name, the whole file is
    rejected as malformed, including the header.
    """
    names = col("names")
    is_valid_header = ~array_contains(names, "") & (
        size(array_distinct(names)) == size(names)
    )
    sorted_columns = sort_array(
        transform(
            names, lambda name, index: struct(name.alias("name"), index.alias("index"))
        )
    )
    headers = (
        _parse_headers(lines)
        .filter(is_valid_header)
        .select("file_name", sorted_columns["name"], sorted_columns["index"])
    )
    headers = headers.toDF("file_name", "names", "order").withColumn(
        "layout_id", md5(to_json(names))
    )

    def split_with_layout(input_lines: DataFrame) -> DataFrame:
        return _split_fields(_with_header(input_lines, headers.drop("names")))

    is_valid = _has_field_count(array_size("order"))
    values = transform(
        "order", lambda index: normalize_field(col("fields")[index])
    ).alias("values")
    accepted = (
        split_with_layout(_deduplicate_data_lines(lines))
        .filter(is_valid)
        .select(*LINE_KEY, values, "layout_id")
    )
    malformed = split_with_layout(lines.filter(~is_blank("line_text"))).filter(
        col("order").isNull() | (_is_data_line() & ~is_valid)
    )
    return headers.select("layout_id", "names").distinct(), ParsedLines(
        accepted, _deduplicate_lines(malformed)
    )


def find_parse_errors(lines: DataFrame, schema: StructType) -> DataFrame:
    """Report the lines that ``read_by_position`` would reject and the values it would set to null.

    Returns one row per error, with its line key, ``column_name`` and ``raw_value``.
    """

    def build_error(column_name: str, value_column: str) -> Column:
        return struct(
            lit(column_name).alias("column_name"), col(value_column).alias("raw_value")
        )

    is_valid = _has_field_count(lit(len(schema)))
    cast_errors = [
        when(
            is_valid
            & col(name).isNotNull()
            & strict_cast(name, field.dataType).isNull(),
            build_error(name, name),
        )
        for name, field in zip(schema.names, schema)
        if not isinstance(field.dataType, StringType)
    ]
    candidates = array(
        when(~is_valid, build_error(WHOLE_LINE, "line_text")), *cast_errors
    )
    errors = _with_named_fields(
        _split_fields(_filter_data_lines(lines)), schema
    ).select(*LINE_KEY, inline(candidates))
    return errors.filter(col("column_name").isNotNull()).distinct()


def count_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Count each file's ``delivered`` lines, split into duplicates (``repeated``) and ``read_by_position`` outcomes."""
    distinct_lines = _split_fields(lines.groupBy(*LINE_KEY, "line_text").count())
    is_data = _is_data_line()
    is_valid = _has_field_count(lit(len(schema)))
    return distinct_lines.groupBy("file_name").agg(
        F.sum("count").alias("delivered"),
        F.sum(col("count") - 1).alias("repeated"),
        count_if(~is_data).alias("skipped"),
        count_if(is_data & ~is_valid).alias("quarantined"),
        count_if(is_data & is_valid).alias("accepted"),
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Return the ``column_name``, non-null count (``filled``) and ``inferred_type`` per file and ``column_no``.

    The type is the narrowest of bigint, double, date, timestamp and string that fits all values, or ``empty`` if the
    column has no values.
    """
    headers = _parse_headers(lines)
    field_counts = headers.select("file_name", size("names").alias("width"))
    rows = _split_fields(
        _with_header(_deduplicate_data_lines(lines), field_counts)
    ).filter(_has_field_count(col("width")))
    values = rows.select("file_name", posexplode("fields").alias("index", "field"))
    values = values.withColumn("value", normalize_field("field")).filter(
        col("value").isNotNull()
    )
    observed_types = (
        values.groupBy(
            "file_name", "index", _infer_value_type(col("value")).alias("kind")
        )
        .count()
        .groupBy("file_name", "index")
        .agg(F.sum("count").alias("filled"), collect_set("kind").alias("kinds"))
    )
    inferred = when(col("kinds").isNull(), "empty")
    for type_name, value_types in _COMPATIBLE_TYPES.items():
        inferred = inferred.when(
            size(array_except("kinds", lit(list(value_types)))) == 0, type_name
        )
    columns = headers.select(
        "file_name", posexplode("names").alias("index", "column_name")
    )
    return columns.join(observed_types, ["file_name", "index"], "left").select(
        "file_name",
        (col("index") + 1).alias("column_no"),
        "column_name",
        zeroifnull("filled").alias("filled"),
        inferred.otherwise("string").alias("inferred_type"),
    )


def _infer_value_type(value: Column) -> Column:
    return (
        when(value.rlike(r"\A-?[0-9]{1,18}\z"), "bigint")
        .when(value.rlike(r"\A-?[0-9]{1,18}\.[0-9]+\z"), "double")
        .when(parse_timestamp(value, [ISO_DATE]).isNotNull(), "date")
        .when(parse_timestamp(value).isNotNull(), "timestamp")
        .otherwise("string")
    )


def _is_data_line() -> Column:
    return (col("line_no") != 1) & ~is_blank("line_text")


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(_is_data_line())


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines. Lines with the same key are identical, so also comparing the text is safe and avoids a sort."""
    return lines.select(*LINE_KEY, "line_text").distinct()


def _deduplicate_data_lines(lines: DataFrame) -> DataFrame:
    """Return the distinct data lines. For batch input, the text is shuffled only if there are duplicate keys."""
    data_lines = _filter_data_lines(lines).select(*LINE_KEY, "line_text")
    return (
        _deduplicate_lines(data_lines)
        if lines.isStreaming or _has_duplicate_keys(lines)
        else data_lines
    )


def _has_duplicate_keys(lines: DataFrame) -> bool:
    """Return whether any line key occurs more than once.

    Each line sets one bit in a bitmap of 64 line numbers, so duplicates leave fewer set bits than rows.
    """
    bit = F.expr("shiftleft(1L, int(line_no & 63))")
    buckets = lines.groupBy("file_name", shiftright("line_no", 6))
    counts = buckets.agg(
        F.count("*").alias("lines"), zeroifnull(bit_count(bit_or(bit))).alias("places")
    )
    return not counts.filter("lines > places").isEmpty()


def _split_fields(lines: DataFrame) -> DataFrame:
    return with_column_evaluated_once(lines, "fields", parse_csv_fields("line_text"))


def _has_field_count(count: Column) -> Column:
    return coalesce(array_size("fields") == count, lit(False))


def _with_named_fields(lines: DataFrame, schema: StructType) -> DataFrame:
    return lines.withColumns(
        {
            name: normalize_field(get("fields", index))
            for index, name in enumerate(schema.names)
        }
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return the column ``names`` of each file with a well-formed header, stripping any byte-order mark."""
    names = transform(
        parse_csv_fields(regexp_replace("line_text", r"\A\uFEFF", "")),
        lambda name: trim(name),
    )
    headers = _deduplicate_lines(
        lines.filter((col("line_no") == 1) & ~is_blank("line_text"))
    )
    return materialize(headers.select("file_name", names.alias("names"))).dropna()


def _with_header(lines: DataFrame, headers: DataFrame) -> DataFrame:
    return join_lookup(lines, headers, ["file_name"], spread_by=["line_no"])
