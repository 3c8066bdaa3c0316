"""Merge multiline CSV records (quoted values containing line breaks) without reading each file in a single task.

Spark's ``multiLine`` option reads each file in one task, because it can't tell whether a split starts inside a quoted
value. However, each line can be classified independently by whether it could open, close or continue such a value. The
few lines that could both open and close one, such as a lone quote, toggle the quote state, so they are resolved by
their parity since the last unambiguous line.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    inline,
    isnull,
    lag,
    last,
    lit,
    ltrim,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from tripstats.functions.text import (
    closes_csv_value,
    continues_csv_value,
    opens_csv_value,
)
from tripstats.numerics.quoted_lines import join_batches
from tripstats.operators.joins import join_lookup
from tripstats.sources.csv_lines import LINE_KEY
from tripstats.storage.workspace import Scratch, materialize

MAX_RECORD_LINES = 1000
BLOCK_LINES = 2**20
_BLOCK_KEY = ["file_name", "block"]


def merge_multiline_records(
    lines: DataFrame, max_lines: int = MAX_RECORD_LINES, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Merge each record's lines into one row, joined with line feeds and keyed by its first line number.

    If a quote is not closed within ``max_lines``, nothing is merged: its line remains malformed and the following lines
    are treated as separate records. Within a record, null lines are treated as empty and duplicate lines are dropped.
    If any line of a record is missing, the rest are left unmerged.

    Record spans are derived from the keys of lines containing quotes, and each task sorts at most ``block_lines`` of
    them. Only the text of multiline records is grouped. If there are none, the lines are returned unchanged.
    """
    lines = lines.select(*LINE_KEY, "line_text")
    span_length = col("last") - col("first") + 1
    with Scratch() as scratch:
        spans = _find_multiline_spans(
            materialize(_find_boundary_lines(lines, block_lines))
        ).filter(span_length <= max_lines)
        span_lookup = materialize(
            spans.withColumn("line_no", explode(sequence("first", "last")))
        )
        if span_lookup.isEmpty():
            return lines
        tagged_lines = scratch.keep(
            join_lookup(
                lines, span_lookup, LINE_KEY, spread_by=LINE_KEY, measure_on=span_lookup
            )
        )

    parts = sort_array(collect_set(struct("line_no", "line_text"))).alias("parts")
    records = (
        tagged_lines.dropna(subset="first")
        .groupBy("file_name", "first", "last")
        .agg(parts)
    )
    merged = struct(
        col("first").alias("line_no"),
        array_join("parts.line_text", "\n", "").alias("line_text"),
    )
    rows = when(size("parts") == span_length, array(merged)).otherwise(col("parts"))
    return (
        tagged_lines.filter(isnull("first"))
        .select(*lines.columns)
        .union(records.select("file_name", inline(rows)))
    )


def merge_records_within_splits(scan: DataFrame) -> DataFrame:
    """Merge the multiline records that each task can resolve locally, without a shuffle.

    ``scan`` must contain ``file_name``, ``split``, ``serial`` and ``line_text``, with rows still in read order. A record
    keeps the serial of its first line and stores its line count in ``lines``. Lines whose record depends on another
    split or batch are flagged ``pending``. ``merge_multiline_records`` needs only those to find the remaining records.
    """
    scan = scan.select(
        "file_name", "split", "serial", "line_text", _is_boundary_line().alias("mark")
    )
    scan = scan.withColumns(
        {name: col("mark") & condition for name, condition in _quote_flags().items()}
    )
    schema = "file_name string, split long, serial long, line_text string, lines int, pending boolean"
    return scan.mapInArrow(partial(join_batches, max_lines=MAX_RECORD_LINES), schema)


def _is_boundary_line() -> Column:
    """Return a predicate for lines that can't lie entirely inside a quoted value."""
    return col("line_text").contains('"') & ~continues_csv_value("line_text")


def _quote_flags() -> dict[str, Column]:
    # A header may start with a byte-order mark.
    return {
        "opens": opens_csv_value(ltrim("line_text", lit("\ufeff"))),
        "closes": closes_csv_value("line_text"),
    }


def _find_boundary_lines(lines: DataFrame, block_lines: int) -> DataFrame:
    """Return the key and block of each boundary line, and whether it ``opens`` or ``closes`` a quoted value."""
    block = expr(f"line_no DIV {block_lines:d}")
    return (
        lines.filter(_is_boundary_line())
        .withColumns({"block": block, **_quote_flags()})
        .drop("line_text")
        .distinct()
    )


def _find_multiline_spans(boundaries: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` line numbers of each multiline record."""
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("line_no")
    boundaries = boundaries.withColumn(
        "flip", (col("opens") & col("closes")).cast("int")
    )
    boundaries = boundaries.withColumn(
        "settled", when(col("flip") == 0, col("opens").cast("int"))
    )
    boundaries = _with_cumulative_quote_state(boundaries, block_window).withColumn(
        "first", lag("line_no").over(block_window)
    )

    # Reduce each block to one transition that, like a single line, either sets or toggles the quote state.
    file_window = Window.partitionBy("file_name").orderBy("block")
    blocks = boundaries.groupBy(*_BLOCK_KEY).agg(
        F.max(struct("line_no", "flip", "settled")).alias("end")
    )
    blocks = _with_cumulative_quote_state(
        blocks.select(*_BLOCK_KEY, "end.*"), file_window
    ).select(
        *_BLOCK_KEY,
        lag(_quote_state(lit(0)), default=0).over(file_window).alias("start_state"),
        lag("line_no").over(file_window).alias("earlier_mark"),
    )
    boundaries = boundaries.join(blocks.hint("merge"), _BLOCK_KEY)
    was_open = (
        coalesce(
            lag(_quote_state(col("start_state"))).over(block_window), "start_state"
        )
        == 1
    )
    closing_lines = boundaries.withColumn("was_open", was_open).filter(
        "was_open AND closes"
    )
    return closing_lines.select(
        "file_name",
        coalesce("first", "earlier_mark").alias("first"),
        col("line_no").alias("last"),
    )


def _with_cumulative_quote_state(
    transitions: DataFrame, window: WindowSpec
) -> DataFrame:
    """Replace ``flip`` and ``settled`` with the cumulative effect of all transitions through the current row."""
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    transitions = transitions.withColumn("flip", bit_xor("flip").over(running_window))
    base_state = last(col("settled").bitwiseXOR(col("flip")), ignorenulls=True).over(
        running_window
    )
    return transitions.withColumn("settled", base_state.bitwiseXOR(col("flip")))


def _quote_state(start_state: Column) -> Column:
    """Return 1 if a quoted value is open after a row from ``_with_cumulative_quote_state``, and 0 otherwise."""
    return coalesce("settled", start_state.bitwiseXOR(col("flip")))
