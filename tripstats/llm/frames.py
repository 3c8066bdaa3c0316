"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    col,
    length,
    lit,
    shiftright,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tripstats.functions import ColumnOrName, as_column
from tripstats.operators.ranking import with_row_number_by_block
from tripstats.session import get_target_parallelism


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone the session with config overrides that don't affect the caller's other queries."""
    new_session = spark.newSession()
    for name, value in (
        spark.conf.getAll | dict(overrides)
    ).items() - new_session.conf.getAll.items():
        new_session.conf.set(name, value)
    return new_session


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind a DataFrame so that it executes in another session of the same application."""
    view_name = f"moved_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def alias_input_columns(df: DataFrame, /, **working_columns: ColumnOrName) -> DataFrame:
    """Append the working columns and alias the input columns by position to avoid name collisions in later steps."""
    aliases = [f"_input_{i}" for i in range(len(df.columns))]
    return df.select("*", *working_columns.values()).toDF(*aliases, *working_columns)


def restore_input_columns(
    rows: DataFrame, original: DataFrame, /, **results: ColumnOrName
) -> DataFrame:
    """Undo ``alias_input_columns`` and append the results, replacing in place any same-named ``original`` column."""
    result_columns = {
        name.lower(): as_column(value).alias(name) for name, value in results.items()
    }
    restored_columns = [
        result_columns.pop(name.lower(), col(f"_input_{i}").alias(name))
        for i, name in enumerate(original.columns)
    ]
    return rows.select(*restored_columns, *result_columns.values())


def remove_spans(text: ColumnOrName, spans: Column) -> Column:
    """Remove sorted, non-overlapping byte spans (``start`` to ``end``) from binary text and return a string."""
    starts = array_prepend(spans.getField("end"), 0)

    def concat_remaining(text_bytes: Column) -> Column:
        ends = array_append(spans.getField("start"), length(text_bytes))
        segments = zip_with(
            starts,
            ends,
            lambda start, end: substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )
        return when(text_bytes.isNotNull(), array_join(segments, ""))

    # Bind the text to a lambda variable so it is copied out of the row once rather than once per span.
    return transform(array(text), concat_remaining)[0]


def with_row_number_by_hash(
    df: DataFrame, partition_by: Sequence[str], id_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive zero-based row numbers per group, ordered by a deterministic hash of ``id_cols``."""
    sort_hash = xxhash64(lit(output_col), *id_cols)
    block_bits = get_target_parallelism(df.sparkSession).bit_length()
    return with_row_number_by_block(
        df.withColumn("block", shiftright(sort_hash, 64 - block_bits)),
        partition_by,
        [sort_hash, *id_cols],
        output_col,
    )


def join_per_document(
    docs: DataFrame, metadata: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join documents to a narrow table with one row per document, using null-safe equality.

    The table grows with the corpus, so it is never broadcast. It is the build side of a shuffle hash join, which avoids
    sorting the texts.
    """
    key_aliases = {key: f"_their_{key}" for key in join_keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return docs.join(
        metadata.withColumnsRenamed(key_aliases).hint("shuffle_hash"),
        join_conditions,
        how,
    ).drop(*key_aliases.values())
