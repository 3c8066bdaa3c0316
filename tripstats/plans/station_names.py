"""Resolve station ids from spelling variants of station names."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, struct, trim, when

from tripstats.operators.trips import explode_trip_ends
from tripstats.plans.inputs import load_raw_trips
from tripstats.sources.tables import read_table
from tripstats.storage.table import StoredTable
from tripstats.storage.workspace import materialize, store_path


def station_name_reconciliation(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Resolve station ids missed by exact-match corrections, and list the names that need manual review.

    Names that differ only in surrounding spaces, case or Unicode composition are grouped. A group resolves to the
    unique id in its corrections or, if it has no corrections, in its trip ends.

    Returns one row per logged name: the group's most frequent spelling (``usual_name``), the ``resolution`` (fix, log,
    ambiguous or unknown), the ``station_id``, and how many of the name's occurrences (``sightings``) that id would fill
    or correct. Writes resolved names to ``station_names`` and the rest to ``station_names_to_review``.
    """
    end_counts = (
        explode_trip_ends(load_raw_trips(spark, data_dir), ["name", "id"])
        .groupBy("name", "id")
        .count()
    )
    occurrences = materialize(end_counts.withColumn("group", _normalize_name("name")))
    fixes = read_table(spark, data_dir, "station_fixes").select(
        _normalize_name("station_name").alias("group"), "station_id"
    )
    fix_id_ranges = fixes.groupBy("group").agg(
        F.min("station_id").alias("least_fix"),
        F.max("station_id").alias("greatest_fix"),
    )
    spellings = occurrences.groupBy("group", "name").agg(
        F.sum("count").alias("count"),
        F.min("id").alias("least_id"),
        F.max("id").alias("greatest_id"),
    )
    groups = spellings.groupBy("group").agg(
        F.min(struct(-col("count"), "name"))["name"].alias("usual_name"),
        F.min("least_id").alias("least_id"),
        F.max("greatest_id").alias("greatest_id"),
    )
    min_id = coalesce("least_fix", "least_id")
    max_id = coalesce("greatest_fix", "greatest_id")
    resolution = when(min_id.isNull(), "unknown").when(min_id < max_id, "ambiguous")
    groups = groups.join(fix_id_ranges, "group", "left").select(
        "group",
        "usual_name",
        resolution.when(col("least_fix").isNotNull(), "fix")
        .otherwise("log")
        .alias("resolution"),
        when(min_id == max_id, min_id).alias("station_id"),
    )

    def count_resolved_ends(condition: Column) -> Column:
        return F.sum(
            when(col("station_id").isNotNull() & condition, col("count")).otherwise(0)
        )

    names = occurrences.join(groups, "group").withColumnRenamed("name", "station_name")
    names = materialize(
        names.groupBy("station_name", "usual_name", "resolution", "station_id").agg(
            F.sum("count").alias("sightings"),
            count_resolved_ends(col("id").isNull()).alias("filled_ends"),
            count_resolved_ends(col("id") != col("station_id")).alias("corrected_ends"),
        )
    )
    lookup = StoredTable(spark, store_path(spark, store_dir, "station_names"))
    lookup.replace(names.select("station_name", "station_id", "resolution").dropna())
    unresolved = names.filter(col("station_id").isNull()).select(
        "station_name", "usual_name", "resolution", "sightings"
    )
    StoredTable(spark, f"{lookup.path}_to_review").replace(unresolved)
    return names


def _normalize_name(column_name: str) -> Column:
    """Trim, lowercase and NFC-normalize a name column.

    Spark has no built-in NFC function, so this uses a UDF and should be applied to deduplicated names.
    """

    def normalize_batch(names: pa.Array) -> pa.Array:
        return pa.array(
            [
                name and unicodedata.normalize("NFC", name.lower())
                for name in names.to_pylist()
            ],
            pa.string(),
        )

    return arrow_udf(normalize_batch, "string")(trim(column_name))
