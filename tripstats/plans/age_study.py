"""Analyse trip duration by age using all rider data sources, accounting for every excluded trip."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tripstats.functions.durations import in_minutes
from tripstats.operators.binning import equal_frequency_breaks, with_bands
from tripstats.operators.joins import attach_summary
from tripstats.operators.moments import mean_of, moments, pooled_moments
from tripstats.operators.trips import MAX_PLAUSIBLE_AGE, with_seconds
from tripstats.plans.demographics import AGE_BANDS, band_anova, band_comparisons
from tripstats.plans.inputs import load_csv_lines, load_raw_trips
from tripstats.sources.csv_lines import LINE_KEY, ParsedLines
from tripstats.sources.signups import SIGNUP_HEADERS, read_signups
from tripstats.sources.tables import read_table
from tripstats.storage.table import rebuild_table
from tripstats.storage.workspace import Scratch, materialize, new_folder_path

_RIDER_COUNTS = ("riders", "recovered_riders", "conflicting_riders")


def age_study_run(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    csv_dir: str | None = None,
    signup_headers: Mapping[str, str] = SIGNUP_HEADERS,
    bands: int = AGE_BANDS,
    confidence: float = 0.95,
) -> DataFrame:
    """Compare trip duration across age bands, after merging the sign-up CSV files with the registrations.

    Rebuilds ``merged_riders`` and its quarantine table, the audit tables ``unregistered_riders`` and
    ``conflicting_riders``, the test results ``age_band_anova`` and ``age_band_tukey``, and the output, ``age_groups``.
    The trip log is scanned once. Sign-ups are read from ``csv_dir`` if given, otherwise from the input CSV lines table.

    Every trip belongs to one ``age_group``: a band, ``unregistered``, ``no_age`` (null or implausible) or ``no_band``
    (the minimum age). Returns one row per group with ``trip_count``, ``riders``, its subsets ``recovered_riders``
    (found only in the sign-up files) and ``conflicting_riders`` (multiple ages), ``mean_minutes``, the number of
    ``differing_bands`` by Tukey's test, and the ``f_stat`` and ``p_value`` of the ANOVA across all bands.
    """
    store_dir = store_dir or new_folder_path(spark, "study")

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return rebuild_table(f"{store_dir}/{name}", df)

    with Scratch():
        signups = _validate_signups(
            load_csv_lines(spark, data_dir, "signup_csv_lines", csv_dir), signup_headers
        )
        write_table("merged_riders_quarantine", signups.broken)
        riders = write_table(
            "merged_riders",
            merge_riders(
                read_table(spark, data_dir, "registrations"), signups.accepted
            ),
        )
        write_table(
            "conflicting_riders",
            riders.filter("distinct_ages > 1").select(
                "user_id", "distinct_ages", "age"
            ),
        )

        usage = with_seconds(load_raw_trips(spark, data_dir)).groupBy("user_id")
        usage = usage.agg(
            count("*").alias("trip_count"), moments("seconds").alias("moments")
        )
        ages = riders.select("user_id", "age", "recovered", "distinct_ages")
        usage = materialize(usage.join(ages, "user_id", "left"))
        write_table(
            "unregistered_riders",
            usage.filter("distinct_ages IS NULL").select("user_id", "trip_count"),
        )

        groups = materialize(_aggregate_by_age_group(usage, bands))
        band_stats = groups.filter(
            "band_no IS NOT NULL AND moments.n > 0"
        ).withColumnRenamed("age_group", "band")
        anova = write_table("age_band_anova", band_anova(band_stats))
        comparisons = write_table(
            "age_band_tukey", band_comparisons(band_stats, confidence)
        )

        significant_pairs = comparisons.filter(col("p_adj") < 1 - confidence)
        significant_pairs = significant_pairs.unpivot(
            [], ["older_band", "younger_band"], "side", "age_group"
        )
        summary = groups.join(
            significant_pairs.groupBy("age_group").count(), "age_group", "left"
        ).select(
            "age_group",
            "trip_count",
            *_RIDER_COUNTS,
            in_minutes(mean_of(col("moments"))).alias("mean_minutes"),
            zeroifnull("count").cast("int").alias("differing_bands"),
        )
        return write_table(
            "age_groups", attach_summary(summary, anova.select("f_stat", "p_value"))
        )


def merge_riders(registrations: DataFrame, signups: DataFrame) -> DataFrame:
    """Return each rider's latest record, nulls included, with a ``distinct_ages`` count and a ``recovered`` flag.

    Records are ordered by year. Within a year, registrations sort first, by id, followed by sign-ups, by file and line.
    ``file_name`` is null for registrations, and ``position`` holds the registration id or line number.
    """
    common_columns = ["user_id", "file_year", "age", "sex"]
    records = registrations.select(
        *common_columns, col("reg_id").alias("position")
    ).unionByName(
        signups.select(*common_columns, "file_name", col("line_no").alias("position")),
        allowMissingColumns=True,
    )
    merged = records.groupBy("user_id").agg(
        F.max(struct("file_year", "file_name", "position", "age", "sex")).alias("last"),
        count_distinct(struct("age")).alias("distinct_ages"),
        bool_and(col("file_name").isNotNull()).alias("recovered"),
    )
    return merged.select("user_id", "last.*", "distinct_ages", "recovered")


def _validate_signups(lines: DataFrame, headers: Mapping[str, str]) -> ParsedLines:
    """Split sign-ups into rows with a rider id and year, and rejected lines with location, text and ``reason``."""
    parsed, malformed = read_signups(lines, headers)
    reason = when(isnull("user_id"), "no rider id").when(
        isnull("file_year"), "no year in the file name"
    )
    signups = materialize(parsed.drop("signup_text").withColumn("reason", reason))
    invalid = lines.join(
        signups.select(*LINE_KEY, "reason").dropna(), list(LINE_KEY)
    ).distinct()
    rejected = malformed.withColumn("reason", lit("broken line")).unionByName(invalid)
    return ParsedLines(signups.filter("reason IS NULL"), rejected)


def _aggregate_by_age_group(usage: DataFrame, bands: int) -> DataFrame:
    """Aggregate per-rider usage by age to compute the bin edges, then roll it up by ``age_group``."""
    moments_agg = pooled_moments(col("moments")).alias("moments")
    plausible_age = when(col("age") <= MAX_PLAUSIBLE_AGE, col("age")).alias("age")
    by_age = usage.groupBy(
        isnull("distinct_ages").alias("unregistered"), plausible_age
    ).agg(
        F.sum("trip_count").alias("weight"),
        count("*").alias("riders"),
        count_if("recovered").alias("recovered_riders"),
        count_if(col("distinct_ages") > 1).alias("conflicting_riders"),
        moments_agg,
    )
    by_age = materialize(by_age)
    banded = with_bands(
        by_age, "age", equal_frequency_breaks(by_age.dropna(subset="age"), "age", bands)
    )
    exclusion_reason = (
        when(col("unregistered"), "unregistered")
        .when(isnull("age"), "no_age")
        .otherwise("no_band")
    )
    return banded.groupBy(
        coalesce("band", exclusion_reason).alias("age_group"), "band_no"
    ).agg(
        F.sum("weight").alias("trip_count"),
        *(F.sum(name).alias(name) for name in _RIDER_COUNTS),
        moments_agg,
    )
