"""Persistent distance cache that lets later jobs avoid re-parsing responses and repeating lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType

from tripstats.operators.merge import insert_new, upsert_latest
from tripstats.operators.resolver import KEYS_PER_WRITE, Resolver, resolve_into
from tripstats.operators.trips import COORDINATES
from tripstats.sources.routes import (
    RESPONSE_ORDER,
    parse_responses,
    filter_valid_responses,
)
from tripstats.storage.table import StoredTable, conform_to_schema
from tripstats.storage.workspace import Scratch, materialize

# Distance sources: the routing service, or a caller-supplied resolver.
ROAD, RESOLVED = "road", "resolved"
_SCHEMA = (
    "origin_lat double, origin_lon double, dest_lat double, dest_lon double, "
    "metres bigint, response_id bigint, fetched_at timestamp_ntz, resolved_metres double, source string"
)


class DistanceTable:
    """Table of distances, keyed by exact origin and destination coordinates.

    Resolver results have no fetch timestamp, so any valid routing response takes precedence, regardless of write order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path, StructType.fromDDL(_SCHEMA))

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> "DistanceTable":
        """Open a table written by an earlier job. Raise if it is missing, so a wrong path isn't read as empty."""
        distances = cls(spark, path)
        if not distances._table.exists():
            raise FileNotFoundError(f"no finished distance table at {path}")
        return distances

    def load(self, responses: DataFrame) -> None:
        """Upsert the latest valid response per coordinate pair, and write invalid ones to ``<path>_quarantine``."""
        is_invalid = col("problem").isNotNull()
        quarantine = StoredTable(self._table.spark, f"{self._table.path}_quarantine")
        with Scratch():
            # Parse the responses once for both tables, keeping the raw body only for quarantined rows.
            parsed = materialize(
                parse_responses(responses).withColumn(
                    "body", when(is_invalid, col("body"))
                )
            )
            insert_new(
                quarantine, parsed.filter(is_invalid).distinct(), ["response_id"]
            )
            valid = conform_to_schema(
                filter_valid_responses(parsed).withColumn("source", lit(ROAD)),
                self._table.schema,
            )
            upsert_latest(self._table, valid, COORDINATES, RESPONSE_ORDER)

    def complete(
        self, trips: DataFrame, resolver: Resolver, keys_per_write: int = KEYS_PER_WRITE
    ) -> None:
        """Backfill the trips' distinct missing coordinate pairs by calling ``resolver`` (see ``resolve_once``)."""
        metadata = {"source": lit(RESOLVED)}
        resolve_into(
            self._table,
            trips.select(*COORDINATES),
            resolver,
            "resolved_metres",
            keys_per_write,
            metadata,
        )

    def read(self) -> DataFrame:
        """Return every coordinate pair with its ``metres`` as a double and its ``source``."""
        metres = coalesce("metres", "resolved_metres")
        source = coalesce("source", lit(ROAD))
        return self._table.read().select(
            *COORDINATES, metres.alias("metres"), source.alias("source")
        )

    def read_roads(self) -> DataFrame:
        """Return the routing service's pairs, with integer ``metres``, ``response_id`` and ``fetched_at``."""
        return (
            self._table.read().dropna(subset="metres").drop("resolved_metres", "source")
        )
