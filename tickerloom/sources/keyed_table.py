"""Merge-on-read Parquet tables with a primary key and upsert support.

Plain Parquet has no ``MERGE``. An upsert therefore appends its rows as a new folder, and a read
keeps the latest row per key::

    <table>/generation=0/batch=0/...    the initial load (base batch)
    <table>/generation=0/batch=1/...    an upsert
    <table>/generation=0/batch=17/...   merged upserts; ``_follows`` lists the older live batches
    <table>/generation=1/batch=0/...    the full table, rewritten by ``compact``

Write cost scales with the rows written, not the table size. Writes are idempotent and become
visible only once Spark commits them. Files are immutable, so a DataFrame from ``read`` is a
snapshot of the table at the time of the call. Concurrent writers are not supported.
"""

from __future__ import annotations

import logging
import operator
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerloom.sources.buckets import BucketSpec, bucket_count
from tickerloom.sources.locations import Location
from tickerloom.sources.versions import latest_first_window, latest_per_key

log = logging.getLogger(__name__)

FOLLOWS_FILE = "_follows"


@dataclass(frozen=True)
class TableSpec:
    """The definition of a keyed table.

    Attributes:
        name: The table's folder name.
        schema: The schema returned by reads.
        key: The primary key columns.
        revision: Optional version columns for writers whose rows arrive out of order. A row with
            a revision never replaces a higher revision. A row without one replaces the stored row
            unconditionally.
        series: The key column that readers group by, if group size is bounded by the calendar.
            The base batch is bucketed by it, so only later batches are shuffled, both for the
            merge and for downstream per-series computations.
        required: A column in which a null marks the key as deleted (a tombstone).
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    revision: StructType = field(default_factory=StructType)
    series: str | None = None
    required: str | None = None


class KeyedTable:
    """A keyed table defined by ``spec`` and stored under ``folder``.

    At most ``max_batches`` incremental batches follow the base. Beyond that, recent batches are
    merged, and the base is rewritten only once their combined size reaches the size of the base.
    """

    def __init__(
        self, spark: SparkSession, folder: str, spec: TableSpec, max_batches: int = 16
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.max_batches = max_batches
        self.location = Location(spark, folder) / spec.name
        self._stored = StructType([*spec.schema, *spec.revision])

    def create(self) -> KeyedTable:
        """Create the table if absent; otherwise validate its definition without modifying it."""
        definition = (
            f"{self.spec.schema.simpleString()} key({', '.join(self.spec.key)})"
        )
        (self.location / "_definition").declare(definition)
        return self

    def read(self, with_revision: bool = False) -> DataFrame:
        """Return the table's current rows. Filters on key columns are pushed down to the scans."""
        df = self._merged()
        if self.spec.required:
            df = df.filter(F.col(self.spec.required).isNotNull())
        return df if with_revision else df.select(*self.spec.schema.names)

    def upsert(self, df: DataFrame, keys_are_distinct: bool = False) -> None:
        """Upsert ``df``, fully replacing stored rows that have the same key.

        A null or duplicate key fails the write and leaves the table unchanged. The duplicate check
        can require a shuffle; set ``keys_are_distinct`` to skip it when keys are known to be
        unique. Columns that are not in the table are dropped.
        """
        generation, batches = self._current()
        validated = self._checked(df, keys_are_distinct)
        if not batches:
            self._write_base(validated)
            return
        batch = generation.next_numbered("batch")
        batch.save(validated.write.format("parquet"))
        if len(batches) > self.max_batches:
            self._merge_recent(generation, [*batches, batch])

    def compact(self) -> None:
        """Compact all batches into one, sorted by key and bucketed if ``spec.series`` is set."""
        if batches := self.live_batches():
            df = (
                self._merged()
                if self.spec.series
                else self._merged().orderBy(*self.spec.key)
            )
            self._write_base(df, sum(batch.size() for batch in batches))

    def aligned(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` so that a union with this table preserves its bucketing, if any."""
        bucket_spec = self.buckets()
        return bucket_spec.align(df) if bucket_spec else df

    def buckets(self) -> BucketSpec | None:
        """Return the base batch's bucket spec, or None if it is not bucketed."""
        return BucketSpec.recorded_in(self._current()[0])

    def live_batches(self) -> list[Location]:
        """Return the batch folders that a read scans, starting with the base."""
        return self._current()[1]

    def superseded_folders(self) -> list[str]:
        """Return the folders superseded by compaction, for a retention job to expire."""
        current, batches = self._current()
        if not batches:
            return []
        live_paths = [batch.path for batch in batches]
        generation_paths = [
            generation.path for generation in self.location.numbered("generation")
        ]
        batch_paths = [batch.path for batch in current.numbered("batch")]
        superseded = [
            path
            for path in batch_paths[: batch_paths.index(live_paths[-1])]
            if path not in live_paths
        ]
        return generation_paths[: generation_paths.index(current.path)] + superseded

    def _current(self) -> tuple[Location, list[Location]]:
        """Return the latest generation with a committed batch, and its live batches.

        Only folders written since the last merge are checked.
        """
        for generation in reversed(self.location.numbered("generation")):
            batches = []
            for batch in filter(
                Location.is_complete, reversed(generation.numbered("batch"))
            ):
                batches.insert(0, batch)
                if (manifest := batch / FOLLOWS_FILE).exists():
                    batches[:0] = [
                        generation / name for name in manifest.read_text().split()
                    ]
                    break
            if batches:
                return generation, batches
        return self.location / "generation=0", []

    def _write_base(self, df: DataFrame, n_bytes: int | None = None) -> None:
        spec = self.spec
        generation = self.location.next_numbered("generation")
        base_batch = generation.next_numbered("batch")
        log.info("Writing %s", base_batch.path)
        if spec.series:
            n_buckets = bucket_count(df, n_bytes)
            bucket_spec = BucketSpec.create(
                generation, spec.name, spec.series, n_buckets
            )
            bucket_spec.write(df.to(self._stored), base_batch, spec.key)
        else:
            base_batch.save(df.write.format("parquet"))

    def _merge_recent(self, generation: Location, batches: list[Location]) -> None:
        """Merge recent batches, stopping at one that is larger than all later batches combined.

        Each row is therefore rewritten about once each time its batch doubles in size.
        """
        sizes = [batch.size() for batch in batches]
        merge_start = min(max(len(batches) // 2, 1), len(batches) - 2)
        while merge_start and sizes[merge_start - 1] <= sum(sizes[merge_start:]):
            merge_start -= 1
        if not merge_start:
            self.compact()
            return
        merged_batch = generation.next_numbered("batch")
        df = self._winning_versions(
            self._scan(generation, batches[merge_start:]), keep_resets=True
        )
        merged_batch.save(df.write.format("parquet"))
        # Until the manifest exists, the merged batch only duplicates its inputs, which is harmless.
        (merged_batch / FOLLOWS_FILE).write_text(
            " ".join(batch.name for batch in batches[:merge_start])
        )

    def _merged(self) -> DataFrame:
        generation, batches = self._current()
        if not batches:
            return self.spark.createDataFrame([], self._stored).limit(0)
        df = self._all_versions(generation, batches)
        return self._winning_versions(df) if len(batches) > 1 else df.drop("batch")

    def _winning_versions(self, df: DataFrame, keep_resets: bool = False) -> DataFrame:
        """Return each key's highest revision since its last reset (a row without a revision).

        With ``keep_resets``, also keep the reset row so that it still supersedes older batches.
        """
        key = self.spec.key
        revision_columns = self.spec.revision.names
        sort_columns = [*revision_columns, "batch"]
        if revision_columns:
            reset_batch = F.when(
                F.isnull(revision_columns[0]), F.col("batch")
            ).otherwise(0)
            key_window = latest_first_window(key, sort_columns).rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            df = df.withColumn("replaced_in", F.max(reset_batch).over(key_window))
            df = df.filter(F.col("batch") >= F.col("replaced_in"))
            if keep_resets:
                df = df.withColumn("is_reset", F.isnull(revision_columns[0]))
                key = [*key, "is_reset"]
        return latest_per_key(df, key, sort_columns).select(*self._stored.names)

    def _all_versions(self, generation: Location, batches: list[Location]) -> DataFrame:
        """Read all rows with their ``batch`` number, co-partitioned by series if bucketed."""
        base_batch, *later_batches = batches
        if bucket_spec := BucketSpec.recorded_in(generation):
            df = bucket_spec.read(base_batch, self._stored).withColumn(
                "batch", F.lit(0)
            )
            return (
                df.unionByName(bucket_spec.align(self._scan(generation, later_batches)))
                if later_batches
                else df
            )
        return self._scan(generation, batches)

    def _scan(self, generation: Location, batches: list[Location]) -> DataFrame:
        reader = self.spark.read.schema(f"{self._stored.toDDL()}, batch int")
        paths = [batch.path for batch in batches]
        return reader.option("basePath", generation.path).parquet(*paths)

    def _checked(self, df: DataFrame, keys_are_distinct: bool) -> DataFrame:
        """Cast ``df`` to the table's schema and add checks that fail on the first invalid key."""
        name, key = self.spec.name, self.spec.key
        has_revision = set(self.spec.revision.names) <= set(df.columns)
        schema = self._stored if has_revision else self.spec.schema
        typed = df.select(
            *(F.col(column.name).cast(column.dataType) for column in schema)
        )
        has_null_key = reduce(operator.or_, map(F.isnull, key))
        key_check = F.when(
            has_null_key, F.raise_error(f"{name} refuses a row with a null key")
        )
        if not keys_are_distinct:
            is_duplicate = (
                F.row_number().over(Window.partitionBy(*key).orderBy(F.lit(0))) > 1
            )
            duplicate_error = F.raise_error(f"{name} refuses two rows with one key")
            key_check = key_check.when(is_duplicate, duplicate_error)
        validated = typed.withColumn("_accepted", key_check.otherwise(True))
        return validated.filter("_accepted").drop("_accepted")
