"""Parquet datasets bucketed by a single column.

Windows, aggregations and joins on that column run without a shuffle. Spark keeps bucketing metadata
only in its catalog, which may not outlive the session. The bucket spec is therefore stored with the
files, and each session registers them as an external table on first read.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tickerloom.cluster import new_scratch_path
from tickerloom.sources.locations import Location

LAYOUT_FILE = "_buckets"

BUCKET_BYTES = 256 * 2**20


def bucket_count(df: DataFrame, n_bytes: int | None = None) -> int:
    """Return the number of buckets needed for ``n_bytes``, with at least one per core.

    If no size is given, use Spark's estimate. It can be far too high after a join, so it is capped
    at one bucket per shuffle partition.
    """
    spark = df.sparkSession
    if n_bytes is None:
        estimate = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        n_bytes = min(
            estimate, int(spark.conf.get("spark.sql.shuffle.partitions")) * BUCKET_BYTES
        )
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_bytes / BUCKET_BYTES))


@dataclass(frozen=True)
class BucketSpec:
    """A layout of ``count`` buckets on ``column``, registered in the catalog as ``table``."""

    table: str
    column: str
    count: int

    @classmethod
    def create(cls, folder: Location, name: str, column: str, count: int) -> BucketSpec:
        """Create a bucket spec with a unique table name and save it in ``folder``."""
        spec = cls(f"tickerloom_{name}_{uuid.uuid4().hex}", column, count)
        (folder / LAYOUT_FILE).write_text(json.dumps(asdict(spec)))
        return spec

    @classmethod
    def recorded_in(cls, folder: Location) -> BucketSpec | None:
        """Load the spec that :meth:`create` saved in ``folder``, or return None if absent."""
        layout_file = folder / LAYOUT_FILE
        return (
            cls(**json.loads(layout_file.read_text())) if layout_file.exists() else None
        )

    def align(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to match the buckets so a union with them needs no further shuffle."""
        return df.repartition(self.count, self.column)

    def write(
        self, df: DataFrame, location: Location, sort_columns: Sequence[str]
    ) -> None:
        """Write one sorted file per bucket to a new folder at ``location``."""
        writer = self.align(df).write.format("parquet")
        location.save(
            writer.bucketBy(self.count, self.column).sortBy(*sort_columns),
            table=self.table,
        )

    def read(self, location: Location, schema: StructType) -> DataFrame:
        """Read the output of :meth:`write` with one partition per bucket."""
        location.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.table} ({schema.toDDL()}) USING parquet
            CLUSTERED BY ({self.column}) INTO {self.count} BUCKETS LOCATION :path""",
            {"path": location.qualified()},
        )
        # Spark loses the bucketing in a union if columns are still qualified by the table name.
        return location.spark.table(self.table).toDF(*schema.names)


def stage_bucketed(df: DataFrame, name: str, column: str, count: int) -> DataFrame:
    """Materialize ``df`` in shared scratch storage for readers that all group by ``column``."""
    folder = Location(df.sparkSession, new_scratch_path(df.sparkSession, name))
    spec = BucketSpec.create(folder, name, column, count)
    spec.write(df, folder / "rows", [column])
    return spec.read(folder / "rows", df.schema)
