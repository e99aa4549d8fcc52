"""A job's output folder, which also tracks progress so that the job can be resumed."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tickerloom.sources.buckets import BucketSpec, bucket_count
from tickerloom.sources.locations import Location

log = logging.getLogger(__name__)


class RunFolder:
    """Checkpoints named steps so that completed ones are skipped when the job restarts.

    Each output is stored in ``<folder>/<name>/attempt=<n>``. Incomplete attempts are never read or
    modified; a restart writes a new attempt.
    """

    def __init__(self, spark: SparkSession, folder: str, settings: str) -> None:
        self.spark = spark
        self.location = Location(spark, folder)
        (self.location / "_settings").declare(settings)

    def finished(self, name: str) -> str | None:
        """Return the path of a fully written output, or ``None`` if there is none."""
        attempts = (self.location / name).numbered("attempt")
        return next(
            (attempt.path for attempt in attempts if attempt.is_complete()), None
        )

    def output(
        self, name: str, build: Callable[[], DataFrame], file_format: str = "parquet"
    ) -> str:
        """Build and write an output unless it is already complete, and return its path."""
        if path := self.finished(name):
            log.info("Reusing %s", path)
            return path
        attempt = (self.location / name).next_numbered("attempt")
        log.info("Writing %s", attempt.path)
        attempt.save(build().write.format(file_format))
        return attempt.path

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Like :meth:`output`, but read the result back as a DataFrame."""
        return self.spark.read.parquet(self.output(name, build))

    def series_table(
        self,
        name: str,
        build: Callable[[], DataFrame],
        sort_keys: Sequence[str],
        like: BucketSpec | None,
    ) -> DataFrame:
        """Like :meth:`table`, but sorted by ``sort_keys`` and bucketed by the first of them.

        Data read from a table with the bucket spec ``like`` is written without a shuffle.
        """
        for attempt in (self.location / name).numbered("attempt"):
            if (data_dir := attempt / "rows").is_complete():
                schema = self.spark.read.parquet(data_dir.path).schema
                return BucketSpec.recorded_in(attempt).read(data_dir, schema)
        df = build()
        attempt = (self.location / name).next_numbered("attempt")
        log.info("Writing %s", attempt.path)
        bucket_spec = BucketSpec.create(
            attempt, name, sort_keys[0], like.count if like else bucket_count(df)
        )
        bucket_spec.write(df, attempt / "rows", sort_keys)
        return bucket_spec.read(attempt / "rows", df.schema)

    def once(self, name: str, action: Callable[[], None]) -> None:
        """Run an action unless its completion marker exists.

        The action must be idempotent, since the job can crash before the marker is written.
        """
        marker = self.location / "_done" / name
        if marker.exists():
            log.info("Skipping the step %r, which an earlier start finished", name)
            return
        action()
        marker.write_text("")
        log.info("Finished the step %r", name)
