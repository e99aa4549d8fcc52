"""Cluster utilities for shared scratch storage, checkpointing and parallelism."""

import math
import pickle
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tickerloom.session import temporary_defaults
from tickerloom.sources.locations import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Without this, a cached table keeps all its shuffle partitions, however small they turn out.
CACHE_SETTINGS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}

# Compressed bars expand about 15x during a sort, so limit the input size per task.
INPUT_BYTES_PER_TASK = 8 * 2**20

# Approximate number of files sampled to estimate the size of an input.
FILES_MEASURED = 64


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder shared by the cluster"
            )
        shared_dir = tempfile.mkdtemp(prefix="tickerloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage_as_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet, for large tables that are only partly read."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed."""
    with temporary_defaults(rows.sparkSession, CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size together with its code, which executors may not have."""
    payload = cloudpickle.dumps(model)

    class PickledModel:
        def __reduce__(self):
            return pickle.loads, (payload,)

    return spark.sparkContext.broadcast(PickledModel())


def task_count(spark: SparkSession, waves: int = 2) -> int:
    """Return the task count for a stage whose cost isn't reflected in its input size.

    Adaptive execution coalesces partitions by size, leaving too few tasks for model fits and
    fan-outs. Multiple ``waves`` of tasks reduce the impact of stragglers. The count always exceeds
    ``spark.sql.shuffle.partitions``; otherwise Spark might drop the repartition as redundant with
    the preceding shuffle.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions + 1, waves * spark.sparkContext.defaultParallelism)


def tasks_for_input(*tables: DataFrame) -> int:
    """Estimate from the file sizes of ``tables`` how many tasks keep the input per task bounded.

    Adaptive execution coalesces small partitions but never splits those of a window or an
    aggregation. With a fixed partition count, each task's sort would grow with the input.
    """
    n_bytes = 0
    for df in tables:
        files = sorted(df.inputFiles())
        sampled_files = files[:: len(files) // FILES_MEASURED + 1]
        sizes = [
            Location(df.sparkSession, unquote(file)).size() for file in sampled_files
        ]
        n_bytes += sum(sizes) * len(files) / max(len(sampled_files), 1)
    return math.ceil(n_bytes / INPUT_BYTES_PER_TASK)


def repartition_for_sort(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition ``rows`` by ``key`` if the default partition count may be too low for a sort.

    Regardless of the configured count, adaptive execution may coalesce to one partition per core.
    """
    spark = rows.sparkSession
    n_tasks = tasks_for_input(rows)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_partitions = min(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return rows.repartition(n_tasks, *key) if n_tasks > min_partitions else rows


def repartition_deterministically(rows: DataFrame, n_rows: int, *key: str) -> DataFrame:
    """Repartition and sort ``n_rows`` rows by ``key`` so the layout depends only on the data.

    MLlib draws random numbers per partition, so a seed alone doesn't make a fit reproducible.
    Partitions hold up to a million rows; smaller inputs are still spread over a few cores.
    """
    n_partitions = max(1, min(8, n_rows // 20_000), math.ceil(n_rows / 1_000_000))
    return rows.repartition(n_partitions, *key).sortWithinPartitions(*key)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
