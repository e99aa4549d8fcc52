"""Grouped map operations for NumPy or Arrow code, optimised for many small groups."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tickerloom.cluster import task_count

# Flush buffered results to the JVM when either limit is reached.
MAX_BUFFERED_ROWS = 10_000
MAX_BUFFERED_GROUPS = 1_000


def map_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to each group, with the group's rows sorted by ``order``.

    Unlike ``applyInArrow``, this batches many groups into each transfer between the JVM and
    Python. The caller must bound the group size, and ``group_cols`` must not contain nulls.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, n_rows = [], 0
        for _, group_batches in iter_groups(batches, group_cols):
            results.append(func(pa.Table.from_batches(group_batches)))
            n_rows += len(results[-1])
            if n_rows >= MAX_BUFFERED_ROWS or len(results) >= MAX_BUFFERED_GROUPS:
                yield from pa.concat_tables(results).combine_chunks().to_batches()
                results, n_rows = [], 0
        if results:
            yield from pa.concat_tables(results).combine_chunks().to_batches()

    partitioned = df.repartition(task_count(df.sparkSession), *group_cols)
    return partitioned.sortWithinPartitions(*group_cols, *order).mapInArrow(
        process_partition, schema
    )


def iter_groups(
    batches: Iterable[pa.RecordBatch], group_cols: Sequence[str]
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Yield ``(key, slices)`` from sorted batches. Slices are lazy, so groups can be any size."""

    def iter_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_arrays = [
                batch[name].to_numpy(zero_copy_only=False) for name in group_cols
            ]
            key_changed = np.any(
                [values[1:] != values[:-1] for values in key_arrays], axis=0
            )
            for start, end in pairwise(
                [0, *(np.flatnonzero(key_changed) + 1).tolist(), len(batch)]
            ):
                yield tuple(values[start] for values in key_arrays), batch[start:end]

    for key, group in groupby(iter_slices(), itemgetter(0)):
        yield key, map(itemgetter(1), group)
