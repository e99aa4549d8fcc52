"""Write a corpus as range-coded token ids in document order, and read it back.

An archive is a directory with one file per ``doc_id`` range. Each file holds a sequence of
:mod:`~tickerloom.llm.tokens.range_coder` blocks, stored with the ids and lengths of their
documents. Documents never span blocks. Blocks are stored as rows of uncompressed Parquet, so
Spark's commit protocol hides partial output from lost executors, any file system supported by
Spark works, and files are splittable.
"""

from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.cluster import broadcast_model
from tickerloom.llm.texts import sizes_to_offsets, iter_slices
from tickerloom.llm.tokens.range_coder import (
    CorruptBlockError,
    decode_block,
    encode_block,
)
from tickerloom.llm.tokens.word_cache import CachingTokenizer

# Approximate input text size per block. A larger document gets its own block.
BLOCK_TEXT_BYTES = 6 << 20

# ``start`` is the block's token offset within its partition (``part``).
BLOCK_SCHEMA = "part int, start bigint, n_ids bigint, doc_ids array<bigint>, lengths array<int>, block binary"

# By default, Parquet buffers 100 rows (one block each) before checking the row group size.
PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled#block": "false",
}


def write_archive(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_text_bytes: int = BLOCK_TEXT_BYTES,
) -> None:
    """Tokenize each document in full, append ``end_id``, and write the ids sorted by ``doc_id``.

    ``tokenizer_path`` points to a ``tokenizers`` definition and is only read on the driver.
    ``path`` must not already exist. Null or empty text encodes to just ``end_id``. No rows are
    dropped: a null ``doc_id`` sorts last, and rows with the same ``doc_id`` are sorted by text.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    # Workers reuse broadcast values across tasks, which keeps the word cache warm.
    tokenizer_bc = broadcast_model(docs.sparkSession, CachingTokenizer(definition))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in batches:
            for row_slice in iter_slices(batch["text"], block_text_bytes):
                ids, offsets = tokenizer_bc.value.encode(batch["text"][row_slice])
                ids = np.insert(ids, offsets[1:], end_id)
                doc_ids = batch["doc_id"][row_slice]
                yield pa.record_batch(
                    {
                        "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                        "start": [start],
                        "n_ids": [len(ids)],
                        "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                        "lengths": pa.array(
                            [np.diff(offsets) + 1], pa.list_(pa.int32())
                        ),
                        "block": [encode_block(ids)],
                    }
                )
                start += len(ids)

    sort_keys = (F.asc_nulls_last("doc_id"), "text")
    texts_df = docs.select(F.col("doc_id").cast("long"), "text")
    sorted_df = texts_df.repartitionByRange(sort_keys[0]).sortWithinPartitions(
        *sort_keys
    )
    sorted_df.mapInArrow(encode_partition, BLOCK_SCHEMA).write.options(
        **PARQUET_WRITE_OPTIONS
    ).parquet(path)
    tokenizer_bc.unpersist()


def read_archive(spark: SparkSession, path: str, as_bytes: bool = False) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the document's global token offset. With ``as_bytes``, the ids are packed into one
    binary value of little-endian uint32, the layout that training data loaders memory-map. The
    read fails if any block is corrupt.
    """
    blocks_df = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # Collects only one row per file.
    partition_sizes = dict(sorted(blocks_df.groupBy("part").sum("n_ids").collect()))
    partition_offsets = dict(
        zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for partition_id, start, _, doc_ids, lengths, block in zip(*batch.columns):
                ids = decode_block(block.as_py())
                offsets = sizes_to_offsets(lengths.values.to_numpy())
                if offsets[-1] != len(ids):
                    raise CorruptBlockError(
                        "the documents' lengths don't add up to their block"
                    )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values,
                        "start": partition_offsets[partition_id.as_py()]
                        + start.as_py()
                        + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "token_ids": _split_by_document(
                            ids, offsets.astype(np.int32), as_bytes
                        ),
                    }
                )

    ids_type = "binary" if as_bytes else "array<int>"
    schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {ids_type}"
    return blocks_df.mapInArrow(decode_partition, schema)


def _split_by_document(
    ids: np.ndarray, offsets: np.ndarray, as_bytes: bool
) -> pa.Array:
    if not as_bytes:
        return pa.ListArray.from_arrays(offsets, ids.astype(np.int32))
    buffers = [None, pa.py_buffer(offsets * ids.itemsize), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
