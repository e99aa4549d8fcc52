"""SentencePiece encoding with seeded BPE-dropout, and decoding. Neither requires a shuffle."""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.cluster import broadcast_model
from tickerloom.llm.texts import sliced_udf
from tickerloom.llm.tokens.merge_dropout import Vocabulary

DROPOUT = 0.1


class PieceCodec:
    """Broadcast SentencePiece BPE model with byte fallback. Executors don't need the model file."""

    def __init__(self, spark: SparkSession, model_file: str) -> None:
        self._vocabulary = broadcast_model(
            spark, Vocabulary(Path(model_file).read_bytes())
        )

    def encode(
        self, docs: DataFrame, dropout: float = DROPOUT, seed: int = 42
    ) -> DataFrame:
        """Tokenize each document in full, adding ``token_ids`` and ``n_tokens`` columns.

        Each candidate merge is skipped with probability ``dropout``, deterministically for a given
        ``seed`` and ``doc_id``. Use a different seed for each epoch. Without dropout, the ids match
        the SentencePiece library's, except that a literal "▁" is encoded as bytes so that it
        doesn't decode to a space.

        Null text yields null ids and 0 tokens; empty text yields an empty array. Rows with the same
        ``doc_id`` and text get the same ids, and a null ``doc_id`` is treated as a regular key.
        """
        if not 0 <= dropout <= 1:
            raise ValueError("dropout must be from 0 to 1")
        vocabulary_bc = self._vocabulary

        def encode_batch(texts: pa.Array, keys: pa.Array) -> pa.Array:
            return vocabulary_bc.value.encode(
                texts, keys.to_numpy().view(np.uint64), dropout
            )

        dropout_key = F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"))
        encoded_df = docs.withColumn(
            "token_ids", sliced_udf(encode_batch, "array<int>")("text", dropout_key)
        )
        return encoded_df.withColumn(
            "n_tokens", F.zeroifnull(F.array_size("token_ids")).cast("long")
        )

    def decode(self, encoded_df: DataFrame, into: str = "text") -> DataFrame:
        """Decode ``token_ids`` and store the text in the column named by ``into``.

        Encoded text round-trips exactly, and nulls are preserved. Control ids and out-of-vocabulary
        ids are ignored, and invalid UTF-8 bytes are replaced with U+FFFD.
        """
        vocabulary_bc = self._vocabulary
        decode_udf = sliced_udf(lambda ids: vocabulary_bc.value.decode(ids), "string")
        return encoded_df.withColumn(into, decode_udf("token_ids"))
