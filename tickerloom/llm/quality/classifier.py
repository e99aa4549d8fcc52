"""A quality classifier: pooled word vectors, a two-layer network, and calibrated probabilities.

Word vectors are learned from the whole corpus, without labels. The network is trained on a bounded
sample of labelled documents. No text is shuffled during training or scoring.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.cluster import broadcast_model
from tickerloom.llm.frames import sample_ids
from tickerloom.llm.network import MLPClassifier
from tickerloom.llm.quality.word_vectors import WordVectors
from tickerloom.llm.texts import to_list_array, sliced_udf

# Dropping good text costs more than keeping some low-quality text, so the threshold is below 0.5.
MIN_SCORE = 0.3

# One in this many examples is held out from training for temperature calibration.
CALIBRATION_EVERY = 5


@dataclass(frozen=True)
class QualityClassifier:
    """Predicts the probability of a good label from text alone. About 8 MB for any corpus size."""

    vectors: WordVectors
    network: MLPClassifier

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        hidden_units: int = 32,
        seed: int = 42,
    ) -> QualityClassifier:
        """Train on ``labels`` with columns ``(doc_id, quality)``, where 1 is good and 0 is bad.

        The network uses at most ``max_examples`` labelled documents. Labels that are null,
        conflicting or have no matching document are ignored, and duplicate rows count once.
        With no labels, every text scores 0.5.
        """
        vectors = WordVectors.fit(docs, seed=seed)
        inputs, quality = _sample_training_examples(
            docs, labels, vectors, max_examples, seed
        )
        targets = np.eye(2)[quality]
        split = len(inputs) // CALIBRATION_EVERY
        network = MLPClassifier.fit(
            inputs[split:], targets[split:], hidden_units, 1000, 1e-3, seed
        )
        return cls(vectors, network.calibrated(inputs[:split], targets[:split]))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the whole text is good.

        Rows are scored independently, so ids may be null or duplicated. Null, empty and blank
        texts are all scored as having no words.
        """
        return docs.withColumn("score", self._score(docs.sparkSession))

    def keep_good(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Return the rows that score at least ``min_score``, unchanged."""
        return docs.filter(self._score(docs.sparkSession) >= min_score)

    def _score(self, spark: SparkSession) -> Column:
        model_broadcast = broadcast_model(spark, self)

        def score(texts: pa.Array) -> pa.Array:
            model = model_broadcast.value
            return pa.array(
                model.network.probabilities(model.vectors.pool(texts))[:, 1]
            )

        return sliced_udf(score, "double")("text")


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    vectors: WordVectors,
    max_examples: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return pooled vectors and labels for sampled documents, in a reproducible random order."""
    valid_labels = (
        labels.select("doc_id", F.col("quality").cast("int"))
        .filter(F.col("quality").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = (
        valid_labels.join(
            F.broadcast(sample_ids(valid_labels, "doc_id", max_examples, seed)),
            "doc_id",
        )
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("highest"))
        .filter(F.col("quality") == F.col("highest"))
    )
    vectors_broadcast = broadcast_model(docs.sparkSession, vectors)
    pool_udf = sliced_udf(
        lambda texts: to_list_array(vectors_broadcast.value.pool(texts)), "array<float>"
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "quality", pool_udf("text").alias("inputs"))
        .groupBy(F.xxhash64("doc_id").alias("place"), "quality")
        .agg(F.min("inputs").alias("inputs"))
        .toArrow()
    )
    vectors_broadcast.unpersist()
    order = np.argsort(examples["place"].to_numpy())
    chunks = (
        chunk.to_numpy(zero_copy_only=False) for chunk in examples["inputs"].chunks
    )
    rows = list(chain.from_iterable(chunks))
    inputs = np.reshape([rows[idx] for idx in order], (-1, vectors.pooled_size))
    return inputs, examples["quality"].to_numpy()[order]
