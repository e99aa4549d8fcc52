"""Tests for the utilities shared by the corpus operators."""

from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import split_words
from tickerloom.llm.frames import sample_ids, with_exclusive_prefix_sum
from tickerloom.llm.network import MLPClassifier
from tickerloom.llm.texts import TextBuffer, iter_slices

TEXTS = st.lists(
    st.none() | st.text("ab é梦\n\t\x0b\x00\x1c\xa0", max_size=60), min_size=1
)


@given(TEXTS)
@settings(deadline=None)
def test_words_match_regex_and_hash_consistently_without_collisions(texts):
    buffer = TextBuffer(pa.array(texts, pa.string()))
    spans = buffer.words()
    words = [
        buffer.raw[start:end].decode() for start, end in zip(spans.starts, spans.ends)
    ]
    assert [words[start:end] for start, end in pairwise(spans.bounds)] == [
        *map(split_words, texts)
    ]
    hashes = buffer.hashes(spans).tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@given(TEXTS, st.integers(1, 100))
@settings(deadline=None)
def test_slices_cover_every_row_once(texts, size):
    slices = iter_slices(pa.array(texts, pa.string()), size)
    assert [row for row_slice in slices for row in texts[row_slice]] == texts


def test_prefix_sum_spans_range_partitions_and_keeps_null_group(spark):
    df = spark.range(900).withColumn(
        "part", F.when(F.col("id") % 3 > 0, F.col("id") % 2)
    )
    totals = (
        with_exclusive_prefix_sum(df, F.col("id"), ["id"], by="part")
        .orderBy("id")
        .collect()
    )
    for group_key in (0, 1, None):
        group_rows = [row for row in totals if row.part == group_key]
        assert [row.total_before + row.id for row in group_rows] == [
            *accumulate(row.id for row in group_rows)
        ]
    assert len(totals) == 900


def test_sample_is_bounded_and_independent_of_partitioning_and_duplicates(spark):
    dfs = spark.range(5000), spark.range(15000, numPartitions=5).selectExpr(
        "id % 5000 AS id"
    )
    first_ids, second_ids = (
        {row.id for row in sample_ids(df, "id", 50, 1).collect()} for df in dfs
    )
    assert first_ids == second_ids and len(first_ids) == 50


def test_mlp_learns_nonlinear_decision_boundary():
    inputs = np.random.default_rng(0).normal(size=(2000, 2))
    labels = (inputs.prod(axis=1) > 0).astype(int)
    model = MLPClassifier.fit(
        inputs[:1500], np.eye(2)[labels[:1500]], 16, 600, 1e-4, seed=1
    )
    assert (
        model.probabilities(inputs[1500:]).argmax(axis=1) == labels[1500:]
    ).mean() > 0.95


def test_calibration_corrects_overconfidence_of_overfit_mlp():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(6200, 30))
    labels = (inputs[:, 0] + rng.logistic(size=6200) > 0).astype(int)
    train = slice(200)
    validation = slice(200, 2200)
    test = slice(2200, None)
    model = MLPClassifier.fit(
        inputs[train], np.eye(2)[labels[train]], 32, 400, 1e-4, seed=1
    )
    calibrated = model.calibrated(inputs[validation], np.eye(2)[labels[validation]])

    accuracy = (model.logits(inputs[test]).argmax(axis=1) == labels[test]).mean()
    confidence_before, confidence_after = (
        x.probabilities(inputs[test]).max(axis=1).mean() for x in (model, calibrated)
    )
    assert confidence_before > accuracy + 0.15
    assert confidence_after == pytest.approx(accuracy, abs=0.03)
