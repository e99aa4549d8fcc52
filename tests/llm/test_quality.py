"""Tests for the quality classifier on held-out data and the rules against a Python reference."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_input_columns_preserved,
    make_documents_table,
    make_documents_df,
    junk,
    prose,
    split_words,
    stored,
    with_clashing_columns,
)
from tests.support import collect_by_key, collect_rows
from tickerloom.llm import queries
from tickerloom.llm.quality import word_vectors
from tickerloom.llm.quality.classifier import QualityClassifier
from tickerloom.llm.quality.rules import BASE_COUNTS, PRIOR_PER_BUCKET, QualityRules
from tickerloom.llm.quality.word_vectors import WordVectors, word_buckets

TEXTS = [junk(i // 3) if i % 3 == 0 else prose(i) for i in range(360)]
LABELS = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(240)]
LABEL_SCHEMA = "doc_id long, quality int"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\n \n",
    "one",
    "a a a a",
    "a b c d a b c\r\na b c d a b c\r\n\n\n \n \nx\nx\nx",
    "😀 é\xa0梦 <b>#*$%&|\x0bq\x0cr\x1cs",
    prose("long", 12_000),
    "go " * 60_000,
]


@pytest.fixture(scope="module")
def classifier(spark):
    bad_labels = [
        (None, 1),
        (300, None),
        (301, 7),
        (302, 0),
        (302, 1),
        (10**6, 0),
        *LABELS[:9],
    ]
    labels = spark.createDataFrame(LABELS + bad_labels, LABEL_SCHEMA)
    return QualityClassifier.fit(
        with_clashing_columns(make_documents_df(spark, TEXTS)), labels
    )


@pytest.fixture(scope="module")
def rules(spark):
    trusted_df = spark.createDataFrame([*LABELS, (None, 1)], LABEL_SCHEMA).where(
        "quality = 1"
    )
    return QualityRules.fit(
        with_clashing_columns(make_documents_df(spark, TEXTS)), trusted_df, buckets=1024
    )


def test_classifier_drops_unlabelled_junk_and_keeps_prose(spark, classifier):
    kept_rows = collect_by_key(
        classifier.keep_good(make_documents_df(spark, TEXTS).where("doc_id >= 240")),
        "doc_id",
    )
    assert sorted(kept_rows) == [doc_id for doc_id in range(240, 360) if doc_id % 3]
    assert classifier.network.temperature != 1


def test_classifier_scores_edge_cases_using_only_full_text(spark, classifier):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1),
        prose(1),
        prose(1),
        prose(1) + f" {junk(1)}" * 300,
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, None, 51]
    rows = classifier.score(
        with_clashing_columns(make_documents_df(spark, texts, ids))
    ).collect()
    scores = {row.text: row.score for row in rows}
    assert len(rows) == len(texts) and all(0 <= row.score <= 1 for row in rows)
    assert all(row.score == pytest.approx(scores[row.text]) for row in rows)
    assert scores[None] == pytest.approx(scores[""]) == scores[EDGE_CASE_TEXTS[2]]
    assert scores[texts[-1]] < 0.3 < scores[prose(1)]
    assert_input_columns_preserved(rows, "score")


@pytest.mark.parametrize("texts", [[], TEXTS[:3]])
def test_score_defaults_to_half_without_labels(spark, texts):
    docs = make_documents_df(spark, texts)
    scored_df = QualityClassifier.fit(
        docs, spark.createDataFrame([], LABEL_SCHEMA)
    ).score(docs)
    assert [row.score for row in scored_df.collect()] == [0.5] * len(texts)


def test_words_in_same_context_have_similar_vectors(spark):
    texts = [f"my old {pet} sleeps here" for pet in ("cat", "dog")] + [
        "we pay tax every year"
    ]
    embeddings = WordVectors.fit(
        make_documents_df(spark, texts + TEXTS[:30]), buckets=4096
    ).table
    cat, dog, tax = embeddings[word_buckets(pa.array(["cat dog tax"]), 4096)[0]]
    assert cat @ dog > cat @ tax + 0.3


def test_chunked_pooling_matches_unchunked_pooling(monkeypatch):
    vectors = WordVectors(
        np.random.default_rng(0).normal(size=(64, 4)).astype(np.float32)
    )
    expected = vectors.pool(pa.array(TEXTS[:4]))
    monkeypatch.setattr(word_vectors, "POOLING_WORDS", 7)
    assert vectors.pool(pa.array(TEXTS[:4])) == pytest.approx(expected, abs=1e-5)


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = stored(sample_dir, "labels", "doc_id", "quality")
    rows = collect_by_key(queries.quality_scores(spark, sample_dir), "doc_id")
    correct = [
        rows[doc_id].predicted == label
        for doc_id, label in labels.items()
        if rows[doc_id].held_out
    ]
    assert rows.keys() == stored(sample_dir, "documents", "doc_id", "doc_id").keys()
    assert len(correct) > 50 and np.mean(correct) >= 0.95


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out = collect_by_key(
        make_documents_df(spark, TEXTS).where(queries.is_held_out()), "doc_id"
    )
    results = []
    for name, flipped_ids in (("true", set()), ("flipped", held_out)):
        (data_dir := tmp_path / name).mkdir()
        quality = pa.array(
            [label ^ (doc_id in flipped_ids) for doc_id, label in LABELS], pa.int32()
        )
        pq.write_table(make_documents_table(TEXTS), data_dir / "documents.parquet")
        labels = pa.table({"doc_id": range(240), "quality": quality})
        pq.write_table(labels, data_dir / "labels.parquet")
        results.append(
            sorted(collect_rows(queries.quality_scores(spark, str(data_dir))))
        )
    assert held_out and results[0] == results[1]


def expected_base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def assert_base_rules(row, text):
    assert tuple(row[name] for name in BASE_COUNTS) == expected_base_counts(text)
    assert row.base_failed is (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
    assert row.kept is False or not row.base_failed


def test_base_counts_for_edge_cases_and_boundary_values(spark, rules):
    words = [f"w{i}" for i in range(50)]
    boundary_cases = [
        words[:49],
        words,
        ["x"] * 25 + words[:25],
        ["x"] * 26 + words[:25],
    ]
    texts = [*EDGE_CASE_TEXTS, *map(" ".join, boundary_cases), "twice", "twice"]
    ids = [None, *range(len(texts) - 3), 99, 99]
    rows = rules.apply(
        with_clashing_columns(make_documents_df(spark, texts, ids))
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert_base_rules(row, row.text)
        assert (row.log_ratio is None) == (row.n_words == 0)
    assert_input_columns_preserved(rows, "kept", "n_words")


def test_score_is_mean_log_ratio_of_trusted_and_raw_multinomials(spark, rules):
    docs = make_documents_df(spark, TEXTS)
    hashed_df = docs.selectExpr(
        "doc_id", "transform(split(text, ' '), word -> xxhash64(word)) AS h"
    )
    ngrams = hashed_df.selectExpr(
        "doc_id",
        "pmod(xxhash64(doc_id), 5) > 0 AND doc_id < 240 AND doc_id % 3 > 0 AS trusted",
        "h || transform(sequence(1, size(h) - 1), at -> xxhash64(h[at - 1], h[at])) AS hashes",
    ).collect()
    raw_counts = Counter(value % 1024 for row in ngrams for value in row.hashes)
    trusted_counts = Counter(
        value % 1024 for row in ngrams if row.trusted for value in row.hashes
    )
    prior = PRIOR_PER_BUCKET * 1024
    n_raw = raw_counts.total()
    n_trusted = trusted_counts.total()
    weights = {
        bucket: math.log(
            (trusted_counts[bucket] * n_raw / count + prior) / (n_trusted + prior)
        )
        for bucket, count in raw_counts.items()
    }
    expected = {
        row.doc_id: np.mean([weights[x % 1024] for x in row.hashes]) for row in ngrams
    }
    actual = collect_by_key(rules.apply(docs), "doc_id")
    assert {doc_id: row.log_ratio for doc_id, row in actual.items()} == pytest.approx(
        expected, abs=1e-4
    )
    assert not any(row.kept for doc_id, row in actual.items() if doc_id % 3 == 0)
    assert (
        np.mean(
            [row.kept for doc_id, row in actual.items() if doc_id % 3 and doc_id >= 240]
        )
        > 0.9
    )


def test_quality_rules_on_sample_data(spark, sample_dir):
    rows = collect_by_key(queries.quality_rules(spark, sample_dir), "doc_id")
    for doc_id, text in stored(sample_dir, "documents", "doc_id", "text").items():
        assert_base_rules(rows[doc_id], text)
    labels = stored(sample_dir, "labels", "doc_id", "quality")
    passing = {
        doc_id: label
        for doc_id, label in labels.items()
        if not rows[doc_id].base_failed
    }
    assert (
        np.mean([rows[doc_id].kept == label for doc_id, label in passing.items()])
        > 0.97
    )


@pytest.mark.parametrize("texts", [[], [junk(1), prose(1), None]])
def test_falls_back_to_base_rules_without_trusted_documents(spark, texts):
    docs = make_documents_df(spark, texts)
    rows = (
        QualityRules.fit(docs, docs.where(F.lit(False)), buckets=16)
        .apply(docs)
        .collect()
    )
    assert len(rows) == len(texts) and all(row.kept != row.base_failed for row in rows)


def test_rules_plan_has_no_python_udf_or_shuffle(spark, rules, sample_dir, capsys):
    rules.apply(spark.read.parquet(f"{sample_dir}/documents.parquet")).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange|RDD", capsys.readouterr().out)


def test_fit_uses_all_trusted_documents_with_large_id_set(spark, rules):
    trusted_df = spark.range(1_000_000).toDF("doc_id")
    trusted_df = trusted_df.where(
        f"doc_id >= {len(TEXTS)} OR doc_id < 240 AND doc_id % 3 > 0"
    )
    assert (
        QualityRules.fit(make_documents_df(spark, TEXTS), trusted_df, buckets=1024)
        == rules
    )


@pytest.mark.parametrize("loss", [0, 0.25])
def test_threshold_is_exact_quantile_of_held_out_scores(spark, loss):
    docs = make_documents_df(spark, TEXTS[:90] * 3)
    model = QualityRules.fit(docs, docs, buckets=64, loss=loss)
    held_out = model.apply(docs.where("pmod(xxhash64(doc_id), 5) = 0")).collect()
    scores = [row.log_ratio for row in held_out if not row.base_failed]
    assert model.threshold == np.quantile(scores, loss, method="inverted_cdf")
