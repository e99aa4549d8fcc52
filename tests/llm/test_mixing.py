"""Tests for source mixing: hand-computed targets and systematic sampling properties."""

import math
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    assert_input_columns_preserved,
    make_documents_df,
    split_words,
    stored,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows
from tickerloom.llm import queries
from tickerloom.llm.mixing import assign_round_robin_weights, mix_sources, plan_mix


def make_weights_df(spark, weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight double")


def group_by_source(rows):
    grouped = defaultdict(list)
    for row in rows:
        grouped[row.source].append(row)
    return grouped


def assert_systematic_sampling(rows):
    """Assert that cumulative copy counts, in size order, stay within one of the expected value."""
    rate = rows[0].target / rows[0].source_size
    for max_size in {row.size for row in rows}:
        copies = [row.copies for row in rows if 0 < row.size <= max_size]
        assert abs(sum(copies) - rate * len(copies)) < 1 + 1e-6
        assert set(copies) <= {math.floor(rate), math.ceil(rate)}
    assert abs(sum(row.taken for row in rows) - rows[0].target) <= max(
        row.size for row in rows
    )


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    sources = ["b", None, "B", "😀", "Ａ", "", "b"]
    weights = dict(
        collect_rows(
            assign_round_robin_weights(
                make_documents_df(spark, ["x"] * 7, sources=sources), (5, 2, 1)
            )
        )
    )
    assert weights == {"": 5, "B": 2, "b": 1, "Ａ": 5, "😀": 2, None: 1}


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    # Splitting 1,500 words 5:2:1 gives 937.5, 375 and 187.5. With "a" capped at 200, "b" would get
    # 866.7, so it is also capped, at 400.
    sources = ["a"] * 10 + ["b"] * 20 + [None] * 60 + ["unweighed"] * 10
    docs = make_documents_df(spark, ["word " * 10] * 100, sources=sources)
    plan = plan_mix(
        docs, make_weights_df(spark, {"a": 5.0, "b": 2.0, None: 1.0}), 1.5, 2
    ).collect()
    sampled_sizes = {
        source: sum(row.taken for row in rows)
        for source, rows in group_by_source(plan).items()
    }
    assert {row.source: row.target for row in plan} == sampled_sizes
    assert sampled_sizes == {"a": 200, "b": 400, None: 900, "unweighed": 0}


def test_skewed_source_is_sampled_evenly_regardless_of_partitioning(spark):
    texts = ["w " * (1 + i % 40) for i in range(1500)]
    sources = ["hot" if i % 3 else f"s{i % 4}" for i in range(1500)]
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)

    def collect_plan(session, seed):
        docs = make_documents_df(session, texts, sources=sources)
        weights = make_weights_df(
            session, {"hot": 5.0, "s0": 2.0, "s1": 1.0, "s2": 0.3, "s3": 0.1}
        )
        return plan_mix(docs, weights, 0.7, 3, seed).collect()

    plan = collect_plan(spark, 1)
    for rows in group_by_source(plan).values():
        assert_systematic_sampling(rows)
    assert_same_rows(collect_plan(no_coalesce_session, 1), plan)
    assert sorted(collect_plan(spark, 2)) != sorted(plan)


def test_handles_edge_case_rows(spark):
    long_text = "word " * 200_000
    texts = [None, "", "a b", "a b", "c", long_text]
    ids = [1, 2, 3, 3, None, 4]
    docs = make_documents_df(
        spark, texts, ids, ["empty", "empty", None, None, None, "long"]
    )
    docs = with_clashing_columns(docs)
    mixed = mix_sources(
        docs, assign_round_robin_weights(docs, [1]), total_share=9, max_epochs=2
    ).collect()
    copy_counts = Counter((row.doc_id, row.text) for row in mixed)
    assert copy_counts == {(3, "a b"): 4, (None, "c"): 2, (4, long_text): 2}
    assert_input_columns_preserved(mixed)


def test_empty_input_returns_no_rows(spark):
    docs = make_documents_df(spark, [])
    assert (
        mix_sources(docs, assign_round_robin_weights(docs, [1]), 1.5, 2).collect() == []
    )


def test_source_mix_meets_targets_on_sample_data(spark, sample_dir):
    texts = stored(sample_dir, "documents", "doc_id", "text")
    plan = queries.source_mix(spark, sample_dir).collect()
    word_counts = [(doc_id, len(split_words(text))) for doc_id, text in texts.items()]
    assert_same_rows([row[:2] for row in plan], word_counts)

    source_groups = [rows for _, rows in sorted(group_by_source(plan).items())]
    sizes = [sum(row.size for row in rows) for rows in source_groups]
    weights = [(5, 2, 1)[rank % 3] for rank in range(len(source_groups))]
    targets = [rows[0].target for rows in source_groups]
    words_per_weight = max(target / weight for target, weight in zip(targets, weights))
    assert targets == pytest.approx(
        [min(2 * s, words_per_weight * w) for s, w in zip(sizes, weights)]
    )
    assert sum(targets) == pytest.approx(1.5 * sum(sizes))
    for rows in source_groups:
        assert_systematic_sampling(rows)
