"""Tests for Order MinHash and LCS alignment against an all-pairs dynamic programming reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_input_columns_preserved,
    make_documents_df,
    prose,
    split_words,
    stored,
    with_clashing_columns,
    words,
)
from tickerloom.llm import queries
from tickerloom.llm.dedup import order_minhash
from tickerloom.llm.dedup.documents import NearDuplicateDetector
from tickerloom.llm.dedup.order_minhash import (
    OrderMinHash,
    has_common_subsequence,
    banded_lcs_length,
)


def lcs_length(left, right):
    dp_row = np.zeros(len(right) + 1, int)
    right = np.array(right)
    for item in left:
        dp_row[1:] = np.maximum.accumulate(
            np.maximum(dp_row[1:], dp_row[:-1] + (right == item))
        )
    return dp_row[-1]


def brute_force_clusters(texts):
    shingles = {}
    for doc_id, text in texts.items():
        tokens = split_words((text or "").lower())
        shingles[doc_id] = [
            hash(tuple(tokens[i : i + 5])) for i in range(max(len(tokens) - 4, 1))
        ]
    shingle_counts = {doc_id: Counter(hashes) for doc_id, hashes in shingles.items()}
    shingle_sets = {doc_id: set(hashes) for doc_id, hashes in shingles.items()}
    cluster_ids = {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(texts, 2):
        total = len(shingles[left]) + len(shingles[right])
        overlaps = not shingle_sets[left].isdisjoint(shingle_sets[right])
        if (
            not overlaps
            or 9 * (shingle_counts[left] & shingle_counts[right]).total() < 4 * total
        ):
            continue
        min_id, max_id = sorted((cluster_ids[left], cluster_ids[right]))
        if (
            min_id != max_id
            and 9 * lcs_length(shingles[left], shingles[right]) >= 4 * total
        ):
            cluster_ids = {
                doc_id: min_id if cluster == max_id else cluster
                for doc_id, cluster in cluster_ids.items()
            }
    return cluster_ids


def apply_random_edits(original, n_edits, seed):
    rng, result = random.Random(seed), list(original)
    for i in range(n_edits):
        position = rng.randrange(len(result))
        result[position : position + rng.randint(0, 1)] = [f"edit{seed}x{i}"]
    return result


def collect_cluster_ids(df):
    return {row.doc_id: row.class_id for row in df.collect()}


def sketch_match_rate(left, right, sketcher=OrderMinHash(n_sketches=600)):
    left_buckets, right_buckets = sketcher.sketch(
        pa.array([" ".join(left), " ".join(right)])
    ).field("buckets")
    return np.mean(np.equal(left_buckets.as_py(), right_buckets.as_py()))


SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=120)


@given(SEQUENCES, SEQUENCES)
@settings(deadline=None)
def test_banded_alignment_matches_full_lcs(left, right):
    length = int(lcs_length(left, right))
    left, right = (np.array(sequence, np.uint64) for sequence in (left, right))
    assert has_common_subsequence(left, right, length) and not has_common_subsequence(
        left, right, length + 1
    )


def test_band_widens_for_large_offset():
    seq = np.arange(1, 3001, dtype=np.uint64)
    assert banded_lcs_length(seq, seq + 300, margin=32) == 0
    assert has_common_subsequence(seq, seq + 300, 2700) and not has_common_subsequence(
        seq, seq + 300, 2701
    )


def test_sketches_are_sensitive_to_edits_order_and_repetition():
    first, second = words(2000, 1), words(2000, 2)
    assert sketch_match_rate(first + second[:500], first) == pytest.approx(
        0.8**3, abs=0.07
    )
    # With the halves swapped, sketches match only if all three min-hashes are in the same half.
    assert sketch_match_rate(first + second, second + first) == pytest.approx(
        2 / 8, abs=0.07
    )
    assert sketch_match_rate(first + first, first) == pytest.approx(1 / 8, abs=0.05)


def test_chunking_long_text_does_not_change_sketch(monkeypatch):
    texts = pa.array([prose(1, 100)])
    expected = OrderMinHash().sketch(texts)
    monkeypatch.setattr(order_minhash, "CELLS_AT_ONCE", 80)
    assert OrderMinHash().sketch(texts) == expected


@pytest.fixture(scope="module")
def crowded_corpus():
    """Near-threshold variants, an edit chain, exact duplicates and texts sharing only a passage."""
    base = words(150, "crowd")
    passage = words(100, "passage")
    chain = [words(200, "chain")]
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], 3, f"c{step}"))
    texts = [apply_random_edits(base, i % 7, i) for i in range(120)] + chain
    texts += [words(10 + i, i) + passage for i in range(60)]
    texts += [
        base[75:] + base[:75],
        base + base,
        *(words(90, -n) for n in range(1, 30)),
    ]
    random.Random(0).shuffle(texts)
    return [" ".join(text) for text in texts]


@pytest.mark.parametrize("block_docs", [1000, 9])
def test_clusters_match_brute_force(spark, crowded_corpus, block_docs):
    expected = brute_force_clusters(dict(enumerate(crowded_corpus)))
    clustered_df = NearDuplicateDetector(block_docs=block_docs).classify(
        make_documents_df(spark, crowded_corpus)
    )
    assert collect_cluster_ids(clustered_df) == expected
    assert 40 < max(Counter(expected.values()).values()) < 120


def test_clusters_match_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force_clusters(stored(sample_dir, "documents", "doc_id", "text"))
    assert collect_cluster_ids(queries.near_duplicates(spark, sample_dir)) == expected


def test_handles_edge_case_rows(spark):
    long_doc = words(120_000, "long")
    expected = [
        (-5, None, -5),
        (1, "", -5),
        (2, " \n", -5),
        (3, "Two words", 3),
        (4, "two\tWORDS", 3),
        (5, "two words more", 5),
        (6, " ".join(long_doc), 6),
        (2**62, " ".join(apply_random_edits(long_doc, 200, 1)), 6),
        (8, " ".join(long_doc[:20_000]), 8),
        (9, prose(1), 9),
        (9, prose(1), 9),
        (10, prose(1), 9),
        (None, prose(1), None),
    ]
    ids, texts, _ = zip(*expected)
    actual = (
        NearDuplicateDetector()
        .classify(with_clashing_columns(make_documents_df(spark, texts, ids)))
        .collect()
    )
    assert Counter((row.doc_id, row.text, row.class_id) for row in actual) == Counter(
        expected
    )
    assert_input_columns_preserved(actual, "class_id")


def test_drop_keeps_one_row_per_cluster(spark):
    docs = make_documents_df(
        spark, [prose(1)] * 5 + [prose(2)], [3, 3, 4, None, None, 7]
    )
    deduped = NearDuplicateDetector().drop(with_clashing_columns(docs)).collect()
    assert Counter(row.doc_id for row in deduped) == {3: 1, None: 2, 7: 1}
    assert_input_columns_preserved(deduped)


def test_empty_input_returns_no_rows(spark):
    assert (
        NearDuplicateDetector().classify(make_documents_df(spark, [])).collect() == []
    )
