"""Tests for range coder round trips and token archive parity with the tokenizers library."""

import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.support import make_documents_df, prose, stored, with_clashing_columns
from tests.support import assert_same_rows
from tickerloom.llm import queries
from tickerloom.llm.tokens import word_cache
from tickerloom.llm.tokens.archive import read_archive, write_archive
from tickerloom.llm.tokens.range_coder import (
    ID_BITS,
    CorruptBlockError,
    decode_block,
    encode_block,
)

TOKENIZER_FILE = queries.get_tokenizer_path(queries.ARCHIVE_TOKENIZER)
RNG = np.random.default_rng(0)

# Text fragments that could break word splitting, or per-word lowercasing and Unicode composition.
EDGE_CASE_FRAGMENTS = [
    *"aJsΣİ梦1'.,!<| \n\t\x01\x0b\x1c\x85\xa0̸̌",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'ll",
]
TEXTS = st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(TOKENIZER_FILE)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def cache_and_tokenizer(request):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(request.param))
    return word_cache.CachingTokenizer(tokenizer.to_str()), tokenizer


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def bits_per_id(ids):
    block = encode_block(ids)
    assert decode_block(block).tolist() == ids.tolist()
    return 8 * len(block) / max(len(ids), 1)


@given(st.lists(st.integers(0, 5) | st.integers(0, 3000), max_size=40))
@settings(deadline=None, max_examples=30)
def test_short_blocks_round_trip(ids):
    bits_per_id(np.array(ids, np.int32))


@pytest.mark.parametrize("length", [0, 1, 511, 512, 513, 300_001])
def test_random_ids_round_trip_at_lane_boundaries(length):
    bits_per_id(RNG.integers(0, 1 << ID_BITS, length))


def test_each_context_order_compresses_patterns_lower_orders_miss():
    skewed_ids = RNG.choice([7, 40_000], 200_000, p=[0.95, 0.05])
    assert bits_per_id(skewed_ids) < 0.5
    # Order 1: IDs are uniformly distributed, but each has only one successor.
    assert bits_per_id(np.tile(RNG.permutation(1009), 200)) < 1
    # Order 2: each ID has many successors, but most ID pairs have only one.
    assert bits_per_id(np.tile(RNG.integers(0, 256, 4001), 50)) < 2.5
    assert bits_per_id(RNG.integers(0, 256, 200_000)) < 8.3


def test_detects_block_corruption_at_any_offset():
    block = encode_block(RNG.integers(0, 100, 600))
    # Deliberately corrupt the block by flipping one bit or truncating it.
    for i in range(len(block)):
        for corrupted in (
            block[:i] + bytes([block[i] ^ 4]) + block[i + 1 :],
            block[:i],
        ):
            with pytest.raises(CorruptBlockError):
                decode_block(corrupted)


@pytest.mark.parametrize("bad_id", [-1, 1 << ID_BITS])
def test_rejects_out_of_range_token_ids(bad_id):
    with pytest.raises(ValueError, match="token ids"):
        encode_block(np.array([1, bad_id]))


@given(st.lists(st.none() | TEXTS, min_size=1))
@settings(deadline=None, max_examples=300)
def test_cached_encoding_matches_reference_tokenizer(cache_and_tokenizer, texts):
    cache, tokenizer = cache_and_tokenizer
    ids, offsets = cache.encode(pa.array(texts, pa.string()))
    actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
    assert actual == [encode_text(tokenizer, text) for text in texts]


def test_cache_eviction_does_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(word_cache, "CACHE_SLOTS", 128)
    monkeypatch.setattr(word_cache, "CACHE_IDS", 1000)
    cache = word_cache.CachingTokenizer(tokenizer.to_str())
    for text in map(prose, range(40)):
        assert cache.encode(pa.array([text]))[0].tolist() == encode_text(
            tokenizer, text
        )
    assert 0 < len(cache.ids) < 1500


def test_cached_encoding_matches_reference_for_all_edge_case_triples(tokenizer):
    texts = ["".join(fragments) for fragments in product(EDGE_CASE_FRAGMENTS, repeat=3)]
    ids, _ = word_cache.CachingTokenizer(tokenizer.to_str()).encode(pa.array(texts))
    assert ids.tolist() == [
        token_id for text in texts for token_id in encode_text(tokenizer, text)
    ]


def test_archive_round_trips_edge_cases_across_files_and_blocks(
    spark, tokenizer, tmp_path
):
    rows = [(-3, None), (0, ""), (1, "b"), (1, "b"), (1, "c"), (2, prose("long", 9000))]
    rows += [(10 + 7 * i, prose(i)) for i in range(120)] + [(None, "last")]
    ids, texts = zip(*reversed(rows))
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs = with_clashing_columns(make_documents_df(session, texts, ids))
    path = f"{tmp_path}/archive"
    write_archive(docs, path, TOKENIZER_FILE, end_id=2, block_text_bytes=5000)

    encoded = [[*encode_text(tokenizer, text), 2] for _, text in rows]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (doc_id, start, len(tokens), tokens)
        for (doc_id, _), start, tokens in zip(rows, starts, encoded)
    ]
    assert read_archive(session, path).orderBy("start").collect() == expected

    files = sorted((tmp_path / "archive").glob("part-*"))
    blocks = [
        block for file in files for block in pq.read_table(file)["block"].to_pylist()
    ]
    assert 1 < len(files) < len(blocks)
    assert np.concatenate([*map(decode_block, blocks)]).tolist() == sum(encoded, [])


def test_read_archive_raises_on_corrupt_block(spark, tmp_path):
    write_archive(
        make_documents_df(spark, [prose(1)]), f"{tmp_path}/sound", TOKENIZER_FILE, 2
    )
    blocks_df = spark.read.parquet(f"{tmp_path}/sound")
    # Deliberately corrupt the block by overwriting two bytes.
    corrupted_df = blocks_df.selectExpr(
        "* EXCEPT (block)", "overlay(block PLACING X'DEAD' FROM 40) block"
    )
    corrupted_df.write.parquet(f"{tmp_path}/damaged")
    with pytest.raises(PythonException, match="checksum"):
        read_archive(spark, f"{tmp_path}/damaged").collect()


def test_archive_handles_empty_input(spark, tmp_path):
    write_archive(
        make_documents_df(spark, []), f"{tmp_path}/archive", TOKENIZER_FILE, 2
    )
    assert read_archive(spark, f"{tmp_path}/archive").collect() == []


def test_archive_matches_reference_on_sample_data(spark, tokenizer, small_dir):
    expected, start = [], 0
    for doc_id, text in sorted(
        stored(small_dir, "documents", "doc_id", "text").items()
    ):
        ids = np.array([*encode_text(tokenizer, text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.token_archive(spark, small_dir), expected)
