"""Tests for BPE-dropout: round trips and parity with SentencePiece and a reference encoder."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    assert_input_columns_preserved,
    make_documents_df,
    prose,
    with_clashing_columns,
)
from tickerloom.llm import queries
from tickerloom.llm.texts import STRIDE, mix64
from tickerloom.llm.tokens.merge_dropout import Vocabulary
from tickerloom.llm.tokens.pieces import PieceCodec

MODEL_FILE = queries.get_tokenizer_path(queries.PIECE_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_FILE)

FRAGMENTS = [
    *"the ing tion a é 梦 😀 <s> <0x0A> . ; 12".split(),
    " ",
    "    ",
    "\n",
    "\r",
    "\x00",
]
TEXTS = st.text() | st.lists(st.sampled_from([*FRAGMENTS, "inthe" * 15, " " * 70])).map(
    "".join
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(Path(MODEL_FILE).read_bytes())


@pytest.fixture(scope="module")
def codec(spark):
    return PieceCodec(spark, MODEL_FILE)


def encode(vocabulary, texts, dropout, key=1):
    keys = np.full(len(texts), key, np.uint64)
    return vocabulary.encode(pa.array(texts, pa.string()), keys, dropout)


def reference_bpe_encode(text, dropout, key):
    """Encode ASCII text by repeatedly applying the highest-scoring merge not skipped by dropout."""
    symbols = list(enumerate(f" {text}".replace(" ", "▁")))
    while True:
        candidates = []
        for index, ((position, left), (_, right)) in enumerate(
            zip(symbols, symbols[1:])
        ):
            piece_id = REFERENCE_TOKENIZER.piece_to_id(left + right)
            if (
                piece_id
                and mix64((key + position * STRIDE) % 2**64 ^ piece_id) / 2**64
                >= dropout
            ):
                candidates.append(
                    (
                        -REFERENCE_TOKENIZER.get_score(piece_id),
                        index,
                        position,
                        left + right,
                    )
                )
        if not candidates:
            return [REFERENCE_TOKENIZER.piece_to_id(piece) for _, piece in symbols]
        _, index, *merged = min(candidates)
        symbols[index : index + 2] = [merged]


@given(st.lists(TEXTS.filter(lambda text: "▁" not in text), min_size=1))
@settings(deadline=None)
def test_encode_matches_sentencepiece_without_dropout(vocabulary, texts):
    assert encode(vocabulary, texts, 0).to_pylist() == REFERENCE_TOKENIZER.encode(
        texts, num_threads=1
    )


@given(st.lists(st.none() | TEXTS | st.just("▁a ▁"), min_size=1), st.floats(0, 1))
@settings(deadline=None)
def test_text_round_trips_at_any_dropout_rate(vocabulary, texts, dropout):
    assert vocabulary.decode(encode(vocabulary, texts, dropout)).to_pylist() == texts


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1])
def test_dropout_matches_reference_encoder(vocabulary, dropout):
    texts = [
        "the international understanding of it",
        "internationalisation" * 9,
        "a" + " " * 90,
    ]
    for key in (3, 2**64 - 1):
        expected = [reference_bpe_encode(text, dropout, key) for text in texts]
        assert encode(vocabulary, texts, dropout, key).to_pylist() == expected


def test_encoding_is_independent_of_window_size(vocabulary, monkeypatch):
    texts = [prose(1), "", "inthe" * 40, None, prose(2)]
    expected = encode(vocabulary, texts, 0.3)
    monkeypatch.setattr("tickerloom.llm.tokens.merge_dropout.WINDOW_SYMBOLS", 7)
    assert encode(vocabulary, texts, 0.3) == expected


def test_token_count_increases_with_dropout(vocabulary):
    lengths = [
        len(encode(vocabulary, [prose(1, 50)], dropout)[0])
        for dropout in (0, 0.1, 0.5, 1)
    ]
    assert lengths == sorted(set(lengths))
    assert lengths[-1] == len(prose(1, 50)) + 1


def test_decode_skips_special_and_invalid_token_ids(vocabulary):
    # The last ID is deliberately an incomplete UTF-8 sequence.
    ids = [
        1,
        *REFERENCE_TOKENIZER.encode("so"),
        None,
        -4,
        10**6,
        2,
        REFERENCE_TOKENIZER.piece_to_id("<0xE2>"),
    ]
    assert vocabulary.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        "so�"
    ]


def test_segmentations_vary_by_seed_and_id_but_not_by_partitioning(spark, codec):
    docs = make_documents_df(spark, [prose(1)] * 6)
    runs = [(docs, 1), (docs.coalesce(1), 1), (docs, 2)]
    baseline, coalesced, reseeded = (
        {
            row.doc_id: tuple(row.token_ids)
            for row in codec.encode(df, seed=seed).collect()
        }
        for df, seed in runs
    )
    assert baseline == coalesced
    assert len({*baseline.values(), *reseeded.values()}) == 12


def test_codec_handles_edge_cases(spark, codec):
    texts = [
        None,
        "",
        " ",
        "same",
        "same",
        "no id",
        prose("long", 15_000),
        "ab" * 20_000,
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, texts, [0, 1, 2, 3, 3, None, 5, 6])
    )
    rows = codec.decode(codec.encode(docs), into="decoded").collect()
    assert len(rows) == len(texts) and all(row.decoded == row.text for row in rows)
    assert all(row.n_tokens == len(row.token_ids or []) for row in rows)
    assert {row.text: row.token_ids for row in rows if not row.text} == {
        None: None,
        "": [],
    }
    assert_input_columns_preserved(rows, "token_ids")


def test_codec_handles_empty_input(spark, codec):
    assert codec.decode(codec.encode(make_documents_df(spark, []))).collect() == []


def test_encoding_is_lossless_on_sample_data(spark, sample_dir):
    rows = queries.sentence_pieces(spark, sample_dir).select("lossless").collect()
    assert len(rows) == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    assert all(row.lossless for row in rows)
