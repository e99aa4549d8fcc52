"""End-to-end tests that each stage's output feeds the next, on sample and edge-case data."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.support import (
    make_documents_table,
    make_documents_df,
    junk,
    prose,
    make_sentence,
    split_words,
    stored,
    with_clashing_columns,
)
from tickerloom.cluster import stage_as_parquet
from tickerloom.llm import queries
from tickerloom.llm.tables import read_texts

REFERENCE_TOKENIZER = SentencePieceProcessor(
    model_file=queries.get_tokenizer_path(queries.PIECE_MODEL)
)


def stage_results(spark, docs, data_dir, preprocess=lambda docs: docs):
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == make_documents_df(spark, []).dtypes
        docs = stage_as_parquet(stage(spark, preprocess(docs), data_dir), name)
        results.append(docs.collect())
    return results


def write_labels(data_dir, labels):
    columns = {"doc_id": pa.array(labels.keys(), pa.int64())}
    columns["quality"] = pa.array(labels.values(), pa.int32())
    pq.write_table(pa.table(columns), data_dir / "labels.parquet")


def test_stage_outputs_on_sample_data(spark, sample_dir):
    docs = read_texts(spark, sample_dir)
    filtered, line_deduped, near_deduped, mixed, encoded = stage_results(
        spark, docs, sample_dir
    )
    ids = [
        {row.doc_id for row in rows}
        for rows in (filtered, line_deduped, near_deduped, mixed)
    ]
    labels = stored(sample_dir, "labels", "doc_id", "quality")
    assert sum(
        (doc_id in ids[0]) == label for doc_id, label in labels.items()
    ) > 0.97 * len(labels)
    assert ids[0] > ids[1] > ids[2] > ids[3]
    assert set(line_deduped) - set(filtered) and all(
        row.n_chars == len(row.text) for row in line_deduped
    )
    assert set(line_deduped) > set(near_deduped) > set(mixed)
    assert len({row.text for row in near_deduped}) == len(near_deduped)

    n_words_before, n_words_after = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (near_deduped, mixed)
    )
    assert n_words_after == pytest.approx(1.5 * n_words_before, rel=0.03)
    decoded_counts = Counter(
        (row.doc_id, REFERENCE_TOKENIZER.decode(row.token_ids)) for row in encoded
    )
    assert decoded_counts == Counter((row.doc_id, row.text) for row in mixed)
    assert set(decoded_counts.values()) == {1, 2}


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    write_labels(tmp_path, {doc_id: int(doc_id >= 40) for doc_id in range(120)})
    texts = [*map(junk, range(40)), *map(prose, range(80))]
    boilerplate = "\n".join(make_sentence(f"notice{i}") for i in range(3))
    edge_cases = [
        (200, None),
        (201, ""),
        (None, prose("no id")),
        (202, prose("twice")),
        (202, prose("twice")),
        (203, prose("long", 8000)),
        (204, f"{prose('first')}\n{boilerplate}"),
        (205, f"{boilerplate}\n{prose('second')}"),
        (206, f"{prose('first')}\n{boilerplate}"),
        (207, f"{prose(0)} Indeed."),
        (208, junk(41)),
    ]
    ids = [*range(120), *(doc_id for doc_id, _ in edge_cases)]
    sources = [None if i % 2 else "web" for i in range(len(ids))]
    docs = make_documents_df(
        spark, texts + [text for _, text in edge_cases], ids, sources
    )
    results = stage_results(spark, docs, str(tmp_path), with_clashing_columns)
    _, line_deduped, near_deduped, mixed, encoded = results

    assert (205, prose("second"), len(prose("second"))) in {
        (*row[:2], row.n_chars) for row in line_deduped
    }
    id_counts = Counter(row.doc_id for row in near_deduped if row.text)
    assert id_counts == Counter([*range(40, 120), None, 202, 203, 204, 205])
    assert len(encoded) == len(mixed) > 0


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_labels(tmp_path, {})
    pq.write_table(make_documents_table([]), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
