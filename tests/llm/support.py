"""Helpers for building small test corpora. All text is generated from random syllables."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_TYPES = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}

SYLLABLES = "ka lo mi ren tu sha é vor ni bel og ü da pre".split()
COMMON_WORDS = "the of and a to in".split()

# Names that operators use for their output or intermediate columns.
COLLIDING_COLUMN_NAMES = (
    "row count node root hub block place score size copies copy unit key cut owned figures"
    " removed text_hash fingerprint line kept N_WORDS class_id token_ids _share _range"
).split()


def words(count, seed):
    rng = random.Random(seed)
    rare_words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)
    )
    return [
        rng.choice(COMMON_WORDS) if rng.random() < 0.3 else word for word in rare_words
    ]


def make_sentence(seed, n_words=9):
    return " ".join(words(n_words, seed)).capitalize() + "."


def prose(seed, n_sentences=12):
    return " ".join(make_sentence(f"{seed}/{i}") for i in range(n_sentences))


def junk(seed):
    """Generate low-quality text: all caps, symbol-heavy, menu-like or repetitive, based on seed."""
    base_words = words(100, f"junk{seed}")
    return [
        " ".join(f"{word.upper()}!!" for word in base_words),
        " ".join(f"{word}###" for word in base_words),
        " | ".join(base_words),
        " ".join(word for word in base_words[:5] for _ in range(20)),
    ][seed % 4]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_table(texts, ids=None, sources=None):
    columns = (
        range(len(texts)) if ids is None else ids,
        texts,
        ["xx"] * len(texts),
        sources or ["web"] * len(texts),
        [None if text is None else len(text) for text in texts],
    )
    return pa.table(list(map(list, columns)), pa.schema(DOCUMENT_TYPES))


def make_documents_df(spark, texts, ids=None, sources=None):
    return spark.createDataFrame(make_documents_table(texts, ids, sources)).repartition(
        3
    )


def with_clashing_columns(rows):
    return rows.selectExpr(
        "*", *(f"'own' AS {name}" for name in COLLIDING_COLUMN_NAMES), "1 AS `a.b`"
    )


def assert_input_columns_preserved(rows, *output_columns):
    for row in rows:
        assert row["a.b"] == 1
        assert all(
            row[name] == "own"
            for name in COLLIDING_COLUMN_NAMES
            if name.lower() not in output_columns
        )


def stored(data_dir, table_name, key_col, value_col):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[key_col].to_pylist(), table[value_col].to_pylist()))


def run_sql(data_dir, statement):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    return connection.execute(statement).fetchall()
