"""Tests for line and sentence-span deduplication against sequential reference implementations."""

import random
import re
from collections import Counter
from itertools import groupby, product

import pytest

from tests.llm.support import (
    assert_input_columns_preserved,
    make_documents_df,
    prose,
    run_sql,
    make_sentence,
    split_words,
    stored,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_by_key
from tickerloom.llm import queries
from tickerloom.llm.dedup.lines import select_fingerprints, remove_repeated_lines
from tickerloom.llm.dedup.sentences import remove_repeated_spans

SENTENCE = re.compile(
    r"""(?=\S).*?(?:[.!?]["')\]]?(?=\s|$)|\S(?=[^\S\n]*$))""", re.M | re.ASCII
)


def reference_line_dedup(texts, length, min_words=float("inf")):
    seen, results = set(), []
    for text in texts:
        lines = text.split("\n")
        nonblank = [i for i, line in enumerate(lines) if line.strip()]
        removed = set()
        for start, count in product(range(len(nonblank)), range(1, length + 1)):
            run = tuple(lines[i].strip() for i in nonblank[start : start + count])
            is_long = count == length or len(split_words(" ".join(run))) >= min_words
            if len(run) == count and is_long:
                if run in seen:
                    removed.update(
                        range(nonblank[start], nonblank[start + count - 1] + 1)
                    )
                seen.add(run)
        kept_lines = (line for i, line in enumerate(lines) if i not in removed)
        results.append(("\n".join(kept_lines), sorted(removed)))
    return results


def reference_span_dedup(texts, length=3, span_words=25, min_words=4):
    seen, results = set(), []
    for text in texts:
        sentences, duplicate_indices = list(SENTENCE.finditer(text)), set()
        for start, count in product(range(len(sentences)), range(1, length + 1)):
            span = tuple(match[0] for match in sentences[start : start + count])
            is_long = count == length or len(split_words(" ".join(span))) >= span_words
            if len(span) == count and is_long:
                if span in seen:
                    duplicate_indices.update(range(start, start + count))
                seen.add(span)
        runs = groupby(range(len(sentences)), duplicate_indices.__contains__)
        runs = [list(run) for is_duplicate, run in runs if is_duplicate]
        ranges = [(sentences[run[0]].start(), sentences[run[-1]].end()) for run in runs]
        results.append(
            [x for x in ranges if len(split_words(text[slice(*x)])) >= min_words]
        )
    return results


@pytest.mark.parametrize("length", [1, 2, 3, 5])
def test_removes_duplicate_runs_regardless_of_line_frequency(spark, length):
    rng = random.Random(length)
    lines = ["a", "b", "c", "d", " a\r", "", " "]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 25))) for _ in range(150)]
    rows = (
        remove_repeated_lines(make_documents_df(spark, texts), length)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, row.removed_lines) for row in rows] == reference_line_dedup(
        texts, length
    )


@pytest.mark.parametrize("line_words", [(60,), (30, 30), (59, 1), (9,), (2, 1)])
def test_removes_duplicate_passages_of_one_or_two_lines(spark, line_words):
    passage = "\n".join(
        make_sentence(seed, length) for seed, length in enumerate(line_words)
    )
    cases = [
        (f"Title\n{passage}\nEnd", f"Title\n{passage}\nEnd"),
        (f"Above\n{passage}\nBelow", "Above\nBelow"),
        (passage, ""),
        (f"{passage}\n{make_sentence('own')}\nTitle", f"{make_sentence('own')}\nTitle"),
    ]
    texts, expected = zip(*cases)
    actual = (
        remove_repeated_lines(make_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert tuple(row.text for row in actual) == expected


@pytest.mark.parametrize("settings", [(3, 3), (4, 6)])
def test_removes_duplicate_runs_meeting_min_words(spark, settings):
    rng = random.Random(settings[0])
    lines = [
        "",
        " ",
        *(
            " \t".join(f"{digit}" * n) + "\r"
            for digit in range(7)
            for n in (1, 2, 4, 7)
        ),
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(150)]
    rows = (
        remove_repeated_lines(make_documents_df(spark, texts), *settings)
        .orderBy("doc_id")
        .collect()
    )
    expected = reference_line_dedup(texts, *settings)
    assert [(row.text, row.removed_lines) for row in rows] == expected


def test_winnowing_covers_every_window_at_expected_density(spark):
    text = "\n".join(f"line {i}" for i in range(3000))
    selected = sorted(
        row.line
        for row in select_fingerprints(make_documents_df(spark, [text]), 7).collect()
    )
    assert max(b - a for a, b in zip([-1, *selected], [*selected, 3000])) <= 7
    assert len(selected) == pytest.approx(3000 * 2 / 8, rel=0.1)


def test_line_dedup_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries.LINE_DEDUP_SQL)
    assert_same_rows(queries.line_dedup(spark, sample_dir), expected)
    assert any(n_removed for *_, n_removed in expected)


def test_line_dedup_handles_edge_cases(spark):
    long_text = "\n".join(f"line {i}" for i in range(40_000))
    cases = [
        (None, "a\nb\nc", "a\nb\nc"),
        (1, None, None),
        (2, "", ""),
        (3, "a\nb\nc", "a\nb\nc"),
        (3, "a\nb\nc", "a\nb\nc"),
        (4, "é\na\n\nb\nc\n\n😀", "é\n\n😀"),
        (4, "é\na\n\nb\nc\n\n😀", "é\n\n😀"),
        (4, "x\ny\nz", "x\ny\nz"),
        (5, long_text, long_text),
        (6, f"{long_text}\nend", "end"),
        *((doc_id, "a\nb\nc", "") for doc_id in range(7, 400)),
    ]
    ids, texts, _ = zip(*cases)
    actual = remove_repeated_lines(
        with_clashing_columns(make_documents_df(spark, texts, ids))
    ).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        case[::2] for case in cases
    )
    assert_input_columns_preserved(actual)


@pytest.mark.parametrize("settings", [(1, 999, 0), (3, 999, 0), (3, 999, 9), (4, 6, 0)])
def test_removes_duplicate_sentence_spans(spark, settings):
    rng = random.Random(settings[0])
    fragments = ["Één twee.", "Pi is 3.14!", '"Who?"', "(So 😀 it is.)", "no stop", "?"]
    separators = [" ", " ", " ", "  ", "\n", " \r\n\n"]
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice(separators)
            for _ in range(rng.randint(0, 14))
        )
        for _ in range(150)
    ]
    deduped_df = remove_repeated_spans(
        make_documents_df(spark, texts), *settings
    ).orderBy("doc_id")
    expected = reference_span_dedup(texts, *settings)
    for row, text, ranges in zip(deduped_df.collect(), texts, expected, strict=True):
        assert row.removed_spans == ranges
        for start, end in reversed(ranges):
            text = text[:start] + text[end:]
        assert row.text.split() == text.split()
        assert ranges or row.text == text


@pytest.mark.parametrize("sentence_words", [(2, 1, 1), (8, 8, 8)])
def test_removes_duplicate_spans_of_short_sentences(spark, sentence_words):
    passage = " ".join(
        make_sentence(seed, length) for seed, length in enumerate(sentence_words)
    )
    docs = make_documents_df(spark, [passage, f"Before. {passage} After."])
    actual = remove_repeated_spans(docs).orderBy("doc_id").collect()
    assert [row.text for row in actual] == [passage, "Before. After."]


def test_span_dedup_matches_reference_on_sample_data(spark, sample_dir):
    texts = dict(sorted(stored(sample_dir, "documents", "doc_id", "text").items()))
    rows = collect_by_key(queries.span_dedup(spark, sample_dir), "doc_id")
    expected = [
        sum(end - start for start, end in x)
        for x in reference_span_dedup(texts.values())
    ]
    assert [rows[doc_id].n_removed_chars for doc_id in texts] == expected
    assert any(expected) and not all(expected)


def test_span_dedup_handles_edge_cases(spark):
    passage = prose("passage", 4)
    long_text = prose("long", 15_000)
    unique_text = make_sentence(1)
    chinese = "".join(f"第{number}句。" for number in range(25))
    cases = [
        (None, passage, passage),
        (1, None, None),
        (2, "", ""),
        (3, passage, passage),
        (3, passage, passage),
        (4, f"{unique_text} {passage} End.", f"{unique_text} End."),
        (5, f"Top.\n{passage} Tail.", "Top.\nTail."),
        (6, f"Head. {passage}\nFoot.", "Head.\nFoot."),
        (7, f"{passage}\nRest.", "Rest."),
        (8, "Yes. No. Yes. Go.", "Yes. No. Yes. Go."),
        (9, "Yes. No. Yes. Stop.", "Yes. No. Yes. Stop."),
        (10, long_text, long_text),
        (11, f"New. {long_text}", "New."),
        (12, chinese, chinese),
        (13, f"头。{chinese}尾。", "头。尾。"),
        (14, make_sentence(2, 60), make_sentence(2, 60)),
        (15, f"Before. {make_sentence(2, 60)} After.", "Before. After."),
        *((doc_id, passage, "") for doc_id in range(16, 400)),
    ]
    ids, texts, _ = zip(*cases)
    actual = remove_repeated_spans(
        with_clashing_columns(make_documents_df(spark, texts, ids))
    ).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        case[::2] for case in cases
    )
    assert_input_columns_preserved(actual)


@pytest.mark.parametrize("operator", [remove_repeated_lines, remove_repeated_spans])
@pytest.mark.parametrize("texts", [[], [None]])
def test_dedup_handles_empty_input_and_null_text(spark, operator, texts):
    assert [
        row.text for row in operator(make_documents_df(spark, texts)).collect()
    ] == texts
