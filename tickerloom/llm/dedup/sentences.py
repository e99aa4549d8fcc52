"""Removing passages that came earlier in the corpus, found as sliding spans of sentences.

Every run of a few consecutive sentences is hashed. All hashes of the corpus meet in one shuffle,
which awards each to the first document that holds it. A document then gives up the sentences of
every span that was not awarded to it. Since documents are told what they own rather than what they
lost, a passage that millions share is one row per task on the way in and one row on the way out.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.frames import WHITE_SPACE, packed, unpacked
from tickerloom.llm.texts import (
    STRIDE,
    Spans,
    TextBuffer,
    owners,
    run_hashes,
    sliced_udf,
    slices,
)

SPAN_SENTENCES = 3

# Fewer sentences make a span too if they have this many words, so long ones can't hide a passage.
SPAN_WORDS = 25

# Three one-word sentences, such as "Yes. No. Yes.", may repeat by chance. Any longer passage goes.
MIN_WORDS = 4

STOPS = ".!?"
CLOSERS = "\"')]"
FULL_WIDTH_STOPS = "。！？"

_CUT_TYPE = "struct<text: string, removed: array<struct<start: bigint, end: bigint>>>"
_RANGE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_CUT = pa.struct({"text": pa.string(), "removed": pa.list_(_RANGE)})


def remove_repeated_spans(
    docs: DataFrame,
    span_sentences: int = SPAN_SENTENCES,
    span_words: int = SPAN_WORDS,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Remove the sentences covered by any span that also starts at an earlier place.

    A span is ``span_sentences`` sentences in a row, or fewer that have ``span_words``. Earlier
    means in a document with a smaller ``doc_id``, or further up in the same one. Covered sentences
    that adjoin form a passage, which goes if it has ``min_words``. The white space on one side goes
    with it; a line break stays.

    Rewrites ``text`` and adds ``removed_spans``: each passage's ``start`` and ``end`` in code
    points of the old text. A null text stays null, and a wholly repeated one becomes empty. Rows
    that share an id don't count against each other. A row with a null id takes no part.
    """
    if span_sentences < 1:
        raise ValueError("span_sentences must be at least 1")
    doc_id = F.col("doc_id").cast("long")
    split = partial(_Sentences, span_sentences=span_sentences, span_words=span_words)
    owned = (
        docs.select(doc_id, "text")
        .dropna()
        .mapInArrow(partial(_span_rows, split), "doc_id bigint, span bigint")
        .groupBy("span")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .agg(F.collect_list("span").alias("owned"))
    )
    cut = sliced_udf(partial(_cut, split, min_words), _CUT_TYPE)
    text = F.when(F.isnotnull("doc_id"), F.col("row.text"))
    rows = packed(docs, doc_id=doc_id).join(owned, "doc_id", "left")
    return unpacked(
        rows.withColumn("cut", cut(text, "owned")),
        text=F.coalesce("cut.text", "row.text"),
        removed_spans=F.col("cut.removed"),
    )


class _Sentences:
    """The sentences of some texts, and the spans that they make.

    A sentence ends at a line break, at a full-width stop, and before white space that follows one
    of ``STOPS``, with or without one of ``CLOSERS`` between.
    """

    def __init__(self, texts: pa.Array, span_sentences: int, span_words: int) -> None:
        self.buffer = TextBuffer(texts)
        self.ranges, self.words_before = self._split()
        self.text = owners(self.ranges.bounds)
        hashes = self.buffer.hashes(self.ranges)
        spans = []
        for length in range(1, span_sentences + 1):
            runs = run_hashes(hashes, length)
            starts = np.flatnonzero(self.text[: len(runs)] == self.text[length - 1 :])
            n_words = self.words_before[starts + length] - self.words_before[starts]
            starts = starts[(length == span_sentences) | (n_words >= span_words)]
            spans.append((starts, starts + length, runs[starts]))
        self.span_starts, self.span_ends, self.span_hashes = map(
            np.concatenate, zip(*spans)
        )
        self.span_texts = self.text[self.span_starts]

    def _split(self) -> tuple[Spans, np.ndarray]:
        data = self.buffer.data
        classes = self.buffer.classes(WHITE_SPACE, STOPS, CLOSERS)
        solid = classes != 1
        full_stop = np.zeros(len(data), bool)
        leads = np.flatnonzero(data >= 0xE0)
        for one, two, three in (stop.encode() for stop in FULL_WIDTH_STOPS):
            found = (
                (data[leads] == one)
                & (data[leads + 1] == two)
                & (data[leads + 2] == three)
            )
            full_stop[leads[found] + 2] = True
        starts = np.flatnonzero(solid & np.roll(~solid | full_stop, 1))
        ends = np.flatnonzero(solid & (np.roll(~solid, -1) | full_stop)) + 1

        last = classes[ends - 1]
        before_last = classes[ends - 2]
        closes = (last == 2) | (last == 3) & (before_last == 2) | full_stop[ends - 1]
        n_words_above = np.searchsorted(starts, np.flatnonzero(data == ord("\n")))
        closes[n_words_above[n_words_above > 0] - 1] = True
        words_before = np.concatenate([[0], np.flatnonzero(closes) + 1])
        return self.buffer.spans(starts[words_before[:-1]], ends[closes]), words_before


_Splitter = Callable[[pa.Array], _Sentences]


def _span_rows(
    split: _Splitter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch["text"]):
            found = split(batch["text"][part])
            doc_ids = batch["doc_id"][part].take(found.span_texts)
            yield pa.record_batch(
                {"doc_id": doc_ids, "span": found.span_hashes.view(np.int64)}
            )


def _cut(
    split: _Splitter, min_words: int, texts: pa.Array, owned: pa.ListArray
) -> pa.Array:
    """Per text, what is left of it, or null if it is unchanged, and the ranges removed."""
    found = split(texts)
    repeats = ~_are_first(found, owned)
    opened, closed = (
        np.bincount(edges[repeats], minlength=len(found.text) + 1)
        for edges in (found.span_starts, found.span_ends)
    )
    covered = np.cumsum(opened - closed)[:-1] > 0

    continued = covered[1:] & covered[:-1] & (found.text[1:] == found.text[:-1])
    firsts = np.flatnonzero(covered & ~np.append(False, continued))
    lasts = np.flatnonzero(covered & ~np.append(continued, False))
    is_long = found.words_before[lasts + 1] - found.words_before[firsts] >= min_words
    passages: dict[int, list[tuple[int, int]]] = {}
    for first, last in zip(firsts[is_long], lasts[is_long]):
        passage = found.ranges.starts[first], found.ranges.ends[last]
        passages.setdefault(found.text[first], []).append(passage)

    results = [(None, [])] * len(texts)
    for row, ranges in passages.items():
        results[row] = _without(found.buffer, row, ranges)
    return pa.array(results, _CUT)


def _are_first(found: _Sentences, owned: pa.ListArray) -> np.ndarray:
    """For each span, whether its text owns it and doesn't hold it further up."""
    keys = found.span_hashes + found.span_texts.view(np.uint64) * STRIDE
    n_owned = owned.value_lengths().fill_null(0).to_numpy()
    owner = np.repeat(np.arange(len(owned), dtype=np.uint64), n_owned)
    owned_keys = owned.flatten().to_numpy().view(np.uint64) + owner * STRIDE
    different, first_places = np.unique(keys, return_index=True)
    first = np.zeros(len(keys), bool)
    first[first_places] = np.isin(different, owned_keys, assume_unique=True)
    return first


def _without(
    buffer: TextBuffer, row: int, ranges: list[tuple[int, int]]
) -> tuple[str, list]:
    """One text of the buffer without these byte ranges, and the ranges in its own code points."""
    starts, ends = zip(*ranges)
    around = zip([buffer.bounds[row], *ends], [*starts, buffer.bounds[row + 1] - 1])
    first, *later = (buffer.raw[start:end].decode() for start, end in around)
    kept, removed, position = [first], [], len(first)
    for (start, end), piece in zip(ranges, later):
        removed.append((position, position + len(buffer.raw[start:end].decode())))
        position = removed[-1][1] + len(piece)
        rest = piece.lstrip(WHITE_SPACE)
        ends_line = not rest or "\n" in piece[: len(piece) - len(rest)]
        if ends_line and kept[-1]:
            kept[-1:] = kept[-1].rstrip(WHITE_SPACE), piece
        else:
            kept.append(rest)
    return "".join(kept), removed
