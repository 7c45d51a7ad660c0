"""Removal of passages of many words that stand anywhere else, by seed and extend.

1. Seeds: of the short word runs in every window of the wanted length, the one
   with the least hash is the window's anchor.  Equal windows have their anchor
   at the same place, so only texts that share an anchor can share a passage.
   Neighbouring windows mostly have one anchor, and form one stretch with it.
2. Extension in full: occurrences of an anchor whose whole stretches are equal,
   word for word to both sides, repeat each other.  Counting stretches finds
   them without pairing occurrences, however many there are.
3. Extension in part: where an anchor has different stretches, as at the ends
   of a passage, their windows are compared one by one, again by counting.

What is covered is joined to maximal runs and removed at once.  Words are
compared by 128-bit hashes of their sequences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanelens.llm.store import saved, saved_meanwhile
from lanelens.llm.text import AS_WRITTEN, mix, stream, text_blocks, word_hashes

# Multipliers of the two sequence hashes, and their inverses modulo 2**64.
_FACTORS = [int(f) | 5 for f in stream(2, 11)]
_powers = {f: np.ones(1, np.uint64) for f in (*_FACTORS, *(pow(f, -1, 1 << 64) for f in _FACTORS))}
# More places than a text can have words.
_PLACE = np.uint64((1 << 30) - 1)


@dataclass(frozen=True)
class RepeatedSpans:
    """Passages of at least ``words`` words that stand elsewhere too; anchors are runs of ``anchor_words``."""

    words: int = 50
    anchor_words: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.anchor_words < self.words:
            raise ValueError("anchors must be shorter than passages")


def _powers_of(factor: int, n: int) -> np.ndarray:
    if len(_powers[factor]) < n:
        _powers[factor] = np.multiply.accumulate(np.r_[np.uint64(1), np.full(2 * n, factor, np.uint64)])
    return _powers[factor][:n]


class _Sequences:
    """Hashes of any runs of a block's words, from running sums."""

    def __init__(self, words: np.ndarray) -> None:
        self.sums = [np.r_[np.uint64(0), np.cumsum(words * _powers_of(f, len(words)))] for f in _FACTORS]
        self.back = [_powers_of(pow(f, -1, 1 << 64), len(words) + 1) for f in _FACTORS]

    def between(self, first: np.ndarray, end: np.ndarray, which: int) -> np.ndarray:
        sums = self.sums[which]
        return mix((sums[end] - sums[first]) * self.back[which][first] + (end - first).astype(np.uint64))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def stretches(words: np.ndarray, rows: np.ndarray, how: RepeatedSpans) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor, as (row, first word of the first window, windows, anchor, two hashes of all words).

    Word numbers count from the block's first word.
    """
    n = len(words) - how.words + 1
    if n < 1:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64, np.uint64))
    whole = _Sequences(words)
    starts = np.arange(len(words) - how.anchor_words + 1)
    anchors = whole.between(starts, starts + how.anchor_words, 0)
    # Of equal hashes the last one counts: the low bits have the place instead, counted backwards.
    ranked = (anchors & ~_PLACE) | (_PLACE - starts.astype(np.uint64))
    chosen = (_PLACE - (_least(ranked, how.words - how.anchor_words + 1) & _PLACE)).astype(np.int64)
    inside = rows[:n] == rows[how.words - 1:]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | (chosen[1:] != chosen[:-1]) | (rows[1:n] != rows[:n - 1])
    first = np.flatnonzero(begins)
    count = np.add.reduceat(inside, first, dtype=np.int64) if len(first) else np.empty(0, np.int64)
    end = first + count + how.words - 1
    return (rows[first], first, count, anchors[chosen[first]], *(whole.between(first, end, k) for k in (0, 1)))


def _first_words(rows: np.ndarray, n: int) -> np.ndarray:
    """The number of the first word of each row."""
    counts = np.bincount(rows, minlength=n)
    return np.cumsum(counts) - counts


def _stretch_rows(batches: Iterator[pa.RecordBatch], how: RepeatedSpans) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, data, offsets in text_blocks(batch.column("text")):
            words, rows = word_hashes(data, offsets, AS_WRITTEN)
            of, first, count, *hashes = stretches(words, rows, how)
            place = pa.array(of + at)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(place), batch.column("text_hash").take(place),
                 pa.array((first - _first_words(rows, len(offsets) - 1)[of]).astype(np.int32)), pa.array(count.astype(np.int32)),
                 *(pa.array(h.view(np.int64)) for h in hashes)],
                ["doc_id", "text_hash", "first", "windows", "anchor", "a", "b"])


def _window_rows(batches: Iterator[pa.RecordBatch], how: RepeatedSpans) -> Iterator[pa.RecordBatch]:
    """Every single window of the stretches in ``open``: its row, first word, whether it is known to repeat, and two hashes."""
    for batch in batches:
        for at, data, offsets in text_blocks(batch.column("text")):
            words, rows = word_hashes(data, offsets, AS_WRITTEN)
            begin = _first_words(rows, len(offsets) - 1)
            own = batch.column("open").slice(at, len(offsets) - 1)
            spans = own.flatten()
            of = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy())
            first, count = (spans.field(k).to_numpy().astype(np.int64) for k in (0, 1))
            settled = np.repeat(spans.field(2).to_numpy(zero_copy_only=False), count)
            of = np.repeat(of, count)
            start = np.repeat(first, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            whole, there = _Sequences(words), start + begin[of]
            place = pa.array(of + at)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(place), batch.column("text_hash").take(place), pa.array(start.astype(np.int32)), pa.array(settled),
                 *(pa.array(whole.between(there, there + how.words, k).view(np.int64)) for k in (0, 1))],
                ["doc_id", "text_hash", "first", "settled", "a", "b"])


def _same_row(left: DataFrame, right: DataFrame) -> Column:
    return left["doc_id"].eqNullSafe(right["doc_id"]) & left["text_hash"].eqNullSafe(right["text_hash"])


def _per_row(spans: DataFrame, span: Column, name: str) -> DataFrame:
    """The spans of each row of the documents as one array; a text has at most one for each of its words."""
    return spans.groupBy("doc_id", "text_hash").agg(F.collect_list(span).alias(name))


def _hashed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))


def _several_times(rows: DataFrame, *columns: str) -> DataFrame:
    """The values of ``columns`` that stand in more than one row."""
    return rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("times")).where("times > 1").select(*columns)


def _seeded(docs: DataFrame, how: RepeatedSpans) -> DataFrame:
    """The stretches whose anchor stands anywhere else too."""
    columns = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash long, first int, windows int, anchor long, a long, b long"
    with saved_meanwhile(docs.mapInArrow(lambda b: _stretch_rows(b, how), columns), "stretches") as found, \
            saved_meanwhile(_several_times(found, "anchor"), "seeds") as seeds:
        return saved(found.join(seeds, "anchor"), "seeded-stretches")


def repeated_windows(docs: DataFrame, how: RepeatedSpans = RepeatedSpans()) -> DataFrame:
    """``doc_id, text_hash, spans``: the runs of windows of a row that stand elsewhere too, by the word they begin with."""
    docs = _hashed(docs)
    seeded = _seeded(docs, how)
    place = F.xxhash64("doc_id", "text_hash", "first")
    # One occurrence of each different stretch is enough to compare its windows with those of others.
    alike = seeded.groupBy("anchor", "a", "b").agg((F.count(F.lit(1)) > 1).alias("repeated"), F.min(place).alias("example"))
    with saved_meanwhile(alike, "equal-stretches") as alike, \
            saved_meanwhile(_several_times(alike, "anchor").withColumn("several", F.lit(True)), "anchors") as several, \
            saved_meanwhile(alike.join(several, "anchor", "left").where("repeated or several"), "judged-stretches") as judged:
        compared = F.col("several").isNotNull() & (~F.col("repeated") | (place == F.col("example")))
        seeded = saved(seeded.join(judged, ["anchor", "a", "b"])
                       .select("doc_id", "text_hash", "first", "windows", "repeated", compared.alias("compared")), "judged-places")
    unclear = _per_row(seeded.where("compared"), F.struct("first", "windows", "repeated"), "open")
    texts = docs.join(unclear, _same_row(docs, unclear)).select(docs["doc_id"], docs["text_hash"], "text", "open")
    columns = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash long, first int, settled boolean, a long, b long"
    with saved_meanwhile(texts.mapInArrow(lambda b: _window_rows(b, how), columns), "windows") as windows, \
            saved_meanwhile(_several_times(windows, "a", "b"), "repeated-windows") as again:
        single = windows.where("not settled").join(again, ["a", "b"]).select("doc_id", "text_hash", "first", F.lit(1).alias("windows"))
        whole = seeded.where("repeated").select("doc_id", "text_hash", "first", "windows")
        return saved(_per_row(whole.unionByName(single), F.struct("first", "windows"), "spans"), "repeated-spans")


def _kept(batches: Iterator[pa.RecordBatch], how: RepeatedSpans) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc_id, text, spans in zip(*(batch.column(c) for c in ("doc_id", "text", "spans")), strict=True):
            words = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()  # at exactly the white space of word_hashes
            n, runs = len(words), []
            for first, windows in sorted((s["first"], s["windows"]) for s in spans.as_py() or ()):
                end = first + windows + how.words - 1
                if runs and first <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], end)
                else:
                    runs.append([first, end])
            for first, end in reversed(runs):
                del words[first:end]
            out.append((doc_id, n, n - len(words), b" ".join(words), runs))
        ids, n, removed, texts, runs = zip(*out, strict=True) if out else [()] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, batch.column("doc_id").type), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string()),
             pa.array(runs, pa.list_(pa.list_(pa.int64())))], ["doc_id", "n_words", "n_removed", "text", "removed"])


def remove_repeated_spans(docs: DataFrame, how: RepeatedSpans = RepeatedSpans()) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_words, n_removed, text, removed``.

    Every word is removed that is part of a window of ``how.words`` words whose
    sequence begins anywhere else too, in another row or the same one; no copy
    stays.  ``text`` has the words left, joined by one blank, and ``removed``
    the maximal runs taken out, as first word and the one after the last.
    Rows with equal ids or of equal content count as different places.  Null
    texts have no words, and texts with fewer than ``how.words`` words stay.
    Other columns are ignored; an empty table gives an empty result.
    """
    spans = repeated_windows(docs, how)
    docs = _hashed(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.join(spans, _same_row(docs, spans), "left").select(docs["doc_id"], "text", "spans")
            .mapInArrow(lambda b: _kept(b, how), f"doc_id {kind}, n_words long, n_removed long, text string, removed array<array<long>>"))
