"""Benchmark decontamination by Wu-Manber search for many word windows at once.

Each window of consecutive words of a benchmark item is a pattern over words.
The search looks at a block of words that ends at the current place: the shift
table says how far the next possible end of a pattern is, so most places are
skipped; where it says 0, the block picks a bucket of patterns with that
ending, and a direct comparison confirms the occurrence.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanelens.llm.store import keeping_columns

# Letters A-Z in lower case; digits, a-z and all non-ASCII bytes as they are; any other byte separates words.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text."""
    return bytes(text).translate(_WORDS).split()


class WindowSearch:
    """Wu-Manber tables for windows of one length."""

    def __init__(self, windows: dict[tuple[bytes, ...], frozenset], block: int = 3) -> None:
        self.length = len(next(iter(windows)))
        self.block = min(block, self.length)
        self.furthest = self.length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], frozenset]] = defaultdict(dict)
        for window, items in windows.items():
            for end in range(self.block, self.length + 1):
                part = window[end - self.block:end]
                self.shifts[part] = min(self.shifts.get(part, self.furthest), self.length - end)
            self.buckets[window[-self.block:]][window] = items

    def search(self, words: list[bytes]) -> Iterator[tuple[int, frozenset]]:
        """Each occurrence as (first word, items)."""
        end, block, length, furthest, shift_of = self.length, self.block, self.length, self.furthest, self.shifts.get
        while end <= len(words):
            ending = tuple(words[end - block:end])
            shift = shift_of(ending, furthest)
            if shift:
                end += shift
                continue
            items = self.buckets[ending].get(tuple(words[end - length:end]))
            if items:
                yield end - length, items
            end += 1


@dataclass(frozen=True)
class Decontamination:
    """A window has ``window`` words; items are taken in blocks of about ``block_words`` words, one scan each."""

    window: int = 10
    block_words: int = 500_000


Windows = dict[tuple[bytes, ...], frozenset]


def item_windows(items: Iterable[tuple[str, str]], window: int) -> list[Windows]:
    """All windows of the (id, text) items with their items, by length; a shorter item is one window."""
    found: dict[int, dict[tuple[bytes, ...], set]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = words_of((text or "").encode())
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            found[size][tuple(words[i:i + size])].add(item)
    return [{w: frozenset(ids) for w, ids in windows.items()} for windows in found.values()]


FOUND = ("n_words", "spans", "items")


def _search_rows(batches: Iterator[pa.RecordBatch], windows: list[Windows]) -> Iterator[pa.RecordBatch]:
    """The batches with the occurrences of these windows added to their columns ``FOUND``."""
    tables = [WindowSearch(w) for w in windows]
    for batch in batches:
        counts, spans, items = [], [], []
        for text, hit, ids in zip(batch.column("__text"), batch.column("spans").to_pylist(),
                                  batch.column("items").to_pylist(), strict=True):
            words = words_of(text.as_buffer()) if text.is_valid else []
            found = [(start, table.length, of) for table in tables for start, of in table.search(words)]
            counts.append(len(words))
            pairs = [*zip(hit[::2], hit[1::2], strict=True), *((start, start + size) for start, size, _ in found)]
            spans.append([x for span in merged(pairs) for x in span])
            items.append(sorted(set(ids).union(*(of for _, _, of in found))))
        new = {"n_words": pa.array(counts, pa.int64()), "spans": pa.array(spans, pa.list_(pa.int32())),
               "items": pa.array(items, pa.list_(pa.string()))}
        yield pa.RecordBatch.from_arrays([new.get(c, batch.column(i)) for i, c in enumerate(batch.schema.names)],
                                         batch.schema.names)


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans that touch or overlap joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def search_items(docs: DataFrame, items: DataFrame, how: Decontamination = Decontamination()) -> DataFrame:
    """The columns of ``docs`` and, per document, the benchmark passages in it.

    ``n_words``; ``spans``: the words inside any occurrence of a window, as
    word positions (start, end, start, end, ...); ``items``: ids, as text, of the
    items with an occurring window.  The documents are not shuffled: each block
    of items is sent to all tasks, and adds its finds to the rows as they pass.
    A null or empty text has no words, on either side; an item without an id
    is named ''.  Repeated rows and equal items count as they stand.  Input
    columns named as the added ones are replaced.
    """
    spark = docs.sparkSession
    named = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    total = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // (6 * how.block_words)))
    rows = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in FOUND],
                       F.col("text").alias("__text"), F.lit(0).cast("long").alias("n_words"),
                       F.array().cast("array<int>").alias("spans"), F.array().cast("array<string>").alias("items"))
    for k in range(blocks):
        block = named.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).collect()
        windows = spark.sparkContext.broadcast(item_windows(((r["item"], r["text"]) for r in block), how.window))
        rows = rows.mapInArrow(lambda batches, sent=windows: _search_rows(batches, sent.value), rows.schema)
    return rows.drop("__text")


def contamination(docs: DataFrame, items: DataFrame, how: Decontamination = Decontamination()) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``."""
    width = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: x - total)
    return search_items(docs.select("doc_id", "text"), items, how).select(
        "doc_id", "n_words", width.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))


def without_benchmark(docs: DataFrame, items: DataFrame, how: Decontamination = Decontamination()) -> DataFrame:
    """The rows of ``docs`` in which no window of an item occurs, with their columns as they are."""
    return keeping_columns(docs, ("text",), lambda rows: search_items(rows, items, how).where(F.size("spans") == 0))
