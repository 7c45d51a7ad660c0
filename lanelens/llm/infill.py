"""Texts rearranged so that a model learns to fill in their middle.

A text is cut into prefix, middle and suffix at two places drawn from a hash of
its document's id, and put together anew with a marker before each section:
prefix, suffix, middle (``psm``) or suffix, prefix, middle (``spm``).  Some
texts stay as they are (``plain``).

Each section is emitted in pieces keyed by row and place in the output.  A
secondary sort brings a row's pieces together in order, so that tasks build
texts and digests piece by piece.  The output's pieces are then keyed by their
place in the text, which the markers tell, and sorted again where they are:
the restored text has to be the one that came in.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: The sections in the order in which they make up the text.
TEXT_ORDER = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
OUTPUT_ORDER = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
#: Comes after every piece of a row.
_END = 3

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
# All but the second and later bytes of a character.
_CHARACTER = np.ones(256, bool)
_CHARACTER[128:192] = False


@dataclass(frozen=True)
class Infilling:
    """``plain_percent`` of the texts stay as they are; of the others, ``spm_percent`` have the suffix first.

    ``seed`` draws other places and forms.  Pieces are cut at the first unit
    after ``piece_bytes``.  Tasks sort about ``task_bytes`` of text each.
    """

    seed: int = 1
    plain_percent: int = 10
    spm_percent: int = 20
    piece_bytes: int = 1 << 16
    task_bytes: int = 64 << 20


def unit_starts(data: np.ndarray) -> np.ndarray:
    """Where units begin: a run of letters A-Z and a-z is one unit, every other character is one of its own."""
    letter = _LETTER[data]
    starts = _CHARACTER[data]
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return starts


def _unit_offset(starts: np.ndarray, unit: int, block: int = 1 << 20) -> int:
    """The byte at which the given unit begins; the text's length for the one after the last."""
    for at in range(0, len(starts), block):
        here = np.count_nonzero(starts[at:at + block])
        if unit < here:
            return at + int(np.flatnonzero(starts[at:at + block])[unit])
        unit -= here
    return len(starts)


def _pieces(rows: Iterable, task: int, how: Infilling) -> Iterator[tuple]:
    """``((spread, task, row, place in the output), (bytes, what is known of the row))`` of every row.

    The spread depends on the row's content alone, so a task that runs again sends a row to the same place.
    """
    for number, (doc_id, text) in enumerate(rows):
        text = bytes(text or b"")
        data = np.frombuffer(text, np.uint8)
        starts = unit_starts(data)
        n = int(np.count_nonzero(starts))
        name = hashlib.sha256(f"{how.seed}:{doc_id}".encode()).hexdigest()
        one, two, form_draw, order_draw = (int(name[k:k + 8], 16) for k in (0, 8, 16, 24))
        row = (zlib.crc32(text, zlib.crc32(str(doc_id).encode())), task, number)
        if not text or any(m in text for m in TEXT_ORDER) or form_draw % 100 >= 100 - how.plain_percent:
            form, chars, sections = "plain", (None, None), [(b"", 0, len(text))]
        else:
            form = "spm" if order_draw % 100 < how.spm_percent else "psm"
            a, b = (_unit_offset(starts, cut) for cut in sorted((one % (n + 1), two % (n + 1))))
            chars = tuple(int(np.count_nonzero(_CHARACTER[data[i:j]])) for i, j in ((0, a), (a, b)))
            spans = {PREFIX: (0, a), MIDDLE: (a, b), SUFFIX: (b, len(text))}
            sections = [(m, *spans[m]) for m in OUTPUT_ORDER[form]]
        about, place = (doc_id, n, form, *chars), 0
        for marker, at, end in sections:
            while True:
                stop = min(end, at + how.piece_bytes)
                if stop < end:
                    ahead = int(np.argmax(starts[stop:end]))
                    stop = stop + ahead if starts[stop + ahead] else end
                yield (*row, place), (marker + text[at:stop], about)
                marker, about, at, place = b"", None, stop, place + 1
                if at == end:
                    break


def _spread(key: tuple) -> int:
    return key[0]


def _outputs(pieces: Iterable[tuple], with_text: bool) -> Iterator[tuple]:
    """The output of each row, digested as it streams by; its pieces come out keyed by their place in the text."""
    for row, own in groupby(pieces, lambda piece: piece[0][:3]):
        digest, known, section, texts = hashlib.sha256(), None, 0, []
        for (*_, place), (data, about) in own:
            known = known or about
            digest.update(data)
            if with_text:
                texts.append(data)
            if known[2] != "plain" and data[:3] in TEXT_ORDER:
                section, data = TEXT_ORDER[data[:3]], data[3:]
            yield (*row, section, place), data
        yield (*row, _END, 0), (known, digest.hexdigest(), b"".join(texts))


def _restored(pieces: Iterable[tuple], with_text: bool) -> Iterator[tuple]:
    digest = hashlib.sha256()
    for (*_, section, _), value in pieces:
        if section < _END:
            digest.update(value)
            continue
        known, output, text = value
        yield (*known, output, digest.hexdigest(), *([text.decode("utf-8", "replace")] if with_text else []))
        digest = hashlib.sha256()


def rearrange(docs: DataFrame, how: Infilling = Infilling(), with_text: bool = True) -> DataFrame:
    """One row per row of ``docs``: its text rearranged for infilling, and digests of that and of the text restored from it.

    Columns: doc_id, n (units), form, prefix_chars, middle_chars (null if
    plain), output_sha256, restored_sha256 and, ``with_text``, the text.  Empty
    and null texts, and those that hold a marker, stay plain.  Rows with equal
    ids or equal texts are each treated for themselves; a null id draws as
    'None'.  Other columns are ignored; an empty table gives an empty result.
    A task holds one text at a time, and sorts on disk what is over its memory.
    """
    spark = docs.sparkSession
    schema = StructType([docs.select("doc_id").schema[0]])
    for name, kind in (("n", LongType()), ("form", StringType()), ("prefix_chars", LongType()), ("middle_chars", LongType()),
                       ("output_sha256", StringType()), ("restored_sha256", StringType())):
        schema.add(name, kind)
    if with_text:
        schema.add("text", StringType())
    text_bytes = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), text_bytes // how.task_bytes)
    in_output_order = (docs.select("doc_id", F.col("text").cast("binary")).rdd
                       .mapPartitionsWithIndex(lambda task, rows: _pieces(rows, task, how))
                       .repartitionAndSortWithinPartitions(tasks, _spread))
    # The same partitioning: this sorts within the tasks and moves nothing.
    in_text_order = (in_output_order.mapPartitions(lambda pieces: _outputs(pieces, with_text), preservesPartitioning=True)
                     .repartitionAndSortWithinPartitions(tasks, _spread))
    return spark.createDataFrame(in_text_order.mapPartitions(lambda pieces: _restored(pieces, with_text)), schema, verifySchema=False)
