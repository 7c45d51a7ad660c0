"""Token ids as length-delimited binary records with masked checksums, and an index of their offsets.

A file is a sequence of records without a header.  A record is::

    length of the data    unsigned 64-bit, little-endian like all numbers here
    its checksum          unsigned 32-bit
    data                  the document's id (signed 64-bit), then its token ids
    its checksum          unsigned 32-bit

Token ids have 16 bits where the vocabulary allows, else 32.  Checksums are
CRC-32, masked (rotated, plus a constant) so that a checksum over data that
holds checksums stays sound.  The index is a table with a row per record: a
reader can fetch records in any order.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lanelens.llm.store import saved
from lanelens.session import new_work_path

#: Stands for a null document id in a record.
NO_ID = -(1 << 63)
#: Pieces of text whose ids a worker remembers (about 200 bytes each).
REMEMBERED = 1_500_000

# How byte-level BPE vocabularies split a text before they merge bytes: no token crosses such a boundary.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Text without these, in which single blanks or line feeds part the words, can be split without the pattern.
OTHER_SPACE = re.compile("[\t\r\v\f\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200b\u2028\u2029\u202f\u205f\u3000\ufeff]")
# Byte-level vocabularies write each byte as a visible character: Latin-1 ones stand for themselves, the others follow from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_NAMES = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


class _Remembered(dict):
    """A function of a text, computed once for each."""

    def __init__(self, function: Callable[[str], bytes]) -> None:
        self.function = function

    def __missing__(self, text: str) -> bytes:
        out = self[text] = self.function(text)
        return out


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct piece of text only once."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.merge = self.tokenizer.model.tokenize
        self.pieces = _Remembered(self._piece)
        self.words = _Remembered(lambda word: self._split(" " + word))  # with the blank before it

    def _piece(self, piece: str) -> bytes:
        plain = piece.isascii() and piece.isprintable()
        named = piece.replace(" ", chr(BYTE_NAMES[32])) if plain else piece.encode().decode("latin-1").translate(BYTE_NAMES)
        return array(self.type.char, [t.id for t in self.merge(named)]).tobytes()

    def _split(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(text)))

    def encode(self, text: str) -> bytes:
        """The token ids of a text, as bytes of ``type``."""
        if any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.type).tobytes()
        if len(self.pieces) + len(self.words) > REMEMBERED:
            self.pieces.clear()
            self.words.clear()
        lines = [line.split(" ") for line in text.split("\n")]
        if OTHER_SPACE.search(text) or any("" in line for line in lines):
            return self._split(text)
        word = self.words.__getitem__
        return self.pieces["\n"].join([self._split(line[0]) + b"".join(map(word, line[1:])) for line in lines])


_encoders: dict[str, PieceEncoder] = {}


def _encoder(path: str) -> PieceEncoder:
    """One encoder per worker, so that what it remembers serves all its tasks."""
    return _encoders.get(path) or _encoders.setdefault(path, PieceEncoder(path))


def masked_crc(data: bytes) -> int:
    """CRC-32 rotated right by 15 bits, plus a constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    """One record."""
    length = struct.pack("<Q", len(data))
    return b"".join((length, struct.pack("<I", masked_crc(length)), data, struct.pack("<I", masked_crc(data))))


def unframe(record: bytes) -> bytes:
    """The data of one record; a wrong length or checksum is an error."""
    length, of_length = struct.unpack_from("<QI", record)
    data = record[12:-4]
    if len(data) != length or masked_crc(record[:8]) != of_length or masked_crc(data) != struct.unpack("<I", record[-4:])[0]:
        raise ValueError("damaged record")
    return data


def _at(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path in it."""
    if "://" not in path:
        path = "file://" + path.removeprefix("file:")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


INDEX = "file string, part int, offset long, size long, doc_id long, width int"


def _write_rows(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end: int) -> Iterator[pa.RecordBatch]:
    """Write the texts into a new file, and yield its index.

    A task that runs again writes another file; the index names the file of the attempt that counted.
    """
    encoder, part = _encoder(tokenizer), TaskContext.get().partitionId()
    name = f"{folder}/{part:06d}-{uuid.uuid4().hex}.tokens"
    ending, offset = np.array([end], encoder.type).tobytes(), 0
    store, path = _at(name)
    out = None
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            rows = batch.slice(start, 256)
            ids = [NO_ID if i is None else i for i in rows.column("doc_id").to_pylist()]
            records = [frame(struct.pack("<q", i) + encoder.encode(t or "") + ending)
                       for i, t in zip(ids, rows.column("text").to_pylist(), strict=True)]
            if out is None:
                store.create_dir(path.rpartition("/")[0], recursive=True)
                out = store.open_output_stream(path)
            out.write(b"".join(records))
            sizes = np.array([len(r) for r in records], np.int64)
            offsets = offset + np.cumsum(sizes) - sizes
            offset += int(sizes.sum())
            n = len(records)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * n), pa.array([part] * n, pa.int32()), pa.array(offsets), pa.array(sizes),
                 rows.column("doc_id"), pa.array([encoder.type.itemsize] * n, pa.int32())],
                ["file", "part", "offset", "size", "doc_id", "width"])
    if out is not None:
        out.close()


@dataclass(frozen=True)
class TokenFiles:
    """``tokenizer`` is the path of a byte-level BPE tokenizer file that all workers can read."""

    tokenizer: str
    end_id: int = 2


def write_records(docs: DataFrame, folder: str, how: TokenFiles) -> DataFrame:
    """Write the token ids of all documents below ``folder`` in ascending order of id; returns the saved index.

    Each text is encoded whole and followed by ``end_id``.  A null text is
    empty, null ids come first, rows with the same id stand side by side; other columns are
    ignored.  An empty table gives no file and an empty index.
    """
    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return saved(ordered.mapInArrow(
        lambda batches: _write_rows(batches, folder, how.tokenizer, how.end_id), INDEX), "token-index")


def _records(batch: pa.RecordBatch) -> Iterator[tuple[int | None, np.ndarray]]:
    """The (document id, token ids) that the rows of an index point to."""
    opened, source = None, None
    for row in batch.to_pylist():
        if row["file"] != opened:
            store, path = _at(row["file"])
            opened, source = row["file"], store.open_input_file(path)
        data = unframe(source.read_at(row["size"], row["offset"]))
        doc = struct.unpack_from("<q", data)[0]
        yield None if doc == NO_ID else doc, np.frombuffer(data, f"<u{row['width']}", offset=8)


def read_tokens(index: DataFrame) -> DataFrame:
    """``doc_id`` and its ``tokens``, for the rows of an index in their order."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                found = list(_records(batch.slice(start, 256)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([d for d, _ in found], pa.int64()),
                     pa.array([t.astype(np.int32) for _, t in found], pa.list_(pa.int32()))], ["doc_id", "tokens"])

    return index.mapInArrow(read, "doc_id long, tokens array<int>")


def token_positions(index: DataFrame) -> DataFrame:
    """Per record, read from the files: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``.

    The checksum is over the ids as unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(d, len(t), zlib.crc32(t.astype("<u4").tobytes())) for d, t in _records(batch)]
            columns = [pa.array([f[i] for f in found], pa.int64()) for i in range(3)]
            yield pa.RecordBatch.from_arrays([batch.column("part"), batch.column("offset"), *columns],
                                             ["part", "offset", "doc_id", "n_tokens", "ids_crc32"])

    rows = saved(index.mapInArrow(read, "part int, offset long, doc_id long, n_tokens long, ids_crc32 long"), "token-rows")

    def before(*parts: str, order: str) -> Column:
        window = Window.partitionBy(*parts).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("n_tokens").over(window), F.lit(0))

    # One row per file
    files = rows.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens")).select("part", before(order="part").alias("first"))
    return (rows.withColumn("within", before("part", order="offset")).join(F.broadcast(files), "part")
            .select("doc_id", (F.col("first") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"))


def encode_and_read_back(docs: DataFrame, how: TokenFiles) -> DataFrame:
    """Write all documents to a new folder below the shared one and report what its files hold."""
    folder = new_work_path(docs.sparkSession, "tokens")
    return token_positions(write_records(docs, folder, how))
