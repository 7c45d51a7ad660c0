"""WARC archives: writing pages as records, and reading them by boundary-chain verification.

An archive is a chain: each record's header says how long it is, and so where
the next one begins.  Reading splits archives anywhere, so tasks see only
places that look like a record's start.  Each such candidate gives the offset
of its successor; pointer jumping from the start of the file then keeps exactly
the records of the chain, and drops look-alikes inside payloads.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lanelens.llm.store import saved
from lanelens.session import new_work_path

MAGIC = "WARC/1.0\r\n"
END = "\r\n\r\n"


@dataclass(frozen=True)
class Archives:
    """Payloads of at least ``revisit_bytes`` are stored once; an archive holds at most ``records`` records."""

    revisit_bytes: int = 100
    records: int = 100_000
    date: str = "1970-01-01T00:00:00Z"


def _revisits(pages: DataFrame, how: Archives) -> DataFrame:
    """(page_id, digest, refers_to) of the pages whose payload another page with a smaller id has."""
    known = pages.where(F.col("page_id").isNotNull() & (F.octet_length("payload") >= how.revisit_bytes)).select("page_id", "digest")
    first = (known.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").drop("n"))
    return known.join(first, "digest").where("page_id <> refers_to").distinct()


def _record(how: Archives) -> Column:
    """A page's record, without the blank lines that end it."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(END))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))

    def name(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))

    fields = [
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", name("page_id")),
        ("WARC-Date", F.lit(how.date)),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "")),
        ("WARC-Refers-To", F.when(revisit, name("refers_to"))),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(block).cast("string")),
    ]
    header = F.concat_ws("\r\n", *[F.concat(F.lit(f"{field}: "), value) for field, value in fields])
    return F.concat(F.lit(MAGIC), header, F.lit(END), block)


def write_archives(pages: DataFrame, folder: str, how: Archives = Archives()) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) into uncompressed archives in ``folder``.

    A null html is an empty payload, a null url has no target field.  Of the
    pages with equal payloads of at least ``revisit_bytes``, that with the
    smallest id is a response and the others revisit it; rows without an id,
    and repeated rows of the first one, are responses.  Other columns are ignored.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload.cast("binary"), 256).alias("digest"))
    revisits = saved(_revisits(rows, how), "warc-revisits")
    records = rows.join(revisits, ["page_id", "digest"], "left").select(_record(how).alias("value"))
    # What ends each line of the text writer is what ends a record.
    records.write.option("lineSep", END).option("maxRecordsPerFile", how.records).text(folder)


_FIELD = re.compile(rb"(?m)^([A-Za-z-]+):[ \t]*(.*?)\r?$")
# A place that looks like a record, and what its header and payload say.
_CANDIDATE = pa.schema([
    ("file", pa.string()), ("block", pa.int64()), ("place", pa.int32()), ("size", pa.int64()),
    ("head", pa.int64()), ("length", pa.int64()), ("page", pa.string()), ("type", pa.string()),
    ("refers", pa.string()), ("payload_bytes", pa.int64()), ("digest", pa.string()), ("chunk", pa.binary())])


def _fields(data: bytes) -> dict[bytes, bytes]:
    return {name.lower(): value for name, value in _FIELD.findall(data)}


def _parse(data: bytes) -> tuple | None:
    """(bytes before the block, block length, page, type, refers to, payload bytes, payload digest) of a record without its magic.

    The last two are those of what is there of the payload; None where no header can be read.
    """
    head = data.find(b"\r\n\r\n") + 4
    fields = _fields(data[:head]) if head >= 4 else {}
    length = fields.get(b"content-length", b"")
    if not length.isdigit() or b"warc-type" not in fields:
        return None
    block = data[head:head + int(length)]
    http = block.find(b"\r\n\r\n") + 4 if b"\r\n\r\n" in block else 0
    payload = block[http:]
    size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    if fields[b"warc-type"] == b"revisit":
        size = int(_fields(block[:http]).get(b"content-length", b"0"))
        digest = fields.get(b"warc-payload-digest", b"").removeprefix(b"sha256:").decode()
    page, refers = (fields.get(f, b"").removeprefix(b"<urn:page:").removesuffix(b">").decode() or None
                    for f in (b"warc-record-id", b"warc-refers-to"))
    return head, int(length), page, fields[b"warc-type"].decode(), refers, size, digest


def _chunks(spark: SparkSession, folder: str) -> DataFrame:
    """The archives cut at every magic: its bytes, and the file and block that it begins in."""
    return (spark.read.option("lineSep", MAGIC).text(folder)
            .select(F.col("value").cast("binary").alias("data"), F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.file_block_start").alias("block")))


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int, bytes]]:
    """(file, block, place in the block, data) of each chunk; a task reads a block from its start on."""
    at, place = None, 0
    for batch in batches:
        for file, block, data in zip(*(batch.column(c) for c in ("file", "block", "data")), strict=True):
            now = (file.as_py(), block.as_py())
            at, place = now, place + 1 if now == at else 0
            yield *now, place, data.as_buffer().to_pybytes()


def _name(data: bytes) -> bytes:
    """What a chunk is known by in another read, whose blocks can begin elsewhere."""
    return hashlib.blake2b(data, digest_size=16).digest()


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = _numbered(batches)
    while rows := [(file, block, place, len(data), *(_parse(data) or (None,) * 7), _name(data))
                   for file, block, place, data in itertools.islice(chunks, 1000)]:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _CANDIDATE, strict=True)],
                                         schema=_CANDIDATE)


def reachable(successor: np.ndarray) -> np.ndarray:
    """Which places of a chain are reached from place 0; ``successor`` points to itself where a chain ends.

    Pointer jumping: in each round the reached places reach their pointers'
    targets, and every pointer skips twice as far.
    """
    reached = np.zeros(len(successor), bool)
    reached[:1] = True
    while True:
        more = reached.copy()
        more[successor[reached]] = True
        doubled = successor[successor]
        if (more == reached).all() and (doubled == successor).all():
            return reached
        reached, successor = more, doubled


_PART = "file string, record long, part int, parts int, " \
        "page string, type string, refers string, payload_bytes long, digest string, chunk binary"


def _chain(chunks: pd.DataFrame) -> pd.DataFrame:
    """The chunks of one archive that make up its records; sizes and fields only, not the payloads.

    A record has one chunk, and more where its payload holds the magic.
    """
    chunks = chunks.sort_values(["block", "place"], ignore_index=True)
    # The first chunk is what stands before the first magic: nothing, in a sound archive.
    starts = ((chunks["size"] + len(MAGIC)).cumsum() - len(MAGIC)).to_numpy()[:-1]
    chunks = chunks.iloc[1:].reset_index(drop=True)
    n, own, parsed = len(chunks), np.arange(len(chunks)), chunks["head"].notna().to_numpy()
    after = starts + len(MAGIC) + (chunks["head"] + chunks["length"]).fillna(0).to_numpy(np.int64) + len(END)
    successor = np.searchsorted(starts, after)
    sound = parsed & (successor < n)
    sound[sound] = starts[successor[sound]] == after[sound]
    records = np.flatnonzero(reachable(np.where(sound, successor, own)) & parsed)
    record = records[np.searchsorted(records, own, "right") - 1] if len(records) else own
    chunks["record"], chunks["part"] = starts[record], own - record
    chunks["parts"] = np.maximum(successor - own, 1)[record]
    return chunks[(chunks["part"] >= 0) & (chunks["part"] < chunks["parts"])][[c.split()[0] for c in _PART.split(", ")]]


def _joined(parts: pd.DataFrame) -> pd.DataFrame:
    """One record from all its chunks."""
    _, _, page, kind, refers, size, digest = _parse(MAGIC.encode().join(parts.sort_values("part")["data"]))
    return pd.DataFrame({"page": [page], "type": [kind], "refers": [refers], "payload_bytes": [size], "digest": [digest]})


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per response or revisit record of the archives in ``folder``.

    ``page_id``, ``payload_bytes`` and ``payload_digest`` (hex SHA-256) of the full
    payload, ``record_type``, and ``refers_to`` for revisits.  A damaged archive is
    read up to the first record that no other follows.
    """
    columns = ["page", "type", "refers", "payload_bytes", "digest"]
    candidates = _chunks(spark, folder).mapInArrow(_candidates, from_arrow_schema(_CANDIDATE))
    parts = saved(candidates.groupBy("file").applyInPandas(_chain, _PART), "warc-records")
    records = parts.where("parts = 1").select(columns)
    several = parts.where("parts > 1").select("file", "record", "part", "chunk")
    if not several.isEmpty():
        def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                data = batch.column("data")
                yield pa.RecordBatch.from_arrays([pa.array([_name(d.as_buffer()) for d in data], pa.binary()), data], ["chunk", "data"])

        chunks = _chunks(spark, folder).select("data").mapInArrow(named, "chunk binary, data binary")
        wanted = chunks.join(several.select("chunk").distinct(), "chunk", "left_semi").dropDuplicates(["chunk"])
        records = records.union(several.join(wanted, "chunk").groupBy("file", "record").applyInPandas(
            _joined, "page string, type string, refers string, payload_bytes long, digest string"))
    return records.where("type in ('response', 'revisit')").select(
        F.col("page").cast("long").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), F.col("refers").cast("long").alias("refers_to"))


def archive_and_read_back(pages: DataFrame, how: Archives = Archives()) -> DataFrame:
    """Write all pages into new archives below the shared folder and report what these hold."""
    folder = new_work_path(pages.sparkSession, "warc")
    write_archives(pages, folder, how)
    return read_archives(pages.sparkSession, folder)
