"""Near-duplicate documents by SetSketch registers.

A document is the set of its word shingles.  Each register of its sketch holds
the smallest of the set's exponential hash values, truncated to exponentially
spaced steps; registers of a union are the larger ones of each pair, and two
registers agree about as often as the sets overlap.

1. Documents with equal sets form one class; only classes are compared.
2. Bands of registers that agree make classes candidates.  In each bucket all
   classes are paired with one of them, a different one in each band.  The
   overlap of a pair is estimated jointly from all registers by maximum
   likelihood, and what is not far below the limit is confirmed on the full sets.
3. Buckets whose classes that leaves unconnected are compared in full, on the
   full sets, in blocks: a task gives what is connected in its block, not pairs.

Links are joined to groups by repeated joins (large-star and small-star steps),
with every step written to the shared folder.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanelens.llm.store import saved
from lanelens.llm.text import mix, shingles, stream, text_blocks, word_hashes

#: Rows of a bucket are spread over so many tasks where they meet what is known of the bucket.
SALTS = 16


@dataclass(frozen=True)
class NearDuplicates:
    """Documents are linked when ``100 * |intersection| >= percent * |union|`` of their shingle sets.

    ``rows`` registers make a band; there are as many bands as it takes to miss
    a pair at the limit with a probability of at most ``miss``.  ``base`` and
    ``rate`` space the registers' steps; ``block`` classes of a bucket are
    compared with as many others in one task.
    """

    shingle_words: int = 5
    percent: int = 80
    rows: int = 5
    miss: float = 1e-5
    base: float = 1.001
    rate: float = 20.0
    block: int = 500

    @property
    def bands(self) -> int:
        return math.ceil(math.log(self.miss) / math.log(1 - (self.percent / 100) ** self.rows))


def registers(hashes: np.ndarray, starts: np.ndarray, how: NearDuplicates) -> np.ndarray:
    """The sketch of each run of shingle hashes that begins at ``starts``: a row of 16-bit registers."""
    m = how.bands * how.rows
    factors, shifts = stream(m, 3) | np.uint64(1), stream(m, 4)
    least = np.empty((m, len(starts)), np.uint64)
    for j in range(m):
        least[j] = np.minimum.reduceat(hashes * factors[j] + shifts[j], starts)
    exponential = -np.log1p(-(least.T.astype(np.float64) + 0.5) / 2.0 ** 64) / how.rate
    steps = np.floor(1 - np.log(np.maximum(exponential, 1e-300)) / math.log(how.base))
    return np.clip(steps, 0, 65535).astype(np.uint16)


def _names(hashes: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """A 128-bit name of each set of shingle hashes that begins at ``starts``."""
    return [s.tobytes() for s in np.stack([np.add.reduceat(mix(hashes ^ salt), starts) for salt in stream(2, 5)], 1)]


def _sketch_rows(batches: Iterator[pa.RecordBatch], how: NearDuplicates) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_blocks(batch.column("text")):
            n = len(offsets) - 1
            of, hashes = shingles(*word_hashes(data, offsets), n, how.shingle_words)
            sizes = np.bincount(of, minlength=n)
            has = np.flatnonzero(sizes)
            ids, bands, regs = [None] * n, [None] * n, [None] * n
            if len(has):
                starts = (np.cumsum(sizes) - sizes)[has]
                names = _names(hashes, starts)
                sketch = registers(hashes, starts, how)
                parts = sketch.reshape(len(has), how.bands, how.rows).astype(np.uint64)
                keys = mix((parts * (stream(how.rows, 6) | np.uint64(1))).sum(2, dtype=np.uint64) + stream(how.bands, 7))
                for i, k in enumerate(has):
                    ids[k], bands[k], regs[k] = names[i], keys[i].view(np.int64), sketch[i].tobytes()
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).slice(row, n) for c in ("doc_id", "text_hash")), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(regs, pa.binary())],
                ["doc_id", "text_hash", "n_shingles", "class", "bands", "registers"])


def sketches(docs: DataFrame, how: NearDuplicates) -> DataFrame:
    """Per document: a hash of its text, its set's size, a 128-bit name of the set (null: no words), band keys and registers."""
    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        lambda batches: _sketch_rows(batches, how),
        "doc_id long, text_hash long, n_shingles long, class binary, bands array<long>, registers binary")


def estimated_overlap(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, base: float) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of sketch rows ``a`` and ``b`` whose sets have ``n_a`` and ``n_b`` elements."""
    above, below = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    equal = a.shape[1] - above - below
    u = (n_a / (n_a + n_b))[:, None]
    most = np.minimum(u / (1 - u), (1 - u) / u)
    tried = most * np.linspace(0, 1, 201)[None, :]

    def step(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-x * (base - 1) / base) / math.log(base), 1e-12, 1)

    up, down = step(u - (1 - u) * tried), step((1 - u) - u * tried)
    fit = above * np.log(up) + below * np.log(down) + equal * np.log(np.clip(1 - up - down, 1e-12, 1))
    return np.take_along_axis(tried, fit.argmax(1)[:, None], 1)[:, 0]


def _likely(batches: Iterator[pa.RecordBatch], how: NearDuplicates) -> Iterator[pa.RecordBatch]:
    """Pairs whose estimate is within five standard deviations of the limit, or above it."""
    limit = how.percent / 100
    least = limit - 5 * math.sqrt(limit * (1 - limit) / (how.bands * how.rows))
    for batch in batches:
        for start in range(0, batch.num_rows, 4096):
            part = batch.slice(start, 4096)
            a, b = (np.frombuffer(b"".join(part.column(c).to_pylist()), np.uint16).reshape(part.num_rows, -1)
                    for c in ("registers_a", "registers_b"))
            sizes = [part.column(c).to_numpy() for c in ("n_a", "n_b")]
            keep = estimated_overlap(a, b, *sizes, how.base) >= least
            yield part.select(["a", "b"]).filter(pa.array(keep))


def _confirmed(batches: Iterator[pa.RecordBatch], how: NearDuplicates) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
            x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
            both = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
            keep.append(100 * both >= how.percent * (len(x) + len(y) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _set_rows(batches: Iterator[pa.RecordBatch], how: NearDuplicates) -> Iterator[pa.RecordBatch]:
    """The sorted shingle hashes of each text of the class that is asked for (another text may have the same id)."""
    for batch in batches:
        for row, data, offsets in text_blocks(batch.column("text")):
            n = len(offsets) - 1
            of, hashes = shingles(*word_hashes(data, offsets), n, how.shingle_words)
            sizes = np.bincount(of, minlength=n)
            has = np.flatnonzero(sizes)
            if not len(has):
                continue
            starts = (np.cumsum(sizes) - sizes)[has]
            asked = batch.column("class").slice(row, n).to_pylist()
            found = [(name, hashes[s:s + sizes[k]].tobytes())
                     for name, s, k in zip(_names(hashes, starts), starts, has, strict=True) if name == asked[k]]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.binary()) for i in (0, 1)],
                                             ["class", "elements"])


def _links(pairs: DataFrame, classes: DataFrame, sets: DataFrame, how: NearDuplicates) -> DataFrame:
    """The pairs (a, b) of classes whose shingle sets are similar enough."""
    side = {s: classes.select(F.col("class").alias(s), F.col("registers").alias(f"registers_{s}"),
                              F.col("n_shingles").alias(f"n_{s}")) for s in "ab"}
    likely = pairs.join(side["a"], "a").join(side["b"], "b").mapInArrow(
        lambda batches: _likely(batches, how), "a binary, b binary")
    full = {s: sets.select(F.col("class").alias(s), F.col("elements").alias(f"set_{s}")) for s in "ab"}
    return saved(likely, "near-candidates").join(full["a"], "a").join(full["b"], "b").mapInArrow(
        lambda batches: _confirmed(batches, how), "a binary, b binary")


def _joined_in_block(block: pa.Table, how: NearDuplicates) -> pa.Table:
    """Each class of a block that is linked, also over others, with a smaller one, and that class."""
    names = block.column("class").to_pylist()
    order = sorted(range(len(names)), key=names.__getitem__)
    sets = [np.frombuffer(block.column("elements")[i].as_buffer(), np.uint64) for i in order]
    sizes = np.array([len(s) for s in sets])
    _, shingle, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(sets)), sizes), times > 1
    counts = shared[shingle]
    row, column = row[counts], (np.cumsum(shared) - 1)[shingle[counts]]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), 4096):
        here = (column >= start) & (column < start + 4096)
        has = np.zeros((len(sets), min(4096, int(shared.sum()) - start)), np.float32)
        has[row[here], column[here] - start] = 1
        both += has @ has.T
    np.fill_diagonal(both, sizes)
    linked = 100 * both >= how.percent * (sizes[:, None] + sizes[None, :] - both)
    least = np.arange(len(sets))
    while (new := np.where(linked, least[None, :], len(sets)).min(1)).tolist() != least.tolist():
        least = new
    found = [(names[order[i]], names[order[k]]) for i, k in enumerate(least) if i != k]
    return pa.table({"a": pa.array([f[0] for f in found], pa.binary()), "b": pa.array([f[1] for f in found], pa.binary())})


def _links_in_open_buckets(shared: DataFrame, groups: DataFrame, sets: DataFrame, how: NearDuplicates) -> DataFrame:
    """Connections between groups that meet in a bucket.

    The classes of a bucket's largest group are compared with the others of the
    bucket, not with each other.  Both are dealt into parts, and each part of
    the others is compared with every part.
    """
    salt = F.pmod(F.xxhash64("class"), F.lit(SALTS)).cast("int")
    named = (shared.join(groups.select(F.col("a").alias("class"), F.col("b").alias("of")), "class", "left")
             .select("band", "class", F.coalesce("of", "class").alias("of"), salt.alias("salt")))
    sizes = named.groupBy("band", "of").agg(F.count(F.lit(1)).alias("n"))
    several = (sizes.groupBy("band").agg(F.max(F.struct("n", "of")).alias("largest"), F.sum("n").alias("n"))
               .where(F.col("n") > F.col("largest.n"))
               .select("band", F.col("largest.of").alias("largest"),
                       F.ceil((F.col("n") - F.col("largest.n")) / how.block).cast("int").alias("others"),
                       F.ceil(F.col("largest.n") / how.block).cast("int").alias("parts"),
                       F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))  # so that no task gets a whole bucket
    inside, hashed = F.col("of") == F.col("largest"), F.xxhash64(F.lit(1), "class")
    part = F.when(inside, F.col("others") + F.pmod(hashed, F.col("parts"))).otherwise(F.pmod(hashed, F.col("others"))).cast("int")
    last = F.when(inside, F.col("others")).otherwise(F.col("others") + F.col("parts")) - 1
    dealt = (named.join(several, ["band", "salt"])
             .select("band", "class", part.alias("part"), F.explode(F.sequence(F.lit(0), last)).alias("other"))
             .where("part <> other")
             .select("band", "class", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))
    return dealt.join(sets, "class").groupBy("band", "low", "high").applyInArrow(
        lambda block: _joined_in_block(block, how), "a binary, b binary")


def connected(links: DataFrame) -> DataFrame:
    """Each linked node (``a``) with the smallest node that it reaches (``b``), by large-star and small-star steps."""
    def star(edges: DataFrame) -> DataFrame:
        """Join the larger (or all) neighbours of each node ``a`` to the smallest node around it."""
        least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        return edges.join(least, "a")

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(),
                  "near-links")
    before = state(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = star(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = star(large)
        own = small.select("a", F.col("least").alias("b"))
        edges = saved(small.select(F.col("b").alias("a"), F.col("least").alias("b")).union(own)
                      .where("a <> b").distinct(), "near-links")
        if (now := state(edges)) == before:
            break
        before = now
    return edges


def _find_groups(docs: DataFrame, how: NearDuplicates, same_ids: bool) -> tuple[DataFrame, DataFrame]:
    """The sketches of all documents, and each class that is linked with smaller ones (``a``) with the smallest (``b``).

    With ``same_ids``, texts that share an id are linked as well.
    """
    every = saved(sketches(docs, how), "near-sketches")
    worded = every.where("class is not null and doc_id is not null")
    first = worded.groupBy("class").agg(F.min("doc_id").alias("doc_id"))
    classes = saved(worded.join(first, ["class", "doc_id"]).dropDuplicates(["class"]), "near-classes")
    buckets = classes.select("class", F.explode("bands").alias("band"))
    # The compared class differs from band to band, so that a large group is connected from many sides.
    pivots = (buckets.groupBy("band").agg(F.min(F.struct(F.xxhash64("band", "class"), "class")).alias("pivot"),
                                          F.count(F.lit(1)).alias("n"))
              .where("n > 1").select("band", F.col("pivot.class").alias("pivot")))
    shared = saved(buckets.join(pivots, "band"), "near-buckets")
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(
        classes.join(shared.select("class").distinct(), "class", "left_semi").select("doc_id", "class"), "doc_id")
    sets = saved(texts.mapInArrow(lambda batches: _set_rows(batches, how), "class binary, elements binary"), "near-sets")

    stars = shared.where("class <> pivot").select(F.least("class", "pivot").alias("a"),
                                                  F.greatest("class", "pivot").alias("b")).distinct()
    links = _links(stars, classes, sets, how)
    if same_ids:
        ids = worded.groupBy("doc_id").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low <> high")
        links = links.union(worded.join(ids, "doc_id").where("class <> low").select("class", "low"))
    links = saved(links, "near-links")
    groups = connected(links)
    return every, connected(links.union(_links_in_open_buckets(shared, groups, sets, how)))


def _members(every: DataFrame, groups: DataFrame, document: str | Column) -> DataFrame:
    """Each class with its group (``of``) and the smallest ``document`` that has it."""
    first = (every.where("class is not null and doc_id is not null")
             .groupBy("class").agg(F.min(document).alias("first")))
    return (first.join(groups.select(F.col("a").alias("class"), F.col("b").alias("of")), "class", "left")
            .select("class", "first", F.coalesce("of", "class").alias("of")))


def group_documents(docs: DataFrame, how: NearDuplicates = NearDuplicates()) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id that is reachable over links, the
    document's own included; ``kept`` says that it is its own.  A text without a word, or null, has no
    shingles and is linked with nothing.  Rows that share an id count as one
    document and are linked.  A null id is returned with a null component and
    kept.  Other columns are ignored; an empty table gives an empty result.
    """
    every, groups = _find_groups(docs, how, same_ids=True)
    members = _members(every, groups, "doc_id")
    smallest = members.groupBy("of").agg(F.min("first").alias("component_id"))
    named = members.join(smallest, "of").select("class", "component_id")
    return (every.select("doc_id", "n_shingles", "class").join(named, "class", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def keep_one(docs: DataFrame, how: NearDuplicates = NearDuplicates()) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group, one row with the smallest id.

    Different texts with the same id are documents of their own; of rows equal
    in id and text one stays.  Texts without a word are in no group.  Rows with
    a null id stay.
    """
    every, groups = _find_groups(docs, how, same_ids=False)
    document = F.struct("doc_id", "text_hash")
    kept = (_members(every, groups, document).groupBy("of").agg(F.min("first").alias("first")).select("first.*")
            .union(every.where("class is null and doc_id is not null").select("doc_id", "text_hash").distinct())
            .toDF("__id", "__hash"))
    one = Window.partitionBy("__id", "__hash").orderBy("__id")
    same = (docs["doc_id"].cast("long") == kept["__id"]) & (F.xxhash64(docs["text"]) == kept["__hash"])
    found = docs.join(kept, same).withColumn("__row", F.row_number().over(one))
    return found.where("__row = 1").select(*docs.columns).union(docs.where("doc_id is null"))
