"""Placement of documents into shards by a hierarchical weighted hash tree.

The tree has regions, racks and shards.  A document descends it: at each level
every child draws ``-ln(u) / weight`` with ``u`` a uniform hash of the
document's key and the child's name, and the smallest draw wins, so a child
gets documents in proportion to its weight.  A draw depends on nothing but the
key, the child's name and its weight: changing a weight moves documents only
into or out of the subtrees whose weights change, and a shard added as a
region of its own takes documents only into itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Documents of one shard are numbered in so many parts, each of which is sorted by a task of its own.
SLOT_PARTS = 256


@dataclass(frozen=True)
class Node:
    """A region, rack or shard; a leaf has a shard number, any other node has children."""

    name: str
    weight: float = 1.0
    shard: int | None = None
    children: tuple["Node", ...] = ()

    @property
    def total(self) -> float:
        """The weight of all shards below."""
        return sum(c.total for c in self.children) if self.children else self.weight


def shard_tree(regions: int, racks: int, shards: int) -> Node:
    """An even tree: ``regions`` x ``racks`` x ``shards`` leaves, numbered from 0."""
    return Node("root", children=tuple(
        Node(f"region-{r}", children=tuple(
            Node(f"region-{r}/rack-{k}", children=tuple(
                Node(f"shard-{n}", shard=n)
                for n in range((r * racks + k) * shards, (r * racks + k + 1) * shards)))
            for k in range(racks)))
        for r in range(regions)))


def with_new_shard(tree: Node, shard: int, weight: float = 1.0) -> Node:
    """The tree with one more shard, in a new region: existing subtrees keep their weights."""
    leaf = Node(f"shard-{shard}", weight, shard)
    rack = Node(f"region-of-{shard}/rack-0", children=(leaf,))
    return Node(tree.name, children=(*tree.children, Node(f"region-of-{shard}", children=(rack,))))


def _level(nodes: list[Node]) -> tuple[Column, list[Node]]:
    """For each node the name, weight and number of its children, and the children; a leaf stands for itself."""
    below: list[Node] = []
    rows = []
    for node in nodes:
        children = [c for c in node.children if c.total > 0] or [node]
        rows.append(F.array(*[F.struct(F.lit(c.name).alias("name"), F.lit(float(c.total)).alias("weight"),
                                       F.lit(len(below) + i).alias("child")) for i, c in enumerate(children)]))
        below += children
    return F.array(*rows), below


def descend(docs: DataFrame, key: str, tree: Node, shard: str) -> DataFrame:
    """Add column ``shard``: where the tree puts each row's ``key``.  A null key is a key like any other."""
    def draw(child: Column) -> Column:
        # 53 hash bits as a number strictly between 0 and 1
        uniform = (F.shiftrightunsigned(F.xxhash64("__key", child["name"]), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), child["child"].alias("child"))

    level, at = [tree], F.lit(0)
    while any(node.children for node in level):
        children, level = _level(level)
        at = F.array_min(F.transform(F.get(children, at), draw))["child"]
    shards = F.array(*[F.lit(node.shard) for node in level])
    rows = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != shard], F.col(key).cast("string").alias("__key"))
    return rows.withColumn(shard, F.get(shards, at)).drop("__key")


def with_slots(rows: DataFrame, shard: str, order: list[str], slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    A shard is dealt into ``SLOT_PARTS`` parts by a hash of the first order
    column.  The parts' row counts (at most shards x parts rows) give each
    part its first slot, so no task ever sorts a whole shard.
    """
    rows = rows.drop(slot)
    parted = rows.withColumn("__part", F.pmod(F.xxhash64(order[0]), F.lit(SLOT_PARTS)).cast("int"))
    before = Window.partitionBy(shard).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (parted.groupBy(shard, "__part").agg(F.count(F.lit(1)).alias("__n"))
              .select(shard, "__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__first")))
    within = Window.partitionBy(shard, "__part").orderBy(*order)
    return (parted.withColumn("__row", F.row_number().over(within))
            .join(F.broadcast(firsts), [shard, "__part"])
            .withColumn(slot, F.col("__first") + F.col("__row") - 1)
            .drop("__part", "__first", "__row"))


def shard_documents(docs: DataFrame, tree: Node, grown: Node | None = None) -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.

    ``size`` is the text's UTF-8 bytes plus 16.  Law ``key``: the document's id
    and the tree alone decide the shard, so equal texts may part and a rerun
    over more documents moves none.  ``grown_shard`` is the place under the
    tree ``grown`` (by default one more shard in a region of its own).  A null
    text counts as empty, a null id is placed like any id, rows with the same
    id share a shard and get slots of their own; other columns are ignored.
    """
    shards = _leaves(tree)
    grown = grown or with_new_shard(tree, max(shards) + 1)
    rows = docs.select(
        F.col("doc_id"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"))
    placed = descend(descend(rows, "doc_id", tree, "shard"), "doc_id", grown, "grown_shard")
    return (with_slots(placed, "shard", ["doc_id", "text_crc32", "size"])
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))


def _leaves(node: Node) -> list[int]:
    return [node.shard] if not node.children else [n for c in node.children for n in _leaves(c)]
