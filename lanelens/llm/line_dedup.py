"""Removal of repeated passages by overlapping windows of three pieces.

Lines are cut at sentence ends, so that a passage is found wherever it stands
in a line.  Every three consecutive pieces with a word are hashed as one
window.  Windows that occur more than once in the whole corpus stay at their
first place; at every later one their pieces are covered, and all covered
pieces of a document are removed at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanelens.llm.store import saved

#: What tells documents apart: ids may repeat in a merged corpus.
DOCUMENT = ["doc_id", "text_hash"]
#: Pieces of a window.
WINDOW = 3
#: The blank after a sentence.  Stops close to the one before ('J. R. R.') end none, or a name would be three pieces.
SENTENCE_END = r""" (?<=[.!?"'”’»)\]] )(?<=[^.!?]{12}[.!?]["'”’»)\]]{0,2} )"""


def _pieces() -> Column:
    """The sentences of all lines of ``text`` in order, each with the number of its line."""
    return F.flatten(F.transform(F.split("text", "\n"), lambda line, n: F.transform(
        F.split(line, SENTENCE_END), lambda piece: F.struct(n.alias("line"), piece.alias("text")))))


def _windows(docs: DataFrame) -> DataFrame:
    """The document, the first and last piece of each window, and its 128-bit hash."""
    pieces = F.filter(F.transform(_pieces(), lambda x, i: F.struct(
        i.alias("i"), F.xxhash64(F.trim(x["text"])).alias("a"), F.xxhash64(F.lit(1), F.trim(x["text"])).alias("b"),
        x["text"].rlike(r"[^\x20\x09-\x0D]").alias("worded"))), lambda x: x["worded"])

    def window(x: Column, i: Column) -> Column:
        rest = [F.get("pieces", i + k) for k in range(WINDOW)]
        return F.struct(x["i"].alias("first"), rest[-1]["i"].alias("last"),
                        F.xxhash64(*[r["a"] for r in rest]).alias("a"), F.xxhash64(*[r["b"] for r in rest]).alias("b"))

    whole = F.slice("pieces", F.lit(1), F.greatest(F.size("pieces") - (WINDOW - 1), F.lit(0)))
    return (docs.where("text is not null").select(*DOCUMENT, pieces.alias("pieces"))
            .select(*DOCUMENT, F.inline(F.transform(whole, window))))


def covered_pieces(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``covered``: the numbers, from 0, of its pieces that repeat an earlier passage.

    The earliest place is that of the smallest document id, then of the
    smallest text hash and piece number.  A later window that overlaps the first one in the
    same document covers only the pieces beyond it.
    """
    windows = saved(_windows(docs), "line-windows")
    place = F.struct(*DOCUMENT, "first", "last")
    repeated = (windows.groupBy("a", "b").agg(F.min(place).alias("kept"), F.count(F.lit(1)).alias("n"))
                .where("n > 1").select("a", "b", "kept"))
    later = windows.join(repeated, ["a", "b"]).where(place != F.col("kept"))
    same = (F.col("doc_id") == F.col("kept.doc_id")) & (F.col("text_hash") == F.col("kept.text_hash"))
    start = F.when(same, F.greatest("first", F.col("kept.last") + 1)).otherwise(F.col("first"))
    pieces = later.select(*DOCUMENT, F.explode(F.sequence(start, F.greatest("last", start))).alias("piece"))
    return pieces.groupBy(*DOCUMENT).agg(F.collect_set("piece").alias("covered"))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_lines, n_removed, text``, the text without its covered pieces.

    ``n_removed`` counts the lines of which nothing is left.  Texts with fewer
    than three pieces with a word have no window and stay as they are, as does
    a null text (no lines).  Different texts with the same id are documents of
    their own, repeated rows are one place and come back alike, and nothing is
    removed from a text without an id.  Other columns are ignored; an
    empty table gives an empty result.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    covered = covered_pieces(rows.where("doc_id is not null"))
    left = F.transform(F.array_except(F.sequence(F.lit(0), F.size("__pieces") - 1), "covered"), lambda i: F.get("__pieces", i))

    def joined(x: Column, i: Column) -> Column:
        same_line = F.get("__left", i - 1)["line"] == x["line"]
        return F.concat(F.when(i == 0, "").when(same_line, " ").otherwise("\n"), x["text"])

    n_lines = F.size(F.split("text", "\n"))
    n_left = F.size(F.array_distinct(F.transform("__left", lambda x: x["line"])))
    return (rows.join(covered, DOCUMENT, "left")
            .withColumn("__pieces", F.when(F.col("covered").isNotNull(), _pieces()))
            .withColumn("__left", F.when(F.col("covered").isNotNull(), left))
            .select("doc_id", F.coalesce(n_lines, F.lit(0)).cast("long").alias("n_lines"),
                    F.when(F.col("covered").isNull(), 0).otherwise(n_lines - n_left).cast("long").alias("n_removed"),
                    F.when(F.col("covered").isNull(), F.col("text")).otherwise(
                        F.array_join(F.transform("__left", joined), "")).alias("text")))
