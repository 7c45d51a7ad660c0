"""Mixing sources to target weights by temperature.

The share ``p`` of each source in the corpus' tokens is raised to an exponent
between 0 (all sources alike) and 1 (as they are) and normalised.  The exponent
is found by bisection: the one whose weights have a target entropy, or the
smallest one at which no source is repeated more often than a limit within the
token budget.  The weights are then realised as block permutations: each
source is dealt into blocks by a hash, an epoch is one pass over a source with
its blocks in a new random order, and a source is read on, epoch after epoch,
until its part of the budget is used up.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanelens.llm.store import saved


@dataclass(frozen=True)
class Mixture:
    """Exactly one of ``max_epochs`` and ``entropy`` (in nats) sets the exponent.

    ``budget`` is the size of the mixed corpus as a multiple of the corpus'
    tokens, ``blocks`` the number of blocks that each source is dealt into.
    """

    max_epochs: float | None = 2.0
    entropy: float | None = None
    budget: float = 1.0
    blocks: int = 4096
    seed: int = 7


def token_count(text: Column) -> Column:
    """Tokens of a text, counted as its words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def find_exponent(shares: DataFrame, mixture: Mixture, points: int = 16, rounds: int = 5) -> float:
    """Bisect the exponent over ``shares`` (one row per source with its ``share`` of all tokens).

    Each round is one aggregation that tries ``points`` exponents at once, so
    the sources' shares never leave the executors however many there are.
    Entropy falls as the exponent rises, and so does the highest repetition;
    a target out of reach gives the nearest end, 0 or 1.
    """
    low, high = 0.0, 1.0
    log = F.log("share")
    for _ in range(rounds):
        tried = [low + (high - low) * i / points for i in range(points + 1)]
        sums = []
        for i, a in enumerate(tried):
            power = F.exp(log * a)
            sums += [F.sum(power).alias(f"sum_{i}"), F.sum(power * log * a).alias(f"log_{i}"),
                     F.max(power / F.col("share")).alias(f"most_{i}")]
        found = shares.where("share > 0").agg(*sums).first()
        if found["sum_0"] is None:
            return 1.0

        def flat_enough(i: int) -> bool:
            total = found[f"sum_{i}"]
            if mixture.entropy is not None:
                return math.log(total) - found[f"log_{i}"] / total >= mixture.entropy
            return mixture.budget * found[f"most_{i}"] / total > mixture.max_epochs

        # the exponents that are still too flat come first
        last = max((i for i in range(points + 1) if flat_enough(i)), default=-1)
        if last < 0:
            return low
        if last == points:
            return high
        low, high = tried[last], tried[last + 1]
    return low if mixture.entropy is not None else high


def mix_sources(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """The rows of the mixed corpus: the columns of ``docs``, ``epoch`` (from 0) and ``source_weight``.

    A source's reading ends with the document that fills its part of the token
    budget, so each source with a word is present.  Rows without a source form
    a source of their own; a source without a word is read once.  Repeated rows
    count as so many documents.  An empty table stays empty.  Input columns
    named as the two added ones are replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("epoch", "source_weight")]
    block = F.pmod(F.xxhash64(F.lit(mixture.seed), "doc_id"), F.lit(mixture.blocks)).cast("int")
    dealt = docs.select(*kept, token_count(F.col("text")).alias("__tokens"), block.alias("__block"))
    blocks = saved(dealt.groupBy(F.col("source").alias("of"), F.col("__block").alias("block"))
                   .agg(F.sum("__tokens").alias("block_tokens")), "mixing-blocks")
    sources = blocks.groupBy("of").agg(F.sum("block_tokens").alias("tokens"))
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    shares = sources.withColumn("share", F.col("tokens") / F.lit(float(max(total, 1))))
    power = F.pow("share", F.lit(find_exponent(shares, mixture)))
    norm = shares.where("share > 0").agg(F.sum(power)).first()[0] or 1.0
    weights = shares.select(F.col("of").alias("source_of"), "tokens",
                            F.when(F.col("share") > 0, power / F.lit(norm)).otherwise(0.0).alias("source_weight"))
    quotas = weights.withColumn("quota", F.round(F.col("source_weight") * F.lit(mixture.budget * total)).cast("long"))
    passes = _passes(blocks, quotas, mixture)
    read = dealt.join(passes, dealt["source"].eqNullSafe(passes["of"]) & (dealt["__block"] == passes["block"]))
    # Only the block in which a quota ends is cut; documents without a word come first and cost nothing.
    order = Window.partitionBy("of", "block", "epoch").orderBy(
        F.col("__tokens") > 0, F.xxhash64(F.lit(mixture.seed), "epoch", "doc_id"), "doc_id")
    before = F.coalesce(F.sum("__tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (read.withColumn("__before", before).where("__before < left_over or tokens = 0")
            .select(*kept, "epoch", "source_weight"))


def _passes(blocks: DataFrame, quotas: DataFrame, mixture: Mixture) -> DataFrame:
    """The blocks that each source is read through, per epoch, with what is left of its quota before each."""
    last = F.when(F.col("tokens") > 0, F.floor((F.col("quota") - 1) / F.col("tokens"))).otherwise(0)
    epochs = (quotas.where("quota > 0 or tokens = 0")
              .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.greatest(last, F.lit(0)).cast("int")))))
    order = Window.partitionBy("of", "epoch").orderBy(
        F.col("block_tokens") > 0, F.xxhash64(F.lit(mixture.seed), "epoch", "block"), "block")
    before = F.coalesce(F.sum("block_tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (blocks.join(epochs, blocks["of"].eqNullSafe(epochs["source_of"]))
            .withColumn("left_over", F.col("quota") - F.col("epoch") * F.col("tokens") - before)
            .where("left_over > 0 or tokens = 0")
            .select("of", "block", "epoch", "source_weight", "tokens", "left_over"))
