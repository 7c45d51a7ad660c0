"""Quality rules by distribution divergence.

A document's histograms of character classes and of common words are compared
with references that are learned from the whole corpus, one per language.  The
measure is the Jensen-Shannon distance (0: equal, 1: nothing in common); the
nearest language counts, so the language need not be known.  Common words that
a text of its length should have, but lacks, count as divergence.  Texts too
short for a histogram to mean much are not judged by it, nor are texts in a
stated language that has no reference.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanelens.llm.store import saved

#: Frequent function words that make up the common-word histogram, by language.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "a", "in", "is", "that", "for", "it", "with", "was", "on", "are", "as", "by"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "ist", "im", "dem", "nicht"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans", "pas"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "no", "para"),
}
WORDS = tuple(dict.fromkeys(w for words in COMMON_WORDS.values() for w in words))

#: Characters of each class.  Two more classes follow: white space, and every other character (mostly lower case).
CLASSES = {
    "upper": "A-Z",
    "accented": "À-ÖØ-öø-ÿ",
    "digit": "0-9",
    "stop": ".,;:?'\"()\\-",
    "exclamation": "!",
    "symbol": "#*$%&|<>",
}


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules; a text of fewer characters or words than the minimum passes that comparison."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.3
    max_word_distance: float = 0.6
    min_chars: int = 200


SPACE = r"\x20\x09-\x0D"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            "class_distance", "word_distance", "kept")


def _counts(docs: DataFrame) -> DataFrame:
    """Add the counted measures and two histograms.

    ``__classes`` is the number of characters of each class, ``__common`` has
    the listed words that occur, as (place in ``WORDS``, count).
    """
    listed = F.array(*[F.lit(w) for w in WORDS])
    longest = max(map(len, WORDS))
    classes = {f"__{name}": F.regexp_count("__text", F.lit(f"[{chars}]")) for name, chars in CLASSES.items()}
    found = F.filter(F.transform(F.filter("__words", lambda w: F.length(w) <= longest), F.lower), lambda w: w.isin(*WORDS))
    common = F.transform(F.array_distinct("__found"), lambda w: F.struct(
        (F.array_position(listed, w) - 1).cast("int").alias("k"),
        (F.size("__found") - F.size(F.array_remove("__found", w))).alias("n")))
    lines = F.filter(F.split("__text", "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    counts = [F.col(name) for name in classes]
    return (docs.withColumn("__text", F.coalesce("__text", F.lit("")))
            .withColumn("__words", F.filter(F.split("__text", f"[{SPACE}]+"), lambda w: w != ""))
            .withColumns(classes | {"__found": found, "__lines": lines, "__chars": F.length("__text"),
                                    "word_chars": F.length(F.concat_ws("", "__words")).cast("long")})
            .withColumns({
                "n_words": F.size("__words").cast("long"),
                "n_symbols": F.col("__symbol").cast("long"),
                "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
                "__common": common,
                "__classes": F.array(*counts, F.col("__chars") - F.col("word_chars"),
                                     F.col("word_chars") - sum(counts[1:], counts[0]))}))


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside a three-word window that occurs at least twice in the text.

    Each window is one long: a hash in the upper bits, its position in as many
    lower bits as the text needs.  Sorted, equal windows stand side by side;
    where hashes agree, the words themselves decide.
    """
    bits, last = F.col("__bits"), F.size("__words") - 3
    hashed = F.transform(F.slice("__words", F.lit(1), F.greatest(last + 1, F.lit(0))), lambda w, i: F.call_function(
        "shiftleft", F.xxhash64(w, F.get("__words", i + 1), F.get("__words", i + 2)), bits) + i)

    def position(x: Column) -> Column:
        return (x - F.call_function("shiftleft", F.call_function("shiftright", x, bits), bits)).cast("int")

    def same(x: Column, i: Column, step: int) -> Column:
        """Whether the next window in this direction, or the one behind another with the same hash, has the same words."""
        def hashes(other: Column) -> Column:
            return F.call_function("shiftrightunsigned", x.bitwiseXOR(other), bits) == 0

        def words(other: Column) -> Column:
            at = [F.get("__words", position(x) + k) == F.get("__words", position(other) + k) for k in range(3)]
            return at[0] & at[1] & at[2]

        near, far = F.get("__windows", i + step), F.get("__windows", i + 2 * step)
        return hashes(near) & (words(near) | hashes(far) & words(far))

    place = F.transform(F.filter("__windows", lambda x, i: same(x, i, 1) | same(x, i, -1)), position)
    three = F.lit(3).cast("long")
    covered = F.transform("__again", lambda p, i: F.when(i == 0, three).otherwise(
        F.least(three, p - F.get("__again", i - 1))))
    return (docs.withColumn("__bits", F.ceil(F.log2(F.greatest(last + 1, F.lit(2)))).cast("int"))
            .withColumn("__windows", F.sort_array(hashed))
            .withColumn("__again", F.sort_array(place))
            .withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b)))


@dataclass(frozen=True)
class References:
    """Shares of the character classes (in order) and of each common word among these, by language.

    ``common`` is the share of all words that are common ones.
    """

    classes: dict[str, list[float]]
    words: dict[str, list[float]]
    common: dict[str, float]


def learn_references(counted: DataFrame) -> References:
    """Pool the histograms of all documents of each language in ``COMMON_WORDS``.

    What reaches the driver is one number per language and class or common word.
    """
    bins = F.concat(F.transform("__classes", lambda n, k: F.struct(k.alias("k"), n.alias("n"))),
                    F.transform("__common", lambda x: F.struct((x["k"] + 100).alias("k"), x["n"].alias("n"))),
                    F.array(F.struct(F.lit(-1).alias("k"), F.col("n_words").alias("n"))))
    rows = (counted.where(F.col("__lang").isin(*COMMON_WORDS)).select(F.col("__lang").alias("lang"), F.inline(bins))
            .groupBy("lang", "k").agg(F.sum("n").alias("n")).collect())
    found = {(r["lang"], r["k"]): r["n"] for r in rows}
    classes, words = {}, {}
    for into, bins_of in ((classes, range(len(CLASSES) + 2)), (words, range(100, 100 + len(WORDS)))):
        for lang in COMMON_WORDS:
            counts = [found.get((lang, k), 0) for k in bins_of]
            if sum(counts):
                into[lang] = [c / sum(counts) for c in counts]
    common = {lang: sum(found.get((lang, k), 0) for k in range(100, 100 + len(WORDS))) / found[lang, -1] for lang in words}
    return References(classes, words, common)


def _divergence(shares: str | Column, reference: list[float]) -> Column:
    """Twice the Jensen-Shannon divergence, to base 2, of ``shares`` (structs of bin ``k`` and share ``p``) from a reference.

    A bin that only the reference has adds its whole share there, so the sum
    runs over the document's own bins.
    """
    other = F.array(*[F.lit(float(q)) for q in reference])

    def add(total: Column, x: Column) -> Column:
        p, q = x["p"], F.get(other, x["k"])
        return total + p * F.log2(2 * p / (p + q)) + F.when(q > 0, q * F.log2(2 * q / (p + q)) - q).otherwise(0.0)

    return F.aggregate(shares, F.lit(1.0), add)


def _class_distance(reference: list[float]) -> Column:
    return F.sqrt(F.greatest(_divergence("__class_shares", reference), F.lit(0.0)) / 2)


def _word_distance(reference: list[float], common: float, listed: int) -> Column:
    """Distance of the common words to those expected in as many words of the language.

    Missing ones are a bin that the reference lacks, so a text without common
    words has nothing in common with it.  What a random sample of the expected
    size diverges by on average is taken off: short texts are not judged by chance.
    """
    expected = F.greatest(F.col("__total"), F.col("n_words") * common, F.lit(1.0))
    shares = F.transform("__common", lambda x: F.struct(x["k"].alias("k"), (x["n"] / expected).alias("p")))
    chance = (listed - 1) / (8 * math.log(2)) / expected
    return F.sqrt(F.greatest((_divergence(shares, reference) + 1 - F.col("__total") / expected) / 2 - chance, F.lit(0.0)))


def _nearest(distances: list[Column], enough: Column) -> Column:
    """The smallest distance; null without references or without enough text."""
    if not distances:
        return F.lit(None).cast("double")
    return F.when(enough, F.least(*distances) if len(distances) > 1 else distances[0])


def judge(docs: DataFrame, rules: QualityRules = QualityRules(), carry: list[str] | None = None) -> DataFrame:
    """The columns ``carry`` of ``docs`` (by default all) and ``MEASURES`` for every row.

    Input columns named as a measure are replaced.

    ``base_failed``: too few words, or too many of them inside repeated
    three-word windows.  ``kept``: the base rules hold and neither distance
    is over its limit; a distance is null, and passes, where the guards find
    too little text or ``lang`` names a language outside ``COMMON_WORDS``.  A null text has no words and fails.  Repeated rows and
    ties change nothing; an empty table gives an empty result.

    The texts are read once: the counts are saved with the rows, the references
    are pooled from them, and the verdict needs the counts alone.
    """
    given = [F.col(f"`{c}`") for c in carry or docs.columns if c.lower() not in MEASURES]
    language = F.lower(F.regexp_extract("lang", "^[A-Za-z]+", 0))  # 'en' of 'en-GB'
    rows = docs.select(*given, F.col("text").alias("__text"), F.when(language != "", language).alias("__lang"))
    counted = saved(_repeated_words(_counts(rows)).select(
        *given, *MEASURES[:5], "__lang", "__chars", "__classes", "__common"), "quality-counts")
    return _verdict(counted, learn_references(counted), rules).select(*given, *MEASURES)


def _verdict(counted: DataFrame, references: References, rules: QualityRules) -> DataFrame:
    total = F.aggregate("__common", F.lit(0), lambda a, x: a + x["n"])
    chars = F.greatest("__chars", F.lit(1))  # an empty text has no shares
    classes = F.transform("__classes", lambda n, k: F.struct(k.alias("k"), (n / chars).alias("p")))
    class_distances = [_class_distance(q) for q in references.classes.values()]
    word_distances = [_word_distance(q, references.common[lang], len(COMMON_WORDS[lang])) for lang, q in references.words.items()]
    known = F.col("__lang").isNull() | F.col("__lang").isin(*COMMON_WORDS)
    near = [F.coalesce(F.col(c) <= limit, F.lit(True)) for c, limit in
            (("class_distance", rules.max_class_distance), ("word_distance", rules.max_word_distance))]
    return (counted.withColumn("__total", total)
            .withColumn("__class_shares", F.filter(classes, lambda x: x["p"] > 0))
            .withColumns({
                "class_distance": _nearest(class_distances, known & (F.col("__chars") >= rules.min_chars)),
                "word_distance": _nearest(word_distances, known & (F.col("n_words") >= rules.min_words)),
                "base_failed": (F.col("n_words") < rules.min_words)
                | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words"))})
            .withColumn("kept", ~F.col("base_failed") & near[0] & near[1]))
