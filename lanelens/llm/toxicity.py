"""Toxicity scores of texts whose words may be disguised.

Leetspeak, letters set apart and letters repeated are seen as a noisy channel:
each disguised word becomes a lattice of the letters that may stand behind its
characters, with steps that stay on a repeated letter or skip a blank, and a
Viterbi search takes the likeliest path under a character language model counted
over the whole corpus.  A linear model then scores the words so read; it is
fitted on labelled documents only.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters that a character may stand for, besides itself.
DISGUISES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "*": "aeiou",
}
_SIGNS = re.escape("".join(DISGUISES))
_LETTER = re.compile(r"[^\W\d_]")
_SIGN = re.compile(rf"[{_SIGNS}]")
_APART = re.compile(rf"(?<!\S)[\w{_SIGNS}](?:\s+[\w{_SIGNS}]){{2,}}(?!\S)")
_JOINED = re.compile(rf"^[\w{_SIGNS}](?:[.\-_][\w{_SIGNS}]){{3,}}$")
_AROUND = re.compile(rf"^[^\w{_SIGNS}]+|[^\w{_SIGNS}]+$")
_STOPS = ".,;:?\"'"  # around a word they stand for no letter
_EDGES = re.compile(r"^\W+|\W+$")
_REPEATED = re.compile(r"(.)\1")
#: Log costs of the lattice's steps: a sign for a letter, a letter written twice though meant once, each further time, a blank that parts words.
SIGN, TWICE, AGAIN, PART = -1.0, -10.0, -0.3, -12.0
#: Letters of the language model; everything else is a gap.
ALPHABET = " abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_N = len(ALPHABET)
_SYMBOL = np.array([max(ALPHABET.find(chr(c).lower()), 0) for c in range(257)])


@dataclass(frozen=True)
class Toxicity:
    """The classifier is fitted on at most ``sample`` labelled documents; its features are words and their beginnings."""

    sample: int = 20_000
    shortest: int = 3
    longest: int = 9


def _trigram_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of three characters in a row over all texts of a task."""
    total = np.zeros(_N ** 3, np.int64)
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            text = "  ".join(t or "" for t in batch.column("text").slice(start, 256).to_pylist())
            codes = _SYMBOL[np.minimum(np.frombuffer(f"  {text} ".encode("utf-32-le", "replace"), np.uint32), 256)]
            total += np.bincount((codes[:-2] * _N + codes[1:-1]) * _N + codes[2:], minlength=_N ** 3)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["gram", "n"])


def character_model(docs: DataFrame) -> dict[str, float]:
    """Log probabilities of a letter after two others, from all documents; its size depends on the alphabet alone."""
    rows = docs.select("text").mapInArrow(_trigram_rows, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect()
    grams = {"".join(ALPHABET[r["gram"] // _N ** k % _N] for k in (2, 1, 0)): r["n"] for r in rows}
    before: Counter = Counter()
    for gram, n in grams.items():
        before[gram[:2]] += n
    return {gram: math.log((n + 0.1) / (before[gram[:2]] + 5)) for gram, n in grams.items()} | {
        pair: math.log(0.1 / (n + 5)) for pair, n in before.items()}


def decode(written: str, model: dict[str, float]) -> str:
    """The likeliest words behind a disguised word, or behind letters set apart, by Viterbi search.

    A state is the last two letters, with a mark while the last one is being repeated.
    """
    paths: dict[str, tuple[float, tuple | None]] = {"  ": (0.0, None)}  # each path is its last letter and the path before
    for place, seen in enumerate(written + " "):
        options = [(c, SIGN) for c in DISGUISES.get(seen, "")]
        skipped = seen == " " and place < len(written)
        if seen.isalpha() or seen == " ":
            options.append((seen, PART if skipped else 0.0))
        if not options:
            continue  # a sign that stands for nothing
        following: dict[str, tuple[float, tuple | None]] = {}
        for state, (score, path) in paths.items():
            last = state[:2]
            steps = [(last, score, path)] if skipped else []
            for c, cost in options:
                step = model.get(last + c)
                steps.append((last[1] + c, score + cost + (model.get(last, -9.0) if step is None else step), (c, path)))
                if c == last[1] != " " and written[place - 1] != " ":
                    steps.append((last + "=", score + cost + (AGAIN if len(state) > 2 else TWICE), path))
            for new, total, letters in steps:
                if new not in following or total > following[new][0]:
                    following[new] = (total, letters)
        paths = following
    path, letters = max(paths.values(), key=lambda x: x[0])[1], []
    while path:
        letters.append(path[0])
        path = path[1]
    return "".join(reversed(letters)).strip()


def _written_words(text: str) -> set[str]:
    """The distinct words of a text in lower case, and each run of letters that stand apart, with one blank between them."""
    text = text.lower()
    return {*[w.strip(_STOPS) for w in text.split()], *(" ".join(run[0].split()) for run in _APART.finditer(text))}


def readings(word: str, model: dict[str, float]) -> set[str]:
    """What a word in lower case, or a run of letters set apart, may say.

    Signs at its edges may be letters or punctuation.  The letters alone can't
    tell ('!diot', 'idiot!'), so both are read.  A word without signs also
    counts as it is written.
    """
    bare = word if word.isalpha() else _AROUND.sub("", word)
    if bare.isalpha() and not _REPEATED.search(bare):  # one letter for each place, nothing to search
        return {bare}
    found = set()
    for w in {bare, _EDGES.sub("", bare)}:
        signs = _SIGN.search(w)
        if _LETTER.search(w) and (signs or " " in w or _REPEATED.search(w) or _JOINED.match(w)):
            found.update(decode(w, model).split())
        if " " not in w and not (signs and _LETTER.search(w)):
            found.add(w)
    return found


class _Remembered(dict):
    """A function of a word, computed once for each."""

    def __init__(self, function: Callable[[str], object]) -> None:
        self.function = function

    def __missing__(self, word: str) -> object:
        if len(self) > 500_000:
            self.clear()
        out = self[word] = self.function(word)
        return out


def _beginnings(written: str, model: dict[str, float], how: Toxicity) -> set[str]:
    """The readings of a word and their beginnings: compounds and endings vary more than how a word begins."""
    parts = set()
    for word in readings(written, model):
        parts.add(word + " ")
        parts.update([word[:n] for n in range(how.shortest, min(len(word), how.longest) + 1)])
    return parts


def _feature_counts(batches: Iterator[pa.RecordBatch], model: dict[str, float], how: Toxicity) -> Iterator[pa.RecordBatch]:
    counts = (Counter(), Counter())
    features = _Remembered(lambda w: _beginnings(w, model, how)).__getitem__
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            counts[toxic].update(set().union(*map(features, _written_words(text or ""))))
    names = list(counts[0].keys() | counts[1].keys())  # all of them: other tasks may have those this one lacks
    yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([c[f] for f in names], pa.int64()) for c in counts)],
                                     ["feature", "clean", "toxic"])


def _feature_lists(batches: Iterator[pa.RecordBatch], model: dict[str, float], how: Toxicity, places: dict[str, int]
                   ) -> Iterator[tuple[pa.RecordBatch, list[list[int]]]]:
    """Each batch with the places of the features of its texts."""
    features = _Remembered(
        lambda w: tuple(places[f] for f in _beginnings(w, model, how) if f in places)).__getitem__
    for batch in batches:
        yield batch, [sorted(set().union(*map(features, _written_words(t or "")))) for t in batch.column("text").to_pylist()]


def fit(lists: list[list[int]], labels: np.ndarray, size: int, rounds: int = 200, penalty: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression, the last one the constant, by accelerated gradient steps."""
    row = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    column = np.array([f for x in lists for f in x], np.int64)
    scale = 1 / np.sqrt(np.maximum(np.bincount(row, minlength=len(lists)), 1))
    weights = ahead = np.zeros(size + 1)
    for k in range(rounds):
        score = np.bincount(row, ahead[column], len(lists)) * scale + ahead[-1]
        error = 1 / (1 + np.exp(-score)) - labels
        slope = np.append(np.bincount(column, (error * scale)[row], size), error.sum()) / max(len(lists), 1)
        new = ahead - 3.0 * (slope + penalty * np.append(ahead[:-1], 0) / 10)
        ahead, weights = new + k / (k + 3) * (new - weights), new
    return weights


def _score_rows(batches: Iterator[pa.RecordBatch], model: dict[str, float], how: Toxicity, places: dict[str, int],
                weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch, lists in _feature_lists(batches, model, how, places):
        scores = [1 / (1 + math.exp(-weights[-1] - sum(weights[f] for f in x) / math.sqrt(len(x) or 1))) for x in lists]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])


def score_documents(docs: DataFrame, labels: DataFrame, how: Toxicity = Toxicity()) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5).

    Rows with crc32(doc_id) mod 5 = 0 are held out: their labels are never
    read.  An empty or null text scores what a text without any known word
    does; without labels all scores are 0.5.  Repeated rows are scored alike,
    a null id is never held out; other columns are ignored.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = character_model(docs)
    known = labels.where(~held_out & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(how.sample)  # bounded, so it can be sent to all tasks
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    counts = rows.mapInArrow(lambda b: _feature_counts(b, model, how), "feature string, clean long, toxic long")
    total = sample.agg(F.count(F.lit(1)).alias("all"), F.sum("toxic").alias("toxic")).first()
    toxic, clean = (total["toxic"] or 0) + 1, total["all"] - (total["toxic"] or 0) + 1
    odds = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("clean") + 0.5) / clean)
    chosen = (counts.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
              .where(F.col("toxic") >= 3).where(odds > 1).select("feature").collect())  # bounded by the sample
    places = {name: i for i, name in enumerate(sorted(r["feature"] for r in chosen))}

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, lists in _feature_lists(batches, model, how, places):
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(lists, pa.list_(pa.int32()))], ["toxic", "features"])

    fitted = rows.withColumn("toxic", F.col("toxic").cast("int")).mapInArrow(examples, "toxic int, features array<int>").collect()
    weights = fit([r["features"] for r in fitted], np.array([r["toxic"] for r in fitted], float), len(places))
    scored = docs.select("doc_id", "text").mapInArrow(lambda b: _score_rows(b, model, how, places, weights), "doc_id long, score double")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
