"""Repeated passages, infilling and whitening on small rows (all made up for the tests), against plain versions."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from lanelens.llm import infill, queries, repeated_spans, whitening

DOCS = "doc_id long, text string, text_hash int, open string, n int, form string"


def _docs(spark, rows):
    """Rows of (id, text), with other columns whose names the operators use too."""
    return spark.createDataFrame([(i, t, 7, "o", 7, "f") for i, t in rows], DOCS)


def _words(seed, n, vocabulary=1000):
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}" for _ in range(n)]


ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (4, "one"), (None, "no id"), (5, "x" * 200_000), (6, "Ä é 😀 " * 5000)]


# ---- repeated passages -------------------------------------------------------------------------------

def _without_repeats(rows, size):
    """Each row's (words, removed words, text left), by comparing every window with every other."""
    texts = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    places = {}
    for i, words in enumerate(texts):
        for k in range(len(words) - size + 1):
            places.setdefault(tuple(words[k:k + size]), []).append((i, k))
    covered = {(i, k + j) for found in places.values() if len(found) > 1 for i, k in found for j in range(size)}
    left = [[w for k, w in enumerate(words) if (i, k) not in covered] for i, words in enumerate(texts)]
    return [(len(w), len(w) - len(x), " ".join(x)) for w, x in zip(texts, left, strict=True)]


def _removed(spark, rows, how):
    got = repeated_spans.remove_repeated_spans(_docs(spark, rows), how).collect()
    return sorted((str(r.doc_id), r.n_words, r.n_removed, r.text) for r in got)


@pytest.mark.parametrize(("words", "anchor_words"), [(12, 4), (12, 11), (9, 1)])
def test_repeated_passages_equal_brute_force(spark, words, anchor_words):
    pick = random.Random(3)
    passages = [_words(s, pick.randrange(8, 60)) for s in range(12)]
    rows = []
    for i in range(120):
        text = _words(1000 + i, pick.randrange(0, 40))
        for _ in range(pick.randrange(4)):  # parts of passages, so that they begin and end at other words
            passage = pick.choice(passages)
            at = pick.randrange(len(passage) // 2)
            text += passage[at:at + pick.randrange(6, 60)] + _words(pick.random(), pick.randrange(5), vocabulary=2)
        rows.append((i % 100, pick.choice([" ", "\n", " \t"]).join(text)))
    rows += rows[:5] + [(200, " ".join(["a", "b", "a"] * 20)), (201, " ".join(["Case"] * 11 + ["case"])), *ODD]
    expected = sorted((str(i), *r) for (i, _), r in zip(rows, _without_repeats(rows, words), strict=True))
    assert _removed(spark, rows, repeated_spans.RepeatedSpans(words, anchor_words)) == expected


def test_passages_across_many_texts_leave_their_surroundings(spark):
    passage = " ".join(_words(1, 70))
    own = [" ".join(f"{side}{i}-{k}" for k in range(45)) for i in range(60) for side in "ab"]
    rows = [(i, f"{own[2 * i]} {passage} {own[2 * i + 1]}") for i in range(60)]
    got = repeated_spans.remove_repeated_spans(_docs(spark, rows)).collect()
    assert {(r.n_words, r.n_removed, tuple(map(tuple, r.removed))) for r in got} == {(160, 70, ((45, 115),))}
    assert repeated_spans.remove_repeated_spans(_docs(spark, [])).count() == 0


# ---- infilling ---------------------------------------------------------------------------------------

def _rearranged(doc_id, text):
    """The unit count, form, lengths and output of a text, from its list of units."""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text or "", re.DOTALL)
    name = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    draws = [int(name[k:k + 8], 16) for k in (0, 8, 16, 24)]
    if not units or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(units), "plain", None, None, text or ""
    a, b = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if draws[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("piece_bytes", [1, 7, 1 << 16])
def test_texts_are_rearranged_and_restored(spark, piece_bytes):
    pick = random.Random(4)
    texts = ["".join(pick.choice("abcXYZ  .,\n0é😀ß<>PSM") for _ in range(pick.randrange(80))) for _ in range(300)]
    rows = [*enumerate(texts), (7, texts[7]), (7, "another"), (900, "a <M> b"), *(ODD if piece_bytes > 7 else ODD[:6])]
    got = infill.rearrange(_docs(spark, rows), infill.Infilling(piece_bytes=piece_bytes)).collect()
    digest = lambda t: hashlib.sha256((t or "").encode()).hexdigest()
    expected = [(i, *(r := _rearranged(i, t))[:4], digest(r[4]), digest(t), r[4]) for i, t in rows]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_no_texts_give_no_rows(spark):
    assert infill.rearrange(_docs(spark, []), with_text=False).columns[-1] == "restored_sha256"
    assert infill.rearrange(_docs(spark, [])).count() == 0


# ---- whitening ---------------------------------------------------------------------------------------

def test_eigenvectors_of_a_matrix_known_by_its_products():
    draw = np.random.default_rng(2)
    for dim, count in ((1, 4), (3, 4), (40, 4), (300, 6)):
        rows = draw.standard_normal((2000, dim)) * np.linspace(1, 2, dim)
        matrix = rows.T @ rows / len(rows)
        values, vectors = whitening.leading_eigenvectors(lambda x: matrix @ x, dim, count)
        assert values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:count], rel=1e-12)
        assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * values[0]


def test_whitening_equals_a_full_decomposition(spark, scratch):
    draw = np.random.default_rng(5)
    vectors = [[float(c) for c in v] for v in draw.standard_normal((300, 12)) * np.linspace(0.1, 1, 12)]
    unusable = [None, [], [None, *vectors[0][1:]], [float("nan"), *vectors[0][1:]], [float("inf"), *vectors[0][1:]], [1e300] * 12, [1.0]]
    rows = [*enumerate(vectors), *((400 + i, vectors[i]) for i in range(50)), (0, vectors[9]), (None, vectors[8]), *((900, v) for v in unusable)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{scratch}/embeddings.parquet")
    got = queries.whiten_embeddings(spark, scratch).collect()

    x = np.floor(np.array([v for _, v in rows[:-len(unusable)]]) * 256).astype(int)
    known = np.unique(x, axis=0)
    n, totals = len(known), known.sum(0)
    values, found = np.linalg.eigh(np.cov(known.T, bias=True))
    values, found = values[::-1][:4], found[:, ::-1][:, :4]
    expected = (x - totals / n) @ found / np.sqrt(values)
    deviation = ((n * x - totals) ** 2).sum(1)
    assert len(got) == 4 * len(x) and {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-9
    assert sorted((str(r.vec_id), r.deviation) for r in got if r.component == 1) == sorted((str(i), d) for (i, _), d in zip(rows, deviation))
    for k in range(4):
        own = {r.vec_id: r.whitened for r in got if r.component == k + 1}
        sign = np.sign(own[5] * expected[5, k])
        assert [own[i] * sign for i in range(1, 300)] == pytest.approx(list(expected[1:300, k]), abs=1e-9)
        [explained] = {r.explained for r in got if r.component == k + 1}
        assert explained == pytest.approx(values[k] / np.cov(known.T, bias=True).trace())


@pytest.mark.parametrize(("vectors", "components"), [([], 0), ([None], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0, 2.0], [2.0, 3.0], [4.0, 5.0]], 1)])
def test_components_without_variance_are_left_out(spark, scratch, vectors, components):
    rows = [(i, v) for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{scratch}/embeddings.parquet")
    assert queries.whiten_embeddings(spark, scratch).count() == len(vectors) * components


def test_deviations_stay_exact_beyond_64_bits(spark):
    rows = [(0, [2.0 ** 40, 1.0]), (1, [0.0, 0.5]), (2, [-1.0, 0.0])]
    grid = whitening.grid_vectors(spark.createDataFrame(rows, "i long, v array<double>"), "i", "v")
    x = [[int(c * 256) for c in v] for _, v in rows]
    totals = [sum(c) for c in zip(*x)]
    got = {r.id: int(r.deviation) for r in whitening.whiten(grid, whitening.fit(grid, 1)).collect()}
    assert got == {i: sum((3 * c - t) ** 2 for c, t in zip(v, totals)) for i, v in enumerate(x)}
