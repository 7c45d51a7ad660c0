"""Corpus operators on small texts (all made up for the tests), against plain versions of the same results."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import pytest
from pyspark.sql import functions as F

from lanelens.llm import (decontaminate, licenses, line_dedup, mixing, near_dedup, quality, sharding, token_records,
                          toxicity, warc)
from lanelens.session import settings_for

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string, shard int, epoch int"


def _docs(spark, rows):
    """Rows of (id, text), with other columns whose names the operators use too."""
    return spark.createDataFrame([(i, t, "en", "s", 0, "k", 7, 7) for i, t in rows], DOCS)


def _sentence(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefgh") for _ in range(4)) for _ in range(n))


ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (4, "one"), (None, "no id"), (5, "x" * 200_000), (6, "Ä é 😀 " * 5000)]
EVERY = {
    "shards": lambda d: sharding.shard_documents(d, sharding.shard_tree(2, 2, 2)),
    "quality": quality.judge,
    "near": near_dedup.group_documents,
    "near, one kept": near_dedup.keep_one,
    "benchmark": lambda d: decontaminate.contamination(d, d.select(F.col("doc_id").alias("item_id"), "text").where("doc_id < 5")),
    "lines": line_dedup.remove_repeated_passages,
    "mix": mixing.mix_sources,
    "toxicity": lambda d: toxicity.score_documents(d, d.select("doc_id", F.lit(1).alias("toxic"))),
    "licences": lambda d: licenses.scan_licences(d.withColumn("path", F.concat(F.lit("a/b/"), F.col("doc_id").cast("string")))),
    "warc": lambda d: warc.archive_and_read_back(d.select(F.col("doc_id").alias("page_id"), F.lit(None).cast("string").alias("url"),
                                                          F.col("text").alias("html"))),
    "tokens": lambda d: token_records.encode_and_read_back(
        d, token_records.TokenFiles(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")),
}


@pytest.mark.parametrize("name", EVERY)
def test_odd_rows_and_empty_tables(spark, name):
    docs = _docs(spark, ODD)
    rows = EVERY[name](docs).count()
    assert rows == len(ODD) - (name == "near, one kept") or name == "mix" and rows >= len(ODD)
    assert EVERY[name](docs.limit(0)).count() == 0


def test_a_new_shard_takes_rows_only_into_itself(spark):
    rows = sharding.shard_documents(_docs(spark, [(i, "t") for i in range(4000)]), sharding.shard_tree(4, 2, 5)).collect()
    assert all(r.grown_shard in (r.shard, 40) for r in rows)
    assert 50 < sum(r.grown_shard == 40 for r in rows) < 150
    for shard in range(40):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) > 50


def test_repeated_windows_are_counted_as_by_hand(spark):
    texts = ["a b c a b c", "a a a a", "x y z " + _sentence(1, 60) + " x y z", "a b", "p q r s p q r s t p q"]
    got = {r.doc_id: r.n_repeat_words for r in quality.judge(_docs(spark, enumerate(texts))).collect()}
    for i, text in enumerate(texts):
        words = text.split()
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        assert got[i] == len({k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)})


def test_long_texts_without_common_words_are_dropped(spark):
    pick = random.Random(7)
    common = [" ".join(_sentence(pick.random(), 1) if k % 3 else pick.choice(quality.COMMON_WORDS["en"]) for k in range(n))
              for n in [60, 100, 400] * 20]
    menus = [_sentence(1000 + n, n) for n in (60, 400, 3000)]
    docs = _docs(spark, enumerate(common + menus)).withColumn("lang", F.when(F.col("doc_id") < len(common), "en"))
    got = {r.doc_id: r for r in quality.judge(docs).collect()}
    assert all(got[i].kept for i in range(len(common)))
    assert not any(got[len(common) + i].kept or got[len(common) + i].base_failed for i in range(len(menus)))
    assert all(got[len(common) + i].word_distance > 0.6 for i in range(len(menus)))


def test_languages_without_common_words_are_not_judged_by_them(spark):
    italian = ("La casa era piccola ma piena di luce e ogni mattina il vecchio apriva le finestre per ascoltare gli uccelli che "
               "cantavano nel giardino mentre sua moglie preparava il caffè e raccontava i sogni della notte prima con una voce "
               "tranquilla che sembrava venire da molto lontano come una canzone imparata da bambina e mai più dimenticata")
    english = [(i, " ".join(_sentence(i * 400 + k, 1) if k % 3 else quality.COMMON_WORDS["en"][(i + k // 3) % 16] for k in range(120)), "en")
               for i in range(20)]
    rows = [*english, (100, italian, "it"), (101, italian, "it-CH"), (102, "buy now " * 40, "it"), (103, _sentence(5, 90), "en-GB")]
    got = {r.doc_id: r.kept for r in quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert [got[i] for i in (100, 101, 102, 103)] == [True, True, False, False]
    assert all(got[i] for i in range(20))


def test_empty_texts_are_judged_beside_several_languages(spark):
    rows = [(lang, f"{' '.join(words)} {_sentence(3, 60)}", lang) for lang, words in quality.COMMON_WORDS.items()]
    docs = spark.createDataFrame([*rows, ("empty", "", "en"), ("null", None, None)], "doc_id string, text string, lang string")
    got = {r.doc_id: r for r in quality.judge(docs).collect()}
    for r in (got["empty"], got["null"]):
        assert (r.n_words, r.base_failed, r.class_distance, r.word_distance, r.kept) == (0, True, None, None, False)


def test_groups_equal_brute_force(spark):
    pick, texts = random.Random(5), []
    for group in range(12):
        words = _sentence(group, 120).split()
        for _ in range(12):
            words = [w if pick.random() > 0.008 else "changed" for w in words]
            texts.append(" ".join(words))
    sets = [{tuple(t.split()[k:k + 5]) for k in range(116)} for t in texts]
    of = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both) and of[a] != of[b]:
                low, high = sorted((of[a], of[b]))
                of = [low if x == high else x for x in of]
    how = near_dedup.NearDuplicates(block=4)  # so that buckets are compared in several blocks
    got = {r.doc_id: r.component_id for r in near_dedup.group_documents(_docs(spark, enumerate(texts)), how).collect()}
    assert got == dict(enumerate(of))


def test_groups_that_meet_in_one_bucket_are_compared(spark):
    """Bands of one register put unlike texts into one bucket; three words and 85 %, against all pairs."""
    pick, texts = random.Random(8), []
    for group, size in enumerate([30, 3, 3, 1, 1]):
        words = _sentence(group // 2, 100).split()
        words[:6 * (group % 2)] = _sentence(50 + group, 6 * (group % 2)).split()  # every other group shares most words with the last
        for _ in range(size):
            texts.append(" ".join(words))
            words = [w if pick.random() > 0.01 else "changed" for w in words]
    sets = [{tuple(t.split()[k:k + 3]) for k in range(98)} for t in texts]
    of = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both) and of[a] != of[b]:
                low, high = sorted((of[a], of[b]))
                of = [low if x == high else x for x in of]
    for how in (near_dedup.NearDuplicates(3, 85, block=4), near_dedup.NearDuplicates(3, 85, rows=1, block=4)):
        got = {r.doc_id: r.component_id for r in near_dedup.group_documents(_docs(spark, enumerate(texts)), how).collect()}
        assert got == dict(enumerate(of))


def test_different_texts_with_one_id_are_kept(spark):
    a, b, c = (_sentence(i, 60) for i in (1, 2, 3))
    rows = [(1, a), (2, a), (2, b), (2, b), (3, c), (3, c + " more"), (None, a), (4, None), (4, "")]
    got = [(r.doc_id, r.text) for r in near_dedup.keep_one(_docs(spark, rows)).collect()]
    assert sorted(got, key=str) == sorted([(1, a), (2, b), (None, a), (4, None), (4, "")] + [x for x in got if x[0] == 3], key=str)
    assert sum(x[0] == 3 for x in got) == 1


def test_windows_of_items_are_found_wherever_they_stand(spark):
    item = _sentence(2, 14)
    texts = [item, "Before " + item.upper().replace(" ", ", ") + " after", _sentence(3, 50), " ".join(item.split()[:9]), "say cheese!"]
    items = spark.createDataFrame([(10, item), (9, item), (8, "cheese"), (7, None)], "item_id long, text string")
    for how in (decontaminate.Decontamination(), decontaminate.Decontamination(block_words=5)):
        got = {r.doc_id: r for r in decontaminate.contamination(_docs(spark, enumerate(texts)), items, how).collect()}
        assert [got[i].n_hit for i in range(5)] == [14, 14, 0, 0, 1]
        assert got[1].items_sha256 == hashlib.sha256(b"10,9").hexdigest()


def test_token_files_give_back_every_text(spark):
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    texts = ["It's  two\n\n blanks ", "plain words, and\nlines", "tab\there x", "<|endoftext|> in a text", "", "ça 12ab!?", " lead"]
    how, tokenizer = token_records.TokenFiles(path), Tokenizer.from_file(path)
    expected = [tokenizer.encode(t, add_special_tokens=False).ids + [2] for t in texts]
    index = token_records.write_records(_docs(spark, enumerate(texts)), token_records.new_work_path(spark, "tokens"), how)
    assert {r.doc_id: r.tokens for r in token_records.read_tokens(index).collect()} == dict(enumerate(expected))
    rows = sorted(token_records.token_positions(index).collect(), key=lambda r: r.doc_id)
    assert [r.start for r in rows] == [sum(map(len, expected[:i])) for i in range(len(texts))]
    assert rows[0].ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in expected[0]))
    with pytest.raises(ValueError, match="damaged"):
        token_records.unframe(token_records.frame(b"data")[:-5] + b"x" + b"0000")


def test_archives_hold_magic_and_revisits(spark):
    inner = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 4\r\n\r\nabcd\r\n\r\n"
    pages = [(i, "http://a/", t) for i, t in enumerate(["x" * 100, "x" * 100, "x", "x", inner * 3, "WARC/1.0\r\n" * 9, None])]
    got = warc.archive_and_read_back(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {tuple(r) for r in got} == {
        (i, len(t or ""), hashlib.sha256((t or "").encode()).hexdigest(), *(("revisit", 0) if i == 1 else ("response", None)))
        for i, _, t in pages}


def test_archives_can_be_split_anew_while_they_are_read(spark):
    inner = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 4\r\n\r\nabcd\r\n\r\n"
    pages = [(i, "http://a/", f"{_sentence(i, 200)}{inner * (i % 3)}{i % 5}") for i in range(400)]
    folder = warc.new_work_path(spark, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, warc.Archives())
    records = warc.read_archives(spark, folder)
    with settings_for(spark, {"spark.sql.files.maxPartitionBytes": "20000", "spark.sql.files.openCostInBytes": "0"}):
        got = records.collect()
    assert {(r.page_id, r.payload_digest) for r in got} == {(i, hashlib.sha256(t.encode()).hexdigest()) for i, _, t in pages} and len(got) == 400


def test_later_passages_go_and_first_ones_stay(spark):
    texts = ["a\nb\nc\nd", "x\na\nb\nc\ny", "a\nb", "r\nr\nr\nr\nr"]
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_passages(_docs(spark, enumerate(texts))).collect()}
    assert got == {0: "a\nb\nc\nd", 1: "x\ny", 2: "a\nb", 3: "r\nr\nr"}


def test_passages_of_texts_with_one_id_are_told_apart(spark):
    rows = [(1, "a\nb\nc"), (2, "a\nb\nc"), (2, "x\ny\nz"), (3, "p\nq\nr"), (3, "p\nq\nr"), (None, "x\ny\nz")]
    got = sorted(((r.doc_id or 0, r.text) for r in line_dedup.remove_repeated_passages(_docs(spark, rows)).collect()))
    assert got == [(0, "x\ny\nz"), (1, "a\nb\nc"), (2, ""), (2, "x\ny\nz"), (3, "p\nq\nr"), (3, "p\nq\nr")]


def test_passages_inside_a_line_go_too(spark):
    passage = "The first sentence is long. The second one is longer! Is the third one a question?"
    texts = [passage, f"Something else stands before it. {passage} And more follows after.\nend", "By J. R. R. Tolk", "Of J. R. R. Tolk",
             f"{passage}\nlast"]
    got = {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in line_dedup.remove_repeated_passages(_docs(spark, enumerate(texts))).collect()}
    assert got == {0: (1, 0, passage), 1: (2, 0, "Something else stands before it. And more follows after.\nend"),
                   2: (1, 0, texts[2]), 3: (1, 0, texts[3]), 4: (2, 1, "last")}


def test_no_source_is_read_more_often_than_the_limit(spark):
    rows = [(i, _sentence(i, 20), "big" if i % 10 else "small") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs, mixing.Mixture(max_epochs=3.0)).groupBy("source").count().collect()
    counts = {r["source"]: r["count"] for r in got}
    assert counts["small"] == pytest.approx(300, abs=3) and counts["big"] == pytest.approx(700, abs=3)


def test_disguised_words_are_restored_and_found(spark):
    plain = [(i, _sentence(i, 40) + (" vermin" if i % 2 else "")) for i in range(400)]
    disguised = [(1000 + i, _sentence(i, 40) + w) for i, w in enumerate([" v3rm1n", " veeeermin", " v e r m i n "])]
    docs = _docs(spark, plain + disguised)
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score_documents(docs, labels).collect()}
    assert sum(got[i].predicted == i % 2 for i in range(400) if got[i].held_out) >= 0.95 * sum(r.held_out for r in got.values())
    assert [got[1000 + i].predicted for i in range(3)] == [1, 1, 1]


def test_every_disguise_is_read(spark):
    texts = ["the idiot is an ass", "what an idiot", "poop and a fool", "this is it"] * 20
    model = toxicity.character_model(_docs(spark, enumerate(texts)))
    disguised = {"idi07": "idiot", "1d107": "idiot", "a$$": "ass", "!diot": "idiot", "|diot,": "idiot", '"(idiot)!': "idiot",
                 "idiot!!": "idiot", "p o o p": "poop", "i d ! 0 t": "idiot", "i.d.!.o.t": "idiot", "a s s": "ass", "i  d  i  o  t": "idiot", "fooool": "fool", "1d" + "i" * 60 + "0t": "idiot"}
    for written, meant in disguised.items():
        assert meant in set().union(*(toxicity.readings(w, model) for w in toxicity._written_words(f"so {written} there"))), written


def test_ordinary_double_letters_are_no_disguise(spark):
    model = toxicity.character_model(_docs(spark, enumerate(["a full glass", "the ball will fall", "well, all is full"] * 20)))
    assert [toxicity.readings(w, model) for w in ("full", "fall", "glass")] == [{"full"}, {"fall"}, {"glass"}]
    assert "full" in toxicity.readings("fuuull", model)


def test_clean_words_count_wherever_they_stand(spark):
    rows = [(i, _sentence(i % 7, 40) + (" vermin" if i % 10 == 0 else "")) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(400)], "doc_id long, toxic int")
    docs = _docs(spark, rows)
    one, many = ({r.doc_id: r.score for r in toxicity.score_documents(d, labels).collect()}
                 for d in (docs.coalesce(1), docs.repartition(40, "doc_id")))
    assert many == pytest.approx(one, abs=1e-6)


def test_the_nearest_licence_above_is_inherited(spark):
    files = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/COPYING.txt", "Licensed under the Apache License, Version 2.0."),
             (3, "a/b/c/x.py", "code"), (4, "a/x.py", "code"), (5, "x.py", "code"), (6, "a/b/y.py", "Licensed under CC BY-NC 4.0.\ncode")]
    got = {r.doc_id: (r.license, r.inherited_from) for r in
           licenses.scan_licences(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()}
    assert got == {1: ("MIT", None), 2: ("Apache-2.0", None), 3: ("Apache-2.0", "a/b"), 4: ("MIT", "a"), 5: (None, None),
                   6: ("CC-BY-NC-4.0", None)}


def test_short_notices_and_source_headers_are_found(spark):
    notices = {"CC BY-SA 4.0": "CC-BY-SA-4.0", "# SPDX-License-Identifier: Apache-2.0": "Apache-2.0", "CC-BY-4.0": "CC-BY-4.0",
               "// SPDX-License-Identifier: GPL-3.0-only": "GPL-3.0", "/* SPDX-License-Identifier: MIT */\ncode": "MIT",
               "SPDX-License-Identifier: BSD-2-Clause": "BSD-2-Clause", "SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1",
               "komm\nmit\nuns": None}
    files = [(i, f"a/{i}.c", text) for i, text in enumerate(notices)] + [(100 + i, f"b/{i}.c", "int main") for i in range(50)]
    got = {r.doc_id: r.license for r in licenses.scan_licences(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()}
    assert [got[i] for i in range(len(notices))] == list(notices.values())


def test_licence_texts_and_headers_are_told_apart(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following "
           "conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, this\n   list of conditions "
           "and the following disclaimer.\n\n2. Redistributions in binary form must reproduce the above copyright notice.\n")
    third = ("\n3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote "
             "products derived from\n   this software without specific prior written permission.\n")
    header = ("# This {} is free software{} you can redistribute it and/or modify\n# it under the terms of the GNU {}General Public License "
              "as published by\n# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version.\n")
    texts = {
        "Copyright (c) A. Person\n\n" + bsd: "BSD-2-Clause", bsd + third: "BSD-3-Clause",
        "                  GNU LESSER GENERAL PUBLIC LICENSE\n                       Version 2.1, February 1999\n\n": "LGPL-2.1",
        "                   GNU LESSER GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n": "LGPL-3.0",
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 2, June 1991\n\n": "GPL-2.0",
        "                                 Apache License\n                           Version 2.0, January 2004\n"
        "                        http://www.apache.org/licenses/\n\n": "Apache-2.0",
        "Mozilla Public License Version 2.0\n==================================\n\n1. Definitions": "MPL-2.0",
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided "
        "that the above\ncopyright notice and this permission notice appear in all copies.\n": "ISC",
        header.format("program", ":", "", 3): "GPL-3.0", header.format("program", ";", "", 2): "GPL-2.0",
        header.format("program", ":", "Affero ", 3): "AGPL-3.0", header.format("library", ";", "Lesser ", 2.1): "LGPL-2.1",
    }
    files = [(i, f"d{i}/x", text + "\n\ncode follows") for i, text in enumerate(texts)]
    files += [(100 + i, f"b/{i}.c", f"the use of version {i} of this software") for i in range(50)]
    got = {r.doc_id: r.license for r in licenses.scan_licences(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())
    assert not any(got[100 + i] for i in range(50))
