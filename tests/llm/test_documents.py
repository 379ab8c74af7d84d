"""Operators on small tables that hold odd rows: NULLs, empty texts, repeats and clashing columns."""

import hashlib
import os
import re
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlake.llm import (
    fingerprints, languages, licences, mixing, near_duplicates, quality, repeats, toxicity, urls,
)
from spendlake.llm.tables import Steps

SCHEMA = "doc_id long, text string, source string, n_chars long, removed int, copy int, size int, score double"
SENTENCE = "the quick brown fox jumps over the lazy dog while seven wizards watch from a distant hill"


@pytest.fixture(scope="module")
def odd(spark):
    texts = [
        (1, SENTENCE + " and the first text ends here."), (2, None), (3, ""), (4, "   \n\t "), (5, "x"),
        (6, "prefix " + SENTENCE + " but this one goes on differently"), (7, SENTENCE + " and the first text ends here."),
        (7, SENTENCE + " and the first text ends here."), (8, "ñandú café 日本語 ▁literal 🙂 " * 40), (None, SENTENCE),
        (9, "word " * 30_000), (10, "ñandú café 日本語 ▁literal 🙂 " * 40 + "end"),
    ]
    rows = [(i, t, "a" if n % 3 else None, None if t is None else len(t), 1, 2, 3, 0.5) for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def brute_repeats(rows, length):
    rows = [(1 << 63 if i is None else i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, data in rows:
        for p in range(len(data) - length + 1):
            key = data[p : p + length]
            first[key] = min(first.get(key, i), i)
    out = []
    for i, data in rows:
        gone = bytearray(len(data))
        for p in range(len(data) - length + 1):
            if first[data[p : p + length]] < i:
                gone[p : p + length] = b"\1" * length
        out.append((i, bytes(c for c, g in zip(data, gone) if not g)))
    return sorted(out)


@pytest.mark.parametrize("length", [33, 50, 64])
@pytest.mark.parametrize("rivals", [2, 64])
def test_repeats_equal_brute_force(odd, monkeypatch, length, rivals):
    monkeypatch.setattr(repeats, "MANY_RIVALS", rivals)
    monkeypatch.setattr(repeats, "HELD_ENTRIES", 40)
    found = repeats.mark_repeats(odd, length).collect()
    got = sorted((1 << 63 if r["doc_id"] is None else r["doc_id"], repeats.cut((r["text"] or "").encode(), r["removed"])) for r in found)
    assert got == brute_repeats([(r["doc_id"], r["text"]) for r in odd.collect()], length)


def test_long_texts_are_looked_at_in_parts(spark, monkeypatch):
    import random

    monkeypatch.setattr(repeats, "BLOCK_BYTES", 700)
    rng = random.Random(3)
    shared, own = ["".join(rng.choices("abcdefgh ", k=5_000)) for _ in range(2)], "".join(rng.choices("xyz ", k=9_000))
    rows = [(1, own[:333] + shared[0] + own[:50]), (2, shared[0] + own[:999] + shared[1]), (3, own + shared[1][:2_000] + shared[0][1_000:3_000])]
    found = repeats.mark_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], repeats.cut(r["text"].encode(), r["removed"])) for r in found) == brute_repeats(rows, 50)


def test_long_runs_of_suffixes_are_joined_whole():
    suffixes = np.zeros(140_003, dtype=repeats._ENTRY)
    suffixes["key"], suffixes["place"] = 5, np.arange(140_003) + 10
    suffixes["place"][-3:] += 7
    spans = repeats._joined(suffixes)
    covered = np.concatenate([np.arange(place, place + size) for place, size in zip(spans["place"], spans["size"])])
    assert covered.tolist() == suffixes["place"].tolist()


def test_sorted_entries_are_sent_in_few_bytes():
    draw = np.random.RandomState(3)
    entries = np.zeros(6000, dtype=repeats._ENTRY)
    entries["key"] = np.repeat(np.sort(draw.randint(0, 1 << 20, 2000)), 3)
    entries["place"] = np.repeat(draw.randint(0, 256, 2000) << 31, 3) + np.sort(draw.randint(0, 4000, (2000, 3))).ravel()
    entries["text"], entries["window"] = draw.randint(0, 1 << 62, 6000) * 4, draw.randint(0, 1 << 32, 6000)
    entries["size"], entries["back"] = draw.randint(1, 44, (2, 6000))
    entries = entries[np.lexsort((entries["place"], entries["key"]))]
    data = repeats._compressed(entries)
    assert len(data) < 17.2 * len(entries)   # 12 of them are hashes
    assert (repeats._unpacked(data) == entries).all()


def test_settled_spans_are_merged_but_open_ones_stay():
    spans = np.array([[0, 10, 0], [12, 5, 0], [90, 1, 0], [40, 3, 1], [9, 2, 0]])
    left = repeats.merged((spans[:, 0] << 32) + spans[:, 1] * 2 + spans[:, 2], 50)
    assert repeats._spans_of(left).tolist() == [[40, 3, 1], [0, 17, 0], [90, 1, 0]]


def test_repeats_in_many_rows_without_an_id(spark):
    ids = F.when(F.col("id") == 0, 1).cast("long").alias("doc_id")
    docs = spark.range(40_000).select(ids, F.concat(F.lit(SENTENCE), F.lit("|"), F.col("id").cast("string")).alias("text"))
    found = repeats.mark_repeats(docs).groupBy("doc_id", "removed").count().collect()
    assert sorted((r["doc_id"] or 0, r["removed"], r["count"]) for r in found) == [(0, [0, len(SENTENCE) + 1], 39_999), (1, [], 1)]


def test_cutting_repeats_keeps_columns_and_whole_characters(odd, empty):
    left = {r["doc_id"]: r for r in repeats.cut_repeats(odd.drop("removed")).collect()}
    assert 7 not in left and {1, 2, 3, 8} <= left.keys()
    assert left[2]["text"] is None and left[1]["size"] == 3
    assert all(r["n_chars"] == len(r["text"]) for r in left.values() if r["text"] is not None)
    assert repeats.cut_repeats(empty).count() == 0


def test_near_duplicates_equal_brute_force(spark, odd, empty):
    base = [f"w{i}" for i in range(60)]
    rows = [(100 + n, " ".join(base[:n] + ["edit"] + base[n + 1 :])) for n in range(0, 60, 2)]
    docs = odd.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id long, text string"))
    sets = []
    for r in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", (r["text"] or "").lower())
        sets.append((r["doc_id"], {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()))
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            x, y = sets[a][1], sets[b][1]
            if x and y and 100 * len(x & y) >= 85 * len(x | y):
                root = [root[b] if r == root[a] else r for r in root]
    least = defaultdict(lambda: None)
    for (i, _), r in zip(sets, root):
        if i is not None:
            least[r] = i if least[r] is None else min(least[r], i)
    want = sorted(((i, len(s), least[r]) for (i, s), r in zip(sets, root)), key=str)
    got = near_duplicates.group_near_duplicates(docs, words=3, percent=85)
    assert sorted(((r[0], r[1], r[2]) for r in got.collect()), key=str) == want
    assert near_duplicates.group_near_duplicates(empty).count() == 0


def test_variants_of_a_template_are_one_group(spark):
    # each variant is like the template only, as 5 of its 300 words differ from all others
    rows = [(1000, " ".join(f"w{i}" for i in range(300)))]
    for n in range(600):
        changed = {(n * 7 + 61 * i) % 300 for i in range(5)}
        rows.append((n, " ".join(f"v{n}x{i}" if i in changed else f"w{i}" for i in range(300))))
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=3, percent=85)
    assert {tuple(r) for r in found.select("component_id").distinct().collect()} == {(0,)}


def test_pairs_are_found_among_documents_that_share_boilerplate(spark):
    # two documents of a pair share 177 of 221 words, any others 160 of 238
    shared = " ".join(f"b{i}" for i in range(160))
    rows = [(n, " ".join([shared, *(f"p{n // 2}x{i}" for i in range(17)), *(f"o{n}x{i}" for i in range(22))])) for n in range(600)]
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=1, percent=80)
    assert all(r["component_id"] == r["doc_id"] // 2 * 2 for r in found.collect())


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    other = " ".join(f"w{i}" for i in range(40))
    rows = [(1, SENTENCE), (1, SENTENCE), (1, other), (2, SENTENCE), (None, other), (None, "a text of its own"), (None, "a text of its own"), (3, " "), (3, None)]
    left = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(1, SENTENCE), (1, other), (None, "a text of its own"), (3, " "), (3, None)], key=str)


def test_components_of_long_chains(spark):
    chain = [(i, i + 1) for i in range(0, 70)] + [(200 + (7 * i) % 31, 200 + (7 * (i + 1)) % 31) for i in range(30)]
    found = near_duplicates.components(spark.createDataFrame(chain, "a long, b long"), Steps(spark, "chains"))
    roots = {r["item"]: r["root"] for r in found.collect()}
    assert set(roots) == {x for e in chain for x in e}
    assert all(root == (0 if item < 100 else 200) for item, root in roots.items())


def test_large_nodes_give_links_between_groups_only(spark):
    steps = Steps(spark, "groups")
    shared = np.arange(100, dtype="<u8")
    rows = [(i, np.append(shared, i + 1000).astype("<u8").tobytes()) for i in range(30)] + [(30, (shared + 5000).tobytes())]
    sets = spark.createDataFrame(rows, "item long, shingles binary")
    crowded = sets.select(F.lit(1).alias("node"), "item", F.lit(31).alias("size"))
    roots = {i: 0 if i < 20 else 20 for i in range(29)}
    groups = spark.createDataFrame(list(roots.items()), "item long, root long")
    links = near_duplicates.links_within(crowded, groups, sets, 85)
    assert all(roots.get(a, a) != roots.get(b, b) for a, b in links.collect())
    merged = near_duplicates.merge_groups(groups, links, steps)
    assert sorted(map(tuple, merged.collect())) == [(i, 0) for i in range(30)]


def test_poisson_counts_follow_their_distribution(spark):
    import math

    for mean in (0.3, 4.0, 900.0):
        first, steps = mixing.poisson_steps(mean)
        assert steps[-1] == pytest.approx(1, abs=1e-9) and steps == sorted(steps)
        k = int(mean)
        p = steps[k - first] - (steps[k - first - 1] if k > first else 0)
        assert p == pytest.approx(math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)), rel=1e-6)


def test_mixing_reaches_target_weights(spark, odd, empty):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") % 10 == 0, "rare").otherwise("common").alias("source"))
    counts = {r["source"]: r["count"] for r in mixing.mix_sources(docs, {"rare": 0.5}).groupBy("source").count().collect()}
    assert counts["rare"] == pytest.approx(10_000, rel=0.05) and counts["common"] == pytest.approx(10_000, rel=0.05)
    assert mixing.mix_sources(odd, {}).columns == [*odd.drop("copy").columns, "copy"]
    assert mixing.mix_sources(empty, {"a": 1.0}).count() == 0
    with pytest.raises(ValueError):
        mixing.mix_sources(odd, {"a": 0.7, "b": 0.6})


def test_fingerprints_of_edits(odd, empty):
    found = sorted(fingerprints.fingerprint_edits(odd).collect(), key=lambda r: (r["doc_id"] is None, r["doc_id"] or 0))
    assert len(found) == odd.count()
    by_id = {r["doc_id"]: r for r in found}
    first, third = SENTENCE + " and the first text ends here.", "   \n\t "
    assert by_id[4]["edited_sha256"] == hashlib.sha256((third[:3] + "x").encode()).hexdigest()
    assert by_id[None]["edited_sha256"] == hashlib.sha256((SENTENCE[: len(SENTENCE) - len(SENTENCE) // 2] + first[: len(SENTENCE) // 2]).encode()).hexdigest()
    assert by_id[1]["fingerprint"] == by_id[7]["fingerprint"] and by_id[2]["fingerprint"] == by_id[3]["fingerprint"]
    assert all(0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1 for r in found)
    assert fingerprints.fingerprint_edits(empty).count() == 0


def test_quality_counts_and_labels(odd, empty):
    base, lines, sizes = quality.describe("# a b\n\n# a b\nc\x85d | é\n")
    assert base == {"n_words": 9, "word_chars": 11, "n_symbols": 3, "n_dup_lines": 1, "n_repeat_words": 0} and len(lines) == len(sizes) == 3
    assert quality.describe("a b c d e f g h i a b c d e f g h")[0]["n_repeat_words"] == 16
    scores, moves = np.array([1.0, -2.0, 0.5, 3.0, -1.0]), np.array([[0.7, -0.4], [-0.9, 0.8]])
    value = lambda labels: sum(s for s, l in zip(scores, labels) if l) + sum(moves[a, b] for a, b in zip(labels, labels[1:]))
    assert tuple(quality.best_labels(scores, moves)) == max(product((0, 1), repeat=5), key=value)
    model = quality.learn_lines(odd.withColumn("quality", F.lit(1)))
    verdicts = {r["doc_id"]: r for r in quality.judge_quality(odd, model).collect()}
    assert verdicts[2]["base_failed"] and verdicts[9]["base_failed"] and not verdicts[1]["base_failed"] and verdicts[1]["kept"]
    assert quality.judge_quality(empty, model).count() == 0


def test_menus_and_articles_get_different_labels(spark):
    # pages made up for the test: a menu that all share, over an article of their own
    menu = "Home | News | About\nLogin | Help | Search\nTerms | Privacy | Jobs\n"
    article = [f"On day {i} the council of town number {i} met to talk about the bridge over the river, and voted for it." for i in range(400)]
    pages = [(i, menu + "\n".join(article[i * 5 : i * 5 + 5]), 1) for i in range(60)] + [(60 + i, "BUY $$$ | ### | &&& NOW\n" * 4, 0) for i in range(10)]
    labelled = spark.createDataFrame(pages, "doc_id long, text string, quality int")
    model = quality.learn_lines(labelled)
    _, lines, _ = quality.describe(menu + "\n".join(article[350:356]))
    assert list(quality.best_labels(lines @ model.weights, model.moves)) == [0] * 3 + [1] * 6
    shares = {r["doc_id"]: r["content_share"] for r in quality.judge_quality(labelled, model).collect()}
    assert 0.5 < shares[0] < 1 and shares[60] == 0
    assert np.isfinite(model.moves).all()


def test_common_lines_stand_in_different_documents(spark):
    texts = [f"shared\n\nown {i}" for i in range(5)] + ["copied\ntwice"] * 9 + ["alone"] * 9 + [None, ""]
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    line = {name: quality.line_hashes(name)[0] for name in ("shared", "copied", "twice", "alone", "own 1")}
    assert quality.common_lines(docs, set(line.values())) == {line["shared"]}
    assert quality.common_lines(docs.limit(0), set(line.values())) == set()


def test_languages(spark, odd, empty):
    train = spark.createDataFrame([(i, t, l) for i in range(20) for t, l in (("the cat and the hat", "en"), ("der hund und die katze", "de"))], "doc_id long, text string, lang string")
    model = languages.learn_languages(train)
    texts = spark.createDataFrame([(1, "and the hat"), (2, "und die"), (3, None), (4, "12 !?")], "doc_id long, text string")
    assert {r[0]: r[1] for r in languages.identify_languages(texts, model).collect()} == {1: "en", 2: "de", 3: "und", 4: "und"}
    assert languages.identify_languages(odd, model).count() == odd.count()
    assert languages.identify_languages(odd, languages.learn_languages(empty.withColumn("lang", F.lit("en")))).select("lang_pred").distinct().count() == 1


def test_toxicity_sees_through_disguises(odd, empty):
    # insults made up for the test
    model = toxicity.ToxicityModel({"idiot": 5.0, "trash": 5.0}, (2.0, -0.3, -2.0))
    automaton = toxicity.build_automaton(model)
    for text, terms in (("you 1d10t", 1), ("іdiоt idiots", 2), ("a trash can", 0), ("trash", 1), ("xidiot", 0), (None, 0), ("room 1010", 0)):
        assert toxicity.measure(text, automaton)[1] == terms, text
    assert toxicity.score_toxicity(odd, model).where("score BETWEEN 0 AND 1").count() == odd.count()
    assert toxicity.drop_toxic(odd, model).columns == odd.columns
    assert toxicity.learn_toxicity(empty.withColumn("toxic", F.lit(1))).weights == {}


def test_urls(spark):
    cases = {
        "https://A.Example.net/en/x?y": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://b.net": ("b.net", "", None, "allow"), "http://b.net/": ("b.net", "/", "net/", "block"),
        "http://casino.example.com/": ("casino.example.com", "/", None, "block"),
        "http://free-window.example.com/winter": ("free-window.example.com", "/winter", None, "allow"),
        "http://free-bets.example.com?a/b://c": ("free-bets.example.com", "", None, "block"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(cases)], "page_id long, url string, host string")
    assert [tuple(r)[1:5] for r in sorted(urls.judge_urls(pages).collect())] == list(cases.values())
    assert urls.judge_urls(pages.limit(0)).count() == 0


def test_licences(spark, odd):
    texts = ["x.\nLicensed under the  Apache License, version 2.0.", "Permission is hereby granted, free of charge, to any person obtaining a copy "
             "of this software.\nMore.\nThe software is provided 'as is', without warranty of any kind.", "the mit license", None, "All rights\nreserved."]
    found = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r["licences"] for r in sorted(found.collect())] == [["Apache-2.0"], ["MIT"], [], [], ["proprietary"]]
    assert licences.scan_licences(odd).count() == odd.count()


MIT = """Copyright (c) 2020 A. Author

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY."""
GPL = """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details."""


def licences_of(text):
    known = {licences.normalise(t): name for name, texts in licences.SENTENCES.items() for t in ([texts] if isinstance(texts, str) else texts)}
    return licences.apply_rules(licences.recognise(text, known, licences.pattern_of(known)), licences.RULES, 5)


def test_licence_notices_wrapped_as_published(spark):
    found = licences.scan_licences(spark.createDataFrame([(1, MIT), (2, GPL), (3, GPL.replace("    ", " * "))], "doc_id long, text string"))
    assert [(r["licences"], r["restricted"]) for r in sorted(found.collect())] == [(["MIT"], False), (["GPL"], True), (["GPL"], True)]


def test_licence_sentences_within_other_sentences():
    assert licences_of("This project is licensed under the Apache License, Version 2.0") == ["Apache-2.0"]
    assert licences_of("Copyright 2020 X, all rights reserved") == ["proprietary"]
    assert licences_of("It is licensed under the MIT License, see below.") == ["MIT"]
    assert licences_of("Copyright 2020 X, all rights reserved.\n" + MIT) == ["MIT"]
    assert licences_of("small rights reserved, under the MIT Licenses") == []


def test_long_runs_without_spaces_are_folded_at_once():
    import random
    import time

    every_start = re.compile(r"[^\W_]*[a-z@$][0-9@$]+[^\W_]*|[0-9@$]+[^\W\d_][^\s]*")
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choices("ab1@$_ é.", k=12))
        assert toxicity.fold_text(text) == every_start.sub(lambda m: m[0].translate(toxicity.SUBSTITUTES), text)
    start = time.monotonic()
    for run in ("a", "7", "@", "é"):
        toxicity.fold_text(run * 1_000_000)
    assert time.monotonic() - start < 10


def plain_rules(found, rules, gap):
    licences, used = [], set()
    for at in range(len(found)):
        for licence, wanted in sorted(rules, key=lambda rule: -len(rule[1])) if at not in used else []:
            taken, last = [], found[at][0]
            for i in range(at, len(found)):
                if len(taken) < len(wanted) and found[i][0] - last <= gap and i not in used and found[i][1] == wanted[len(taken)]:
                    taken.append(i)
                    last = found[i][0]
            if len(taken) == len(wanted) and taken[0] == at:
                used.update(taken)
                licences += [licence] if licence not in licences else []
                break
    return licences


def test_licence_rules_equal_a_plain_search():
    import random
    import time

    rng, rules = random.Random(4), [("x", ("a", "b", "a")), ("y", ("a", "b")), ("z", ("c",)), ("w", ("b", "b", "c"))]
    for _ in range(3000):
        at = sorted(rng.choices(range(9), k=rng.randint(0, 9)))
        found = [(i, rng.choice("abc")) for i in at]
        assert licences.apply_rules(found, rules, 2) == plain_rules(found, rules, 2)
    start = time.monotonic()
    assert licences.apply_rules([(0, "a")] * 100_000, rules, 5) == []
    licences.apply_rules([(0, "a"), (0, "b")] * 50_000, rules, 5)
    assert time.monotonic() - start < 10


def test_number_signs_are_no_letters():
    assert not len(languages.hashed_grams("½ ² ①")) and len(languages.hashed_grams("½ a"))
