import collections
import os
import random
import re

import numpy as np
from pyspark.sql import functions as F

from boundshift.llm import decontamination, fertility, language_crf, license_scan, quality_pu, queries

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_equal_plain_ones(spark, prose):
    texts = [prose(300), "a b c a b c a b c", "x\nx\n\n \nx\ty #$%", None, "", "A b a b A b", "漢字 漢字", prose(40) + "\n" + prose(40), "w" * 50000]
    got = {r.doc_id: r for r in fertility.measured(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), MODEL).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = list(zip(words, words[1:], words[2:]))
        often = collections.Counter(runs)
        repeated = {j + k for j, run in enumerate(runs) if often[run] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\r\v\f")]
        expected = (len(words), sum(map(len, words)), sum(c in fertility.SYMBOLS for c in text or ""), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[i][c] for c in fertility.COUNTS) == expected


def test_verdict_on_prose_and_junk(spark, tmp_path):
    story = ("The old bridge over the river was closed on Monday because heavy rain had damaged two of its pillars. Engineers from the city "
             "want to look at them this week, and drivers should take the road past the mill until then. A spokesman said that repairs "
             "might last until autumn; shops nearby fear for their summer trade and ask for a ferry, as there was one years ago.")
    junk = " ".join("\u2593\u2591\u2592" * 3 for _ in range(40)) + " " + " ".join(chr(0x2500 + i) * 5 for i in range(60))  # made up: broken graphics
    texts = [story, " ".join(story.split()[:49]), "one two three " * 40, junk, None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: (r.base_failed, r.kept) for r in queries.tokenizer_quality(spark, str(tmp_path), MODEL).collect()}
    assert got == {0: (False, True), 1: (True, False), 2: (True, False), 3: (False, False), 4: (True, False)}


def test_items_in_long_documents(spark, prose):
    items = [(i, prose(12 + 9 * i, 100 + i)) for i in range(8)] + [(8, None), (9, "zwei worte")]
    docs = [(i, f"{prose(4000, i)} {text.upper() if text else ''} {prose(900, 50 + i)}") for i, text in items[:9]]
    half = items[7][1].split()
    docs += [(20, " ".join(half[: len(half) // 2])), (21, None), (22, "Zwei  Worte"), (None, items[0][1])]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.contained_items(docs, benchmark).collect()}
    assert got == {(i, i) for i in range(8)} | {(22, 9), (None, 0)}
    clean = decontamination.without_items(docs, benchmark)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {8, 20, 21}
    assert decontamination.without_items(docs, benchmark.limit(0)).count() == docs.count()
    assert decontamination.contained_items(docs.limit(0), benchmark).count() == 0


def test_items_of_any_length_equal_brute_force(spark):
    dice = random.Random(3)
    words = lambda n: [dice.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n)]
    items = [words(n) for n in range(1, 61)]
    docs = []
    for i in range(40):
        docs.append(words(200))
        for item in dice.sample(items, 3):
            held = list(item)
            if i % 2 and len(held) > 8:
                held[dice.randrange(len(held))] = "other"
            docs[-1][dice.randrange(200):0] = held
    runs = lambda own, n: {tuple(own[k : k + n]) for k in range(len(own) - n + 1)}
    expected = set()
    for d, doc in enumerate(docs):
        for i, item in enumerate(items):
            n = min(5, len(item))
            own = runs(item, n)
            if 100 * len(own & runs(doc, n)) >= 80 * len(own):
                expected.add((d, i))
    frame = lambda rows, name: spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(rows)], f"{name} long, text string")
    got = decontamination.contained_items(frame(docs, "doc_id"), frame(items, "item_id")).collect()
    assert len(got) == len(expected) and {(r.doc_id, r.item_id) for r in got} == expected


def test_license_notices(spark, prose):
    rows = [(i, f"{prose(200, i)}\n{notice} {prose(30)}") for i, (_, notice) in enumerate(license_scan.TEMPLATES)]
    rows += [(900, prose(300)), (901, None), (902, "MIT License"), (903, "licensed UNDER the apache license version 2.0")]
    got = {r.doc_id: r.licenses for r in license_scan.licensed(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: [name] for i, (name, _) in enumerate(license_scan.TEMPLATES)} | {900: [], 901: [], 902: [], 903: ["Apache-2.0"]}


def test_long_notices_with_any_word_changed(spark, prose):
    rows = []
    for name, notice in license_scan.TEMPLATES:
        words = notice.split()
        if len(words) >= 40:
            for i in range(len(words)):
                rows.append((len(rows), name, " ".join([prose(20, i), *words[:i], "changed", *words[i + 1 :], prose(20)])))
    got = license_scan.licensed(spark.createDataFrame(rows, "doc_id long, name string, text string")).collect()
    assert len({name for _, name, _ in rows}) >= 5 and {r.doc_id: r.licenses for r in got} == {i: [name] for i, name, _ in rows}


def test_license_headers_of_every_version(spark, prose):
    gnu = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version. See the GNU General Public License for more details."
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice. 2. Redistributions in binary form must reproduce it in the documentation and/or other materials provided with the distribution. {}THIS SOFTWARE IS PROVIDED BY THE AUTHOR"
    third = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission. "
    isc = "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED"
    kernel = "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."
    cases = [
        (gnu.format("General", 2), ["GPL-2.0-or-later"]), (gnu.format("General", 3), ["GPL-3.0-or-later"]), (gnu.format("Lesser General", "2.1"), ["LGPL-2.1-or-later"]),
        (gnu.format("Lesser General", 3), ["LGPL-3.0-or-later"]), (gnu.format("Affero General", 3), ["AGPL-3.0-or-later"]), (kernel, ["GPL-2.0"]),
        (gnu.format("General", 2) + gnu.format("Lesser General", 3).replace("at your option", "if you like"), ["GPL-2.0-or-later", "LGPL-3.0-or-later"]),
        (gnu.format("General", 2) + " " + gnu.format("Affero General", 3), ["AGPL-3.0-or-later", "GPL-2.0-or-later"]),
        (bsd.format(""), ["BSD-2-Clause"]), (bsd.format(third), ["BSD-3-Clause"]), (bsd.format("") + bsd.format(third), ["BSD-2-Clause", "BSD-3-Clause"]), (isc, ["ISC"]),
        ("// SPDX-License-Identifier: MIT\n", ["MIT"]), ("SPDX-License-Identifier: (GPL-2.0-only WITH Classpath-exception-2.0) OR LGPL-2.1+. Then", ["GPL-2.0", "LGPL-2.1-or-later"]),
        ("SPDX-License-Identifier: NONE\nSPDX-License-Identifier: Zlib AND (ISC OR 0BSD)", ["0BSD", "ISC", "Zlib"]),
    ]
    docs = spark.createDataFrame([(i, f"{prose(50, i)}\n{text} {prose(30)}") for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in license_scan.licensed(docs).collect()}
    assert got == {i: names for i, (_, names) in enumerate(cases)}


def test_languages_of_held_out_and_mixed_text(spark):
    # Made-up languages that differ in their syllables.
    tongues = {"aa": ("ka", "lom", "tir", "ush"), "bb": ("être", "oui", "ché", "lan"), "cc": ("ung", "heit", "der", "sch")}
    dice = random.Random(5)
    text = lambda t, n: " ".join("".join(dice.choice(tongues[t]) for _ in range(dice.randint(1, 3))) + "." * (dice.random() < 0.1) for _ in range(n))
    model = language_crf.fit([text(t, 60) for t in tongues for _ in range(30)], [t for t in tongues for _ in range(30)])
    rows = [(i, text(t, 40), t) for i, t in enumerate(list(tongues) * 10)] + [(90, None, "x"), (91, "12 ½ ² ③ !", "x"), (92, "", None), (90, None, "x")]
    got = language_crf.languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), model).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 90 else "und") and 0 <= r.score <= 1 for r in got)
    mixed = model.shares([f"{text('aa', 30)} {text('cc', 30)}"])[0]
    assert mixed[0] > 0.3 and mixed[2] > 0.3 and mixed[1] < 0.1
    assert language_crf.languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), language_crf.fit([], [])).where("lang_pred <> 'und'").count() == 0


def test_words_keep_their_vowel_signs():
    assert language_crf.chains("नमस्ते दुनिया. Cafe\u0301 2nd") == [["नमस्ते", "दुनिया"], ["cafe\u0301", "nd"]]


def test_forward_backward_equals_all_paths():
    dice = np.random.default_rng(2)
    votes, moves, lengths = dice.normal(size=(7, 3)), dice.normal(size=(3, 3)), np.array([3, 4])
    got, moved = language_crf.forward_backward(votes, lengths, moves)
    expected, steps = np.zeros((7, 3)), np.zeros((3, 3))
    for begin, length in ((0, 3), (3, 4)):
        paths = np.stack(np.meshgrid(*[range(3)] * length), -1).reshape(-1, length)
        weight = np.exp([sum(votes[begin + t, p[t]] for t in range(length)) + sum(moves[a, b] for a, b in zip(p, p[1:])) for p in paths])
        for p, w in zip(paths, weight / weight.sum()):
            for t in range(length):
                expected[begin + t, p[t]] += w
            for a, b in zip(p, p[1:]):
                steps[a, b] += w
    np.testing.assert_allclose(got, expected, atol=1e-6)
    np.testing.assert_allclose(moved, steps, atol=1e-6)


def test_quality_without_known_bad_texts(spark, prose):
    bad = lambda i: " ".join(w.upper() + "!!" for w in prose(8, i).split() * 12)
    rows = [(i, prose(100, i) if i % 4 else bad(i)) for i in range(600)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(300) if i % 4], "doc_id long, quality int")
    model = quality_pu.learned(docs, labels, F.lit(True))
    scores = {r.doc_id: r.score for r in quality_pu.scored(docs, model).collect()}
    held_out = range(300, 600)
    assert np.mean([(scores[i] >= 0.3) == (i % 4 > 0) for i in held_out]) > 0.97
    assert 0 <= scores[900] == scores[901] <= 1
    assert quality_pu.fit(np.zeros((0, 3)), np.zeros((0, 3)), 0.5).scores(np.zeros((2, 3))).tolist() == [0.5, 0.5]


def test_share_of_good_rows_from_good_and_mixed_ones():
    for share in (0.1, 0.3, 0.6):
        dice, n = np.random.default_rng(4), int(4000 * share)
        good, bad = dice.normal(size=(2000 + n, 5)), dice.normal(size=(4000 - n, 5)) + [3, 0, 3, 0, 0]
        mixed = dice.permutation(np.concatenate([good[2000:], bad]))
        assert abs(quality_pu.estimated_prior(good[:2000], mixed) - share) < 0.05
    assert quality_pu.estimated_prior(good[:0], mixed) == 0.5
