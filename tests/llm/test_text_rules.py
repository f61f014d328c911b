"""Quality rules and licence recognition against plain Python."""

import random
import re
from collections import Counter

from folio.llm.licenses import SENTENCES, find_licenses
from folio.llm.quality_rules import apply_rules, measure

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered.update(range(i, i + 5))
    lines = [part for part in text.split("\n") if WORD.search(part)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures(spark):
    chance = random.Random(2)
    texts = ["", " \n\t\n", "a b c d e", "a b c d e f a b c d e f", "x " * 300, "é|é\n\né|é\n \né|é", "a\x0bb\x0cc\rd\x85e f"]
    texts += ["".join(chance.choices(["a ", "b ", "c ", "\n", "#x "], k=chance.randint(1, 80))) for _ in range(150)]
    rows = measure(spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string").selectExpr("*", "1 as words", "2 as n_words")).collect()
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert found == {-1: (0, 0, 0, 0, 0)} | {i: plain_measures(t) for i, t in enumerate(texts)}


def test_rules_name_what_fails(spark):
    good = "The cat sat on the mat and looked at the dog that was in the garden of the house."
    texts = {1: good, 2: "too short", 3: "$$$ " * 5 + " ".join(f"w{i}#" for i in range(20)), 4: None}
    found = {r.doc_id: r.failed for r in apply_rules(measure(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))).collect()}
    assert found[1] == [] and "length" in found[2] and {"symbols", "stop_words"} <= set(found[3]) and found[4] == ["length"]


def test_licenses_by_sentence_order(spark):
    bsd = [SENTENCES[k] for k in ("bsd_conditions", "bsd_source", "bsd_binary", "bsd_names", "bsd_as_is")]
    texts = {
        1: "Some code.\nReleased under the MIT License",
        2: f"{bsd[0]}:\n 1. {bsd[1]}.\n 2. {bsd[2]}.\n\n{bsd[4].upper()}.",
        3: f"{bsd[0]}:\n * {bsd[1]}.\n * {bsd[2]}.\n * {bsd[3]}.\n\n{bsd[4]}.",
        4: "Licensed under the Apache\nLicense, Version 2.0. All rights reserved.",
        5: "He was licensed under the MIT rules",
        6: None,
        7: "",
        8: f"{bsd[1]}. {bsd[0]}:",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "'x' as sentences")
    found = {r.doc_id: r.licenses for r in find_licenses(docs).collect()}
    assert found == {1: ["MIT"], 2: ["BSD-2-Clause"], 3: ["BSD-3-Clause"], 4: ["Apache-2.0", "all-rights-reserved"], 5: [], 6: [], 7: [], 8: []}


def test_common_notices_and_named_holders(spark):
    bsd = [SENTENCES[k] for k in ("bsd_conditions", "bsd_source", "bsd_binary", "bsd_names", "bsd_as_is")]
    free = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    named = [f"{bsd[0]}:\n * {bsd[1]}.\n * {bsd[2]}.\n * {bsd[3].replace('the copyright holder', name)}.\n\n{bsd[4]}." for name in ("Example Corp", "Example Inc.")]
    cases = [
        ("This project is licensed under the MIT License - see the LICENSE.md file for details.", "MIT"),
        ("# SPDX-License-Identifier: GPL-2.0-or-later\nimport os", "GPL-2.0-or-later"),
        ("Released under the GPLv3+.", "GPL-3.0-or-later"),
        (free.format("General Public License", "2"), "GPL-2.0-or-later"),
        (free.format("Lesser General Public License", "2.1"), "LGPL-2.1-or-later"),
        (free.format("Affero General Public License", "3"), "AGPL-3.0-or-later"),
        ("GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991\n\nCopyright", "GPL-2.0-only"),
        ("To the extent possible under law, Example Author has waived all copyright and related or neighboring rights to Example.", "CC0-1.0"),
        ("This is free and unencumbered software released into the public domain.", "Unlicense"),
        ("This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at example.org", "EPL-2.0"),
        *((text, "BSD-3-Clause") for text in named),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    assert {r.doc_id: r.licenses for r in find_licenses(docs).collect()} == {i: [name] for i, (_, name) in enumerate(cases)}


def test_choices_of_licenses_and_openings_of_their_texts(spark):
    cases = [
        ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["Apache-2.0", "MIT"]),
        ("// SPDX-License-Identifier: MIT OR Apache-2.0\nfn main() {}", ["Apache-2.0", "MIT"]),
        ("Distributed under the GPL-2.0 or later.", ["GPL-2.0-or-later"]),
        ("It is licensed under the MIT license or another one.", []),
        ("Apache License\n                           Version 2.0, January 2004\n                        http://www.apache.org/licenses/\n", ["Apache-2.0"]),
        ("Mozilla Public License Version 2.0\n==================================\n\n1. Definitions", ["MPL-2.0"]),
        ("Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt)", ["BSL-1.0"]),
        ("This software is provided 'as-is', without any express or implied warranty. Permission is granted to anyone to use this software for any purpose,\n"
         "including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:", ["Zlib"]),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    assert {r.doc_id: sorted(r.licenses) for r in find_licenses(docs).collect()} == {i: names for i, (_, names) in enumerate(cases)}
