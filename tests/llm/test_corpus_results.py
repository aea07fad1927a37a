"""The operators against brute-force versions, exact round trips and held-out accuracy."""

import cProfile
import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetfold.llm import (
    bpe,
    language,
    licenses,
    merkle,
    mixture,
    outliers,
    pseudonyms,
    simhash,
    wrappers,
)


@pytest.fixture(scope="module")
def docs(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def test_quality_keeps_good_and_rejects_bad_documents(spark, sf001):
    judged = outliers.document_quality(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    rows = judged.filter("NOT base_failed").select("quality", "kept").collect()
    assert all(r.kept for r in rows if r.quality == 1)
    assert not any(r.kept for r in rows if r.quality == 0)


def test_repeated_lines_or_words_alone_reject_a_document(spark):
    # Made-up texts of random words; the last two repeat a short line and a phrase.
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(2, 9))) for _ in range(5000)]
    lines = lambda ws, n: [" ".join(ws[i : i + n]) for i in range(0, len(ws), n)]
    rows = [(i, "\n".join(lines(draw.sample(words, 200), 13))) for i in range(300)]
    rows.append((300, "\n".join(f"{line}\nReply" for line in lines(draw.sample(words, 200), 13)) + "\nReply" * 2))
    phrase, rest = words[:11], lines(draw.sample(words[11:], 117), 13)
    repeated = " ".join(f"{line} {' '.join(phrase)}" for line in rest).split()
    rows.append((301, "\n".join(lines(repeated, 17))))
    docs = spark.createDataFrame([(*r, "en", "web") for r in rows], "doc_id long, text string, lang string, source string")
    judged = {r.doc_id: r for r in outliers.judge_quality(docs).collect()}
    assert judged[300].n_dup_lines == 17 and judged[300].n_repeat_words == 0  # of 34 lines
    assert judged[301].n_dup_lines == 0 and 0.45 < judged[301].n_repeat_words / judged[301].n_words < 0.5
    assert [i for i, r in judged.items() if not r.kept and not r.base_failed] == [300, 301]


def test_quality_counts_match_a_plain_count(spark, sf001, texts):
    for r in outliers.document_quality(spark, sf001).collect():
        words = texts[r.doc_id].encode().split()
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in texts[r.doc_id].split("\n") if x.encode().split()]
        assert r.n_words == len(words)
        assert r.word_chars == sum(len(w.decode()) for w in words)
        assert r.n_symbols == sum(texts[r.doc_id].count(c) for c in outliers.SYMBOLS)
        assert r.n_repeat_words == len(repeated)
        assert r.n_dup_lines == len(lines) - len(set(lines))


def test_joined_halves_encode_like_the_whole_text():
    tokenizer = bpe.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    draw = random.Random(1)
    parts = ["the", "'s", "'re", "'", "l", "é", "́", "ß", "İ", "ation", "9", "--", "#", "中文", "<|endoftext|>", "\U0001f642", "ᄒ", "ᅡ"]
    for _ in range(500):
        text = "".join(draw.choices(parts, k=draw.choice([20, 90, 400])))
        assert bpe.encode_unsplit(tokenizer, text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_documents_encode_and_decode_like_the_tokenizer(spark, sf001, texts):
    tokenizer = bpe.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    for r in bpe.encoded_documents(spark, sf001).collect():
        ids = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert r.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_fingerprints_follow_edits(spark, sf001, texts):
    rows = {r.doc_id: r for r in merkle.fingerprinted_documents(spark, sf001).collect()}
    order = sorted(texts, reverse=True)
    for i, j in zip(order, [*order[1:], order[0]]):
        changed = merkle.edited(texts[i], texts[j])
        assert rows[i].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert rows[i].near_next == merkle.likeness(merkle.fingerprint(texts[i]), merkle.fingerprint(texts[j]))
        assert (rows[i].fingerprint == rows[j].fingerprint) == (texts[i] == texts[j])


def test_likeness_of_known_trees():
    one = "First passage. Second passage.\nThird passage.\n\nFourth passage."
    two = one.replace("Third", "Other")
    assert merkle.likeness(merkle.fingerprint(one), merkle.fingerprint(one)) == 1
    assert merkle.likeness(merkle.fingerprint(one), merkle.fingerprint(two)) == 0.8  # the empty line is a passage too
    assert merkle.likeness(merkle.fingerprint(one), merkle.fingerprint("Nothing alike!")) == 0


def test_targets_match_repeated_resharing(spark):
    sizes = [("b", 10), ("a", 1000), (None, 300), ("c", 0), ("d", 50), ("é", 7)]
    table = spark.createDataFrame(sizes, "source string, source_size long")
    got = {r.source: r.target for r in mixture.source_targets(table, [1, 2, 3]).collect()}
    order = sorted((s for s, _ in sizes if s is not None)) + [None]
    weight, cap = {s: i % 3 + 1 for i, s in enumerate(order)}, {s: 3 * n for s, n in sizes}
    want, free, left = {}, set(order), float(sum(n for _, n in sizes))
    while free:
        share = left / sum(weight[s] for s in free)
        over = {s for s in free if share * weight[s] > cap[s]}
        for s in over or free:
            want[s] = cap[s] if over else share * weight[s]
        if not over:
            break
        left -= sum(cap[s] for s in over)
        free -= over
    assert got == pytest.approx(want)


def test_mixture_meets_its_targets(docs, monkeypatch):
    monkeypatch.setattr(mixture, "BLOCK_ROWS", 10)  # several blocks in each source
    mixed = mixture.mix_sources(docs, [1, 2, 3])
    rows = mixed.groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"),
        F.max("size").alias("largest"), F.max("copies").alias("copies"),
    ).collect()
    for r in rows:
        assert abs(r.taken - r.target) <= r.largest / 2 + 1
        assert r.copies <= mixture.MOST_COPIES


def test_preferred_documents_are_taken_more_often(spark):
    rows = [(i, "w " * 10, "s", 3.0 if i % 2 else 1.0) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, liking double")
    mixed = mixture.mix_sources(docs, [1], preference="liking")
    taken = {r.liking: r["avg(copies)"] for r in mixed.groupBy("liking").avg("copies").collect()}
    assert taken[3.0] == pytest.approx(1.5, abs=0.05)
    assert taken[1.0] == pytest.approx(0.5, abs=0.05)


def test_fuzzy_keys_meet_within_four_bits():
    draw = np.random.default_rng(1)
    a = draw.integers(-(2**63), 2**63 - 1, 2000)
    b = a.copy()
    for i in range(len(b)):
        for bit in draw.choice(64, draw.integers(1, 5), replace=False):
            b[i] ^= np.uint64(1 << int(bit)).astype(np.int64)
    keys = [set(zip(*(x.tolist() for x in simhash.fuzzy_keys(prints)))) for prints in (a, b)]
    assert {row for row, _ in keys[0] & keys[1]} == set(range(len(a)))


def test_near_duplicates_match_all_pairs(docs):
    rows = simhash.near_duplicates(docs).select("doc_id", "fingerprint", "component_id", "is_first").collect()
    prints = np.array([int(r.fingerprint, 16) for r in rows], np.uint64)
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in np.nonzero(np.bitwise_count(prints ^ prints[i]) <= simhash.MAX_BITS)[0].tolist():
            root[find(i)] = find(j)
    least = {}
    for i, r in enumerate(rows):
        least[find(i)] = min(least.get(find(i), r.doc_id), r.doc_id)
    assert all(r.component_id == least[find(i)] for i, r in enumerate(rows))
    assert sorted(r.doc_id for r in rows if r.is_first) == sorted(least.values())


def test_main_text_leaves_the_template_out(spark):
    # Made-up pages of one site.
    page = (
        "<html><head><title>T{0}</title></head><body><nav><ul><li>Home {0}<li>More</ul></nav><header>Site {0}</header>"
        "<article><h1>Title&nbsp;{0}</h1><p>Read  our terms.</p><div>One <b>bold</b>\n &amp; {0}<br>line<p>Two {0}</div></article>"
        "<div class='sidebar-left'>Other {0}</div><section id=comments><p>Comment {0}</p></section><footer>F {0}</footer></body></html>"
    )
    rows = [(i, "http://site.example/x", page.format(i)) for i in range(5)] + [(9, "http://alone.example", "<p>Only &lt;text&gt;")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in wrappers.extract_text(pages).collect()}
    assert got[2] == "Title 2\n\nOne bold & 2 line\n\nTwo 2"
    assert got[9] == "Only <text>"


def test_languages_of_held_out_documents(spark, sf001, docs):
    found = language.document_languages(spark, sf001).filter("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.95


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up private values; the second long number fails its check digit.
    text = "a@b.example 4111 1111 1111 1111, 4111111111111112; +1 (555) 123-4567 10.0.0.255 1985-03-02 31.02.2001"
    docs = spark.createDataFrame([(1, text), (2, "again 4111 1111 1111 1111")], "doc_id long, text string")
    first, second = (r for r in pseudonyms.pseudonymise(docs, "key").orderBy("doc_id").collect())
    kinds = [p.kind for p in first.pseudonyms]
    assert kinds == ["email", "card", "phone", "address", "date"]
    card = first.pseudonyms[1].pseudonym
    assert card != "4111 1111 1111 1111" and second.text == f"again {card}"
    digits = [int(c) for c in card if c != " "][::-1]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert first.pseudonyms[2].pseudonym.startswith("+1 (")
    assert "4111111111111112" in first.text and "31.02.2001" in first.text
    other = pseudonyms.pseudonymise(docs, "other key").orderBy("doc_id").first()
    assert other.pseudonyms[1].pseudonym != card


def test_private_numbers_next_to_others_are_replaced(spark):
    # Made-up card and phone numbers.
    card = "4111 1111 1111 1111"
    cases = [
        (f"{card} 12/27", ["card"]), (f"{card} 123", ["card"]), (f"12 27 {card}", ["card"]), (f"2024 {card}", ["card"]),
        ("4111111111111111 123", ["card"]), ("3782 822463 10005 1234", ["card"]), (f"{card} 5500-0000-0000-0004 7", ["card"] * 2),
        (f"{card} 10.0.0.1", ["card", "address"]), (f"{card} 1985-03-02", ["card", "date"]),
        ("+44 20 7946 0958", ["phone"]), ("+33 1 23 45 67 89", ["phone"]), ("+49 (0)30 1234567", ["phone"]), ("+4915112345678", ["phone"]),
        ("0033 1 23 45 67 89", ["phone"]), ("01 23 45 67 89", ["phone"]), ("020 7946 0958", ["phone"]), ("555-123-4567", ["phone"]),
        (f"+33 1 23 45 67 89 {card}", ["phone", "card"]), (f"+1 555 123 4567 {card}", ["phone", "card"]),
        ("4111 1111 1111 1112", []), ("1 + 2 = 3, 00123456789, 2001-2002", []),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(docs, "key").collect()}
    for i, (text, kinds) in enumerate(cases):
        assert [p.kind for p in got[i].pseudonyms] == kinds, text
        assert (got[i].text == text) == (not kinds)
    same = {p.pseudonym for i in (0, 1, 2, 3, 7, 8, 17, 18) for p in got[i].pseudonyms if p.kind == "card"}
    assert len(same) == 1
    french = [got[i].text for i in (10, 13, 14)]
    assert french[0].startswith("+33 ") and french[1] == french[0].replace("+", "00") and french[2] == french[0].replace("+33 ", "0")


def test_numbers_are_permuted_without_collision(spark):
    days = spark.range(3000).selectExpr("id AS doc_id", "date_format(date_add(DATE'1970-01-01', CAST(id AS INT)), 'yyyy-MM-dd') AS text")
    assert pseudonyms.pseudonymise(days, "key").select("text").distinct().count() == 3000


def test_licences_follow_the_rules_in_order(spark):
    bsd = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that: "
        "Redistributions of source code must retain the above copyright notice. "
        "Redistributions in binary form must reproduce the above copyright notice. "
    )
    endorse = "The names may not be used to endorse or promote products derived from this software without permission."
    rows = [
        (1, bsd), (2, bsd + endorse), (3, "Text.\nReleased under the MIT License."), (4, "No terms here."),
        (5, "Licensed under the Apache Licence, Version 2.0. Licensed under CC BY-NC 4.0."), (6, "A licence of our own."),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in licenses.recognise_licenses(docs).collect()}
    assert got == {
        1: ["BSD-2-Clause"], 2: ["BSD-3-Clause"], 3: ["MIT"], 4: [], 5: ["Apache-2.0", "CC-BY-NC"], 6: ["unrecognised"],
    }


def _gnu_header(name, version):
    return (
        "/* This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU "
        f"{name} as published by\n * the Free Software Foundation; either version {version} of the License, or\n * (at your option) any "
        "later version.\n *\n * This program is distributed in the hope that it will be useful,\n * but WITHOUT ANY WARRANTY; without "
        "even the implied warranty of\n * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the\n * GNU "
        f"{name} for more details.\n *\n * You should have received a copy of the GNU {name}\n * along with this program. */"
    )


def test_licence_headers_are_recognised(spark):
    warranty = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED.'
    bsd = (
        "Copyright (c) 2020, A. Author\n\nRedistribution and use in source and binary forms, with or without\nmodification, are "
        "permitted provided that the following conditions are met:\n\n1. Redistributions of source code must retain the above copyright "
        "notice, this\n   list of conditions and the following disclaimer.\n2. Redistributions in binary form must reproduce the above "
        "copyright notice,\n   this list of conditions and the following disclaimer in the documentation.\n"
    )
    shared = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    headers = [
        (_gnu_header("General Public License", "2"), "GPL-2.0"), (_gnu_header("General Public License", "3"), "GPL-3.0"),
        (_gnu_header("Lesser General Public License", "2.1"), "LGPL-2.1"), (_gnu_header("Lesser General Public License", "3"), "LGPL-3.0"),
        (_gnu_header("Library General Public License", "2"), "LGPL-2.0"), (_gnu_header("Affero General Public License", "3"), "AGPL-3.0"),
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed "
         "with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.", "MPL-2.0"),
        ('# Copyright 2020 A. Author\n#\n# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file '
         "except in compliance with the License.", "Apache-2.0"),
        ("made available under the\nterms of the Eclipse Public License 2.0 which is available at\nhttps://www.eclipse.org/legal/epl-2.0", "EPL-2.0"),
        ("MIT License\n\nCopyright (c) 2020 A. Author\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof "
         "this software, subject to the following conditions:\n\nThe above copyright notice and this permission notice shall be included in "
         f"all\ncopies.\n\n{warranty}", "MIT"),
        ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted.", "ISC"),
        (bsd, "BSD-2-Clause"),
        (bsd + "3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote products "
         "derived from\n   this software without specific prior written permission.", "BSD-3-Clause"),
        (f"This is free and unencumbered software released into the public domain.\n\n{warranty}", "Unlicense"),
        ("To the extent possible under law, A. Author has waived all copyright and related rights to this work.", "CC0-1.0"),
        (shared.format(""), "CC-BY"), (shared.format("-ShareAlike"), "CC-BY-SA"), (shared.format("-NoDerivatives"), "CC-BY-ND"),
        (shared.format("-NonCommercial"), "CC-BY-NC"), (shared.format("-NonCommercial-ShareAlike"), "CC-BY-NC-SA"),
        (shared.format("-NonCommercial-NoDerivatives"), "CC-BY-NC-ND"),
    ]
    named = {name: name for _, name in headers} | {f"{name}-4.0": name for _, name in headers if name.startswith("CC-")}
    named |= {"GPL-2.0-only": "GPL-2.0", "LGPL-2.1-or-later": "LGPL-2.1", "Zlib": "unrecognised"}
    tags = [(f"// SPDX-License-Identifier: {tag}\nint isc;", name) for tag, name in named.items() if not (tag.startswith("CC-") and tag == name)]
    both = [("/* SPDX-License-Identifier: (MIT OR Apache-2.0) */", "Apache-2.0 MIT")]
    cases = headers + tags + both
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    got = {r.doc_id: " ".join(sorted(r.licenses)) for r in licenses.recognise_licenses(docs).collect()}
    assert [(text, got[i]) for i, (text, _) in enumerate(cases)] == cases
