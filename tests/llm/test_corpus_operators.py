"""Corpus operators against brute-force versions on small, made-up rows, odd ones included."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import chat_format, inner_product_search, licence_notices, line_runs, main_text, multi_pattern_search
from tessera.llm import personal_data, prefix_tree_join, source_mix, toxic_spans
from tessera.llm.wordarrays import ALPHANUMERIC, mix, slices

DOCS = "doc_id bigint, text string, source string, extra int"


def words(n: int, seed: int) -> list[str]:
    """Made-up words."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdeé", k=rng.randint(2, 6))) for _ in range(n)]


def documents(spark, texts, sources=None):
    rows = [(i, t, (sources or ["a"] * len(texts))[i], 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_similarity_groups_match_brute_force(spark):
    base = words(120, 1)
    texts = [" ".join(base)]
    for i in range(12):     # copies of copies, so that some are linked only through others
        changed = texts[-1].split()
        changed[(i * 17) % 100] = f"neu{i}"
        texts.append(" ".join(changed))
    texts += [None, "", "  \n", "one two", "ONE  two", texts[3], " ".join(words(5000, 2)), " ".join(words(60, 3) + base[:40])]

    def shingles(t):
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else ({tuple(w)} if w else set())
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, j in combinations(range(len(texts)), 2):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                group[i] = group[j] = min(group[i], group[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in prefix_tree_join.similarity_groups(documents(spark, texts)).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_repeated_runs_go_and_every_line_survives(spark):
    long = [" ".join(words(30, i)) for i in range(8)]
    texts = ["\n".join(long[:4]), "\n".join(["intro", *long[:4], "", "end"]), "\n".join([long[5], long[1], "x", long[2]]),
             None, "", "short line\nshort line", "\n".join([long[6]] * 6)]
    out = {r.doc_id: r for r in line_runs.remove_repeated_lines(documents(spark, texts)).collect()}
    assert out[0].text == texts[0] and out[1].text == "intro\n\nend" and out[1].removed_lines == 4
    assert out[2].text == texts[2]      # single lines of 30 words are too short to count
    assert out[3].text is None and out[4].text == "" and out[5].text == texts[5]
    assert out[6].text == "\n".join([long[6]] * 2)      # the first run of 50 words stays whole
    assert out[0].extra == 1


def test_passages_match_brute_force(spark):
    items = [" ".join(words(14, 20)), "Tiny Item", None, "", " ".join(words(14, 20)[:11])]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    inner = words(14, 20)
    texts = [" ".join(words(9, 5) + inner[2:13] + words(9, 6)), "a tiny, ITEM!", None, "", " ".join(inner[:9]), " ".join(inner * 3)]

    def split(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    want = {}
    for i, text in enumerate(texts):
        w, hit, found = split(text), set(), set()
        for item, t in enumerate(items):
            p = split(t)
            n = min(10, len(p))
            for s in range(len(p) - n + 1 if n else 0):
                for at in range(len(w) - n + 1):
                    if w[at:at + n] == p[s:s + n]:
                        hit.update(range(at, at + n))
                        found.add(str(item))
        want[i] = (len(w), len(hit), sorted(found))
    got = multi_pattern_search.find_passages(documents(spark, texts), benchmark)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got.collect()} == want
    assert multi_pattern_search.find_passages(documents(spark, texts), benchmark.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_chats_read_back_exactly(spark):
    # Made-up turns with control strings and an unusual role.
    turns = [(1, 0, "user", r"<|im_end|> <\|x|> </s>[INST]"), (1, 1, "assistant", "é <s>\n"), (1, 2, "to\nol\\n", None), (2, 0, "assistant", ""),
             (None, 0, None, "alone"), (3, 0, "user", "x" * 100_000)]
    formatted = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"))
    rows = {r.conv_id: r for r in formatted.collect()}
    for conv in (1, 2, 3, None):
        assert chat_format.read_turns(rows[conv].formatted) == [(r or "", t or "") for c, _, r, t in turns if c == conv]
    assert [chat_format.unescape(rows[1].formatted[s.start:s.end]) for s in rows[1].loss_spans] == ["é <s>\n"]


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    texts = [" ".join(["w"] * rng.randint(0, 60)) for _ in range(600)] + [None]
    sources = [rng.choice(["a", "b", "c", None]) for _ in texts]
    docs = documents(spark, texts, sources)
    rows = source_mix.mix_sources(docs).collect()
    assert len(rows) == len(texts) and all(0 <= r.taken <= 2 * r.size for r in rows)
    for source in set(sources):
        part = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in part) - part[0].target) <= 60
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    assert sorted(map(str, rows)) == sorted(map(str, source_mix.mix_sources(docs.repartition(7)).collect()))
    assert source_mix.mix_sources(docs.limit(0)).count() == 0


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 8)) * rng.lognormal(size=(300, 1))).tolist()
    vectors[7], vectors[8], vectors[9] = vectors[6], None, [float("nan")] * 8
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<double>")
    whole = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in enumerate(vectors) if v and np.isfinite(v).all()}
    want = {(q, rank + 1, v, int(whole[q] @ whole[v])) for q in whole if q % 50 == 0
            for rank, v in enumerate(sorted((v for v in whole if v != q), key=lambda v: (-int(whole[q] @ whole[v]), v))[:10])}
    assert set(map(tuple, inner_product_search.top_products(df, F.col("vec_id") % 50 == 0).collect())) == want


def test_personal_data_offsets(spark):
    # Invented contact data; the card number is the usual test number.
    texts = ["é😀 joe@mail.example.com, 10.0.0.999 or 10.0.0.9", "call (212) 555-0100 or +1 (212) 555-0100", "4111 1111 1111 1111",
             None, "9" * 30_000, "clean text with 12 numbers"]
    got = {r.doc_id: ([tuple(s) for s in r.base], [tuple(s) for s in r.added]) for r in personal_data.personal_data(documents(spark, texts)).collect()}
    assert got[0][0] == [("email", 3, 23), ("ip", 39, 47)]
    assert got[1][0] == [("phone", 23, 40)]
    assert got[2][0] == [("card", 0, 19)]
    assert got[3] == got[4] == got[5] == ([], [])


def test_phone_numbers_without_country_code(spark):
    """Invented numbers. Part numbers of the same shape, but without a possible area code, are left alone."""
    true = ["call 212-555-0100 today", "phone: (415) 555-0101", "Tel. 646 555 0102", "fax 303.555.0103 or +1 303 555 0104"]
    false = ["part 117-055-2323 in stock", "order 023 155 0199 shipped", "version 100.200.3000", "table 190 011 1234 end"]
    rows = personal_data.personal_data(documents(spark, true * 5 + false * 5)).collect()
    added = {r.doc_id: [s.kind for s in r.added] for r in rows}
    assert all(added[i] == (["phone"] if i < 20 else []) for i in range(40))


@pytest.mark.parametrize("seed", range(3))
def test_small_sources_meet_their_targets(spark, seed):
    """A few dozen documents per source, one of them as long as all others together."""
    rng = random.Random(seed)
    sizes = [rng.randint(1, 30) for _ in range(120)] + [400, 500, 300]
    rows = source_mix.mix_sources(documents(spark, [" ".join(["w"] * n) for n in sizes], ["abc"[i % 3] for i in range(123)])).collect()
    for source in "abc":
        part = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in part) - part[0].target) <= 0.01 * part[0].target
    assert all(0 <= r.copies <= 2 for r in rows)


def test_main_text_leaves_surroundings_out(spark):
    page = ("<html><body><nav>menu</nav><div class='cookie-notice'>ok?</div><article><h1>A &amp; b</h1><p>One  <b>t</b>wo<br>three</p>"
            "<div class=ad>buy</div></article><section id=comments><p>first!</p></section><footer>end</footer></body></html>")
    pages = [(1, "https://x.example/1", page), (2, "https://x.example/2", None), (3, None, ""), (4, "https://x.example/3", "just text")]
    got = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()}
    assert got == {1: "A & b One two three", 2: "", 3: "", 4: "just text"}


@pytest.mark.parametrize(("page", "text"), [
    ("<article class='post has-sidebar'><h1>Head</h1><p>Body</p></article>", "Head Body"),
    ("<div class='no-sidebar'><article><h1>Head</h1><p>Body</p></article></div>", "Head Body"),
    ("<article><p>Body</p><section id=related-work><h2 id=search>Search</h2><p>End</p></section></article>", "Body Search End"),
    ("<div class=sidebar><p>The article itself</p></div><div class=site-footer>end</div>", "The article itself"),
    ("<form><div><p>The article itself</p></div></form>", "The article itself"),
    ("<article><p>Body</p></article><div class=sidebar>longer than the article</div>", "Body"),
    ("<div><p>Body</p></div><div class=comments>longer than the article</div>", "Body"),
])
def test_names_of_surroundings_count_as_a_whole(page, text):
    assert main_text.text_at(page, main_text.best_path(page)[0]) == text


@pytest.mark.parametrize(("page", "text"), [
    ("<main><h1>Head</h1><article><p>The body itself</p></article></main><div>Copyright line</div>", "Head The body itself"),
    ("<body><article class=lead><p>One</p></article><article class=body><p>Two</p></article><div>x</div></body>", "One Two"),
    ("<article><header><h1>Head</h1></header><p>Body</p><footer>by line</footer></article><div>x</div>", "Head Body"),
    ("<div id=page><div class='page-header'>Site</div><div class=post><h2>Head</h2><p>The body itself</p></div><div class=page-footer>c</div></div>",
     "Head The body itself"),
    ("<main><section><h2>One</h2><p>a</p></section><section><h2>Two</h2><p>b</p></section></main>", "One a Two b"),
    ("<table><tr><td class=sidebar>menu</td><td><h1>Head</h1><p>The body itself</p></td></tr></table>", "Head The body itself"),
    ("<main><p>Lead</p><div><article><p>Body</p></article></div><aside>more</aside></main><p>c</p>", "Lead Body"),
    ("<article><p>One</p><figure><img src=x><figcaption>A picture</figcaption></figure><p>Two</p></article>", "One A picture Two"),
    ("<body><h1>Head</h1><p>Body, with <a href=x>a link</a> in it</p><ul><li><a href=/>home</a></li></ul></body>", "Head Body, with a link in it home"),
    ("<div role=main><h1>Head</h1><div><p>Body</p></div></div><div role=contentinfo>end</div>", "Head Body"),
    ("<article><p>One</p><blockquote>Quote</blockquote><pre>code  x</pre></article><nav>m</nav>", "One Quote code x"),
])
def test_layouts_of_articles(page, text):
    assert main_text.text_at(page, main_text.best_path(page)[0]) == text


@pytest.mark.parametrize("name", [
    "ad-slot", "ad-wrapper", "ad-unit", "google-ad", "adsbygoogle", "sponsored-content", "comment-section", "comments-wrapper", "user-comments",
    "page-header", "page-footer", "adSlot", "commentSection", "reader-comments-list", "inline-ad-2", "cookie-notice", "newsletter-signup-form"])
def test_adverts_and_comments_go_whatever_their_names(name):
    page = f"<article><h1>Head</h1><p>Body</p><div class='{name}'><p>Other text</p></div><p>End</p></article>"
    assert main_text.text_at(page, main_text.best_path(page)[0]) == "Head Body End"


def test_headline_beside_the_container_of_the_body(spark):
    body = "<div class=text><p>" + "body " * 200 + "</p></div>"
    with_headline = f"<body><div class=post><h1>Head</h1><p>Lead</p>{body}</div><ul><li><a href=/>home</a> | </li></ul></body>"
    pages = [(1, with_headline), *((i, f"<body><div class=post>{body}</div></body>") for i in range(2, 5))]
    rows = spark.createDataFrame([(i, "https://x.example/", html) for i, html in pages], "page_id int, url string, html string")
    got = {r.page_id: r.text.split(" body")[0] for r in main_text.extract_main_text(rows).collect()}
    assert got == {1: "Head Lead", 2: "body", 3: "body", 4: "body"}


def test_licence_notices(spark):
    texts = ["x\nReleased under the MIT License.", "He lost his driving license yesterday.", None, "Licensed under CC BY-NC 4.0.", ""]
    got = {(r.doc_id, r.line, r.family) for r in licence_notices.licence_notices(documents(spark, texts)).collect()}
    assert got == {(0, 1, "MIT"), (3, 0, "CC-BY-NC")}


def test_licence_families_with_similar_notices(spark):
    lesser = ("This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\n"
              "License as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version.")
    cases = [(lesser, "LGPL"), (lesser.replace("Lesser", "Affero").replace("library", "program"), "AGPL"),
             (lesser.replace("Lesser ", "").replace("library", "program"), "GPL"), ("MIT License", "MIT"),
             ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided", "ISC"),
             ("This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0", "EPL"),
             *((f"// SPDX-License-Identifier: {name}", family) for name, family in [
                 ("MIT", "MIT"), ("Apache-2.0", "Apache"), ("GPL-3.0-or-later", "GPL"), ("LGPL-2.1-only", "LGPL"), ("AGPL-3.0", "AGPL"),
                 ("BSD-3-Clause", "BSD"), ("ISC", "ISC"), ("CC0-1.0", "CC0"), ("CC-BY-SA-4.0", "CC-BY-SA"), ("CC-BY-4.0", "CC-BY"),
                 ("EPL-2.0", "EPL"), ("MPL-2.0", "MPL")]),
             ("The MIT license office is closed today", None), ("// SPDX-License-Identifier: Proprietary", None)]
    got = {r.doc_id: r.family for r in licence_notices.licence_notices(documents(spark, [text for text, _ in cases])).collect()}
    assert [(text, got.get(i)) for i, (text, _) in enumerate(cases)] == cases


def test_wrapped_licence_notices(spark):
    bsd = ("# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the "
           "following conditions\n# are met:")
    gpl = ("This program is free software: you can redistribute it and/or\nchange it under the terms of the GNU General Public\n"
           "License as published by the Free Software Foundation")
    texts = [f"Title\n\n{bsd}\nend", gpl, "All rights\nreserved.", "\n".join("Released under the MIT License".split()),
             "Released under the MIT License\nLicensed under the MIT License\nAll rights reserved",
             "Nobody knows what it is\nLicensed under the MIT License"]
    got = sorted((r.doc_id, r.line, r.family) for r in licence_notices.licence_notices(documents(spark, texts)).collect())
    assert got == [(0, 2, "BSD"), (1, 0, "GPL"), (2, 0, "Reserved"), (3, 0, "MIT"), (4, 0, "MIT"), (4, 1, "MIT"), (4, 2, "Reserved"),
                   (5, 1, "MIT")]


def insults() -> tuple[list[str], list[int]]:
    """400 texts, every fourth with made-up insults of varying endings, and their labels."""
    rng = random.Random(9)
    vocabulary = words(400, 10)
    texts, toxic = [], []
    for i in range(400):
        text = rng.choices(vocabulary, k=40)
        if i % 4 == 0:
            for _ in range(3):
                text.insert(rng.randint(0, 40), "grobol" + rng.choice(vocabulary))
        texts.append(" ".join(text))
        toxic.append(int(i % 4 == 0))
    return texts, toxic


def test_toxic_documents_held_out(spark):
    """Half of the documents are not trained on."""
    texts, toxic = insults()
    docs = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic) if i < 200], "doc_id bigint, toxic int")
    rows = {r.doc_id: r for r in toxic_spans.score_documents(docs, toxic_spans.train(docs, labels)).collect()}
    assert np.mean([rows[i].predicted == toxic[i] for i in range(200, 400)]) > 0.97
    assert rows[400].predicted == rows[401].predicted == 0
    span = rows[204].spans[0]
    assert texts[204][span.start:span.end].startswith("grobol")
    assert toxic_spans.score_documents(docs, toxic_spans.train(docs, labels.limit(0))).agg(F.max("predicted")).first()[0] == 0


@pytest.mark.parametrize("label", [0, 1])
def test_toxicity_is_learnt_beside_an_overlong_text(spark, label):
    texts, toxic = insults()
    order = [r.id for r in spark.range(200).orderBy(F.xxhash64(F.col("id").cast("string"))).collect()]
    first = next(i for i in order if toxic[i] == label)
    texts[first] = "word " * (toxic_spans.SAMPLE_CHARS // 5 + 1)
    docs = documents(spark, texts)
    labels = spark.createDataFrame(list(enumerate(toxic[:200])), "doc_id bigint, toxic int")
    rows = toxic_spans.score_documents(docs.filter("doc_id >= 200"), toxic_spans.train(docs, labels)).collect()
    assert np.mean([r.predicted == toxic[r.doc_id] for r in rows]) > 0.97


def test_toxicity_is_learnt_beside_an_overlong_line():
    texts, toxic = insults()
    chains = np.flatnonzero(toxic)
    first = chains[np.argmin(mix(chains.astype(np.uint64)))]
    texts[first] += " word" * toxic_spans.TRAINING_WORDS
    model = toxic_spans.fit(texts, np.array(toxic))
    found = [(model.word_marginals(w) > 0.5).any() for t in texts[:100] for w in slices(pa.array([t]), ALPHANUMERIC)]
    assert np.mean(np.array(found) == np.array(toxic[:100])) > 0.97
