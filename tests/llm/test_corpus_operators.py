"""The corpus operators on small made-up rows: nulls, empty and long texts, ties, repeated rows, clashing names."""

import hashlib
import os
import random
import re
import time
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lobbylens.llm import (
    decontamination, html_extraction, kd_sharding, license_scan, quality_rules, sentencepiece_codec, shingle_join, token_rollup,
    toxicity, warc_derivatives,
)
from lobbylens.tables import read_table

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], sentencepiece_codec.MODEL_FILE)
LONG = " ".join(f"w{i % 977}" for i in range(30_000))
# Made-up texts: missing, empty, blank, repeated, very long and in several scripts.
ODD = [(1, None), (1, ""), (2, " \n\t "), (3, "One two three."), (3, "One two three."), (None, "ONE two THREE."), (4, LONG), (5, "日本語 😀 ▁x  y\n\n"), (6, "a" * 3000)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string")


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def test_token_ids_equal_the_library(spark, odd, none):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=MODEL)
    rows = sentencepiece_codec.encode_documents(odd.withColumn("ids", F.lit("clash")), MODEL).collect()
    assert len(rows) == len(ODD)
    for r in rows:
        assert r.ids == library.encode(r.text or "")
        assert r.decoded == (r.text or "").replace("▁", " ")
    assert sentencepiece_codec.encode_documents(none, MODEL).count() == 0


def test_long_texts_are_encoded_whole_and_quickly():
    from sentencepiece import SentencePieceProcessor

    library, rng = SentencePieceProcessor(model_file=MODEL), random.Random(5)
    codec = sentencepiece_codec.Codec(sentencepiece_codec.load_vocabulary(MODEL))
    # Made-up runs without words: spaces, rules, encoded data, and mixtures of few characters.
    texts = [" " * 1_000_000, "x" + " " * 50_001 + "y", "=" * 50_000, "".join(rng.choices("abcdefgXYZ0189+/", k=200_000))]
    texts += [" " * n + end for n in range(14, 52) for end in ("", "word", "\x01", "\n ", "=")]
    texts += ["".join(rng.choices(chars, k=700)) for chars in ("ab", " \nx", "=-* ", "eta ", "é漢 ") for _ in range(20)]
    start = time.monotonic()
    ids, lengths = codec.encode(texts)
    assert time.monotonic() - start < 60
    want = [library.encode(t) for t in texts]
    assert lengths.tolist() == [*map(len, want)]
    assert ids.tolist() == [i for one in want for i in one]


def test_toxicity_on_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    scored = toxicity.document_toxicity(spark, folder).where("held_out").join(read_table(spark, folder, "labels"), "doc_id").toPandas()
    hit, truth = scored.predicted == 1, scored.toxic == 1
    assert (hit & truth).sum() / hit.sum() > 0.9
    assert (hit & truth).sum() / truth.sum() > 0.75


def test_toxicity_without_labels_uses_the_seed_lexicon(spark, odd):
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.train_toxicity_model(odd, labels)
    texts = spark.createDataFrame([(1, "you idiot"), (2, "a fine day"), (3, None)], "doc_id long, text string")
    assert [r.predicted for r in toxicity.score_toxicity(texts, model).orderBy("doc_id").collect()] == [1, 0, 0]


def test_label_model_finds_the_good_voters():
    rng = np.random.default_rng(0)
    truth = rng.random(4000) < 0.3
    good = [np.where(truth, rng.random(4000) < 0.8, rng.random(4000) < 0.05) for _ in range(4)]
    noise = rng.random(4000) < 0.4
    posterior = toxicity.label_model(np.column_stack([*good, noise, noise, noise]), 0.3, 0.1 + 0.6 * good[0])
    assert ((posterior > 0.5) == truth).mean() > 0.95


def test_rollup_equals_a_recount(spark, scratch):
    columns = "change string, source string, lang string, tokenizer string, n_tokens long, old_source string, old_lang string, old_tokenizer string, old_n_tokens long"
    rollup = token_rollup.TokenRollup(spark, scratch)
    first = spark.createDataFrame([("insert", "a", "en", "v1", 5, None, None, None, None), ("insert", None, "en", "v1", None, None, None, None, None), ("insert", "b", "de", "v1", 7, None, None, None, None)], columns)
    second = spark.createDataFrame([("revise", "a", "en", "v2", 6, "a", "en", "v1", 5), ("delete", None, None, None, None, "b", "de", "v1", 7)], columns)
    assert rollup.commit("1", first) and rollup.commit("2", second)
    assert not rollup.commit("1", first)
    assert {tuple(r) for r in rollup.totals().collect()} == {("a", "en", "v2", 1, 6), (None, "en", "v1", 1, 0)}


def test_token_totals_equal_a_plain_count(spark, none, scratch):
    import tiktoken

    folder = os.environ["TOKENIZER_DIR"]
    path = os.path.join(folder, token_rollup.NEWER_RANK_FILE)
    encoding = tiktoken.Encoding("t", pat_str=token_rollup.WORD_PATTERN, mergeable_ranks=token_rollup.load_ranks(path), special_tokens={})
    # Made-up texts; white space before a word, at the end, and before a line break is cut in three ways.
    texts = [None, "", "One two.", "One two.", LONG, "a" + " " * 6000 + "b" + "\n" * 5001, " " * 5000 + "\nx  y", "\t" * 7000 + "1"]
    for t in texts:
        assert token_rollup.token_number(encoding, t) == len(encoding.encode_ordinary(t or ""))
    assert token_rollup.token_number(encoding, "x" + " " * 1_000_000 + "y") > 1
    docs = spark.createDataFrame([("s", None if i % 2 else "en", t) for i, t in enumerate(texts)], "source string, lang string, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    want = defaultdict(lambda: [0, 0])
    for i, t in enumerate(texts):
        if t:
            want[None if i % 2 else "en"][0] += 1
            want[None if i % 2 else "en"][1] += len(encoding.encode_ordinary(t))
    got = token_rollup.corpus_token_counts(spark, scratch).collect()
    assert {r.lang: [r.n_docs, r.n_tokens] for r in got} == want
    assert {r.tokenizer for r in got} == {token_rollup.NEWER_RANK_FILE}
    assert token_rollup.count_tokens(none, {"n": path}).count() == 0
    assert token_rollup.TokenRollup(spark, f"{scratch}/new").totals().count() == 0


def test_shards_are_even_and_keep_copies_together(spark, data_dir, none):
    rows = kd_sharding.document_shards(spark, os.path.join(data_dir, "sf0.1")).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 16 and sizes.max() - sizes.min() < 0.02 * sizes.mean()
    assert rows.groupby(["text_crc32", "size"]).shard.nunique().max() == 1
    assert all(sorted(g) == list(range(len(g))) for _, g in rows.groupby("shard").slot)
    assert kd_sharding.shard_by_metadata(kd_sharding.with_metadata(none), shards=4).count() == 0


def test_many_copies_leave_the_other_shards_even(spark):
    # Made-up texts: copies of one hold a third of all bytes, copies of two others half a shard each.
    rows = spark.range(8000).select(F.col("id").alias("doc_id"), F.concat(F.repeat(F.lit("x"), (F.col("id") % 90).cast("int")), F.sha2(F.col("id").cast("string"), 256)).alias("text"))
    copies = spark.range(4000).select("id", F.repeat(F.lit("same"), 27).alias("text")).unionAll(spark.range(500).select("id", F.repeat(F.lit("b"), 54).alias("text")))
    copies = copies.unionAll(spark.range(500).select("id", F.repeat(F.lit("c"), 54).alias("text")))
    placed = kd_sharding.shard_by_metadata(kd_sharding.with_metadata(rows.unionAll(copies)), shards=16).toPandas()
    sizes = placed.groupby("shard")["size"].sum().sort_values()
    assert len(placed) == 13_000 and len(sizes) == 16
    assert placed.groupby(["text_crc32", "size"]).shard.nunique().max() == 1
    assert sizes.iloc[-1] == 4000 * 109 and sizes.iloc[-2] - sizes.iloc[0] < 0.03 * sizes.iloc[0]


def test_leaks_equal_a_plain_search(spark, odd):
    phrase = " ".join(f"k{i}" for i in range(14))
    texts = [*ODD, (7, f"x {phrase.upper()} y"), (8, f"{phrase[:-4]}, {phrase}"), (9, "é One, two"), (None, phrase)]
    items = [(1, phrase), (2, "one two"), (3, None), (4, ""), (5, "É"), (6, f"z {phrase}")]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for i, t in items:
        w = split(t)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k : k + 10])].add(i)
    expected = []
    for i, t in texts:
        w, hit, found = split(t), set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    found |= ids
                    hit |= {*range(k, k + len(window))}
        expected.append((i, t, len(hit), sorted(found)))
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("items", F.lit("clash"))
    marked = decontamination.mark_contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(((r.doc_id, r.text, r.n_hit, sorted(r["items"])) for r in marked.collect()), key=str) == sorted(expected, key=str)
    empty = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.mark_contamination(odd, empty).where("n_hit > 0").count() == 0


def test_derivatives_refer_to_their_response(spark):
    page = "<html><head><title>T &amp; x</title></head><body><p>Hello<p>w&ouml;rld <a href='/a'>link</a></body></html>"
    responses = [("r1", "http://x/", "2020-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nServer: s\r\n\r\n" + page), (None, None, None, None)]
    rows = warc_derivatives.build_derivatives(spark.createDataFrame(responses, "record_id string, target_uri string, date string, block string")).collect()
    text = next(r for r in rows if r.refers_to == "r1" and r.record_type == "conversion")
    assert text.block == "Hello\nwörld link" and text.content_length == len(text.block.encode())
    assert text.source_headers == {"server": "s"} and text.source_digest == warc_derivatives.digest(page.encode())
    assert any("title: T & x\r\noutlink: /a" in r.block for r in rows) and len(rows) == 4


def test_derivatives_keep_what_the_archive_recorded(spark):
    # A made-up response with bare line feeds.
    block = "HTTP/1.1 200 OK\nServer: x\nX-A: 1\nX-A: 2\n\n<title>T</title><p>One</p>\n\n<p>two</p>"
    rows = spark.createDataFrame(
        [("<urn:1>", "http://a", "d", block, "sha1:GIVEN", {"WARC-IP-Address": "192.0.2.1"}), (None, None, None, None, None, None)],
        "record_id string, target_uri string, date string, block string, payload_digest string, warc_headers map<string,string>",
    )
    meta, text = sorted((r for r in warc_derivatives.build_derivatives(rows).collect() if r.refers_to), key=lambda r: r.record_type, reverse=True)
    assert text.block == "One\ntwo" and "http-status: 200 OK\r\n" in meta.block and "title: T\r\n" in meta.block
    assert text.source_headers == {"server": "x", "x-a": "1, 2", "warc/warc-ip-address": "192.0.2.1"}
    assert text.source_digest == meta.source_digest == "sha1:GIVEN"
    assert warc_derivatives.build_derivatives(rows.limit(0)).count() == 0


def test_groups_equal_a_comparison_of_all_pairs(spark, none):
    base = [f"t{i}" for i in range(60)]
    edit = lambda *places: " ".join("new" if i in places else w for i, w in enumerate(base))
    texts = [*ODD, (10, edit()), (11, edit(0)), (12, edit(0, 59)), (13, edit(0, 59, 30)), (14, edit(1, 20, 40)), (15, edit(58)), (16, edit(0).upper())]
    sets = []
    for i, t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
        sets.append((i, frozenset(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))) if w else frozenset()))
    group = list(range(len(sets)))
    for _ in sets:
        for i, (_, a) in enumerate(sets):
            for j, (_, b) in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    smallest = {g: min((sets[i][0] for i in range(len(sets)) if group[i] == g and sets[i][0] is not None), default=None) for g in group}
    expected = sorted(((i, len(s), smallest[group[k]] if s else i) for k, (i, s) in enumerate(sets)), key=str)
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = shingle_join.near_duplicate_groups(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, found), key=str) == expected
    assert shingle_join.near_duplicate_groups(none).count() == 0


def test_licences_need_their_sentences_in_order(spark):
    grant, keep = license_scan.SENTENCES["mit-grant"], license_scan.SENTENCES["mit-keep"]
    texts = [(1, f"{grant.upper()}:\n\n{keep.replace(' ', chr(10), 3)}."), (2, f"{keep}. {grant}."), (3, "x\nLicensed under CC BY-NC 4.0."), (4, None), (5, "")]
    found = {r.doc_id: r.licenses for r in license_scan.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert found == {1: ["MIT"], 2: [], 3: ["CC-BY-NC-4.0"], 4: [], 5: []}
    assert all(re.search(license_scan.ANCHORS, s) for s in license_scan.SENTENCES.values())


def test_licence_notices_in_usual_wordings(spark):
    gnu = "you can redistribute it and/or modify\n * it under the terms of the GNU {}General Public License as published by\n * the Free Software Foundation; {}"
    grant, keep = license_scan.SENTENCES["mit-grant"], license_scan.SENTENCES["mit-keep"]
    texts = {
        "Licensed under the MIT License.": ["MIT"],
        "This project is released under the MIT licence, see below": ["MIT"],
        gnu.format("", "either version 2 of the License, or\n * (at your option) any later version."): ["GPL-2.0-or-later"],
        gnu.format("", "version 2."): ["GPL-2.0-only"],
        gnu.format("Lesser ", "either version 2.1 of the License, or (at your option) any later version."): ["LGPL-2.1-or-later"],
        "Distributed under the GNU Affero General Public License v3.0": ["AGPL-3.0-only"],
        "Licensed under GPLv3+.": ["GPL-3.0-or-later"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": ["MPL-2.0"],
        "License: ISC": ["ISC"],
        "Text is available under the Creative Commons Attribution-ShareAlike 4.0 International License": ["CC-BY-SA-4.0"],
        "Released under CC0.": ["CC0-1.0"],
        "// SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
        "https://creativecommons.org/licenses/by-nc-sa/3.0/": ["CC-BY-NC-SA-3.0"],
        f"{grant.replace(' ', chr(10), 3)}:\n{keep}.": ["MIT"],
        "She walked under the apache sky with no license.": [],
        "Eine License mit Ausnahmen": [],
    }
    rows = license_scan.scan_licenses(spark.createDataFrame([*zip(texts)], "text string")).collect()
    assert {r.text: r.licenses for r in rows} == texts


def test_text_statistics_and_rules(spark, odd):
    text = "a b c d e\nx a b c d e\na b c d e\n#"
    assert quality_rules.text_statistics(text)[:5] == [17, 17, 1, 1, 15]
    kept = quality_rules.with_statistics(odd).withColumn("kept", quality_rules.verdict([])).collect()
    assert all(not r.kept for r in kept)
    values = {"symbols_per_word": np.linspace(0, 1, 300), "words": np.arange(300.0) % 7}
    rules = quality_rules.learn_decision_list(values, values["symbols_per_word"] > 0.8)
    assert len(rules) == 1 and rules[0].conditions[0][0] == "symbols_per_word"


def test_main_text_leaves_out_what_surrounds_the_article():
    weights = html_extraction.container_weights({})
    page = (
        "<body><header>Site</header><div class=menu><a>Home</a></div><div><h1>Title</h1><p>Some&nbsp;real <i>te</i>xt &lt;b&gt;"
        "<form>Find <input></form><div class='cookie-notice'>We use cookies</div><p>More of it here</div>"
        "<section id=comments><p>Nice post</p></section><script>x='<p>no</p>'</script><footer>(c)</footer>"
    )
    assert html_extraction.main_text(page, weights) == "Title\nSome real text <b>\nMore of it here"
    assert html_extraction.main_text(None, weights) == html_extraction.main_text("<p></p>", weights) == ""


def test_names_around_an_article_do_not_hide_it():
    weights = html_extraction.container_weights({})
    text = "<h1>Title</h1><p>Some real text of an article</p><p>and a second paragraph</p>"
    lines = "Title\nSome real text of an article\nand a second paragraph"
    sidebar = "<div class=sidebar><p>Other things</p></div>"
    comment = "<ol class=comments><li class=comment><article><p>Nice post, and a few more words than it has itself, to be long</p></article></ol>"
    for page in (
        f"<body class='has-sidebar'><article class='post comments-open'>{text}</article>{sidebar}{comment}</body>",
        f"<html class=widget><body class='has-sidebar'><form><div class='page-header'>{text}</div></form>{sidebar}</body>",
        f"<body><article><div class='widget content'>{text}</div></article>{sidebar}</body>",
    ):
        assert html_extraction.main_text(page, weights) == lines


def test_labelled_pages_override_usual_furniture_names():
    marked = "<article><p>one two three four</p><div class=notice>five six seven</div><div class=share><a>Send it</a></div></article><div class=promo>Buy</div>"
    weights = html_extraction.container_weights(html_extraction.container_counts([marked]))
    assert ".notice" not in weights and {".share", ".promo"} <= weights.keys()
    assert html_extraction.main_text(marked, weights) == "one two three four\nfive six seven"


def test_headings_quotes_and_topics_of_an_article_stay():
    weights = html_extraction.container_weights({})
    words = " ".join(f"word{i}" for i in range(40))
    menu = "<nav><a href=/>Home</a> <a href=/a>About</a></nav>"
    # Made-up pages in usual layouts.
    for heading in ('<header class="entry-header"><h1>The Title</h1></header>', '<div class="post-header"><h1>The Title</h1></div>'):
        page = f"<body>{menu}<article>{heading}<p>{words}</p></article><footer>Imprint</footer></body>"
        assert html_extraction.main_text(page, weights) == f"The Title\n{words}"
    page = f'<body>{menu}<div class="article-header"><h1>The Title</h1></div><p>{words}</p><footer>Imprint</footer></body>'
    assert html_extraction.main_text(page, weights) == f"The Title\n{words}"
    page = f"<article><p>See <a title='Bob's page' href=/b>his page</a> now.</p><p>It's {words}</p></article>"
    assert html_extraction.main_text(page, weights) == f"See his page now.\nIt's {words}"
    page = f'<article><p>{words}</p><section class="search-engines"><p>{words}</p></section><div class="share-buttons"><a>Share</a></div></article>'
    assert html_extraction.main_text(page, weights) == f"{words}\n{words}"
    page = f'<article><p>{words}</p><section class="comments-area"><p>{words}</p></section><div class="related-posts"><p>{words}</p></div></article>'
    assert html_extraction.main_text(page, weights) == words


def test_weights_are_learned_from_each_page_once(spark, monkeypatch):
    words = "one two three four five six seven eight nine ten"
    page = "<div class='{}'>" + words + "</div><article><p>" + words + "</p></article>"
    rows = [(page.format("boxa"),)] * 50 + [(page.format("boxb"),), (None,), ("",), ("<p>unmarked</p>",)]
    seen = []
    monkeypatch.setattr(html_extraction, "container_weights", lambda counts: seen.append(counts) or {})
    html_extraction.learn_weights(spark.createDataFrame(rows, "html string"))
    html_extraction.learn_weights(spark.createDataFrame(rows, "html string"), 1)
    html_extraction.learn_weights(spark.createDataFrame([], "html string"))
    assert seen[0][".boxa"] == seen[0][".boxb"] == [0, 10, 0]
    assert len(seen[1].keys() & {".boxa", ".boxb"}) == 1 and seen[2] == {}


def test_furniture_inside_an_article_does_not_end_it():
    weights = html_extraction.container_weights({})
    links = lambda name, n: f"<ul class={name}>" + "<li><a href=x>Go there</a></li>" * n + "</ul>"
    text = f"<h1>A title of five words</h1>{links('share', 4)}<p>{'word ' * 50}</p>{links('related', 12)}<p>The last paragraph.</p>"
    lines = f"A title of five words\n{('word ' * 50).strip()}\nThe last paragraph."
    for page in (f"<nav>Home</nav><article>{text}</article><footer>(c)</footer>", f"<nav>Home</nav><div>{text}</div><footer>(c)</footer>"):
        assert html_extraction.main_text(page, weights) == lines


def test_digest_columns(spark, small):
    rows = sentencepiece_codec.document_tokens(spark, small).join(read_table(spark, small, "documents"), "doc_id").collect()
    assert all(r.decoded_sha256 == hashlib.sha256(r.text.encode()).hexdigest() for r in rows)
