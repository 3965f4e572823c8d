"""Nearest vectors, source divergence and resampling against plain computations on small made-up rows."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from lobbylens.llm import pivot_search, source_divergence, target_resampling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force_neighbours(rows, k, scale=64):
    whole = [
        (i, [math.floor(scale * x) for x in v]) for i, v in rows
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = set()
    for i, v in whole:
        if i % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in whole if j != i)
            out |= {(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:k], 1)}
    return out


def test_neighbours_equal_a_plain_search(spark, monkeypatch):
    # Small blocks and groups, so that the search visits several and stops early in some.
    for name, size in (("BLOCK", 40), ("QUERY_CHUNK", 3), ("GROUP", 2), ("SLAB", 16), ("PIVOTS", 6)):
        monkeypatch.setattr(pivot_search, name, size)
    random = np.random.default_rng(5)
    centres = random.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + random.normal(scale=0.05, size=8)).tolist()) for i in range(300)]
    rows += [(i, rows[20][1]) for i in range(300, 420)]  # one vector many times, so that scores tie
    rows += [(1000, None), (1001, [1.0, None]), (1020, [math.nan]), (1040, [math.inf]), (None, [1.0]), (1060, []), (1080, [2.5, -1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumns({"id": F.lit("x"), "cell": F.lit(1)})
    found = pivot_search.top_k(table, F.col("vec_id") % 20 == 0, 7)
    assert {tuple(r) for r in found.collect()} == brute_force_neighbours(rows, 7)


def test_neighbours_of_few_and_of_no_rows(spark):
    two = spark.createDataFrame([(0, [1e6]), (20, [1e6, 3.0]), (20, [1e6, 3.0])], "vec_id long, embedding array<double>")
    found = sorted(tuple(r) for r in pivot_search.top_k(two, F.col("vec_id") % 20 == 0).collect())
    assert found == [(0, 1, 20, 64_000_000**2), (0, 2, 20, 64_000_000**2), (20, 1, 0, 64_000_000**2)]
    assert pivot_search.top_k(two.limit(0), F.lit(True)).count() == 0


def brute_force_divergence(rows, least, top):
    word = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    counts, n_docs = {}, {}
    for text, lang, source in ([x or "" for x in r] for r in rows):
        words = Counter(word.findall(text.translate(LOWER)))
        counts.setdefault(lang, {}).setdefault(source, Counter()).update(words)
        n_docs.setdefault(lang, Counter()).update(words.keys())

    def difference(p, q):
        return (p - q) ** 2 // (p + q)

    out = set()
    for lang, by_source in counts.items():
        kept = [t for t, n in n_docs[lang].items() if n >= least]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        whole = shares(sum(by_source.values(), Counter()))
        each = {s: shares(c) for s, c in by_source.items()}
        for s, p in each.items():
            pairs = sorted((-sum(difference(p[t], q[t]) for t in kept), o) for o, q in each.items() if o != s)
            terms = sorted((-difference(p[t], whole[t]), t) for t in kept if by_source[s][t] and p[t] > whole[t])[:top]
            out |= {(lang, s, part, item, -v, i) for part, found in (("pair", pairs), ("term", terms)) for i, (v, item) in enumerate(found, 1)}
    return out


def test_divergence_equals_a_plain_count(spark):
    random = np.random.default_rng(3)
    words = ["Alpha", "beta", "ÉTÉ", "delta", "日本", "x", "rare"]
    rows = [(" ".join(random.choice(words[: 3 + i % 4], 12)), "en", f"s{i % 5}") for i in range(60)]
    rows += [("copied text ALPHA", "en", f"s{i % 2}") for i in range(40)]
    rows += [(None, "en", "silent"), ("", None, None), ("12 34", None, "b"), ("alone", "fr", "only"), ("beta " * 50_000, "en", "s1")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").withColumns({"n": F.lit("x"), "digest": F.lit(1)})
    found = source_divergence.source_divergence(docs, 10, 3)
    assert {tuple(r) for r in found.collect()} == brute_force_divergence(rows, 10, 3)
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


TEXTS = ["Foo bar, bär 9x", "", None, "one", "日本 foo--bar x foo bar", "w " * 60_000]


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_joined_checksums_equal_those_of_whole_runs(longest):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    bucket, owner, n_words = target_resampling.feature_buckets(TEXTS, longest, 997)
    want = Counter()
    for i, text in enumerate(TEXTS):
        words = word.findall((text or "").translate(LOWER))
        assert n_words[i] == len(words)
        want.update((i, crc32(" ".join(words[j : j + n]).encode()) % 997) for n in range(1, longest + 1) for j in range(len(words) - n + 1))
    assert Counter(zip(owner.tolist(), bucket.tolist())) == want


def test_resampling_equals_a_plain_computation(spark):
    rows = [(i, " ".join(["tax"] * (i % 7) + [f"w{i % 13}"] * 20)) for i in range(90)] + list(enumerate(TEXTS, 200)) + [(5, "twice")] * 2
    target = [("tax law",), ("tax",), (None,)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("weight", F.lit("clash"))
    found = target_resampling.resample(docs, spark.createDataFrame(target, "text string"), 25, 20)

    def buckets(text):
        return [crc32(w.encode()) % 10_000 for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))]

    s, t = (Counter(b for text in texts for b in buckets(text)) for texts in ([r[1] for r in rows], [r[0] for r in target]))
    size = s.total() + 10_000, t.total() + 10_000
    want = []
    for i, text in rows:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * size[0] / ((s[b] + 1) * size[1]))) for b in buckets(text))
        u = (int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        want.append([i, len(buckets(text)), weight, weight + math.floor(-1000 * math.log(-math.log(u))), None])
    eligible = sorted((r for r in want if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, r in enumerate(eligible[: len(eligible) // 4], 1):
        r[4] = rank
    assert Counter(tuple(r) for r in found.collect()) == Counter(map(tuple, want))
    assert target_resampling.resample(docs.limit(0), spark.createDataFrame(target, "text string")).count() == 0
