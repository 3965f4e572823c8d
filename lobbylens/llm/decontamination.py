"""Benchmark passages in documents, found by winnowing.

A passage counts as leaked when ``WINDOW`` consecutive words of a benchmark item stand in a document.
Both sides hash every run of ``GRAM`` words and keep the smallest hash of each ``WINDOW - GRAM + 1``
neighbouring runs. A shared window has the same smallest hash on both sides, so no leak is missed, while
only about a third of the hashes are kept. Documents whose fingerprints join a benchmark fingerprint are
then extended: all their windows are compared with the windows of the items, by a 96-bit digest.

Items with fewer words than a window are one window of their own, and are looked up by the hash of all
their words. Words are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z are
lower-cased. Null and empty texts have no words and no hits. Results depend on the text alone, so
repeated rows get equal results and a text with many copies is looked at once.

Everything is DataFrame expressions; the benchmark side is broadcast only when Spark finds it small.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from ..tables import read_table

WINDOW = 10
GRAM = 7
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
KEY = ("text_hash", "text_crc")


def words(text: Column) -> Column:
    """Words of a text; letters beyond ASCII keep their case."""
    return F.array_remove(F.split(F.translate(text, CAPITALS, CAPITALS.lower()), SEPARATORS), "")


def rough_words(text: Column) -> Column:
    """The same words with all letters in lower case, which is faster: equal words stay equal."""
    return F.array_remove(F.split(F.replace(F.lower(text), F.lit("ς"), F.lit("σ")), SEPARATORS), "")


def text_key(text: Column) -> list[Column]:
    return [F.xxhash64(text).alias(KEY[0]), F.crc32(text.cast("binary")).alias(KEY[1])]


def _widened(rows: DataFrame, others: list[str], span: int, combine: Callable[[Column, Column], Column]) -> DataFrame:
    """Combines each entry of the array ``h`` with those after it, up to ``span`` entries, by doubling.

    Each step is a select of its own, so that no array is worked out twice.
    """
    reached = 1
    while reached < span:
        step = min(reached, span - reached)
        # The last entries have no partner and go.
        fits = F.greatest(F.size("h") - step, F.lit(0))
        rows = rows.select(*others, F.slice(F.zip_with("h", F.slice("h", step + 1, F.greatest(F.size("h"), F.lit(1))), combine), 1, fits).alias("h"))
        reached += step
    return rows


def fingerprints(texts: DataFrame, size: int, neighbours: int) -> DataFrame:
    """Replaces ``text`` by ``mark``: a row for each distinct smallest hash among neighbouring runs of words."""
    others = [c for c in texts.columns if c != "text"]
    rows = texts.select(*others, F.transform(rough_words(F.col("text")), lambda w: F.xxhash64(w)).alias("h"))
    rows = _widened(rows, others, size, lambda a, b: F.xxhash64(a, b))
    rows = _widened(rows, others, neighbours, lambda a, b: F.least(a, b))
    return rows.select(*others, F.explode(F.array_distinct("h")).alias("mark"))


def window_digests(texts: DataFrame, length: int) -> DataFrame:
    """Replaces ``text`` by a row for each run of ``length`` words: its place ``at``, and digests ``run`` and ``check``."""
    others = [c for c in texts.columns if c != "text"]
    split = texts.select(*others, words(F.col("text")).alias("w")).where(F.size("w") >= length)
    window = lambda i: F.slice("w", i, length)
    digests = F.transform(F.sequence(F.lit(1), F.size("w") - (length - 1)), lambda i: F.struct(F.xxhash64(window(i)).alias("run"), F.hash(window(i)).alias("check")))
    return split.select(*others, F.posexplode(digests).alias("at", "d")).select(*others, "at", "d.run", "d.check")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per distinct text with a leak: its key, ``n_hit`` words in shared windows, and the ids ``items``."""
    checkpoint_dir(docs.sparkSession)
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", "text", F.least(F.size(words(F.col("text"))), F.lit(WINDOW)).alias("length"))
    items = items.where("length > 0").checkpoint()
    lengths = sorted(r.length for r in items.select("length").distinct().collect())  # ten values at most
    texts = docs.where(F.col("text").isNotNull()).select("text", *text_key(F.col("text")))
    found = texts.select(*KEY).where(F.lit(False))
    known = window_digests(items.select("item_id", "text"), WINDOW).select("run", "check", "item_id", F.lit(WINDOW).alias("length")).where(F.lit(False))
    for length in lengths:
        size, neighbours = (GRAM, WINDOW - GRAM + 1) if length == WINDOW else (length, 1)
        own = items.where(F.col("length") == length)
        marks = fingerprints(own.select("text"), size, neighbours).distinct()
        found = found.unionByName(fingerprints(texts, size, neighbours).join(marks, "mark", "left_semi").select(*KEY))
        windows = window_digests(own.select("item_id", "text"), length).select("run", "check", "item_id", F.lit(length).alias("length"))
        known = known.unionByName(windows)
    suspects = texts.join(found.distinct().checkpoint(), list(KEY), "left_semi").dropDuplicates(list(KEY))
    runs = window_digests(suspects, WINDOW)
    for length in lengths:
        if length != WINDOW:
            runs = runs.unionByName(window_digests(suspects, length))
    hits = runs.join(known.distinct(), ["run", "check"]).groupBy(*KEY, "at").agg(F.max("length").alias("length"), F.collect_set("item_id").alias("items"))
    # Windows overlap: each adds the words beyond the furthest end before it.
    before = Window.partitionBy(*KEY).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("at") + F.col("length")
    added = F.greatest(end - F.greatest(F.coalesce(F.max(end).over(before), F.lit(0)), F.col("at")), F.lit(0))
    return hits.withColumn("added", added).groupBy(*KEY).agg(
        F.sum("added").cast("long").alias("n_hit"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")
    )


def mark_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Adds ``n_hit`` (words in shared windows) and ``items`` (ids of the items found) to each row."""
    others = [c for c in docs.columns if c not in ("n_hit", "items")]
    leaks = find_leaks(docs, benchmark).withColumnsRenamed({k: "_" + k for k in (*KEY, "n_hit", "items")})
    hashed, crc = text_key(F.col("text"))
    rows = docs.select(*others).join(leaks, (hashed == F.col("_text_hash")) & (crc == F.col("_text_crc")), "left")
    return rows.select(*others, F.coalesce("_n_hit", F.lit(0)).alias("n_hit"), F.coalesce("_items", F.array()).alias("items"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number of its words that stand in benchmark windows, and the items found."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    leaks = find_leaks(docs, read_table(spark, folder, "benchmark"))
    counted = docs.select("doc_id", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"), *text_key(F.col("text")))
    items = F.coalesce("items", F.array())
    return counted.join(leaks, list(KEY), "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(F.transform(items, lambda i: i.cast("string"))), ","), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )
