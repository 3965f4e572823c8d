"""How far the sources of a language differ in their words, counted on each distinct text once.

Copies are collapsed first: equal texts of one language become one row with its number of copies per source,
so a text is cut into words once, however often it occurs. Its word counts are then added with these numbers
as weights. Words in fewer than ``least_documents`` documents of their language are left out.

Every source, and the language as a whole, gives each kept word a smoothed share ``p``, in billionths. The
difference of two shares is ``(p - q)^2 / (p + q)``, rounded down. For two sources it is summed over all
kept words. Most words are missing from most sources, so the sum isn't taken word by word: it starts from
the words of each source against absence in the other, grouped by count, and is then corrected for the
words that both have.

Words are runs of letters; every character outside ASCII counts as a letter, and only A to Z are lowered.
Null texts, languages and sources count as empty ones. Texts without words, empty ones too, still make
their source known. An empty table gives an empty result. All arithmetic is on whole numbers.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ship_package, work_path
from ..tables import read_table

WORD = re.compile(rb"[A-Za-z\x80-\xff]+")
#: Words held in memory before their counts are passed on.
HELD_WORDS = 500_000
COUNTS = "lang string, source string, term string, n long, n_docs long"


def collapse_copies(docs: DataFrame) -> DataFrame:
    """One row per distinct text of a language: ``lang, text, copies``, the last a list of ``(source, n)``."""
    keyed = docs.select(
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text"))
    ).withColumn("digest", F.unhex(F.md5("text")))
    texts = keyed.groupBy("lang", "digest").agg(F.first("text").alias("text"))
    per_source = keyed.groupBy("lang", "digest", "source").agg(F.count("*").alias("n"))
    copies = per_source.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "n")).alias("copies"))
    return texts.join(copies, ["lang", "digest"]).select("lang", "text", "copies")


def word_counts(texts: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``n_docs`` of each word by language and source, from collapsed texts.

    Each task sums what it can hold, so words cross the network once, to where all sources of a word meet.
    """
    ship_package(texts.sparkSession)

    def rows(held: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, n_docs) in held.items():
            terms = pa.array([t.decode() for t in counts], pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(terms), pa.string()) for name in (lang, source)]
                + [terms, pa.array(counts.values(), pa.int64()), pa.array([n_docs[t] for t in counts], pa.int64())],
                names=["lang", "source", "term", "n", "n_docs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {}, 0
        for batch in batches:
            for lang, text, copies in zip(*(batch.column(c) for c in ("lang", "text", "copies"))):
                lang, words = lang.as_py(), WORD.findall(text.as_py().encode().lower())
                distinct = Counter(words)
                for source, n_copies in ((c["source"], c["n"]) for c in copies.as_py()):
                    counts, n_docs = held.setdefault((lang, source), (Counter(), Counter()))
                    size -= len(counts)
                    if n_copies == 1:
                        counts.update(words)
                        n_docs.update(distinct.keys())
                    else:
                        counts.update({t: n * n_copies for t, n in distinct.items()})
                        n_docs.update(dict.fromkeys(distinct, n_copies))
                    size += len(counts)
                    if size > HELD_WORDS:
                        yield from rows(held)
                        held, size = {}, 0
        yield from rows(held)

    return texts.mapInArrow(count, COUNTS).repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def share(n: Column, total: Column, n_terms: Column) -> Column:
    """The smoothed share of a word in billionths, from 1."""
    whole = (n.cast("decimal(27,0)") + 2) * F.lit(10**9).cast("decimal(10,0)")
    return 1 + F.call_function("div", whole, (total + 2 * n_terms).cast("decimal(38,0)"))


def difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_divergence(docs: DataFrame, least_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank``: each other source (``pair``), and the words that a source overuses (``term``)."""
    spark = docs.sparkSession
    base = work_path(spark, "source_divergence")
    word = Window.partitionBy("lang", "term")
    kept = word_counts(collapse_copies(docs)).select(
        "lang", "source", "term", "n", F.sum("n").over(word).alias("lang_n"), F.sum("n_docs").over(word).alias("lang_docs"),
        (F.col("source") == F.min("source").over(word)).alias("is_first"))
    kept.where(F.col("lang_docs") >= least_documents).drop("lang_docs").write.parquet(f"{base}/kept")
    kept = spark.read.parquet(f"{base}/kept")
    langs = kept.groupBy("lang").agg(F.count_if("is_first").alias("n_terms"), F.sum("n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("own_terms"))
    groups = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    groups = groups.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    # A language without kept words has nothing to share out; any value does, as no word uses it.
    absent = F.when(F.col("n_terms") > 0, share(F.lit(0), F.col("total"), F.col("n_terms"))).otherwise(1)
    groups.withColumn("absent", absent).write.parquet(f"{base}/groups")
    groups = spark.read.parquet(f"{base}/groups")

    shares = kept.join(groups.drop("own_terms"), ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("n_terms")))
    q = share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms"))
    overused = shares.withColumn("q", q).where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), difference(F.col("p"), F.col("q")).alias("value"))
    return _ranked(_pairs(groups, shares)).unionByName(_ranked(overused).where(F.col("rank") <= top_terms))


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def _pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """The summed difference of every two sources of a language."""
    other = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("other_absent"), F.col("own_terms").alias("other_terms"))
    pairs = groups.select("lang", "source", "absent", "own_terms", "n_terms").join(other, "lang").where("source != item")

    # The words of one source against their absence in the other: few distinct counts stand for many words.
    levels = shares.groupBy("lang", "source", "p").agg(F.count("*").alias("n_words"))
    one_side = levels.join(other, "lang").where("source != item").groupBy("lang", "source", "item").agg(
        F.sum(difference(F.col("p"), F.col("other_absent")) * F.col("n_words")).alias("alone"))
    reverse = one_side.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), F.col("alone").alias("other_alone"))

    # Words that both have, where the two sums above must give way to the true difference.
    mine = shares.select("lang", "term", "source", "p", "absent")
    theirs = shares.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("q"), F.col("absent").alias("other_absent"))
    p, q, a, b = map(F.col, ("p", "q", "absent", "other_absent"))
    both = mine.join(theirs, ["lang", "term"]).where("source < item").groupBy("lang", "source", "item").agg(
        F.count("*").alias("shared"), F.sum(difference(p, q) - difference(p, b) - difference(a, q)).alias("correction"))
    both = both.unionByName(both.withColumns({"source": F.col("item"), "item": F.col("source")}))

    keys = ["lang", "source", "item"]
    pairs = pairs.join(one_side, keys, "left").join(reverse, keys, "left").join(both, keys, "left").na.fill(0)
    neither = F.col("n_terms") - F.col("own_terms") - F.col("other_terms") + F.col("shared")
    value = F.col("alone") + F.col("other_alone") + F.col("correction") + neither * difference(a, b)
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", value.cast("long").alias("value"))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of all sources of ``documents``."""
    return source_divergence(read_table(spark, folder, "documents"))
