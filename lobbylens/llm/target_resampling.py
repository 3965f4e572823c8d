"""Draws the documents that look most like a target collection, by importance weights over hashed word runs.

Every run of one to ``longest_run`` words is a feature, hashed into a bucket by the CRC-32 of its text. A
bucket that is more frequent in the target than in the documents has a positive gain; the gains of a
document's features add up to its weight. Random noise, fixed by a seed and the document's id, is added to
the logarithmic weight, and the highest scores are drawn: a sample without replacement that follows the
weights and is the same on every run.

Hashing doesn't build the text of any feature. The distinct words of a batch of texts go into an
Aho-Corasick automaton, each between two delimiters and carrying its checksum and length. One scan of a text
then gives these for all its words, and the checksum of a longer run follows from those of its neighbours.

Words are runs of ASCII letters and digits and of any characters outside ASCII; only A to Z are lowered. Null
and empty texts have no features and weight 0. Repeated rows are documents of their own. A null id counts as
an empty one. Equal scores go to the smaller id. An empty table gives an empty result; an empty target makes
all gains favour rare buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package, work_path
from ..tables import read_table

BUCKETS = 10_000
SEED = 2024
#: All bytes that aren't part of a word become spaces, the delimiter; letters are lowered.
DELIMITED = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
#: Text given to one automaton, in bytes.
SCAN_BYTES = 4_000_000
_POLYNOMIAL = 0xEDB88320


def _shifts(bits: int = 32) -> np.ndarray:
    """Tables that move a checksum past ``2**i`` zero bytes: the image of each of its 32 bits."""
    step = np.array([_POLYNOMIAL, *(1 << i for i in range(31))], np.uint32)  # past one zero bit
    tables = []
    for i in range(bits + 3):
        if i >= 3:
            tables.append(step)
        step = _apply(step, step)
    return np.stack(tables)


def _apply(table: np.ndarray, checksums: np.ndarray) -> np.ndarray:
    out = np.zeros(len(checksums), np.uint32)
    for bit in range(32):
        out ^= np.where(checksums >> np.uint32(bit) & np.uint32(1), table[bit], np.uint32(0))
    return out


def join_checksums(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of texts put together, from those of both parts and the byte length of the second."""
    out = first.astype(np.uint32)
    for i, table in enumerate(_shifts(int(length.max(initial=0)).bit_length())):
        moved = length >> i & 1 == 1
        out[moved] = _apply(table, out[moved])
    return out ^ second.astype(np.uint32)


def scan_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Checksum and byte length of every word of the texts in order, and the number of words of each text."""
    import ahocorasick

    clean = [f" {(t or '').encode('utf-8', 'replace').translate(DELIMITED).decode()} " for t in texts]
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    payloads = []
    for word in sorted(set().union(*(t.split(" ") for t in clean)) - {""}):
        automaton.add_word(f" {word} ", len(payloads))
        payloads.append((crc32(word.encode()), len(word.encode())))
    if not payloads:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    automaton.make_automaton()
    found = [np.fromiter((hit for _, hit in automaton.iter(t)), np.int64) for t in clean]
    checksum, length = np.array(payloads, np.int64).T
    hits = np.concatenate(found)
    return checksum[hits].astype(np.uint32), length[hits], np.array(list(map(len, found)))


def feature_buckets(texts: list[str | None], longest_run: int, n_buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every feature, the number of the text it belongs to, and the words of each text."""
    checksum, length, n_words = scan_words(texts)
    owner = np.repeat(np.arange(len(texts)), n_words)
    buckets, owners, run, last = [checksum % n_buckets], [owner], checksum, np.arange(len(checksum))
    space = np.uint32(crc32(b" "))
    for _ in range(1, longest_run):
        whole = last + 1 < len(checksum)
        whole[whole] = owner[last[whole]] == owner[last[whole] + 1]
        run, last = run[whole], last[whole] + 1
        run = join_checksums(run, np.broadcast_to(space, run.shape), np.ones(len(run), np.int64))
        run = join_checksums(run, checksum[last], length[last])
        buckets.append(run % n_buckets)
        owners.append(owner[last])
    return np.concatenate(buckets).astype(np.int64), np.concatenate(owners), n_words


def _portions(column: pa.Array) -> Iterator[list]:
    """Whole texts in portions of about ``SCAN_BYTES``."""
    size, texts = 0, []
    for value in column:
        texts.append(value.as_py())
        size += len(texts[-1] or "")
        if size > SCAN_BYTES:
            yield texts
            size, texts = 0, []
    yield texts


def hash_features(docs: DataFrame, longest_run: int = 1, n_buckets: int = BUCKETS, text: str = "text") -> DataFrame:
    """Replaces the text of each document by ``n_words`` and the ``buckets`` of its features."""
    ship_package(docs.sparkSession)
    others = [c for c in docs.columns if c not in (text, "n_words", "buckets")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in _portions(batch.column(text)):
                buckets, owner, n_words = feature_buckets(texts, longest_run, n_buckets)
                order = np.argsort(owner, kind="stable")
                ends = np.searchsorted(owner[order], np.arange(len(texts) + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, pa.array(buckets[order], pa.int32()))
                rest = (batch.column(c).slice(start, len(texts)) for c in others)
                yield pa.RecordBatch.from_arrays([*rest, pa.array(n_words, pa.int64()), lists], names=[*others, "n_words", "buckets"])
                start += len(texts)

    docs = docs.select(*others, F.col(text).cast("string").alias(text))
    added = (F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("buckets"))
    return docs.mapInArrow(scan, docs.select(*others, *added).schema)


def bucket_counts(hashed: DataFrame, n_buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all documents fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n_buckets, np.int64)
        for batch in batches:
            sums += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n_buckets)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], names=["bucket", "n"])

    out = np.zeros(n_buckets, np.int64)
    counted = hashed.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for r in counted.collect():  # one row per bucket at most
        out[r.bucket] = r.n
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more frequent each bucket is in the target, smoothed by one."""
    ratio = (target + 1) * float(documents.sum() + len(documents)) / ((documents + 1) * float(target.sum() + len(target)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(hashed: DataFrame, gains: np.ndarray) -> DataFrame:
    """Replaces ``buckets`` by ``n_features`` and ``weight``, the sum of their gains."""
    others = [c for c in hashed.columns if c not in ("buckets", "n_features", "weight")]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = batch.column("buckets")
            sums = np.r_[0, np.cumsum(gains[buckets.flatten().to_numpy()])]
            n = np.diff(buckets.offsets.to_numpy())
            ends = np.cumsum(n)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array(n, pa.int64()), pa.array(sums[ends] - sums[ends - n])],
                names=[*others, "n_features", "weight"])

    added = (F.lit(0).cast("long").alias(c) for c in ("n_features", "weight"))
    return hashed.select(*others, "buckets").mapInArrow(add, hashed.select(*others, *added).schema)


def rank_scores(scored: DataFrame, path: str, percent: int) -> DataFrame:
    """Adds ``rank`` to the highest ``percent`` of the rows that are ``eligible``; null to all others.

    Sorts across the cluster and writes the result in ``path``; then only the sizes of the sorted parts are needed.
    """
    spark = scored.sparkSession
    ordered = scored.orderBy(F.desc("eligible"), F.desc("score"), F.asc("doc_id"))
    ordered.select("*", F.monotonically_increasing_id().alias("place")).write.parquet(path)
    ordered = spark.read.parquet(path).withColumn("part", F.shiftright("place", 33).cast("int"))
    sizes = ordered.groupBy("part").agg(F.count("*").alias("n"), F.count_if("eligible").alias("eligible")).orderBy("part").collect()
    before, offsets = 0, []
    for r in sizes:
        offsets.append((r.part, before))
        before += r.n
    drawn = percent * sum(r.eligible for r in sizes) // 100
    starts = spark.createDataFrame(offsets, "part int, before long")
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit(2**33 - 1)) + 1
    return ordered.join(F.broadcast(starts), "part").withColumn("rank", F.when(F.col("eligible") & (rank <= drawn), rank))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest_run: int = 1, n_buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document; those drawn have a rank."""
    spark = docs.sparkSession
    base = work_path(spark, "target_resampling")
    hash_features(docs.select("doc_id", "text"), longest_run, n_buckets).write.parquet(f"{base}/hashed")
    hashed = spark.read.parquet(f"{base}/hashed")
    target_counts = bucket_counts(hash_features(target.select("text"), longest_run, n_buckets), n_buckets)
    gains = bucket_gains(bucket_counts(hashed, n_buckets), target_counts)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = weigh(hashed, gains).select(
        "doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"), (F.col("n_words") >= least_words).alias("eligible"))
    ranked = rank_scores(scored, f"{base}/ordered", percent)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draws the tenth of ``documents`` that is most like the texts of ``benchmark``."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
