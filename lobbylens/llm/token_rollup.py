"""Token totals by source, language and tokenizer version, kept up to date from changes.

A batch of changes holds documents that were inserted, deleted, or counted anew. Each change is a signed
amount: an insert adds its tokens, a delete takes them away, and a revision does both. A batch is summed
per key and committed once: a batch id that is already there is not applied again, so a failed, repeated or
concurrent run can't count twice. Totals are the sum over all committed batches, and never need the documents.

A change is a row ``(change, source, lang, tokenizer, n_tokens, old_source, old_lang, old_tokenizer,
old_n_tokens)`` with ``change`` one of insert, delete and revise; the ``old_`` columns count for deletes
and revisions. Null keys are keys of their own; null counts are 0. Null and empty texts have 0 tokens.
Very long texts are counted whole. Before the first commit, and after empty batches, there are no totals.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package, work_path
from ..sources.batches import BatchTable
from ..tables import read_table

KEYS = ("source", "lang", "tokenizer")
AMOUNTS = ("n_docs", "n_tokens")
RANK_FILE = "byte_bpe_50k.tiktoken"
NEWER_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOTALS = "source string, lang string, tokenizer string, n_docs long, n_tokens long"
#: How byte-level BPE vocabularies of this kind cut a text into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space that are too long for the pattern's look-ahead.
LONG_SPACE = re.compile(r"([^\S\x1c-\x1f]{5000,})")


def signed_deltas(changes: DataFrame) -> DataFrame:
    """Changes as amounts to add, summed by key."""
    new = F.struct(*KEYS, F.lit(1).cast("long").alias("n_docs"), F.coalesce(F.col("n_tokens").cast("long"), F.lit(0)).alias("n_tokens"))
    old = F.struct(
        *(F.col("old_" + k).alias(k) for k in KEYS), F.lit(-1).cast("long").alias("n_docs"),
        (-F.coalesce(F.col("old_n_tokens").cast("long"), F.lit(0))).alias("n_tokens"),
    )
    parts = F.when(F.col("change") == "insert", F.array(new)).when(F.col("change") == "delete", F.array(old)).when(
        F.col("change") == "revise", F.array(old, new)
    ).otherwise(F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce("change", F.lit("null")))))
    return changes.select(F.explode(parts).alias("d")).select("d.*").groupBy(*KEYS).agg(*(F.sum(a).alias(a) for a in AMOUNTS))


class TokenRollup:
    """Committed batches of signed totals below one folder on shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self.batches = BatchTable(spark, path)

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Applies a batch once; false if it was there already."""
        return self.batches.commit(batch, signed_deltas(changes))

    def totals(self) -> DataFrame:
        """Current totals of keys that still have documents or tokens."""
        sums = self.batches.read(TOTALS).groupBy(*KEYS).agg(*(F.sum(a).alias(a) for a in AMOUNTS))
        return sums.where("n_docs != 0 OR n_tokens != 0")


def token_number(encoding, text: str | None) -> int:
    """Number of tokens of a text. Long white space is cut as the word pattern cuts it: its last character stays with what follows."""
    if not text:
        return 0
    total, kept = 0, ""
    parts = LONG_SPACE.split(text) if len(text) >= 5000 else [text]
    for i, part in enumerate(parts):
        if i % 2 == 0:
            total += len(encoding.encode_ordinary(kept + part))
        else:
            part, kept = (part[:-1], part[-1]) if parts[i + 1] else (part, "")
            total += len(encoding._encode_single_piece(part))
    return total


def load_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def count_tokens(docs: DataFrame, rank_paths: dict[str, str]) -> DataFrame:
    """Replaces ``text`` by one column for each of ``rank_paths``: the number of tokens of the whole text by that vocabulary."""
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast({name: load_ranks(path) for name, path in rank_paths.items()})
    others = [c for c in docs.columns if c != "text" and c not in rank_paths]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encodings = [tiktoken.Encoding(n, pat_str=WORD_PATTERN, mergeable_ranks=r, special_tokens={}) for n, r in sent.value.items()]
        for batch in batches:
            counts = zip(*([token_number(e, t) for e in encodings] for t in (x.as_py() for x in batch.column("text"))), strict=True)
            counts = [pa.array(c, pa.int64()) for c in counts] or [pa.array([], pa.int64())] * len(encodings)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), *counts], names=[*others, *sent.value])

    docs = docs.select(*others, "text")
    return docs.mapInArrow(count, docs.select(*others, *(F.lit(None).cast("long").alias(n) for n in rank_paths)).schema)


def change_rows(docs: DataFrame, change: str, new: tuple[str, str] | None, old: tuple[str, str] | None) -> DataFrame:
    """One change for each document; ``new`` and ``old`` give the tokenizer and the column with its count."""
    nothing = F.lit(None).cast("string")
    side = lambda of, prefix: [
        *(F.col(k).alias(prefix + k) if of else nothing.alias(prefix + k) for k in ("source", "lang")),
        (F.lit(of[0]) if of else nothing).alias(prefix + "tokenizer"), (F.col(of[1]) if of else nothing).alias(prefix + "n_tokens"),
    ]
    return docs.select(F.lit(change).alias("change"), *side(new, ""), *side(old, "old_"))


def corpus_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of a corpus that moved to a newer tokenizer and then gave up its documents without a token.

    Each step is one batch over all documents: inserts with counts of the first tokenizer, revisions to the second, and
    deletes. The revisions are committed twice, as after a lost reply, and count once.
    """
    paths = {c: os.path.join(os.environ["TOKENIZER_DIR"], f) for c, f in (("first", RANK_FILE), ("second", NEWER_RANK_FILE))}
    counted = count_tokens(read_table(spark, folder, "documents").select("source", "lang", "text"), paths)
    path = work_path(spark, "token_counts")
    counted.write.parquet(f"{path}/counted")
    counted = spark.read.parquet(f"{path}/counted")
    rollup, first, second = TokenRollup(spark, f"{path}/rollup"), (RANK_FILE, "first"), (NEWER_RANK_FILE, "second")
    rollup.commit("load", change_rows(counted, "insert", first, None))
    for _ in range(2):
        rollup.commit("newer tokenizer", change_rows(counted, "revise", second, first))
    rollup.commit("without tokens", change_rows(counted.where("second = 0"), "delete", None, second))
    return rollup.totals()
