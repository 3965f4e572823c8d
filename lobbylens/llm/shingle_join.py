"""Exact similarity join of texts by the Jaccard similarity of their word shingles.

Two texts link when their sets of five-word shingles have a similarity of at least 0.8. The join
returns links that connect all such texts, so its groups are exact. It doesn't list all similar pairs: one that
earlier links connect already is not compared. The steps are:

1. Equal sets are one class, and are joined once.
2. A set can only have a partner if four fifths of its shingles occur in other sets too. Shingles are
   dealt out by hash as compact arrays to find these; most texts of a corpus drop out here.
3. The others are indexed by their rarest shingles. Each index list is cut into blocks by set size, and a
   set skips the blocks that its position in the list rules out.
4. A long list has a few pivots, with which its sets are compared first. What these answers tell about a
   pair - connected already, or overlaps too small to reach the threshold together - is derived
   from them, and only the remaining pairs are compared.

Sets are known by a 64-bit digest of their shingles. Shorter texts than five words are one shingle. Null
and empty texts have an empty set and no links. Repeated rows belong to one class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import checkpoint_dir, ship_package
from ..tables import read_table

SHINGLE = 5
PERCENT = 80
SLICE_BYTES = 3_000_000
#: The members of longer index lists than this are first compared with so many pivots of the list.
LONG_LIST, PIVOTS = 16, 8
TOKENS_PER_PART = 1_500_000
#: Up to so many chosen texts or pairs (16 bytes each) are sent to all executors; more are joined by a shuffle.
BROADCAST_ROWS = 500_000
#: The second sets of all pairs are sent to all executors up to this size; larger ones are joined by a shuffle.
BROADCAST_BYTES = 32_000_000
MANY = np.int64(0)  # stands for an owner that is more than one set

_U = np.uint64
BASE, INVERSE = _U(0x9E3779B97F4A7C15), _U(pow(0x9E3779B97F4A7C15, -1, 2**64))
FACTORS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(30))) * FACTORS[0]
    x = (x ^ (x >> _U(27))) * FACTORS[1]
    return x ^ (x >> _U(31))


BYTE_VALUES = _mix(np.arange(1, 257, dtype=np.uint64))
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]  # A-Z count as a-z
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    if len(_POWERS[0]) < n:
        for i, base in enumerate((BASE, INVERSE)):
            _POWERS[i] = np.cumprod(np.append(_U(1), np.full(n, base)))
    return _POWERS


def shingle_sets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all texts in one array, sorted within a text; their number and a set digest per text."""
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join([*encoded, b""]), np.uint8)
    ends = np.cumsum([len(e) + 1 for e in encoded]) if encoded else np.zeros(0, np.int64)
    edge = np.diff(np.concatenate([[0], (~SPACE[data]).astype(np.int8), [0]]))
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    power, inverse = _powers(len(data) + 1)
    sums = np.append(_U(0), np.cumsum(BYTE_VALUES[data] * power[: len(data)]))
    word = _mix((sums[end] - sums[start]) * inverse[start])
    text = np.searchsorted(ends, start, "right")
    n_words = np.bincount(text, minlength=len(texts))
    first = np.cumsum(n_words) - n_words
    runs = max(0, len(word) - SHINGLE + 1)
    value = np.zeros(runs, np.uint64)
    for k in range(SHINGLE):
        value += word[k : k + runs] * FACTORS[k]
    whole = text[:runs] == text[SHINGLE - 1 :]
    values, owners = [value[whole]], [text[:runs][whole]]
    for n in range(1, SHINGLE):
        short = np.flatnonzero(n_words == n)
        value = np.full(len(short), n, np.uint64)
        for k in range(n):
            value += word[first[short] + k] * FACTORS[k]
        values.append(value)
        owners.append(short)
    value, owner = _mix(np.concatenate(values)), np.concatenate(owners)
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.append(True, (value[1:] != value[:-1]) | (owner[1:] != owner[:-1]))[: len(value)]
    value, owner = value[new], owner[new]
    sizes = np.bincount(owner, minlength=len(texts))
    total = np.append(_U(0), np.cumsum(_mix(value + FACTORS[4])))
    last = np.cumsum(sizes)
    digest = _mix(total[last] - total[last - sizes] + sizes.astype(np.uint64)).view(np.int64)
    return value, sizes, np.where(sizes > 0, digest, 0)


def _slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Parts of bounded text size; a single longer text is a part of its own."""
    import pyarrow.compute as pc

    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + SLICE_BYTES, "right")))
            yield batch.slice(at, end - at)
            at = end


def set_digests(docs: DataFrame) -> DataFrame:
    """Replaces ``text`` by ``set_key``, ``n_shingles`` and ``text_hash``."""
    ship_package(docs.sparkSession)
    others = [c for c in docs.columns if c not in ("text", "set_key", "n_shingles", "text_hash")]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, "text"):
            _, sizes, keys = shingle_sets(batch.column("text").to_pylist())
            columns = [*(batch.column(c) for c in (*others, "text_hash")), pa.array(keys), pa.array(sizes)]
            yield pa.RecordBatch.from_arrays(columns, names=[*others, "text_hash", "set_key", "n_shingles"])

    rows = docs.select(*others, F.xxhash64("text").alias("text_hash"), "text")
    zero = F.lit(0).cast("long")
    return rows.mapInArrow(digest, rows.select(*others, F.col("text_hash"), zero.alias("set_key"), zero.alias("n_shingles")).schema)


def partner_candidates(docs: DataFrame, parts: int) -> DataFrame:
    """Keys of sets of which at least ``PERCENT`` of the shingles may occur in other sets."""
    ship_package(docs.sparkSession)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, "text"):
            values, sizes, keys = shingle_sets(batch.column("text").to_pylist())
            once = np.zeros(len(keys), bool)
            once[np.unique(keys, return_index=True)[1]] = True
            once &= sizes > 0
            values, keys, sizes = values[np.repeat(once, sizes)], keys[once], sizes[once]
            owner = np.repeat(np.arange(len(keys)), sizes)
            order = np.argsort(values, kind="stable")
            same = np.append(False, values[order][1:] == values[order][:-1])[: len(values)]
            shared = same | np.append(same[1:], False)[: len(values)]
            known = np.bincount(owner[order][shared], minlength=len(keys))
            # A shingle that sets of this slice share is sent once; the others with their set.
            keep = order[~shared | (shared & ~same)]
            token, who = values[keep], np.where(shared[~shared | (shared & ~same)], MANY, keys[owner[keep]])
            part = (token >> _U(32)) % _U(parts)
            order = np.lexsort((who, part))
            part, token, who = part[order].astype(np.int32), token[order].astype(np.uint32), who[order]
            cuts = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else np.zeros(0, int)
            rows = []
            for a, b in zip(cuts.tolist(), np.append(cuts, len(part))[1:].tolist(), strict=True):
                runs = np.flatnonzero(np.append(True, who[a + 1 : b] != who[a : b - 1]))
                lengths = np.diff(np.append(runs, b - a)).astype(np.int32)
                rows.append((int(part[a]), who[a:b][runs].tobytes(), lengths.tobytes(), token[a:b].tobytes()))
            rows.append((int(keys[0] % parts) if len(keys) else 0, keys.tobytes(), np.column_stack([known, sizes]).astype(np.int32).tobytes(), None))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), pa.binary(), pa.binary(), pa.binary()), strict=True)],
                names=["part", "owners", "lengths", "tokens"],
            )

    def count(table: pa.Table) -> pa.Table:
        tokens, who, out = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)], []
        for row in table.to_pylist():
            owners, numbers = np.frombuffer(row["owners"], np.int64), np.frombuffer(row["lengths"], np.int32)
            if row["tokens"] is None:
                known, sizes = numbers.reshape(-1, 2).T
                out.append((owners, np.zeros(len(owners), np.int64), known, sizes))
            else:
                tokens.append(np.frombuffer(row["tokens"], np.uint32))
                who.append(np.repeat(owners, numbers))
        token, who = np.concatenate(tokens), np.concatenate(who)
        order = np.lexsort((who, token))
        token, who = token[order], who[order]
        new = np.append(True, (token[1:] != token[:-1]) | (who[1:] != who[:-1]))[: len(token)]
        token, who = token[new], who[new]
        same = np.append(False, token[1:] == token[:-1])[: len(token)]
        run = np.cumsum(~same) - 1
        alone = (np.bincount(run) == 1)[run] if len(run) else np.zeros(0, bool)
        owners, asked = np.unique(who[~alone & (who != MANY)], return_counts=True)
        out.append((owners, asked, np.zeros(len(owners), np.int64), np.zeros(len(owners), np.int64)))
        return pa.table(dict(zip(("set_key", "asked", "known", "size"), (pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*out, strict=True)), strict=True)))

    dealt = docs.select("text").mapInArrow(deal, "part int, owners binary, lengths binary, tokens binary")
    counted = dealt.groupBy("part").applyInArrow(count, "set_key long, asked long, known long, size long")
    # Slices that hold the same set know different shares of it; the largest share, and what was asked, cover it.
    sums = counted.groupBy("set_key").agg(F.sum("asked").alias("asked"), F.max("known").alias("known"), F.max("size").alias("size"))
    return sums.where(100 * (F.col("asked") + F.col("known")) >= PERCENT * F.col("size")).select("set_key")


def shingle_rows(docs: DataFrame) -> DataFrame:
    """``set_key``, ``n`` and ``tokens`` (all shingles) of each text that has words."""
    ship_package(docs.sparkSession)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, "text"):
            values, sizes, keys = shingle_sets(batch.column("text").to_pylist())
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values.view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(sizes), lists], names=["set_key", "n", "tokens"])

    return docs.select("text").mapInArrow(sets, "set_key long, n long, tokens array<long>").where("n > 0")


def _size_block(n: Column) -> Column:
    """Number of a block of set sizes; each is about a twentieth wider than the one before."""
    return F.floor(F.log(n) / F.log(F.lit(1.05))).cast("int")


def _required(n: Column, m: Column) -> Column:
    """The least overlap, times 180, at which sets of these sizes link is ``PERCENT`` times their sum."""
    return PERCENT * (n + m)


def compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Adds the sizes and the overlap of the sets ``a`` and ``b``. Moves the pairs to the sets where they are few."""
    side = lambda c: sets.select(F.col("set_key").alias(c), F.col("n").alias("n_" + c), F.col("tokens").alias("t_" + c))
    pairs = pairs.checkpoint()
    few = F.broadcast if pairs.count() <= BROADCAST_ROWS else lambda rows: rows
    second = side("b").join(few(pairs.select("b").distinct()), "b", "left_semi").checkpoint()
    if 8 * (second.agg(F.sum(F.size("t_b"))).first()[0] or 0) <= BROADCAST_BYTES:
        second = F.broadcast(second)
    both = side("a").join(few(pairs), "a").join(second, "b")
    return both.select("a", "b", "n_a", "n_b", F.size(F.array_intersect("t_a", "t_b")).cast("long").alias("overlap")).checkpoint()


def similar_sets(sets: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all sets with a similarity of ``PERCENT`` or more.

    ``sets`` has distinct ``set_key``, ``n`` and ``tokens``. A link that follows from links to a common
    pivot is left out.
    """
    checkpoint_dir(sets.sparkSession)
    sizes = sets.select("set_key", "n")
    tokens = sets.select("set_key", F.explode("tokens").alias("token"))
    frequent = tokens.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    # Shingles of one set only come first in the order, and can be left out.
    ordered = tokens.join(frequent.withColumn("df", F.col("df").cast("int")), "token").groupBy("set_key").agg(
        F.sort_array(F.collect_list(F.struct("df", "token"))).alias("t"), F.sum(F.log2("df")).alias("weight")
    )
    sets = ordered.join(sizes, "set_key").select("set_key", "n", F.col("t.token").alias("tokens"), (F.col("weight") / F.col("n")).alias("central")).where(100 * F.size("tokens") >= PERCENT * F.col("n")).checkpoint()

    least = F.ceil(F.col("n") * PERCENT / 100).cast("int")
    prefix = F.slice("tokens", 1, F.size("tokens") - least + 1)
    lists = sets.select("set_key", "n", "central", (F.col("n") - F.size("tokens")).alias("alone"), F.posexplode(prefix).alias("at", "token"))
    lists = lists.select("token", "set_key", "n", "central", (F.col("n") - F.col("alone") - F.col("at")).alias("left")).checkpoint()

    linked = 180 * F.col("overlap") >= _required(F.col("n_a"), F.col("n_b"))
    # Near copies of one text have most in common with the copy that has the fewest changes of its own. The pivots
    # are the sets with the most frequent shingles, one of each hash class, so that similar lists choose the same.
    in_class = lambda i: F.when(F.pmod(F.xxhash64("set_key"), F.lit(PIVOTS)) == i, F.struct("central", "set_key"))
    pivots = [F.max_by("set_key", in_class(i)) for i in range(PIVOTS)]
    long = lists.groupBy("token").agg(F.count("*").alias("members"), F.array(*pivots).alias("pivots")).where(F.col("members") > LONG_LIST)
    # Of the pivots of all its lists, a set is compared with those that most of them name.
    usual = [F.mode(F.col("pivots")[i], True) for i in range(PIVOTS)]
    asked = lists.join(long, "token").groupBy("set_key").agg(F.array_distinct(F.array(*usual)).alias("b"))
    asked = asked.select(F.col("set_key").alias("a"), F.explode("b").alias("b")).where("a != b")
    answers = compared(asked, sets)
    merged = connected_components(answers.where(linked), "a", "b").withColumnRenamed("node", "set_key")
    roots = sets.select("set_key").join(merged, "set_key", "left").select("set_key", F.coalesce("component", "set_key").alias("root")).checkpoint()
    # Each set keeps the answer of one pivot, to derive bounds for its other pairs from.
    derived = answers.groupBy("a").agg(F.min(F.struct("b", "overlap")).alias("answer")).select(
        F.col("a").alias("set_key"), F.col("answer.b").alias("pivot"), F.col("answer.overlap").alias("overlap")
    )
    groups = lists.join(roots, "set_key").groupBy("token", "root").agg(F.count("*").alias("c"))
    mains = groups.groupBy("token").agg(F.max_by("root", F.struct("c", "root")).alias("main"), F.count("*").alias("g")).where("g > 1").select("token", "main")
    known = lists.join(mains, "token").join(roots, "set_key").join(derived, "set_key", "left").checkpoint()

    # Of two sets that aren't connected yet, one is outside the main group of their list. It looks for the other
    # in those blocks of the list that its size and position leave open.
    smallest = F.ceil(F.col("n") * PERCENT / 100).cast("long")
    largest = F.floor(F.col("left") * 180 / PERCENT).cast("long") - F.col("n")
    probe = known.where((F.col("root") != F.col("main")) & (largest >= smallest))
    probe = probe.withColumn("block", F.explode(F.sequence(_size_block(smallest), _size_block(largest))))
    index = known.withColumn("block", _size_block(F.col("n")))
    p, q = probe.alias("p"), index.alias("q")
    c = F.col
    open_pair = (
        (c("p.token") == c("q.token")) & (c("p.block") == c("q.block")) & (c("p.root") != c("q.root"))
        & ((c("q.root") == c("q.main")) | (c("p.set_key") > c("q.set_key")))
        & (180 * F.least("p.left", "q.left") >= _required(c("p.n"), c("q.n")))
        & F.coalesce(
            (c("p.pivot") != c("q.pivot"))
            | (180 * (F.least("p.overlap", "q.overlap") + F.least(c("p.n") - c("p.overlap"), c("q.n") - c("q.overlap"))) >= _required(c("p.n"), c("q.n"))),
            F.lit(True),
        )
    )
    rest = p.join(q, open_pair).select(F.least("p.set_key", "q.set_key").alias("a"), F.greatest("p.set_key", "q.set_key").alias("b")).distinct()
    return answers.where(linked).select("a", "b").unionByName(compared(rest, sets).where(linked).select("a", "b"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Replaces ``text`` by ``n_shingles``, ``group_key`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links lead to. ``group_key`` names the same group where
    ids are missing; it is null for texts without words, which are in no group.
    """
    checkpoint_dir(docs.sparkSession)
    rows = set_digests(docs).checkpoint()
    total = rows.agg(F.sum("n_shingles")).first()[0] or 0
    partners = partner_candidates(docs, total // TOKENS_PER_PART + 8)
    classes = rows.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.min("text_hash").alias("text_hash"))
    chosen = classes.join(partners, "set_key", "left_semi").select("text_hash").checkpoint()
    if chosen.count() <= BROADCAST_ROWS:
        chosen = F.broadcast(chosen)
    texts = docs.select("text").join(chosen, F.xxhash64("text") == F.col("text_hash"), "left_semi")
    sets = shingle_rows(texts).dropDuplicates(["set_key"]).checkpoint()
    linked = connected_components(similar_sets(sets), "a", "b").withColumnRenamed("node", "set_key")
    classes = classes.join(linked, "set_key", "left").select("set_key", "first_id", F.coalesce("component", "set_key").alias("group_key")).checkpoint()
    smallest = classes.groupBy("group_key").agg(F.min("first_id").alias("linked_id"))
    ids = classes.select("set_key", "group_key").join(smallest, "group_key")
    others = [c for c in docs.columns if c not in ("text", "n_shingles", "group_key", "component_id")]
    return rows.join(ids, "set_key", "left").select(*others, "n_shingles", "group_key", F.coalesce("linked_id", "doc_id").alias("component_id"))


def one_per_group(docs: DataFrame) -> DataFrame:
    """Keeps the document with the smallest id of each group, and all documents without words."""
    groups = near_duplicate_groups(docs.select("doc_id", "text", F.xxhash64("text").alias("_hash")))
    chosen = groups.where("group_key IS NOT NULL").groupBy("group_key").agg(F.min(F.struct("doc_id", "_hash")).alias("one")).select(
        F.col("one.doc_id").alias("_id"), F.col("one._hash").alias("_hash")
    )
    same = F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_hash") == F.xxhash64("text"))
    wordless = ~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    kept = docs.where(~wordless).join(chosen, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.unionByName(docs.where(wordless))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the size of its shingle set and its group of near duplicates."""
    return near_duplicate_groups(read_table(spark, folder, "documents").select("doc_id", "text")).drop("group_key")
