"""Exact top-k search by inner product, with a table of distances to pivots that rules candidates out.

Every vector is stored with its distances to a few pivots, and lies in the cell of its nearest one. By the
triangle inequality, each pivot gives a lower bound on the distance of a query and a candidate; the largest
of these bounds, with the two norms, limits their inner product from above. A query first searches the
block of candidates around it, which gives it k good scores. It then visits only cells that can still hold
a better one. Inside a block, candidates are taken in the order of their bounds, and the search stops when
no bound reaches the k-th score. Nothing is approximated: on vectors without any structure the bounds rule
out little, and the search compares all pairs of queries and candidates in blocks.

Components are made whole by ``floor(scale * x)``, so scores are exact integers; they must fit a long.
Vectors that are null or hold null, NaN or infinite components take no part, nor do rows without an id.
Shorter vectors count as zero in the places they lack. Rows with the id of a query are never its
candidates. A repeated query row is answered once, repeated candidate rows count each. An empty table
gives an empty result. Equal scores go to the smaller id.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ship_package, work_path
from ..tables import read_table

PIVOTS = 16
SAMPLE = 1024
BLOCK = 16_384
QUERY_CHUNK = 16_384
GROUP = 256
SLAB = 2048

TABLE = "id long, vector array<long>, is_query boolean, distances array<double>, cell int"
ANSWERS = "id long, vector array<long>, distances array<double>, cell int, scores array<long>, found array<long>"


def whole_vectors(rows: DataFrame, is_query: Column, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """``id, vector, is_query`` of the rows that take part, with whole components."""
    x = F.col(vector_column).cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return rows.where(F.col(id_column).isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(id_column).cast("long").alias("id"), F.transform(x, lambda c: F.floor(c * scale)).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"))


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of equal width from lists, filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def lists(values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())


def distances_to(pivots: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return np.stack([np.sqrt(((vectors - p) ** 2).sum(axis=1)) for p in pivots], axis=1)


def choose_pivots(sample: np.ndarray, n: int) -> np.ndarray:
    """The origin, and up to ``n`` vectors of the sample, each the farthest from those chosen before."""
    chosen = [0]
    near = distances_to(sample[:1], sample)[:, 0]
    while len(chosen) < n and near.max() > 0:
        chosen.append(int(near.argmax()))
        near = np.minimum(near, distances_to(sample[chosen[-1:]], sample)[:, 0])
    return np.vstack([np.zeros_like(sample[:1]), sample[chosen]])


def pivot_table(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Adds to each vector its ``distances`` to the pivots, and the ``cell`` of the nearest after the origin."""
    width = pivots.shape[1]

    def measure(batches):
        for batch in batches:
            found = distances_to(pivots, matrix(batch.column("vector"), width))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, lists(found), pa.array(found[:, 1:].argmin(axis=1), pa.int32())],
                names=[*batch.schema.names, "distances", "cell"])

    return vectors.mapInArrow(measure, TABLE)


def best_of_block(queries: dict, block: dict, known: tuple, k: int) -> tuple:
    """The best ``k`` candidates of each query among those known and those of the block.

    ``queries`` and ``block`` hold ``id``, ``vector`` and ``distances``. Candidates are arrays of query number,
    score, id, and whether they are new.
    """
    q, c = queries["vector"], block["vector"]
    # Products are exact in the smallest float type that holds them; very large ones need whole numbers.
    largest = max(np.abs(q).max(initial=0), np.abs(c).max(initial=0)) ** 2 * q.shape[1]
    kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
    norm_q, norm_c = (side["distances"][:, 0] ** 2 for side in (queries, block))
    q, c = q.astype(kind), c.astype(kind)
    best = []
    for start in range(0, len(q), GROUP):
        part = slice(start, start + GROUP)
        n = len(q[part])
        low = np.zeros((n, len(c)), np.float32)
        for mine, theirs in zip(queries["distances"][part].T.astype(np.float32), block["distances"].T.astype(np.float32)):
            np.maximum(low, np.abs(mine[:, None] - theirs), out=low)
        # A little is added for rounding, so that no candidate is lost by it.
        norms = norm_q[part, None] + norm_c
        upper = (norms * (1 + 1e-5) - low.astype(np.float64) ** 2) / 2 + 1
        order = np.argsort(-upper.max(axis=0), kind="stable")
        firsts = np.arange(0, len(order), SLAB)
        reach = np.maximum.reduceat(upper[:, order], firsts, axis=1)
        reach = np.maximum.accumulate(reach[:, ::-1], axis=1)[:, ::-1]

        mine = (known[0] >= start) & (known[0] < start + n)
        pool = (known[0][mine] - start, *(a[mine] for a in known[1:]))
        limit = _limits(pool, n, k)
        for at, bound in zip(firsts, reach.T):
            active = np.flatnonzero(bound >= limit)
            if not len(active):
                break
            columns = order[at : at + SLAB]
            product = q[part][active] @ c[columns].T
            hits = (product >= limit[active, None]) & (queries["id"][part][active, None] != block["id"][columns])
            crowded = np.flatnonzero(hits.sum(axis=1) > k)
            if len(crowded):
                values = np.where(hits[crowded], product[crowded].astype(np.float64), -np.inf)
                hits[crowded] &= product[crowded] >= np.partition(values, -k, axis=1)[:, -k, None]
            row, column = np.nonzero(hits)
            new = (active[row], product[row, column].astype(np.int64), block["id"][columns[column]], np.ones(len(row), bool))
            pool = _best(tuple(map(np.concatenate, zip(pool, new))), k)
            limit = _limits(pool, n, k)
        best.append((pool[0] + start, *pool[1:]))
    return tuple(map(np.concatenate, zip(*best))) if best else known


def _best(pool: tuple, k: int) -> tuple:
    """The first ``k`` candidates of each query, by falling score and rising id."""
    order = np.lexsort((pool[2], -pool[1], pool[0]))
    pool = tuple(a[order] for a in pool)
    starts = np.searchsorted(pool[0], pool[0])
    first = np.arange(len(order)) - starts < k
    return tuple(a[first] for a in pool)


def _limits(pool: tuple, n: int, k: int) -> np.ndarray:
    """The k-th score of each query, or minus infinity while it has fewer."""
    limit = np.full(n, np.inf)
    np.minimum.at(limit, pool[0], pool[1])
    limit[np.bincount(pool[0], minlength=n) < k] = -np.inf
    return limit


def _side(table: pa.Table, width: int, n_pivots: int) -> dict:
    return {"id": table["id"].to_numpy(), "vector": matrix(table["vector"], width), "distances": matrix(table["distances"], n_pivots)}


def _visit(queries: DataFrame, candidates: DataFrame, k: int, width: int, n_pivots: int) -> DataFrame:
    """Searches each query in the block it names; returns the queries with the better candidates found there."""

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        known = left["scores"].combine_chunks()
        rows = np.repeat(np.arange(left.num_rows), np.diff(known.offsets.to_numpy()))
        before = (rows, known.flatten().to_numpy(), left["found"].combine_chunks().flatten().to_numpy(), np.zeros(len(rows), bool))
        rows, scores, ids, new = best_of_block(_side(left, width, n_pivots), _side(right, width, n_pivots), before, k)
        offsets = np.searchsorted(rows[new], np.arange(left.num_rows + 1)).astype(np.int32)
        kept = left.select(["id", "vector", "distances", "cell"])
        for name, values in (("scores", scores), ("found", ids)):
            kept = kept.append_column(name, pa.ListArray.from_arrays(offsets, pa.array(values[new], pa.int64())))
        return kept

    keys = ("block", "chunk")
    return queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(search, ANSWERS)


def _reachable_cells(home: DataFrame, low: np.ndarray, high: np.ndarray, k: int) -> DataFrame:
    """Adds to each query the cells ``visit`` that may hold a candidate as good as its k-th so far."""
    n_cells, n_pivots = low.shape

    def reachable(batches):
        for batch in batches:
            mine, scores = matrix(batch.column("distances"), n_pivots), batch.column("scores")
            ends = scores.offsets.to_numpy()
            limit = np.full(batch.num_rows, -np.inf)
            full = np.diff(ends) >= k
            limit[full] = scores.values.to_numpy()[ends[1:][full] - 1]
            chosen = np.zeros((batch.num_rows, n_cells), bool)
            for cell in range(n_cells):
                gap = np.maximum(low[cell] - mine, mine - high[cell]).max(axis=1).clip(0)
                norm, longest = mine[:, 0], high[cell, 0]
                best = np.minimum((norm**2 + longest**2 - gap**2) / 2, norm * longest)
                chosen[:, cell] = best + 1e-5 * (norm**2 + longest**2) + 1 >= limit
            rows, cells = np.nonzero(chosen)
            offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
            visit = pa.ListArray.from_arrays(offsets, pa.array(cells, pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, visit], names=[*batch.schema.names, "visit"])

    return home.mapInArrow(reachable, f"{ANSWERS}, visit array<int>")


def top_k(
    rows: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding", scale: int = 64
) -> DataFrame:
    """The ``k`` rows with the highest inner products for each query row: ``query_id, rank, <id_column>, score``."""
    spark = rows.sparkSession
    ship_package(spark)
    base = work_path(spark, "pivot_search")
    vectors = whole_vectors(rows, is_query, id_column, vector_column, scale)
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    sample = [r.vector for r in vectors.orderBy(F.xxhash64("id"), "id", "vector").limit(SAMPLE).collect()] or [[]]
    pivots = choose_pivots(np.array([[*v, *[0] * (width - len(v))] for v in sample], float), PIVOTS)
    n = len(pivots)
    pivot_table(vectors, pivots).write.parquet(f"{base}/table")
    table = spark.read.parquet(f"{base}/table")

    ends = [f(F.col("distances")[i]).alias(f"{name}{i}") for i in range(n) for name, f in (("low", F.min), ("high", F.max))]
    cells = table.groupBy("cell").agg(F.count("*").alias("rows"), F.count_if("is_query").alias("queries"), *ends).collect()
    parts, low, high = [0] * (n - 1), np.zeros((n - 1, n)), np.zeros((n - 1, n))
    for r in cells:
        parts[r.cell] = ceil(r.rows / BLOCK)
        low[r.cell], high[r.cell] = ([r[f"{side}{i}"] for i in range(n)] for side in ("low", "high"))
    chunks = max(1, ceil(sum(r.queries for r in cells) / QUERY_CHUNK))

    def n_parts(cell: str) -> Column:
        return F.element_at(F.array(*map(F.lit, parts)), F.col(cell) + 1)

    own_block = F.struct("cell", F.pmod(F.xxhash64("id"), n_parts("cell")).alias("part"))
    blocks = table.select("id", "vector", "distances", own_block.alias("block"))

    # First the block that a query lies in itself, to get k good scores.
    nothing = F.array().cast("array<long>")
    home = table.where("is_query").drop("is_query").dropDuplicates(["id", "vector"]).withColumns(
        {"block": own_block, "chunk": F.lit(0), "scores": nothing, "found": nothing})
    _visit(home, blocks.withColumn("chunk", F.lit(0)), k, width, n).write.parquet(f"{base}/home")
    home = spark.read.parquet(f"{base}/home")

    # Then all other blocks of the cells whose bounds reach the k-th score.
    away = _reachable_cells(home, low, high, k).withColumn("to", F.explode("visit")).where(n_parts("to") > 0)
    away = away.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), n_parts("to").cast("long") - 1)))
    away = away.withColumn("block", F.struct(F.col("to").alias("cell"), "part")).where(F.col("block") != own_block)
    away = away.drop("visit", "to", "part").withColumn("chunk", F.pmod(F.xxhash64("id", "cell"), F.lit(chunks)).cast("int"))
    tiles = blocks.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    found = home.unionByName(_visit(away, tiles, k, width, n))

    hits = found.select("id", F.xxhash64("vector").alias("row"), F.explode(F.arrays_zip("scores", "found")).alias("hit"))
    order = Window.partitionBy("id", "row").orderBy(F.desc("hit.scores"), "hit.found")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.col("id").alias("query_id"), "rank", F.col("hit.found").alias(id_column), F.col("hit.scores").alias("score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of every embedding whose id is divisible by 20, among all others."""
    return top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
