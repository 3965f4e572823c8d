"""Shards of near-equal bytes by a k-d tree over document metadata.

The documents form one node at first. Each node is split by bytes, along the dimension in which it is
widest, until there are as many leaves as shards. Dimensions are measures that
follow from a text: its length, its bytes per character (which separates scripts and languages) and its
lines. Equal texts therefore lie at one point, and always share a shard; a digest of the text orders
points within a tie.

Texts whose copies weigh much are dealt to the shards first, and the tree spreads the others over the room
that is left. One that outweighs a shard therefore gets a shard of its own, and the other shards stay even.

The places to split at are found with distributed histograms: all nodes of a level are split together, by two narrow
aggregations whose results are bounded by nodes x ``BINS``. The rows hold no text by then, and a level is
assigned by an expression over a row's own columns and checkpointed.

A null text has size 1 and shares its point with the empty text. Repeated rows each get a slot.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from ..tables import read_table

BINS = 4096
DIMENSIONS = ("length", "density", "lines")
ROWS_PER_BUCKET = 20_000


def with_metadata(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replaces the text by its size, digests, and position (0 to 1) in each dimension."""
    t = F.coalesce(F.col(text), F.lit(""))
    size = F.octet_length(t).cast("long")
    position = {
        "length": F.log2(size + 1) / 40,
        "density": (size + 1) / (F.length(t) + 1) / 4,
        "lines": F.log2(F.length(t) - F.length(F.replace(t, F.lit("\n"))) + 1) / 40,
    }
    return docs.select(
        *(c for c in docs.columns if c != text), (size + 1).alias("size"), F.crc32(t.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(t), F.lit(BINS * BINS)).alias("tie"),
        *(F.least(F.floor(position[d] * BINS * 16), F.lit(BINS * 16 - 1)).cast("long").alias(d) for d in DIMENSIONS),
    )


def _cut(bins: list[tuple[int, int]], wanted: float) -> tuple[int, int, int]:
    """First bin that reaches the wanted weight: its number, the weight below it, and its own weight."""
    below = 0
    for number, weight in sorted(bins):
        if below + weight >= wanted:
            return number, below, weight
        below += weight
    number, weight = max(bins)
    return number, below - weight, weight


def _of(values: list, node: Column) -> Column:
    """The entry of a short list that belongs to a node."""
    return F.element_at(F.array(*map(F.lit, values)), node + 1)


def _along(dimensions: list[str], node: Column) -> Column:
    """The position of a row in its node's dimension."""
    return F.element_at(F.array(*DIMENSIONS), _of([DIMENSIONS.index(d) + 1 for d in dimensions], node))


def split_level(points: DataFrame, shares: list[float]) -> list[tuple[str, int, int]]:
    """For each node the dimension, the value and the tie digest below which its share of its bytes lies."""
    node, nodes = F.col("_node"), len(shares)
    extent = {r["_node"]: r for r in points.groupBy("_node").agg(
        F.sum("size").alias("weight"), *(F.percentile_approx(d, [0.05, 0.95], 200).alias(d) for d in DIMENSIONS)
    ).collect()}
    widest = [max(DIMENSIONS, key=lambda d, n=n: (extent[n][d][1] - extent[n][d][0], d)) if n in extent else DIMENSIONS[0] for n in range(nodes)]
    lower = {n: r.weight * shares[n] for n, r in extent.items()}

    def cuts(rows: DataFrame, value: Column, below: dict[int, int]) -> dict[int, tuple[int, int, int]]:
        found: dict[int, list[tuple[int, int]]] = {}
        for r in rows.groupBy("_node", value.alias("bin")).agg(F.sum("size").alias("weight")).collect():
            found.setdefault(r["_node"], []).append((r.bin, r.weight))
        return {n: _cut(bins, lower[n] - below.get(n, 0)) for n, bins in found.items()}

    at = lambda found: _of([found[n][0] if n in found else 0 for n in range(nodes)], node)
    value = _along(widest, node)
    first = cuts(points, F.floor(value / 16), {})
    # Within the bin at the cut: its 16 values, then the digests of texts with the value at the cut.
    points = points.where(F.floor(value / 16) == at(first))
    second = cuts(points, value, below := {n: c[1] for n, c in first.items()})
    points = points.where(value == at(second))
    below = {n: below[n] + c[1] for n, c in second.items()}
    third = cuts(points, F.floor(F.col("tie") / BINS), below)
    ties = {n: (number + (lower[n] - below[n] - under > weight / 2)) * BINS for n, (number, under, weight) in third.items()}
    return [(widest[n], second[n][0], ties[n]) if n in extent else (DIMENSIONS[0], 0, 0) for n in range(nodes)]


def deal_heavy(weights: list[int], shards: int) -> tuple[list[int], list[int]]:
    """A shard for each weight, given in falling order, always the lightest one so far; and the sums by shard."""
    loads = [(0, shard) for shard in range(shards)]
    places = []
    for weight in weights:
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + weight, shard))
        places.append(shard)
    return places, [load for load, _ in sorted(loads, key=lambda x: x[1])]


def room(loads: list[int], rest: int) -> list[float]:
    """How much of the rest each shard takes, so that the lightest shards become even."""
    level, below = 0.0, 0
    for n, load in enumerate(sorted(loads)):
        if n and level <= load:
            break
        below += load
        level = (rest + below) / (n + 1)
    return [max(0.0, level - load) for load in loads]


def place_heavy(points: DataFrame, shards: int, total: int) -> tuple[DataFrame, list[float]]:
    """Adds ``_fixed``, the shard of texts whose copies weigh over a tenth of a shard, and gives the room left in each.

    Such texts are few, at most ten for each shard.
    """
    key = ["text_crc32", "size", "tie"]
    heavy = points.groupBy(*key).agg(F.sum("size").alias("weight")).where(F.col("weight") > total / shards / 10).collect()
    heavy.sort(key=lambda r: (-r.weight, *r[:3]))
    places, loads = deal_heavy([r.weight for r in heavy], shards)
    fixed = points.sparkSession.createDataFrame(
        [(*r[:3], place) for r, place in zip(heavy, places, strict=True)], points.select(*key, F.lit(0).alias("_fixed")).schema
    )
    return points.join(F.broadcast(fixed), key, "left"), room(loads, total - sum(loads))


def shard_by_metadata(docs: DataFrame, target_bytes: int | None = None, shards: int | None = None) -> DataFrame:
    """Adds ``shard`` to rows of ``with_metadata``.

    Give the number of leaves, a power of two, or the bytes that a leaf may have.
    """
    total = docs.agg(F.sum("size")).first()[0] or 0
    if shards is None:
        shards = 1
        while total / shards > (target_bytes or total + 1):
            shards *= 2
    if shards & (shards - 1):
        raise ValueError("the number of shards must be a power of two")
    checkpoint_dir(docs.sparkSession)
    docs, free = place_heavy(docs, shards, total)
    docs = docs.withColumn("_node", F.lit(0)).checkpoint()
    level = 1
    while level < shards:
        leaves = shards // level
        parts = [free[n * leaves : (n + 1) * leaves] for n in range(level)]
        shares = [sum(part[: leaves // 2]) / (sum(part) or 1) for part in parts]
        dimensions, values, ties = zip(*split_level(docs.where(F.col("_fixed").isNull()), shares), strict=True)
        node = F.col("_node")
        value, limit = _along(list(dimensions), node), _of(list(values), node)
        above = (value > limit) | ((value == limit) & (F.col("tie") >= _of(list(ties), node)))
        docs = docs.withColumn("_node", 2 * node + above.cast("int")).checkpoint()
        level *= 2
    return docs.withColumn("shard", F.coalesce("_fixed", "_node")).drop("_fixed", "_node")


def with_slots(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``slot``, which numbers the rows of each shard from 0 without gaps.

    Rows are numbered within small hash buckets, and each bucket starts where the one before ends.
    """
    buckets = max(1, rows.count() // ROWS_PER_BUCKET)
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    sizes = rows.groupBy("shard", "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy("shard", "_bucket").orderBy(*order)) - 1
    return (
        rows.withColumn("_slot", inside).join(starts, ["shard", "_bucket"])
        .withColumn("slot", (F.col("_start") + F.col("_slot")).cast("long")).drop("_bucket", "_start", "_slot")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    checkpoint_dir(spark)
    points = with_metadata(read_table(spark, folder, "documents").select("doc_id", "text")).checkpoint()
    placed = with_slots(shard_by_metadata(points, shards=16), ["text_crc32", "doc_id", "size"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"), "slot", F.lit(None).cast("int").alias("grown_shard")
    )
