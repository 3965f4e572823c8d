"""Rule-based client resolution jobs over the House filings, and the reports built on it."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from ..functions.text import graph_profile, nonblank
from ..operators import resolve as R
from ..operators.components import components_from_keys, oversized_keys
from ..session import checkpoint_dir, checkpoint_large, work_path
from ..sources.house_xml import issue_codes
from .house import house_filings

# Keys shared by more mentions than this are reported for review (they still merge).
HOT_KEY_CAP = 1000


@dataclass
class Resolution:
    filings: DataFrame
    mentions: DataFrame
    keys: DataFrame
    assignment: DataFrame
    entities: DataFrame


# What resolution and its reports read of a filing, besides its issue codes.
FILING_FIELDS = (
    "clientName", "clientAddress", "clientCity", "clientState", "clientZip", "clientCountry", "clientGeneralDescription", "updates",
    "organizationName", "printedName", "address1", "city", "state", "zip", "country", "houseID", "senateID",
)


def _compact_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed filings with the fields used here, checkpointed once so later steps do not parse the XML again."""
    checkpoint_dir(spark)
    d = F.col("doc")
    codes = F.struct(d["alis"]["ali_Code"].alias("ali_Code"), F.transform(
        d["alis"]["ali_info"], lambda a: F.struct(a["issueAreaCode"].alias("issueAreaCode"))).alias("ali_info"))
    doc = F.struct(*(d[f].alias(f) for f in FILING_FIELDS), codes.alias("alis"))
    return checkpoint_large(house_filings(spark, folder).where("ok").select("file_id", "year", "landed_at", doc.alias("doc")))


def resolve_clients(spark: SparkSession, folder: str, rules=R.RULES) -> Resolution:
    """Mentions, keys, the mention-to-entity assignment and per-entity summaries."""
    filings = _compact_filings(spark, folder)
    mentions = checkpoint_large(R.build_mentions(filings))
    keys = checkpoint_large(R.build_match_keys(filings, mentions, rules))
    clients = mentions.where(F.col("kind") == "client").select("file_id")
    assignment = checkpoint_large(R.merge_on_keys(clients, keys))
    entities = R.summarize_entities(assignment, mentions)
    return Resolution(filings, mentions, keys, assignment, entities)


def build_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Client and firm mention per House filing, with the House and Senate IDs of the edge."""
    return R.build_mentions(house_filings(spark, folder).where("ok"))


def explode_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """One row per alias of each client name ('X fka Y', 'X dba Y', ...)."""
    return R.explode_aliases(house_filings(spark, folder).where("ok"))


def explode_acronyms(spark: SparkSession, folder: str) -> DataFrame:
    """Long name and acronym for aliases ending in a bracketed acronym of their initials."""
    return R.explode_acronyms(R.explode_aliases(house_filings(spark, folder).where("ok")))


def build_name_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned name keys of each client mention."""
    return R.build_name_keys(_compact_filings(spark, folder))


def build_match_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Blocking keys of each client mention under the exact, name and address rules."""
    return R.build_match_keys(_compact_filings(spark, folder))


def merge_on_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Components of client mentions linked by shared keys; keys over the size cap are reported."""
    filings = _compact_filings(spark, folder)
    keys = checkpoint_large(R.build_match_keys(filings))
    oversized_keys(keys, "file_id", ["rule", "key"], HOT_KEY_CAP).write.mode("overwrite").parquet(
        work_path(spark, "merge_on_keys") + "/oversized_keys"
    )
    return R.merge_on_keys(filings.select("file_id"), keys)


def client_entity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Real clients behind the spellings in the filings, with their filing and firm counts.

    Persists the mention-to-entity assignment and the per-entity variant lists.
    """
    res = resolve_clients(spark, folder)
    out = work_path(spark, "client_entity_resolution")
    res.assignment.write.mode("overwrite").parquet(f"{out}/assignment")
    variants = R.entity_variants(res.assignment, res.mentions)
    variants.orderBy("first", "entity_id").select(
        F.concat_ws("\t", F.col("entity_id").cast("string"), F.array_join("variants", ", ")).alias("value")
    ).write.mode("overwrite").text(f"{out}/variants")
    return res.entities


def list_entity_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Per client entity its sorted distinct lower-cased name and address strings, ordered by the first."""
    res = resolve_clients(spark, folder)
    return R.entity_variants(res.assignment, res.mentions).orderBy(F.col("first").asc_nulls_first(), "entity_id")


def report_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Each client entity classed by its raw spellings."""
    res = resolve_clients(spark, folder)
    return R.report_aliases(res.assignment, res.filings)


def contract_graph(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct firm-to-client network with edge weights and year spans."""
    res = resolve_clients(spark, folder)
    return R.contract_graph(res.assignment, res.mentions, res.filings, res.entities)


def audit_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions assigned to no entity or several; empty for a sound assignment."""
    res = resolve_clients(spark, folder)
    return R.audit_assignment(res.assignment, res.mentions)


def merge_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Entities per mention type after each cumulative merge pass, and the change per pass."""
    filings = _compact_filings(spark, folder)
    mentions = checkpoint_large(R.build_mentions(filings))
    keys = checkpoint_large(R.build_match_keys(filings, mentions))
    clients = mentions.where(F.col("kind") == "client").select("file_id")
    n_clients = clients.count()
    n_firms = mentions.where(F.col("kind") == "firm").count()
    rows = [(0, "none", "client", n_clients), (0, "none", "firm", n_firms)]
    for i, rule in enumerate(R.RULES, start=1):
        used = keys.where(F.col("rule").isin(*R.RULES[:i]))
        comp = components_from_keys(used, "file_id", ["rule", "key"])
        merged = comp.count() - comp.select("component").distinct().count()
        rows += [(i, rule, "client", n_clients - merged), (i, rule, "firm", n_firms)]
    df = spark.createDataFrame(rows, "pass int, rule string, type string, n_entities bigint")
    w = Window.partitionBy("type").orderBy("pass")
    return df.withColumn("change", F.col("n_entities") - F.lag("n_entities").over(w))


def resolve_firms(spark: SparkSession, folder: str) -> DataFrame:
    """Firms behind the firm mentions, merged on cleaned keys of organization and printed names."""
    filings = _compact_filings(spark, folder)
    org = R.build_name_keys(filings, "organizationName").select("file_id", F.lit("organization").alias("rule"), "key")
    printed = R.build_name_keys(filings, "printedName").select("file_id", F.lit("printed").alias("rule"), "key")
    a = R.merge_on_keys(filings.select("file_id"), org.unionByName(printed))
    return a.select("file_id", F.col("entity_id").alias("firm_id"), "size")


def entity_issue_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Issue codes each resolved client lobbies on, with filing counts, shares and ranks."""
    res = resolve_clients(spark, folder)
    codes = res.filings.select("file_id", F.explode(F.array_distinct(F.filter(issue_codes(F.col("doc")), lambda c: c != ""))).alias("code"))
    a = res.assignment.select("file_id", "entity_id", "size")
    per = codes.join(a, "file_id").groupBy("entity_id", "code").agg(F.count(F.lit(1)).alias("n_filings"), F.first("size").alias("size"))
    w = Window.partitionBy("entity_id").orderBy(F.col("n_filings").desc())
    return per.select(
        "entity_id", "code", "n_filings", (F.col("n_filings") / F.col("size")).alias("share"),
        F.dense_rank().over(w).cast("int").alias("rank"),
    )


def firm_client_counts_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per firm and year: filings, and a HyperLogLog estimate of distinct clients (1% relative error)."""
    f = house_filings(spark, folder).where("ok")
    t = f.select(graph_profile(F.col("doc.organizationName")).alias("firm"), graph_profile(F.col("doc.clientName")).alias("client"), "year")
    t = t.where(nonblank(F.col("firm")) & nonblank(F.col("client")))
    return t.groupBy("firm", "year").agg(
        F.count(F.lit(1)).alias("n_filings"), F.approx_count_distinct("client", 0.01).alias("approx_clients")
    )


def _graph_tables(res: Resolution, snapshot) -> tuple[DataFrame, DataFrame]:
    clients = res.mentions.where(F.col("kind") == "client").select("file_id", "name")
    firms = res.mentions.where(F.col("kind") == "firm").select("file_id", "name", "address", "city", "state", "zip", "country")
    members = res.assignment.select("file_id", "entity_id").join(clients, "file_id", "left")
    client_nodes = members.groupBy("entity_id").agg(
        F.array_join(F.array_sort(F.collect_set("name")), ", ").alias("names"),
        F.count(F.lit(1)).alias("n_edges"),
    ).select(F.col("entity_id").alias("node_id"), F.lit("client").alias("kind"), "names", "n_edges")
    firm_nodes = firms.select(
        (-F.col("file_id")).alias("node_id"), F.lit("firm").alias("kind"), F.coalesce("name", F.lit("")).alias("names"),
        F.lit(1).cast("bigint").alias("n_edges"),
    )
    nodes = client_nodes.unionByName(firm_nodes).withColumn("snapshot", F.lit(snapshot).cast("timestamp_ntz"))
    edges = res.assignment.select(
        (-F.col("file_id")).alias("source"), F.col("entity_id").alias("target"), F.lit("employs").alias("label")
    ).withColumn("snapshot", F.lit(snapshot).cast("timestamp_ntz"))
    return nodes, edges


def snapshot_time(filings: DataFrame):
    """Snapshot time of a graph: the latest landing time among its filings."""
    return filings.agg(F.max("landed_at")).first()[0] or _dt.datetime(1970, 1, 1)


def export_entity_graph(spark: SparkSession, folder: str, snapshot=None, path: str | None = None) -> DataFrame:
    """Save a stamped snapshot of the client graph as node and edge tables and as a graph document.

    Tables are written partitioned by snapshot. Returns the client node rows.
    """
    res = resolve_clients(spark, folder)
    snapshot = snapshot or snapshot_time(res.filings)
    nodes, edges = _graph_tables(res, snapshot)
    path = path or work_path(spark, "entity_graph")
    nodes.write.mode("append").partitionBy("snapshot").parquet(f"{path}/nodes")
    edges.write.mode("append").partitionBy("snapshot").parquet(f"{path}/edges")
    write_graph_document(nodes, edges, f"{path}/graph")
    return nodes.where(F.col("kind") == "client")


def write_graph_document(nodes: DataFrame, edges: DataFrame, path: str) -> None:
    """Write the graph as XML documents of ``key``, ``node`` and ``edge`` elements (GraphML layout)."""
    spark = nodes.sparkSession
    keys = spark.createDataFrame(
        [("kind", "node", "kind", "string"), ("names", "node", "names", "string"), ("label", "edge", "label", "string")],
        "_id string, _for string, `_attr.name` string, `_attr.type` string",
    )
    keys.write.mode("overwrite").format("xml").option("rootTag", "graphml").option("rowTag", "key").save(f"{path}/keys")
    nodes.select(
        F.col("node_id").cast("string").alias("_id"),
        F.array(
            F.struct(F.lit("kind").alias("_key"), F.col("kind").alias("_VALUE")),
            F.struct(F.lit("names").alias("_key"), F.col("names").alias("_VALUE")),
        ).alias("data"),
    ).write.mode("overwrite").format("xml").option("rootTag", "graph").option("rowTag", "node").save(f"{path}/nodes")
    edges.select(
        F.col("source").cast("string").alias("_source"), F.col("target").cast("string").alias("_target"),
        F.array(F.struct(F.lit("label").alias("_key"), F.col("label").alias("_VALUE"))).alias("data"),
    ).write.mode("overwrite").format("xml").option("rootTag", "graph").option("rowTag", "edge").save(f"{path}/edges")


def read_graph_document(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read a graph document back into typed ``(node_id, kind, names)`` and ``(source, target, label)`` tables."""
    data_t = "array<struct<_key:string,_VALUE:string>>"
    nodes = spark.read.format("xml").option("rowTag", "node").option("ignoreSurroundingSpaces", "false").schema(
        f"_id string, data {data_t}").load(f"{path}/nodes")
    edges = spark.read.format("xml").option("rowTag", "edge").option("ignoreSurroundingSpaces", "false").schema(
        f"_source string, _target string, data {data_t}").load(f"{path}/edges")
    nm = F.map_from_entries(F.transform("data", lambda d: F.struct(d["_key"], F.coalesce(d["_VALUE"], F.lit("")))))
    nodes = nodes.select(
        F.col("_id").cast("bigint").alias("node_id"), nm["kind"].alias("kind"), nm["names"].alias("names")
    )
    edges = edges.select(
        F.col("_source").cast("bigint").alias("source"), F.col("_target").cast("bigint").alias("target"), nm["label"].alias("label")
    )
    return nodes, edges


def import_entity_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Export the client graph, read the snapshot back and count each node's edges in the document."""
    path = work_path(spark, "entity_graph")
    export_entity_graph(spark, folder, path=path)
    nodes, edges = read_graph_document(spark, f"{path}/graph")
    ends = edges.select(F.col("source").alias("node_id")).unionByName(edges.select(F.col("target").alias("node_id")))
    deg = ends.groupBy("node_id").agg(F.count(F.lit(1)).alias("n_edges"))
    out = nodes.join(deg, "node_id", "left").select(
        "node_id", "kind", "names", F.coalesce("n_edges", F.lit(0)).cast("bigint").alias("n_edges")
    )
    return out.where(F.col("kind") == "client")
