"""Rule-based entity resolution of clients (and firms) named in House filings.

Each well-formed filing gives a client mention and a firm mention joined by an ``employs`` edge.
Mentions that share a key merge transitively; keys come from three rules, each with its own key
space: the exact profiled name, the cleaned name keys of every alias, and the full address
outside the Washington area. Components come from :mod:`lobbylens.operators.components`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.names import acronym_variants, name_key, split_aliases
from ..functions.text import graph_profile, nonblank
from ..sources.house_xml import client_address_part, parse_house_xml
from .components import components_from_keys

ADDRESS_PARTS = ("address", "city", "state", "zip", "country")
# Addresses in these states (or city 'DC') are shared by too many unrelated clients to merge on.
SHARED_ADDRESS_STATES = ("DC", "VA", "MD")
SHARED_ADDRESS_CITIES = ("DC",)
RULES = ("exact", "name", "address")


def well_formed_filings(house_files: DataFrame) -> DataFrame:
    """Parsed House filings that are well-formed XML, with ``file_id``, path columns and ``doc``."""
    return parse_house_xml(house_files).where("ok")


def build_mentions(filings: DataFrame) -> DataFrame:
    """One client and one firm mention per filing, with profiled text and the edge's House and Senate IDs."""
    d = F.col("doc")
    P = graph_profile
    common = [P(d["houseID"]).alias("house_id"), P(d["senateID"]).alias("senate_id")]
    client = filings.select(
        "file_id", F.lit("client").alias("kind"), P(d["clientName"]).alias("name"),
        *[P(client_address_part(d, t)).alias(n) for t, n in zip(
            ("clientAddress", "clientCity", "clientState", "clientZip", "clientCountry"), ADDRESS_PARTS)],
        P(d["clientGeneralDescription"]).alias("description"), *common,
    )
    firm = filings.select(
        "file_id", F.lit("firm").alias("kind"), P(d["organizationName"]).alias("name"),
        P(d["address1"]).alias("address"), P(d["city"]).alias("city"), P(d["state"]).alias("state"),
        P(d["zip"]).alias("zip"), P(d["country"]).alias("country"),
        F.lit(None).cast("string").alias("description"), *common,
    )
    return client.unionByName(firm)


def explode_aliases(filings: DataFrame, name_field: str = "clientName", item: str = "file_id") -> DataFrame:
    """``(file_id, position, alias)``: one row per alias of the named field."""
    return filings.select(item, F.posexplode(split_aliases(F.col("doc")[name_field])).alias("position", "alias"))


def explode_acronyms(aliases: DataFrame) -> DataFrame:
    """``(file_id, position, variant, name)``: long name and acronym when the bracket holds the initials."""
    return aliases.select(
        "file_id", "position", F.posexplode(acronym_variants(F.col("alias"))).alias("variant", "name")
    )


def build_name_keys(filings: DataFrame, name_field: str = "clientName") -> DataFrame:
    """``(file_id, key)``: distinct non-empty cleaned name keys of every alias.

    The rules run once per distinct name and are joined back, so a name spelled the same way in
    a million filings is split and cleaned once.
    """
    names = filings.select("file_id", F.col("doc")[name_field].alias("name"))
    # Names are small but slow to clean, so Spark must not gather them in a few tasks by their size.
    tasks = int(filings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spellings = names.select("name").distinct().repartition(tasks, "name").select("name", F.struct(F.col("name").alias(name_field)).alias("doc"))
    keys = F.array_distinct(F.collect_list(name_key(F.col("alias"))))
    keyed = explode_aliases(spellings, name_field, "name").groupBy("name").agg(keys.alias("keys"))
    return names.join(keyed.hint("merge"), "name").select("file_id", F.explode("keys").alias("key")).where(F.col("key") != "").distinct()


def _address_key(m: DataFrame) -> Column:
    parts = [F.col(p) for p in ADDRESS_PARTS]
    complete = F.lit(True)
    for p in parts:
        complete = complete & nonblank(p)
    shared = F.col("state").isin(*SHARED_ADDRESS_STATES) | F.col("city").isin(*SHARED_ADDRESS_CITIES)
    return F.when(complete & ~F.coalesce(shared, F.lit(False)), F.concat_ws("|", *parts))


def build_match_keys(filings: DataFrame, mentions: DataFrame | None = None, rules=RULES) -> DataFrame:
    """``(file_id, rule, key)`` blocking keys of the client mentions, duplicates removed."""
    if mentions is None:
        mentions = build_mentions(filings)
    clients = mentions.where(F.col("kind") == "client")
    parts = []
    if "exact" in rules:
        parts.append(clients.where(nonblank(F.col("name"))).select("file_id", F.lit("exact").alias("rule"), F.col("name").alias("key")))
    if "name" in rules:
        parts.append(build_name_keys(filings).select("file_id", F.lit("name").alias("rule"), "key"))
    if "address" in rules:
        parts.append(clients.select("file_id", F.lit("address").alias("rule"), _address_key(clients).alias("key")).where(F.col("key").isNotNull()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def merge_on_keys(items: DataFrame, keys: DataFrame, item: str = "file_id") -> DataFrame:
    """``(file_id, entity_id, size)``: components of items linked by shared ``(rule, key)`` pairs.

    Items without a key stay alone. ``entity_id`` is the smallest item id of the component.
    """
    comp = components_from_keys(keys.select(item, "rule", "key"), item, ["rule", "key"])
    assigned = (
        items.select(item).distinct()
        .join(comp.hint("merge"), item, "left")
        .select(item, F.coalesce("component", item).alias("entity_id"))
    )
    sizes = assigned.groupBy("entity_id").agg(F.count(F.lit(1)).alias("size"))
    return assigned.join(sizes.hint("merge"), "entity_id").select(item, "entity_id", "size")


def summarize_entities(assignment: DataFrame, mentions: DataFrame) -> DataFrame:
    """Per entity: most frequent name (ties: smallest), distinct names, filings and firms."""
    clients = mentions.where(F.col("kind") == "client").select("file_id", "name")
    firms = mentions.where(F.col("kind") == "firm").select("file_id", F.col("name").alias("firm"))
    m = assignment.select("file_id", "entity_id").join(clients, "file_id", "left").join(firms, "file_id", "left")
    name_counts = m.where(F.col("name").isNotNull()).groupBy("entity_id", "name").agg(F.count(F.lit(1)).alias("n"))
    top = name_counts.groupBy("entity_id").agg(
        F.min_by("name", F.struct(-F.col("n"), F.col("name"))).alias("name"),
        F.count(F.lit(1)).alias("n_variants"),
    )
    stats = m.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("n_filings"),
        F.count_distinct(F.when(nonblank(F.col("firm")), F.col("firm"))).alias("n_firms"),
    )
    return (
        stats.join(top, "entity_id", "left")
        .select(
            "entity_id", "name", F.coalesce("n_variants", F.lit(0)).cast("bigint").alias("n_variants"),
            F.col("n_filings").cast("bigint"), F.col("n_firms").cast("bigint"),
        )
    )


def entity_variants(assignment: DataFrame, mentions: DataFrame) -> DataFrame:
    """Per client entity: sorted distinct lower-cased name and address strings, and the first of them."""
    clients = mentions.where(F.col("kind") == "client")
    vals = clients.join(assignment.select("file_id", "entity_id"), "file_id").select(
        "entity_id", F.explode(F.array(*[F.lower(F.col(c)) for c in ("name", "address", "city", "country", "state", "zip")])).alias("v")
    )
    per = vals.where(F.col("v").isNotNull()).groupBy("entity_id").agg(F.array_sort(F.collect_set("v")).alias("variants"))
    ents = assignment.select("entity_id").distinct()
    out = ents.join(per, "entity_id", "left").select(
        "entity_id", F.coalesce("variants", F.array().cast("array<string>")).alias("variants")
    )
    return out.withColumn("first", F.get(F.col("variants"), 0))


def report_aliases(assignment: DataFrame, filings: DataFrame) -> DataFrame:
    """Class each entity by its distinct raw client names: unclaimed, unchanged, renamed or multiple."""
    raw = filings.select("file_id", F.col("doc.clientName").alias("raw"))
    m = assignment.select("file_id", "entity_id").join(raw, "file_id", "left")
    per = m.groupBy("entity_id").agg(
        F.array_sort(F.collect_set(F.when(nonblank(F.col("raw")), F.col("raw")))).alias("names")
    )
    n = F.size("names")
    return per.select(
        "entity_id",
        n.cast("int").alias("n_names"),
        F.when(n == 0, "unclaimed").when(n == 1, "unchanged").when(n == 2, "renamed").otherwise("multiple").alias("class"),
        F.when(n == 0, F.concat(F.lit("UNCLAIMED-"), F.col("entity_id").cast("string"))).otherwise(F.get(F.col("names"), 0)).alias("label"),
    )


def contract_graph(assignment: DataFrame, mentions: DataFrame, filings: DataFrame, entities: DataFrame) -> DataFrame:
    """Distinct firm-to-client-entity edges with the number of filings and their year span."""
    firms = mentions.where((F.col("kind") == "firm") & nonblank(F.col("name"))).select("file_id", F.col("name").alias("firm"))
    years = filings.select("file_id", "year")
    e = firms.join(assignment.select("file_id", "entity_id"), "file_id").join(years, "file_id")
    agg = e.groupBy("firm", "entity_id").agg(
        F.count(F.lit(1)).alias("weight"), F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )
    return agg.join(entities.select("entity_id", F.col("name").alias("client_name")), "entity_id", "left").select(
        "firm", "entity_id", "client_name", "weight", "first_year", "last_year"
    )


def audit_assignment(assignment: DataFrame, mentions: DataFrame) -> DataFrame:
    """Mentions assigned to no entity or to several, and assigned ids that are no mention."""
    clients = mentions.where(F.col("kind") == "client").select("file_id").distinct().withColumn("_m", F.lit(True))
    per = assignment.groupBy("file_id").agg(F.count_distinct("entity_id").alias("n_entities"))
    j = clients.join(per, "file_id", "full_outer")
    return j.select(
        "file_id",
        F.coalesce("n_entities", F.lit(0)).cast("bigint").alias("n_entities"),
        F.when(F.col("_m").isNull(), "unknown_mention")
        .when(F.coalesce("n_entities", F.lit(0)) == 0, "none")
        .when(F.col("n_entities") > 1, "several").alias("problem"),
    ).where(F.col("problem").isNotNull())
