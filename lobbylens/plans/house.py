"""Jobs over the House bulk XML files: ingest, reading, name cleaning and issue codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import clean_text, graph_profile, learned_profile, strip_unicode_ws
from ..operators.lookups import issue_code_table
from ..session import work_path
from ..sources.house_xml import count_elements, issue_codes, parse_house_xml, read_leaves, root_leaves, root_name, stem_of
from ..sources.sinks import write_partitioned
from ..tables import read_table


def house_filings(spark: SparkSession, folder: str) -> DataFrame:
    """All House XML files, parsed; malformed files have ``ok`` false and a null ``doc``."""
    return parse_house_xml(read_table(spark, folder, "house_xml_files"))


def latest_per_stem(filings: DataFrame) -> DataFrame:
    """One well-formed filing per stem: the latest ``landed_at``, ties by greater ``file_id``.

    A hash aggregation with ``max_by``: the winner is picked map-side first, so a stem landed
    many times does not gather all its copies in one task.
    """
    ok = filings.where("ok")
    cols = [c for c in ok.columns if c != "stem"]
    return ok.groupBy("stem").agg(
        F.max_by(F.struct(*cols), F.struct("landed_at", "file_id")).alias("w")
    ).select("stem", "w.*")


def house_xml_ingest_records(filings: DataFrame) -> DataFrame:
    """Current filing per stem with its headline fields."""
    cur = latest_per_stem(filings)
    d = F.col("doc")
    return cur.select(
        "stem", "file_id", "form", "year", "period", "root_form",
        strip_unicode_ws(d["clientName"]).alias("client_name"),
        strip_unicode_ws(d["houseID"]).alias("house_id"),
        strip_unicode_ws(d["senateID"]).alias("senate_id"),
        strip_unicode_ws(d["organizationName"]).alias("organization_name"),
        (F.size(d["alis"]["ali_Code"]) + F.size(d["alis"]["ali_info"])).cast("int").alias("n_alis"),
        count_elements(F.col("xml"), "lobbyist").alias("n_lobbyists"),
        "doc",
    )


def house_xml_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the House XML files into one current nested filing per stem.

    Malformed files go to a quarantine table with their path and error; the current filings are
    written partitioned by form, year and period. Returns the written filings' headline columns.
    """
    filings = house_filings(spark, folder)
    out = work_path(spark, "house_xml_ingest")
    filings.where(~F.col("ok")).select(
        F.lit("house_parse").alias("stem_stage"), "path", "error"
    ).withColumnRenamed("stem_stage", "stage").write.mode("overwrite").parquet(f"{out}/quarantine")
    records = house_xml_ingest_records(filings)
    write_partitioned(records, f"{out}/filings", ["form", "year", "period"])
    written = spark.read.parquet(f"{out}/filings")
    return written.select(
        "stem", "file_id", "form", "root_form", "client_name", "house_id", "senate_id",
        "organization_name", "n_alis", "n_lobbyists",
    )


def read_element_xml(spark: SparkSession, folder: str) -> DataFrame:
    """Every House file as one row: well-formedness, root name, direct leaf children and issue codes."""
    files = read_table(spark, folder, "house_xml_files").select(
        "file_id", stem_of(F.col("path")).alias("stem"), root_name(F.col("xml")).alias("root"), "xml")
    ok = F.col("leaves").isNotNull()
    codes = F.filter("leaves", lambda x: x["path"].rlike("^alis/([^/]+|ali_info/issueAreaCode)$"))
    return read_leaves(files).select(
        "file_id", "stem", ok.alias("ok"), F.when(ok, F.col("root")).alias("root"), root_leaves(F.col("leaves")).alias("leaves"),
        F.transform(codes, lambda x: x["value"]).alias("alis"))


def revisions(files: DataFrame) -> DataFrame:
    """What each later copy of a file changed: values that occur a different number of times than in the copy before.

    Only files whose stem was landed more than once are parsed. Copies that aren't well-formed are passed over.
    """
    files = files.select("file_id", "landed_at", stem_of(F.col("path")).alias("stem"), "xml")
    repeated = files.groupBy("stem").count().where("count > 1").select("stem")
    copies = read_leaves(files.join(repeated, "stem", "left_semi")).where(F.col("leaves").isNotNull())
    path = work_path(files.sparkSession, "revisions")
    copies.write.parquet(path)
    copies = files.sparkSession.read.parquet(path)

    order = Window.partitionBy("stem").orderBy("landed_at", "file_id")
    chain = copies.select("stem", "file_id", F.lag("file_id").over(order).alias("previous_file_id"), F.lead("file_id").over(order).alias("next_file_id"))
    leaves = copies.select("file_id", F.explode("leaves").alias("leaf")).join(chain.select("file_id", "previous_file_id", "next_file_id"), "file_id")
    # A value counts after the change in its own copy, and before the change in the next one.
    sides = F.array(
        F.struct(F.when(F.col("previous_file_id").isNotNull(), F.col("file_id")).alias("file_id"), F.lit(0).alias("before"), F.lit(1).alias("after")),
        F.struct(F.col("next_file_id").alias("file_id"), F.lit(1).alias("before"), F.lit(0).alias("after")))
    counts = leaves.select("leaf", F.inline(sides)).where(F.col("file_id").isNotNull()).groupBy("file_id", "leaf.path", "leaf.value").agg(
        F.sum("before").cast("int").alias("n_before"), F.sum("after").cast("int").alias("n_after"))
    return counts.where("n_before != n_after").join(chain.drop("next_file_id"), "file_id").select(
        "file_id", "path", "value", "stem", "previous_file_id", "n_before", "n_after")


def filing_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Every value that a later copy of a House filing adds, drops or repeats differently."""
    return revisions(read_table(spark, folder, "house_xml_files"))


def normalize_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Client names under the rule-based (graph) and learned profiles."""
    f = house_filings(spark, folder).where("ok")
    raw = F.col("doc.clientName")
    return f.where(raw.isNotNull()).select(
        "file_id", raw.alias("raw"), graph_profile(raw).alias("graph"), learned_profile(raw).alias("learned")
    )


def clean_text_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Client and registrant names with outer white space, no-break and zero-width spaces removed."""
    f = house_filings(spark, folder).where("ok")
    rows = f.select(
        "file_id",
        F.explode(F.array(
            F.struct(F.lit("clientName").alias("field"), F.col("doc.clientName").alias("raw")),
            F.struct(F.lit("organizationName").alias("field"), F.col("doc.organizationName").alias("raw")),
        )).alias("e"),
    ).select("file_id", "e.field", "e.raw").where(F.col("raw").isNotNull())
    cleaned = clean_text(F.col("raw"))
    return rows.select("file_id", "field", "raw", cleaned.alias("cleaned"), (F.col("raw") != cleaned).alias("changed"))


def file_issue_codes(filings: DataFrame) -> DataFrame:
    """``(file_id, code)`` for every non-blank issue code occurrence of a well-formed filing."""
    return filings.where("ok").select("file_id", "year", "form", F.explode(issue_codes(F.col("doc"))).alias("code")).where(
        F.col("code") != ""
    )


def label_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Each issue code used in House filings with its description, whether it is known, and its use."""
    uses = file_issue_codes(house_filings(spark, folder))
    agg = uses.groupBy("code").agg(F.count(F.lit(1)).alias("n_uses"), F.count_distinct("file_id").alias("n_files"))
    codes = issue_code_table(spark)
    return agg.join(F.broadcast(codes), "code", "left").select(
        "code", "description", F.col("description").isNotNull().alias("known"), "n_uses", "n_files"
    )


def issue_code_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Filings per issue code, year and form (current copy per stem), and the share of that year's filings."""
    cur = latest_per_stem(house_filings(spark, folder))
    per_file = cur.select("file_id", "year", "form", F.array_distinct(F.filter(issue_codes(F.col("doc")), lambda c: c != "")).alias("codes"))
    totals = per_file.groupBy("year", "form").agg(F.count(F.lit(1)).alias("n_files"))
    counts = per_file.select("year", "form", F.explode("codes").alias("code")).groupBy("code", "year", "form").agg(
        F.count(F.lit(1)).alias("n_filings")
    )
    codes = issue_code_table(spark).select("code", F.lit(True).alias("known"))
    return (
        counts.join(totals, ["year", "form"])
        .join(F.broadcast(codes), "code", "left")
        .select(
            "code", "year", "form", "n_filings", F.coalesce("known", F.lit(False)).alias("known"),
            (F.col("n_filings") / F.col("n_files")).alias("share_of_year"),
        )
    )
