"""Jobs over the landing zone as a whole: what landed, what is missing, what failed, what is late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import graph_profile, join_nonblank, nonblank, strip_unicode_ws
from ..session import work_path
from ..sources.house_xml import parse_house_xml
from ..tables import read_table
from . import senate as senate_jobs

# Senate bulk archives exist for these years, four quarters each.
SENATE_ARCHIVE_YEARS = (1999, 2015)

# Kinds of House bulk archive in the download catalog: (kind, form, period).
HOUSE_ARCHIVE_KINDS = (
    ("Registrations", "LD1", "ALL"),
    ("MidYear", "LD2", "Q2"),
    ("YearEnd", "LD2", "Q4"),
    ("1stQuarter", "LD2", "Q1"),
    ("2ndQuarter", "LD2", "Q2"),
    ("3rdQuarter", "LD2", "Q3"),
    ("4thQuarter", "LD2", "Q4"),
)
_CATALOG_LABEL = (
    r"^(\d{4}) (" + "|".join(k for k, _, _ in HOUSE_ARCHIVE_KINDS) + r") XML \( "
    r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) (AM|PM)\)$"
)

# The same results stated in SQL over the landing tables, for checking the jobs.
PAGE_FETCH_DEDUPE_SQL = """
with ranked as (
  select *, row_number() over (partition by document_id order by fetched_at desc, fetch_id desc) as rn
  from form_pages)
select r.document_id, r.fetch_id, r.fetched_at, s.n_fetches, s.html_changed
from ranked r join (
  select document_id, count(*) as n_fetches, count(distinct html) > 1 as html_changed
  from form_pages group by document_id) s using (document_id)
where r.rn = 1
"""

LATE_PAGE_REPORT_SQL = """
with ranked as (
  select *, row_number() over (partition by document_id order by fetched_at, fetch_id) as rn from form_pages),
firsts as (
  select year, period, epoch_us(fetched_at) - epoch_us(posted_at) as lag from ranked where rn = 1)
select year, period, count(*) as n_documents,
  count(*) filter (where lag > 90 * 86400000000) as n_late,
  cast(floor(max(lag) / 86400000000) as bigint) as max_lag_days,
  count(*) filter (where lag > 90 * 86400000000) / count(*) as late_share
from firsts group by year, period
"""

SELECT_UNPROCESSED_SQL = """
select path, arg_min(document_id, fetch_id) as document_id, min(fetch_id) as fetch_id, count(*) as n_fetches
from form_pages
where 'original/' || regexp_replace(path, '\\.html$', '.json') not in (select record_path from extracted_records)
group by path
"""

# Days after posting past which a fetched page counts as a late arrival.
LATE_AFTER_DAYS = 90
_MICROS_PER_DAY = 86_400 * 1_000_000


def _kind_lookup(kind: Column, pos: int) -> Column:
    expr = None
    for row in HOUSE_ARCHIVE_KINDS:
        expr = (F.when if expr is None else expr.when)(kind == row[0], F.lit(row[pos]))
    return expr


def parse_catalog(catalog: DataFrame) -> DataFrame:
    """Catalog labels parsed into year, kind, update time, form and period; nulls when a label does not match."""
    label = F.col("label")
    matched = F.coalesce(label.rlike(_CATALOG_LABEL), F.lit(False))

    def g(i: int) -> Column:
        return F.regexp_extract(label, _CATALOG_LABEL, i)

    hour12 = g(6).try_cast("int")
    hour = (hour12 % 12) + F.when(g(9) == "PM", 12).otherwise(0)
    updated = F.try_make_timestamp_ntz(g(5).try_cast("int"), g(3).try_cast("int"), g(4).try_cast("int"), hour, g(7).try_cast("int"), g(8).try_cast("int"))
    kind = g(2)
    return catalog.select(
        "option_id", "label", matched.alias("matched"),
        F.when(matched, g(1).try_cast("int")).alias("year"),
        F.when(matched, kind).alias("kind"),
        F.when(matched & (hour12 >= 1) & (hour12 <= 12), updated).alias("updated_at"),
        F.when(matched, _kind_lookup(kind, 1)).alias("form"),
        F.when(matched, _kind_lookup(kind, 2)).alias("period"),
    )


def catalog_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every House download-catalog label parsed into year, kind, update time, form and period."""
    return parse_catalog(read_table(spark, folder, "archive_catalog"))


def archive_download_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk archives still to fetch: the Senate year-by-quarter grid and House catalog entries not landed."""
    first, last = SENATE_ARCHIVE_YEARS
    grid = spark.range(first, last + 1).select(
        F.col("id").cast("int").alias("year"), F.explode(F.sequence(F.lit(1), F.lit(4))).alias("q")
    )
    landed_senate = read_table(spark, folder, "senate_archives").select("year", F.col("quarter")).distinct()
    senate = grid.withColumn("quarter", F.concat(F.lit("Q"), F.col("q").cast("string"))).join(
        landed_senate, ["year", "quarter"], "left_anti"
    ).select(
        F.lit("senate").alias("source"), "year", F.lit("LD2").alias("form"), F.col("quarter").alias("period"),
        F.format_string("sopr_xml/%d/Q%d/%d_%d.zip", "year", "q", "year", "q").alias("target_path"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"),
    )
    cat = parse_catalog(read_table(spark, folder, "archive_catalog")).where("matched")
    landed_house = read_table(spark, folder, "house_xml_files").select("form", "year", "period").distinct()
    house = cat.join(landed_house, ["form", "year", "period"], "left_anti").select(
        F.lit("house").alias("source"), "year", "form", "period",
        F.format_string("house_xml/%s/%d/%s/%d_%s_XML.zip", "form", "year", "period", "year", "kind").alias("target_path"),
        "updated_at",
    )
    return senate.unionByName(house)


def _segments(path: Column) -> Column:
    return F.split(path, "/")


def scan_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed raw file by source, form, year and period, flagged when an extraction run selects it."""
    paths = (
        read_table(spark, folder, "senate_archives").select("path")
        .unionByName(read_table(spark, folder, "house_xml_files").select("path"))
        .unionByName(read_table(spark, folder, "form_pages").select("path"))
        .distinct()
    )
    seg = _segments(F.col("path"))
    source = F.get(seg, 0)
    house = source == "house_xml"
    year_seg = F.when(house, F.get(seg, 2)).otherwise(F.get(seg, 1))
    period = F.when(house, F.get(seg, 3)).otherwise(F.get(seg, 2))
    ext = F.when(F.instr(F.col("path"), ".") > 0, F.substring_index(F.col("path"), ".", -1))
    form = (
        F.when(house, F.get(seg, 1))
        .when((source == "sopr_html") & (period == "REG"), F.lit("LD1"))
        .when((source == "sopr_html") & period.isin("Q1", "Q2", "Q3", "Q4"), F.lit("LD2"))
    )
    year = year_seg.try_cast("int")
    selected = (
        ((source == "sopr_html") & (ext == "html") & year.between(2008, 2019) & period.isin("REG", "Q1", "Q2", "Q3", "Q4"))
        | (house & (ext == "xml"))
        | ((source == "sopr_xml") & (ext == "zip"))
    )
    return paths.select(
        "path", source.alias("source"), ext.alias("ext"), year.alias("year"), period.alias("period"),
        form.alias("form"), F.coalesce(selected, F.lit(False)).alias("selected"),
    )


def outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Outcomes of the unpack and parse stages per status; failures are written to a quarantine table."""
    members = senate_jobs.senate_members(spark, folder)
    parsed = senate_jobs.senate_parsed_members(spark, folder)
    unpack = members.groupBy("archive_id", "path").agg(
        F.max(F.when(F.col("status") == "failure", 1).otherwise(0)).alias("failed"),
        F.max_by("error", F.col("status") == "failure").alias("error"),
    ).select(
        F.lit("senate_unpack").alias("stage"), "path",
        F.when(F.col("failed") == 1, "failure").otherwise("success").alias("status"), "error",
    )
    good_archives = unpack.where(F.col("status") == "success").select("path")
    parse = parsed.join(good_archives, "path", "left_semi").select(
        F.lit("senate_parse").alias("stage"), F.concat_ws("!", "path", "member").alias("path"),
        F.when(F.col("ok"), "success").otherwise("failure").alias("status"), "error",
    )
    house = parse_house_xml(read_table(spark, folder, "house_xml_files")).select(
        F.lit("house_parse").alias("stage"), "path",
        F.when(F.col("ok"), "success").otherwise("failure").alias("status"), "error",
    )
    outcomes = unpack.unionByName(parse).unionByName(house)
    outcomes.where(F.col("status") == "failure").select("stage", "path", "error").write.mode("append").parquet(
        work_path(spark, "outcome_summary") + "/quarantine"
    )
    return outcomes.groupBy("stage", "status").agg(F.count(F.lit(1)).alias("n"))


def page_fetch_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per form-page document: its latest fetch, fetch count and whether the content changed.

    The content changed if the smallest and largest digest of a document's html differ. Both are partial
    aggregates, so no document's fetches are gathered in one place and no page is shuffled.
    """
    pages = read_table(spark, folder, "form_pages")
    digest = F.sha2("html", 256)
    return pages.groupBy("document_id").agg(
        F.max_by(F.struct("fetch_id", "fetched_at"), F.struct("fetched_at", "fetch_id")).alias("latest"),
        F.count(F.lit(1)).alias("n_fetches"),
        (F.min(digest) != F.max(digest)).alias("html_changed"),
    ).select("document_id", "latest.fetch_id", "latest.fetched_at", "n_fetches", "html_changed")


def first_fetches(pages: DataFrame) -> DataFrame:
    """First fetch of each document (earliest ``fetched_at``, ties by smallest ``fetch_id``) and its fetch count."""
    cols = ["fetch_id", "form", "year", "period", "posted_at", "fetched_at"]
    return pages.groupBy("document_id").agg(
        F.min_by(F.struct(*cols), F.struct("fetched_at", "fetch_id")).alias("first"),
        F.count(F.lit(1)).alias("n_fetches"),
    ).select("document_id", "first.*", "n_fetches")


def late_page_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per year and period: documents, how many first landed over 90 days after posting, and the worst lag."""
    first = first_fetches(read_table(spark, folder, "form_pages").select(
        "document_id", "fetch_id", "form", "year", "period", "posted_at", "fetched_at"))
    lag = F.timestamp_diff("MICROSECOND", F.col("posted_at"), F.col("fetched_at"))
    per = first.select("year", "period", lag.alias("lag"))
    return per.groupBy("year", "period").agg(
        F.count(F.lit(1)).alias("n_documents"),
        F.count(F.when(F.col("lag") > LATE_AFTER_DAYS * _MICROS_PER_DAY, 1)).alias("n_late"),
        F.floor(F.max("lag") / F.lit(_MICROS_PER_DAY)).cast("bigint").alias("max_lag_days"),
    ).withColumn("late_share", F.col("n_late") / F.col("n_documents"))


def output_path_of_page(path: Column) -> Column:
    """Where the extractor writes a page's record: under ``original/``, with ``.json`` for ``.html``."""
    return F.concat(F.lit("original/"), F.regexp_replace(path, r"\.html$", ".json"))


def select_unprocessed(spark: SparkSession, folder: str, force: bool = False) -> DataFrame:
    """Landed form pages whose record is not yet extracted (every page when ``force``)."""
    pages = read_table(spark, folder, "form_pages")
    per_path = pages.groupBy("path").agg(
        F.min_by("document_id", "fetch_id").alias("document_id"),
        F.min("fetch_id").alias("fetch_id"),
        F.count(F.lit(1)).alias("n_fetches"),
    )
    if force:
        return per_path
    done = read_table(spark, folder, "extracted_records").select(F.col("record_path").alias("_out"))
    return per_path.join(done, output_path_of_page(F.col("path")) == F.col("_out"), "left_anti").select(
        "path", "document_id", "fetch_id", "n_fetches"
    )


def registrant_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Registrant IDs seen in both chambers' data, with the names each chamber uses and filing counts."""
    elements = senate_jobs.senate_filing_elements(spark, folder)
    senate = senate_jobs.current_filings(elements).select(
        F.col("records")["Registrant"]["RegistrantID"].alias("registrant_id"),
        F.col("records")["Registrant"]["RegistrantName"].alias("name"),
    ).where(F.col("registrant_id").isNotNull())
    s = senate.groupBy("registrant_id").agg(
        F.array_sort(F.collect_set(F.when(nonblank(F.col("name")), F.col("name")))).alias("senate_names"),
        F.count(F.lit(1)).alias("n_senate_filings"),
    )
    d = F.col("doc")
    house = parse_house_xml(read_table(spark, folder, "house_xml_files")).where("ok").select(
        strip_unicode_ws(F.substring_index(d["senateID"], "-", 1)).alias("registrant_id"),
        F.when(nonblank(graph_profile(d["organizationName"])), graph_profile(d["organizationName"]))
        .otherwise(join_nonblank([graph_profile(d["firstName"]), graph_profile(d["lastName"])], " ")).alias("name"),
    ).where(nonblank(F.col("registrant_id")))
    h = house.groupBy("registrant_id").agg(
        F.array_sort(F.collect_set(F.when(nonblank(F.col("name")), F.col("name")))).alias("house_names"),
        F.count(F.lit(1)).alias("n_house_files"),
    )
    return s.join(h, "registrant_id").select("registrant_id", "senate_names", "house_names", "n_senate_filings", "n_house_files")
