"""Jobs over landed form pages: shredding, LD-1 and LD-2 extraction, and the incremental extract run."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.contracts import LD2_SHAPE
from ..operators.forms import extract_records
from ..session import checkpoint_dir, checkpoint_large, work_path
from ..sources.filing_json import LD1_SCHEMA
from ..sources.html_pages import shred_pages as shred
from ..sources.sinks import write_partitioned
from ..streaming.ingest import write_batch
from ..tables import read_table
from .landing import output_path_of_page, select_unprocessed

# The last section of each form: a page without it was cut off in transfer.
LAST_SECTION = {"LD1": "signature", "LD2": "registration_update"}


def current_pages(pages: DataFrame) -> DataFrame:
    """The latest fetch of each document (ties by greater fetch_id).

    Spark would sort large tables to join them, and hold many whole pages in a task's memory for it. So the ids are hashed.
    """
    latest = pages.groupBy("document_id").agg(F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id"))
    return pages.join(latest.hint("shuffle_hash"), ["document_id", "fetch_id"], "left_semi")


def shred_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Element rows of every landed form page and listing page, each page parsed once."""
    checkpoint_dir(spark)
    forms = shred(read_table(spark, folder, "form_pages").select("fetch_id", "html"), "fetch_id").withColumn(
        "source", F.lit("form_pages"))
    listings = shred(read_table(spark, folder, "listing_pages").select("listing_id", "html"), "listing_id").withColumn(
        "source", F.lit("listing_pages"))
    return forms.unionByName(listings).select(
        "source", "page_id", "node_id", "parent_id", "depth", "pos", "tag", "path", "text", "tail", "attrs")


def extract_form(pages: DataFrame, form: str) -> DataFrame:
    """Records of one form from its pages: ``fetch_id, document_id, path, form, year, period, posted_at, ok, error, record, errors``.

    A page is not ok when its last section is missing (a truncated page) or it names no document. ``errors``
    lists the gaps in repeating groups of pages that are ok.
    """
    spark = pages.sparkSession
    checkpoint_dir(spark)
    mine = pages.where(F.col("form") == form)
    nodes = checkpoint_large(shred(mine.select("fetch_id", "html"), "fetch_id"))
    doc_ids = nodes.where((F.col("tag") == "input") & (F.col("attrs")["name"] == "document_id")).groupBy("page_id").agg(
        F.min(F.col("attrs")["value"]).alias("page_document_id"))
    last = nodes.where((F.col("tag") == "table") & (F.col("attrs")["id"] == LAST_SECTION[form])).select(
        "page_id").distinct().withColumn("complete", F.lit(True))
    meta = mine.select(F.col("fetch_id").alias("page_id"), "document_id", "path", "form", "year", "period", "posted_at").join(
        doc_ids, "page_id", "left").join(last, "page_id", "left")
    schema = spark.createDataFrame([], LD1_SCHEMA if form == "LD1" else LD2_SHAPE).schema
    recs = extract_records(nodes, meta.select("page_id", F.coalesce("page_document_id", "document_id").alias("document_id")), schema)
    ok = F.coalesce(F.col("complete"), F.lit(False)) & F.col("page_document_id").isNotNull()
    return meta.join(recs.drop("document_id").hint("merge"), "page_id", "left").select(
        F.col("page_id").alias("fetch_id"), "document_id", "path", "form", "year", "period", "posted_at", ok.alias("ok"),
        F.when(~ok, F.lit("incomplete page")).alias("error"), "record", F.when(ok, F.col("errors")).alias("errors"))


def extract_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """The full LD-1 record of the current fetch of every registration page."""
    return extract_form(current_pages(read_table(spark, folder, "form_pages")), "LD1")


def extract_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The full LD-2 record of the current fetch of every report page."""
    return extract_form(current_pages(read_table(spark, folder, "form_pages")), "LD2")


def extract_registration_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The full LD-2 record of the current fetch of every report page whose registration update is filled in."""
    return extract_form(current_pages(read_table(spark, folder, "report_update_pages")), "LD2")


def _extracted(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records of both forms as extractor JSON rows, and the pages that failed."""
    cols = ["fetch_id", "document_id", "path", "form", "year", "period", "ok", "error", "errors",
            F.to_json("record", {"ignoreNullFields": "false"}).alias("body")]
    both = extract_form(pages, "LD1").select(*cols).unionByName(extract_form(pages, "LD2").select(*cols))
    good = both.where("ok").select(
        output_path_of_page(F.col("path")).alias("record_path"), "document_id", "form", "year", "period", "body", "fetch_id")
    gaps = both.select("path", F.explode("errors").alias("e")).select("path", F.concat_ws(" ", "e.error", "e.path").alias("error"))
    failed = both.where(~F.col("ok")).select("path", "error").unionByName(gaps)
    return good, failed.select(F.lit("html_extract").alias("stage"), "path", "error")


def batch_extractor(out: str) -> Callable[[DataFrame, int], None]:
    """Micro-batch step that writes the first complete fetch of each document, in the batch's own partitions only."""
    def extract(batch: DataFrame, batch_id: int) -> None:
        good, failed = _extracted(batch)
        order = Window.partitionBy("document_id").orderBy("fetched_at", "fetch_id")
        first = good.join(batch.select("fetch_id", "fetched_at").hint("merge"), "fetch_id").withColumn("n", F.row_number().over(order)).where("n = 1")
        write_batch(first.drop("fetch_id", "fetched_at", "n"), f"{out}/records", batch_id)
        write_batch(failed, f"{out}/quarantine", batch_id)

    return extract


def extract_and_write(pages: DataFrame, out: str) -> DataFrame:
    """Extract both forms from ``pages``; write records as extractor JSON rows and failures to quarantine.

    Records land under ``{out}/records`` partitioned by year and period, one row per document
    with ``record_path``, ``document_id``, ``form``, ``year``, ``period`` and the JSON ``body``.
    """
    good, failed = _extracted(pages)
    good = good.drop("fetch_id")
    write_partitioned(good, f"{out}/records", ["year", "period"])
    failed.write.mode("append").parquet(f"{out}/quarantine")
    return good


def senate_html_extract(spark: SparkSession, folder: str, force: bool = False) -> DataFrame:
    """Extract every landed form page that has no extracted record yet (all pages when ``force``).

    Returns the written records: ``record_path, document_id, form, year, period, body``.
    """
    todo = select_unprocessed(spark, folder, force).select("path")
    pages = current_pages(read_table(spark, folder, "form_pages").join(todo, "path", "left_semi"))
    out = work_path(spark, "senate_html_extract")
    extract_and_write(pages, out)
    return spark.read.parquet(f"{out}/records").select("record_path", "document_id", "form", "year", "period", "body")
