"""Reading the landing tables: one Parquet dataset per table inside a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDING_TABLES = (
    "house_xml_files",
    "form_pages",
    "extracted_records",
    "senate_archives",
    "listing_pages",
    "archive_catalog",
    "pair_labels",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
