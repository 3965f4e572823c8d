"""Incremental jobs: the form-page and House-file streams, run until the landed files are consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import work_path
from ..streaming import ingest
from ..tables import read_table
from . import forms


def _stream_table(spark: SparkSession, folder: str, name: str, files_per_batch: int | None) -> DataFrame:
    schema = read_table(spark, folder, name).schema
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return ingest.file_stream(spark, str(path), schema, files_per_batch=files_per_batch)
    return ingest.file_stream(spark, folder, schema, glob=f"{name}.parquet", files_per_batch=files_per_batch)


def filing_page_stream(spark: SparkSession, folder: str, out: str | None = None, files_per_batch: int | None = None,
                       extract=None) -> DataFrame:
    """Ingest landed form pages incrementally and return the merged per-document state.

    ``out`` holds the checkpoint and the per-batch tables; running again with the same ``out``
    resumes where the last run stopped. ``extract`` (batch, batch_id) handles documents that
    have no record yet; by default it writes their records to ``{out}/records`` and pages that fail to
    ``{out}/quarantine``.
    """
    out = out or work_path(spark, "filing_page_stream")
    extract = extract or forms.batch_extractor(out)
    stream = _stream_table(spark, folder, "form_pages", files_per_batch)
    q = ingest.run(stream, ingest.page_batch_handler(out, extract), f"{out}/_checkpoint")
    q.awaitTermination()
    return ingest.current_pages(spark, out)


def house_file_stream(spark: SparkSession, folder: str, out: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Ingest landed House XML files incrementally; the current well-formed file per stem."""
    out = out or work_path(spark, "house_file_stream")
    stream = _stream_table(spark, folder, "house_xml_files", files_per_batch)
    q = ingest.run(stream, ingest.house_batch_handler(out), f"{out}/_checkpoint")
    q.awaitTermination()
    return ingest.current_house_files(spark, out)
