"""Incremental ingest of landing files with Structured Streaming.

Each stream reads a landing folder of Parquet files with a file source and hands every
micro-batch to ``foreachBatch``. A batch writes only into its own ``batch_id=N`` partition of
append-only tables (dynamic partition overwrite), so a batch replayed after a failure replaces
exactly what it wrote before: together with the stream checkpoint, a restart neither repeats
nor skips input. The current state per key is merged when read (:func:`current_pages`,
:func:`current_house_files`), so no micro-batch rewrites the whole table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import strip_unicode_ws
from ..sources.house_xml import parse_house_xml, stem_of


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace the partition of one micro-batch, and nothing else."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or an empty one when no batch has written it yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def file_stream(spark: SparkSession, landing: str, schema, glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of a landing folder, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def run(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start ``handle`` on every micro-batch of ``stream``, checkpointing progress at ``checkpoint``."""
    w = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


# --- form pages ------------------------------------------------------------------------------

PAGE_FETCH_SCHEMA = (
    "document_id string, fetch_id bigint, form string, year int, period string, "
    "fetched_at timestamp_ntz, n_fetches bigint, batch_id bigint"
)


def page_batch_handler(out: str, extract: Callable[[DataFrame, int], None] | None = None) -> Callable[[DataFrame, int], None]:
    """Micro-batch step of the form-page stream.

    Writes per-document fetch summaries of the batch to ``{out}/fetches``; documents without a record
    from an earlier batch are passed to ``extract`` with the batch id, which writes their records to
    ``{out}/records`` and quarantines failures. A document whose first page was cut off is so extracted
    from a later one, however the batches are cut.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        summary = batch.groupBy("document_id").agg(
            F.min_by(F.struct("fetch_id", "form", "year", "period", "fetched_at"), F.struct("fetched_at", "fetch_id")).alias("f"),
            F.count(F.lit(1)).alias("n_fetches"),
        ).select("document_id", "f.*", "n_fetches")
        write_batch(summary, f"{out}/fetches", batch_id)
        if extract is not None:
            done = _read_or_empty(spark, f"{out}/records", "document_id string, batch_id bigint").where(F.col("batch_id") < batch_id)
            extract(batch.join(done.select("document_id"), "document_id", "left_anti"), batch_id)

    return handle


def current_pages(spark: SparkSession, out: str) -> DataFrame:
    """Merged state of the form-page stream: first fetch per document and its total fetch count."""
    f = _read_or_empty(spark, f"{out}/fetches", PAGE_FETCH_SCHEMA)
    return f.groupBy("document_id").agg(
        F.min_by(F.struct("fetch_id", "form", "year", "period", "fetched_at"), F.struct("fetched_at", "fetch_id")).alias("f"),
        F.sum("n_fetches").alias("n_fetches"),
    ).select(
        "document_id", "f.fetch_id", "f.form", "f.year", "f.period",
        F.col("f.fetched_at").alias("first_fetched_at"), F.col("n_fetches").cast("bigint"),
    )


# --- House XML files ---------------------------------------------------------------------------

HOUSE_STATE_SCHEMA = (
    "stem string, file_id bigint, landed_at timestamp_ntz, form string, client_name string, batch_id bigint"
)


def house_batch_handler(out: str) -> Callable[[DataFrame, int], None]:
    """Micro-batch step of the House-file stream: the batch's winner per stem, and its malformed files."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_house_xml(batch)
        write_batch(parsed.where(~F.col("ok")).select(F.lit("house_parse").alias("stage"), "path", "error"),
                     f"{out}/quarantine", batch_id)
        good = parsed.where("ok").select(
            stem_of(F.col("path")).alias("stem"), "file_id", "landed_at", "form",
            strip_unicode_ws(F.col("doc.clientName")).alias("client_name"),
        )
        winners = good.groupBy("stem").agg(
            F.max_by(F.struct("file_id", "landed_at", "form", "client_name"), F.struct("landed_at", "file_id")).alias("w")
        ).select("stem", "w.*")
        write_batch(winners, f"{out}/files", batch_id)

    return handle


def current_house_files(spark: SparkSession, out: str) -> DataFrame:
    """Merged state of the House-file stream: the newest well-formed file per stem."""
    f = _read_or_empty(spark, f"{out}/files", HOUSE_STATE_SCHEMA)
    return f.groupBy("stem").agg(
        F.max_by(F.struct("file_id", "landed_at", "form", "client_name"), F.struct("landed_at", "file_id")).alias("w")
    ).select("stem", "w.file_id", "w.landed_at", "w.form", "w.client_name")
