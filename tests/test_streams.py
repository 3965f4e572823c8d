"""Streams stopped, restarted or cut into other batches over landing files give the same result."""

import datetime as dt
import os

from pyspark.sql import functions as F

from lobbylens.plans.forms import batch_extractor
from lobbylens.streaming import ingest
from lobbylens.tables import read_table

SCHEMA = "file_id bigint, path string, form string, year int, period string, landed_at timestamp_ntz, xml string"


def _file(i, stem, minute, client, good=True):
    # Made-up filings for the test; a bad one is cut off mid-element.
    xml = f"<LOBBYINGDISCLOSURE2><clientName> {client} </clientName></LOBBYINGDISCLOSURE2>" if good else "<LOBBYINGDISCLOSURE2><client"
    return (i, f"house_xml/LD2/2010/Q1/{stem}.xml", "LD2", 2010, "Q1", dt.datetime(2011, 1, 1, 0, minute), xml)


def test_restart_equals_batch(spark, scratch):
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "out")
    batches = [
        [_file(1, "s1", 1, "A"), _file(2, "s2", 2, "B")],
        [_file(3, "s1", 3, "A2"), _file(4, "s3", 4, "C", good=False)],
        [_file(5, "s3", 5, "C"), _file(6, "s2", 1, "B-old")],
    ]
    for k, rows in enumerate(batches[:2]):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"part{k}"))
    src = ingest.file_stream(spark, landing + "/*", spark.createDataFrame([], SCHEMA).schema, files_per_batch=1)
    ingest.run(src, ingest.house_batch_handler(out), f"{out}/_checkpoint").awaitTermination()
    spark.createDataFrame(batches[2], SCHEMA).coalesce(1).write.parquet(os.path.join(landing, "part2"))
    src = ingest.file_stream(spark, landing + "/*", spark.createDataFrame([], SCHEMA).schema, files_per_batch=1)
    ingest.run(src, ingest.house_batch_handler(out), f"{out}/_checkpoint").awaitTermination()
    got = {r["stem"]: (r["file_id"], r["client_name"]) for r in ingest.current_house_files(spark, out).collect()}
    assert got == {"s1": (3, "A2"), "s2": (2, "B"), "s3": (5, "C")}
    quarantined = spark.read.parquet(f"{out}/quarantine").collect()
    assert [r["path"] for r in quarantined] == ["house_xml/LD2/2010/Q1/s3.xml"]


def test_records_do_not_depend_on_batches(spark, scratch, small):
    pages = read_table(spark, small, "form_pages").where("form = 'LD1' AND html LIKE '%</html>%'").orderBy("fetch_id").limit(1)
    day = dt.datetime(2030, 1, 1)
    # One real page, cut off at its first fetch and at its last.
    fetches = [pages.withColumns({"fetch_id": F.lit(i).cast("long"), "fetched_at": F.lit(day + dt.timedelta(i)).cast("timestamp_ntz"), "html": html})
               for i, html in enumerate((F.expr("left(html, 900)"), F.col("html"), F.expr("left(html, 900)")))]
    for name, batches in (("one", [fetches[0].union(fetches[1]).union(fetches[2])]), ("two", [fetches[0], fetches[1].union(fetches[2])])):
        out = os.path.join(scratch, name)
        handle = ingest.page_batch_handler(out, batch_extractor(out))
        for i, batch in enumerate(batches):
            handle(batch, i)
    one, two = ([tuple(r) for r in spark.read.parquet(os.path.join(scratch, n, "records")).drop("batch_id").collect()] for n in ("one", "two"))
    assert one == two and len(one) == 1
