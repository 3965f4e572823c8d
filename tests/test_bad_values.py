"""Single bad values and archives neither stop a job nor change other rows; inputs are made up for the test."""

import datetime as dt
import io
import json
import os
import zipfile

from pyspark.sql import functions as F

from lobbylens.functions.numbers import parse_us_percent
from lobbylens.plans import streams
from lobbylens.sources.filing_json import upgrade_body
from lobbylens.sources.house_xml import parse_house_xml
from lobbylens.tables import read_table


def _zip(members, encrypted=False):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    data = bytearray(buffer.getvalue())
    if encrypted:  # the flag bit alone makes a reader ask for a password
        data[6] |= 1
        data[data.index(b"PK\x01\x02") + 8] |= 1
    return bytes(data)


def test_only_one_trailing_percent_sign_counts(spark):
    shares = spark.createDataFrame([("12.5%",), ("1%2",), ("5%%",), ("7",)], "s string").select(parse_us_percent(F.col("s")).alias("v"))
    assert [None if r.v is None else float(r.v) for r in shares.collect()] == [0.125, None, None, 0.07]


def test_text_after_the_root_is_malformed(spark):
    files = spark.createDataFrame([(p, f"<LOBBYINGDISCLOSURE2><clientName>A</clientName></LOBBYINGDISCLOSURE2>{end}") for p, end in (("a/1.xml", "\n"), ("a/2.xml", " rest"))], "path string, xml string")
    assert [r.ok for r in parse_house_xml(files).orderBy("path").collect()] == [True, False]


def test_streams_read_tables_of_many_files(spark, small, scratch):
    for name in ("form_pages", "house_xml_files"):
        read_table(spark, small, name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    out = os.path.join(scratch, "out")
    pages = streams.filing_page_stream(spark, scratch, out, files_per_batch=2)
    assert sorted(map(str, pages.collect())) == sorted(map(str, streams.filing_page_stream(spark, small).collect())) != []
    records = spark.read.parquet(f"{out}/records")
    assert records.count() == records.select("document_id").distinct().count() > 0
    assert streams.house_file_stream(spark, scratch).count() == streams.house_file_stream(spark, small).count() > 0


def test_current_field_names_win_over_older_ones(spark):
    bodies = {
        '{"a": {"amendment": false, "x": "}\\"", "is_amendment": true}}': {"a": {"x": '}"', "is_amendment": True}},
        '{"is_amendment": true, "l": [{"k": {"m": 1}}], "amendment": false}': {"is_amendment": True, "l": [{"k": {"m": 1}}]},
        '{"report": {"report_year": "1"}, "report_type": {"year": "2"}}': {"report_type": {"year": "2"}},
        '{"client_new_city": "old", "client_city": "new", "client_new_zip": "1"}': {"client_city": "new", "client_zip": "1"},
        '{"client_city": "new", "client_new_city": "old"}': {"client_city": "new"},
        '{"a": {"issue_code": "TAX"}, "b": {"general_issue_area": "BUD"}}': {"a": {"general_issue_area": "TAX"}, "b": {"general_issue_area": "BUD"}},
    }
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", upgrade_body(F.col("body")).alias("new"))
    for row in rows.collect():
        pairs = json.loads(row.new, object_pairs_hook=lambda p: p)
        assert len({k for k, _ in pairs}) == len(pairs)
        assert json.loads(row.new) == bodies[row.body]
