"""Form extraction against a plain reading of the pages, and the interests that follow from it."""

import datetime
import os
import re

from pyspark.sql import Row

from lobbylens.operators.forms import GROUP_ROWS, drop_blank_records, strip_labels
from lobbylens.plans.forms import current_pages, extract_form, extract_registration_updates
from lobbylens.plans.interests import current_interests
from lobbylens.tables import read_table


def plain_groups(html):
    """Groups of the registration update by name, read with patterns: a list of records and a list of gaps."""
    records, gaps = {}, set()
    section = html[html.index('<table class="section" id="registration_update">') :]
    for group, body in re.findall(r'<table class="group" id="(\w+)">(.*?)</table>', section, re.S):
        rows = [re.findall(r"<td[^>]*>(.*?)</td>", r, re.S) for r in re.findall(r"<tr>(.*?)</tr>", body, re.S)]
        layout = GROUP_ROWS[group]
        path = f"registration_update.{group}"
        records[group] = []
        for i in range(0, len(rows), len(layout)):
            record = {}
            for names, cells in zip(layout, rows[i : i + len(layout)]):
                gaps |= {f"{path}.{i // len(layout)}.{n}" for n in names[len(cells) :]}
                record |= dict(zip(names, (c.replace("&nbsp;", "").replace("&#160;", "").replace("\xa0", "").strip() for c in cells)))
            if len(rows) < i + len(layout):
                gaps.add(f"{path}.{i // len(layout)}")
            for name, value in record.items():
                if "_ppb_" in name:
                    record[name] = value.partition(" ")[2]
                elif name == "general_issue_area":
                    record[name] = value.split(" ")[-1]
                elif name.endswith(("amount", "percentage")):
                    number = re.fullmatch(r"([\d,]+(?:\.\d+)?)%?", value)
                    number = float(number[1].replace(",", "")) if number and (name.endswith("percentage") or "%" not in value) else 0
                    record[name] = number / 100 if name.endswith("percentage") else number
            if any(record.values()):
                records[group].append(record)
    return records, gaps


def test_registration_updates_equal_a_plain_reading(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    pages = {r.fetch_id: r.html for r in read_table(spark, folder, "report_update_pages").collect()}
    found = extract_registration_updates(spark, folder).collect()
    n_records = n_gaps = 0
    for page in found:
        if not page.ok:
            continue
        records, gaps = plain_groups(pages[page.fetch_id])
        update = page.record.registration_update.asDict(True)
        for group, expected in records.items():
            got = [{k: v for k, v in r.items() if v} for r in update[group]]
            assert got == [{k: v for k, v in r.items() if v} for r in expected], (page.fetch_id, group)
            n_records += len(got)
        assert {e.path for e in page.errors} == gaps
        n_gaps += len(gaps)
    assert n_records > 100 and n_gaps > 0


def test_pages_are_joined_without_sending_them_to_the_driver(spark, small):
    pages = spark.read.parquet(f"{small}/form_pages.parquet")
    plan = extract_form(pages, "LD2")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_extracted_lists_are_joined_without_sending_them_to_the_driver(spark, small, capsys):
    found = extract_form(spark.read.parquet(f"{small}/form_pages.parquet"), "LD2")
    assert any(lobbyist.lobbyist_last_name for r in found.collect() if r.ok
               for activity in r.record.lobbying_activities.lobbying_activities for lobbyist in activity.lobbyists)
    found.explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out


def test_labels_and_blank_records(spark):
    # Made-up form cells.
    cells = spark.createDataFrame([("City New York", "15. Code TAX"), ("City", "TAX")], "place string, code string")
    assert [tuple(r) for r in strip_labels(cells, {"place": "after", "code": "last"}).collect()] == [("New York", "TAX"), (None, "TAX")]
    kind = "items array<struct<a:string, b:boolean, c:double, d:array<string>, e:struct<f:string>>>"
    items = [(" ", False, 0.0, [], ("",)), (None, None, None, None, None), ("", False, 0.0, [], ("x",)), ("", True, None, [], None)]
    left = drop_blank_records(spark.createDataFrame([(items,)], kind), "items").first()["items"]
    assert [(r.e and r.e.f, r.b) for r in left] == [("x", False), (None, True)]


def test_interests_follow_the_order_of_documents(spark):
    # Made-up declarations of one client.
    days = [datetime.datetime(2020, 1, d) for d in range(1, 6)]
    rows = [
        ("a", days[0], "kept", True, "US"), ("a", days[0], "left", True, "US"), ("b", days[1], "left", False, None),
        ("c", days[2], "left", False, None), ("b", days[1], "back", False, None), ("b", days[1], "back", True, "FR"),
        ("a", days[0], "back", True, "DE"), ("d", days[3], "never", False, None),
    ]
    events = spark.createDataFrame(
        [Row(document_id=d, posted_at=at, registrant_id="1", client="x", kind="affiliate", name=n, country=c, ownership_share=None, declares=declares, place=0)
         for d, at, n, declares, c in rows],
        "document_id string, posted_at timestamp_ntz, registrant_id string, client string, kind string, name string, country string, "
        "ownership_share decimal(18,6), declares boolean, place int")
    state = {r["name"]: (r.active, r.declared_at, r.withdrawn_at, r.country) for r in current_interests(events).collect()}
    assert state == {"kept": (True, days[0], None, "US"), "left": (False, days[0], days[1], "US"), "back": (True, days[1], None, "FR")}


def test_current_pages_are_found_without_sorting_pages(spark, capsys):
    day = datetime.datetime(2020, 1, 1)
    rows = [(1, "a", day, "old"), (2, "a", day, "new"), (3, "b", day, "only"), (0, "b", day - datetime.timedelta(1), "older")]
    pages = spark.createDataFrame(rows, "fetch_id long, document_id string, fetched_at timestamp_ntz, html string")
    found = current_pages(pages)
    assert {r.html for r in found.collect()} == {"new", "only"}
    found.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
