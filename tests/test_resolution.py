"""Client resolution against a plain union-find over the same match keys."""

import datetime
from collections import Counter

from pyspark.sql import functions as F

from lobbylens.functions.names import split_aliases
from lobbylens.operators import resolve as R
from lobbylens.plans import resolution
from lobbylens.plans.house import house_filings


def test_entities_match_union_find(spark, small):
    filings = house_filings(spark, small).where("ok")
    mentions = R.build_mentions(filings)
    keys = R.build_match_keys(filings, mentions).collect()
    clients = {r["file_id"]: r["name"] for r in mentions.where(F.col("kind") == "client").collect()}
    firms = {r["file_id"]: r["name"] for r in mentions.where(F.col("kind") == "firm").collect()}
    parent = {m: m for m in clients}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for r in keys:
        by_key.setdefault((r["rule"], r["key"]), []).append(r["file_id"])
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for m in clients:
        groups.setdefault(find(m), []).append(m)
    want = {}
    for members in groups.values():
        names = Counter(clients[m] for m in members if clients[m] is not None)
        top = min(names.items(), key=lambda kv: (-kv[1], kv[0]))[0] if names else None
        firm_names = {firms[m] for m in members if firms[m] is not None and firms[m].strip() != ""}
        want[min(members)] = (top, len(names), len(members), len(firm_names))
    got = {r["entity_id"]: (r["name"], r["n_variants"], r["n_filings"], r["n_firms"])
           for r in resolution.client_entity_resolution(spark, small).collect()}
    assert got == want


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_files_are_parsed_and_names_cleaned_once(spark, small):
    """A step that Spark repeats for a filter or for each alias marker takes most of the time of large jobs."""
    names = house_filings(spark, small).where("ok").select("file_id", "doc.clientName")
    assert _plan(names).count("from_xml(") == 1
    cleaned = spark.createDataFrame([("Acme fka Apex",)], "name string").select(split_aliases(F.col("name")).alias("aliases"))
    assert _plan(cleaned).count("[^\\x00-\\x7F]") == 1


def test_name_keys_of_repeated_and_missing_names(spark):
    names = ["Acme, Inc. fka Apex LLC", "Acme, Inc. fka Apex LLC", "Legi\\X Company", "Inc", "", None]
    rows = [(i, (n,)) for i, n in enumerate(names)] + [(0, (names[0],))]
    keys = R.build_name_keys(spark.createDataFrame(rows, "file_id long, doc struct<clientName:string>"))
    assert sorted(map(tuple, keys.collect())) == [(0, "acme"), (0, "apex"), (1, "acme"), (1, "apex"), (2, "legi\\x")]


def test_mentions_are_not_sent_whole_to_every_executor(spark, scratch, capsys):
    # A made-up filing. Its file is tiny, as files are compared with what is read from them.
    xml = "<LOBBYINGDISCLOSURE1><clientName>Acme</clientName></LOBBYINGDISCLOSURE1>"
    rows = [(1, "house_xml/1.xml", "LD1", 2020, "REG", datetime.datetime(2020, 1, 1), xml)]
    schema = "file_id long, path string, form string, year int, period string, landed_at timestamp_ntz, xml string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/house_xml_files.parquet")
    resolved = resolution.resolve_clients(spark, scratch)
    joined = resolved.assignment.join(resolved.mentions, "file_id")
    assert joined.count() == 2
    joined.explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out


def test_merged_items_are_not_sent_whole_to_every_executor(spark, capsys):
    keys = spark.createDataFrame([(1, "name", "acme"), (2, "name", "acme"), (2, "exact", "Acme"), (3, "name", "apex")], "file_id long, rule string, key string")
    merged = R.merge_on_keys(keys.select("file_id"), keys)
    assert sorted(map(tuple, merged.collect())) == [(1, 1, 2), (2, 1, 2), (3, 3, 1)]
    merged.explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out
