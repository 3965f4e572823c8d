"""House XML jobs checked against a plain Python reading of the same files."""

import re
import xml.etree.ElementTree as ET

import pandas as pd

from lobbylens.plans import house


def _local(tag):
    return tag.rsplit("}", 1)[-1]


def _strip(s):
    return None if s is None else re.sub(r"(?u)^\s+|\s+$", "", s)


def expected_ingest(files: pd.DataFrame) -> dict:
    best = {}
    for r in files.itertuples():
        try:
            root = ET.fromstring(r.xml)
        except ET.ParseError:
            continue
        stem = r.path.rsplit("/", 1)[-1][:-4]
        key = (r.landed_at, r.file_id)
        if stem in best and best[stem][0] >= key:
            continue
        kids = {_local(c.tag): c for c in root}

        def text(name):
            el = kids.get(name)
            return None if el is None else _strip(el.text or "")

        alis = kids.get("alis")
        n_alis = 0 if alis is None else len(list(alis))
        n_lob = sum(1 for el in root.iter() if _local(el.tag) == "lobbyist")
        m = re.search(r"LOBBYINGDISCLOSURE([12])$", _local(root.tag))
        best[stem] = (key, {
            "file_id": r.file_id, "form": r.form, "root_form": int(m.group(1)) if m else None,
            "client_name": text("clientName"), "house_id": text("houseID"), "senate_id": text("senateID"),
            "organization_name": text("organizationName"), "n_alis": n_alis, "n_lobbyists": n_lob,
        })
    return {k: v[1] for k, v in best.items()}


def test_house_xml_ingest_matches_plain_parse(spark, small):
    files = spark.read.parquet(f"{small}/house_xml_files.parquet").toPandas()
    want = expected_ingest(files)
    got = {r["stem"]: r.asDict() for r in house.house_xml_ingest(spark, small).collect()}
    assert set(got) == set(want)
    for stem, w in want.items():
        g = got[stem]
        assert {k: g[k] for k in w} == w, stem


def test_label_issues_counts(spark, small):
    files = spark.read.parquet(f"{small}/house_xml_files.parquet").toPandas()
    uses = {}
    for r in files.itertuples():
        try:
            root = ET.fromstring(r.xml)
        except ET.ParseError:
            continue
        for el in root.iter():
            if _local(el.tag) in ("ali_Code", "issueAreaCode"):
                code = (el.text or "").strip()
                if code:
                    n, fs = uses.get(code, (0, set()))
                    uses[code] = (n + 1, fs | {r.file_id})
    got = {r["code"]: (r["n_uses"], r["n_files"]) for r in house.label_issues(spark, small).collect()}
    assert got == {k: (n, len(fs)) for k, (n, fs) in uses.items()}
