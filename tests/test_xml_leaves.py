"""Leaf elements of House files, files that aren't well-formed, and changes between copies."""

import datetime
import os
from collections import Counter, defaultdict
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import functions as F

from lobbylens.plans.house import filing_revisions, revisions
from lobbylens.sources.house_xml import FILES_AT_ONCE, _leaf_batches, parse_house_xml, read_leaves, root_leaves
from lobbylens.tables import read_table

# Made-up files: unknown elements, a namespace, entities, comments; then a second root, text after the root, no root.
XML = [
    '<?xml version="1.0"?><r xmlns="u"><zip> 01 </zip><new>a &amp; b</new><box><x/><x>2</x></box><new>last</new></r><!-- end -->\n',
    "<r/>", "<r><a>1</a></r><r><a>2</a></r>", "<r><a>1</a></r> more", "<r><a>1</a>", "", None,
]


def test_leaves_of_any_name(spark):
    files = spark.createDataFrame([(i, f"p/{i}.xml", x) for i, x in enumerate(XML)], "file_id long, path string, xml string")
    rows = read_leaves(files).select("leaves", root_leaves(F.col("leaves")).alias("own")).collect()
    assert [tuple(x) for x in rows[0].leaves] == [("zip", "01"), ("new", "a & b"), ("box/x", ""), ("box/x", "2"), ("new", "last")]
    assert rows[0].own == {"zip": "01", "new": "last"}
    assert rows[1].leaves == [] and [r.leaves for r in rows[2:]] == [None] * 5
    assert [r.ok for r in parse_house_xml(files).orderBy("file_id").collect()] == [True, True] + [False] * 5


def test_few_files_are_held_parsed():
    n = 2 * FILES_AT_ONCE + 1
    batch = pa.RecordBatch.from_pydict({"file_id": range(n), "xml": [f"<r><a>{i}</a></r>" for i in range(n)]})
    parts = list(_leaf_batches(iter([batch])))
    assert max(p.num_rows for p in parts) <= FILES_AT_ONCE
    assert [(r["file_id"], r["leaves"][0]["value"]) for p in parts for r in p.to_pylist()] == [(i, str(i)) for i in range(n)]


def test_changes_between_copies(spark):
    # Made-up copies of one file, the third of them broken.
    texts = ["<r><a>1</a><a>1</a><b/></r>", "<r><a>1</a><c>x</c></r>", "<r>", "<r><c>x</c><a>1</a></r>", "<r/>"]
    rows = [(i, "p/f.xml", datetime.datetime(2020, 1, 1), x) for i, x in enumerate(texts)] + [(9, "p/once.xml", datetime.datetime(2020, 1, 1), "<r><a/></r>")]
    found = revisions(spark.createDataFrame(rows, "file_id long, path string, landed_at timestamp_ntz, xml string"))
    assert {tuple(r) for r in found.collect()} == {
        (1, "a", "1", "f", 0, 2, 1), (1, "b", "", "f", 0, 1, 0), (1, "c", "x", "f", 0, 0, 1), (4, "a", "1", "f", 3, 1, 0), (4, "c", "x", "f", 3, 1, 0)}


def test_changes_equal_a_plain_comparison(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")

    def leaves(element, path=()):
        for child in element:
            below = (*path, child.tag.rsplit("}")[-1])
            yield from leaves(child, below) if len(child) else [("/".join(below), (child.text or "").strip())]

    stems = defaultdict(list)
    for r in sorted(read_table(spark, folder, "house_xml_files").collect(), key=lambda r: (r.landed_at, r.file_id)):
        try:
            stems[r.path.split("/")[-1][:-4]].append((r.file_id, Counter(leaves(ElementTree.fromstring(r.xml)))))
        except ElementTree.ParseError:
            pass
    want = {
        (i, *leaf, stem, before, old[leaf], new[leaf])
        for stem, copies in stems.items() for (before, old), (i, new) in zip(copies, copies[1:]) for leaf in old | new if old[leaf] != new[leaf]
    }
    assert {tuple(r) for r in filing_revisions(spark, folder).collect()} == want and want
