"""House bulk XML: one filing per file, data in element text.

The files are parsed with Spark's built-in ``from_xml`` against a declared schema whose leaves are
all strings, so ZIP codes keep their leading zeros, an empty element reads as '' and an absent
one as null. The default form namespace is ignored. A file that is not well-formed XML fills the
corrupt-record column instead of failing the job, which is how files are quarantined.

Where every element matters, whatever its name, ``read_leaves`` lists the leaf elements of a file with
their paths and exact text. It needs no schema.
"""

from __future__ import annotations

from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import strip_unicode_ws
from ..session import ship_package

S = T.StringType()
# Files whose leaf elements a Python worker holds at a time.
FILES_AT_ONCE = 50


def _struct(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, S) for n in names])


LOBBYIST = _struct("lobbyistFirstName", "lobbyistLastName", "lobbyistSuffix", "coveredPosition", "lobbyistNew")
SPECIFIC_ISSUES = T.StructType(
    [T.StructField("_VALUE", S), T.StructField("description", T.ArrayType(S))]
)
ALI_INFO = T.StructType(
    [
        T.StructField("issueAreaCode", S),
        T.StructField("specific_issues", SPECIFIC_ISSUES),
        T.StructField("federal_agencies", S),
        T.StructField("foreign_entity_issues", S),
        T.StructField("lobbyists", T.StructType([T.StructField("lobbyist", T.ArrayType(LOBBYIST))])),
    ]
)
AFFILIATED_ORG = _struct(
    "affiliatedOrgName", "affiliatedOrgAddress", "affiliatedOrgCity", "affiliatedOrgState",
    "affiliatedOrgZip", "affiliatedOrgCountry",
)
FOREIGN_ENTITY = _struct(
    "name", "address", "city", "state", "country", "ppbcity", "ppbstate", "ppbcountry",
    "contribution", "ownership_Percentage",
)
UPDATES = T.StructType(
    [T.StructField(n, S) for n in (
        "clientAddress", "clientCity", "clientState", "clientZip", "clientCountry",
        "prinClientCity", "prinClientState", "prinClientZip", "prinClientCountry",
        "generalDescription", "clientGovtEntity",
    )]
)

# Direct leaf children of a House filing root, in the order the forms print them.
HOUSE_LEAF_TAGS = (
    "imported", "pages", "submitURL", "organizationName", "prefix", "firstName", "lastName",
    "address1", "address2", "city", "state", "zip", "zipext", "country",
    "principal_city", "principal_state", "principal_zip", "principal_zipext", "principal_country",
    "selfSelect", "clientName", "clientAddress", "clientCity", "clientState", "clientZip",
    "clientZipExt", "clientCountry", "prinClientCity", "prinClientState", "prinClientZip",
    "prinClientZipExt", "prinClientCountry", "clientGeneralDescription", "senateID", "houseID",
    "reportYear", "reportType", "terminationDate", "noLobbying", "income", "expenses",
    "expensesMethod", "effectiveDate", "printedName", "signedDate", "contactPrefix", "contactName",
    "contactPhone", "contactEmail",
)

HOUSE_SCHEMA = T.StructType(
    [T.StructField(n, S) for n in HOUSE_LEAF_TAGS]
    + [
        T.StructField("alis", T.StructType([
            T.StructField("_VALUE", S),
            T.StructField("ali_Code", T.ArrayType(S)),
            T.StructField("ali_info", T.ArrayType(ALI_INFO)),
        ])),
        T.StructField("specific_issues", SPECIFIC_ISSUES),
        T.StructField("lobbyists", T.StructType([T.StructField("_VALUE", S), T.StructField("lobbyist", T.ArrayType(LOBBYIST))])),
        T.StructField("affiliatedOrgs", T.StructType([T.StructField("_VALUE", S), T.StructField("affiliatedOrg", T.ArrayType(AFFILIATED_ORG))])),
        T.StructField("foreignEntities", T.StructType([T.StructField("_VALUE", S), T.StructField("foreignEntity", T.ArrayType(FOREIGN_ENTITY))])),
        T.StructField("inactive_lobbyists", T.StructType([T.StructField("_VALUE", S), T.StructField("inactive_lobbyist", T.ArrayType(S))])),
        T.StructField("inactive_ALIs", T.StructType([T.StructField("_VALUE", S), T.StructField("inactive_ALI", T.ArrayType(S))])),
        T.StructField("updates", T.StructType(UPDATES.fields + [T.StructField("_VALUE", S)])),
        T.StructField("_corrupt_record", S),
    ]
)

_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
    "ignoreNamespace": "true",
    "valueTag": "_VALUE",
    "attributePrefix": "_attr_",
}

# The first element of a document: skips the XML declaration, comments and a DOCTYPE.
_ROOT_RE = r"^(?s)(?:\s|<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^>]*>)*<([^\s/>?!]+)"

# What may follow the name in the end tag of the root element: comments and processing instructions only.
_AFTER_ROOT_RE = r"^(?s)\s*>(?:\s|<!--.*?-->|<\?.*?\?>)*$"


def root_name(xml: Column) -> Column:
    """Local name of the root element (namespace prefix removed), '' when none is found."""
    return F.substring_index(F.regexp_extract(xml, _ROOT_RE, 1), ":", -1)


def count_elements(xml: Column, tag: str) -> Column:
    """Number of start tags ``<tag>`` or ``<tag/>`` anywhere in a document, any namespace prefix."""
    return F.regexp_count(xml, F.lit(r"<(?:[\w.-]+:)?" + tag + r"(?=[\s/>])")).cast("int")


def stem_of(path: Column) -> Column:
    """File name of a path without its ``.xml`` extension."""
    return F.regexp_replace(F.substring_index(path, "/", -1), r"\.xml$", "")


def _arr(c: Column) -> Column:
    return F.coalesce(c, F.array())


def parse_house_xml(files: DataFrame) -> DataFrame:
    """Parse ``house_xml_files`` rows into typed filings.

    Adds ``stem``, ``ok`` (well-formed), ``error``, ``root`` (local name), ``root_form`` (1 or 2)
    and ``doc`` (the parsed filing, null when not ok). Declared list tags are arrays, never null.
    Input columns are kept.
    """
    parsed = F.from_xml(F.col("xml"), HOUSE_SCHEMA, _XML_OPTIONS)
    # Spark moves a later filter on ``ok`` below a plain column, and would parse every file twice: for the filter and for the rest.
    out = files.select("*", F.explode(F.array(parsed)).alias("_p"))
    # The parser passes over text and elements after the root element, which no well-formed file has.
    close = F.concat(F.lit("</"), F.regexp_extract("xml", _ROOT_RE, 1))
    rest = F.substring(F.col("xml"), F.position(close, F.col("xml")) + F.length(close), F.length("xml"))
    ended = F.when(F.col("xml").contains(close), rest.rlike(_AFTER_ROOT_RE)).otherwise(
        F.trim(F.translate(F.substring_index("xml", ">", -1), "\r\n\t", "   ")) == "")
    ok = F.col("_p._corrupt_record").isNull() & F.col("xml").isNotNull() & ended
    root = root_name(F.col("xml"))
    doc = F.col("_p").dropFields("_corrupt_record")
    doc = (
        doc.withField("alis", F.col("_p.alis").withField("ali_Code", _arr(F.col("_p.alis.ali_Code")))
                      .withField("ali_info", F.transform(_arr(F.col("_p.alis.ali_info")), lambda a: a.withField(
                          "lobbyists", F.struct(_arr(a["lobbyists"]["lobbyist"]).alias("lobbyist"))).withField(
                          "specific_issues", a["specific_issues"].withField(
                              "description", _arr(a["specific_issues"]["description"]))))))
        .withField("specific_issues", F.col("_p.specific_issues").withField("description", _arr(F.col("_p.specific_issues.description"))))
        .withField("lobbyists", F.col("_p.lobbyists").withField("lobbyist", _arr(F.col("_p.lobbyists.lobbyist"))))
        .withField("affiliatedOrgs", F.col("_p.affiliatedOrgs").withField("affiliatedOrg", _arr(F.col("_p.affiliatedOrgs.affiliatedOrg"))))
        .withField("foreignEntities", F.col("_p.foreignEntities").withField("foreignEntity", _arr(F.col("_p.foreignEntities.foreignEntity"))))
    )
    return (
        out.withColumn("stem", stem_of(F.col("path")))
        .withColumn("ok", ok)
        .withColumn("error", F.when(~ok, F.lit("malformed XML")))
        .withColumn("root", F.when(ok, root))
        .withColumn("root_form", F.when(ok, F.regexp_extract(root, r"LOBBYINGDISCLOSURE([12])$", 1)).try_cast("int"))
        .withColumn("doc", F.when(ok, doc))
        .drop("_p")
    )


def leaf_text(c: Column) -> Column:
    """Element text with outer Unicode white space removed; '' stays '', null stays null."""
    return strip_unicode_ws(c)


def issue_codes(doc: Column) -> Column:
    """Issue codes of a filing in document order: ``ali_Code`` texts, then ``ali_info`` area codes, stripped."""
    codes = F.concat(
        F.transform(doc["alis"]["ali_Code"], leaf_text),
        F.transform(doc["alis"]["ali_info"], lambda a: leaf_text(a["issueAreaCode"])),
    )
    return F.filter(codes, lambda x: x.isNotNull())


def specific_issue_text(doc: Column) -> Column:
    """Top-level specific issues: the element text, or its description children joined by a space."""
    si = doc["specific_issues"]
    return F.when(si.isNull(), F.lit(None).cast("string")).when(
        F.size(si["description"]) > 0, F.array_join(si["description"], " ")
    ).otherwise(F.coalesce(si["_VALUE"], F.lit("")))


def client_address_part(doc: Column, top: str) -> Column:
    """A client address field from the top level when that element exists (even blank), else from updates."""
    return F.coalesce(doc[top], doc["updates"][top])


def _leaves(element: ElementTree.Element, path: str = "") -> Iterator[tuple[str, str]]:
    for child in element:
        if isinstance(child.tag, str):
            below = path + child.tag.rsplit("}", 1)[-1]
            if len(child):
                yield from _leaves(child, below + "/")
            else:
                yield below, child.text or ""


def _parse_leaves(xml: str | None) -> list | None:
    try:
        return [{"path": p, "value": v} for p, v in _leaves(ElementTree.fromstring(xml or ""))]
    except ElementTree.ParseError:
        return None


def _leaf_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parses a few files at a time: their leaves take many times the memory of their text."""
    item = pa.struct([("path", pa.string()), ("value", pa.string())])
    for batch in batches:
        others = [c for c in batch.schema.names if c != "xml"]
        for at in range(0, batch.num_rows, FILES_AT_ONCE):
            part = batch.slice(at, FILES_AT_ONCE)
            found = pa.array([_parse_leaves(x.as_py()) for x in part.column("xml")], pa.list_(item))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), found], names=[*others, "leaves"])


def read_leaves(files: DataFrame) -> DataFrame:
    """Replaces ``xml`` by ``leaves``: path and stripped text of every element without child elements, in order.

    Paths start below the root and join element names by '/', without namespaces. ``leaves`` is null if the file
    is not well-formed, and empty if its root has no elements.
    """
    ship_package(files.sparkSession)
    others = [c for c in files.columns if c not in ("xml", "leaves")]
    kind = "array<struct<path:string,value:string>>"

    rows = files.select(*others, "xml").mapInArrow(_leaf_batches, files.select(*others, F.lit(None).cast(kind).alias("leaves")).schema)
    return rows.withColumn("leaves", F.transform("leaves", lambda x: x.withField("value", strip_unicode_ws(x["value"]))))


def root_leaves(leaves: Column) -> Column:
    """Map of each leaf directly below the root to its text; of a repeated element, the last."""
    own = F.filter(leaves, lambda x: ~x["path"].contains("/"))
    names = F.array_distinct(F.transform(own, lambda x: x["path"]))
    return F.map_from_entries(F.transform(
        names, lambda n: F.struct(n, F.element_at(F.filter(own, lambda x: x["path"] == n), -1)["value"])))
