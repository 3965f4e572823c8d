"""Extraction of LD-1 and LD-2 records from shredded form pages.

A form page prints each section as a table (``class="section"``, ``id`` the section name) of
label cells and value cells; a checkbox is ticked when its input has a ``checked`` attribute.
Repeating groups are nested tables (``class="group"``): one row per record, or two rows per
record for long groups; LD-2 activities are runs of rows that each start with the issue-code
row and hold a nested table of lobbyists.

Everything here joins element rows to their parents within one page and aggregates per page,
so the work is keyed by page and spread evenly whatever the data. The result has the scraped
record shape of :data:`lobbylens.sources.filing_json.LD1_SCHEMA` and ``LD2_SCHEMA``.

Lines of a form that were left unused give no record. A record that lacks a cell or its second
row is kept with what it has, and each gap is listed with its path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numbers import parse_us_number, parse_us_percent
from ..functions.text import after_first_word, clean_text, last_word, nonblank
from ..session import checkpoint_large

AFFILIATE_ROWS = (
    ("affiliated_organization_name", "affiliated_organization_address", "affiliated_organization_city",
     "affiliated_organization_state", "affiliated_organization_zip"),
    ("affiliated_organization_country", "affiliated_organization_ppb_city", "affiliated_organization_ppb_state",
     "affiliated_organization_ppb_country"),
)
ENTITY_ROW = ("foreign_entity_name", "foreign_entity_address", "foreign_entity_city", "foreign_entity_state", "foreign_entity_country")
# Fields of one record of each group, by page row and cell. Reports print one more cell of a foreign entity.
GROUP_ROWS = {
    "lobbyists": (("lobbyist_first_name", "lobbyist_last_name", "lobbyist_suffix", "lobbyist_covered_official_position"),),
    "lobbying_issues": (("general_issue_area",),),
    "affiliated_organizations": AFFILIATE_ROWS,
    "foreign_entities": (
        ENTITY_ROW, ("foreign_entity_ppb_city", "foreign_entity_ppb_country", "foreign_entity_amount", "foreign_entity_ownership_percentage")),
    "removed_lobbyists": (("lobbyist_first_name", "lobbyist_last_name"),),
    "removed_lobbying_issues": (("general_issue_area",),),
    "added_affiliated_organizations": AFFILIATE_ROWS,
    "removed_affiliated_organizations": (("affiliated_organization_name",),),
    "added_foreign_entities": (
        ENTITY_ROW,
        ("foreign_entity_ppb_city", "foreign_entity_ppb_state", "foreign_entity_ppb_country", "foreign_entity_amount",
         "foreign_entity_ownership_percentage")),
    "removed_foreign_entities": (("foreign_entity_name",),),
}
ACTIVITY_LOBBYIST = (
    "lobbyist_first_name", "lobbyist_last_name", "lobbyist_suffix", "lobbyist_covered_official_position", "lobbyist_is_new")
# In these groups the place-of-business cells start with a printed label.
LABELLED_GROUPS = ("added_affiliated_organizations", "added_foreign_entities")
ERRORS = "array<struct<path:string,error:string>>"


def field_name(label: Column) -> Column:
    """A printed label as a field name: cleaned, numbering dropped, lower-case, words joined by '_'."""
    s = F.lower(clean_text(label))
    s = F.regexp_replace(s, r"^\d+\.\s*", "")
    return F.regexp_replace(F.trim(s), r"[^a-z0-9]+", "_")


def strip_labels(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Separates values from their printed labels: per column, keep the ``last`` word, or what comes ``after`` the first."""
    keep = {"last": last_word, "after": after_first_word}
    return df.withColumns({name: keep[rule](F.col(name)) for name, rule in rules.items()})


def is_unused(value: Column, kind: T.DataType) -> Column:
    """Whether a value of this type holds nothing: null, blank, false, 0, empty, or a record of such values."""
    if isinstance(kind, T.StructType):
        unused = F.lit(True)
        for f in kind.fields:
            unused = unused & is_unused(value[f.name], f.dataType)
    elif isinstance(kind, T.ArrayType):
        unused = F.size(value) == 0
    elif isinstance(kind, T.StringType):
        unused = ~nonblank(value)
    elif isinstance(kind, T.BooleanType):
        unused = ~value
    elif isinstance(kind, T.NumericType):
        unused = value == 0
    else:
        unused = value.isNull()
    return value.isNull() | unused


def drop_blank_records(df: DataFrame, column: str) -> DataFrame:
    """Removes the records of an array column that hold nothing."""
    kind = df.schema[column].dataType.elementType
    return df.withColumn(column, F.filter(column, lambda r: ~is_unused(r, kind)))


def page_cells(nodes: DataFrame) -> DataFrame:
    """Every table cell with its row, table, text and checkbox state.

    Columns: ``page_id, table_id, table_class, table_name, row_id, cell_id, cell, n_cells, text,
    checked, is_box, is_label, nested_table``.
    """
    tables = nodes.where(F.col("tag") == "table").select(
        "page_id", F.col("node_id").alias("table_id"), F.col("attrs")["class"].alias("table_class"),
        F.col("attrs")["id"].alias("table_name"))
    bodies = nodes.where(F.col("tag").isin("tbody", "thead", "tfoot")).select(
        "page_id", F.col("node_id").alias("owner_id"), F.col("parent_id").alias("table_id"))
    owners = tables.select("page_id", "table_id", F.col("table_id").alias("owner_id")).unionByName(bodies)
    rows = nodes.where(F.col("tag") == "tr").select("page_id", F.col("node_id").alias("row_id"), F.col("parent_id").alias("owner_id"))
    rows = rows.join(owners, ["page_id", "owner_id"]).join(tables, ["page_id", "table_id"]).drop("owner_id")
    cells = nodes.where(F.col("tag") == "td").select(
        "page_id", F.col("parent_id").alias("row_id"), F.col("node_id").alias("cell_id"),
        clean_text(F.coalesce("text", F.lit(""))).alias("text"),
        (F.col("attrs")["class"] == "label").alias("is_label"))
    boxes = nodes.where((F.col("tag") == "input") & (F.col("attrs")["type"] == "checkbox")).groupBy("page_id", "cell_id").agg(
        F.max(F.map_contains_key("attrs", "checked")).alias("checked"))
    nested = nodes.where(F.col("tag") == "table").select("page_id", "cell_id", F.col("node_id").alias("nested_table")).where(
        F.col("cell_id").isNotNull()).groupBy("page_id", "cell_id").agg(F.min("nested_table").alias("nested_table"))
    w = Window.partitionBy("page_id", "row_id").orderBy("cell_id")
    wn = Window.partitionBy("page_id", "row_id")
    return (
        cells.join(rows, ["page_id", "row_id"])
        .join(boxes, ["page_id", "cell_id"], "left")
        .join(nested, ["page_id", "cell_id"], "left")
        .withColumn("cell", F.row_number().over(w))
        .withColumn("n_cells", F.count(F.lit(1)).over(wn))
        .select("page_id", "table_id", "table_class", "table_name", "row_id", "cell_id", "cell", "n_cells", "text",
                F.coalesce("checked", F.lit(False)).alias("checked"), F.col("checked").isNotNull().alias("is_box"),
                F.coalesce("is_label", F.lit(False)).alias("is_label"), "nested_table")
    )


def section_fields(cells: DataFrame) -> DataFrame:
    """``(page_id, section, field, text, checked, is_box)`` from label and value cell pairs of section tables."""
    sec = cells.where(F.col("table_class") == "section")
    labels = sec.where(F.col("is_label") & (F.col("n_cells") == 2) & (F.col("cell") == 1)).select(
        "page_id", "row_id", F.col("table_name").alias("section"), field_name(F.col("text")).alias("field"))
    values = sec.where(F.col("cell") == 2).select("page_id", "row_id", "text", "checked", "is_box")
    return labels.join(values, ["page_id", "row_id"])


def group_records(cells: DataFrame) -> DataFrame:
    """Records of all group tables: ``page_id, group, table_id, record, values, missing``.

    Rows of a table are paired by their running number, so a record whose second row is missing still
    appears. ``values`` maps fields to text; ``missing`` lists the fields without a cell, or the second row.
    """
    g = cells.where((F.col("table_class") == "group") & F.col("table_name").isin(*GROUP_ROWS))
    fields = F.create_map(*(x for name, rows in GROUP_ROWS.items() for x in (F.lit(name), F.array(*(F.array(*map(F.lit, r)) for r in rows)))))
    row = F.dense_rank().over(Window.partitionBy("page_id", "table_id").orderBy("row_id")) - 1
    g = g.withColumns({"row": row, "fields": fields[F.col("table_name")]})
    g = g.withColumn("half", F.pmod("row", F.size("fields"))).withColumn("field", F.get(F.get("fields", F.col("half")), F.col("cell") - 1))
    text = (
        F.when(F.col("is_box"), F.col("checked").cast("string"))
        .when(F.col("table_name").isin(*LABELLED_GROUPS) & F.col("field").contains("_ppb_"), after_first_word(F.col("text")))
        .when(F.col("field") == "general_issue_area", last_word(F.col("text")))
        .otherwise(F.col("text"))
    )
    records = g.where(F.col("field").isNotNull()).groupBy(
        "page_id", F.col("table_name").alias("group"), "table_id", F.floor(F.col("row") / F.size("fields")).cast("int").alias("record")
    ).agg(F.map_from_entries(F.collect_list(F.struct("field", text))).alias("values"), F.max("half").alias("last"), F.first("fields").alias("fields"))
    gaps = F.filter(F.flatten("fields"), lambda f: ~F.map_contains_key("values", f))
    missing = F.when(F.col("last") < F.size("fields") - 1, F.array(F.lit("second row"))).otherwise(gaps)
    return records.select("page_id", "group", "table_id", "record", "values", missing.alias("missing"))


def _typed(text: Column, name: str, kind: T.DataType) -> Column:
    if isinstance(kind, T.BooleanType):
        return text == "true"
    if isinstance(kind, T.DoubleType):
        return (parse_us_percent if name.endswith("percentage") else parse_us_number)(text).cast("double")
    return text


def extract_records(nodes: DataFrame, pages: DataFrame, schema: T.StructType) -> DataFrame:
    """Scraped records of the given pages in the shape of ``schema``.

    ``pages`` has ``page_id`` and ``document_id``; returns ``page_id, document_id, record, errors``, the last a
    list of the gaps found in repeating groups, by path.
    """
    cells = checkpoint_large(page_cells(nodes))
    sections = [f for f in schema.fields if isinstance(f.dataType, T.StructType)]
    value = F.when(F.col("is_box"), F.col("checked").cast("string")).otherwise(F.col("text"))
    fields = section_fields(cells).groupBy("page_id").agg(*(
        F.max(F.when((F.col("section") == s.name) & (F.col("field") == f.name), value)).alias(f"{s.name}.{f.name}")
        for s in sections for f in s.dataType.fields if not isinstance(f.dataType, T.ArrayType)))
    entries = F.struct("group", "table_id", "record", "missing", F.map_entries("values").alias("entries"))  # maps can't be sorted
    groups = group_records(cells).groupBy("page_id").agg(F.transform(
        F.array_sort(F.collect_list(entries)), lambda g: g.withField("values", F.map_from_entries(g["entries"]))).alias("groups"))
    # Spark takes lists for small, whatever they hold, and would send them whole to the driver and every executor.
    out = pages.select("page_id", "document_id").join(fields.hint("merge"), "page_id", "left").join(groups.hint("merge"), "page_id", "left")
    section_of = {f.name: s.name for s in sections for f in s.dataType.fields if isinstance(f.dataType, T.ArrayType)}
    if "lobbying_activities" in section_of:
        kind = schema["lobbying_activities"].dataType["lobbying_activities"].dataType.elementType
        out = out.join(activities(cells, kind).hint("merge"), "page_id", "left")

    def value_of(section: str, f: T.StructField) -> Column:
        if f.name == "lobbying_activities":
            items = F.coalesce("activities", F.array())
        elif isinstance(f.dataType, T.ArrayType):
            kind = f.dataType.elementType
            mine = F.filter(F.coalesce("groups", F.array()), lambda g: g["group"] == f.name)
            items = F.transform(mine, lambda g: F.struct(*(_typed(g["values"][x.name], x.name, x.dataType).alias(x.name) for x in kind.fields)))
        else:
            return _typed(F.col(f"`{section}.{f.name}`"), f.name, f.dataType).cast(f.dataType).alias(f.name)
        return F.filter(items, lambda r: ~is_unused(r, f.dataType.elementType)).cast(f.dataType).alias(f.name)

    record = F.struct("document_id", *(F.struct(*(value_of(s.name, f) for f in s.dataType.fields)).alias(s.name) for s in sections))
    places = F.create_map(*(F.lit(x) for name, section in section_of.items() for x in (name, f"{section}.{name}")))
    gaps = F.flatten(F.transform(F.coalesce("groups", F.array()), lambda g: F.transform(g["missing"], lambda m: F.struct(
        F.concat_ws(".", places[g["group"]], g["record"].cast("string"), F.when(m != "second row", m)).alias("path"),
        F.when(m == "second row", "missing row").otherwise("missing cell").alias("error")))))
    return out.select("page_id", "document_id", record.alias("record"), gaps.cast(ERRORS).alias("errors"))


def activities(cells: DataFrame, activity_type: T.StructType) -> DataFrame:
    """LD-2 lobbying activities: runs of rows that start at an issue-code row, with nested lobbyists."""
    g = cells.where((F.col("table_class") == "group") & (F.col("table_name") == "lobbying_activities"))
    rows = g.groupBy("page_id", "table_id", "row_id").agg(
        F.max("n_cells").alias("n_cells"), F.max("nested_table").alias("nested_table"),
        F.max(F.when(F.col("cell") == 1, F.col("text"))).alias("c1"),
        F.max(F.when(F.col("cell") == 2, F.col("text"))).alias("c2"),
        F.max(F.when(F.col("cell") == 2, F.col("checked"))).alias("b2"),
        F.max(F.when(F.col("cell") == 2, F.col("is_box"))).alias("box2"),
    )
    start = (F.col("n_cells") == 1) & F.col("nested_table").isNull()
    w = Window.partitionBy("page_id", "table_id").orderBy("row_id").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("record", (F.sum(start.cast("int")).over(w) - 1).cast("int")).where(F.col("record") >= 0)
    label = field_name(F.col("c1"))

    def pick(name: str, boolean: bool = False) -> Column:
        v = F.col("b2") if boolean else F.col("c2")
        return F.max(F.when((F.col("n_cells") == 2) & (label == name), v)).alias(name)

    acts = rows.groupBy("page_id", "record").agg(
        F.max(F.when(start, last_word(F.col("c1")))).alias("general_issue_area"),
        pick("specific_issues"), pick("houses_and_agencies_none", True), pick("houses_and_agencies"),
        pick("foreign_entity_interest_none", True), pick("foreign_entity_interest"),
        F.max("nested_table").alias("nested_table"),
    )
    lob_names = ACTIVITY_LOBBYIST
    lob_cells = cells.where(F.col("table_class") == "group").join(
        acts.select("page_id", F.col("nested_table").alias("table_id"), F.col("record").alias("activity")),
        ["page_id", "table_id"])
    lc = lob_cells.withColumn("lrec", F.dense_rank().over(Window.partitionBy("page_id", "table_id").orderBy("row_id")) - 1)
    laggs = [F.max(F.when(F.col("cell") == k, F.when(F.col("is_box"), F.col("checked").cast("string")).otherwise(F.col("text")))).alias(n)
             for k, n in enumerate(lob_names, start=1)]
    lobs = lc.groupBy("page_id", "activity", "lrec").agg(*laggs)
    lob_type = [x for x in activity_type.fields if x.name == "lobbyists"][0].dataType.elementType
    lob_struct = F.struct(F.col("lrec").alias("_r"), *[
        ((F.col(x.name) == "true") if isinstance(x.dataType, T.BooleanType) else F.col(x.name)).alias(x.name)
        for x in lob_type.fields])
    lob_lists = lobs.groupBy("page_id", "activity").agg(F.array_sort(F.collect_list(lob_struct)).alias("lobbyists"))
    acts = acts.join(lob_lists.withColumnRenamed("activity", "record").hint("merge"), ["page_id", "record"], "left")
    item = F.struct(F.col("record").alias("_r"), *[
        (F.transform(F.coalesce(F.col("lobbyists"), F.array()), lambda x: F.struct(*[x[y.name].alias(y.name) for y in lob_type.fields]))
         if f.name == "lobbyists" else F.col(f.name)).alias(f.name)
        for f in activity_type.fields])
    names = [f.name for f in activity_type.fields]
    items = F.array_sort(F.collect_list(item))
    return acts.groupBy("page_id").agg(F.transform(items, lambda x: F.struct(*(x[n].alias(n) for n in names))).alias("activities"))
