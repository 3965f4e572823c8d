"""Who stands behind each client: affiliates and foreign entities, kept current from registrations and later reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numbers import DECIMAL, parse_us_percent
from ..functions.text import graph_profile, nonblank
from .forms import extract_registration_updates, extract_registrations, extract_reports

ENTRY = "array<struct<kind:string, name:string, country:string, ownership_share:decimal(18,6), declares:boolean, place:int>>"


def _name(text: Column) -> Column:
    return F.lower(graph_profile(text))


def _entries(records: Column, kind: str, declares: bool, share: Column | None = None) -> Column:
    """The named affiliates or foreign entities of one list, in page order."""
    prefix = "affiliated_organization" if kind == "affiliate" else "foreign_entity"

    def entry(r: Column, i: Column) -> Column:
        country = r[f"{prefix}_country"] if declares else F.lit(None)
        percentage = F.lit(None)
        if declares and kind == "foreign_entity":
            percentage = share(r[f"{prefix}_ownership_percentage"])
        return F.struct(F.lit(kind), _name(r[f"{prefix}_name"]), country, percentage.cast(DECIMAL), F.lit(declares), i.cast("int"))

    return F.transform(records, entry).cast(ENTRY)


def interest_events(registrations: DataFrame, reports: DataFrame) -> DataFrame:
    """One row per affiliate or foreign entity that a document declares or withdraws."""
    ok = F.col("ok")
    registered = registrations.where(ok).select(
        "document_id", "posted_at", F.col("record.identifiers.registrant_senate_id").alias("registrant_id"), F.col("record.client.client_name").alias("client"),
        F.concat(
            _entries(F.col("record.affiliated_organizations.affiliated_organizations"), "affiliate", True),
            _entries(F.col("record.foreign_entities.foreign_entities"), "foreign_entity", True, parse_us_percent)).alias("entries"))
    update = F.col("record.registration_update")
    reported = reports.where(ok).select(
        "document_id", "posted_at", F.substring_index(F.col("record.identifiers.client_registrant_senate_id"), "-", 1).alias("registrant_id"),
        F.col("record.client.client_name").alias("client"),
        F.concat(
            _entries(update["removed_affiliated_organizations"], "affiliate", False),
            _entries(update["removed_foreign_entities"], "foreign_entity", False),
            _entries(update["added_affiliated_organizations"], "affiliate", True),
            _entries(update["added_foreign_entities"], "foreign_entity", True, lambda share: share)).alias("entries"))
    events = registered.unionByName(reported).withColumns({"registrant_id": F.trim("registrant_id"), "client": _name(F.col("client"))})
    events = events.where(nonblank(F.col("registrant_id")) & nonblank(F.col("client")))
    return events.withColumn("e", F.explode("entries")).select("document_id", "posted_at", "registrant_id", "client", "e.*").where(
        nonblank(F.col("name")))


def current_interests(events: DataFrame) -> DataFrame:
    """The state of every interest ever declared, after all documents in order of date; a document's removals come first."""
    keys = ["registrant_id", "client", "kind", "name"]
    step = F.struct("posted_at", "document_id", "declares", "place")
    steps = events.withColumn("step", step).withColumn(
        "declared", F.max(F.when(F.col("declares"), F.col("step"))).over(Window.partitionBy(*keys)))
    withdrawn = F.min(F.when(~F.col("declares") & (F.col("step") > F.col("declared")), F.col("posted_at")))
    last = F.max(F.when(F.col("step") == F.col("declared"), F.struct("posted_at", "country", "ownership_share")))
    return steps.where(F.col("declared").isNotNull()).groupBy(*keys).agg(last.alias("last"), withdrawn.alias("withdrawn_at")).select(
        *keys, F.col("withdrawn_at").isNull().alias("active"), F.col("last.posted_at").alias("declared_at"), "withdrawn_at",
        "last.country", "last.ownership_share")


def declared_interests(spark: SparkSession, folder: str) -> DataFrame:
    """Affiliates and foreign entities behind each client of a registrant: those registered or added, less those removed."""
    reports = extract_reports(spark, folder).unionByName(extract_registration_updates(spark, folder))
    return current_interests(interest_events(extract_registrations(spark, folder), reports))
