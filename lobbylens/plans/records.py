"""Jobs over earlier extractor output: reading, upgrading, typing, modelling and validating records.

Every job reads ``extracted_records`` once, parses each body once (as Variant and as the typed
scraped shape) and then projects; nothing here shuffles except the per-record verdict grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import parse_us_number
from ..operators import contracts as V
from ..operators import records as R
from ..operators.records import decode_quarter, is_true
from ..session import work_path
from ..sources.filing_json import parse_records
from ..sources.sinks import write_partitioned
from ..tables import read_table


def parsed_records(spark: SparkSession, folder: str) -> DataFrame:
    """``extracted_records`` with ``ok``, the upgraded body as Variant and the typed LD-1 / LD-2 structs."""
    return parse_records(read_table(spark, folder, "extracted_records"))


def read_filing_json(spark: SparkSession, folder: str) -> DataFrame:
    """Per record file: whether it parses as one object, its key count, old-layout marker and document id."""
    return R.read_filing_json(read_table(spark, folder, "extracted_records"))


def upgrade_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Per parsing record: how many older keys were renamed, the amendment flag and issue-code count after upgrade."""
    return R.upgrade_layout(parsed_records(spark, folder))


def decode_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Quarter and expense method of every report from its exclusive checkboxes, with conflict flags."""
    return R.decode_one_hot(parsed_records(spark, folder))


def decode_priority_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Under-5,000 income and expense flags of reports; registration name of registrations."""
    return R.decode_priority_flags(parsed_records(spark, folder))


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Raw date fields of every record parsed with the first fitting US format; the rest flagged."""
    return R.normalize_dates(parsed_records(spark, folder))


def normalize_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Money amounts and ownership shares typed as exact decimals; unparseable cells flagged."""
    return R.number_cells(parsed_records(spark, folder))


def build_disclosures(spark: SparkSession, folder: str) -> DataFrame:
    """Disclosure header of every registration."""
    return R.build_disclosures(parsed_records(spark, folder))


def build_registrants(spark: SparkSession, folder: str) -> DataFrame:
    """Registrant of every registration as a person or an organization with its register identifiers."""
    return R.build_registrants(parsed_records(spark, folder))


def build_contact_details(spark: SparkSession, folder: str) -> DataFrame:
    """Address, principal place of business, phone and email of registrants and clients."""
    return R.build_contact_details(parsed_records(spark, folder))


def build_main_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Contact person of each registrant with a main-contact post from the effective date."""
    return R.build_main_contacts(parsed_records(spark, folder))


def build_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Client organization of every registration."""
    return R.build_clients(parsed_records(spark, folder))


def build_foreign_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Foreign entities of registrations with their contribution and ownership share."""
    return R.build_foreign_entities(parsed_records(spark, folder))


def build_lobbyists(spark: SparkSession, folder: str) -> DataFrame:
    """Lobbyists of registrations with their covered official position."""
    return R.build_lobbyists(parsed_records(spark, folder))


def build_affiliates(spark: SparkSession, folder: str) -> DataFrame:
    """Affiliated organizations of registrations, each once, in order."""
    return R.build_affiliates(parsed_records(spark, folder))


def build_events(spark: SparkSession, folder: str) -> DataFrame:
    """Participants of each registration event, in order, with the agenda size."""
    return R.build_events(parsed_records(spark, folder))


def registration_ocd_transform(spark: SparkSession, folder: str, created_at=None) -> DataFrame:
    """Every registration as one nested disclosure document, written partitioned by year and period.

    Returns the written documents: ``record_path, year, period`` and the ``disclosure`` struct.
    """
    docs = R.assemble_disclosures(parsed_records(spark, folder), created_at)
    out = work_path(spark, "registration_ocd_transform")
    write_partitioned(docs, out, ["year", "period"])
    return spark.read.parquet(out).select("record_path", "year", "period", "disclosure")


def check_structure(spark: SparkSession, folder: str) -> DataFrame:
    """Missing keys, wrong JSON types and unknown keys of every record against its scraped shape."""
    return V.check_structure(parsed_records(spark, folder))


def check_values(spark: SparkSession, folder: str) -> DataFrame:
    """Pattern, issue-code and amount-floor violations of every parsing record."""
    return V.check_values(parsed_records(spark, folder))


def check_formats(spark: SparkSession, folder: str) -> DataFrame:
    """UUID, URL, email and date-time format violations of every parsing record."""
    return V.check_formats(parsed_records(spark, folder))


def check_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Registrant and client variant of every registration and whether the record fits it."""
    return V.check_variants(parsed_records(spark, folder))


def check_items(spark: SparkSession, folder: str) -> DataFrame:
    """Per-element rules on lobbyists, foreign entities and activities of every parsing record."""
    return V.check_items(parsed_records(spark, folder))


def flat_registrations(parsed: DataFrame) -> DataFrame:
    """Scraped LD-1 records in the flat registration shape: sections unwrapped, IDs in the registrant."""
    d = F.col("ld1")
    r, c = d["registrant"], d["client"]
    ids = d["identifiers"]
    return R.ld1_records(parsed).select(
        "record_path", "year", "period",
        F.col("document_id"),
        d["registration_type"].alias("registration_type"),
        F.struct(d["datetimes"]["effective_date"].alias("effective_date"),
                 d["signature"]["signature_date"].alias("signature_date")).alias("datetimes"),
        r.withField("registrant_house_id", ids["registrant_house_id"])
         .withField("registrant_senate_id", ids["registrant_senate_id"]).alias("registrant"),
        c.alias("client"),
        R._arr(d["lobbyists"]["lobbyists"]).alias("lobbyists"),
        F.transform(R._arr(d["lobbying_issues"]["lobbying_issues"]), lambda i: i["general_issue_area"]).alias("lobbying_issues"),
        d["lobbying_issues_detail"]["lobbying_issues_detail"].alias("lobbying_issues_detail"),
        d["affiliated_organizations"]["affiliated_organizations_url"].alias("affiliated_organizations_url"),
        R._arr(d["affiliated_organizations"]["affiliated_organizations"]).alias("affiliated_organizations"),
        R.typed_foreign_entities().alias("foreign_entities"),
        d["signature"]["signature"].alias("signature"),
    )


def flat_reports(parsed: DataFrame) -> DataFrame:
    """Scraped LD-2 records in the flat report shape: quarter, method and thresholds decoded.

    Activities are emptied when the no-activity box is ticked.
    """
    d = F.col("ld2")
    rt, inc, exp = d["report_type"], d["income"], d["expenses"]
    quarter, quarter_conflict = decode_quarter(rt)
    method, method_conflict = R._one_hot([(exp["expense_method_a"], "a"), (exp["expense_method_b"], "b"), (exp["expense_method_c"], "c")])
    acts = R._arr(d["lobbying_activities"]["lobbying_activities"])
    return parsed.where(F.col("ok") & (F.col("form") == "LD2")).select(
        "record_path", "year", "period",
        F.col("document_id"),
        d["registrant"].withField("client_registrant_senate_id", d["identifiers"]["client_registrant_senate_id"])
        .withField("client_registrant_house_id", d["identifiers"]["client_registrant_house_id"]).alias("registrant"),
        d["client"].alias("client"),
        rt["year"].alias("report_year"),
        quarter.alias("report_quarter"), quarter_conflict.alias("quarter_conflict"),
        is_true(rt["is_amendment"]).alias("is_amendment"), is_true(rt["is_termination"]).alias("is_termination"),
        rt["termination_date"].alias("termination_date"),
        is_true(rt["no_activity"]).alias("no_activity"),
        parse_us_number(inc["income_amount"]).cast("decimal(18,2)").alias("income_amount"),
        R._lt_flag(inc["income_less_than_five_thousand"], inc["income_five_thousand_or_more"]).alias("income_lt_5000"),
        parse_us_number(exp["expense_amount"]).cast("decimal(18,2)").alias("expense_amount"),
        R._lt_flag(exp["expense_less_than_five_thousand"], exp["expense_five_thousand_or_more"]).alias("expense_lt_5000"),
        method.alias("expense_method"), method_conflict.alias("method_conflict"),
        F.when(is_true(rt["no_activity"]), F.filter(acts, lambda a: F.lit(False))).otherwise(acts).alias("lobbying_activities"),
        d["registration_update"].alias("registration_update"),
        d["signature"]["signature"].alias("signature"),
        d["signature"]["signature_date"].alias("signature_date"),
    )


def flatten_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Every parsing LD-1 record in the flat registration shape the contracts expect."""
    return flat_registrations(parsed_records(spark, folder))


def flatten_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Every parsing LD-2 record in the flat report shape the contracts expect."""
    return flat_reports(parsed_records(spark, folder))


def validate_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of every LD-1 record, valid or invalid, with every offending field, value and message."""
    return V.verdicts(parsed_records(spark, folder), "LD1")


def validate_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of every LD-2 record, valid or invalid, with every offending field, value and message."""
    return V.verdicts(parsed_records(spark, folder), "LD2")


def filing_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every extracted LD-1 and LD-2 record and write the verdicts partitioned by form.

    Returns one row per record: ``record_path, document_id, form, verdict, n_violations, violations``.
    """
    v = V.verdicts(parsed_records(spark, folder))
    out = work_path(spark, "filing_validation")
    write_partitioned(v, out, ["form"])
    return spark.read.parquet(out).select("record_path", "document_id", "form", "verdict", "n_violations", "violations")
