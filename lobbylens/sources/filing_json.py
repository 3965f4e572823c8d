"""Extractor JSON records: one document per file, in the current or the older field layout.

Bodies are upgraded to the current field names with key-only text rewrites, then read twice:
as Variant (so absent, null and wrong JSON types stay distinct for the contract checks) and as
typed structs of the scraped LD-1 and LD-2 shapes (for modelling and flattening).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Older field names and their current names. Where an object has both, the current one wins.
KEY_RENAMES = (
    ("amendment", "is_amendment"),
    ("registrant_contact", "registrant_contact_name"),
    ("registrant_phone", "registrant_contact_phone"),
    ("registrant_email", "registrant_contact_email"),
    ("issue_code", "general_issue_area"),
    ("organization_lobbying_firm", "organization_or_lobbying_firm"),
    ("report", "report_type"),
    ("report_year", "year"),
    ("report_quarter_one", "quarter_one"),
    ("report_quarter_two", "quarter_two"),
    ("report_quarter_three", "quarter_three"),
    ("report_quarter_four", "quarter_four"),
    ("report_is_amendment", "is_amendment"),
    ("report_is_termination", "is_termination"),
    ("report_termination_date", "termination_date"),
    ("report_no_activity", "no_activity"),
    ("lobbyist_covered_position", "lobbyist_covered_official_position"),
    ("removed_lobbyist_first_name", "lobbyist_first_name"),
    ("removed_lobbyist_last_name", "lobbyist_last_name"),
    ("removed_lobbyist_suffix", "lobbyist_suffix"),
)
# Prefix renames: client_new_address -> client_address, and so on.
PREFIX_RENAMES = (("client_new_", "client_"),)
# Keys that mark a record written under the older layout.
OLD_LAYOUT_KEYS = ("report", "issue_code", "amendment", "registrant_email", "organization_lobbying_firm")
OLD_LAYOUT_PREFIXES = ("client_new_",)

_OLD_KEY = '"(?:' + "|".join([old for old, _ in KEY_RENAMES] + [old + r"\w+" for old, _ in PREFIX_RENAMES]) + r')"\s*:'
_KEY = r'(?<![\\\w])"{name}"(\s*:)'


def _key_re(name: str) -> str:
    return _KEY.format(name=name)


def count_keys(body: Column, pattern_name: str) -> Column:
    """Number of object keys matching ``pattern_name`` (a regex over the key text) anywhere in a JSON text."""
    return F.regexp_count(body, F.lit(_key_re(pattern_name)))


# Parts of a JSON text: a string, an object with up to eight levels below it (the layouts have three), and
# whatever stands between two keys of the same object.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_OBJECT = r"\{(?:[^\"{}]++|" + _STRING + r")*+\}"
for _ in range(8):
    _OBJECT = r"\{(?:[^\"{}]++|" + _STRING + "|" + _OBJECT + r")*+\}"
_BETWEEN = r"(?:[^\"{},]++|,|" + _STRING + "|" + _OBJECT + ")*?"
_VALUE = r"\s*:\s*(?:" + _STRING + "|" + _OBJECT + r"|[^\s,\"{}\[\]]++)\s*"


def drop_superseded(body: Column) -> Column:
    """JSON text without those older keys whose current name is in the same object."""
    pairs = [(old, new, new) for old, new in KEY_RENAMES]
    pairs += [(old + r"(\w+)", new + r"\1", new + r"(\w+)") for old, new in PREFIX_RENAMES]
    for old, new, first in pairs:
        body = F.regexp_replace(body, f'"{old}"{_VALUE},(?={_BETWEEN}"{new}"\\s*:)', "")
        again = old.replace(r"(\w+)", r"\2")
        body = F.regexp_replace(body, f'("{first}"\\s*:{_BETWEEN}),\\s*"{again}"{_VALUE}', "$1")
    return body


def upgrade_body(body: Column) -> Column:
    """JSON text with older keys renamed to the current layout; values are untouched."""
    s = F.when(F.regexp_like(body, F.lit(_OLD_KEY)), drop_superseded(body)).otherwise(body)
    for old, new in KEY_RENAMES:
        s = F.regexp_replace(s, _key_re(old), f'"{new}"$1')
    for old, new in PREFIX_RENAMES:
        s = F.regexp_replace(s, r'(?<![\\\w])"' + old + r'(\w+)"(\s*:)', f'"{new}$1"$2')
    return s


def renamed_key_count(body: Column) -> Column:
    """How many keys of a body the upgrade renames."""
    n = F.lit(0)
    for old, _ in KEY_RENAMES:
        n = n + count_keys(body, old)
    for old, _ in PREFIX_RENAMES:
        n = n + count_keys(body, old + r"\w+")
    return n.cast("int")


def has_old_layout(body: Column) -> Column:
    c = F.lit(False)
    for k in OLD_LAYOUT_KEYS:
        c = c | F.regexp_like(body, F.lit(_key_re(k)))
    for p in OLD_LAYOUT_PREFIXES:
        c = c | F.regexp_like(body, F.lit(_key_re(p + r"\w*")))
    return c


LOBBYIST = (
    "struct<lobbyist_first_name:string, lobbyist_last_name:string, lobbyist_suffix:string, "
    "lobbyist_covered_official_position:string>"
)
AFFILIATE = (
    "struct<affiliated_organization_name:string, affiliated_organization_address:string, "
    "affiliated_organization_city:string, affiliated_organization_state:string, affiliated_organization_zip:string, "
    "affiliated_organization_country:string, affiliated_organization_ppb_city:string, "
    "affiliated_organization_ppb_state:string, affiliated_organization_ppb_country:string>"
)
FOREIGN_ENTITY = (
    "struct<foreign_entity_name:string, foreign_entity_address:string, foreign_entity_city:string, "
    "foreign_entity_state:string, foreign_entity_country:string, foreign_entity_ppb_city:string, "
    "foreign_entity_ppb_state:string, foreign_entity_ppb_country:string, foreign_entity_amount:string, "
    "foreign_entity_ownership_percentage:string>"
)

# The scraped registration (LD-1) record.
LD1_SCHEMA = f"""
document_id string,
registration_type struct<new_registrant:boolean, new_client_for_existing_registrant:boolean, is_amendment:boolean>,
datetimes struct<effective_date:string>,
identifiers struct<registrant_house_id:string, registrant_senate_id:string>,
registrant struct<organization_or_lobbying_firm:boolean, self_employed_individual:boolean, registrant_org_name:string,
  registrant_individual_prefix:string, registrant_individual_firstname:string, registrant_individual_lastname:string,
  registrant_address_one:string, registrant_address_two:string, registrant_city:string, registrant_state:string,
  registrant_zip:string, registrant_country:string, registrant_ppb_city:string, registrant_ppb_state:string,
  registrant_ppb_zip:string, registrant_ppb_country:string, registrant_international_phone:boolean,
  registrant_contact_name:string, registrant_contact_phone:string, registrant_contact_email:string,
  registrant_general_description:string>,
client struct<client_self:boolean, client_name:string, client_address:string, client_city:string, client_state:string,
  client_zip:string, client_country:string, client_ppb_city:string, client_ppb_state:string, client_ppb_zip:string,
  client_ppb_country:string, client_general_description:string>,
lobbyists struct<lobbyists:array<{LOBBYIST}>>,
lobbying_issues struct<lobbying_issues:array<struct<general_issue_area:string>>>,
lobbying_issues_detail struct<lobbying_issues_detail:string>,
affiliated_organizations struct<affiliated_organizations_no:boolean, affiliated_organizations_yes:boolean,
  affiliated_organizations_url:string, affiliated_organizations:array<{AFFILIATE}>>,
foreign_entities struct<foreign_entities_no:boolean, foreign_entities_yes:boolean, foreign_entities:array<{FOREIGN_ENTITY}>>,
signature struct<signature:string, signature_date:string>
"""

# The scraped report (LD-2) record.
LD2_SCHEMA = f"""
document_id string,
registrant struct<organization_or_lobbying_firm:boolean, self_employed_individual:boolean, registrant_name:string,
  registrant_address_one:string, registrant_address_two:string, registrant_city:string, registrant_state:string,
  registrant_zip:string, registrant_country:string, registrant_ppb_city:string, registrant_ppb_state:string,
  registrant_ppb_zip:string, registrant_ppb_country:string, registrant_contact_name_prefix:string,
  registrant_contact_name:string, registrant_contact_phone:string, registrant_contact_email:string>,
identifiers struct<client_registrant_senate_id:string, client_registrant_house_id:string>,
client struct<client_self:boolean, client_state_or_local_government:boolean, client_name:string>,
report_type struct<year:string, quarter_one:boolean, quarter_two:boolean, quarter_three:boolean, quarter_four:boolean,
  is_amendment:boolean, is_termination:boolean, termination_date:string, no_activity:boolean>,
income struct<income_less_than_five_thousand:boolean, income_five_thousand_or_more:boolean, income_amount:string>,
expenses struct<expense_less_than_five_thousand:boolean, expense_five_thousand_or_more:boolean, expense_amount:string,
  expense_method_a:boolean, expense_method_b:boolean, expense_method_c:boolean>,
signature struct<signature:string, signature_date:string>,
lobbying_activities struct<lobbying_activities:array<struct<general_issue_area:string, specific_issues:string,
  houses_and_agencies_none:boolean, houses_and_agencies:string,
  lobbyists:array<struct<lobbyist_first_name:string, lobbyist_last_name:string, lobbyist_suffix:string,
    lobbyist_covered_official_position:string, lobbyist_is_new:boolean>>,
  foreign_entity_interest_none:boolean, foreign_entity_interest:string>>>,
registration_update struct<client_address:string, client_city:string, client_state:string, client_zip:string,
  client_country:string, client_ppb_city:string, client_ppb_state:string, client_ppb_zip:string,
  client_ppb_country:string, client_general_description:string,
  removed_lobbyists:array<struct<lobbyist_first_name:string, lobbyist_last_name:string, lobbyist_suffix:string>>,
  removed_lobbying_issues:array<struct<general_issue_area:string>>,
  added_affiliated_organizations:array<{AFFILIATE}>,
  removed_affiliated_organizations:array<struct<affiliated_organization_name:string>>,
  added_foreign_entities:array<{FOREIGN_ENTITY}>,
  removed_foreign_entities:array<struct<foreign_entity_name:string>>>
"""


def parse_records(records: DataFrame) -> DataFrame:
    """Add ``ok`` (body is one JSON object), ``body_v`` (upgraded body as Variant) and ``rec`` structs.

    ``ld1`` holds the typed LD-1 record for rows of form LD1, ``ld2`` the LD-2 record for LD2.
    Scalars typed as strings keep numbers as their JSON text, so nothing is lost in the read.
    """
    up = upgrade_body(F.col("body"))
    v = F.try_parse_json(F.col("body_up"))
    opts = {"mode": "PERMISSIVE"}
    out = records.withColumn("body_up", up).withColumn("body_v", v)
    ok = F.col("body_v").isNotNull() & F.schema_of_variant(F.col("body_v")).startswith("OBJECT")
    return (
        out.withColumn("ok", F.coalesce(ok, F.lit(False)))
        .withColumn("ld1", F.when(F.col("ok") & (F.col("form") == "LD1"), F.from_json("body_up", LD1_SCHEMA, opts)))
        .withColumn("ld2", F.when(F.col("ok") & (F.col("form") == "LD2"), F.from_json("body_up", LD2_SCHEMA, opts)))
    )


def vget(v: Column, path: str) -> Column:
    """Variant at a JSON path (``$.a.b[0]``); null when absent."""
    return F.try_variant_get(v, path, "variant")


def json_type(v: Column) -> Column:
    """JSON type name of a Variant value: object, array, string, number, boolean or null."""
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .when(s == "VOID", "null")
        .otherwise("number")
    )
