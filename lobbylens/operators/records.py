"""Operators on extractor records: layout upgrade, decoding, typing and the disclosure model.

Everything here is a projection of one record at a time (no shuffle): nested sections are read
with struct field access and higher-order array functions, raw JSON types through Variant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_form_date
from ..functions.numbers import DECIMAL, parse_us_number, parse_us_percent
from ..functions.text import join_nonblank, nonblank, strip_unicode_ws
from ..sources.filing_json import count_keys, has_old_layout, json_type, renamed_key_count, vget

def is_true(c: Column) -> Column:
    """True only for a boolean true; null and false give false."""
    return F.coalesce(c == F.lit(True), F.lit(False))


def read_filing_json(records: DataFrame) -> DataFrame:
    """Per record: whether the body is one JSON object, its key count, old-layout marker and document id."""
    v = F.try_parse_json(F.col("body"))
    ok = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    doc_id = vget(v, "$.document_id")
    return records.select(
        "record_path",
        ok.alias("ok"),
        F.when(ok, F.size(F.json_object_keys(F.col("body")))).cast("int").alias("n_keys"),
        F.when(ok, has_old_layout(F.col("body"))).otherwise(F.lit(False)).alias("has_old_layout"),
        F.when(ok & (json_type(doc_id) == "string"), doc_id.cast("string")).alias("document_id"),
    )


def upgrade_layout(parsed: DataFrame) -> DataFrame:
    """Per parsing record: keys renamed, the amendment flag after upgrade, and issue codes at any depth."""
    v = F.col("body_v")
    amend = F.coalesce(vget(v, "$.registration_type.is_amendment"), vget(v, "$.report_type.is_amendment"))
    return parsed.where("ok").select(
        "record_path",
        renamed_key_count(F.col("body")).alias("n_renamed"),
        F.when(json_type(amend) == "boolean", amend.cast("boolean")).alias("is_amendment"),
        count_keys(F.col("body_up"), "general_issue_area").cast("int").alias("n_issue_codes"),
    )


def _one_hot(boxes: list[tuple[Column, str]]) -> tuple[Column, Column]:
    ticked = F.array_compact(F.array(*[F.when(is_true(c), F.lit(label)) for c, label in boxes]))
    return F.when(F.size(ticked) == 1, F.get(ticked, 0)), F.size(ticked) > 1


def decode_quarter(report_type: Column) -> tuple[Column, Column]:
    """Quarter label of a report's exclusive quarter boxes, and whether several are ticked."""
    r = report_type
    return _one_hot([(r["quarter_one"], "Q1"), (r["quarter_two"], "Q2"), (r["quarter_three"], "Q3"), (r["quarter_four"], "Q4")])


def decode_one_hot(parsed: DataFrame) -> DataFrame:
    """Quarter and expense method of reports from their exclusive checkboxes, with conflict flags."""
    e = F.col("ld2.expenses")
    q, qc = decode_quarter(F.col("ld2.report_type"))
    m, mc = _one_hot([(e["expense_method_a"], "a"), (e["expense_method_b"], "b"), (e["expense_method_c"], "c")])
    return parsed.where(F.col("ok") & (F.col("form") == "LD2")).select(
        "record_path", q.alias("quarter"), qc.alias("quarter_conflict"), m.alias("expense_method"), mc.alias("method_conflict")
    )


def _lt_flag(under: Column, over: Column) -> Column:
    return F.when(is_true(under), F.lit(True)).when(is_true(over), F.lit(False))


def registration_name(ld1: Column) -> Column:
    rt = ld1["registration_type"]
    return (
        F.when(is_true(rt["new_registrant"]), F.lit("New Client, New Registrant"))
        .when(is_true(rt["is_amendment"]), F.lit("Amended Registration"))
        .otherwise(F.lit("New Client"))
    )


def decode_priority_flags(parsed: DataFrame) -> DataFrame:
    """Under-5,000 flags of reports and the registration name of registrations, first true flag wins."""
    inc, exp = F.col("ld2.income"), F.col("ld2.expenses")
    ld2 = F.col("form") == "LD2"
    ld1 = F.col("form") == "LD1"
    return parsed.where("ok").select(
        "record_path", "form",
        F.when(ld2, _lt_flag(inc["income_less_than_five_thousand"], inc["income_five_thousand_or_more"])).alias("income_lt"),
        F.when(ld2, _lt_flag(exp["expense_less_than_five_thousand"], exp["expense_five_thousand_or_more"])).alias("expense_lt"),
        F.when(ld1, registration_name(F.col("ld1"))).alias("registration_name"),
    )


DATE_FIELDS = {
    "LD1": ("datetimes.effective_date", "signature.signature_date"),
    "LD2": ("signature.signature_date", "report_type.termination_date"),
}


def normalize_dates(parsed: DataFrame) -> DataFrame:
    """One row per date field present as a string: raw text, parsed wall-clock time and a flag."""
    v = F.col("body_v")
    cells = []
    for form, fields in DATE_FIELDS.items():
        for f in fields:
            cells.append(F.when(F.col("form") == form, F.struct(F.lit(f).alias("field"), vget(v, "$." + f).alias("x"))))
    rows = parsed.where("ok").select("record_path", F.explode(F.array_compact(F.array(*cells))).alias("c"))
    rows = rows.where(json_type(F.col("c.x")) == "string").select("record_path", "c.field", F.col("c.x").cast("string").alias("raw"))
    value = parse_form_date(F.col("raw"))
    return rows.select("record_path", "field", "raw", value.alias("value"), (nonblank(F.col("raw")) & value.isNull()).alias("flagged"))


def _typed_number(x: Column, percent: bool, absent_zero: bool) -> tuple[Column, Column, Column]:
    """(raw JSON text, exact value, flagged) of a Variant cell."""
    t = json_type(x)
    text = x.cast("string")
    parsed_text = parse_us_percent(text) if percent else parse_us_number(text)
    value = (
        F.when(x.isNull(), F.lit(0).cast(DECIMAL) if absent_zero else F.lit(None).cast(DECIMAL))
        .when(t == "number", text.try_cast(DECIMAL))
        .when(t == "string", parsed_text)
    )
    raw = F.to_json(x)
    flagged = F.coalesce(
        (t == "string") & nonblank(text) & parsed_text.isNull()
        | (t == "number") & text.try_cast(DECIMAL).isNull()
        | ((t != "string") & (t != "number") & (t != "null")),
        F.lit(False),
    )
    return raw, value, flagged


def number_cells(parsed: DataFrame) -> DataFrame:
    """Money and share cells of records: ``record_path, field, position, raw, value, flagged``."""
    v = F.col("body_v")
    ld2 = parsed.where(F.col("ok") & (F.col("form") == "LD2")).select(
        "record_path",
        F.explode(F.array(
            F.struct(F.lit("income_amount").alias("field"), vget(v, "$.income.income_amount").alias("x")),
            F.struct(F.lit("expense_amount").alias("field"), vget(v, "$.expenses.expense_amount").alias("x")),
        )).alias("c"),
    ).select("record_path", "c.field", F.lit(None).cast("int").alias("position"), F.col("c.x").alias("x"), F.lit(False).alias("pct"), F.lit(False).alias("absent_zero"))
    fes = F.try_variant_get(v, "$.foreign_entities.foreign_entities", "array<variant>")
    ld1 = parsed.where(F.col("ok") & (F.col("form") == "LD1")).select(
        "record_path", F.posexplode(F.coalesce(fes, F.array())).alias("position", "e")
    ).select(
        "record_path", "position",
        F.explode(F.array(
            F.struct(F.lit("foreign_entity_amount").alias("field"), vget(F.col("e"), "$.foreign_entity_amount").alias("x"), F.lit(False).alias("pct")),
            F.struct(F.lit("foreign_entity_ownership_percentage").alias("field"), vget(F.col("e"), "$.foreign_entity_ownership_percentage").alias("x"), F.lit(True).alias("pct")),
        )).alias("c"),
    ).select("record_path", "c.field", F.col("position").cast("int"), F.col("c.x").alias("x"), F.col("c.pct").alias("pct"), F.lit(True).alias("absent_zero"))
    cells = ld2.unionByName(ld1)
    pct = F.col("pct")
    raw_n, val_n, flag_n = _typed_number(F.col("x"), False, False)
    raw_p, val_p, flag_p = _typed_number(F.col("x"), True, False)
    absent_zero = F.col("absent_zero") & F.col("x").isNull()
    return cells.select(
        "record_path", "field", "position", raw_n.alias("raw"),
        F.when(absent_zero, F.lit(0).cast(DECIMAL)).when(pct, val_p).otherwise(val_n).alias("value"),
        F.when(pct, flag_p).otherwise(flag_n).alias("flagged"),
    )


# --- the disclosure model of registrations -------------------------------------------------

def ld1_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("ok") & (F.col("form") == "LD1"))


def registrant_name(ld1: Column) -> Column:
    r = ld1["registrant"]
    person = join_nonblank([r["registrant_individual_prefix"], r["registrant_individual_firstname"], r["registrant_individual_lastname"]], " ")
    return F.when(is_true(r["self_employed_individual"]), person).otherwise(r["registrant_org_name"])


def lobbyist_name(lob: Column) -> Column:
    base = F.concat(F.coalesce(lob["lobbyist_first_name"], F.lit("")), F.lit(" "), F.coalesce(lob["lobbyist_last_name"], F.lit("")))
    return F.when(nonblank(lob["lobbyist_suffix"]), F.concat(base, F.lit(" "), lob["lobbyist_suffix"])).otherwise(base)


def _arr(c: Column) -> Column:
    return F.coalesce(c, F.array())


def build_disclosures(parsed: DataFrame) -> DataFrame:
    d = F.col("ld1")
    return ld1_records(parsed).select(
        "record_path",
        F.concat(F.lit("ocd-disclosure/"), F.col("document_id")).alias("disclosure_id"),
        "document_id",
        parse_form_date(d["datetimes"]["effective_date"]).alias("effective_date"),
        parse_form_date(d["signature"]["signature_date"]).alias("submitted_date"),
        registration_name(d).alias("registration_name"),
        d["lobbying_issues_detail"]["lobbying_issues_detail"].alias("issues_detail"),
        F.lit(1).alias("n_documents"),
    )


def build_registrants(parsed: DataFrame) -> DataFrame:
    d = F.col("ld1")
    ids = d["identifiers"]
    return ld1_records(parsed).select(
        "record_path",
        F.when(is_true(d["registrant"]["self_employed_individual"]), "person").otherwise("organization").alias("kind"),
        registrant_name(d).alias("name"),
        F.array(
            F.struct(F.lit("LDA/registrant_house_id").alias("scheme"), ids["registrant_house_id"].alias("identifier")),
            F.struct(F.lit("LDA/registrant_senate_id").alias("scheme"), ids["registrant_senate_id"].alias("identifier")),
        ).alias("identifiers"),
    )


def build_contact_details(parsed: DataFrame) -> DataFrame:
    d = F.col("ld1")
    r, c = d["registrant"], d["client"]
    def detail(party: str, kind: str, value: Column) -> Column:
        return F.struct(F.lit(party).alias("party"), F.lit(kind).alias("detail_type"), value.alias("value"))

    details = F.array(
        detail("registrant", "address", join_nonblank(
            [r[f"registrant_{p}"] for p in ("address_one", "address_two", "city", "state", "zip", "country")], "; ")),
        detail("registrant", "ppb", join_nonblank([r[f"registrant_ppb_{p}"] for p in ("city", "state", "zip", "country")], "; ")),
        detail("registrant", "voice", r["registrant_contact_phone"]),
        detail("registrant", "email", r["registrant_contact_email"]),
        detail("client", "address", join_nonblank([c[f"client_{p}"] for p in ("address", "city", "state", "zip", "country")], "; ")),
        detail("client", "ppb", join_nonblank([c[f"client_ppb_{p}"] for p in ("city", "state", "zip", "country")], "; ")),
    )
    return ld1_records(parsed).select("record_path", F.inline(details)).where(nonblank(F.col("value")))


def build_main_contacts(parsed: DataFrame) -> DataFrame:
    d = F.col("ld1")
    r = d["registrant"]
    return ld1_records(parsed).where(nonblank(r["registrant_contact_name"])).select(
        "record_path",
        strip_unicode_ws(r["registrant_contact_name"]).alias("name"),
        r["registrant_contact_phone"].alias("phone"),
        r["registrant_contact_email"].alias("email"),
        F.lit("main_contact").alias("post"),
        parse_form_date(d["datetimes"]["effective_date"]).alias("start_date"),
    )


def build_clients(parsed: DataFrame) -> DataFrame:
    c = F.col("ld1.client")
    return ld1_records(parsed).select(
        "record_path", c["client_name"].alias("name"), is_true(c["client_self"]).alias("self_client"),
        c["client_general_description"].alias("description"), F.lit("organization").alias("kind"),
    )


def build_foreign_entities(parsed: DataFrame) -> DataFrame:
    fes = F.try_variant_get(F.col("body_v"), "$.foreign_entities.foreign_entities", "array<variant>")
    rows = ld1_records(parsed).select("record_path", F.posexplode(F.coalesce(fes, F.array())).alias("position", "e"))
    e = F.col("e")
    _, amount, _ = _typed_number(vget(e, "$.foreign_entity_amount"), False, True)
    _, share, _ = _typed_number(vget(e, "$.foreign_entity_ownership_percentage"), True, True)
    return rows.select(
        "record_path", F.col("position").cast("int"),
        vget(e, "$.foreign_entity_name").cast("string").alias("name"),
        vget(e, "$.foreign_entity_country").cast("string").alias("country"),
        amount.alias("amount"), share.alias("ownership_share"),
    )


def build_lobbyists(parsed: DataFrame) -> DataFrame:
    rows = ld1_records(parsed).select("record_path", F.posexplode(_arr(F.col("ld1.lobbyists.lobbyists"))).alias("position", "l"))
    l = F.col("l")
    cov = l["lobbyist_covered_official_position"]
    return rows.select(
        "record_path", F.col("position").cast("int"), lobbyist_name(l).alias("name"), F.lit("lobbyist").alias("post"),
        F.when(nonblank(cov), cov).alias("covered_position"),
    )


def build_affiliates(parsed: DataFrame) -> DataFrame:
    rows = ld1_records(parsed).select(
        "record_path", F.posexplode(_arr(F.col("ld1.affiliated_organizations.affiliated_organizations"))).alias("position", "a")
    )
    a = F.col("a")
    return rows.select(
        "record_path", F.col("position").cast("int"), a["affiliated_organization_name"].alias("name"),
        join_nonblank([a[f"affiliated_organization_{p}"] for p in ("address", "city", "state", "zip", "country")], "; ").alias("address"),
    )


def participants(ld1: Column) -> Column:
    """Participants of the registration event in order: registrant, client, lobbyists, foreign entities, affiliates."""
    def p(role: str, name: Column) -> Column:
        return F.struct(F.lit(role).alias("role"), name.alias("name"))

    reg = F.array(p("registrant", registrant_name(ld1)))
    self_lob = F.when(is_true(ld1["registrant"]["self_employed_individual"]), F.array(p("lobbyist", registrant_name(ld1)))).otherwise(
        F.array().cast("array<struct<role:string,name:string>>"))
    client = F.array(p("client", ld1["client"]["client_name"]))
    lobs = F.transform(_arr(ld1["lobbyists"]["lobbyists"]), lambda l: p("lobbyist", lobbyist_name(l)))
    fes = F.transform(_arr(ld1["foreign_entities"]["foreign_entities"]), lambda e: p("foreign_entity", e["foreign_entity_name"]))
    affs = F.transform(_arr(ld1["affiliated_organizations"]["affiliated_organizations"]), lambda a: p("affiliate", a["affiliated_organization_name"]))
    return F.concat(reg, self_lob, client, lobs, fes, affs)


def build_events(parsed: DataFrame) -> DataFrame:
    d = F.col("ld1")
    n_agenda = (F.size(_arr(d["lobbying_issues"]["lobbying_issues"])) + 1).cast("int")
    return ld1_records(parsed).select(
        "record_path", n_agenda.alias("n_agenda"), F.posexplode(participants(d)).alias("position", "p")
    ).select("record_path", F.col("position").cast("int"), "p.role", "p.name", "n_agenda")


def typed_foreign_entities() -> Column:
    """The foreign entities of a registration with exact amounts and shares.

    A share given as a number is a fraction already, one given as text a percentage; what is absent counts as 0.
    """
    cells = F.coalesce(F.try_variant_get(F.col("body_v"), "$.foreign_entities.foreign_entities", "array<variant>"), F.array())

    def typed(e: Column, i: Column) -> Column:
        for key in ("foreign_entity_amount", "foreign_entity_ownership_percentage"):
            _, value, _ = _typed_number(vget(F.get(cells, i), f"$.{key}"), key.endswith("percentage"), True)
            e = e.withField(key, value)
        return e

    return F.transform(_arr(F.col("ld1.foreign_entities.foreign_entities")), typed)


def _entity(role: str, person: Column, name: Column, position: Column = None, **more: Column) -> Column:
    """A person or organization of a document. Its id follows from the document, role, position and name, so a rerun gives the same."""
    place = F.lit("0") if position is None else position.cast("string")
    digest = F.sha2(F.to_json(F.array(F.col("document_id"), F.lit(role), place, name)), 256)
    more = {"description": F.lit(None).cast("string"), "identifiers": F.array().cast("array<struct<scheme:string,identifier:string>>"),
            "contact_details": F.array().cast("array<struct<type:string,value:string>>")} | more
    return F.struct(
        F.concat(F.when(person, "ocd-person/").otherwise("ocd-organization/"), digest).alias("id"), F.lit(role).alias("role"),
        F.when(person, "person").otherwise("organization").alias("kind"), name.alias("name"), *(c.alias(n) for n, c in more.items()))


def _details(**values: Column) -> Column:
    """The non-blank contact details among the given ones."""
    return F.filter(F.array(*(F.struct(F.lit(n).alias("type"), v.alias("value")) for n, v in values.items())), lambda x: nonblank(x["value"]))


def _place(party: Column, prefix: str, *parts: str) -> Column:
    return join_nonblank([party[f"{prefix}_{p}"] for p in parts], "; ")


def _membership(member: Column, organization: Column, post: str, start=None, share=None, covered=None) -> Column:
    return F.struct(
        member["id"].alias("member_id"), organization["id"].alias("organization_id"), F.lit(post).alias("post"),
        (start if start is not None else F.lit(None)).cast("timestamp_ntz").alias("start_date"),
        (share if share is not None else F.lit(None)).cast(DECIMAL).alias("ownership_share"),
        (covered if covered is not None else F.lit(None)).cast("string").alias("covered_position"))


def assemble_disclosures(parsed: DataFrame, created_at=None) -> DataFrame:
    """The nested disclosure document of every registration, without a shuffle.

    ``entities`` holds the registrant, its contact person, the client, foreign entities, lobbyists and affiliates, in
    this order. ``memberships`` and the participants of the event refer to them by id.
    """
    d = F.col("ld1")
    r, c, ids = d["registrant"], d["client"], d["identifiers"]
    own = is_true(r["self_employed_individual"])
    address = ("city", "state", "zip", "country")
    effective = parse_form_date(d["datetimes"]["effective_date"])
    organization, person = F.lit(False), F.lit(True)

    registrant = _entity(
        "registrant", own, registrant_name(d), description=r["registrant_general_description"],
        identifiers=F.array(*(F.struct(F.lit(f"LDA/{n}").alias("scheme"), ids[n].alias("identifier")) for n in ("registrant_house_id", "registrant_senate_id"))),
        contact_details=_details(
            address=_place(r, "registrant", "address_one", "address_two", *address), ppb=_place(r, "registrant_ppb", *address),
            voice=r["registrant_contact_phone"], email=r["registrant_contact_email"]))
    contact = _entity(
        "main_contact", person, strip_unicode_ws(r["registrant_contact_name"]),
        contact_details=_details(voice=r["registrant_contact_phone"], email=r["registrant_contact_email"]))
    client = _entity(
        "client", organization, c["client_name"], description=c["client_general_description"],
        contact_details=_details(address=_place(c, "client", "address", *address), ppb=_place(c, "client_ppb", *address)))
    rows = ld1_records(parsed).select("*", registrant.alias("registrant"), contact.alias("contact"), client.alias("client"),
                                      typed_foreign_entities().alias("fes"), _arr(d["lobbyists"]["lobbyists"]).alias("lobs"))
    rows = rows.withColumns({
        "foreign": F.transform("fes", lambda e, i: _entity("foreign_entity", organization, e["foreign_entity_name"], i, contact_details=_details(
            address=_place(e, "foreign_entity", "address", "city", "state", "country"), ppb=_place(e, "foreign_entity_ppb", "city", "state", "country")))),
        "lobbyists": F.transform("lobs", lambda x, i: _entity("lobbyist", person, lobbyist_name(x), i)),
        "affiliates": F.transform(_arr(d["affiliated_organizations"]["affiliated_organizations"]), lambda a, i: _entity(
            "affiliate", organization, a["affiliated_organization_name"], i, contact_details=_details(
                address=_place(a, "affiliated_organization", "address", *address), ppb=_place(a, "affiliated_organization_ppb", *address[:2], "country")))),
        "contacts": F.when(nonblank(r["registrant_contact_name"]), F.array("contact")).otherwise(F.array()),
    })
    registrant, client = F.col("registrant"), F.col("client")
    memberships = F.concat(
        F.transform("contacts", lambda x: _membership(x, registrant, "main_contact", effective)),
        F.transform(F.arrays_zip("foreign", "fes"), lambda x: _membership(
            x["foreign"], client, "owner", share=x["fes"]["foreign_entity_ownership_percentage"])),
        F.transform(F.arrays_zip("lobbyists", "lobs"), lambda x: _membership(
            x["lobbyists"], registrant, "lobbyist", effective, covered=F.when(
                nonblank(x["lobs"]["lobbyist_covered_official_position"]), x["lobs"]["lobbyist_covered_official_position"]))))

    def present(entities: Column) -> Column:
        return F.transform(entities, lambda e: F.struct(e["role"].alias("role"), e["id"].alias("entity_id"), e["name"].alias("name")))

    taking_part = F.concat(
        present(F.array("registrant")), F.when(own, F.transform(present(F.array("registrant")), lambda p: p.withField("role", F.lit("lobbyist")))).otherwise(F.array()),
        present(F.array("client")), present(F.col("lobbyists")), present(F.col("foreign")), present(F.col("affiliates")))
    agenda = F.concat(
        F.transform(_arr(d["lobbying_issues"]["lobbying_issues"]), lambda i: F.struct(F.lit("issue_code").alias("kind"), i["general_issue_area"].alias("text"))),
        F.array(F.struct(F.lit("detail").alias("kind"), d["lobbying_issues_detail"]["lobbying_issues_detail"].alias("text"))),
    )
    return rows.select(
        "record_path", "year", "period",
        F.struct(
            F.concat(F.lit("ocd-disclosure/"), F.col("document_id")).alias("id"),
            F.col("document_id").alias("document_id"),
            F.lit(created_at).cast("timestamp_ntz").alias("created_at"),
            F.lit("Senate Office of Public Records").alias("authority"),
            effective.alias("effective_date"),
            parse_form_date(d["signature"]["signature_date"]).alias("submitted_date"),
            registration_name(d).alias("registration_name"),
            is_true(c["client_self"]).alias("self_client"),
            F.concat(F.array("registrant"), "contacts", F.array("client"), "foreign", "lobbyists", "affiliates").alias("entities"),
            memberships.alias("memberships"),
            F.struct(F.lit("registration").alias("classification"), registration_name(d).alias("name"),
                     taking_part.alias("participants"), agenda.alias("agenda")).alias("event"),
            F.array(F.struct(F.lit("submitted filing").alias("note"), F.col("record_path").alias("url"))).alias("documents"),
        ).alias("disclosure"),
    )
