"""A whole disclosure document, and records that hold an old and a current field name, from made-up bodies."""

import datetime
import json

from pyspark.sql import functions as F

from lobbylens.operators.records import assemble_disclosures
from lobbylens.plans.records import flat_registrations
from lobbylens.sources.filing_json import parse_records, upgrade_body

BODY = {
    "document_id": "d1", "datetimes": {"effective_date": "1/2/2010"}, "identifiers": {"registrant_house_id": "31", "registrant_senate_id": ""},
    "registration_type": {"new_registrant": False},
    "registrant": {"self_employed_individual": True, "registrant_individual_prefix": "Ms", "registrant_individual_firstname": "Ada", "registrant_individual_lastname": "Ray",
                   "registrant_city": "Bern", "registrant_country": "CH", "registrant_contact_name": " Bo ", "registrant_contact_phone": "5"},
    "client": {"client_name": "Mill", "client_self": False, "client_city": "Ulm"},
    "lobbyists": {"lobbyists": [{"lobbyist_first_name": "Cy", "lobbyist_last_name": "Fox", "lobbyist_covered_official_position": "Aide"}] * 2},
    "foreign_entities": {"foreign_entities": [
        {"foreign_entity_name": "A", "foreign_entity_ownership_percentage": 0.125, "foreign_entity_amount": "1,000.50"},
        {"foreign_entity_name": "B", "foreign_entity_ownership_percentage": "7.5%"}]},
    "affiliated_organizations": {"affiliated_organizations": [{"affiliated_organization_name": "Z"}]},
    "lobbying_issues": {"lobbying_issues": [{"general_issue_area": "TAX"}]}, "lobbying_issues_detail": {"lobbying_issues_detail": "all"},
}


def test_whole_document(spark):
    rows = [("p/d1.json", "d1", "LD1", 2010, "REG", json.dumps(BODY))]
    parsed = parse_records(spark.createDataFrame(rows, "record_path string, document_id string, form string, year int, period string, body string"))
    docs = assemble_disclosures(parsed)
    assert "Exchange" not in docs._jdf.queryExecution().executedPlan().toString()
    doc = docs.first().disclosure
    assert doc == docs.first().disclosure
    by_id = {e.id: e for e in doc.entities}
    assert len(by_id) == len(doc.entities) == 8
    assert [(e.role, e.kind, e.name) for e in doc.entities] == [
        ("registrant", "person", "Ms Ada Ray"), ("main_contact", "person", "Bo"), ("client", "organization", "Mill"),
        ("foreign_entity", "organization", "A"), ("foreign_entity", "organization", "B"), ("lobbyist", "person", "Cy Fox"),
        ("lobbyist", "person", "Cy Fox"), ("affiliate", "organization", "Z")]
    assert [tuple(x) for x in doc.entities[0].contact_details] == [("address", "Bern; CH"), ("voice", "5")]
    assert [tuple(x) for x in doc.entities[0].identifiers] == [("LDA/registrant_house_id", "31"), ("LDA/registrant_senate_id", "")]
    start = datetime.datetime(2010, 1, 2)
    assert [(by_id[m.member_id].name, by_id[m.organization_id].name, m.post, m.start_date, m.ownership_share and float(m.ownership_share), m.covered_position)
            for m in doc.memberships] == [
        ("Bo", "Ms Ada Ray", "main_contact", start, None, None), ("A", "Mill", "owner", None, 0.125, None), ("B", "Mill", "owner", None, 0.075, None),
        ("Cy Fox", "Ms Ada Ray", "lobbyist", start, None, "Aide"), ("Cy Fox", "Ms Ada Ray", "lobbyist", start, None, "Aide")]
    assert [(p.role, by_id[p.entity_id].name == p.name) for p in doc.event.participants] == [
        (role, True) for role in ("registrant", "lobbyist", "client", "lobbyist", "lobbyist", "foreign_entity", "foreign_entity", "affiliate")]
    assert [tuple(a) for a in doc.event.agenda] == [("issue_code", "TAX"), ("detail", "all")]
    assert (doc.id, doc.registration_name, doc.effective_date, doc.self_client) == ("ocd-disclosure/d1", "New Client", start, False)
    flat = flat_registrations(parsed).first().foreign_entities
    assert [(float(e.foreign_entity_amount), float(e.foreign_entity_ownership_percentage)) for e in flat] == [(1000.5, 0.125), (0, 0.075)]


def test_old_and_current_names_around_deep_sections(spark):
    nested = {"a": [{"b": {"c": [{"d": {"e": "}\""}}]}}]}
    bodies = [{"report": {"x": 1}, "lobbying_activities": nested, "report_type": {"year": "2010"}},
              {"report_type": {"year": "2010"}, "lobbying_activities": nested, "report": {"x": nested}}]
    new = spark.createDataFrame([(json.dumps(b),) for b in bodies], "body string").select(upgrade_body(F.col("body")).alias("b")).collect()
    for row in new:
        pairs = json.loads(row.b, object_pairs_hook=lambda p: p)
        assert sorted(k for k, _ in pairs) == ["lobbying_activities", "report_type"] and dict(pairs)["report_type"] == [("year", "2010")]
