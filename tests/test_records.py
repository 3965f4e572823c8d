"""Decoding, layout upgrade and contract checks on extractor records written by the test."""

import json

from pyspark.sql import types as T
from lobbylens.operators import records as R
from lobbylens.sources.filing_json import parse_records


def _records(spark, bodies):
    rows = [(f"original/sopr_html/2010/{p}/{i}.json", f"doc-{i}", form, 2010, p, body)
            for i, (form, p, body) in enumerate(bodies)]
    df = spark.createDataFrame(rows, "record_path string, document_id string, form string, year int, period string, body string")
    return parse_records(df)


# Made-up report and registration bodies; the second report uses the older field names.
REPORT = {"document_id": "x", "report_type": {"quarter_one": True, "quarter_two": True, "year": "2010"},
          "expenses": {"expense_method_b": True, "expense_amount": 4000.0},
          "income": {"income_less_than_five_thousand": False, "income_five_thousand_or_more": True}}
OLD_REPORT = {"document_id": "y", "report": {"report_quarter_three": True, "report_is_amendment": True},
              "lobbying_activities": {"lobbying_activities": [{"issue_code": "TAX"}, {"issue_code": "ZZZ"}]}}
REG = {"document_id": "z", "registration_type": {"new_registrant": False, "amendment": True},
       "registrant": {"self_employed_individual": False, "organization_or_lobbying_firm": True, "registrant_org_name": "Firm",
                      "registrant_state": "dc", "registrant_contact_email": "no-at-sign"}}


def test_decode_and_upgrade(spark):
    p = _records(spark, [("LD2", "Q1", json.dumps(REPORT)), ("LD2", "Q3", json.dumps(OLD_REPORT)),
                         ("LD1", "REG", json.dumps(REG)), ("LD1", "REG", "{not json")])
    q = {r["record_path"].split("/")[-1]: r.asDict() for r in R.decode_one_hot(p).collect()}
    assert q["0.json"]["quarter"] is None and q["0.json"]["quarter_conflict"] is True
    assert q["0.json"]["expense_method"] == "b"
    assert q["1.json"]["quarter"] == "Q3"
    flags = {r["record_path"].split("/")[-1]: r.asDict() for r in R.decode_priority_flags(p).collect()}
    assert flags["0.json"]["income_lt"] is False and flags["2.json"]["registration_name"] == "Amended Registration"
    up = {r["record_path"].split("/")[-1]: r.asDict() for r in R.upgrade_layout(p).collect()}
    assert up["1.json"]["is_amendment"] is True and up["1.json"]["n_issue_codes"] == 2
    assert "3.json" not in up


def _filled(kind):
    """A made-up value for every field of a record type."""
    if isinstance(kind, T.StructType):
        return {f.name: _filled(f.dataType) for f in kind.fields}
    if isinstance(kind, T.ArrayType):
        return [_filled(kind.elementType)]
    return {T.BooleanType: False, T.DoubleType: 6000.0}.get(type(kind), "1")


def _emptied(value):
    if isinstance(value, dict):
        return {k: _emptied(v) for k, v in value.items()}
    return [_emptied(v) for v in value] if isinstance(value, list) else None if isinstance(value, bool) else " "
