import pytest

from dealwright.entities import ENTITIES
from dealwright.session import create_local_df
from dealwright.sources.pages import build_validation_report
from tests.fetcher import TRUNCATED_BODY, page

VALID_RECORD = {"id": 1, "updated_at": 5}

# Synthetic response bodies, most deliberately invalid: (entity, body, verdict, record count).
BODIES = [
    (
        "leads",
        page("leads", VALID_RECORD, VALID_RECORD | {"price": {"odd": []}}),
        "ok",
        2,
    ),
    ("leads", '{"_embedded":{"\\u006ceads":[{"updated_at":-0,\n"id":-3}]}} ', "ok", 1),
    ("leads", "{}", "empty", 0),
    ("leads", page("leads"), "empty", 0),
    ("leads", page("Leads", VALID_RECORD), "empty", 0),
    ("leads", '{"_embedded": {"leads": null}}', "empty", 0),
    ("leads", '{"_embedded": {"leads": {}}}', "malformed", None),
    ("leads", '{"_embedded": {"leads": "[]"}}', "malformed", None),
    ("leads", TRUNCATED_BODY, "malformed", None),
    ("leads", "", "malformed", None),
    ("leads", "[{}]", "malformed", None),
    ("leads", "{}{}", "malformed", None),
    ("leads", "{},{}", "malformed", None),
    ("leads", "{}]", "malformed", None),
    ("leads", "{'a': 1}", "malformed", None),
    ("leads", '{"a": NaN}', "malformed", None),
    ("leads", page("leads", {"id": 1}, {"id": "2", "updated_at": 5}), "bad_id", 2),
    ("leads", page("leads", VALID_RECORD | {"id": 1.0}), "bad_id", 1),
    ("leads", page("leads", VALID_RECORD | {"id": 2**63}), "bad_id", 1),
    ("leads", page("leads", None), "bad_id", 1),
    ("leads", page("leads", VALID_RECORD | {"updated_at": True}), "bad_cursor", 1),
    ("events", page("events", {"id": "", "created_at": 5}), "ok", 1),
    ("events", page("events", {"id": 1, "created_at": 5}), "bad_id", 1),
    ("events", page("events", {"id": "a", "updated_at": 5}), "bad_cursor", 1),
    ("users", page("users", {"id": 1}), "ok", 1),
    ("account", '{"id": 1}', "ok", 1),
    ("account", "{}", "bad_id", 1),
    ("undeclared", page("undeclared", VALID_RECORD), "ok", 1),
]


@pytest.fixture(scope="module")
def verdicts(spark):
    rows = [(i, 1, entity, 1, body) for i, (entity, body, *_) in enumerate(BODIES)]
    schema = "response_id bigint, poll_no int, entity string, attempt int, body string"
    report_df = build_validation_report(create_local_df(spark, rows, schema), ENTITIES)
    return {row.response_id: row for row in report_df.collect()}


@pytest.mark.parametrize("at", range(len(BODIES)))
def test_validates_response_body(verdicts, at):
    entity, _, verdict, record_count = BODIES[at]
    assert (verdicts[at].verdict, verdicts[at].record_count) == (verdict, record_count)
    assert verdicts[at].attempt_sound == (entity in ("users", "undeclared"))
