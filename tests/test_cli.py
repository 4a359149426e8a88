import json
import uuid

import pytest

from dealwright.cli import main
from dealwright.sinks.jdbc import Database
from dealwright.sources.tables import read_table
from tests.fetcher import TRUNCATED_BODY
from tests.helpers import collect_sorted_rows
from tests.small_account import (
    CLEAN_DEALS,
    CLEAN_POLL,
    CLEAN_STAGE_REPORT,
    INVALID_DEALS,
)


@pytest.fixture
def call(spark, fetcher, warehouse, capsys):
    """Run a CLI command on the test directories; return its exit code and tokenized stdout lines."""

    def run_cli(command, *options, session=spark):
        args = [command, *options, "--destination", warehouse.folder.path]
        if command in ("run", "load", "load-all", "watch"):
            args += ["--landing", fetcher.landing.path]
        if command not in ("deliver", "stream"):
            # Use fresh namespaces per call to simulate a new process with no persistent catalog.
            args += ["--namespace-suffix", f"_{uuid.uuid4().hex}"]
        exit_code = main(args, session)
        warehouse.refresh()
        return exit_code, [
            line.split() for line in capsys.readouterr().out.splitlines()
        ]

    return run_cli


def test_load_all_prints_sorted_summary_and_fails_on_malformed_poll(call, fetcher):
    fetcher.land(**CLEAN_POLL)
    exit_code, lines = call("load-all")
    assert exit_code == 0
    assert [line[2:] for line in lines] == [
        ["leads", "5"],
        ["pipelines", "2"],
        ["pipelines___embedded__statuses", "4"],
        ["users", "3"],
    ]
    assert call("load-all") == (0, [])

    fetcher.land_attempts(leads=[[TRUNCATED_BODY]])
    assert call("load-all") == (1, [])
    fetcher.land(leads=CLEAN_DEALS[:1])
    assert call("load-all", "--full-refresh") == (0, [["poll", "3", "leads", "1"]])


def test_warns_when_source_filter_is_disabled(call, fetcher, caplog):
    fetcher.land_attempts(
        account=[[json.dumps({"id": 1, "is_api_filter_enabled": False})]]
    )
    assert call("load-all")[0] == 0
    assert "filter is off" in caplog.text


def test_load_defines_new_entity_from_cli_options(call, fetcher, warehouse):
    fetcher.land(notes=[{"id": 1, "at": 5, "text": "old"}])
    fetcher.land(notes=[{"id": 1, "at": 6, "text": "new"}, {"id": 2, "at": 4}])
    assert call("load", "notes")[0] == 1
    assert call("load", "leads", "--poll", "9")[0] == 1

    entity_options = [
        "--write-rule",
        "merge",
        "--record-path",
        "_embedded.notes",
        "--cursor",
        "at",
    ]
    assert call("load", "notes", *entity_options)[0] == 0
    exit_code, unused_folders = call("compact")
    assert (exit_code, len(unused_folders)) == (0, 4)
    assert collect_sorted_rows(warehouse.read("notes"), "id", "text") == [(1, "new")]


def test_run_then_query_and_deliver(spark, call, fetcher, derby_url, tmp_path):
    assert call("build")[0] == 1
    fetcher.land(**CLEAN_POLL)
    assert call("run")[0] == 0

    output_path = str(tmp_path / "answer")
    assert (
        call("sql", "SELECT * FROM mart_leads_by_stage", "--output", output_path)[0]
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(output_path)) == CLEAN_STAGE_REPORT
    assert call("sql", "DROP TABLE fct_leads")[0] == 1

    assert call("deliver")[0] == 1
    jdbc_session = spark.newSession()
    jdbc_session.conf.set("spark.dealwright.jdbc.url", derby_url)
    assert call("deliver", session=jdbc_session)[0] == 0
    assert Database(derby_url, "marts").read(spark, "fct_leads").count() == 3
    assert call("deliver", "users", session=jdbc_session) == (0, [["users"]])


def test_events_flag_builds_queryable_event_fact_table(call, fetcher):
    value_after = [{"call": {"duration": 61}}]
    event = {
        "id": "a",
        "type": "incoming_call",
        "created_at": 5,
        "value_after": value_after,
    }
    fetcher.land(**CLEAN_POLL, events=[event])
    assert call("load-all")[0] == call("build", "--events")[0] == 0
    assert ["|61", "|"] in call("sql", "SELECT call_seconds FROM fct_events")[1]


def test_build_fails_if_a_model_fails(call, fetcher):
    fetcher.land(**CLEAN_POLL | {"leads": INVALID_DEALS})
    call("load-all")
    exit_code, lines = call("build")
    assert exit_code == 1
    assert ["mart_leads_monthly", "skipped"] in lines


def test_watch_processes_backlog_one_poll_at_a_time(call, fetcher, warehouse):
    fetcher.land_attempts(users=[[TRUNCATED_BODY]])
    fetcher.land(**CLEAN_POLL)
    assert call("watch", "--drain")[0] == 1
    assert (
        collect_sorted_rows(warehouse.read("mart_leads_by_stage")) == CLEAN_STAGE_REPORT
    )
    assert call("watch", "--drain", "--lease-minutes", "1") == call("run") == (0, [])

    fetcher.land(leads=INVALID_DEALS)
    assert call("watch", "--drain")[0] == 1


def test_valid_poll_does_not_mask_earlier_failure(call, fetcher):
    fetcher.land_attempts(leads=[[TRUNCATED_BODY]])
    fetcher.land(leads=CLEAN_DEALS[:1])
    assert call("load-all") == (1, [["poll", "2", "leads", "1"]])
    assert call("load-all") == (0, [])


@pytest.mark.parametrize(
    ("feed", "summary"),
    [("lead_changes", "lead_stage_counts"), ("crm_events", "manager_sessions")],
)
def test_stream_drains_an_inbox(
    spark, call, warehouse, sample_data, tmp_path, feed, summary
):
    inbox = str(tmp_path / "inbox")
    read_table(spark, str(sample_data / "sf0.001"), feed).write.parquet(inbox)
    assert call("stream", feed, "--inbox", inbox, "--drain")[0] == 0
    assert not warehouse.read(summary).isEmpty()


def test_query_runs_a_report_over_exports(spark, sample_data, capsys):
    data_options = ["--data", str(sample_data / "sf0.001")]
    assert main(["query", "reports.manager_scorecard", *data_options], spark) == 0
    assert "won_rank" in capsys.readouterr().out
    assert main(["query", "reports.unheard_of", *data_options], spark) == 1
