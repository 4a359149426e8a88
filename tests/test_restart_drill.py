"""Test the data read back after resuming an interrupted load, using synthetic responses."""

import re

import pytest

from dealwright.queries import loads
from dealwright.sinks import buckets
from tests.helpers import get_physical_plan, collect_sorted_rows
from tests.test_loading import TAGS_TABLE, lead


@pytest.mark.parametrize("polls", [1, 2])
def test_each_stored_leads_part_is_scanned_once(
    spark, fetcher, tmp_path, capsys, monkeypatch, polls
):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 400)
    tagged_leads = [lead(n, n, [7, 7, None]) for n in (1, 2, 2, 3)]
    events = [
        {"id": key, "created_at": ts} for key, ts in (("1", 3), ("1", 4), ("", 2))
    ]
    untagged_lead = lead(3, 9, name=None)
    if polls == 1:
        fetcher.land(leads=[*tagged_leads, untagged_lead], events=events)
    else:
        fetcher.land(leads=tagged_leads, events=events)
        fetcher.land(leads=[untagged_lead])
    fetcher.landing.responses().write.parquet(str(tmp_path / "api_pages.parquet"))

    stored_df = loads.resume_interrupted_load(spark, str(tmp_path))
    assert collect_sorted_rows(stored_df) == [
        ("events", "", 1, 2),
        ("events", "1", 2, 4),
        ("leads", "1", 1, 1),
        ("leads", "2", 1, 2),
        ("leads", "3", 1, 9),
        (TAGS_TABLE, "1", 3, 1),
        (TAGS_TABLE, "2", 3, 2),
    ]
    assert (
        len(
            re.findall("ReadSchema: .*updated_at", get_physical_plan(stored_df, capsys))
        )
        == polls
    )
