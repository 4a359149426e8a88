"""Synthetic account data, small enough to compute every model's expected output by hand."""

from datetime import UTC, datetime


def make_deal(
    deal_id,
    manager_id,
    funnel_id,
    stage_id,
    created_iso,
    is_deleted=False,
    updated_at=1,
):
    created_at = created_iso and int(
        datetime.fromisoformat(created_iso).replace(tzinfo=UTC).timestamp()
    )
    return {
        "id": deal_id,
        "responsible_user_id": manager_id,
        "pipeline_id": funnel_id,
        "status_id": stage_id,
        "created_at": created_at,
        "updated_at": updated_at,
        "is_deleted": is_deleted,
    }


def _make_funnel(funnel_id, *stages):
    statuses = [
        {"id": stage_id, "name": name, "sort": sort_order, "pipeline_id": funnel_id}
        for stage_id, name, sort_order in stages
    ]
    return {"id": funnel_id, "_embedded": {"statuses": statuses}}


MANAGERS = [
    {"id": 1, "name": "Ali"},
    {"id": 2, "name": "Ali"},
    {"id": 3, "name": "Vera"},
]

FUNNELS = [
    _make_funnel(1, (11, "New", 10), (142, "Won", 100)),
    _make_funnel(2, (142, "Won", 100), (143, "Lost", 110)),
]

CLEAN_DEALS = [
    make_deal(1, 1, 1, 142, "2025-01-31 23:59:59"),
    make_deal(2, 2, 2, 142, "2025-02-01"),
    make_deal(3, 3, 2, 143, "2025-04-10"),
    make_deal(6, 1, 1, 11, "2025-01-05", is_deleted=True),
    make_deal(7, 1, 1, 11, "2025-01-06", is_deleted=None),
]

# Deal 4 has an unknown manager; deal 5 has a null created_at and a stage from another funnel.
INVALID_DEALS = [
    make_deal(4, 9, 1, 11, "2025-04-11", updated_at=2),
    make_deal(5, 3, 2, 11, None, updated_at=2),
]

CLEAN_POLL = {"users": MANAGERS, "pipelines": FUNNELS, "leads": CLEAN_DEALS}
CLEAN_STAGE_REPORT = [("Ali", "Won", 100, 2, 1), ("Vera", "Lost", 110, 1, 2)]
