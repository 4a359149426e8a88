"""Manager activity reports: messages, calls, task backlog, and activity per lead and company."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    struct,
    when,
)

from dealwright.functions import crm
from dealwright.functions.times import SECONDS_PER_DAY, utc_month
from dealwright.operators.ordered import forward_fill
from dealwright.reports.sales import won_amount
from dealwright.session import materialize, union_all
from dealwright.sources.events import deduplicate_events, lead_events

NEGLECTED_AFTER_SECONDS = 30 * SECONDS_PER_DAY

# Relative standard error of the active lead estimates. Duplicates and row order don't affect them.
ACTIVE_LEADS_ERROR = 0.02


def message_reply_time(events: DataFrame) -> DataFrame:
    """Match each incoming lead message to the first outgoing message or call at or after it."""
    messages_and_replies = (
        lead_events(events)
        .filter("is_message OR is_reply")
        .select("event_id", "lead_id", "created_at", "is_message")
        .withColumn("reply", when(~col("is_message"), struct("event_id", "created_at")))
    )
    # Within the same second, replies sort before messages, with the smallest event id last.
    newest_first = [desc("created_at"), "is_message", desc("event_id")]
    return (
        forward_fill(messages_and_replies, "lead_id", newest_first, "reply")
        .filter("is_message")
        .selectExpr(
            "event_id",
            "lead_id",
            "created_at",
            "reply.event_id AS reply_id",
            "reply.created_at - created_at AS wait_seconds",
        )
    )


def calls_by_owner_at_time(events: DataFrame, leads: DataFrame) -> DataFrame:
    """Aggregate call count and duration by month and the lead's owner at the time of the call."""
    is_owner_change = "from_manager_id IS NOT NULL AND to_manager_id IS NOT NULL"
    # An owner change takes effect before any calls in the same second.
    order_by = ["created_at", "is_call", "event_id"]
    timeline = (
        lead_events(events)
        .filter(f"is_call OR ({is_owner_change})")
        .withColumnRenamed("to_manager_id", "owner")
        .select("lead_id", *order_by, "call_seconds", "from_manager_id", "owner")
    )
    lead_call_stats = materialize(
        forward_fill(timeline, "lead_id", order_by, "owner")
        .groupBy("lead_id", "owner", utc_month(col("created_at")).alias("call_month"))
        .agg(
            count_if("is_call").alias("calls"),
            F.sum("call_seconds").alias("seconds"),
            F.min(when(~col("is_call"), struct(*order_by, "from_manager_id"))).alias(
                "handover"
            ),
        )
    )

    # A lead's initial owner is the previous manager in its first owner change. If the owner never
    # changed, fall back to the current manager.
    initial_owners = (
        lead_call_stats.filter(col("handover").isNotNull())
        .groupBy("lead_id")
        .agg(F.min("handover")["from_manager_id"].alias("first_owner"))
    )
    calls = lead_call_stats.filter("calls > 0")
    initial_owner_calls = (
        calls.filter(col("owner").isNull())
        .join(initial_owners, "lead_id", "left")
        .join(
            leads.selectExpr("id AS lead_id", "responsible_user_id"), "lead_id", "left"
        )
        .withColumn("owner", coalesce("first_owner", "responsible_user_id"))
    )
    return (
        union_all([calls.filter(col("owner").isNotNull()), initial_owner_calls])
        .groupBy(col("owner").alias("manager_id"), "call_month")
        .agg(
            F.sum("calls").alias("call_count"),
            coalesce(F.sum("seconds"), lit(0)).alias("call_seconds"),
        )
    )


def task_backlog(tasks: DataFrame) -> DataFrame:
    """Count open and overdue tasks per manager and type, as of the latest update to any task."""
    overdue_seconds = tasks.agg(F.max("updated_at")).scalar() - col("complete_till")
    return (
        tasks.filter(~col("is_completed"))
        .withColumn("overdue_by", overdue_seconds)
        .groupBy(col("responsible_user_id").alias("manager_id"), "task_type")
        .agg(
            count("*").alias("open_count"),
            count_if(col("overdue_by") > 0).alias("overdue_count"),
            expr("max(overdue_by) FILTER (WHERE overdue_by > 0)").alias(
                "max_overdue_seconds"
            ),
        )
    )


def neglected_leads(
    leads: DataFrame,
    tasks: DataFrame,
    events: DataFrame,
    idle_seconds: int = NEGLECTED_AFTER_SECONDS,
) -> DataFrame:
    """Return open leads with no open task or recent event, as of the latest update to any lead."""
    as_of = lit(leads.agg(F.max("updated_at")).first()[0]).cast("bigint")
    last_events = (
        lead_events(events)
        .filter(col("created_at") <= as_of)
        .groupBy("lead_id")
        .agg(F.max("created_at").alias("last_event_at"))
    )
    leads_with_tasks = (
        _get_open_tasks(tasks)
        .filter(col("lead_id").isNotNull())
        .select("lead_id")
        .distinct()
    )
    return (
        leads.filter(crm.is_live() & crm.is_open())
        .selectExpr("id AS lead_id", "responsible_user_id AS manager_id")
        .join(leads_with_tasks, "lead_id", "left_anti")
        .join(last_events, "lead_id", "left")
        .filter(
            col("last_event_at").isNull()
            | (col("last_event_at") < as_of - idle_seconds)
        )
    )


def company_overview(
    companies: DataFrame,
    contacts: DataFrame,
    leads: DataFrame,
    tasks: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Summarize contacts, leads, won amount, open tasks and last event per non-deleted company.

    Tasks and events are pre-aggregated to one row per lead or company, so every join is one-to-one.
    """
    activity = materialize(
        union_all(
            [
                _get_open_tasks(tasks).withColumn("open_tasks", lit(1)),
                deduplicate_events(events).select(
                    "lead_id", "company_id", "created_at"
                ),
            ]
        )
        .groupBy("lead_id", "company_id")
        .agg(
            count("open_tasks").alias("open_tasks"),
            F.max("created_at").alias("last_event_at"),
        )
    )
    is_live_with_company = crm.is_live() & col("company_id").isNotNull()
    lead_activity = (
        leads.filter(is_live_with_company)
        .selectExpr("id AS lead_id", "company_id", "status_id", "price")
        .join(activity.drop("company_id"), "lead_id", "left")
    )
    company_contacts = contacts.filter(is_live_with_company).selectExpr(
        "id AS contact_id", "company_id"
    )
    company_activity = activity.filter(col("company_id").isNotNull())
    company_metrics = (
        union_all([lead_activity, company_contacts, company_activity])
        .groupBy("company_id")
        .agg(
            count("contact_id").alias("contact_count"),
            count("lead_id").alias("lead_count"),
            won_amount(),
            F.sum("open_tasks").alias("open_tasks"),
            F.max("last_event_at").alias("last_event_at"),
        )
    )
    zero_fill_columns = ["contact_count", "lead_count", "won_amount", "open_tasks"]
    return (
        companies.filter(crm.is_live())
        .selectExpr("id AS company_id", "name")
        .join(company_metrics, "company_id", "left")
        .withColumns({name: coalesce(name, lit(0)) for name in zero_fill_columns})
    )


def active_leads(events: DataFrame) -> DataFrame:
    """Estimate distinct active leads per month and event type. A null type is the monthly total."""
    valid_lead_events = events.filter(
        "entity_type = 'lead' AND entity_id IS NOT NULL AND type IS NOT NULL"
    )
    grouping_sets = [["event_month", "type"], ["event_month"]]
    return (
        valid_lead_events.withColumn("event_month", utc_month(col("created_at")))
        .groupingSets(grouping_sets, "event_month", "type")
        .agg(
            approx_count_distinct("entity_id", ACTIVE_LEADS_ERROR).alias("active_leads")
        )
    )


def _get_open_tasks(tasks: DataFrame) -> DataFrame:
    return tasks.filter(~col("is_completed")).selectExpr(
        "if(entity_type = 'leads', entity_id, NULL) AS lead_id",
        "if(entity_type = 'companies', entity_id, NULL) AS company_id",
    )
