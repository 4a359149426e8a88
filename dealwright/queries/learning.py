"""Scoring, forecasting, segmentation and duplicate detection over a directory of exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealwright.learning import duplicates, forecast, scoring, segments
from dealwright.sources.tables import read_table, read_tables


def duplicate_contact_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster contacts that are transitively linked by phone number or email address."""
    return duplicates.cluster_contacts(read_table(spark, data_dir, "crm_contacts"))


def similar_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match companies to earlier ones, tolerating typos, legal forms and transliteration."""
    return duplicates.find_duplicate_companies(
        read_table(spark, data_dir, "crm_companies")
    )


def lead_win_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the win probability of each non-deleted lead."""
    return scoring.score_leads(read_table(spark, data_dir, "crm_leads"))


def lead_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily new lead counts per funnel for the last four weeks."""
    return forecast.backtest_lead_volume(read_table(spark, data_dir, "crm_leads"))


def company_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies into five segments by lead, win and contact counts."""
    tables = read_tables(spark, data_dir, "crm_companies", "crm_leads", "crm_contacts")
    return segments.segment_companies(*tables)
