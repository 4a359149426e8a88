"""Dealwright: Spark ETL from a sales CRM's landed API responses to validated tables and reports."""

__version__ = "0.1.0"
