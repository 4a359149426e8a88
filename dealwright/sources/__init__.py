"""Readers for Parquet exports, the landing zone and its JSON pages."""
