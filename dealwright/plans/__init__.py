"""Batch jobs that load raw tables, build the models and run both on a schedule."""
