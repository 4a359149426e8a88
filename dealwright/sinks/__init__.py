"""Sinks for the destination directory, its run log, the Spark catalog and relational databases."""
