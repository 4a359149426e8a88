"""Build slowly changing dimension (SCD Type 2) history from record versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, struct

from dealwright.operators.incremental import latest_per_key
from dealwright.operators.ordered import with_lag


def build_scd2_history(
    versions: DataFrame,
    key: str,
    time_col: str,
    sequence_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return one row per validity period in which a key's tracked columns did not change.

    A period runs from ``valid_from`` until ``valid_to``, which is null for the current period.
    Versions with the same key and time are deduplicated, keeping the last by ``sequence_col``.
    """
    states = versions.select(
        key, time_col, sequence_col, struct(*tracked_cols).alias("state")
    )
    deduplicated = latest_per_key(states, [key, time_col], [sequence_col]).drop(
        sequence_col
    )
    changes = (
        with_lag(deduplicated, key, [time_col], "state", "state_before")
        .filter("NOT state <=> state_before")
        .select(key, col(time_col).alias("valid_from"), "state")
    )
    periods = with_lag(changes, key, [desc("valid_from")], "valid_from", "valid_to")
    return periods.select(key, "valid_from", "valid_to", "state.*")
