"""Detect duplicate contacts and companies without pairwise comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    inline,
    length,
    lower,
    regexp_replace,
    struct,
    trim,
    when,
)

from dealwright.functions import crm
from dealwright.functions.names import normalize_name, name_weight, one_edit_signatures
from dealwright.operators.components import connected_components_by_key
from dealwright.operators.salted import salted_join, with_group_aggregate
from dealwright.session import materialize

MIN_PHONE_DIGITS = 7


def cluster_contacts(contacts: DataFrame) -> DataFrame:
    """Cluster non-deleted contacts into connected components by shared phone number or email."""
    nodes = contacts.filter(crm.is_live()).withColumnRenamed("id", "node")
    components = connected_components_by_key(
        materialize(_build_contact_match_keys(nodes))
    )
    members = with_group_aggregate(
        components, "root", "node", (count("*") + 1).alias("size")
    )
    roots = (
        components.groupBy("root")
        .count()
        .selectExpr("root AS node", "root", "count + 1 AS size")
    )
    return nodes.join(members.unionByName(roots), "node", "left").selectExpr(
        "node AS contact_id",
        "coalesce(root, node) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )


def find_duplicate_companies(companies: DataFrame) -> DataFrame:
    """Pair each non-deleted company that duplicates an earlier one with its earliest match.

    Two companies match if their `normalize_name` values are equal ('same_name'), or differ by one
    letter insertion, deletion, substitution or transposition ('typo'). Earlier means a lower id.
    Matching is not transitive, so a chain of small differences cannot link unrelated names.

    ``similarity`` is 1 for equal names. A typo reduces it by 1 divided by the larger `name_weight`,
    so it is low for short names, which often differ by one letter without being related.
    """
    normalized = materialize(
        companies.filter(crm.is_live()).select(
            "id", "name", normalize_name(col("name")).alias("spelling")
        )
    ).filter("spelling != ''")

    # Deduplicate by spelling so each is processed once, however many companies share it.
    earliest = F.min(struct("id", "name", "spelling")).alias("first")
    spellings = materialize(
        normalized.groupBy("spelling").agg(earliest, count("*").alias("companies"))
    )
    signatures = one_edit_signatures(spellings.select("first.id", "spelling"))
    # Spellings that share a signature differ at one position, so each window partition is bounded
    # by the alphabet size.
    earliest_neighbour = (
        signatures.withColumn(
            "neighbour", F.min("id").over(Window.partitionBy("signature"))
        )
        .filter("neighbour < id")
        .groupBy("id")
        .agg(F.min("neighbour").alias("neighbour"))
    )
    originals = materialize(
        spellings.select("spelling", "first.id", "companies")
        .join(earliest_neighbour, "id", "left")
        .filter("companies > 1 OR neighbour IS NOT NULL")
        .selectExpr("spelling", "coalesce(neighbour, id) AS id")
        .join(spellings.selectExpr("first.id", "first AS original"), "id")
        .drop("id")
    )
    return (
        salted_join(normalized, originals, "spelling", member="id")
        .filter("original.id < id")
        .withColumn(
            "weight", greatest(*map(name_weight, map(col, ("name", "original.name"))))
        )
        .selectExpr(
            "id AS company_id",
            "name",
            "original.id AS original_id",
            "original.name AS original_name",
            "if(original.spelling = spelling, 'same_name', 'typo') AS match_kind",
            "if(original.spelling = spelling, 1D, 1 - 1 / weight) AS similarity",
        )
    )


def _build_contact_match_keys(contacts: DataFrame) -> DataFrame:
    """Build normalized phone and email match keys for each contact.

    Phone keys contain only digits and email keys contain an '@', so the two cannot collide.
    """
    values = (
        contacts.select("node", inline("custom_fields_values"))
        .filter(col("field_code").isin("PHONE", "EMAIL"))
        .select("node", "field_code", explode("values.value").alias("value"))
    )
    is_phone = col("field_code") == "PHONE"
    digits = regexp_replace("value", "[^0-9]", "")
    is_valid = when(is_phone, length(digits) >= MIN_PHONE_DIGITS)
    match_key = when(is_phone, digits).otherwise(lower(trim("value")))
    return values.filter(is_valid.otherwise(col("value").contains("@"))).select(
        "node", match_key.alias("key")
    )
