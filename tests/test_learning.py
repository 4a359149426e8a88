"""Test the ML jobs on small synthetic datasets with known expected results."""

import random
import string
from datetime import UTC, date, datetime, timedelta

import duckdb
import pytest

from dealwright.learning.duplicates import find_duplicate_companies
from dealwright.learning.forecast import backtest_lead_volume
from dealwright.learning.scoring import score_leads
from dealwright.session import create_local_df
from dealwright.sources.tables import read_table
from tests.helpers import collect_sorted_rows


def find_company_matches(spark, names, detail_column="match_kind"):
    rows = [(company_id, name, False) for company_id, name in enumerate(names)]
    companies_df = create_local_df(
        spark, rows, "id bigint, name string, is_deleted boolean"
    )
    return collect_sorted_rows(
        find_duplicate_companies(companies_df),
        "company_id",
        "original_id",
        detail_column,
    )


def test_names_match_across_typos_legal_forms_and_scripts(spark):
    names_and_matches = [
        ("Zhemchug Servis LLC", None),
        ("ООО «Жемчуг-Сервис»", (0, "same_name")),
        ("  ZHEMCHUG  SÉRVIS, L.L.C.", (0, "same_name")),
        ("Zhemchug Sevris & Co.", (0, "typo")),
        ("Жемчуг Сервиз", (0, "typo")),
        ("Zhemchug Serviss", (0, "typo")),
        ("Zhemchug Sever", None),
        ("Bakery 12", None),
        ("Bakery 13", None),
        ("Bakery 123", None),
        ("ABC Ltd", None),
        ("ABD Ltd", (10, "typo")),
        ("Trading Company", None),
        ("Holding Group", None),
        ("trading company", (12, "same_name")),
        (None, None),
        (None, None),
        ("?", None),
        ("", None),
        ("very long " * 20_000, None),
        ("very long " * 19_999 + "very lung", (19, "typo")),
        ("Orion Trading LLC", None),
        ("Oriom Trading LLC", (21, "typo")),
        ("Orion Tradng", (21, "typo")),
        ("Orion Holding Ltd", None),
        ("Orion Works", None),
        ("Xorazm Savdo", None),
        ("Хоразм Савдо", (26, "same_name")),
    ]
    expected = [
        (company_id, *match)
        for company_id, (_, match) in enumerate(names_and_matches)
        if match
    ]
    assert (
        find_company_matches(spark, [name for name, _ in names_and_matches]) == expected
    )


def test_matches_agree_with_brute_force_pairwise_comparison(unshrunk):
    rng = random.Random(6)
    names = ["".join(rng.choices("kmn", k=rng.randint(1, 8))) for _ in range(400)]
    pairwise_sql = """
        WITH named AS (SELECT unnest($names) AS name, generate_subscripts($names, 1) - 1 AS id)
        SELECT b.id, min(a.id) FROM named a JOIN named b ON a.id < b.id
        WHERE a.name = b.name OR damerau_levenshtein(a.name, b.name) = 1
        GROUP BY b.id ORDER BY b.id"""
    expected = duckdb.execute(pairwise_sql, {"names": names}).fetchall()
    assert [match[:2] for match in find_company_matches(unshrunk, names)] == expected


def test_finds_injected_duplicates_with_95_percent_precision_and_recall(spark):
    rng = random.Random(7)

    def generate_name(length):
        return "".join(rng.choices(string.ascii_lowercase, k=length)).title()

    def perturb_name(name):
        index = rng.randrange(5)
        variants = [
            name[:index] + name[index + 1 :],
            name[:index] + "e" + name[index:],
            name.upper(),
        ]
        return rng.choice(["{}", "OOO {}", "{} GmbH"]).format(rng.choice(variants))

    # Sister companies share a stem, and abbreviations are often one letter apart by chance.
    stems = [generate_name(rng.randint(6, 12)) for _ in range(300)]
    base_names = [
        f"{stem} {suffix}"
        for stem in stems
        for suffix in ("Bakery", "Holding", "Motors 24")
    ]
    names = [*base_names, *dict.fromkeys(generate_name(3) for _ in range(300))]
    true_pairs = set(enumerate(rng.sample(range(len(base_names)), 200), len(names)))
    names += [
        perturb_name(base_names[original_id]) for _, original_id in sorted(true_pairs)
    ]

    predicted_pairs = {
        match[:2]
        for match in find_company_matches(spark, names, "similarity")
        if match[2] >= 0.8
    }
    assert len(predicted_pairs & true_pairs) >= 0.95 * max(
        len(predicted_pairs), len(true_pairs)
    )


def test_forecast_learns_weekly_seasonality_and_ignores_import_spike_and_holdout(spark):
    start_date = date(2025, 1, 6)
    end_date = date(2025, 4, 28)
    weekday_counts = [10, 8, 8, 8, 6, 2, 0]
    rows = []
    for offset in range((end_date - start_date).days + 1):
        day = start_date + timedelta(days=offset)
        count = (
            1
            if (end_date - day).days <= 28
            else weekday_counts[day.weekday()] + 2000 * (offset == 0)
        )
        rows += [
            (7, int(datetime(*day.timetuple()[:3], tzinfo=UTC).timestamp()), False)
        ] * count
    leads_df = create_local_df(
        spark, rows, "pipeline_id bigint, created_at bigint, is_deleted boolean"
    )

    result = collect_sorted_rows(
        backtest_lead_volume(leads_df), "forecast_day", "actual_count", "forecast_count"
    )
    assert [row[:2] for row in result] == [
        (end_date - timedelta(28 - n), 1) for n in range(28)
    ]
    assert [row[2] for row in result] == pytest.approx(weekday_counts * 4, rel=0.25)


def test_holdout_labels_do_not_leak_into_scores(spark, sample_data):
    leads_df = read_table(spark, str(sample_data / "sf0.001"), "crm_leads")
    holdout_condition = "created_at >= 1740787200 AND status_id IN (142, 143)"
    flipped_df = leads_df.selectExpr(
        "* EXCEPT (status_id, closed_at, updated_at)",
        f"if({holdout_condition}, 285 - status_id, status_id) AS status_id",
    )
    before, after = (
        dict(collect_sorted_rows(score_leads(df).drop("split")))
        for df in (leads_df, flipped_df)
    )
    assert after == pytest.approx(before)
