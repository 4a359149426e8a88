from dealwright.learning.scoring import score_leads
from dealwright.session import create_local_df, union_all
from dealwright.sources.tables import SCHEMAS
from tests.helpers import collect_sorted_rows


def test_scores_leads_after_upsert_in_same_session(spark, warehouse):
    closed_df = spark.range(40).selectExpr(
        "id", "0L AS created_at", "142 + id % 2 AS status_id", "id % 2 AS pipeline_id"
    )
    leads_df = union_all(
        [create_local_df(spark, [], SCHEMAS["crm_leads"]), closed_df]
    ).fillna(False)
    dataset = (
        warehouse.dataset("leads", ["id"])
        .write(leads_df)
        .write(leads_df.filter("id = 0"))
    )

    won, lost = collect_sorted_rows(
        score_leads(dataset.read()), "lead_id", "win_probability"
    )[:2]
    assert won[1] > 0.5 > lost[1]
