"""DuckDB reference queries for the exactly reproducible results in `dealwright.queries.learning`."""

from dealwright.queries.common_sql import LIVE_LEADS, epoch_to_timestamp
from dealwright.queries.reports_sql import custom_field_values

CONTACT_CLUSTERS = f"""
    WITH RECURSIVE people AS (FROM crm_contacts WHERE NOT is_deleted),
    keys AS MATERIALIZED (
        FROM (SELECT id, regexp_replace(unnest({custom_field_values("PHONE")}), '[^0-9]', '', 'g') AS key
              FROM people) WHERE length(key) >= 7
        UNION
        FROM (SELECT id, lower(trim(unnest({custom_field_values("EMAIL")}), ' ')) AS key FROM people)
        WHERE contains(key, '@')),
    links AS MATERIALIZED (SELECT id AS a, min(id) OVER (PARTITION BY key) AS b FROM keys),
    reached (id, origin) AS (
        SELECT id, id FROM people
        UNION
        SELECT b, origin FROM reached JOIN (FROM links UNION SELECT b, a FROM links) ON a = id)
    SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
    FROM (SELECT id AS contact_id, min(origin) AS cluster_id FROM reached GROUP BY id)"""

# Segmentation columns that do not depend on the fitted model.
COMPANY_COUNTS = f"""
    WITH {LIVE_LEADS}
    SELECT c.id AS company_id,
           (SELECT count(*) FROM live l WHERE l.company_id = c.id) AS lead_count,
           (SELECT count(*) FROM live l WHERE l.company_id = c.id AND status_id = 142) AS won_count,
           (SELECT count(*) FROM crm_contacts p WHERE p.company_id = c.id AND NOT p.is_deleted)
               AS contact_count
    FROM crm_companies c WHERE NOT is_deleted"""

# Baseline forecast: each funnel's daily mean over the four weeks before the test period.
BASELINE_MEAN_FORECAST = f"""
    WITH {LIVE_LEADS},
    dated AS (
        SELECT pipeline_id, CAST({epoch_to_timestamp("created_at")} AS date) AS day,
               max(day) OVER () - 28 AS start
        FROM live WHERE pipeline_id IS NOT NULL AND created_at IS NOT NULL),
    grid AS (
        SELECT pipeline_id, start + CAST(unnest(range(28)) AS int) AS day,
               count(*) FILTER (day >= start - 28) / 28 AS forecast_count
        FROM dated WHERE day < start GROUP BY pipeline_id, start)
    SELECT pipeline_id, day AS forecast_day, count(start) AS actual_count, forecast_count
    FROM grid LEFT JOIN dated USING (pipeline_id, day) GROUP BY ALL"""

# Baseline score: the win rate of the lead's source in the training set.
SOURCE_WIN_RATES = f"""
    WITH {LIVE_LEADS}
    SELECT id AS lead_id, status_id = 142 AS won,
           CASE WHEN coalesce(status_id, 0) NOT IN (142, 143) THEN 'open'
                WHEN {epoch_to_timestamp("created_at")} < '2025-03-01' THEN 'train' ELSE 'test' END AS split,
           coalesce(avg(won::int) FILTER (split = 'train')
               OVER (PARTITION BY {custom_field_values("SOURCE")}[1]), 0.5) AS score
    FROM live"""
