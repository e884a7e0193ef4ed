"""DuckDB SQL for the expected output of the streaming jobs once all input is processed."""

from riskloom.plans.ingestion_sql import TYPED_TABLE_CTES
from riskloom.plans.scoring_sql import (
    ENRICHMENT_CTES,
    PORTFOLIO_CTES,
    REQUEST_CTES,
    tree_model_ctes,
)

LOADED_APPLICATIONS = f"""
WITH {TYPED_TABLE_CTES}
SELECT file_id, sk_id_curr, target, name_contract_type, name_type_suite, name_housing_type,
       organization_type, cnt_children, amt_income_total, amt_credit, amt_annuity, amt_goods_price,
       days_employed, ext_source_3, car_age_years, officer_note
FROM application_train_records
"""

REQUEST_TREE_SCORES = f"""
WITH {ENRICHMENT_CTES}, {tree_model_ctes("enriched_fields", "request_id")}
SELECT request_id, sk_id_curr, margin, default_probability
FROM tree_scores JOIN requests USING (request_id)
"""

LATEST_SCORES = f"""
WITH {REQUEST_CTES}
SELECT sk_id_curr, request_id, requested_at, default_probability
FROM request_scores JOIN requests USING (request_id) WHERE sk_id_curr IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY requested_at DESC, request_id DESC) = 1
"""

HOURLY_TRAFFIC = f"""
WITH {REQUEST_CTES}
SELECT date_trunc('hour', requested_at) AS hour_start, count(*) AS requests,
       count(*) - count(default_probability) AS rejected,
       avg(default_probability) AS mean_probability, max(default_probability) AS max_probability
FROM requests LEFT JOIN request_scores USING (request_id) GROUP BY hour_start
"""

_RISK_BAND = "len([e FOR e IN [0.01, 0.02, 0.05, 0.1, 0.2, 0.5] IF e <= default_probability]) AS band"

DAILY_SCORE_DRIFT = f"""
WITH {PORTFOLIO_CTES}, {REQUEST_CTES},
baseline AS (
    SELECT {_RISK_BAND}, count(*) / sum(count(*)) OVER () AS share FROM portfolio_scores GROUP BY band),
daily AS (
    SELECT requested_at::DATE AS request_day, {_RISK_BAND}, count(*) AS size
    FROM request_scores JOIN requests USING (request_id) GROUP BY request_day, band)
SELECT request_day, scored, sum((a - b) * ln(a / b)) AS psi, psi > 0.25 AS is_alert
FROM (SELECT *, greatest(size / scored, 0.0001) AS a, greatest(share, 0.0001) AS b
      FROM (SELECT request_day, sum(size)::BIGINT AS scored, unnest(range(7)) AS band
            FROM daily GROUP BY request_day)
      LEFT JOIN daily USING (request_day, band) LEFT JOIN baseline USING (band))
GROUP BY request_day, scored
"""
