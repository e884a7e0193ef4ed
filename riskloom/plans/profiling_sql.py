"""DuckDB SQL equivalents of the profiling jobs that produce exact results."""

from riskloom.plans.evaluation_sql import rank_sum_auc
from riskloom.plans.features_sql import FEATURE_CTES
from riskloom.plans.preparation_sql import CATEGORY_CTES
from riskloom.schemas import HISTORY_TABLES

KEY_AUDIT = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, count(*) AS row_count,
       count(*) FILTER (sk_id_curr IS NULL) AS null_key_rows,
       count(sk_id_curr) - count(target) AS orphan_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (loaded_on) FROM {table}))
           AS repeated_rows,
       count(DISTINCT sk_id_curr) FILTER (target IS NOT NULL) AS covered_applicants,
       (SELECT count(*) FROM application_train) - covered_applicants AS uncovered_applicants,
       (SELECT coalesce(max(size), 0)
        FROM (SELECT count(sk_id_curr) AS size FROM {table} GROUP BY sk_id_curr)) AS largest_key_rows
FROM {table} LEFT JOIN application_train USING (sk_id_curr)
""" for table in HISTORY_TABLES)

DEFAULT_RATE_BY_LEVEL = f"""
WITH {CATEGORY_CTES}
SELECT feature, text AS level_value, count(*) AS applicants,
       count(*) FILTER (target = 1) AS defaults, avg(target) AS default_rate,
       default_rate / (SELECT nullif(avg(target), 0) FROM application_train) AS lift
FROM categories GROUP BY feature, text
"""

_FINITE_VALUE_CTES = f"""
{FEATURE_CTES},
numbers AS (
    SELECT sk_id_curr, target, feature, if(isfinite(number), number, NULL) AS value
    FROM cells WHERE NOT is_text)
"""

PROFILE_BY_OUTCOME = f"""
WITH {_FINITE_VALUE_CTES}
SELECT feature, target, count(value) AS filled, count(*) - filled AS missing,
       min(value) AS min_value, list(value ORDER BY value)[(filled + 1) // 2] AS median_value,
       avg(value) AS mean_value, max(value) AS max_value
FROM numbers GROUP BY feature, target
"""

FEATURE_AUC = f"""
WITH {_FINITE_VALUE_CTES}
SELECT *, greatest(auc, 1 - auc) AS strength
FROM ({rank_sum_auc("numbers", "value::FLOAT", "feature")})
"""

WEIGHT_OF_EVIDENCE = f"""
WITH {_FINITE_VALUE_CTES},
placed AS (
    SELECT feature, target, value::FLOAT AS narrowed,
           rank() OVER (PARTITION BY feature ORDER BY value::FLOAT) - 1 AS lower_values,
           count(value) OVER (PARTITION BY feature) AS filled
    FROM numbers),
bins AS (
    SELECT feature, if(narrowed IS NULL, 0, lower_values * 10 // filled + 1)::INT AS bin_no,
           min(narrowed)::DOUBLE AS lowest_value, max(narrowed)::DOUBLE AS highest_value,
           count(*) AS applicants, count(*) FILTER (target = 1) AS defaults
    FROM placed GROUP BY ALL)
SELECT * EXCLUDE (good, bad), ln(good / bad) AS weight_of_evidence,
       sum((good - bad) * ln(good / bad)) OVER (PARTITION BY feature) AS information_value
FROM (SELECT *, (applicants - defaults + 0.5) / sum(applicants - defaults + 0.5) OVER whole AS good,
             (defaults + 0.5) / sum(defaults + 0.5) OVER whole AS bad
      FROM bins WINDOW whole AS (PARTITION BY feature))
"""

CORRELATED_PAIRS = f"""
WITH {_FINITE_VALUE_CTES},
used AS (SELECT * FROM numbers JOIN completeness USING (feature) WHERE kept AND value IS NOT NULL)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS shared_rows,
       corr(a.value, b.value) AS correlation
FROM used a JOIN used b ON a.sk_id_curr = b.sk_id_curr AND a.feature < b.feature
GROUP BY a.feature, b.feature
HAVING min(a.value) < max(a.value) AND min(b.value) < max(b.value) AND abs(correlation) >= 0.7
"""
