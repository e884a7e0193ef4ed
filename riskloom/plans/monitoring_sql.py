"""DuckDB SQL reference queries for the monitoring jobs."""

from riskloom.plans.features_sql import FEATURE_CTES
from riskloom.plans.scoring_sql import PORTFOLIO_CTES, REQUEST_CTES

TRAINING_SERVING_SKEW = f"""
WITH {PORTFOLIO_CTES}, {REQUEST_CTES}
SELECT feature, train_mean, serve_mean, train_zero_share, serve_zero_share,
       weight * (serve_mean - train_mean) / scale AS margin_shift
FROM (SELECT feature, weight, scale, avg(x) AS train_mean, avg((x = 0)::INT) AS train_zero_share
      FROM portfolio_inputs GROUP BY ALL)
LEFT JOIN (SELECT feature, avg(x) AS serve_mean, avg((x = 0)::INT) AS serve_zero_share
           FROM request_inputs GROUP BY ALL) USING (feature)
"""

FIELD_USAGE = f"""
WITH {REQUEST_CTES}
SELECT feature AS field_name, count(*) AS requests,
       count(*) FILTER (kind = 'number') AS as_number,
       count(*) FILTER (kind = 'string') AS as_string,
       count(*) FILTER (kind = 'boolean') AS as_boolean,
       count(*) FILTER (kind = 'null') AS as_null,
       count(*) FILTER (kind = 'nested') AS as_nested,
       bool_or(feature IN known) AS in_manifest,
       count(*) FILTER (kind = 'string' AND feature || '_' || raw IN known) AS indicator_hits
FROM (SELECT *, (SELECT list(feature) FROM model_manifest) AS known FROM sent) GROUP BY feature
"""

UNSEEN_LEVELS = f"""
WITH {FEATURE_CTES}, {REQUEST_CTES}
SELECT feature, text AS level_value, count(*) AS requests,
       min(requested_at) AS first_seen, max(requested_at) AS last_seen
FROM valid_fields JOIN requests USING (request_id) JOIN completeness USING (feature)
ANTI JOIN cells USING (feature, text)
WHERE is_text AND text IS NOT NULL AND feature != 'OFFICER_NOTE' GROUP BY feature, text
"""

WEEKLY_DRIFT = f"""
WITH {FEATURE_CTES}, {REQUEST_CTES},
training AS (
    SELECT feature, number FROM cells
    WHERE isfinite(number)
      AND feature IN (SELECT upper(column_name) FROM (DESCRIBE application_train))),
cuts AS (
    SELECT feature,
           list_distinct([sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)]) AS points
    FROM (SELECT feature, list(number ORDER BY number) AS sorted FROM training GROUP BY feature)),
expected AS (
    SELECT feature, len([point FOR point IN points IF point < number]) AS bin,
           count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share
    FROM training JOIN cuts USING (feature) GROUP BY feature, bin),
weekly AS (
    SELECT date_trunc('week', requested_at)::DATE AS week_start, feature,
           list(len([point FOR point IN points IF point < number])) AS bins
    FROM valid_fields JOIN requests USING (request_id) JOIN cuts USING (feature)
    WHERE isfinite(number) GROUP BY ALL)
SELECT week_start, feature, request_values, sum((a - b) * ln(a / b)) AS psi
FROM (SELECT week_start, feature, len(bins) AS request_values,
             greatest(len([one FOR one IN bins IF one = bin]) / len(bins), 0.0001) AS a,
             greatest(share, 0.0001) AS b
      FROM (SELECT *, unnest(range(10)) AS bin FROM weekly) LEFT JOIN expected USING (feature, bin))
GROUP BY ALL
"""
