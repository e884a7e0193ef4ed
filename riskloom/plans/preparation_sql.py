"""DuckDB SQL equivalents of the encoding and class weighting jobs."""

from riskloom.plans.features_sql import FEATURE_CTES

CATEGORY_CTES = f"""
{FEATURE_CTES},
categories AS (
    SELECT * FROM cells WHERE feature IN (SELECT feature FROM completeness WHERE is_text AND kept)),
levels AS (
    SELECT feature, text,
           (row_number() OVER (PARTITION BY feature ORDER BY text) - 1)::INT AS code,
           (row_number() OVER (ORDER BY column_no, text) - 1)::INT AS position
    FROM (SELECT DISTINCT feature, column_no, text FROM categories WHERE text IS NOT NULL))
"""

CATEGORY_CODES = f"""
WITH {CATEGORY_CTES}
SELECT sk_id_curr, feature, coalesce(code, -1) AS code,
       max(code) OVER (PARTITION BY feature) + 1 AS level_count
FROM categories LEFT JOIN levels USING (feature, text)
"""

ONE_HOT_INDICATORS = f"""
WITH {CATEGORY_CTES}
SELECT sk_id_curr,
       coalesce(list(position ORDER BY position) FILTER (text IS NOT NULL), []) AS hot_positions,
       coalesce(list(feature || '_' || text ORDER BY position) FILTER (text IS NOT NULL), [])
           AS hot_names,
       (SELECT count(*)::INT FROM levels) AS width
FROM categories LEFT JOIN levels USING (feature, text) GROUP BY sk_id_curr
"""

CLASS_WEIGHTS = """
SELECT sk_id_curr, target,
       CASE WHEN bad > 0 AND good > 0 THEN if(target = 1, good / bad, 1) END AS weight
FROM (SELECT *, sum(target) OVER () AS bad, sum(1 - target) OVER () AS good FROM application_train)
"""
