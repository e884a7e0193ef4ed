"""DuckDB SQL equivalents of the scoring jobs."""

from riskloom.plans.features_sql import FEATURE_CTES, HISTORY_STATISTICS, RATIOS
from riskloom.plans.ingestion_sql import DECIMAL_PATTERN


def linear_model_ctes(prefix: str, source: str, key: str) -> str:
    """Build the ``<prefix>_inputs`` and ``<prefix>_scores`` CTEs from (key, feature, number, text) rows."""
    return f"""
{prefix}_inputs AS (
    SELECT {key}, ordinal, feature, weight, intercept, scale, coalesce(given.x, 0) AS x,
           ((coalesce(given.x, 0) - center) / scale)::FLOAT AS z
    FROM (SELECT {key}, unnest((SELECT list(feature) FROM model_manifest)) AS feature
          FROM (SELECT DISTINCT {key} FROM {source}))
    JOIN model_manifest USING (feature) JOIN model_scaler USING (feature)
    JOIN model_weights USING (feature)
    LEFT JOIN (SELECT {key}, concat_ws('_', feature, text) AS feature, coalesce(max(number), 1) AS x
               FROM {source} WHERE number IS NOT NULL OR text IS NOT NULL
               GROUP BY 1, 2) given USING ({key}, feature)),
{prefix}_scores AS MATERIALIZED (
    SELECT {key},
           1 / (1 + exp(-max(intercept) - sum(weight * z ORDER BY ordinal))) AS default_probability
    FROM {prefix}_inputs GROUP BY {key})
"""


def tree_model_ctes(source: str, key: str) -> str:
    """Build the ``leaves`` and ``tree_scores`` CTEs from (key, feature, number, text) rows."""
    return f"""
leaves AS MATERIALIZED (
    WITH RECURSIVE walk AS (
        SELECT {key}, unnest((SELECT list(DISTINCT tree_no) FROM model_trees)) AS tree_no,
               0::BIGINT AS node_no
        FROM (SELECT DISTINCT {key} FROM {source})
        UNION ALL
        SELECT {key}, tree_no,
               if(coalesce(if(left_levels = [], number < threshold, text IN left_levels), missing_left),
                  left_no, right_no)
        FROM walk JOIN model_trees USING (tree_no, node_no) LEFT JOIN {source} USING ({key}, feature)
        WHERE left_no != -1)
    SELECT {key}, tree_no, leaf_value
    FROM walk JOIN model_trees USING (tree_no, node_no) WHERE left_no = -1),
tree_scores AS (
    SELECT {key}, sum(leaf_value ORDER BY tree_no) AS margin,
           1 / (1 + exp(-margin)) AS default_probability
    FROM leaves GROUP BY {key})
"""


_NUMERIC_FIELDS = "['AMT_INCOME_TOTAL', 'AMT_CREDIT', 'AMT_ANNUITY', 'DAYS_EMPLOYED']"

# sent: the fields of every request body that is a JSON object. valid_fields: the typed fields
# of valid requests, with the DAYS_EMPLOYED sentinel for unemployed applicants replaced by null.
REQUEST_CTES = f"""
requests AS MATERIALIZED (
    SELECT DISTINCT *, coalesce(try(json_type(body)) = 'OBJECT', false) AS is_object
    FROM score_requests),
sent AS MATERIALIZED (
    SELECT request_id, field.key AS feature, field.value ->> '$' AS raw,
           CASE field.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'nested' WHEN 'OBJECT' THEN 'nested'
                ELSE 'number' END AS kind,
           CASE WHEN kind = 'boolean' THEN (raw = 'true')::DOUBLE
                WHEN kind = 'number' OR feature IN {_NUMERIC_FIELDS}
                     AND regexp_full_match(raw, {DECIMAL_PATTERN}) THEN TRY_CAST(raw AS DOUBLE) END AS number
    FROM requests, json_each(if(is_object, body, '{{}}')) field
    QUALIFY row_number() OVER (PARTITION BY request_id, field.key ORDER BY field.id DESC) = 1),
verdicts AS MATERIALIZED (
    SELECT request_id, if(is_object, list_sort(list_distinct(list_concat(
               list(feature) FILTER (kind = 'nested'),
               [name FOR name IN {_NUMERIC_FIELDS} || ['NAME_CONTRACT_TYPE']
                IF name NOT IN list(if(is_fit, feature, ''))]))), ['BODY']) AS errors
    FROM requests LEFT JOIN (
        SELECT *, CASE feature WHEN 'NAME_CONTRACT_TYPE' THEN kind = 'string'
                       WHEN 'DAYS_EMPLOYED' THEN number % 1 = 0 ELSE number IS NOT NULL END AS is_fit
        FROM sent) USING (request_id)
    GROUP BY request_id, is_object),
valid_fields AS MATERIALIZED (
    SELECT request_id, feature, if(kind = 'string' AND sent.number IS NULL, raw, NULL) AS text,
           if(feature = 'DAYS_EMPLOYED', nullif(sent.number, 365243), sent.number) AS number
    FROM sent JOIN verdicts USING (request_id) WHERE errors = []),
{linear_model_ctes("request", "valid_fields", "request_id")}
"""

ENRICHMENT_CTES = f"""
{REQUEST_CTES},
history AS MATERIALIZED ({HISTORY_STATISTICS}),
operands AS (
    PIVOT (SELECT request_id, lower(feature) AS name, number FROM valid_fields
           WHERE feature = upper(feature))
    ON name IN ('amt_credit', 'amt_income_total', 'amt_annuity', 'days_employed', 'days_birth',
                'cnt_children')
    USING max(number)),
engineered AS MATERIALIZED (
    SELECT request_id, upper(name) AS feature, NULL AS text, number::DOUBLE AS number
    FROM (SELECT request_id, history.* EXCLUDE (sk_id_curr), {RATIOS}
          FROM operands JOIN requests USING (request_id) LEFT JOIN history USING (sk_id_curr))
    UNPIVOT INCLUDE NULLS (number FOR name IN (COLUMNS(* EXCLUDE (request_id))))),
enriched_fields AS MATERIALIZED (
    SELECT * FROM valid_fields ANTI JOIN engineered USING (request_id, feature)
    UNION ALL SELECT * FROM engineered)
"""

PORTFOLIO_CTES = f"""
{FEATURE_CTES},
finite_cells AS (SELECT * REPLACE (if(isfinite(number), number, NULL) AS number) FROM cells),
{linear_model_ctes("portfolio", "finite_cells", "sk_id_curr")},
scored AS (SELECT * FROM application_train JOIN portfolio_scores USING (sk_id_curr)),
{tree_model_ctes("cells", "sk_id_curr")}
"""

REQUEST_ERRORS = f"WITH {REQUEST_CTES} SELECT request_id, errors = [] AS is_valid, errors FROM verdicts"

REQUEST_SCORES = f"""
WITH {REQUEST_CTES}
SELECT request_id, default_probability FROM score_requests JOIN request_scores USING (request_id)
"""

ALIGNED_REQUESTS = f"""
WITH {REQUEST_CTES} SELECT request_id, ordinal, feature, x FROM request_inputs WHERE x != 0
"""

SCALED_REQUESTS = f"""
WITH {REQUEST_CTES}
SELECT request_id, list(z ORDER BY ordinal) AS features FROM request_inputs GROUP BY request_id
"""

REASON_CODES = f"""
WITH {REQUEST_CTES}
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY weight * z DESC, ordinal))::INT
           AS reason_rank,
       feature, x, weight * z AS contribution
FROM request_inputs WHERE weight * z > 0 QUALIFY reason_rank <= 3
"""

REVIEW_QUEUE = f"""
WITH {REQUEST_CTES}
SELECT requested_at::DATE AS request_day, text AS contract_type,
       (row_number() OVER (PARTITION BY request_day, text
                           ORDER BY default_probability DESC, request_id))::INT AS queue_rank,
       request_id, default_probability
FROM request_scores JOIN requests USING (request_id) JOIN valid_fields USING (request_id)
WHERE feature = 'NAME_CONTRACT_TYPE' QUALIFY queue_rank <= 20
"""

REQUEST_SCORES_WITH_HISTORY = f"""
WITH {ENRICHMENT_CTES}, {linear_model_ctes("enriched", "enriched_fields", "request_id")}
SELECT request_id, coalesce(sk_id_curr IN (SELECT sk_id_curr FROM history), false) AS has_history,
       request_scores.default_probability AS plain_probability, enriched_scores.default_probability
FROM requests JOIN request_scores USING (request_id) JOIN enriched_scores USING (request_id)
"""

PORTFOLIO_SCORES = f"WITH {PORTFOLIO_CTES} SELECT * FROM portfolio_scores"

PORTFOLIO_TREE_SCORES = f"WITH {PORTFOLIO_CTES} SELECT * FROM tree_scores"
