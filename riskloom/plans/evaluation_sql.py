"""DuckDB SQL reference queries for the evaluation jobs."""

from riskloom.plans.scoring_sql import PORTFOLIO_CTES


def rank_sum_auc(relation: str, score_expr: str, group_by: str) -> str:
    """Build a query for class counts and Mann-Whitney rank-sum AUC per group, excluding null scores."""
    return f"""
SELECT {group_by}, count(score) FILTER (target = 1) AS positives,
       count(score) FILTER (target = 0) AS negatives,
       (sum(mid_rank) FILTER (target = 1 AND score IS NOT NULL) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM (SELECT {group_by}, target, {score_expr} AS score,
             rank() OVER (PARTITION BY {group_by} ORDER BY {score_expr})
             + (count(*) OVER (PARTITION BY {group_by}, {score_expr}) - 1) / 2 AS mid_rank
      FROM {relation})
GROUP BY {group_by}
"""


_EXTERNAL_SCORES = """(
SELECT target, upper(name) AS score_name, if(isfinite(value), value, NULL) AS threshold
FROM application_train
UNPIVOT INCLUDE NULLS (value FOR name IN (ext_source_1, ext_source_2, ext_source_3)))
"""

EXTERNAL_SCORE_AUC = rank_sum_auc(_EXTERNAL_SCORES, "-threshold", "score_name")

EXTERNAL_SCORE_CURVES = f"""
SELECT DISTINCT score_name, threshold,
       (sum(target) OVER flagged)::BIGINT AS true_positives,
       (sum(1 - target) OVER flagged)::BIGINT AS false_positives,
       true_positives / nullif(sum(target) OVER used, 0) AS true_positive_rate,
       false_positives / nullif(sum(1 - target) OVER used, 0) AS false_positive_rate,
       avg(target) OVER flagged AS flagged_default_rate
FROM {_EXTERNAL_SCORES} WHERE threshold IS NOT NULL
WINDOW used AS (PARTITION BY score_name), flagged AS (PARTITION BY score_name ORDER BY threshold)
"""

CURVE_CTES = f"""
{PORTFOLIO_CTES},
staged AS (
    SELECT sk_id_curr, target, tree_no AS round_no,
           sum(leaf_value) OVER (PARTITION BY sk_id_curr ORDER BY tree_no) AS margin
    FROM leaves JOIN application_train USING (sk_id_curr)),
curve AS MATERIALIZED ({rank_sum_auc("staged", "margin", "round_no")})
"""

VALIDATION_CURVE = f"""
WITH {CURVE_CTES}
SELECT round_no, auc, round_no % 50 = 0 OR round_no = max(round_no) OVER () AS is_reported FROM curve
"""

MODEL_COMPARISON = f"""
WITH {PORTFOLIO_CTES},
both_models AS (
    SELECT model_name, target, default_probability AS p
    FROM (SELECT 'linear' AS model_name, * FROM portfolio_scores
          UNION ALL BY NAME SELECT 'trees' AS model_name, * FROM tree_scores)
    JOIN application_train USING (sk_id_curr)),
gaps AS (
    SELECT *, least(greatest(p, 0.000001), 0.999999) AS clipped,
           sum(target) OVER below / nullif(sum(target) OVER model, 0)
           - sum(1 - target) OVER below / nullif(sum(1 - target) OVER model, 0) AS gap
    FROM both_models
    WINDOW model AS (PARTITION BY model_name), below AS (PARTITION BY model_name ORDER BY p))
SELECT model_name, count(*) AS applicants, positives AS defaults, auc, 2 * auc - 1 AS gini,
       max(abs(gap)) AS ks, avg((p - target) ** 2) AS brier,
       -avg(ln(if(target = 1, clipped, 1 - clipped))) AS log_loss
FROM gaps JOIN ({rank_sum_auc("both_models", "p", "model_name")}) USING (model_name) GROUP BY ALL
"""


def _delong_placement(score_expr: str) -> str:
    """Build the DeLong placement value: the fraction of the opposite class ranked correctly against a row."""
    opposite_class_below = (
        f"rank() OVER (ORDER BY {score_expr}) + count(*) OVER (PARTITION BY {score_expr}) / 2"
        f" - rank() OVER (PARTITION BY target ORDER BY {score_expr}) - count(*) OVER (PARTITION BY target, {score_expr}) / 2"
    )
    return f"abs(1 - target - ({opposite_class_below}) / nullif(count(*) OVER () - count(*) OVER (PARTITION BY target), 0))"


AUC_DIFFERENCE = f"""
WITH {PORTFOLIO_CTES}
SELECT avg(linear_auc) AS linear_auc, avg(trees_auc) AS trees_auc, sqrt(sum(variance)) AS std_error,
       avg(trees_auc - linear_auc) / std_error AS z_score
FROM (SELECT avg(linear) AS linear_auc, avg(trees) AS trees_auc, var_samp(trees - linear) / count(*) AS variance
      FROM (SELECT target, {_delong_placement("scored.default_probability")} AS linear, {_delong_placement("margin")} AS trees
            FROM scored JOIN tree_scores USING (sk_id_curr))
      GROUP BY target)
"""

SEGMENT_PERFORMANCE = f"""
WITH {PORTFOLIO_CTES},
segments AS (
    SELECT feature, [text] AS level, target, default_probability
    FROM cells JOIN portfolio_scores USING (sk_id_curr)
    WHERE feature IN ('NAME_CONTRACT_TYPE', 'CODE_GENDER', 'NAME_INCOME_TYPE', 'ORGANIZATION_TYPE'))
SELECT feature AS segment_column, level[1] AS segment_value, count(*) AS applicants,
       positives AS defaults, avg(default_probability) AS mean_probability, auc
FROM segments
JOIN ({rank_sum_auc("segments", "default_probability", "feature, level")}) USING (feature, level)
GROUP BY ALL
"""
