"""DuckDB SQL equivalents of the non-iterative refitting jobs."""

from riskloom.plans.evaluation_sql import CURVE_CTES
from riskloom.plans.scoring_sql import PORTFOLIO_CTES

FITTED_SCALER = f"""
WITH {PORTFOLIO_CTES}
SELECT feature, ordinal, avg(x) AS center, if(min(x) = max(x), 1, stddev_pop(x)) AS scale
FROM portfolio_inputs GROUP BY feature, ordinal
"""

EARLY_STOPPED_PREDICTIONS = f"""
WITH {CURVE_CTES},
best_so_far AS (
    SELECT round_no, (min((-coalesce(auc, 0), round_no)) OVER (ORDER BY round_no))[2] AS best_round,
           max(auc) OVER (ORDER BY round_no) AS best_auc, max(round_no) OVER () AS last_round
    FROM curve),
stop AS (
    SELECT best_round, round_no AS stop_round, best_auc FROM best_so_far
    WHERE round_no IN (best_round + 50, last_round) ORDER BY round_no LIMIT 1)
SELECT sk_id_curr, 1 / (1 + exp(-margin)) AS default_probability, stop.*
FROM staged JOIN stop ON round_no = best_round
"""
