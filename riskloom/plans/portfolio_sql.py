"""DuckDB SQL equivalents of the portfolio reports."""

from riskloom.plans.scoring_sql import PORTFOLIO_CTES

_APPLICANT_COUNTS = "count(*) AS applicants, count(*) FILTER (target = 1) AS defaults"
_TOTAL_CREDIT = "coalesce(sum(amt_credit) FILTER (isfinite(amt_credit)), 0) AS credit"


def _decile(score_column: str) -> str:
    row_number = f"row_number() OVER (ORDER BY {score_column} DESC, sk_id_curr)"
    return f"(10 * ({row_number} - 1) // count(*) OVER () + 1)::INT"


GAINS_BY_DECILE = f"""
WITH {PORTFOLIO_CTES}
SELECT *, default_rate / (SELECT nullif(avg(target), 0) FROM scored) AS lift,
       sum(defaults) OVER (ORDER BY decile) / nullif(sum(defaults) OVER (), 0) AS captured_share
FROM (SELECT decile, {_APPLICANT_COUNTS}, avg(default_probability) AS mean_probability,
             avg(target) AS default_rate
      FROM (SELECT *, {_decile("default_probability")} AS decile FROM scored) GROUP BY decile)
"""

APPROVAL_CUTOFFS = f"""
WITH {PORTFOLIO_CTES}
SELECT cutoff_percent::INT AS cutoff_percent,
       count(*) FILTER (approved AND target = 0) AS approved_good,
       count(*) FILTER (approved AND target = 1) AS approved_bad,
       count(*) FILTER (NOT approved AND target = 0) AS declined_good,
       count(*) FILTER (NOT approved AND target = 1) AS declined_bad,
       coalesce(sum(amt_credit) FILTER (approved AND isfinite(amt_credit)), 0) AS approved_credit,
       avg(target) FILTER (approved) AS approved_default_rate
FROM (SELECT *, default_probability < cutoff_percent / 100 AS approved
      FROM (SELECT target, amt_credit, default_probability, unnest(range(1, 100)) AS cutoff_percent
            FROM scored))
GROUP BY ALL
"""

SWAP_MATRIX = f"""
WITH {PORTFOLIO_CTES}
SELECT linear_decile, tree_decile, {_APPLICANT_COUNTS}, {_TOTAL_CREDIT}
FROM (SELECT target, amt_credit, {_decile("scored.default_probability")} AS linear_decile,
             {_decile("margin")} AS tree_decile
      FROM scored JOIN tree_scores USING (sk_id_curr))
GROUP BY ALL
"""

CREDIT_AT_RISK = f"""
WITH {PORTFOLIO_CTES}
SELECT (2 - grouping(name_contract_type) - grouping(region_rating_client))::INT AS detail,
       name_contract_type, region_rating_client, {_APPLICANT_COUNTS},
       sum(default_probability) AS expected_defaults, {_TOTAL_CREDIT},
       coalesce(sum(amt_credit * default_probability) FILTER (isfinite(amt_credit)), 0)
           AS credit_at_risk
FROM scored GROUP BY ROLLUP (name_contract_type, region_rating_client)
"""

ROLL_RATES = """
WITH months AS (
    SELECT table_name, sk_id_curr, sk_id_prev, months_balance,
           CASE WHEN max(sk_dpd) <= 0 THEN 'current' WHEN max(sk_dpd) <= 30 THEN '1-30'
                WHEN max(sk_dpd) <= 60 THEN '31-60' WHEN max(sk_dpd) <= 90 THEN '61-90'
                ELSE 'over 90' END AS band
    FROM (SELECT 'credit_card_balance' AS table_name, * FROM credit_card_balance
          UNION ALL BY NAME SELECT 'pos_cash_balance' AS table_name, * FROM pos_cash_balance)
    WHERE sk_dpd IS NOT NULL GROUP BY ALL)
SELECT table_name, earlier.band AS from_band, later.band AS to_band, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY table_name, earlier.band) AS roll_rate
FROM months earlier JOIN months later USING (table_name, sk_id_curr, sk_id_prev)
WHERE later.months_balance = earlier.months_balance + 1
GROUP BY table_name, earlier.band, later.band
"""

VINTAGE_CURVES = """
WITH starts AS (
    SELECT sk_id_curr, sk_id_prev, floor(min(days_decision) / 30)::BIGINT AS start
    FROM previous_application GROUP BY ALL),
loans AS (
    SELECT product, floor(start / 12)::BIGINT AS vintage, bool_or(sk_dpd > 30) AS is_bad,
           coalesce(min(months_balance) FILTER (sk_dpd > 30), max(months_balance)) - start AS months_on_book
    FROM (SELECT 'card' AS product, * FROM credit_card_balance
          UNION ALL BY NAME SELECT 'pos' AS product, * FROM pos_cash_balance)
    JOIN starts USING (sk_id_curr, sk_id_prev)
    WHERE sk_dpd IS NOT NULL AND months_balance >= start
    GROUP BY product, sk_id_curr, sk_id_prev, start),
endings AS (
    SELECT product, vintage, months_on_book,
           (sum(count(*)) OVER (PARTITION BY product, vintage ORDER BY months_on_book DESC))::BIGINT AS at_risk,
           count(*) FILTER (is_bad) AS went_bad
    FROM loans GROUP BY product, vintage, months_on_book)
SELECT *, 1 - product(1 - went_bad / at_risk) OVER (PARTITION BY product, vintage ORDER BY months_on_book)
              AS cumulative_bad_rate
FROM endings
"""
