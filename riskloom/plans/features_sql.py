"""DuckDB SQL reference queries for the feature jobs. ``*_CTES`` are lists of common table expressions."""


def _nan_to_null(table: str, *columns: str) -> str:
    replacements = ", ".join(
        f"if(isnan({column}), NULL, {column}) AS {column}" for column in columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


PAYMENTS = """
SELECT sk_id_curr, sk_id_prev, instalment_no, days_instalment, days_entry_payment,
       if(isfinite(delay), delay, NULL) AS payment_delay,
       CASE WHEN delay IS NULL OR isnan(delay) OR delay <= 0 THEN 0
            WHEN isfinite(delay) THEN delay END AS days_past_due,
       if(isfinite(fraction), fraction, NULL) AS payment_fraction,
       if(isfinite(amt_payment), amt_payment, NULL) AS amt_payment
FROM (SELECT *, days_entry_payment - days_instalment AS delay,
             amt_payment / nullif(amt_instalment, 0) AS fraction
      FROM installments_payments)
"""

PAYMENT_BEHAVIOUR = (
    f"SELECT * EXCLUDE (days_instalment, days_entry_payment) FROM ({PAYMENTS})"
)

PAYMENT_STATISTICS = """
count(sk_id_prev) AS instal_sk_id_prev_count,
max(days_past_due) AS instal_days_past_due_max,
avg(days_past_due) AS instal_days_past_due_mean,
coalesce(sum(days_past_due), 0) AS instal_days_past_due_sum,
avg(payment_fraction) AS instal_payment_fraction_mean,
min(payment_fraction) AS instal_payment_fraction_min,
avg(amt_payment) AS instal_amt_payment_mean,
coalesce(sum(amt_payment), 0) AS instal_amt_payment_sum
"""

INSTALLMENTS_SUMMARY = f"""
SELECT sk_id_curr, {PAYMENT_STATISTICS}
FROM ({PAYMENTS}) WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
"""

BUREAU_SUMMARY = f"""
SELECT sk_id_curr,
       count(sk_id_bureau) AS bureau_sk_id_bureau_count,
       min(days_credit) AS bureau_days_credit_min,
       max(days_credit) AS bureau_days_credit_max,
       avg(days_credit) AS bureau_days_credit_mean,
       coalesce(sum(amt_credit_sum), 0) AS bureau_amt_credit_sum_sum,
       avg(amt_credit_sum) AS bureau_amt_credit_sum_mean,
       coalesce(sum(amt_credit_sum_debt), 0) AS bureau_amt_credit_sum_debt_sum,
       avg(amt_credit_sum_debt) AS bureau_amt_credit_sum_debt_mean
FROM {_nan_to_null("bureau", "amt_credit_sum", "amt_credit_sum_debt")}
WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
"""

PREVIOUS_SUMMARY = f"""
SELECT sk_id_curr,
       count(sk_id_prev) AS prev_sk_id_prev_count,
       avg(amt_application) AS prev_amt_application_mean,
       max(amt_application) AS prev_amt_application_max,
       avg(cnt_payment) AS prev_cnt_payment_mean,
       coalesce(sum(cnt_payment), 0) AS prev_cnt_payment_sum
FROM {_nan_to_null("previous_application", "amt_application", "cnt_payment")}
WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
"""

CREDIT_CARD_SUMMARY = f"""
SELECT sk_id_curr,
       avg(amt_balance) AS cc_amt_balance_mean,
       max(amt_balance) AS cc_amt_balance_max,
       coalesce(sum(amt_drawings_current), 0) AS cc_amt_drawings_current_sum,
       max(amt_drawings_current) AS cc_amt_drawings_current_max,
       max(sk_dpd) AS cc_sk_dpd_max,
       coalesce(sum(sk_dpd), 0)::BIGINT AS cc_sk_dpd_sum
FROM {_nan_to_null("credit_card_balance", "amt_balance", "amt_drawings_current")}
WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
"""

POS_CASH_SUMMARY = f"""
SELECT sk_id_curr,
       max(sk_dpd) AS pos_sk_dpd_max,
       avg(sk_dpd) AS pos_sk_dpd_mean,
       avg(cnt_instalment_future) AS pos_cnt_instalment_future_mean,
       max(cnt_instalment_future) AS pos_cnt_instalment_future_max
FROM {_nan_to_null("pos_cash_balance", "cnt_instalment_future")}
WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
"""

HISTORY_STATISTICS = f"""
SELECT * FROM ({BUREAU_SUMMARY})
FULL JOIN ({PREVIOUS_SUMMARY}) USING (sk_id_curr)
FULL JOIN ({INSTALLMENTS_SUMMARY}) USING (sk_id_curr)
FULL JOIN ({CREDIT_CARD_SUMMARY}) USING (sk_id_curr)
FULL JOIN ({POS_CASH_SUMMARY}) USING (sk_id_curr)
"""

APPLICANT_HISTORY = f"""
SELECT * FROM (SELECT sk_id_curr FROM application_train)
LEFT JOIN ({HISTORY_STATISTICS}) USING (sk_id_curr)
"""

_RATIO_EXPRESSIONS = {
    "credit_to_income_ratio": "amt_credit / amt_income_total",
    "annuity_to_income_ratio": "amt_annuity / amt_income_total",
    "credit_to_annuity_ratio": "amt_credit / amt_annuity",
    "days_employed_percent": "nullif(days_employed, 365243) / days_birth",
    "income_per_child": "amt_income_total / (1 + cnt_children)",
    "credit_per_child": "amt_credit / (1 + cnt_children)",
}
RATIOS = ", ".join(
    f"try(if(isfinite({expression}), {expression}, NULL)) AS {name}"
    for name, expression in _RATIO_EXPRESSIONS.items()
)

APPLICATION_RATIOS = f"""
SELECT sk_id_curr, nullif(days_employed, 365243) AS days_employed, {RATIOS} FROM application_train
"""

# features: the unpruned feature table. cells: unpivoted to one row per applicant and feature, with NaN as null.
FEATURE_CTES = f"""
features AS MATERIALIZED (
    SELECT * REPLACE (nullif(days_employed, 365243) AS days_employed), {RATIOS}
    FROM application_train LEFT JOIN ({HISTORY_STATISTICS}) USING (sk_id_curr)),
cells AS MATERIALIZED (
    SELECT sk_id_curr, target, upper(column_name) AS feature, column_no,
           column_type = 'VARCHAR' AS is_text, if(is_text, value, NULL) AS text,
           if(is_text, NULL, nullif(TRY_CAST(value AS DOUBLE), 'nan')) AS number
    FROM (FROM (SELECT sk_id_curr, target, COLUMNS(* EXCLUDE (sk_id_curr, target))::VARCHAR
                FROM features)
          UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (sk_id_curr, target)))))
    JOIN (SELECT *, row_number() OVER () AS column_no FROM (DESCRIBE FROM features))
    USING (column_name)),
completeness AS (
    SELECT feature, column_no, is_text, count(*) AS applicants,
           count(text) + count(number) AS filled, filled / applicants AS filled_share,
           10 * filled >= 7 * applicants AS kept
    FROM cells GROUP BY feature, column_no, is_text)
"""

COLUMN_COMPLETENESS = (
    f"WITH {FEATURE_CTES} SELECT * EXCLUDE (column_no, is_text) FROM completeness"
)

FEATURE_MANIFEST = f"""
WITH {FEATURE_CTES}
SELECT (row_number() OVER (ORDER BY column_no))::INT AS ordinal, feature, is_text
FROM completeness WHERE kept
"""

_ENGINEERED_COLUMNS = (
    "COLUMNS('^(days_employed|bureau_|prev_|instal_|cc_|pos_)|_ratio$|_per_child$')"
)
FEATURE_TABLE = f"""
WITH {FEATURE_CTES}
SELECT sk_id_curr, target, if(upper(alias({_ENGINEERED_COLUMNS})) IN kept, {_ENGINEERED_COLUMNS}, NULL)
FROM (SELECT *, (SELECT list(feature) FROM completeness WHERE kept) AS kept FROM features)
"""

LOAN_LEVEL_FEATURES = f"""
SELECT sk_id_curr, count(*) AS loans, count(*) FILTER (worst > 0) AS late_loans,
       avg(worst) AS mean_worst_days_past_due, min(fraction) AS lowest_loan_fraction
FROM (SELECT sk_id_curr, max(days_past_due) AS worst, avg(payment_fraction) AS fraction
      FROM ({PAYMENTS}) WHERE sk_id_curr IS NOT NULL AND sk_id_prev IS NOT NULL
      GROUP BY sk_id_curr, sk_id_prev)
GROUP BY sk_id_curr
"""

RECENT_PAYMENT_FEATURES = f"""
SELECT sk_id_curr, window_days, {PAYMENT_STATISTICS}
FROM ({PAYMENTS}) JOIN (VALUES (90), (365), (730)) windows(window_days)
  ON days_instalment BETWEEN -window_days AND 0
WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr, window_days
"""

PAYMENT_FEATURES_AT_DECISIONS = f"""
WITH decisions AS (
    SELECT DISTINCT sk_id_curr, days_decision FROM previous_application
    WHERE sk_id_curr IS NOT NULL AND days_decision IS NOT NULL),
known AS (
    SELECT sk_id_curr, days_decision, {PAYMENT_STATISTICS}
    FROM decisions JOIN ({PAYMENTS}) USING (sk_id_curr)
    WHERE CASE WHEN isfinite(days_entry_payment) THEN days_entry_payment
               WHEN isfinite(days_instalment) THEN days_instalment END < days_decision
    GROUP BY sk_id_curr, days_decision)
SELECT * FROM decisions LEFT JOIN known USING (sk_id_curr, days_decision)
"""
