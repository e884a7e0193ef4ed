"""DuckDB SQL reference queries: full recomputations that the incremental jobs must match."""

from riskloom.plans.features_sql import HISTORY_STATISTICS
from riskloom.plans.scoring_sql import PORTFOLIO_SCORES
from riskloom.schemas import HISTORY_TABLES

_LOADS = " UNION ALL ".join(
    f"SELECT sk_id_curr, loaded_on FROM {table}" for table in HISTORY_TABLES
)

STORED_HISTORY = f"""
SELECT * FROM (SELECT sk_id_curr, max(loaded_on) AS last_loaded_on FROM ({_LOADS}) GROUP BY ALL)
JOIN ({HISTORY_STATISTICS}) USING (sk_id_curr)
"""

_WITHOUT_LATEST_LOAD = ", ".join(
    f"{table} AS (SELECT * FROM main.{table} ANTI JOIN newest USING (loaded_on))"
    for table in HISTORY_TABLES
)

RESCORED_APPLICANTS = f"""
WITH newest AS (SELECT max(loaded_on) AS loaded_on FROM ({_LOADS}))
SELECT sk_id_curr, count(*) AS new_rows, old.default_probability AS old_probability,
       new.default_probability AS new_probability
FROM ({_LOADS}) JOIN newest USING (loaded_on)
JOIN (WITH {_WITHOUT_LATEST_LOAD} SELECT * FROM ({PORTFOLIO_SCORES})) old USING (sk_id_curr)
JOIN ({PORTFOLIO_SCORES}) new USING (sk_id_curr)
GROUP BY ALL
"""
