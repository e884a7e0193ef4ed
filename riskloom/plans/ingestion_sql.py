"""DuckDB SQL reference queries for the CSV ingestion jobs."""

from riskloom.functions.csv_fields import NULL_TOKENS
from riskloom.plans.features_sql import FEATURE_TABLE
from riskloom.schemas import TABLE_SCHEMAS

DECIMAL_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

# fields: one row per CSV record and header column.
FIELD_CTES = f"""
lines AS MATERIALIZED (
    SELECT file_id, table_name, line_no,
           [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM (SELECT file_id, table_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
          FROM (SELECT *, [line FOR line IN regexp_split_to_array(content, '\\r?\\n') IF line != ''] AS lines
                FROM csv_deliveries))),
headers AS (SELECT file_id, table_name, fields AS header FROM lines WHERE line_no = 1),
fields AS (
    SELECT * REPLACE (if(value IN {NULL_TOKENS}, NULL, value) AS value),
           regexp_full_match(value, {DECIMAL_PATTERN}) OR value IN ('inf', '-inf') AS is_number
    FROM (SELECT file_id, table_name, line_no, len(fields) > len(header) AS is_too_long,
                 unnest(header) AS column_name, unnest(fields[:len(header)]) AS value
          FROM lines JOIN headers USING (file_id, table_name) WHERE line_no > 1))
"""

INFERRED_TYPES = f"""
WITH {FIELD_CTES},
counts AS (
    SELECT table_name, column_name, count(value) AS filled,
           count(value) FILTER (NOT is_number) AS non_numeric,
           count(TRY_CAST(value AS BIGINT)) FILTER (regexp_full_match(value, '[+-]?[0-9]+')) AS whole
    FROM (SELECT table_name, column_name, value, is_number FROM fields WHERE NOT is_too_long
          UNION ALL SELECT table_name, unnest(header), NULL, NULL FROM headers)
    GROUP BY ALL)
SELECT table_name, column_name,
       CASE WHEN non_numeric > 0 THEN 'string' WHEN filled > 0 AND whole = filled THEN 'bigint'
            ELSE 'double' END AS inferred_type,
       filled, non_numeric
FROM counts
"""

_DECLARED_COLUMNS = ", ".join(
    f"('{table}', '{column.upper()}', '{dtype}')"
    for table, schema in TABLE_SCHEMAS.items()
    for column, dtype in schema.items()
)

# accepted: the fields of records that pass schema validation.
RECORD_CTES = f"""
{FIELD_CTES},
declared(table_name, column_name, type) AS (VALUES {_DECLARED_COLUMNS}),
verdicts AS (
    SELECT file_id, table_name, line_no, bool_and(NOT is_too_long AND CASE
        WHEN value IS NULL OR type IS NULL OR type = 'string' THEN true
        WHEN type = 'double' OR NOT is_number THEN is_number
        WHEN if(type = 'int', TRY_CAST(value AS INT), TRY_CAST(value AS BIGINT)) IS NULL THEN false
        ELSE TRY_CAST(value AS DOUBLE) % 1 = 0 END) AS is_accepted
    FROM fields LEFT JOIN declared USING (table_name, column_name) GROUP BY ALL),
accepted AS MATERIALIZED (
    SELECT * FROM fields JOIN verdicts USING (file_id, table_name, line_no) WHERE is_accepted)
"""

CONTROL_TOTALS = f"""
WITH {RECORD_CTES},
records AS (
    SELECT table_name, count(*) FILTER (is_accepted) AS accepted,
           count(*) FILTER (NOT is_accepted) AS rejected
    FROM csv_deliveries LEFT JOIN verdicts USING (file_id, table_name) GROUP BY table_name)
SELECT table_name, column_name, records.accepted, rejected, count(value) AS filled,
       coalesce(sum(CASE WHEN type = 'string' THEN length(value)
                         WHEN isfinite(TRY_CAST(value AS DOUBLE)) THEN TRY_CAST(value AS DOUBLE) END),
                0) AS total
FROM records JOIN declared USING (table_name) LEFT JOIN accepted USING (table_name, column_name)
GROUP BY ALL
"""

# Defines a typed CTE for each loan table, named after that table.
TYPED_TABLE_CTES = RECORD_CTES + "".join(
    f", {table}_records AS (SELECT file_id, "
    + ", ".join(
        f"(max(value) FILTER (column_name = '{column.upper()}'))::{dtype} AS {column}"
        for column, dtype in schema.items()
    )
    + f" FROM accepted WHERE table_name = '{table}' GROUP BY file_id, line_no)"
    + f", {table} AS (SELECT * EXCLUDE (file_id) FROM {table}_records)"
    for table, schema in TABLE_SCHEMAS.items()
)

FEATURE_TABLE_FROM_CSV = f"WITH {TYPED_TABLE_CTES} SELECT * FROM ({FEATURE_TABLE})"
