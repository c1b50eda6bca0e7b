"""Change tracking and incremental results stated as DuckDB SQL (see :mod:`wellspring.plans.wells_sql`)."""

from __future__ import annotations

from wellspring.plans.changes import CUTOFF
from wellspring.plans.wells import FILL_RULES, MEASURES, PAYLOAD_COLUMNS, SOURCE_COLUMNS, STORE_BASE_COLUMNS
from wellspring.plans.wells_sql import (
    BASE_CTE,
    FEED_RECORD_SOURCE,
    RULES_CTE,
    STAR_CTE,
    hash_sql,
    staged_cte,
    store_select,
    utc_date_sql,
)

PAY = ", ".join(PAYLOAD_COLUMNS)
SRC = ", ".join(SOURCE_COLUMNS)
CUTOFF_TS = f"TIMESTAMPTZ '{CUTOFF}+00'"

PER_LOAD_CTE = f"""
per_load AS (
    SELECT api10, load_ts_utc, {PAY} FROM well_feed WHERE api10 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY api10, load_ts_utc ORDER BY file_id DESC, line_no DESC) = 1
)"""

_SAME_AS_PREVIOUS = " AND ".join(
    f"{c} IS NOT DISTINCT FROM lag({c}) OVER (PARTITION BY api10 ORDER BY load_ts_utc)" for c in PAYLOAD_COLUMNS
)

CHANGE_LOG_SQL = f"""WITH {PER_LOAD_CTE}
SELECT api10, load_ts_utc,
       CASE WHEN lag(load_ts_utc) OVER (PARTITION BY api10 ORDER BY load_ts_utc) IS NULL THEN 'new'
            WHEN {_SAME_AS_PREVIOUS} THEN 'unchanged' ELSE 'changed' END AS change,
       lag(load_ts_utc) OVER (PARTITION BY api10 ORDER BY load_ts_utc) AS previous_load_ts
FROM per_load"""

PAYLOAD_HISTORY_SQL = f"""WITH {PER_LOAD_CTE},
starts AS (
    SELECT * FROM (
        SELECT api10, load_ts_utc, {PAY},
               lag(load_ts_utc) OVER (PARTITION BY api10 ORDER BY load_ts_utc) IS NULL OR NOT ({_SAME_AS_PREVIOUS}) AS is_start
        FROM per_load
    ) WHERE is_start
)
SELECT api10, {PAY}, load_ts_utc AS valid_from,
       lead(load_ts_utc) OVER (PARTITION BY api10 ORDER BY load_ts_utc) AS valid_to,
       lead(load_ts_utc) OVER (PARTITION BY api10 ORDER BY load_ts_utc) IS NULL AS is_current
FROM starts"""

STAGED_AS_OF_SQL = f"""WITH arrived AS (
    SELECT w.* FROM well_feed w
    WHERE w.file_id IN (SELECT file_id FROM feed_files WHERE arrived_ts < {CUTOFF_TS})
),
{staged_cte('arrived')}
SELECT * FROM staged"""

OPERATORS_MERGED_SQL = f"""WITH early AS (SELECT * FROM well_feed WHERE load_ts_utc < {CUTOFF_TS}),
{staged_cte('early')},
existing AS (
    SELECT {hash_sql('operator')} AS operator_keyhash, operator AS operator_name,
           '{FEED_RECORD_SOURCE}' AS record_source, min(load_ts_utc) AS load_ts_utc
    FROM staged GROUP BY operator
),
full_staged AS (
    SELECT * FROM well_feed WHERE api10 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY api10 ORDER BY load_ts_utc DESC, file_id DESC, line_no DESC) = 1
),
candidates AS (
    SELECT {hash_sql('operator')} AS operator_keyhash, operator AS operator_name,
           '{FEED_RECORD_SOURCE}' AS record_source, min(load_ts_utc) AS load_ts_utc
    FROM full_staged GROUP BY operator
)
SELECT * FROM existing
UNION ALL
SELECT * FROM candidates c
WHERE NOT EXISTS (SELECT 1 FROM existing e WHERE e.operator_name IS NOT DISTINCT FROM c.operator_name)"""

RAW_HISTORY_SQL = f"""
SELECT {SRC}, load_ts_utc, file_id, line_no, {utc_date_sql('load_ts_utc')} AS load_date
FROM well_feed WHERE file_id IN (SELECT file_id FROM feed_files)"""

def _last(c: str) -> str:
    newest = f"list({c} ORDER BY load_ts_utc DESC, file_id DESC, line_no DESC)"
    return f"({newest} FILTER (WHERE {c} IS NOT NULL))[1] AS {c}"


LAST_KNOWN_SQL = f"""WITH {staged_cte()},
known AS (SELECT api10, {', '.join(_last(c) for c in PAYLOAD_COLUMNS)} FROM well_feed WHERE api10 IS NOT NULL GROUP BY api10)
SELECT k.*, {' + '.join(f'CAST(s.{c} IS NULL AND k.{c} IS NOT NULL AS INTEGER)' for c in PAYLOAD_COLUMNS)} AS regained
FROM known k JOIN staged s ON k.api10 = s.api10"""


_EARLY = f"early AS (SELECT * FROM well_feed WHERE load_ts_utc < {CUTOFF_TS}), {staged_cte('early')},{STAR_CTE}"


def _merged(table: str, key: str) -> str:
    return f"""
{table} AS (
    WITH old AS (WITH {_EARLY} SELECT * FROM {table}), found AS (WITH {staged_cte()},{STAR_CTE} SELECT * FROM {table})
    SELECT * FROM old UNION ALL SELECT * FROM found WHERE {key} NOT IN (SELECT {key} FROM old)
)"""


# The metric store over dimensions that keep the rows of an earlier load.
MERGED_STAR_STORE_SQL = f"""WITH {_merged('dim_wells', 'well_keyhash')}, {_merged('dim_operators', 'operator_keyhash')},
{_merged('dim_locations', 'location_keyhash')}, fact AS (WITH {staged_cte()},{STAR_CTE} SELECT * FROM fact),
{RULES_CTE},{BASE_CTE}{store_select()}"""


def _release(source: str, lines: str) -> str:
    steps = f"{lines} {staged_cte(source)},{STAR_CTE},{RULES_CTE},{BASE_CTE}"
    return f"(WITH {steps}, store AS ({store_select()}) SELECT * FROM store)"


def _differing(c: str) -> str:
    shown = f"{c}_cleansed" if c in FILL_RULES else c
    values = (
        f"NULL AS old_value, NULL AS new_value, o.{shown} AS old_volume, n.{shown} AS new_volume" if c in MEASURES
        else f"CAST(o.{shown} AS VARCHAR) AS old_value, CAST(n.{shown} AS VARCHAR) AS new_value, "
        "CAST(NULL AS DOUBLE) AS old_volume, CAST(NULL AS DOUBLE) AS new_volume"
    )
    return f"""
SELECT n.api10, '{c}' AS column_name, CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN 'delivered' ELSE 'fill' END AS reason, {values}
FROM new_store n JOIN old_store o ON n.api10 = o.api10 WHERE o.{shown} IS DISTINCT FROM n.{shown}"""


_ARRIVED = f"arrived AS (SELECT * FROM well_feed WHERE file_id IN (SELECT file_id FROM feed_files WHERE arrived_ts < {CUTOFF_TS})),"

RELEASE_CHANGES_SQL = f"""WITH old_store AS MATERIALIZED {_release('arrived', _ARRIVED)},
new_store AS MATERIALIZED {_release('well_feed', '')}
{' UNION ALL '.join(_differing(c) for c in STORE_BASE_COLUMNS[1:])}
UNION ALL SELECT api10, 'api10', 'new well', NULL, api10, NULL, NULL
FROM new_store WHERE api10 NOT IN (SELECT api10 FROM old_store)"""
