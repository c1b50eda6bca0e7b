"""The data-quality checks stated as DuckDB SQL (see :mod:`wellspring.plans.wells_sql`)."""

from __future__ import annotations

from wellspring.plans.wells import FILL_RULES, PAYLOAD_COLUMNS, SOURCE_COLUMNS
from wellspring.plans.wells_sql import (
    PIPELINE_CTE,
    STAR_CTE,
    date_sql,
    digit_sql,
    number_sql,
    staged_cte,
    store_select,
    utc_date_sql,
)

MEASURES = ["cum12moil", "cum12mgas", "cum12mwater"]
STAGED = f"WITH {staged_cte()}"


def _any(parts: list[str]) -> str:
    return "(" + " OR ".join(parts) + ")"


_FLAGS = {
    "missing_key": "api10 IS NULL",
    "bad_key": "(api10 IS NOT NULL AND NOT regexp_full_match(api10, '[0-9]{10}'))",
    "bad_spuddate": f"(spuddate IS NOT NULL AND {date_sql('spuddate')} IS NULL)",
    "bad_measure": _any([f"({m} IS NOT NULL AND {number_sql(m)} IS NULL)" for m in MEASURES]),
    "negative_measure": _any([f"coalesce({number_sql(m)} < 0, false)" for m in MEASURES]),
    "digit_in_location": _any([f"coalesce({digit_sql(c)}, false)" for c in ("basin", "subbasin")]),
}

FEED_VALIDATION_SQL = (
    "SELECT file_id, line_no, "
    + ", ".join(f"{v} AS {k}" for k, v in _FLAGS.items())
    + ", NOT " + _any(list(_FLAGS.values())) + " AS valid FROM well_feed"
)

FEED_RECONCILIATION_SQL = f"""{STAGED},
per_load AS (
    SELECT load_ts_utc, count(*) AS raw_rows, count(*) FILTER (WHERE api10 IS NULL) AS dead_letters
    FROM well_feed GROUP BY load_ts_utc
),
kept AS (SELECT load_ts_utc, count(*) AS kept FROM staged GROUP BY load_ts_utc)
SELECT p.load_ts_utc, p.raw_rows, p.dead_letters, coalesce(k.kept, 0) AS kept,
       p.raw_rows - p.dead_letters - coalesce(k.kept, 0) AS dropped
FROM per_load p LEFT JOIN kept k ON p.load_ts_utc = k.load_ts_utc"""


def _reasons(col: str) -> str:
    if col in ("basin", "subbasin"):
        reason = f"CASE WHEN {col} IS NULL THEN 'missing' WHEN {digit_sql(col)} THEN 'digit_rule' END"
    else:
        typed = date_sql(col) if col == "spuddate" else number_sql(col)
        reason = f"CASE WHEN {col} IS NULL THEN 'missing' WHEN {typed} IS NULL THEN 'cast_failed' END"
    return f"SELECT '{col}' AS column_name, {reason} AS reason FROM staged"


CAST_FAILURE_SQL = f"""{STAGED},
reasons AS ({' UNION ALL '.join(_reasons(c) for c in ['spuddate', *MEASURES, 'basin', 'subbasin'])})
SELECT column_name, reason, count(*) AS wells FROM reasons WHERE reason IS NOT NULL GROUP BY column_name, reason"""


def _profile(col: str) -> str:
    return (
        f"SELECT '{col}' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE {col} IS NULL) AS nulls, "
        rf"count(*) FILTER (WHERE regexp_full_match({col}, '\s*')) AS blanks, count(DISTINCT {col}) AS distinct_values, "
        f"CAST(min(length({col})) AS INTEGER) AS min_length, CAST(max(length({col})) AS INTEGER) AS max_length FROM staged"
    )


COLUMN_PROFILE_SQL = f"{STAGED} {' UNION ALL '.join(_profile(c) for c in SOURCE_COLUMNS)}"


def _integrity(dim: str, key: str) -> str:
    return f"""SELECT '{dim}' AS dimension,
       (SELECT count(*) FROM {dim}) AS dimension_rows,
       (SELECT count(*) FROM (SELECT {key} FROM {dim} GROUP BY {key} HAVING count(*) > 1)) AS duplicate_keys,
       (SELECT count(*) FROM fact) AS fact_rows,
       (SELECT count(*) FROM fact f WHERE NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{key} = f.{key})) AS orphan_fact_rows"""


STAR_INTEGRITY_SQL = f"""WITH {staged_cte()},{STAR_CTE}
{_integrity('dim_wells', 'well_keyhash')}
UNION ALL {_integrity('dim_operators', 'operator_keyhash')}
UNION ALL {_integrity('dim_locations', 'location_keyhash')}"""

PAYLOAD = "struct_pack(" + ", ".join(f"{c} := {c}" for c in PAYLOAD_COLUMNS) + ")"
WHOLE = "struct_pack(" + ", ".join(f"{c} := {c}" for c in [*SOURCE_COLUMNS, "load_ts_utc", "file_id", "line_no"]) + ")"

DUPLICATE_RECORDS_SQL = f"""
SELECT api10, row_count, loads, files, payloads, row_count - whole AS exact_repeats FROM (
    SELECT api10, count(*) AS row_count, count(DISTINCT load_ts_utc) AS loads, count(DISTINCT file_id) AS files,
           count(DISTINCT {PAYLOAD}) AS payloads, count(DISTINCT {WHOLE}) AS whole
    FROM well_feed WHERE api10 IS NOT NULL GROUP BY api10
) WHERE row_count > 1"""

CONFLICTING_RECORDS_SQL = f"""
SELECT api10, load_ts_utc, payloads, row_count FROM (
    SELECT api10, load_ts_utc, count(DISTINCT {PAYLOAD}) AS payloads, count(*) AS row_count
    FROM well_feed WHERE api10 IS NOT NULL GROUP BY api10, load_ts_utc
) WHERE payloads >= 2"""

FILE_MANIFEST_SQL = """
WITH landed AS (
    SELECT file_id, count(DISTINCT line_no) AS landed, count(*) AS rows_ FROM well_feed GROUP BY file_id
)
SELECT f.file_id, f.path, coalesce(l.landed, 0) AS landed_rows, f.declared_rows,
       CASE WHEN f.declared_rows IS NOT NULL THEN f.declared_rows = coalesce(l.landed, 0) END AS count_ok,
       coalesce(l.rows_, 0) - coalesce(l.landed, 0) AS duplicate_lines,
       row_number() OVER (PARTITION BY f.path ORDER BY f.arrived_ts, f.file_id) > 1 AS redelivery
FROM feed_files f LEFT JOIN landed l ON f.file_id = l.file_id"""

LATE_FILES_SQL = """
SELECT f.file_id, f.batch_ts, f.arrived_ts, count(*) AS newer_arrived_before,
       CAST(floor((epoch_us(f.arrived_ts) - epoch_us(f.batch_ts)) / 1000000) AS BIGINT) AS lag_seconds
FROM feed_files f JOIN feed_files g ON g.batch_ts > f.batch_ts AND g.arrived_ts < f.arrived_ts
GROUP BY f.file_id, f.batch_ts, f.arrived_ts"""

FUTURE_SPUD_DATES_SQL = f"""{STAGED}
SELECT api10, spuddate, load_ts_utc, CAST(date_diff('day', {utc_date_sql('load_ts_utc')}, spuddate) AS INTEGER) AS days_ahead
FROM (SELECT api10, {date_sql('spuddate')} AS spuddate, load_ts_utc FROM staged)
WHERE spuddate > {utc_date_sql('load_ts_utc')}"""


def _audit(col: str, rule: str) -> str:
    text = f"strftime(r.{rule}, '%Y-%m-%d')" if rule == "spuddate_avg" else f"CAST(r.{rule} AS VARCHAR)"
    return (
        f"SELECT '{col}' AS column_name, count(*) AS wells, "
        f"count(*) FILTER (WHERE s.{col} IS NULL AND s.{col}_cleansed IS NOT NULL) AS filled, "
        f"count(*) FILTER (WHERE s.{col} IS NULL AND s.{col}_cleansed IS NULL) AS still_null, "
        f"(SELECT {text} FROM rules r) AS fill_value FROM store s"
    )


IMPUTATION_AUDIT_SQL = f"""{PIPELINE_CTE},
store AS ({store_select()})
{' UNION ALL '.join(_audit(c, r) for c, r in FILL_RULES.items())}"""


def _rule_hits(col: str) -> str:
    return (
        f"(SELECT count(*) FROM active_rules r WHERE r.col = '{col}' AND s.{col} IS NOT NULL AND "
        f"((r.kind = 'pattern' AND regexp_matches(s.{col}, r.rule_text)) OR (r.kind = 'value' AND s.{col} = r.rule_text)))"
    )


APPLY_HARD_RULES_SQL = f"""{STAGED},
active_rules AS (
    SELECT lower(trim(column_name)) AS col, lower(trim(kind)) AS kind, rule_text
    FROM hard_rules WHERE active AND lower(trim(column_name)) IN ({', '.join(f"'{c}'" for c in SOURCE_COLUMNS)})
),
hits AS (SELECT s.*, {', '.join(f'{_rule_hits(c)} AS h_{c}' for c in SOURCE_COLUMNS)} FROM staged s)
SELECT {', '.join(f'CASE WHEN h_{c} > 0 THEN NULL ELSE {c} END AS {c}' for c in SOURCE_COLUMNS)},
       CAST({' + '.join(f'h_{c}' for c in SOURCE_COLUMNS)} AS INTEGER) AS rules_hit
FROM hits"""

