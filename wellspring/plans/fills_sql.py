"""Comparisons of sources and fillings stated as DuckDB SQL (see :mod:`wellspring.plans.wells_sql`)."""

from __future__ import annotations

from wellspring.plans.integration import SHARED_COLUMNS
from wellspring.plans.integration_sql import CONFORMED_WELLS_SQL
from wellspring.plans.quality import CAST_COLUMNS, DIGIT_COLUMNS
from wellspring.plans.wells import CLEANSED_MART_COLUMNS, FILL_RULES, LOCATION_COLUMNS, MEASURES, MODE_COLUMNS, STORE_BASE_COLUMNS
from wellspring.plans.wells_sql import (
    BASE_CTE,
    CONTEXT_RULES_CTE,
    PIPELINE_CTE,
    RULES_CTE,
    STAR_CTE,
    STORE_CTE,
    staged_cte,
    store_select,
    trim_sql,
)


def _plain(col: str) -> str:
    return f"lower({trim_sql(col)})"


def _judged(rule_set: str, rules: str, c: str) -> str:
    fill = f"(SELECT {FILL_RULES[c]} FROM {rules})"
    if c in MODE_COLUMNS:
        hit, error = f"{_plain(c)} = {_plain(fill)}", "NULL"
    elif c == "spuddate":
        hit, error = f"{c} = {fill}", f"avg(abs(date_diff('day', {fill}, {c})))"
    else:
        hit, error = f"{c} = CAST({fill} AS DOUBLE)", f"avg(abs({c} - CAST({fill} AS DOUBLE)))"
    return (
        f"SELECT '{rule_set}' AS rule_set, '{c}' AS column_name, count({c}) AS known_wells, "
        f"count(*) FILTER (WHERE {hit}) AS hits, CAST({error} AS DOUBLE) AS mean_abs_error FROM base"
    )


FILL_COMPARISON_SQL = f"""{PIPELINE_CTE},{CONTEXT_RULES_CTE}
{' UNION ALL '.join(_judged(s, r, c) for s, r in (('feed', 'rules'), ('context', 'context_rules')) for c in FILL_RULES)}"""

_FEED_AND_PARTNER = CONFORMED_WELLS_SQL[: CONFORMED_WELLS_SQL.rindex("SELECT coalesce(f.id, p.id)")]


def _agreement(c: str) -> str:
    both, same = f"f.{c} IS NOT NULL AND p.{c} IS NOT NULL", f"f.{c} = p.{c}"
    if c not in ("spuddate", *MEASURES):
        same = f"{_plain('f.' + c)} = {_plain('p.' + c)}"
    totals = [f"CAST(sum(CAST({s}.{c} AS DECIMAL(38,9))) FILTER (WHERE {both}) AS DOUBLE)" if c in MEASURES else "CAST(NULL AS DOUBLE)" for s in "fp"]
    return f"""
SELECT '{c}' AS column_name, count(*) FILTER (WHERE {both} AND {same}) AS both_equal,
       count(*) FILTER (WHERE {both} AND NOT {same}) AS both_differ,
       count(*) FILTER (WHERE f.{c} IS NOT NULL AND p.{c} IS NULL) AS only_feed,
       count(*) FILTER (WHERE f.{c} IS NULL AND p.{c} IS NOT NULL) AS only_partner,
       count(*) FILTER (WHERE f.{c} IS NULL AND p.{c} IS NULL) AS neither,
       {totals[0]} AS feed_total, {totals[1]} AS partner_total
FROM feed f JOIN part p ON f.id = p.id"""


SOURCE_AGREEMENT_SQL = _FEED_AND_PARTNER + " UNION ALL ".join(_agreement(c) for c in SHARED_COLUMNS)

_LOCATION = ", ".join(LOCATION_COLUMNS)
_AGREES = " AND ".join(f"(g.{c} IS NULL OR {_plain('g.' + c)} = {_plain('p.' + c)})" for c in LOCATION_COLUMNS)
_CHOSEN = ", ".join(
    f"coalesce(s.{c}, w.{c}) AS {c}_cleansed" if (c := name.removesuffix("_cleansed")) in LOCATION_COLUMNS else f"s.{name}"
    for name in CLEANSED_MART_COLUMNS
)

CONSISTENT_LOCATIONS_SQL = f"""{STORE_CTE},
places AS (
    SELECT {_LOCATION}, count(*) AS n FROM context_wells
    WHERE {' AND '.join(f'{c} IS NOT NULL' for c in LOCATION_COLUMNS)} GROUP BY ALL
),
gaps AS (SELECT DISTINCT {_LOCATION} FROM store WHERE {' OR '.join(f'{c} IS NULL' for c in LOCATION_COLUMNS)}),
winners AS (
    SELECT {', '.join(f'g.{c} AS g_{c}, p.{c}' for c in LOCATION_COLUMNS)} FROM gaps g JOIN places p ON {_AGREES}
    QUALIFY row_number() OVER (PARTITION BY {', '.join(f'g.{c}' for c in LOCATION_COLUMNS)}
                               ORDER BY n DESC, {', '.join(f'p.{c}' for c in LOCATION_COLUMNS)}) = 1
)
SELECT {_CHOSEN}
FROM store s LEFT JOIN winners w ON {' AND '.join(f's.{c} IS NOT DISTINCT FROM w.g_{c}' for c in LOCATION_COLUMNS)}"""


def _traced(c: str) -> str:
    text = "k.operator" if c == "operator_name" else f"k.{c}"
    shown = f"s.{c}_cleansed" if c in FILL_RULES else f"s.{c}"
    reason = "cast_failed" if c in CAST_COLUMNS else "digit_rule" if c in DIGIT_COLUMNS else "missing"
    return f"""
SELECT s.api10, '{c}' AS column_name,
       CASE WHEN s.{c} IS NOT NULL THEN 'delivered' WHEN {shown} IS NOT NULL THEN 'filled' ELSE 'none' END AS origin,
       CASE WHEN s.{c} IS NULL THEN CASE WHEN {text} IS NULL THEN 'missing' ELSE '{reason}' END END AS cause,
       {text} AS delivered_value, k.file_id, k.line_no, f.path, f.record_source
FROM store s JOIN staged_pos k ON s.api10 = k.api10 LEFT JOIN feed_files f ON k.file_id = f.file_id"""


VALUE_LINEAGE_SQL = STORE_CTE + " UNION ALL ".join(_traced(c) for c in STORE_BASE_COLUMNS[1:])

WITHDRAWN_SOURCE_SQL = f"""WITH remaining AS (
    SELECT * FROM well_feed WHERE file_id NOT IN (SELECT file_id FROM feed_files WHERE record_source = 'vendor_daily')
),
{staged_cte('remaining')},{STAR_CTE},{RULES_CTE},{BASE_CTE}{store_select()}"""
