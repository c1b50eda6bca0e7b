"""Source integration stated as DuckDB SQL (see :mod:`wellspring.plans.wells_sql`)."""

from __future__ import annotations

from wellspring.plans.integration import STATE_NAMES
from wellspring.plans.wells import CLEANSED_MART_COLUMNS, FILL_RULES, LOCATION_COLUMNS, MEASURES
from wellspring.plans.wells_sql import CONTEXT_RULES_CTE, date_sql, nulled_sql, number_sql, staged_cte, trim_sql

_STATES = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in STATE_NAMES.items())
_US_DATE = (
    f"CASE WHEN regexp_full_match({trim_sql('spud_dt')}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
    f"THEN CAST(try_strptime({trim_sql('spud_dt')}, '%m/%d/%Y') AS DATE) END"
)

PARTNER_CTE = f"""
partner AS (
    SELECT record_id, replace(api_no, '-', '') AS api10, CAST(NULL AS VARCHAR) AS direction, well_nm AS wellname,
           CAST(NULL AS VARCHAR) AS welltype, operator_nm AS operator, play AS basin, sub_play AS subbasin,
           CASE upper(trim(st)) {_STATES} END AS state, county_nm AS county, {_US_DATE} AS spuddate,
           CAST(oil_bbl AS DOUBLE) AS cum12moil, CAST(gas_mcf AS DOUBLE) AS cum12mgas,
           CAST(water_bbl AS DOUBLE) AS cum12mwater, reported_ts AS load_ts_utc
    FROM partner_feed
)"""

PARTNER_CONFORM_SQL = f"WITH {PARTNER_CTE} SELECT * FROM partner"


def canonical_sql(col: str) -> str:
    digits = f"regexp_replace({col}, '[^0-9]', '', 'g')"
    padded = f"(CASE WHEN length({digits}) = 9 THEN '0' || {digits} ELSE {digits} END)"
    return f"(CASE WHEN length({padded}) = 10 AND NOT regexp_full_match({padded}, '0+') THEN {padded} END)"


API10_CANONICAL_SQL = f"""
WITH texts AS (
    SELECT api10, {canonical_sql('api10')} AS canonical_api10, count(*) AS row_count
    FROM well_feed WHERE api10 IS NOT NULL GROUP BY api10
)
SELECT api10, canonical_api10, row_count,
       CASE WHEN canonical_api10 IS NOT NULL THEN count(*) OVER (PARTITION BY canonical_api10) END AS variants
FROM texts"""

CONFORMED_WELLS_SQL = f"""WITH {staged_cte()}, {PARTNER_CTE},
feed AS (
    SELECT * FROM (
        SELECT {canonical_sql('api10')} AS id, direction, wellname, welltype, operator, basin, subbasin, state, county,
               {date_sql('spuddate')} AS spuddate, {number_sql('cum12moil')} AS cum12moil,
               {number_sql('cum12mgas')} AS cum12mgas, {number_sql('cum12mwater')} AS cum12mwater,
               load_ts_utc, file_id, line_no
        FROM staged_pos
    ) WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_ts_utc DESC, file_id DESC, line_no DESC) = 1
),
part AS (
    SELECT * FROM (SELECT {canonical_sql('api10')} AS id, * EXCLUDE (api10) FROM partner) WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_ts_utc DESC, record_id DESC) = 1
)
SELECT coalesce(f.id, p.id) AS api10, f.direction, coalesce(f.wellname, p.wellname) AS wellname, f.welltype,
       coalesce(f.operator, p.operator) AS operator, coalesce(f.basin, p.basin) AS basin,
       coalesce(f.subbasin, p.subbasin) AS subbasin, coalesce(f.state, p.state) AS state,
       coalesce(f.county, p.county) AS county, coalesce(f.spuddate, p.spuddate) AS spuddate,
       coalesce(f.cum12moil, p.cum12moil) AS cum12moil, coalesce(f.cum12mgas, p.cum12mgas) AS cum12mgas,
       coalesce(f.cum12mwater, p.cum12mwater) AS cum12mwater,
       CASE WHEN f.id IS NOT NULL AND p.id IS NOT NULL THEN 'both' WHEN f.id IS NOT NULL THEN 'feed' ELSE 'partner' END
           AS source
FROM feed f FULL OUTER JOIN part p ON f.id = p.id"""

_PLACE = "lower({})".format(trim_sql("wellname")), "lower({})".format(trim_sql("county")), date_sql("spuddate")

RECOVERED_IDS_SQL = f"""
WITH lines AS (
    SELECT DISTINCT file_id, line_no, api10, {canonical_sql('api10')} AS id,
           nullif({_PLACE[0]}, '') AS w, nullif({_PLACE[1]}, '') AS c, {_PLACE[2]} AS d
    FROM well_feed
)
SELECT u.file_id, u.line_no, any_value(u.api10) AS api10, count(DISTINCT k.id) AS candidates,
       CASE WHEN count(DISTINCT k.id) = 1 THEN min(k.id) END AS recovered_api10
FROM lines u LEFT JOIN lines k ON k.id IS NOT NULL AND u.w = k.w AND u.c = k.c AND u.d = k.d
WHERE u.id IS NULL GROUP BY u.file_id, u.line_no"""


def _filled(c: str, rule: str) -> str:
    value = f"coalesce({'operator' if c == 'operator_name' else c}, {rule})"
    if c in ("operator_name", *LOCATION_COLUMNS):
        value = f"upper({trim_sql(value)})"
    return f"CAST({value} AS DOUBLE) AS {c}_cleansed" if c in MEASURES else f"{value} AS {c}_cleansed"


TWO_SOURCE_MART_SQL = f"""
WITH {CONTEXT_RULES_CTE},
conformed AS (
    WITH well_feed AS (SELECT * REPLACE ({nulled_sql('basin')} AS basin, {nulled_sql('subbasin')} AS subbasin) FROM main.well_feed),
    partner_feed AS (SELECT * REPLACE ({nulled_sql('play')} AS play, {nulled_sql('sub_play')} AS sub_play) FROM main.partner_feed)
    SELECT * FROM ({CONFORMED_WELLS_SQL})
),
filled AS (
    SELECT api10, source, wellname, {', '.join(_filled(c, r) for c, r in FILL_RULES.items())}
    FROM conformed CROSS JOIN context_rules
)
SELECT api10, source, {', '.join(c for c in CLEANSED_MART_COLUMNS if c not in ('api10', 'production_load_ts'))} FROM filled"""
