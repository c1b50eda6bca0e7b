"""The well pipeline's tables stated as DuckDB SQL over the input tables.

Each constant is one SELECT over views named like the input tables (``well_feed``,
``feed_files``, ``context_wells``, ``fill_overrides``) and states what the matching job in
:mod:`wellspring.jobs` returns. The tests run them in DuckDB and compare. Shared steps are
written once as CTE text and composed into the constants.
"""

from __future__ import annotations

from wellspring.functions.keys import NULL_TOKEN
from wellspring.plans.wells import FEED_RECORD_SOURCE, PAYLOAD_COLUMNS, SOURCE_COLUMNS

SRC = ", ".join(SOURCE_COLUMNS)


def trim_sql(col: str) -> str:
    return rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"


def hash_sql(*cols: str) -> str:
    parts = ", ".join(f"coalesce(CAST({c} AS VARCHAR), '{NULL_TOKEN}')" for c in cols)
    return f"md5(concat_ws('-', {parts}))"


_TIME = r"( ([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?"


def date_sql(col: str) -> str:
    t = trim_sql(col)
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}{_TIME}') "
        f"OR regexp_full_match({t}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}{_TIME}') "
        f"THEN CAST(try_strptime(replace(substr({t}, 1, 10), '/', '-'), '%Y-%m-%d') AS DATE) END"
    )


def number_sql(col: str) -> str:
    t = trim_sql(col)
    v = f"TRY_CAST({t} AS DOUBLE)"
    return (
        rf"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') "
        f"AND NOT isinf({v}) AND NOT isnan({v}) THEN {v} END"
    )


def digit_sql(col: str) -> str:
    return f"regexp_matches({col}, '[0-9]')"


def nulled_sql(col: str) -> str:
    return f"CASE WHEN {digit_sql(col)} THEN NULL ELSE {col} END"


def utc_date_sql(col: str) -> str:
    return f"CAST(make_timestamp(epoch_us({col})) AS DATE)"


def exact_sum_sql(col: str) -> str:
    return f"CAST(sum(CAST({col} AS DECIMAL(38,9))) AS DOUBLE)"


def staged_cte(source: str = "well_feed") -> str:
    """CTEs ``staged_pos`` (with file and line) and ``staged`` over the lines in ``source``."""
    return f"""
staged_pos AS (
    SELECT {hash_sql('api10')} AS api10_hkey, {hash_sql(*PAYLOAD_COLUMNS)} AS hash_diff,
           {SRC}, load_ts_utc, file_id, line_no
    FROM {source}
    WHERE api10 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY api10 ORDER BY load_ts_utc DESC, file_id DESC, line_no DESC) = 1
),
staged AS (SELECT api10_hkey, hash_diff, {SRC}, load_ts_utc FROM staged_pos)"""


STAR_CTE = f"""
dim_wells AS (
    SELECT {hash_sql('api10', 'direction', 'wellname', 'welltype', 'spuddate')} AS well_keyhash,
           api10, direction, wellname, welltype, {date_sql('spuddate')} AS spuddate,
           '{FEED_RECORD_SOURCE}' AS record_source, min(load_ts_utc) AS load_ts_utc
    FROM staged GROUP BY api10, direction, wellname, welltype, spuddate
),
dim_operators AS (
    SELECT {hash_sql('operator')} AS operator_keyhash, operator AS operator_name,
           '{FEED_RECORD_SOURCE}' AS record_source, min(load_ts_utc) AS load_ts_utc
    FROM staged GROUP BY operator
),
dim_locations AS (
    SELECT {hash_sql('basin', 'subbasin', 'state', 'county')} AS location_keyhash,
           {nulled_sql('basin')} AS basin, {nulled_sql('subbasin')} AS subbasin, state, county,
           '{FEED_RECORD_SOURCE}' AS record_source, min(load_ts_utc) AS load_ts_utc
    FROM staged GROUP BY basin, subbasin, state, county
),
fact AS (
    SELECT {hash_sql('api10', 'direction', 'wellname', 'welltype', 'spuddate')} AS well_keyhash,
           {hash_sql('operator')} AS operator_keyhash,
           {hash_sql('basin', 'subbasin', 'state', 'county')} AS location_keyhash,
           {number_sql('cum12moil')} AS cum12moil, {number_sql('cum12mgas')} AS cum12mgas,
           {number_sql('cum12mwater')} AS cum12mwater,
           '{FEED_RECORD_SOURCE}' AS record_source, load_ts_utc
    FROM staged
)"""


def mode_sql(table: str, col: str, skip_null: bool = False) -> str:
    where = f"WHERE {col} IS NOT NULL " if skip_null else ""
    return f"(SELECT {col} FROM {table} {where}GROUP BY {col} ORDER BY count(*) DESC, {col} ASC NULLS LAST LIMIT 1)"


def modes_select(loc: str, ops: str, wells: str, op_col: str = "operator_name", skip_null: bool = False) -> str:
    return ",\n           ".join(
        [
            f"{mode_sql(loc, 'basin', skip_null)} AS basin_mostcommon",
            f"{mode_sql(loc, 'subbasin', skip_null)} AS subbasin_mostcommon",
            f"{mode_sql(loc, 'state', skip_null)} AS state_mostcommon",
            f"{mode_sql(loc, 'county', skip_null)} AS county_mostcommon",
            f"{mode_sql(ops, op_col, skip_null)} AS operator_name_mostcommon",
            f"{mode_sql(wells, 'direction', skip_null)} AS direction_mostcommon",
            f"{mode_sql(wells, 'welltype', skip_null)} AS welltype_mostcommon",
        ]
    )


def means_select(fact: str, wells: str) -> str:
    """Means rounded half away from zero, in whole billionths so that no sum or quotient is rounded before."""
    total = "CAST(sum(CAST({0} AS DECIMAL(38,9))) * 1000000000 AS HUGEINT)"
    count = "(count({0})::HUGEINT * 1000000000)"
    mean = f"CAST(sign({total}) AS HUGEINT) * ((2 * abs({total}) + {count}) // (2 * {count}))"
    parts = [
        f"(SELECT CAST({mean.format(m)} AS DECIMAL(38,0)) FROM {fact}) AS {m}_avg"
        for m in ("cum12moil", "cum12mgas", "cum12mwater")
    ]
    parts.append(
        f"(SELECT CAST(DATE '1970-01-01' + CAST(floor(avg(date_diff('day', DATE '1970-01-01', spuddate))) AS INTEGER) AS DATE) "
        f"FROM {wells}) AS spuddate_avg"
    )
    return ",\n           ".join(parts)


RULES_CTE = f"""
rules AS (
    SELECT {modes_select('dim_locations', 'dim_operators', 'dim_wells')},
           {means_select('fact', 'dim_wells')}
)"""

BASE_CTE = """
base AS (
    SELECT w.api10, w.direction, w.wellname, w.welltype, w.spuddate, o.operator_name,
           l.basin, l.subbasin, l.state, l.county, f.cum12moil, f.cum12mgas, f.cum12mwater,
           f.load_ts_utc AS production_load_ts
    FROM fact f
    LEFT JOIN dim_wells w ON f.well_keyhash = w.well_keyhash
    LEFT JOIN dim_operators o ON f.operator_keyhash = o.operator_keyhash
    LEFT JOIN dim_locations l ON f.location_keyhash = l.location_keyhash
)"""


def store_select(rules: str = "rules") -> str:
    def fill(col: str, rule: str, cast: str | None = None) -> str:
        value = f"CAST(r.{rule} AS {cast})" if cast else f"r.{rule}"
        return f"{col}, coalesce(b.{col}, {value}) AS {col}_cleansed"

    return f"""
SELECT b.api10, b.direction, coalesce(b.direction, r.direction_mostcommon) AS direction_cleansed, b.wellname,
       b.{fill('welltype', 'welltype_mostcommon')}, b.{fill('spuddate', 'spuddate_avg')},
       b.{fill('operator_name', 'operator_name_mostcommon')}, b.{fill('basin', 'basin_mostcommon')},
       b.{fill('subbasin', 'subbasin_mostcommon')}, b.{fill('state', 'state_mostcommon')},
       b.{fill('county', 'county_mostcommon')}, b.{fill('cum12moil', 'cum12moil_avg', 'DOUBLE')},
       b.{fill('cum12mgas', 'cum12mgas_avg', 'DOUBLE')}, b.{fill('cum12mwater', 'cum12mwater_avg', 'DOUBLE')},
       b.production_load_ts
FROM base b CROSS JOIN {rules} r"""


PIPELINE_CTE = f"WITH {staged_cte()},{STAR_CTE},{RULES_CTE},{BASE_CTE}"

STORE_CTE = f"{PIPELINE_CTE},\nstore AS ({store_select()})"

RAW_LANDING_SQL = f"SELECT {SRC}, load_ts_utc, file_id, line_no FROM well_feed"

DEAD_LETTERS_SQL = f"SELECT {SRC} FROM well_feed WHERE api10 IS NULL"

STAGED_WELLS_SQL = f"WITH {staged_cte()} SELECT * FROM staged"

RECORD_HASHES_SQL = (
    f"SELECT file_id, line_no, {hash_sql('api10')} AS api10_hkey, {hash_sql(*PAYLOAD_COLUMNS)} AS hash_diff FROM well_feed"
)

TYPED_FEED_SQL = f"""
SELECT file_id, line_no, api10, {date_sql('spuddate')} AS spuddate, {number_sql('cum12moil')} AS cum12moil,
       {number_sql('cum12mgas')} AS cum12mgas, {number_sql('cum12mwater')} AS cum12mwater
FROM well_feed"""

VENDOR_DAILY_SCAN_SQL = f"""
SELECT w.{SRC.replace(', ', ', w.')}, w.load_ts_utc, w.file_id, w.line_no, f.path
FROM well_feed w JOIN feed_files f ON w.file_id = f.file_id
WHERE f.record_source = 'vendor_daily'"""

BASIN_BAD_VALUES_SQL = f"WITH {staged_cte()} SELECT basin AS basin_bad_values FROM staged WHERE {digit_sql('basin')}"

SUBBASIN_BAD_VALUES_SQL = (
    f"WITH {staged_cte()} SELECT subbasin AS subbasin_bad_values FROM staged WHERE {digit_sql('subbasin')}"
)

DIM_WELLS_SQL = f"WITH {staged_cte()},{STAR_CTE} SELECT * FROM dim_wells"
DIM_OPERATORS_SQL = f"WITH {staged_cte()},{STAR_CTE} SELECT * FROM dim_operators"
DIM_LOCATIONS_SQL = f"WITH {staged_cte()},{STAR_CTE} SELECT * FROM dim_locations"
FACT_PRODUCTION_SQL = f"WITH {staged_cte()},{STAR_CTE} SELECT * FROM fact"

FILL_RULES_SQL = f"WITH {staged_cte()},{STAR_CTE},{RULES_CTE} SELECT * FROM rules"

MODES_SKIP_NULL_SQL = f"""WITH {staged_cte()},{STAR_CTE}
SELECT {modes_select('dim_locations', 'dim_operators', 'dim_wells', skip_null=True)}"""

WELL_WEIGHTED_MODES_SQL = f"""{PIPELINE_CTE}
SELECT {modes_select('base', 'base', 'base')}"""

CONTEXT_RULES_CTE = f"""
context_rules AS (
    SELECT {modes_select('context_wells', 'context_wells', 'context_wells')},
           {means_select('context_wells', 'context_wells')}
)"""

CONTEXT_FILL_RULES_SQL = f"WITH {CONTEXT_RULES_CTE} SELECT * FROM context_rules"

METRIC_STORE_SQL = f"{PIPELINE_CTE}{store_select()}"

METRIC_STORE_CONTEXT_FILLED_SQL = f"{PIPELINE_CTE},{CONTEXT_RULES_CTE}{store_select('context_rules')}"


def _override(col: str, kind: str) -> str:
    text = f"(SELECT fill_value FROM overrides WHERE rn = 1 AND c = '{col}')"
    rule = {
        "basin": "basin_mostcommon", "subbasin": "subbasin_mostcommon", "state": "state_mostcommon",
        "county": "county_mostcommon", "operator_name": "operator_name_mostcommon",
        "direction": "direction_mostcommon", "welltype": "welltype_mostcommon",
        "cum12moil": "cum12moil_avg", "cum12mgas": "cum12mgas_avg", "cum12mwater": "cum12mwater_avg",
        "spuddate": "spuddate_avg",
    }[col]
    if kind == "date":
        value = date_sql(text)
        fitted = f"r.{rule}"
    elif kind == "double":
        value = number_sql(text)
        fitted = f"CAST(r.{rule} AS DOUBLE)"
    else:
        value = text
        fitted = f"r.{rule}"
    return f"coalesce({value}, {fitted}) AS {rule}"


_OVERRIDE_KINDS = {
    "basin": "text", "subbasin": "text", "state": "text", "county": "text", "operator_name": "text",
    "direction": "text", "welltype": "text", "cum12moil": "double", "cum12mgas": "double",
    "cum12mwater": "double", "spuddate": "date",
}

OVERRIDES_CTE = f"""
overrides AS (
    SELECT lower(trim(column_name)) AS c, fill_value,
           row_number() OVER (PARTITION BY lower(trim(column_name)) ORDER BY approved_ts DESC, fill_value DESC) AS rn
    FROM fill_overrides
),
forced AS (
    SELECT {', '.join(_override(c, k) for c, k in _OVERRIDE_KINDS.items())}
    FROM rules r
)"""

METRIC_STORE_WITH_OVERRIDES_SQL = f"{PIPELINE_CTE},{OVERRIDES_CTE}{store_select('forced')}"

MART_RAW_SQL = f"""{STORE_CTE}
SELECT api10, direction, wellname, welltype, spuddate, operator_name, basin, subbasin, state, county,
       cum12moil, cum12mgas, cum12mwater, production_load_ts
FROM store"""

CLEANSED_CTE = f"""{STORE_CTE},
cleansed AS (
    SELECT api10, direction_cleansed, wellname, welltype_cleansed, spuddate_cleansed, operator_name_cleansed,
           basin_cleansed, subbasin_cleansed, state_cleansed, county_cleansed, cum12moil_cleansed,
           cum12mgas_cleansed, cum12mwater_cleansed, production_load_ts
    FROM store
)"""

MART_CLEANSED_SQL = f"{CLEANSED_CTE} SELECT * FROM cleansed"

SUM_BY_BASIN_SQL = f"""{CLEANSED_CTE}
SELECT basin_cleansed AS basin, {exact_sum_sql('cum12moil_cleansed')} AS sum_cum12moil,
       {exact_sum_sql('cum12mgas_cleansed')} AS sum_cum12mgas, {exact_sum_sql('cum12mwater_cleansed')} AS sum_cum12mwater
FROM cleansed GROUP BY basin_cleansed
ORDER BY sum_cum12moil DESC NULLS LAST, sum_cum12mgas DESC NULLS LAST, sum_cum12mwater DESC NULLS LAST, basin ASC NULLS LAST"""

TOP_WELLS_SQL = f"""{CLEANSED_CTE}
SELECT api10, operator_name_cleansed AS operator_name, wellname, state_cleansed AS state,
       county_cleansed AS county, cum12moil_cleansed
FROM cleansed ORDER BY cum12moil_cleansed DESC NULLS LAST, api10 ASC NULLS LAST LIMIT 5"""


def csv_field_sql(col: str) -> str:
    """A text value as one CSV field: empty for NULL, quoted when it holds , " CR or LF."""
    return (
        f"CASE WHEN {col} IS NULL THEN '' WHEN {col} = '' THEN '\"\"' "
        f"WHEN regexp_matches({col}, '[,\"\\r\\n]') THEN '\"' || replace({col}, '\"', '\"\"') || '\"' "
        f"ELSE {col} END"
    )


# The dead-letter export's physical lines (a field with a line feed spans several lines).
CSV_EXPORT_SQL = f"""
SELECT '{SRC.replace(', ', ',')}' AS line
UNION ALL
SELECT unnest(string_split(concat_ws(',', {', '.join(csv_field_sql(c) for c in SOURCE_COLUMNS)}), chr(10))) AS line
FROM well_feed WHERE api10 IS NULL"""

# Basins and subbasins nulled by a list of values: those with a digit, and exact values of active rules.
LISTED_LOCATIONS_SQL = f"""WITH {staged_cte()},
listed AS (
    SELECT 'basin' AS c, basin AS v FROM staged WHERE {digit_sql('basin')}
    UNION SELECT 'subbasin', subbasin FROM staged WHERE {digit_sql('subbasin')}
    UNION SELECT lower(trim(column_name)), rule_text FROM hard_rules WHERE active AND kind = 'value'
)
SELECT {hash_sql('basin', 'subbasin', 'state', 'county')} AS location_keyhash,
       CASE WHEN NOT EXISTS (SELECT 1 FROM listed WHERE c = 'basin' AND v = t.basin) THEN basin END AS basin,
       CASE WHEN NOT EXISTS (SELECT 1 FROM listed WHERE c = 'subbasin' AND v = t.subbasin) THEN subbasin END AS subbasin,
       state, county, '{FEED_RECORD_SOURCE}' AS record_source, load_ts_utc
FROM (SELECT basin, subbasin, state, county, min(load_ts_utc) AS load_ts_utc FROM staged GROUP BY ALL) t"""
