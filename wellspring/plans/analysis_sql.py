"""The analyst reports over the cleansed mart stated as DuckDB SQL (see :mod:`wellspring.plans.wells_sql`)."""

from __future__ import annotations

from wellspring.plans.wells_sql import CLEANSED_CTE, STORE_CTE, exact_sum_sql

SUMS = ", ".join(
    f"{exact_sum_sql(f'{m}_cleansed')} AS sum_{m}" for m in ("cum12moil", "cum12mgas", "cum12mwater")
)

PRODUCTION_BY_OPERATOR_SQL = f"""{CLEANSED_CTE}
SELECT operator_name_cleansed AS operator_name, count(*) AS wells, {SUMS}
FROM cleansed GROUP BY operator_name_cleansed"""

PRODUCTION_BY_COUNTY_SQL = f"""{CLEANSED_CTE}
SELECT state_cleansed AS state, county_cleansed AS county, count(*) AS wells, {SUMS}
FROM cleansed GROUP BY state_cleansed, county_cleansed"""

PRODUCTION_BY_SPUD_YEAR_SQL = f"""{CLEANSED_CTE}
SELECT CAST(year(spuddate_cleansed) AS INTEGER) AS spud_year, basin_cleansed AS basin, count(*) AS wells, {SUMS}
FROM cleansed GROUP BY 1, 2"""

TOP_WELLS_PER_BASIN_SQL = f"""{CLEANSED_CTE}
SELECT basin, CAST(basin_rank AS INTEGER) AS basin_rank, api10, operator_name, wellname, cum12moil_cleansed
FROM (
    SELECT basin_cleansed AS basin, api10, operator_name_cleansed AS operator_name, wellname, cum12moil_cleansed,
           row_number() OVER (PARTITION BY basin_cleansed ORDER BY cum12moil_cleansed DESC NULLS LAST, api10 ASC NULLS LAST)
               AS basin_rank
    FROM cleansed
) WHERE basin_rank <= 3"""

OPERATOR_RANKING_SQL = f"""{CLEANSED_CTE},
totals AS (
    SELECT operator_name_cleansed AS operator_name, {exact_sum_sql('cum12moil_cleansed')} AS total_oil
    FROM cleansed GROUP BY operator_name_cleansed
)
SELECT operator_name, total_oil,
       CAST(dense_rank() OVER (ORDER BY total_oil DESC NULLS LAST) AS INTEGER) AS oil_rank,
       total_oil / (SELECT {exact_sum_sql('total_oil')} FROM totals) AS share
FROM totals"""

OPERATOR_BASIN_SHARE_SQL = f"""{CLEANSED_CTE},
oil AS (
    SELECT basin_cleansed AS basin, operator_name_cleansed AS operator_name, count(*) AS wells,
           {exact_sum_sql('cum12moil_cleansed')} AS total_oil
    FROM cleansed GROUP BY ALL
)
SELECT *, total_oil / nullif(sum(total_oil) OVER (PARTITION BY basin), 0) AS basin_share FROM oil"""

VINTAGE_DECLINE_SQL = f"""{STORE_CTE}
SELECT basin, CAST(year(spuddate) AS INTEGER) AS spud_year, count(*) AS wells, median(cum12moil) AS median_oil
FROM store WHERE spuddate IS NOT NULL AND cum12moil IS NOT NULL GROUP BY ALL"""
