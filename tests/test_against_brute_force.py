"""Queries without an exact SQL statement, checked against brute-force answers on sf0.01."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from tests.conftest import data_dir
from wellspring import jobs


FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return request.param


@pytest.fixture(scope="module")
def feed_pdf(folder):
    return pd.read_parquet(f"{data_dir(folder)}/well_feed.parquet")


def test_approx_distinct_wells_within_bounds(spark, folder, feed_pdf):
    got = {r["operator"]: r["approx_wells"] for r in jobs.approx_distinct_wells_by_operator(spark, data_dir(folder)).collect()}
    keyed = feed_pdf[feed_pdf.api10.notna()]
    exact = keyed.groupby(keyed.operator.fillna("\0null"), dropna=False).api10.nunique().to_dict()
    exact = {(None if k == "\0null" else k): v for k, v in exact.items()}
    assert set(got) == set(exact)
    for op, n in exact.items():
        allowed = 1 if n < 20 else 0.05 * n
        assert abs(got[op] - n) <= allowed, (op, got[op], n)


def test_approx_quantiles_within_bounds(spark):
    staged = jobs.staged_wells(spark, data_dir("sf0.01")).toPandas()
    oil = pd.to_numeric(staged.cum12moil.str.strip(), errors="coerce")
    ok = staged.cum12moil.str.strip().str.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", na=False)
    oil = oil.where(ok)
    basin = staged.basin.where(~staged.basin.fillna("").str.contains("[0-9]"), None)
    frame = pd.DataFrame({"basin": basin, "oil": oil}).dropna(subset=["oil"])
    got = {r["basin"]: r for r in jobs.approx_quantiles_oil_by_basin(spark, data_dir("sf0.01")).collect()}
    for b, group in frame.groupby(frame.basin.fillna("\0null")):
        key = None if b == "\0null" else b
        values = sorted(group.oil)
        n = len(values)
        row = got[key]
        assert row["wells"] == n
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            target = max(1, math.ceil(q * n))
            exact_value = values[target - 1]
            lo = values[max(0, math.floor(target - 0.01 * n) - 1)]
            hi = values[min(n - 1, math.ceil(target + 0.01 * n) - 1)]
            within_rank = lo <= row[col] <= hi
            within_value = abs(row[col] - exact_value) <= 0.05 * abs(exact_value)
            assert within_rank or within_value, (key, col, row[col], exact_value)


def test_heavy_operators_within_bounds(spark, folder, feed_pdf):
    n = len(feed_pdf)
    counts = feed_pdf.operator.dropna().value_counts().to_dict()
    got = {r["operator"]: r for r in jobs.approx_heavy_operators(spark, data_dir(folder)).collect()}
    for op, c in counts.items():
        if c >= 0.01 * n:
            assert op in got
        if c < 0.005 * n:
            assert op not in got
    for op, r in got.items():
        assert abs(r["approx_rows"] - counts[op]) <= 0.001 * n
        assert abs(r["share"] - r["approx_rows"] / n) < 1e-12


def test_entity_resolution_matches_union_find(spark, folder, feed_pdf):
    keyed = feed_pdf[feed_pdf.operator.notna()]
    nodes = sorted(set(keyed.operator))
    parent = {x: x for x in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    linking = keyed[keyed.api10.notna() & ~keyed.api10.fillna("").str.fullmatch("0+")]
    for _, ops in linking.groupby("api10").operator:
        ops = sorted(set(ops))
        for other in ops[1:]:
            a, b = find(ops[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for x in nodes:
        members.setdefault(find(x), []).append(x)
    expected = {x: (min(g), len(g)) for g in members.values() for x in g}
    got = {r["operator"]: (r["entity"], r["component_size"]) for r in jobs.operator_entity_resolution(spark, data_dir(folder)).collect()}
    assert got == expected


def test_entity_production_keeps_wells_and_separates_bad_names(spark, folder):
    where = data_dir(folder)
    got = jobs.entity_production_by_operator(spark, where).toPandas()
    plain = jobs.production_by_operator(spark, where).toPandas()
    assert got.entity.is_unique
    assert got.wells.sum() == plain.wells.sum()
    assert got.operator_names.sum() == plain.operator_name.notna().sum()
    for c in ("sum_cum12moil", "sum_cum12mgas", "sum_cum12mwater"):
        assert math.isclose(got[c].sum(), plain[c].sum(), rel_tol=1e-9)
    rules = pd.read_parquet(f"{where}/hard_rules.parquet")
    named = rules.column_name.str.strip().str.lower() == "operator"
    bad = set(rules[named & rules.active.eq(True) & rules.kind.eq("value")].rule_text) & set(plain.operator_name)
    for text in bad:
        alone = got[got.entity == text].iloc[0]
        assert (alone.operator_names, alone.wells) == (1, plain[plain.operator_name == text].wells.iloc[0])
