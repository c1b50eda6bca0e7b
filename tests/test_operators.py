"""Operators checked against exact round trips or brute-force answers on rows built here."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from wellspring.functions import canonical_api10, safe_date, safe_double, safe_us_date, surrogate_key
from wellspring.operators.graph import connected_components
from wellspring.operators.history import change_log, new_keys, validity_intervals
from wellspring.operators.imputation import most_common
from wellspring.operators.reports import dense_rank_desc, top_k_per_group
from wellspring.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from wellspring.plans.quality import late_files
from wellspring.sources.csv import csv_lines, export_csv, read_export


def test_date_rule(spark):
    cases = {
        "2021-02-28": dt.date(2021, 2, 28),
        " 2021/03/04 ": dt.date(2021, 3, 4),
        "2021-03-04 00:00:00": dt.date(2021, 3, 4),
        "2033-03-03": dt.date(2033, 3, 3),
        "2021-02-30": None,
        "02/12/2018": None,
        "2021-03-04 junk": None,
        "2021-03/04": None,
        "2021": None,
        "unknown": None,
        " ": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r[0]: r[1] for r in df.select("s", safe_date("s")).collect()}
    assert got == cases


def test_us_date_rule(spark):
    cases = {"04/22/2021": dt.date(2021, 4, 22), "02/30/2021": None, "2021-04-22": None, "4/2/2021": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    assert {r[0]: r[1] for r in df.select("s", safe_us_date("s")).collect()} == cases


def test_number_rule(spark):
    cases = {
        "123": 123.0, " 123 ": 123.0, "-5": -5.0, "0": 0.0, "1.234E+05": 123400.0, "+3.5e-2": 0.035,
        "258388.6": 258388.6, "1,278": None, "n/a": None, "NaN": None, "Infinity": None, "1e999": None,
        "1d": None, "1_000": None, ".5": None, "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    assert {r[0]: r[1] for r in df.select("s", safe_double("s")).collect()} == cases


def test_hash_laws(spark):
    df = spark.createDataFrame([("a", None), ("a", ""), ("a", None), ("A", None), ("a ", None)], "x string, y string")
    hashes = [r[0] for r in df.select(surrogate_key("x", "y")).collect()]
    assert hashes[0] == hashes[2]
    assert len({hashes[0], hashes[1], hashes[3], hashes[4]}) == 4
    assert all(len(h) == 32 and h == h.lower() for h in hashes)


def test_canonical_ids(spark):
    cases = {
        "42-123-45678": "4212345678", " 4200007774": "4200007774", "500003131": "0500003131",
        "0000000000": None, "12345": None, "4200000001": "4200000001",
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    assert {r[0]: r[1] for r in df.select("s", canonical_api10("s")).collect()} == cases


def test_csv_round_trip(spark, tmp_path):
    # Made-up values chosen to exercise quoting.
    rows = [
        ("plain", " padded ", "a,b"),
        ('say "hi"', "", None),
        ("line\nbreak", "carriage\rreturn", "ÉLAN Ñ"),
        (None, None, None),
    ]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    path = export_csv(df, str(tmp_path / "out"))
    text = open(path.removeprefix("file:"), encoding="utf-8").read()
    assert text.startswith("a,b,c\n")
    assert '"say ""hi""",""' in text and " padded ," in text and '"a,b"' in text
    back = read_export(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    assert csv_lines(spark, path).count() >= 5


def test_most_common_ties_and_nulls(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), (None,), ("a",), ("b",)], "v string")
    assert most_common(df, "v").first()[0] == "a"
    df2 = spark.createDataFrame([(None,), (None,), ("z",)], "v string")
    assert most_common(df2, "v").first()[0] is None
    assert most_common(df2, "v", count_nulls=False).first()[0] == "z"


def _components_brute(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(300)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(220)]
    # A long path, the slowest shape for label propagation.
    edges += [(f"p{i:03d}", f"p{i + 1:03d}") for i in range(60)]
    nodes += [f"p{i:03d}" for i in range(61)]
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string"),
    )
    assert {r[0]: r[1] for r in got.collect()} == _components_brute(nodes, edges)


def test_heavy_hitters_error_bound(spark):
    rng = random.Random(5)
    values = ["hot"] * 3000 + [f"warm{i}" for i in range(20) for _ in range(150)] + [f"cold{rng.randrange(5000)}" for _ in range(9000)]
    values += [None] * 500
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(6)
    counters = 50
    got = {r["value"]: (r["estimate"], r["rows"]) for r in heavy_hitters(df, "v", counters).collect()}
    n = len(values)
    exact = {}
    for v in values:
        if v is not None:
            exact[v] = exact.get(v, 0) + 1
    for v, (estimate, rows) in got.items():
        assert rows == n
        assert exact[v] - n / (counters + 1) <= estimate <= exact[v]
    for v, c in exact.items():
        if c > n / (counters + 1):
            assert v in got


def test_dense_rank_matches_sort(spark):
    rows = [("a", 5.0), ("b", 7.0), ("c", 5.0), ("d", None), ("e", 1.0), ("f", 7.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: r["r"] for r in dense_rank_desc(df, "v", "r", partitions=3).collect()}
    assert got == {"b": 1, "f": 1, "a": 2, "c": 2, "e": 3, "d": 4}


def test_top_k_per_group(spark):
    rows = [("x", i, float(i % 4)) for i in range(10)] + [(None, 99, 1.0)]
    df = spark.createDataFrame(rows, "g string, id int, v double")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 3, "rank").collect()
    assert sorted((r["g"], r["rank"], r["id"]) for r in got if r["g"]) == [("x", 1, 3), ("x", 2, 7), ("x", 3, 2)]
    assert [(r["rank"], r["id"]) for r in got if r["g"] is None] == [(1, 99)]


def test_approx_distinct_and_quantiles_within_bounds(spark):
    rows = [(g, f"id{i % (50 * (g + 1))}", float(i)) for g in range(3) for i in range(2000)]
    df = spark.createDataFrame(rows, "g int, id string, v double")
    est = {r["g"]: r["n"] for r in approx_distinct(df, ["g"], "id", "n").collect()}
    for g in range(3):
        assert abs(est[g] - 50 * (g + 1)) <= max(1, 0.05 * 50 * (g + 1))
    q = approx_quantiles(df, ["g"], "v", {"p50": 0.5}, count_as="n").collect()
    for r in q:
        assert r["n"] == 2000 and abs(r["p50"] - 999.5) <= 0.01 * 2000


def test_new_keys(spark):
    dim = spark.createDataFrame([("x", 1), (None, 2)], "name string, t int")
    candidates = spark.createDataFrame([("x", 9), (None, 9), ("y", 3)], "name string, t int")
    assert [tuple(r) for r in new_keys(dim, candidates, "name").collect()] == [("y", 3)]


def test_change_log_and_intervals(spark):
    rows = [("w", 1, "a"), ("w", 2, "a"), ("w", 3, "b"), ("w", 4, "a"), ("v", 1, None), ("v", 2, None)]
    df = spark.createDataFrame(rows, "k string, t int, p string")
    log = {(r["k"], r["t"]): (r["change"], r["prev"]) for r in change_log(df, "k", "t", ["p"], "change", "prev").collect()}
    assert log == {
        ("w", 1): ("new", None), ("w", 2): ("unchanged", 1), ("w", 3): ("changed", 2), ("w", 4): ("changed", 3),
        ("v", 1): ("new", None), ("v", 2): ("unchanged", 1),
    }
    spans = sorted((r["k"], r["p"], r["valid_from"], r["valid_to"], r["is_current"]) for r in validity_intervals(df, "k", "t", ["p"]).collect())
    assert spans == sorted([("v", None, 1, None, True), ("w", "a", 1, 3, False), ("w", "b", 3, 4, False), ("w", "a", 4, None, True)])


def test_late_files_match_brute_force(spark):
    rng = random.Random(11)
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    files = []
    for i in range(80):
        batch = base + dt.timedelta(hours=rng.randrange(0, 24 * 60))
        lag = dt.timedelta(minutes=rng.choice([5, 30, 90, 60 * 24 * 3, 60 * 24 * 9]))
        if i % 17 == 0:
            lag = -dt.timedelta(hours=2)  # a recorded arrival before the batch time
        files.append((i, batch, batch + lag))
    df = spark.createDataFrame(files, "file_id long, batch_ts timestamp, arrived_ts timestamp")
    got = {r["file_id"]: r["newer_arrived_before"] for r in late_files(df).collect()}
    expected = {}
    for fid, fb, fa in files:
        n = sum(1 for gid, gb, ga in files if gb > fb and ga < fa)
        if n:
            expected[fid] = n
    assert got == expected


def test_staging_operators(spark):
    from wellspring.operators.staging import conform, dedupe_earliest, dedupe_latest, split_required, with_audit

    df = spark.createDataFrame([("k1", 1, "a"), ("k1", 2, "b"), (None, 3, "c"), ("k2", 1, "")], "k string, t int, v string")
    split = split_required(df, ["k"])
    assert split.accepted.count() == 3 and split.rejected.count() == 1
    assert sorted(map(tuple, dedupe_latest(split.accepted, ["k"], ["t"]).collect())) == [("k1", 2, "b"), ("k2", 1, "")]
    assert sorted(map(tuple, dedupe_earliest(split.accepted, ["k"], ["t"]).collect())) == [("k1", 1, "a"), ("k2", 1, "")]
    renamed = conform(df, ["v", "k"], {"k": "key"})
    assert renamed.columns == ["v", "key"]
    audited = with_audit(df, load_ts="2024-10-14 20:54:13.666406", record_source="feed")
    row = audited.select("load_ts_utc", "record_source").first()
    assert row[1] == "feed" and row[0] is not None


def test_null_listed_keeps_rows(spark):
    from wellspring.operators.cleansing import null_listed

    df = spark.createDataFrame([("R3d",), ("Red",), (None,), ("R3d",)], "basin string")
    listed = spark.createDataFrame([("R3d",), ("R3d",), (None,)], "bad string")
    out = null_listed(df, "basin", listed)
    assert out.count() == 4
    assert sorted(r[0] or "" for r in out.collect()) == ["", "", "", "Red"]


def test_csv_scan_keeps_text(spark, tmp_path):
    from wellspring.sources.csv import read_csv

    path = tmp_path / "feed.csv"
    # Made-up feed lines: an id with a leading zero, a padded number, a quoted comma.
    path.write_text('api10,wellname,cum12moil\n0500012345,"BIRCH, ""B"" 2H", 123 \n', encoding="utf-8")
    df = read_csv(spark, str(path), columns=["api10", "wellname", "cum12moil"])
    assert [tuple(r) for r in df.collect()] == [("0500012345", 'BIRCH, "B" 2H', " 123 ")]


def test_layer_paths():
    from wellspring.sources.tables import layer_path

    assert layer_path("/w", " stage ", "t") == "/w/stage/t"
    assert layer_path("/w/", None, "t") == "/w/main/t"
    assert layer_path("/w", "  ", "t") == "/w/main/t"


def test_most_common_values_in_one_plan(spark):
    from wellspring.operators.imputation import most_common_values

    a = spark.createDataFrame([("b", "x"), ("a", None), (None, None), ("a", "y"), ("b", None)], "p string, q string")
    b = spark.createDataFrame([("z",), ("z",), (None,)], "r string")
    row = most_common_values([(a, {"p_mode": "p", "q_mode": "q"}), (b, {"r_mode": "r"})]).first()
    assert (row["p_mode"], row["q_mode"], row["r_mode"]) == ("a", None, "z")
    row = most_common_values([(a, {"p_mode": "p", "q_mode": "q"})], count_nulls=False).first()
    assert (row["p_mode"], row["q_mode"]) == ("a", "x")
    empty = most_common_values([(a.limit(0), {"p_mode": "p"})]).collect()
    assert len(empty) == 1 and empty[0]["p_mode"] is None


def test_exact_median_of_large_and_small_groups(spark):
    import statistics

    from wellspring.operators.reports import exact_median

    # Skewed values with many ties, a group of one, a group of two and a NULL group.
    rows = [("big", float(i * i % 5003)) for i in range(30_001)] + [("one", -3.5), ("two", 1.0), ("two", 4.0)]
    rows += [(None, 7.0)] * 4 + [(None, 8.0)] * 4
    got = exact_median(spark.createDataFrame(rows, "k string, v double"), ["k"], "v", "mid", "n").collect()
    for r in got:
        values = [v for k, v in rows if k == r["k"]]
        assert (r["n"], r["mid"]) == (len(values), statistics.median(values)), r
    assert len(got) == 4


def test_run_stamp_is_utc_in_any_session(spark):
    from pyspark.sql import functions as F

    from wellspring.operators.staging import with_audit

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        for text in ("2025-01-01 02:30:00", "2025-01-01T03:30:00+01:00"):
            stamped = with_audit(spark.range(1), load_ts=text).select(F.unix_seconds("load_ts_utc"))
            assert stamped.first()[0] == 1735698600
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_rounded_means_are_exact_in_any_row_order(spark):
    import random
    from fractions import Fraction

    from wellspring.operators.imputation import rounded_means

    def mean(values):
        exact = sum(Fraction(str(v)) for v in values) / len(values)
        return int(abs(exact) + Fraction(1, 2)) * (1 if exact > 0 else -1)

    rng = random.Random(4)
    cases = [[0.6, 3.9, 5.2, 3.8, 4.0], [-0.6, -3.9, -5.2, -3.8, -4.0], [0.1] * 5, [1e17, 5e16, 0.25], [2.5], [-2.5, -2.5]]
    cases += [[rng.choice([0.1, 0.7, 12.35, -3.15, 1e-11]) * rng.randint(1, 9) for _ in range(rng.randint(1, 12))] for _ in range(12)]
    for values in cases:
        for _ in range(2):
            rng.shuffle(values)
            df = spark.createDataFrame([(v,) for v in [*values, None]], "v double").coalesce(1)
            assert int(rounded_means(df, {"m": "v"}).first()["m"]) == mean(values), values
    empty = rounded_means(spark.createDataFrame([(None,)], "v double"), {"m": "v"}).first()
    assert empty["m"] is None


def test_csv_export_keeps_the_order_of_many_parts(spark, tmp_path):
    rows = spark.range(20_000).selectExpr("pmod(id * 7919, 20000) AS k", "concat('row, ', id) AS v").repartition(7)
    path = export_csv(rows, str(tmp_path / "sorted"), order_by=["k"])
    lines = open(path.removeprefix("file:"), encoding="utf-8").read().splitlines()
    assert lines[0] == "k,v" and [int(x.split(",")[0]) for x in lines[1:]] == list(range(20_000))
    path = export_csv(rows.limit(0), str(tmp_path / "empty"))
    assert open(path.removeprefix("file:"), encoding="utf-8").read() == "k,v\n"


def test_large_csv_file_without_line_breaks_is_read_by_several_tasks(spark, tmp_path):
    from wellspring.sources.csv import read_csv

    path = tmp_path / "large.csv"
    path.write_text("a,b\n" + "".join(f'{i},"x, {i}"\n' for i in range(50_000)), encoding="utf-8")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
        whole, split = (read_csv(spark, str(path), ["a", "b"], line_breaks=x) for x in (True, False))
        assert whole.rdd.getNumPartitions() == 1 and split.rdd.getNumPartitions() >= 4
        assert whole.exceptAll(split).count() == 0 and split.count() == 50_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
