"""Feature jobs against DuckDB statements, and small edge cases built here."""

from __future__ import annotations

import pytest
from compare import diff, rows_of, same_rows
from source_views import duck
from pyspark.sql import functions as F

from churnflow.operators import features as fx
from churnflow.operators.ordering import exact_quantiles, rank_rows
from churnflow.plans import features
from churnflow.session import checkpointed

CASES = [
    ("ratio_feature", features.ratio_feature, features.RATIO_FEATURE_SQL),
    ("quantile_bins", features.quantile_bins, features.QUANTILE_BINS_SQL),
    ("rank_first", features.rank_first, features.RANK_FIRST_SQL),
    ("rank_quantile_bins", features.rank_quantile_bins, features.RANK_QUANTILE_BINS_SQL),
    ("one_hot", features.one_hot, features.ONE_HOT_SQL),
    ("build_feature_table", features.build_feature_table, features.BUILD_FEATURE_TABLE_SQL),
    ("features_and_label", features.features_and_label, features.FEATURES_AND_LABEL_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    got = rows_of(job(spark, data_dir))
    want = duck(data_dir).execute(sql).fetchall()
    assert same_rows(got, want), diff(got, want)


def test_approx_bins_close_to_exact(spark, sf001):
    exact = features.quantile_bins(spark, sf001).alias("e")
    approx = features.approx_quantile_bins(spark, sf001).alias("a")
    joined = exact.join(approx, ["RowNumber", "CustomerId"])
    n = joined.count()
    for c in ["NewCreditsScore", "NewAgeScore", "NewEstSalaryScore"]:
        same = joined.filter(F.col(f"e.{c}") == F.col(f"a.{c}")).count()
        far = joined.filter(F.abs(F.col(f"e.{c}") - F.col(f"a.{c}")) > 1).count()
        assert far == 0 and same >= 0.97 * n


def test_quantiles_small(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4, 5, 6, 7, 8, 100]], "x double")
    assert exact_quantiles(df, ["x"], [0.25, 0.5, 0.75]) == {"x": [3.0, 5.0, 7.0]}


def test_bins_right_closed(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4, 5]], "x double")
    edges = fx.fit_quantile_edges(df, [("x", 2)])
    got = [r[0] for r in df.select(fx.right_closed_bin("x", edges["x"])).orderBy("x").collect()]
    assert got == [1, 1, 1, 2, 2]


def test_repeated_edges_fail(spark):
    df = spark.createDataFrame([(float(x),) for x in [0, 0, 0, 0, 1, 2]], "x double")
    with pytest.raises(fx.RepeatedEdgesError):
        fx.fit_quantile_edges(df, [("x", 5)])


@pytest.mark.parametrize(
    "values,expected",
    [([0, 0, 0, 0, 5, 6, 7, 8, 9, 10], [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]), ([1, 2, 3, 4, 5, 6, 7], [1, 1, 2, 3, 4, 5, 5])],
)
def test_rank_bands(spark, values, expected):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "seq long, v double")
    ranked = fx.rank_first(df, "v", ["seq"])
    n = ranked.count()
    got = [r[0] for r in ranked.orderBy("seq").select(fx.rank_band(F.col("rank"), n, 5)).collect()]
    assert got == expected


def test_rank_rows_many_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"), F.col("id"))
    ranked = rank_rows(df.repartition(13), ["v", "id"])
    rows = ranked.select("v", "rank").collect()
    assert sorted(r["rank"] for r in rows) == list(range(1, 5001))
    assert all(r["rank"] == r["v"] + 1 for r in rows)


def test_rank_rows_within_groups(spark):
    rows = [(g, v) for g in ("a", None, "b") for v in [None, *range(g is None and 300 or 7)]]
    df = spark.createDataFrame(rows, "g string, v int").repartition(5)
    found = {(r["g"], r["v"]): (r["rank"], r["n"]) for r in rank_rows(df, ["v"], group_by=["g"], size="n").collect()}
    assert found == {(g, v): (1 if v is None else v + 2, 301 if g is None else 8) for g, v in rows}


def test_ranks_stay_in_the_jvm(spark, sf001):
    plan = features.rank_first(spark, sf001)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan and "Arrow" not in plan


def test_one_hot_null_and_unseen(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",)], "g string")
    cols = fx.one_hot_columns({"g": ["a", "b"]})
    got = [tuple(r) for r in df.select(*[e.alias(n) for n, e in cols.items()]).collect()]
    assert got == [(False, True), (False, False), (True, False)]


def test_ratio_zero_age(spark):
    df = spark.createDataFrame([(1, 0), (0, 0), (3, -2)], "Tenure int, Age int")
    got = [r[0] for r in df.select(fx.ratio("Tenure", "Age")).collect()]
    assert got == [None, None, -1.5]


def test_quantiles_equal_percentile_to_the_last_bit(spark, sf001):
    from churnflow.plans.customers import clean_table
    from pyspark.sql import functions as F

    clean = clean_table(spark, sf001)
    cols = ["CreditScore", "Age", "EstimatedSalary", "Balance"]
    probs = [0.0, 0.1, 0.25, 1 / 3, 0.5, 0.75, 0.9, 1.0]
    direct = clean.agg(*[F.percentile(c, probs).alias(c) for c in cols]).first().asDict()
    assert exact_quantiles(clean, cols, probs) == direct


def test_checkpoints_compute_rows_once_and_keep_none_in_memory(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    cached = set(spark.sparkContext._jsc.getPersistentRDDs().keySet())
    stored = checkpointed(spark.range(1_000).mapInArrow(count, "id long"))
    assert stored.count() == seen.value == 1_000
    assert set(spark.sparkContext._jsc.getPersistentRDDs().keySet()) <= cached


def test_quantiles_sort_only_the_values_around_them(spark, monkeypatch):
    from churnflow.operators import ordering

    sorted_rows = []
    totals = ordering.running_totals
    monkeypatch.setattr(ordering, "running_totals", lambda df, *a, **k: sorted_rows.append(df.count()) or totals(df, *a, **k))
    df = spark.range(50_001).select((F.col("id") * 11 % 50_001 / 4).alias("x"))
    assert exact_quantiles(df, ["x"], [0.0, 0.25, 0.5, 1.0]) == {"x": [0.0, 3125.0, 6250.0, 12500.0]}
    assert sorted_rows[0] < 100


def test_quantiles_of_odd_columns(spark):
    inf, nan = float("inf"), float("nan")
    # Made-up columns: infinite ends, one value only, the widest range there is, a range too narrow to part, no value.
    rows = [(-inf, 3.0, -1.7e308, 0.0, None), (1.0, 3.0, 0.0, 5e-324, nan), (2.0, None, 2.0, 5e-324, None), (inf, nan, 1.7e308, 1e-323, nan)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, e double")
    found = exact_quantiles(df, list("abcde"), [0.0, 1 / 3, 2 / 3, 1.0])
    assert found == {"a": [-inf, 1.0, 2.0, inf], "b": [3.0] * 4, "c": [-1.7e308, 0.0, 2.0, 1.7e308], "d": [0.0, 5e-324, 5e-324, 1e-323], "e": None}
