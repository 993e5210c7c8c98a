"""Profiling jobs against DuckDB statements, and small edge cases built here."""

from __future__ import annotations

import pytest
from compare import diff, rows_of, same_rows
from source_views import duck

from churnflow.operators import profiling as prof
from churnflow.plans import profiling

CASES = [
    ("profile", profiling.profile, profiling.PROFILE_SQL),
    ("approx_distinct_counts", profiling.approx_distinct_counts, None),
    ("distinct_counts", profiling.distinct_counts, profiling.DISTINCT_COUNTS_SQL),
    ("column_roles", profiling.column_roles, profiling.COLUMN_ROLES_SQL),
    ("five_number_summary", profiling.five_number_summary, profiling.FIVE_NUMBER_SUMMARY_SQL),
    ("box_outliers", profiling.box_outliers, profiling.BOX_OUTLIERS_SQL),
    ("histogram", profiling.histogram, profiling.HISTOGRAM_SQL),
    ("category_label_counts", profiling.category_label_counts, profiling.CATEGORY_LABEL_COUNTS_SQL),
    ("label_rate_by_category", profiling.label_rate_by_category, profiling.LABEL_RATE_BY_CATEGORY_SQL),
    ("class_balance", profiling.class_balance, profiling.CLASS_BALANCE_SQL),
]


@pytest.mark.parametrize("name,job,sql", [c for c in CASES if c[2]], ids=[c[0] for c in CASES if c[2]])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    got = rows_of(job(spark, data_dir))
    want = duck(data_dir).execute(sql).fetchall()
    assert same_rows(got, want), diff(got, want)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_approx_distinct_within_bounds(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = dict(rows_of(profiling.approx_distinct_counts(spark, data_dir)))
    exact = dict(duck(data_dir).execute(profiling.APPROX_DISTINCT_COUNTS_SQL).fetchall())
    for c, n in exact.items():
        if n <= 100:
            assert got[c] == n, c
        else:
            assert abs(got[c] - n) <= 0.05 * n, c


def test_box_outliers_small(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4, 5, 6, 7, 8, 100]], "x double")
    row = prof.box_outliers(df, ["x"]).first()
    assert (row["q1"], row["q3"], row["lower_whisker"], row["upper_whisker"], row["below"], row["above"]) == (
        3.0, 7.0, 1.0, 8.0, 0, 1,
    )


def test_histogram_small(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "x double")
    assert [r["count"] for r in prof.histogram(df, ["x"], bins=2).orderBy("bin").collect()] == [1, 2]
    const = spark.createDataFrame([(3.0,), (3.0,), (3.0,)], "x double")
    rows = prof.histogram(const, ["x"], bins=2).orderBy("bin").collect()
    assert (rows[0]["lower"], rows[-1]["upper"]) == (2.5, 3.5)


def test_roles_small(spark):
    df = spark.createDataFrame(
        [(i % 5, i % 6, f"s{i % 6}", i % 2) for i in range(30)], "a int, b int, s string, y int"
    )
    roles = {r["column"]: r["role"] for r in prof.column_roles(df, ["a", "b", "s", "y"], "y").collect()}
    assert roles == {"a": "categorical", "b": "numeric", "s": "categorical", "y": "target"}
