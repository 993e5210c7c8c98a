"""Splits, neighbour search and SMOTE: DuckDB brute force, exact sizes and properties."""

from __future__ import annotations

import math

import numpy as np
import pytest
from compare import diff, rows_of, same_rows
from source_views import duck
from pyspark.sql import functions as F

from churnflow.operators import neighbours
from churnflow.plans import sampling
from churnflow.sources.tables import Workspace


def test_minority_neighbors_exact(spark, sf001):
    got = rows_of(sampling.minority_neighbors(spark, sf001))
    want = duck(sf001).execute(sampling.MINORITY_NEIGHBORS_SQL).fetchall()
    assert same_rows(got, want), diff(got, want)


def test_approx_neighbors_recall(spark, sf001):
    got = rows_of(sampling.approx_minority_neighbors(spark, sf001))
    want = duck(sf001).execute(sampling.MINORITY_NEIGHBORS_SQL).fetchall()
    exact_pairs = {(r[0], r[1], r[3], r[4]) for r in want}
    got_pairs = {(r[0], r[1], r[3], r[4]) for r in got}
    per_row = {}
    for r in got:
        per_row.setdefault((r[0], r[1]), []).append(r)
    assert all(len(v) == 5 for v in per_row.values())
    assert len(per_row) == len({(r[0], r[1]) for r in want})
    assert len(exact_pairs & got_pairs) >= 0.9 * len(exact_pairs)


def test_neighbours_with_repeated_vectors(spark):
    # Twelve identical rows, plus a few spread-out ones.
    rows = [(i, i, [0.0, 0.0]) for i in range(12)] + [(100 + i, 0, [float(10 + i), 0.0]) for i in range(4)]
    df = spark.createDataFrame(rows, "RowNumber long, CustomerId long, features array<double>")
    got = {(r[0], r[1], r[2]): (r[3], r[4], r[5]) for r in rows_of(neighbours.nearest_neighbours(df, ["RowNumber", "CustomerId"], 5))}
    assert len(got) == 16 * 5
    assert [got[(11, 11, j)][0] for j in range(1, 6)] == [0, 1, 2, 3, 4]
    assert [got[(0, 0, j)][0] for j in range(1, 6)] == [1, 2, 3, 4, 5]
    assert got[(100, 0, 1)][0] == 101


def test_cells_stay_small_however_many_points(spark):
    """A third of the points share a value of the widest feature, and one value is half of another's."""
    largest = []
    for n in (3_000, 24_000):
        x = F.when(F.col("id") % 3 == 0, 0.0).otherwise(F.rand(1) * 1e6)
        y = F.when(F.col("id") % 2 == 0, 9.0).otherwise(F.rand(2) * 1e4)
        vectors = spark.range(n).select(F.col("id").alias("vid"), F.array(x, y, F.rand(3) * 10).alias("features"))
        dealt, levels = neighbours.partition_space(vectors, 3, 5)
        assert dealt.count() == n and len(levels) > 1
        largest.append(dealt.groupBy("cell").count().agg(F.max("count")).first()[0])
    assert max(largest) <= neighbours.PER_CELL


def test_neighbours_on_a_grid(spark):
    """Equal distances and copies everywhere, in several regions: the smaller key comes first."""
    at = np.random.default_rng(5).integers(0, 12, (5_000, 3)).astype(float)
    df = spark.createDataFrame([(i, at[i].tolist()) for i in range(len(at))], "id long, features array<double>")
    got = {(r[0], r[1]): (r[2], r[3]) for r in rows_of(neighbours.nearest_neighbours(df, ["id"], 5))}
    assert len(got) == 5 * len(at)
    for i in range(0, len(at), 7):
        far = np.sqrt(((at - at[i]) ** 2).sum(axis=1))
        far[i] = np.inf
        want = np.argsort(far, kind="stable")[:5]
        assert [got[i, rank] for rank in range(1, 6)] == [(j, far[j]) for j in want]


def test_more_points_take_no_more_passes(spark):
    context, jobs = spark.sparkContext, []
    for n in (3_000, 200_000):
        points = spark.range(n).select("id", F.array(F.rand(1) * 1e5, F.rand(2) * 1e5).alias("features")).persist()
        context.setJobGroup(f"neighbours-{n}", "")
        assert neighbours.nearest_neighbours(points, ["id"], 5).count() == 5 * n
        jobs.append(len(context.statusTracker().getJobIdsForGroup(f"neighbours-{n}")))
        points.unpersist()
    context.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[1] <= jobs[0] + 2


@pytest.mark.parametrize("n,sizes", [(11, (6, 2, 3)), (10_000, (6000, 2000, 2000))])
def test_three_way_sizes(spark, n, sizes):
    df = spark.range(n).select(F.col("id").alias("RowNumber"), (F.col("id") * 7).alias("CustomerId"))
    split = sampling.add_three_way_split(df)
    counts = dict(rows_of(split.groupBy("split").count()))
    assert (counts.get("train", 0), counts.get("validation", 0), counts.get("test", 0)) == sizes


def test_split_ignores_partitioning(spark):
    df = spark.range(30_000).select(F.col("id").alias("RowNumber"), (F.col("id") + 5).alias("CustomerId"))
    a = {tuple(r) for r in sampling.add_three_way_split(df.repartition(3)).collect()}
    b = {tuple(r) for r in sampling.add_three_way_split(df.repartition(11)).collect()}
    assert a == b


def test_smote_on_a_line(spark):
    rows = [(i, 0, [float(i), 0.0], 0) for i in range(20)]
    rows += [(100 + i, 0, [float(i), 2.0 * i], 1) for i in range(6)]
    df = spark.createDataFrame(rows, "RowNumber long, CustomerId long, features array<double>, label int")
    made = rows_of(sampling.oversample(df))
    assert len(made) == 14
    assert sorted(r[0] for r in made) == list(range(-14, 0))
    for r in made:
        x, y = r[6]
        assert abs(y - 2 * x) < 1e-9 and 0 <= r[5] < 1


def test_smote_needs_enough_minority(spark):
    rows = [(i, 0, [float(i)], 0) for i in range(20)] + [(100 + i, 0, [float(i)], 1) for i in range(5)]
    df = spark.createDataFrame(rows, "RowNumber long, CustomerId long, features array<double>, label int")
    with pytest.raises(ValueError):
        sampling.oversample(df)


def test_balanced_training_set(spark, sf0001):
    out = sampling.balanced_training_set(spark, sf0001)
    counts = dict(rows_of(out.groupBy("label").count()))
    assert counts[0] == counts[1]
    assert out.filter("is_synthetic").filter(F.col("RowNumber").isNotNull()).count() == 0


def test_holdout_is_exact_and_fixed(spark, sf0001):
    first = {r[:2]: r[2] for r in rows_of(sampling.holdout_split(spark, sf0001))}
    again = {r[:2]: r[2] for r in rows_of(sampling.holdout_split(spark, sf0001))}
    assert first == again
    assert list(first.values()).count("test") == math.ceil(0.2 * len(first))
    other = {r[:2]: r[2] for r in rows_of(sampling.holdout_split(spark, sf0001, seed=5))}
    assert other.keys() == first.keys() and other != first


def test_stored_test_rows_have_no_label(spark, sf0001, tmp_path):
    ws = Workspace(spark, str(tmp_path))
    split = {r[:2]: r[2] for r in rows_of(sampling.split_and_store_test(spark, sf0001, ws=ws))}
    stored = ws.read("feature_splits")
    assert {r[:2]: r[2] for r in rows_of(stored.select("RowNumber", "CustomerId", "split"))} == split
    assert stored.filter("split = 'test' AND Exited IS NOT NULL").isEmpty()
    assert stored.filter("split <> 'test' AND Exited IS NULL").isEmpty()
    test = sampling.stored_test_rows(stored)
    assert "Exited" not in test.columns and test.count() == list(split.values()).count("test")


def test_synthetic_customers_lie_between_neighbours(spark, sf0001):
    points = {r[:2]: r[2] for r in rows_of(sampling._all_points(spark, sf0001).filter("label = 1").select("RowNumber", "CustomerId", "features"))}
    near = {(r[:2], r[3:5]) for r in rows_of(sampling.minority_neighbors(spark, sf0001))}
    made = rows_of(sampling.smote(spark, sf0001))
    assert made
    for _, b0, b1, n0, n1, u, features, label in made:
        base, other = (b0, b1), (n0, n1)
        assert (base, other) in near and 0 <= u < 1 and label == 1
        assert all(abs(f - (x + u * (y - x))) < 1e-6 for f, x, y in zip(features, points[base], points[other]))
