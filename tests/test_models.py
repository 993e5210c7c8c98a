"""Model jobs: properties that trained models must have, and agreement of the scoring routes."""

from __future__ import annotations

import pytest
from compare import rows_of, same_rows
from pyspark.sql import functions as F
from source_views import duck

from churnflow.operators import metrics as mx
from churnflow.operators import training as tr
from churnflow.plans import models


@pytest.fixture(scope="module")
def data(sf001):
    return sf001


def _auc(spark, scored_rows, data_dir):
    labels = dict(((r[0], r[1]), r[2]) for r in duck(data_dir).execute(
        "SELECT RowNumber, CustomerId, Exited FROM (" + _clean_sql() + ")").fetchall())
    df = spark.createDataFrame(
        [(labels[(r[0], r[1])], float(r[2])) for r in scored_rows], "label int, score double"
    )
    return mx.roc_auc(df, []).first()["auc"]


def _clean_sql():
    from churnflow.plans.customers import CLEAN_CUSTOMERS_SQL

    return CLEAN_CUSTOMERS_SQL


@pytest.mark.parametrize("job", [models.forest_shallow, models.forest_deep, models.boosted_trees])
def test_validation_auc_and_rule(spark, data, job):
    rows = rows_of(job(spark, data))
    assert rows and all(0.0 <= r[2] <= 1.0 for r in rows)
    assert all(r[3] == (1 if r[2] > 0.5 else 0) for r in rows)
    assert _auc(spark, rows, data) >= 0.70


def test_model_search_marks_best(spark, data):
    rows = rows_of(models.model_search(spark, data, max_trials=3, time_budget_s=600))
    selected = [r for r in rows if r[4]]
    assert len(selected) == 1
    best = max(r[3] for r in rows)
    assert selected[0][3] == best and selected[0][0] == min(r[0] for r in rows if r[3] == best)


def test_search_gives_the_best_more_training(spark):
    # Made-up points whose label follows the first feature, with some noise.
    rows = spark.range(3000).select(
        F.array(F.rand(1), F.rand(2)).alias("features"), (F.col("id") % 3).cast("int").alias("fold"), F.rand(3).alias("noise")
    )
    points = rows.withColumn("label", (F.col("features")[0] + F.col("noise") > 1.2).cast("int"))
    trials, spec = tr.model_search(points, max_trials=12, time_budget_s=600, least_rows=100)
    assert [t[0] for t in trials] == list(range(1, 13))
    shares = sorted(float(t[2]["training_share"]) for t in trials)
    assert shares[:8] == [0.111] * 8 and shares[-1] == 1
    best = max(trials, key=lambda t: (t[3], -t[0]))
    assert best[3] > 0.75 and best[2]["training_share"] == "1" and best[1] == spec.kind


def test_stored_predictions_cover_the_test_table(spark, data):
    wf = models.ChurnWorkflow(spark, data)
    stored = models.predictions_table(spark, data)
    model, _, cols = wf.resolve(models.SEARCH_MODEL, None)
    assert same_rows(rows_of(stored), rows_of(models.transform_with(model, wf.test_table(), cols)))


def test_scoring_routes_agree(spark, data):
    wf = models.ChurnWorkflow(spark, data)
    versions = wf.ensure_registered()
    for name in ["churn_forest_small", "churn_boosted", "churn_search_best"]:
        version = versions[name]
        model, path, cols = wf.resolve(name, version)
        table = wf.test_table()
        a = {(r[0], r[1]): r[-1] for r in rows_of(models.transform_with(model, table, cols))}
        fn = models.pred.model_udf(spark, models.pred.export_model(spark, model, path))
        b = {(r[0], r[1]): r[2] for r in rows_of(table.select("RowNumber", "CustomerId", models.pred.apply_udf(fn, cols)))}
        assert a == b, name
    sql = {(r[0], r[1]): r[2] for r in rows_of(models.score_sql(spark, data))}
    transformed = {(r[0], r[1]): r[-1] for r in rows_of(models.score_transformer(spark, data))}
    assert sql == transformed


def test_unknown_model_fails(spark, data):
    with pytest.raises(ValueError):
        models.score_transformer(spark, data, name="no_such_model")


def test_predictions_follow_probability(spark, data):
    probs = {(r[0], r[1]): r[2] for r in rows_of(models.predict_probability(spark, data))}
    labels = {(r[0], r[1]): r[2] for r in rows_of(models.predict_label(spark, data))}
    assert probs.keys() == labels.keys()
    assert all(labels[k] == (1 if probs[k] > 0.5 else 0) for k in probs)


def test_reload_parity(spark, data):
    for name, rows, mismatches, diff in rows_of(models.reload_parity(spark, data)):
        assert rows > 0 and mismatches == 0 and diff <= 1e-12, name


def test_parity_sees_an_altered_model(spark):
    rows = spark.range(200).selectExpr(
        "id AS RowNumber", "id AS CustomerId", "array(cast(id AS double)) AS features", "cast(id AS double) AS x", "int(id % 7 < 3) AS label"
    )
    fitted, altered = (
        tr.fit(rows, tr.LearnerSpec("random_forest", {"numTrees": 3, "maxDepth": d, "seed": 1}), ["x"]) for d in (5, 1)
    )
    assert models.score_differences(fitted, fitted, rows) == (200, 0, 0.0)
    _, mismatches, difference = models.score_differences(fitted, altered, rows)
    assert mismatches > 0 and difference > 0.01


def test_register_versions(spark, data):
    out = {r[0]: r for r in rows_of(models.train_and_register_models(spark, data))}
    reg = duck(data).execute("SELECT model_name, max(model_version) FROM model_registry GROUP BY 1").fetchall()
    for name, top in reg:
        assert out[name][1] == top + 1
    assert all(r[2] >= 0.70 for r in out.values())


def test_signature_check(spark, data):
    rows = rows_of(models.signature_check(spark, data))
    reg = duck(data).execute(
        "SELECT count(*) FROM (SELECT DISTINCT model_name, model_version, unnest(input_columns) FROM model_registry)"
    ).fetchall()[0][0]
    assert len(rows) == reg
    assert all(r[3] for r in rows)


def test_winner_spec_round_trip_keeps_types(spark):
    import json

    spec = tr.LearnerSpec("random_forest", {"numTrees": 50, "maxDepth": 6, "featureSubsetStrategy": "0.5", "seed": 2})
    back = json.loads(json.dumps({"kind": spec.kind, "params": spec.params}))
    est = tr.LearnerSpec(back["kind"], back["params"]).estimator()
    assert est.getFeatureSubsetStrategy() == "0.5" and est.getNumTrees() == 50


def test_tasks_of_a_fit_stay_few(spark):
    from churnflow.operators import training

    assert [training.training_partitions(spark.range(n)) for n in (10, 100_000, 3_000_000)] == [1, 6, training.MOST_TASKS]


def test_models_are_fitted_at_the_same_time(spark, data, monkeypatch):
    from threading import Barrier

    together = Barrier(4, timeout=60)  # breaks unless four fits wait here at once

    class Workflow:
        spark = None
        balanced = trials = staticmethod(lambda: None)

        def model(self, name):
            together.wait()
            raise StopIteration(name)

    Workflow.spark = spark
    with pytest.raises(StopIteration):
        models.train_and_register(Workflow())
