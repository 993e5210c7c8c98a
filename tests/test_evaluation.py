"""Metric jobs against DuckDB statements, and the small worked example built here."""

from __future__ import annotations

import pytest
from compare import diff, rows_of, same_rows
from source_views import duck

from churnflow.operators import metrics as mx
from churnflow.plans import evaluation as ev

CASES = [
    ("confusion_matrix", ev.confusion_matrix, ev.CONFUSION_MATRIX_SQL),
    ("binary_outcomes", ev.binary_outcomes, ev.BINARY_OUTCOMES_SQL),
    ("accuracy", ev.accuracy, ev.ACCURACY_SQL),
    ("classification_report", ev.classification_report, ev.CLASSIFICATION_REPORT_SQL),
    ("weighted_metrics", ev.weighted_metrics, ev.WEIGHTED_METRICS_SQL),
    ("roc_auc", ev.roc_auc, ev.ROC_AUC_SQL),
    ("log_loss", ev.log_loss, ev.LOG_LOSS_SQL),
    ("metrics_by_country", ev.metrics_by_country, ev.METRICS_BY_COUNTRY_SQL),
    ("compare_models", ev.compare_models, ev.COMPARE_MODELS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    got = rows_of(job(spark, data_dir))
    want = duck(data_dir).execute(sql).fetchall()
    assert same_rows(got, want), diff(got, want)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_approx_auc_close(spark, request, which):
    data_dir = request.getfixturevalue(which)
    exact = {(r[0], r[1]): r for r in rows_of(ev.roc_auc(spark, data_dir))}
    for r in rows_of(ev.approx_roc_auc(spark, data_dir)):
        e = exact[(r[0], r[1])]
        assert r[2:4] == e[2:4]
        assert abs(r[4] - e[4]) <= 0.005


def _small(spark):
    rows = [(0, 0.1), (0, 0.2), (0, 0.4), (0, 0.6), (0, 0.7), (1, 0.4), (1, 0.8), (1, 0.9)]
    return spark.createDataFrame([(y, s, 1 if s > 0.5 else 0) for y, s in rows], "label int, score double, predicted int")


def test_small_example(spark):
    df = _small(spark)
    counts = mx.outcome_counts(df, [])
    assert tuple(counts.first()) == (3, 2, 1, 2)
    w = mx.weighted_metrics(counts, []).first()
    assert abs(w["precision"] - 0.65625) < 1e-9 and abs(w["recall"] - 0.625) < 1e-9
    assert abs(w["f1"] - 0.630952) < 1e-6
    assert abs(mx.roc_auc(df, []).first()["auc"] - 0.833333) < 1e-6
    assert abs(mx.log_loss(df, []).first()["log_loss"] - 0.525549) < 1e-6


def test_auc_null_when_one_class(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.3)], "label int, score double")
    assert mx.roc_auc(df, []).first()["auc"] is None
