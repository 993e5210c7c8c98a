"""Plan checks: row-level work stays distributed and scans are pruned."""

from __future__ import annotations

import pathlib

from churnflow.plans import customers, evaluation, features

LIBRARY = pathlib.Path(__file__).resolve().parent.parent / "churnflow"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_library_never_pulls_tables_to_the_driver():
    for path in LIBRARY.rglob("*.py"):
        text = path.read_text()
        for banned in ("toPandas(", ".rdd.", "localCheckpoint(", "crossJoin("):
            assert banned not in text, (path.name, banned)


def test_cleaning_prunes_and_pre_aggregates(spark, sf001):
    plan = _plan(customers.clean_table(spark, sf001))
    assert "partial_min" in plan
    assert "IsNotNull(RowNumber)" in plan
    assert "extracted_at" not in plan.split("ReadSchema")[-1]
    assert "SinglePartition" not in plan


def _single_partition_inputs(plan: str) -> list[str]:
    """The operator feeding each single-partition exchange in a plan."""
    lines = plan.split("\n")
    return [lines[i + 1] for i, line in enumerate(lines[:-1]) if "Exchange SinglePartition" in line]


def test_no_single_partition_stage_over_rows(spark, sf001):
    for df in (
        customers.dedup_keep_first(spark, sf001),
        features.rank_first(spark, sf001),
        evaluation.roc_auc(spark, sf001),
        evaluation.confusion_matrix(spark, sf001),
    ):
        # Only small aggregated tables (one row per partition or group) may meet in one task.
        assert all("HashAggregate" in op for op in _single_partition_inputs(_plan(df)))


def test_metric_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(evaluation.binary_outcomes(spark, sf001))
    scans = [line for line in plan.split("\n") if "model_scores" in line]
    assert scans and all("score_run" not in line for line in scans)
