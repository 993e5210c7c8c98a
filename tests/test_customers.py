"""Clean customer jobs against DuckDB statements of the same rules."""

from __future__ import annotations

import pytest
from compare import diff, rows_of, same_rows
from source_views import duck

from churnflow.plans import customers

CASES = [
    ("clean_customers", customers.clean_customers, customers.CLEAN_CUSTOMERS_SQL),
    ("drop_missing", customers.drop_missing, customers.DROP_MISSING_SQL),
    ("dedup_keep_first", customers.dedup_keep_first, customers.DEDUP_KEEP_FIRST_SQL),
    ("clean_dedup_first", customers.clean_dedup_first, customers.CLEAN_DEDUP_FIRST_SQL),
    ("conflicting_duplicates", customers.conflicting_duplicates, customers.CONFLICTING_DUPLICATES_SQL),
    ("merge_new_customers", customers.merge_new_customers, customers.CLEAN_CUSTOMERS_SQL),
    ("select_numeric", customers.select_numeric, customers.SELECT_NUMERIC_SQL),
    ("preview", customers.preview, customers.PREVIEW_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    got = rows_of(job(spark, data_dir))
    want = duck(data_dir).execute(sql).fetchall()
    assert same_rows(got, want), diff(got, want)


def test_storage_jobs(spark, sf001):
    from churnflow.plans import storage

    got = rows_of(storage.table_overwrite(spark, sf001))
    want = duck(sf001).execute(customers.CLEAN_CUSTOMERS_SQL).fetchall()
    assert same_rows(got, want)
    assert storage.table_scan(spark, sf001).count() == duck(sf001).execute("SELECT count(*) FROM churn_raw").fetchall()[0][0]


def test_drop_columns_rejects_unknown(spark):
    from churnflow.operators.cleaning import drop_columns

    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert drop_columns(df, ["a"]).columns == ["b"]
    with pytest.raises(ValueError):
        drop_columns(df, ["c"])
