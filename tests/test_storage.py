"""Stored tables: safe replacement, and fingerprints of the sources behind saved results."""

from __future__ import annotations

import threading

import pytest
from churnflow.plans import customers
from churnflow.sources.tables import Workspace, source_fingerprint


def test_a_table_is_not_replaced_from_itself(spark, tmp_path):
    ws = Workspace(spark, str(tmp_path))
    ws.replace("t", spark.range(10))
    with pytest.raises(ValueError):
        ws.replace("t", ws.read("t").where("id > 5"))
    assert ws.read("t").count() == 10
    assert ws.replace("t", spark.range(3)).count() == 3


def test_fingerprint_sees_files_in_subfolders(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/a/b")
    before = source_fingerprint(spark, str(tmp_path))
    assert source_fingerprint(spark, f"file://{tmp_path}") == before
    spark.range(4).write.mode("append").parquet(f"{tmp_path}/a/b")
    assert source_fingerprint(spark, str(tmp_path)) != before


def test_dropped_identifiers_leave_every_customer(spark, sf001):
    left = customers.drop_columns(spark, sf001)
    assert left.columns[0] == "CreditScore" and len(left.columns) == 11
    assert left.count() == customers.clean_customers(spark, sf001).count()


def test_a_failed_write_leaves_the_old_table(spark, tmp_path):
    ws = Workspace(spark, str(tmp_path))
    ws.replace("t", spark.range(10))
    with pytest.raises(Exception, match="no more rows"):
        ws.replace("t", spark.range(100).selectExpr("if(id < 50, id, raise_error('no more rows')) AS id"))
    assert ws.read("t").count() == 10


def test_merging_a_batch_again_adds_nothing(spark, sf0001, tmp_path):
    ws, clean = Workspace(spark, str(tmp_path)), customers.clean_table(spark, sf0001)
    for _ in range(2):
        customers.merge_clean_batch(ws, "t", clean)
        assert ws.read("t").count() == clean.count()


def test_readers_always_find_a_whole_table(spark, tmp_path):
    ws = Workspace(spark, str(tmp_path))
    ws.replace("t", spark.range(1000))
    sizes, done = set(), threading.Event()

    def read():
        while not done.is_set():
            sizes.add(Workspace(spark, str(tmp_path)).read("t").count())

    reader = threading.Thread(target=read)
    reader.start()
    for n in (2000, 3000, 4000):
        ws.replace("t", spark.range(n))
    done.set()
    reader.join()
    assert sizes and sizes <= {1000, 2000, 3000, 4000}


def test_a_set_number_of_own_versions_stays(spark, tmp_path):
    other = Workspace(spark, str(tmp_path)).replace("t", spark.range(7))
    ws = Workspace(spark, str(tmp_path))
    tables = [ws.replace("t", spark.range(n)) for n in range(1, ws.KEPT_VERSIONS + 3)]
    assert ws.read("t").count() == len(tables)
    assert [t.count() for t in tables[2:]] == list(range(3, len(tables) + 1))
    assert len(list((tmp_path / "versions" / "t").iterdir())) == ws.KEPT_VERSIONS + 1
    assert other.count() == 7
