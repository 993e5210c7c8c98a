"""Jobs that read and replace stored tables by path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnflow.plans.customers import clean_table
from churnflow.schema import LANDED_COLUMNS
from churnflow.sources.tables import Workspace, read_table


def table_scan(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """The landed records read back by path, in the given storage format."""
    return read_table(spark, f"{data_dir.rstrip('/')}/churn_raw.parquet", fmt).select(*LANDED_COLUMNS)


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean customer table, then replace it whole with a fresh build.

    The second write replaces every file of the first; readers see one complete
    version. The returned rows are read back from storage.
    """
    ws = Workspace.for_sources(spark, data_dir)
    ws.replace("clean_customers", clean_table(spark, data_dir))
    return ws.replace("clean_customers", clean_table(spark, data_dir))


TABLE_SCAN_SQL = f"SELECT {', '.join(LANDED_COLUMNS)} FROM churn_raw"
