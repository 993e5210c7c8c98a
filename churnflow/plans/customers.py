"""Jobs that build and inspect the clean customer table from the landed records.

Each job takes the session and the folder holding the source tables; jobs that
store results write them to a fresh run folder of the session's workspace.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnflow.operators import cleaning, profiling
from churnflow.schema import (
    ATTRIBUTES,
    CLEAN_COLUMNS,
    CSV_COLUMNS,
    KEY,
    LABEL,
    LANDED_COLUMNS,
    RECORD_ORDER,
)
from churnflow.sources.tables import Workspace, read_source

DEFAULT_MERGE_CUT = datetime(2026, 7, 1, tzinfo=timezone.utc)


def landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed records table (one row per landed CSV data line)."""
    return read_source(spark, data_dir, "churn_raw", LANDED_COLUMNS)


def clean_with_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean customers plus the record order of the landed row each was kept from."""
    return cleaning.clean_records(landed_records(spark, data_dir), keep_order=True)


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean customers (lazy, not stored)."""
    return cleaning.clean_records(landed_records(spark, data_dir), keep_order=False)


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean customer table and store it, replacing it whole.

    Categories are canonicalized, incomplete rows dropped, and the first row in
    record order kept per (RowNumber, CustomerId); the surname is removed.
    """
    ws = Workspace.for_sources(spark, data_dir)
    return ws.replace("clean_customers", clean_table(spark, data_dir))


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records with a value in every CSV column (NaN amounts count as missing)."""
    return cleaning.drop_missing(landed_records(spark, data_dir))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first landed record of each (RowNumber, CustomerId), whatever its missing values."""
    return cleaning.first_per_key(landed_records(spark, data_dir))


def clean_dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate first, then drop incomplete rows: a key whose first record is incomplete disappears."""
    return cleaning.clean_dedup_first(landed_records(spark, data_dir))


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys landed with several distinct complete records, and which attributes differ."""
    return cleaning.conflicting_duplicates(landed_records(spark, data_dir))


def merge_clean_batch(ws: Workspace, table: str, batch: DataFrame) -> None:
    """Insert the batch's clean rows whose key the stored table lacks; existing rows stay.

    Only new files are appended (the committer publishes them at job end), so
    existing rows are never rewritten and merging the same batch again inserts
    nothing.
    """
    if not ws.has_table(table):
        ws.replace(table, batch.limit(0))
    existing = ws.read(table)
    inserts = cleaning.merge_new_keys(existing, batch.select(*existing.columns))
    ws.append(table, inserts)


def merge_new_customers(spark: SparkSession, data_dir: str, cut: datetime = DEFAULT_MERGE_CUT) -> DataFrame:
    """Update the stored clean table with records landed at or after ``cut``.

    The table is first built from records landed before ``cut``; the later batch is
    cleaned the same way and merged in.
    """
    ws = Workspace.for_sources(spark, data_dir)
    landed = landed_records(spark, data_dir)
    cut_lit = F.lit(cut).cast("timestamp")
    before = cleaning.clean_records(landed.filter(F.col("landed_at") < cut_lit), keep_order=False)
    ws.replace("clean_customers", before)
    batch = cleaning.clean_records(landed.filter(F.col("landed_at") >= cut_lit), keep_order=False)
    merge_clean_batch(ws, "clean_customers", batch)
    return ws.read("clean_customers").select(*CLEAN_COLUMNS)


def drop_columns(spark: SparkSession, data_dir: str, columns: tuple[str, ...] = ("RowNumber", "CustomerId", "Surname")) -> DataFrame:
    """Clean records, one per customer, without some of their CSV columns."""
    complete = cleaning.drop_missing(cleaning.canonicalize_categories(landed_records(spark, data_dir)))
    return cleaning.drop_columns(cleaning.first_per_key(complete).select(*CSV_COLUMNS), list(columns))


def select_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifiers and the columns that column roles label numeric, in table order."""
    clean = clean_table(spark, data_dir).persist()
    numeric = profiling.numeric_columns(clean, ATTRIBUTES + [LABEL], LABEL)
    return clean.select(*KEY, *numeric)


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` clean customers in landing order, with their position.

    ``orderBy().limit()`` is planned as a top-k (TakeOrderedAndProject); the
    numbering window sees only those ``n`` rows.
    """
    top = clean_with_order(spark, data_dir).orderBy(*RECORD_ORDER, *KEY).limit(n)
    pos = F.row_number().over(Window.orderBy(*RECORD_ORDER, *KEY))
    return top.select(pos.cast("int").alias("position"), *CLEAN_COLUMNS)


# Oracle SQL over the source tables (DuckDB dialect), one statement per job.
_CANON = """
  CASE lower(regexp_replace(Geography, '^\\s+|\\s+$', '', 'g'))
    WHEN 'france' THEN 'France' WHEN 'germany' THEN 'Germany' WHEN 'spain' THEN 'Spain' END AS Geography,
  CASE lower(regexp_replace(Gender, '^\\s+|\\s+$', '', 'g'))
    WHEN 'female' THEN 'Female' WHEN 'male' THEN 'Male' END AS Gender"""

# Ties in record order are resolved by the remaining columns, NULL first, as the jobs do.
_TIE_CLEAN = ", ".join(f"{c} NULLS FIRST" for c in ATTRIBUTES + [LABEL])
_TIE_ALL = ", ".join(f"{c} NULLS FIRST" for c in ["Surname"] + ATTRIBUTES + [LABEL])
_ORDER_CLEAN = f"landed_at, source_file, line_no, {_TIE_CLEAN}"
_ORDER_ALL = f"landed_at, source_file, line_no, {_TIE_ALL}"

_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in CSV_COLUMNS) + " AND NOT isnan(Balance) AND NOT isnan(EstimatedSalary)"

CANONICAL_RECORDS_SQL = f"""
SELECT RowNumber, CustomerId, Surname, CreditScore, {_CANON}, Age, Tenure, Balance, NumOfProducts,
       HasCrCard, IsActiveMember, EstimatedSalary, Exited, source_file, line_no, extracted_at, landed_at
FROM churn_raw"""

CLEAN_CUSTOMERS_SQL = f"""
WITH c AS ({CANONICAL_RECORDS_SQL}),
ok AS (SELECT * FROM c WHERE {_COMPLETE}),
r AS (SELECT *, row_number() OVER (PARTITION BY RowNumber, CustomerId ORDER BY {_ORDER_CLEAN}) AS rn FROM ok)
SELECT {", ".join(CLEAN_COLUMNS)} FROM r WHERE rn = 1"""

CLEAN_WITH_ORDER_SQL = f"""
WITH c AS ({CANONICAL_RECORDS_SQL}),
ok AS (SELECT * FROM c WHERE {_COMPLETE}),
r AS (SELECT *, row_number() OVER (PARTITION BY RowNumber, CustomerId ORDER BY {_ORDER_CLEAN}) AS rn FROM ok)
SELECT {", ".join(CLEAN_COLUMNS)}, landed_at, source_file, line_no FROM r WHERE rn = 1"""

DROP_MISSING_SQL = f"SELECT * FROM churn_raw WHERE {_COMPLETE}"

DEDUP_KEEP_FIRST_SQL = f"""
SELECT {", ".join(LANDED_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY RowNumber, CustomerId
                               ORDER BY {_ORDER_ALL}, extracted_at) AS rn FROM churn_raw)
WHERE rn = 1"""

CLEAN_DEDUP_FIRST_SQL = f"""
WITH c AS ({CANONICAL_RECORDS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY RowNumber, CustomerId ORDER BY {_ORDER_ALL}) AS rn FROM c)
SELECT {", ".join(CLEAN_COLUMNS)} FROM r WHERE rn = 1 AND {_COMPLETE}"""

_COMPARED = [c for c in CSV_COLUMNS if c not in KEY]

CONFLICTING_DUPLICATES_SQL = f"""
WITH c AS ({CANONICAL_RECORDS_SQL}),
ok AS (SELECT * FROM c WHERE {_COMPLETE}),
v AS (SELECT RowNumber, CustomerId, {", ".join(_COMPARED)}, count(*) AS n FROM ok GROUP BY ALL)
SELECT RowNumber, CustomerId, CAST(count(*) AS BIGINT) AS versions, CAST(sum(n) AS BIGINT) AS rows,
       list_sort(list_filter([{", ".join(f"CASE WHEN min({c}) <> max({c}) THEN '{c}' END" for c in _COMPARED)}],
                             lambda x: x IS NOT NULL)) AS changed_columns
FROM v GROUP BY RowNumber, CustomerId HAVING count(*) >= 2"""

SELECT_NUMERIC_SQL = f"""
WITH clean AS ({CLEAN_CUSTOMERS_SQL})
SELECT RowNumber, CustomerId, CreditScore, Age, Tenure, Balance, EstimatedSalary FROM clean"""

PREVIEW_SQL = f"""
WITH c AS ({CANONICAL_RECORDS_SQL}),
ok AS (SELECT * FROM c WHERE {_COMPLETE}),
r AS (SELECT *, row_number() OVER (PARTITION BY RowNumber, CustomerId ORDER BY {_ORDER_CLEAN}) AS rn FROM ok),
k AS (SELECT * FROM r WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY landed_at, source_file, line_no, RowNumber, CustomerId) AS INTEGER) AS position,
       {", ".join(CLEAN_COLUMNS)}
FROM k ORDER BY landed_at, source_file, line_no, RowNumber, CustomerId LIMIT 5"""
