"""Jobs that profile the landed records and the clean customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnflow.operators import profiling as prof
from churnflow.plans.customers import CLEAN_CUSTOMERS_SQL, clean_table, landed_records
from churnflow.schema import ATTRIBUTES, CHARTED_ATTRIBUTES, CSV_COLUMNS, LABEL
from churnflow.session import materialize

PROFILED = ATTRIBUTES + [LABEL]


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(clean_table(spark, data_dir))


def profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CSV column of the landed records: type, present, missing, distinct, range, mean, spread."""
    return prof.profile(landed_records(spark, data_dir).select(*CSV_COLUMNS), CSV_COLUMNS)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched distinct counts per landed CSV column, exact for small columns."""
    return prof.approx_distinct_counts(landed_records(spark, data_dir).select(*CSV_COLUMNS), CSV_COLUMNS)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct values of each attribute and the label of the clean table."""
    return prof.distinct_counts(clean_table(spark, data_dir), PROFILED)


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target, categorical or numeric role of each clean column."""
    return prof.column_roles(clean_table(spark, data_dir), PROFILED, LABEL)


def five_number_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, quartiles and maximum of each numeric clean column."""
    clean = _clean(spark, data_dir)
    return prof.five_number_summary(clean, prof.numeric_columns(clean, PROFILED, LABEL))


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot whiskers and outlier counts of each numeric clean column."""
    clean = _clean(spark, data_dir)
    return prof.box_outliers(clean, prof.numeric_columns(clean, PROFILED, LABEL))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """20 equal-width bins per numeric clean column."""
    clean = _clean(spark, data_dir)
    return prof.histogram(clean, prof.numeric_columns(clean, PROFILED, LABEL))


def category_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean customers by charted attribute value and label."""
    return prof.category_label_counts(clean_table(spark, data_dir), CHARTED_ATTRIBUTES, LABEL)


def label_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed churn rate per charted attribute value."""
    return prof.label_rate_by_category(clean_table(spark, data_dir), CHARTED_ATTRIBUTES, LABEL)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and share per label value."""
    return prof.class_balance(clean_table(spark, data_dir), LABEL)


# Oracle SQL (DuckDB dialect).
_TYPES = {
    "RowNumber": "bigint", "CustomerId": "bigint", "Surname": "string", "CreditScore": "int",
    "Geography": "string", "Gender": "string", "Age": "int", "Tenure": "int", "Balance": "double",
    "NumOfProducts": "int", "HasCrCard": "int", "IsActiveMember": "int", "EstimatedSalary": "double",
    "Exited": "int",
}


def _present(c: str) -> str:
    return f"CASE WHEN NOT isnan({c}) THEN {c} END" if _TYPES[c] == "double" else c


def _profile_row(c: str) -> str:
    v = _present(c)
    num = _TYPES[c] != "string"
    stats = (
        f"CAST(min({v}) AS DOUBLE), CAST(max({v}) AS DOUBLE), avg({v}), stddev_samp({v})"
        if num
        else "NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE"
    )
    dv = f"CASE WHEN {v} = 0 THEN 0.0 ELSE {v} END" if _TYPES[c] == "double" else v
    return (
        f"SELECT '{c}' AS column, '{_TYPES[c]}' AS type, CAST(count({v}) AS BIGINT) AS present, "
        f"CAST(count(*) - count({v}) AS BIGINT) AS missing, CAST(count(DISTINCT {dv}) AS BIGINT) AS distinct, "
        f"{stats} FROM churn_raw"
    )


PROFILE_SQL = "\nUNION ALL\n".join(_profile_row(c) for c in CSV_COLUMNS)

APPROX_DISTINCT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, CAST(count(DISTINCT "
    + (f"CASE WHEN {_present(c)} = 0 THEN 0.0 ELSE {_present(c)} END" if _TYPES[c] == "double" else c)
    + ") AS DOUBLE) AS estimate FROM churn_raw"
    for c in CSV_COLUMNS
)

DISTINCT_COUNTS_SQL = f"WITH clean AS ({CLEAN_CUSTOMERS_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct FROM clean" for c in PROFILED
)

COLUMN_ROLES_SQL = f"""
WITH d AS ({DISTINCT_COUNTS_SQL})
SELECT d."column",
       CASE WHEN d."column" = 'Exited' THEN 'target'
            WHEN d."column" IN ('Geography', 'Gender') THEN 'categorical'
            WHEN d."distinct" <= 5 THEN 'categorical' ELSE 'numeric' END AS role,
       d."distinct"
FROM d"""

_NUMERIC = ["CreditScore", "Age", "Tenure", "Balance", "EstimatedSalary"]

FIVE_NUMBER_SUMMARY_SQL = f"WITH clean AS ({CLEAN_CUSTOMERS_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q1, "
    f"quantile_cont({c}, 0.5) AS median, quantile_cont({c}, 0.75) AS q3, CAST(max({c}) AS DOUBLE) AS max FROM clean"
    for c in _NUMERIC
)

BOX_OUTLIERS_SQL = f"""
WITH clean AS ({CLEAN_CUSTOMERS_SQL}),
long AS ({" UNION ALL ".join(f"SELECT '{c}' AS col, CAST({c} AS DOUBLE) AS x FROM clean" for c in _NUMERIC)}),
q AS (SELECT col, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM long GROUP BY col),
f AS (SELECT col, q1, q3, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.col AS "column", any_value(q1) AS q1, any_value(q3) AS q3,
       min(CASE WHEN x >= lo THEN x END) AS lower_whisker, max(CASE WHEN x <= hi THEN x END) AS upper_whisker,
       CAST(count(*) FILTER (WHERE x < lo) AS BIGINT) AS below, CAST(count(*) FILTER (WHERE x > hi) AS BIGINT) AS above
FROM long JOIN f USING (col) GROUP BY f.col"""

HISTOGRAM_SQL = f"""
WITH clean AS ({CLEAN_CUSTOMERS_SQL}),
long AS ({" UNION ALL ".join(f"SELECT '{c}' AS col, CAST({c} AS DOUBLE) AS x FROM clean" for c in _NUMERIC)}),
r AS (SELECT col, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM long GROUP BY col),
w AS (SELECT col, lo, (hi - lo) / 20 AS w FROM r),
b AS (SELECT col, least(20, CAST(floor((x - lo) / w) AS INTEGER) + 1) AS bin FROM long JOIN w USING (col)),
c AS (SELECT col, bin, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT col, lo, w, unnest(range(1, 21)) AS bin FROM w)
SELECT g.col AS "column", CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper,
       CAST(coalesce(n, 0) AS BIGINT) AS count
FROM g LEFT JOIN c ON g.col = c.col AND g.bin = c.bin"""

_LONG_ATTRS = " UNION ALL ".join(
    f"SELECT '{a}' AS attribute, CAST({a} AS VARCHAR) AS value, Exited FROM clean" for a in CHARTED_ATTRIBUTES
)

CATEGORY_LABEL_COUNTS_SQL = f"""
WITH clean AS ({CLEAN_CUSTOMERS_SQL}), long AS ({_LONG_ATTRS})
SELECT attribute, value, Exited, CAST(count(*) AS BIGINT) AS customers FROM long GROUP BY ALL"""

LABEL_RATE_BY_CATEGORY_SQL = f"""
WITH clean AS ({CLEAN_CUSTOMERS_SQL}), long AS ({_LONG_ATTRS})
SELECT attribute, value, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE Exited = 1) AS BIGINT) AS churned,
       count(*) FILTER (WHERE Exited = 1) / count(*) AS rate
FROM long GROUP BY ALL"""

CLASS_BALANCE_SQL = f"""
WITH clean AS ({CLEAN_CUSTOMERS_SQL})
SELECT Exited, CAST(count(*) AS BIGINT) AS customers, count(*) / sum(count(*)) OVER () AS share
FROM clean GROUP BY Exited"""
