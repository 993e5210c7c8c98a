"""Cleaning landed customer records: canonical categories, completeness, first row per key.

Deduplication keeps the first record of a key in record order with
``min(struct(order..., columns...))`` grouped by the key. That aggregate is
computed partially on each map task before the shuffle, so a key that holds a
large share of all rows (a stuck exporter re-sending one customer) is reduced to
one row per task instead of landing whole in one reducer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow.schema import (
    AMOUNT_COLUMNS,
    CATEGORY_LEVELS,
    CLEAN_COLUMNS,
    CSV_COLUMNS,
    KEY,
    RECORD_ORDER,
)

# White-space characters trimmed from both ends of a category: space, tab, line
# feed, carriage return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def canonical_category(col: str, levels: list[str]) -> Column:
    """Trim white space, match ``levels`` ignoring case, and spell the match canonically.

    Any other value becomes NULL. One trim, one lower-casing and one map lookup
    per value.
    """
    key = F.lower(F.btrim(F.col(col), F.lit(WHITE_SPACE)))
    spelling = F.create_map(*[x for level in levels for x in (F.lit(level.lower()), F.lit(level))])
    return F.try_element_at(spelling, key)


def canonicalize_categories(df: DataFrame, levels: dict[str, list[str]] = CATEGORY_LEVELS) -> DataFrame:
    return df.withColumns({c: canonical_category(c, lv) for c, lv in levels.items()})


def is_complete(columns: list[str] = CSV_COLUMNS, amounts: list[str] = AMOUNT_COLUMNS) -> Column:
    """True when every column has a value and no amount is NaN (infinity is a value)."""
    conds = [F.col(c).isNotNull() for c in columns] + [~F.isnan(F.col(a)) for a in amounts if a in columns]
    return reduce(lambda a, b: a & b, conds)


def drop_missing(df: DataFrame, columns: list[str] = CSV_COLUMNS, amounts: list[str] = AMOUNT_COLUMNS) -> DataFrame:
    """Rows with a value in every column of ``columns``; NaN amounts count as missing."""
    return df.filter(is_complete(columns, amounts))


def first_per_key(df: DataFrame, keys: list[str] = KEY, order_by: list[str] = RECORD_ORDER) -> DataFrame:
    """The first row of each key in ``order_by`` order; NULL keys group together.

    Exact repeated rows collapse into one. Columns keep their names and order.
    """
    others = [c for c in df.columns if c not in keys and c not in order_by]
    first = df.groupBy(*keys).agg(F.min(F.struct(*order_by, *others)).alias("_first"))
    return first.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order_by + others]).select(*df.columns)


def drop_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Remove ``columns``; unlike ``DataFrame.drop`` an unknown name is an error."""
    unknown = [c for c in columns if c not in df.columns]
    if unknown:
        raise ValueError(f"cannot drop unknown columns {unknown}")
    return df.drop(*columns)


def clean_records(landed: DataFrame, keep_order: bool = True) -> DataFrame:
    """Canonical categories, complete rows only, then the first row per customer key.

    Returns the clean columns and, with ``keep_order``, the record-order columns of
    the kept row (``landed_at``, ``source_file``, ``line_no``) for later ordering.
    """
    rows = landed.select(*CSV_COLUMNS, *RECORD_ORDER)
    rows = drop_missing(canonicalize_categories(rows))
    first = first_per_key(drop_columns(rows, ["Surname"]))
    cols = CLEAN_COLUMNS + (RECORD_ORDER if keep_order else [])
    return first.select(*cols)


def clean_dedup_first(landed: DataFrame) -> DataFrame:
    """The alternative order: first row per key, then drop it if incomplete."""
    rows = canonicalize_categories(landed.select(*CSV_COLUMNS, *RECORD_ORDER))
    first = first_per_key(rows)
    return drop_missing(first).select(*CLEAN_COLUMNS)


def conflicting_duplicates(landed: DataFrame) -> DataFrame:
    """Keys landed with more than one distinct complete record, and what differs.

    Versions are distinct combinations of the non-key CSV columns. Exact repeats
    are folded by a first partial aggregate; differing columns are found by
    comparing each column's minimum and maximum over the versions.
    """
    compared = [c for c in CSV_COLUMNS if c not in KEY]
    rows = drop_missing(canonicalize_categories(landed.select(*CSV_COLUMNS)))
    versions = rows.groupBy(*KEY, *compared).agg(F.count("*").alias("_n"))
    changed = F.array_sort(
        F.filter(
            F.array(
                *[F.when(~F.min(c).eqNullSafe(F.max(c)), F.lit(c)) for c in compared]
            ),
            lambda x: x.isNotNull(),
        )
    )
    per_key = versions.groupBy(*KEY).agg(
        F.count("*").alias("versions"),
        F.sum("_n").alias("rows"),
        changed.alias("changed_columns"),
    )
    return per_key.filter(F.col("versions") >= 2).select(
        *KEY,
        F.col("versions").cast("bigint"),
        F.col("rows").cast("bigint"),
        "changed_columns",
    )


def merge_new_keys(existing: DataFrame, batch: DataFrame, keys: list[str] = KEY) -> DataFrame:
    """Rows of ``batch`` whose key ``existing`` does not hold yet (what a merge inserts)."""
    present = existing.select(*keys)
    return batch.join(present, on=keys, how="left_anti")
