"""Feature derivation: ratios, equal-frequency bins, rank bands and named indicators.

Steps that learn state (bin edges, category levels) are split into a fit, which
returns small plain values, and an apply, which inlines those values as
literals into one projection so Catalyst folds everything into a single
code-generated stage.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow.operators.ordering import exact_quantiles, rank_rows
from churnflow.sources.tables import normalize_zero


class RepeatedEdgesError(ValueError):
    """Equal-frequency bins are undefined when two bin edges coincide."""


def ratio(numerator: str, denominator: str) -> Column:
    """``numerator / denominator`` as a double; NULL (never an error or infinity) for 0."""
    return F.try_divide(F.col(numerator).cast("double"), F.col(denominator).cast("double"))


def inner_edges(column: str, edges: list[float]) -> list[float]:
    """All edges but the outer two; refuses edges that repeat."""
    for a, b in zip(edges, edges[1:]):
        if not b > a:
            raise RepeatedEdgesError(
                f"bin edges of {column} repeat ({a} then {b}); use rank bands for tied values"
            )
    return edges[1:-1]


def fit_quantile_edges(df: DataFrame, specs: list[tuple[str, int]]) -> dict[str, list[float]]:
    """Inner edges (quantiles i/k, i = 1..k-1) per column, exactly and in a distributed way.

    Raises :class:`RepeatedEdgesError` if any two edges of a column are equal
    (including the outer minimum and maximum).
    """
    columns = [c for c, _ in specs]
    all_probs = sorted({i / k for _, k in specs for i in range(0, k + 1)})
    q = exact_quantiles(df, columns, all_probs)
    edges: dict[str, list[float]] = {}
    for c, k in specs:
        if q[c] is None:
            raise RepeatedEdgesError(f"{c} has no values to fit bins on")
        by_prob = dict(zip(all_probs, q[c]))
        edges[c] = inner_edges(c, [by_prob[i / k] for i in range(0, k + 1)])
    return edges


def fit_approx_quantile_edges(
    df: DataFrame, specs: list[tuple[str, int]], accuracy: int = 10_000
) -> dict[str, list[float]]:
    """Inner edges from ``percentile_approx`` sketches: each edge is a value whose rank is
    within n/accuracy of the exact quantile's position. One aggregate, bounded memory."""
    aggs = [
        F.percentile_approx(F.col(c).cast("double"), [i / k for i in range(0, k + 1)], accuracy).alias(c)
        for c, k in specs
    ]
    row = df.agg(*aggs).first()
    edges = {}
    for c, _ in specs:
        full = list(row[c] or [])
        if not full:
            raise RepeatedEdgesError(f"{c} has no values to fit bins on")
        edges[c] = inner_edges(c, full)
    return edges


def right_closed_bin(col: str, inner_edges: list[float]) -> Column:
    """Bin 1 + number of inner edges strictly below the value; NULL stays NULL."""
    x = F.col(col)
    terms = [F.when(x > F.lit(e), 1).otherwise(0) for e in inner_edges]
    total = F.lit(1)
    for t in terms:
        total = total + t
    return F.when(x.isNull() | F.isnan(x.cast("double")), F.lit(None)).otherwise(total).cast("int")


def rank_band(rank: Column, n: Column | int, bands: int) -> Column:
    """Equal-size bands over ranks 1..n: max(1, ((r-1)·k + n-2) div (n-1)), 1 when n = 1."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    band = F.greatest(
        F.lit(1).cast("long"),
        F.floor(((rank - 1) * bands + n_col - 2) / (n_col - 1)).cast("long"),
    )
    return F.when(n_col <= 1, F.lit(1)).otherwise(band).cast("int")


def rank_first(
    df: DataFrame, value: str, tie_break: list[str], name: str = "rank", size: str | None = None
) -> DataFrame:
    """1..n by ascending ``value`` (-0.0 equal to 0.0), ties by ``tie_break`` columns.

    Computed with a range shuffle and per-partition offsets, never a one-task window.
    ``size`` names a further column for n.
    """
    keyed = df.withColumn("_value", normalize_zero(value))
    return rank_rows(keyed, ["_value", *tie_break], name=name, size=size).drop("_value")


def one_hot_columns(levels: dict[str, list[str]]) -> dict[str, Column]:
    """``<column>_<value>`` indicators, sorted by value; NULL and unseen values give false."""
    out = {}
    seen = set()
    for c, values in levels.items():
        for v in sorted(values):
            name = f"{c}_{v}"
            if name.lower() in seen:
                raise ValueError(f"indicator name {name} collides with another when case is ignored")
            seen.add(name.lower())
            out[name] = F.coalesce(F.col(c).cast("string") == F.lit(v), F.lit(False))
    return out


@dataclass
class FeatureSpec:
    """Fitted feature state: bin edges, rank-band count and category levels."""

    edges: dict[str, list[float]] = field(default_factory=dict)
    bin_columns: dict[str, str] = field(default_factory=dict)
    levels: dict[str, list[str]] = field(default_factory=dict)
    balance_bands: int = 5

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "FeatureSpec":
        return cls(**json.loads(text))


def apply_bins(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add the fitted equal-frequency bins; values outside the fitted range go to the end bins."""
    return df.withColumns({out: right_closed_bin(src, spec.edges[src]) for src, out in spec.bin_columns.items()})
