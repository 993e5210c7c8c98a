"""Exact nearest neighbours, searched region by region.

Points are dealt into regions by a tree of cuts, and those of a region into cells of at
most ``PER_CELL``. One task searches a region: each point takes a radius from its own cell
and is then compared, in blocks with NumPy, with the cells that this radius touches. Only
points whose neighbours may lie beyond the walls of their region are looked up in others.
The number of points that each one is compared with stays the same however many there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnflow.session import checkpointed

PER_CELL = 256
PER_REGION = 2_048  # points of a region, until there are MOST_REGIONS
MOST_REGIONS = 1_024
DRAWN = 64  # points of a region that its cuts are taken from; they decide who searches, not what is found
AT_ONCE = 4_096  # queries that are compared with a region together
SLACK = 1 + 1e-9  # rounding may make a distance to a wall a little too long


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A row of features for each point."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row of ``a`` to every row of ``b``, squares added in feature order."""
    total = np.zeros((len(a), len(b)))
    for i in range(a.shape[1]):
        gap = a[:, i, None] - b[None, :, i]
        gap *= gap
        total += gap
    return np.sqrt(total, out=total)


def _to_boxes(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Distance of every point to every box, 0 inside."""
    total = np.zeros((len(points), len(low)))
    for i in range(points.shape[1]):
        x = points[:, i, None]
        gap = np.maximum(low[None, :, i] - x, x - high[None, :, i])
        np.maximum(gap, 0.0, out=gap)
        gap *= gap
        total += gap
    return np.sqrt(total, out=total)


def cut_space(drawn: np.ndarray, dims: int, most: int) -> tuple[list[tuple], list[np.ndarray]]:
    """Cut space where it is widest until no region holds more than ``most`` of the drawn points.

    Returns the tree as (feature, cut, left, right, region) per node, and the regions of
    every level of it as an array of their lower and upper corners.
    """
    nodes, level = [None], [(0, drawn, np.array([[-np.inf] * dims, [np.inf] * dims]))]
    levels, done = [], []
    while level:
        levels.append(np.array(done + [box for _, _, box in level]))
        below = []
        for node, points, box in level:
            widths = np.ptp(points, axis=0) if len(points) > most else np.zeros(dims)
            feature = int(np.argmax(widths))
            if not widths[feature] > 0:
                nodes[node] = (0, np.inf, node, node, len(done))
                done.append(box)
                continue
            at = np.sort(points[:, feature])
            cut = at[(len(at) - 1) // 2]
            if cut == at[-1]:  # the greatest value would part nothing
                cut = at[np.searchsorted(at, cut) - 1]
            nodes[node] = (feature, cut, len(nodes), len(nodes) + 1, -1)
            left, right = box.copy(), box.copy()
            left[1, feature] = right[0, feature] = cut
            here = points[:, feature] <= cut
            below += [(len(nodes), points[here], left), (len(nodes) + 1, points[~here], right)]
            nodes += [None, None]
        level = below
    return nodes, [*levels[:-1], np.array(done)]


def _regions(tree: list[tuple], depth: int):
    """Adds the region of each point."""

    def walk(batches):
        features, cuts, left, right, regions = (np.array(c) for c in zip(*tree))
        for batch in batches:
            points = _matrix(pa.chunked_array([batch["features"]])) if len(batch) else np.zeros((0, 1))
            rows, node = np.arange(len(points)), np.zeros(len(points), np.int64)
            for _ in range(depth if len(points) else 0):
                node = np.where(points[rows, features[node]] <= cuts[node], left[node], right[node])
            yield batch.append_column("region", pa.array(regions[node], pa.int32()))

    return walk


def _deal_cells(region: pa.Table) -> pa.Table:
    """Halve the points of a region, where they lie widest apart, until each part fits a cell."""
    points, cells = _matrix(region["features"]), np.zeros(region.num_rows, np.int32)
    parts, done = [np.arange(len(points))], 0
    while parts:
        part = parts.pop()
        if len(part) <= PER_CELL:
            cells[part] = done
            done += 1
            continue
        at = points[part, np.argmax(np.ptp(points[part], axis=0))]
        order = np.argpartition(at, len(part) // 2)
        parts += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
    numbers = region["region"].to_numpy().astype(np.int64) << 32 | cells
    return region.append_column("cell", pa.array(numbers))


def partition_space(points: DataFrame, dims: int, k: int) -> tuple[DataFrame, list[np.ndarray]]:
    """Deal points into regions and cells; returns them and the regions of every level of cuts.

    Adds ``region`` and ``cell``. Regions hold many more than k points wherever they can.
    """
    n = points.count()
    regions = min(MOST_REGIONS, -(-n // max(PER_REGION, 16 * k)))
    share = F.pmod(F.xxhash64("features"), F.lit(1 << 20)) < int(min(1.0, regions * DRAWN / max(n, 1)) * (1 << 20))
    drawn = [r[0] for r in points.where(share).select("features").collect()]
    tree, levels = cut_space(np.array(drawn).reshape(-1, dims), dims, max(1, -(-len(drawn) // regions)))
    fields = [*points.schema, T.StructField("region", T.IntegerType())]
    dealt = points.mapInArrow(_regions(tree, len(levels)), T.StructType(fields))
    cells = dealt.groupBy("region").applyInArrow(_deal_cells, T.StructType([*fields, T.StructField("cell", T.LongType())]))
    return checkpointed(cells), levels


class RegionPoints:
    """The points of one region, by cell."""

    def __init__(self, region: pa.Table, keys: list[str]):
        # In the order of their keys, which settles ties.
        self.table = region.sort_by([(c, "ascending") for c in keys]).combine_chunks()
        self.points = _matrix(self.table["features"])
        cells = self.table["cell"].to_numpy()
        order = np.argsort(cells, kind="stable")
        self.cells = np.split(order, np.flatnonzero(np.diff(cells[order])) + 1)
        self.low = np.array([self.points[c].min(axis=0) for c in self.cells])
        self.high = np.array([self.points[c].max(axis=0) for c in self.cells])

    def reach(self, k: int) -> np.ndarray:
        """Per point, the distance of the k-th other one in its cell."""
        found = np.full(len(self.points), np.inf)
        for cell in self.cells:
            if len(cell) > k:
                found[cell] = np.partition(_distances(self.points[cell], self.points[cell]), k, axis=1)[:, k]
        return found

    def nearest(self, queries: np.ndarray, within: np.ndarray, k: int, own: bool) -> tuple[np.ndarray, ...]:
        """Query, point and distance of the k nearest points that lie ``within`` reach of each query.

        With ``own``, the queries are the points themselves and leave themselves out.
        """
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for at in range(0, len(queries), AT_ONCE):
            some = slice(at, at + AT_ONCE)
            touched, close = _to_boxes(queries[some], self.low, self.high) <= within[some, None] * SLACK, []
            for c, cell in enumerate(self.cells):
                asking = np.flatnonzero(touched[:, c]) + at
                far = _distances(queries[asking], self.points[cell])
                row, place = np.nonzero(far <= within[asking, None])
                close.append((asking[row], cell[place], far[row, place]))
            query, point, far = (np.concatenate(c) for c in zip(*close))
            order = np.lexsort((point, far, query))
            if own:
                order = order[query[order] != point[order]]
            query = query[order]
            first = np.arange(len(query)) - np.searchsorted(query, query) < k
            found.append((query[first], point[order][first], far[order][first]))
        return tuple(np.concatenate(c) for c in zip(*found))


def _search_region(keys: list[str], k: int, boxes: np.ndarray, share: float):
    """The k nearest points of the same region, and the other regions that may hold nearer ones."""

    def search(region: pa.Table) -> pa.Table:
        here = RegionPoints(region, keys)
        query, point, far = here.nearest(here.points, here.reach(k), k, own=True)
        counts = np.bincount(query, minlength=len(here.points))
        ends = np.cumsum(counts)
        within = np.full(len(here.points), np.inf)
        full = counts == k
        within[full] = far[ends[full] - 1]
        # Without k others here, all regions are searched.
        radius = np.where(full, within * share, within) * SLACK
        number = region["region"][0].as_py()
        low, high = boxes[number]
        inside = (np.minimum(here.points - low, high - here.points).min(axis=1) > radius) | (len(boxes) == 1)
        near = np.flatnonzero(~inside)
        rows, others = np.nonzero(_to_boxes(here.points[near], boxes[:, 0], boxes[:, 1]) <= radius[near, None])
        rows, others = rows[others != number], others[others != number]
        beyond = np.zeros(len(here.points), np.int64)
        beyond[near] = np.bincount(rows, minlength=len(near))
        lists = lambda sizes, values: pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), values)
        asked = pa.array(np.arange(len(beyond)), mask=beyond == 0)  # only they need their features again
        columns = {c: here.table[c] for c in keys} | {"features": here.table["features"].take(asked)}
        columns |= {f"neighbour_{c}": lists(counts, here.table[c].combine_chunks().take(pa.array(point))) for c in keys}
        columns |= {"distance": lists(counts, pa.array(far)), "within": pa.array(within)}
        return pa.table(columns | {"beyond": lists(beyond, pa.array(others, pa.int32()))})

    return search


def _search_beyond(keys: list[str], k: int):
    """The k nearest points of a region for queries from others."""

    def search(queries: pa.Table, region: pa.Table) -> pa.Table:
        if not queries.num_rows:  # so no rows follow from this region's first ones
            return pa.table({c: region[c][:0] for c in keys} | {f"neighbour_{c}": region[c][:0] for c in keys} | {"distance": pa.array([], pa.float64())})
        here = RegionPoints(region, keys)
        query, point, far = here.nearest(_matrix(queries["features"]), queries["within"].to_numpy(), k, own=False)
        columns = {c: queries[c].take(pa.array(query)) for c in keys}
        columns |= {f"neighbour_{c}": here.table[c].take(pa.array(point)) for c in keys}
        return pa.table(columns | {"distance": pa.array(far)})

    return search


def _first_members(pts: DataFrame, keys: list[str], limit: int, salts: int = 16) -> DataFrame:
    """The ``limit`` smallest keys of each distinct feature vector, as ``_rank`` 1..limit.

    Two rounds of a top-``limit`` window: first within (vector, salt), then within
    the vector over at most ``limit * salts`` survivors, so a vector repeated by a
    large share of the rows is never ranked whole in one task.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in keys]), F.lit(salts))
    salted = pts.withColumn("_salt", salt)
    w1 = Window.partitionBy("features", "_salt").orderBy(*keys)
    first = salted.withColumn("_r1", F.row_number().over(w1)).filter(F.col("_r1") <= limit)
    w2 = Window.partitionBy("features").orderBy(*keys)
    return first.withColumn("_rank", F.row_number().over(w2)).filter(F.col("_rank") <= limit).drop("_salt", "_r1")


def nearest_neighbours(points: DataFrame, keys: list[str], k: int = 5, exact: bool = True) -> DataFrame:
    """The k nearest other points of every point (Euclidean), ties to the smaller key.

    ``points`` has ``keys`` and ``features`` (array<double>, no NULLs). Returns
    (keys..., neighbour_rank, neighbour_<key>..., distance). Without ``exact``, other
    regions are searched only where they lie within half the radius: distances are true, but
    a few neighbours may be missed for farther ones. Fails when there are k or fewer points.
    """
    if points.count() <= k:
        raise ValueError(f"need more than {k} points for {k} neighbours")
    dims = len(points.select("features").first()[0])
    pts = points.select(*keys, "features")
    names = [f"neighbour_{c}" for c in keys]

    # Of a vector that many rows share, only the k + 1 smallest keys can be anyone's neighbours.
    coded = pts.withColumn("_code", F.xxhash64("features"))
    shared = checkpointed(coded.groupBy("_code").count().where(F.col("count") > k + 1).select("_code"))
    repeated = not shared.isEmpty()
    if repeated:
        copies = coded.join(shared, "_code", "left_semi").drop("_code")
        first = checkpointed(_first_members(copies, keys, k + 1))
        pts = coded.join(shared, "_code", "left_anti").drop("_code").unionByName(first.drop("_rank"))

    dealt, levels = partition_space(pts, dims, k)
    own = [pts.schema[c] for c in keys]
    lists = [T.StructField(name, T.ArrayType(f.dataType)) for name, f in zip(names, own)]
    types = T.StructType([*own, T.StructField("features", pts.schema["features"].dataType), *lists])
    types = types.add("distance", T.ArrayType(T.DoubleType())).add("within", "double").add("beyond", T.ArrayType(T.IntegerType()))
    search = _search_region(keys, k, levels[-1], 1.0 if exact else 0.5)
    found = checkpointed(dealt.groupBy("region").applyInArrow(search, types))

    near = F.posexplode(F.arrays_zip(*names, "distance")).alias("at", "o")
    pairs = found.select(*keys, (F.size("beyond") > 0).alias("open"), near).select(
        *keys, "open", (F.col("at") + 1).cast("int").alias("neighbour_rank"), *[F.col(f"o.{c}").alias(c) for c in (*names, "distance")]
    )
    direct = pairs.where("not open").drop("open")

    # Renamed, since both sides stem from the same table.
    asked = found.select(*keys, "features", "within", F.explode("beyond").alias("region"))
    others = dealt.select(*[F.col(c).alias(c) for c in dealt.columns])
    types = T.StructType([*own, *[T.StructField(name, f.dataType) for name, f in zip(names, own)]]).add("distance", "double")
    farther = asked.groupBy("region").cogroup(others.groupBy("region")).applyInArrow(_search_beyond(keys, k), types)
    order = Window.partitionBy(*keys).orderBy("distance", *names)
    merged = pairs.where("open").drop("open", "neighbour_rank").unionByName(farther)
    merged = merged.withColumn("neighbour_rank", F.row_number().over(order).cast("int")).where(F.col("neighbour_rank") <= k)
    direct = direct.unionByName(merged)
    if not repeated:
        return direct

    # The other rows of such a vector share its k smallest keys as neighbours, all at distance 0.
    nearest = first.where(F.col("_rank") <= k).groupBy("features").agg(F.array_sort(F.collect_list(F.struct(*keys))).alias("nearest"))
    further = copies.join(first.select(*keys), keys, "left_anti").join(nearest, "features")
    return direct.unionByName(
        further.select(*keys, F.posexplode("nearest").alias("at", "o")).select(
            *keys,
            (F.col("at") + 1).cast("int").alias("neighbour_rank"),
            *[F.col(f"o.{c}").alias(f"neighbour_{c}") for c in keys],
            F.lit(0.0).alias("distance"),
        )
    )
