"""Reading source tables and storing result tables.

Source tables are Parquet files or folders named ``<name>.parquet`` under a data
folder. Results go to a :class:`Workspace`: a folder of tables and saved models
under the session's shared workspace root.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.session import WORKSPACE_CONF, workspace_root


def read_source(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one source table; selecting ``columns`` lets the scan prune the rest."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a stored table by path."""
    return spark.read.format(fmt).load(path)


def read_csv(spark: SparkSession, path: str, schema=None, cache: bool = False) -> DataFrame:
    """Read CSV files with a header.

    A declared ``schema`` saves the extra inference pass over the files; without
    one, types are inferred. ``cache`` keeps the rows for repeated use.
    """
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    return df.persist() if cache else df


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Replace a whole table.

    Callers must not overwrite a table the same plan reads; see
    :meth:`Workspace.replace`, which guards against that.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def _slug(text: str) -> str:
    return re.sub(r"[^A-Za-z0-9]+", "_", text).strip("_")[-60:] or "data"


def source_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Short fingerprint of a data folder: path, size and time of every file below it.

    Files are listed by Spark's own file system, so shared storage counts like a local
    folder.
    """
    path, fs = _located(spark, data_dir)
    found, files = [], fs.listFiles(path, True)
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}")
    return hashlib.sha1("\n".join([str(fs.makeQualified(path)), *sorted(found)]).encode()).hexdigest()[:12]


def _located(spark: SparkSession, path: str):
    """A path and the file system that holds it."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system Spark finds it."""
    where, fs = _located(spark, path)
    return bool(fs.exists(where))


class Workspace:
    """Folder of stored tables and saved models.

    ``tables/<name>`` holds tables that only grow or are rewritten by partition. A table
    that is replaced whole has a folder ``versions/<name>/<version>`` for each replacement;
    the last name in ``current/<name>`` tells which one counts. ``models/<name>/<version>``
    holds saved models and ``cache/`` deterministic artifacts that later runs over the same
    sources may reuse.
    """

    KEPT_VERSIONS = 5

    def __init__(self, spark: SparkSession, root: str, cache_root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.cache_root = (cache_root or self.root + "/cache").rstrip("/")
        self.written: dict[str, list[tuple[str, str]]] = {}  # versions and pointers made by this object

    @classmethod
    def for_sources(cls, spark: SparkSession, data_dir: str, run: str | None = None) -> "Workspace":
        """Where jobs over the tables in ``data_dir`` keep theirs.

        With the setting ``churnflow.workspace``, that folder: its tables last from job to
        job. Otherwise, or with a ``run`` name, a run folder of its own. The model cache
        is shared by runs over the same source files.
        """
        base = f"{workspace_root(spark)}/{_slug(data_dir)}_{source_fingerprint(spark, data_dir)}"
        if run is None and spark.conf.get(WORKSPACE_CONF, None):
            return cls(spark, workspace_root(spark), cache_root=f"{base}/cache")
        run_id = run or uuid.uuid4().hex[:12]
        return cls(spark, f"{base}/runs/{run_id}", cache_root=f"{base}/cache")

    def table_path(self, name: str) -> str:
        """Folder that holds the table's rows now."""
        if pointers := self._pointers(name):
            return f"{self.root}/versions/{name}/{pointers[-1].split('_', 1)[1]}"
        return f"{self.root}/tables/{name}"

    def _pointers(self, name: str) -> list[str]:
        where, fs = _located(self.spark, f"{self.root}/current/{name}")
        return sorted(f.getPath().getName() for f in fs.listStatus(where)) if fs.exists(where) else []

    def model_path(self, name: str, version: int | str) -> str:
        return f"{self.root}/models/{name}/{version}"

    def cache_path(self, *parts: str) -> str:
        return "/".join([self.cache_root, *parts])

    def exists(self, path: str) -> bool:
        return path_exists(self.spark, path)

    def has_table(self, name: str) -> bool:
        return self.exists(self.table_path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.table_path(name))

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Overwrite table ``name`` with ``df`` and return the stored rows.

        Refuses when the plan of ``df`` reads the table it would replace. The new rows are
        written to a folder of their own. Creating one empty file, whose name points to that
        folder, then makes them the table, so readers find the old rows or the new ones but
        never a part, and a failed write changes nothing. Who began to read the old version
        can finish: of the versions this object wrote, the last five stay. Versions of
        other runs are never removed.
        """
        if any(self._plan_reads(df, path) for path in (self.table_path(name), f"{self.root}/versions/{name}")):
            raise ValueError(f"refusing to overwrite {name}: the same plan reads it")
        version = uuid.uuid4().hex[:12]
        path = f"{self.root}/versions/{name}/{version}"
        overwrite_table(df, path, partition_by=partition_by)
        last = self._pointers(name)[-1:]
        number = int(last[0].split("_")[0]) + 1 if last else 1
        pointer = f"{self.root}/current/{name}/{number:012d}_{version}"
        where, fs = _located(self.spark, pointer)
        if not fs.createNewFile(where):
            raise OSError(f"could not create {pointer}")
        written = self.written.setdefault(name, [])
        written.append((pointer, path))
        while len(written) > self.KEPT_VERSIONS:
            for old in written.pop(0):
                fs.delete(_located(self.spark, old)[0], True)
        return self.spark.read.parquet(path)

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("append").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(self.table_path(name))

    def replace_partitions(self, name: str, df: DataFrame, partition_by: list[str]) -> None:
        """Replace only the partitions that ``df`` has rows for; the rest stay untouched."""
        path = self.table_path(name)
        if self._plan_reads(df, path):
            df = _stage(df)
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .format("parquet")
            .save(path)
        )

    def _plan_reads(self, df: DataFrame, path: str) -> bool:
        """Whether ``df`` reads files below ``path``, compared as full paths."""
        where, fs = _located(self.spark, path)
        plain = lambda name: re.sub(r"^file:/+", "file:/", str(name))
        below = plain(fs.makeQualified(where)).rstrip("/") + "/"
        return any(plain(f).startswith(below) for f in df.inputFiles())


def _stage(df: DataFrame) -> DataFrame:
    from churnflow.session import materialize

    return materialize(df)


def normalize_zero(col):
    """Map -0.0 to 0.0 so that equal amounts sort and group as one value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == 0, F.lit(0.0)).otherwise(c)
