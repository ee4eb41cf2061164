"""A Parquet table whose partitions are replaced atomically.

Plain Parquet has no transactional overwrite: ``mode("overwrite")`` deletes the old files
before the new ones exist, so a stopped job loses the table. Here every write lands in a
fresh data folder, and a small numbered commit file (``_commits/<n>.json``) names the
folder that holds each partition. A commit file is written under a temporary name and
renamed into place, so readers see the table either as before or as after a write.
Only the partitions a write names are replaced; the others keep their old files.

Layout under ``root`` (partitioned here by season and week)::

    _commits/00000000000000000001.json   {"partition_cols": [...], "schema": ..., "parts": {...}}
    data/<write id>/season=2018/week=3/part-....parquet
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_COMMITS = "_commits"
_DATA = "data"


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return jvm, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def versions(spark: SparkSession, root: str) -> list[int]:
    """The numbers of all commits of the table at ``root``, oldest first; empty without a table."""
    jvm, fs = _fs(spark, root)
    cdir = jvm.org.apache.hadoop.fs.Path(f"{root}/{_COMMITS}")
    if not fs.exists(cdir):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(cdir)]
    return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())


def _read_commit(spark: SparkSession, root: str, number: int) -> dict:
    jvm, fs = _fs(spark, root)
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(f"{root}/{_COMMITS}/{number:020d}.json"))
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return json.loads("\n".join(lines))


def _latest_commit(spark: SparkSession, root: str) -> tuple[int, dict] | None:
    numbers = versions(spark, root)
    return (numbers[-1], _read_commit(spark, root, numbers[-1])) if numbers else None


def exists(spark: SparkSession, root: str) -> bool:
    """Whether a committed table lives at ``root``."""
    return _latest_commit(spark, root) is not None


def _cols(partition_cols: str | Sequence[str]) -> list[str]:
    return [partition_cols] if isinstance(partition_cols, str) else list(partition_cols)


def _key(cols: list[str], value: object) -> str:
    values = value if isinstance(value, (tuple, list)) else (value,)
    return "/".join(f"{c}={v}" for c, v in zip(cols, values))


def read(spark: SparkSession, root: str, partitions: Iterable[object] | None = None, version: int | None = None) -> DataFrame:
    """The committed table, optionally only some partitions; raises if none exists.

    ``partitions`` lists partition values: plain values for one partition column, tuples
    for several. ``version`` reads an earlier commit by its number.
    """
    found = _latest_commit(spark, root) if version is None else (version, _read_commit(spark, root, version))
    if found is None:
        raise FileNotFoundError(f"no committed table at {root}")
    _, commit = found
    schema = T.StructType.fromJson(commit["schema"])
    cols = commit["partition_cols"]
    wanted = None if partitions is None else {_key(cols, p) for p in partitions}
    by_write: dict[str, list[str]] = {}
    for part, folder in sorted(commit["parts"].items()):
        if wanted is None or part in wanted:
            base = folder[: len(folder) - len(part) - 1]
            by_write.setdefault(base, []).append(f"{root}/{folder}")
    if not by_write:
        return spark.createDataFrame([], schema)
    frames = [
        spark.read.schema(schema).option("basePath", f"{root}/{base}").parquet(*paths)
        for base, paths in sorted(by_write.items())
    ]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out.select(*[f"`{f.name}`" for f in schema.fields])


@contextmanager
def _setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def unsorted_writes(spark: SparkSession, writers: int = 100) -> AbstractContextManager[None]:
    """Let partitioned writes of the session keep up to ``writers`` files open in each task.

    Otherwise a task first sorts all its rows by partition, and its memory grows with them. A task
    that meets more partitions than ``writers`` sorts only the rows that are left.
    """
    return _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", writers)


def commit(spark: SparkSession, df: DataFrame, root: str, partition_cols: str | Sequence[str],
           replace: Iterable[object] | None = None, max_records_per_file: int = 5_000_000) -> int:
    """Write ``df`` and commit it; returns the new commit number.

    ``replace=None`` replaces the whole table. Otherwise the listed partitions (values,
    or tuples of values for several partition columns) are dropped from the table and the
    partitions present in ``df`` are put in their place; every other partition keeps its
    files.

    The rows are rebalanced on the partition columns before writing (the ``REBALANCE``
    hint): adaptive execution merges small partitions, so a folder gets few files, and
    splits large ones, so a partition value with a large share of the rows is still
    written by many tasks. ``max_records_per_file`` bounds each file. Tasks write their rows
    as they come, without sorting them by partition.
    """
    jvm, fs = _fs(spark, root)
    Path = jvm.org.apache.hadoop.fs.Path
    found = _latest_commit(spark, root)
    number = 1 if found is None else found[0] + 1
    cols = _cols(partition_cols)
    if found is not None and found[1]["partition_cols"] != cols:
        raise ValueError(f"{root} is partitioned by {found[1]['partition_cols']}, not {cols}")
    old_parts = {} if found is None or replace is None else dict(found[1]["parts"])
    if replace is not None:
        for value in replace:
            old_parts.pop(_key(cols, value), None)

    write_id = f"{_DATA}/{number:020d}-{uuid.uuid4().hex}"
    # Streams with state turn adaptive execution off, and Spark then ignores the hint: every task
    # would write a small file for each partition. The stateful part is planned before this.
    with unsorted_writes(df.sparkSession), _setting(df.sparkSession, "spark.sql.adaptive.enabled", True):
        (df.hint("rebalance", *cols).write.mode("errorifexists")
           .option("maxRecordsPerFile", max_records_per_file)
           .partitionBy(*cols).parquet(f"{root}/{write_id}"))
    # Partition folders nest one level per partition column.
    level = [""]
    for c in cols:
        nxt = []
        for prefix in level:
            for status in fs.listStatus(Path(f"{root}/{write_id}/{prefix}".rstrip("/"))):
                name = status.getPath().getName()
                if status.isDirectory() and name.startswith(f"{c}="):
                    nxt.append(f"{prefix}{name}/")
        level = nxt
    written = {prefix.rstrip("/"): f"{write_id}/{prefix.rstrip('/')}" for prefix in level}
    parts = {**old_parts, **written}

    body = json.dumps({"partition_cols": cols, "schema": df.schema.jsonValue(),
                       "parts": parts}, sort_keys=True)
    fs.mkdirs(Path(f"{root}/{_COMMITS}"))
    tmp = Path(f"{root}/{_COMMITS}/.{number:020d}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(body.encode("utf-8")))
    out.close()
    final = Path(f"{root}/{_COMMITS}/{number:020d}.json")
    if fs.exists(final) or not fs.rename(tmp, final):
        fs.delete(tmp, False)
        raise RuntimeError(f"another writer committed {root} version {number} first")
    return number


def compact(spark: SparkSession, root: str) -> int:
    """Rewrite the current table into one new data folder and commit it.

    After many partial writes the commit can point at one data folder per partition, and
    a read unions one scan per folder; compacting brings the read back to a single scan.
    Old folders stay in place (earlier commits still name them). Returns the commit number.
    """
    found = _latest_commit(spark, root)
    if found is None:
        raise FileNotFoundError(f"no committed table at {root}")
    return commit(spark, read(spark, root), root, found[1]["partition_cols"])


class NewTable:
    """A versioned table that this run makes, and whose old versions it may therefore remove.

    Only commits made through this object are ever deleted, so ``root`` must not hold a table yet.
    """

    def __init__(self, spark: SparkSession, root: str):
        if exists(spark, root):
            raise ValueError(f"{root} already holds a table")
        self.spark, self.root = spark, root
        self._folders: dict[int, set[str]] = {}

    def commit(self, df: DataFrame, partition_cols: str | Sequence[str], replace: Iterable[object] | None = None) -> int:
        """Like :func:`commit`."""
        number = commit(self.spark, df, self.root, partition_cols, replace)
        parts = _read_commit(self.spark, self.root, number)["parts"].values()
        self._folders[number] = {f for f in parts if f.startswith(f"{_DATA}/{number:020d}-")}
        return number

    def keep_latest(self, keep: int = 3) -> list[int]:
        """Remove all but the newest ``keep`` versions and every data folder that none of those uses.

        Old commit files go first, so a version that can still be read always has its data.
        Returns the numbers of the versions kept.
        """
        if keep < 1:
            raise ValueError("at least one version must stay")
        jvm, fs = _fs(self.spark, self.root)
        numbers = versions(self.spark, self.root)
        kept = numbers[-keep:]
        used = {f for n in kept for f in _read_commit(self.spark, self.root, n)["parts"].values()}
        for number in numbers[:-keep]:
            if number in self._folders:
                fs.delete(jvm.org.apache.hadoop.fs.Path(f"{self.root}/{_COMMITS}/{number:020d}.json"), False)
        for number, folders in self._folders.items():
            for folder in folders - used:
                fs.delete(jvm.org.apache.hadoop.fs.Path(f"{self.root}/{folder}"), True)
            self._folders[number] = folders & used
        return kept
