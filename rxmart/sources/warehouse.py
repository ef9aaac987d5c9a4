"""A folder of versioned Parquet tables with atomic multi-table commits.

Parquet folders cannot be updated in place, so every write of a table goes
to a new version folder, and a job makes its new versions current by
writing one commit record that lists the current version of every table.
Readers follow the newest complete commit, so a job that fails half-way
leaves the previous tables in place, and a reader never sees one table of a
job without the other. The run log is the exception: it is append-only and
its events are written at once, failures included.

Layout under ``root``::

    <table>/v000001/...      table versions (complete when _SUCCESS exists)
    _commits/c000001/        one JSON row per table: name and version path
    log_events/v000001/      run-log events appended since that version of the log table

Everything goes through Spark's writers and the Hadoop file system API, so
``root`` may be any shared file system the cluster can write.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

_COMMIT_SCHEMA = StructType([
    StructField("table_name", StringType()), StructField("path", StringType()), StructField("schema", StringType()),
])


class Warehouse:
    """Versioned tables under one root folder.

    ``initial`` maps table names to DataFrames that stand for a table until
    its first committed version, such as the tables a previous system left.
    """

    def __init__(self, spark: SparkSession, root: str, initial: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.initial = dict(initial or {})
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._schemas: dict[str, str] = {}

    # ------------------------------------------------------------ file system

    def _complete_children(self, folder: str, prefix: str) -> list[str]:
        p = self._Path(folder)
        if not self._fs.exists(p):
            return []
        names = []
        for st in self._fs.listStatus(p):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit():
                if self._fs.exists(self._Path(f"{folder}/{name}/_SUCCESS")):
                    names.append(name)
        return sorted(names)

    def _next_name(self, folder: str, prefix: str) -> str:
        p = self._Path(folder)
        highest = 0
        if self._fs.exists(p):
            for st in self._fs.listStatus(p):
                name = st.getPath().getName()
                if name.startswith(prefix) and name[len(prefix):].isdigit():
                    highest = max(highest, int(name[len(prefix):]))
        return f"{prefix}{highest + 1:06d}"

    # ------------------------------------------------------------ commits

    def _current(self) -> dict[str, tuple[str, str]]:
        commits = self._complete_children(f"{self.root}/_commits", "c")
        if not commits:
            return {}
        rows = self.spark.read.schema(_COMMIT_SCHEMA).json(f"{self.root}/_commits/{commits[-1]}").collect()
        return {r["table_name"]: (r["path"], r["schema"]) for r in rows}

    def current_paths(self) -> dict[str, str]:
        return {name: path for name, (path, _) in self._current().items()}

    def commit(self, paths: dict[str, str]) -> None:
        """Make the given table versions current, keeping the others."""
        merged = self._current()
        for name, path in paths.items():
            merged[name] = (path, self._schemas[path])
        commit = self._next_name(f"{self.root}/_commits", "c")
        rows = [(name, path, schema) for name, (path, schema) in sorted(merged.items())]
        self.spark.createDataFrame(rows, _COMMIT_SCHEMA).coalesce(1).write.json(f"{self.root}/_commits/{commit}")

    # ------------------------------------------------------------ tables

    def read(self, name: str) -> DataFrame | None:
        found = self._current().get(name)
        if found is not None:
            path, schema = found
            return self.spark.read.schema(StructType.fromJson(json.loads(schema))).parquet(path)
        return self.initial.get(name)

    def stage_version(self, name: str, df: DataFrame, partition_by: Sequence[str] = (),
                      sort_by: Sequence[str] = ()) -> str:
        """Write ``df`` as a new, not yet current, version; return its path.

        ``partition_by`` lays files out by those columns (readers prune on
        them) and ``sort_by`` sorts rows inside each file, so Parquet min/max
        statistics skip row groups on lookups by those columns.
        """
        path = f"{self.root}/{name}/{self._next_name(f'{self.root}/{name}', 'v')}"
        out = df
        if partition_by:
            out = out.repartition(*partition_by)
        if sort_by:
            out = out.sortWithinPartitions(*sort_by)
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._schemas[path] = df.schema.json()
        return path

    def replace(self, name: str, df: DataFrame, partition_by: Sequence[str] = (),
                sort_by: Sequence[str] = ()) -> DataFrame:
        """Write a new version and make it current at once; return it read back."""
        path = self.stage_version(name, df, partition_by, sort_by)
        self.commit({name: path})
        return self.read_version(path, df.columns)

    def read_version(self, path: str, columns: Sequence[str]) -> DataFrame:
        """A version written by this warehouse object, read back with its schema."""
        schema = StructType.fromJson(json.loads(self._schemas[path]))
        return self.spark.read.schema(schema).parquet(path).select(*columns)

    # ------------------------------------------------------------ append-only log

    def _event_folder(self) -> str:
        """Events since the current version of the log table, which holds all before it."""
        path = self.current_paths().get("log", "v000000")
        return f"{self.root}/log_events/{path.rpartition('/')[2]}"

    def append_log(self, events: DataFrame) -> None:
        events.coalesce(1).write.mode("append").parquet(self._event_folder())
        self._log_schema = events.schema

    def read_log(self) -> DataFrame | None:
        """The log table with the events appended since, in the table's columns."""
        base, folder = self.read("log"), self._event_folder()
        if not self._fs.exists(self._Path(folder)):
            return base
        schema = base.schema if base is not None else getattr(self, "_log_schema", None)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        appended = reader.parquet(folder)
        return appended if base is None else base.unionByName(appended)
