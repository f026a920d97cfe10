"""Stored tables that change together, behind one commit file.

A folder holds data folders and commit files. Data is written to a new folder, where no reader looks.
A commit then adds one small file that names, for every table, its schema and the folders of its live
partitions, next to details such as a watermark. It appears under its final name in one step, so
readers see all of a change or nothing, and a run that stops earlier leaves everything as it was.

Partitions that a change empties are no longer named and thus gone. A table without rows reads back
with its schema. Older commits and their data stay readable until someone deletes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType


class StoredTables:
    """The tables of the folder ``root``, on any file system that Spark reads."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._paths = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._paths(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def commit_number(self) -> int:
        """The number of the latest commit; 0 before the first one."""
        folder = self._paths(f"{self.root}/commits")
        names = [f.getPath().getName() for f in self._files.listStatus(folder)] if self._files.exists(folder) else []
        return max((int(name[:-5]) for name in names if name.endswith(".json")), default=0)

    def state(self, number: int | None = None) -> dict:
        """What the latest commit (or commit ``number``) holds: ``number``, ``tables`` and ``details``."""
        number = self.commit_number() if number is None else number
        if number == 0:
            return {"number": 0, "tables": {}, "details": {}}
        stream = self._files.open(self._paths(self._commit_path(number)))
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _commit_path(self, number: int) -> str:
        return f"{self.root}/commits/{number:012d}.json"

    def read(self, name: str, schema: str | None = None, only: Iterable[str] | None = None, state: dict | None = None) -> DataFrame:
        """A table of the latest commit, or of a given ``state``; ``only`` limits it to some partition keys.

        ``schema`` is used while the table has never been stored.
        """
        table = (state or self.state())["tables"].get(name)
        if table is None:
            if schema is None:
                raise ValueError(f"{self.root} has no table {name}")
            return self.spark.createDataFrame([], schema)
        return self._frame(table, only)

    def _frame(self, table: dict, only: Iterable[str] | None = None) -> DataFrame:
        schema = StructType.fromJson(table["schema"])
        keys = table["parts"] if only is None else [key for key in only if key in table["parts"]]
        folders = [f"{self.root}/{table['parts'][key]}" for key in keys]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def stage(self, rows: DataFrame, partition_by: list[str], arranged: bool = False) -> dict:
        """Write ``rows`` unseen by readers, one folder per value of ``partition_by``; the result goes to ``commit``.

        Rows are rebalanced on the partition columns, so the number of files follows the amount of
        data and not that of tasks. Rows that are ``arranged`` in ranges of these columns stay where they are.
        """
        folder = f"data/{uuid.uuid4().hex}"
        copies = {f"_{name}": F.col(name) for name in partition_by}
        placed = rows if arranged else rows.hint("rebalance", *partition_by)
        placed.withColumns(copies).write.partitionBy(*copies).parquet(f"{self.root}/{folder}")
        found = self._files.globStatus(self._paths(f"{self.root}/{folder}{'/*=*' * len(partition_by)}")) or []
        keys = ["/".join(part.getPath().toString().split("/")[-len(partition_by) :]) for part in found]
        return {"schema": rows.schema.jsonValue(), "parts": {key: f"{folder}/{key}" for key in keys}}

    @contextmanager
    def scratch_folder(self) -> Iterator[str]:
        """A new folder beside the tables, removed with what was written to it."""
        folder = f"{self.root}/scratch/{uuid.uuid4().hex}"
        try:
            yield folder
        finally:
            self._files.delete(self._paths(folder), True)

    def read_staged(self, staged: dict) -> DataFrame:
        """Rows that ``stage`` has written."""
        return self._frame(staged)

    def commit(self, staged: dict[str, dict], replaced: dict[str, Iterable[str]] | None = None, details: dict | None = None) -> None:
        """Publish staged tables in one step.

        A table named in ``replaced`` loses just those partition keys and keeps its others; all other
        staged tables are replaced in full. ``details`` are added to those stored so far. It is an
        error if another run has committed since this one looked.
        """
        state = self.state()
        for name, table in staged.items():
            kept = state["tables"].get(name, {}).get("parts", {}) if name in (replaced or {}) else {}
            gone = set((replaced or {}).get(name, ()))
            state["tables"][name] = table | {"parts": {k: v for k, v in kept.items() if k not in gone} | table["parts"]}
        state["number"] += 1
        state["details"] |= details or {}
        final, draft = self._paths(self._commit_path(state["number"])), self._paths(f"{self.root}/commits/.{uuid.uuid4().hex}")
        out = self._files.create(draft, False)
        out.write(json.dumps(state).encode())
        out.close()
        if self._files.exists(final) or not self._files.rename(draft, final):
            raise RuntimeError(f"another run has changed {self.root}")


def partition_key(**values) -> str:
    """The key of a partition, from its columns in the order in which they were given to ``stage``."""
    return "/".join(f"_{name}={value}" for name, value in values.items())
