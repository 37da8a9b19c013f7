"""Commits over several tables: all of a step's results become visible together, or none.

A step writes new rows or whole new tables to folders of their own. Then it names them, together with all
folders that stay in use, in one small file, the commit. Readers follow the newest commit. A step
that dies half-way leaves only folders that no commit names, and repeating it starts afresh. A step that was
committed is not done again.

One process at a time may commit to a folder; any number may read.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from myceliq.functions.lineage import ensure_checkpoint_dir


class Commits:
    """The tables kept in ``folder``, which all executors must reach."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._store = self._path(self.folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def _files(self) -> list[str]:
        """Names of all commits, oldest first: a number, then a digest of the step."""
        found = self._store.globStatus(self._path(f"{self.folder}/commits/*.json"))
        return sorted(status.getPath().getName() for status in found or [])

    def _tables(self) -> dict[str, dict]:
        files = self._files()
        if not files:
            return {}
        lines = self.spark.read.text(f"{self.folder}/commits/{files[-1]}", wholetext=True)
        return json.loads(lines.first()[0])

    def done(self, step: str) -> bool:
        """Whether ``step`` was committed."""
        return any(name.endswith(f"-{_digest(step)}.json") for name in self._files())

    def has(self, table: str) -> bool:
        """Whether the newest commit has ``table``."""
        return table in self._tables()

    def read(self, table: str, otherwise: DataFrame | None = None) -> DataFrame:
        """The table as of the newest commit; ``otherwise`` where no commit has it yet."""
        entry = self._tables().get(table)
        if entry is None:
            if otherwise is None:
                raise KeyError(f"{self.folder} has no table {table}")
            return otherwise
        schema = T.StructType.fromJson(entry["schema"])
        if not entry["parts"]:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.folder}/data/{part}" for part in entry["parts"]])

    def commit(self, step: str, added: Mapping[str, DataFrame] | None = None, replaced: Mapping[str, DataFrame] | None = None) -> None:
        """Add rows to tables and replace others as one step, unless it was done before."""
        if self.done(step):
            return
        tables = self._tables()
        for table, rows in (replaced or {}).items():
            tables[table] = {"schema": rows.schema.jsonValue(), "parts": [self._write(table, rows)]}
        for table, rows in (added or {}).items():
            entry = tables.setdefault(table, {"schema": rows.schema.jsonValue(), "parts": []})
            entry["parts"].append(self._write(table, rows))
        self._publish(step, tables)

    def _write(self, table: str, rows: DataFrame) -> str:
        part = f"{table}/{uuid.uuid4().hex}"
        rows.write.mode("errorifexists").parquet(f"{self.folder}/data/{part}")
        return part

    def _publish(self, step: str, tables: dict[str, dict]) -> None:
        """Write the commit under another name and rename it, so that it is never seen in part."""
        name = f"{len(self._files()):010d}-{_digest(step)}.json"
        draft = self._path(f"{self.folder}/drafts/{uuid.uuid4().hex}")
        out = self._store.create(draft)
        out.write(bytearray(json.dumps(tables).encode()))
        out.close()
        self._store.mkdirs(self._path(f"{self.folder}/commits"))
        if not self._store.rename(draft, self._path(f"{self.folder}/commits/{name}")):
            raise OSError(f"could not publish {name} in {self.folder}")


def opened(spark: SparkSession, folder: str | None, job: str) -> Commits:
    """The tables kept in ``folder``; without one, in a new folder of the shared checkpoint folder."""
    return Commits(spark, folder or f"{ensure_checkpoint_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}")


def _digest(step: str) -> str:
    return hashlib.sha256(step.encode()).hexdigest()[:32]
