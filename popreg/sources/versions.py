"""Tables that are replaced as a whole, in one step that all readers see.

A version is a folder of Parquet files and a small commit record that names
it.  The record is put in place by renaming a finished file, after the data is
complete.  Readers take the version of the latest record, so a job that stops at
any point leaves the old version or the new one, never a part.  One job at a
time may write.  Older versions stay for readers that still use them.
"""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    """The table below the folder ``root``; ``notes`` written with a version tell what went into it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path, path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())

    def latest(self) -> dict[str, Any] | None:
        """The latest commit record: ``version``, ``folder`` and the notes; None before the first version."""
        folder, fs = self._path("commits")
        if not fs.exists(folder):
            return None
        names = [f.getPath().getName() for f in fs.listStatus(folder)]
        done = sorted(n for n in names if n.endswith(".json") and not n.startswith((".", "_")))
        if not done:
            return None
        return json.loads(self.spark.read.text(f"{self.root}/commits/{done[-1]}", wholetext=True).first()[0])

    def read(self) -> DataFrame:
        """The latest version."""
        record = self.latest()
        if record is None:
            raise ValueError(f"{self.root} has no version yet")
        return self.spark.read.parquet(f"{self.root}/{record['folder']}")

    def replace(self, table: DataFrame, **notes: Any) -> DataFrame:
        """Write ``table``, which may read the version before, as the next version and switch to it."""
        version = (self.latest() or {"version": 0})["version"] + 1
        folder = f"data/{version:08d}-{uuid.uuid4().hex[:12]}"
        table.write.parquet(f"{self.root}/{folder}")
        self._commit(version, {"version": version, "folder": folder, **notes})
        return self.read()

    def _commit(self, version: int, record: dict[str, Any]) -> None:
        draft, fs = self._path(f"commits/_{uuid.uuid4().hex}")
        stream = fs.create(draft, False)
        stream.write(json.dumps(record).encode())
        stream.close()
        final, _ = self._path(f"commits/{version:08d}.json")
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"version {version} of {self.root} was written by another job")
