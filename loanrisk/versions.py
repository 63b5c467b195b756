"""Tables and bundles that are replaced as a whole, with the way back to earlier ones.

What a version consists of is written to new folders first. One small numbered
record then names these folders, and appears at once or not at all. A reader takes
the latest record and sees one whole version, however long it works, while the
next is being written. Earlier versions stay where they are.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class Versions:
    """The numbered records in a folder that all nodes share."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path(self.path).getFileSystem(self._conf)

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def numbers(self) -> list[int]:
        """All versions, oldest first."""
        folder = self._path(self.path)
        names = [s.getPath().getName() for s in self._fs.listStatus(folder)] if self._fs.exists(folder) else []
        return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json") and n[0] != ".")

    def read(self, number: int) -> dict:
        """The record of one version."""
        stream = self._fs.open(self._path(f"{self.path}/{number:09d}.json"))
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def current(self) -> tuple[int, dict]:
        """The latest version and its record, or 0 and an empty record before the first."""
        numbers = self.numbers()
        return (numbers[-1], self.read(numbers[-1])) if numbers else (0, {})

    def publish(self, record: dict, after: int) -> int:
        """Make ``record`` the version that follows ``after``; fails if another writer has published one since."""
        draft = self._path(f"{self.path}/.{uuid.uuid4().hex}")
        stream = self._fs.create(draft, False)
        stream.write(json.dumps(record).encode())
        stream.close()
        files = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._fs.getUri(), self._conf)
        # Without options, a rename never replaces a file.
        rename = self._jvm.org.apache.hadoop.fs.Options.Rename
        options = self._jvm.java.lang.reflect.Array.newInstance(rename.NONE.getClass(), 0)
        files.rename(self._fs.makeQualified(draft), self._fs.makeQualified(self._path(f"{self.path}/{after + 1:09d}.json")), options)
        return after + 1
