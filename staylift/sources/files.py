"""Helpers for directory listings, marker files and small text files on any Hadoop file system."""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import SparkSession

# Spark's readers skip files whose names start with these prefixes.
HIDDEN_PREFIXES = ("_", ".")


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory accessed through the Hadoop FileSystem API. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._locate("").getFileSystem(hadoop_conf)

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}" if name else self.path

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._locate(name))

    def names(self) -> list[str]:
        """Return the sorted names of the immediate children, excluding hidden entries."""
        statuses = self._system.listStatus(self._locate("")) if self.exists() else []
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(HIDDEN_PREFIXES))

    def read_text(self, name: str) -> str:
        with closing(self._system.open(self._locate(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        with closing(self._system.create(self._locate(name), True)) as stream:
            stream.write(text.encode())

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Use this only on entries that the caller has written."""
        self._system.delete(self._locate(name), True)

    def _locate(self, name: str):
        return self._path_type(self.path_of(name))
