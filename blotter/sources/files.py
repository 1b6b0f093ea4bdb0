"""Directory listings and small JSON metadata files on any file system that Spark can access.

This module never reads or writes table data and never deletes files.
"""

import json
import re
from collections.abc import Iterable
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or subfolder in a directory listing."""

    name: str
    path: str
    is_folder: bool


def escape_glob_path(path: str) -> str:
    """Escape a path so that Spark's readers do not interpret it as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API that uses a session's credentials and configuration."""

    def __init__(self, spark: SparkSession):
        jvm = spark.sparkContext._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = getattr(jvm, "org.apache.hadoop.fs.Path")

    def locate(self, path: str) -> tuple[Any, Any]:
        """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def setting(self, name: str) -> str | None:
        """Return a Hadoop configuration value as seen by the session's readers."""
        return self._settings.get(name)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self.locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.isDirectory(hadoop_path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, hadoop_path = self.locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def entries(self, folder: str) -> list[FileEntry]:
        """List a folder's entries by name, skipping those Spark treats as hidden. A missing folder yields an empty list."""
        fs, hadoop_path = self.locate(folder)
        if not fs.exists(hadoop_path):
            return []
        visible_entries = []
        for status in fs.listStatus(hadoop_path):
            path = status.getPath().toString()
            name = path.rpartition("/")[2]
            if not name.startswith(("_", ".")):
                visible_entries.append(FileEntry(name, path, status.isDirectory()))
        return sorted(visible_entries)

    def write_note(self, path: str, metadata: dict) -> None:
        """Write a small JSON metadata file, overwriting any existing one."""
        fs, hadoop_path = self.locate(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(json.dumps(metadata).encode())
        finally:
            stream.close()

    def read_note(self, path: str) -> dict | None:
        """Read a JSON file written by ``write_note``. Return None if it is missing or truncated."""
        fs, hadoop_path = self.locate(path)
        if not fs.exists(hadoop_path):
            return None
        stream = fs.open(hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    def newest_note(self, paths: Iterable[str]) -> dict | None:
        """Return the metadata with the highest ``version`` among the readable files in ``paths``, or None."""
        return max(
            filter(None, map(self.read_note, paths)),
            key=lambda metadata: metadata["version"],
            default=None,
        )
