"""Folder and small-file operations through the Hadoop FileSystem API that Spark uses."""

from __future__ import annotations

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import SparkSession

_CONCURRENT_MOVES = 8


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """A wrapper for the Hadoop file system at ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession | SparkContext, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted full paths that match a glob pattern."""
        matches = self._fs.globStatus(self._path(pattern)) or []
        return sorted(match.getPath().toString() for match in matches)

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        return [
            path.rpartition("/")[2] for path in self.glob(f"{escape_glob(folder)}/*")
        ]

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. Raises ``FileExistsError`` if the target exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def move_all(self, moves: Sequence[tuple[str, str]]) -> None:
        """Move files concurrently, creating the target folders as needed."""
        for folder in {target.rpartition("/")[0] for _, target in moves}:
            self.make_folder(folder)
        with ThreadPoolExecutor(_CONCURRENT_MOVES) as pool:
            list(pool.map(lambda move: self.move(*move), moves))

    def first_line(self, path: str) -> bytes:
        """Read a file's bytes up to the first line feed."""
        line = getattr(self._jvm, "org.apache.hadoop.io.Text")()
        reader_class = getattr(self._jvm, "org.apache.hadoop.util.LineReader")
        with closing(reader_class(self._fs.open(self._path(path)), b"\n")) as reader:
            reader.readLine(line)
        return bytes(line.copyBytes())

    def publish(self, path: str, content: bytes) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        with closing(self._fs.create(self._path(temp_path), False)) as stream:
            stream.write(content)
        self.move(temp_path, path)

    def delete(self, path: str) -> None:
        self._fs.delete(self._path(path), True)

    def delete_on_exit(self, path: str) -> None:
        self._fs.deleteOnExit(self._path(path))
