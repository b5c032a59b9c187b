"""List files and read and write small JSON documents on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession

NUMBERED_FILE_GLOB = "[0-9]*.json"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches the path or glob pattern."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(pattern)
    return bool(path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path))


def numbered_file_name(number: int) -> str:
    return f"{number:010d}.json"


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API, using Spark's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def _matches(self, pattern: str):
        """Return the file statuses matching a glob pattern, which Hadoop sorts by name."""
        glob_path = self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        return self._files.globStatus(glob_path) or []

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths matching a glob pattern, sorted by name."""
        depth = pattern.count("/") + 1
        if not (matches := self._matches(pattern)):
            return []
        # Join the paths in the JVM, as fetching thousands one by one over Py4J takes seconds.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        joined_paths = (
            getattr(self._jvm, "scala.collection.mutable.ArraySeq")
            .make(paths)
            .mkString("\0")
        )
        return ["/".join(path.split("/")[-depth:]) for path in joined_paths.split("\0")]

    def size(self, name: str) -> int:
        """Return the total size of a subdirectory in bytes."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def row_groups(self, name: str) -> int | None:
        """Return a Parquet file's row group count, or None if `name` is not a single file."""
        if not self._files.isFile(self._child(name)):
            return None
        parquet = self._jvm.org.apache.parquet.hadoop
        input_file = parquet.util.HadoopInputFile.fromPath(
            self._child(name), self._files.getConf()
        )
        with closing(parquet.ParquetFileReader.open(input_file)) as reader:
            return reader.getRowGroups().size()

    def change_suffix(self, old_suffix: str, new_suffix: str) -> None:
        """Replace a file name suffix, for formats that Spark writes with the wrong extension."""
        for name in self.find(f"*{old_suffix}"):
            if not self._files.rename(
                self._child(name),
                self._child(name.removesuffix(old_suffix) + new_suffix),
            ):
                raise OSError(f"can't rename {self.path}/{name}")

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Yield the path of a randomly named subdirectory and delete it on exit."""
        name = f"scratch-{uuid.uuid4().hex}"
        try:
            yield f"{self.path}/{name}"
        finally:
            self._files.delete(self._child(name), True)

    def read_json(self, name: str) -> Any:
        with closing(self._files.open(self._child(name))) as stream:
            return json.loads(stream.readAllBytes())

    def append_json(self, document: Any) -> None:
        """Write a JSON document under the next sequence number."""
        self.write_json(numbered_file_name(self.last_number() + 1), document)

    def last_number(self) -> int:
        """Return the latest document's sequence number, or 0 if there is none. Assumes no gaps."""

        def is_missing(number: int) -> bool:
            return not self.has(numbered_file_name(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def write_json(self, name: str, document: Any) -> None:
        """Write a JSON document atomically. An existing file is never overwritten."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(json.dumps(document, indent=1, default=str).encode())
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")
