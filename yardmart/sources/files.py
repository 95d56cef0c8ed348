"""Small-file I/O and directory listing through Spark's Hadoop FileSystem API."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from contextlib import closing
from functools import cached_property
from typing import Any

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import SparkSession


class Location:
    """A path on HDFS, an object store or the local disk. Not used to read or write table data."""

    def __init__(self, spark: SparkSession, path: AnyPath) -> None:
        self.spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        child = Location(self.spark, f"{self}/{name}")
        child._system = self._system
        return child

    @property
    def name(self) -> str:
        """The final path component."""
        return self._text.rpartition("/")[2]

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _system(self) -> JavaObject:
        fs = self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        # Bypass sidecar checksums, which would make a local file unreadable after an external edit.
        gateway = self.spark.sparkContext._gateway
        if is_instance_of(gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"):
            return fs.getRawFileSystem()
        return fs

    @cached_property
    def uri(self) -> str:
        """The fully qualified URI of this path."""
        return self._system.makeQualified(self._path).toString()

    def is_file(self) -> bool:
        """Return whether this path exists and is a file."""
        return self._system.isFile(self._path)

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def children(self) -> Iterator[Location]:
        """Yield this directory's entries, skipping hidden ones as Spark's readers do."""
        if not self.exists():
            return
        for status in self._system.listStatus(self._path):
            name = status.getPath().getName()
            if not name.startswith(("_", ".")):
                yield self / name

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    def read_json(self) -> Any:
        """Read a small JSON file, returning ``None`` if it is missing, truncated or malformed."""
        try:
            return json.loads(self.read_text()) if self.exists() else None
        except json.JSONDecodeError:
            return None

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file, creating parent directories and overwriting if it exists."""
        with closing(self._system.create(self._path, True)) as stream:
            stream.write(text.encode("utf-8"))

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        if not self._system.mkdirs(self._path):
            raise OSError(f"Could not make the folder {self}.")

    def make_temporary_folder(self) -> None:
        """Create this directory, which must not already exist, and mark it for deletion on exit."""
        if self.exists():
            raise FileExistsError(str(self))
        self.make_folder()
        self.remove_at_exit()

    def remove_at_exit(self) -> None:
        """Mark this directory for deletion on exit. The application must have created it."""
        self._system.deleteOnExit(self._path)

    def move_into(self, target_dir: Location) -> None:
        """Move this file into an existing directory, keeping its name."""
        if not self._system.rename(self._path, (target_dir / self.name)._path):
            raise OSError(f"Could not move {self} into {target_dir}.")


AnyPath = str | os.PathLike[str] | Location
