"""Access to folders and small JSON metadata files on any Hadoop-compatible file system."""

import json
import re
import uuid
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

_SAFE_NAME_PATTERN = re.compile(r"[^\W_][\w .=-]*")


def is_safe_folder_name(name: str) -> bool:
    """Return whether ``name`` is safe to use as a folder name: not hidden, no separators, no wildcards."""
    return _SAFE_NAME_PATTERN.fullmatch(name) is not None


@dataclass(frozen=True)
class Folder:
    """A folder containing tables, subfolders, or JSON metadata files that track job progress."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        """Return a direct subfolder. Names can come from a mapping, so they are validated to prevent path traversal."""
        if not is_safe_folder_name(name):
            raise ValueError(f"{name!r} cannot be used as a folder name")
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def part(self, partition_key: str, value: object) -> "Folder":
        """Return the Hive-style partition subfolder ``partition_key=value``."""
        return self / f"{partition_key}={value}"

    def part_values(self, partition_key: str) -> list[str]:
        return [
            name.partition("=")[2]
            for name in self.names()
            if name.startswith(f"{partition_key}=")
        ]

    @cached_property
    def hadoop_path(self) -> Any:
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def file_system(self) -> Any:
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def has(self, name: str) -> bool:
        return self.file_system.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder doesn't exist."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self.file_system.listStatus(self.hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def write_note(self, name: str, content: Any) -> None:
        """Write a JSON metadata file atomically. Raise ``FileExistsError`` if it already exists."""
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name}")
        temp_path = self._entry(f".{name}.{uuid.uuid4().hex}")
        stream = self.file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if not self.file_system.rename(temp_path, self._entry(name)):
            raise OSError(f"could not write {self.path}/{name}")

    def read_note(self, name: str) -> Any:
        stream = self.file_system.open(self._entry(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _entry(self, name: str) -> Any:
        return self.hadoop_path.suffix(f"/{name}")
