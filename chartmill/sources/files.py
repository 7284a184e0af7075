"""Directory listings and small status files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

# Folders created by this process. Paths outside them are never deleted.
_owned_folders: set[str] = set()


class HadoopFileSystem:
    """Wrapper for the Hadoop FileSystem operations that the DataFrame API does not expose."""

    def __init__(self, spark: SparkSession):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._conf = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path_type(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def is_committed(self, folder: str) -> bool:
        """Return whether the folder contains Spark's `_SUCCESS` marker."""
        return self.exists(f"{folder}/_SUCCESS")

    def children(self, folder: str) -> list[str]:
        """Return the sorted entry names in `folder`, excluding those Spark treats as hidden."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def subfolders(self, folder: str) -> list[str]:
        """Return the `children` that are directories."""
        resolved = {
            name: self._locate(f"{folder}/{name}") for name in self.children(folder)
        }
        return [name for name, (fs, child) in resolved.items() if fs.isDirectory(child)]

    def partition_values(self, folder: str, name: str) -> list[str]:
        """Return the values of the `name=value` partitions in `folder`, sorted as strings."""
        pairs = (child.partition("=") for child in self.children(folder))
        return [value for key, _, value in pairs if key == name]

    def largest_file(self, folder: str) -> int:
        """Return the size in bytes of the largest file directly under `folder`."""
        fs, hadoop_path = self._locate(folder)
        return max(
            (status.getLen() for status in fs.listStatus(hadoop_path)), default=0
        )

    def make_folder(self, folder: str) -> None:
        fs, hadoop_path = self._locate(folder)
        fs.mkdirs(hadoop_path)

    def make_temporary_folder(self, folder: str) -> None:
        """Create a folder that is deleted on application exit. It must not already exist."""
        fs, hadoop_path = self._locate(folder)
        if fs.exists(hadoop_path):
            raise FileExistsError(folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _owned_folders.add(self.qualified(folder))

    def claim(self, folder: str) -> None:
        """Mark a folder as owned by this process before writing it, unless it already exists."""
        if not self.exists(folder):
            _owned_folders.add(self.qualified(folder))

    def is_own(self, path: str) -> bool:
        """Return whether this process created the path or one of its ancestors."""
        parts = self.qualified(path).split("/")
        return any(
            "/".join(parts[: depth + 1]) in _owned_folders
            for depth in range(len(parts))
        )

    def remove_if_own(self, folder: str) -> bool:
        """Delete a folder if this process owns it, and return whether it was deleted."""
        if not self.is_own(folder):
            return False
        fs, hadoop_path = self._locate(folder)
        fs.delete(hadoop_path, True)
        _owned_folders.discard(self.qualified(folder))
        return True

    def move(self, path: str, target: str) -> None:
        """Move a file or folder to `target`, which must not already exist."""
        fs, source_path = self._locate(path)
        _, target_path = self._locate(target)
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(source_path, target_path):
            raise OSError(f"cannot move {path} to {target}")
        _owned_folders.discard(self.qualified(path))

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file, overwriting any existing one."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_bytes(self, path: str) -> bytes:
        """Read a small file into memory."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_status(self, path: str, status: dict[str, Any]) -> None:
        """Write a small JSON status file, overwriting any existing one."""
        self.write_bytes(path, json.dumps(status).encode())

    def read_status(self, path: str) -> dict[str, Any] | None:
        """Read a JSON status file. Return None if it is missing, or `{}` if partially written."""
        if not self.exists(path):
            return None
        try:
            return json.loads(self.read_bytes(path))
        except json.JSONDecodeError:
            return {}
