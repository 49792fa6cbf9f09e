"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Paths created by this process. Only these and their contents may be deleted.
_created_in_this_run: set[str] = set()


class Folder:
    """A directory on any Hadoop-compatible file system. Names are paths relative to its root."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(str(path))
        self._fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.root: str = self._fs.makeQualified(root).toString().rstrip("/")

    def path(self, name: str) -> str:
        """Return the fully qualified path of ``name`` for Spark's readers and writers."""
        return f"{self.root}/{name}"

    def exists(self, name: str = "") -> bool:
        """Return whether ``name`` (the root by default) exists."""
        return self._fs.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """List a subdirectory's entries in sorted order, excluding those that Spark treats as hidden."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def make(self, name: str = "") -> None:
        """Create the directory ``name`` (the root by default) and any missing parents."""
        self._fs.mkdirs(self._at(name))

    def reserve(self, prefix: str) -> str:
        """Return a unique name starting with ``prefix`` and register its path as created by this run."""
        name = prefix + uuid.uuid4().hex[:16]
        _created_in_this_run.add(self.path(name))
        return name

    def rename(self, name: str, new_name: str) -> bool:
        """Rename a file or directory. Return False if ``new_name`` already exists or the rename fails."""
        if self.exists(new_name) or not self._fs.rename(
            self._at(name), self._at(new_name)
        ):
            return False
        if self.path(name) in _created_in_this_run:
            _created_in_this_run.remove(self.path(name))
            _created_in_this_run.add(self.path(new_name))
        return True

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._fs.create(self._at(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Atomically create a small text file. Return False if it already exists.

        Only one concurrent writer succeeds on POSIX file systems and HDFS; object stores do not guarantee this.
        """
        temp_name = self.reserve("_draft-")
        self.write(temp_name, text.encode())
        self.make(name.rpartition("/")[0])
        # A local rename would overwrite a concurrent writer's file, whereas a hard link fails if the target exists.
        created = (
            self._link(temp_name, name)
            if self.root.startswith("file:")
            else self.rename(temp_name, name)
        )
        self.discard(temp_name)
        return created

    def discard(self, name: str) -> bool:
        """Delete ``name`` and return True if this run created it. Otherwise leave it in place and return False."""
        if not self._made_here(name):
            return False
        self._fs.delete(self._at(name), True)
        _created_in_this_run.discard(self.path(name))
        return True

    def discard_at_exit(self, name: str) -> None:
        """Mark ``name`` for deletion on application exit if this run created it."""
        if self._made_here(name):
            self._fs.deleteOnExit(self._at(name))

    def _link(self, name: str, new_name: str) -> bool:
        try:
            os.link(
                *(
                    self.path(file_name).removeprefix("file:")
                    for file_name in (name, new_name)
                )
            )
        except FileExistsError:
            return False
        except OSError:
            # Fall back to a rename on mounts that do not support hard links.
            return self.rename(name, new_name)
        _created_in_this_run.add(self.path(new_name))
        return True

    def _made_here(self, name: str) -> bool:
        parts = name.split("/")
        path_prefixes = ("/".join(parts[: depth + 1]) for depth in range(len(parts)))
        return ".." not in parts and any(
            self.path(prefix) in _created_in_this_run for prefix in path_prefixes
        )

    def _at(self, name: str):
        return self._hadoop_path(self.path(name))
