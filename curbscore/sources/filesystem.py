"""Basic file operations for any file system or object store that Spark can access."""

import posixpath
import re
import uuid

from pyspark.sql import SparkSession


def literal_pattern(path: str) -> str:
    """Escape glob characters in ``path``, for readers that treat every path as a glob pattern."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._settings = spark._jsc.hadoopConfiguration()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._store = self._path(path).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        return self._store.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._store.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._store.getContentSummary(self._path(path)).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match ``pattern``, sorted by name."""
        return [status.getPath().toString() for status in self._matches(pattern)]

    def last_match(self, pattern: str) -> str | None:
        """Return the last path by name that matches ``pattern``, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def read_text(self, path: str) -> str:
        stream = self._store.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_line(self, path: str) -> str | None:
        """Return the first line of an optionally compressed text file, or None if it is empty."""
        codec_factory = self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._settings
        )
        stream = self._store.open(self._path(path))
        java_io = self._jvm.java.io
        try:
            if codec := codec_factory.getCodec(self._path(path)):
                stream = codec.createInputStream(stream)
            return java_io.BufferedReader(
                java_io.InputStreamReader(stream, "UTF-8")
            ).readLine()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = f"{posixpath.dirname(path)}/_draft-{uuid.uuid4().hex}"
        stream = self._store.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self._store.mkdirs(self._path(posixpath.dirname(target)))
        if not self._store.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def _matches(self, pattern: str):
        return self._store.globStatus(self._path(pattern)) or []


class OwnedFolder(FileSystem):
    """A new, uniquely named directory under ``parent``.

    This is the only code that deletes files, and it can only delete the directory it created.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent)
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._made = self._path(self.path)
        self._store.mkdirs(self._made)

    def remove(self) -> None:
        self._store.cancelDeleteOnExit(self._made)
        self._store.delete(self._made, True)


class TemporaryFolder(OwnedFolder):
    """A temporary directory that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent, prefix)
        self._store.deleteOnExit(self._made)
