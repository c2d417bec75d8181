"""Small-file operations built on the Hadoop FileSystem API, so they work on any storage Spark can write to."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, in the same format as ``glob``."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        return [status.getPath().toString() for status in self._matches(pattern)]

    def last_match(self, pattern: str) -> str | None:
        """Return the last matching path in sort order, or ``None`` if nothing matches."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        with self.temporary_path(f"{path}.draft") as temp_path:
            stream = self._fs.create(self._path(temp_path), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()
            if self.exists(path) or not self._fs.rename(
                self._path(temp_path), self._path(path)
            ):
                raise FileExistsError(path)

    @contextmanager
    def temporary_path(self, prefix: str) -> Iterator[str]:
        """Yield a new, unique path and delete it recursively on exit. No other path is ever deleted."""
        path = f"{prefix}-{uuid4().hex}"
        try:
            yield path
        finally:
            self._fs.delete(self._path(path), True)

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._path(pattern)) or []
