"""Small-file I/O and listings on any file system available to the session (HDFS, object storage, local disk)."""

from contextlib import closing
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop file system. Names are relative to its root."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = str(root).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(str(root)).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI of the folder, which resolves to the same location in any process."""
        return self._fs.makeQualified(self._hadoop_path(self.root)).toString()

    def path(self, name: str) -> str:
        """Return the full path for a relative name."""
        return f"{self.root}/{name}"

    def names(self, pattern: str) -> list[str]:
        """List the base names of the paths that match a glob pattern, sorted by path."""
        return [match.getPath().getName() for match in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of :meth:`names` without fetching the others, or ``None`` if nothing matches."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a file as text. Raise ``OSError`` if it cannot be read."""
        try:
            with closing(self._fs.open(self._at(name))) as stream:
                return bytes(stream.readAllBytes()).decode()
        except Py4JJavaError as error:
            raise OSError(
                f"cannot read {self.path(name)}: {error.java_exception.getMessage()}"
            ) from error

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        target_path = self._at(name)
        temp_path = self._at(f"{name}.{uuid4().hex}.tmp")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(self.path(name))

    def _at(self, name: str):
        return self._hadoop_path(self.path(name))

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._at(pattern)) or []
