"""Directory operations used for publishing, on any file system Spark is configured for."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._file_system.exists(self._resolve(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted full paths that match a glob pattern."""
        matches = self._file_system.globStatus(self._resolve(pattern)) or []
        return sorted(match.getPath().toString() for match in matches)

    def file_sizes(self, full_pattern: str) -> list[int]:
        """Return file sizes in bytes for a full-path glob pattern built from a `find` result."""
        matches = self._file_system.globStatus(self._hadoop_path(full_pattern)) or []
        return [match.getLen() for match in matches]

    def rename(self, source: str, target: str) -> None:
        """Rename a directory in a single operation, failing if ``target`` already exists."""
        self._file_system.mkdirs(self._resolve(target).getParent())
        if self.exists(target):
            raise FileExistsError(f"{self.path}/{target} already exists.")
        renamed = self._file_system.rename(self._resolve(source), self._resolve(target))
        # If a concurrent writer has just created the target, Hadoop moves the source into it and
        # still reports success.
        if not renamed or self.exists(f"{target}/{source.rpartition('/')[2]}"):
            raise OSError(f"Could not rename {self.path}/{source} to {target}.")

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file, failing if it already exists."""
        stream = self._file_system.create(self._resolve(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class TemporaryFolder(Folder):
    """A new, uniquely named directory under ``parent``, deleted by `discard` or on application exit.

    These are the only directories that this library deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/temporary-{uuid.uuid4().hex}")
        self._created = self._hadoop_path(self.path)
        self._file_system.mkdirs(self._created)
        self._file_system.deleteOnExit(self._created)

    def discard(self) -> None:
        self._file_system.delete(self._created, True)
        self._file_system.cancelDeleteOnExit(self._created)
