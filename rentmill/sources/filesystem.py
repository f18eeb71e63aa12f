"""Small-file I/O and directory listing through Spark's configured Hadoop FileSystem."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._system = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._location = self._system.makeQualified(hadoop_path)

    @property
    def path(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._location.toString()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of entries matching a glob pattern."""
        statuses = self._system.globStatus(self._child(pattern)) or []
        return sorted(status.getPath().getName() for status in statuses)

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order without fetching the others from the JVM."""
        statuses = self._system.globStatus(self._child(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def has(self, name: str) -> bool:
        """Return whether an entry with this name exists."""
        return self._system.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Atomically create a small file by renaming a temp file, failing if it already exists."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def remove(self) -> None:
        """Delete the directory recursively. Use only on temp directories this job created."""
        self._system.delete(self._location, True)

    def _child(self, name: str):
        return self._new_path(self._location, name)
