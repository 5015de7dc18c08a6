"""File utilities for any Hadoop-compatible file system that Spark is configured to access."""

import uuid

from pyspark.sql import SparkSession

# By default, a file stream source ignores files more than a week older than the newest file it has seen.
KEEP_OLD_FILES = {"maxFileAge": "36500d"}


class Folder:
    """A folder identified by a path or URI. Paths without a scheme resolve to the cluster's default file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._new_path = self._hadoop.Path
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._path = self._fs.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the folder doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def subfolders(self) -> list[str]:
        """Return the sorted names of the direct subfolders."""
        children = self._fs.listStatus(self._path) if self.exists() else []
        return sorted(
            status.getPath().getName() for status in children if status.isDirectory()
        )

    def has(self, name: str) -> bool:
        return self._fs.exists(self._new_path(self._path, name))

    def last_change(self) -> float:
        """Return the latest modification time of the folder or any file under it, in epoch seconds."""
        latest_ms = self._fs.getFileStatus(self._path).getModificationTime()
        files = self._fs.listFiles(self._path, True)
        while files.hasNext():
            latest_ms = max(latest_ms, files.next().getModificationTime())
        return latest_ms / 1000

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def write_text(self, name: str, text: str) -> None:
        stream = self._fs.create(self._new_path(self._path, name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def rename(self, target: str) -> None:
        """Atomically move the folder to ``target``, which must not already exist."""
        destination = self._new_path(target)
        self._fs.mkdirs(destination.getParent())
        if self._fs.exists(destination) or not self._fs.rename(self._path, destination):
            raise FileExistsError(
                f"Could not publish {self.uri} as {target}; is another job writing there?"
            )


class ManagedFolder(Folder):
    """A folder with a unique, generated name. This package never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def rename(self, target: str) -> None:
        super().rename(target)
        self._path = self._fs.makeQualified(self._new_path(target))
        self.uri = self._path.toString()

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self.create()
        self._fs.deleteOnExit(self._path)
