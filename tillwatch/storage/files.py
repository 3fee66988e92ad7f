"""Read and write small metadata files on Spark's configured file system (HDFS, object store or local disk)."""

import uuid

from pyspark.sql import SparkSession

# By default, the file stream source silently skips files modified more than a week before the newest file.
ANY_FILE_AGE = "36500d"


class Folder:
    """A folder accessed through the session's Hadoop FileSystem API. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._new_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._path = self._files.makeQualified(self._new_path(path))

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._path.toUri().toString()

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """List the names of the files and subfolders, non-recursively."""
        if not self._files.exists(self._path):
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def has(self, name: str) -> bool:
        return self._files.exists(self._new_path(self._path, name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._new_path(self._path, f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._new_path(self._path, name)
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"{target_path.toString()} was written by another job"
            )


class OwnedFolder(Folder):
    """A uniquely named folder created under ``parent`` on construction. Only these folders can be deleted."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/work-{uuid.uuid4().hex}")
        self.create()

    def remove(self) -> None:
        self._files.delete(self._path, True)
