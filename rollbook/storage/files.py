"""Small-file operations on whichever file system Spark is configured for."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or folder, resolved with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, as accepted by Spark's readers and writers."""
        return self._fs.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the path as a percent-encoded URI."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def file_count(self) -> int:
        """Count the files under this folder recursively."""
        return self._fs.getContentSummary(self._path).getFileCount()

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subfolders."""
        entries = self._fs.listStatus(self._path)
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> bool:
        """Create the file atomically. Return False if it already exists."""
        if self.exists():
            return False
        temp_path = self._new_path(self._path.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return self._fs.rename(temp_path, self._path)


class ManagedFolder(Location):
    """A new, uniquely named folder owned by this process. Rollbook deletes no other folders."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        super().__init__(spark, f"{parent}/{prefix}{uuid.uuid4().hex}")

    def remove(self, subfolder: str = "") -> None:
        """Delete the folder recursively, or only ``subfolder`` if given."""
        self._fs.delete(
            self._new_path(self._path, subfolder) if subfolder else self._path, True
        )

    def remove_at_exit(self) -> None:
        """Register the folder for deletion when the application exits."""
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)
