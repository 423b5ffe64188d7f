"""Small-file I/O and folder listings through Spark's configured Hadoop file system."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or folder, addressed by any path or URL that Spark can read."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = self._java_class("org.apache.hadoop.fs.Path")(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _java_class(self, name: str):
        return getattr(self._spark._jvm, name)

    def url(self) -> str:
        """Return the fully qualified URL, using the configured scheme and host for a bare path."""
        return self._file_system.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def children(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path)
        ]

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._file_system.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())

    def create_temporary_folder(self) -> None:
        """Create a new folder that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def remove_temporary_folder(self) -> None:
        """Delete the folder now, but only if this application created it as a temporary folder."""
        if self._file_system.cancelDeleteOnExit(self._path):
            self._file_system.delete(self._path, True)
