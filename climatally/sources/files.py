"""Read and write small control files through the Hadoop FileSystem API."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_class(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def address(self) -> str:
        """The fully qualified URI of the directory."""
        return self._system.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """List file and subdirectory names in sorted order, without recursing."""
        if not self._system.exists(self._path):
            return []
        entries = self._system.listStatus(self._path)
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._path_class(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a UTF-8 text file using `add_bytes`."""
        self.add_bytes(name, text.encode())

    def add_bytes(self, name: str, content: bytes) -> None:
        """Create a file by writing and renaming a temp file, so partial writes are never visible."""
        temp_name = f".{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path_class(self._path, temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file, failing if the target already exists."""
        source, target = (
            self._path_class(self._path, file_name) for file_name in (name, new_name)
        )
        if self._system.exists(target) or not self._system.rename(source, target):
            raise FileExistsError(f"{target.toString()} was written by another job")
