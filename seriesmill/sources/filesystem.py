"""File operations that the DataFrame API does not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A directory on a local or shared file system. All names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        context = spark.sparkContext
        self._path_class = context._jvm.org.apache.hadoop.fs.Path
        root = self._path_class(path)
        self._system = root.getFileSystem(context._jsc.hadoopConfiguration())
        self._root = self._system.makeQualified(root)

    def _child(self, name: str) -> object:
        return self._path_class(self._root, name)

    @property
    def location(self) -> str:
        """The fully qualified path, including scheme and host."""
        return self._root.toString()

    @property
    def uri_path(self) -> str:
        """The absolute, percent-encoded path, without scheme or host."""
        return self._root.toUri().getRawPath().rstrip("/")

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._child(name))

    def names(self, name: str = ".") -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._child(name))
        )

    def partitions(self, name: str, column: str) -> list[str]:
        """List the partition values of ``column`` in a subdirectory."""
        return [
            child.removeprefix(f"{column}=")
            for child in self.names(name)
            if child.startswith(f"{column}=")
        ]

    def make(self, name: str) -> None:
        """Create a subdirectory and any missing parents."""
        self._system.mkdirs(self._child(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. The destination must not exist."""
        if self.exists(new_name) or not self._system.rename(
            self._child(name), self._child(new_name)
        ):
            raise OSError(
                f"Could not rename {name} to {new_name} in {self._root.toString()}."
            )

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file."""
        stream = self._system.create(self._child(name))
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        self.write_text(f"{name}.pending", text)
        self.rename(f"{name}.pending", name)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
