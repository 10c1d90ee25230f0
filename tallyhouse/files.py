"""Path abstraction for any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_CHUNK_BYTES = 512


class Location:
    """A file or directory, accessed through the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str, parent: Location | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._parent = parent

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}", self)

    def __repr__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @cached_property
    def _path_class(self):
        return (
            self._parent._path_class
            if self._parent
            else getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")
        )

    @cached_property
    def hadoop_path(self):
        return self._path_class(self.path)

    @cached_property
    def file_system(self):
        if self._parent:
            return self._parent.file_system
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, as required by readers outside Spark."""
        return self.file_system.makeQualified(self.hadoop_path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def is_folder(self) -> bool:
        return self.file_system.isDirectory(self.hadoop_path)

    def children(self) -> list[Location]:
        """List entries sorted by name, excluding those Spark treats as hidden (``_name`` and ``.name``)."""
        return [
            entry for entry in self._entries() if not entry.name.startswith(("_", "."))
        ]

    def matching(self, pattern: str) -> list[Location]:
        """List entries whose names match a glob pattern, including hidden ones."""
        return self._entries(
            getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
        )

    def _entries(self, *filters) -> list[Location]:
        statuses = (
            self.file_system.listStatus(self.hadoop_path, *filters)
            if self.is_folder()
            else []
        )
        return [
            self / name
            for name in sorted(status.getPath().getName() for status in statuses)
        ]

    def parts(self) -> list[Location]:
        """Return this directory's non-hidden entries, or ``[self]`` for a file."""
        return self.children() if self.is_folder() else [self]

    def create_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``. Raise ``OSError`` rather than overwrite an existing target."""
        if target.exists() or not self.file_system.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise OSError(f"cannot move {self} to {target}")

    def read_bytes(self) -> bytes:
        with closing(self.file_system.open(self.hadoop_path)) as stream:
            return bytes(stream.readAllBytes())

    def first_line(self) -> bytes:
        """Read the bytes before the first line feed, with no length limit. ``.gz`` files are decompressed."""
        buffer = b""
        with closing(self.file_system.open(self.hadoop_path)) as stream:
            try:
                reader = (
                    self.spark._jvm.java.util.zip.GZIPInputStream(stream)
                    if self.path.endswith(".gz")
                    else stream
                )
                while b"\n" not in buffer and (
                    chunk := reader.readNBytes(_CHUNK_BYTES + len(buffer))
                ):
                    buffer += chunk
            except Py4JJavaError as error:
                raise OSError(error.java_exception.getMessage()) from None
        return buffer.partition(b"\n")[0]

    def create_file(self, name: str, text: str) -> None:
        """Atomically create a small file in this directory by writing a temporary file and renaming it."""
        temp_file = self / f"{name}.pending"
        with closing(self.file_system.create(temp_file.hadoop_path)) as stream:
            stream.write(bytearray(text.encode()))
        temp_file.move_to(self / name)
