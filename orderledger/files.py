"""File operations on any file system Spark is configured for (HDFS, an object store, local disk)."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class FilePrefix(NamedTuple):
    """The first ``length`` bytes of a file."""

    file: HadoopPath
    length: int


class DataFile(NamedTuple):
    """Metadata for one of a table's data files. Instances sort by modification time."""

    changed_at: int
    path: str
    size: int


class HadoopPath:
    """A file or directory accessed through Hadoop's ``FileSystem`` API. No method overwrites an existing path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    @property
    def absolute(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    @property
    def uri(self) -> str:
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isDirectory()

    def names(self) -> list[str]:
        """Return the sorted entry names of this directory, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def data_files(self) -> Iterator[DataFile]:
        """Yield this file, or the files Spark reads from this directory and its partitions, skipping hidden files."""
        for status in self._fs.listStatus(self._path) if self.exists() else ():
            path = status.getPath().toString()
            name = path.rpartition("/")[2]
            if name.startswith(("_", ".")) or name.endswith("._COPYING_"):
                continue
            if not status.isDirectory():
                yield DataFile(status.getModificationTime(), path, status.getLen())
            elif "=" in name:
                yield from HadoopPath(self.spark, path).data_files()

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, *parts: str | FilePrefix) -> None:
        """Create a file atomically by writing to a hidden temporary file and renaming it.

        ``FilePrefix`` parts are streamed through a small buffer inside the JVM, so they can be of any size.
        """
        copy_bytes = getattr(self.spark._jvm, "org.apache.commons.io.IOUtils").copyLarge
        temp_file = HadoopPath(
            self.spark, f"{self.path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        )
        with closing(self._fs.create(temp_file._path, False)) as output_stream:
            for part in parts:
                if isinstance(part, str):
                    output_stream.write(part.encode())
                    continue
                with closing(part.file._fs.open(part.file._path)) as input_stream:
                    copy_bytes(input_stream, output_stream, 0, part.length)
        temp_file.rename_to(self)

    def rename_to(self, target: HadoopPath) -> None:
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(target.path)

    def subfolder_until_exit(self, prefix: str) -> HadoopPath:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(temp_dir._path)
        self._fs.deleteOnExit(temp_dir._path)
        return temp_dir

    @contextmanager
    def temporary_subfolder(self) -> Iterator[HadoopPath]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        temp_dir = self / uuid.uuid4().hex
        self._fs.mkdirs(temp_dir._path)
        try:
            yield temp_dir
        finally:
            self._fs.delete(temp_dir._path, True)
