"""Basic file operations for any Hadoop-compatible file system."""

from bisect import bisect_left
from typing import NamedTuple

from pyspark.sql import SparkSession

COMPRESSION = "zstd"


class FileInfo(NamedTuple):
    """Metadata for one file in a directory listing."""

    path: str
    size: int
    modified: int


class Folder:
    """A directory accessed through the session's Hadoop configuration. Names are relative to its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI."""
        return self._fs.makeQualified(self._at("")).toUri().toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the file or directory exists."""
        return self._fs.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """Return the names of a directory's immediate children, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._at(name))
        )

    def numbers(self, label: str) -> list[int]:
        """Return N for each subdirectory named ``label=N``, in ascending order."""
        prefix = f"{label}="
        return sorted(
            int(name[len(prefix) :]) for name in self.names() if name.startswith(prefix)
        )

    def last_number(self, label: str) -> int:
        """Return the highest N among the ``label=N`` subdirectories, or -1 if there are none.

        Uses exponential search to avoid a full listing, so numbering must be contiguous from 0.
        """
        upper_bound = 1
        while self.exists(f"{label}={upper_bound - 1}"):
            upper_bound *= 2
        candidates = range(upper_bound // 2, upper_bound - 1)
        return (
            candidates.start
            + bisect_left(
                candidates, True, key=lambda n: not self.exists(f"{label}={n}")
            )
            - 1
        )

    def files(self) -> list[FileInfo]:
        """List all files recursively. Intended for small directories such as the zone lookup."""
        file_infos = []
        entries = self._fs.listFiles(self._at(""), True)
        while entries.hasNext():
            entry = entries.next()
            path = entry.getPath().toString()
            file_infos.append(
                FileInfo(path, entry.getLen(), entry.getModificationTime())
            )
        return sorted(file_infos)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def parquet_layout(self, name: str = "") -> str:
        """Read the physical schema from a Parquet file's footer."""
        parquet = self._jvm.org.apache.parquet
        skip_row_groups = (
            parquet.format.converter.ParquetMetadataConverter.SKIP_ROW_GROUPS
        )
        footer = parquet.hadoop.ParquetFileReader.readFooter(
            self._fs.getConf(), self._at(name), skip_row_groups
        )
        return footer.getFileMetaData().getSchema().toString()

    def read_through(self, name: str = "") -> None:
        """Read and discard a whole file, raising if any of it cannot be read from storage."""
        stream = self._fs.open(self._at(name))
        try:
            stream.transferTo(self._jvm.java.io.OutputStream.nullOutputStream())
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file; an existing file is never overwritten."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file; an existing file is never overwritten."""
        stream = self._fs.create(self._at(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename in a single operation, failing if ``new_name`` already exists."""
        renamed = not self.exists(new_name) and self._fs.rename(
            self._at(name), self._at(new_name)
        )
        # If the target directory was created concurrently, Hadoop moves the source inside it.
        if not renamed or self.exists(f"{new_name}/{name}"):
            raise FileExistsError(f"{self.path}/{new_name} was written by another job")

    def remove(self) -> None:
        """Delete the directory recursively. Only used for scratch tables."""
        self._fs.delete(self._at(""), True)
