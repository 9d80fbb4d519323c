"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import io
import re
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class StorageFolder:
    """A directory on HDFS, an object store or a local disk. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._files.makeQualified(self._hadoop_path(path)).toString()
        # The path with glob metacharacters escaped, for use as a pattern prefix.
        self.literal_path = re.sub(r"([*?\[\]{}\\])", r"\\\1", self.path)
        self._fetched: dict[str, list[dict]] = {}

    def _at(self, rel_path: str):
        return self._hadoop_path(f"{self.path}/{rel_path}")

    def sql_string(self, rel_path: str) -> str:
        """Return the full path as an escaped SQL string literal."""
        return "'" + re.sub(r"(['\\])", r"\\\1", f"{self.path}/{rel_path}") + "'"

    def sql_name(self, pattern: str) -> str:
        """Return the full glob pattern as a quoted SQL identifier, to follow a format prefix like ``parquet.``."""
        return "`" + f"{self.literal_path}/{pattern}".replace("`", "``") + "`"

    def has(self, rel_path: str) -> bool:
        return self._files.exists(self._at(rel_path))

    def is_folder(self, rel_path: str) -> bool:
        return self._files.getFileStatus(self._at(rel_path)).isDirectory()

    def modified_at(self, rel_path: str) -> int:
        """Return the modification time in milliseconds since the epoch."""
        return self._files.getFileStatus(self._at(rel_path)).getModificationTime()

    def usage(self, rel_path: str) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes for a path."""
        summary = self._files.getContentSummary(self._at(rel_path))
        return summary.getFileCount(), summary.getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a Hadoop glob pattern."""
        statuses = (
            self._files.globStatus(self._hadoop_path(f"{self.literal_path}/{pattern}"))
            or []
        )
        return sorted(
            status.getPath().toString()[len(self.path) + 1 :] for status in statuses
        )

    def touch(self, rel_path: str) -> None:
        self._files.create(self._at(rel_path), False).close()

    def read_rows(self, rel_path: str) -> list[dict]:
        """Read the rows of a file written by ``write_rows``. The file is immutable, so the result is cached."""
        if rel_path not in self._fetched:
            self._fetched[rel_path] = (
                self._fetch(rel_path).read(use_threads=False).to_pylist()
            )
        return self._fetched[rel_path]

    def read_columns(self, rel_path: str) -> list[str]:
        """Return the column names of a file written by ``write_rows``."""
        return self._fetch(rel_path).schema_arrow.names

    def _fetch(self, rel_path: str) -> pq.ParquetFile:
        stream = self._files.open(self._at(rel_path))
        try:
            return pq.ParquetFile(pa.BufferReader(bytes(stream.readAllBytes())))
        finally:
            stream.close()

    def write(self, rel_path: str, content: bytes) -> None:
        """Write a small new file via a hidden temp file and a rename, so readers never see a partial write."""
        temp_path = f"_{uuid.uuid4().hex}"
        stream = self._files.create(self._at(temp_path))
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_path, rel_path)

    def write_rows(self, rel_path: str, rows: list[dict], schema: StructType) -> None:
        """Write a few metadata rows to a new Parquet file from the driver, without waiting for a free executor."""
        buffer = io.BytesIO()
        pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), buffer)
        self.write(rel_path, buffer.getvalue())

    def rename(self, src_path: str, dst_path: str) -> None:
        """Rename a file or directory. The destination must not already exist."""
        self._files.mkdirs(self._at(dst_path).getParent())
        if self.has(dst_path) or not self._files.rename(
            self._at(src_path), self._at(dst_path)
        ):
            raise (FileExistsError if self.has(dst_path) else OSError)(
                f"Could not publish {self.path}/{dst_path}"
            )
