"""Tables on shared storage that grow by whole batches, each of which counts once or not at all.

A batch's rows are written to a new folder. They count from the moment that a small commit file names this
folder, and that file is moved into place only if no other has its name. A run that dies before leaves rows
that nobody reads, a repeated batch is refused, and of two runs that write the same batch one is refused.
"""

from __future__ import annotations

import json
import uuid
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from .sinks import write_partitioned


class ConcurrentWriteError(RuntimeError):
    """Raised when another run has changed a table since this run read it."""


class BatchTable:
    """The committed batches below ``path``. Reading lists one small file for each batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        context = spark.sparkContext
        self._hadoop = context._jvm.org.apache.hadoop.fs
        self._fs = self._hadoop.Path(self.path).getFileSystem(context._jsc.hadoopConfiguration())
        root = self._fs.makeQualified(self._hadoop.Path(self.path)).toUri()
        self._files = self._hadoop.FileContext.getFileContext(root, context._jsc.hadoopConfiguration())

    def _commit_file(self, name: str):
        return self._qualified(f"{self.path}/commits/batch-{quote(name, safe='')}.json")

    def _qualified(self, path: str):
        return self._fs.makeQualified(self._hadoop.Path(path))

    def has(self, name: str) -> bool:
        return self._fs.exists(self._commit_file(name))

    def commit(self, name: str, rows: DataFrame, partition_by: list[str] | None = None) -> bool:
        """Writes and commits a batch; false, without any effect, if one of this name is there already."""
        if self.has(name):
            return False
        folder = uuid.uuid4().hex
        if partition_by:
            write_partitioned(rows, f"{self.path}/data/{folder}", partition_by)
        else:
            rows.write.parquet(f"{self.path}/data/{folder}")
        prepared = self._qualified(f"{self.path}/prepared/{folder}.json")
        out = self._fs.create(prepared, False)
        out.write(bytearray(json.dumps({"name": name, "folder": folder}).encode()))
        out.close()
        target = self._commit_file(name)
        self._fs.mkdirs(target.getParent())
        never_overwrite = self.spark.sparkContext._gateway.new_array(getattr(self._hadoop, "Options$Rename"), 0)
        try:
            self._files.rename(prepared, target, never_overwrite)
        except Py4JJavaError as e:
            if e.java_exception.getClass().getSimpleName() == "FileAlreadyExistsException":
                return False
            raise
        return True

    def folders(self) -> dict[str, str]:
        """The folder of each committed batch, by the batch's name."""
        if not self._fs.exists(self._hadoop.Path(f"{self.path}/commits")):
            return {}
        rows = self.spark.read.schema("name string, folder string").json(f"{self.path}/commits").collect()
        return {r.name: f"{self.path}/data/{r.folder}" for r in sorted(rows)}

    def read(self, schema: StructType | str, name: str | None = None) -> DataFrame:
        """Rows of all committed batches, or of the named one; none before the first commit.

        Partition columns are only read from a batch that is read alone.
        """
        reader, folders = self.spark.read.schema(schema), self.folders()
        if name is not None:
            return reader.parquet(folders[name])
        if not folders:
            return self.spark.createDataFrame([], schema)
        return reader.option("recursiveFileLookup", "true").parquet(*folders.values())


class SnapshotTable:
    """A table whose every version is one batch, so readers see the old or the new version, never a mixture."""

    def __init__(self, spark: SparkSession, path: str):
        self.batches = BatchTable(spark, path)

    def version(self) -> int:
        """Number of the current version; 0 before the first."""
        return max(map(int, self.batches.folders()), default=0)

    def read(self, version: int, schema: StructType | str) -> DataFrame:
        return self.batches.read(schema, str(version))

    def replace(self, rows: DataFrame, after: int, partition_by: list[str] | None = None) -> int:
        """Makes ``rows`` the version that follows ``after``, and returns its number."""
        if not self.batches.commit(str(after + 1), rows, partition_by):
            raise ConcurrentWriteError(f"{self.batches.path} has changed since version {after} was read; run again")
        return after + 1
