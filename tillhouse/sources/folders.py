"""Utilities for Hadoop-compatible file systems and the shared scratch space."""

import tempfile
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import is_local

SCRATCH_SETTING = "spark.checkpoint.dir"


def unique_name() -> str:
    """Generate a file name that is unique across runs."""
    return "x" + uuid.uuid4().hex


@dataclass(frozen=True)
class Location:
    """A file or folder accessed through the Hadoop FileSystem API, which also supports HDFS and object stores."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def is_posix(self) -> bool:
        """Return whether this path is on a local or mounted file system."""
        return self._files.getUri().getScheme() == "file"

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def make_folder(self) -> "Location":
        self._files.mkdirs(self._handle)
        return self

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._handle)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_name(self) -> str | None:
        """Return the last entry of :meth:`names` without transferring the full listing from the JVM."""
        sorted_statuses = self._files.globStatus((self / "[^._]*")._handle)
        return sorted_statuses[-1].getPath().getName() if sorted_statuses else None

    def glob(self, pattern: str) -> list["Location"]:
        matches = self._files.globStatus((self / pattern)._handle) or []
        return [Location(self.spark, match.getPath().toString()) for match in matches]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._handle).getLength()

    def read_text(self) -> str:
        stream = self._files.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically write a small text file to this folder, without overwriting an existing file."""
        temp_file = self / f".{unique_name()}"
        stream = self._files.create(temp_file._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def move_to(self, target: "Location") -> None:
        if target.exists() or not self._files.rename(self._handle, target._handle):
            error_type = FileExistsError if target.exists() else OSError
            raise error_type(f"could not move {self.path} to {target.path}")

    def new_folder(self) -> "OwnFolder":
        """Create a uniquely named subfolder."""
        return OwnFolder(self.spark, (self / unique_name()).make_folder().path)


class OwnFolder(Location):
    """A folder created by the current run, and therefore safe for it to delete."""

    def remove(self) -> None:
        self._files.delete(self._handle, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._handle)


def create_scratch_folder(spark: SparkSession) -> OwnFolder:
    """Create a temporary folder that is accessible to all executors and deleted when the application exits.

    The folder is created under the shared path configured in ``spark.checkpoint.dir``. Only a local session
    may leave that unset.
    """
    root = (
        spark.conf.get(SCRATCH_SETTING, None) or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise ValueError(
                f"set {SCRATCH_SETTING} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        root = spark.sparkContext.getCheckpointDir()
    folder = Location(spark, root).new_folder()
    folder.remove_at_exit()
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch space to truncate its lineage and survive executor loss."""
    path = (create_scratch_folder(rows.sparkSession) / "rows").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
