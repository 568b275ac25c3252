"""Helpers for the shared working directory and for basic file operations on any Hadoop-compatible file system."""

import copy
import logging
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="orderflow-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def resolve_job_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, or else a unique job directory under the shared directory."""
    if output_dir:
        return output_dir.rstrip("/")
    job_dir = f"{get_shared_dir(spark)}/job-{uuid.uuid4().hex}"
    logger.info("Writing to %s", job_dir)
    return job_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so it is computed once and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def run_writes_concurrently(spark: SparkSession, *writes: Callable[[], object]) -> None:
    """Run independent writes concurrently, since a small write leaves most of the cluster idle."""
    with ThreadPoolExecutor(len(writes)) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]:
            future.result()


class Location:
    """A file or directory, accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._parse = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop_path = self._parse(path)
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        child._hadoop_path = self._parse(child.path)
        return child

    def qualified(self) -> str:
        """Return the fully qualified path, with scheme and authority, so it resolves the same way on every node."""
        return self._fs.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        """Check whether a file or directory exists at this path."""
        return self._fs.exists(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of this directory's non-hidden entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def matching_folders(self) -> list[str]:
        """Expand this path as a glob pattern and return the fully qualified paths of the matching directories."""
        matches = self._fs.globStatus(self._hadoop_path) or ()
        return [
            status.getPath().toString() for status in matches if status.isDirectory()
        ]

    def read_text(self) -> str:
        """Read the entire contents of a small UTF-8 file."""
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Atomically create a small file. Never overwrites an existing file."""
        if self.exists():
            raise FileExistsError(self.path)
        temp_path = self._parse(self._hadoop_path.getParent(), f".{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._hadoop_path):
            raise FileExistsError(self.path)

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory. Never overwrites an existing target."""
        self._fs.mkdirs(target._hadoop_path.getParent())
        if target.exists() or not self._fs.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"{self.path} can't be moved to {target.path}")

    def set_modified(self, epoch_millis: int) -> None:
        """Set the file's modification time, if the file system supports it."""
        self._fs.setTimes(self._hadoop_path, epoch_millis, -1)
