"""File system operations that Spark's readers and writers do not provide.

They use the session's Hadoop FileSystem API, so any path that Spark can read is supported.
"""

import os
import shutil
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Folders on a mounted disk with at least this many entries are deleted in parallel by Spark tasks.
MANY_ENTRIES = 1000


class Folder:
    """A folder on shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self._context = spark.sparkContext
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def locate(self) -> str:
        """Return the fully qualified URI of the folder or file at this path."""
        if not self._files.exists(self._path):
            raise FileNotFoundError(f"{self._path.toString()} does not exist")
        return self._files.makeQualified(self._path).toString()

    def mounted_path(self) -> str | None:
        """Return the local OS path, or None if the folder is not on a mounted disk."""
        uri = self._files.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def measure(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes for this path."""
        summary = self._files.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the folder recursively. Use only on a folder that the caller has just written.

        Mounted disks delete file by file, so a large folder's subfolders are deleted in parallel.
        """
        local_path = self.mounted_path()
        names = (
            os.listdir(local_path) if local_path and os.path.isdir(local_path) else []
        )
        try:
            if len(names) >= MANY_ENTRIES:
                paths_rdd = self._context.parallelize(
                    [f"{local_path}/{name}" for name in names]
                )
                paths_rdd.foreach(partial(shutil.rmtree, ignore_errors=True))
        finally:
            self._files.delete(self._path, True)

    def hand_over(self, name: str, target: str) -> None:
        """Move a file or subfolder that the caller has just written to ``target``."""
        if not self._files.rename(
            self._child(name), self._jvm.org.apache.hadoop.fs.Path(target)
        ):
            raise OSError(f"{name} could not be moved to {target}")

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._path):
            return []
        # Fetch all paths from the JVM as one string to avoid three Py4J calls per entry.
        statuses = self._files.listStatus(self._path)
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        joined = _to_scala_seq(self._jvm, paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in joined.split("\0") if path)

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with this name."""
        return self._files.exists(self._child(name))

    def publish_text(self, name: str, text: str) -> None:
        """Create a small text file atomically, so readers never see a partial write."""
        target = self._child(name)
        temp_path = self._child(f"_draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, target):
            raise FileExistsError(f"{target.toString()} was created by another writer")

    def _child(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self._path, name)


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file of ``df``, including empty files that the scan skips.

    The file list is already in the JVM and is not copied to Python.
    """
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    uris = _to_scala_seq(jvm, df._jdf.inputFiles())
    uris_rdd = spark._jsc.parallelize(
        jvm.scala.jdk.javaapi.CollectionConverters.asJava(uris)
    ).rdd()
    uris_ds = spark._jsparkSession.createDataset(
        uris_rdd, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uris_ds.toDF(), spark).toDF("uri")


def _to_scala_seq(jvm, array):
    return jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(array)
