"""Folder operations missing from the DataFrame API, for any file system that Spark supports."""

from __future__ import annotations

import uuid
from pathlib import Path
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        fs, path = self._located()
        return fs.exists(path)

    def parent(self) -> Folder:
        """Return the parent folder."""
        fs, path = self._located()
        return Folder(self.spark, fs.makeQualified(path).getParent().toString())

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [name for (name,) in self.entries(pattern)]

    def entries(self, pattern: str) -> list[list[str]]:
        """Return sorted glob matches, each as a list with one path component per pattern level.

        Matches are fetched from the JVM as a single string to avoid three Py4J calls per match.
        """
        fs, glob = (self / pattern)._located()
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.globStatus(glob)
        )
        joined = paths and _to_scala_seq(self.spark, paths).mkString("\0")
        depth = pattern.count("/") + 1
        return (
            sorted(path.split("/")[-depth:] for path in joined.split("\0"))
            if joined
            else []
        )

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        fs, path = self._located()
        return fs.makeQualified(path).toUri().toString()

    def mounted_path(self) -> Path | None:
        """Return the local file system path, or None if the folder is in remote storage."""
        parsed_uri = urlsplit(self.uri())
        return Path(unquote(parsed_uri.path)) if parsed_uri.scheme == "file" else None

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        fs, path = self._located()
        return fs.getContentSummary(path).getLength()

    def create(self) -> None:
        """Create the folder and its parents."""
        fs, path = self._located()
        fs.mkdirs(path)

    def copy_to(self, target: Folder) -> None:
        """Copy the small file at this path to `target`, which must not exist yet."""
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        file_util = self._java("org.apache.hadoop.fs.FileUtil")
        file_util.copy(*self._located(), *target._located(), False, False, hadoop_conf)

    def move_onto(self, target: Folder) -> None:
        """Atomically move the file at this path to `target`, overwriting any existing file."""
        (fs, path), (_, target_path) = self._located(), target._located()
        # Only some file systems let a plain rename overwrite an existing file.
        can_rename = fs.getUri().getScheme() == "file" or not fs.exists(target_path)
        if not (can_rename and fs.rename(path, target_path)):
            rename_options = self._java("org.apache.hadoop.fs.Options$Rename")
            overwrite = self.spark.sparkContext._gateway.new_array(rename_options, 1)
            overwrite[0] = rename_options.OVERWRITE
            file_context_cls = self._java("org.apache.hadoop.fs.FileContext")
            file_context = file_context_cls.getFileContext(fs.getUri(), fs.getConf())
            file_context.rename(path, target_path, overwrite)

    def _located(self):
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _java(self, name: str):
        return getattr(self.spark._jvm, name)


class TemporaryFolder(Folder):
    """A new, randomly named folder that is deleted when the application exits."""

    def __init__(self, parent: Folder, purpose: str) -> None:
        super().__init__(
            parent.spark, f"{parent.path}/priceloom-{purpose}-{uuid.uuid4().hex}"
        )
        fs, path = self._located()
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        fs, path = self._located()
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)


def input_files(df: DataFrame) -> DataFrame:
    """Return the `path` of each input file of `df`, without moving the list out of the JVM."""
    spark = df.sparkSession
    paths = _to_scala_seq(spark, df._jdf.inputFiles())
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, encoder).toDF(), spark
    ).toDF("path")


def _to_scala_seq(spark: SparkSession, array):
    return getattr(spark._jvm, "scala.runtime.ScalaRunTime").genericWrapArray(array)
