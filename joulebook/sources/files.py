"""File utilities built on the Hadoop FileSystem API, so they work on any file system Spark can write to."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """List the data files at a path. Raises `FileNotFoundError` if there are none."""
    return read_text_files(spark, [path])[1]


def read_text_files(
    spark: SparkSession, paths: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return the LF-delimited lines and the URIs of the data files at `paths`. A single path is listed only once."""
    if len(paths) > 1:
        for path in paths:
            list_data_files(spark, path)
    try:
        text_df = spark.read.text(list(paths), lineSep="\n")
        # Join in the JVM because `inputFiles` would make two Py4J calls per file. URIs cannot contain line feeds.
        joined_uris = getattr(spark._jvm, "org.apache.hadoop.util.StringUtils").join(
            "\n", text_df._jdf.inputFiles()
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        joined_uris = ""
    if paths and not joined_uris:
        raise FileNotFoundError(f"There is no file at {', '.join(paths)}")
    return text_df, joined_uris.split("\n") if joined_uris else []


class StoragePath:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Create a new file atomically by writing to a temporary path and renaming it."""
        temp_path = StoragePath(self._spark, f"{self.uri}.{uuid4().hex}.draft")
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path._path, self._path):
            raise FileExistsError(self.uri)


class ManagedFolder(StoragePath):
    """A directory with a unique random name. This is the only kind of `StoragePath` that can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._fs.delete(self._path, True)
