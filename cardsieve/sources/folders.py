"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can access."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, url_decode

from cardsieve.runtime import derive_session


def small_file_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader tuned for export folders, which often hold many files of a few kilobytes.

    By default, Spark counts each file as at least 4 MB and would start a task for every 32 files.
    """
    return derive_session(spark, {"spark.sql.files.openCostInBytes": "256k"}).read


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the `path` of each input file, using Spark's existing file listing for the scan."""
    spark = df.sparkSession
    # Keep the paths in the JVM; `DataFrame.inputFiles` would transfer them all to Python.
    jvm = spark.sparkContext._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(df._jdf.inputFiles())
    dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    decoded_uri = url_decode(replace("value", lit("+"), lit("%2B")))
    path = regexp_replace(decoded_uri, r"\A(\w+):///", "$1:/")
    return DataFrame(dataset.toDF(), spark).select(path.alias("path"))


class Folder:
    """List and rename a folder's entries, and read and write small files. Never deletes data."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        hadoop_path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._fs.makeQualified(hadoop_path)

    def _child(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self._root, name)

    def path(self, name: str = ".") -> str:
        """Return an entry's fully qualified path. Already qualified paths are unchanged."""
        return self._child(name).toString()

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self, name: str = ".") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        entries = self._fs.globStatus(self._child(f"{name}/*")) or []
        return [entry.getPath().getName() for entry in entries]

    def make(self, name: str) -> None:
        self._fs.mkdirs(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a file; raise if it exists."""
        stream = self._fs.create(self._child(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, src: str, dst: str) -> None:
        """Rename an entry; raise if the destination exists."""
        if self.exists(dst):
            raise FileExistsError(f"{self.path(dst)} already exists.")
        if not self._fs.rename(self._child(src), self._child(dst)):
            raise OSError(f"Could not rename {self.path(src)} to {self.path(dst)}.")
