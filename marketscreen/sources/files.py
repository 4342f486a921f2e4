"""Small-file I/O through the Hadoop API, which uses the cluster's file systems and credentials."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system that Spark can access. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._scala = spark._jvm.scala
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted entry names, fetched from the JVM as a single string."""
        if not self._system.exists(self._path):
            return []
        paths = self._hadoop.fs.FileUtil.stat2Paths(self._system.listStatus(self._path))
        listing = self._scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.split("\n") if path)

    def has(self, name: str) -> bool:
        return self._system.exists(self._path.suffix(f"/{name}"))

    def read(self, name: str) -> str:
        stream = self._system.open(self._path.suffix(f"/{name}"))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def publish(self, name: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(f"/_draft-{uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(
            temp_path, self._path.suffix(f"/{name}")
        ):
            raise FileExistsError(
                f"another writer got to {self._path.toString()}/{name} first"
            )
