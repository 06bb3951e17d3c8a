"""List directories and write marker files on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A local, HDFS or object-store directory, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        filesystem, hadoop_path = self._locate()
        return filesystem.makeQualified(hadoop_path).toString()

    def exists(self) -> bool:
        filesystem, hadoop_path = self._locate()
        return filesystem.exists(hadoop_path)

    def create(self) -> None:
        filesystem, hadoop_path = self._locate()
        filesystem.mkdirs(hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        filesystem, hadoop_path = self._locate()
        if not filesystem.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
        )

    def write_text(self, name: str, text: str = "") -> None:
        filesystem, hadoop_path = (self / name)._locate()
        stream = filesystem.create(hadoop_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        filesystem, hadoop_path = (self / name)._locate()
        stream = filesystem.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _locate(self):
        hadoop_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )


class Journal:
    """A set of entries, such as completed stages, each recorded atomically as an empty marker file."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def record(self, entry: object) -> None:
        self._folder.write_text(str(entry))

    def entries(self) -> list[str]:
        return self._folder.names()

    def highest(self) -> int:
        """Return the largest recorded number, or 0 if the journal is empty."""
        return max(map(int, self.entries()), default=0)
