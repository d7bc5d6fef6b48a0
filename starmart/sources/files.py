"""Basic file operations on any file system Spark is configured for (HDFS, S3, local...)."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory that supports listing, reading and creating small files, but never deletes."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = self._java("org.apache.hadoop.fs.Path")(location)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._fs.exists(self._path):
            return []
        # Join the paths in the JVM, since one Py4J call per entry is slow.
        statuses = self._fs.listStatus(self._path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        lines = (
            self._java("scala.Predef")
            .genericWrapArray(paths)
            .mkString("\n")
            .splitlines()
        )
        return sorted(line.rpartition("/")[2] for line in lines)

    def read_text(self, name: str) -> str:
        """Return the contents of a UTF-8 file."""
        stream = self._fs.open(self._path.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a UTF-8 file with the same guarantees as ``create``."""
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raises FileExistsError if it already exists."""
        temp_path = self._path.suffix(f"/.pending-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        target_path = self._path.suffix(f"/{name}")
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(target_path.toString())
