"""Small text files and folders on whatever storage a path names, through Spark's own file systems."""

from __future__ import annotations

from pyspark.sql import SparkSession


class SharedFolder:
    """A folder that the driver reads and writes small files in."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self._path, name)

    def names(self) -> list[str]:
        """Names of the folder's entries, sorted; none if it doesn't exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(s.getPath().getName() for s in self._files.listStatus(self._path))

    def write(self, name: str, text: str) -> None:
        """Write a file of ASCII text; readers see all of it or no such file."""
        hidden = self._at(f".{name}.writing")
        out = self._files.create(hidden, True)
        try:
            out.writeBytes(text)
        finally:
            out.close()
        if not self._files.rename(hidden, self._at(name)):
            raise OSError(f"cannot write {self._at(name)}")

    def read(self, name: str) -> str:
        source = self._files.open(self._at(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
        finally:
            source.close()

    def delete(self, name: str) -> None:
        """Delete a file, or a folder and what it holds."""
        self._files.delete(self._at(name), True)
