"""Folders as Spark sees them: through the file system that its readers and writers
use for an address, so every address that Spark can read works here."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder at any address that Spark can read."""

    def __init__(self, spark: SparkSession, address: str):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._jvm.org.apache.hadoop.fs.Path(address)
        self._files = self._path.getFileSystem(self._conf)

    def _child(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self._path, name)

    def names(self) -> list[str]:
        """What lies directly in the folder; nothing if there is no such folder."""
        if not self._files.exists(self._path):
            return []
        return [status.getPath().getName() for status in self._files.listStatus(self._path)]

    def create(self, name: str) -> bool:
        """Create an empty file. False if there is one of that name."""
        return self._files.createNewFile(self._child(name))

    def walk(self) -> Iterator:
        """The status of every file in the folder and its subfolders."""
        found = self._files.listFiles(self._path, True)
        while found.hasNext():
            yield found.next()

    def root(self) -> str:
        """The folder's full address, as it begins the addresses of its files."""
        return self._files.makeQualified(self._path).toString().rstrip("/")

    def copy_in(self, source, name: str) -> None:
        """Copy a file, given by its path from ``walk`` of any folder, in here."""
        files = source.getFileSystem(self._conf)
        self._jvm.org.apache.hadoop.fs.FileUtil.copy(files, source, self._files, self._child(name), False, True, self._conf)


@contextmanager
def passing_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """The address of a new folder in ``parent``, which is removed again at the end."""
    address = f"{parent}/passing-{uuid.uuid4().hex}"
    made = Folder(spark, address)
    made._files.mkdirs(made._path)
    try:
        yield address
    finally:
        made._files.delete(made._path, True)
