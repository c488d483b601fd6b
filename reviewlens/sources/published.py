"""Stored tables that change in one step.

A collection of tables lives under one folder with a stable name. Every change
writes new data folders beside the old ones and then one small, numbered version
file, which lists the folders that now make up each table. Readers go by the newest
version file. So they see all tables as they were or all as they are, also if a
job dies halfway, and a table can grow by a folder without touching the others.

Nothing is deleted. Folders that no reader needs any more are listed by
:meth:`PublishedTables.unused_folders`, for whoever looks after the storage.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


class ChangedMeanwhileError(RuntimeError):
    """Another job published a version after the one this change was based on."""


@dataclass(frozen=True)
class Version:
    """One state of all tables: the data folders of each, by name."""

    number: int = 0
    tables: dict[str, list[str]] = field(default_factory=dict)


class PublishedTables:
    """Tables under ``root``, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self.root = spark, root.rstrip("/")
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path("").getFileSystem(self._conf)

    def _path(self, *names: str):
        return self._hadoop.fs.Path(os.path.join(self.root, *names))

    def current(self) -> Version:
        """The newest version; number 0 without tables if there is none."""
        found = self._fs.globStatus(self._path("_versions", "[0-9]*")) or []
        if not len(found):
            return Version()
        newest = max((status.getPath() for status in found), key=lambda path: int(path.getName()))
        stream = self._fs.open(newest)
        try:
            return Version(int(newest.getName()), json.loads(bytes(stream.readAllBytes())))
        finally:
            stream.close()

    def folders(self, name: str, version: Version | None = None) -> list[str]:
        """The full paths of the folders that hold a table."""
        return [os.path.join(self.root, folder) for folder in (version or self.current()).tables.get(name, [])]

    def read(self, name: str, version: Version | None = None) -> DataFrame:
        """A table that was written as Parquet."""
        folders = self.folders(name, version)
        if not folders:
            raise FileNotFoundError(f"no table {name} is published in {self.root}")
        return self._spark.read.parquet(*folders)

    def new_folder(self, name: str) -> str:
        """A path for new data of a table, which readers don't see before it is published."""
        return os.path.join(self.root, name, uuid.uuid4().hex[:12])

    def publish(self, tables: dict[str, list[str]], based_on: Version | None = None) -> Version:
        """Make these folders the contents of these tables; all other tables stay.

        ``based_on`` is the version that the new data were made from. If there is a newer one
        by now, nothing changes and :class:`ChangedMeanwhileError` is raised.
        """
        before = based_on or self.current()
        changed = {name: [os.path.relpath(f, self.root) for f in folders] for name, folders in tables.items()}
        after = Version(before.number + 1, before.tables | changed)
        unfinished = self._path("_versions", f"_{uuid.uuid4().hex}")
        stream = self._fs.create(unfinished, False)
        stream.write(json.dumps(after.tables).encode())
        stream.close()
        files = self._hadoop.fs.FileContext.getFileContext(self._fs.getUri(), self._conf)
        no_overwriting = self._spark.sparkContext._gateway.new_array(self._hadoop.fs.Options.Rename, 0)
        try:
            files.rename(unfinished, self._path("_versions", f"{after.number:08d}"), no_overwriting)
        except Py4JJavaError as error:
            self._fs.delete(unfinished, False)
            if "FileAlreadyExistsException" not in str(error.java_exception):
                raise
            raise ChangedMeanwhileError(f"{self.root} has changed since version {before.number}") from error
        return after

    def replace(self, name: str, write: Callable[[str], None]) -> str:
        """Let ``write`` store a table in a new folder, then make that the table's contents; returns the folder."""
        folder = self.new_folder(name)
        write(folder)
        while True:
            try:
                self.publish({name: [folder]})
                return folder
            except ChangedMeanwhileError:
                continue  # another table or an older state of this one; this one still replaces it

    def unused_folders(self) -> list[str]:
        """Data folders that are not part of the current version."""
        used = {folder for folders in self.current().tables.values() for folder in folders}
        found = self._fs.globStatus(self._path("[^_]*", "*")) or []
        paths = (status.getPath() for status in found if status.isDirectory())
        names = sorted(os.path.join(path.getParent().getName(), path.getName()) for path in paths)
        return [os.path.join(self.root, name) for name in names if name not in used]
