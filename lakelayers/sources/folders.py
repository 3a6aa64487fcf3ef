"""File utilities for any file system that Spark is configured to use."""

from __future__ import annotations

import copy
import json
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store, accessed through the Hadoop FileSystem API.

    ``path`` is fully qualified, including its scheme, because a catalog would resolve a relative path against its own
    directory.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._parse_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        parsed_path = self._parse_path(path)
        self.file_system = parsed_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self.file_system.makeQualified(parsed_path).toString()

    def subfolder(self, name: str) -> Folder:
        folder = copy.copy(self)
        folder.path = f"{self.path}/{name}"
        return folder

    def hadoop_path(self, *parts: str) -> JavaObject:
        return self._parse_path("/".join([self.path, *parts]))

    def exists(self, *parts: str) -> bool:
        return self.file_system.exists(self.hadoop_path(*parts))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of entries matching a glob pattern, or an empty list if the folder does not exist."""
        return [
            entry.getPath().getName()
            for entry in self.file_system.globStatus(self.hadoop_path(pattern)) or []
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self.file_system.getContentSummary(self.hadoop_path()).getLength()

    def move_to(self, target: Folder) -> None:
        parent = target.hadoop_path().getParent()
        if not self.file_system.exists(parent):
            self.file_system.mkdirs(parent)
        if target.exists() or not self.file_system.rename(
            self.hadoop_path(), target.hadoop_path()
        ):
            raise OSError(f"Could not move {self.path} to {target.path}.")

    def read_json(self, name: str) -> dict | None:
        """Read a small JSON file, or return ``None`` if it does not exist."""
        if not self.exists(name):
            return None
        with closing(self.file_system.open(self.hadoop_path(name))) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def write_json(self, name: str, content: dict) -> None:
        """Write a small JSON file atomically with a single rename, so readers never see a partial write."""
        is_local = self.path.startswith("file:")
        # On local disk Hadoop would write a separate checksum file, which cannot be renamed atomically with the data.
        file_system = (
            self.file_system.getRawFileSystem() if is_local else self.file_system
        )
        temp_path = self.hadoop_path(f"_draft-{uuid.uuid4().hex}")
        target_path = self.hadoop_path(name)
        with closing(file_system.create(temp_path, False)) as stream:
            stream.write(json.dumps(content).encode())
        if not is_local:
            hadoop = self._spark._jvm.org.apache.hadoop.fs
            options = self._spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            options[0] = hadoop.Options.Rename.OVERWRITE
            hadoop.FileUtil.rename(file_system, temp_path, target_path, options)
        elif not file_system.rename(temp_path, target_path):
            raise OSError(f"Could not write {self.path}/{name}.")
