"""File system operations that Spark's readers and writers do not provide, for any Hadoop-compatible store."""

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class HadoopFolder:
    """A folder on the file system resolved from its path and the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_class(path)
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._fs.makeQualified(hadoop_path)

    def __truediv__(self, relative_path: str) -> str:
        return self._child(relative_path).toString()

    @property
    def absolute_path(self) -> str:
        """The folder's path without scheme and host."""
        return self._root.toUri().getPath().rstrip("/")

    def contains(self, relative_path: str) -> bool:
        return self._fs.exists(self._child(relative_path))

    def names(self, relative_path: str = ".") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.contains(relative_path):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._child(relative_path))
        )

    def has_match(self, pattern: str) -> bool:
        """Return whether a glob matches any path under this folder, without transferring the matches to Python."""
        return bool(self._fs.globStatus(self._path_class(self.glob(pattern))))

    def glob(self, pattern: str) -> str:
        """Return a fully qualified glob under this folder, suitable for Spark's readers."""
        return f"{escape_glob(self._root.toString())}/{pattern}"

    def n_bytes(self, relative_path: str) -> int:
        return self._fs.getContentSummary(self._child(relative_path)).getLength()

    def remove(self) -> None:
        """Delete the folder recursively. Only use this on folders that the current process named and created."""
        self._fs.delete(self._root, True)

    def read_text(self, relative_path: str) -> str:
        return self.read_bytes(relative_path).decode()

    def read_bytes(self, relative_path: str) -> bytes:
        stream = self._fs.open(self._child(relative_path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish_text(self, relative_path: str, text: str) -> None:
        self.publish_bytes(relative_path, text.encode())

    def publish_bytes(self, relative_path: str, content: bytes) -> None:
        """Create a new file atomically by renaming a temporary file, so readers never see a partial write."""
        target_path = self._child(relative_path)
        temp_path = self._path_class(
            target_path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(
                f"{target_path.toString()} was created by another writer"
            )

    def _child(self, relative_path: str):
        return self._path_class(self._root, relative_path)


class ManifestLog:
    """A log of versioned JSON manifests under a folder's `_versions`. The latest manifest defines the current state."""

    _FOLDER = "_versions"

    def __init__(self, folder: HadoopFolder):
        self._folder = folder
        manifest_names = [
            name for name in folder.names(self._FOLDER) if name.endswith(".json")
        ]
        self.newest: dict[str, Any] = (
            json.loads(folder.read_text(f"{self._FOLDER}/{manifest_names[-1]}"))
            if manifest_names
            else {}
        )

    @property
    def number(self) -> int:
        return self.newest.get("version", 0)

    def publish(self, **fields: Any) -> None:
        manifest = {"version": self.number + 1, **fields}
        self._folder.publish_text(
            f"{self._FOLDER}/{self.number + 1:010d}.json",
            json.dumps(manifest, indent=1),
        )
        self.newest = manifest
