"""Directory listing and small-file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import SparkSession

# The file inside a claimed directory that holds the first writer's text.
CLAIM_FILE = "claim.json"


class Folder:
    """A directory that may not exist yet. All paths passed in and returned are relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        root = self._path_class(location)
        self._file_system = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location = self._file_system.makeQualified(root).toString()
        self._own: set[str] = set()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths of files and directories that match a glob pattern."""
        statuses = self._file_system.globStatus(self._path(pattern)) or ()
        paths = (status.getPath().toString() for status in statuses)
        return sorted(path.removeprefix(f"{self.location}/") for path in paths)

    def exists(self, path: str) -> bool:
        return self._file_system.exists(self._path(path))

    def size_bytes(self, path: str) -> int:
        return self._file_system.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._file_system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a file atomically, so readers never see a partial write."""
        temp_path = f"_draft-{uuid.uuid4().hex}"
        self._create(temp_path, content)
        if not self._rename(temp_path, path):
            raise OSError(f"Could not create {self.location}/{path}.")

    def claim(self, path: str, text: str) -> None:
        """Store text at a path if absent. ``read_claim`` returns the first writer's text.

        Renames a directory into place, because a local file rename can overwrite its target.
        """
        temp_dir = f"_draft-{uuid.uuid4().hex}"
        self._create(f"{temp_dir}/{CLAIM_FILE}", text.encode())
        if not self._rename(temp_dir, path) and not self.is_claimed(path):
            raise OSError(f"Could not create {self.location}/{path}.")

    def is_claimed(self, path: str) -> bool:
        return self.exists(f"{path}/{CLAIM_FILE}")

    def read_claim(self, path: str) -> str:
        return self.read_text(f"{path}/{CLAIM_FILE}")

    def new_folder(self, prefix: str) -> str:
        """Generate a unique directory name and record it as owned by this instance."""
        name = f"{prefix}{uuid.uuid4().hex[:16]}"
        self._own.add(name)
        return name

    def remove_own(self, names_to_delete: Collection[str]) -> None:
        """Delete the given directories, but only those from this instance's ``new_folder``."""
        for name in [name for name in tuple(self._own) if name in names_to_delete]:
            self._file_system.delete(self._path(name), True)

    def _create(self, path: str, content: bytes) -> None:
        stream = self._file_system.create(self._path(path), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def _rename(self, path: str, new_path: str) -> bool:
        target = self._path(new_path)
        self._file_system.mkdirs(target.getParent())
        return self._file_system.rename(self._path(path), target)

    def _path(self, path: str):
        return self._path_class(f"{self.location}/{path}")
