"""Utilities for the cluster's shared file system. Nothing in this module deletes or overwrites data."""

import json
import tempfile
import uuid

from pyspark.sql import SparkSession


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    A local session that has none is given a temporary one. On a cluster that would lose data,
    so there the setting is required.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="cuadra-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/{generate_unique_name(prefix)}"


def generate_unique_name(prefix: str) -> str:
    """Generate a unique name for a file, directory or load."""
    return f"{prefix}-{uuid.uuid4().hex}"


class FileSystem:
    """Wrapper around the Hadoop file system for a path: HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        hadoop = spark._jvm.org.apache.hadoop
        self._path = hadoop.fs.Path
        self._io = hadoop.io.IOUtils
        self._files = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def absolute(self, path: str) -> str:
        """Return the path as a fully qualified URI."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._files.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """List a directory's non-hidden entry names in sorted order. A missing directory yields an empty list."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_name(self, pattern: str) -> str | None:
        """Return the name of the last glob match in sorted order, without fetching the others from the JVM."""
        matches = self._files.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def size(self, path: str) -> int:
        """Return the total size in bytes of a file or directory tree."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they don't exist."""
        self._files.mkdirs(self._path(path))

    def publish(self, staging_path: str, target_path: str) -> None:
        """Rename a staged file or directory to its final path, so that readers never see a partial write."""
        if self.exists(target_path):
            raise FileExistsError(target_path)
        self._files.mkdirs(self._path(target_path).getParent())
        if not self._files.rename(self._path(staging_path), self._path(target_path)):
            raise OSError(f"could not publish {staging_path} as {target_path}")

    def read_json(self, path: str) -> dict | None:
        """Read and parse a small JSON file."""
        stream = self._files.open(self._path(path))
        try:
            return json.loads(self._io.readFullyToByteArray(stream))
        finally:
            stream.close()

    def write_json(self, path: str, content: dict | None) -> None:
        """Write a small JSON file, failing if it already exists."""
        self.write_bytes(path, json.dumps(content, indent=1).encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()


class VersionedDocument:
    """A small JSON document stored as append-only numbered revisions, so an interrupted write can't corrupt it."""

    def __init__(self, fs: FileSystem, folder: str, staging_dir: str) -> None:
        self._files = fs
        self._folder = folder
        self._staging = staging_dir

    def read(self) -> dict | None:
        """Return the latest revision, or None if there is none or the document is marked as deleted."""
        revision = self._newest()
        return self._files.read_json(self._revision(revision)) if revision else None

    def write(self, content: dict | None) -> None:
        """Write a new revision. None writes a tombstone that marks the document as deleted."""
        staging_path = f"{self._staging}/{generate_unique_name('record')}.json"
        self._files.write_json(staging_path, content)
        self._files.publish(staging_path, self._revision(self._newest() + 1))

    def _newest(self) -> int:
        return int(
            (self._files.last_name(f"{self._folder}/[0-9]*.json") or "0").removesuffix(
                ".json"
            )
        )

    def _revision(self, revision: int) -> str:
        return f"{self._folder}/{revision:08d}.json"
