"""File and directory operations that Spark has no public API for, on any Hadoop-compatible file system."""

import json
import re
from contextlib import closing
from operator import itemgetter

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a regular file."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file or directory tree, or 0 if `path` does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def get_filesystem_scheme(spark: SparkSession, path: str) -> str:
    """Return the URI scheme of the file system for `path`, such as `file`, `hdfs` or `s3a`."""
    fs, _ = _resolve_path(spark, path)
    return fs.getUri().getScheme()


def create_directory(spark: SparkSession, path: str) -> None:
    """Create the directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = _resolve_path_without_checksums(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def write_metadata(spark: SparkSession, path: str, metadata: dict) -> None:
    """Write `metadata` to a small JSON file."""
    write_file(spark, path, json.dumps(metadata).encode())


def read_metadata(spark: SparkSession, path: str) -> dict | None:
    """Read a file written by `write_metadata`, or return None if it is missing or partially written."""
    fs, hadoop_path = _resolve_path_without_checksums(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        try:
            return json.loads(stream.readAllBytes())
        except json.JSONDecodeError:
            return None


def publish_metadata(spark: SparkSession, folder: str, metadata: dict) -> None:
    """Write the next metadata version. Versions alternate between two files, so one is always complete."""
    version = (read_latest_metadata(spark, folder) or {"version": 0})["version"] + 1
    write_metadata(
        spark, f"{folder}/{version % 2}.json", {**metadata, "version": version}
    )


def read_latest_metadata(spark: SparkSession, folder: str) -> dict | None:
    """Return the latest complete version written by `publish_metadata`, or None if there is none."""
    versions = (read_metadata(spark, f"{folder}/{slot}.json") for slot in range(2))
    return max(filter(None, versions), key=itemgetter("version"), default=None)


class TempDirectory:
    """A temporary directory, created on initialization and deleted on `discard` or application exit."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._system, self._location = _resolve_path(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(path)
        create_directory(spark, path)
        self._system.deleteOnExit(self._location)

    def discard(self) -> None:
        """Delete the directory immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def publish_folder(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a completed staging directory to its final path. The rename is atomic except on object stores."""
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    if not fs.rename(_resolve_path(spark, staging_path)[1], hadoop_path):
        raise OSError(f"cannot rename {staging_path} to {path}")


def resume_publish(spark: SparkSession, staging_path: str, path: str) -> None:
    """Move any files left in `staging_path` by an interrupted `publish_folder` to `path`."""
    for name in set(list_directory(spark, staging_path)) - set(
        list_directory(spark, path)
    ):
        publish_folder(spark, f"{staging_path}/{name}", f"{path}/{name}")


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the directory's immediate children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def escape_glob(path: str) -> str:
    """Return a glob pattern that matches only the literal `path`."""
    parent, slash, name = re.sub(r"([\\*?\[\]{},])", r"\\\1", path).rpartition("/")
    return f"{parent}{slash}{{{name}}}"


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _resolve_path_without_checksums(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Resolve `path`, bypassing local checksum sidecar files, which a reader could see out of sync with the data."""
    fs, hadoop_path = _resolve_path(spark, path)
    return (
        fs.getRawFileSystem() if fs.getUri().getScheme() == "file" else fs
    ), hadoop_path
