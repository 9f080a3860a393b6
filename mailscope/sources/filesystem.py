"""File and directory operations on any file system in the session's Hadoop configuration."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable
from contextlib import closing
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """The sorted names directly inside a folder; none if it does not exist."""
    file_system, hadoop_path = _locate(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, pattern: str) -> list[dict[str, Any]]:
    """Return the ``path``, ``size`` and ``is_folder`` of each match for a path or glob pattern."""
    file_system, hadoop_path = _locate(spark, pattern)
    if not (statuses := file_system.globStatus(hadoop_path)):
        raise FileNotFoundError(f"{pattern} does not exist")
    return [
        {
            "path": status.getPath().toString(),
            "size": status.getLen(),
            "is_folder": status.isDirectory(),
        }
        for status in statuses
    ]


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = _locate(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file. Fails if the file already exists."""
    file_system, hadoop_path = _locate(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))


class ManagedDirectory:
    """A directory with a generated unique name. The library never deletes any other directory."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = posixpath.join(parent, f"{prefix}-{uuid.uuid4().hex}")
        self._file_system, self._location = _locate(spark, self.path)

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._file_system.mkdirs(self._location)

    def move_to(self, target: ManagedDirectory) -> bool:
        """Rename the directory to ``target``, which must not exist. Return False if unsupported."""
        if not self._file_system.getUri().equals(target._file_system.getUri()):
            return False
        self._file_system.mkdirs(target._location.getParent())
        try:
            return self._file_system.rename(self._location, target._location)
        except Py4JJavaError:
            # Renames can fail within one file system, e.g. across mounts or encryption zones.
            return False

    def remove(self) -> None:
        """Recursively delete the directory if it exists."""
        self._file_system.delete(self._location, True)


def write_atomically_if_absent(
    spark: SparkSession,
    output_dir: str,
    write_fn: Callable[[str], object],
    drafts_dir: str,
) -> bool:
    """Create ``output_dir`` atomically. Return False without writing if it already exists.

    ``write_fn`` writes to a staging directory under ``drafts_dir``, so even a killed process leaves
    no partial data in the output location. If directories cannot be moved from there, a hidden
    sibling of the target is used for staging instead. Staged data is removed if the write fails.
    """
    file_system, target = _locate(spark, output_dir)
    if file_system.exists(target):
        return False
    sibling_dir = ManagedDirectory(spark, target.getParent().toString(), "_draft")
    staging_dir = ManagedDirectory(spark, drafts_dir, "draft")
    try:
        staging_dir.create()
        can_move = staging_dir.move_to(sibling_dir)
        sibling_dir.remove()
        write_fn(staging_dir.path if can_move else sibling_dir.path)
        # A move between local disks is a non-atomic copy, so it must not target the final path.
        if can_move and not staging_dir.move_to(sibling_dir):
            raise OSError(f"could not move {staging_dir.path} to {sibling_dir.path}")
        _, source = _locate(spark, sibling_dir.path)
        if file_system.exists(target) or not file_system.rename(source, target):
            raise OSError(f"could not create {output_dir}; is another job writing it?")
    finally:
        staging_dir.remove()
        sibling_dir.remove()
    return True
