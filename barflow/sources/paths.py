"""Helpers for individual paths on the session's Hadoop file systems."""

import re
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def _to_hadoop_path(spark: SparkSession, location: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = _to_hadoop_path(spark, location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as Spark reports it: absolute, with a scheme, and not URL-encoded."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def is_file_or_nonempty_dir(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a file or a non-empty directory."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path) and file_system.listStatusIterator(path).hasNext()


def iter_dir_names(
    spark: SparkSession, directory: str, prefix: str = ""
) -> Iterator[str]:
    """Lazily yield the entry names that start with ``prefix`` in an existing directory."""
    file_system, path = _get_filesystem_and_path(spark, directory)
    entries = file_system.listStatusIterator(path)
    while entries.hasNext():
        if (name := entries.next().getPath().getName()).startswith(prefix):
            yield name


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small file into a string."""
    file_system, path = _get_filesystem_and_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create or overwrite a small text file."""
    file_system, path = _get_filesystem_and_path(spark, location)
    with closing(file_system.create(path)) as stream:
        stream.write(text.encode())


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a file or directory. The destination must not already exist."""
    file_system, src_path = _get_filesystem_and_path(spark, src)
    dst_path = _to_hadoop_path(spark, dst)
    if file_system.exists(dst_path) or not file_system.rename(src_path, dst_path):
        raise OSError(f"Cannot rename {src} to {dst}")


def as_pattern(location: str) -> str:
    """Escape glob characters so that Spark readers treat ``location`` as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def get_default_file_mode(spark: SparkSession) -> int:
    """The permission bits of the files that Spark writes, under ``fs.permissions.umask-mode``."""
    permission = getattr(spark._jvm, "org.apache.hadoop.fs.permission.FsPermission")
    umask = permission.getUMask(spark._jsparkSession.sessionState().newHadoopConf())
    return permission.getFileDefault().applyUMask(umask).toShort()


def make_dirs(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, path = _get_filesystem_and_path(spark, location)
    file_system.mkdirs(path)
