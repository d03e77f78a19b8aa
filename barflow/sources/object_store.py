"""File access from inside Spark tasks.

Spark's file sources skip empty files and names starting with ``_`` or ``.``, and they hold the
entire listing in one JVM. The lake must account for every file, so its tasks use Arrow file systems
instead. These helpers only handle byte I/O; all parsing happens in Spark.
"""

import hashlib
import io
import os
import posixpath
from collections.abc import Iterator
from contextlib import suppress
from typing import NamedTuple

from pyarrow import fs
from pyspark.sql import SparkSession

from barflow.sources import paths

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_BUFFER_BYTES = 64 * 1024

# Staging directories for uncommitted Spark output.
_STAGING_DIR_MARKERS = ("/_temporary/", "/.spark-staging-")

# Maps Arrow S3FileSystem arguments to the equivalent Hadoop config keys.
_S3_SETTINGS = {
    "endpoint_override": "spark.hadoop.fs.s3a.endpoint",
    "region": "spark.hadoop.fs.s3a.endpoint.region",
    "access_key": "spark.hadoop.fs.s3a.access.key",
    "secret_key": "spark.hadoop.fs.s3a.secret.key",
    "session_token": "spark.hadoop.fs.s3a.session.token",
}


class ObjectStore(NamedTuple):
    """A root directory on an Arrow file system. All paths are relative to the root."""

    file_system: fs.FileSystem
    root: str

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "ObjectStore":
        """Create a store for a Spark path on a shared mount, HDFS, S3, GCS or Azure."""
        uri = paths.qualify_path(spark, location).rstrip("/")
        scheme, _, path = uri.partition(":")
        if scheme == "file":
            return cls(fs.LocalFileSystem(), path)
        if scheme in ("s3", "s3a"):
            s3_options = {
                name: spark.conf.get(key, None) for name, key in _S3_SETTINGS.items()
            }
            return cls(fs.S3FileSystem(**s3_options), path.lstrip("/"))
        return cls(*fs.FileSystem.from_uri(uri))

    def entries(self, directory: str) -> Iterator[tuple[str, int | None]]:
        """Yield ``(path, size)`` for each child of ``directory``; size is None for subdirectories.

        Mounted directories are streamed entry by entry. Others are listed in a single Arrow call.
        """
        if isinstance(self.file_system, fs.LocalFileSystem):
            listing = _scan_mounted_dir(self._full(directory))
        else:
            selector = fs.FileSelector(self._full(directory), allow_not_found=True)
            listing = (
                (e.base_name, e.size) for e in self.file_system.get_file_info(selector)
            )
        for name, size in listing:
            path = posixpath.join(directory, name)
            if not any(marker in f"/{path}/" for marker in _STAGING_DIR_MARKERS):
                yield path, size

    def size(self, path: str) -> int | None:
        """Return the file size in bytes, or None if there is no file at ``path``."""
        return self.file_system.get_file_info(self._full(path)).size

    def md5(self, path: str) -> str | None:
        """Stream a file and return its MD5 hex digest, or None if it is missing or unreadable."""
        try:
            with self.file_system.open_input_stream(
                self._full(path), compression=None
            ) as stream:
                return hashlib.file_digest(stream, "md5").hexdigest()
        except OSError:
            return None

    def read_lines(self, path: str, start: int, end: int) -> tuple[bytes, bytes]:
        """Return the header (first non-empty line) and the data lines starting in a byte range."""
        with self._open(path) as file:
            header = file.readline().removeprefix(_BYTE_ORDER_MARK)
            while header in (b"\n", b"\r\n"):
                header = file.readline()
            if start > file.tell():
                file.seek(start - 1)
                file.readline()
            body = file.read(max(end - file.tell(), 0))
            if body and not body.endswith(b"\n"):
                body += file.readline()
            return header, body

    def read_records(
        self, path: str, block_bytes: int
    ) -> Iterator[tuple[bytes, bytes]]:
        """Yield ``(header, block)`` from well-formed CSV without splitting multiline records."""
        with self._open(path) as file:
            header = file.readline()
            while True:
                buffer = [file.read(block_bytes) + file.readline()]
                quote_count = buffer[0].count(b'"')
                while quote_count % 2 and (line := file.readline()):
                    buffer.append(line)
                    quote_count += line.count(b'"')
                yield header, b"".join(buffer)
                if not file.peek(1):
                    return

    def write(self, path: str, content: bytes) -> None:
        """Create or overwrite a file."""
        if any(segment in ("", ".", "..") for segment in path.split("/")):
            raise ValueError(f"{path!r} is not a path below the lake's folder")
        self.file_system.create_dir(posixpath.dirname(self._full(path)))
        with self.file_system.open_output_stream(
            self._full(path), compression=None
        ) as stream:
            stream.write(content)

    def _open(self, path: str) -> io.BufferedReader:
        return io.BufferedReader(
            self.file_system.open_input_file(self._full(path)), _BUFFER_BYTES
        )

    def _full(self, path: str) -> str:
        return f"{self.root}/{path}".rstrip("/")


def _scan_mounted_dir(directory: str) -> Iterator[tuple[str, int | None]]:
    with suppress(FileNotFoundError), os.scandir(directory.encode()) as entries:
        for entry in entries:
            # If stat fails, list the file with size 0; it is detected as unreadable later.
            size = 0
            with suppress(OSError):
                size = None if entry.is_dir() else entry.stat().st_size
            yield entry.name.decode(errors="replace"), size
