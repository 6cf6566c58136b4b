"""Hadoop file system helpers for path encoding, marker files, header lines and renames."""

import posixpath
import re
import time
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_replace, url_decode

SUCCESS_MARKER = "_SUCCESS"
# Success markers and checksum files that Hadoop writes alongside data files.
MARKER_NAME_PATTERN = rf"{SUCCESS_MARKER}|\.[^/]*\.crc"
_PARALLEL_REQUESTS = 8


class FileInfo(NamedTuple):
    """A file's fully qualified path, size, and modification time in epoch milliseconds."""

    path: str
    size: int
    modified: int


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


def is_hidden(key: str) -> bool:
    """Return whether Spark readers may skip the file because of its name or a parent folder's."""
    return any(segment.startswith(("_", ".")) for segment in key.split("/"))


def encode_key(key: str, visible: bool = False) -> str:
    """Encode a key as a valid Hadoop path that cannot escape its folder.

    Percent-encodes every ``:`` and the first character of ``.``, ``..`` and marker file names.
    With ``visible``, also encodes any leading ``.`` or ``_`` that would hide the file.
    ``decode_key`` and ``Storage.relative_key`` reverse the encoding.
    """
    prefix_pattern = (
        "[._]" if visible else rf"(?=(?:\.\.?|{MARKER_NAME_PATTERN})(?:/|\Z))."
    )
    return re.sub(
        rf"(?<![^/]){prefix_pattern}|:", lambda match: f"%{ord(match[0]):02X}", key
    )


def decode_key(name: str) -> str:
    """Return the original key for a name produced by ``encode_key``."""
    return re.sub(
        r"(?<![^/])%(?:2E|5F)|%3A", lambda match: chr(int(match[0][1:], 16)), name
    )


def staging_path(target: str) -> str:
    """Return a unique path next to ``target`` for uncommitted output, hidden from readers."""
    return f"{_parent(target)}/_staging/_{uuid.uuid4().hex}"


def decode_uri(uri: Column) -> Column:
    """Percent-decode a URI. Unlike form decoding, this preserves plus signs."""
    return url_decode(F.replace(uri, lit("+"), lit("%2B")))


def _parent(path: str) -> str:
    return posixpath.dirname(path.rstrip("/")) or "."


class Storage:
    """Wrapper around the file system for ``location``, using the session's Hadoop configuration.

    Pre-existing data is never deleted. Replaced output is moved to a ``_replaced`` folder.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = self._hadoop("fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(location).getFileSystem(self._settings)

    def _hadoop(self, class_name: str):
        return getattr(self._jvm, f"org.apache.hadoop.{class_name}")

    def full_path(self, path: str) -> str:
        """Return the fully qualified path, as it appears in file listings."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._files.isFile(self._path(path))

    def has_match(self, pattern: str) -> bool:
        return bool(self._files.globStatus(self._path(pattern)))

    def glob(self, pattern: str) -> list[str]:
        """Return the fully qualified paths that match a glob pattern."""
        statuses = self._files.globStatus(self._path(pattern)) or []
        return [statuses[index].getPath().toString() for index in range(len(statuses))]

    def names(self, folder: str, pattern: str = "*") -> list[str]:
        """List the names in a folder that match a glob pattern; empty if the folder is missing."""
        return [
            posixpath.basename(path)
            for path in self.glob(f"{escape_glob(folder)}/{pattern}")
        ]

    def walk(self, path: str) -> list[FileInfo]:
        """Recursively list the files at or under a path, including hidden and empty files."""
        files, stack = [], [self._path(path)]
        while stack:
            statuses = self._files.listStatus(stack.pop())
            for status in map(statuses.__getitem__, range(len(statuses))):
                if status.isDirectory():
                    stack.append(status.getPath())
                else:
                    file_path = status.getPath().toString()
                    files.append(
                        FileInfo(
                            file_path, status.getLen(), status.getModificationTime()
                        )
                    )
        return sorted(files)

    def scan_id(self, full_path: str) -> str:
        """Return the file's URI as it appears in a scan's ``_metadata.file_path`` column."""
        return self._path(full_path).toUri().toString()

    def first_lines(self, paths: list[str]) -> list[str | None]:
        """Read each file only up to its first line feed, returning None for empty files."""
        codec_factory = self._hadoop("io.compress.CompressionCodecFactory")(
            self._settings
        )
        line_reader_cls = self._hadoop("util.LineReader")
        text_cls = self._hadoop("io.Text")

        def read_first_line(file_path: str) -> str | None:
            path, line = self._path(file_path), text_cls()
            codec = codec_factory.getCodec(path)
            stream = self._files.open(path)
            try:
                stream = stream if codec is None else codec.createInputStream(stream)
                bytes_read = line_reader_cls(stream, 4096, bytearray(b"\n")).readLine(
                    line
                )
            finally:
                stream.close()
            return line.toString().removeprefix("\ufeff") if bytes_read else None

        with ThreadPoolExecutor(_PARALLEL_REQUESTS) as pool:
            return list(pool.map(read_first_line, paths))

    def copy(self, source: str, target: str) -> None:
        """Copy a file to a target on any file system. The target must not exist."""
        target_path = self._path(target)
        target_fs = target_path.getFileSystem(self._settings)
        self._hadoop("fs.FileUtil").copy(
            self._files,
            self._path(source),
            target_fs,
            target_path,
            False,
            False,
            self._settings,
        )

    def touch(self, path: str) -> None:
        """Set a file's modification time to now. Object stores update it on move instead."""
        self._files.setTimes(self._path(path), time.time_ns() // 1_000_000, -1)

    def make_folder(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named folder in ``parent`` and delete only that folder on exit."""
        temp_folder = f"{parent.rstrip('/')}/temporary-{uuid.uuid4().hex}"
        self.make_folder(temp_folder)
        try:
            yield temp_folder
        finally:
            self._files.delete(self._path(temp_folder), True)

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str = "") -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        stream = self._files.create(self._path(path))
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a small text file."""
        staged = staging_path(path)
        self.write_text(staged, text)
        self.move(staged, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. The target must not exist."""
        target_path = self._path(target)
        if self._files.exists(target_path):
            raise FileExistsError(target)
        self._files.mkdirs(target_path.getParent())
        if not self._files.rename(self._path(source), target_path):
            raise OSError(f"could not move {source} to {target}")

    def set_aside(self, path: str) -> str | None:
        """Move a path, if it exists, to a sibling ``_replaced`` folder; return the backup path."""
        if not self.exists(path):
            return None
        name = posixpath.basename(path.rstrip("/"))
        backup_path = f"{_parent(path)}/_replaced/.{name}.{uuid.uuid4().hex}"
        self.move(path, backup_path)
        return backup_path

    def remove_own(self, folder: str, written_names: set[str]) -> None:
        """Delete a backup folder created by ``set_aside`` if this run wrote all of its files.

        The folder's file names are removed from ``written_names`` in either case.
        """
        names = set(self.names(folder))
        if names and names <= written_names:
            self._files.delete(self._path(folder), True)
        written_names -= names

    def replace(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, backing up any existing target."""
        self.set_aside(target)
        self.move(source, target)

    def promote(self, staged: str, target: str) -> None:
        """Commit a fully written staging folder to ``target``.

        The success marker is written last because object stores move folders one file at a time.
        """
        self.replace(staged, target)
        self.write_text(f"{target}/{SUCCESS_MARKER}")

    def relative_key(self, folder: str, file_uri: Column) -> Column:
        """Convert a Spark file URI to a decoded key relative to ``folder``."""
        depth = self._files.makeQualified(self._path(folder)).depth()
        encoded = regexp_replace(
            file_uri, rf"\A[^/]*(?://[^/]*)?(?:/[^/]+){{{depth}}}/", ""
        )
        return decode_uri(
            regexp_replace(encoded, r"(?<![^/])%25(?=2E|5F)|%25(?=3A)", "%")
        )
