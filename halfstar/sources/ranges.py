"""Byte-range file reads inside a task, which Spark's built-in readers don't support."""

from __future__ import annotations

import io
import logging
from urllib.parse import quote

from pyarrow import fs

from halfstar.session import register_pickle_by_value

register_pickle_by_value(__name__)

log = logging.getLogger(__name__)

# Maps Hadoop URI schemes to their Arrow equivalents, for the file systems that both support.
ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "viewfs": "viewfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}


class StorageError(Exception):
    """A storage I/O failure. It doesn't imply that the file is corrupt, so the task must fail and be retried."""


def can_read_ranges(path: str) -> bool:
    """Return whether `open_ranged` can access the file system of a fully qualified path.

    A supported scheme isn't enough: Arrow may lack a native library, a mount table or the credentials that Spark has.
    """
    try:
        file_system, file_path = _resolve_path(path)
        file_system.get_file_info(file_path)
    except (KeyError, OSError, ValueError, NotImplementedError) as error:
        log.warning("Files under %s can't be read by range: %r", path, error)
        return False
    return True


def open_ranged(path: str, buffer_size: int) -> io.BufferedReader:
    """Open a fully qualified Spark path as a seekable file that fetches on demand, `buffer_size` bytes at a time."""
    return io.BufferedReader(_RangedFile(path), buffer_size)


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    scheme, _, location = path.partition(":")
    return fs.FileSystem.from_uri(
        f"{ARROW_SCHEMES[scheme]}://{quote(location.removeprefix('//'), '/:@')}"
    )


class _RangedFile(io.RawIOBase):
    """A raw reader that tracks its own offset, so an invalid seek is never reported as a storage failure."""

    _file = None

    def __init__(self, path: str) -> None:
        self._path, self._position = path, 0
        try:
            file_system, file_path = _resolve_path(path)
            self._file = file_system.open_input_file(file_path)
            self._length = self._file.size()
        except (OSError, ValueError) as error:
            raise StorageError(f"Could not open {path}") from error

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._length)[whence]
        if position < 0:
            raise OSError("a position before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        n_bytes = min(len(buffer), self._length - self._position)
        try:
            data = self._file.read_at(n_bytes, self._position) if n_bytes > 0 else b""
        except OSError as error:
            raise StorageError(f"Could not read {self._path}") from error
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
        super().close()
