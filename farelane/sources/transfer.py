"""Copy a source file to shared storage. Runs on executors, so it must not import other farelane modules."""

import queue
import threading
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from http import HTTPStatus
from typing import BinaryIO, TypeVar

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq

CHUNK_BYTES = 1 << 18

Answer = TypeVar("Answer")
Opener = Callable[[str, float], BinaryIO]


class SourceNotFoundError(Exception):
    """The source reported that the file is missing or inaccessible."""


class SourceUnreachableError(Exception):
    """The source could not be reached or timed out."""


class IncompleteDownloadError(OSError):
    """The source sent fewer bytes than its Content-Length header declared."""


def is_web_address(location: str) -> bool:
    return location.startswith(("http://", "https://"))


def resolve_filesystem(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to an Arrow file system and path."""
    if location.startswith("file:"):
        location = "/" + location.removeprefix("file:").lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def open_source(location: str, timeout: float) -> BinaryIO:
    """Open a URL or file system path. Any HTTP status other than 200 raises :class:`SourceNotFoundError`."""
    try:
        if not is_web_address(location):
            fs, path = resolve_filesystem(location)
            return fs.open_input_stream(path, compression=None)
        response = urllib.request.urlopen(location, timeout=timeout)
    except (FileNotFoundError, PermissionError, urllib.error.HTTPError) as error:
        raise SourceNotFoundError(location) from error
    if response.status != HTTPStatus.OK:
        response.close()
        raise SourceNotFoundError(location)
    return response


def list_part_suffixes(source: str, timeout: float) -> list[str]:
    """List the path suffix of each part of ``source``: ``/<name>`` in a directory, or ``""`` for a single file.

    An unreachable source is treated as a single file; the subsequent copy determines its status.
    """

    def iter_child_names() -> Iterator[str]:
        fs, path = resolve_filesystem(source)
        if fs.get_file_info(path).type == pyarrow.fs.FileType.Directory:
            yield from (
                child.base_name
                for child in fs.get_file_info(pyarrow.fs.FileSelector(path))
            )

    try:
        names = (
            []
            if is_web_address(source)
            else sorted(_iter_with_timeout(iter_child_names(), source, timeout))
        )
    except SourceUnreachableError:
        names = []
    return [f"/{name}" for name in names if not name.startswith((".", "_"))] or [""]


def copy_file(
    source: str, target: str, timeout: float, opener: Opener = open_source
) -> None:
    """Copy to a hidden temporary file and then rename it, so ``target`` is never partially written."""

    def read_chunks() -> Iterator[bytes]:
        with opener(source, timeout) as stream:
            remaining_bytes = int(
                getattr(stream, "headers", {}).get("Content-Length", 0)
            )
            while chunk := stream.read(CHUNK_BYTES):
                remaining_bytes -= len(chunk)
                yield chunk
        if remaining_bytes > 0:
            raise IncompleteDownloadError(
                f"{source} ended {remaining_bytes} bytes early"
            )

    fs, path = resolve_filesystem(target)
    directory, name = path.rsplit("/", 1)
    fs.create_dir(directory)
    temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}"
    output = fs.open_output_stream(temp_path, compression=None)
    try:
        with output:
            for chunk in _iter_with_timeout(read_chunks(), source, timeout):
                output.write(chunk)
    except BaseException:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, path)


def land_parquet(
    source: str, target: str, timeout: float, opener: Opener
) -> tuple[str, int | None]:
    """Copy a Parquet file unless ``target`` is already readable, and return its status and row count."""
    row_count = _count_rows(target)
    if row_count is None:
        try:
            copy_file(source, target, timeout, opener)
        except SourceNotFoundError:
            return "missing", None
        except SourceUnreachableError:
            return "unreachable", None
        except IncompleteDownloadError:
            return "unreadable", None
        row_count = _count_rows(target)
    if row_count is None:
        return "unreadable", None
    return "ok" if row_count else "empty", row_count


def _count_rows(location: str) -> int | None:
    """Return the row count from the Parquet footer, or None if the file is missing or its footer is unreadable."""
    fs, path = resolve_filesystem(location)
    if not fs.get_file_info(path).is_file:
        return None
    with fs.open_input_file(path) as file:
        try:
            return pq.read_metadata(file).num_rows
        except (pa.ArrowInvalid, OSError):
            return None


def _iter_with_timeout(
    items: Iterator[Answer], source: str, timeout: float
) -> Iterator[Answer]:
    """Iterate in a background thread with a per-item timeout, since file system calls can hang indefinitely."""
    item_queue: queue.Queue[Answer | Exception | None] = queue.Queue(maxsize=2)

    def enqueue_items() -> None:
        try:
            for item in items:
                item_queue.put(item)
            item_queue.put(None)
        except Exception as error:
            item_queue.put(error)

    threading.Thread(target=enqueue_items, daemon=True).start()
    while True:
        try:
            item = item_queue.get(timeout=timeout)
        except queue.Empty:
            raise SourceUnreachableError(source) from None
        if item is None:
            return
        if isinstance(item, SourceNotFoundError | IncompleteDownloadError):
            raise item
        if isinstance(item, Exception):
            raise SourceUnreachableError(source) from item
        yield item
