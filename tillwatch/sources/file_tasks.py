"""Functions that list, read and write landing files inside Spark tasks.

Spark's built-in file scans collect all paths on the driver and silently skip directories such as ``_north``. Neither
is acceptable for a load, so paths are distributed as rows. ``location`` is the landing directory's URI, and paths
are relative to it.
"""

import codecs
import io
import posixpath
from collections.abc import Iterator
from contextlib import ExitStack
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs

ENTRIES = pa.schema({"file_path": pa.string(), "size_bytes": pa.int64()})
CONTENTS = pa.schema(
    {"file_path": pa.string(), "load_date": pa.date32(), "file_bytes": pa.binary()}
)

Batches = Iterator[pa.RecordBatch]


def list_folders(batches: Batches, location: str, levels: int | None) -> Batches:
    """Expand each directory (an entry with a null size) ``levels`` deep, or into all its files if that is ``None``."""
    filesystem, root = fs.FileSystem.from_uri(location)

    def walk(entry: dict, remaining_levels: int | None) -> Iterator[dict]:
        if entry["size_bytes"] is not None or remaining_levels == 0:
            yield entry
            return
        selector = fs.FileSelector(
            f"{root}/{entry['file_path']}".rstrip("/"),
            recursive=remaining_levels is None,
        )
        for info in filesystem.get_file_info(selector):
            if info.is_file or (
                remaining_levels and info.type == fs.FileType.Directory
            ):
                yield from walk(
                    {"file_path": info.path[len(root) + 1 :], "size_bytes": info.size},
                    remaining_levels and remaining_levels - 1,
                )

    for entry in _iter_rows(batches):
        yield pa.RecordBatch.from_pylist(list(walk(entry, levels)), ENTRIES)


def read_files(batches: Batches, location: str) -> Batches:
    """Read the full contents of each ``file_path`` into ``file_bytes``."""
    filesystem, root = fs.FileSystem.from_uri(location)
    for row in _iter_rows(batches):
        with filesystem.open_input_file(f"{root}/{row['file_path']}") as stream:
            yield _build_content_batch(row, stream.read())


def read_blocks(batches: Batches, location: str, size: int) -> Batches:
    """Read the data lines of each ``file_path`` that begin in the byte range ``[start, start + size)``."""
    filesystem, root = fs.FileSystem.from_uri(location)
    for block in _iter_rows(batches):
        with io.BufferedReader(
            filesystem.open_input_file(f"{root}/{block['file_path']}")
        ) as stream:
            yield _build_content_batch(
                block, _read_data_lines(stream, block["start"], block["start"] + size)
            )


def cut_blocks(batches: Batches, size: int) -> Batches:
    """Split each file's in-memory ``file_bytes`` into the same line-aligned blocks as :func:`read_blocks`."""
    for row in _iter_rows(batches):
        for start in range(0, len(row["file_bytes"]), size):
            yield _build_content_batch(
                row,
                _read_data_lines(io.BytesIO(row["file_bytes"]), start, start + size),
            )


def write_files(batches: Batches, location: str) -> Batches:
    """Write each ``file_path`` from its blocks. Writes are idempotent, so task retries are safe.

    A file's blocks must arrive consecutively and in order, beginning at ``start`` 0.
    """
    filesystem, root = fs.FileSystem.from_uri(location)
    with ExitStack() as stack:
        for batch in batches:
            for path, start, content in zip(
                batch["file_path"], batch["start"], batch["file_bytes"]
            ):
                if not start.as_py():
                    stack.close()
                    target_path = f"{root}/{path.as_py()}"
                    filesystem.create_dir(posixpath.dirname(target_path))
                    stream = stack.enter_context(
                        filesystem.open_output_stream(target_path, compression=None)
                    )
                stream.write(content.as_py())
    yield from ()


def _read_data_lines(stream: BinaryIO, start: int, stop: int) -> bytes:
    """Read the complete lines that begin in bytes ``[start, stop)``, skipping the header (the first non-empty line)."""
    header = stream.readline().removeprefix(codecs.BOM_UTF8)
    while header in (b"\n", b"\r\n"):
        header = stream.readline()
    if stream.tell() < start:
        stream.seek(start - 1)
        stream.readline()
    return (
        stream.read(stop - 1 - stream.tell()) + stream.readline()
        if stream.tell() < stop
        else b""
    )


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _build_content_batch(row: dict, content: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([row | {"file_bytes": content}], CONTENTS)
