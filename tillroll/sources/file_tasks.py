"""File operations that Spark's file sources lack, as `mapInArrow` tasks over rows with an `object_key`.

The built-in sources skip empty files and cannot read just a header, pass the header to each split of a large
file, or write a file with a given name. These tasks only perform raw I/O; Spark does all parsing.
"""

from __future__ import annotations

import codecs
import io
import os
from collections.abc import Iterator
from contextlib import suppress
from importlib.util import find_spec
from itertools import islice

import pyarrow as pa
from pyarrow import fs as arrow_fs

from tillroll.storage import arrow_location

Batches = Iterator[pa.RecordBatch]
ErrorTypes = tuple[type[OSError], ...]
# A file's size and its modification time in nanoseconds.
FileVersion = tuple[int | None, int | None]

_FILES_PER_BATCH = 10_000


def _versions_to_arrays(versions: list[FileVersion]) -> dict[str, pa.Array]:
    return {
        "size": pa.array([size for size, _ in versions], pa.int64()),
        "modified_ns": pa.array(
            [modified_ns for _, modified_ns in versions], pa.int64()
        ),
    }


def _list_files(
    fs: arrow_fs.FileSystem, folder: str
) -> Iterator[tuple[str, FileVersion]]:
    """Yield the name and version of each file in a folder, or nothing if the folder does not exist.

    PyArrow cannot paginate listings, so it is bypassed for mounted storage, and for S3 when boto3 is installed.
    """
    if fs.type_name == "local":
        for entry in os.scandir(folder) if os.path.exists(folder) else ():
            with suppress(FileNotFoundError):
                if entry.is_file():
                    yield entry.name, (entry.stat().st_size, entry.stat().st_mtime_ns)
    elif fs.type_name == "s3" and find_spec("boto3"):
        import boto3

        bucket, _, prefix = f"{folder}/".partition("/")
        paginator = boto3.client("s3").get_paginator("list_objects_v2")
        for page in paginator.paginate(Bucket=bucket, Prefix=prefix, Delimiter="/"):
            for obj in page.get("Contents", ()):
                yield obj["Key"].removeprefix(prefix), (
                    obj["Size"],
                    int(obj["LastModified"].timestamp()) * 10**9,
                )
    else:
        children = fs.get_file_info(arrow_fs.FileSelector(folder, allow_not_found=True))
        yield from (
            (info.base_name, (info.size, info.mtime_ns))
            for info in children
            if info.is_file
        )


def _read_head(stream: io.BufferedReader) -> bytes:
    """Read from the start of a file up to and including its first non-blank line."""
    lines = []
    for line in stream:
        text = line if lines else line.removeprefix(codecs.BOM_UTF8)
        lines.append(line)
        if text.removesuffix(b"\n").removesuffix(b"\r").strip(b" "):
            break
    return b"".join(lines)


def _read_lines(stream: io.BufferedReader, start: int, end: int) -> bytes:
    """Read the complete lines that begin in the byte range [`start`, `end`). `start` must be greater than 0."""
    stream.seek(start - 1)
    stream.readline()
    return (
        stream.read(end - stream.tell() - 1) + stream.readline()
        if stream.tell() < end
        else b""
    )


def list_folders(root: str, ignored: ErrorTypes, folders: Batches) -> Batches:
    """List the files in each folder with their `size` and `modified_ns`, yielding one batch per page."""
    fs, root_path = arrow_location(root)
    for batch in folders:
        for key in batch["object_key"].to_pylist():
            files = _list_files(fs, f"{root_path}/{key}")
            # Only ignore errors on the first page. Ignoring later ones would silently truncate the listing.
            page = []
            with suppress(*ignored):
                page = list(islice(files, _FILES_PER_BATCH))
            while page:
                names, versions = zip(*page)
                yield pa.record_batch(
                    {
                        "object_key": [f"{key}/{name}" for name in names],
                        **_versions_to_arrays(versions),
                    }
                )
                page = list(islice(files, _FILES_PER_BATCH))


def add_versions(root: str, objects: Batches) -> Batches:
    """Add `size` and `modified_ns` for each `path` under the root, or nulls if the object does not exist.

    A path with a trailing slash is a folder marker, and is treated as existing if the folder exists.
    """
    fs, root_path = arrow_location(root)

    def get_version(path: str, info: arrow_fs.FileInfo) -> FileVersion:
        if path.endswith("/"):
            return (0, 0) if info.type == arrow_fs.FileType.Directory else (None, None)
        return (info.size, info.mtime_ns) if info.is_file else (None, None)

    for batch in objects:
        paths = batch["path"].to_pylist()
        versions = list(
            map(
                get_version,
                paths,
                fs.get_file_info([f"{root_path}/{path}".rstrip("/") for path in paths]),
            )
        )
        yield pa.record_batch(
            {
                **dict(zip(batch.column_names, batch.columns)),
                **_versions_to_arrays(versions),
            }
        )


def add_heads(root: str, ignored: ErrorTypes, files: Batches) -> Batches:
    """Add a `head` column with each file's bytes up to and including the header; empty on an `ignored` error."""
    fs, root_path = arrow_location(root)

    def read_file_head(key: str) -> bytes:
        with suppress(*ignored), io.BufferedReader(
            fs.open_input_file(f"{root_path}/{key}")
        ) as stream:
            return _read_head(stream)
        return b""

    for batch in files:
        yield batch.append_column(
            "head",
            pa.array(map(read_file_head, batch["object_key"].to_pylist()), pa.binary()),
        )


def add_piece_contents(root: str, piece_bytes: int, pieces: Batches) -> Batches:
    """Add each split's `content`: the file's head, followed by the records that begin in the split's byte range.

    Fails if a file is missing or no longer matches its listed `size`. Output batches hold about `piece_bytes` each.
    """
    fs, root_path = arrow_location(root)

    def read_split(object_key: str, size: int, piece: int) -> bytes:
        source = fs.open_input_file(f"{root_path}/{object_key}")
        with io.BufferedReader(source) as stream:
            if source.size() != size:
                raise OSError(f"{object_key} was changed after it was listed")
            head = _read_head(stream)
            return head and head + _read_lines(
                stream, max(piece * piece_bytes, len(head)), (piece + 1) * piece_bytes
            )

    for batch in pieces:
        contents, buffered_bytes = [], 0
        for rows_read, row in enumerate(
            batch.select(["object_key", "size", "piece"]).to_pylist(), 1
        ):
            contents.append(read_split(**row))
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= piece_bytes or rows_read == len(batch):
                yield batch[rows_read - len(contents) : rows_read].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0


def copy_files(root: str, target: str, files: Batches) -> Batches:
    """Copy each file to its `target_key` under `target`."""
    (source_fs, source_root), (target_fs, target_root) = arrow_location(
        root
    ), arrow_location(target)
    for batch in files:
        for key, target_key in zip(
            batch["object_key"].to_pylist(), batch["target_key"].to_pylist()
        ):
            target_fs.create_dir(f"{target_root}/{target_key}".rpartition("/")[0])
            arrow_fs.copy_files(
                f"{source_root}/{key}",
                f"{target_root}/{target_key}",
                source_fs,
                target_fs,
            )
        yield batch.select(["object_key"])


def write_files(root: str, objects: Batches) -> Batches:
    """Write each object's `content` byte for byte to its key under the root."""
    fs, root_path = arrow_location(root)
    created_dirs = set()
    for batch in objects:
        for key, content in zip(batch["object_key"].to_pylist(), batch["content"]):
            parent = f"{root_path}/{key}".rpartition("/")[0]
            if parent not in created_dirs:
                fs.create_dir(parent)
                created_dirs.add(parent)
            with fs.open_output_stream(
                f"{root_path}/{key}", compression=None
            ) as stream:
                stream.write(content.as_buffer())
        yield batch.select(["object_key"])
