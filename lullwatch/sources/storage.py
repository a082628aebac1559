"""File system operations that Spark's readers and writers do not support.

These use `pyarrow.fs`, which also works on executors. Pass paths through `qualify_path` first.
"""

import os
import posixpath
import re
from collections.abc import Iterator
from contextlib import contextmanager
from getpass import getuser
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def join_path(folder: str, *parts: str) -> str:
    return "/".join([str(folder).rstrip("/"), *parts])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify `path` so that Spark and Python resolve it to the same location on every node.

    Spark resolves a path without a scheme against the cluster's default file system.
    """
    path = str(path)
    if not re.match(r"[A-Za-z][\w+.-]*:/", path):
        default_fs = spark.sql("SET fs.defaultFS").collect()[0].value
        working_dir = (
            os.getcwd() if default_fs.startswith("file:") else f"/user/{getuser()}"
        )
        path = default_fs.rstrip("/") + posixpath.join(working_dir, path)
    fs_uri, fs_path = re.fullmatch(
        r"([^:]+:(?://[^/]*)?)(.*)", path, re.DOTALL
    ).groups()
    fs_path = posixpath.normpath("/" + fs_path.lstrip("/"))
    return fs_path if fs_uri.startswith("file:") else fs_uri + fs_path


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the file system for `path` and the path within that file system."""
    scheme, is_remote, rest = str(path).partition("://")
    if not is_remote:
        return fs.LocalFileSystem(), str(path)
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{quote(rest, '/:@')}"
    )


def is_file(path: str) -> bool:
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.get_file_info(fs_path).is_file


def make_folder(folder: str) -> None:
    filesystem, fs_path = resolve_filesystem(folder)
    filesystem.create_dir(fs_path)


def list_folder(
    folder: str, recursive: bool = False
) -> Iterator[tuple[str, fs.FileInfo]]:
    """Yield each entry's relative path and file info, or nothing if the folder does not exist."""
    filesystem, fs_path = resolve_filesystem(folder)
    selector = fs.FileSelector(fs_path, allow_not_found=True, recursive=recursive)
    for info in filesystem.get_file_info(selector):
        yield info.path[len(fs_path) :].lstrip("/"), info


def read_file(folder: str, name: str) -> bytes:
    filesystem, fs_path = resolve_filesystem(folder)
    with filesystem.open_input_stream(
        join_path(fs_path, name), compression=None
    ) as stream:
        return stream.read()


@contextmanager
def publish_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file, so that task retries are safe."""
    if name.startswith("/") or ".." in name.split("/"):
        raise ValueError(f"{name!r} lies outside its folder")
    filesystem, fs_path = resolve_filesystem(folder)
    target_path = join_path(fs_path, name)
    parent_dir = posixpath.dirname(target_path)
    temp_path = join_path(parent_dir, f".{uuid4().hex}.tmp")
    filesystem.create_dir(parent_dir)
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 16
    )
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, target_path)
