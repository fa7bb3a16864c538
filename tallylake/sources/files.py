"""File system operations that Spark's readers and writers do not provide.

All operations use the Hadoop FileSystem API with the session's configuration, so they work on
any storage backend that Spark can read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession

# File extensions that Spark's readers treat as compressed.
_COMPRESSED_SUFFIX = re.compile(
    r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\Z", re.IGNORECASE
)
_BINARY_CHAR_PATTERN = re.compile(r"[\x00-\x08\x0e-\x1f\ufffd]")


class FileInfo(NamedTuple):
    name: str
    size: int
    modified: int


def resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and the fully qualified Path for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme."""
    return resolve(spark, path)[1].toString()


def literal(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def is_empty(spark: SparkSession, folder: str) -> bool:
    return not any(_list_entries(spark, folder))


def to_uri(spark: SparkSession, path: str) -> str:
    return resolve(spark, path)[1].toUri().toString()


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted subfolder names, or an empty list if the folder does not exist."""
    return sorted(
        name for name, status in _list_entries(spark, folder) if status.isDirectory()
    )


def list_files(spark: SparkSession, folder: str) -> Iterator[FileInfo]:
    """Yield the files directly in a folder, including hidden ones, or nothing if it is missing."""
    for name, status in _list_entries(spark, folder):
        if not status.isDirectory():
            yield FileInfo(name, status.getLen(), status.getModificationTime())


def find_data_file(spark: SparkSession, folder: str) -> str | None:
    """Return the path of one data file directly in a folder, or None if there is none."""
    names = (
        name
        for name, status in _list_entries(spark, folder)
        if not status.isDirectory()
    )
    return next((f"{folder}/{name}" for name in names if not is_hidden(name)), None)


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers ignore a file with this name."""
    return name.startswith(("_", "."))


def has_false_compression_suffix(spark: SparkSession, path: str) -> bool:
    """Return whether a file has a compression suffix but contains plain text."""
    if not _COMPRESSED_SUFFIX.search(path):
        return False
    with _open_stream(spark, path) as stream:
        sample = bytes(stream.readNBytes(256)).decode(errors="replace")
    # The sample may end in a truncated multi-byte character.
    return not _BINARY_CHAR_PATTERN.search(sample[:-1])


def detect_compression_suffix(spark: SparkSession, path: str) -> str:
    """Return the compression suffix if the file is actually compressed, else an empty string."""
    suffix = _COMPRESSED_SUFFIX.search(path)
    return suffix[0] if suffix and not has_false_compression_suffix(spark, path) else ""


def read_first_line(spark: SparkSession, path: str) -> str:
    """Return the first non-blank line of a plain or compressed text file, or an empty string."""
    jvm = spark._jvm
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    codecs = getattr(jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory")(
        hadoop_conf
    )
    codec = (
        None
        if has_false_compression_suffix(spark, path)
        else codecs.getCodec(resolve(spark, path)[1])
    )
    with _open_stream(spark, path) as stream:
        decompressed = codec.createInputStream(stream) if codec else stream
        reader = getattr(jvm, "java.io.InputStreamReader")(decompressed, "UTF-8")
        lines = iter(getattr(jvm, "java.io.BufferedReader")(reader).readLine, None)
        return next(
            filter(str.strip, (line.removeprefix("\ufeff") for line in lines)), ""
        )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to a target path that must not already exist."""
    fs, target_path = _resolve_raw_filesystem(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(resolve(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique path under `parent` and delete it recursively on exit."""
    folder = f"{parent}/tallylake-temporary-{uuid.uuid4().hex}"
    try:
        yield folder
    finally:
        fs, hadoop_path = resolve(spark, folder)
        fs.delete(hadoop_path, True)


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Create or replace a small text file via a rename, so readers never see a partial write."""
    fs, temp_path = _resolve_raw_filesystem(spark, f"{path}.{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    target = resolve(spark, path)[1]
    # A plain rename can overwrite an existing file only on the local file system.
    can_rename = target.toUri().getScheme() == "file" or not fs.exists(target)
    if can_rename and fs.rename(temp_path, target):
        return
    rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    context_cls = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
    context_cls.getFileContext(target.toUri(), fs.getConf()).rename(
        temp_path, target, options
    )


def read_small_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    if not exists(spark, path):
        return None
    with _open_stream(spark, path) as stream:
        return bytes(stream.readAllBytes()).decode()


@contextmanager
def _open_stream(spark: SparkSession, path: str) -> Iterator[Any]:
    fs, hadoop_path = _resolve_raw_filesystem(spark, path)
    stream = fs.open(hadoop_path)
    try:
        yield stream
    finally:
        stream.close()


def _resolve_raw_filesystem(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Like `resolve`, but bypass the checksum layer of Hadoop's local file system.

    That layer fails on file names containing a colon and on files modified by other programs.
    """
    fs, hadoop_path = resolve(spark, path)
    if hadoop_path.toUri().getScheme() == "file":
        gateway = spark.sparkContext._gateway
        while is_instance_of(gateway, fs, "org.apache.hadoop.fs.FilterFileSystem"):
            fs = fs.getRawFileSystem()
    return fs, hadoop_path


def _list_entries(spark: SparkSession, folder: str) -> Iterator[tuple[str, Any]]:
    fs, hadoop_path = resolve(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        yield status.getPath().getName(), status
