"""Delivered files under ``raw/<dataset>/ingest_date=<day>/``, read as text and never changed.

Every file that lies directly in a batch folder counts, whatever its name, except for what writers
leave beside their data: empty markers, checksums and uploads in progress. Stray folders, deeper
nesting and files that are merely named like a batch are passed over.
"""

from __future__ import annotations

import csv
import hashlib
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    replace,
    substring_index,
    unhex,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tallylake.functions.text import is_blank
from tallylake.schemas import Feed
from tallylake.settings import enable_concurrent_writers
from tallylake.sources import files
from tallylake.sources.tables import create_empty_df

BATCH_PREFIX = "ingest_date="

# Fields are mapped by position, whitespace is preserved and quotes are escaped by doubling.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Source files are parsed line by line, so an unbalanced quote corrupts one row rather than the
# rest of the file. Batches repacked by Spark are well formed and may contain multiline values.
_REPACKED_MARKER = "_REPACKED"
_REPACKED_OPTIONS = {**CSV_OPTIONS, "multiLine": True, "lineSep": "\n"}
# Repacked files are not splittable, so limit their size.
_REPACKED_ROWS_PER_FILE = 200_000

_LINES_DDL = "dataset string, ingest_date string, file_path string, line_no array<bigint>, line_text string"

# Batch key for files stored directly in a dataset's folder.
UNPARTITIONED_BATCH = ""

_AUXILIARY_FILE_PATTERN = re.compile(r"\..*\.crc|.*\._COPYING_", re.S)
# Names that Spark would skip, interpret as a URL or glob, or decode as a partition value.
_UNSAFE_NAME_PATTERN = re.compile(r"\A[_.]|[:\\*?\[\]{}]")
_SAFE_BATCH_PATTERN = re.compile(r"([0-9A-Za-z][\w.-]*)?")
_MAX_CONCURRENT_HEADER_READS = 16

_Reader = DataFrameReader | DataStreamReader


class _ReadSpec(NamedTuple):
    """The format, fields and options for reading files with an all-string schema."""

    file_format: str
    fields: Sequence[str]
    options: Mapping[str, Any]

    def configure(self, reader: _Reader, *partition_columns: str) -> _Reader:
        """Configure a reader, declaring partition columns as strings to prevent date inference."""
        schema = _build_string_ddl([*self.fields, *partition_columns])
        return reader.format(self.file_format).schema(schema).options(**self.options)


_TEXT_READ_SPEC = _ReadSpec("text", ["value"], {})


def get_default_ingest_date() -> str:
    """Return today's date, the default for deliveries without an ingest date."""
    return date.today().isoformat()


def extract_ingest_date(feed: Feed, path: Column) -> Column:
    """Extract the ingest date of a file directly in one of a feed's batch folders, else null."""
    pattern = rf"\Araw/{feed.name}/{BATCH_PREFIX}([^/]+)/[^/]+\z"
    return nullif(regexp_extract(path, pattern, 1), lit(""))


@dataclass(frozen=True)
class LandingZone:
    """The ``raw`` folder of the lake at `base`."""

    spark: SparkSession
    base: str

    def datasets(self) -> list[str]:
        """List all dataset folder names, including those that are not known feeds."""
        return files.list_subfolders(self.spark, f"{self.base}/raw")

    def batches(self, dataset: str) -> list[str]:
        """List a dataset's ingest dates that have at least one data file, oldest first."""
        folders = files.list_subfolders(self.spark, self._folder(dataset))
        names = (
            name[len(BATCH_PREFIX) :]
            for name in folders
            if name.startswith(BATCH_PREFIX)
        )
        return [batch for batch in names if batch and any(self._files(dataset, batch))]

    def signature(self, dataset: str, batch: str) -> str:
        """Return a hash that changes when a file in the batch is added, replaced or deleted."""
        return hashlib.sha256(
            repr(sorted(self._files(dataset, batch))).encode()
        ).hexdigest()

    def read(
        self, feed: Feed, batches: Sequence[str], check_headers: bool = False
    ) -> DataFrame:
        """Read batches with all fields as strings, adding ``source_file`` and ``ingest_date``.

        For JSON feeds, ``malformed`` flags lines that are not exactly one JSON object; their
        fields are null. With `check_headers`, a CSV header with unexpected column names or order
        fails the read instead of loading values into the wrong columns.
        """
        repacked = [batch for batch in batches if self._is_repacked(feed, batch)]
        dfs = []
        if delivered := sorted(set(batches) - set(repacked)):
            spec = _get_read_spec(feed, enforceSchema=not check_headers)
            dfs.append(
                _parse(feed, self._scan(spec, feed.name, dict.fromkeys(delivered)))
            )
        if repacked:
            dfs.append(self._read_repacked(feed, repacked))
        return reduce(DataFrame.unionByName, dfs) if dfs else self._no_rows(feed)

    def read_flat(self, feed: Feed, ingest_date: str | None = None) -> DataFrame:
        """Like `read`, but for unpartitioned files, assigning `ingest_date` (default: today)."""
        df = self.read(feed, [UNPARTITIONED_BATCH] if self.has_flat_files(feed) else [])
        return df.withColumn(
            "ingest_date", lit(ingest_date or get_default_ingest_date())
        )

    def has_flat_files(self, feed: Feed) -> bool:
        return any(self._files(feed.name, UNPARTITIONED_BATCH))

    def read_by_header(
        self, feed: Feed, batches: Sequence[str], field: str
    ) -> DataFrame:
        """Read one CSV field and ``ingest_date``, locating the field by each file's header.

        Only the headers are prefetched. Files with the field at the same index share a scan, and
        files without the field are skipped.
        """

        def find_index(path: str) -> int | None:
            header = next(csv.reader([files.read_first_line(self.spark, path)]), [])
            columns = [name.strip().lower() for name in header]
            return columns.index(field) if field in columns else None

        scan_groups = defaultdict(lambda: defaultdict(list))
        with ThreadPoolExecutor(_MAX_CONCURRENT_HEADER_READS) as pool:
            for batch in batches:
                folder, is_repacked = self._folder(feed.name, batch), self._is_repacked(
                    feed, batch
                )
                names = [file.name for file in self._files(feed.name, batch)]
                for name, idx in zip(
                    names, pool.map(find_index, (f"{folder}/{n}" for n in names))
                ):
                    if idx is not None:
                        scan_groups[idx, is_repacked][batch].append(name)
        df = create_empty_df(self.spark, _build_string_ddl([field, "ingest_date"]))
        for (idx, is_repacked), files_by_batch in scan_groups.items():
            fields = [*(f"skipped_{i}" for i in range(idx)), field]
            spec = _ReadSpec(
                "csv", fields, _REPACKED_OPTIONS if is_repacked else CSV_OPTIONS
            )
            df = df.union(
                self._scan(spec, feed.name, files_by_batch).select(field, "ingest_date")
            )
        return df

    def read_stream(self, feed: Feed, reader: DataStreamReader) -> DataFrame:
        """Like `read`, but stream files from all existing and future batches as they arrive.

        This relies on Spark's file discovery, which skips names starting with ``_`` or ``.``.
        """
        path = _percent_decode(substring_index("_metadata.file_path", "/", -4))
        # A nested folder could appear at any time and would break partition discovery.
        df = (
            _get_read_spec(feed)
            .configure(reader)
            .option("recursiveFileLookup", True)
            .load(f"{files.literal(self._folder(feed.name))}/{BATCH_PREFIX}*")
            .withColumns(
                {"source_file": path, "ingest_date": extract_ingest_date(feed, path)}
            )
        )
        return _parse(feed, df.filter(col("ingest_date").isNotNull()))

    def lines(self) -> DataFrame:
        """Read every line of every batch, with ``dataset``, ``ingest_date`` and ``file_path``.

        Large files are read in parallel splits, so absolute line numbers are unavailable. Instead,
        ``line_no`` is a (block offset, row ID) pair that sorts the lines in file order.
        """
        sort_key = array("block_start", monotonically_increasing_id())
        lines_df = create_empty_df(self.spark, _LINES_DDL)
        for dataset in self.datasets():
            if batches := self.batches(dataset):
                text_df = self._scan(_TEXT_READ_SPEC, dataset, dict.fromkeys(batches))
                metadata_columns = lit(dataset), "ingest_date", "source_file"
                lines_df = lines_df.union(
                    text_df.select(*metadata_columns, sort_key, "value")
                )
        return lines_df

    def repack(
        self, feed: Feed, df: DataFrame, field_order: Sequence[str] | None = None
    ) -> None:
        """Write archived raw rows back to a feed's batch folders as new compressed files.

        Spark distributes the rows across files, so even a large batch is written and read in
        parallel. Transactions keep their original file name in a trailing column. `field_order`
        reorders the fields; only `read_by_header` handles reordered files correctly.
        """
        output_df = feed.raw.conform(df).select(
            *(field_order or feed.fields), *feed.origin
        )
        enable_concurrent_writers(df.sparkSession)
        writer = output_df.write.mode("append").partitionBy("ingest_date")
        writer = writer.options(
            maxRecordsPerFile=_REPACKED_ROWS_PER_FILE, compression="gzip"
        )
        if feed.file_format == "json":
            writer.json(self._folder(feed.name))
            return
        writer.options(**_REPACKED_OPTIONS).csv(self._folder(feed.name))
        for batch in self.batches(feed.name):
            files.write_note(self.spark, self._marker(feed, batch), "")

    def _read_repacked(self, feed: Feed, batches: Sequence[str]) -> DataFrame:
        fields = [*feed.fields, "original_file"] if feed.incremental else feed.fields
        spec = _ReadSpec("csv", fields, _REPACKED_OPTIONS)
        df = self._scan(spec, feed.name, dict.fromkeys(batches))
        if feed.incremental:
            df = df.withColumn("source_file", col("original_file"))
        return _parse(feed, df)

    def _scan(
        self,
        spec: _ReadSpec,
        dataset: str,
        files_by_batch: Mapping[str, Sequence[str] | None],
    ) -> DataFrame:
        """Read the listed files of each batch, or all of its files if the batch maps to None.

        Adds the ``block_start``, ``source_file`` and ``ingest_date`` columns.
        """
        paths, unsafe_paths = [], []
        for batch, selected_names in files_by_batch.items():
            folder = self._folder(dataset, batch)
            names = selected_names or [
                file.name for file in self._files(dataset, batch)
            ]
            safe_names = {name for name in names if self._is_plain(folder, batch, name)}
            unsafe_paths += [
                f"{folder}/{name}" for name in names if name not in safe_names
            ]
            is_full_batch = not selected_names and len(safe_names) == len(names)
            if is_full_batch and not files.list_subfolders(self.spark, folder):
                paths.append(folder)
            else:
                paths += [f"{folder}/{name}" for name in sorted(safe_names)]
        dfs = [self._scan_aliased(spec, unsafe_paths)] if unsafe_paths else []
        if paths:
            reader = spec.configure(self.spark.read, "ingest_date")
            df = reader.load(
                list(map(files.literal, paths)), basePath=self._folder(dataset)
            )
            folder = concat(lit(BATCH_PREFIX), "ingest_date")
            path = (
                lit(f"raw/{dataset}"),
                folder,
                _percent_decode(col("_metadata.file_name")),
            )
            dfs.append(
                _add_source_metadata(
                    df, spec, concat_ws("/", *path), col("ingest_date")
                )
            )
        return reduce(DataFrame.union, dfs)

    def _scan_aliased(self, spec: _ReadSpec, paths: Sequence[str]) -> DataFrame:
        """Read files in place under safe aliases, using a dedicated Hadoop ViewFs mount table.

        Each alias is the hex-encoded lake-relative path, so rows can be traced to their source.
        """

        def build_alias(path: str) -> str:
            relative_path = path.removeprefix(f"{self.base}/")
            return relative_path.encode().hex() + files.detect_compression_suffix(
                self.spark, path
            )

        links = {build_alias(path): files.to_uri(self.spark, path) for path in paths}
        table = "aliases" + hashlib.sha256(repr(links).encode()).hexdigest()[:32]
        conf = {
            f"fs.viewfs.mounttable.{table}.link./{alias}": uri
            for alias, uri in links.items()
        }
        # The local checksum layer cannot build a checksum path for a file name with a colon.
        conf["fs.file.impl"] = "org.apache.hadoop.fs.RawLocalFileSystem"
        reader = spec.configure(self.spark.read).options(**conf)
        df = reader.load([f"viewfs://{table}/{alias}" for alias in links])
        path = unhex(substring_index("_metadata.file_name", ".", 1)).cast("string")
        batch = regexp_extract(path, rf"/{BATCH_PREFIX}([^/]+)/[^/]+\z", 1)
        return _add_source_metadata(
            df, spec, path, nullif(batch, lit(UNPARTITIONED_BATCH))
        )

    def _is_plain(self, folder: str, batch: str, name: str) -> bool:
        """Return whether Spark can read the file correctly without an alias."""
        if _UNSAFE_NAME_PATTERN.search(name) or not _SAFE_BATCH_PATTERN.fullmatch(
            batch
        ):
            return False
        return not files.has_false_compression_suffix(self.spark, f"{folder}/{name}")

    def _files(self, dataset: str, batch: str) -> Iterator[files.FileInfo]:
        for file in files.list_files(self.spark, self._folder(dataset, batch)):
            is_marker = files.is_hidden(file.name) and not file.size
            if not is_marker and not _AUXILIARY_FILE_PATTERN.fullmatch(file.name):
                yield file

    def _no_rows(self, feed: Feed) -> DataFrame:
        ddl = f"{_build_string_ddl(feed.fields)}, malformed boolean, source_file string, ingest_date string"
        return create_empty_df(self.spark, ddl)

    def _folder(self, dataset: str, batch: str = UNPARTITIONED_BATCH) -> str:
        return f"{self.base}/raw/{dataset}" + (
            f"/{BATCH_PREFIX}{batch}" if batch else ""
        )

    def _marker(self, feed: Feed, batch: str) -> str:
        return f"{self._folder(feed.name, batch)}/{_REPACKED_MARKER}"

    def _is_repacked(self, feed: Feed, batch: str) -> bool:
        return files.exists(self.spark, self._marker(feed, batch))


def _get_read_spec(feed: Feed, **csv_options: Any) -> _ReadSpec:
    if feed.file_format == "json":
        return _TEXT_READ_SPEC
    return _ReadSpec("csv", feed.fields, CSV_OPTIONS | csv_options)


def _add_source_metadata(
    df: DataFrame, spec: _ReadSpec, path: Column, batch: Column
) -> DataFrame:
    """Add source metadata columns. `path` is lake-relative, so it stays valid if the lake moves."""
    block_start = col("_metadata.file_block_start").alias("block_start")
    metadata_columns = (
        block_start,
        path.alias("source_file"),
        batch.alias("ingest_date"),
    )
    return df.select(*spec.fields, *metadata_columns)


def _parse(feed: Feed, df: DataFrame) -> DataFrame:
    if feed.file_format == "json":
        return _parse_json_lines(df, feed.fields)
    return df.selectExpr(
        *feed.fields, "false AS malformed", "source_file", "ingest_date"
    )


def _parse_json_lines(lines_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    # Spark's JSON parser ignores anything after the first value on a line. To detect trailing
    # content, wrap the line in an array followed by a sentinel, both under a random key that the
    # input cannot predict. The array parses cleanly with the sentinel as its second element only
    # if the line is exactly one JSON value.
    sentinel = f"seal_{uuid.uuid4().hex}"
    envelope = from_json(
        concat(lit(f'{{"{sentinel}":['), "value", lit(f',{{"{sentinel}":true}}]}}')),
        f"{sentinel} array<struct<{_build_string_ddl(fields)}, {sentinel} boolean>>, fault string",
        {
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
            "columnNameOfCorruptRecord": "fault",
        },
    )
    values = col(f"envelope.{sentinel}")
    is_well_formed = col("envelope.fault").isNull() & get(values, 1)[sentinel]
    return (
        lines_df.filter(~is_blank(col("value")))
        .withColumn("envelope", envelope)
        .withColumn("record", when(is_well_formed, get(values, 0)))
        .selectExpr(
            "record.*", "record IS NULL AS malformed", "source_file", "ingest_date"
        )
        .drop(sentinel)
    )


def _percent_decode(url: Column) -> Column:
    """Decode a percent-encoded path. Unlike form decoding, this preserves plus signs."""
    decoded = url_decode(replace(url, lit("+"), lit("%2B")))
    return when(url.contains("%"), decoded).otherwise(url)


def _build_string_ddl(fields: Sequence[str]) -> str:
    return ", ".join(f"`{field}` string" for field in fields)
