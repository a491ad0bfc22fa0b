"""Readers for raw export files, each containing one JSON array of transaction records.

Small files are parsed whole, and large or compressed files in chunks. Both methods produce the same status and records.
Files and directories whose names start with an underscore or a dot are not read, and are reported as ``skipped``.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from walletlens import limits
from walletlens.operators.frames import create_small_df
from walletlens.operators.large_files import (
    CHUNK_SCHEMA,
    assign_record_numbers,
    parse_bodies,
    parse_chunks,
)
from walletlens.operators.transactions import (
    REJECTED_SCHEMA,
    select_file_transactions,
    rejected_files,
)
from walletlens.sources.filesystem import (
    escape_glob,
    list_hidden_paths,
    list_input_files,
    glob_paths,
)
from walletlens.sources.score_csv import write_csv
from walletlens.sources.stored import SnapshotTable
from walletlens.sources.tables import EXPORT_FILES, file_stream_reader
from walletlens.workspace import resolve_output_dir

_LOG = logging.getLogger(__name__)

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
_FILE_NAME = "_metadata.file_path AS file_name"
_BODY = "CAST(content AS STRING) AS body"

# File extensions that Spark's text source decompresses automatically.
_IS_COMPRESSED = (
    r"_metadata.file_name RLIKE r'\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$'"
)

# Maximum number of rejected files listed in a warning or error. The message also points to the full report.
_MAX_FILES_IN_MESSAGE = 10


class InvalidExportError(ValueError):
    """Raised when an export loaded in strict mode contains rejected files."""


class Export(NamedTuple):
    """The materialized output of `parse_export`."""

    parsed: DataFrame

    @property
    def transactions(self) -> DataFrame:
        """Typed transaction records from the valid files."""
        return select_file_transactions(self.parsed)

    @property
    def rejected_files(self) -> DataFrame:
        """The ``(file_name, file_status)`` of each rejected file."""
        return rejected_files(self.parsed)


def load_export(
    spark: SparkSession,
    paths: str | Sequence[str],
    report_dir: str | None = None,
    strict: bool = False,
) -> Export:
    """Load an export and report its missing, invalid and skipped files. See `parse_export` for supported paths.

    Rejected files are listed in the ``rejected_files`` CSV report under ``report_dir`` (by default, the shared
    directory). Unless ``strict`` is set, the load logs a warning with the report path and continues without them.

    Raises:
        InvalidExportError: if ``strict`` is set and any file is rejected.
    """
    export = Export(parse_export(spark, paths))
    report_dir = resolve_output_dir(spark, report_dir)
    write_csv(export.rejected_files.hint("rebalance"), report_dir, "rejected_files")
    if rejected_sample := export.rejected_files.orderBy("file_name").take(
        _MAX_FILES_IN_MESSAGE
    ):
        file_list = ", ".join(f"{name} ({status})" for name, status in rejected_sample)
        message = f"Rejected files include {file_list}. All are listed in {report_dir}/rejected_files"
        if strict:
            raise InvalidExportError(message)
        _LOG.warning(message)
    return export


def import_export(
    spark: SparkSession,
    paths: str | Sequence[str],
    output_dir: str,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the ``transactions`` table in ``output_dir`` with the records from `load_export`, and return it.

    Each record can be traced to its source by ``file_name`` and ``record_no``, its zero-based position in that file.
    """
    table = SnapshotTable(spark, f"{output_dir}/transactions")
    table.replace(
        assign_record_numbers(load_export(spark, paths, output_dir, strict).parsed)
    )
    return table.read()


def parse_export(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Parse the files at ``paths`` once and materialize the result, in the row format of `parse_export_files`.

    Each path may be a JSON file of any size, a directory of JSON files or a glob pattern. A path ending in ``.parquet``
    is read as an archive of ``(file_name, body)`` rows. A path with no matches is reported as a missing file.
    """
    paths = [paths] if isinstance(paths, str) else list(dict.fromkeys(paths))
    existing_paths = [path for path in paths if any(glob_paths(spark, path))]
    parquet_paths = [
        path for path in existing_paths if path.rstrip("/").endswith(".parquet")
    ]
    files_df = spark.read.schema(EXPORT_FILES.schema).parquet(*parquet_paths)
    if missing_files := [(path, None) for path in paths if path not in existing_paths]:
        files_df = files_df.unionByName(
            create_small_df(spark, missing_files, EXPORT_FILES.schema)
        )
    json_paths = [path for path in existing_paths if path not in parquet_paths]
    if not json_paths:
        return parse_bodies(files_df)

    scan_df = _read_binary_files(spark, json_paths)
    parsed_df = parse_bodies(
        files_df.unionByName(
            scan_df.filter(_is_small_file(spark)).selectExpr(_FILE_NAME, _BODY)
        )
    )
    if not scan_df.filter(f"NOT {_is_small_file(spark)}").isEmpty():
        parsed_df = parsed_df.unionByName(_parse_large_files(spark, json_paths))
    return parsed_df.unionByName(
        _classify_skipped_files(scan_df, json_paths), allowMissingColumns=True
    )


def stream_export_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream files moved into ``input_dir``, emitting ``(file_name, body)`` for small files and ``path`` otherwise."""

    def read_stream() -> DataFrame:
        return (
            file_stream_reader(spark, _BINARY_FILE_SCHEMA)
            .format("binaryFile")
            .load(input_dir, recursiveFileLookup=True)
        )

    small_df = read_stream().filter(_is_small_file(spark)).selectExpr(_FILE_NAME, _BODY)
    return small_df.unionByName(
        read_stream().filter(f"NOT {_is_small_file(spark)}").select("path"),
        allowMissingColumns=True,
    )


def parse_file_batch(batch_df: DataFrame) -> DataFrame:
    """Parse a micro-batch from `stream_export_files`, or plain ``(file_name, body)`` rows, as `parse_export` does."""
    if "path" not in batch_df.columns:
        return parse_bodies(batch_df)
    parsed_df = parse_bodies(batch_df.filter("path IS NULL").drop("path"))
    # Safe to collect: the micro-batch byte limit also bounds the number of files.
    if paths := [
        escape_glob(row.path)
        for row in batch_df.filter("path IS NOT NULL").select("path").collect()
    ]:
        parsed_df = parsed_df.unionByName(
            _parse_large_files(batch_df.sparkSession, paths)
        )
    return parsed_df


def list_skipped_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return ``(file_name, file_status)`` for files in ``input_dir`` that batch and streaming reads skip."""
    return _classify_skipped_files(_read_binary_files(spark, [input_dir]), [input_dir])


def _is_small_file(spark: SparkSession) -> str:
    return f"(_metadata.file_size <= {limits.PIECE_BYTES.of(spark)} AND NOT {_IS_COMPRESSED})"


def _read_binary_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.read.format("binaryFile").load(list(paths), recursiveFileLookup=True)


def _classify_skipped_files(scan_df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Mark zero-byte files as invalid and hidden files as skipped, ignoring ``_SUCCESS`` markers."""
    spark = scan_df.sparkSession
    empty_files_df = list_input_files(scan_df).join(
        scan_df.selectExpr(_FILE_NAME), "file_name", "left_anti"
    )
    hidden_paths = {
        name
        for path in paths
        for name in list_hidden_paths(spark, path)
        if not name.endswith("/_SUCCESS")
    }
    skipped_df = create_small_df(
        spark, ((name, "skipped") for name in hidden_paths), REJECTED_SCHEMA
    )
    return empty_files_df.selectExpr(
        "file_name", "'invalid' AS file_status"
    ).unionByName(skipped_df)


def _parse_large_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Parse large or compressed files, using ``}`` as the line separator so Spark can split them like any text file."""

    def read_chunks(predicate: str, size_expr: str, **options: bool) -> DataFrame:
        df = (
            spark.read.options(**options)
            .text(list(paths), lineSep="}", recursiveFileLookup=True)
            .filter(predicate)
        )
        lines_df = df.selectExpr(
            _FILE_NAME,
            "_metadata.file_block_start",
            "BINARY(value)",
            f"{size_expr} AS size",
        )
        return lines_df.mapInArrow(
            partial(_reassemble_chunks, limits.PIECE_BYTES.of(spark)), CHUNK_SCHEMA
        )

    # A corrupt compressed file yields truncated data or no rows. An empty first chunk ensures it is reported as invalid.
    compressed_df = _read_binary_files(spark, paths).filter(_IS_COMPRESSED)
    chunk_dfs = (
        read_chunks(
            f"NOT {_is_small_file(spark)} AND NOT {_IS_COMPRESSED}",
            "_metadata.file_size",
        ),
        read_chunks(_IS_COMPRESSED, "BIGINT(NULL)", ignoreCorruptFiles=True),
        compressed_df.selectExpr(
            _FILE_NAME, "-1L AS place", "BINARY('') AS chunk", "BIGINT(NULL) AS size"
        ),
    )
    return parse_chunks(reduce(DataFrame.unionByName, chunk_dfs))


def _reassemble_chunks(
    piece_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Join each file split's lines into chunks, restoring the ``}`` separators. Relies on lines arriving in order."""
    current_split, position = None, 0
    for batch in batches:
        file_names, offsets, lines, file_sizes = batch.columns
        is_new_split = pc.or_(
            pc.not_equal(file_names[1:], file_names[:-1]),
            pc.not_equal(offsets[1:], offsets[:-1]),
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(is_new_split) + 1), len(lines)]
        ):
            if current_split != (file_names[start], offsets[start]):
                current_split = (file_names[start], offsets[start])
                position = offsets[start].as_py()
            chunk_ids = (
                np.cumsum(pc.binary_length(lines[start:end]).to_numpy() + 1)
                // piece_bytes
            )
            chunk_bounds = start + np.flatnonzero(
                np.diff(chunk_ids, prepend=-1, append=-1)
            )
            for joined_lines in pc.binary_join(
                pa.ListArray.from_arrays(chunk_bounds, lines.cast(pa.binary())), b"}"
            ):
                chunk = (b"}" if position else b"") + joined_lines.as_py()
                columns = [
                    file_names.slice(start, 1),
                    [position],
                    [chunk],
                    file_sizes.slice(start, 1),
                ]
                yield pa.record_batch(columns, ["file_name", "place", "chunk", "size"])
                position += 1
