"""Parse export files of any size by splitting large JSON arrays into smaller arrays that are parsed in parallel.

Record boundaries cannot be identified from a chunk alone, because a comma may be inside a string or a nested
value. Each chunk is therefore scanned for both possible start states: outside a string and inside one.
Cumulative sums over the scan results then give the actual start state and nesting depth of each chunk.

The resulting pieces use the same parser as whole files. A file is valid if and only if all its pieces are valid.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens import limits
from walletlens.domain import TRANSACTION_COLUMNS
from walletlens.operators.grouping import group_and_aggregate
from walletlens.operators.joins import broadcast_if_small, lookup_join
from walletlens.operators.transactions import parse_export_files, rejected_files
from walletlens.workspace import SizedFrame, materialize_and_count, write_out

# A chunk is a byte range of a file. Chunks are ordered by `place` and never end inside an escape sequence.
# If `size` is known, a file whose chunks total fewer bytes is invalid.
CHUNK_SCHEMA = "file_name STRING, place BIGINT, chunk BINARY, size BIGINT"


def parse_bodies(files: DataFrame) -> DataFrame:
    """Run `parse_export_files` and store the result as Parquet. Large bodies are split, one ``piece`` per task."""
    piece_bytes = limits.PIECE_BYTES.of(files.sparkSession)
    flagged = files.selectExpr(
        "*",
        "0L AS piece",
        f"coalesce(octet_length(body), 0) > {piece_bytes} AS is_large",
    )
    parsed = write_out(
        parse_export_files(
            flagged.withColumn("body", F.expr("IF(is_large, NULL, body)"))
        )
    )
    parsed_small_files = parsed.filter("NOT is_large").drop("is_large")
    if parsed.filter("is_large").isEmpty():
        return parsed_small_files

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, body in zip(
                batch["file_name"].to_pylist(), batch["body"].to_pylist()
            ):
                start = 0
                while start < len(body):
                    brace_offset = body.find(b"}", start + piece_bytes)
                    end = len(body) if brace_offset < 0 else brace_offset
                    chunk = {
                        "file_name": [name],
                        "place": [start],
                        "chunk": [body[start:end]],
                        "size": [len(body)],
                    }
                    yield pa.record_batch(chunk)
                    start = end

    large_files = flagged.filter("is_large").selectExpr(
        "file_name", "CAST(body AS BINARY) AS body"
    )
    chunks = large_files.mapInArrow(split_into_chunks, CHUNK_SCHEMA).repartition(
        "file_name", "place"
    )
    return parsed_small_files.unionByName(parse_chunks(chunks))


def parse_chunks(chunks: DataFrame) -> DataFrame:
    """Parse files that are already split into chunks, with the same output as `parse_bodies`."""
    parsed = write_out(parse_export_files(_split_at_record_boundaries(chunks)))
    rejected = materialize_and_count(rejected_files(parsed).distinct())
    valid = parsed.join(broadcast_if_small(rejected), "file_name", "left_anti")
    return valid.unionByName(rejected.frame, allowMissingColumns=True)


def assign_record_numbers(parsed: DataFrame) -> DataFrame:
    """Return the valid records from `parse_bodies`, with their zero-based index in the file as ``record_no``."""
    records = parsed.filter("file_status = 'ok'")
    piece_keys = ["file_name", "piece"]
    offset_expr = "sum(count) OVER (PARTITION BY file_name ORDER BY piece) - count AS records_before"
    offsets = materialize_and_count(
        records.groupBy(*piece_keys).count().selectExpr(*piece_keys, offset_expr)
    )
    return lookup_join(records, offsets, piece_keys, "position").selectExpr(
        "file_name", "records_before + position AS record_no", *TRANSACTION_COLUMNS
    )


def _split_at_record_boundaries(chunks: DataFrame) -> DataFrame:
    """Return JSON arrays of complete records as ``(file_name, piece, body)``, replacing split commas with ``][``."""
    structure_schema = "quotes BIGINT, readings ARRAY<STRUCT<rise BIGINT, comma BIGINT, comma_rise BIGINT>>"

    @F.arrow_udf(structure_schema)
    def scan_structure(column: pa.Array) -> pa.Array:
        return pa.array([_scan_chunk_structure(chunk.as_py()) for chunk in column])

    scanned = materialize_and_count(
        chunks.withColumn("outline", scan_structure("chunk"))
    )
    # There is one row per chunk, so the window partition stays small even for a terabyte file.
    preceding_window = "OVER (PARTITION BY file_name ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    chunk_keys = ["file_name", "place"]
    split_points = (
        scanned.frame.selectExpr(
            *chunk_keys,
            "sum(length(chunk)) OVER (PARTITION BY file_name) < size AS is_short",
            f"outline.readings[CAST(coalesce(sum(outline.quotes) {preceding_window}, 0) % 2 AS INT)] AS seen",
        )
        .selectExpr(
            "*",
            "seen.comma",
            f"coalesce(sum(seen.rise) {preceding_window}, 0) + seen.comma_rise AS depth",
        )
        .selectExpr(
            *chunk_keys,
            "is_short",
            "IF(comma >= 0 AND depth = 1, CAST(comma AS INT), NULL) AS cut",
        )
        .selectExpr("*", f"count(cut) {preceding_window} AS piece")
    )
    fragments = scanned.frame.join(
        broadcast_if_small(SizedFrame(split_points, scanned.rows)), chunk_keys
    ).selectExpr(
        *chunk_keys,
        "piece",
        "cut",
        "is_short",
        """posexplode(IF(cut IS NULL, array(chunk), array(
               concat(substr(chunk, 1, cut), binary(']')), concat(binary('['), substr(chunk, cut + 2))
           ))) AS (side, text)""",
    )
    pieces = group_and_aggregate(
        fragments,
        ["file_name", "piece + side AS piece"],
        "concat_ws('', sort_array(collect_list(struct(place, CAST(text AS STRING) AS text))).text) AS body",
        "count(cut) > 0 AS was_cut",
        "any(is_short) AS is_short",
    )
    # A comma with no value on one side is malformed JSON, but would parse as an empty array after the split.
    is_malformed = r"is_short OR was_cut AND body RLIKE r'^\s*\[\s*\]'"
    return pieces.selectExpr(
        "file_name", "piece", f"IF({is_malformed}, '', body) AS body"
    )


def _scan_chunk_structure(chunk: bytes) -> dict:
    """Return the quote count, plus the depth change and shallowest comma when starting outside and inside a string."""
    byte_values = np.frombuffer(
        chunk.replace(b"\\\\", b"..").replace(b'\\"', b".."), np.uint8
    )
    offsets = np.flatnonzero(np.isin(byte_values, list(b'"[]{},'), kind="table"))
    tokens = byte_values[offsets]
    is_quote = tokens == ord('"')
    depth_deltas = np.isin(tokens, list(b"[{")).astype(int) - np.isin(
        tokens, list(b"]}")
    )
    summaries = []
    for parity in (0, 1):
        outside_string = np.cumsum(is_quote) % 2 == parity
        relative_depths = np.cumsum(depth_deltas * outside_string)
        summary = {
            "rise": int(depth_deltas[outside_string].sum()),
            "comma": -1,
            "comma_rise": 0,
        }
        if len(comma_indices := np.flatnonzero(outside_string & (tokens == ord(",")))):
            shallowest_index = comma_indices[relative_depths[comma_indices].argmin()]
            summary.update(
                comma=int(offsets[shallowest_index]),
                comma_rise=int(relative_depths[shallowest_index]),
            )
        summaries.append(summary)
    return {"quotes": int(is_quote.sum()), "readings": summaries}
