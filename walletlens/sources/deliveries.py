"""File-based incremental ingestion in batches, so that every row, including late data, is loaded exactly once."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Iterator
from datetime import date
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.functions.times import as_utc, time_literal
from walletlens.sources.stored import AppendTable
from walletlens.workspace import materialize_and_count

_MANIFEST_SCHEMA = (
    "file STRING, size BIGINT, shipment STRING, cut_offs ARRAY<TIMESTAMP_NTZ>"
)

# Target size of a file group (the manifest's `shipment` column). Its paths become an IN filter for file pruning.
_FILES_PER_GROUP = 10_000


class IngestBatch(NamedTuple):
    """A batch of rows with a stable name that identifies the same rows across runs."""

    rows: DataFrame
    name: str


def discover_new_batches(
    source_df: DataFrame,
    manifest_path: str,
    committed_batches: Collection[str],
    cut_offs: Iterable[date] = (),
    repeats_are_harmless: bool = False,
) -> Iterator[IngestBatch]:
    """Yield the uncommitted batches of a file scan, splitting new files at ``cut_offs`` by ``received_at``.

    Files are recorded in the manifest at ``manifest_path`` before their batches are yielded. A batch therefore
    contains the same rows after a restart, even if new files have arrived or the cut-offs have changed.

    Raises:
        ValueError: if a file in the manifest has changed size and ``repeats_are_harmless`` is false.
    """
    manifest = AppendTable(source_df.sparkSession, manifest_path, _MANIFEST_SCHEMA)
    files_df = source_df.selectExpr(
        "_metadata.file_path AS file", "_metadata.file_size AS size"
    ).distinct()
    new_files = materialize_and_count(
        files_df.join(manifest.read(), ["file", "size"], "left_anti")
    )
    if new_files.rows:
        if not repeats_are_harmless and (
            changed := new_files.frame.join(
                manifest.read(), "file", "left_semi"
            ).first()
        ):
            raise ValueError(
                f"{changed.file} has changed since it was loaded; deliver further rows as new files"
            )
        run_id = f"{manifest_path.rpartition('/')[2]}-{len(manifest.labels()):06d}"
        num_groups = math.ceil(new_files.rows / _FILES_PER_GROUP)
        cut_offs_sql = ", ".join(map(time_literal, sorted(set(map(as_utc, cut_offs)))))
        entries_df = new_files.frame.selectExpr(
            "*",
            f"concat('{run_id}-', pmod(xxhash64(file), {num_groups})) AS shipment",
            f"CAST(array({cut_offs_sql}) AS ARRAY<TIMESTAMP_NTZ>) AS cut_offs",
        )
        manifest.append(entries_df, run_id)

    for group in (
        manifest.read()
        .select("shipment", "cut_offs")
        .distinct()
        .toArrow()
        .sort_by("shipment")
        .to_pylist()
    ):
        batch_names = [
            f"{group['shipment']}-{index}"
            for index in range(len(group["cut_offs"]) + 1)
        ]
        if all(batch_name in committed_batches for batch_name in batch_names):
            continue
        group_files = (
            manifest.read()
            .filter(F.col("shipment") == group["shipment"])
            .select("file")
            .toArrow()
        )
        group_df = source_df.filter(
            F.col("_metadata.file_path").isin(group_files["file"].to_pylist())
        )
        predicates = [
            "false",
            *(
                f"received_at < {time_literal(cut_off)}"
                for cut_off in group["cut_offs"]
            ),
            "true",
        ]
        for batch_name, (before_start, before_end) in zip(
            batch_names, pairwise(predicates)
        ):
            if batch_name not in committed_batches:
                yield IngestBatch(
                    group_df.filter(f"NOT {before_start} AND {before_end}"), batch_name
                )


def fingerprint(source_df: DataFrame) -> str:
    """Return a hash of a scan's file metadata that changes whenever a file is added, removed or rewritten."""
    df = source_df.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).distinct()
    return df.selectExpr("hex(coalesce(bit_xor(xxhash64(*)), 0))").first()[0]


def deduplicate_messages(batch: IngestBatch, seen_ids: AppendTable) -> DataFrame:
    """Deduplicate messages within a batch and against earlier batches, recording its new IDs in ``seen_ids``."""
    ids_df = batch.rows.select("message_id")
    min_id, max_id = ids_df.selectExpr("min(message_id)", "max(message_id)").first()
    existing_ids_df = seen_ids.read().filter(
        F.col("message_id").between(min_id, max_id)
    )
    seen_ids.append(
        ids_df.distinct().join(existing_ids_df, "message_id", "left_anti"), batch.name
    )
    return batch.rows.distinct().join(
        seen_ids.written_as(batch.name), "message_id", "left_semi"
    )
