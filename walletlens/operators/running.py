"""Running aggregates over ordered groups of any size, used for ranks, exact quantiles and as-of lookups.

A standard window sorts each group in a single task. To handle skew, large inputs are instead split into equally
sized range partitions, which spreads a hot key across many tasks. Each partition is aggregated independently and
then combined with the carryover from the preceding partitions of the same group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens import limits
from walletlens.operators.grouping import Measure, aggregate_measures
from walletlens.operators.joins import broadcast_if_small
from walletlens.workspace import SizedFrame, materialize

# Maximum number of range partitions. Beyond it, partitions grow but stay balanced, and their sorts can spill to disk.
_MAX_RANGES = 20_000

_MERGE_TEMPLATES = {
    "sum": "coalesce({0}, 0) + coalesce({1}, 0)",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


def with_running_aggregates(
    source: SizedFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    earlier: Sequence[Measure],
    overall: Sequence[Measure] = (),
    least_ranges: int = 1,
) -> SizedFrame:
    """Add the ``earlier`` measures over the preceding rows in each row's group, and the ``overall`` measures
    over the whole group. For an empty window frame, sum is 0 and min and max are null.

    ``keys`` columns must not contain nulls. ``order_by`` expressions sort ascending, nulls first, and must be unique
    within a group. ``least_ranges`` is the minimum number of range partitions, even if the input fits in one task.
    """
    required_ranges = math.ceil(
        source.rows / limits.TASK_ROWS.of(source.frame.sparkSession)
    )
    num_ranges = min(max(required_ranges, least_ranges), _MAX_RANGES)
    if num_ranges <= 1:
        result = (source.frame if keys else source.frame.coalesce(1)).selectExpr(
            "*",
            *(
                _merge_carryover_expr(m, "NULL", _preceding_rows_window(keys, order_by))
                for m in earlier
            ),
            *(
                f"{m.combine}({m.value}) OVER ({_partition_by_clause(keys)}) AS {m.name}"
                for m in overall
            ),
        )
        return SizedFrame(result, source.rows)

    partitioned = materialize(
        source.frame.repartitionByRange(
            num_ranges, *map(F.expr, [*keys, *order_by])
        ).withColumn("_range", F.spark_partition_id())
    )
    range_keys = [*keys, "_range"]
    # Only the first and last groups in a partition can span other partitions.
    carryover = SizedFrame(
        _compute_range_carryover(partitioned, keys, earlier, overall), 2 * num_ranges
    )
    # Keep one task per range. Hash partitioning could send several ranges of a hot key to the same task.
    joined = partitioned.join(
        broadcast_if_small(carryover), range_keys, "left"
    ).repartitionById(num_ranges, "_range")
    result = joined.selectExpr(
        *source.frame.columns,
        *(
            _merge_carryover_expr(
                m, f"_carried_{m.name}", _preceding_rows_window(range_keys, order_by)
            )
            for m in earlier
        ),
        *(
            f"coalesce(_carried_{m.name}, {m.combine}({m.value}) OVER ({_partition_by_clause(range_keys)})) AS {m.name}"
            for m in overall
        ),
    )
    return SizedFrame(result, source.rows)


def _compute_range_carryover(
    partitioned: DataFrame,
    keys: Sequence[str],
    earlier: Sequence[Measure],
    overall: Sequence[Measure],
) -> DataFrame:
    """Compute preceding-range and whole-group aggregates for each range of a group that spans multiple ranges."""
    preceding_window = _preceding_rows_window(keys, ["_range"])
    group_window = _partition_by_clause(keys)
    return (
        aggregate_measures(partitioned, [*keys, "_range"], [*earlier, *overall])
        .selectExpr(
            *keys,
            "_range",
            f"count(*) OVER ({group_window}) AS _pieces",
            *(
                f"{m.combine}({m.name}) OVER ({preceding_window}) AS _carried_{m.name}"
                for m in earlier
            ),
            *(
                f"{m.combine}({m.name}) OVER ({group_window}) AS _carried_{m.name}"
                for m in overall
            ),
        )
        .filter("_pieces > 1")
    )


def _merge_carryover_expr(measure: Measure, carryover_expr: str, window: str) -> str:
    local_expr = f"{measure.combine}({measure.value}) OVER ({window})"
    return f"{_MERGE_TEMPLATES[measure.combine].format(carryover_expr, local_expr)} AS {measure.name}"


def _partition_by_clause(keys: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)}" if keys else ""


def _preceding_rows_window(keys: Sequence[str], order_by: Sequence[str]) -> str:
    return f"{_partition_by_clause(keys)} ORDER BY {', '.join(order_by)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
