"""A many-to-one join that handles heavily skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens import limits
from walletlens.workspace import SizedFrame

_NUM_SALT_BUCKETS = 4096


def fits_broadcast(table: SizedFrame) -> bool:
    """Return whether the upper bound on the table's row count is within the broadcast limit."""
    return table.rows <= limits.BROADCAST_ROWS.of(table.frame.sparkSession)


def broadcast_if_small(table: SizedFrame) -> DataFrame:
    """Add a broadcast hint if the table is small enough. Otherwise hot keys are left to Spark's adaptive skew join."""
    return F.broadcast(table.frame) if fits_broadcast(table) else table.frame


def lookup_join(
    df: DataFrame,
    lookup: SizedFrame,
    join_keys: Sequence[str],
    salt_expr: str,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a lookup table with unique join keys.

    A small lookup table is broadcast. Otherwise ``df`` is salted by hashing ``salt_expr``, which should vary
    within a key, and each lookup row is replicated only for the salts that occur with its key. A rare key
    therefore needs one copy, and a hot key is spread over thousands of tasks. Exact duplicate rows share a
    salt; Spark's adaptive skew join splits those.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup.frame), list(join_keys), how)
    salted_df = df.withColumn(
        "_salt", F.expr(f"pmod(xxhash64({salt_expr}), {_NUM_SALT_BUCKETS})")
    )
    replicated_lookup = (
        salted_df.select(*join_keys, "_salt")
        .distinct()
        .join(lookup.frame, list(join_keys))
    )
    return salted_df.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")
