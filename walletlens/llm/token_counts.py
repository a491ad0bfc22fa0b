"""Exact token counts for a corpus, with a bounded set of frequent tokens that is sent to every task.

Texts are ASCII-lowercased and split on ASCII whitespace, and one end-of-text token is appended to each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.limits import Limit
from walletlens.llm.batches import Words, release_memory, iter_slices
from walletlens.workspace import write_out

# Maximum number of tokens whose counts are sent to every task. All other counts are looked up with a join.
MAX_FREQUENT_TOKENS = Limit("frequentTokens", 500_000)

_MAX_FREQUENT_TOKEN_BYTES = 64
_LEVELS_PER_DOUBLING = 16


def tokenize_texts(texts: pa.Array) -> Words:
    """Tokenize non-null texts. The end-of-text token is the empty string, which cannot collide with a word."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    terminated = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(trimmed.cast(pa.string()), "", " ")
    )
    return Words.from_lists(pc.ascii_split_whitespace(terminated))


class TokenCounts(NamedTuple):
    """Total and distinct token counts, plus the ``count`` of each ``token``, split into frequent and rare tables."""

    total: int
    distinct: int
    frequent: pa.Table
    rare: DataFrame

    @classmethod
    def of(cls, texts: DataFrame) -> TokenCounts:
        """Count the tokens in a single-column DataFrame. Frequent tokens are sorted by descending count."""
        partial_counts = texts.mapInArrow(_count_batches, "token STRING, count BIGINT")
        counts = write_out(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )

        # Find the frequency cutoff from a histogram of a few hundred log-scale buckets to avoid sorting the tokens.
        is_short = F.octet_length("token") <= _MAX_FREQUENT_TOKEN_BYTES
        bucket = F.when(
            is_short, F.floor(F.log2("count") * _LEVELS_PER_DOUBLING)
        ).otherwise(-1)
        histogram = sorted(
            counts.groupBy(bucket).agg(F.count("*"), F.sum("count")).collect(),
            reverse=True,
        )
        bucket_ids, distinct_counts, total_counts = (
            zip(*histogram) if histogram else ((), (), ())
        )
        limit = MAX_FREQUENT_TOKENS.of(texts.sparkSession)
        cutoff = next(
            (
                bucket_id
                for bucket_id, num_tokens in zip(
                    bucket_ids, accumulate(distinct_counts)
                )
                if num_tokens > limit
            ),
            -1,
        )

        frequent = counts.filter(bucket > cutoff).toArrow()
        sorted_frequent = frequent.sort_by(
            [("count", "descending"), ("token", "ascending")]
        )
        return cls(
            sum(total_counts),
            sum(distinct_counts),
            sorted_frequent,
            counts.filter(bucket <= cutoff),
        )

    @property
    def smoothed_total(self) -> int:
        """The total count after add-one (Laplace) smoothing, including one for the unknown token."""
        return self.total + self.distinct + 1


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from map(_count_batch_tokens, batches)
    release_memory()


def _count_batch_tokens(batch: pa.RecordBatch) -> pa.RecordBatch:
    tokens = pa.chunked_array(
        [tokenize_texts(texts).values for texts in iter_slices(batch.column(0))],
        pa.string(),
    )
    return pa.record_batch(pc.value_counts(tokens).flatten(), ["token", "count"])
