"""Score documents with a neural language model trained on the corpus itself.

The network in `walletlens.llm.log_bilinear` has one class per frequent word and one class for all other words. That
class's probability is split by exact add-one smoothed counts, with a count of one for the unknown word. The
probabilities of all training words plus the unknown word therefore sum to 1 in every context, at any vocabulary size.

Training uses every token. Texts are hash-partitioned into rounds and shards, encoded as two bytes per token. In each
round, all shards start from the same weights and their results are averaged on the executors (Zinkevich et al.,
"Parallelized Stochastic Gradient Descent", 2010). The model is therefore independent of input order and
partitioning.

A table of normalisers for all context pairs would be too large to broadcast. Instead, previous words are partitioned
into bands, and each text's context pairs are shuffled to the tasks that normalise those bands.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.llm.batches import (
    Words,
    from_bytes,
    map_slices,
    lengths_to_offsets,
    offsets_to_parent_indices,
    release_memory,
    to_bytes,
)
from walletlens.llm.log_bilinear import Examples, Normalisers, Trainer, Weights
from walletlens.llm.rows import column, require_positive, uniform, sanitize_text
from walletlens.llm.token_counts import TokenCounts, tokenize_texts
from walletlens.workspace import write_out

# The first context embedding rows are reserved for start-of-text padding and words without their own embedding.
_START, _OTHER, _FIRST_WORD = 0, 1, 2

# Target tokens per shard and maximum shard count. Shards grow once the cap is reached, but are still streamed.
_SHARD_TOKENS, _MOST_SHARDS = 2_000_000, 20_000

# Shuffle buffer size: bytes of packed text that a task shuffles and trains on at a time.
_RUN_BYTES = 1 << 19

# Previous words per band, and scored tokens (across all bands) for which each band gets one task.
_BAND_ROWS, _BAND_TASK_TOKENS = 256, 500_000_000

_WEIGHT_BLOCKS = 1024
_BLOCK_SCHEMA = "block BIGINT, shard BIGINT, tokens BIGINT, values ARRAY<FLOAT>"


class Vocabulary(NamedTuple):
    """The most frequent tokens and how many have their own embedding at each context position."""

    words: pa.Array
    context_words: tuple[int, int]

    @property
    def context_rows(self) -> tuple[int, ...]:
        return tuple(_FIRST_WORD + count for count in self.context_words)

    @property
    def _rank_type(self) -> np.dtype:
        return np.min_scalar_type(len(self.words))

    @property
    def bands(self) -> int:
        return math.ceil(self.context_rows[0] / _BAND_ROWS)

    @property
    def _pair_type(self) -> np.dtype:
        return np.min_scalar_type(math.prod(self.context_rows))

    def packed(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a binary sequence of token frequency ranks."""
        tokens = tokenize_texts(texts)
        ranks = _ranks(tokens, self.words).astype(self._rank_type)
        return from_bytes(ranks, tokens.offsets * ranks.itemsize).view(pa.binary())

    def unpacked(self, packed: list[bytes]) -> Examples:
        """Decode the output of `packed` into training examples."""
        ranks = np.frombuffer(b"".join(packed), self._rank_type)
        return self.examples(
            ranks.astype(np.int64),
            lengths_to_offsets(list(map(len, packed))) // ranks.itemsize,
        )

    def examples(self, ranks: np.ndarray, offsets: np.ndarray) -> Examples:
        """Build model targets and contexts from token frequency ranks."""
        positions = np.arange(len(ranks)) - offsets[offsets_to_parent_indices(offsets)]
        contexts = [
            np.where(
                positions < lag,
                _START,
                np.roll(np.where(ranks < vocab_size, ranks + _FIRST_WORD, _OTHER), lag),
            )
            for lag, vocab_size in enumerate(self.context_words, 1)
        ]
        return Examples(np.minimum(ranks, len(self.words)), np.stack(contexts))

    def banded(self, contexts: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Group each text's context ``pairs`` by the previous word's ``band`` and encode them as bytes."""
        band_positions, bands = np.divmod(contexts[0], self.bands)
        groups = offsets_to_parent_indices(offsets) * self.bands + bands
        order = np.argsort(groups, kind="stable")
        pairs = (band_positions * self.context_rows[1] + contexts[1]).astype(
            self._pair_type
        )[order]
        bounds = np.flatnonzero(np.diff(groups[order], prepend=-1, append=-1))
        columns = [
            bands[order[bounds[:-1]]],
            from_bytes(pairs, bounds * pairs.itemsize).view(pa.binary()),
        ]
        entries = pa.StructArray.from_arrays(columns, ["band", "pairs"])
        return pa.ListArray.from_arrays(
            np.searchsorted(bounds, offsets).astype(np.int32), entries
        )

    def unbanded(self, pairs: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode ``pairs`` from `banded` into band-relative lag-1 row indices, lag-2 row indices and offsets."""
        data, offsets = to_bytes(pairs)
        return (
            *np.divmod(data.view(self._pair_type), self.context_rows[1]),
            offsets // self._pair_type.itemsize,
        )


class LanguageModel(NamedTuple):
    """Token counts and a trained network. Create an instance with `fit`."""

    counts: TokenCounts
    vocabulary: Vocabulary
    weights: Weights
    unigram: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        predicted_words: int = 16_384,
        context_words: tuple[int, int] | None = None,
        dimensions: int = 16,
        rounds: int = 2,
        learning_rate: float = 0.2,
        seed: int = 42,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> LanguageModel:
        """Train for one epoch, split into ``rounds`` rounds. Null text is treated as empty.

        The top ``predicted_words`` tokens get their own embeddings, both as targets and at the two preceding
        context positions, unless ``context_words`` sets lower limits for those positions.
        If the training data is empty, every token is treated as unknown and has probability 1.
        """
        require_positive(
            predicted_words=predicted_words, dimensions=dimensions, rounds=rounds
        )
        shuffle_key = F.xxhash64(F.lit(seed), column(id_col), column(text_col))
        texts = docs.select(
            shuffle_key.alias("draw"), sanitize_text(text_col).alias("text")
        )
        counts = TokenCounts.of(texts.select("text"))
        top_tokens = counts.frequent.slice(0, predicted_words)
        n_lag1, n_lag2 = (
            min(count, len(top_tokens))
            for count in context_words or (predicted_words, predicted_words)
        )
        vocabulary = Vocabulary(
            pa.array(top_tokens["token"].to_pylist(), pa.string()), (n_lag1, n_lag2)
        )
        smoothed_counts = top_tokens["count"].to_numpy() + 1
        unigram = (
            np.append(smoothed_counts, counts.smoothed_total - smoothed_counts.sum())
            / counts.smoothed_total
        )

        weights = Weights.initial(
            len(unigram), max(vocabulary.context_rows), dimensions, seed
        )
        num_shards = min(
            math.ceil(counts.smoothed_total / rounds / _SHARD_TOKENS), _MOST_SHARDS
        )
        for round_idx in range(rounds):
            sharded = texts.filter(F.pmod("draw", rounds) == round_idx).select(
                (uniform(F.col("draw")) * num_shards).cast("int").alias("shard"),
                "draw",
                map_slices(F.col("text"), vocabulary.packed, "BINARY").alias("packed"),
            )
            sorted_shards = sharded.repartitionById(
                num_shards, "shard"
            ).sortWithinPartitions("draw")
            weights = _train_round(
                sorted_shards,
                vocabulary,
                unigram,
                weights,
                learning_rate,
                (seed, round_idx),
            )
        return cls(counts, vocabulary, weights, unigram)

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

        ``score`` is the log10 probability of the full text under the model, and ``base_score`` is the same under the
        add-one unigram model. ``n_known`` counts tokens seen in training. Null or empty text is scored as just the
        end token. Rows with null IDs and duplicate rows are preserved, other columns are ignored, and empty input
        returns an empty result.
        """
        scorer = _FrequentTokenScorer(
            self.counts.frequent["token"].combine_chunks(),
            np.log10(self.counts.frequent["count"].to_numpy() + 1),
            self.vocabulary,
            self.weights,
        )
        schema = (
            "n_tokens BIGINT, log_counts DOUBLE, affinity DOUBLE, rare_tokens ARRAY<STRING>, "
            "contexts ARRAY<STRUCT<band: BIGINT, pairs: BINARY>>"
        )
        partial_scores = write_out(
            docs.select(
                column(id_col).alias("doc_id"),
                map_slices(sanitize_text(text_col), scorer, schema).alias("found"),
            )
            .select(F.monotonically_increasing_id().alias("row"), "doc_id", "found.*")
            .withColumn("n_frequent", F.col("n_tokens") - F.size("rare_tokens"))
        )
        # Frequent tokens are already scored, so hot keys from the training data cannot skew this join.
        rare_scores = (
            partial_scores.select("row", F.explode("rare_tokens").alias("token"))
            .join(self.counts.rare, "token")
            .groupBy("row")
            .agg(
                F.count("*").alias("n_rare"),
                F.sum(F.log10(F.col("count") + 1)).alias("rare_log_counts"),
            )
        )
        base_score = (
            F.col("log_counts")
            + F.col("rare_log_counts")
            - F.col("n_tokens") * np.log10(self.counts.smoothed_total)
        )
        return (
            partial_scores.join(self._log_normalisers(partial_scores), "row")
            .join(rare_scores, "row", "left")
            .fillna(0, ["n_rare", "rare_log_counts"])
            .withColumns(
                {
                    "n_known": F.col("n_frequent") + F.col("n_rare"),
                    "base_score": base_score,
                }
            )
            .withColumn(
                "score",
                F.col("base_score")
                + (F.col("affinity") - F.col("log_normaliser")) / math.log(10),
            )
            .select("doc_id", "n_tokens", "n_known", "base_score", "score")
            .withColumn("perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens")))
        )

    def _log_normalisers(self, scored: DataFrame) -> DataFrame:
        """Sum the log normalisers of the token ``contexts`` for each ``row``."""
        vocabulary = self.vocabulary
        weights = self.weights
        unigram = self.unigram
        bands = self.vocabulary.bands

        def sum_log_normalisers(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            normalisers = Normalisers(
                weights,
                unigram,
                slice(TaskContext.get().partitionId() % bands, None, bands),
            )
            for batch in batches:
                lag1_positions, lag2_rows, offsets = vocabulary.unbanded(batch["pairs"])
                sums = np.add.reduceat(
                    normalisers.of(lag1_positions, lag2_rows), offsets[:-1], dtype=float
                )
                yield pa.record_batch([batch["row"], sums], ["row", "log_normaliser"])
            release_memory()

        tasks_per_band = math.ceil(
            (scored.agg(F.sum("n_tokens")).first()[0] or 1) / _BAND_TASK_TOKENS
        )
        partition_id = F.pmod(F.xxhash64("row"), F.lit(tasks_per_band)) * bands + F.col(
            "band"
        )
        return (
            scored.select("row", F.inline("contexts"))
            .repartitionById(tasks_per_band * bands, partition_id.cast("int"))
            .mapInArrow(sum_log_normalisers, "row BIGINT, log_normaliser DOUBLE")
            .groupBy("row")
            .agg(F.sum("log_normaliser").alias("log_normaliser"))
        )


def _ranks(tokens: Words, ranked_tokens: pa.Array) -> np.ndarray:
    """Return each token's index in ``ranked_tokens``, or ``len(ranked_tokens)`` if it is absent."""
    # Build the hash table on the slice's distinct tokens, a much smaller set than the frequent tokens.
    encoded = tokens.values.dictionary_encode()
    dict_indices = pc.index_in(ranked_tokens, encoded.dictionary)
    ranks = np.full(len(encoded.dictionary), len(ranked_tokens))
    ranks[dict_indices.drop_null().to_numpy()] = np.flatnonzero(dict_indices.is_valid())
    return ranks[encoded.indices.to_numpy()]


class _FrequentTokenScorer(NamedTuple):
    """Computes partial text scores and returns the rare tokens and contexts that still need counts and normalisers."""

    tokens: pa.Array
    log_counts: np.ndarray
    vocabulary: Vocabulary
    weights: Weights

    def __call__(self, texts: pa.Array) -> pa.Array:
        tokens = tokenize_texts(texts)
        ranks = _ranks(tokens, self.tokens)
        starts = tokens.offsets[:-1]
        examples = self.vocabulary.examples(ranks, tokens.offsets)
        is_rare = ranks == len(self.tokens)
        rare_offsets = lengths_to_offsets(is_rare)[tokens.offsets].astype(np.int32)
        fields = {
            "n_tokens": np.diff(tokens.offsets),
            "log_counts": np.add.reduceat(np.append(self.log_counts, 0)[ranks], starts),
            "affinity": np.add.reduceat(
                self.weights.affinities(examples), starts, dtype=float
            ),
            "rare_tokens": pa.ListArray.from_arrays(
                rare_offsets, tokens.values.filter(is_rare)
            ),
            "contexts": self.vocabulary.banded(examples.contexts, tokens.offsets),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _train_round(
    shards: DataFrame,
    vocabulary: Vocabulary,
    unigram: np.ndarray,
    weights: Weights,
    learning_rate: float,
    seed: tuple[int, int],
) -> Weights:
    """Train each shard from the same initial weights and average the results, weighted by token count."""

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        trainer, num_tokens = (
            Trainer(
                weights, unigram, learning_rate, np.random.default_rng([*seed, shard])
            ),
            0,
        )
        for examples in map(vocabulary.unpacked, _rebatch_texts(batches)):
            trainer.learn(examples)
            num_tokens += len(examples.targets)
        if num_tokens:
            blocks = np.array_split(trainer.weights.flat(), _WEIGHT_BLOCKS)
            yield _blocks_to_batch(
                {block: (num_tokens, values) for block, values in enumerate(blocks)},
                shard,
            )

    shard_weights = (
        shards.mapInArrow(train_shard, _BLOCK_SCHEMA)
        .repartition("block")
        .sortWithinPartitions("shard")
    )
    means = shard_weights.mapInArrow(_average_weights, _BLOCK_SCHEMA).toArrow()
    return (
        weights.with_flat(pc.list_flatten(means.sort_by("block")["values"]).to_numpy())
        if len(means)
        else weights
    )


def _rebatch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[bytes]]:
    """Regroup packed texts into buffers of about ``_RUN_BYTES``, independent of input batch boundaries."""
    buffer, size = [], 0
    for packed in (
        packed for batch in batches for packed in batch["packed"].to_pylist()
    ):
        buffer.append(packed)
        if (size := size + len(packed)) >= _RUN_BYTES:
            yield buffer
            buffer, size = [], 0
    if buffer:
        yield buffer


def _average_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute a running weighted mean per block, so memory use is independent of the number of training tasks."""
    means: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        for block, tokens, values in zip(
            batch["block"].to_pylist(), batch["tokens"].to_pylist(), batch["values"]
        ):
            total, mean = means.get(block, (0, np.zeros(len(values))))
            means[block] = (
                total + tokens,
                mean + (values.values.to_numpy() - mean) * (tokens / (total + tokens)),
            )
    if means:
        yield _blocks_to_batch(means)


def _blocks_to_batch(
    blocks: dict[int, tuple[int, np.ndarray]], shard: int = 0
) -> pa.RecordBatch:
    token_counts, values = zip(*blocks.values())
    weight_lists = pa.array(
        [block.astype(np.float32) for block in values], pa.list_(pa.float32())
    )
    columns = [list(blocks), [shard] * len(blocks), list(token_counts), weight_lists]
    return pa.record_batch(columns, ["block", "shard", "tokens", "values"])
