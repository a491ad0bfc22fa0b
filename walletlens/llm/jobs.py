"""Jobs that run the corpus operators on a data directory with production settings."""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlens.llm.decontamination import find_leaks
from walletlens.llm.language_model import LanguageModel
from walletlens.llm.line_dedup import remove_duplicate_chunks
from walletlens.llm.pseudonyms import pseudonymize
from walletlens.llm.quality import fit_quality_rules, score_quality
from walletlens.llm.rule_ensemble import RuleEnsemble
from walletlens.llm.sharding import interleave, write_shards
from walletlens.llm.simhash import near_duplicate_groups
from walletlens.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS
from walletlens.llm.tokenizer import PieceTokenizer
from walletlens.llm.vector_search import VectorIndex
from walletlens.workspace import resolve_output_dir

# Spark config key for the pseudonymization secret. Spark redacts configs with "secret" in the name from its logs.
PSEUDONYM_SECRET = "spark.walletlens.pseudonymSecret"
_PUBLIC_DEMO_SECRET = "for trials only"

# Per-record storage overhead for the ID and length fields.
_RECORD_OVERHEAD_BYTES = 16

_log = logging.getLogger(__name__)


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    num_shards: int = 40,
    output_dir: str | None = None,
) -> DataFrame:
    """Write documents to shards balanced by row count and source mix, and return a manifest.

    The manifest is read back from the shards and includes each record's size and checksum. ``law`` names the
    balancing strategy (row count). Changing the shard count redistributes all rows, so ``grown_shard`` is null.
    """
    sharded = write_shards(
        interleave(DOCUMENTS.read(spark, data_dir), num_shards),
        f"{resolve_output_dir(spark, output_dir)}/shards",
    )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + _RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def dedup_line_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line chunks seen earlier in the corpus and return each document's text and removed line count."""
    return remove_duplicate_chunks(
        DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    )


def tokenize_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token IDs and decoded text."""
    tokenized = load_tokenizer(model_path).round_trip(DOCUMENTS.read(spark, data_dir))
    return tokenized.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match documents to the benchmark items they contain, verbatim or with up to 20% of the item's words changed."""
    return find_leaks(DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality. ``held_out`` labels are excluded from training."""
    scored = score_quality(
        DOCUMENTS.read(spark, data_dir), quality_rules(spark, data_dir)
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        _is_quality_holdout().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash (three-word shingles) and connected component at Hamming distance <= 3."""
    groups = near_duplicate_groups(
        DOCUMENTS.read(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on six of seven folds and return each document's log10 probability alongside a unigram baseline."""
    docs = DOCUMENTS.read(spark, data_dir)
    is_holdout = _assign_fold(7).eqNullSafe(2)
    model = LanguageModel.fit(docs.filter(~is_holdout))
    return model.score(docs).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.counts.total).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find nearest neighbours by inner product for embeddings whose ID is a multiple of ``query_every``.

    ``measured_recall`` is the fraction of true neighbours retrieved, measured on a sample of the queries.
    """
    embeddings = EMBEDDINGS.read(spark, data_dir)
    result = VectorIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % query_every == 0), k
    )
    return result.frame.withColumn("measured_recall", F.lit(result.recall))


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with pseudonyms, using the secret from the Spark session config."""
    secret = spark.conf.get(PSEUDONYM_SECRET, None)
    if secret is None:
        _log.warning(
            "%s is not set, so anyone can reverse these pseudonyms", PSEUDONYM_SECRET
        )
        secret = _PUBLIC_DEMO_SECRET
    pseudonymized = pseudonymize(DOCUMENTS.read(spark, data_dir), secret)
    return pseudonymized.select(
        "doc_id", "text", F.size("replaced").alias("n_replaced"), "replaced"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Fit quality rules on two thirds of the labels in the data directory."""
    train_labels = LABELS.read(spark, data_dir).filter(~_is_quality_holdout())
    return fit_quality_rules(DOCUMENTS.read(spark, data_dir), train_labels)


def load_tokenizer(model_path: str | None = None) -> PieceTokenizer:
    """Load the tokenizer at ``model_path``, defaulting to the 32,000-piece model in TOKENIZER_DIR."""
    return PieceTokenizer.load(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def _assign_fold(num_folds: int) -> Column:
    """Assign each document to a fold by the CRC32 of its ID, so other tools can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def _is_quality_holdout() -> Column:
    return _assign_fold(3).eqNullSafe(1)
