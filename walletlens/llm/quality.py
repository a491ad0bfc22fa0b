"""A quality classifier: a small ensemble of weighted rules over text statistics, trained on labelled documents.

Training scans the corpus once to compute statistics for a bounded sample of the labelled documents. Scoring scans it
once more and evaluates the rules as generated JVM code. No text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.llm.rows import (
    deterministic_sample,
    column,
    require_positive,
    unique_column_name,
    sanitize_text,
)
from walletlens.llm.rule_ensemble import RuleEnsemble
from walletlens.llm.text_statistics import STATISTICS, text_statistics
from walletlens.workspace import write_and_count


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    num_trees: int = 40,
    max_depth: int = 3,
    penalty: float = 0.001,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> RuleEnsemble:
    """Fit rules on at most ``max_training_rows`` labelled documents, sampled by a seeded hash of their ids.

    Rules use text features only. A higher ``penalty`` keeps fewer rules; print the result to inspect them. Labels other
    than 0 and 1, null ids and ids with conflicting labels are ignored, and examples are deduplicated by id. Unless both
    classes are present, every text is scored with the smoothed positive rate, which is 0.5 if there are no examples.
    """
    require_positive(
        max_training_rows=max_training_rows, trees=num_trees, depth=max_depth
    )
    valid_labels = (
        labels.select(
            column(id_col).alias("id"), column(label_col).cast("double").alias("label")
        )
        .filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
        .filter("label IN (0, 1)")
        .join(docs.select(column(id_col).alias("id")).distinct(), "id", "semi")
    )
    sampled_labels = deterministic_sample(
        write_and_count(valid_labels), "id", max_training_rows, seed
    )
    examples = (
        docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
        .join(F.broadcast(sampled_labels), "id")
        .select(
            "id", "label", text_statistics(sanitize_text("text")).alias("statistics")
        )
        .groupBy("id", "label")
        .agg(F.max("statistics").alias("statistics"))
        .select("id", "label", "statistics.*")
        .toArrow()
        .sort_by("id")
    )
    features = {name: examples[name].to_numpy() for name in STATISTICS}
    return RuleEnsemble.fit(
        features, examples["label"].to_numpy(), num_trees, max_depth, penalty, seed
    )


def score_quality(
    docs: DataFrame,
    rules: RuleEnsemble,
    text_col: str = "text",
    score_col: str = "score",
) -> DataFrame:
    """Add ``score_col`` with the predicted probability that each row's text has label 1.

    Statistics cover the full text regardless of length, and null text is scored as an empty string. Duplicate rows
    are preserved, empty input gives empty output, and an existing ``score_col`` column is overwritten.
    """
    stats_col = unique_column_name(docs, "statistics")
    docs_with_stats = docs.withColumn(
        stats_col, text_statistics(sanitize_text(text_col))
    )
    return docs_with_stats.withColumn(
        score_col, rules.probability(F.col(stats_col))
    ).drop(stats_col)


def drop_low_quality(
    docs: DataFrame, rules: RuleEnsemble, threshold: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Return the rows whose `score_quality` score is at or above the threshold, unchanged."""
    score_col = unique_column_name(docs, "score")
    return (
        score_quality(docs, rules, text_col, score_col)
        .filter(F.col(score_col) >= threshold)
        .drop(score_col)
    )
