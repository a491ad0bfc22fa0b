"""Credit scores updated from the live feed using a saved model."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from walletlens.clustering.population import Population
from walletlens.clustering.saved import ScoringModel
from walletlens.clustering.settings import DEFAULT_SETTINGS, ModelSettings
from walletlens.sources.stored import KeyedTable
from walletlens.sources.wallet_state import WalletStore
from walletlens.streaming.ingest import Quarantine, validate_and_deduplicate
from walletlens.streaming.job import StreamJob
from walletlens.workspace import materialize_and_count

_SCHEMA = "user_wallet STRING, feed_records BIGINT, initial_score INT, behavior_proxy DOUBLE, credit_score INT, cluster INT"
_CURRENT_SCORE_COLUMNS = ("behavior_proxy", "credit_score", "cluster")


class LiveScoreStore:
    """Stores the ``model``, wallet aggregates (``tallies``) and ``scores`` table in one directory.

    Call `freeze` with historical transactions, then run the job returned by `follow`.
    """

    def __init__(self, spark: SparkSession, output_dir: str, as_of: datetime) -> None:
        self._spark = spark
        self._folder = output_dir
        self._as_of = as_of
        self._model_path = f"{output_dir}/model"
        self._tallies = WalletStore(spark, f"{output_dir}/tallies")
        self._scores = KeyedTable(
            spark,
            f"{output_dir}/scores",
            ["user_wallet"],
            _SCHEMA,
            found_by="user_wallet",
        )

    def freeze(
        self,
        history: DataFrame,
        algorithm: str = "dbscan",
        settings: ModelSettings = DEFAULT_SETTINGS,
    ) -> None:
        """Aggregate historical transactions, fit the model and write initial scores, skipping completed steps."""
        if self._scores.exists():
            return
        self._tallies.add(history, "history")
        population = Population.of(self._tallies.wallet_table(self._as_of))
        if not ScoringModel.is_saved(self._spark, self._model_path):
            ScoringModel.fit(population, algorithm=algorithm, settings=settings).save(
                self._spark, self._model_path
            )
        scored = ScoringModel.load(self._spark, self._model_path).score(
            population.wallets, "behavior_proxy"
        )
        self._scores.replace(
            scored.selectExpr(
                "user_wallet",
                "0L AS feed_records",
                "credit_score AS initial_score",
                *_CURRENT_SCORE_COLUMNS,
            )
        )

    def follow(self, messages: DataFrame) -> StreamJob:
        """Build a job that deduplicates messages, quarantines invalid ones and rescores the affected wallets."""
        model = ScoringModel.load(self._spark, self._model_path)
        quarantine = Quarantine(self._spark, self._folder)

        def write_batch(batch_df: DataFrame, label: str) -> None:
            quarantine.take_rejects(batch_df, label)
            if label in self._scores.labels():
                return
            accepted = batch_df.filter("verdict = 'accepted'")
            self._tallies.add(accepted, label)
            batch_counts = materialize_and_count(
                accepted.groupBy("user_wallet").count()
            )
            stats = batch_counts.frame.join(
                self._scores.read(batch_counts), "user_wallet", "left"
            ).selectExpr(
                "user_wallet",
                "count + coalesce(feed_records, 0) AS feed_records",
                "initial_score",
            )
            scored = model.score(
                self._tallies.wallet_table(self._as_of, label), "behavior_proxy"
            )
            self._scores.merge(
                stats.join(
                    scored.select("user_wallet", *_CURRENT_SCORE_COLUMNS), "user_wallet"
                ),
                label=label,
            )

        return StreamJob(
            validate_and_deduplicate(messages),
            write_batch,
            self._folder,
            self._scores.read,
            stateful=True,
        )
