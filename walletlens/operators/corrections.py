"""Apply corrections (upserts and deletes) to log records and report the resulting changes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from walletlens.operators.grouping import top_n_per_group
from walletlens.operators.joins import broadcast_if_small, fits_broadcast, lookup_join
from walletlens.workspace import SizedFrame, materialize_and_count


@dataclass(frozen=True)
class CorrectedLog:
    """A log paired with the latest correction for each corrected record."""

    log: DataFrame
    latest: SizedFrame

    @classmethod
    def of(cls, log: DataFrame, corrections: DataFrame) -> CorrectedLog:
        """Keep the correction with the highest ``correction_id`` per record, regardless of arrival order."""
        latest = top_n_per_group(corrections, ["record_id"], ["correction_id DESC"], 1)
        return cls(
            log, materialize_and_count(latest.select("change_kind", *log.columns))
        )

    @property
    def corrected_ids(self) -> DataFrame:
        return self.latest.frame.select("record_id")

    @property
    def upserts(self) -> DataFrame:
        """The latest version of each corrected record, excluding deletes."""
        return self.latest.frame.filter("change_kind != 'delete'").drop("change_kind")

    def _superseded(self) -> DataFrame:
        """Return the id and wallet of each log record that has a correction."""
        records = self.log.select("record_id", "user_wallet")
        if not fits_broadcast(self.latest):
            # Deduplicate to avoid skew: all duplicates of a record would be shuffled to the same task.
            records = records.distinct()
        return records.join(
            broadcast_if_small(self.latest.select("record_id")), "record_id"
        )

    def upserts_with_origin(self) -> DataFrame:
        """Return the upserts with ``origin`` set to ``updated`` if the record is in the log, otherwise ``inserted``."""
        existing_records = (
            self._superseded().selectExpr("record_id", "'updated' AS origin").distinct()
        )
        return self.upserts.join(existing_records, "record_id", "left").fillna(
            {"origin": "inserted"}
        )

    def touched_wallets(self) -> SizedFrame:
        """Return the distinct wallets with a superseded or upserted record."""
        wallets = (
            self._superseded()
            .select("user_wallet")
            .union(self.upserts.select("user_wallet"))
        )
        return materialize_and_count(
            wallets.filter("user_wallet IS NOT NULL").distinct()
        )

    def rows(self) -> DataFrame:
        """Return the full log with corrections applied."""
        unchanged_df = self.log.join(
            broadcast_if_small(self.latest.select("record_id")),
            "record_id",
            "left_anti",
        )
        return unchanged_df.unionByName(self.upserts)

    def rows_of(self, wallets: SizedFrame) -> DataFrame:
        """Return all rows for the given wallets with corrections applied."""
        wallet_log = lookup_join(
            self.log, wallets, ["user_wallet"], "record_id", "inner"
        )
        unchanged_df = wallet_log.join(
            broadcast_if_small(self.latest.select("record_id")),
            "record_id",
            "left_anti",
        )
        return unchanged_df.unionByName(
            lookup_join(self.upserts, wallets, ["user_wallet"], "record_id", "inner")
        )


def diff_scores(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Full-outer-join two score tables, returning each wallet's scores, clusters and score change ``outcome``."""
    old_scores = old_df.selectExpr(
        "user_wallet", "credit_score AS old_score", "cluster AS old_cluster"
    )
    new_scores = new_df.selectExpr(
        "user_wallet", "credit_score AS new_score", "cluster AS new_cluster"
    )
    return old_scores.join(new_scores, "user_wallet", "full").selectExpr(
        "*",
        """CASE WHEN old_score IS NULL THEN 'inserted'
                WHEN new_score IS NULL THEN 'deleted'
                WHEN old_score = new_score THEN 'unchanged'
                ELSE 'updated' END AS outcome""",
    )
