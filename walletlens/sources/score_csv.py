"""Read and write score tables as CSV, preserving wallet strings exactly."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from walletlens.sources.filesystem import move_if_exists

# The header and column order of an exported score table.
_SCHEMA = "userWallet STRING, credit_score INT, cluster INT"

# Use standard CSV quoting. By default, Spark escapes with backslashes and trims leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, output_dir: str, name: str) -> None:
    """Write ``df`` as CSV part files to ``<output_dir>/<name>``, replacing any existing output.

    Data is written under ``_staging`` and then moved into place, so a failed write leaves the previous output intact.
    The caller owns ``output_dir``, so nothing in it is deleted: previous output is archived under ``_superseded``.
    """
    path = f"{output_dir}/{name}"
    version = f"{name}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
    df.write.options(**_CSV_OPTIONS).csv(f"{output_dir}/_staging/{version}")
    move_if_exists(df.sparkSession, path, f"{output_dir}/_superseded/{version}")
    move_if_exists(df.sparkSession, f"{output_dir}/_staging/{version}", path)


def write_scores(scores_df: DataFrame, output_dir: str, algorithm: str) -> None:
    """Write ``scored_wallets_<algorithm>``, sorted by wallet across part files in file name order."""
    export_df = scores_df.selectExpr(
        "user_wallet AS userWallet", "credit_score", "cluster"
    )
    write_csv(
        export_df.orderBy("userWallet"), output_dir, f"scored_wallets_{algorithm}"
    )


def read_scores(spark: SparkSession, output_dir: str, algorithm: str) -> DataFrame:
    """Read scores written by `write_scores`.

    The CSV reader parses empty strings as null. Scored wallets are never null, so null wallets are restored to empty
    strings.
    """
    reader = spark.read.schema(_SCHEMA).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(f"{output_dir}/scored_wallets_{algorithm}").selectExpr(
        "coalesce(userWallet, '') AS user_wallet", "credit_score", "cluster"
    )
