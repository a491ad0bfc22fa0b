"""Apply all cleaning steps to the transaction log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.domain import TRANSACTION_COLUMNS
from walletlens.operators.corrections import CorrectedLog
from walletlens.operators.joins import broadcast_if_small
from walletlens.operators.market import apply_token_decimals
from walletlens.operators.quality import deduplicate_events
from walletlens.operators.timelines import forward_fill_prices
from walletlens.operators.transactions import normalize_log
from walletlens.workspace import materialize_and_count, write_out


def clean_log(log: DataFrame, corrections: DataFrame, assets: DataFrame) -> DataFrame:
    """Correct, deduplicate and normalize the log, forward-fill missing prices and scale USD values by token decimals.

    Prices are filled from the log itself. A row without an earlier price keeps its own, and a row whose token is not
    in ``assets`` is retained with a null value. Each event's payload is parsed once.
    """
    events = deduplicate_events(CorrectedLog.of(log, corrections).rows())
    normalized_df = write_out(
        normalize_log(events).select("record_id", *TRANSACTION_COLUMNS)
    )
    prices = materialize_and_count(
        forward_fill_prices(normalized_df)
        .select("record_id", "filled_price_usd")
        .dropna()
    )
    priced_df = (
        normalized_df.join(broadcast_if_small(prices), "record_id", "left")
        .withColumn("price_usd", F.coalesce("filled_price_usd", "price_usd"))
        .withColumn("amount_usd", F.expr("nanvl(amount * price_usd, NULL)"))
    )
    return apply_token_decimals(priced_df, assets).select(*normalized_df.columns)
