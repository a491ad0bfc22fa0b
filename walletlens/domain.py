"""Domain constants and schemas shared across the library."""


def column_names(schema: str) -> tuple[str, ...]:
    """Return the column names of a DDL schema. Nested types are not supported."""
    return tuple(field.split()[0] for field in schema.split(","))


# Lending actions that have per-action features.
ACTIONS = ("deposit", "borrow", "repay", "redeemunderlying", "liquidationcall")

# Wallet features used by the clustering models, in feature vector order.
MODEL_FEATURES = (
    "total_transactions",
    "wallet_age_days",
    "num_unique_assets",
    "deposit_total_amount_usd",
    "deposit_num_actions",
    "deposit_frequency_days",
    "deposit_last_action_age_days",
    "borrow_total_amount_usd",
    "borrow_num_actions",
    "borrow_frequency_days",
    "borrow_last_action_age_days",
    "repay_total_amount_usd",
    "repay_num_actions",
    "repay_frequency_days",
    "repay_last_action_age_days",
    "repay_to_borrow_ratio_usd",
    "liquidationcall_num_actions",
    "liquidation_ratio",
)

# Schema of a typed transaction, common to all sources.
TRANSACTION_SCHEMA = (
    "user_wallet STRING, tx_hash STRING, tx_time TIMESTAMP_NTZ, action_name STRING, "
    "amount DOUBLE, price_usd DOUBLE, asset_symbol STRING, amount_usd DOUBLE"
)
TRANSACTION_COLUMNS = column_names(TRANSACTION_SCHEMA)

# Columns of a score table.
SCORE_COLUMNS = ("user_wallet", "credit_score", "cluster")

# Scores range from 0 to MAX_SCORE. Reports split that range into SCORE_BINS equal-width bins.
MAX_SCORE = 1000
SCORE_BINS = 10

# Default number of K-Means clusters and mixture components.
NUM_CLUSTERS = 10

# Label for wallets that belong to no cluster.
NOISE = -1
