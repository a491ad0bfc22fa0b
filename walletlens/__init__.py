"""Behavioural features, clustering and credit scores for lending-protocol wallets, built on PySpark.

Typical usage, from raw files to scores::

    transactions = load_export(spark, "exports/").transactions
    scores = credit_scores(wallet_table(transactions), algorithm="kmeans", num_clusters=10)
    histogram(scores).show()
"""

import sys

from pyspark import cloudpickle

from walletlens.clustering.population import Population
from walletlens.clustering.saved import ScoringModel
from walletlens.clustering.scoring import ALGORITHMS, credit_scores
from walletlens.clustering.settings import ModelSettings
from walletlens.domain import ACTIONS, MODEL_FEATURES
from walletlens.functions.scores import ProxyWeights
from walletlens.operators.features import wallet_table
from walletlens.operators.reports import histogram, preview
from walletlens.operators.scaling import NonFiniteFeatureError
from walletlens.operators.transactions import normalize_log
from walletlens.plans.run import ScoringRun, run_scoring
from walletlens.session import build_session
from walletlens.sources.exports import InvalidExportError, import_export, load_export
from walletlens.sources.score_csv import read_scores, write_scores

__all__ = [
    "ACTIONS",
    "ALGORITHMS",
    "MODEL_FEATURES",
    "InvalidExportError",
    "ModelSettings",
    "NonFiniteFeatureError",
    "Population",
    "ProxyWeights",
    "ScoringModel",
    "ScoringRun",
    "build_session",
    "credit_scores",
    "histogram",
    "import_export",
    "load_export",
    "normalize_log",
    "preview",
    "read_scores",
    "run_scoring",
    "wallet_table",
    "write_scores",
]

# Pickle task functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
