"""SQL expressions for computing credit scores."""

from __future__ import annotations

from typing import NamedTuple

from walletlens.domain import MAX_SCORE, SCORE_BINS
from walletlens.functions.numbers import double_literal

BIN_WIDTH = MAX_SCORE // SCORE_BINS


class ProxyWeights(NamedTuple):
    """Weights of the behaviour proxy: points per unit of each ratio, and deposited USD per point."""

    repay: float = 1000
    liquidation: float = 5000
    deposit_usd_per_point: float = 1e9


# Unscaled wallet table columns used to compute the proxy.
PROXY_INPUTS = (
    "repay_to_borrow_ratio_usd",
    "liquidation_ratio",
    "deposit_total_amount_usd",
)


def proxy_terms(weights: ProxyWeights = ProxyWeights()) -> dict[str, str]:
    """Return the three weighted terms of the behaviour proxy, by name."""
    repay_ratio, liquidation_ratio, deposit_usd = PROXY_INPUTS
    return {
        "repay_term": f"{repay_ratio} * {double_literal(weights.repay)}",
        "liquidation_term": f"{liquidation_ratio} * {double_literal(weights.liquidation)}",
        "deposit_term": f"{deposit_usd} / {double_literal(weights.deposit_usd_per_point)}",
    }


def proxy(weights: ProxyWeights = ProxyWeights()) -> str:
    """Compute a wallet's behaviour proxy. Repayments and deposits raise it, and liquidations lower it."""
    return "{repay_term} - {liquidation_term} + {deposit_term}".format(
        **proxy_terms(weights)
    )


def band_score(
    value: str, min_proxy: str, max_proxy: str, band: str, num_bands: str
) -> str:
    """Min-max scale a proxy value to the score range of band number ``band`` out of ``num_bands``.

    A band's bounds and midpoint use integer arithmetic to avoid off-by-one scores from floating-point error.
    Values outside ``[min_proxy, max_proxy]`` are clamped, and only the maximum reaches the band's upper bound.
    """
    fraction = f"nanvl(({value} - {min_proxy}) / ({max_proxy} - {min_proxy}), 0.5D)"
    band_offset = f"{MAX_SCORE}L * {band}"
    return f"""CAST(CASE
        WHEN {min_proxy} = {max_proxy} THEN ({band_offset} + {MAX_SCORE // 2}) div {num_bands}
        WHEN {value} <= {min_proxy} THEN ({band_offset}) div {num_bands}
        WHEN {value} >= {max_proxy} THEN ({band_offset} + {MAX_SCORE}) div {num_bands}
        ELSE least(
            floor({MAX_SCORE} * ({band} + {fraction}) / {num_bands}),
            ({band_offset} + {MAX_SCORE - 1}) div {num_bands})
    END AS INT)"""


def score_bin(score: str) -> str:
    """Return the report bin of a score. The last bin includes the maximum score."""
    return f"CAST(least({score} div {BIN_WIDTH}, {SCORE_BINS - 1}) AS INT)"
