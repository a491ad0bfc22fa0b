"""A sparse ensemble of interpretable rules (Friedman and Popescu, "Predictive learning via rule ensembles", 2008).

Candidate rules are extracted from shallow gradient-boosted trees: the path to each node is a conjunction of threshold
conditions. An L1-regularised (lasso) logistic regression then selects a small subset of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_ROWS_PER_TREE = 4000
_LEARNING_RATE = 0.2
_MIN_LEAF_ROWS = 2
_RULES_ADDED_PER_ITERATION = 10
_MAX_ITERATIONS = 100
_TOLERANCE = 1e-6


class Condition(NamedTuple):
    """A threshold predicate on one feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a struct column or a mapping of NumPy arrays."""
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _evaluate_rule(rule: Rule, features):
    return reduce(and_, (condition.holds(features) for condition in rule))


class RuleEnsemble(NamedTuple):
    """A binary classifier whose log odds of label 1 are the intercept plus the weights of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    @classmethod
    def fit(
        cls,
        features: dict[str, np.ndarray],
        labels: np.ndarray,
        trees: int,
        depth: int,
        penalty: float,
        seed: int,
    ) -> RuleEnsemble:
        """Fit to 0/1 labels. If either class is missing, return an intercept-only model with the smoothed log odds."""
        prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        rules = list(
            dict.fromkeys(
                _generate_boosted_rules(features, labels, prior, trees, depth, seed)
            )
        )
        if not rules:
            return cls(prior, {})
        # Deduplicate rules that match the same rows, keeping the shortest.
        rules_by_mask = {
            np.packbits(_evaluate_rule(rule, features)).tobytes(): rule
            for rule in sorted(rules, key=len)[::-1]
        }
        rules = list(rules_by_mask.values())
        design = np.array(
            [
                np.ones(len(labels), bool),
                *(_evaluate_rule(rule, features) for rule in rules),
            ]
        )
        intercept, *weights = fit_lasso_logistic(design, labels, penalty).tolist()
        return cls(
            intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
        )

    def probability(self, features: Column) -> Column:
        """Build a column expression for the probability of label 1 from a struct of features."""
        terms = [
            F.when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-_balanced_sum([F.lit(self.intercept), *terms])))

    def __str__(self) -> str:
        by_magnitude = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        rules = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in by_magnitude
        )
        return "\n".join([f"{self.intercept:+.3f} always", *rules])


def _balanced_sum(terms: Sequence[Column]) -> Column:
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _generate_boosted_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    trees: int,
    depth: int,
    seed: int,
) -> Iterator[Rule]:
    """Yield a rule per non-root node of gradient-boosted trees, each fit on a row sample and half the features."""
    if len(np.unique(labels)) < 2:
        return
    rng = np.random.default_rng(seed)
    log_odds = np.full(len(labels), prior)
    for _ in range(trees):
        probs = _sigmoid(log_odds)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        sampled_features = rng.permutation(list(features))[
            : (len(features) + 1) // 2
        ].tolist()
        nodes: list[tuple[Rule, np.ndarray]] = [
            ((), rng.permutation(len(labels))[:_ROWS_PER_TREE])
        ]
        while nodes:
            path, rows = nodes.pop()
            columns = {name: features[name][rows] for name in sampled_features}
            if len(path) < depth and (
                split := _find_best_split(columns, residuals[rows], hessians[rows])
            ):
                for condition in (split, split._replace(above=False)):
                    nodes.append(((*path, condition), rows[condition.holds(columns)]))
                    yield tuple(sorted((*path, condition)))
            elif path:
                newton_step = residuals[rows].sum() / (hessians[rows].sum() + 1)
                log_odds[_evaluate_rule(path, features)] += _LEARNING_RATE * newton_step


def _find_best_split(
    columns: dict[str, np.ndarray], residuals: np.ndarray, hessians: np.ndarray
) -> Condition | None:
    """Return the highest-gain split, at the midpoint of two adjacent values, or None if no split reduces the loss."""
    best_split = None
    best_gain = residuals.sum() ** 2 / (hessians.sum() + 1) + _TOLERANCE
    left_counts = np.arange(1, len(residuals))
    meets_min_leaf_size = (
        np.minimum(left_counts, len(residuals) - left_counts) >= _MIN_LEAF_ROWS
    )
    for name, values in columns.items():
        order = np.argsort(values, kind="stable")
        sorted_values = values[order]
        cum_resid = np.cumsum(residuals[order])
        cum_hess = np.cumsum(hessians[order])
        gains = cum_resid[:-1] ** 2 / (cum_hess[:-1] + 1) + (
            cum_resid[-1] - cum_resid[:-1]
        ) ** 2 / (cum_hess[-1] - cum_hess[:-1] + 1)
        gains *= meets_min_leaf_size & (sorted_values[:-1] < sorted_values[1:])
        if gains.max(initial=0) > best_gain:
            idx = gains.argmax()
            best_split = Condition(
                name, True, float(sorted_values[idx : idx + 2].mean())
            )
            best_gain = gains[idx]
    return best_split


def fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the weights that minimise the mean logistic loss plus ``penalty`` times their L1 norm.

    ``design`` has one row of booleans per term. The first is the intercept, which is not penalised. Each proximal
    Newton step updates an active set: the nonzero terms and those that most violate the optimality conditions.
    """
    penalties = np.append(0.0, np.full(len(design) - 1, penalty))
    weights = np.zeros(len(design))
    log_odds = np.zeros(len(labels))

    def objective(coefficients: np.ndarray, logits: np.ndarray) -> float:
        return np.mean(np.logaddexp(0, logits) - labels * logits) + penalties @ np.abs(
            coefficients
        )

    for _ in range(_MAX_ITERATIONS):
        probs = _sigmoid(log_odds)
        grad = np.einsum("ij,j->i", design, (probs - labels) / len(labels))
        violations = np.where(
            weights != 0,
            np.abs(grad + penalties * np.sign(weights)),
            np.abs(grad) - penalties,
        )
        if violations.max() < _TOLERANCE:
            break
        candidates = np.argsort(-violations, kind="stable")[:_RULES_ADDED_PER_ITERATION]
        active = np.union1d([0, *np.flatnonzero(weights)], candidates)
        terms = design[active].astype(float)
        hessian = (terms * (probs * (1 - probs) + _TOLERANCE)) @ terms.T / len(labels)
        step = np.zeros(len(design))
        step[active] = (
            _coordinate_descent(
                hessian, grad[active], weights[active], penalties[active]
            )
            - weights[active]
        )
        log_odds_delta = step[active] @ terms
        while objective(weights + step, log_odds + log_odds_delta) > objective(
            weights, log_odds
        ):
            step = step / 2
            log_odds_delta = log_odds_delta / 2
        weights = weights + step
        log_odds = log_odds + log_odds_delta
    return weights


def _coordinate_descent(
    hessian: np.ndarray, grad: np.ndarray, weights: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Minimise a penalised quadratic approximation of the loss by coordinate descent with soft thresholding."""
    grad, weights = grad.copy(), weights.tolist()
    for _ in range(_MAX_ITERATIONS):
        max_delta = 0.0
        for i, (curvature, penalty) in enumerate(
            zip(hessian.diagonal().tolist(), penalties.tolist())
        ):
            rho = curvature * weights[i] - float(grad[i])
            new_weight = (max(rho - penalty, 0) + min(rho + penalty, 0)) / curvature
            if delta := new_weight - weights[i]:
                grad += delta * hessian[i]
                weights[i], max_delta = new_weight, max(max_delta, abs(delta))
        if max_delta < _TOLERANCE:
            break
    return np.array(weights)
