"""A sparse ensemble of conjunctive rules (RuleFit; Friedman and Popescu, 2008).

Shallow trees are boosted on a sample, the path to each node becomes a candidate rule, and lasso
logistic regression selects a small subset of the rules. The resulting model is interpretable and
evaluates as a single Spark column expression.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, and_
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Values = TypeVar("Values", Column, np.ndarray)
FeatureArrays = dict[str, np.ndarray]

_MIN_SAMPLES_PER_LEAF = 2
_LEARNING_RATE = 0.2


class Condition(NamedTuple):
    """A split condition on a tree path: ``feature > threshold`` or ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, values: Values) -> Values:
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log odds of label 1 are the intercept plus the weights of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Build a column expression for the probability of label 1 from a struct of features."""
        terms = [
            F.when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        # Sum pairwise to keep the expression tree shallow even with many rules.
        while len(terms) > 1:
            terms = [reduce(add, terms[i : i + 2]) for i in range(0, len(terms), 2)]
        return 1 / (1 + F.exp(-reduce(add, terms, F.lit(self.intercept))))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        rules = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.2f}", *rules])


def _evaluate_rule(rule: Rule, features: FeatureArrays | Column) -> np.ndarray | Column:
    return reduce(
        and_, [condition.holds(features[condition.feature]) for condition in rule]
    )


def _find_best_split(values: np.ndarray, residuals: np.ndarray) -> tuple[float, float]:
    """Return the gain and threshold of the split that most reduces the squared error."""
    order = np.argsort(values, kind="stable")
    values, n_left = values[order], np.arange(1, len(values))
    n_right = len(values) - n_left
    left_sums = np.cumsum(residuals[order] - residuals.mean())[:-1]
    is_valid_split = (values[1:] > values[:-1]) & (
        np.minimum(n_left, n_right) >= _MIN_SAMPLES_PER_LEAF
    )
    gains = left_sums**2 * len(values) / (n_left * n_right) * is_valid_split
    best_index = gains.argmax()
    return float(gains[best_index]), float(values[best_index : best_index + 2].mean())


def _iter_leaf_paths(
    sample: FeatureArrays, residuals: np.ndarray, max_depth: int, path: Rule = ()
) -> Iterator[Rule]:
    """Grow a regression tree and yield the paths to its leaves."""
    if max_depth and len(residuals) >= 2 * _MIN_SAMPLES_PER_LEAF:
        splits = [
            (*_find_best_split(values, residuals), name)
            for name, values in sample.items()
        ]
        gain, threshold, feature = max(splits)
        if gain > 1e-9:
            for above in (False, True):
                condition = Condition(feature, above, threshold)
                mask = condition.holds(sample[feature])
                subset = {name: values[mask] for name, values in sample.items()}
                yield from _iter_leaf_paths(
                    subset, residuals[mask], max_depth - 1, (*path, condition)
                )
            return
    yield path


def generate_candidate_rules(
    sample: FeatureArrays, labels: np.ndarray, n_trees: int, max_depth: int
) -> list[Rule]:
    """Return the paths to all nodes of boosted trees, each fit on a random half of the features."""
    rng = np.random.default_rng(0)
    residuals, rules = labels - labels.mean(), []
    for _ in range(n_trees):
        feature_names = rng.permutation(list(sample))[: (len(sample) + 1) // 2].tolist()
        leaf_paths = list(
            _iter_leaf_paths(
                {name: sample[name] for name in feature_names}, residuals, max_depth
            )
        )
        for path in filter(None, leaf_paths):
            mask = _evaluate_rule(path, sample)
            residuals[mask] -= _LEARNING_RATE * residuals[mask].mean()
            rules += [tuple(sorted(path[: depth + 1])) for depth in range(len(path))]
    return sorted(set(rules), key=lambda rule: (len(rule), rule))


def fit_lasso_logistic(
    indicators: Sequence[np.ndarray], labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the intercept and weights minimising log loss plus ``penalty`` times the weights' L1 norm.

    Each Newton step is solved by coordinate descent (Friedman, Hastie and Tibshirani, 2010) on one
    row per distinct combination of indicators, followed by a backtracking line search.
    """
    packed = np.packbits([np.ones(len(labels), bool), *indicators], axis=0)
    patterns, pattern_indices, counts = np.unique(
        packed, return_inverse=True, return_counts=True, axis=1
    )
    design = np.unpackbits(patterns, axis=0, count=len(indicators) + 1).astype(
        np.float32
    )
    positives = np.bincount(pattern_indices, labels)
    penalties = np.append(0, np.full(len(indicators), penalty))

    def loss(weights: np.ndarray) -> float:
        logits = np.float32(weights) @ design
        return (
            counts @ np.logaddexp(0, logits)
            - positives @ logits
            + penalties @ np.abs(weights)
        )

    weights = np.zeros(len(design))
    for _ in range(25):
        probs = (1 + np.tanh(np.float32(weights) @ design / 2)) / 2
        weighted_design = design * np.float32(
            np.sqrt(counts * np.maximum(probs * (1 - probs), 1e-4))
        )
        hessian = np.float64(weighted_design @ weighted_design.T)
        gradient, newton_weights = (
            np.float64(design @ np.float32(counts * probs - positives)),
            weights.copy(),
        )
        for _ in range(30):
            for j in np.flatnonzero(
                (newton_weights != 0) | (np.abs(gradient) > penalties)
            ):
                rho = newton_weights[j] * hessian[j, j] - gradient[j]
                updated_weight = (
                    np.copysign(max(abs(rho) - penalties[j], 0), rho) / hessian[j, j]
                )
                gradient += hessian[j] * (updated_weight - newton_weights[j])
                newton_weights[j] = updated_weight
        candidates = (
            weights + (newton_weights - weights) / 2**halvings for halvings in range(10)
        )
        loss_threshold = loss(weights) * (1 - 1e-4)
        if (
            accepted := next(
                (
                    candidate
                    for candidate in candidates
                    if loss(candidate) < loss_threshold
                ),
                None,
            )
        ) is None:
            break
        weights = accepted
    return weights


def fit_rules(
    sample: FeatureArrays,
    labels: np.ndarray,
    n_trees: int = 40,
    max_depth: int = 3,
    sparsity: float = 0.02,
) -> RuleEnsemble:
    """Fit a rule ensemble to labels in [0, 1], with a lasso penalty of ``sparsity * sqrt(len(labels))``.

    If the labels are constant or empty, return an intercept-only model of their smoothed mean.
    """
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(
            float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))), {}
        )
    rules = generate_candidate_rules(sample, labels, n_trees, max_depth)
    indicators = [_evaluate_rule(rule, sample) for rule in rules]
    intercept, *weights = fit_lasso_logistic(
        indicators, labels, sparsity * len(labels) ** 0.5
    ).tolist()
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )
