"""Fitted models in the form in which tasks apply them: plain arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, fields
from typing import Any, Protocol

import numpy as np

from gridtide.errors import ConfigError


class Predictor(Protocol):
    """Anything picklable that maps a matrix of features, one row per series, to predictions."""

    def predict(self, features: np.ndarray) -> np.ndarray:
        """One prediction per row."""


@dataclass(frozen=True, eq=False)
class LinearPredictor:
    """An intercept and one weight per feature; or one set of both for each row to predict."""

    intercept: np.ndarray | float
    weights: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        return self.intercept + (features * self.weights).sum(axis=1)


@dataclass(frozen=True, eq=False)
class TreePredictor:
    """A sum of decision trees, with the nodes of all trees in shared arrays.

    A row goes ``left`` if its ``feature`` is at most the ``threshold``. A leaf is its own child,
    so all rows can descend in lockstep, and its ``value`` includes its tree's weight.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    @classmethod
    def of_forests(cls, forests: Sequence[TreePredictor]) -> TreePredictor:
        """One forest of all their trees, in which every tree weighs the same."""
        n_trees = sum(len(forest.roots) for forest in forests)
        starts = np.cumsum([0, *(len(forest.value) for forest in forests[:-1])])
        placed = list(zip(forests, starts, strict=True))
        return cls(
            roots=np.concatenate([forest.roots + start for forest, start in placed]),
            feature=np.concatenate([forest.feature for forest in forests]),
            threshold=np.concatenate([forest.threshold for forest in forests]),
            left=np.concatenate([forest.left + start for forest, start in placed]),
            right=np.concatenate([forest.right + start for forest, start in placed]),
            value=np.concatenate([f.value * (len(f.roots) / n_trees) for f in forests]),
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        nodes = np.tile(self.roots, (len(features), 1))
        while True:
            compared = np.take_along_axis(features, self.feature[nodes], axis=1)
            below = np.where(
                compared <= self.threshold[nodes], self.left[nodes], self.right[nodes]
            )
            if np.array_equal(below, nodes):
                return self.value[nodes].sum(axis=1)
            nodes = below


_PREDICTOR_TYPES = {"linear": LinearPredictor, "trees": TreePredictor}


def predictor_to_dict(predictor: Predictor) -> dict[str, Any]:
    """A built-in predictor as plain data that JSON holds without loss."""
    for kind, cls in _PREDICTOR_TYPES.items():
        if isinstance(predictor, cls):
            arrays = {
                f.name: np.asarray(getattr(predictor, f.name)).tolist()
                for f in fields(cls)
            }
            return {"kind": kind, **arrays}
    raise ConfigError(
        f"Only {list(_PREDICTOR_TYPES)} predictors can be saved, not {type(predictor)}"
    )


def predictor_from_dict(document: dict[str, Any]) -> Predictor:
    """The inverse of ``predictor_to_document``."""
    cls = _PREDICTOR_TYPES[document["kind"]]
    return cls(
        **{field.name: np.asarray(document[field.name]) for field in fields(cls)}
    )
