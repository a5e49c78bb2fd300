"""Loss functions for gradient boosting. Callers can also supply custom losses."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np

from mealclock.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

# Keeps a classifier's scores finite when one class is absent or perfectly separated.
_EPSILON = 1e-6

# Pairs of a link function (prediction to raw score) and its inverse (raw scores to predictions).
LINKS = {
    "identity": (float, np.asarray),
    "log": (math.log, np.exp),
    "logit": (
        lambda prob: math.log((prob + _EPSILON) / (1 - prob + _EPSILON)),
        lambda scores: 0.5 + 0.5 * np.tanh(scores / 2),
    ),
}

Derivatives = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray | float]]


@dataclass(frozen=True)
class Loss:
    """A boosting loss. Tree outputs sum to a raw score, which ``link`` relates to the prediction.

    ``derivatives`` takes labels and predictions and returns the negative gradient and the Hessian
    of the loss with respect to the score. The Hessian may be a scalar shared by all rows.
    Only labels greater than ``labels_above`` are used for training. A saved model stores just
    ``name`` and ``link``, so scoring does not need the custom loss code.
    """

    name: str
    derivatives: Derivatives | None = field(default=None, compare=False, repr=False)
    link: str = "identity"
    labels_above: float = field(default=-math.inf, compare=False)

    def __post_init__(self) -> None:
        if self.link not in LINKS:
            raise ValueError(
                f"Unknown link {self.link!r}; choose from {', '.join(LINKS)}"
            )

    def score(self, prediction: float) -> float:
        """Convert a prediction to a raw score with the link function."""
        return LINKS[self.link][0](prediction)

    def predict(self, scores: np.ndarray) -> np.ndarray:
        """Convert raw scores to predictions with the inverse link function."""
        return LINKS[self.link][1](scores)


SQUARED = Loss("squared", lambda label, mean: (label - mean, 1.0))
# Gamma deviance suits positive, skewed labels whose variance grows with their mean.
GAMMA = Loss(
    "gamma",
    lambda label, mean: (label / mean - 1, label / mean),
    "log",
    labels_above=0.0,
)
LOGISTIC = Loss(
    "logistic",
    lambda label, prob: (label - prob, (prob * (1 - prob)).clip(_EPSILON)),
    "logit",
)

LOSSES = {loss.name: loss for loss in (SQUARED, GAMMA, LOGISTIC)}
