"""Executor-side NumPy routines for multinomial logistic regression without intercept or regularisation."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from flowcast.operators.shipping import register_pickle_by_value
from flowcast.settings import NUM_CLASSES, NUM_FEATURES

register_pickle_by_value(__name__)

MAX_ITERATIONS = 100
LOSS_TOLERANCE = 1e-4

_INITIAL_DAMPING = 100.0
_DAMPING_DECREASE_FACTOR = 4.0
_DAMPING_INCREASE_FACTOR = 10.0
# Keeps the system non-singular when an outlier speed makes the damping negligible relative to the Hessian.
_RELATIVE_DAMPING = 1e-10
# Clip margins here: smaller exponentials don't affect the sums, and their products would be slow subnormal floats.
_MIN_MARGIN = -100.0
# Approximate element limit for a batch's working arrays, so that they fit in the CPU cache.
_MAX_BATCH_ELEMENTS = 200_000


class Derivatives(NamedTuple):
    """The negative log-likelihood and its derivatives. All four fields are additive across shards of examples."""

    examples: int
    loss: float
    gradient: np.ndarray
    hessian: np.ndarray


def compute_margins(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return one row of class margins per feature vector. Both arguments may have a leading batch axis of models."""
    free_margins = features @ weights.reshape(
        *features.shape[:-2], -1, NUM_FEATURES
    ).swapaxes(-1, -2)
    return np.concatenate([np.zeros((*features.shape[:-1], 1)), free_margins], axis=-1)


def compute_derivatives(
    weights: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    multiplicity: np.ndarray | int = 1,
) -> Derivatives:
    """Compute the loss, gradient and Hessian. ``multiplicity`` is the number of classes merged into each class."""
    loss, probs = _compute_batch_losses(
        weights[None], features[None], labels[None], multiplicity
    )
    gradient, hessian = _compute_batch_derivatives(probs, features[None], labels[None])
    return Derivatives(len(labels), float(loss[0]), gradient[0], hessian[0])


@dataclass
class NewtonSolver:
    """A damped Newton solver: evaluate ``trial``, pass the result to :meth:`advance`, repeat until ``done``.

    It needs a few dozen passes over the examples, whereas gradient methods need hundreds on such highly
    correlated features. Damping only shortens steps and does not move the optimum. Separable classes have
    no optimum, so the solver reports ``converged`` once the mean loss plateaus.

    Classes with no examples all get the same weights, so they are merged into one. A short lookback
    contains fewer than half of the classes, which makes fitting several times cheaper.
    """

    classes: Sequence[int]
    trial: np.ndarray | None = None
    weights: np.ndarray | None = None
    best: Derivatives | None = None
    damping: float = _INITIAL_DAMPING
    gain: float = 0.0
    steps: int = 0
    converged: bool = False

    def __post_init__(self) -> None:
        self.trial = np.zeros(
            _merge_unseen_classes(self.classes)[0].max() * NUM_FEATURES
        )

    @property
    def done(self) -> bool:
        """Whether the solver has converged or exhausted ``MAX_ITERATIONS``."""
        return self.converged or self.steps > MAX_ITERATIONS

    def model(self) -> np.ndarray:
        """Return the best weights so far, expanded to all classes in the saved model layout."""
        class_index, _ = _merge_unseen_classes(self.classes)
        return np.vstack(
            [np.zeros(NUM_FEATURES), self.weights.reshape(-1, NUM_FEATURES)]
        )[class_index[1:]].ravel()

    def advance(self, derivatives: Derivatives) -> None:
        """Accept the trial weights if the loss did not increase, then compute the next trial."""
        if self.best is None:
            self.weights, self.best = self.trial, derivatives
        elif derivatives.loss <= self.best.loss:
            gain = (self.best.loss - derivatives.loss) / derivatives.examples
            self.converged = gain < LOSS_TOLERANCE and gain <= self.gain
            self.weights, self.best, self.gain = self.trial, derivatives, gain
            self.damping /= _DAMPING_DECREASE_FACTOR
        else:
            self.damping *= _DAMPING_INCREASE_FACTOR
        self.steps += 1
        if not self.done:
            ridge = self.damping * self.best.examples + _RELATIVE_DAMPING * np.abs(
                self.best.hessian.diagonal()
            )
            step = np.linalg.solve(
                self.best.hessian + np.diag(ridge), self.best.gradient
            )
            self.trial = _round_to_float32(self.weights - step)


def evaluate(
    classes: Sequence[int], trial: np.ndarray, features: np.ndarray, labels: np.ndarray
) -> Derivatives:
    """Evaluate a solver's trial weights on a shard of examples, given the solver's observed ``classes``."""
    class_index, multiplicity = _merge_unseen_classes(classes)
    return compute_derivatives(trial, features, class_index[labels], multiplicity)


def fit(features: np.ndarray, labels: np.ndarray) -> NewtonSolver:
    """Fit a model on in-memory examples and return the finished solver."""
    solver = NewtonSolver(np.unique(labels))
    while not solver.done:
        solver.advance(evaluate(solver.classes, solver.trial, features, labels))
    return solver


def fit_many(
    groups: Sequence[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit each (features, labels) pair as :func:`fit` would, and return the models and their convergence flags.

    With a few dozen examples, NumPy call overhead dominates each iteration. Groups with the same number of
    examples and of merged classes are therefore solved in batches. Models within a batch are independent.
    """
    class_mappings = [_merge_unseen_classes(labels) for _, labels in groups]
    indices_by_shape = defaultdict(list)
    for index, ((_, labels), (_, multiplicity)) in enumerate(
        zip(groups, class_mappings)
    ):
        indices_by_shape[len(labels), len(multiplicity)].append(index)
    models = np.empty((len(groups), NUM_CLASSES - 1, NUM_FEATURES))
    converged = np.empty(len(groups), bool)
    for (num_examples, num_fit_classes), indices in indices_by_shape.items():
        num_weights = num_fit_classes * NUM_FEATURES
        batch_size = max(
            1, _MAX_BATCH_ELEMENTS // (num_weights * (num_weights + num_examples))
        )
        for batch in np.array_split(indices, math.ceil(len(indices) / batch_size)):
            features, labels, class_index, multiplicity = map(
                np.stack, zip(*(groups[i] + class_mappings[i] for i in batch))
            )
            rows = np.arange(len(batch))[:, None]
            weights = np.zeros((len(batch), num_weights))
            weights[:, NUM_FEATURES:], converged[batch] = _solve_batch(
                features, class_index[rows, labels], multiplicity[:, None]
            )
            models[batch] = weights.reshape(len(batch), num_fit_classes, NUM_FEATURES)[
                rows, class_index[:, 1:]
            ]
    return models.reshape(-1, (NUM_CLASSES - 1) * NUM_FEATURES), converged


def _solve_batch(
    features: np.ndarray, labels: np.ndarray, multiplicity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run :class:`NewtonSolver`'s algorithm on a batch of groups, skipping derivatives of rejected or converged trials."""
    (batch_size, num_examples), num_weights = (
        labels.shape,
        (multiplicity.shape[-1] - 1) * NUM_FEATURES,
    )
    weights = np.zeros((batch_size, num_weights))
    converged = np.zeros(batch_size, bool)
    damping = np.full(batch_size, _INITIAL_DAMPING)
    gain = np.zeros(batch_size)
    best_loss, probs = _compute_batch_losses(weights, features, labels, multiplicity)
    gradient, hessian = _compute_batch_derivatives(probs, features, labels)
    for _ in range(MAX_ITERATIONS):
        active = np.flatnonzero(~converged)
        if not len(active):
            break
        damped_hessian = hessian[active]
        diagonal = np.einsum("gii->gi", damped_hessian)
        diagonal += damping[active, None] * num_examples + _RELATIVE_DAMPING * np.abs(
            diagonal
        )
        trial = _round_to_float32(
            weights[active]
            - np.linalg.solve(damped_hessian, gradient[active, :, None])[:, :, 0]
        )
        loss, probs = _compute_batch_losses(
            trial, features[active], labels[active], multiplicity[active]
        )
        is_accepted = loss <= best_loss[active]
        accepted = active[is_accepted]
        new_gain = (best_loss[accepted] - loss[is_accepted]) / num_examples
        converged[accepted] = (new_gain < LOSS_TOLERANCE) & (new_gain <= gain[accepted])
        weights[accepted], best_loss[accepted], gain[accepted] = (
            trial[is_accepted],
            loss[is_accepted],
            new_gain,
        )
        damping[active] = np.where(
            is_accepted,
            damping[active] / _DAMPING_DECREASE_FACTOR,
            damping[active] * _DAMPING_INCREASE_FACTOR,
        )
        needs_update = is_accepted & ~converged[active]
        if len(to_update := active[needs_update]):
            gradient[to_update], hessian[to_update] = _compute_batch_derivatives(
                probs[needs_update], features[to_update], labels[to_update]
            )
    return weights, converged


def _compute_batch_losses(
    weights: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    multiplicity: np.ndarray | int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's loss and its per-example probabilities for all classes except the first."""
    margins = compute_margins(weights, features)
    # NumPy reduces a short last axis row by row, which is several times slower than making this transposed copy.
    margins -= margins.transpose(2, 0, 1).copy().max(axis=0)[:, :, None]
    exp_margins = np.exp(np.maximum(margins, _MIN_MARGIN)) * multiplicity
    sum_exp = exp_margins.sum(axis=2)
    label_margins = margins[
        np.arange(len(labels))[:, None], np.arange(labels.shape[1]), labels
    ]
    return (np.log(sum_exp) - label_margins).sum(axis=1), exp_margins[
        :, :, 1:
    ] / sum_exp[:, :, None]


def _compute_batch_derivatives(
    probs: np.ndarray, features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and Hessian of the loss for each group in a batch."""
    batch_size, num_examples, num_free_classes = probs.shape
    gradient = (
        probs - (labels[:, :, None] == np.arange(1, num_free_classes + 1))
    ).swapaxes(1, 2) @ features
    weighted = np.einsum("gnc,gnf->gncf", probs, features).reshape(
        batch_size, num_examples, num_free_classes * NUM_FEATURES
    )
    hessian = weighted.swapaxes(1, 2) @ weighted
    np.negative(hessian, out=hessian)
    diagonal_blocks = np.einsum(
        "gcicj->gcij",
        hessian.reshape(
            batch_size, num_free_classes, NUM_FEATURES, num_free_classes, NUM_FEATURES
        ),
    )
    diagonal_blocks += (weighted.swapaxes(1, 2) @ features).reshape(
        diagonal_blocks.shape
    )
    return gradient.reshape(batch_size, -1), hessian


def _round_to_float32(weights: np.ndarray) -> np.ndarray:
    """Round to single precision so that indistinguishable classes tie exactly, regardless of summation order."""
    return weights.astype(np.float32).astype(np.float64)


def _merge_unseen_classes(seen_classes: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Merge unseen classes into one. Return each original class's new index and each new class's multiplicity."""
    is_seen = np.bincount(seen_classes, minlength=NUM_CLASSES) > 0
    representative = np.where(is_seen, np.arange(NUM_CLASSES), is_seen.argmin())
    class_index = (
        np.cumsum(representative == np.arange(NUM_CLASSES))[representative] - 1
    )
    return class_index, np.bincount(class_index)
