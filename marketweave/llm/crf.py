"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001).

Each position is a set of named features. Each feature has three weights: an emission weight for
the positive label, and transition weights for entering and leaving the positive label.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np

Chain = Sequence[Collection[str]]

_YES, _ENTER, _LEAVE = range(3)


@dataclass(frozen=True)
class CRFModel:
    """A CRF with one row of ``weights`` per feature. Unknown features map to the all-zero row 0."""

    rows: dict[str, int]
    weights: np.ndarray

    def scores(self, chain: Chain) -> np.ndarray:
        """Sum each of the three weights per position. Every position needs at least one feature."""
        feature_ids = [
            self.rows.get(name, 0) for features in chain for name in features
        ]
        starts = np.cumsum([0, *map(len, chain)])[:-1]
        return np.add.reduceat(self.weights[feature_ids], starts)

    def decode(self, chain: Chain) -> list[bool]:
        """Return the Viterbi labels. The initial state is False, and ties resolve to False."""
        neg_score = 0.0
        pos_score = -np.inf
        backpointers = []
        for emission, enter, leave in self.scores(chain).tolist():
            backpointers.append(
                (pos_score + leave > neg_score, pos_score > neg_score + enter)
            )
            neg_score, pos_score = (
                max(neg_score, pos_score + leave),
                max(pos_score, neg_score + enter) + emission,
            )
        labels, label = [], pos_score > neg_score
        for previous_labels in reversed(backpointers):
            labels.append(label)
            label = previous_labels[label]
        return labels[::-1]


def fit_crf(
    chains: Sequence[Chain],
    labels: Sequence[Sequence[bool]],
    l2_penalty: float = 0.3,
    max_iter: int = 60,
) -> CRFModel:
    """Fit a CRF by maximizing the log-likelihood minus ``l2_penalty * ||weights||^2 / 2``."""
    positions = [features for chain in chains for features in chain]
    feature_index = {
        name: row
        for row, name in enumerate(sorted({n for f in positions for n in f}), 1)
    }
    if not positions:
        return CRFModel(feature_index, np.zeros((1, 3)))
    feature_matrix = np.zeros((len(positions), len(feature_index) + 1))
    for position, features in enumerate(positions):
        feature_matrix[position, [feature_index[name] for name in features]] = 1
    observed = np.array(
        [
            (current, current and not previous, previous and not current)
            for chain_labels in labels
            for previous, current in zip([False, *chain_labels], chain_labels)
        ],
        float,
    )
    lengths = np.array([len(chain) for chain in chains if chain])

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        scores = feature_matrix @ params.reshape(-1, 3)
        log_z, expected = forward_backward(scores, lengths)
        gradient = (
            feature_matrix.T @ (expected - observed)
        ).ravel() + l2_penalty * params
        return (
            log_z - (scores * observed).sum() + l2_penalty * params @ params / 2,
            gradient,
        )

    return CRFModel(
        feature_index,
        _minimize_lbfgs(
            compute_loss_and_gradient, np.zeros(3 * feature_matrix.shape[1]), max_iter
        ).reshape(-1, 3),
    )


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run forward-backward on a batch of chains whose positions are concatenated in ``scores``.

    Returns the summed log partition functions and each position's marginal probabilities of
    having, entering and leaving the positive label.
    """
    starts = np.cumsum(lengths) - lengths
    step_indices = [starts[lengths > step] + step for step in range(1, lengths.max())]
    # Log potentials, indexed by position, previous label and current label.
    potentials = np.zeros((len(scores), 2, 2))
    potentials[:, 0, 1] = scores[:, _YES] + scores[:, _ENTER]
    potentials[:, 1, 0], potentials[:, 1, 1] = scores[:, _LEAVE], scores[:, _YES]
    alpha, beta = np.zeros((2, len(scores), 2))
    alpha[starts, 1] = -np.inf
    for idx in step_indices:
        alpha[idx] = np.logaddexp.reduce(
            alpha[idx - 1, :, None] + potentials[idx - 1], axis=1
        )
    for idx in reversed(step_indices):
        beta[idx - 1] = np.logaddexp.reduce(
            potentials[idx] + beta[idx, None, :], axis=2
        )
    path_scores = (alpha[:, :, None] + potentials + beta[:, None, :]).reshape(-1, 4)
    log_z = np.logaddexp.reduce(path_scores[starts], axis=1)
    _, enter, leave, stay = np.exp(path_scores - np.repeat(log_z, lengths)[:, None]).T
    return log_z.sum(), np.stack([enter + stay, enter, leave], axis=1)


def _minimize_lbfgs(
    objective, params: np.ndarray, max_iter: int, history_size: int = 10
) -> np.ndarray:
    """Minimize a strictly convex function using L-BFGS with a backtracking line search.

    ``objective`` returns the loss and its gradient.
    """
    (loss, gradient), history = objective(params), []
    for _ in range(max_iter):
        if np.abs(gradient).max() < 1e-3:
            break
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1] if history else (gradient / np.abs(gradient).sum(), gradient)
        )
        direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        while (trial := objective(params + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction = direction / 2
        history = [*history[1 - history_size :], (direction, trial[1] - gradient)]
        params, (loss, gradient) = params + direction, trial
    return params
