"""A tree-structured conditional random field (CRF) with exact inference by sum-product message passing.

Each node takes one of a few states. The score of a labelling is the sum of a linear function of each node's features
and a pairwise potential for each parent-child edge. Message passing is vectorized across trees, one level at a time.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tallydeck.llm.arrays import run_starts

_LBFGS_HISTORY_SIZE = 12


class Forest:
    """A batch of trees, represented by flat per-node arrays of ``features``, parent indices and depths."""

    def __init__(
        self, features: np.ndarray, parents: np.ndarray, depths: np.ndarray
    ) -> None:
        self.features, self.parents = features, parents
        depth_order = np.argsort(depths, kind="stable")
        self.roots, *self.levels = np.split(
            depth_order, run_starts(depths[depth_order])[1:]
        )

    @classmethod
    def of(cls, trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> "Forest":
        """Build a forest from ``(features, parents, depths)`` tuples, with each tree's nodes indexed from 0."""
        features, parents, depths = map(np.concatenate, zip(*trees))
        sizes = np.array([len(tree[0]) for tree in trees])
        return cls(
            features, parents + np.repeat(np.cumsum(sizes) - sizes, sizes), depths
        )


@dataclass(frozen=True)
class TreeModel:
    """CRF parameters: ``weights`` indexed by (feature, state) and log ``potentials`` by (parent state, child state)."""

    weights: np.ndarray
    potentials: np.ndarray

    def infer(self, forest: Forest) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the node marginals, the expected counts of parent-child state pairs, and the log normalizer."""
        subtree_scores = forest.features @ self.weights
        conditionals = []
        for level in reversed(forest.levels):
            joint_scores = self.potentials + subtree_scores[level][:, None, :]
            message = _log_sum_exp(joint_scores)
            np.add.at(subtree_scores, forest.parents[level], message)
            conditionals.append(np.exp(joint_scores - message[:, :, None]))

        log_normalizers = _log_sum_exp(subtree_scores[forest.roots])
        marginals = np.empty_like(subtree_scores)
        pair_counts = np.zeros_like(self.potentials)
        marginals[forest.roots] = np.exp(
            subtree_scores[forest.roots] - log_normalizers[:, None]
        )
        for level, conditional in zip(forest.levels, reversed(conditionals)):
            parent_marginals = marginals[forest.parents[level]]
            marginals[level] = np.einsum("np,npc->nc", parent_marginals, conditional)
            pair_counts += np.einsum("np,npc->pc", parent_marginals, conditional)
        return marginals, pair_counts, log_normalizers.sum()


def fit_tree_model(
    forest: Forest, states: np.ndarray, n_states: int, l2_penalty: float, max_iter: int
) -> TreeModel:
    """Fit a model by maximizing the L2-regularized log-likelihood of the given states."""
    one_hot = np.eye(n_states)[states]
    children = np.delete(np.arange(len(states)), forest.roots)
    observed = np.vstack(
        [
            forest.features.T @ one_hot,
            one_hot[forest.parents[children]].T @ one_hot[children],
        ]
    )

    def build_model(parameters: np.ndarray) -> TreeModel:
        return TreeModel(parameters[:-n_states], parameters[-n_states:])

    def compute_loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        marginals, pair_counts, log_normalizer = build_model(parameters).infer(forest)
        expected = np.vstack([forest.features.T @ marginals, pair_counts])
        loss = (
            log_normalizer
            - np.vdot(observed, parameters)
            + l2_penalty / 2 * np.vdot(parameters, parameters)
        )
        return loss, expected - observed + l2_penalty * parameters

    return build_model(
        _minimize_lbfgs(compute_loss_and_gradient, np.zeros_like(observed), max_iter)
    )


def _log_sum_exp(scores: np.ndarray) -> np.ndarray:
    scores_by_state = np.ascontiguousarray(np.moveaxis(scores, -1, 0))
    max_scores = scores_by_state.max(axis=0)
    return max_scores + np.log(np.exp(scores_by_state - max_scores).sum(axis=0))


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a strictly convex ``objective`` that returns its loss and gradient."""
    loss, gradient = objective(x)
    history = []
    for _ in range(max_iter):
        if np.abs(gradient).max() < 1e-4:
            break
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(np.vdot(step, direction) / np.vdot(step, grad_delta))
            direction = direction - alphas[-1] * grad_delta
        step, grad_delta = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        direction = (
            direction * np.vdot(step, grad_delta) / np.vdot(grad_delta, grad_delta)
        )
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction = (
                direction
                + (alpha - np.vdot(grad_delta, direction) / np.vdot(step, grad_delta))
                * step
            )
        while (trial := objective(x + direction))[0] > loss + 1e-4 * np.vdot(
            gradient, direction
        ):
            direction = direction / 2
        if trial[0] >= loss:
            break
        history = [
            *history[1 - _LBFGS_HISTORY_SIZE :],
            (direction, trial[1] - gradient),
        ]
        x, (loss, gradient) = x + direction, trial
    return x
