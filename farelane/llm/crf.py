"""A binary linear-chain conditional random field (Lafferty et al. 2001), vectorized over a batch of chains."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from farelane.llm.arrays import offsets_to_parent_indices
from farelane.llm.optimize import minimise


@dataclass(frozen=True)
class Chains:
    """Concatenated chains. Each item has a feature row, plus one for the edge from the previous item (zeros if none)."""

    items: np.ndarray
    edges: np.ndarray
    offsets: np.ndarray

    @cached_property
    def steps(self) -> list[np.ndarray]:
        """Item indices grouped by position within their chain, starting from the second position."""
        positions = (
            np.arange(len(self.items))
            - self.offsets[offsets_to_parent_indices(self.offsets)]
        )
        return np.split(
            np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))
        )[1:-1]


@dataclass(frozen=True)
class ChainModel:
    """CRF weights. ``item_weights`` score label 1; ``edge_weights[feature, a, b]`` score the transition ``a`` to ``b``."""

    item_weights: np.ndarray
    edge_weights: np.ndarray

    @classmethod
    def fit(
        cls, chains: Chains, labels: np.ndarray, l2_penalty: float = 0.5
    ) -> ChainModel:
        """Fit the weights by maximising the L2-regularised conditional log-likelihood of the labels."""
        chains = Chains(
            chains.items.astype(float), chains.edges.astype(float), chains.offsets
        )
        labels = labels.astype(int)
        num_item_features = chains.items.shape[1]
        one_hot_pairs = np.eye(4)[2 * np.roll(labels, 1) + labels]
        observed = np.concatenate(
            [labels @ chains.items, (chains.edges.T @ one_hot_pairs).ravel()]
        )

        def unpack(weights: np.ndarray) -> ChainModel:
            return cls(
                weights[:num_item_features],
                weights[num_item_features:].reshape(-1, 2, 2),
            )

        def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
            log_partition, item_marginals, edge_marginals = unpack(weights).marginals(
                chains
            )
            expected = np.concatenate(
                [
                    item_marginals @ chains.items,
                    (chains.edges.T @ edge_marginals.reshape(-1, 4)).ravel(),
                ]
            )
            loss = (
                log_partition - weights @ observed + l2_penalty * weights @ weights / 2
            )
            return loss, expected - observed + l2_penalty * weights

        return unpack(
            minimise(loss_and_gradient, np.zeros(len(observed)), tolerance=1e-5)
        )

    def decode(self, chains: Chains) -> np.ndarray:
        """Return each chain's most probable labels using the Viterbi algorithm. Ties resolve to label 0."""
        best_scores, transitions = self._scores(chains)
        backpointers = np.zeros(best_scores.shape, np.int8)
        for indices in chains.steps:
            path_scores = best_scores[indices - 1, :, None] + transitions[indices]
            backpointers[indices] = path_scores.argmax(axis=1)
            best_scores[indices] += path_scores.max(axis=1)
        labels = best_scores.argmax(axis=1)
        for indices in reversed(chains.steps):
            labels[indices - 1] = backpointers[indices, labels[indices]]
        return labels.astype(bool)

    def marginals(self, chains: Chains) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the total log partition, item marginals for label 1 and edge marginals, using forward-backward."""
        scores, transitions = self._scores(chains)
        transitions += scores[:, None, :]
        forward, backward = scores, np.zeros_like(scores)
        for indices in chains.steps:
            path_scores = forward[indices - 1, :, None] + transitions[indices]
            forward[indices] = np.logaddexp(path_scores[:, 0], path_scores[:, 1])
        for indices in reversed(chains.steps):
            path_scores = transitions[indices] + backward[indices, None, :]
            backward[indices - 1] = np.logaddexp(
                path_scores[..., 0], path_scores[..., 1]
            )
        marginal_scores = forward + backward
        log_partition = np.logaddexp(marginal_scores[:, 0], marginal_scores[:, 1])
        scaled_backward = backward - log_partition[:, None]
        log_edge_marginals = (
            np.roll(forward, 1, axis=0)[:, :, None]
            + transitions
            + scaled_backward[:, None, :]
        )
        chain_starts = chains.offsets[:-1][np.diff(chains.offsets) > 0]
        log_edge_marginals[chain_starts] = -np.inf
        return (
            log_partition[chain_starts].sum(),
            np.exp(marginal_scores[:, 1] - log_partition),
            np.exp(log_edge_marginals),
        )

    def _scores(self, chains: Chains) -> tuple[np.ndarray, np.ndarray]:
        scores = np.outer(chains.items @ self.item_weights, [0, 1])
        return scores, (chains.edges @ self.edge_weights.reshape(-1, 4)).reshape(
            -1, 2, 2
        )
