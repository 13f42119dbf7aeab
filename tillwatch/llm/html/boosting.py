"""Histogram-based gradient-boosted decision trees for binary classification, grown level-wise."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Tree:
    """A complete binary tree stored in heap order. A sample goes right when its feature value exceeds the threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the leaf value for each sample. `feature_matrix` has shape (num_features, num_samples)."""
        num_samples = feature_matrix.shape[1]
        flat_values = feature_matrix.ravel()
        sample_idx = np.arange(num_samples)
        node = np.zeros(num_samples, np.int64)
        for _ in range(len(self.features).bit_length()):
            node = (
                2 * node
                + 1
                + (
                    flat_values.take(
                        (self.features * num_samples).take(node) + sample_idx
                    )
                    > self.thresholds.take(node)
                )
            )
        return self.leaves.take(node - len(self.features))


def predict_log_odds(trees: list[Tree], feature_matrix: np.ndarray) -> np.ndarray:
    """Return the log odds of the positive class for each sample."""
    return sum(tree.predict(feature_matrix) for tree in trees)


def fit_trees(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 80,
    depth: int = 6,
    learning_rate: float = 0.25,
    samples_per_tree: int = 5_000,
) -> list[Tree]:
    """Fit trees by Newton boosting on the logistic loss. Training is deterministic.

    Each tree uses half of the features and about `samples_per_tree` samples, drawn in proportion to
    their absolute residual and reweighted by inverse sampling probability.
    """
    rng = np.random.default_rng(0)
    bin_edges = np.full((len(feature_matrix), _NUM_BINS), np.inf, np.float32)
    for edges, values in zip(bin_edges, feature_matrix, strict=True):
        cut_points = np.unique(values)
        if len(cut_points) >= _NUM_BINS:
            cut_points = np.unique(
                np.quantile(
                    values,
                    np.linspace(0, 1, _NUM_BINS - 1, endpoint=False),
                    method="lower",
                )
            )
        edges[: len(cut_points)] = cut_points
    binned = np.array(
        [
            np.searchsorted(edges, values)
            for edges, values in zip(bin_edges, feature_matrix, strict=True)
        ],
        np.uint8,
    )

    model, log_odds = [], np.zeros(len(labels))
    for _ in range(num_trees):
        probs = 1 / (1 + np.exp(-log_odds))
        residuals = probs - labels
        sampling_probs = np.clip(
            samples_per_tree * np.abs(residuals) / np.abs(residuals).sum(), 0.01, 1
        )
        sample_idx = np.flatnonzero(rng.random(len(labels)) < sampling_probs)
        feature_idx = rng.permutation(len(feature_matrix))[
            : (len(feature_matrix) + 1) // 2
        ]
        gradient, hessian = (
            values[sample_idx] / sampling_probs[sample_idx]
            for values in (residuals, probs * (1 - probs))
        )
        split_features, split_bins, leaf_values = _grow_tree(
            binned[np.ix_(feature_idx, sample_idx)], gradient, hessian, depth
        )
        model.append(
            Tree(
                feature_idx[split_features],
                bin_edges[feature_idx[split_features], split_bins],
                learning_rate * leaf_values,
            )
        )
        log_odds += model[-1].predict(feature_matrix)
    return model


def _grow_tree(
    binned: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Grow one tree and return its split features, split bins and leaf values."""
    num_features, num_samples = binned.shape
    flat_bins = np.arange(num_features)[:, None] * _NUM_BINS + binned
    split_features = []
    split_bins = []
    node = np.zeros(num_samples, np.int64)
    for level in range(depth):
        hist_shape = (2**level, num_features, _NUM_BINS)
        hist_idx = (node * num_features * _NUM_BINS + flat_bins).ravel()
        cum_grad, cum_hess = (
            np.bincount(hist_idx, np.tile(values, num_features), np.prod(hist_shape))
            .reshape(hist_shape)
            .cumsum(axis=2)
            for values in (gradient, hessian)
        )
        gain = cum_grad**2 / (cum_hess + _L2_PENALTY) + (
            cum_grad[..., -1:] - cum_grad
        ) ** 2 / (cum_hess[..., -1:] - cum_hess + _L2_PENALTY)
        best_feature, best_bin = np.divmod(
            gain.reshape(len(gain), -1).argmax(axis=1), _NUM_BINS
        )
        split_features.append(best_feature)
        split_bins.append(best_bin)
        node = 2 * node + (
            binned[best_feature[node], np.arange(num_samples)] > best_bin[node]
        )
    leaf_values = -np.bincount(node, gradient, 2**depth) / (
        np.bincount(node, hessian, 2**depth) + _L2_PENALTY
    )
    return np.concatenate(split_features), np.concatenate(split_bins), leaf_values
