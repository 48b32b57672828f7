"""A tree-structured conditional random field (CRF) with binary node labels.

Each node has a pairwise potential with its parent: a 2x2 table over their labels that is log-linear
in the node's features. A root is treated as having a parent labelled 1. Because the graph is a
tree, one upward and one downward pass of sum-product message passing give exact marginals. Each
pass is vectorized over all nodes at the same depth, across trees.
"""

import numpy as np

_INITIAL_LEARNING_RATE = 0.15
_LOCAL_EVIDENCE_WEIGHT = 0.3


class Trees:
    """A forest, defined by each node's parent index (-1 for a root) and depth."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray) -> None:
        self.parents = parents
        by_depth = np.argsort(depths, kind="stable")
        self.roots, *self.levels = np.split(
            by_depth, np.cumsum(np.bincount(depths))[:-1]
        )


def node_marginals(
    trees: Trees, features: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the marginal probability that each node is labelled 1."""
    return edge_marginals(trees, _log_potentials(features, weights))[:, :, 1].sum(
        axis=1
    )


def edge_marginals(trees: Trees, log_potentials: np.ndarray) -> np.ndarray:
    """Return each node's joint distribution over (parent label, node label)."""
    beliefs = log_potentials.copy()
    from_children, to_parent = np.zeros((2, len(beliefs), 2))
    for level in [*reversed(trees.levels), trees.roots]:
        beliefs[level] += from_children[level, None, :]
        to_parent[level] = np.logaddexp(beliefs[level, :, 0], beliefs[level, :, 1])
        if level is not trees.roots:
            for label in (0, 1):
                np.add.at(
                    from_children[:, label],
                    trees.parents[level],
                    to_parent[level, label],
                )

    # Given its parent's label, a node is conditionally independent of nodes outside its subtree.
    joint = np.exp(beliefs - to_parent[:, :, None])
    joint[trees.roots, 0] = 0
    for level in trees.levels:
        parent_joint = joint[trees.parents[level]]
        joint[level] *= (parent_joint[:, 0] + parent_joint[:, 1])[:, :, None]
    return joint


def fit_weights(
    trees: Trees,
    features: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float,
    n_steps: int,
) -> np.ndarray:
    """Maximize the L2-regularized log-likelihood using Adam with linear learning rate decay.

    The likelihood constrains only a subtree's total evidence, which can then favour the wrong label
    in a larger subtree. A small auxiliary loss therefore pushes each node's local evidence towards
    its own label.
    """
    observed = np.zeros((len(labels), 2, 2))
    parent_labels = np.where(trees.parents < 0, 1, labels[trees.parents])
    observed[np.arange(len(labels)), parent_labels, labels.astype(np.int64)] = 1
    features = features.astype(np.float64)
    # Precondition along the principal axes so that updates to correlated features do not cancel.
    variances, axes = np.linalg.eigh(features.T @ features / len(labels))
    axes /= np.sqrt(variances + 0.01)
    weights, momentum, mean_sq_grad = np.zeros((3, features.shape[1], 4))
    for step in range(1, n_steps + 1):
        log_potentials = _log_potentials(features, weights)
        errors = edge_marginals(trees, log_potentials) - observed
        local_probs = (
            1 + np.tanh((log_potentials[:, 1, 1] - log_potentials[:, 0, 0]) / 2)
        ) / 2
        errors += (
            _LOCAL_EVIDENCE_WEIGHT
            * (local_probs - labels)[:, None, None]
            * np.diag([-1, 1])
        )
        gradient = axes.T @ (features.T @ errors.reshape(-1, 4) + l2_penalty * weights)
        momentum = 0.9 * momentum + 0.1 * gradient
        mean_sq_grad = 0.95 * mean_sq_grad + 0.05 * gradient**2
        direction = (
            momentum
            / (1 - 0.9**step)
            / (np.sqrt(mean_sq_grad / (1 - 0.95**step)) + 1e-9)
        )
        weights -= (
            _INITIAL_LEARNING_RATE * (1 - step / (n_steps + 1)) * axes @ direction
        )
    return weights


def _log_potentials(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (features @ weights).reshape(-1, 2, 2)
