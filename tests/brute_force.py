"""Brute-force reference implementations of the learners, using exact split search on raw values."""

import numpy as np

from clickspark.ml.boosting import GradientBoosting


def reference_boosting_probabilities(
    x: np.ndarray, y: np.ndarray, sample_keys: np.ndarray, learner: GradientBoosting
) -> np.ndarray:
    """Return training-set probabilities from second-order boosting with best-first tree growth."""
    params, scores = learner.leaves, np.zeros(len(y))
    weight = np.where(y == 1, learner.positive_weight, 1)

    def compute_step_and_loss(mask):
        grad_sum = gradient[mask].sum()
        hess_sum = hessian[mask].sum() + params.l2
        step = -np.sign(grad_sum) * max(abs(grad_sum) - params.l1, 0) / hess_sum
        step = (
            np.clip(step, -params.max_step, params.max_step)
            if params.max_step
            else step
        )
        return step, grad_sum * step + hess_sum * step**2 / 2 + params.l1 * abs(step)

    def find_best_split(mask, depth):
        candidates = [(0.0, None)]
        for column in x.T[subsample.inputs] if depth < learner.max_depth else ():
            for threshold in np.unique(column[mask & in_bag])[:-1]:
                children = mask & (column <= threshold), mask & (column > threshold)
                if min((child & in_bag).sum() for child in children) < params.min_rows:
                    continue
                if min(hessian[child].sum() for child in children) >= params.min_weight:
                    split_loss = sum(
                        compute_step_and_loss(child)[1] for child in children
                    )
                    candidates.append(
                        (compute_step_and_loss(mask)[1] - split_loss, children)
                    )
        return (*max(candidates, key=lambda candidate: candidate[0]), mask, depth)

    for tree_index in range(learner.trees):
        subsample = learner.draw(tree_index, x.shape[1])
        in_bag = subsample.takes(sample_keys)
        prob = 1 / (1 + np.exp(-scores))
        gradient, hessian = (prob - y) * weight * in_bag, prob * (
            1 - prob
        ) * weight * in_bag
        leaves = [find_best_split(np.ones(len(y), bool), 0)]
        while len(leaves) != params.max_leaves and any(leaf[0] > 0 for leaf in leaves):
            _, children, _, depth = leaves.pop(np.argmax([leaf[0] for leaf in leaves]))
            leaves += [find_best_split(child, depth + 1) for child in children]
        for _, _, mask, _ in leaves:
            scores[mask] += learner.rate * compute_step_and_loss(mask)[0]
    return 1 / (1 + np.exp(-scores))


def reference_adaboost_stumps(x: np.ndarray, y: np.ndarray, rounds: int) -> list[tuple]:
    """Return (feature index, threshold, left value, right value) for each Real AdaBoost stump."""
    weight, stumps = np.full(len(y), 1 / len(y)), []

    def pos_rate(mask):
        return weight[mask & (y == 1)].sum() / weight[mask].sum()

    def gini_impurity(left):
        return sum(
            weight[s].sum() * 2 * pos_rate(s) * (1 - pos_rate(s)) for s in (left, ~left)
        )

    splits = [
        (i, value) for i, column in enumerate(x.T) for value in np.unique(column)[:-1]
    ]
    for _ in range(rounds):
        impurities = np.array([gini_impurity(x[:, i] <= value) for i, value in splits])
        feature_index, threshold = splits[
            np.argmax(impurities <= impurities.min() + 1e-12)
        ]
        left = x[:, feature_index] <= threshold
        values = [
            np.log(max(p, 1e-6) / max(1 - p, 1e-6)) / 2
            for p in map(pos_rate, (left, ~left))
        ]
        weight = weight * np.exp((1 - 2 * y) * np.where(left, *values))
        weight /= weight.sum()
        stumps.append((feature_index, threshold, *values))
    return stumps
