"""A binary linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

The score of a tag sequence is the sum of the feature weights of its tagged tokens, plus
``transition_weight`` for each adjacent pair of tagged tokens. Multiple sequences are concatenated
into one array; ``has_previous`` is false for the first token of each.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Clip scores to keep the odds finite. This changes probabilities by less than 1e-17.
_MAX_SCORE = 40.0


class Marginals(NamedTuple):
    """Per-token probabilities that the token is tagged, and that it and its predecessor both are.

    A sequence's ``log_partition`` values sum to its log partition function, which also equals the
    negative log probability that none of its tokens is tagged.
    """

    tagged: np.ndarray
    both_tagged: np.ndarray
    log_partition: np.ndarray


def forward_backward(
    scores: np.ndarray, transition_weight: float, has_previous: np.ndarray
) -> Marginals:
    """Compute exact marginals from per-token emission scores."""
    odds = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
    gain = has_previous * np.expm1(
        np.clip(transition_weight, -_MAX_SCORE / 2, _MAX_SCORE / 2)
    )
    forward = odds * _compute_messages(odds, gain)
    posterior = forward * _compute_messages(odds[::-1], np.roll(gain, -1)[::-1])[::-1]
    tag_probs = posterior / (1 + posterior)
    prev_odds = np.roll(forward, 1) * (1 + gain) * has_previous
    return Marginals(
        tag_probs, tag_probs * prev_odds / (1 + prev_odds), np.log1p(forward)
    )


def fit(
    features: np.ndarray,
    token_types: np.ndarray,
    tags: np.ndarray,
    has_previous: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: float,
) -> tuple[np.ndarray, float, float]:
    """Fit by L2-regularised maximum likelihood; return feature weights, bias and transition weight.

    ``features`` has one row of feature indices per token type, with 0 meaning no feature.
    ``token_types`` gives each token's type. Sequences are weighted by per-token ``sample_weights``.
    """
    tagged_pairs = tags & np.roll(tags, 1) & has_previous
    num_features = features.max(initial=0) + 1
    flat_features = features.ravel()

    def compute_loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, (bias, transition_weight) = params[:-2], params[-2:]
        scores = (weights[features].sum(axis=1) + bias)[token_types]
        marginals = forward_backward(scores, transition_weight, has_previous)
        residuals = np.bincount(
            token_types, sample_weights * (marginals.tagged - tags), len(features)
        )
        grad = (
            np.bincount(
                flat_features, np.repeat(residuals, features.shape[1]), num_features
            )
            + l2_penalty * weights
        )
        grad[0] = 0
        transition_grad = (
            sample_weights * (marginals.both_tagged - tagged_pairs)
        ).sum() + l2_penalty * transition_weight
        loss = (
            sample_weights
            * (
                marginals.log_partition
                - scores * tags
                - transition_weight * tagged_pairs
            )
        ).sum()
        loss += l2_penalty * (np.square(weights).sum() + transition_weight**2) / 2
        return loss, np.append(grad, [residuals.sum(), transition_grad])

    initial_params = np.zeros(num_features + 2)
    initial_params[-2] = np.log(
        (sample_weights[tags].sum() + 1) / (sample_weights.sum() + 2)
    )
    fitted_params = minimize_lbfgs(compute_loss_and_grad, initial_params)
    return fitted_params[:-2], fitted_params[-2], fitted_params[-1]


def minimize_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int = 80,
) -> np.ndarray:
    """Minimise a convex ``loss_fn``, which returns its value and gradient, using L-BFGS."""
    loss, grad = loss_fn(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(max_iter):
        step = -_newton_step(grad, history)
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * _dot(
            step, grad
        ) and step.any():
            step /= 4
        if loss - trial[0] <= 1e-7 * abs(loss):
            break
        if _dot(step, trial[1] - grad) > 0:
            history.append((step, trial[1] - grad))
        params, (loss, grad) = params + step, trial
    return params


def _newton_step(grad: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return grad / max(np.abs(grad).max(), 1)
    direction, alphas = grad.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= _dot(step, grad_delta) / _dot(grad_delta, grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - _dot(grad_delta, direction) / _dot(step, grad_delta)
        ) * step
    return direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product that, unlike BLAS, is reproducible across thread counts."""
    return np.einsum("i,i", left, right)


def _compute_messages(odds: np.ndarray, gain: np.ndarray) -> np.ndarray:
    """Compute forward messages: the factor by which preceding tokens scale each token's odds.

    The recurrence is vectorised over all tokens, then reapplied to those whose predecessor changed
    until convergence. Influence decays quickly along a sequence, so few iterations are needed.
    """
    messages = np.ones(len(odds))
    for _ in range(2):
        prev_odds = odds[:-1] * messages[:-1]
        old_messages = messages[1:].copy()
        messages[1:] = 1 + gain[1:] * prev_odds / (1 + prev_odds)
    changed = 1 + np.flatnonzero(
        np.abs(messages[1:] - old_messages) > 1e-12 * old_messages
    )
    while len(changed := changed[changed < len(odds) - 1]):
        prev_odds = odds[changed] * messages[changed]
        successors = changed + 1
        old_messages = messages[successors]
        messages[successors] = 1 + gain[successors] * prev_odds / (1 + prev_odds)
        changed = successors[
            np.abs(messages[successors] - old_messages) > 1e-12 * old_messages
        ]
    return messages
