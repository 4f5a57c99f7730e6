"""A linear-chain conditional random field (CRF) with binary tags, vectorised over concatenated sequences."""

import math
from typing import NamedTuple

import numpy as np

_TRAINING_STEPS = 80
_PRECISION = 1e-10
_MAX_SCORE = 60


class LinearChainCRF(NamedTuple):
    """A CRF whose score sums the feature `weights` of tokens tagged 1, plus `coupling` for each 1-to-1 transition.

    This is fully general for two tags: the other transitions only add a constant per token, captured by `bias`.
    """

    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(
        self, features: np.ndarray, has_prev: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute P(token is tagged 1) and P(token and its predecessor are both tagged 1) by forward-backward.

        `features` has one column of weight indices per token; `has_prev` is false at the start of each sequence.
        """
        odds = np.exp(
            (self.bias + self.weights[features].sum(axis=0)).clip(
                -_MAX_SCORE, _MAX_SCORE
            )
        )
        transition_factor = np.exp(self.coupling)
        forward = _compute_forward_messages(odds, transition_factor, has_prev)
        backward = _compute_forward_messages(
            odds[::-1], transition_factor, np.roll(has_prev, -1)[::-1]
        )[::-1]
        unary_odds = odds * forward * backward
        left_odds = np.roll(odds * forward, 1) * has_prev
        right_odds = odds * backward
        pairwise_odds = left_odds * transition_factor * right_odds
        return unary_odds / (1 + unary_odds), pairwise_odds / (
            1 + left_odds + right_odds + pairwise_odds
        )

    def reach(self) -> int:
        """Return the distance in tokens beyond which a token's influence is below the precision of the marginals.

        A token changes its neighbour's log odds by at most the coupling, and each further step scales that change by
        at most tanh(coupling / 4), which is Birkhoff's contraction coefficient.
        """
        strength = abs(self.coupling) + _PRECISION
        return math.ceil(
            math.log(_PRECISION / strength) / math.log(math.tanh(strength / 4))
        )


def fit_crf(
    features: np.ndarray, has_prev: np.ndarray, tags: np.ndarray, variances: np.ndarray
) -> LinearChainCRF:
    """Fit a CRF by MAP estimation with Gaussian priors on the weights, using resilient backpropagation (Rprop)."""
    variances = np.append(variances, [1e4, 1.0])
    observed_pairs = (tags & np.roll(tags, 1) & has_prev).sum()
    parameters, prev_direction = np.zeros((2, len(variances)))
    step_sizes = np.full(len(variances), 0.1)
    for _ in range(_TRAINING_STEPS):
        unary, pairwise = LinearChainCRF(parameters[:-2], *parameters[-2:]).marginals(
            features, has_prev
        )
        errors = tags - unary
        weight_grad = sum(
            np.bincount(row, errors, len(variances) - 2) for row in features
        )
        direction = np.sign(
            np.append(weight_grad, [errors.sum(), observed_pairs - pairwise.sum()])
            - parameters / variances
        )
        sign_product = direction * prev_direction
        step_sizes = np.minimum(
            step_sizes
            * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1.0),
            1.0,
        )
        prev_direction = direction * (sign_product >= 0)
        parameters += prev_direction * step_sizes
    return LinearChainCRF(parameters[:-2], *parameters[-2:])


def _compute_forward_messages(
    odds: np.ndarray, transition_factor: float, has_prev: np.ndarray
) -> np.ndarray:
    """Compute the factor by which all earlier tokens in the sequence scale each token's odds.

    The forward recursion runs on all tokens at once, then repeats for the successors of tokens whose message changed.
    A token's influence decays geometrically, so this converges in a few iterations for any text length.
    """
    messages = np.ones(len(odds))
    has_prev_padded = np.append(has_prev, False)
    stale = np.flatnonzero(has_prev)
    while len(stale):
        belief = odds[stale - 1] * messages[stale - 1]
        new_messages = (1 + belief * transition_factor) / (1 + belief)
        successors = (
            stale[np.abs(new_messages - messages[stale]) > _PRECISION * new_messages]
            + 1
        )
        messages[stale] = new_messages
        stale = successors[has_prev_padded[successors]]
    return messages
