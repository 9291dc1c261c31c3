"""A second-order factorization machine over binary features (Rendle, 2010).

The log-odds of an example are the sum of a bias, a weight per active feature, and the dot product of the latent factors
of each feature pair. The interaction term is computed in linear time as (squared sum - sum of squares) / 2.

The number of pairs grows quadratically with the feature count, and so would the noise in their sum. For examples with
more than `PASSAGE_FEATURES` features, interactions are therefore scaled by the probability that both features fall in
the same passage of that size.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

from lendgauge.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets

# Maximum absolute value of a factor at initialization.
FACTOR_INIT_RANGE = 0.017
PASSAGE_FEATURES = 128


@dataclass(frozen=True)
class MachineSettings:
    """Model size and training hyperparameters.

    Attributes:
        n_factors: the dimension of each feature's latent factor vector.
        steps, batch_size: the number of updates and the expected mini-batch size, capped by the available examples.
        weight_rate, factor_rate: the AdaGrad learning rates.
        weight_penalty, factor_penalty: the L1 penalty on weights and the L2 penalty on factors. Like spurious
            correlations, both scale with the square root of a feature's count, so only real effects outweigh them.
        telling_penalty: the L1 penalty for features already known to be predictive of a label.
    """

    n_factors: int = 8
    steps: int = 300
    batch_size: int = 1024
    weight_rate: float = 4.0
    factor_rate: float = 0.1
    weight_penalty: float = 0.8
    factor_penalty: float = 0.3
    telling_penalty: float = 0.03

    def for_one_of(self, n_splits: int) -> "MachineSettings":
        """Scale the settings for one of `n_splits` equal data splits, so the splits add up to a full training run."""
        return replace(
            self,
            steps=-(-self.steps // n_splits),
            factor_penalty=self.factor_penalty / n_splits**0.5,
        )


DEFAULT_MACHINE_SETTINGS = MachineSettings()


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters. Methods take each example's distinct `features`, concatenated, and per-example `lengths`."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each example."""
        return self._forward(features, lengths)[0]

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the gradients of the summed log loss with respect to the bias, weights and factors."""
        probabilities, factor_sums = self._forward(features, lengths)
        errors = probabilities - labels
        weight_grads = np.bincount(
            features, np.repeat(errors, lengths), len(self.weights)
        )
        interaction_grads = errors * _length_scale_factors(lengths)
        self_term_coeffs = np.bincount(
            features, np.repeat(interaction_grads, lengths), len(self.weights)
        )
        factor_grads = (
            self.factors * -self_term_coeffs.astype(self.factors.dtype)[:, None]
        )
        for column, sums in zip(factor_grads.T, factor_sums, strict=True):
            np.add.at(
                column,
                features,
                np.repeat((interaction_grads * sums).astype(column.dtype), lengths),
            )
        return errors.sum(), weight_grads, factor_grads

    def _forward(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        features, is_nonempty = features.astype(np.intp, copy=False), lengths > 0
        starts = lengths_to_offsets(lengths)[:-1][is_nonempty]

        def sum_by_example(values: np.ndarray) -> np.ndarray:
            sums = np.zeros(len(lengths))
            sums[is_nonempty] = np.add.reduceat(values.take(features), starts)
            return sums

        factor_sums = np.array([sum_by_example(column) for column in self.factors.T])
        pairs = (
            (factor_sums**2).sum(axis=0)
            - sum_by_example(np.einsum("ij,ij->i", self.factors, self.factors))
        ) / 2
        log_odds = (
            self.bias
            + sum_by_example(self.weights)
            + _length_scale_factors(lengths) * pairs
        )
        return np.exp(-np.logaddexp(0, -log_odds)), factor_sums


def _length_scale_factors(lengths: np.ndarray) -> np.ndarray:
    return PASSAGE_FEATURES / np.maximum(lengths, PASSAGE_FEATURES)


def init_training_state(ids: np.ndarray, n_factors: int) -> np.ndarray:
    """Initialize the per-feature training state, seeding each feature's factors from a hash of its entry in `ids`.

    Each row holds the weight, the factors, the weight's cumulative gradient and penalty, and each parameter's sum of
    squared gradients. The state is stored and processed column by column to keep temporary arrays small.
    """
    state = np.zeros((len(ids), 2 * n_factors + 4), np.float32, order="F")
    hashes = ids.astype(np.uint64)
    for column in state.T[1 : n_factors + 1]:
        hashes = mix64(hashes + GOLDEN_GAMMA)
        column[:] = hashes.view(np.int64) / 2.0**63 * FACTOR_INIT_RANGE
    state[:, n_factors + 3 :] = 1
    return state


def partial_fit(
    state: np.ndarray,
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    sample_weights: np.ndarray,
    is_predictive: np.ndarray,
    settings: MachineSettings = DEFAULT_MACHINE_SETTINGS,
) -> None:
    """Update `state` in place to reduce the regularized log loss. Row 0 is the bias; the other rows are features.

    Each example is an array of distinct feature indices, sampled into mini-batches in proportion to its sample weight
    (at most 1). `is_predictive` flags the features already known to be predictive of a label.

    Weights are fitted by dual averaging (Xiao, 2010), which leaves those of irrelevant features at exactly 0. This
    prevents long texts, which have many features, from drifting toward either label.
    """
    rng = np.random.default_rng(0)
    n_features = len(is_predictive)
    k = settings.n_factors
    lengths = np.array([len(features) for features in examples], int)
    bias = state[:1, 0]
    bias_sq_grad_sum = state[:1, k + 3]
    weights, weight_grad_sum, penalty_sum, weight_sq_grad_sum = (
        state[1:, i] for i in (0, k + 1, k + 2, k + 3)
    )
    factors = state[1:, 1 : k + 1]
    factor_sq_grad_sum = state[1:, k + 4 :]

    batch_frac = settings.batch_size / max(
        float(sample_weights.sum()), settings.batch_size
    )
    l1_penalties = np.where(
        is_predictive, settings.telling_penalty, settings.weight_penalty
    )
    l1 = (
        batch_frac
        * l1_penalties
        * np.sqrt(sum_by_feature(examples, sample_weights, n_features))
    ).astype(np.float32)
    l2 = (
        batch_frac
        * settings.factor_penalty
        * np.sqrt(sum_by_feature(examples, lengths, n_features), dtype="float32")
    )

    for _ in range(settings.steps):
        batch = np.flatnonzero(rng.random(len(labels)) < batch_frac * sample_weights)
        if not len(batch):
            continue
        bias_grad, weight_grads, factor_grads = FactorizationMachine(
            bias.item(), weights, factors
        ).gradients(
            np.concatenate([examples[i] for i in batch], dtype=np.intp),
            lengths[batch],
            labels[batch],
        )
        bias_sq_grad_sum += bias_grad**2
        bias -= settings.weight_rate * bias_grad / np.sqrt(bias_sq_grad_sum)

        weight_grad_sum += weight_grads
        penalty_sum += l1
        weight_sq_grad_sum += weight_grads**2
        soft_thresholded = np.sign(weight_grad_sum) * np.maximum(
            np.abs(weight_grad_sum) - penalty_sum, 0
        )
        weights[:] = (
            -settings.weight_rate * soft_thresholded / np.sqrt(weight_sq_grad_sum)
        )

        for column, grads, sq_grad_sum in zip(
            factors.T, factor_grads.T, factor_sq_grad_sum.T, strict=True
        ):
            sq_grad_sum += grads**2
            learning_rates = settings.factor_rate / np.sqrt(sq_grad_sum)
            column -= learning_rates * grads
            column /= 1 + learning_rates * l2


def sum_by_feature(
    examples: Sequence[np.ndarray], values: np.ndarray, n_features: int
) -> np.ndarray:
    """For each feature, sum `values` over the examples that contain it."""
    totals = np.zeros(n_features)
    for features, value in zip(examples, values, strict=True):
        totals[features] += value
    return totals
