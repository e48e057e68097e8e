"""Online logistic regression with FTRL-Proximal.

Based on McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Each coordinate has
two accumulators: `pulls` (z in the paper), the sum of gradients adjusted for previous updates, and
`squares` (n), the sum of squared gradients. The per-coordinate learning rate decays with `squares`,
so rare features still learn quickly after common ones have converged. A weight is exactly 0 until
|z| exceeds the L1 penalty.
"""

from dataclasses import dataclass

import numpy as np

from climatally.llm.learning import sigmoid


@dataclass(frozen=True)
class FtrlConfig:
    """Hyperparameters for the learning rate `alpha / (beta + sqrt(squares))` and L1/L2 penalties.

    With `monotone`, all weights except the bias are non-negative, so no feature lowers a score.
    """

    alpha: float = 6.0
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.0
    monotone: bool = True


class FtrlLearner:
    """State for one training run. The last coordinate is the bias, which has no L1 penalty."""

    def __init__(self, n_features: int, schedule: FtrlConfig) -> None:
        self._schedule = schedule
        self.pulls = np.zeros(n_features + 1)
        self.squares = np.zeros(n_features + 1)

    def weights(self) -> np.ndarray:
        """Return the feature weights followed by the bias."""
        return self._solve(self.pulls, np.sqrt(self.squares))

    def learn(
        self, feature_indices: np.ndarray, values: np.ndarray, label: bool
    ) -> None:
        """Update the model on one sparse example, given as distinct feature indices and values."""
        active = np.append(feature_indices, -1)
        values = np.append(values, 1.0)
        z, n = self.pulls[active], self.squares[active]
        sqrt_n = np.sqrt(n)
        weights = self._solve(z, sqrt_n)
        gradients = (sigmoid((weights * values).sum()) - label) * values
        n += gradients**2
        sigma = (np.sqrt(n) - sqrt_n) / self._schedule.alpha
        self.pulls[active], self.squares[active] = z + gradients - sigma * weights, n

    def _solve(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        config = self._schedule
        numerator = np.maximum(-z - config.l1, 0)
        if not config.monotone:
            numerator -= np.maximum(z - config.l1, 0)
        numerator[-1] = -z[-1]
        return numerator / ((config.beta + sqrt_n) / config.alpha + config.l2)
