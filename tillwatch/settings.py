"""Business configuration for payment validation and anomaly detection."""

from dataclasses import dataclass
from datetime import timedelta
from itertools import count
from math import inf

# Detection window duration, and the watermark delay for out-of-order rows.
WINDOW_DURATION = timedelta(minutes=5)
WATERMARK_DELAY = timedelta(minutes=10)


@dataclass(frozen=True)
class Validation:
    """Silver validation rules: `low < amount < high` and a currency in `currencies` (uppercase)."""

    low: float = 0.0
    high: float = 10_000.0
    currencies: tuple[str, ...] = ("CHF",)

    def __post_init__(self) -> None:
        if not self.low < self.high:
            raise ValueError(f"no amount lies between {self.low} and {self.high}")


@dataclass(frozen=True)
class Rules:
    """Detection thresholds. A window triggers an alert when its maximum amount exceeds `amount_limit`
    or is more than `sigma_factor` sample standard deviations above the window's mean.
    """

    window: timedelta = WINDOW_DURATION
    sigma_factor: float = 3.0
    amount_limit: float = 2000.0

    def __post_init__(self) -> None:
        if self.window <= timedelta(0):
            raise ValueError(f"window must be positive, got {self.window}")
        if not 0 < self.sigma_factor < inf:
            raise ValueError(
                f"sigma_factor must be positive and finite, got {self.sigma_factor}"
            )

    @property
    def sigma_min_payments(self) -> int:
        """The minimum number of payments a window needs to trigger the sigma rule.

        The maximum of n amounts contributes to their mean and standard deviation, so its z-score
        is at most (n - 1) / sqrt(n).
        """
        factor_squared = self.sigma_factor**2
        return next(
            n
            for n in count(int(factor_squared) + 2)
            if (n - 1) ** 2 >= factor_squared * n
        )


DEFAULT_VALIDATION = Validation()
DEFAULT_RULES = Rules()
