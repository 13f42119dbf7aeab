"""Deterministic pseudorandom values.

Each value is a hash of a row key, a seed and a salt naming what is sampled. Unlike `rand`, the
result is independent of partitioning and stable across task retries.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_BITS = 53


@dataclass(frozen=True)
class KeyedRandom:
    """Generates one independent random value per `salt` for the row identified by `key`."""

    key: Column
    seed: int

    def uniform(self, salt: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Sample uniformly from [low, high)."""
        bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(f"{self.seed}/{salt}"), self.key), 64 - _FRACTION_BITS
        )
        return low + (high - low) * (bits / float(2**_FRACTION_BITS))

    def choice(self, salt: str, weights: Mapping[str, float]) -> Column:
        """Sample a key from `weights` with probability proportional to its weight."""
        *boundaries, total_weight = accumulate(weights.values())
        sample = self.uniform(salt, 0, total_weight)
        index = sum(
            ((sample >= boundary).cast("int") for boundary in boundaries), F.lit(0)
        )
        return F.get(F.lit(list(weights)), index)
