"""Deterministic pseudorandom values derived from a seed and a row key.

``rand(seed)`` depends on partitioning and row order, so its values can change between clusters and
even on task retries. Hashing the key gives each row the same values wherever it is computed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, pmod, shiftrightunsigned, xxhash64

from wardledger.schemas import MONEY
from wardledger.settings import DEFAULT_SEED

_FRACTION_BITS = 53


@dataclass(frozen=True)
class KeyedRandom:
    """Random value generator keyed on column ``key``. Different tags give independent values."""

    key: str
    seed: int = DEFAULT_SEED

    def bits(self, tag: str) -> Column:
        """Return a uniformly distributed signed 64-bit integer."""
        return xxhash64(xxhash64(lit(f"{self.seed}:{tag}")), self.key)

    def uniform(self, tag: str) -> Column:
        """Return a uniformly distributed double in [0, 1)."""
        return (
            shiftrightunsigned(self.bits(tag), 64 - _FRACTION_BITS)
            / 2.0**_FRACTION_BITS
        )

    def chance(self, tag: str, rate: float) -> Column:
        """Return true with probability ``rate``."""
        if not 0 <= rate <= 1:
            raise ValueError(
                f"the rate for {tag!r} must lie between 0 and 1, not {rate}"
            )
        return self.uniform(tag) < rate

    def integer(self, tag: str, low: int, high: int) -> Column:
        """Return a uniformly distributed integer from ``low`` to ``high``, inclusive."""
        return (pmod(self.bits(tag), high - low + 1) + low).cast("int")

    def amount(self, tag: str, low: float, high: float) -> Column:
        """Return a uniformly distributed monetary amount, rounded to the cent."""
        return (self.uniform(tag) * (high - low) + low).cast(MONEY)

    def choice(self, tag: str, values: Sequence[str | None]) -> Column:
        """Return one of ``values``, chosen with equal probability."""
        return get(lit(list(values)), self.integer(tag, 0, len(values) - 1))
