"""Deterministic pseudorandom values computed by hashing a seed and a key.

Unlike `rand` and `randomSplit`, they do not depend on partitioning or row order, so they are stable
across task retries, reruns and table growth. Each caller passes its own `salt` to keep draws on the
same key independent: otherwise a 25% user sample would fall entirely within the 60% training split.
"""

from collections.abc import Mapping
from itertools import accumulate
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, shiftrightunsigned, when, xxhash64

_MANTISSA_BITS = 53


def random_bits(salt: str, seed: int, *keys: Column | str) -> Column:
    """Return 64 pseudorandom bits per distinct key."""
    return xxhash64(lit(f"{salt}:{seed}"), *keys)


def uniform(salt: str, seed: int, *keys: Column | str) -> Column:
    """Return a uniformly distributed value in [0, 1) per distinct key."""
    bits = shiftrightunsigned(random_bits(salt, seed, *keys), 64 - _MANTISSA_BITS)
    return bits / float(1 << _MANTISSA_BITS)


def weighted_choice(draw: Column, weights: Mapping[Any, float]) -> Column:
    """Map a uniform draw to a label with probability proportional to its weight."""
    if min(weights.values(), default=-1) < 0 or not any(weights.values()):
        raise ValueError(f"weights must not be negative or all zero: {dict(weights)}")
    *labels, last = weights
    bounds = list(accumulate(weights.values()))
    return coalesce(
        *(
            when(draw < bound / bounds[-1], label)
            for label, bound in zip(labels, bounds)
        ),
        lit(last),
    )
