"""Deterministic pseudorandom numbers derived from a row's key and a seed.

Unlike ``rand()``, they are stable across repartitioning and task retries.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from siftwell.functions.columns import quoted

DEFAULT_SEED = 42


def seeded_hash(key: Sequence[str], seed: int, salt: str) -> Column:
    """Hash the key columns to a pseudorandom 64-bit integer. Different salts give independent values.

    The hash is injective on a single integer key, so distinct ids never collide.
    """
    return F.xxhash64(F.lit(f"{salt}:{seed}"), F.xxhash64(*map(quoted, key)))


def is_in_sample(hash_value: Column, fraction: float) -> Column:
    """Check whether a :func:`seeded_hash` value falls in the lowest ``fraction`` of its range."""
    return hash_value <= min(int(fraction * 2**64), 2**64 - 1) - 2**63


def uniform(key: Sequence[str], seed: int, salt: str) -> Column:
    """A random double strictly between 0 and 1."""
    return (F.shiftrightunsigned(seeded_hash(key, seed, salt), 12) + 0.5) / float(2**52)


def weighted_index(uniform_value: Column, weights: Sequence[float]) -> Column:
    """Map a uniform value to an index into ``weights`` by inverse CDF sampling. The weights must sum to 1."""
    index = F.when(uniform_value < weights[0], 0)
    for position, cumulative_weight in enumerate(accumulate(weights[:-1])):
        if position:
            index = index.when(uniform_value < cumulative_weight, position)
    return index.otherwise(len(weights) - 1)


def poisson(uniform_value: Column, mean: float) -> Column:
    """Map a uniform value to a Poisson count. The negligible tail probability is assigned to the largest count."""
    counts = range(math.ceil(mean + 10 * math.sqrt(mean)))
    return weighted_index(
        uniform_value,
        [math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in counts],
    )
