"""Pseudo-random values hashed from row keys, so that retries and reruns are deterministic."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    greatest,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

DEFAULT_SEED = 42

_MANTISSA_BITS = 53
_EXTRA_SHUFFLE_ROUNDS = 16


def random_key(*keys: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Hash the keys and seed to a uniformly distributed 64-bit integer."""
    return xxhash64(lit(seed), *keys)


def random_fraction(*keys: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Hash the keys and seed to a uniformly distributed value in (0, 1]."""
    bits = shiftrightunsigned(random_key(*keys, seed=seed), 64 - _MANTISSA_BITS)
    return (bits + 1) / float(2**_MANTISSA_BITS)


def random_bucket(n_buckets: Column, *keys: Column | str) -> Column:
    """Hash the keys to a uniformly distributed bucket in ``0 .. n_buckets - 1``."""
    return pmod(xxhash64(*keys), n_buckets)


def permute_index(index: Column, size: int, key: Column) -> Column:
    """Map ``index`` through a random permutation of ``0 .. size - 1`` determined by ``key``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012). Each element is computed
    independently, so sampling without replacement only has to evaluate the sampled indices.
    """

    def swap_or_not(current: Column, round_number: Column) -> Column:
        pivot = pmod(xxhash64(key, round_number), lit(size))
        partner = pmod(pivot - current, lit(size))
        should_swap = xxhash64(key, round_number, greatest(current, partner)) < 0
        return when(should_swap, partner).otherwise(current)

    rounds = sequence(lit(1), lit(size.bit_length() + _EXTRA_SHUFFLE_ROUNDS))
    return aggregate(rounds, index.cast("long"), swap_or_not)
