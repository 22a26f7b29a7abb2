"""Deterministic pseudo-random values that depend only on a seed and a row's keys.

Unlike ``rand`` and ``randn``, the results do not change with row order, partitioning or task
retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, pmod, xxhash64


def random_normal_vector(seed: int, rank: int, *keys: str) -> Column:
    """Generate ``rank`` independent standard-normal values via a Box-Muller transform of a hash.

    ``keys`` are SQL expressions. A lower-rank vector is a prefix of a higher-rank one.
    """
    digest = f"md5(concat_ws(':', '{seed}', {', '.join(keys)}, k))"
    u1, u2 = (
        f"(bigint(conv(substr(h, {pos}, 8), 16, 10)) + 0.5D) / {2**32}D"
        for pos in (1, 9)
    )
    digests = f"transform(sequence(0, {rank - 1}), k -> {digest})"
    return expr(
        f"transform({digests}, h -> sqrt(-2 * ln({u1})) * cos(2 * pi() * {u2}))"
    )


def hash_bucket(n_buckets: int | Column, *keys: str | Column) -> Column:
    """Hash the keys to a uniformly distributed bucket in ``0 .. n_buckets - 1``."""
    return pmod(xxhash64(*keys), lit(n_buckets)).cast("int")
