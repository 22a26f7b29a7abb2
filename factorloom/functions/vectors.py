"""Arithmetic on ``array<double>`` columns.

Expressions are unrolled per component, because unrolled expressions benefit from whole-stage code
generation, whereas Spark interprets higher-order functions.
"""

import sys
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, expr, hypot, lit, zip_with

# Above this rank, an unrolled sum exceeds the JVM's method size limit for compilation.
MAX_UNROLLED_RANK = 32
MAX_FLOAT = sys.float_info.max


def is_finite(number: str | Column) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    if isinstance(number, str):
        return expr(f"{number} >= -{MAX_FLOAT}D AND {number} <= {MAX_FLOAT}D")
    return number.between(-MAX_FLOAT, MAX_FLOAT)


def is_valid_vector(vector: str, rank: int) -> Column:
    """Check that a vector has exactly ``rank`` components, all finite. Never returns null."""
    all_finite = f"forall({vector}, x -> abs(x) <= {MAX_FLOAT}D)"
    return expr(f"coalesce(size({vector}) = {rank} AND {all_finite}, false)")


def dot(left: str, right: str, rank: int, offset: int = 0) -> Column:
    """Compute the dot product of ``rank`` components starting at ``offset``, summed in order."""
    if rank <= MAX_UNROLLED_RANK:
        terms = (f"{left}[{k}] * {right}[{k}]" for k in range(offset, offset + rank))
        return expr(" + ".join(terms))
    products = F.slice(zip_with(left, right, lambda a, b: a * b), offset + 1, rank)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def build_vector(template: str, rank: int) -> Column:
    """Build a vector whose k-th component is the SQL ``template`` with ``{k}`` substituted."""
    return expr(f"array({', '.join(template.format(k=k) for k in range(rank))})")


def concat_vectors(vectors: Sequence[str]) -> Column:
    """Concatenate vectors given as SQL expressions."""
    return expr(f"concat({', '.join(vectors)})")


def norm(vector: str | Column) -> Column:
    """Compute the L2 norm, avoiding overflow and underflow from squaring the components."""
    return aggregate(vector, lit(0.0), lambda acc, x: hypot(acc, x))


def gram_triangle(vector: str, rank: int) -> Column:
    """Aggregate a vector column into the lower triangle of its Gram matrix, in row-major order."""
    sums = (
        f"sum({vector}[{i}] * {vector}[{j}])" for i in range(rank) for j in range(i + 1)
    )
    return expr(f"array({', '.join(sums)})")
