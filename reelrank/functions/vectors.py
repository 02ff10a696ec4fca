"""Column expressions for vectors. All functions take column names.

Sums are unrolled per dimension and computed in double precision. This lets Spark use code generation, whereas
``aggregate`` and ``zip_with`` would be interpreted.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _terms(
    template: str, left: str, right: str, dims: int, start: int = 0
) -> list[str]:
    return [
        template.format(f"double(`{left}`[{i}])", f"double(`{right}`[{i}])")
        for i in range(start, start + dims)
    ]


def _sum_terms(terms: list[str]) -> Column:
    return F.expr(" + ".join(terms))


def is_valid_vector(vector: str, rank: int) -> Column:
    """Check that a vector contains exactly ``rank`` values, all finite."""
    sorted_values = F.sort_array(vector)  # Nulls sort first and NaN last.
    return (
        (F.size(vector) == rank)
        & (F.get(sorted_values, 0) > -math.inf)
        & (F.array_max(vector) < math.inf)
    )


def is_nonzero(vector: str) -> Column:
    """Check that a vector has at least one nonzero element."""
    return (F.array_max(vector) != 0) | (F.array_min(vector) != 0)


def dot(left: str, right: str, dims: int, start: int = 0) -> Column:
    """Return the dot product over ``dims`` dimensions, beginning at index ``start``."""
    return _sum_terms(_terms("{} * {}", left, right, dims, start))


def norm(vector: str, dims: int) -> Column:
    """Return the L2 norm over the first ``dims`` dimensions."""
    return F.sqrt(dot(vector, vector, dims))


def cosine(left: str, right: str, dims: int) -> Column:
    """Return the cosine similarity, or null if either vector is zero."""
    return F.try_divide(dot(left, right, dims), norm(left, dims) * norm(right, dims))


def squared_differences(left: str, right: str, dims: int) -> Column:
    """Return an array of element-wise squared differences, showing which dimensions differ."""
    return F.array(*map(F.expr, _terms("pow({} - {}, 2)", left, right, dims)))


def squared_distance(left: str, right: str, dims: int) -> Column:
    """Return the squared Euclidean distance."""
    return _sum_terms(_terms("pow({} - {}, 2)", left, right, dims))


def quartic_distance(left: str, right: str, dims: int) -> Column:
    """Sum the fourth powers of the differences, penalizing one large difference more than many small ones."""
    return _sum_terms(_terms("pow(pow({} - {}, 2), 2)", left, right, dims))
