"""Vector arithmetic on fixed-length array columns.

The expressions are unrolled so they run in generated code. `zip_with` and
`aggregate` would be interpreted, and `posexplode` would multiply the rows to shuffle.
"""

from pyspark.sql import Column
from pyspark.sql.functions import count, expr, sqrt, when

# Under whole-stage codegen, a long sum makes the generated method too large to JIT-compile, and ten times
# slower. Starting from a zero expression that cannot be fused makes Spark split the sum into small methods.
_MAX_FUSED_TERMS = 12
_UNFUSED_ZERO = "aggregate(array(), 0D, (zero, nothing) -> zero)"


def elementwise(template: str, length: int) -> Column:
    """Build an array of doubles by substituting each index for `{i}` in the SQL `template`."""
    elements = ", ".join(template.format(i=i) for i in range(length))
    return expr(f"CAST(array({elements}) AS ARRAY<DOUBLE>)")


def sum_of(terms: list[str]) -> Column:
    """Sum SQL terms left to right in double precision, returning null if there are none."""
    initial_terms = [_UNFUSED_ZERO] if len(terms) > _MAX_FUSED_TERMS else []
    return expr(" + ".join(initial_terms + terms) or "CAST(NULL AS DOUBLE)")


def dot(left: str, right: str, length: int) -> Column:
    """Compute the dot product of two vectors."""
    return sum_of(
        [f"double({left}[{i}]) * double({right}[{i}])" for i in range(length)]
    )


def norm(vector: str, length: int) -> Column:
    """Compute the L2 norm of a vector."""
    return sqrt(dot(vector, vector, length))


def distance(left: str, right: str, length: int) -> Column:
    """Compute the Euclidean distance between two vectors."""
    return sqrt(
        sum_of(
            [
                f"pow(double({left}[{i}]) - double({right}[{i}]), 2)"
                for i in range(length)
            ]
        )
    )


def weighted_mean_vector(vector: str, length: int, weight: str = "1") -> Column:
    """Aggregate non-null vectors into their weighted mean, returning null for empty input."""
    mean = elementwise(
        f"sum({weight} * double({vector}[{{i}}])) / sum(double({weight}))", length
    )
    return when(count("*") > 0, mean)
