"""Natural cubic splines, solved with window functions.

The second derivatives ``M`` of a spline satisfy a tridiagonal system with one equation per point::

    left * M[i - 1] + M[i] + right * M[i + 1] = curvature

Parallel cyclic reduction (Hockney and Jesshope, 1981) substitutes the two neighbouring equations
into each equation, doubling the distance to the remaining unknowns. For a spline, their coefficients
decay by a factor of 2 - sqrt(3) per point of distance, regardless of spacing (Demko, Moss and
Smith, 1984). After six steps they are about 1e-37, far below double precision, and ``curvature``
equals ``M[i]``. A long series can therefore be solved in overlapping chunks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.names import quoted
from tidewell.functions.numbers import lerp
from tidewell.functions.times import seconds_between

CHUNK_POINTS = 16_384
_REDUCTION_STRIDES = (1, 2, 4, 8, 16, 32)
_OVERLAP = sum(_REDUCTION_STRIDES) + 1
_EQUATION_COLUMNS = ("_left", "_right", "_curvature")


def with_curvature(
    neighbours_df: DataFrame,
    keys: Sequence[str],
    chunk_points: int | None = CHUNK_POINTS,
) -> DataFrame:
    """Add the spline's ``curvature`` and ``next_curvature`` to the output of ``with_neighbours``.

    With ``chunk_points=None``, each series is solved without chunking, which avoids an extra shuffle.
    """
    equations_df = neighbours_df.withColumns(_build_curvature_equation())
    if chunk_points is None:
        return _solve_tridiagonal(equations_df, keys)

    def get_chunk_id(offset: int) -> Column:
        return F.expr(f"greatest(position + {offset}, 0) DIV {chunk_points}")

    chunked_df = equations_df.withColumn(
        "_chunk", F.explode(F.sequence(get_chunk_id(-_OVERLAP), get_chunk_id(_OVERLAP)))
    )
    return (
        _solve_tridiagonal(chunked_df, [*keys, "_chunk"])
        .filter(F.col("_chunk") == get_chunk_id(0))
        .drop("_chunk")
    )


def spline_value(fraction: Column) -> Column:
    """Evaluate the spline at ``fraction`` of the interval between a ``with_curvature`` row and the next point."""
    width = seconds_between("time", "next_time")
    curvature_term = (2 - fraction) * F.col("curvature") + (1 + fraction) * F.col(
        "next_curvature"
    )
    return (
        lerp(F.col("value"), F.col("next_value"), fraction)
        - fraction * (1 - fraction) * curvature_term * width * width / 6
    )


def _build_curvature_equation() -> dict[str, Column]:
    """Build the terms of each point's equation. Endpoints lack a neighbour, giving the boundary condition ``M = 0``."""
    dt_prev = seconds_between("previous_time", "time")
    dt_next = seconds_between("time", "next_time")
    slope_change = (F.col("next_value") - F.col("value")) / dt_next - (
        F.col("value") - F.col("previous_value")
    ) / dt_prev
    terms = (dt_prev / 2, dt_next / 2, slope_change * 3)
    return {
        name: F.zeroifnull(term / (dt_prev + dt_next))
        for name, term in zip(_EQUATION_COLUMNS, terms)
    }


def _solve_tridiagonal(
    equations_df: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    over_clause = (
        f"OVER (PARTITION BY {', '.join(map(quoted, partition_cols))} ORDER BY time)"
    )
    passthrough_cols = f"* EXCEPT ({', '.join(_EQUATION_COLUMNS)}, _lag, _lead)"
    denominator = "(1 - _left * _lag._right - _right * _lead._left)"

    def build_neighbour_expr(window_func: str, stride: int) -> str:
        return f"struct({', '.join(f'{window_func}({term}, {stride}, 0D) {over_clause} AS {term}' for term in _EQUATION_COLUMNS)})"

    for stride in _REDUCTION_STRIDES:
        equations_df = equations_df.selectExpr(
            "*",
            f"{build_neighbour_expr('lag', stride)} AS _lag",
            f"{build_neighbour_expr('lead', stride)} AS _lead",
        ).selectExpr(
            passthrough_cols,
            f"-_left * _lag._left / {denominator} AS _left",
            f"-_right * _lead._right / {denominator} AS _right",
            f"(_curvature - _left * _lag._curvature - _right * _lead._curvature) / {denominator} AS _curvature",
        )
    solved_df = equations_df.selectExpr(
        "*",
        "_curvature AS curvature",
        f"lead(_curvature) {over_clause} AS next_curvature",
    )
    return solved_df.drop(*_EQUATION_COLUMNS)
