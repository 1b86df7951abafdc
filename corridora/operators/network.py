"""Graph algorithms on corridors: PageRank, connected components and matrix balancing."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corridora.functions.columns import build_struct
from corridora.functions.numbers import sum_if
from corridora.operators.corridors import filter_between_places, sum_by_corridor_year
from corridora.operators.joins import join_lookup
from corridora.operators.reshape import drop_null_rows
from corridora.operators.sparse import (
    ENTRIES_PER_TASK,
    SparseMatrix,
    create_iteration_session,
    rebind_to_session,
)
from corridora.schemas import CORRIDOR_KEY
from corridora.session import checkpoint

_STEPS_PER_CHECKPOINT = 16


def links(stock: DataFrame, year: int) -> DataFrame:
    """Return the corridors between distinct places with a positive total in ``year``."""
    totals = sum_by_corridor_year(
        filter_between_places(stock).where(F.col("year") == year)
    )
    return totals.where(F.col("total") > 0).select(*CORRIDOR_KEY, "total")


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.001,
    entries_per_task: int = ENTRIES_PER_TASK,
) -> DataFrame:
    """Compute each place's weighted PageRank to within a relative error of ``tolerance``.

    The exact scores solve ``score = jump + damping * inflow(score)``, where ``jump`` is the
    teleport term. The maximum residual divided by ``jump`` bounds every score's relative error, so
    the convergence check guarantees the tolerance.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie in [0, 1) and tolerance must be positive")
    edges = checkpoint(edges)
    vertices = checkpoint(_ends(edges).select("place").distinct())
    transitions = _with_share(edges, "total", "total", per="origin_code")
    # Zero-weight self-loops keep vertices with no incoming edges in the score vector.
    self_loops = vertices.select("place", "place", F.lit(0.0))
    entries = transitions.select(*CORRIDOR_KEY, F.col("share") * damping).union(
        self_loops
    )
    scores = vertices.withColumn("value", F.lit(1.0))
    with SparseMatrix(
        create_iteration_session(edges, entries_per_task), entries, entries_per_task
    ) as matrix:
        while True:
            jump, max_residual = _compute_jump_and_residual(matrix, scores)
            # Normalising the scores to sum to 1 can double their relative error.
            if max_residual <= jump * tolerance / (2 + tolerance):
                break
            next_score = (_weighted_sum() + jump).alias("value")
            for _ in range(_STEPS_PER_CHECKPOINT):
                scores = matrix.times(scores, next_score)
            scores = checkpoint(scores)
    scores = rebind_to_session(edges.sparkSession, scores).toDF(
        "location_code", "score"
    )
    return scores.withColumn(
        "score", F.col("score") / scores.agg(F.sum("score")).scalar()
    )


def find_migration_systems(edges: DataFrame) -> DataFrame:
    """Link each origin to its top destination and label the resulting connected components."""
    sort_key = build_struct(minus_total=-F.col("total"), code="destination_code")
    main_destination = F.min(F.when(F.col("total").isNotNull(), sort_key))[
        "code"
    ].alias("main_destination")
    members = _find_component_roots(_ends(edges).groupBy("place").agg(main_destination))
    systems = members.groupBy("end").agg(
        F.min("place").alias("system_code"), F.count("*").alias("system_size")
    )
    return join_lookup(members, systems, ["end"]).select(
        F.col("place").alias("location_code"),
        "main_destination",
        "system_code",
        "system_size",
    )


def balance_matrix(
    stock: DataFrame,
    base_year: int,
    target_year: int,
    iterations: int = 20,
    entries_per_task: int = ENTRIES_PER_TASK,
) -> DataFrame:
    """Scale the base year's corridors to the target year's origin and destination totals.

    Uses iterative proportional fitting. Each estimate is its base total times an origin factor and
    a destination factor, so each iteration updates only the two factor vectors.
    """
    if iterations < 1:
        raise ValueError("At least one sweep is needed")
    cells = checkpoint(
        drop_null_rows(stock, CORRIDOR_KEY)
        .where(F.col("year").isin(base_year, target_year))
        .groupBy(*CORRIDOR_KEY)
        .agg(
            sum_if(F.col("year") == base_year, "total").alias("base_total"),
            sum_if(F.col("year") == target_year, "total").alias("actual_total"),
        )
        .where((F.col("base_total") > 0) & (F.col("actual_total") > 0))
    )
    origin, destination = CORRIDOR_KEY
    session = create_iteration_session(cells, entries_per_task)

    def build_share_matrix(target_col: str, source_col: str) -> SparseMatrix:
        shares = _with_share(cells, "base_total", "actual_total", per=target_col)
        return SparseMatrix(
            session, shares.select(source_col, target_col, "share"), entries_per_task
        )

    factor = (1 / _weighted_sum()).alias("value")
    destination_factors = (
        cells.select(destination, F.lit(1.0)).distinct().toDF("place", "value")
    )
    with (
        build_share_matrix(origin, destination) as origin_matrix,
        build_share_matrix(destination, origin) as destination_matrix,
    ):
        for iteration in range(1, iterations + 1):
            origin_factors = origin_matrix.times(destination_factors, factor)
            if iteration == iterations or 2 * iteration % _STEPS_PER_CHECKPOINT == 0:
                origin_factors = checkpoint(origin_factors)
            destination_factors = destination_matrix.times(origin_factors, factor)
        destination_factors = checkpoint(destination_factors)
    estimate = (
        F.col("base_total") * F.col("origin_factor") * F.col("destination_factor")
    )
    joined = join_lookup(cells, origin_factors.toDF(origin, "origin_factor"), [origin])
    joined = join_lookup(
        joined,
        destination_factors.toDF(destination, "destination_factor"),
        [destination],
    )
    return joined.select(*cells.columns, estimate.alias("estimate"))


def _ends(edges: DataFrame) -> DataFrame:
    """Explode edges into one ``place`` row per endpoint; only the origin row keeps the total."""
    endpoints = F.array(
        build_struct(place="origin_code", total="total"),
        build_struct(place="destination_code", total=F.lit(None)),
    )
    return edges.select("destination_code", F.inline(endpoints))


def _weighted_sum() -> Column:
    return F.sum(F.col("value") * F.col("weight"))


def _compute_jump_and_residual(
    matrix: SparseMatrix, scores: DataFrame
) -> tuple[float, float]:
    """Return the teleport term that preserves the score sum, and the maximum absolute residual."""
    current_score = F.max(F.when(F.col("place") == F.col("target"), F.col("value")))
    losses = matrix.times(scores, (current_score - _weighted_sum()).alias("loss"))
    loss_stats = losses.agg(F.avg("loss"), F.min("loss"), F.max("loss")).first()
    jump, min_loss, max_loss = (value or 0.0 for value in loss_stats)
    if not math.isfinite(jump):
        raise OverflowError("The totals are too large to be added up")
    return jump, max(max_loss - jump, jump - min_loss)


def _find_component_roots(vertices: DataFrame) -> DataFrame:
    """Add each vertex's component root as ``end``: the minimum code in the cycle or sink it reaches.

    A vertex has at most one outgoing edge, so each component has exactly one root. Uses pointer
    jumping: each iteration doubles the reach of the ``ahead`` pointer and tracks the minimum code
    on the path in ``lowest``. At convergence, the root is ``lowest`` of the ``ahead`` vertex.
    """
    input_cols = vertices.columns
    state = vertices.withColumns(
        {
            "ahead": F.coalesce("main_destination", "place"),
            "lowest": F.col("place"),
            "end": F.lit(None).cast("string"),
        }
    )
    while True:
        lookup = state.select("place", "ahead", "lowest").toDF(
            "ahead", "further", "lowest_ahead"
        )
        min_code = F.least("lowest", "lowest_ahead")
        converged = (min_code == F.col("lowest")) & F.col("end").eqNullSafe(
            F.col("lowest_ahead")
        )
        joined = join_lookup(state, lookup, ["ahead"])
        next_state = joined.select(
            *input_cols, "further", min_code, "lowest_ahead", converged
        )
        state = checkpoint(
            next_state.toDF(*input_cols, "ahead", "lowest", "end", "settled")
        )
        if state.where(~F.col("settled")).isEmpty():
            return state.select(*input_cols, "end")


def _with_share(
    edges: DataFrame, value_col: str, total_col: str, per: str
) -> DataFrame:
    """Add ``share``: ``value_col`` divided by the sum of ``total_col`` grouped by ``per``."""
    totals = edges.groupBy(per).agg(F.sum(total_col).alias("whole"))
    return join_lookup(edges, totals, [per]).withColumn(
        "share", F.col(value_col) / F.col("whole")
    )
