"""Sparse partial correlations within industries, using the graphical lasso of Friedman et al. (2008).

The algorithm maintains an ``estimate`` of the covariance matrix and refits each row with a lasso
regression on the other rows until convergence. The problem decomposes exactly into the connected components
of the graph of correlations above the penalty (Mazumder and Hastie, 2012). The rows of each component are
split into blocks, which are refitted in parallel across the cluster until they converge.
"""

import logging
from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from relval.execution import (
    MaterializedFrame,
    materialize_with_metrics,
    scratch_table,
    estimate_task_count,
    union_all,
)
from relval.functions.matrices import sort_legs
from relval.functions.pairs import PAIR
from relval.functions.regression import warm_start_from_signs, solve_lasso
from relval.operators.classification import CLASSIFICATION_COLUMNS, filter_classified
from relval.operators.covariance import BLOCK_SIZE, symmetrize
from relval.operators.graphs import find_connected_components
from relval.operators.lasso import NEW_PREDICTORS_PER_PASS, PENALTY
from relval.operators.latest import get_latest_by_key
from relval.operators.tiles import compute_block_counts, map_tiles, generate_tiled_pairs

# Size limits for a block of rows. Its task also receives on the order of 100 times as many cells from other rows.
BLOCK_CELLS = 200_000
MAX_BLOCK_ROWS = 128

TOLERANCE = 1e-6
MAX_ITERATIONS = 200
# Maximum sweeps per iteration for a block that spans a whole component and so needs no updates from other blocks.
SINGLE_BLOCK_SWEEPS = 30

log = logging.getLogger(__name__)


def estimate_partial_correlations(
    vectors: DataFrame, sectors: DataFrame, penalty: float = PENALTY
) -> DataFrame:
    """Estimate the partial correlation (often 0) of each pair of unit ``vectors`` in the same sector and industry.

    Groups that don't converge are logged and keep the values from their last iteration.
    """
    members = materialize_with_metrics(
        vectors.join(filter_classified(sectors), "ticker")
    )
    edges = _compute_correlations(
        members, CLASSIFICATION_COLUMNS, above=penalty
    ).select(*PAIR)
    connected = materialize_with_metrics(
        members.frame.join(
            find_connected_components(edges).toDF("ticker", "component"), "ticker"
        )
    )
    solution = materialize_with_metrics(
        _solve_graphical_lasso(connected, penalty),
        doubtful=F.expr("count_if(NOT converged)"),
    )
    if solution.metrics["doubtful"]:
        groups = (
            members.frame.join(
                solution.frame.where("NOT converged"), "ticker", "left_semi"
            )
            .select(*CLASSIFICATION_COLUMNS)
            .distinct()
        )
        log.warning(
            "%d groups did not converge, among them %s", groups.count(), groups.take(10)
        )

    # A pair's partial correlation is the geometric mean of its coefficients in the two regressions.
    non_zero_pairs = (
        solution.frame.selectExpr(
            "least(ticker, partner) AS stock1",
            "greatest(ticker, partner) AS stock2",
            "coefficient",
        )
        .groupBy(*PAIR)
        .agg(
            F.count("*").alias("sides"),
            F.min("coefficient").alias("low"),
            F.max("coefficient").alias("high"),
        )
        .where("sides = 2 AND low * high > 0")
    )
    return (
        generate_tiled_pairs(members, CLASSIFICATION_COLUMNS)
        .join(non_zero_pairs, list(PAIR), "left")
        .selectExpr(
            *PAIR,
            *CLASSIFICATION_COLUMNS,
            "coalesce(signum(high) * sqrt(low * high), 0D) AS partial_correlation",
        )
    )


def _compute_correlations(
    members: MaterializedFrame, by: Sequence[str], above: float = -1
) -> DataFrame:
    """Compute the pairwise ``correlation`` within each group, keeping absolute values greater than ``above``."""

    def correlate_tile(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        cosines = np.stack(left["vector"]) @ np.stack(right["vector"]).T
        mask = np.abs(cosines) > above
        rows, columns = np.nonzero(np.triu(mask, 1) if left is right else mask)
        legs = sort_legs(
            left["ticker"].to_numpy()[rows], right["ticker"].to_numpy()[columns]
        )
        return pd.DataFrame({**legs, "correlation": cosines[rows, columns]})

    blocked = members.frame.join(
        compute_block_counts(members.frame, by, BLOCK_SIZE), list(by)
    )
    schema = "stock1 string, stock2 string, correlation double"
    return map_tiles(
        blocked,
        correlate_tile,
        schema,
        tiles=(members.rows // BLOCK_SIZE) ** 2 // 2,
        by=by,
    )


def _refit_row(
    own: int,
    target: np.ndarray,
    working: np.ndarray,
    estimates: np.ndarray,
    start: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, bool] | None:
    """Regress the ``target`` correlations of the ticker at index ``own`` on its ``working`` set's ``estimates``.

    Returns the next working set (which may double in size), its coefficients, the ticker's updated row of
    the estimate, and whether the working set had every predictor needed. Cells for missing predictors are
    clipped to within ``penalty`` of their correlation. That is the value they take once the predictor is
    added, so other rows can use the update immediately.
    """
    problem = estimates[:, working], target[working], penalty
    solution = solve_lasso(*problem, warm_start_from_signs(*problem, start))
    if solution is None:
        return None
    coefficients = np.zeros(len(target))
    fitted = solution @ estimates
    coefficients[working], fitted[own] = solution, 1 + penalty
    excess = np.abs(target - fitted) - penalty
    num_active = np.count_nonzero(solution)
    num_violations = np.count_nonzero(excess > TOLERANCE)
    candidates = np.argsort(-excess)[
        : num_active + max(NEW_PREDICTORS_PER_PASS, min(num_violations, num_active))
    ]
    next_working = np.setdiff1d(np.r_[candidates, np.flatnonzero(coefficients)], own)
    return (
        next_working,
        coefficients[next_working],
        np.clip(fitted, target - penalty, target + penalty),
        not num_violations,
    )


def _solve_graphical_lasso(members: MaterializedFrame, penalty: float) -> DataFrame:
    """Return each non-zero ``coefficient`` -P[ticker, partner] / P[ticker, ticker] of the precision matrix P.

    Each iteration refits all blocks in parallel, then averages the estimate with its transpose. A block
    receives only the rows in its working sets for the refit, and only its own columns for the averaging.
    The correlations are materialized once, and converged components are excluded from later iterations.
    """
    initial_rows = _initialize_rows(
        _compute_correlations(members, ["component"]), penalty
    )
    initial = materialize_with_metrics(
        initial_rows, scratch_table, cells=F.sum(F.size("estimate").cast("long"))
    )
    num_tasks = estimate_task_count(
        members.frame.sparkSession, initial.metrics["cells"] or 0, BLOCK_CELLS
    )
    rows = initial.frame.drop("correlation")
    targets = initial.frame.select("component", "block", "number", "correlation")

    def group_by_block(df: DataFrame) -> GroupedData:
        # Re-alias the columns to avoid ambiguous references when both sides of a cogroup come from one table.
        return (
            df.toDF(*df.columns)
            .repartition(num_tasks, "component", "block")
            .groupBy("component", "block")
        )

    # Keying results by row count retains only the final iteration and those after which a component dropped out.
    schema = rows.schema.toNullable()
    results_by_row_count = {}
    for iteration in range(1, MAX_ITERATIONS + 1):
        predictor_keys = rows.selectExpr(
            "component AS component", "block AS block", "explode(working) AS number"
        ).distinct()
        predictors = predictor_keys.join(
            rows.select("component", "number", "estimate"), ["component", "number"]
        )
        blocks = group_by_block(rows).cogroup(
            group_by_block(union_all([predictors, targets]))
        )
        refitted = materialize_with_metrics(
            blocks.applyInPandas(partial(_refit_block, penalty), schema),
            moving=F.expr("count_if(NOT converged)"),
        )
        results_by_row_count[refitted.rows] = refitted.frame.drop(
            "estimate"
        ).withColumn("round", F.lit(iteration))
        if not refitted.metrics["moving"]:
            break
        columns = (
            refitted.frame.select(
                "component", "number", "estimate", "block_size", "converged"
            )
            .withColumn(
                "block",
                F.expr("explode(sequence(0L, (size(estimate) - 1) div block_size))"),
            )
            .withColumn(
                "estimate",
                F.expr("slice(estimate, int(block) * block_size + 1, block_size)"),
            )
        )
        rows = scratch_table(
            group_by_block(refitted.frame)
            .cogroup(group_by_block(columns))
            .applyInPandas(_symmetrize_block, schema)
        )
    log.info("The graphical lasso took %d rounds", iteration)
    final_rows = scratch_table(
        get_latest_by_key(union_all(results_by_row_count.values()), ["ticker"], "round")
    )
    partners = final_rows.selectExpr(
        "component", "number AS working", "ticker AS partner"
    )
    return (
        final_rows.select(
            "component",
            "ticker",
            "converged",
            F.inline(F.arrays_zip("working", "coefficients")),
        )
        .join(partners, ["component", "working"])
        .selectExpr("ticker", "partner", "coefficients AS coefficient", "converged")
    )


def _initialize_rows(correlations: DataFrame, penalty: float) -> DataFrame:
    """Build each ticker's row of its component's matrices, with its index (``number``) and initial working set."""
    sorted_by_magnitude = "sort_array(transform(others, (value, i) -> (-abs(value) AS rank, i + bigint(i >= number) AS other)))"
    return (
        symmetrize(correlations)
        .groupBy("ticker")
        .agg(
            F.expr("least(min(partner), ticker) AS component"),
            F.expr("int(count_if(partner < ticker)) AS number"),
            F.expr(
                "sort_array(collect_list(struct(partner, correlation))).correlation AS others"
            ),
        )
        .withColumn(
            "block_size",
            F.expr(f"int(least(ceil({BLOCK_CELLS} / size(others)), {MAX_BLOCK_ROWS}))"),
        )
        .selectExpr(
            "* EXCEPT (others)",
            "number div block_size AS block",
            "array_insert(others, number + 1, 1D) AS correlation",
            f"array_insert(others, number + 1, 1 + {penalty}D) AS estimate",
            f"slice({sorted_by_magnitude}.other, 1, {NEW_PREDICTORS_PER_PASS}) AS working",
            f"array_repeat(0D, least(size(others), {NEW_PREDICTORS_PER_PASS})) AS coefficients",
            "false AS converged",
        )
    )


def _refit_block(
    penalty: float, block: pd.DataFrame, sent: pd.DataFrame
) -> pd.DataFrame:
    """Refit a block's rows sequentially. ``sent`` holds the rows' correlations and their predictors' estimates."""
    if block.empty:
        return pd.DataFrame()
    targets, predictors = (
        dict(sent[["number", name]].dropna().to_numpy())
        for name in ("correlation", "estimate")
    )
    estimates_by_row = predictors | dict(zip(block["number"], block["estimate"]))
    estimates = np.stack(list(estimates_by_row.values()))
    row_numbers = np.array(list(estimates_by_row))
    local_index = np.zeros(estimates.shape[1], int)
    local_index[row_numbers] = np.arange(len(row_numbers))
    rows = list(
        block.sort_values("number").assign(converged=False).itertuples(index=False)
    )
    for _ in range(SINGLE_BLOCK_SWEEPS if len(rows) == len(local_index) else 1):
        for index, row in enumerate(rows):
            row_number = row.number
            working_estimates = estimates[local_index[row.working]]
            if refit := _refit_row(
                row_number,
                targets[row_number],
                row.working,
                working_estimates,
                row.coefficients,
                penalty,
            ):
                working, coefficients, fitted, has_all_predictors = refit
                converged = (
                    has_all_predictors
                    and np.abs(fitted - row.estimate).max() < TOLERANCE
                )
                estimates[local_index[row_number]], estimates[:, row_number] = (
                    fitted,
                    fitted[row_numbers],
                )
                rows[index] = row._replace(
                    working=working, coefficients=coefficients, converged=converged
                )
        rows = [
            row._replace(estimate=estimates[local_index[row.number]].copy())
            for row in rows
        ]
        if all(row.converged for row in rows):
            break
    return pd.DataFrame(rows)


def _symmetrize_block(block: pd.DataFrame, columns: pd.DataFrame) -> pd.DataFrame:
    if columns["converged"].all():
        return pd.DataFrame()
    block = block.sort_values("number")
    transposed = np.stack(columns.sort_values("number")["estimate"]).T
    return block.assign(estimate=list((np.stack(block["estimate"]) + transposed) / 2))
