"""Sparse dependence graph estimated with one lasso regression of each ticker on the others.

Implements the neighbourhood selection of Meinshausen and Bühlmann (2006). The allowed predictors of a
classified ticker are the tickers in its sector and industry plus all unclassified ones. An unclassified
ticker may use any ticker. Predictors that share fewer than two dates with the response are excluded.

An industry can be a third of the market, so no task holds a whole industry or the full covariance matrix.
Each regression is solved on a small working set of predictors. Tiles of the allowed predictors are then
scanned for violations of the optimality (KKT) conditions; violating predictors are added to the working
set and the regression is solved again. When no violations remain, the solution is optimal for the full
problem. The candidate limit doubles on each pass, and working sets that did not converge grow the same way.
Cross-industry covariances are only computed when a regression needs them.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relval.execution import (
    MaterializedFrame,
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    estimate_task_count,
    union_all,
)
from relval.functions.matrices import distinct_days, to_dense_matrix, shared_covariance
from relval.functions.pairs import PAIR
from relval.functions.regression import TOLERANCE, solve_lasso
from relval.operators.classification import filter_classified
from relval.operators.tiles import (
    compute_block_counts,
    ticker_block_id,
    generate_tiled_pairs,
)

# L1 regularisation strength; a higher value approves fewer pairs.
PENALTY = 0.3

# These only control how the work is partitioned and don't affect the solution.
BLOCK_SIZE = 128
NEW_PREDICTORS_PER_PASS = 48
TILES_PER_TASK = 16

# A working set is stored as weight rows: (fit, block, response, predictor, coefficients), with one
# coefficient per penalty. The response's weight on itself is a status flag: -1 if solved, 0 if not.
# If unsolved, all other weights are set to infinity so that the next scan does not filter them out.
REGRESSION_KEY = ["fit", "block", "response"]
WEIGHTS_SCHEMA = "fit bigint, block bigint, response string, predictor string, coefficients array<double>"
CANDIDATES_SCHEMA = (
    "fit bigint, block bigint, response string, predictor string, excess double"
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GraphFit:
    """The non-zero ``coefficients`` per fit and penalty, and the ``unsolved`` regressions."""

    coefficients: DataFrame
    unsolved: DataFrame

    def edges(self) -> DataFrame:
        """Return the approved pairs, where ``stock1`` has a non-zero coefficient in the regression of ``stock2``."""
        return self.coefficients.where("predictor < response").selectExpr(
            "fit", "penalty", "predictor AS stock1", "response AS stock2", "coefficient"
        )


def fit_neighborhood_lasso(
    series: MaterializedFrame,
    sectors: DataFrame,
    penalties: Sequence[float] = (PENALTY,),
    block_size: int = BLOCK_SIZE,
    step: int = NEW_PREDICTORS_PER_PASS,
) -> GraphFit:
    """Fit a graph for each ``fit`` ID in the standardised ``series``, at each of the ``penalties``.

    Regressions that do not converge even with all allowed predictors are logged and have no coefficients.
    """
    ticker_blocks = _assign_blocks(series.frame, sectors, block_size)
    tiles = materialize_with_metrics(_build_allowed_tiles(ticker_blocks))
    num_tasks = estimate_task_count(
        ticker_blocks.sparkSession, tiles.rows, TILES_PER_TASK
    )
    allowed_predictors = ticker_blocks.selectExpr(
        "fit", "block AS other", "ticker AS predictor"
    ).join(tiles.hinted(), ["fit", "other"])
    solve = partial(_solve_block, penalties=penalties)

    weights = ticker_blocks.selectExpr(
        "fit", "block", "ticker AS response", "ticker AS predictor"
    )
    weights = weights.withColumn("coefficients", F.lit([-1.0] * len(penalties)))
    zero_coefficients = F.lit([0.0] * len(penalties)).alias("coefficients")
    final_weights, num_failures, num_parts = [], 0, 1
    while True:
        scan = partial(_scan_tile, penalties=np.array(penalties), step=step)
        active_weights = weights.where(
            "response = predictor OR array_min(coefficients) != 0 OR array_max(coefficients) != 0"
        )
        tile_rows = union_all(
            [active_weights.join(tiles.hinted(), ["fit", "block"]), allowed_predictors]
        )
        scanned = _apply_with_series(
            tile_rows,
            ["fit", "block", "other"],
            series,
            num_tasks,
            scan,
            CANDIDATES_SCHEMA,
        )
        candidates = materialize_with_metrics(_select_top_candidates(scanned, step))
        if not candidates.rows:
            final_weights.append(weights)
            break
        final_weights.append(
            weights.join(candidates.hinted(), REGRESSION_KEY, "left_anti")
        )
        working_sets = weights.join(
            candidates.hinted(), REGRESSION_KEY, "left_semi"
        ).unionByName(
            candidates.frame.select(*REGRESSION_KEY, "predictor", zero_coefficients)
        )
        # Each pass has fewer but larger regressions, so split each block into more parts to maintain parallelism.
        working_sets = working_sets.withColumn(
            "part", ticker_block_id(num_parts, "response")
        )
        num_parts = min(4 * num_parts, block_size)
        solved = materialize_with_metrics(
            _apply_with_series(
                working_sets,
                ["fit", "block", "part"],
                series,
                num_tasks,
                solve,
                WEIGHTS_SCHEMA,
            ),
            failed=F.expr(
                "count_if(response = predictor AND array_max(coefficients) = 0)"
            ),
        )
        weights = solved.frame
        num_failures = num_failures + solved.metrics["failed"]
        step = min(2 * step, series.rows)

    fit = _to_graph_fit(union_all(final_weights), penalties)
    if num_failures and (num_unsolved := fit.unsolved.count()):
        log.warning(
            "%d regressions did not converge, among them %s",
            num_unsolved,
            fit.unsolved.take(10),
        )
    else:
        log.info("All regressions converged")
    return fit


def _assign_blocks(series: DataFrame, sectors: DataFrame, block_size: int) -> DataFrame:
    """Assign each ticker a ``peer_group`` and a bounded-size ``block`` within that group."""
    peer_group = "if(sector IS NULL, 'unclassified', to_json(array(sector, industry))) AS peer_group"
    grouped = series.join(filter_classified(sectors), "ticker", "left").selectExpr(
        "fit", "ticker", peer_group
    )
    with_block_counts = grouped.join(
        compute_block_counts(grouped, ["fit", "peer_group"], block_size),
        ["fit", "peer_group"],
    )
    return materialize(
        with_block_counts.withColumn(
            "block", F.xxhash64("peer_group", ticker_block_id(F.col("blocks")))
        )
    )


def _build_allowed_tiles(ticker_blocks: DataFrame) -> DataFrame:
    """Pair each response ``block`` with every ``other`` block that contains its allowed predictors."""
    blocks = ticker_blocks.select("fit", "peer_group", "block").distinct()
    response_blocks = blocks.selectExpr(
        "fit",
        "block",
        "explode(if(peer_group = 'unclassified', array('anyone'), array(peer_group, 'unclassified'))) AS circle",
    )
    predictor_blocks = blocks.selectExpr(
        "fit", "block AS other", "explode(array(peer_group, 'anyone')) AS circle"
    )
    return response_blocks.join(predictor_blocks, ["fit", "circle"]).drop("circle")


def _apply_with_series(
    weights: DataFrame,
    group_keys: list[str],
    series: MaterializedFrame,
    num_tasks: int,
    function: Callable,
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each group, passing one row per ticker with its series and weights."""
    members = (
        weights.repartition(num_tasks, *group_keys)
        .groupBy(*group_keys, F.col("predictor").alias("ticker"))
        .agg(
            F.expr(
                "collect_list(struct(response, coefficients)) FILTER (WHERE response IS NOT NULL) AS weights"
            ),
            F.expr("bool_or(response IS NULL) AS offered"),
        )
        .join(series.hinted(), ["fit", "ticker"])
    )
    return members.groupBy(*group_keys).applyInPandas(
        lambda group: function(group.sort_values("ticker", ignore_index=True)), schema
    )


def _iter_working_sets(
    members: pd.DataFrame,
) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Yield each response, its working set's row indices (response first), and their coefficients by penalty."""
    working_sets = defaultdict(dict)
    for row, weights in enumerate(members["weights"]):
        for weight in weights:
            # A candidate already in the working set appears again with zeros, so summing deduplicates it.
            entries = working_sets[weight["response"]]
            entries[row] = entries.get(row, 0.0) + np.asarray(weight["coefficients"])
    row_by_ticker = {ticker: row for row, ticker in enumerate(members["ticker"])}
    for response, entries in working_sets.items():
        rows = sorted(entries, key=lambda row: row != row_by_ticker[response])
        yield response, np.array(rows), np.array([entries[row] for row in rows])


def _scan_tile(members: pd.DataFrame, penalties: np.ndarray, step: int) -> pd.DataFrame:
    """Return the tile's top ``step`` predictors per response, ranked by absolute gradient minus the penalty."""
    values, present = to_dense_matrix(members, distinct_days(members))
    tickers = members["ticker"].to_numpy()
    candidate_rows = np.flatnonzero(members["offered"])
    covariance, overlap_counts = shared_covariance(
        values, present, values[candidate_rows], present[candidate_rows]
    )
    candidates = []
    for response, rows, coefficients in _iter_working_sets(members):
        if coefficients[0].all():
            excess = (np.abs(covariance[rows].T @ coefficients) - penalties).max(axis=1)
        else:
            # Any additional predictor may let an unsolved regression converge; rank by absolute covariance.
            excess = 1 + np.abs(covariance[rows[0]])
        allowed = np.flatnonzero(
            (overlap_counts[rows[0]] >= 2) & ~np.isin(candidate_rows, rows)
        )
        top_columns = allowed[np.argsort(-excess[allowed], kind="stable")[:step]]
        candidates += [
            (response, tickers[candidate_rows[column]], excess[column])
            for column in top_columns
        ]
    return _build_block_frame(members, candidates, "excess")


def _solve_block(members: pd.DataFrame, penalties: Sequence[float]) -> pd.DataFrame:
    """Solve each response's lasso regression on its working set and return the weights."""
    values, present = to_dense_matrix(members, distinct_days(members))
    tickers = members["ticker"].to_numpy()
    weights = []
    for response, rows, coefficients in _iter_working_sets(members):
        covariance, _ = shared_covariance(
            values[rows], present[rows], values[rows], present[rows]
        )
        for column, penalty in enumerate(penalties):
            warm_start = coefficients[1:, column] if coefficients[0, column] else None
            solution = solve_lasso(
                covariance[1:, 1:], covariance[0, 1:], penalty, warm_start
            )
            coefficients[0, column], coefficients[1:, column] = (
                (0.0, np.inf) if solution is None else (-1.0, solution)
            )
        weights += [
            (response, tickers[row], weight) for row, weight in zip(rows, coefficients)
        ]
    return _build_block_frame(members, weights, "coefficients")


def _build_block_frame(
    members: pd.DataFrame, rows: list[tuple], value_col: str
) -> pd.DataFrame:
    pdf = pd.DataFrame(rows, columns=["response", "predictor", value_col])
    return pdf.assign(fit=members["fit"].iloc[0], block=members["block"].iloc[0])


def _select_top_candidates(candidates: DataFrame, step: int) -> DataFrame:
    """Select the top ``step`` candidates across all tiles for each regression that is not yet optimal."""
    rank_window = Window.partitionBy(*REGRESSION_KEY).orderBy(
        F.desc("excess"), "predictor"
    )
    return (
        candidates.withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= step)
        .withColumn("violation", F.first("excess").over(rank_window))
        .where(F.col("violation") > 2 * TOLERANCE)
        .select(*REGRESSION_KEY, "predictor")
    )


def _to_graph_fit(weights: DataFrame, penalties: Sequence[float]) -> GraphFit:
    by_penalty = F.explode(
        F.map_from_arrays(
            F.lit([float(penalty) for penalty in penalties]), "coefficients"
        )
    )
    rows = weights.select(
        "fit", "response", "predictor", by_penalty.alias("penalty", "coefficient")
    )
    return GraphFit(
        coefficients=rows.where(
            "response != predictor AND coefficient NOT IN (0, double('inf'))"
        ),
        unsolved=rows.where("response = predictor AND coefficient = 0").select(
            "fit", "penalty", "response"
        ),
    )


def get_approved_pairs(fit: GraphFit) -> DataFrame:
    """Return the approved pairs, using each graph's ``fit`` ID as its universe year."""
    return fit.edges().selectExpr(
        *PAIR, "true AS islassoapproved", "fit AS universeyear"
    )


def lasso_feature(approved: MaterializedFrame, series: DataFrame) -> DataFrame:
    """Return every pair of fitted tickers with a flag for lasso approval."""
    members = materialize_with_metrics(
        series.selectExpr("fit AS universeyear", "ticker")
    )
    return (
        generate_tiled_pairs(members, ["universeyear"])
        .join(approved.hinted(), ["universeyear", *PAIR], "left")
        .selectExpr(
            *PAIR, "coalesce(islassoapproved, false) AS islassoapproved", "universeyear"
        )
    )


def summarize_approvals(approved: DataFrame, series: DataFrame) -> DataFrame:
    """Count fitted tickers, approved pairs and unapproved pairs per year, without generating all pairs."""
    return (
        union_all([approved, series.selectExpr("fit AS universeyear", "ticker")])
        .groupBy("universeyear")
        .agg(F.count("ticker").alias("tickers"), F.count("stock1").alias("approved"))
        .withColumn("unapproved", F.expr("tickers * (tickers - 1) div 2 - approved"))
    )


def compute_edge_stability(fit: GraphFit, series: DataFrame) -> DataFrame:
    """For each edge of the single-year graphs, count the years both legs were fitted and the years it was approved."""
    fitted_years = broadcast_if_small(
        series.groupBy("ticker").agg(F.collect_list("fit").alias("years"))
    )
    return (
        fit.edges()
        .groupBy(*PAIR)
        .agg(F.count("*").alias("years_approved"), F.max("fit").alias("last_approved"))
        .join(fitted_years.toDF("stock1", "years1"), "stock1")
        .join(fitted_years.toDF("stock2", "years2"), "stock2")
        .selectExpr(
            *PAIR,
            "bigint(size(array_intersect(years1, years2))) AS years_fitted",
            "years_approved",
            "last_approved",
        )
    )
