"""The dependence graph pipeline, from raw returns to approved pairs."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relval.execution import MaterializedFrame, materialize_with_metrics, union_all
from relval.operators import covariance, lasso, returns
from relval.plans.settings import DEFAULT_GRAPH_SETTINGS, GraphSettings
from relval.sources.market import Market
from relval.sources.store import LASSO_FEATURE, Store

GRAPH_LOAD = "calculate_lasso"

log = logging.getLogger(__name__)


class DependenceGraph:
    """Fits the dependence graphs for ``years`` in one batch, computing each step once.

    Each year's returns start at the lookback set in ``settings``. They are open-ended, and so include the year
    itself, unless ``end_date`` is given or ``point_in_time`` cuts them off at the end of the previous year.
    The ``fit`` column holds each row's target year.
    """

    def __init__(
        self,
        market: Market,
        years: Sequence[int],
        settings: GraphSettings = DEFAULT_GRAPH_SETTINGS,
        end_date: date | None = None,
        point_in_time: bool = False,
    ):
        self.market = market
        self.penalty = settings.penalty
        self.min_history = settings.min_history
        self.periods = {
            year: (
                date(year - settings.lookback_years, 1, 1),
                date(year - 1, 12, 31) if point_in_time else end_date,
            )
            for year in years
        }

    @classmethod
    def of(
        cls, spark: SparkSession, source_dir: str, year: int, **options
    ) -> "DependenceGraph":
        return cls(Market.from_folder(spark, source_dir), [year], **options)

    @cached_property
    def history(self) -> DataFrame:
        """The returns of tickers that meet the minimum history requirement."""
        returns_by_year = {
            year: returns.filter_min_history(
                self.market.returns(*period), self.min_history
            )
            for year, period in self.periods.items()
        }
        return union_all(
            df.withColumn("fit", F.lit(year).cast("long"))
            for year, df in returns_by_year.items()
        )

    @cached_property
    def series(self) -> MaterializedFrame:
        return returns.build_standardized_series(self.history, ["fit"])

    @cached_property
    def tickers(self) -> DataFrame:
        return self._single_series.frame.select("ticker")

    @cached_property
    def covariance(self) -> DataFrame:
        return covariance.pairwise_covariance(self._single_series)

    @cached_property
    def vectors(self) -> MaterializedFrame:
        return materialize_with_metrics(
            returns.to_unit_vectors(self._single_series.frame)
        )

    @cached_property
    def fit(self) -> lasso.GraphFit:
        return lasso.fit_neighborhood_lasso(
            self.series, self.market.sectors(), [self.penalty]
        )

    @cached_property
    def approved(self) -> MaterializedFrame:
        """The approved pairs. Logs each year's approved and unapproved counts on first access."""
        approved_pairs = materialize_with_metrics(lasso.get_approved_pairs(self.fit))
        for row in lasso.summarize_approvals(
            approved_pairs.frame, self.series.frame
        ).collect():
            log.info(
                "For %d, %d pairs are approved and %d are not",
                row.universeyear,
                row.approved,
                row.unapproved,
            )
        return approved_pairs

    def save(self, store: Store) -> DataFrame:
        """Overwrite each year's approved pairs in an audited run and return them. The target table must exist."""
        table = store.table(LASSO_FEATURE).require()

        def write_year(year: int, run_id: str) -> int:
            return table.replace_year(
                self.approved.frame.filter(F.col("universeyear") == year), year
            )

        for year in self.periods:
            store.audit.record(GRAPH_LOAD, year, None, partial(write_year, year))
        return table.read(self.periods)

    @property
    def _single_series(self) -> MaterializedFrame:
        if len(self.periods) != 1:
            raise ValueError(
                "Tickers, covariances and vectors belong to the graph of a single year."
            )
        return self.series
