"""The audited yearly load: six stages, each reading the stored output of its upstream stages."""

import logging
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relval.execution import MaterializedFrame, scratch_table, union_all, unless_set
from relval.operators import features, lineage, runs, scoring, spreads, universe
from relval.operators.tiles import estimate_pair_tasks
from relval.plans.settings import DEFAULT_SCREEN_SETTINGS, ScreenSettings
from relval.plans.settings_record import SettingsChangeLog
from relval.session import ARROW_BATCH_CONFIG
from relval.sources.audit import Run
from relval.sources.layout import TableSpec, to_month_period
from relval.sources.market import Market
from relval.sources.store import (
    ED_FEATURE,
    FEATURE_TABLES,
    LIQUID_UNIVERSE,
    LSR_FEATURE,
    PAIRS_UNIVERSE,
    RUN_ID_COLUMN,
    SPREADS,
    Store,
    add_run_id,
)

log = logging.getLogger(__name__)


def read_year_end_spreads(store: Store, year: int) -> DataFrame:
    """Read the stored spreads for 31 December, which the next year's first LSR terms depend on."""
    year_end = date(year, 12, 31)
    return (
        store.table(SPREADS)
        .read_periods([to_month_period(year_end)])
        .filter(F.col("date") == year_end)
    )


class FeatureStages:
    """Computes one year of each feature table. Each stage method is named after its table."""

    def __init__(self, loader: "Loader", year: int):
        self.loader = loader
        self.market = loader.market
        self.store = loader.store
        self.settings = loader.settings
        self.year = year
        self._buckets: dict[TableSpec, int] = {}
        self._tiled_spreads: DataFrame | None = None

    def replace(self, table: TableSpec, run_id: str) -> int:
        """Compute and overwrite the year's rows in ``table``. Spreads are produced already sorted in file order."""
        df = add_run_id(getattr(self, table.name)(), run_id)
        return self.store.table(table).replace_year(
            df, self.year, self._buckets.get(table), table is SPREADS
        )

    def stored(self, table: TableSpec) -> DataFrame:
        return self.loader.stored(table, self.year)

    def liquid_universe(self) -> DataFrame:
        return universe.liquid_universe(
            self.market.prices(),
            self.market.snapshot(),
            [self.year],
            self.settings.floors,
        )

    def pairs_universe(self) -> DataFrame:
        return universe.pairs_universe(
            self.stored(LIQUID_UNIVERSE), self.market.tickers()
        )

    def spreads(self) -> DataFrame:
        series = self.series()
        pair_days = spreads.build_pair_days(
            self.stored(PAIRS_UNIVERSE), series, in_order=True
        )
        rolling_spreads = spreads.compute_rolling_spreads(
            pair_days, [self.year], self.settings.window
        )
        # Hash-partitioned pairs can be bucketed as is. Bucketing tiled pairs would require a shuffle.
        if series.broadcastable:
            self._buckets[SPREADS] = estimate_pair_tasks(series)
        else:
            self._tiled_spreads = rolling_spreads
        return rolling_spreads

    def lsr_feature(self) -> DataFrame:
        return self.monthly.select(*features.PAIR_MONTH_KEY, "lsr")

    def ed_feature(self) -> DataFrame:
        return self.monthly.select(*features.PAIR_MONTH_KEY, "ed")

    def yearly_scores(self) -> DataFrame:
        lsr, ed, pairs = (
            self.stored(table) for table in (LSR_FEATURE, ED_FEATURE, PAIRS_UNIVERSE)
        )
        return scoring.yearly_scores(lsr, ed, pairs, self.settings.buckets)

    def series(
        self, is_new: Column | None = None, prices: DataFrame | None = None
    ) -> MaterializedFrame:
        members = universe.get_paired_members(self.stored(PAIRS_UNIVERSE))
        prices = self.market.prices() if prices is None else prices
        series = spreads.build_price_series(prices, members, [self.year], is_new=is_new)
        unusable_count = series.metrics["unusable_bars"]
        level = logging.WARNING if unusable_count else logging.INFO
        log.log(
            level,
            "%d bars of the tickers paired for %d have no usable close",
            unusable_count,
            self.year,
        )
        return series

    @cached_property
    def monthly(self) -> DataFrame:
        """The monthly LSR and ED features, computed once and shared by both stages.

        Bucketed spreads are read back and aggregated per bucket without a shuffle. Tiled spreads from the current
        load are recomputed from their checkpointed series, which is cheaper than shuffling them.
        """
        prior_spreads = read_year_end_spreads(self.store, self.year - 1)
        if self._tiled_spreads is not None:
            return scratch_table(
                features.compute_features_with_history(
                    prior_spreads, self._tiled_spreads, self.year
                )
            )
        table = self.store.table(SPREADS)
        with table.read_whole_pairs(self.year) as stored_spreads, unless_set(
            self.store.spark, ARROW_BATCH_CONFIG
        ):
            return scratch_table(
                features.compute_features_with_history(
                    prior_spreads, stored_spreads, self.year
                )
            )


class Loader:
    """Loads feature tables computed from market data into a store, one year at a time."""

    def __init__(
        self,
        market: Market,
        store: Store,
        settings: ScreenSettings = DEFAULT_SCREEN_SETTINGS,
    ):
        self.market = market
        self.store = store
        self.settings = settings

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        source_dir: str,
        store_dir: str | None = None,
        settings: ScreenSettings = DEFAULT_SCREEN_SETTINGS,
    ) -> "Loader":
        return cls(
            Market.from_folder(spark, source_dir),
            Store(spark, store_dir).create(),
            settings,
        )

    def continuing(self, year: int) -> "Loader":
        """Return a loader with the settings recorded for ``year``, falling back to the current settings."""
        return Loader(
            self.market,
            self.store,
            SettingsChangeLog(self.store).of(year) or self.settings,
        )

    def load_stages(
        self, tables: Sequence[TableSpec], year: int, parent_id: str | None = None
    ) -> list[Run]:
        """Overwrite ``year`` in each of the feature ``tables`` in order, with one audited run per table."""
        SettingsChangeLog(self.store).note(year, tables, self.settings)
        load_stage = FeatureStages(self, year).replace
        audit = self.store.audit
        return [
            audit.record(
                f"load_{table.name}", year, parent_id, partial(load_stage, table)
            )
            for table in tables
        ]

    def load_year(self, year: int) -> Run:
        """Run all six stages under one parent run that records their total row count. Stops at the first failure."""
        stage_runs = []

        def run_stages(run_id: str) -> int:
            stage_runs.extend(self.load_stages(FEATURE_TABLES, year, run_id))
            return sum(run.records for run in stage_runs)

        parent_run = self.store.audit.record(runs.FULL_LOAD, year, None, run_stages)
        return Run(parent_run.id, parent_run.records, tuple(stage_runs))

    def backfill(self, years: Iterable[int]) -> list[Run]:
        """Load ``years`` in ascending order, since each year's first LSR term depends on the previous year."""
        return [self.load_year(year) for year in sorted(years)]

    def unfinished_years(self) -> list[int]:
        """Return the years with a missing, incomplete or stale stage, based only on the audit log."""
        restart_points = runs.find_restart_points(
            lineage.get_stage_runs(self.store.audit.runs())
        ).filter("restart_stage IS NOT NULL")
        return sorted(row.year_processed for row in restart_points.collect())

    def resume(self) -> list[Run]:
        """Reload every unfinished year with its recorded settings. Failed attempts remain in the audit log."""
        return [
            self.continuing(year).load_year(year) for year in self.unfinished_years()
        ]

    def attempts(self) -> DataFrame:
        """Return the runs of every full load attempt, with counts of rows written and rows still stored."""
        run_ids = union_all(
            self.store.table(table).read().select(RUN_ID_COLUMN)
            for table in FEATURE_TABLES
        )
        return runs.summarize_load_attempts(
            self.store.audit.runs(), run_ids.toDF("process_uuid")
        )

    def merge_spreads(self, year: int, since: datetime) -> Run:
        """Upsert only the spread rows that depend on a bar received at or after ``since``."""
        window = self.continuing(year).settings.window

        def upsert_spreads(run_id: str) -> int:
            series = FeatureStages(self, year).series(
                is_new=F.col("received_at") >= since
            )
            updates = spreads.compute_incremental_spreads(
                self.stored(PAIRS_UNIVERSE, year), series, year, window
            )
            return self.store.table(SPREADS).upsert(add_run_id(updates, run_id), year)

        return self.store.audit.record(lineage.SPREAD_MERGE, year, None, upsert_spreads)

    def stored(self, table: TableSpec, *years: int) -> DataFrame:
        """Read the stored rows of ``table`` for ``years``, without the run ID column."""
        return self.store.table(table).read(years).drop(RUN_ID_COLUMN)
