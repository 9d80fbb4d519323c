"""The pair screening pipeline from raw prices to scores, for reports that run without a store."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from relval.execution import MaterializedFrame, materialize
from relval.operators import features, scoring, spreads, universe
from relval.plans.settings import DEFAULT_SCREEN_SETTINGS, ScreenSettings
from relval.sources.market import Market


class Screen:
    """Memoized stage outputs, equivalent to loading ``years`` in order into an empty store."""

    def __init__(
        self,
        market: Market,
        years: Sequence[int],
        settings: ScreenSettings = DEFAULT_SCREEN_SETTINGS,
    ):
        self.market = market
        self.years = list(years)
        self.settings = settings

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        source_dir: str,
        first_year: int,
        last_year: int | None = None,
        settings: ScreenSettings = DEFAULT_SCREEN_SETTINGS,
    ) -> "Screen":
        return cls(
            Market.from_folder(spark, source_dir),
            range(first_year, (last_year or first_year) + 1),
            settings,
        )

    @cached_property
    def liquid(self) -> DataFrame:
        return universe.liquid_universe(
            self.market.prices(),
            self.market.snapshot(),
            self.years,
            self.settings.floors,
        )

    @cached_property
    def members(self) -> MaterializedFrame:
        return universe.get_pairable_members(self.liquid, self.market.tickers())

    @cached_property
    def pairs(self) -> DataFrame:
        return universe.build_member_pairs(self.members)

    @cached_property
    def industry_pairs(self) -> DataFrame:
        return universe.industry_pairs(self.members)

    @cached_property
    def series(self) -> MaterializedFrame:
        return spreads.build_price_series(
            self.market.prices(), self.members, self.years
        )

    @cached_property
    def days(self) -> DataFrame:
        return spreads.build_pair_days(self.pairs, self.series)

    @cached_property
    def log_closes(self) -> DataFrame:
        return spreads.without_lead_in(self.days)

    @cached_property
    def spreads(self) -> DataFrame:
        return spreads.compute_rolling_spreads(
            self.days, self.years, self.settings.window
        )

    @cached_property
    def monthly_once(self) -> DataFrame:
        """Single-use variant of ``monthly`` that skips the checkpoint and stays hash-partitioned by pair."""
        pair_days_df = spreads.build_pair_days(self.pairs, self.series, packed=True)
        return features.monthly_features(
            spreads.compute_rolling_spreads(
                pair_days_df, self.years, self.settings.window
            )
        )

    @cached_property
    def monthly(self) -> DataFrame:
        return materialize(self.monthly_once)

    @cached_property
    def scores(self) -> DataFrame:
        return scoring.yearly_scores(
            self.monthly_once, self.monthly_once, self.pairs, self.settings.buckets
        )
