"""Liquidity screening and construction of the pairs universe."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relval.execution import (
    MaterializedFrame,
    broadcast_if_small,
    materialize_with_metrics,
)
from relval.functions.dates import in_years, truncate_to_month, year_of
from relval.functions.pairs import PAIR, pair_flags
from relval.functions.values import finite_or_null
from relval.operators.tiles import generate_tiled_pairs

MEMBER_KEY = ("universeyear", "ticker")
NO_SECTOR = "(none)"
QUANTILE_ACCURACY = 1000


@dataclass(frozen=True)
class LiquidityThresholds:
    """Thresholds a liquid ticker must exceed: market cap in millions, mean traded price and mean daily volume."""

    marketcap: float = 1000
    price: float = 5
    volume: float = 300_000

    def large(self) -> Column:
        return F.col("marketcap") > self.marketcap

    def dear(self) -> Column:
        return F.col("avg_price") > self.price

    def traded(self) -> Column:
        return F.col("avg_volume") > self.volume


DEFAULT_THRESHOLDS = LiquidityThresholds()


def start_of_year(snapshot: DataFrame) -> DataFrame:
    """Return the first trading date of each year across all tickers."""
    return (
        snapshot.groupBy(year_of("date").alias("year"))
        .agg(F.min("date").alias("start_of_year"))
        .orderBy("year")
    )


def get_opening_marketcaps(snapshot: DataFrame) -> DataFrame:
    """Return each ticker's market cap on the first trading date of each year, keeping only finite values."""
    first_trading_dates = F.broadcast(
        start_of_year(snapshot).select(F.col("start_of_year").alias("date"))
    )
    return (
        snapshot.join(first_trading_dates, "date", "left_semi")
        .filter(finite_or_null("marketcap").isNotNull())
        .select(year_of("date").alias("universeyear"), "ticker", "marketcap")
        .distinct()
    )


def compute_yearly_averages(prices: DataFrame) -> DataFrame:
    """Compute the mean traded price and volume per ticker and year."""
    return prices.groupBy(year_of("date").alias("universeyear"), "ticker").agg(
        F.avg("unadjusted_close").alias("avg_price"),
        F.avg("volume").alias("avg_volume"),
    )


def liquid_universe(
    prices: DataFrame,
    snapshot: DataFrame,
    years: Sequence[int] | None = None,
    floors: LiquidityThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the tickers that exceed all three liquidity thresholds in each of ``years`` (default: all years).

    The averages cover the same year they select for, so the screen has look-ahead bias;
    ``build_point_in_time_universe`` does not. The market cap filter is applied first because it drops
    most bars before the shuffle.
    """
    marketcap_filter = floors.large()
    if years is not None:
        prices = prices.filter(in_years("date", years))
        snapshot = snapshot.filter(in_years("date", years))
        marketcap_filter &= F.col("universeyear").isin(*years)
    marketcaps = broadcast_if_small(
        get_opening_marketcaps(snapshot).filter(marketcap_filter)
    )
    averages = compute_yearly_averages(
        prices.join(marketcaps.select("ticker"), "ticker", "left_semi")
    )
    return (
        averages.filter(floors.dear() & floors.traded())
        .join(marketcaps, list(MEMBER_KEY))
        .select(*MEMBER_KEY, "marketcap", "avg_price", "avg_volume")
    )


def get_pairable_members(
    liquid_universe: DataFrame, tickers: DataFrame
) -> MaterializedFrame:
    """Return the liquid tickers present in the ticker master, with the columns needed for the pair flags."""
    return materialize_with_metrics(
        liquid_universe.join(tickers, "ticker").select(
            *MEMBER_KEY, "sector", "industry", "isdelisted"
        )
    )


def build_member_pairs(members: MaterializedFrame) -> DataFrame:
    """Build each year's pairs and their flags from the output of ``get_pairable_members``."""
    return generate_tiled_pairs(members, ["universeyear"]).select(
        "universeyear", *PAIR, *pair_flags()
    )


def industry_pairs(members: MaterializedFrame) -> DataFrame:
    """Return the same-industry subset of ``build_member_pairs`` without generating cross-industry pairs."""
    return generate_tiled_pairs(members, ["universeyear", "industry"]).select(
        "universeyear", *PAIR
    )


def pairs_universe(liquid_universe: DataFrame, tickers: DataFrame) -> DataFrame:
    """Build each year's pairs of liquid tickers. The flags are informational and do not filter pairs."""
    return build_member_pairs(get_pairable_members(liquid_universe, tickers))


def get_paired_members(pairs: DataFrame) -> MaterializedFrame:
    """Return the distinct tickers in each year's pairs."""
    return materialize_with_metrics(
        pairs.select(
            "universeyear", F.explode(F.array(*PAIR)).alias("ticker")
        ).distinct()
    )


def compute_liquidity_funnel(
    prices: DataFrame,
    snapshot: DataFrame,
    floors: LiquidityThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Count each year's priced tickers by the first liquidity check they fail, along with those that pass all checks."""
    checks = {
        "no_marketcap": F.col("marketcap").isNotNull(),
        "too_small": floors.large(),
        "too_cheap": floors.dear(),
        "too_thin": floors.traded(),
    }
    outcome = F.coalesce(
        *(
            F.when(~condition.eqNullSafe(True), name)
            for name, condition in checks.items()
        ),
        F.lit("liquid"),
    )
    return (
        compute_yearly_averages(prices)
        .join(get_opening_marketcaps(snapshot), list(MEMBER_KEY), "left")
        .select(F.col("universeyear").alias("year"), outcome.alias("outcome"))
        .groupBy("year")
        .agg(
            F.count("*").alias("priced"),
            *(
                F.count_if(F.col("outcome") == name).alias(name)
                for name in [*checks, "liquid"]
            ),
        )
    )


def compute_universe_turnover(
    liquid_universe: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Classify tickers as entered, stayed or left for each year where it and the previous year both have snapshots."""
    comparable_years = (
        start_of_year(snapshot)
        .selectExpr("explode(array(year, year + 1)) AS universeyear")
        .groupBy("universeyear")
        .count()
        .filter("count = 2")
    )
    status = (
        F.when(F.isnull("previous_marketcap"), "entered")
        .when(F.isnull("marketcap"), "left")
        .otherwise("stayed")
    )
    return (
        liquid_universe.withColumn("years_ago", F.explode(F.lit([0, 1])))
        .groupBy(
            (F.col("universeyear") + F.col("years_ago")).alias("universeyear"), "ticker"
        )
        .agg(
            F.expr("max(marketcap) FILTER (WHERE years_ago = 0) AS marketcap"),
            F.expr("max(marketcap) FILTER (WHERE years_ago = 1) AS previous_marketcap"),
        )
        .join(F.broadcast(comparable_years), "universeyear", "left_semi")
        .select(*MEMBER_KEY, status.alias("status"), "marketcap", "previous_marketcap")
    )


def build_point_in_time_universe(
    prices: DataFrame,
    snapshot: DataFrame,
    floors: LiquidityThresholds = DEFAULT_THRESHOLDS,
    lookback_months: int = 12,
) -> DataFrame:
    """Return the liquid tickers at the start of each month, using only the preceding ``lookback_months``."""
    marketcaps = broadcast_if_small(
        snapshot.filter(finite_or_null("marketcap").isNotNull())
        .groupBy(truncate_to_month("date").alias("month"), "ticker")
        .agg(F.max_by("marketcap", "date").alias("marketcap"))
        .filter(floors.large())
        .select(F.add_months("month", 1).alias("startofmonth"), "ticker", "marketcap")
    )
    avg_cols = {"avg_price": "unadjusted_close", "avg_volume": "volume"}
    monthly_totals = (
        prices.join(marketcaps.select("ticker").distinct(), "ticker", "left_semi")
        .groupBy("ticker", truncate_to_month("date").alias("month"))
        .agg(
            *(
                F.expr(f"struct(sum({name}) AS total, count({name}) AS bars) AS {name}")
                for name in avg_cols.values()
            )
        )
    )
    return (
        monthly_totals.withColumn(
            "months_later", F.expr(f"explode(sequence(1, {lookback_months}))")
        )
        .groupBy(F.add_months("month", "months_later").alias("startofmonth"), "ticker")
        .agg(
            *(
                F.expr(f"try_divide(sum({name}.total), sum({name}.bars)) AS {alias}")
                for alias, name in avg_cols.items()
            )
        )
        .filter(floors.dear() & floors.traded())
        .join(marketcaps, ["startofmonth", "ticker"])
        .select("startofmonth", "ticker", "marketcap", *avg_cols)
    )


def build_market_profile(prices: DataFrame, tickers: DataFrame) -> DataFrame:
    """Profile traded bars by sector and month to help calibrate the liquidity thresholds.

    Distinct ticker counts and the price and volume percentiles are approximate.
    """
    return (
        prices.filter("unadjusted_close > 0 AND volume > 0")
        .join(broadcast_if_small(tickers.select("ticker", "sector")), "ticker", "left")
        .groupBy(
            F.coalesce("sector", F.lit(NO_SECTOR)).alias("sector"),
            truncate_to_month("date").alias("startofmonth"),
        )
        .agg(
            F.count("*").alias("bars"),
            F.hll_sketch_estimate(F.hll_sketch_agg("ticker", 14)).alias("ticker_count"),
            F.percentile_approx("unadjusted_close", 0.5, QUANTILE_ACCURACY).alias(
                "price_p50"
            ),
            F.percentile_approx("volume", [0.5, 0.9], QUANTILE_ACCURACY).alias(
                "volumes"
            ),
        )
        .selectExpr(
            "* EXCEPT (volumes)", "volumes[0] AS volume_p50", "volumes[1] AS volume_p90"
        )
    )
