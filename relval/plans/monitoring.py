"""Monitoring reports on source data quality and the load audit log."""

from pyspark.sql import DataFrame, SparkSession

from relval.operators import classification, quality, runs
from relval.sources.market import Market


def source_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report duplicates, superseded versions, unknown tickers and invalid values by source and year."""
    market = Market.from_folder(spark, source_dir)
    return quality.build_source_quality_report(
        market.raw("daily_prices"),
        market.raw("daily_snapshot"),
        market.raw("stock_returns"),
        market.tickers(),
    )


def price_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find trading days missing within each ticker's price history, which are silently omitted from its spreads."""
    return quality.find_price_gaps(
        Market.from_folder(spark, source_dir).raw("daily_prices")
    )


def stale_price_runs(
    spark: SparkSession, source_dir: str, min_bars: int = quality.MIN_STALE_BARS
) -> DataFrame:
    """Find runs of unchanged prices, which understate pair distance and volatility."""
    return quality.find_stale_price_runs(
        Market.from_folder(spark, source_dir).prices(), min_bars
    )


def price_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize the number and magnitude of revisions to each bar after it was first received."""
    return quality.summarize_price_revisions(
        Market.from_folder(spark, source_dir).raw("daily_prices")
    )


def returns_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find dates where returns (used by the graph) are inconsistent with prices (used by the screen)."""
    market = Market.from_folder(spark, source_dir)
    return quality.reconcile_returns(market.prices(), market.returns())


def adjustment_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect splits and dividends implied by the adjusted closes, to audit the prices used for spreads."""
    return quality.detect_adjustment_events(
        Market.from_folder(spark, source_dir).prices()
    )


def classification_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find tickers whose classification differs between the ticker master and the sector table."""
    market = Market.from_folder(spark, source_dir)
    return classification.find_classification_mismatches(
        market.tickers(), market.sectors()
    )


def run_audit_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each past load's recorded total with the row counts of its stages."""
    return runs.build_run_audit_rollup(
        Market.from_folder(spark, source_dir).raw("load_history")
    )


def years_to_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each loaded year's restart stage and the bars that arrived after its spreads were loaded."""
    market = Market.from_folder(spark, source_dir)
    return runs.find_years_to_reload(
        market.raw("load_history"), market.raw("daily_prices")
    )


def stage_count_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect reloads whose row count differs sharply from the previous load of the same stage and year."""
    return runs.detect_stage_count_drift(
        Market.from_folder(spark, source_dir).raw("load_history")
    )
