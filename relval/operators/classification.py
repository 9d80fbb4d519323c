"""Change processing, version history and reconciliation for the ticker master and the sector table."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relval.execution import broadcast_if_small, materialize_with_metrics
from relval.functions.dates import truncate_to_month, month_start, utc_date
from relval.functions.pairs import PAIR, pair_flags
from relval.operators.latest import get_latest_by_key
from relval.operators.ordering import with_previous
from relval.operators.tiles import generate_tiled_pairs

CLASSIFICATION_COLUMNS = ("sector", "industry")
TRACKED_COLUMNS = (*CLASSIFICATION_COLUMNS, "isdelisted")


def is_delete() -> Column:
    return F.col("op") == "delete"


def filter_classified(sectors: DataFrame) -> DataFrame:
    """Return the tickers that have both a sector and an industry."""
    return sectors.select("ticker", *CLASSIFICATION_COLUMNS).dropna()


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each ticker, breaking timestamp ties by latest arrival."""
    return get_latest_by_key(changes, ["ticker"], "changed_at", "change_id")


def build_ticker_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history (``valid_from``, ``valid_to``) of each ticker's sector, industry and listing status."""
    states = get_latest_by_key(changes, ["ticker", "changed_at"], "change_id").select(
        "ticker",
        "changed_at",
        F.when(~is_delete(), F.struct(*TRACKED_COLUMNS)).alias("state"),
    )
    transitions = with_previous(states, ["changed_at"], ["ticker"], ["state"]).filter(
        "NOT state <=> previous.state"
    )
    # In descending time order, the previous row is the transition that closes the version.
    versions = with_previous(
        transitions.drop("previous"), [F.desc("changed_at")], ["ticker"], ["changed_at"]
    )
    return versions.filter("state IS NOT NULL").selectExpr(
        "ticker",
        "changed_at AS valid_from",
        "previous.changed_at AS valid_to",
        "state.*",
    )


def build_point_in_time_pairs(
    liquid_tickers: DataFrame, changes: DataFrame, year: int
) -> DataFrame:
    """Build the pairs of liquid tickers for each month of ``year``, with flags as of the start of the month."""
    next_year_start = F.lit(month_start(year + 1))
    effective_month = F.greatest(
        F.add_months(truncate_to_month(utc_date("changed_at")), 1),
        F.lit(month_start(year)),
    )
    relevant_changes = (
        changes.join(
            broadcast_if_small(liquid_tickers.select("ticker")), "ticker", "left_semi"
        )
        .withColumn("since", effective_month)
        .filter(F.col("since") < next_year_start)
    )
    valid_to = F.coalesce(
        F.lead("since").over(Window.partitionBy("ticker").orderBy("since")),
        next_year_start,
    )
    monthly_snapshots = (
        get_latest_by_key(
            relevant_changes, ["ticker", "since"], "changed_at", "change_id"
        )
        .withColumn("months", F.months_between(valid_to, "since").cast("int"))
        .filter(~is_delete())
        .withColumn("later", F.expr("explode(sequence(0, months - 1))"))
        .select(
            F.add_months("since", "later").alias("startofmonth"),
            "ticker",
            *TRACKED_COLUMNS,
        )
    )
    return generate_tiled_pairs(
        materialize_with_metrics(monthly_snapshots), ["startofmonth"]
    ).select("startofmonth", *PAIR, *pair_flags())


def find_classification_mismatches(master: DataFrame, sectors: DataFrame) -> DataFrame:
    """Find tickers that are missing from either table, or whose classification differs in value or only in spelling."""

    def classifications_match(normalize: Callable[[str], Column]) -> Column:
        same_sector, same_industry = (
            normalize(f"master_{name}").eqNullSafe(normalize(name))
            for name in CLASSIFICATION_COLUMNS
        )
        return same_sector & same_industry

    issue = (
        F.when(F.isnull("in_sectors"), "not_in_sectors")
        .when(F.isnull("in_master"), "not_in_master")
        .when(~classifications_match(lambda name: F.lower(F.trim(name))), "different")
        .when(~classifications_match(F.col), "spelling")
    )
    return (
        master.selectExpr(
            "ticker",
            "sector AS master_sector",
            "industry AS master_industry",
            "true AS in_master",
        )
        .join(sectors.withColumn("in_sectors", F.lit(True)), "ticker", "full")
        .select(
            "ticker",
            "master_sector",
            "master_industry",
            *CLASSIFICATION_COLUMNS,
            issue.alias("issue"),
        )
        .filter("issue IS NOT NULL")
    )
