"""The feature store: a directory of output tables and the audit log of the runs that wrote them."""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relval.execution import new_scratch_dir
from relval.functions.pairs import PAIR
from relval.sources.audit import AUDIT_TABLE, AuditLog, Run
from relval.sources.files import StorageFolder
from relval.sources.journal import Journal
from relval.sources.layout import TableSpec
from relval.sources.schemas import BAR_SCHEMA, SOURCE_SCHEMAS, TICKER_RECORD_SCHEMA
from relval.sources.table import Table, superseded

RUN_ID_COLUMN = "insert_process_uuid"
STREAMS_FOLDER = "streams"
PRICE_MERGE = "merge_prices"
MASTER_MERGE = "merge_tickers"

# The output tables of the yearly load and of the dependence graph.
LIQUID_UNIVERSE = TableSpec(
    "liquid_universe",
    f"universeyear bigint, ticker string, marketcap double, avg_price double, avg_volume double, {RUN_ID_COLUMN} string",
    key=("universeyear", "ticker"),
    year="universeyear",
    sorted_by=("ticker",),
)
PAIRS_UNIVERSE = TableSpec(
    "pairs_universe",
    "universeyear bigint, stock1 string, stock2 string, issamesector bigint, issameindustry bigint,"
    f" isdelisted bigint, {RUN_ID_COLUMN} string",
    key=("universeyear", *PAIR),
    year="universeyear",
    sorted_by=PAIR,
)
SPREADS = TableSpec(
    "spreads",
    "date date, stock1 string, stock2 string, close1 double, close2 double, ratiospread double,"
    f" spreadclose double, sma20 double, sd20 double, zscore double, {RUN_ID_COLUMN} string",
    key=("date", *PAIR),
    year="year(date)",
    month="month(date)",
    sorted_by=(*PAIR, "date"),
    bucketed_by=PAIR,
)
LSR_FEATURE = TableSpec(
    "lsr_feature",
    f"startofmonth date, stock1 string, stock2 string, lsr double, {RUN_ID_COLUMN} string",
    key=("startofmonth", *PAIR),
    year="year(startofmonth)",
    sorted_by=("startofmonth", *PAIR),
)
ED_FEATURE = TableSpec(
    "ed_feature",
    f"startofmonth date, stock1 string, stock2 string, ed double, {RUN_ID_COLUMN} string",
    key=("startofmonth", *PAIR),
    year="year(startofmonth)",
    sorted_by=("startofmonth", *PAIR),
)
YEARLY_SCORES = TableSpec(
    "yearly_scores",
    "year bigint, stock1 string, stock2 string, lsr_sum double, lsr_rank bigint, lsr_bucket string, ed_sum double,"
    f" ed_rank bigint, ed_bucket string, combo_score bigint, issameindustry bigint, {RUN_ID_COLUMN} string",
    key=("year", *PAIR),
    year="year",
    sorted_by=("issameindustry", "combo_score"),
)
LASSO_FEATURE = TableSpec(
    "lasso_feature",
    "stock1 string, stock2 string, islassoapproved boolean, universeyear bigint",
    key=("universeyear", *PAIR),
    year="universeyear",
)

FEATURE_TABLES = (
    LIQUID_UNIVERSE,
    PAIRS_UNIVERSE,
    SPREADS,
    LSR_FEATURE,
    ED_FEATURE,
    YEARLY_SCORES,
)
OUTPUT_TABLES = (*FEATURE_TABLES, LASSO_FEATURE)

# The ingestion jobs create these tables on first use.
PRICES = TableSpec(
    "prices",
    f"{SOURCE_SCHEMAS['daily_prices']}, {RUN_ID_COLUMN} string, stored_at timestamp, from_file boolean",
    key=("ticker", "date"),
    year="year(date)",
    newest_by="received_at",
)
# Lineage of each bar version: run ID, write time, and whether it came from a price file rather than the source tables.
PRICE_LINEAGE_COLUMNS = (RUN_ID_COLUMN, "stored_at", "from_file")
ACCEPTED_LINES = TableSpec(
    "accepted_price_lines",
    f"line_id bigint, file_name string, delivered_at timestamp, {BAR_SCHEMA}",
    key=("line_id",),
    year="year(date)",
    newest_by="delivered_at",
)
QUARANTINE = TableSpec(
    "price_quarantine",
    f"{SOURCE_SCHEMAS['price_file_lines']}, reject_reason string",
    ("line_id",),
    newest_by="delivered_at",
)
TICKER_MASTER = TableSpec(
    "ticker_master",
    f"ticker string, {TICKER_RECORD_SCHEMA}, changed_at timestamp",
    key=("ticker",),
)
TICKER_HISTORY = TableSpec(
    "ticker_history",
    "ticker string, valid_from timestamp, valid_to timestamp, sector string, industry string, isdelisted boolean",
    key=("ticker", "valid_from"),
)


def add_run_id(df: DataFrame, run_id: str) -> DataFrame:
    """Tag rows with the ID of the run that writes them."""
    return df.withColumn(RUN_ID_COLUMN, F.lit(run_id))


class Store:
    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open the store at ``root``, defaulting to a new store in the session's shared scratch directory."""
        self.spark = spark
        self.root = root or new_scratch_dir(spark, "store")
        self.audit = AuditLog(spark, f"{self.root}/{AUDIT_TABLE}")

    def table(self, layout: TableSpec) -> Table | Journal:
        return (Journal if layout.newest_by else Table)(
            self.spark, f"{self.root}/{layout.name}", layout
        )

    def create(self, reset: bool = False) -> "Store":
        """Create the output tables and audit log if they don't exist. ``reset`` also truncates them."""
        self.audit.create(reset)
        for layout in OUTPUT_TABLES:
            table = self.table(layout).create()
            if reset:
                table.clear()
        return self

    def add_bars(self, bars_df: DataFrame, from_file: bool = False) -> Run:
        """Upsert bar versions into the prices table in an audited run, adding lineage columns."""
        self.audit.create()

        def upsert_bars(run_id: str) -> int:
            lineage = dict(
                zip(
                    PRICE_LINEAGE_COLUMNS,
                    map(F.lit, (run_id, datetime.now(UTC), from_file)),
                )
            )
            return self.table(PRICES).create().upsert(bars_df.withColumns(lineage))

        return self.audit.record(PRICE_MERGE, None, None, upsert_bars)

    def prices(self, years: Iterable[int] | None = None) -> DataFrame:
        """Return the latest stored price bar for each ticker and date."""
        return self.table(PRICES).read(years).drop(*PRICE_LINEAGE_COLUMNS)

    def master(self) -> DataFrame | None:
        """Return the stored ticker master, or None if no change feed has been merged yet."""
        table = self.table(TICKER_MASTER)
        return table.read() if table.exists() and table.years() else None

    def publish(self, database: str | None = None) -> list[str]:
        """Register the output tables and audit log as SQL views, and return the view names.

        Each query reads the snapshot current at its start, so the views never need refreshing. They are
        temporary views unless a ``database`` is given, which exposes them to every session sharing the catalog.
        """
        view_queries = {
            layout.name: self.table(layout).statement() for layout in OUTPUT_TABLES
        }
        view_queries[AUDIT_TABLE] = self.audit.statement()
        if database:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
            view_queries = {
                f"{database}.{name}": query for name, query in view_queries.items()
            }
        for name, query in view_queries.items():
            self.spark.sql(
                f"CREATE OR REPLACE {'' if database else 'TEMPORARY '}VIEW {name} AS {query}"
            )
        return list(view_queries)

    def superseded(self, abandoned_after: timedelta = timedelta(days=1)) -> list[str]:
        """List the paths, across all tables, that a retention job may delete once no running query reads them.

        A write that is still uncommitted after ``abandoned_after`` is treated as failed.
        """
        root = StorageFolder(self.spark, self.root)
        marker_dirs = root.glob("*/finished") + root.glob(
            f"{STREAMS_FOLDER}/*/*/finished"
        )
        table_dirs = (
            StorageFolder(self.spark, f"{root.path}/{name.rpartition('/')[0]}")
            for name in marker_dirs
        )
        return [
            path
            for table_dir in table_dirs
            for path in superseded(table_dir, abandoned_after)
        ]
