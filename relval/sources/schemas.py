"""The declared schemas of the source tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BAR_VALUE_COLUMNS = ("open", "high", "low", "close", "unadjusted_close", "volume")

BAR_SCHEMA = "ticker string, date date, " + ", ".join(
    f"{name} double" for name in BAR_VALUE_COLUMNS
)
TICKER_RECORD_SCHEMA = "name string, category string, isdelisted boolean, sector string, industry string, currency string, location string"
RUN_ENTRY_SCHEMA = (
    "process_uuid string, run_timestamp timestamp, parent_process_uuid string, process_name string,"
    " year_processed bigint, records_processed bigint"
)

SOURCE_SCHEMAS = {
    "daily_prices": f"{BAR_SCHEMA}, received_at timestamp",
    "daily_snapshot": "ticker string, date date, marketcap double, pb double, pe double, ps double",
    "stock_returns": "ticker string, date date, daily_returns double",
    "tickers": f"ticker string, source_table string, {TICKER_RECORD_SCHEMA}",
    "sectors": "ticker string, sector string, industry string",
    "ticker_changes": f"change_id bigint, changed_at timestamp, op string, ticker string, {TICKER_RECORD_SCHEMA}",
    "price_file_lines": "line_id bigint, file_name string, delivered_at timestamp, raw_line string",
    "load_history": RUN_ENTRY_SCHEMA,
    "watched_pairs": "stock1 string, stock2 string, date date, close1 double, close2 double",
}


class MissingColumnError(ValueError):
    """A source is missing a column from its declared schema."""


def require_columns(source: str, df: DataFrame) -> StructType:
    """Validate that ``df`` has every column declared for ``source``, and return the declared schema.

    Without this check, Spark would read a missing column as nulls and the load would silently produce no rows.
    """
    schema = StructType.fromDDL(SOURCE_SCHEMAS[source])
    actual_columns = {name.lower() for name in df.columns}
    missing_columns = [name for name in schema.names if name not in actual_columns]
    if missing_columns:
        raise MissingColumnError(
            f"Source {source} lacks the column(s): {', '.join(missing_columns)}"
        )
    return schema


def conform_to_schema(source: str, df: DataFrame) -> DataFrame:
    """Select the columns declared for ``source`` and cast them to their declared types."""
    return df.select(
        *(
            F.col(field.name).cast(field.dataType).alias(field.name)
            for field in require_columns(source, df)
        )
    )
