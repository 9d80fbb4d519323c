"""Table specifications: schema, primary key and physical file layout."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# An empty file from which any Parquet reader can infer the table's schema.
SCHEMA_FILE = "schema.parquet"
# The partition column: a year such as 2021, a month such as 202103, or 0 in a table without dates.
PERIOD_COLUMN = "period"
UNDATED_PERIOD = 0
# Default compression codec, used unless the session configures one.
COMPRESSION_CODEC = "zstd"


class MissingTableError(LookupError):
    """The table has not been created."""

    def __init__(self, name: str, path: str):
        super().__init__(f"There is no table {name} at {path}; create it first.")


def to_month_period(day: date) -> int:
    return 100 * day.year + day.month


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and primary key.

    ``year`` is the SQL expression for a row's partition year; setting ``month`` makes the partitions monthly.
    ``sorted_by`` is the sort order within files, which enables data skipping for filters on those columns.
    ``bucketed_by`` lists optional bucket columns, which can be grouped on without a shuffle. Setting
    ``newest_by`` makes the table a journal, deduplicated to the row with that column's highest value per key.
    """

    name: str
    columns: str
    key: tuple[str, ...]
    year: str | None = None
    month: str | None = None
    sorted_by: tuple[str, ...] = ()
    bucketed_by: tuple[str, ...] = ()
    newest_by: str | None = None

    @property
    def period(self) -> str:
        """The SQL expression for a row's partition value."""
        return (
            f"100 * {self.year} + {self.month}"
            if self.month
            else f"int({self.year or UNDATED_PERIOD})"
        )

    def periods_of(self, years: Iterable[int]) -> set[int]:
        return (
            {100 * year + month for year in years for month in range(1, 13)}
            if self.month
            else set(years)
        )

    def years_of(self, periods: Iterable[int]) -> list[int]:
        return sorted({period // 100 if self.month else period for period in periods})

    def checked(self, rows: DataFrame, year: int | None = None) -> DataFrame:
        """Cast ``rows`` to the table's schema, failing on a null key or a row outside ``year``."""
        schema = StructType.fromDDL(self.columns)
        exprs = {
            field.name: f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
            for field in schema
        }
        for name in self.key:
            exprs[name] = (
                f"coalesce({exprs[name]}, raise_error('Null key {name} in a row for {self.name}'))"
            )
        if self.year and year is not None:
            wrong_year_error = (
                f"raise_error('A row for {self.name} is not of the year {year}')"
            )
            exprs[self.key[0]] = (
                f"if({self.year} != {year}, {wrong_year_error}, {exprs[self.key[0]]})"
            )
        return rows.selectExpr(*(f"{expr} AS `{name}`" for name, expr in exprs.items()))


def counting_writer(rows: DataFrame) -> tuple[DataFrameWriter, Observation]:
    """Return a Parquet writer and an observation whose ``rows`` metric holds the row count after the write."""
    observation = Observation()
    # Double columns have high cardinality, so dictionary encoding is wasted effort.
    encoding_options = {
        f"parquet.enable.dictionary#{name}": "false"
        for name, dtype in rows.dtypes
        if dtype == "double"
    }
    codec = (
        rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", None)
        or COMPRESSION_CODEC
    )
    writer = rows.observe(observation, F.expr("count(1) AS rows")).write.format(
        "parquet"
    )
    return writer.options(compression=codec, **encoding_options), observation
