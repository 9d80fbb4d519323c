"""Order the rows of each conversation and flag blank, duplicate and truncated turns.

Short conversations are shuffled once and checked with window functions. Long ones are numbered in balanced
range partitions, and their duplicates are found by aggregation. This avoids skew: no single task receives
an entire long conversation or all duplicates of one of its rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relval.execution import MAX_TASKS, materialize_with_metrics, scratch_table
from relval.llm.frames import text_or_empty
from relval.operators.ordering import with_position

FAULTS = ("blank", "duplicate", "truncated")
WHITE_SPACE = " \t\n\v\f\r"
# Spark sorts null turns first.
SORT_COLUMNS = ("turn", "role", "text")
# Conversations with more rows than this are split across multiple tasks.
SECTION_ROWS = 10_000


def with_conversation_key(df: DataFrame) -> DataFrame:
    """Add ``conversation``, a null-safe join key for ``conv_id``."""
    return df.withColumn("conversation", F.struct("conv_id"))


def _classify_fault(is_duplicate: Column) -> Column:
    last_char = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    is_truncated = ~last_char.isin(".", "!", "?")
    return (
        F.when(last_char == "", "blank")
        .when(is_duplicate, "duplicate")
        .when(is_truncated, "truncated")
    )


def _flag_short_conversations(df: DataFrame) -> DataFrame:
    position = (
        F.row_number()
        .over(Window.partitionBy("conv_id").orderBy(*SORT_COLUMNS))
        .cast("long")
    )
    is_duplicate = (
        F.row_number().over(
            Window.partitionBy("conv_id", "role", "text").orderBy("place")
        )
        > 1
    )
    return df.withColumn("place", position).withColumn(
        "fault", _classify_fault(is_duplicate)
    )


def _flag_long_conversations(df: DataFrame) -> DataFrame:
    # The order of identical rows doesn't matter, but splitting them across ranges requires a unique tiebreaker.
    with_row_ids = scratch_table(
        df.withColumn("serial", F.monotonically_increasing_id())
    )
    numbered = with_position(
        with_row_ids, [*SORT_COLUMNS, "serial"], ["conversation"]
    ).withColumnRenamed("position", "place")
    first_seen = numbered.groupBy("conversation", "role", F.sha2("text", 256)).agg(
        F.min("place").alias("place")
    )
    return (
        numbered.join(
            first_seen.selectExpr("conversation", "place", "true AS is_first"),
            ["conversation", "place"],
            "left",
        )
        .withColumn("fault", _classify_fault(F.isnull("is_first")))
        .selectExpr(
            "conv_id", *SORT_COLUMNS, "place", "fault", "place = group_size AS is_last"
        )
    )


def find_faults_by_length(
    turns: DataFrame, section_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the ``find_faults`` rows separately for short conversations and long ones (None if there are none).

    Rows of long conversations also have ``is_last``. When there are enough long conversations to saturate
    ``MAX_TASKS`` without splitting, only those larger than one task's share of their rows are treated as long.
    """
    if section_rows < 1:
        raise ValueError("A section needs at least one row")
    role = text_or_empty("role").alias("role")
    text = text_or_empty("text").alias("text")
    df = turns.select("conv_id", F.col("turn").cast("long"), role, text)
    sizes = materialize_with_metrics(
        df.groupBy("conv_id").count().filter(F.col("count") > section_rows),
        total=F.sum("count"),
    )
    if not sizes.rows:
        return _flag_short_conversations(df), None
    # Fewer than MAX_TASKS conversations can exceed one task's share, which bounds this broadcast and that of the ranges.
    long_keys = with_conversation_key(
        sizes.frame.filter(F.col("count") > sizes.metrics["total"] / MAX_TASKS)
    ).select("conversation")
    short_df, long_df = (
        with_conversation_key(df).join(F.broadcast(long_keys), "conversation", how)
        for how in ("anti", "semi")
    )
    return _flag_short_conversations(short_df.drop("conversation")), scratch_table(
        _flag_long_conversations(long_df)
    )


def find_faults(turns: DataFrame, section_rows: int = SECTION_ROWS) -> DataFrame:
    """Return each row's ``conv_id``, ``turn``, ``role``, ``text``, ``place`` (position in its conversation) and ``fault``.

    Positions are ordered by turn (nulls first), then role, then text. The fault is the first match among
    'blank', 'duplicate' (same role and text at an earlier position) and 'truncated' (no trailing period,
    question mark or exclamation mark), or null. A null role or text is treated as empty, and rows with a
    null ``conv_id`` form one conversation. Other columns are ignored, and empty input gives empty output.
    """
    short_df, long_df = find_faults_by_length(turns, section_rows)
    return (
        short_df if long_df is None else short_df.unionByName(long_df.drop("is_last"))
    )
