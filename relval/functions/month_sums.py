"""Monthly aggregation of the spread rows in one partition. The input does not need to be sorted."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from relval.functions.pairs import PAIR

VALUES = ("close1", "close2", "ratiospread", "zscore")
DAY_COLUMNS = (*PAIR, "date", *VALUES)
MONTH_SCHEMA = (
    "startofmonth date, stock1 string, stock2 string, bars bigint, lsr double, ed double,"
    " first_ratio double, opens_year boolean"
)
# Approximate number of rows aggregated per chunk, sized to fit in the CPU cache.
ROWS_PER_STEP = 32_768


def _change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    return np.concatenate([[True], values[1:] != values[:-1]])


def _run_length_encode_pairs(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return the legs and ``size`` of each run of consecutive rows with the same pair."""
    pair_changed = pc.or_(
        *(pc.not_equal(batch[leg][1:], batch[leg][:-1]) for leg in PAIR)
    )
    run_starts = np.flatnonzero(
        np.concatenate([[True], pair_changed.to_numpy(zero_copy_only=False)])
    )
    legs = (batch[leg].take(run_starts) for leg in PAIR)
    return pa.RecordBatch.from_arrays(
        [*legs, pa.array(np.diff(run_starts, append=len(batch)))], [*PAIR, "size"]
    )


def _collect_batches(
    batches: Iterator[pa.RecordBatch],
) -> tuple[list[pa.RecordBatch], list[np.ndarray]]:
    """Return each batch's run-length encoded pairs, and the concatenated date (epoch days) and ``VALUES`` columns."""
    runs = []
    columns = [[] for _ in ("date", *VALUES)]
    for batch in filter(len, batches):
        runs.append(_run_length_encode_pairs(batch))
        for chunks, values in zip(
            columns, [batch["date"].view(pa.int32()), *(batch[name] for name in VALUES)]
        ):
            chunks.append(values.to_numpy(zero_copy_only=False, writable=True))
    # Pop each column so that its chunks are freed as soon as they are concatenated.
    return runs, [np.concatenate(columns.pop(0)) for _ in range(len(columns)) if runs]


def _aggregate_chunk_by_month(
    pair_ids: np.ndarray, months: np.ndarray, values: list[np.ndarray]
) -> tuple[np.ndarray, list[pa.Array]]:
    """Return each month's start offset and aggregates for complete pairs sorted by date. NaN represents null."""
    close1, close2, ratio, zscore = values
    is_pair_start = _change_mask(pair_ids)
    month_offsets = np.flatnonzero(is_pair_start | _change_mask(months))
    bar_counts = np.diff(month_offsets, append=len(pair_ids))

    def sum_by_month(terms: np.ndarray, is_valid: np.ndarray) -> pa.Array:
        sums = np.add.reduceat(np.where(is_valid, terms, 0.0), month_offsets)
        return pa.array(
            sums + 0.0, mask=~np.logical_or.reduceat(is_valid, month_offsets)
        )

    with np.errstate(all="ignore"):
        position = -np.roll(zscore, 1)
        is_positive = ratio > 0
        log_return = np.where(
            is_positive & np.roll(is_positive, 1),
            np.diff(np.log(ratio), prepend=0.0),
            0.0,
        )
        lsr = sum_by_month(position * log_return, ~is_pair_start & ~np.isnan(position))
        rebased1, rebased2 = (
            close / np.repeat(close[month_offsets], bar_counts)
            for close in (close1, close2)
        )
        ed = sum_by_month(
            np.square(rebased1 - rebased2), ~np.isnan(rebased1) & ~np.isnan(rebased2)
        )
    first_ratio = pa.array(
        np.where(is_pair_start[month_offsets], ratio[month_offsets], np.nan),
        from_pandas=True,
    )
    return month_offsets, [
        pa.array(bar_counts),
        lsr,
        ed,
        first_ratio,
        pa.array(is_pair_start[month_offsets]),
    ]


def sum_months(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate one year of ``DAY_COLUMNS`` into ``MONTH_SCHEMA``. The input must contain all rows of each of its pairs.

    A pair's first month has ``opens_year`` set, and has the ``first_ratio`` for the term that depends on the prior year.
    """
    runs, columns = _collect_batches(batches)
    if not runs:
        return
    (days, *values), (*legs, run_lengths) = (
        columns,
        pa.Table.from_batches(runs).combine_chunks().to_batches()[0].columns,
    )
    rank1, rank2 = (
        pc.rank(leg, tiebreaker="dense").to_numpy().astype(np.int64) for leg in legs
    )
    _, pair_to_run, run_to_pair = np.unique(
        rank1 * (len(run_lengths) + 1) + rank2, return_index=True, return_inverse=True
    )
    pair_ids = np.repeat(run_to_pair, run_lengths.to_numpy())
    first_day = days.min()
    day_to_month = (
        np.arange(first_day, days.max() + 1)
        .astype("M8[D]")
        .astype("M8[M]")
        .astype("M8[D]")
    )
    # Input files are already sorted, so a stable sort only has to merge the sorted runs.
    sort_indices = np.argsort(
        pair_ids * len(day_to_month) + (days - first_day), kind="stable"
    )
    pair_offsets = np.cumsum(bar_counts := np.bincount(pair_ids)) - bar_counts
    for chunk_indices in np.split(
        sort_indices, pair_offsets[_change_mask(pair_offsets // ROWS_PER_STEP)][1:]
    ):
        months = day_to_month[days[chunk_indices] - first_day]
        month_offsets, aggregates = _aggregate_chunk_by_month(
            pair_ids[chunk_indices],
            months,
            [column[chunk_indices] for column in values],
        )
        keys = [
            pa.array(months[month_offsets]),
            *(
                leg.take(pair_to_run[pair_ids[chunk_indices[month_offsets]]])
                for leg in legs
            ),
        ]
        yield pa.RecordBatch.from_arrays(
            [*keys, *aggregates],
            [column.split()[0] for column in MONTH_SCHEMA.split(",")],
        )
