"""Array expressions on daily records packed into one row per pair and year.

Exploding days into rows costs far more than the arithmetic on them, so jobs that only need monthly aggregates
keep the arrays packed. Spark evaluates a chain of these expressions in one pass. Internally, NaN represents null.
"""

from collections.abc import Callable
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Column of a packed DataFrame that holds a pair's daily records, as an array of structs sorted by date.
DAYS = "packed_days"
# Number of windows aggregated per chunk, sized to fit in the CPU cache.
WINDOWS_PER_CHUNK = 16_384
# Number of pairs processed per chunk. Bounds working memory regardless of Spark's batch size.
PAIRS_PER_CHUNK = 1024
_CLOSES_SCHEMA = "date date, close1 double, close2 double"


def _apply_in_chunks(function: Callable[..., pa.Array]) -> Callable[..., pa.Array]:
    """Wrap ``function`` to process each batch in chunks of ``PAIRS_PER_CHUNK`` rows."""

    @wraps(function)
    def wrapper(*columns: pa.Array) -> pa.Array:
        chunks = (
            slice(start, start + PAIRS_PER_CHUNK)
            for start in range(0, len(columns[0]) or 1, PAIRS_PER_CHUNK)
        )
        return pa.concat_arrays(
            [function(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    return wrapper


def _to_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _parent_indices(lists: pa.Array) -> np.ndarray:
    """Return the parent row index of each list element."""
    return np.repeat(np.arange(len(lists)), _to_numpy(lists.value_lengths()))


def _start_offsets(lists: pa.Array) -> np.ndarray:
    lengths = _to_numpy(lists.value_lengths())
    return np.cumsum(lengths) - lengths


def _unpack(days: pa.Array) -> list[np.ndarray]:
    return [_parent_indices(days), *map(_to_numpy, days.flatten().flatten())]


def _pack(rows: int, row_ids: np.ndarray, **fields: np.ndarray) -> pa.Array:
    values = pa.StructArray.from_arrays(
        [pa.array(field, from_pandas=True) for field in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(row_ids, np.arange(rows + 1)).astype(np.int32), values
    )


def align_leg_prices(
    year: str, dates1: str, closes1: str, dates2: str, closes2: str
) -> Column:
    """Inner-join two legs' price series on date, returning both closes and ``in_year`` (false before ``year``)."""

    def align_prices(
        years: pa.Array,
        dates1: pa.Array,
        closes1: pa.Array,
        dates2: pa.Array,
        closes2: pa.Array,
    ) -> pa.Array:
        row_ids, days1, days2 = _parent_indices(dates1), *(
            _to_numpy(d.flatten().view(pa.int32())) for d in (dates1, dates2)
        )
        first_day1 = days1[_start_offsets(dates1)]
        first_day2 = days2[_start_offsets(dates2)]
        offsets1 = _start_offsets(closes1) - first_day1
        offsets2 = _start_offsets(closes2) - first_day2
        values1 = _to_numpy(closes1.flatten())
        values2 = _to_numpy(closes2.flatten())
        has_bar2 = np.zeros(len(values2), bool)
        has_bar2[offsets2[_parent_indices(dates2)] + days2] = True
        in_range = (days1 >= first_day2[row_ids]) & (
            days1 < (first_day2 + _to_numpy(closes2.value_lengths()))[row_ids]
        )
        is_matched = in_range & has_bar2.take(offsets2[row_ids] + days1, mode="clip")
        row_ids = row_ids[is_matched]
        days = days1[is_matched]
        dates = days.astype("M8[D]")
        year_starts = (_to_numpy(years) - 1970).astype("M8[Y]").astype("M8[D]")
        close1 = values1[offsets1[row_ids] + days]
        close2 = values2[offsets2[row_ids] + days]
        return _pack(
            len(years),
            row_ids,
            date=dates,
            close1=close1,
            close2=close2,
            in_year=dates >= year_starts[row_ids],
        )

    align_udf = F.arrow_udf(
        _apply_in_chunks(align_prices),
        f"array<struct<{_CLOSES_SCHEMA}, in_year boolean>>",
    )
    return align_udf(year, dates1, closes1, dates2, closes2)


def _rolling_mean_std(
    values: np.ndarray, row_ids: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the rolling mean and sample standard deviation per row ID, in two passes to avoid catastrophic cancellation."""
    window = min(window, np.bincount(row_ids, minlength=1).max() + 1)
    # Left-pad each row's values with NaN so that windows never cross row boundaries.
    indices = np.arange(len(values)) + row_ids * (window - 1)
    num_windows = indices.max(initial=-1) + 1
    padded = np.full(num_windows + window - 1, np.nan)
    mean = np.empty(num_windows)
    variance = np.empty(num_windows)
    padded[indices + window - 1] = values
    for start in range(0, num_windows, WINDOWS_PER_CHUNK):
        stop = min(start + WINDOWS_PER_CHUNK, num_windows)
        is_missing = np.isnan(chunk := padded[start : stop + window - 1])
        filled, weights = np.where(is_missing, 0.0, chunk), 1.0 - is_missing
        lags = [slice(lag, lag + stop - start) for lag in range(window)]
        valid_counts = sum(weights[lag] for lag in lags)
        mean[start:stop] = window_mean = sum(filled[lag] for lag in lags) / valid_counts
        variance[start:stop] = sum(
            np.square(filled[lag] - window_mean) * weights[lag] for lag in lags
        ) / (valid_counts - 1)
    return mean[indices], np.sqrt(variance[indices])


def add_rolling_zscores(days: str, window: int, min_std: float) -> Column:
    """Add the log spread's rolling ``zscore`` to the output of ``align_leg_prices``, keeping only ``in_year`` days."""

    def compute_zscores(days: pa.Array) -> pa.Array:
        row_ids, dates, close1, close2, in_year = _unpack(days)
        with np.errstate(all="ignore"):
            spread = np.log(close1) - np.log(close2)
            mean, std = _rolling_mean_std(spread, row_ids, window)
            zscore = np.where(std >= min_std, (spread - mean) / std, np.nan)
        fields = {"date": dates, "close1": close1, "close2": close2, "zscore": zscore}
        return _pack(
            len(days),
            row_ids[in_year],
            **{name: values[in_year] for name, values in fields.items()},
        )

    return F.arrow_udf(
        _apply_in_chunks(compute_zscores),
        f"array<struct<{_CLOSES_SCHEMA}, zscore double>>",
    )(days)


def _dates_to_months(dates: np.ndarray) -> np.ndarray:
    """Map dates to months. Dates repeat across pairs, so a lookup table converts each calendar day only once."""
    if not len(days := dates.view(np.int64)):
        return dates.astype("M8[M]")
    return (
        np.arange(first_day := days.min(), days.max() + 1)
        .astype("M8[D]")
        .astype("M8[M]")[days - first_day]
    )


def aggregate_by_month(days: str) -> Column:
    """Aggregate a year of ``add_rolling_zscores`` output into its last day, ``first_ratio``, and monthly bars, LSR and ED.

    The first month's ``lsr`` excludes the first term, which depends on the prior year.
    """

    def compute_aggregates(days: pa.Array) -> pa.Array:
        row_ids, dates, close1, close2, zscore = _unpack(days)
        months = _dates_to_months(dates)
        is_first_day = np.diff(row_ids, prepend=-1) > 0
        month_offsets = np.flatnonzero(is_first_day | (months != np.roll(months, 1)))
        bar_counts = np.diff(month_offsets, append=len(dates))

        def sum_by_month(terms: np.ndarray) -> np.ndarray:
            is_valid = ~np.isnan(terms)
            sums = np.add.reduceat(np.where(is_valid, terms, 0.0), month_offsets)
            return np.where(
                np.logical_or.reduceat(is_valid, month_offsets), sums, np.nan
            )

        with np.errstate(all="ignore"):
            ratio = close1 / close2
            log_return = np.diff(np.log(ratio), prepend=np.nan)
            lsr = sum_by_month(
                np.where(is_first_day, np.nan, -np.roll(zscore, 1))
                * np.where(np.isnan(log_return), 0.0, log_return)
            )
            ed = sum_by_month(
                np.square(
                    close1 / np.repeat(close1[month_offsets], bar_counts)
                    - close2 / np.repeat(close2[month_offsets], bar_counts)
                )
            )
        aggregates = _pack(
            len(days),
            row_ids[month_offsets],
            startofmonth=months[month_offsets].astype("M8[D]"),
            bars=bar_counts,
            lsr=lsr,
            ed=ed,
        )
        is_last_day = np.roll(is_first_day, -1)
        has_days = _to_numpy(days.value_lengths()) > 0
        boundary_values = {
            "date": dates[is_last_day],
            "zscore": zscore[is_last_day],
            "ratiospread": ratio[is_last_day],
            "first_ratio": ratio[is_first_day],
        }
        indices = pa.array(np.cumsum(has_days) - 1, mask=~has_days)
        boundary_columns = [
            pa.array(values, from_pandas=True).take(indices)
            for values in boundary_values.values()
        ]
        return pa.StructArray.from_arrays(
            [*boundary_columns, aggregates], [*boundary_values, "months"]
        )

    month_schema = "struct<startofmonth date, bars bigint, lsr double, ed double>"
    fields = f"date date, zscore double, ratiospread double, first_ratio double, months array<{month_schema}>"
    return F.arrow_udf(_apply_in_chunks(compute_aggregates), f"struct<{fields}>")(days)
