"""DataFrame transformations, independent of paths, storage and streaming.

Three kinds of group are safe to process in a single task because the calendar bounds their size: a
ticker's current bars or returns, a pair's daily rows, and the dates themselves. Any other group may be
skewed enough to hold a third of all rows, so it is partially aggregated (``latest``), range-partitioned
(``ordering``) or split into tiles (``tiles``).
"""
