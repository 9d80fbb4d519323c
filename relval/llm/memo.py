"""A bounded cache that is as fast to read as a plain dictionary."""

from collections.abc import Callable


class BoundedCache(dict):
    """Cache the results of ``compute`` by key, skipping keys longer than ``LONGEST_KEY``.

    When full, evicts the most recently inserted half, since the most frequent keys tend to appear first.
    """

    LONGEST_KEY = 64

    def __init__(self, compute: Callable, capacity: int = 2**18):
        super().__init__()
        self.compute, self.capacity = compute, capacity

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= self.LONGEST_KEY:
            if len(self) >= self.capacity:
                for _ in range(self.capacity // 2):
                    self.popitem()
            self[key] = value
        return value
