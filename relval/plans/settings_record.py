"""Tracks the settings each year was loaded with, so that merges, restarts and refreshes reuse them."""

from collections.abc import Iterable
from dataclasses import asdict, replace

from pyspark.sql.types import StructType

from relval.plans.settings import ScreenSettings
from relval.sources.files import StorageFolder
from relval.sources.layout import TableSpec
from relval.sources.store import LIQUID_UNIVERSE, SPREADS, YEARLY_SCORES, Store

SETTINGS_SCHEMA = "min_marketcap double, min_price double, min_volume double, window bigint, buckets bigint"
# The settings that each stage applies directly. It inherits the others from its upstream tables.
STAGE_SETTINGS = {
    LIQUID_UNIVERSE: ("min_marketcap", "min_price", "min_volume"),
    SPREADS: ("window",),
    YEARLY_SCORES: ("buckets",),
}


class SettingsChangeLog:
    """Append-only log with one small file per change to a year's settings. The latest entry is current."""

    def __init__(self, store: Store):
        self._folder = StorageFolder(store.spark, f"{store.root}/screen_settings")

    def years(self) -> list[int]:
        return sorted(
            int(name.removeprefix("year=")) for name in self._folder.glob("year=*")
        )

    def of(self, year: int) -> ScreenSettings | None:
        """Return the latest settings for ``year``, or None if no stage has ever started for it."""
        entries = self._entries(year)
        return (
            ScreenSettings(**self._folder.read_rows(entries[-1])[0])
            if entries
            else None
        )

    def note(
        self, year: int, tables: Iterable[TableSpec], settings: ScreenSettings
    ) -> None:
        """Record the settings that the stages for ``tables`` will apply, leaving other stages' settings unchanged.

        This is called before the stages run, so a failed stage restarts with its intended settings.
        """
        overrides = {
            name: getattr(settings, name)
            for table in tables
            for name in STAGE_SETTINGS.get(table, ())
        }
        current = self.of(year)
        if (updated := replace(current or settings, **overrides)) != current:
            name = f"year={year}/{len(self._entries(year)):08d}.parquet"
            self._folder.write_rows(
                name, [asdict(updated)], StructType.fromDDL(SETTINGS_SCHEMA)
            )

    def _entries(self, year: int) -> list[str]:
        return self._folder.glob(f"year={year}/[0-9]*.parquet")
