"""Named settings profiles, each loaded into a separate store so that their results can be compared."""

import re
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, fields
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relval.execution import (
    new_scratch_dir,
    get_shared_dir,
    run_concurrently,
    union_all,
)
from relval.functions.pairs import PAIR
from relval.plans.defaults import GRAPH_YEAR, SCREEN_YEAR
from relval.plans.graph import DependenceGraph
from relval.plans.loader import Loader
from relval.plans.settings import (
    DEFAULT_GRAPH_SETTINGS,
    DEFAULT_SCREEN_SETTINGS,
    GraphSettings,
    ScreenSettings,
    SettingsError,
    validate_in_range,
)
from relval.sources.layout import TableSpec
from relval.sources.market import Market
from relval.sources.store import LASSO_FEATURE, YEARLY_SCORES, Store

LOAD_SETTINGS = TableSpec(
    "load_settings",
    "profile string, min_marketcap double, min_price double, min_volume double, window bigint, buckets bigint,"
    " lookback_years bigint, min_history bigint, penalty double",
    key=("profile",),
)
# Profile names are used as directory names, and the file system may be case-insensitive.
NAME_PATTERN = "[a-z0-9][a-z0-9_-]*"
YEAR_LIMITS = (1900, 9998)

# Used when no profiles are provided: the defaults, and a variant with larger stocks and shorter windows.
SAMPLE_PROFILES = {
    "default": {},
    "custom": {
        "min_marketcap": 4000,
        "min_price": 25,
        "min_volume": 700_000,
        "window": 15,
        "buckets": 10,
        "lookback_years": 2,
        "min_history": 490,
        "penalty": 0.2,
    },
}


@dataclass(frozen=True)
class Profile:
    name: str
    screen: ScreenSettings = DEFAULT_SCREEN_SETTINGS
    graph: GraphSettings = DEFAULT_GRAPH_SETTINGS

    def __post_init__(self):
        if not re.fullmatch(NAME_PATTERN, self.name):
            raise SettingsError(
                f"A profile's name must match {NAME_PATTERN}, unlike {self.name!r}"
            )

    @classmethod
    def of(cls, name: str, settings: Mapping[str, float]) -> "Profile":
        """Build a profile from screen and graph setting overrides, using defaults for the rest."""
        if not isinstance(settings, Mapping):
            raise SettingsError(
                f"Profile {name} must be a table of settings, not {settings!r}"
            )
        class_by_field = {
            field.name: settings_cls
            for settings_cls in (ScreenSettings, GraphSettings)
            for field in fields(settings_cls)
        }
        if unknown := sorted(settings.keys() - class_by_field.keys()):
            raise SettingsError(
                f"Profile {name} has unknown settings {unknown}; the known ones are {list(class_by_field)}"
            )

        def build_settings(settings_cls: type):
            return settings_cls(
                **{
                    key: value
                    for key, value in settings.items()
                    if class_by_field[key] is settings_cls
                }
            )

        return cls(name, build_settings(ScreenSettings), build_settings(GraphSettings))

    def settings(self) -> dict[str, float]:
        return asdict(self.screen) | asdict(self.graph)


class ProfileStores:
    """A directory with one store per profile. Stores share no tables, so their loads are isolated."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_scratch_dir(spark, "profiles")

    def store(self, name: str) -> Store:
        return Store(self.spark, f"{self.root}/{Profile(name).name}")

    def stored_profile(self, name: str) -> Profile | None:
        """Return the profile that the store was loaded with, or None if it has never been loaded."""
        table = self.store(name).table(LOAD_SETTINGS)
        row = table.read().drop("profile").first() if table.exists() else None
        return row and Profile.of(name, row.asDict())

    def load(
        self,
        market: Market,
        profiles: Sequence[Profile],
        screen_years: Sequence[int],
        graph_years: Sequence[int],
        replace: bool = False,
    ) -> None:
        """Run the screen and graph pipelines for each profile. All inputs are validated before any write.

        All years in a store must use the same settings, so an existing profile name with different settings is
        rejected unless ``replace`` is set, in which case its store is reset first.
        """
        for year in (*screen_years, *graph_years):
            validate_in_range("A year", year, int, *YEAR_LIMITS)
        if not profiles or len({profile.name for profile in profiles}) < len(profiles):
            raise SettingsError(
                "There must be at least one profile, and no two with the same name"
            )
        changed_names = [
            profile.name
            for profile in profiles
            if self.stored_profile(profile.name) not in (None, profile)
        ]
        if changed_names and not replace:
            raise SettingsError(
                f"{changed_names} were loaded with other settings; choose new names, or ask to replace them"
            )

        pipelines = []
        for profile in profiles:
            store = self.store(profile.name).create(reset=profile.name in changed_names)
            columns = {
                name: F.lit(value)
                for name, value in (
                    {"profile": profile.name} | profile.settings()
                ).items()
            }
            store.table(LOAD_SETTINGS).create().overwrite(
                self.spark.range(1, numPartitions=1).withColumns(columns)
            )
            pipelines.append(
                partial(Loader(market, store, profile.screen).backfill, screen_years)
            )
            pipelines.append(
                partial(DependenceGraph(market, graph_years, profile.graph).save, store)
            )
        # The pipelines share no tables, only the checkpoint directory, which must be set before they start.
        get_shared_dir(self.spark)
        run_concurrently(self.spark, pipelines)

    def outcomes(self, name: str, screen_year: int, graph_year: int) -> DataFrame:
        """Read all scored or lasso-approved pairs from a profile's store."""
        store = self.store(name)
        approved_df = store.table(LASSO_FEATURE).read([graph_year])
        return (
            store.table(YEARLY_SCORES)
            .read([screen_year])
            .select(
                *PAIR, "lsr_sum", "lsr_bucket", "ed_sum", "ed_bucket", "combo_score"
            )
            .join(approved_df.drop("universeyear"), list(PAIR), "full")
            .fillna(False, ["islassoapproved"])
            .select(F.lit(name).alias("profile"), "*")
        )


def load_with_settings(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    profiles_file: str | None = None,
    year: int = SCREEN_YEAR,
    graph_year: int = GRAPH_YEAR,
    replace: bool = False,
) -> DataFrame:
    """Run both pipelines for each settings profile, store the results, and return the scores and approvals.

    ``profiles_file`` is a TOML file with one table per profile. Valid keys are min_marketcap, min_price, min_volume,
    window, buckets, lookback_years, min_history and penalty. Omitted keys use their default values.
    """
    configs = (
        tomllib.loads(Path(profiles_file).read_text(encoding="utf-8"))
        if profiles_file
        else SAMPLE_PROFILES
    )
    profiles = [Profile.of(*entry) for entry in configs.items()]
    stores = ProfileStores(spark, store_dir)
    stores.load(
        Market.from_folder(spark, source_dir), profiles, [year], [graph_year], replace
    )
    return union_all(stores.outcomes(name, year, graph_year) for name in configs)
