"""Registry of the named tables available to a job."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from tillmart.settings import Settings

Definition = Callable[["Tables"], DataFrame]


class Tables:
    """A registry of named DataFrames and the settings used to read them.

    Jobs access ``tables.fact_sales`` the same way whether it is stored or derived from the raw
    feeds on demand. Each table is planned lazily on first access, so a job never opens a
    table that it does not need.
    """

    def __init__(
        self,
        definitions: Mapping[str, Definition] | None = None,
        settings: Settings = Settings(),
    ):
        self.settings = settings
        self._definitions = dict(definitions or {})
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._definitions[name](self)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self._definitions:
            raise AttributeError(f"there is no table named {name}")
        return self[name]

    def __contains__(self, name: str) -> bool:
        return name in self._definitions

    def create_views(self, *names: str) -> None:
        """Register the named tables as temporary views for ``spark.sql``."""
        for name in names:
            self[name].createOrReplaceTempView(name)

    def define(self, definitions: Mapping[str, Definition]) -> Tables:
        """Return a copy with the given table definitions added or overridden."""
        return Tables({**self._definitions, **definitions}, self.settings)

    def replace(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the named tables overridden by the given DataFrames. Derived tables use the overrides."""
        return self.define(
            {name: lambda _, df=df: df for name, df in overrides.items()}
        )
