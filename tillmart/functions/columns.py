"""Helpers for functions that accept a Column or a column name."""

from collections.abc import Callable
from functools import cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import col

Built = TypeVar("Built")


def reusable(build: Callable[..., Built]) -> Callable[..., Built]:
    """Cache an expression builder's results per SparkContext. Calls with a Column argument bypass the cache.

    Every Column operation is a JVM call, and building a report's query plan takes thousands of them.
    Expressions are immutable and not bound to a DataFrame, so they can be shared across plans and batches.
    """

    @cache
    def build_cached(context: SparkContext, *args: object) -> Built:
        return build(*args)

    @wraps(build)
    def wrapper(*args: object) -> Built:
        if any(isinstance(arg, Column) for arg in args):
            return build(*args)
        return build_cached(SparkContext.getOrCreate(), *args)

    return wrapper


@reusable
def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column. An existing Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Backtick-quote a column name from a file header so that special characters are safe in expressions."""
    return "`" + name.replace("`", "``") + "`"
