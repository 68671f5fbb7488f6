"""Registry of all report functions, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillmart.analyses import bridge, margins, peers, trading
from tillmart.estimates import (
    baskets,
    elasticity,
    forecast,
    sales_index,
    segments,
    sketches,
    void_risk,
)
from tillmart.measures import any_grain
from tillmart.model import queries as star
from tillmart.profiling import finance, master_data, overview, tills
from tillmart.quality import findings, reconciliation
from tillmart.reports import comparisons, pnl, products, stores
from tillmart.staging import queries as staged

_MODULES = (
    overview,
    tills,
    master_data,
    finance,
    staged,
    star,
    findings,
    reconciliation,
    any_grain,
    pnl,
    comparisons,
    products,
    stores,
    trading,
    peers,
    margins,
    bridge,
    sketches,
    baskets,
    elasticity,
    sales_index,
    segments,
    forecast,
    void_risk,
)


def _takes_source(member: object) -> bool:
    return inspect.isfunction(member) and list(inspect.signature(member).parameters)[
        :2
    ] == ["spark", "source"]


REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, _takes_source)
    if function.__module__ == module.__name__
}
