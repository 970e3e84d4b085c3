"""Finding the ready-made queries by name, and the SQL that defines their results."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from fleetgauge.plans import (
    alerts,
    dashboard,
    ingest,
    models,
    series,
    sketches,
    store,
    streams,
    windows,
)

Query = Callable[..., DataFrame]

QUERY_MODULES = (
    ingest,
    windows,
    store,
    dashboard,
    series,
    alerts,
    sketches,
    models,
    streams,
)


def all_queries() -> dict[str, Query]:
    return {
        name: member
        for area in QUERY_MODULES
        for name, member in vars(area).items()
        if inspect.isfunction(member)
        and member.__module__ == area.__name__
        and not name.startswith("_")
    }


def load_query_sql(query: Query) -> str | None:
    """The DuckDB statement for a query with its default arguments, if it has one.

    A line ``-- uses: a, b`` in a ``.sql`` file makes those files available as named subqueries.
    """
    texts = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for area in QUERY_MODULES
        for file in files(area).iterdir()
        if file.name.endswith(".sql")
    }
    if query.__name__ not in texts:
        return None

    def needs(name: str) -> list[str]:
        direct = [
            used
            for line in re.findall(r"^-- uses: (.+)$", texts[name], re.MULTILINE)
            for used in line.split(", ")
        ]
        return [needed for used in direct for needed in (*needs(used), used)]

    subqueries = [
        f"{name} AS (\n{texts[name]})" for name in dict.fromkeys(needs(query.__name__))
    ]
    statement = texts[query.__name__]
    return (
        "WITH " + ",\n".join(subqueries) + f"\nSELECT * FROM (\n{statement})"
        if subqueries
        else statement
    )
