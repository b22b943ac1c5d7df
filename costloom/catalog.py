"""Registry of all reports, jobs, streams and models, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from costloom import jobs, models, plans, streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (plans, jobs, streaming, models)
    for name in package.__all__
}
