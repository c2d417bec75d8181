"""Registry of all jobs that run on a data directory, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from skyledger.plans import (
    analyses,
    dashboard,
    exports,
    fetching,
    geography,
    history,
    ingestion,
    measurements,
    models,
    onboarding,
    payloads,
    quality,
    repairs,
    setup,
)
from skyledger.streaming import ingestion as ingestion_streams
from skyledger.streaming import measurements as measurement_streams
from skyledger.streaming import payloads as payload_streams
from skyledger.streaming import service_health

_MODULES = (
    setup,
    fetching,
    payloads,
    ingestion,
    measurements,
    onboarding,
    dashboard,
    exports,
    quality,
    repairs,
    history,
    analyses,
    geography,
    models,
    ingestion_streams,
    payload_streams,
    measurement_streams,
    service_health,
)


def _is_job(member: object) -> bool:
    """Check whether ``member`` is a public function whose first parameters are ``spark`` and ``data_dir``."""
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if _is_job(member) and member.__module__ == module.__name__
}
