"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from forecourt.jobs import (
    agencies,
    analyst,
    assistant,
    audits,
    booking_figures,
    bookings,
    demand,
    leads,
    paperwork,
    prices,
    reports,
    revenue,
    stock,
    streams,
    traffic,
)

_MODULES = (
    bookings,
    booking_figures,
    stock,
    prices,
    traffic,
    demand,
    revenue,
    reports,
    audits,
    leads,
    agencies,
    paperwork,
    assistant,
    streams,
    analyst,
)

# Every public function defined in a job module is registered as a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
