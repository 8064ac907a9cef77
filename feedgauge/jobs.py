"""Job registry: every public function in these modules whose positional parameters are ``(spark, data_dir)``."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from feedgauge.plans.etl import (
    audits,
    daily_slices,
    extracts,
    ingest,
    user_days,
    user_state,
)
from feedgauge.plans.experiments import (
    circles,
    ctr,
    resampling,
    runs,
    scorecards,
    significance,
    smoothing,
    splits,
    uplift,
)
from feedgauge.plans.monitoring import alerts, backtests, forecast, metrics, outages
from feedgauge.plans.product import (
    audience,
    dashboards,
    report,
    retention,
    return_model,
    sessions,
)
from feedgauge.streaming import alerts as live_alerts
from feedgauge.streaming import buckets, daily, dedupe, experiments

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in ``modules``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.getfullargspec(member).args == ["spark", "data_dir"]
    }


AREAS = {
    "etl": discover_jobs(daily_slices, ingest, extracts, user_days, user_state, audits),
    "monitoring": discover_jobs(alerts, metrics, outages, backtests, forecast),
    "product": discover_jobs(
        report, dashboards, sessions, audience, retention, return_model
    ),
    "experiments": discover_jobs(
        runs,
        splits,
        ctr,
        significance,
        smoothing,
        resampling,
        scorecards,
        circles,
        uplift,
    ),
    "streaming": discover_jobs(buckets, live_alerts, daily, experiments, dedupe),
}
JOBS = {name: job for jobs in AREAS.values() for name, job in jobs.items()}
