"""Capture executed query plans and shuffle metrics from the Spark event log."""

import json
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

_SQL_EVENT_PREFIX = "org.apache.spark.sql.execution.ui.SparkListenerSQL"
_TIMEOUT_MS = 120_000


def event_log_config(log_dir):
    """Return Spark config for a single uncompressed event log in ``log_dir``, excluding the largest events."""
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": f"{_SQL_EVENT_PREFIX}AdaptiveExecutionUpdate,SparkListenerStageSubmitted",
        "spark.scheduler.listenerbus.eventqueue.capacity": "200000",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.maxMetadataStringLength": "1000",
    }


@dataclass
class Work:
    """The physical plan of every query and each task's shuffle read row count, grouped by stage.

    ``tagged`` holds the same metrics broken down by job tag.
    """

    plans: list[str] = field(default_factory=list)
    shuffled_rows: dict[int, list[int]] = field(default_factory=dict)
    tagged: dict[str, "Work"] = field(default_factory=dict)

    def with_tags(self, tags):
        """Return the overall metrics followed by those for each tag, creating missing entries."""
        return [self, *[self.tagged.setdefault(tag, Work()) for tag in tags]]

    def steps(self, *keywords):
        """Return the plan lines that contain all ``keywords``."""
        return [
            line
            for plan in self.plans
            for line in plan.splitlines()
            if all(keyword in line for keyword in keywords)
        ]

    def lopsided_stages(self, row_threshold):
        """Return skewed stages, where one task read more than ``row_threshold`` rows and more than all others combined."""
        return [
            counts
            for counts in self.shuffled_rows.values()
            if max(counts) > max(row_threshold, sum(counts) / 2)
        ]


@contextmanager
def recording(spark):
    """Yield a :class:`Work` that is populated from the event log when the block exits."""
    (path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("[!.]*")
    wait_for_events = spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty
    wait_for_events(_TIMEOUT_MS)
    start_offset = path.stat().st_size
    metrics = Work()
    yield metrics
    wait_for_events(_TIMEOUT_MS)
    with path.open("rb") as log:
        log.seek(start_offset)
        _accumulate_event_metrics(
            (
                json.loads(line)
                for line in log
                if line.startswith(b'{"Event"') and line.endswith(b"\n")
            ),
            metrics,
        )


def _accumulate_event_metrics(events, metrics):
    tags_by_stage = {}
    for event in events:
        if event["Event"] == f"{_SQL_EVENT_PREFIX}ExecutionStart":
            for target in metrics.with_tags(event["jobTags"]):
                target.plans.append(event["physicalPlanDescription"])
        elif event["Event"] == "SparkListenerJobStart":
            tags_by_stage |= dict.fromkeys(
                event["Stage IDs"],
                event["Properties"].get("spark.job.tags", "").split(","),
            )
        elif "Task Metrics" in event:
            rows_read = event["Task Metrics"]["Shuffle Read Metrics"][
                "Total Records Read"
            ]
            for target in metrics.with_tags(tags_by_stage.get(event["Stage ID"], [])):
                target.shuffled_rows.setdefault(event["Stage ID"], []).append(rows_read)
