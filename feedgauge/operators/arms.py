"""Assign rows to the control and test arms of an experiment."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.calendar import Period
from feedgauge.functions.generators import explode_rows
from feedgauge.operators.joins import complete, lookup_join

CONTROL = "control"
TEST = "test"
ARMS = (CONTROL, TEST)

_SPAN_COLUMNS = ("experiment_id", "span", "start_date", "end_date")
_SPAN_DAYS = 32
# Longer experiments, especially open-ended ones, get a single wildcard span that matches every date.
_LONG_RUN_DAYS = 366
_WILDCARD_SPAN = -(2**31)


@dataclass(frozen=True)
class ExperimentGroups:
    """The two values of ``exp_group`` that an analysis compares."""

    control: int
    test: int

    def __post_init__(self) -> None:
        if self.control == self.test:
            raise ValueError(f"cannot compare group {self.control} with itself")

    @classmethod
    def parse(cls, text: str) -> ExperimentGroups:
        """Parse a ``control,test`` string such as ``1,2``."""
        control, test = text.split(",")
        return cls(int(control), int(test))

    def __str__(self) -> str:
        return f"{self.control},{self.test}"

    def __iter__(self) -> Iterator[int]:
        return iter((self.control, self.test))

    def holds(self) -> Column:
        """Return a predicate matching rows in either group."""
        return F.col("exp_group").isin(*self)

    def arm(self) -> Column:
        """Return the arm label of a row, assuming it is in one of the two groups."""
        return F.when(F.col("exp_group") == self.control, CONTROL).otherwise(TEST)

    def numbered(self, *stems: str, pattern: str = "{stem}{group}") -> list[Column]:
        """Alias per-arm columns by group number: ``n_control, n_test`` become ``n1, n2``."""
        return [
            F.col(f"{stem}_{arm}").alias(pattern.format(stem=stem, group=group))
            for stem in stems
            for arm, group in zip(ARMS, self)
        ]


def arm_column_names(*stems: str) -> list[str]:
    """Return the column names ``<stem>_control`` and ``<stem>_test`` for each stem."""
    return [f"{stem}_{arm}" for stem in stems for arm in ARMS]


def when_arm(arm: str, value: Column | str) -> Column:
    """Return ``value`` for rows in ``arm`` and null otherwise."""
    return F.when(
        F.col("arm") == arm, F.col(value) if isinstance(value, str) else value
    )


class ExperimentRegistry:
    """The registered experiments, which may overlap in time, share groups or be scheduled far ahead.

    The date range join is implemented as an equi-join on spans (date bins of about a month), so a row
    is only compared with the experiments that ran around its date.
    """

    def __init__(self, experiments: DataFrame) -> None:
        self._ids = experiments.select("experiment_id")
        is_long_running = F.datediff("end_date", "start_date") > _LONG_RUN_DAYS
        span_indexes = F.sequence(_span_index("start_date"), _span_index("end_date"))
        spans = F.explode(
            F.when(is_long_running, F.lit([_WILDCARD_SPAN])).otherwise(span_indexes)
        )
        self._spans = experiments.filter(
            F.col("start_date") <= F.col("end_date")
        ).withColumn("span", spans)
        span_stats = self._spans.agg(
            F.min("start_date"),
            F.max("end_date"),
            F.count("*"),
            F.bool_or(is_long_running),
        )
        min_date, max_date, self.span_count, self._any_long = span_stats.first()
        self.period = Period(min_date, max_date) if self.span_count else Period()

    def by_experiment(self, daily: DataFrame) -> DataFrame:
        """Join each row to every ``experiment_id`` active on its ``event_date``, adding both group columns."""
        return self._during(
            daily, self._spans.select(*_SPAN_COLUMNS, "control_group", "test_group")
        )

    def by_arm(self, daily: DataFrame) -> DataFrame:
        """Join each row to every ``experiment_id`` and ``arm`` that matches its date and group."""
        arms = explode_rows(
            ["arm", "exp_group"], [(arm, F.col(f"{arm}_group")) for arm in ARMS]
        )
        return self._during(
            daily, self._spans.select(*_SPAN_COLUMNS, arms), "exp_group"
        )

    def complete(self, results: DataFrame, count_cols: list[str]) -> DataFrame:
        """Add rows for experiments missing from ``results``, with 0 in ``count_cols`` and null elsewhere."""
        return complete(results, self._ids, count_cols)

    def _during(self, daily: DataFrame, spans: DataFrame, *keys: str) -> DataFrame:
        event_span = _span_index("event_date")
        binned = daily.withColumn(
            "span",
            (
                F.explode(F.array(event_span, F.lit(_WILDCARD_SPAN)))
                if self._any_long
                else event_span
            ),
        )
        return (
            lookup_join(
                binned, spans, ["span", *keys], len(ARMS) * self.span_count, "inner"
            )
            .filter(F.col("event_date").between(F.col("start_date"), F.col("end_date")))
            .drop("span", "start_date", "end_date")
        )


def _span_index(date_col: str) -> Column:
    return F.floor(F.unix_date(date_col) / _SPAN_DAYS)
