"""Default dates, experiment groups and settings for jobs.

The values describe the summer 2022 experiment on the new post ranking. Scheduled runs pass their
own date; the CLI passes the current date.
"""

from datetime import date, datetime, timezone

from feedgauge.functions.calendar import Period
from feedgauge.operators.arms import ExperimentGroups
from feedgauge.operators.bands import AlertRule

RUN_DATE = date(2022, 7, 3)
RUN_TIME = datetime(2022, 7, 3, 19, 20, tzinfo=timezone.utc)
FORECAST_START = date(2022, 6, 27)

AA_WEEK = Period(date(2022, 6, 6), date(2022, 6, 12))
AA_GROUPS = ExperimentGroups(control=2, test=3)
AB_WEEK = Period(date(2022, 6, 13), date(2022, 6, 19))
AB_GROUPS = ExperimentGroups(control=1, test=2)
PRE_EXPERIMENT_PERIOD = Period.before(AB_WEEK.first)

ALERT_RULE = AlertRule(width=4, history=5)

SEED = 1
SAMPLE_SIZE = 10_000
REPLICATES = 2_000
SIGNIFICANCE = 0.05
