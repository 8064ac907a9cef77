"""Parse archived extracts: unquoted TSV with one record per line.

A single regex validates each whole line. Only the few malformed lines are then
validated field by field.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.sources.tables import (
    FEED_EXTRACT_LINES,
    MESSAGE_EXTRACT_LINES,
    InputTable,
)
from feedgauge.sources.tsv import NULL_TEXT

_NULL_MARKERS = ("", NULL_TEXT)


@dataclass(frozen=True)
class Field:
    """A field's header name, data type and regex for valid values."""

    name: str
    type_name: str = "long"
    values: str = "[0-9]{1,9}"

    @property
    def pattern(self) -> str:
        """Regex that matches a valid value or a null marker."""
        return "(?:" + "|".join([self.values, *map(re.escape, _NULL_MARKERS)]) + ")"


_DAY = Field("event_date", "date", "(?:19[7-9][0-9]|[2-9][0-9]{3})-[0-9]{2}-[0-9]{2}")
_KEY_FIELDS = (
    _DAY,
    Field("user", values="[0-9]{1,18}"),
    Field("gender", "int"),
    Field("age", "int"),
    Field("os", "string", r"[^\t]++"),
)


@dataclass(frozen=True)
class Extract:
    """Parser for one type of extract file. Malformed lines are rejected without failing the job."""

    kind: str
    lines: InputTable
    counters: tuple[str, ...]

    @property
    def fields(self) -> tuple[Field, ...]:
        """The fields of a line, in column order."""
        return (*_KEY_FIELDS, *map(Field, self.counters))

    def rows(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Parse valid lines into typed rows, each with its ``file_id`` and ``line_no``."""
        raw_values = F.transform(
            F.split("line", "\t"),
            lambda value: F.when(~value.isin(*_NULL_MARKERS), value),
        )
        typed_columns = [
            F.get("texts", index).try_cast(field.type_name).alias(field.name)
            for index, field in enumerate(self.fields)
        ]
        return (
            self._data_lines(spark, data_dir)
            .filter(self._is_readable())
            # Exploding a one-element array stops Spark from re-evaluating the split in each downstream filter.
            .withColumn("texts", F.explode(F.array(raw_values)))
            .select("file_id", "line_no", *typed_columns)
            .withColumnRenamed("user", "user_id")
        )

    def faulty_lines(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return malformed lines unchanged, each with its first validation error."""
        raw_values = F.split("line", "\t")
        field_names = F.lit([field.name for field in self.fields])
        valid_flags = F.zip_with(
            raw_values,
            F.lit([_anchor_pattern(field.pattern) for field in self.fields]),
            F.rlike,
        )
        first_invalid_field = F.when(
            _is_valid_or_missing_date(),
            F.element_at(field_names, F.array_position(valid_flags, False).cast("int")),
        )
        bad_field = F.when(
            F.array_size(raw_values) == len(self.fields),
            first_invalid_field.otherwise(_DAY.name),
        )
        reason = F.when(F.isnull("bad_field"), "field_count").when(
            F.col("bad_field") == _DAY.name, "bad_date"
        )
        return (
            self._data_lines(spark, data_dir)
            .filter(~self._is_readable())
            .withColumn("bad_field", bad_field)
            .select(
                F.lit(self.kind).alias("extract_kind"),
                "file_id",
                "line_no",
                reason.otherwise("bad_number").alias("reason"),
                "bad_field",
                F.array_size(raw_values).alias("field_count"),
                "line",
            )
        )

    def _data_lines(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read all lines, skipping headers and empty lines."""
        header = "\t".join(field.name for field in self.fields)
        return self.lines.read(spark, data_dir).filter(~F.col("line").isin("", header))

    def _is_readable(self) -> Column:
        return (
            F.col("line").rlike(
                _anchor_pattern(r"\t".join(field.pattern for field in self.fields))
            )
            & _is_valid_or_missing_date()
        )


def _is_valid_or_missing_date() -> Column:
    """Check that a line's date is missing or a valid calendar date, which the regex cannot verify."""
    raw_date = F.substring_index("line", "\t", 1)
    return raw_date.isin(*_NULL_MARKERS) | raw_date.try_cast("date").isNotNull()


def _anchor_pattern(pattern: str) -> str:
    return rf"\A{pattern}\z"


FEED_EXTRACT = Extract("feed", FEED_EXTRACT_LINES, ("views", "likes"))
MESSAGE_EXTRACT = Extract(
    "message",
    MESSAGE_EXTRACT_LINES,
    ("messages_received", "messages_sent", "users_received", "users_sent"),
)
