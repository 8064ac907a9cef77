"""Generator expressions that explode one row into a fixed number of rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SEGMENT_COLUMNS = ("dimension", "dimension_value")


def explode_rows(names: Sequence[str], rows: Iterable[Sequence[object]]) -> Column:
    """Generate one output row per entry in ``rows``. Values may be literals or columns."""
    structs = [
        F.struct(
            *[F.lit(value).alias(name) for name, value in zip(names, row, strict=True)]
        )
        for row in rows
    ]
    return F.inline(F.array(*structs))


def explode_segments(*dimensions: str) -> Column:
    """Unpivot the named columns into ``dimension, dimension_value`` rows, casting the values to string."""
    return explode_rows(
        SEGMENT_COLUMNS, [(name, F.col(name).cast("string")) for name in dimensions]
    )
