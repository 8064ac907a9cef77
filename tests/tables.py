"""Helpers for building small input tables of synthetic test data."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from feedgauge.sources.tables import INPUT_TABLES


def utc_timestamp(value):
    """Parse a string like ``06-13 12:00`` as a UTC timestamp in 2022. Datetimes are returned unchanged."""
    if isinstance(value, datetime):
        return value
    return datetime.fromisoformat(f"2022-{value}").replace(tzinfo=timezone.utc)


def action(user_id, time, kind="view", *, delay=0, **columns):
    """Build a feed action row ingested ``delay`` minutes after its event time."""
    defaults = {"post_id": 1, "action": kind, "source": "ads", "exp_group": 1}
    return {**_make_event(user_id, time, delay), **defaults, **columns}


def make_feed_rows(user_id, time, views, likes, **columns):
    """Build the given number of view and like rows for a user."""
    return [
        action(user_id, time, kind, **columns)
        for kind in ["view"] * views + ["like"] * likes
    ]


def make_message(sender, receiver, time, *, delay=0, **columns):
    return {**_make_event(sender, time, delay), "reciever_id": receiver, **columns}


def lines(*texts, file_id=1):
    return [
        {"file_id": file_id, "line_no": line_no, "line": text}
        for line_no, text in enumerate(texts, 1)
    ]


def write(data_dir, **rows):
    """Append one Parquet file to each named table in ``data_dir`` and create any other missing table as empty."""
    for table in INPUT_TABLES:
        path = Path(table.path(str(data_dir)))
        if table.name in rows or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            arrow_table = pa.Table.from_pylist(
                rows.get(table.name, []), to_arrow_schema(table.schema)
            )
            pq.write_table(
                arrow_table, path / f"part-{len(list(path.iterdir())):03}.parquet"
            )
    return str(data_dir)


def load(data_dir, table_name):
    """Read an input table as a list of rows in the format :func:`write` accepts."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def _make_event(user_id, time, delay):
    event_time = utc_timestamp(time)
    profile = {"gender": 0, "age": 20, "os": "iOS"}
    return {
        "user_id": user_id,
        "time": event_time,
        "loaded_at": event_time + timedelta(minutes=delay),
        **profile,
    }
