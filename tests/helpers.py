"""Plain-Python readers and comparisons used as independent expectations."""

from __future__ import annotations

import datetime as dt
import json
import math

import pyarrow.parquet as pq


def _naive_utc(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def rows(data_dir: str, name: str) -> list[dict]:
    """Rows of a raw table; timestamps as naive UTC, as Spark returns them
    in a UTC process."""
    table = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    return [{k: _naive_utc(v) for k, v in r.items()} for r in table]


def loads(text):
    """JSON text to Python (repeated keys: last wins), None when unreadable."""
    if text is None:
        return None
    try:
        return json.loads(text)
    except ValueError:
        return None


def is_object_text(text) -> bool:
    return isinstance(loads(text), dict)


def collect(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def normalize(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    return value


def as_multiset(records: list[dict], columns: list[str]) -> list[tuple]:
    return sorted(
        (tuple(normalize(r[c]) for c in columns) for r in records),
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )
