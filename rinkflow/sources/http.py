"""Fetching feed responses on the executors.

The two feeds are plain HTTP GETs: ``<base>/schedule/<YYYY-MM-DD>`` and
``<base>/gamecenter/<game_id>/play-by-play``. A fetch turns a frame of
request keys into rows shaped like the feed tables (``schedule_feed``:
request_date, fetched_at, status, body; ``pbp_feed``: game_id, fetched_at,
status, body), which the rest of the library already knows how to read.
Failed requests are recorded with their status rather than raised, so one
bad game cannot stop a day's load; the loads then apply their usability
rules to what came back.

Requests run inside ``mapInPandas`` tasks; ``partitions`` bounds how many
run at once across the cluster. Each request has a timeout and a bounded
number of retries on connection errors and 5xx answers. ``base`` may be an
``http(s)://`` URL or a local folder laid out the same way (``.json`` files),
which serves recorded responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkflow.functions.dates import date_text

SCHEDULE_RESPONSE = "request_date string, fetched_at timestamp, status int, body string"
PBP_RESPONSE = "game_id bigint, fetched_at timestamp, status int, body string"


def _fetcher(base: str, kind: str, timeout: float, retries: int, backoff: float):
    """Build the per-partition fetch function (self-contained for executors)."""

    def fetch(batches):
        import datetime as dt
        import os
        import time
        import urllib.error
        import urllib.request

        import pandas as pd

        def path_for(key):
            if kind == "schedule":
                return f"schedule/{key}"
            return f"gamecenter/{key}/play-by-play"

        def get(key):
            rel = path_for(key)
            if not base.startswith(("http://", "https://")):
                local = os.path.join(base, rel + ".json")
                if not os.path.exists(local):
                    return 404, None
                with open(local, encoding="utf-8") as fh:
                    return 200, fh.read()
            url = f"{base.rstrip('/')}/{rel}"
            status, body = None, None
            for attempt in range(retries + 1):
                try:
                    with urllib.request.urlopen(url, timeout=timeout) as resp:
                        return resp.status, resp.read().decode("utf-8", errors="replace")
                except urllib.error.HTTPError as err:
                    status = err.code
                    body = err.read().decode("utf-8", errors="replace") or None
                    if status < 500:
                        return status, body
                except (urllib.error.URLError, TimeoutError, OSError):
                    status, body = 599, None
                if attempt < retries:
                    time.sleep(backoff * (2**attempt))
            return status, body

        for pdf in batches:
            out = []
            for key in pdf["key"]:
                status, body = get(key)
                out.append((key, dt.datetime.now(dt.timezone.utc), status, body))
            frame = pd.DataFrame(out, columns=["key", "fetched_at", "status", "body"])
            frame["fetched_at"] = pd.to_datetime(frame["fetched_at"], utc=True)
            yield frame

    return fetch


def _run(keys: DataFrame, base: str, kind: str, partitions: int, timeout: float, retries: int, backoff: float):
    fn = _fetcher(base, kind, timeout, retries, backoff)
    return keys.repartition(partitions).mapInPandas(
        fn, "key string, fetched_at timestamp, status int, body string"
    )


def fetch_schedules(
    dates: DataFrame,
    base: str,
    partitions: int = 4,
    timeout: float = 30.0,
    retries: int = 3,
    backoff: float = 1.0,
) -> DataFrame:
    """Schedule responses for each ``target_date`` (DATE) of ``dates``."""
    keys = dates.select(date_text(F.col("target_date")).alias("key")).distinct()
    got = _run(keys, base, "schedule", partitions, timeout, retries, backoff)
    return got.select(F.col("key").alias("request_date"), "fetched_at", "status", "body")


def fetch_play_by_play(
    games: DataFrame,
    base: str,
    partitions: int = 16,
    timeout: float = 30.0,
    retries: int = 3,
    backoff: float = 1.0,
) -> DataFrame:
    """Play-by-play responses for each ``game_id`` of ``games``."""
    keys = games.select(F.col("game_id").cast("string").alias("key")).distinct()
    got = _run(keys, base, "pbp", partitions, timeout, retries, backoff)
    return got.select(F.col("key").cast("bigint").alias("game_id"), "fetched_at", "status", "body")
