"""Each stream is stopped after half of its files and resumed by a new process, which must give the batch answer."""

from __future__ import annotations

import json
import os
import pathlib
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from rinkflow import runs
from rinkflow.sources import tables as T

HERE = pathlib.Path(__file__).parent


@pytest.mark.parametrize("stream", ["incremental_ingest", "live_score_stream", "hourly_fetch_counts_stream", "goal_alerts_stream"])
def test_a_second_process_goes_on_with_the_table(spark, small_dir, tmp_path, stream):
    source, order = ("trigger_log", "arrived_at") if stream == "incremental_ingest" else ("pbp_feed", "fetched_at")
    feed = T.read_table(spark, small_dir, source).orderBy(F.desc(order)).collect()
    landing = tmp_path / "landing"
    landing.mkdir()
    rows = None
    for i, half in enumerate((feed[: len(feed) // 2], feed[len(feed) // 2 :])):
        spark.createDataFrame(half, T.SCHEMAS[source]).coalesce(1).write.parquet(str(tmp_path / f"half-{i}"))
        part = next((tmp_path / f"half-{i}").glob("*.parquet"))
        part.rename(landing / f"{source}-{i}.parquet")
        command = [sys.executable, str(HERE / "resumed_stream.py"), stream, str(landing), str(tmp_path), small_dir]
        env = os.environ | {"PYTHONPATH": os.pathsep.join([str(HERE.parent), os.environ.get("PYTHONPATH", "")])}
        done = subprocess.run(command, env=env, cwd=tmp_path, capture_output=True, text=True, timeout=300)
        assert done.returncode == 0, done.stderr[-3000:]
        rows = json.loads(next(line for line in done.stdout.splitlines() if line.startswith("ROWS "))[5:])
    batch = runs.ingest_to_table(spark, small_dir) if stream == "incremental_ingest" else getattr(runs, stream)(spark, small_dir)
    texts = [F.to_json(F.try_parse_json(c)).alias(c) if c == "event" else F.col(c).cast("string") for c in sorted(batch.columns)]
    assert rows == sorted(map(list, batch.select(texts).collect()), key=repr) != []
