"""Runs one stream over a landing folder in a process of its own, and prints its table as JSON."""

from __future__ import annotations

import json
import os
import sys
import time

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rinkflow.session import configure
from rinkflow.sinks.tables import TableStore
from rinkflow.sources import tables as T
from rinkflow.streaming import feeds as ST


def main(stream: str, landing: str, root: str, data_dir: str) -> None:
    os.environ["TZ"] = "UTC"
    time.tzset()
    spark = (
        SparkSession.builder.master("local[4]").config("spark.sql.shuffle.partitions", "4").config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false").config("spark.checkpoint.dir", f"{root}/scratch").getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    store = TableStore(configure(spark), f"{root}/store", "resumed")
    checkpoint = f"{root}/checkpoint"
    if stream == "incremental_ingest":
        feeds = T.schedule_feed(spark, data_dir), T.pbp_feed(spark, data_dir)
        ST.incremental_ingest(store, ST.read_stream(spark, landing, "trigger_log"), *feeds, T.game_data(spark, data_dir), checkpoint)
        table = "game_data"
    else:
        getattr(ST, stream)(store, ST.read_stream(spark, landing, "pbp_feed"), checkpoint)
        table = {"live_score_stream": "scoreboard", "hourly_fetch_counts_stream": "hourly_fetch_counts", "goal_alerts_stream": "goal_alerts"}[stream]
    found = store.read(table)
    texts = [F.to_json(F.try_parse_json(c)).alias(c) if c == "event" else F.col(c).cast("string") for c in sorted(found.columns)]
    print("ROWS " + json.dumps(sorted(map(list, found.select(texts).collect()), key=repr)))


if __name__ == "__main__":
    main(*sys.argv[1:])
