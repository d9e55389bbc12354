"""Audits of the raw ``game_data`` table: layouts, date moves and the JSON
path inventory used to detect schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkflow.functions import json as J
from rinkflow.plans.models import document_key


# Reference SQL (DuckDB) for the layout census: the same counts stated with
# DuckDB's JSON functions over the raw table, used to test the Spark query.
LAYOUT_CENSUS_SQL = """
WITH r AS (
  SELECT partition_date, event,
         coalesce(json_valid(event), false) AND json_type(event) = 'OBJECT' AS readable
  FROM game_data
), t AS (
  SELECT partition_date, readable,
         readable AND coalesce(json_type(event, '$.event') = 'OBJECT', false) AS wrapped,
         readable AND coalesce(json_array_length(
           CASE WHEN json_extract(event, '$.plays') IS NOT NULL THEN json_extract(event, '$.plays')
                WHEN json_type(event, '$.event') = 'OBJECT' THEN json_extract(event, '$.event.plays') END
         ) > 0, false) AS with_plays
  FROM r
)
SELECT partition_date,
       count(*) AS rows,
       count(*) FILTER (WHERE readable AND NOT wrapped) AS root_layout,
       count(*) FILTER (WHERE wrapped) AS wrapped,
       count(*) FILTER (WHERE NOT readable) AS unreadable,
       count(*) FILTER (WHERE with_plays) AS with_plays
FROM t
GROUP BY partition_date
"""

# Reference SQL (DuckDB) for rows stored under another date than their game date.
GAME_DATE_MOVES_SQL = """
WITH t AS (
  SELECT game_id, partition_date,
         TRY_CAST(CASE WHEN json_extract(event, '$.gameDate') IS NOT NULL THEN json_extract_string(event, '$.gameDate')
                       WHEN json_type(event, '$.event') = 'OBJECT' THEN json_extract_string(event, '$.event.gameDate') END
                  AS DATE) AS game_date
  FROM game_data
  WHERE coalesce(json_valid(event), false)
)
SELECT game_id, partition_date, game_date, CAST(date_diff('day', partition_date, game_date) AS INTEGER) AS days_moved
FROM t
WHERE game_date IS NOT NULL AND partition_date <> game_date
"""


def game_date_moves(game_data: DataFrame) -> DataFrame:
    """Rows stored under a partition date other than their document's game date."""
    parsed = J.select_parsed(
        game_data, F.col("game_id"), F.col("partition_date"), J.parse_document("event").alias("_doc")
    )
    game_date = J.text(document_key(F.col("_doc"), "gameDate"), "$").try_cast("date")
    return (
        parsed.select("game_id", "partition_date", game_date.alias("game_date"))
        .filter(F.col("game_date").isNotNull() & (F.col("partition_date") != F.col("game_date")))
        .select(
            "game_id",
            "partition_date",
            "game_date",
            F.datediff("game_date", "partition_date").cast("int").alias("days_moved"),
        )
    )


def layout_census(game_data: DataFrame) -> DataFrame:
    """Per partition date: root, wrapped and unreadable rows, and rows with plays."""
    doc = J.parse_document("event")
    parsed = game_data.select("partition_date", "event", doc.alias("doc"))
    readable = F.coalesce(J.is_json_object("event", "doc"), F.lit(False))
    wrapped = readable & J.is_object_at("doc", "$.event")
    plays = J.try_array(document_key(F.col("doc"), "plays"), "$")
    with_plays = F.coalesce(F.size(plays), F.lit(0)) > 0
    return parsed.groupBy("partition_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(readable & ~wrapped, 1)).alias("root_layout"),
        F.count(F.when(wrapped, 1)).alias("wrapped"),
        F.count(F.when(~readable, 1)).alias("unreadable"),
        F.count(F.when(with_plays, 1)).alias("with_plays"),
    )


INVENTORY_SCHEMA = "path string, json_type string, occurrences bigint, documents bigint"


def _inventory_partition(batches):
    """Walk each game document of a partition once; yield per (path, type)
    the values seen and the documents containing it, summed per partition.

    Documents are taken out of their Arrow batch one by one, so that a task
    holds no second copy of the batch.
    """
    import json

    import pyarrow as pa

    def kind(v):
        if isinstance(v, dict):
            return "object"
        if isinstance(v, list):
            return "array"
        if v is None:
            return "null"
        if isinstance(v, bool):
            return "boolean"
        if isinstance(v, str):
            return "string"
        return "number"

    occurrences, documents = {}, {}
    for batch in batches:
        for value in batch["event"]:
            text = value.as_py()
            try:
                doc = json.loads(text) if text is not None else None
            except ValueError:
                continue
            if not isinstance(doc, dict):
                continue
            if isinstance(doc.get("event"), dict):
                doc = doc["event"]
            seen = set()
            stack = [("$", doc)]
            while stack:
                path, value = stack.pop()
                key = (path, kind(value))
                occurrences[key] = occurrences.get(key, 0) + 1
                seen.add(key)
                if isinstance(value, dict):
                    stack.extend((f"{path}.{k}", v) for k, v in value.items())
                elif isinstance(value, list):
                    stack.extend((f"{path}[*]", v) for v in value)
            for key in seen:
                documents[key] = documents.get(key, 0) + 1
    keys = list(occurrences)
    columns = [[p for p, _ in keys], [t for _, t in keys], list(occurrences.values()), [documents[k] for k in keys]]
    types = [pa.string(), pa.string(), pa.int64(), pa.int64()]
    yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["path", "json_type", "occurrences", "documents"])


def document_key_inventory(game_data: DataFrame) -> DataFrame:
    """Every JSON path and value type found in the stored game documents.

    Each task walks its documents once (the object under ``event`` when the
    root has one, else the root; rows that are not a JSON object are
    skipped) and emits one pre-aggregated row per (path, type) it saw, so
    the shuffle carries a few hundred rows per task however large the input.
    Repeated keys keep their last value, as in the models.
    """
    partial = game_data.select("event").mapInArrow(_inventory_partition, INVENTORY_SCHEMA)
    return partial.groupBy("path", "json_type").agg(
        F.sum("occurrences").cast("bigint").alias("occurrences"),
        F.sum("documents").cast("bigint").alias("documents"),
    )
