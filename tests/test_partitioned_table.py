"""Upserts into the date-partitioned raw table rewrite only the partitions
that gain or lose rows (rows made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest

from rinkflow import jobs, runs

D1, D2, D3 = dt.date(2024, 10, 1), dt.date(2024, 10, 2), dt.date(2024, 10, 3)


def frame(spark, rows):
    return spark.createDataFrame(rows, "game_id string, partition_date date, event string")


def locations(spark, raw):
    out = {}
    for value in raw.partitions():
        spec = "partition_date=NULL" if value is None else f"partition_date='{value.isoformat()}'"
        rows = spark.sql(f"DESCRIBE TABLE EXTENDED {raw.table} PARTITION ({spec})").collect()
        out[value] = next(r.data_type for r in rows if r.col_name == "Location")
    return out


def test_upsert_touches_only_affected_partitions(spark):
    store = runs.fresh_store(spark, "partitioned")
    seed = frame(spark, [("1", D1, '{"v": 1}'), ("2", D1, '{"v": 2}'), ("3", D2, '{"v": 3}'), ("4", None, '{"v": 4}')])
    table = jobs.upsert_raw_table(store, seed, frame(spark, []))
    raw = jobs.raw_table(store)
    assert table.count() == 4 and raw.partitions() == {D1, D2, None}
    before = locations(spark, raw)

    # Game 3 moves from D2 to D3 (D2 empties), game 1 is replaced in place.
    after = jobs.upsert_raw_table(store, None, frame(spark, [("3", D3, '{"v": 33}'), ("1", D1, '{"v": 11}')]))
    got = {r.game_id: (r.partition_date, r.event) for r in after.collect()}
    assert got == {"1": (D1, '{"v": 11}'), "2": (D1, '{"v": 2}'), "3": (D3, '{"v": 33}'), "4": (None, '{"v": 4}')}
    assert raw.partitions() == {D1, D3, None}
    now = locations(spark, raw)
    assert now[None] == before[None]
    assert now[D1] != before[D1]

    # Replaying the same rows gives the same table.
    again = jobs.upsert_raw_table(store, None, frame(spark, [("3", D3, '{"v": 33}'), ("1", D1, '{"v": 11}')]))
    assert {r.game_id: (r.partition_date, r.event) for r in again.collect()} == got


def stop_at(spark, monkeypatch, statement: int):
    """Makes the session fail before its n-th statement that alters a table."""
    run, left = type(spark).sql, [statement]

    def sql(self, query, *args, **kwargs):
        if query.startswith("ALTER TABLE"):
            left[0] -= 1
            if left[0] < 0:
                raise InterruptedError(query)
        return run(self, query, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", sql)


@pytest.mark.parametrize("statement", range(3))
def test_a_stopped_upsert_loses_no_row_and_its_replay_completes_it(spark, monkeypatch, statement):
    store = runs.fresh_store(spark, "stopped-upsert")
    jobs.upsert_raw_table(store, frame(spark, [("1", D1, "a"), ("2", D1, "b"), ("3", D2, "c")]), frame(spark, []))
    change = frame(spark, [("3", D3, "cc"), ("1", D1, "aa")])
    with monkeypatch.context() as patch:
        stop_at(spark, patch, statement)
        with pytest.raises(InterruptedError):
            jobs.upsert_raw_table(store, None, change)
    assert {r.game_id for r in jobs.raw_table(store).read().collect()} == {"1", "2", "3"}
    rows = jobs.upsert_raw_table(store, None, change).collect()
    assert sorted((r.game_id, r.partition_date, r.event) for r in rows) == [("1", D1, "aa"), ("2", D1, "b"), ("3", D3, "cc")]


@pytest.mark.parametrize("statement", range(2))
def test_a_stopped_first_load_starts_over(spark, monkeypatch, statement):
    store = runs.fresh_store(spark, "stopped-load")
    seed = frame(spark, [("1", D1, "a"), ("2", D2, "b")])
    with monkeypatch.context() as patch:
        stop_at(spark, patch, statement)
        with pytest.raises(InterruptedError):
            jobs.upsert_raw_table(store, seed, frame(spark, []))
    assert jobs.upsert_raw_table(store, seed, frame(spark, [])).count() == 2
