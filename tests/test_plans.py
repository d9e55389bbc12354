"""Physical-plan properties of the models: no Python evaluation anywhere,
and no shuffle in the row-wise models (a round-robin spread of a narrow
scan is the only exchange allowed)."""

from __future__ import annotations

import re

import pytest

from rinkflow import runs
from rinkflow.plans import models as M
from rinkflow.sources import tables as T


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["stg_games", "games", "roster", "plays", "teams"])
def test_models_plan_without_python_or_key_shuffles(spark, small_dir, name):
    built = M.build_all(T.game_data(spark, small_dir))
    plan = plan_of(built[name])
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    if name != "teams":
        assert "hashpartitioning" not in plan
    assert plan.count("parseJson") == 1


@pytest.mark.parametrize(("name", "keys"), [("ingest_counts", {"game_id"}), ("load_history", {"game_id, fetched_at", "run_at, game_id"})])
def test_loads_do_not_gather_documents_on_the_driver(spark, small_dir, name, keys):
    plan = re.sub(r"#\d+L?", "", plan_of(getattr(runs, name)(spark, small_dir)))
    joins = re.findall(r"(\w+Join) \[([^]]*)\], \[[^]]*\], (Inner|LeftOuter)", plan)
    assert {k for kind, k, _ in joins if kind == "SortMergeJoin"} >= keys
    assert not {k for kind, k, _ in joins if kind == "BroadcastHashJoin"} & keys
