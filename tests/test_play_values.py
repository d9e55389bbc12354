"""Play values against a chain built play by play, followed until it ends."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from python_models import expected_models
from rinkflow import runs



@pytest.mark.parametrize("which", ["medium", "odd"])
def test_play_values(spark, which, medium_dir, odd_dir):
    data_dir = medium_dir if which == "medium" else odd_dir
    periods = defaultdict(list)
    for p in expected_models(data_dir)[4]:
        if None not in (p["type_desc_key"], p["event_owner_team_id"], p["period_number"]):
            periods[p["game_id"], p["period_number"]].append(p)
    moves, count = defaultdict(Counter), Counter()
    for found in periods.values():
        found.sort(key=lambda p: [(p[c] is None, p[c] if p[c] is not None else 0) for c in ("sort_order", "event_id", "type_desc_key", "zone_code", "event_owner_team_id")])
        for p, after in zip(found, [*found[1:], None]):
            if p["type_desc_key"] != "goal":
                kind = p["type_desc_key"], p["zone_code"]
                count[kind] += 1
                to = after and ("goal" if after["type_desc_key"] == "goal" else (after["type_desc_key"], after["zone_code"]))
                moves[kind][to, bool(after) and after["event_owner_team_id"] == p["event_owner_team_id"]] += 1
    chance = {k: (0.0, 0.0) for k in count}
    for _ in range(3_000):
        chance = {
            k: tuple(
                sum(n * (float(same == own) if to == "goal" else 0.0 if to is None else chance[to][0 if same == own else 1]) for (to, same), n in moves[k].items()) / count[k]
                for own in (True, False)
            )
            for k in chance
        }
    got = {(r.type_desc_key, r.zone_code): (r.plays, r.p_for, r.p_against) for r in runs.play_values(spark, data_dir).collect()}
    assert got.keys() == count.keys() and len(got) > 5
    for k, (n, p_for, p_against) in got.items():
        assert n == count[k] and (p_for, p_against) == pytest.approx(chance[k], abs=1e-9)
