"""What plays are worth: their chance to lead to the period's next goal, for either team.

Plays are moves of a Markov chain between kinds of play. Spark counts the moves.
What is left is one equation for each kind and team; there are as many as the
feed has kinds of play (some dozens), whatever the number of games, so they are
solved at once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

GOAL = "goal"
VALUES = "type_desc_key string, zone_code string, plays bigint, p_for double, p_against double"


def moves(plays: DataFrame) -> DataFrame:
    """How often a kind of play is followed by another one, by the same or the other team, or by nothing.

    Columns: type_desc_key, zone_code, next (kind, or NULL at the period's end), same_team, n.
    """
    fields = ["sort_order", "event_id", "type_desc_key", "zone_code", "event_owner_team_id"]
    order = Window.partitionBy("game_id", "period_number").orderBy(*(F.asc_nulls_last(c) for c in fields))
    known = plays.where("type_desc_key is not null and event_owner_team_id is not null and period_number is not null")
    after = F.lead(F.struct("type_desc_key", "zone_code", "event_owner_team_id")).over(order)
    followed = known.select("type_desc_key", "zone_code", "event_owner_team_id", after.alias("after")).where(F.col("type_desc_key") != GOAL)
    kind = F.when(F.col("after").isNotNull(), F.struct("after.type_desc_key", "after.zone_code"))
    same = F.col("after.event_owner_team_id") == F.col("event_owner_team_id")
    return followed.groupBy("type_desc_key", "zone_code", kind.alias("next"), same.alias("same_team")).agg(F.count("*").alias("n"))


def play_values(plays: DataFrame) -> DataFrame:
    """Per kind of play (its type and zone): how many there are, and the chances that the play's
    own team, or the other one, scores before the period ends."""
    counted = moves(plays).collect()
    kinds = {k: i for i, k in enumerate(sorted({(r.type_desc_key, r.zone_code) for r in counted}, key=repr))}
    n = len(kinds)
    total, step, scored = np.zeros(n), np.zeros((2 * n, 2 * n)), np.zeros(2 * n)
    for r in counted:
        i = kinds[r.type_desc_key, r.zone_code]
        total[i] += r.n
        if r.next is None:
            continue
        # Row i: the play's team scores; row n + i: the other team does.
        if r.next.type_desc_key == GOAL:
            scored[i if r.same_team else n + i] += r.n
        else:
            j = kinds[tuple(r.next)]
            step[i, j if r.same_team else n + j] += r.n
            step[n + i, n + j if r.same_team else j] += r.n
    share = np.tile(total, 2)
    chance = np.linalg.solve(np.eye(2 * n) - step / share[:, None], scored / share) if n else scored
    rows = [(*kind, int(total[i]), float(chance[i]), float(chance[n + i])) for kind, i in kinds.items()]
    return plays.sparkSession.createDataFrame(rows, VALUES)
