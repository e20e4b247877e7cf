"""Formation roles: the shape a team really played, and who filled which place in it.

A snapshot is a team's players at their mean positions over two minutes of clock, seen from the team's middle. Roles start
at the usual places of the players seen most. Then two steps alternate until nothing changes: each snapshot hands its
players to different roles at the least total squared distance, and each role moves to the mean of what it was given.

Spark reduces the positions to snapshots first. One task then settles one team's period, whose rows are bounded by its
roster and its clock, not by the frame rate or the number of matches.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.buckets import SPREAD_WIDTH, time_bucket
from touchline.operators.possession import rostered_positions

ROLES = 11
ROLE_SCHEMA = (
    "match_id bigint, team_id bigint, period int, role bigint, trackable_object bigint, snapshots bigint, "
    "role_x double, role_y double"
)


def cheapest_pairs(costs: np.ndarray) -> np.ndarray:
    """The column paired with each row (-1 for none): as many pairs as possible, at the least total cost.

    Rows enter one by one, each along the cheapest chain of exchanges that frees a column for it. Prices on rows and
    columns keep every cost difference along a chain at zero or more.
    """
    rows, columns = costs.shape
    if rows > columns:
        row_of = cheapest_pairs(costs.T)
        column_of = np.full(rows, -1)
        column_of[row_of] = np.arange(columns)
        return column_of
    favourite = costs.argmin(axis=1)
    if len(set(favourite.tolist())) == rows:
        return favourite
    row_price, column_price = np.zeros(rows), np.zeros(columns)
    column_of, row_of = np.full(rows, -1), np.full(columns, -1)
    for entering in range(rows):
        reach, came_from = np.full(columns, np.inf), np.full(columns, -1)
        settled = np.zeros(columns, bool)
        row, spent = entering, 0.0
        while row >= 0:
            through = spent + costs[row] - row_price[row] - column_price
            nearer = ~settled & (through < reach)
            reach[nearer], came_from[nearer] = through[nearer], row
            column = int(np.where(settled, np.inf, reach).argmin())
            settled[column], spent = True, reach[column]
            row = row_of[column]
        slack = np.where(settled, spent - np.where(settled, reach, 0.0), 0.0)
        held = settled & (row_of >= 0)
        row_price[entering] += spent
        row_price[row_of[held]] += slack[held]
        column_price -= slack
        while column >= 0:
            row = came_from[column]
            row_of[column] = row
            column_of[row], column = column, column_of[row]
    return column_of


def settle_roles(team: pd.DataFrame, roles: int) -> pd.DataFrame:
    """Roles of one team's period from rows of ``snapshot``, ``trackable_object``, ``x`` and ``y``."""
    team = team.sort_values(["snapshot", "trackable_object"], ignore_index=True)
    places = (team[["x", "y"]] - team.groupby("snapshot")[["x", "y"]].transform("mean")).to_numpy()
    players = pd.DataFrame(places, columns=["x", "y"]).groupby(team["trackable_object"]).agg(
        seen=("x", "size"), x=("x", "mean"), y=("y", "mean")
    )
    players = players.sort_values("seen", ascending=False, kind="stable").head(roles)
    centres = players[["x", "y"]].to_numpy().copy()
    snapshots = list(team.groupby("snapshot").indices.values())
    role, earlier = np.full(len(team), -1), set()
    # The total distance falls with every change; remembering the assignments also ends a swap between exact ties.
    while role.tobytes() not in earlier:
        earlier.add(role.tobytes())
        role = role.copy()
        for rows in snapshots:
            apart = places[rows, None] - centres
            role[rows] = cheapest_pairs((apart**2).sum(axis=2))
        for each in np.unique(role[role >= 0]):
            centres[each] = places[role == each].mean(axis=0)
    filled = team[role >= 0].assign(index=role[role >= 0])
    found = filled.groupby(["match_id", "team_id", "period", "index", "trackable_object"]).size().reset_index(name="snapshots")
    index = found.pop("index").to_numpy()
    return found.assign(role=players.index.to_numpy()[index], role_x=centres[index, 0], role_y=centres[index, 1])


def formation_roles(
    spatial: DataFrame, roster: DataFrame, width: int = SPREAD_WIDTH, roles: int = ROLES
) -> DataFrame:
    """One row per match, team, period, role and object that filled it, with the number of snapshots it did so.

    A role is named by the object whose usual place it started from. Objects on no roster or on two teams' take no part.
    """
    snapshots = (
        rostered_positions(spatial, roster)
        .groupBy("match_id", "team_id", "period", time_bucket(F.col("timestamp"), width).alias("snapshot"), "trackable_object")
        .agg(F.avg("x").alias("x"), F.avg("y").alias("y"))
    )
    columns = [column.split()[0] for column in ROLE_SCHEMA.split(", ")]
    return snapshots.groupBy("match_id", "team_id", "period").applyInPandas(
        lambda team: settle_roles(team, roles)[columns], ROLE_SCHEMA
    )
