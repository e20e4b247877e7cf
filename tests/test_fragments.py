"""Linked track fragments against one pass over the sorted pairs."""

import math
from collections import defaultdict
from itertools import pairwise

import numpy as np

from tests import model
from tests.conftest import as_dicts, paths
from touchline.operators import fragments
from touchline.plans import jobs
from touchline.session import new_work_dir

POSITION = "match_id long, trackable_object long, period int, timestamp double, x double, y double"


def links_in_order(spatial):
    """Links from positions as dicts, taking the sorted pairs one after the other."""
    clocks = defaultdict(set)
    for row in spatial:
        clocks[row["match_id"], row["period"]].add(row["timestamp"])
    moment = {key: {clock: n for n, clock in enumerate(sorted(each))} for key, each in clocks.items()}
    ends, starts = defaultdict(list), defaultdict(list)
    for (match, who, period), path in paths(spatial).items():
        if who == 55:
            continue
        numbers = moment[match, period]
        starts[match, period].append((who, *path[0]))
        for a, b in pairwise(path):
            if numbers[b[0]] - numbers[a[0]] >= 3:
                ends[match, period].append((who, *a))
                starts[match, period].append((who, *b))
        ends[match, period].append((who, *path[-1]))
    links = set()
    for key, numbers in moment.items():
        pairs = [
            (round(math.dist(a[2:], b[2:]), 2), b[1], a[1], a[2], b[2], a[3], b[3], a[0], b[0])
            for a in ends[key]
            for b in starts[key]
            if 1 <= numbers[b[1]] - numbers[a[1]] <= 10
        ]
        followed, following = set(), set()
        for gap, start, end, *_, a, b in sorted(pairs):
            if (a, end) not in followed and (b, start) not in following:
                followed.add((a, end))
                following.add((b, start))
                links.add((*key, a, end, b, start, gap))
    return links


def found_links(df):
    columns = ["match_id", "period", "from_object", "from_end", "to_object", "to_start", "gap"]
    rows = [tuple(row[c] for c in columns) for row in as_dicts(df)]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_links_of_made_up_tracks(spark):
    random = np.random.default_rng(4)
    rows = []
    for who in [*range(1, 9), 55]:
        # Players on few distinct places, so that many gaps tie; each is out of sight now and then.
        seen = np.repeat(random.random(60) > 0.35, 4)
        for second in np.flatnonzero(seen):
            x, y = (random.integers(0, 4, 2) / 2 + who % 3).tolist()
            rows += [(7, who, 1 + second // 120, float(second) * 1.5, x, y)] * (1 + second % 7 // 6)
    rows = [(m, w, int(p), t, x, y) for m, w, p, t, x, y in rows] + [(8, 1, 1, 3.0, 1.0, 1.0), (8, 2, 1, 4.0, None, 1.0)]
    names = [column.split()[0] for column in POSITION.split(", ")]
    found = fragments.link_track_fragments(spark.createDataFrame(rows, POSITION), new_work_dir(spark, "links"))
    want = links_in_order([dict(zip(names, row)) for row in rows])
    assert len(want) > 20 and found_links(found) == want


def test_no_links_without_positions(spark):
    found = fragments.link_track_fragments(spark.createDataFrame([], POSITION), new_work_dir(spark, "links"))
    assert found.isEmpty()


def test_links_of_matches(spark, odd_dir, odd):
    want = links_in_order(model.spatial_fact(odd["frames"]))
    assert want and found_links(jobs.link_track_fragments(spark, odd_dir)) == want


def test_links_rejoin_one_players_track(spark):
    # Two made-up players run in parallel, 20 metres apart, and both leave the view for five moments.
    rows = [(1, who, 1, float(t), t * 0.5, 20.0 * who) for who in (1, 2) for t in range(40) if not 15 <= t + who < 20]
    rows += [(1, 55, 1, float(t), 0.0, 0.0) for t in range(40)]
    found = fragments.link_track_fragments(spark.createDataFrame(rows, POSITION), new_work_dir(spark, "links"))
    assert found_links(found) == {(1, 1, who, 14.0 - who, who, 20.0 - who, 3.0) for who in (1, 2)}


def test_positions_are_shuffled_once_and_pairs_never(spark):
    rows = [(1, who, 1, float(t), t * 0.5, 20.0 * who) for who in (1, 2) for t in range(40) if (t + who) % 7 > 3]
    borders = fragments.track_borders(spark.createDataFrame(rows, POSITION))
    assert borders._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    ends = fragments.track_fragments(borders)
    assert "Join" not in fragments.mutual_links(spark.createDataFrame(ends.collect(), ends.schema))._jdf.queryExecution().executedPlan().toString()


def test_tracks_are_whole_across_blocks(spark):
    # A made-up track breaks off once inside a block of clock and once across a border of blocks.
    rows = [(1, 1, 1, float(t), float(t), 0.0) for t in range(40) if t not in (5, 6, 7, 19, 20, 21)]
    rows += [(1, 55, 1, float(t), 0.0, 0.0) for t in range(40)]
    borders = fragments.track_borders(spark.createDataFrame(rows, POSITION), block_seconds=10)
    found = {(row["kind"], row["timestamp"], row["moment"]) for row in fragments.track_fragments(borders).collect()}
    want = {("start", 0.0), ("end", 4.0), ("start", 8.0), ("end", 18.0), ("start", 22.0), ("end", 39.0)}
    assert found == {(kind, clock, int(clock) + 1) for kind, clock in want}
