import os
from collections import defaultdict
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from tests import model
from touchline.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="touchline-tests", shuffle_partitions=4)
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(data_dir) -> str:
    return f"{data_dir}/odd"


def parquet_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def as_dicts(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


@pytest.fixture(scope="module")
def odd(odd_dir):
    """Frames, first documents, teams by object and paths of the odd tables, computed in plain Python."""
    frames = model.frames(parquet_rows(odd_dir, "feed_lines"))
    docs = model.first_documents(parquet_rows(odd_dir, "match_documents"))
    teams = defaultdict(set)
    for doc in docs:
        for player in model.roster(doc):
            if player["trackable_object"] is not None:
                teams[doc["id"], player["trackable_object"]].add(player["team_id"])
    teams = {key: next(iter(each)) for key, each in teams.items() if len(each) == 1 and None not in each}
    return dict(frames=frames, docs=docs, teams=teams, paths=paths(model.spatial_fact(frames)))


def paths(spatial):
    """Mean positions by clock for each match, object and period."""
    points = defaultdict(lambda: defaultdict(list))
    for row in spatial:
        if row["x"] is not None and row["y"] is not None:
            points[row["match_id"], row["trackable_object"], row["period"]][row["timestamp"]].append((row["x"], row["y"]))
    mean = lambda places: tuple(fmean(values) for values in zip(*places))
    return {key: [(clock, *mean(places)) for clock, places in sorted(clocks.items())] for key, clocks in points.items()}
