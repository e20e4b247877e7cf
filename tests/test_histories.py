"""Histories merged from documents in any order, against one computation over all of them."""

import datetime as dt
import random

import pytest

from tests.test_documents import doc
from touchline.operators import history
from touchline.plans import jobs
from touchline.schemas import MATCH_DOCUMENT
from touchline.sources import documents

START = dt.datetime(2026, 9, 2, 10, 0)


def rows(table):
    return sorted(map(tuple, table.collect()), key=repr)


@pytest.fixture(scope="module")
def season(spark):
    """Nine made-up matches of two teams; one team and one player change names back and forth."""
    names = ["Old", "Old", "New", "Old", "Old", "New", "New", "Old", "New"]
    player = dict.fromkeys((field.name for field in MATCH_DOCUMENT["players"].dataType.elementType.fields))
    made = [
        doc(100 + day, START, home=(name, "AB"), when=f"2026-09-{day + 10}T15:00:00Z", players=[player | {"id": 7, "last_name": name}] * 2)
        for day, name in enumerate(names)
    ]
    schema = f"source_file string, received_at timestamp, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in MATCH_DOCUMENT.fields)}"
    return spark.createDataFrame(made, schema).persist()


def test_jobs_equal_one_computation(spark, odd_dir):
    first = documents.first_match_documents(spark.read.parquet(f"{odd_dir}/match_documents.parquet"))
    assert rows(jobs.team_history(spark, odd_dir)) == rows(history.team_history(first)) != []
    assert rows(jobs.player_history(spark, odd_dir)) == rows(history.player_history(first)) != []
