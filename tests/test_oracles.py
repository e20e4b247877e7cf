"""The jobs against SQL statements of the same results, run by DuckDB on the same Parquet tables."""

import math

import duckdb
import pytest

from touchline.operators.dimensions import MATCH_DIM_SQL, NEW_TEAMS_SQL, PLAYER_DIM_SQL, TEAM_DIM_SQL
from touchline.operators.history import STANDINGS_SQL
from touchline.operators.quality import DUPLICATE_FEED_LINES_SQL
from touchline.plans import jobs
from touchline.sources.documents import CLOCK_MINUTES_SQL

TABLES = ["feed_lines", "match_documents", "warehouse_teams", "warehouse_players"]
CASES = [
    ("standings", jobs.standings, STANDINGS_SQL),
    ("team_dim", jobs.team_dim, TEAM_DIM_SQL),
    ("append_new_teams", jobs.append_new_teams, NEW_TEAMS_SQL),
    ("duplicate_feed_lines", jobs.duplicate_feed_lines, DUPLICATE_FEED_LINES_SQL),
    ("match_dim", jobs.match_dim, MATCH_DIM_SQL),
    ("player_dim", jobs.player_dim, PLAYER_DIM_SQL),
    ("clock_to_minutes", jobs.clock_to_minutes, CLOCK_MINUTES_SQL),
]


def normal(value):
    if isinstance(value, float):
        value = None if math.isnan(value) else round(value, 9)
    return (value is not None, "" if value is None else value)


@pytest.mark.parametrize("folder_name", ["odd", "sf0.001"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_dir, folder_name, name, job, sql):
    folder = f"{data_dir}/{folder_name}"
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    want = con.execute(sql)
    columns = [d[0] for d in want.description]
    want_rows = sorted(tuple(normal(v) for v in row) for row in want.fetchall())
    got = job(spark, folder)
    assert got.columns == columns
    got_rows = sorted(tuple(normal(r[c]) for c in columns) for r in got.collect())
    assert got_rows == want_rows
