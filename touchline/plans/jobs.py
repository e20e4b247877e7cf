"""Ready-to-run jobs over a folder of landed Parquet tables.

Each job takes a session and the folder holding ``feed_lines``,
``match_documents``, ``warehouse_teams`` and ``warehouse_players`` and returns
a DataFrame. Jobs that store tables or write reports do so in a new folder
under the session's shared checkpoint folder. The jobs only wire tables to
operators; the work itself is in the operator modules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import (
    compaction,
    constraints,
    dimensions,
    facts,
    formations,
    fragments,
    history,
    intensity,
    movement,
    possession,
    quality,
    similarity,
    space,
    spread,
    threat,
)
from touchline.plans import histories, load, refresh, reports
from touchline.session import new_work_dir
from touchline.sources import documents, feed, tables, text_files


class Inputs:
    """The landed tables of one folder and the frames derived from them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @property
    def feed(self) -> DataFrame:
        return tables.feed_lines(self.spark, self.folder)

    @property
    def frames(self) -> DataFrame:
        """Parsed good lines, copies included."""
        return feed.good_frames(self.feed)

    @property
    def distinct_frames(self) -> DataFrame:
        """Parsed good lines, one per (source_file, line_no), without object lists."""
        return self.frames.drop("data").dropDuplicates(["source_file", "line_no"])

    @property
    def documents(self) -> DataFrame:
        return tables.match_documents(self.spark, self.folder)

    @property
    def first_documents(self) -> DataFrame:
        return documents.first_match_documents(self.documents)

    @property
    def match_end(self) -> DataFrame:
        return feed.match_end_time(self.frames)

    @property
    def player_info(self) -> DataFrame:
        return documents.player_info(self.first_documents, self.match_end)

    @property
    def spatial(self) -> DataFrame:
        return facts.spatial_fact(self.frames)

    @property
    def possession(self) -> DataFrame:
        return facts.possession_fact(self.frames, self.player_info)

    @property
    def performance(self) -> DataFrame:
        return facts.player_performance_fact(self.player_info)

    @property
    def roster(self) -> DataFrame:
        """Distinct (match_id, trackable_object, player_id, team_id) of the first documents."""
        return documents.roster_objects(self.first_documents)

    def star(self) -> load.StarInputs:
        return load.StarInputs.of(self.feed, self.documents)

    def stored_star(self) -> load.StarInputs:
        """The same over observations written to a new work folder, so reports that use them often parse the feed once."""
        path = f"{new_work_dir(self.spark, 'observations')}/rows"
        feed.frame_observations(self.frames).write.parquet(path)
        return load.StarInputs.of_observations(self.spark.read.parquet(path), self.documents)


# Ingest -----------------------------------------------------------------


def parse_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return feed.parse_feed_lines(Inputs(spark, folder).frames)


def reject_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Store the bad lines (``lines``) and their number per file (``per_file``) in a new work folder; return the lines."""
    work = new_work_dir(spark, "feed_rejects")
    feed.reject_feed_lines(Inputs(spark, folder).feed).write.parquet(f"{work}/lines")
    rejects = spark.read.parquet(f"{work}/lines")
    feed.rejects_per_file(rejects).write.parquet(f"{work}/per_file")
    return rejects


def read_metadata_files(spark: SparkSession, folder: str) -> DataFrame:
    """One flat row per readable metadata file under ``folder``; the paths of the others are stored in a new work folder."""
    found, rejects = documents.read_metadata_files(spark, folder)
    rejects.write.parquet(f"{new_work_dir(spark, 'metadata_rejects')}/files")
    return documents.metadata_overview(found)


def read_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per good line of the feed files under ``folder``.

    The bad lines, with file, position and reason, and their number per file are stored in a new work folder.
    """
    frames, rejects = text_files.read_feed_files(spark, folder)
    work = new_work_dir(spark, "feed_file_rejects")
    rejects.write.parquet(f"{work}/lines")
    feed.rejects_per_file(spark.read.parquet(f"{work}/lines")).write.parquet(f"{work}/per_file")
    return frames


def tracking_observations(spark: SparkSession, folder: str) -> DataFrame:
    return feed.tracking_observations(Inputs(spark, folder).frames)


def match_end_time(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).match_end


def player_info(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).player_info.select(*documents.PLAYER_INFO_COLUMNS)


def clock_to_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return documents.clock_minutes(Inputs(spark, folder).first_documents)


# Star schema ------------------------------------------------------------


def _dimension(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Rows of a dimension; its rule breakers are stored in the quarantine table of a new work folder."""
    first = Inputs(spark, folder).first_documents
    broken = dimensions.dimension_violations(first).where(F.col("table_name") == table)
    load.quarantine(spark, new_work_dir(spark, table), broken)
    return getattr(dimensions, table)(first)


def team_dim(spark: SparkSession, folder: str) -> DataFrame:
    """One valid row per team; teams that break the stored rules go to quarantine."""
    return _dimension(spark, folder, "team_dim")


def player_dim(spark: SparkSession, folder: str) -> DataFrame:
    """One valid row per player; players that break the stored rules go to quarantine."""
    return _dimension(spark, folder, "player_dim")


def match_dim(spark: SparkSession, folder: str) -> DataFrame:
    """One valid row per match; matches that break the stored rules go to quarantine."""
    return _dimension(spark, folder, "match_dim")


def spatial_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid positions; those without period or clock go to quarantine. The feed is parsed once for both."""
    star = Inputs(spark, folder).stored_star()
    load.quarantine(spark, new_work_dir(spark, "spatial_fact"), facts.spatial_violations_of(star.positions))
    return star.builder("spatial_fact")


def possession_fact(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).possession


def player_performance_fact(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).performance


def surrogate_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return facts.surrogate_key_collisions(inputs.frames, inputs.player_info)


def reference_exact_hash_ids(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return facts.loader_compatible_ids(inputs.frames, inputs.player_info)


def reject_star_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Store every rule breaker in the quarantine table of a new work folder and return that table."""
    warehouse = new_work_dir(spark, "reject_star_rows")
    load.quarantine(spark, warehouse, Inputs(spark, folder).star().violations())
    return spark.read.parquet(load.table_path(warehouse, load.QUARANTINE))


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    return constraints.check_constraints(Inputs(spark, folder).star().violations())


def _seeded_warehouse(spark: SparkSession, inputs: Inputs, purpose: str) -> str:
    warehouse = new_work_dir(spark, purpose)
    load.create_tables(spark, warehouse)
    load.seed_table(spark, warehouse, "team_dim", tables.warehouse_teams(spark, inputs.folder))
    load.seed_table(spark, warehouse, "player_dim", tables.warehouse_players(spark, inputs.folder))
    return warehouse


def load_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Load all six tables into a new warehouse that starts with the stored teams and players."""
    inputs = Inputs(spark, folder)
    warehouse = _seeded_warehouse(spark, inputs, "load_star_schema")
    return load.load_star_schema(spark, inputs.feed, inputs.documents, warehouse)


def _appended(spark: SparkSession, folder: str, table: str, stored: DataFrame, builder: DataFrame) -> DataFrame:
    warehouse = new_work_dir(spark, f"append_{table}")
    load.seed_table(spark, warehouse, table, stored)
    load.append_new(spark, warehouse, table, builder)
    return load.read_stored(spark, warehouse, table).join(stored.select("id"), "id", "left_anti")


def append_new_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Append the team rows whose id is not stored yet; returns the rows appended."""
    inputs = Inputs(spark, folder)
    stored = tables.warehouse_teams(spark, folder)
    return _appended(spark, folder, "team_dim", stored, dimensions.team_dim(inputs.first_documents))


def append_new_players(spark: SparkSession, folder: str) -> DataFrame:
    """Append the player rows whose id is not stored yet; returns the rows appended."""
    inputs = Inputs(spark, folder)
    stored = tables.warehouse_players(spark, folder)
    return _appended(spark, folder, "player_dim", stored, dimensions.player_dim(inputs.first_documents))


def backfill_by_delivery_day(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    warehouse = new_work_dir(spark, "backfill_by_delivery_day")
    return load.backfill_teams_by_day(spark, inputs.documents, tables.warehouse_teams(spark, folder), warehouse)


# Intensity and spread ---------------------------------------------------


def intensity_by_match(spark: SparkSession, folder: str) -> DataFrame:
    return intensity.intensity_by_match(Inputs(spark, folder).spatial)


def intensity_by_period(spark: SparkSession, folder: str) -> DataFrame:
    return intensity.intensity_by_period(Inputs(spark, folder).spatial)


def intensity_report(spark: SparkSession, folder: str) -> DataFrame:
    """The intensity report, written as one CSV file under the work folder and read back from it."""
    report = intensity.intensity_report(intensity.intensity_by_match(Inputs(spark, folder).spatial))
    path = f"{new_work_dir(spark, 'reports')}/actions"
    reports.write_report_csv(report, path)
    return reports.read_report_csv(spark, path, "intense_class string, actions bigint")


def refresh_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The intensity and spread reports, refreshed hour by hour in a new work folder as the feed arrived."""
    return refresh.refresh_by_hour(tables.read_table(spark, folder, tables.FEED_LINES), new_work_dir(spark, "refresh_reports"))


def object_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return spread.object_centroids(Inputs(spark, folder).spatial)


def collect_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return spread.collect_centroids(spread.object_centroids(Inputs(spark, folder).spatial))


def spread_by_match(spark: SparkSession, folder: str) -> DataFrame:
    return spread.spread_by_match(Inputs(spark, folder).spatial)


def spread_count_once(spark: SparkSession, folder: str) -> DataFrame:
    return spread.spread_by_match(Inputs(spark, folder).spatial, count_once=True)


def spread_by_team(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return spread.spread_by_team(inputs.spatial, inputs.player_info.where(F.col("trackable_object").isNotNull()))


def team_compactness(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return spread.team_compactness(inputs.spatial, inputs.player_info.where(F.col("trackable_object").isNotNull()))


def spread_report(spark: SparkSession, folder: str) -> DataFrame:
    """The spread report, written as one CSV file under the work folder and read back from it."""
    report = spread.spread_report(spread.spread_by_match(Inputs(spark, folder).spatial))
    path = f"{new_work_dir(spark, 'reports')}/spread"
    reports.write_report_csv(report, path)
    return reports.read_report_csv(spark, path, "spread_class string, spread float")


# Possession -------------------------------------------------------------


def possession_side_to_team(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return possession.possession_side_to_team(inputs.distinct_frames, inputs.first_documents)


def possession_share(spark: SparkSession, folder: str) -> DataFrame:
    return possession.possession_share(Inputs(spark, folder).possession)


def possession_by_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return possession.possession_by_bucket(Inputs(spark, folder).possession)


def possession_spells(spark: SparkSession, folder: str) -> DataFrame:
    return possession.possession_spells(Inputs(spark, folder).distinct_frames).drop("start_frame")


def possession_turnovers(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    spells = possession.possession_spells(inputs.distinct_frames)
    return possession.possession_turnovers(spells, inputs.player_info)


def pass_network(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return possession.pass_network(possession.possession_spells(inputs.distinct_frames), inputs.roster)


def holder_pressure(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return possession.holder_pressure(inputs.frames, inputs.roster)


# Team shape and space ----------------------------------------------------


def formation_roles(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return formations.formation_roles(inputs.spatial, inputs.roster)


def controlled_area(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return space.controlled_area(inputs.spatial, inputs.roster)


def possession_value(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return threat.possession_value(inputs.frames, inputs.roster, tables.read_table(spark, folder, tables.PITCH_ENDS))


# Movement and coverage ---------------------------------------------------


def peak_distance(spark: SparkSession, folder: str) -> DataFrame:
    return movement.peak_distance(Inputs(spark, folder).spatial)


def resampled_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return movement.resampled_tracks(Inputs(spark, folder).spatial)


def compact_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """The compact track table, written to a new work folder and read back from it."""
    path = f"{new_work_dir(spark, 'compact_tracks')}/tracks"
    compaction.compact_tracks(Inputs(spark, folder).spatial).write.parquet(path)
    return spark.read.parquet(path)


def link_track_fragments(spark: SparkSession, folder: str) -> DataFrame:
    """Links between track fragments, settled round by round in a new work folder."""
    return fragments.link_track_fragments(Inputs(spark, folder).spatial, new_work_dir(spark, "track_links"))


def similar_movement(spark: SparkSession, folder: str) -> DataFrame:
    """The five most similar performances by other players, searched in a new work folder."""
    inputs = Inputs(spark, folder)
    roster = documents.roster_entries(inputs.first_documents).withColumnRenamed("id", "player_id")
    paths = similarity.player_paths(inputs.spatial, roster, tables.read_table(spark, folder, tables.PITCH_ENDS))
    return similarity.similar_movement(paths, new_work_dir(spark, "similar_movement"))


def distance_covered(spark: SparkSession, folder: str) -> DataFrame:
    return movement.distance_covered(Inputs(spark, folder).spatial)


def ball_speed(spark: SparkSession, folder: str) -> DataFrame:
    return movement.ball_speed(Inputs(spark, folder).spatial)


def pitch_control_share(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return movement.pitch_control_share(inputs.spatial, inputs.player_info.where(F.col("trackable_object").isNotNull()))


def position_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return movement.position_heatmap(Inputs(spark, folder).spatial)


def average_positions(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return movement.average_positions(inputs.spatial, inputs.player_info.where(F.col("trackable_object").isNotNull()))


def object_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return movement.object_coverage(Inputs(spark, folder).spatial)


def approx_objects_per_match(spark: SparkSession, folder: str) -> DataFrame:
    return movement.approx_objects_per_match(Inputs(spark, folder).spatial)


def approx_position_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return movement.approx_position_quantiles(Inputs(spark, folder).spatial)


def unrostered_objects(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return movement.unrostered_objects(inputs.spatial, inputs.roster)


# Feed and document quality ---------------------------------------------


def late_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_feed_lines(Inputs(spark, folder).distinct_frames)


def frame_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return quality.frame_gaps(Inputs(spark, folder).distinct_frames)


def duplicate_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_feed_lines(Inputs(spark, folder).feed)


def roster_issues(spark: SparkSession, folder: str) -> DataFrame:
    return quality.roster_issues(Inputs(spark, folder).first_documents)


def metadata_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return quality.metadata_corrections(Inputs(spark, folder).documents)


# Histories and season tables -------------------------------------------


def team_history(spark: SparkSession, folder: str) -> DataFrame:
    """The team history, merged into a new work folder in the order in which documents were delivered."""
    return histories.merge_by_delivery_day(Inputs(spark, folder).documents, new_work_dir(spark, "histories"), "team_history")


def player_history(spark: SparkSession, folder: str) -> DataFrame:
    """The player history, merged into a new work folder in the order in which documents were delivered."""
    return histories.merge_by_delivery_day(Inputs(spark, folder).documents, new_work_dir(spark, "histories"), "player_history")


def standings(spark: SparkSession, folder: str) -> DataFrame:
    return history.standings(Inputs(spark, folder).first_documents)


def seconds_played_season(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return reports.seconds_played_season(inputs.performance, dimensions.match_dim(inputs.first_documents))


def team_season_report(spark: SparkSession, folder: str) -> DataFrame:
    star = Inputs(spark, folder).stored_star()
    return reports.team_season_report(
        star.first_documents,
        possession.possession_share(star.builder("possession_fact")),
        _player_matches(star),
        spread.spread_by_team(star.builder("spatial_fact"), documents.roster_objects(star.first_documents)),
    )


def match_summary(spark: SparkSession, folder: str) -> DataFrame:
    star = Inputs(spark, folder).stored_star()
    return reports.match_summary(
        star.first_documents,
        feed.match_end_time(star.observations),
        intensity.intensity_by_match(star.builder("spatial_fact")),
        possession.possession_share(star.builder("possession_fact")),
    )


def _player_matches(star: load.StarInputs) -> DataFrame:
    performance = star.builder("player_performance_fact")
    return reports.player_match_report(performance, star.player_info, movement.path_totals(star.builder("spatial_fact")))


def player_match_report(spark: SparkSession, folder: str) -> DataFrame:
    return _player_matches(Inputs(spark, folder).stored_star())


def player_workload(spark: SparkSession, folder: str) -> DataFrame:
    star = Inputs(spark, folder).stored_star()
    return reports.player_workload(_player_matches(star), dimensions.match_candidates(star.first_documents))
