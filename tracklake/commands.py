"""Registry of the CLI's jobs, reports and streams, with their argument resolvers."""

import inspect
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tracklake.analytics import history, networks, similarity, sketches, summaries
from tracklake.errors import LakeError
from tracklake.functions.days import run_day
from tracklake.lake import Lake
from tracklake.models import embeddings, forecast, recommend, removal, segments
from tracklake.plans import (
    backfill,
    batches,
    daily,
    derived,
    erasure,
    evolution,
    ingest,
    maintenance,
    refresh,
    rejections,
)
from tracklake.quality import reconciliation, status, validation
from tracklake.sources.inference import detect_schema_drift
from tracklake.sources.landing import read_folder, stream_folder
from tracklake.sources.table import Table
from tracklake.streaming import aggregates, loads
from tracklake.streaming.current import CurrentTable
from tracklake.streaming.runtime import BATCH_BYTES, StreamConfig


@dataclass(frozen=True)
class CommandContext:
    """Context for one command invocation. Its methods resolve the command's arguments."""

    name: str
    lake: Lake
    run_time: datetime
    input_path: str | None = None
    interval: str | None = None
    accounts: Sequence[str] = ()
    target_bytes: int = maintenance.TARGET_FILE_BYTES

    def whole_lake(self) -> Lake:
        return self.lake

    def time(self) -> datetime:
        return self.run_time

    def day(self) -> str:
        return run_day(self.run_time)

    def landing(self) -> str:
        return self.lake.landing

    def files(self) -> DataFrame:
        return read_folder(self.lake.spark, self.lake.landing)

    def all_files(self) -> DataFrame:
        return read_folder(self.lake.spark, self.lake.landing, with_empty_files=True)

    def file_stream(self) -> DataFrame:
        return stream_folder(self.lake.spark, self.lake.landing, BATCH_BYTES)

    def bronze(self) -> Table:
        return self.lake.bronze

    def silver(self) -> Table:
        return self.lake.silver

    def input(self) -> Table:
        if self.input_path is None:
            raise LakeError(f"{self.name} needs --input")
        return Table(self.lake.spark, self.input_path)

    def input_if_given(self) -> Table | None:
        return self.input() if self.input_path else None

    def named_accounts(self) -> Sequence[str]:
        if not self.accounts:
            raise LakeError(f"{self.name} needs --accounts")
        return self.accounts

    def file_size(self) -> int:
        return self.target_bytes

    def current(self) -> CurrentTable:
        return CurrentTable(self.lake.spark, self.lake.path(f"current/{self.name}"))

    def schedule(self) -> StreamConfig:
        return StreamConfig(self.lake.path(f"progress/{self.name}"), self.interval)


ArgumentResolver = Callable[[CommandContext], object]


class Command:
    """A library function paired with a resolver for each of its arguments."""

    def __init__(self, function: Callable, *resolvers: ArgumentResolver):
        self.function = function
        self.arguments = resolvers
        self.summary = inspect.getdoc(function).splitlines()[0].replace("``", "")

    def __call__(self, ctx: CommandContext):
        return self.function(*(resolver(ctx) for resolver in self.arguments))


def table(*table_args: str | None) -> ArgumentResolver:
    """Return a resolver for an additional lake table, forwarding arguments to ``Lake.table``."""
    return lambda ctx: ctx.lake.table(*table_args)


def table_reader(resolve_table: ArgumentResolver) -> ArgumentResolver:
    return lambda ctx: resolve_table(ctx).read()


def stream(resolve_table: ArgumentResolver) -> ArgumentResolver:
    return lambda ctx: resolve_table(ctx).stream(BATCH_BYTES)


BRONZE = table_reader(CommandContext.bronze)
SILVER = table_reader(CommandContext.silver)
INPUT = table_reader(CommandContext.input)

JOBS = {
    "init": Command(Lake.create, CommandContext.whole_lake),
    "daily": Command(daily.daily_run, CommandContext.whole_lake, CommandContext.time),
    "bootstrap": Command(
        daily.bootstrap_lake, CommandContext.whole_lake, CommandContext.time
    ),
    "ingest": Command(
        ingest.ingest_bronze,
        CommandContext.landing,
        CommandContext.bronze,
        CommandContext.time,
    ),
    "ingest-new-versions": Command(
        ingest.ingest_new_versions,
        CommandContext.files,
        CommandContext.bronze,
        CommandContext.time,
    ),
    "ingest-latest-wins": Command(
        ingest.ingest_latest_wins,
        CommandContext.files,
        CommandContext.bronze,
        CommandContext.time,
    ),
    "refresh": Command(
        refresh.refresh_silver,
        CommandContext.bronze,
        CommandContext.silver,
        CommandContext.time,
    ),
    "load-direct": Command(
        daily.load_direct,
        CommandContext.landing,
        table("direct_bronze", None),
        CommandContext.silver,
        CommandContext.time,
    ),
    "backfill": Command(
        backfill.backfill_runs,
        CommandContext.all_files,
        INPUT,
        CommandContext.bronze,
        CommandContext.silver,
    ),
    "migrate": Command(ingest.migrate_legacy, INPUT, CommandContext.bronze),
    "merge-batches": Command(
        batches.upsert_batches,
        INPUT,
        CommandContext.silver,
        table("refused_batches", "run_id"),
    ),
    "adopt-new-fields": Command(
        evolution.adopt_new_fields,
        CommandContext.files,
        CommandContext.bronze,
        CommandContext.silver,
    ),
    "append-evolving": Command(evolution.append_evolving, INPUT, CommandContext.silver),
    "flatten-evolving": Command(
        evolution.flatten_evolving,
        CommandContext.files,
        table("evolving_tracks"),
        CommandContext.time,
    ),
    "rebuild": Command(maintenance.rebuild_silver, BRONZE, CommandContext.silver),
    "dedupe": Command(maintenance.dedupe_silver, CommandContext.silver),
    "resolve-rejected": Command(rejections.resolve_rejected, CommandContext.silver),
    "compact-bronze": Command(
        maintenance.compact, CommandContext.bronze, CommandContext.file_size
    ),
    "compact-silver": Command(
        maintenance.compact, CommandContext.silver, CommandContext.file_size
    ),
    "erase-accounts": Command(
        erasure.erase_accounts,
        CommandContext.bronze,
        CommandContext.input_if_given,
        CommandContext.silver,
        CommandContext.named_accounts,
    ),
    "clear-bronze": Command(Table.clear, CommandContext.bronze),
    "clear-silver": Command(Table.clear, CommandContext.silver),
    "build-items": Command(derived.build_playlist_items, BRONZE, table("items")),
    "build-catalog": Command(
        derived.build_catalog, SILVER, lambda ctx: ctx.lake.path("catalog")
    ),
    "build-sketches": Command(sketches.store_daily_sketches, SILVER, table("sketches")),
    "validate-landing": Command(
        validation.validate_landing,
        CommandContext.all_files,
        table("quarantine/files", None),
    ),
    "validate-pending": Command(
        validation.validate_pending_tracks, BRONZE, table("quarantine/items")
    ),
}

REPORTS = {
    "bronze": Command(Table.read, CommandContext.bronze),
    "silver": Command(Table.read, CommandContext.silver),
    "ingest-status": Command(status.ingest_status, BRONZE),
    "tracks-per-playlist": Command(status.tracks_per_playlist, SILVER),
    "layer-totals": Command(status.layer_totals, BRONZE, SILVER),
    "pending-backlog": Command(status.pending_backlog, BRONZE),
    "profile": Command(status.profile_columns, SILVER),
    "snapshot-gaps": Command(status.snapshot_gaps, SILVER, INPUT),
    "schema-drift": Command(
        detect_schema_drift, CommandContext.files, lambda ctx: ctx.bronze().schema()
    ),
    "truncated-playlists": Command(validation.truncated_playlists, BRONZE),
    "preview-merge": Command(reconciliation.preview_merge, BRONZE, SILVER),
    "reconcile": Command(reconciliation.reconcile_layers, BRONZE, SILVER),
    "ignored-changes": Command(
        reconciliation.find_skipped_versions,
        CommandContext.files,
        BRONZE,
        CommandContext.day,
    ),
    "current-tracks": Command(history.current_playlist_tracks, SILVER),
    "daily-changes": Command(history.playlist_daily_changes, SILVER),
    "membership-spells": Command(history.track_membership_intervals, SILVER),
    "playlist-versions": Command(history.playlist_versions, BRONZE),
    "follower-growth": Command(history.follower_growth, BRONZE),
    "daily-summary": Command(summaries.playlist_daily_summary, SILVER),
    "popularity-trend": Command(summaries.popularity_trend, SILVER),
    "top-tracks": Command(summaries.daily_top_tracks, SILVER),
    "artist-reach": Command(summaries.artist_daily_reach, SILVER, BRONZE),
    "album-coverage": Command(summaries.album_coverage, SILVER),
    "market-availability": Command(summaries.market_availability, SILVER),
    "cooccurrence": Command(networks.track_cooccurrence, SILVER),
    "recording-clusters": Command(networks.recording_clusters, SILVER),
    "artist-rank": Command(networks.artist_rank, SILVER),
    "artist-communities": Command(networks.artist_communities, SILVER),
    "similar-playlists": Command(similarity.similar_playlists, SILVER),
    "distinct-counts": Command(
        sketches.distinct_counts, table_reader(table("sketches"))
    ),
    "duration-quantiles": Command(sketches.duration_quantiles, SILVER),
    "heavy-albums": Command(sketches.heavy_albums, SILVER),
    "recommendations": Command(recommend.recommend_tracks, SILVER, CommandContext.day),
    "removal-risk": Command(removal.predict_track_removal, SILVER, CommandContext.day),
    "popularity-forecast": Command(
        forecast.forecast_popularity, SILVER, CommandContext.day
    ),
    "segments": Command(segments.cluster_playlists, SILVER),
    "embeddings": Command(embeddings.track_embeddings, BRONZE),
}

CURRENT_TABLE_ARGS = (CommandContext.current, CommandContext.schedule)

STREAMS = {
    "ingest": Command(
        loads.ingest_bronze,
        CommandContext.file_stream,
        CommandContext.bronze,
        CommandContext.schedule,
    ),
    "refresh": Command(
        loads.refresh_silver,
        stream(CommandContext.bronze),
        CommandContext.silver,
        CommandContext.schedule,
    ),
    "upsert": Command(
        loads.upsert_tracks,
        stream(CommandContext.input),
        table("tracks"),
        CommandContext.schedule,
    ),
    "track-counts": Command(
        aggregates.aggregate_tracks_per_playlist,
        stream(CommandContext.silver),
        *CURRENT_TABLE_ARGS,
    ),
    "playlist-state": Command(
        aggregates.aggregate_playlist_state,
        stream(CommandContext.bronze),
        *CURRENT_TABLE_ARGS,
    ),
    "hourly-additions": Command(
        aggregates.aggregate_hourly_additions,
        stream(CommandContext.bronze),
        *CURRENT_TABLE_ARGS,
    ),
    "edit-sessions": Command(
        aggregates.aggregate_edit_sessions,
        stream(CommandContext.bronze),
        *CURRENT_TABLE_ARGS,
    ),
}
