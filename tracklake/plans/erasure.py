"""Account erasure: delete accounts' playlists from every layer and anonymize items they added."""

from collections.abc import Callable, Collection
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.keys import all_not_null
from tracklake.operators.joins import lookup_join
from tracklake.operators.merge import side_table
from tracklake.plans.ingest import missing_id_table
from tracklake.plans.rejections import rejected_rows_table
from tracklake.scratch import broadcast_if_small
from tracklake.sources.table import Table


def erase_accounts(
    bronze: Table, legacy: Table | None, silver: Table, accounts: Collection[str]
) -> None:
    """Delete the accounts' playlists across all days, and remove their ids from items they added.

    A playlist is deleted entirely if any of its documents lists one of the accounts as owner. Items
    keep their position, with ``added_by`` set to null. The loads' side tables are covered too. Only
    affected partitions are rewritten, so erasing the same accounts again rewrites no layer.

    The playlist ids are checkpointed to a table until all layers are done, so a rerun after a
    failure can still identify playlists whose documents have already been deleted.
    """
    accounts = sorted(set(accounts))
    is_owned = F.coalesce(F.col("owner.id").isin(accounts), F.lit(False))
    has_contributed_items = F.exists(
        "tracks.items.added_by.id", lambda added_by: added_by.isin(accounts)
    )
    anonymized_items = F.transform(
        "tracks.items",
        lambda item: F.when(
            item["added_by"]["id"].isin(accounts),
            item.withField("added_by", F.lit(None)),
        ).otherwise(item),
    )

    def anonymize(documents: DataFrame) -> DataFrame:
        return documents.withColumn(
            "tracks", F.col("tracks").withField("items", anonymized_items)
        )

    with ExitStack() as locks:
        layers = [bronze] if legacy is None else [bronze, legacy]
        layers = [locks.enter_context(layer.locked()) for layer in layers]
        silver = locks.enter_context(silver.locked())
        pending_deletes = Table(bronze.spark, f"{bronze.path}_erasing", None)
        owned_ids = [layer.read().filter(is_owned).select("id") for layer in layers]
        recovered_ids = [pending_deletes.read()] if pending_deletes.exists() else []
        pending_deletes.overwrite(
            reduce(DataFrame.union, owned_ids + recovered_ids).distinct()
        )
        playlists_to_delete = broadcast_if_small(
            pending_deletes.read().withColumn("_gone", F.lit(True))
        )

        def flag_documents(documents: DataFrame) -> DataFrame:
            should_delete = F.isnotnull("_gone") | is_owned
            flags = {
                "_gone": should_delete,
                "_touched": should_delete | has_contributed_items,
            }
            return lookup_join(
                documents, playlists_to_delete, ["id"], "left"
            ).withColumns(flags)

        def flag_tracks(tracks: DataFrame) -> DataFrame:
            joined = lookup_join(
                tracks,
                playlists_to_delete.toDF("id_playlist", "_gone"),
                ["id_playlist"],
                "left",
            )
            return joined.withColumns(
                dict.fromkeys(["_gone", "_touched"], F.isnotnull("_gone"))
            )

        silver_side_tables = rejected_rows_table(silver), side_table(silver, "retired")
        for table in (silver, *filter(Table.exists, silver_side_tables)):
            _rewrite_affected_rows(table, flag_tracks, lambda tracks: tracks)
        for table in (*layers, *filter(Table.exists, [missing_id_table(bronze)])):
            _rewrite_affected_rows(table, flag_documents, anonymize)
        pending_deletes.clear()


def most_active_accounts(bronze: DataFrame) -> list[str]:
    """Return the top owner by document count and the top contributor to others' playlists."""
    playlist_accounts = bronze.selectExpr(
        "owner.id AS owner", "tracks.items.added_by.id AS contributors"
    )
    owners = playlist_accounts.selectExpr("owner AS account").filter(
        all_not_null("account")
    )
    contributors = playlist_accounts.selectExpr(
        "owner", "explode(contributors) AS account"
    ).filter("account != owner")
    account_counts = (df.groupBy("account").count() for df in (owners, contributors))
    rankings = (counts.sort(F.desc("count"), "account") for counts in account_counts)
    return [row.account for ranking in rankings for row in ranking.take(1)]


def _rewrite_affected_rows(
    table: Table,
    add_flags: Callable[[DataFrame], DataFrame],
    anonymize: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite partitions with ``_touched`` rows, dropping ``_gone`` rows and anonymizing the rest.

    ``add_flags`` supplies both columns. An affected unpartitioned table is rewritten in full.
    """
    affected_rows = add_flags(table.read()).filter("_touched")
    if table.partition_column is None:
        if not affected_rows.isEmpty():
            table.overwrite(
                anonymize(
                    add_flags(table.read())
                    .filter("NOT _gone")
                    .drop("_gone", "_touched")
                )
            )
    elif partitions := table.partitions_of(affected_rows):
        table.rewrite_partitions(
            anonymize(add_flags(table.read(partitions)).filter("NOT _gone")), partitions
        )
