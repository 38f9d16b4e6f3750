"""The song catalogue as a stored table that a stream of changes keeps current.

The table consists of a base and of change files. Each batch adds one folder
with the new state of the songs it changed, the ids of its changes and the item
images it publishes; readers take the newest state of each song. A folder
counts only once it is listed among the commits, so a batch that stopped half-way
leaves nothing behind but files that nobody reads.

The ids of applied changes are stored in the order of the days they were received
on, and a batch reads only its own days. Redelivered changes and replayed batches therefore
change nothing, and late changes still apply. Changes apply in arrival order:
within a batch by ``received_at`` then ``change_id``, and batch after batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.songs import CATALOGUE_COLUMNS, MUTATING_OPS, change_images, evaluate_mutations, items_after
from strata.session import cut_lineage
from strata.sources.commits import add_commit, new_folder, read_commits


@dataclass
class StoredCatalogue:
    """A song catalogue stored in ``path``, written by one stream at a time."""

    spark: SparkSession
    path: str

    def commits(self) -> list[tuple[int, str, bool]]:
        """(version, folder, whether it holds the whole catalogue) of all finished writes."""
        return read_commits(self.spark, self.path)

    def _write_whole(self, catalogue: DataFrame, version: int) -> None:
        folder = new_folder(self.path, "whole")
        rows = catalogue.select(*CATALOGUE_COLUMNS, F.lit(True).alias("present"), F.lit(version).alias("version"))
        rows.write.parquet(f"{folder}/items")
        add_commit(self.spark, self.path, version, folder, True)

    def create(self, catalogue: DataFrame) -> None:
        """Store ``catalogue`` as the base, unless a base is stored already."""
        if not self.commits():
            self._write_whole(catalogue, 0)

    def compact(self) -> None:
        """Store the current catalogue as a new base, so that readers need not
        merge the change files so far. For quiet hours; batches never do it."""
        self._write_whole(self.read(), self.commits()[-1][0] + 1)

    def read(self) -> DataFrame:
        """The current catalogue: the newest state of each song, without deleted ones."""
        commits = self.commits()
        base = max(v for v, _, whole in commits if whole)
        items = self.spark.read.parquet(*[f"{folder}/items" for v, folder, _ in commits if v >= base])
        newest = F.max_by(F.struct("present", *CATALOGUE_COLUMNS[1:]), "version").alias("item")
        return items.groupBy("song_id").agg(newest).where("item.present").select("song_id", *[f"item.{c}" for c in CATALOGUE_COLUMNS[1:]])

    def apply(self, changes: DataFrame, ops: Sequence[str] = MUTATING_OPS, publish: bool = False) -> None:
        """Apply the ``changes`` of kinds ``ops`` that were not applied before,
        and write what they changed; with ``publish`` also the image of every
        item that a create, update or delete was accepted for."""
        commits = self.commits()
        fresh = (changes.where(F.col("op").isin(list(ops))).dropDuplicates(["change_id"])
                 .withColumn("day", F.to_date("received_at")))
        applied = [f"{folder}/ids" for _, folder, whole in commits if not whole]
        if applied:
            days = [r["day"] for r in fresh.select("day").distinct().collect()]
            seen = self.spark.read.parquet(*applied).where(F.col("day").isin(days))
            fresh = fresh.join(seen, "change_id", "left_anti")
        fresh = cut_lineage(fresh)
        if fresh.isEmpty():
            return
        version, folder = commits[-1][0] + 1, new_folder(self.path, "changes")
        before = cut_lineage(self.read().join(fresh.select("song_id").distinct(), "song_id", "left_semi"))
        after = items_after(evaluate_mutations(before, fresh, ops))
        after.where("changed").drop("changed").withColumn("version", F.lit(version)).write.parquet(f"{folder}/items")
        fresh.select("change_id", "day").repartitionByRange("day", "change_id").sortWithinPartitions("day").write.parquet(f"{folder}/ids")
        if publish:
            change_images(before, fresh).write.parquet(f"{folder}/feed")
        add_commit(self.spark, self.path, version, folder, False)

    def feed(self) -> DataFrame | None:
        """All published item images, or None before the first batch."""
        folders = [f"{folder}/feed" for _, folder, whole in self.commits() if not whole]
        return self.spark.read.parquet(*folders) if folders else None

    def follow(self, changes: DataFrame, ops: Sequence[str] = MUTATING_OPS, publish: bool = False) -> None:
        """Apply the stream ``changes`` batch by batch until it is drained; a
        later call resumes after the last finished batch."""
        (changes.writeStream.foreachBatch(lambda batch, _: self.apply(batch, ops, publish))
         .option("checkpointLocation", f"{self.path}/checkpoint")
         .trigger(availableNow=True).start().awaitTermination())


def run_change_feed(catalogue: DataFrame, changes: DataFrame, out_dir: str) -> DataFrame:
    """Apply the stream ``changes`` to a copy of ``catalogue`` stored in
    ``out_dir`` until it is drained; returns every published image."""
    spark = catalogue.sparkSession
    stored = StoredCatalogue(spark, out_dir)
    stored.create(catalogue)
    stored.follow(changes, publish=True)
    feed = stored.feed()
    return change_images(catalogue, spark.createDataFrame([], changes.schema)) if feed is None else feed
