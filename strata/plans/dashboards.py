"""Planning the migration of dashboard definitions between environments.

Given the source environment's analyses and data sets, a crosswalk of data
source names between environments and the target's existing data sets, the
plan lists, per finished analysis, each data set it uses (numbered), the data
source it must point to in the target and whether the target needs a create
or an update. The plan itself is
data; applying it is a separate, per-row service call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.filters import filter_contains
from strata.operators.joins import remap_ids, resolve_references, sync_plan
from strata.sources.tables import scan_table

FINISHED = "_SUCCESSFUL"
DELETED = "DELETE"


def dashboard_migration_sync_df(analyses: DataFrame, datasets: DataFrame, crosswalk: DataFrame,
                                target_datasets: DataFrame, src_account: str, tgt_account: str) -> DataFrame:
    """Migration plan rows.

    analyses: analysis_id, name, status, dataset_arns (array<string>).
    datasets: dataset_arn, dataset_id, dataset_name, data_source_arn.
    crosswalk: src, dst (data source names in the two environments).
    target_datasets: dataset_id of the data sets already in the target.

    Output: analysis_id, analysis_name, ref_no, dataset_id,
    dataset_name, source_data_source, target_data_source (NULL when the
    crosswalk lacks it), mapped, action ('create' or 'update')."""
    finished = filter_contains(analyses, "status", FINISHED, DELETED)
    used = resolve_references(finished.select("analysis_id", F.col("name").alias("analysis_name"), "dataset_arns"),
                              "analysis_id", "dataset_arns", datasets, "dataset_arn")
    named = (finished.select("analysis_id", F.col("name").alias("analysis_name"))
             .join(used, "analysis_id"))
    moved = remap_ids(named.withColumn("source_data_source", F.col("data_source_arn")), "data_source_arn",
                      crosswalk, src_account, tgt_account, out="target_data_source")
    planned = sync_plan(moved, target_datasets, "dataset_id")
    return planned.select("analysis_id", "analysis_name", F.col("ref_no").cast("int").alias("ref_no"),
                          "dataset_id", "dataset_name", "source_data_source",
                          "target_data_source", F.col("target_data_source_mapped").alias("mapped"), "action")


def dashboard_migration_sync(spark: SparkSession, base_dir: str, source: str = "test", target: str = "dev") -> DataFrame:
    """Plan the migration of all finished dashboards from one environment of the
    stored inventory to another. The owners' numbers come from the inventory
    itself; data sources whose replacement is not named stay unmapped."""
    assets = scan_table(spark, base_dir, "dashboard_asset")
    owner = F.min(F.regexp_extract("asset_arn", ":([0-9]+):", 1))
    owners = {r["environment"]: r["owner"] for r in
              assets.where(F.col("environment").isin(source, target)).groupBy("environment").agg(owner.alias("owner")).collect()}
    here = assets.where(F.col("environment") == source)
    return dashboard_migration_sync_df(
        here.where("kind = 'ANALYSIS'").select(F.col("asset_id").alias("analysis_id"), "name", "status", "dataset_arns"),
        here.where("kind = 'DATASET'").select(F.col("asset_arn").alias("dataset_arn"), F.col("asset_id").alias("dataset_id"),
                                              F.col("name").alias("dataset_name"), "data_source_arn"),
        here.where("kind = 'DATASOURCE' AND target_id <> ''").select(F.col("asset_id").alias("src"), F.col("target_id").alias("dst")),
        assets.where((F.col("environment") == target) & (F.col("kind") == "DATASET")).select(F.col("asset_id").alias("dataset_id")),
        owners.get(source, ""), owners.get(target, ""))
