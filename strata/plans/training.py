"""Training-set preparation from image labelling manifests.

Manifests are JSON Lines landing files: each line names a source image
(``source-ref``), the label mask of a labelling job (``<job>-ref``) and the
job's metadata, including whether a human annotated it. The jobs select the
labelled records, split them exactly 80/20 into training and validation by a
hash of the image reference, plan destination keys for images and masks,
flag destinations planned twice and copy the files.
"""

from __future__ import annotations

import os
import shutil

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.splits import exact_head_split
from strata.session import cut_lineage, scratch_path
from strata.sources.files import list_files
from strata.sources.tables import scan_table

MODES = ("yes", "no", "both")


def manifest_lines(files: DataFrame) -> DataFrame:
    """Non-empty lines of JSON Lines files, one row each."""
    return (files.select("path", F.explode(F.split("content", "\n", -1)).alias("line"))
            .filter(F.trim("line") != ""))


def manifest_records(lines: DataFrame, job: str) -> DataFrame:
    """source_ref, label and annotation of every parseable manifest line."""
    label = f"{job}-ref"
    schema = T.StructType([
        T.StructField("source-ref", T.StringType()),
        T.StructField(label, T.StringType()),
        T.StructField(f"{label}-metadata", T.StructType([T.StructField("human-annotated", T.StringType())])),
    ])
    rec = F.from_json("line", schema)
    return (lines.select(rec.alias("r")).filter(F.col("r").isNotNull())
            .select(F.col("r").getField("source-ref").alias("source_ref"),
                    F.col("r").getField(label).alias("label"),
                    F.col("r").getField(f"{label}-metadata").getField("human-annotated").alias("annotation")))


def select_labelled(records: DataFrame, mode: str) -> DataFrame:
    """Distinct records with a label; 'yes' or 'no' also need that
    annotation, 'both' ignores it."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    sel = records.filter(F.col("label").isNotNull())
    if mode != "both":
        sel = sel.filter(F.col("annotation") == mode)
    return sel.dropDuplicates(["source_ref", "label", "annotation"])


def layout_plan(split: DataFrame, prefix: str) -> DataFrame:
    """Destination keys of images and masks for split records."""
    image_source = _after(F.col("source_ref"))
    image_name = F.substring_index(image_source, "/", -1)
    return split.select(
        "source_ref", "split", image_source.alias("image_source"),
        F.concat_ws("/", F.lit(prefix), F.col("split"), image_name).alias("image_key"),
        _after(F.col("label")).alias("label_source"),
        F.concat(F.lit(f"{prefix}/"), F.col("split"), F.lit("_annotation/"),
                 F.substring_index(image_name, ".", 1), F.lit(".png")).alias("mask_key"))


def _after(s: Column) -> Column:
    """The part of a URL after its first '//' (the whole text if none)."""
    return F.when(F.instr(s, "//") > 0, F.regexp_extract(s, r"^.*?//(.*)$", 1)).otherwise(s)


def collisions(plan: DataFrame) -> DataFrame:
    """Destination keys (image or mask) planned more than once."""
    keys = plan.select(F.col("image_key").alias("dest_key"), "source_ref") \
        .unionByName(plan.select(F.col("mask_key").alias("dest_key"), "source_ref"))
    return (keys.groupBy("dest_key")
            .agg(F.count(F.lit(1)).alias("n_plans"), F.count_distinct("source_ref").alias("n_sources"),
                 F.array_sort(F.collect_set("source_ref")).alias("sources"))
            .filter(F.col("n_plans") > 1).drop("n_plans"))


def _selected(spark: SparkSession, base_dir: str, job: str, mode: str) -> DataFrame:
    files = scan_table(spark, base_dir, "landing_files").filter(F.col("format") == "jsonl")
    return select_labelled(manifest_records(manifest_lines(files.select("path", "content")), job), mode)


def labelled_manifest_records(spark: SparkSession, base_dir: str, job: str = "lesion-seg",
                              mode: str = "no") -> DataFrame:
    """Manifest records carrying a label of ``job`` (annotation per mode)."""
    return _selected(spark, base_dir, job, mode)


def train_validation_split(spark: SparkSession, base_dir: str, job: str = "lesion-seg",
                           mode: str = "both") -> DataFrame:
    """Exact 80/20 train/validation split of the selected records."""
    sel = cut_lineage(_selected(spark, base_dir, job, mode))
    return exact_head_split(sel, "source_ref").select("source_ref", "split")


def training_layout_plan(spark: SparkSession, base_dir: str, job: str = "lesion-seg", mode: str = "yes",
                         prefix: str = "dataset") -> DataFrame:
    """Split records with their image and mask destination keys."""
    sel = cut_lineage(_selected(spark, base_dir, job, mode))
    return layout_plan(exact_head_split(sel, "source_ref"), prefix)


def destination_collisions(spark: SparkSession, base_dir: str, job: str = "lesion-seg", mode: str = "both",
                           prefix: str = "dataset") -> DataFrame:
    """Image or mask keys planned by more than one record."""
    return collisions(training_layout_plan(spark, base_dir, job, mode, prefix))


COPY_RESULT = T.StructType([T.StructField("source_ref", T.StringType()), T.StructField("split", T.StringType()),
                            T.StructField("kind", T.StringType()), T.StructField("dest_key", T.StringType()),
                            T.StructField("copied", T.BooleanType())])


def copy_planned_files(plan: DataFrame, source_root: str, dest_root: str) -> DataFrame:
    """Copy every planned image and mask: ``source_root/<source>`` to
    ``dest_root/<key>``. Each task copies its own rows through Arrow's file
    system layer; copying the same file again overwrites it with the same
    bytes, so a retried task is harmless. One row per copy with its outcome."""
    pairs = plan.select("source_ref", "split", F.lit("image").alias("kind"),
                        F.col("image_source").alias("src"), F.col("image_key").alias("dest_key")) \
        .unionByName(plan.select("source_ref", "split", F.lit("mask").alias("kind"),
                                 F.col("label_source").alias("src"), F.col("mask_key").alias("dest_key")))

    def copy_batches(batches):
        from pyarrow import fs as pafs
        filesystem, src_base = pafs.FileSystem.from_uri(source_root)
        dest_fs, dest_base = pafs.FileSystem.from_uri(dest_root)
        for b in batches:
            ok = []
            for src, dest in zip(b["src"], b["dest_key"]):
                target = f"{dest_base.rstrip('/')}/{dest}"
                try:
                    dest_fs.create_dir(os.path.dirname(target), recursive=True)
                    with filesystem.open_input_stream(f"{src_base.rstrip('/')}/{src}") as i, \
                            dest_fs.open_output_stream(target) as o:
                        shutil.copyfileobj(i, o)
                    ok.append(True)
                except OSError:
                    ok.append(False)
            yield pd.DataFrame({"source_ref": b["source_ref"], "split": b["split"], "kind": b["kind"],
                                "dest_key": b["dest_key"], "copied": ok})

    return pairs.mapInPandas(copy_batches, COPY_RESULT)


def build_training_set(spark: SparkSession, base_dir: str, job: str = "lesion-seg", mode: str = "yes",
                       prefix: str = "dataset", source_root: str | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Plan the 80/20 image set, flag colliding destinations and, given the
    folder the manifest's references resolve under, copy every image and
    mask to its key. The plan, the collisions and the copy counts per split
    and kind are written under ``out_dir``, as are the planned keys that have no
    file afterwards; the plan is returned."""
    out_dir = out_dir or scratch_path(spark, "training-set")
    plan = cut_lineage(training_layout_plan(spark, base_dir, job, mode, prefix))
    plan.write.mode("overwrite").parquet(os.path.join(out_dir, "plan"))
    collisions(plan).write.mode("overwrite").parquet(os.path.join(out_dir, "collisions"))
    if source_root is not None:
        copies = copy_planned_files(plan, source_root, os.path.join(out_dir, "files"))
        (copies.groupBy("split", "kind").agg(F.count(F.lit(1)).alias("planned"),
                                            F.count(F.when(F.col("copied"), 1)).alias("copied"))
         .write.mode("overwrite").parquet(os.path.join(out_dir, "copy_counts")))
        missing_files(plan, spark, os.path.join(out_dir, "files")).write.mode("overwrite").parquet(os.path.join(out_dir, "missing"))
    return plan


def missing_files(plan: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    """The planned keys that have no file in ``folder``, as listed from the folder itself."""
    planned = plan.select(F.explode(F.array("image_key", "mask_key")).alias("key")).distinct()
    return planned.join(list_files(spark, folder).select("key"), "key", "left_anti")
