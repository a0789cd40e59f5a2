"""Exports: CSV reports, JSON dashboard documents and report rows with photo bytes.

Spark's CSV defaults escape quotes with a backslash and trim spaces; the
exports double inner quotes instead and keep every space, so spreadsheets
read the text back unchanged.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hazardlens.functions.matching import possible_match
from hazardlens.functions.text import is_nonempty

PHOTO_PATHS = ("initial_image_data_url", "corrective_photo_data_url")

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# Column headings of the hazard-report CSV, with the stored column each shows.
OBSERVATION_CSV_COLUMNS = [
    ("ID", "id"), ("Date", "timestamp"), ("Category", "category"), ("Type", "observation_type"),
    ("Location", "location"), ("Description", "description"),
    ("Corrective Action", "corrective_actions"), ("Before Photo URL", "initial_image_data_url"),
    ("After Photo URL", "corrective_photo_data_url"), ("Assign To", "assign_to"),
    ("Generated By", "generated_by"), ("Status", "status"),
]


def write_csv(df: DataFrame, path: str, quote_all: bool = False) -> None:
    (df.write.mode("errorifexists").options(**CSV_OPTIONS)
     .option("quoteAll", "true" if quote_all else "false").csv(path))


def export_observations_csv(obs: DataFrame, path: str) -> None:
    """The hazard-report table as CSV with display headings; NULL is written empty."""
    cols = [F.col(src).cast("string").alias(head) for head, src in OBSERVATION_CSV_COLUMNS]
    write_csv(obs.orderBy(F.desc("timestamp"), F.desc("id")).select(*cols), path)


def report_headings(items: DataFrame) -> list[str]:
    """Cell headings of the checklist CSV: active item labels in id order.

    A label used by more than one active item carries the item id, e.g.
    'Gloves (7)'.  The item table is a small dimension, so its active rows
    are read on the driver.
    """
    active = [(r["id"], r["label"]) for r in
              items.where(F.col("is_active")).select("id", "label").orderBy("id").collect()]
    seen: dict[str, int] = {}
    for _, label in active:
        seen[label] = seen.get(label, 0) + 1
    return [f"{label} ({i})" if seen[label] > 1 else str(label) for i, label in active]


def export_checklist_report_csv(report: DataFrame, items: DataFrame, path: str) -> list[str]:
    """Write the checklist report: Date, Observer, Department, Employee, one column per item.

    Every data cell is quoted and inner quotes are doubled.  Returns the header.
    """
    headings = report_headings(items)
    cols = ([F.col(c) for c in ("Date", "Observer", "Department", "Employee")]
            + [F.col("cells")[i].alias(h) for i, h in enumerate(headings)])
    write_csv(report.orderBy("row_number").select(*cols), path, quote_all=True)
    return ["Date", "Observer", "Department", "Employee", *headings]


def write_document(doc: DataFrame, path: str) -> None:
    """Write a one-row document as a single JSON text file."""
    (doc.select(F.to_json(F.struct(*doc.columns)).alias("value")).coalesce(1)
     .write.mode("errorifexists").text(path))


def photo_files(spark: SparkSession, photo_root: str | None) -> DataFrame:
    """(path relative to ``photo_root``, bytes) of every stored photo file; empty without a root."""
    if not photo_root:
        return spark.createDataFrame([], "path string, content binary")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(photo_root)
    prefix = re.escape(photo_root.rstrip("/").split(":", 1)[-1]) + "/"
    rel = F.regexp_extract(F.col("path"), f"^(?:[a-z]+:)?(?://)?{prefix}(.*)$", 1)
    return files.select(rel.alias("path"), "content")


def _with_photo(rows: DataFrame, photos: DataFrame, path: str, name: str) -> DataFrame:
    """``rows`` with the photo stored under column ``path``.

    Rows without a path are spread over all tasks by their id; with the path
    alone as the key they would meet in one.
    """
    spread = F.when(is_nonempty(path), F.lit(0)).otherwise(F.col("id"))
    files = photos.where(is_nonempty("path")).select(
        F.col("path").alias(path), F.lit(0).cast("long").alias("_spread"), F.col("content").alias(name))
    return rows.withColumn("_spread", spread.cast("long")).join(files, [path, "_spread"], "left").drop("_spread")


def report_with_photos(rows: DataFrame, photos: DataFrame) -> DataFrame:
    """Report rows with before_image and after_image bytes (NULL when the file is missing).

    Photo bytes are joined by stored path; the file listing is never
    collected, and the join is a shuffle join when the photos are large.
    Reports without a stored photo take no part in it.
    """
    columns = [*rows.columns, "before_image", "after_image"]
    paths, without = photos.select("path"), None
    # Under a collation, equal paths may have different hashes.
    if all(rows.schema[c].dataType == paths.schema["path"].dataType == StringType() for c in PHOTO_PATHS):
        rows, without = possible_match(rows, dict.fromkeys(PHOTO_PATHS, paths.where(is_nonempty("path"))))
    before = _with_photo(rows, photos, PHOTO_PATHS[0], "before_image")
    found = _with_photo(before, photos, PHOTO_PATHS[1], "after_image").select(columns)
    if without is None:
        return found
    missing = F.lit(None).cast("binary")
    return found.unionByName(without.withColumns({"before_image": missing, "after_image": missing}))


def newest_photos(files: DataFrame) -> DataFrame:
    """(path, content) of a photo store table; a path stored twice has its newest file."""
    newest = files.groupBy("path").agg(F.max("file_id").alias("file_id"))
    return files.join(newest, ["path", "file_id"], "left_semi").select("path", "content")
