"""Source-catalog operators: presence, reconciliation, change maps and upserts.

A catalog is a table of ``(project, dataset, caption, federated_name,
textscan_name, object_id, ...)`` rows; the template (last month's) and the
current catalog are two such tables.  Everything is a join or an
aggregation keyed by project and dataset, so catalogs of any size work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ID_FIELDS = ("caption", "federated_name", "textscan_name", "object_id")


def split_catalogs(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(template, current) rows of a combined catalog table."""
    return entries.where(F.col("catalog") == "template"), entries.where(F.col("catalog") == "current")


def tagged(template: DataFrame, current: DataFrame) -> DataFrame:
    """Both catalogs as one table of ``(project, dataset, catalog)`` rows."""
    return template.select("project", "dataset", F.lit("template").alias("catalog")).unionByName(
        current.select("project", "dataset", F.lit("current").alias("catalog"))
    )


def presence_of(entries: DataFrame) -> DataFrame:
    """Every (project, dataset) of a combined catalog table with where it is present.

    One aggregation over the combined table; no join between the catalogs.
    """
    return entries.groupBy("project", "dataset").agg(
        F.coalesce(F.bool_or(F.col("catalog") == "template"), F.lit(False)).alias("in_template"),
        F.coalesce(F.bool_or(F.col("catalog") == "current"), F.lit(False)).alias("in_current"),
    )


def presence(template: DataFrame, current: DataFrame) -> DataFrame:
    """Every (project, dataset) of either catalog with ``in_template`` and ``in_current``."""
    return presence_of(tagged(template, current))


def _kind(in_template):
    return F.when(in_template, F.lit("missing")).otherwise(F.lit("extra"))


def reconcile_entries(entries: DataFrame) -> DataFrame:
    """Project-level and dataset-level differences of a combined catalog table.

    Rows: ``(level, kind, project, dataset)``, kind missing (template only)
    or extra (current only); dataset rows only for projects on both sides.
    The catalogs match exactly when there are no rows.  Project flags are a
    window over each project's datasets, so the whole comparison is one
    aggregation and one window.
    """
    p = presence_of(entries)
    w = Window.partitionBy("project")
    flagged = p.withColumn("p_t", F.bool_or("in_template").over(w)).withColumn("p_c", F.bool_or("in_current").over(w))
    project_rows = (
        flagged.where(F.col("p_t") != F.col("p_c"))
        .select("project", "p_t").distinct()
        .select(F.lit("project").alias("level"), _kind(F.col("p_t")).alias("kind"), "project",
                F.lit(None).cast("string").alias("dataset"))
    )
    dataset_rows = flagged.where(F.col("p_t") & F.col("p_c") & (F.col("in_template") != F.col("in_current"))).select(
        F.lit("dataset").alias("level"), _kind(F.col("in_template")).alias("kind"), "project", "dataset"
    )
    return project_rows.unionByName(dataset_rows)


def reconcile_keys(template: DataFrame, current: DataFrame) -> DataFrame:
    """:func:`reconcile_entries` for two separate catalog tables."""
    return reconcile_entries(tagged(template, current))


# Reconciliation differences -> alignment actions.
ACTIONS = {
    ("project", "missing"): "add_folders",
    ("project", "extra"): "remove_folders",
    ("dataset", "missing"): "add_files",
    ("dataset", "extra"): "remove_files",
}


def actions_of(diffs: DataFrame) -> DataFrame:
    """Reconciliation differences as folder and file actions."""
    action = None
    for (level, kind), name in ACTIONS.items():
        cond = (F.col("level") == level) & (F.col("kind") == kind)
        action = F.when(cond, F.lit(name)) if action is None else action.when(cond, F.lit(name))
    return diffs.select(action.alias("action"), "project", "dataset")


def suggest_actions(template: DataFrame, current: DataFrame) -> DataFrame:
    """Folders and files to add or remove so that current matches the template."""
    return actions_of(reconcile_keys(template, current))


def change_map(template: DataFrame, current: DataFrame, fields: Sequence[str] = ID_FIELDS) -> DataFrame:
    """Old -> new identifier pairs per workbook file, first occurrence of a pair kept.

    For datasets on both sides whose template row names a workbook file,
    each field that is non-NULL on both sides and differs gives a pair;
    pairs are ordered by dataset, field order and values, and numbered per file.
    """
    t = template.where(F.col("twb_file").isNotNull() & (F.col("twb_file") != "")).select(
        "project", "dataset", "twb_file", *[F.col(f).alias(f"old_{f}") for f in fields]
    )
    c = current.select("project", "dataset", *[F.col(f).alias(f"new_{f}") for f in fields])
    pairs = t.join(c, ["project", "dataset"], "inner").select(
        "twb_file", "project", "dataset",
        F.posexplode(
            F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"old_{f}").alias("old"), F.col(f"new_{f}").alias("new"))
                      for f in fields])
        ).alias("fidx", "p"),
    ).select("twb_file", "project", "dataset", "fidx", "p.field", "p.old", "p.new")
    changed = pairs.where(F.col("old").isNotNull() & F.col("new").isNotNull() & (F.col("old") != F.col("new")))
    first = changed.groupBy("twb_file", "old", "new").agg(
        F.min(F.struct("dataset", "fidx", "project", "field")).alias("f")
    )
    w = Window.partitionBy("twb_file").orderBy("f.dataset", "f.fidx", "old", "new")
    return first.select(
        "twb_file", F.row_number().over(w).cast("int").alias("ord"), "f.project", "f.dataset", "f.field", "old", "new"
    )


def caption_stamp(caption):
    return F.nullif(F.regexp_extract(caption, r"^(\d{6})", 1), F.lit(""))


def upsert_newest(stored: DataFrame, incoming: DataFrame, fields: Sequence[str] = ID_FIELDS) -> DataFrame:
    """Merge incoming catalog rows into stored ones by (project, dataset), newest wins.

    The incoming row wins when either caption lacks a stamp or its stamp is
    later; on equal stamps when its caption (every ``.csv`` removed) is longer
    than ``<stamp>_<dataset>`` - a suffixed caption - or the stored object id
    is NULL or empty.  Unmatched rows of both sides stay.
    """
    s = stored.select("project", "dataset", F.struct(*fields).alias("s"))
    i = incoming.select("project", "dataset", F.struct(*fields).alias("i"))
    m = s.join(i, ["project", "dataset"], "full_outer")
    s_stamp, i_stamp = caption_stamp(F.col("s.caption")), caption_stamp(F.col("i.caption"))
    i_base = F.replace(F.col("i.caption"), F.lit(".csv"), F.lit(""))
    suffixed = F.length(i_base) > F.length(F.concat(i_stamp, F.lit("_"), F.col("dataset")))
    empty_id = F.col("s.object_id").isNull() | (F.col("s.object_id") == "")
    take = (
        F.when(F.col("s").isNull(), F.lit(True))
        .when(F.col("i").isNull(), F.lit(False))
        .when(s_stamp.isNull() | i_stamp.isNull(), F.lit(True))
        .when(i_stamp > s_stamp, F.lit(True))
        .when(i_stamp == s_stamp, F.coalesce(suffixed, F.lit(False)) | empty_id)
        .otherwise(F.lit(False))
    )
    winner = F.when(take, F.col("i")).otherwise(F.col("s"))
    return m.select(
        "project", "dataset", winner.alias("w"), F.when(take, F.lit("incoming")).otherwise(F.lit("stored")).alias("source")
    ).select("project", "dataset", *[F.col(f"w.{f}").alias(f) for f in fields], "source")


def nested_catalog(current: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One row per project: ``catalog`` maps dataset -> its fields (sorted by dataset)."""
    one = current.groupBy("project", "dataset").agg(F.max_by(F.struct(*fields), "entry_id").alias("v"))
    return one.groupBy("project").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("dataset", "v")))).alias("catalog")
    )
