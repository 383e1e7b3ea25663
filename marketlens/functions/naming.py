"""Snapshot and report naming: stamps, file names, labels and surrogate ids.

Driver-side versions work on job configuration; ``Column`` versions do the
same per row, so that job lists and file inventories stay tables.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole underscore tokens that stand for a date in a file-name pattern.
DATE_TOKENS = ("yyyy", "mm", "yyyymm")
# Keyword -> report type; the first keyword found in the file name wins.
REPORT_TYPES = (("ecommerce", "ecommerce"), ("brands", "key_brands"), ("market share", "market_share"))


def snapshot_name(pattern: str, stamp: str, extension: str = ".csv") -> str:
    """File name of a job's snapshot for ``stamp`` (``yyyyMM``).

    A pattern holding ``yyyymm`` gets the stamp in its place; otherwise the
    whole date tokens are removed, outer underscores trimmed and the stamp
    prefixed.
    """
    if "yyyymm" in pattern:
        return pattern.replace("yyyymm", stamp) + extension
    kept = [t for t in pattern.split("_") if t not in DATE_TOKENS]
    return f"{stamp}_{'_'.join(kept).strip('_')}{extension}"


def _strip_date_tokens(pattern: Column) -> Column:
    tokens = F.filter(F.split(pattern, "_"), lambda t: ~t.isin(*DATE_TOKENS))
    return F.regexp_replace(F.array_join(tokens, "_"), r"^_+|_+$", "")


def snapshot_name_col(pattern: Column, stamp: str | Column, extension: str = ".csv") -> Column:
    """Per-row :func:`snapshot_name`."""
    s = F.lit(stamp) if isinstance(stamp, str) else stamp
    with_stamp = F.replace(pattern, F.lit("yyyymm"), s)
    fallback = F.concat(s, F.lit("_"), _strip_date_tokens(pattern))
    return F.concat(F.when(pattern.contains("yyyymm"), with_stamp).otherwise(fallback), F.lit(extension))


def pattern_dataset(pattern: Column) -> Column:
    """Dataset a pattern names: a leading ``yyyymm_`` removed, else the date tokens."""
    return F.when(pattern.startswith("yyyymm_"), F.substring(pattern, F.lit(8), F.length(pattern))).otherwise(
        _strip_date_tokens(pattern)
    )


def parse_snapshot_name(name: Column) -> tuple[Column, Column]:
    """(stamp, dataset) of ``<yyyyMM>_<dataset>.<ext>``; stamp NULL when absent."""
    stamp = F.nullif(F.regexp_extract(name, r"^(\d{6})", 1), F.lit(""))
    base = F.regexp_replace(name, r"\.[^.]*$", "")
    dataset = F.regexp_replace(base, r"^\d{6}_?", "")
    return stamp, dataset


def file_name(path: Column) -> Column:
    """Text after the last ``/``."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def parse_report_label(label: Column) -> tuple[Column, Column, Column]:
    """``[project] Title, yyyy-MM`` -> (project, first yyyy-MM, title without the prefix)."""
    has_prefix = label.rlike(r"^\[[^\]]*\]")
    project = F.when(has_prefix, F.regexp_extract(label, r"^\[([^\]]*)\]", 1))
    year_month = F.nullif(F.regexp_extract(label, r"(\d{4}-\d{2})", 1), F.lit(""))
    title = F.when(has_prefix, F.regexp_replace(label, r"^\[[^\]]*\]\s*", "")).otherwise(label)
    return project, year_month, title


def classify_report(name: Column, rules=REPORT_TYPES, default: str = "unknown") -> Column:
    """Ordered keyword classification of a lower-cased file name."""
    lowered = F.lower(name)
    expr = None
    for keyword, label in rules:
        cond = lowered.contains(keyword)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def source_ids(project: Column, name: Column, salt: str) -> tuple[Column, Column, Column]:
    """Salted surrogate ids of a snapshot file: federated, textscan, object id.

    Each is the MD5 of ``salt|kind|project|file name``; mixing in the project
    keeps the same file name in two projects apart, and a fixed salt makes
    re-runs give the same ids.
    """
    def digest(kind: str) -> Column:
        return F.md5(F.concat_ws("|", F.lit(salt), F.lit(kind), project, name))

    federated = F.concat(F.lit("federated."), F.substring(digest("federated"), 1, 26))
    textscan = F.concat(F.lit("textscan."), F.substring(digest("textscan"), 1, 26))
    object_id = F.concat(F.lit("["), name, F.lit("_"), F.upper(digest("object")), F.lit("]"))
    return federated, textscan, object_id
