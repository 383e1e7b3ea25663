"""Workbook documents: XML extraction, month roll-forward and text rewriting.

Documents are parsed with ``from_xml`` against a fixed schema, and every
decision about them is a Spark expression; a document that is not well formed
carries a corrupt-record marker and yields no rows.  Rewrites of the text
are folds of ``replace`` over rule arrays, one row per document, so a
document is never copied once per rule.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.xml_text import roll_document, well_formed

CORRUPT = "_corrupt_record"

_GROUPFILTER = "struct<_function: string, _level: string, _member: string>"
WORKBOOK_SCHEMA = (
    "struct<"
    "datasources: struct<datasource: array<struct<_caption: string, _name: string, connection: struct<"
    "`named-connections`: struct<`named-connection`: array<struct<_caption: string, _name: string>>>, "
    "`metadata-records`: struct<`metadata-record`: array<struct<`parent-name`: string, `object-id`: string>>>>>>>, "
    "worksheets: struct<worksheet: array<struct<_name: string, table: struct<"
    "view: struct<filter: array<struct<_class: string, _column: string, groupfilter: array<struct<"
    f"_function: string, _level: string, _member: string, groupfilter: array<{_GROUPFILTER}>>>>>>, "
    "style: struct<`style-rule`: array<struct<_element: string, encoding: array<struct<"
    "_attr: string, _type: string, `_major-units`: string, _scope: string, `_major-origin`: string>>>>>>>>>, "
    f"{CORRUPT}: string>"
)
XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "ignoreSurroundingSpaces": "false"}


# The start tag of the root, after blanks, comments and instructions: its name, and what follows it in the tag.
_ROOT = r"""(?s)^\s*(?:<\?.*?\?>\s*|<!--.*?-->\s*)*+<([^\s/>!?]++)((?:[^>"']|"[^"]*+"|'[^']*+')*+)>"""


def _ends_with_root(xml: Column) -> Column:
    """Whether the only closing tag with the root's name ends the text, so that nothing can follow the root."""
    name = F.regexp_extract(xml, _ROOT, 1)
    close = F.concat(F.lit("</"), name)
    last = F.substring_index(xml, "</", -1)
    return (
        (name != "") & ~F.regexp_extract(xml, _ROOT, 2).endswith("/")
        & (occurrences(xml, close) == 1) & (F.rtrim(F.regexp_replace(last, r"\s*>\s*$", "")) == name) & last.contains(">")
    )


def parse_workbooks(workbooks: DataFrame, keep: Sequence[str] = ("workbook_id",)) -> DataFrame:
    """``keep`` columns plus ``doc`` (the parsed tree) and ``well_formed``.

    Spark's parser stops after the root element.  Where the text does not
    plainly end with it, a second parser reads all of the document.
    """

    @F.pandas_udf("boolean")
    def whole(xml: pd.Series) -> pd.Series:
        return xml.map(lambda text: text is None or well_formed(text)).astype(bool)

    doc = F.from_xml(F.col("xml"), WORKBOOK_SCHEMA, XML_OPTIONS)
    doubtful = F.when(F.coalesce(~_ends_with_root(F.col("xml")), F.lit(True)), F.coalesce("xml", F.lit("")))
    parsed = workbooks.select(*keep, doc.alias("doc"), whole(doubtful).alias("whole"))
    return parsed.select(*keep, "doc", (F.col(f"doc.{CORRUPT}").isNull() & F.col("whole")).alias("well_formed"))


def well_formed_only(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("well_formed"))


def _datasources(doc: Column) -> Column:
    return doc["datasources"]["datasource"]


def _named(ds: Column) -> Column:
    return ds["connection"]["named-connections"]["named-connection"]


def _records(ds: Column) -> Column:
    return ds["connection"]["metadata-records"]["metadata-record"]


def _empty_strings() -> Column:
    return F.array().cast("array<string>")


def extract_sources(parsed: DataFrame, keep: Sequence[str] = ("workbook_id",)) -> DataFrame:
    """One row per top-level data source, in document order (``pos`` 0-based)."""
    rows = well_formed_only(parsed).select(*keep, F.posexplode(_datasources(F.col("doc"))).alias("pos", "ds"))
    return rows.select(
        *keep, F.col("pos").cast("int").alias("pos"),
        F.col("ds._caption").alias("caption"), F.col("ds._name").alias("name"),
        F.coalesce(F.transform(_named(F.col("ds")), lambda n: n["_name"]), _empty_strings()).alias("connection_names"),
        F.coalesce(F.transform(_records(F.col("ds")), lambda r: r["parent-name"]), _empty_strings()).alias("parent_names"),
        F.coalesce(F.transform(_records(F.col("ds")), lambda r: r["object-id"]), _empty_strings()).alias("object_ids"),
    )


def _strip_parent(name: Column) -> Column:
    """Parent name without surrounding brackets and a trailing ``.csv``."""
    return F.regexp_replace(F.regexp_replace(name, r"^\[(.*)\]$", "$1"), r"\.csv$", "")


NAMED_TYPE = "array<struct<_caption: string, _name: string>>"
RECORD_TYPE = "array<struct<`parent-name`: string, `object-id`: string>>"


def resolve_ids(parsed: DataFrame, match: str = "exact", keep: Sequence[str] = ("workbook_id",)) -> DataFrame:
    """Connection name and object id of every top-level source, falling back to the workbook.

    The textscan name is the source's first named connection whose name
    contains ``textscan``, else the workbook's first such connection with the
    same caption.  The object id is the source's first metadata record whose
    parent name (brackets and ``.csv`` removed) equals the caption without
    ``.csv`` - or, with ``match='contains'``, contains it or is contained in
    it - else the workbook's first such record.  No match gives ``''``.
    Everything is computed inside the document's row, so the parsed tree is
    never copied per source.
    """
    dss = _datasources(F.col("doc"))
    all_named = F.flatten(F.transform(dss, lambda d: F.coalesce(_named(d), F.array().cast(NAMED_TYPE))))
    all_records = F.flatten(F.transform(dss, lambda d: F.coalesce(_records(d), F.array().cast(RECORD_TYPE))))

    def one(d: Column, i: Column) -> Column:
        caption = d["_caption"]
        base = F.regexp_replace(caption, r"\.csv$", "")

        def is_textscan(n):
            return F.coalesce(n["_name"].contains("textscan"), F.lit(False))

        def rec_ok(r):
            p = _strip_parent(r["parent-name"])
            cond = p == base if match == "exact" else (p.contains(base) | base.contains(p))
            return F.coalesce(cond, F.lit(False))

        own_named = F.get(F.filter(_named(d), is_textscan), 0)["_name"]
        wb_named = F.get(F.filter(all_named, lambda n: is_textscan(n) & (n["_caption"] == caption)), 0)["_name"]
        own_rec = F.get(F.filter(_records(d), rec_ok), 0)["object-id"]
        wb_rec = F.get(F.filter(all_records, rec_ok), 0)["object-id"]
        return F.struct(
            i.cast("int").alias("pos"), caption.alias("caption"), d["_name"].alias("federated_name"),
            F.coalesce(own_named, wb_named, F.lit("")).alias("textscan_name"),
            F.coalesce(own_rec, wb_rec, F.lit("")).alias("object_id"),
        )

    rows = well_formed_only(parsed).select(*keep, F.explode(F.transform(dss, one)).alias("r"))
    return rows.select(*keep, "r.*")


# Month roll-forward ----------------------------------------------------------


def _all_of(arrays: Column) -> Column:
    """One array of all elements; missing arrays have none."""
    return F.flatten(F.filter(F.coalesce(arrays, F.array()), lambda x: x.isNotNull()))


def _is_month(g: Column) -> Column:
    return F.coalesce(g["_level"].contains(":month:"), F.lit(False))


def filter_changes(doc: Column, last_months: Sequence[str]) -> Column:
    """Old and new members of every categorical month filter of a parsed document, as one array.

    ``last_months`` are the report months ``yyyy-MM`` ascending.  With n
    month members, the new members are the other members in order followed
    by the latest ``min(n, len(last_months))`` months in the style of the
    first month member.  ``months`` holds the old month members.
    """
    k = len(last_months)
    hashed = F.array(*[F.lit(f"#{m}-01#") for m in last_months])
    quoted = F.array(*[F.lit(f'"{m}"') for m in last_months])

    def members(f: Column) -> Column:
        union = F.get(F.filter(f["groupfilter"], lambda g: g["_function"] == "union"), 0)
        direct = F.transform(
            f["groupfilter"],
            lambda g: F.struct(g["_function"].alias("_function"), g["_level"].alias("_level"), g["_member"].alias("_member")),
        )
        pool = F.when(union.isNotNull(), union["groupfilter"]).otherwise(direct)
        return F.filter(F.coalesce(pool, F.array()), lambda g: g["_member"].isNotNull())

    def texts(of: Column) -> Column:
        return F.transform(of, lambda g: g["_member"])

    def split(f: Column, ws_pos: Column, sheet: Column, filter_pos: Column) -> Column:
        found = members(f)
        return F.struct(
            ws_pos.cast("int").alias("ws_pos"), sheet.alias("worksheet"), filter_pos.cast("int").alias("filter_pos"),
            (f["_class"] == "categorical").alias("categorical"), texts(found).alias("old_members"),
            texts(F.filter(found, lambda g: ~_is_month(g))).alias("others"), texts(F.filter(found, _is_month)).alias("months"),
        )

    def roll(c: Column) -> Column:
        take = F.least(F.size(c["months"]), F.lit(k))
        styled = F.when(F.get(c["months"], 0).startswith("#"), hashed).otherwise(quoted)
        new = F.concat(c["others"], F.slice(styled, F.lit(k) - take + 1, take))
        return F.struct(
            c["ws_pos"].alias("ws_pos"), c["worksheet"].alias("worksheet"), c["filter_pos"].alias("filter_pos"),
            c["old_members"].alias("old_members"), new.alias("new_members"), (c["old_members"] != new).alias("changed"),
            c["months"].alias("months"),
        )

    filters = _all_of(F.transform(
        doc["worksheets"]["worksheet"],
        lambda ws, i: F.transform(ws["table"]["view"]["filter"], lambda f, j: split(f, i, ws["_name"], j)),
    ))
    return F.transform(F.filter(filters, lambda c: c["categorical"] & (F.size(c["months"]) > 0)), roll)


def axis_changes(doc: Column, new_origin: str) -> Column:
    """Old and new origin of every monthly column axis rule of a parsed document, as one array."""

    def rule(r: Column, ws_pos: Column, sheet: Column, rule_pos: Column) -> Column:
        enc = F.get(r["encoding"], 0)
        qualifies = (
            (r["_element"] == "axis") & (enc["_attr"] == "space") & (enc["_type"] == "space")
            & (enc["_major-units"] == "months") & (enc["_scope"] == "cols")
        )
        return F.struct(
            ws_pos.cast("int").alias("ws_pos"), sheet.alias("worksheet"), rule_pos.cast("int").alias("rule_pos"),
            enc["_major-origin"].alias("old_origin"), F.lit(new_origin).alias("new_origin"),
            (~enc["_major-origin"].eqNullSafe(F.lit(new_origin))).alias("changed"), qualifies.alias("qualifies"),
        )

    rules = _all_of(F.transform(
        doc["worksheets"]["worksheet"],
        lambda ws, i: F.transform(ws["table"]["style"]["style-rule"], lambda r, j: rule(r, i, ws["_name"], j)),
    ))
    return F.filter(rules, lambda c: c["qualifies"])


def roll_filters(parsed: DataFrame, last_months: Sequence[str], keep: Sequence[str] = ("workbook_id",)) -> DataFrame:
    """One row per categorical month filter; see :func:`filter_changes`."""
    rows = well_formed_only(parsed).select(*keep, F.explode(filter_changes(F.col("doc"), last_months)).alias("c"))
    return rows.select(*keep, *[f"c.{n}" for n in ("worksheet", "filter_pos", "old_members", "new_members", "changed", "ws_pos")])


def roll_axes(parsed: DataFrame, new_origin: str, keep: Sequence[str] = ("workbook_id",)) -> DataFrame:
    """One row per monthly column axis rule; see :func:`axis_changes`."""
    rows = well_formed_only(parsed).select(*keep, F.explode(axis_changes(F.col("doc"), new_origin)).alias("c"))
    return rows.select(*keep, *[f"c.{n}" for n in ("worksheet", "rule_pos", "old_origin", "new_origin", "changed", "ws_pos")])


# Text rewriting ------------------------------------------------------------------


def occurrences(text: Column, s: Column) -> Column:
    """Non-overlapping, left-to-right occurrences of ``s`` in ``text``; 0 for an empty ``s``."""
    n = F.length(s)
    return F.when(n > 0, F.floor((F.length(text) - F.length(F.replace(text, s, F.lit("")))) / n)).otherwise(0).cast("bigint")


def rule_arrays(rules: DataFrame, key: str = "twb_file") -> DataFrame:
    """Rules per file as one array, ordered longest ``old`` first, ties by ``ord``."""
    return rules.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct((-F.length("old")).alias("k"), "ord", "old", "new"))).alias("rules")
    )


def replace_all(docs: DataFrame, text: str = "xml", rules: str = "rules") -> DataFrame:
    """Apply each document's rules in order (cascading) and count the replacements; without rules it stays as it is."""
    start = F.struct(F.col(text).alias("t"), F.lit(0).cast("bigint").alias("hits"))

    def step(acc, r):
        return F.struct(
            F.replace(acc["t"], r["old"], r["new"]).alias("t"),
            (acc["hits"] + occurrences(acc["t"], r["old"])).alias("hits"),
        )

    folded = F.coalesce(F.aggregate(F.col(rules), start, step), start)
    return docs.withColumn("__fold", folded).withColumn(text, F.col("__fold.t")).withColumn(
        "hits", F.col("__fold.hits")
    ).drop("__fold")


def count_hits(docs: DataFrame, text: str = "xml", rules: str = "rules") -> DataFrame:
    """Per rule, hits of ``old`` and of ``new`` in the untouched text."""
    counted = F.transform(
        F.col(rules),
        lambda r: F.struct(
            r["ord"].alias("ord"), r["old"].alias("old"), r["new"].alias("new"),
            occurrences(F.col(text), r["old"]).alias("old_hits"), occurrences(F.col(text), r["new"]).alias("new_hits"),
        ),
    )
    return docs.withColumn("__c", F.explode(counted))


# Writing rolled documents --------------------------------------------------------


def rewrite_documents(docs: DataFrame) -> DataFrame:
    """New ``xml`` for rows holding ``filters`` and ``axes`` change arrays.

    Changes address worksheets by position (``ws_pos``), filters and style
    rules by their position in the worksheet.

    Each document is edited as text in a Python worker, so that all else in it
    stays as it was; the changes themselves were decided in Spark.
    """

    @F.pandas_udf("string")
    def apply(xml: pd.Series, filters: pd.Series, axes: pd.Series) -> pd.Series:
        return pd.Series([roll_document(x, f, a) for x, f, a in zip(xml, filters, axes)])

    return docs.withColumn("xml", apply("xml", "filters", "axes"))


def plan_changes(docs: DataFrame, last_months: Sequence[str], new_origin: str, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns, ``xml``, and the document's month ``filters`` and monthly ``axes`` with their old and new values.

    Each document is parsed once and its changes stay in its row.  Both arrays
    are empty for documents without such elements, NULL for those not
    well-formed.
    """
    parsed = parse_workbooks(docs, keep=(*keep, "xml"))
    return parsed.select(
        *keep, "xml", F.when(F.col("well_formed"), filter_changes(F.col("doc"), last_months)).alias("filters"),
        F.when(F.col("well_formed"), axis_changes(F.col("doc"), new_origin)).alias("axes"),
    )


def finish_documents(planned: DataFrame) -> DataFrame:
    """Documents with the planned changes applied together; one without changes keeps its text."""
    place = planned.columns.index("xml")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for xml, *changes in zip(*(batch[name].to_pylist() for name in ("xml", "filters", "axes"))):
                filters, axes = ([c for c in some or [] if c["changed"]] for some in changes)
                texts.append(roll_document(xml, filters, axes) if filters or axes else xml)
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return planned.mapInArrow(finish, planned.schema)
