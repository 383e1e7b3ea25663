"""Deliverable report packages: finished workbooks and the month's data files in one archive for each report."""

from __future__ import annotations

import zipfile
from xml.etree import ElementTree

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import naming
from marketlens.operators import documents as doc
from marketlens.plans.config import CURRENT_RUN, ReportRun
from marketlens.plans.refresh import finish_workbooks
from marketlens.session import job_dir
from marketlens.sinks.archives import read_archives, write_archives
from marketlens.sinks.files import write_table
from marketlens.sinks.texts import write_texts
from marketlens.sources.tables import scan_table

CONTENTS = "documents array<string>, data_files array<string>, missing_files array<string>"


def path_segment(name: Column) -> Column:
    """A name as one part of a path, whatever it holds; ``url_decode`` gives it back.

    Names that start with a dot or an underscore would be hidden from Spark's readers.
    """
    encoded = F.url_encode(name)
    rest = F.substring(encoded, F.lit(2), F.length(encoded))
    return (
        F.when(encoded.startswith("."), F.concat(F.lit("%2E"), rest))
        .when(encoded.startswith("_"), F.concat(F.lit("%5F"), rest))
        .otherwise(encoded)
    )


def package_name(folder: Column) -> Column:
    return F.concat(naming.parse_report_label(folder)[2], F.lit(".twbx"))


def write_documents(finished: DataFrame, folder: str) -> int:
    """Write finished documents to ``folder/<project>/<package>/<name>``; returns their number.

    Of documents with the same place that with the greatest workbook_id counts.
    """
    name = naming.file_name(F.col("path"))
    places = finished.where(name != "").select(
        F.concat_ws("/", *[path_segment(c) for c in (F.col("project"), package_name(F.col("folder")), name)]).alias("target"),
        F.struct("workbook_id", "xml").alias("document"),
    )
    return write_texts(places.groupBy("target").agg(F.max("document")["xml"].alias("content")), folder)


def write_data_files(files: DataFrame, stamp: str, folder: str) -> DataFrame:
    """Write the CSV files exported for ``stamp`` to ``folder/<project>/<name>``; returns project, name and source of each.

    Of rows that share a path the latest counts, then that with the greatest
    file_id.  Empty files are written too; Spark's readers would not list them.
    """
    place = rf"^/exports/([^/]+)/{stamp}/([^/]*\.csv)\z"
    project, name = (F.regexp_extract("path", place, part) for part in (1, 2))
    found = files.where(F.col("path").rlike(place)).select(
        project.alias("project"), name.alias("name"), F.concat_ws("/", path_segment(project), path_segment(name)).alias("source"),
        F.struct("modified_at", "file_id", F.coalesce("content", F.lit("")).alias("content")).alias("file"),
    )
    write_texts(found.groupBy(F.col("source").alias("target")).agg(F.max("file")["content"].alias("content")), folder)
    return found.select("project", "name", "source").distinct()


def listed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Project, package, name and source (the path as written) of the documents in the report folders below ``folder``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path")
    parts = F.slice(F.split("path", "/"), -3, 3)
    return files.select(
        *[F.url_decode(parts[i]).alias(name) for i, name in enumerate(("project", "package", "name"))],
        F.array_join(parts, "/").alias("source"),
    )


def package_members(packages: DataFrame, documents: DataFrame | None, data_files: DataFrame, stamp: str) -> DataFrame:
    """(target, members) of each package's archive: documents at the top, data files in a folder of their own."""
    key = ["project", "package"]
    members = packages.select(*key, F.lit(None).cast("struct<entry: string, source: string>").alias("member"))
    if documents is not None:
        held = F.struct(F.col("name").alias("entry"), F.concat(F.lit("reports/"), "source").alias("source"))
        members = members.unionByName(documents.select(*key, held.alias("member")))
    entry = F.concat(F.lit(f"Data/{stamp}-csv/"), "name")
    held = F.struct(entry.alias("entry"), F.concat(F.lit("exports/"), "source").alias("source"))
    members = members.unionByName(packages.join(data_files, "project").select(*key, held.alias("member")))
    target = F.concat_ws("/", path_segment(F.col("project")), path_segment(F.col("package")))
    return members.groupBy(*key).agg(F.array_sort(F.collect_list("member")).alias("members")).select(target.alias("target"), "members")


class ConnectionFiles:
    """Collects the file names that an XML document's connections refer to, without keeping the document."""

    def __init__(self) -> None:
        self.names: set[str] = set()

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == "connection" and "filename" in attributes:
            self.names.add(attributes["filename"])

    def close(self) -> set[str]:
        return self.names


def archive_contents(archive: zipfile.ZipFile) -> dict[str, list[str]]:
    """The documents and data files of a package, and the files its documents need but it lacks."""
    documents = sorted(name for name in archive.namelist() if "/" not in name)
    data_files = sorted(name.rsplit("/", 1)[1] for name in archive.namelist() if "/" in name)
    needed: set[str] = set()
    for name in documents:
        parser = ElementTree.XMLParser(target=ConnectionFiles(), encoding="utf-8")
        with archive.open(name) as text:
            while part := text.read(1 << 20):
                parser.feed(part)
        needed |= parser.close()
    return {"documents": documents, "data_files": data_files, "missing_files": sorted(needed.difference(data_files))}


def report_packages(spark: SparkSession, root: str, run: ReportRun = CURRENT_RUN, out: str | None = None) -> DataFrame:
    """Pack each report's finished workbooks with the month's data files, and list the data files it lacks.

    Workbooks of a project whose folder labels have the same title share a
    package.  Below ``out``, ``packages`` holds the archives, ``rejected``
    lists workbooks that are not well-formed, which are left out, and
    ``outcomes`` has the error of each archive that could not be written.
    The report is read back from the archives.
    """
    path = out or job_dir(spark, "report_packages")
    keep = ("workbook_id", "project", "folder", "path")
    workbooks = scan_table(spark, root, "workbooks")
    write_table(finish_workbooks(workbooks, scan_table(spark, root, "catalog_entries"), run, keep), f"{path}/finished")
    parsed = doc.parse_workbooks(spark.read.parquet(f"{path}/finished"), keep=(*keep, "xml"))
    write_table(parsed.where(~F.col("well_formed")).select(*keep), f"{path}/rejected")

    content = f"{path}/content"
    written = write_documents(doc.well_formed_only(parsed), f"{content}/reports")
    documents = listed_documents(spark, f"{content}/reports") if written else None
    data_files = write_data_files(scan_table(spark, root, "export_files"), run.stamp, f"{content}/exports")
    packages = workbooks.select("project", package_name(F.col("folder")).alias("package")).distinct()
    members = package_members(packages, documents, data_files, run.stamp)
    # Rows are small but each stands for a whole archive, so they are dealt out to all tasks.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    write_table(write_archives(members.repartition(tasks, "target"), content, f"{path}/packages"), f"{path}/outcomes")
    packed = spark.read.parquet(f"{path}/outcomes").where("error IS NULL").repartition(tasks, "target")
    parts = F.split("target", "/")
    return read_archives(packed, f"{path}/packages", archive_contents, CONTENTS).select(
        F.url_decode(parts[0]).alias("project"), F.url_decode(parts[1]).alias("package"), "documents", "data_files", "missing_files"
    )
