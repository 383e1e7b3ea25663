"""Zip archives written and read inside tasks, one file at a time."""

from __future__ import annotations

import shutil
import zipfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from marketlens.sinks.texts import place_file

ARCHIVES = "target string, error string"


def write_archives(archives: DataFrame, sources: str, folder: str) -> DataFrame:
    """Write a zip archive for each row of ``archives`` and return target and error, NULL if it was written.

    A row has ``target``, the archive's path below ``folder``, and
    ``members``: an array of ``entry`` (name in the archive) and ``source`` (a
    path below ``sources``).  Members are copied as streams, so neither a file
    nor an archive has to fit in memory.  Equal members give equal archives.
    An archive that fails leaves no file of its own and the others go on.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        origin, base = fs.FileSystem.from_uri(sources)
        for batch in batches:
            errors = []
            for target, members in zip(batch["target"].to_pylist(), batch["members"].to_pylist()):

                def fill(path: str, members: list[dict] = members) -> None:
                    with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w") as archive:
                        for member in members:
                            info = zipfile.ZipInfo(member["entry"])
                            info.compress_type = zipfile.ZIP_DEFLATED
                            with (
                                origin.open_input_stream(f"{base}/{member['source']}") as file,
                                archive.open(info, "w", force_zip64=True) as entry,
                            ):
                                shutil.copyfileobj(file, entry, 1 << 20)

                try:
                    place_file(store, f"{root}/{target}", fill)
                    errors.append(None)
                except (OSError, ValueError, zipfile.BadZipFile) as problem:
                    errors.append(f"{type(problem).__name__}: {problem}")
            yield pa.record_batch([batch["target"], pa.array(errors, pa.string())], ["target", "error"])

    return archives.select("target", "members").mapInArrow(write, ARCHIVES)


def read_archives(archives: DataFrame, folder: str, read: Callable[[zipfile.ZipFile], dict], schema: str) -> DataFrame:
    """What ``read`` returns for the archive at each ``target`` below ``folder``, as columns ``schema`` beside target."""
    columns = archives.sparkSession.createDataFrame([], f"target string, {schema}").schema

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            found = []
            for target in batch["target"].to_pylist():
                with store.open_input_file(f"{root}/{target}") as file, zipfile.ZipFile(file) as archive:
                    found.append({"target": target} | read(archive))
            yield pa.RecordBatch.from_pylist(found, to_arrow_schema(columns))

    return archives.select("target").mapInArrow(rows, columns)
