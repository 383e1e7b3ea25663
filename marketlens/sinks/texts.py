"""Files written one by one inside tasks: whole texts under their own names, and typed extracts of CSV files."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterator
from itertools import zip_longest

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame

ARROW_TYPES = {"date": pa.date32(), "bigint": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string()}


def place_file(store: fs.FileSystem, path: str, write: Callable[[str], None]) -> None:
    """Let ``write`` fill a new file, then put it at ``path``: a second attempt of a task replaces whole files only."""
    folder = posixpath.dirname(path)
    store.create_dir(folder, recursive=True)
    attempt = f"{folder}/_attempt-{uuid.uuid4().hex}"
    write(attempt)
    store.move(attempt, path)


def write_texts(files: DataFrame, folder: str) -> int:
    """Write every ``content`` as a file named ``target`` (a relative path) below ``folder``; returns their number.

    ``folder`` must be reachable from all executors.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for target, content in zip(batch["target"].to_pylist(), batch["content"].to_pylist()):

                def fill(path: str, content: str = content) -> None:
                    with store.open_output_stream(path) as out:
                        out.write(content.encode())

                place_file(store, f"{root}/{target}", fill)
            yield pa.record_batch([batch["target"]], ["target"])

    return files.select("target", "content").mapInArrow(write, "target string").count()


def usable_names(header: list[str]) -> list[str]:
    """Header names usable as Parquet columns: empty names and repeats get their position, as does the partition name ``file_id``."""
    seen, out = {"file_id"}, []
    for i, name in enumerate(header, start=1):
        clean = name if name and name.lower() not in seen else f"{name or 'column'}_{i}"
        seen.add(clean.lower())
        out.append(clean)
    return out


def typed_column(values: list[str], spark_type: str) -> pa.Array:
    """CSV fields of one inferred type as an Arrow column; the empty field is missing."""
    texts = pa.array(values, pa.string())
    texts = pc.if_else(pc.equal(texts, ""), None, texts)
    if spark_type == "date":
        days = pc.strptime(pc.replace_substring(texts, "-", ""), "%Y%m%d", "s")
        return days.cast(pa.date32())
    if spark_type == "boolean":
        return pc.equal(pc.utf8_lower(texts), "true")
    return texts.cast(ARROW_TYPES[spark_type])


def write_typed_files(files: DataFrame, folder: str) -> DataFrame:
    """Write one typed Parquet file for each row of ``files``, in one job.

    A row has ``target`` (a relative path), ``names`` and ``types`` of the
    columns, and ``records`` (arrays of text fields, the header first).  Short
    records end in missing values, fields beyond the header are left out.  A
    file with only a header has its columns and no rows.  Returns target and
    the number of rows read back from each file.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            counts = []
            for target, names, types, records in zip(*(batch[n].to_pylist() for n in ("target", "names", "types", "records"))):
                columns = list(zip_longest(*records[1:], fillvalue=""))[: len(names)]
                columns += [("",) * (len(records) - 1)] * (len(names) - len(columns))
                table = pa.table([typed_column(list(c), t) for c, t in zip(columns, types)], usable_names(names))
                place_file(store, f"{root}/{target}", lambda path, table=table: pq.write_table(table, path, filesystem=store))
                counts.append(pq.read_metadata(f"{root}/{target}", filesystem=store).num_rows)
            yield pa.record_batch([batch["target"], pa.array(counts, pa.int64())], ["target", "rows"])

    return files.select("target", "names", "types", "records").mapInArrow(write, "target string, rows long")
