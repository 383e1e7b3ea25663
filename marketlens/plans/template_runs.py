"""Reports defined by SQL templates in a folder: a new file there is a new report.

A template reads the warehouse tables by name and returns a name and an amount
in each row.  It may use ``:start_date`` and ``:end_date`` for the report
window; they are bound as parameters, never pasted into the text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import naming
from marketlens.plans.config import CURRENT_RUN, ReportRun
from marketlens.sources.files import scan_texts
from marketlens.sources.tables import register_tables, run_query

# Templates with one of these in their file name compare dates with table suffixes and need them as yyyyMMdd.
COMPACT_DATES = ("app_ratings",)
RESULT = "template string, company string, amount double, error string"


def window_dates(template: str, run: ReportRun, compact: Sequence[str] = COMPACT_DATES) -> dict[str, str]:
    """The report window's dates as this template writes them."""
    w = run.history
    if any(part in template for part in compact):
        return {"start_date": w.first_compact, "end_date": w.last_compact}
    return {"start_date": w.first.isoformat(), "end_date": w.last.isoformat()}


def run_templates(spark: SparkSession, root: str, folder: str, out: str, run: ReportRun = CURRENT_RUN) -> DataFrame:
    """Run every ``*.sql`` file under ``folder`` and return all rows: template, company, amount and error.

    Results are written below ``out`` one by one.  A template that fails gives
    one row with its error, and the others go on.
    """
    register_tables(spark, root)
    templates = scan_texts(spark, folder, "*.sql").withColumn("name", naming.file_name(F.col("path")))
    failures, written = [], []
    for number, template in enumerate(templates.orderBy("name", "path").collect()):  # a folder of report definitions
        try:
            found = run_query(spark, template.content, window_dates(template.name, run))
            name, amount = (F.col(f"`{column}`") for column in found.columns)
            rows = found.select(
                F.lit(template.name).alias("template"), name.cast("string").alias("company"),
                amount.cast("double").alias("amount"), F.lit(None).cast("string").alias("error"),
            )
            rows.write.parquet(f"{out}/result={number}")
            written.append(f"{out}/result={number}")
        except Exception as failure:
            failures.append((template.name, None, None, str(failure).strip() or repr(failure)))
    results = spark.createDataFrame(failures, RESULT)
    return results.unionByName(spark.read.schema(RESULT).parquet(*written)) if written else results
