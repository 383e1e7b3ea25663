"""API payloads: request fan-out, landing of entries and fetch outcomes.

Payload bodies are parsed with ``from_json`` against fixed shapes, so the
parsing stays in the JVM; entries are flattened with ``posexplode`` so that
"first" and "last" are array positions, never the order of a collect.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.periods import strict_date


@dataclass(frozen=True)
class Endpoint:
    """One API endpoint: its array field and where the value sits in an entry."""

    name: str
    array: str
    body_schema: str
    value: Callable[[Column], Column]


VISITS = Endpoint(
    "visits", "visits", "struct<visits: array<struct<date: string, visits: double>>>", lambda e: e["visits"]
)
AUDIENCE = Endpoint(
    "audience",
    "data",
    "struct<data: array<struct<date: string, dedup_data: struct<total_deduplicated_audience: double>>>>",
    lambda e: e["dedup_data"]["total_deduplicated_audience"],
)
ENDPOINTS = {e.name: e for e in (VISITS, AUDIENCE)}

ENTRY_COLUMNS = ("endpoint", "fetch_id", "domain", "pos", "raw_date", "date", "value", "status")
OUTCOMES = ("transport_error", "http_error", "error_body", "ok")


def parsed_array(body: Column, endpoint: Endpoint, as_text: bool = False) -> Column:
    """The endpoint's entry array, NULL for a NULL, non-JSON or array-less body.

    The body is read as a field with another one behind it, so that text after
    the JSON makes it invalid.  Only JSON numbers count as numbers; with
    ``as_text`` any value is read as text.
    """
    schema = endpoint.body_schema.replace("double", "string") if as_text else endpoint.body_schema
    whole = F.from_json(
        F.concat(F.lit('{"body":'), body, F.lit(',"end":1}')),
        f"struct<body: {schema}, end: int>",
        {"allowNonNumericNumbers": "false"},
    )
    return F.when(whole["end"] == 1, whole["body"][endpoint.array])


def payload_outcome(payloads: DataFrame, endpoint: Endpoint) -> Column:
    """transport_error, http_error, error_body or ok for each payload."""
    return (
        F.when(F.col("http_status").isNull(), F.lit("transport_error"))
        .when(F.col("http_status") != 200, F.lit("http_error"))
        .when(parsed_array(F.col("body"), endpoint).isNull(), F.lit("error_body"))
        .otherwise(F.lit("ok"))
    )


def with_outcome(payloads: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Fetch-level rows: the payload without its body, plus endpoint and outcome."""
    return payloads.select(
        F.lit(endpoint.name).alias("endpoint"), "fetch_id", "domain", "start_date", "end_date", "fetched_at",
        "http_status", "error", payload_outcome(payloads, endpoint).alias("outcome"),
    )


def land_entries(payloads: DataFrame, endpoint: Endpoint, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per array element of every payload whose body holds the array.

    ``date`` is the entry date when it is a real ``yyyy-MM-dd`` date;
    ``status`` is bad_date, else missing_value, else ok.  Repeated dates stay
    separate rows.  ``keep`` carries extra payload columns along.
    """
    return _entries(payloads, endpoint, keep, parsed_array(F.col("body"), endpoint))


def land_counts(payloads: DataFrame, endpoint: Endpoint, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid entries for sums: a missing or null value counts as 0, and entries with any other non-number are dropped."""
    body = F.col("body")
    both = F.arrays_zip(
        parsed_array(body, endpoint).alias("entry"), parsed_array(body, endpoint, as_text=True).alias("text")
    )
    usable = F.filter(both, lambda x: endpoint.value(x["entry"]).isNotNull() | endpoint.value(x["text"]).isNull())
    entries = _entries(payloads, endpoint, keep, F.transform(usable, lambda x: x["entry"]))
    return entries.where(F.col("date").isNotNull()).withColumn("value", F.coalesce("value", F.lit(0.0)))


def _entries(payloads: DataFrame, endpoint: Endpoint, keep: tuple[str, ...], arr: Column) -> DataFrame:
    exploded = payloads.select(
        F.lit(endpoint.name).alias("endpoint"), "fetch_id", "domain", *keep, F.posexplode(arr).alias("pos", "e")
    )
    raw_date = F.col("e")["date"]
    value = endpoint.value(F.col("e")).cast("double")
    out = exploded.select(
        "endpoint", "fetch_id", "domain", *keep, F.col("pos").cast("int").alias("pos"),
        raw_date.alias("raw_date"), strict_date(raw_date).alias("date"), value.alias("value"),
    )
    status = (
        F.when(F.col("date").isNull(), F.lit("bad_date"))
        .when(F.col("value").isNull(), F.lit("missing_value"))
        .otherwise(F.lit("ok"))
    )
    return out.withColumn("status", status)


def land_all(visits: DataFrame, audience: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return land_entries(visits, VISITS, keep).unionByName(land_entries(audience, AUDIENCE, keep))


def outcomes_all(visits: DataFrame, audience: DataFrame) -> DataFrame:
    return with_outcome(visits, VISITS).unionByName(with_outcome(audience, AUDIENCE))


def latest_fetch(fetches: DataFrame) -> DataFrame:
    """Per (endpoint, domain): attempts, failures and the latest attempt's outcome.

    The latest attempt is the greatest ``fetched_at``, ties by ``fetch_id``.
    """
    order = F.struct("fetched_at", "fetch_id")
    return fetches.groupBy("endpoint", "domain").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("outcome") != "ok").alias("failures"),
        F.max_by(F.struct("fetched_at", "outcome"), order).alias("__last"),
    ).select(
        "endpoint", "domain", "attempts", "failures",
        F.col("__last.fetched_at").alias("last_fetched_at"), F.col("__last.outcome").alias("last_outcome"),
    )


def listed_domains(companies: DataFrame) -> DataFrame:
    """Distinct (company, domain) pairs of the company-to-domain mapping."""
    return companies.select("company", F.explode("domains").alias("domain")).distinct()


def attach_company(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Tag rows with every company listing their domain; unlisted domains drop out."""
    return df.join(listed_domains(companies), "domain", "inner")


# Request fan-out -----------------------------------------------------------

FETCH_SCHEMA = T.StructType(
    [
        T.StructField("endpoint", T.StringType()),
        T.StructField("domain", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("fetch_id", T.LongType()),
    ]
)

Fetch = Callable[[dict], dict]


def request_keys(companies: DataFrame, start: str, end: str, endpoints=("visits", "audience")) -> DataFrame:
    """One request per listed domain and endpoint for the month range."""
    domains = companies.select(F.explode("domains").alias("domain")).distinct()
    return domains.select(
        F.explode(F.array(*[F.lit(e) for e in endpoints])).alias("endpoint"), "domain",
        F.lit(start).alias("start_date"), F.lit(end).alias("end_date"),
    )


def _present(value):
    """A response field, with pandas' missing markers (NaN, NA) as None."""
    return None if value is None or (not isinstance(value, str) and pd.isna(value)) else value


def fetch_payloads(requests: DataFrame, fetch: Fetch, concurrency: int = 8) -> DataFrame:
    """Send each request once through ``fetch`` inside the tasks.

    ``fetch(request) -> {"http_status", "body", "error"}``, with the response's
    own ``fetch_id`` if it has one, must be importable on the workers and must not raise for a failing domain: an exception is
    recorded in ``error`` and the other requests go on.  ``concurrency``
    partitions bound the number of requests in flight.  Task retries resend
    requests, so callers land the result once (:func:`land_fetches`) and use
    the landed copy.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for req in batch.to_dict("records"):
                try:
                    res = fetch(req) or {}
                    status, body, error, number = (_present(res.get(k)) for k in ("http_status", "body", "error", "fetch_id"))
                except Exception as exc:
                    status, body, error, number = None, None, f"{type(exc).__name__}: {exc}", None
                rows.append(
                    {
                        "endpoint": req["endpoint"], "domain": req["domain"], "start_date": req["start_date"],
                        "end_date": req["end_date"], "fetched_at": pd.Timestamp.now(tz="UTC").tz_localize(None),
                        "http_status": None if status is None else int(status), "body": body, "error": error,
                        "fetch_id": None if number is None else int(number),
                    }
                )
            out = pd.DataFrame(rows, columns=[f.name for f in FETCH_SCHEMA.fields])
            out["http_status"] = out["http_status"].astype("Int32")
            out["fetch_id"] = out["fetch_id"].astype("Int64")
            yield out

    return requests.repartition(concurrency, "domain").mapInPandas(run, FETCH_SCHEMA)
