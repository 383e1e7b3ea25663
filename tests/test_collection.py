"""Collections that stop, retry and go on, with a made-up transport that records its requests in files."""

import os
import uuid

from marketlens.plans.collection import collect_payloads, landed_responses

BODY = '{"visits": [], "data": []}'


def _transport(folder):
    """Domain a answers at once, b the second time, c never, d raises."""

    def fetch(request):
        with open(f"{folder}/{request['endpoint']}-{request['domain']}-{uuid.uuid4().hex}", "w"):
            pass
        if request["domain"] == "d":
            raise ConnectionError("made-up failure")
        good = request["domain"] == "a" or (request["domain"] == "b" and request["sent"] == 1)
        return {"http_status": 200 if good else 429, "body": BODY if good else None, "error": None}

    return fetch


def test_a_restart_sends_only_what_is_missing(spark, scratch):
    os.mkdir(f"{scratch}/log")
    keys = [(e, d, "2025-01", "2025-02") for e in ("visits", "audience") for d in "abcd"]
    requests = spark.createDataFrame(keys, "endpoint string, domain string, start_date string, end_date string")
    sent = lambda: sorted(name.rsplit("-", 1)[0] for name in os.listdir(f"{scratch}/log"))
    collect_payloads(requests, _transport(f"{scratch}/log"), f"{scratch}/landed", block=3, concurrency=2, blocks=2)
    before = sent()
    assert 0 < len(before) < 18
    found = collect_payloads(requests, _transport(f"{scratch}/log"), f"{scratch}/landed", block=3, concurrency=2).collect()
    outcomes = {"a": (1, "ok"), "b": (2, "ok"), "c": (3, "http_error"), "d": (3, "transport_error")}
    assert {(r.endpoint, r.domain): (r.requests, r.outcome) for r in found} == {(e, d): outcomes[d] for e, d, *_ in keys}
    assert len(sent()) == 18 == landed_responses(spark, f"{scratch}/landed").count()
    again = collect_payloads(requests, _transport(f"{scratch}/log"), f"{scratch}/landed")
    assert again.count() == 8 and len(sent()) == 18
