"""The lookup client, driven by a fake transport (no network, no server)."""

from __future__ import annotations

import datetime as dt
import os
from conformer.operators.lookup_client import request_digests


def fake_transport(value: str, timeout_s: float):
    # Made-up service behaviour for the test: one id always times out, one is
    # refused, one is rate-limited once per call, the rest get a digest body.
    if value == "CL_SLOW":
        raise TimeoutError("made up")
    if value == "CL_DOWN":
        raise ConnectionRefusedError("made up")
    if value == "CL_BUSY":
        return 429, '{"error": "rate limited"}'
    if value == "CL_GONE":
        return 404, "not found"
    return 200, '{"Digest": "%032x"}' % (sum(map(ord, value)))


def _counted(folder):
    """A made-up service that notes every request in ``folder`` and breaks down the first time it is asked for CL_9."""
    def send(value: str, timeout_s: float):
        first = not os.path.exists(f"{folder}/{value}-1")
        open(f"{folder}/{value}-{1 if first else 2}", "w").close()
        if value == "CL_9" and first:
            raise MemoryError("made up: the task dies")
        return (404, "gone") if value == "CL_3" else (200, '{"Digest": "%s"}' % value.lower())
    return send


def test_a_repeated_task_asks_only_for_what_it_had_not_stored(spark, scratch, monkeypatch):
    monkeypatch.setattr("conformer.operators.lookup_client.LEDGER_CHUNK", 2)
    ids = spark.createDataFrame([(f"CL_{k}",) for k in range(1, 10)], "CLAIM_ID string")
    os.mkdir(f"{scratch}/asked")
    for attempt in range(2):
        replies = request_digests(ids, _counted(f"{scratch}/asked"), partitions=1, ledger=f"{scratch}/ledger")
        if attempt:
            assert sorted(r.REQUEST_VALUE for r in replies.collect()) == [f"CL_{k}" for k in range(1, 10)]
        else:
            try:
                replies.collect()
                raise AssertionError("the first attempt must fail")
            except Exception as problem:
                assert "made up" in str(problem)
    assert sorted(os.listdir(f"{scratch}/asked")) == sorted([*[f"CL_{k}-1" for k in range(1, 10)], "CL_9-2"])
