"""Requesting digests from the lookup service, distributed and bounded.

Asking the service once per claim row, on every evaluation, does not scale.
Here the ids still needing a digest (see ``pending_lookups``) are
de-duplicated, spread over ``partitions`` tasks, and each task sends its ids
through one ``transport`` with a timeout and a bounded number of retries for
connection failures and 429/5xx answers.  Every attempt becomes one reply
row in the layout of the ``lookup_replies`` table, so the replies can be
appended to it and the enrichment joins pick them up.  The transport is a
function ``(value, timeout_s) -> (status, body)``, raising ``OSError`` when no
reply comes; :func:`http_transport` builds one for a URL prefix.

A task that is repeated would ask again.  With a ``ledger`` folder, the replies to each chunk of
ids are stored as soon as they are there, and a repeated task takes them from it.
"""

from __future__ import annotations

import hashlib
import sys
import time
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conformer.schemas import LOOKUP_REPLY_SCHEMA

# Ship this module's code with the tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Transport = Callable[[str, float], tuple[int, str]]
# Statuses worth asking again for: rate limiting and server-side failures.
RETRY_STATUSES = {429, 500, 502, 503, 504}
# Ids whose replies are stored together; a lost task repeats fewer requests than this.
LEDGER_CHUNK = 200


def http_transport(base_url: str) -> Transport:
    """GET ``base_url`` + the URL-encoded value; returns (status, body)."""
    import urllib.error
    import urllib.parse
    import urllib.request

    def send(value: str, timeout_s: float) -> tuple[int, str]:
        url = base_url + urllib.parse.quote(value, safe="")
        try:
            with urllib.request.urlopen(url, timeout=timeout_s) as reply:
                return reply.status, reply.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")

    return send


def _requests(values: list[str], transport: Transport, timeout_s: float, retries: int, backoff_s: float) -> list[tuple]:
    rows = []
    for value in values:
        for attempt in range(retries + 1):
            started = pd.Timestamp.now(tz="UTC")
            clock = time.monotonic()
            try:
                status, body = transport(value, timeout_s)
                latency = int((time.monotonic() - clock) * 1000)
            except TimeoutError:
                status, body, latency = None, None, int(timeout_s * 1000)
            except OSError:
                status, body, latency = None, None, None
            rows.append((value, started, status, body, latency))
            if status is not None and status not in RETRY_STATUSES:
                break
            if attempt < retries:
                time.sleep(backoff_s * (2 ** attempt))
    return rows


def _once(values: list[str], ledger: str, ask: Callable[[list[str]], pd.DataFrame]) -> pd.DataFrame:
    """The replies to ``values``, from the ledger if an earlier attempt has stored them there."""
    files, folder = fs.FileSystem.from_uri(ledger)
    files.create_dir(folder, recursive=True)
    path = f"{folder}/{hashlib.sha256(chr(10).join(values).encode()).hexdigest()}"
    if files.get_file_info(path).type == fs.FileType.NotFound:
        # Written under another name first, so a file that can be found is whole.
        draft = f"{path}-{uuid.uuid4().hex}"
        pq.write_table(pa.Table.from_pandas(ask(values), preserve_index=False), draft, filesystem=files)
        files.move(draft, path)
    return pq.read_table(path, filesystem=files).to_pandas()


def request_digests(claim_ids: DataFrame, transport: Transport, partitions: int = 16, timeout_s: float = 10.0,
                    retries: int = 2, backoff_s: float = 0.5, ledger: str | None = None) -> DataFrame:
    """Reply rows (the lookup_replies layout) from asking the service once per distinct CLAIM_ID.

    ``partitions`` bounds the number of concurrent connections to the service.  ``ledger`` names a new folder
    for this set of requests that all executors reach through pyarrow's file systems.
    """
    ids = claim_ids.select(F.col("CLAIM_ID").alias("REQUEST_VALUE")).where(F.col("REQUEST_VALUE").isNotNull()).distinct()

    def ask(values: list[str]) -> pd.DataFrame:
        replies = pd.DataFrame(_requests(values, transport, timeout_s, retries, backoff_s), columns=LOOKUP_REPLY_SCHEMA.fieldNames())
        return replies.astype({"STATUS": "Int32", "LATENCY_MS": "Int32"})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["REQUEST_VALUE"].tolist()
            for k in range(0, len(values), LEDGER_CHUNK):
                chunk = values[k:k + LEDGER_CHUNK]
                yield _once(chunk, ledger, ask) if ledger else ask(chunk)

    # Sorted, so that a repeated task forms the same chunks.
    dealt = ids.repartition(partitions, "REQUEST_VALUE").sortWithinPartitions("REQUEST_VALUE")
    return dealt.mapInPandas(run, LOOKUP_REPLY_SCHEMA)
