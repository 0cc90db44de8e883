"""Downloading station-month requests in parallel on the executors.

Each request row becomes one call of a *transport*: a function from a URL
to ``(http_status, body, error)``. Calls run inside ``mapInPandas`` over
Arrow batches, spread over ``parallelism`` tasks; a failing request gives
a row with its error and never stops the others. Because Spark may retry
a task, callers persist the answers once (write them, or checkpoint) before
anything else reads them, so no request is fetched twice by later stages.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Transport = Callable[[str], tuple]

ANSWER_SCHEMA = (
    "station string, month string, url string, http_status int, "
    "fetched_at timestamp, body string, error string"
)


def http_transport(timeout: float = 60.0) -> Transport:
    """A transport doing one HTTP GET per URL with ``timeout`` seconds."""

    def get(url: str) -> tuple:
        import urllib.error
        import urllib.request

        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as err:
            body = err.read().decode("utf-8", "replace") if err.fp else None
            return err.code, body, str(err)
        except Exception as err:
            return None, None, f"{type(err).__name__}: {err}"

    return get


def _fetch_partitions(transport: Transport) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for station, month, url in zip(batch["station"], batch["month"], batch["url"]):
                try:
                    status, body, error = transport(url)
                except Exception as err:
                    status, body, error = None, None, f"{type(err).__name__}: {err}"
                answer = {
                    "station": station,
                    "month": month,
                    "url": url,
                    "http_status": status,
                    "fetched_at": pd.Timestamp(dt.datetime.now(dt.timezone.utc)),
                    "body": body,
                    "error": error,
                }
                # One body at a time: a task never holds those of a whole batch.
                yield pd.DataFrame([answer]).astype({"http_status": "Int32"})

    return run


def fetch_payloads(
    requests: DataFrame,
    transport: Transport | None = None,
    parallelism: int = 8,
) -> DataFrame:
    """One answer row per request: (station, month, url, http_status, fetched_at, body, error).

    Requests are hash-spread over ``parallelism`` tasks, which bounds how
    many calls run against the archive at once.
    """
    transport = transport or http_transport()
    spread = requests.select("station", "month", "url").repartition(parallelism, "station", "month")
    answers = spread.mapInPandas(_fetch_partitions(transport), ANSWER_SCHEMA)
    return answers.withColumn("request_id", F.xxhash64("station", "month", "url", "fetched_at"))
