"""Calling an external service once per key, from Spark tasks.

The keys are spread over ``concurrency`` partitions, so at most that many
calls run at once across the cluster; each task calls its keys one after
another through an injected ``fetch`` function. A failed call is kept as a
row with its status and a NULL body, never dropped.
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.error
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_SCHEMA = "key string, fetched_at timestamp_ntz, http_status int, body string"


def fetch_by_key(keys: DataFrame, key_col: str,
                 fetch: Callable[[str], tuple[int, str | None]],
                 concurrency: int = 10) -> DataFrame:
    """One (key, fetched_at, http_status, body) row per distinct key."""
    distinct = keys.select(F.col(key_col).cast("string").alias("key")).distinct()

    def call(batches):
        for pdf in batches:
            rows = []
            for k in pdf["key"]:
                try:
                    status, body = fetch(k)
                except Exception:
                    status, body = 0, None
                rows.append((k, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
                             int(status), body))
            yield pd.DataFrame(rows, columns=["key", "fetched_at", "http_status", "body"])

    out = distinct.repartition(concurrency, "key").mapInPandas(call, FETCH_SCHEMA)
    return out.withColumnRenamed("key", key_col)


def http_rate_fetcher(url_template: str, timeout: float = 30.0
                      ) -> Callable[[str], tuple[int, str | None]]:
    """A fetcher for a daily-rate HTTP service: ``url_template`` has a
    ``{date}`` field. Returns (status, body text) and never raises."""

    def fetch(date_text: str) -> tuple[int, str | None]:
        try:
            dt.date.fromisoformat(date_text)
        except ValueError:
            return 400, None
        try:
            with urllib.request.urlopen(url_template.format(date=date_text),
                                        timeout=timeout) as resp:
                body = resp.read().decode("utf-8")
                json.loads(body)
                return resp.status, body
        except urllib.error.HTTPError as e:
            return e.code, None
        except Exception:
            return 0, None

    return fetch
