"""The distributed fetch: every distinct URL requested once, in parallel.

URLs are de-duplicated and hash-partitioned, and each Spark task fetches its partition with
a bounded thread pool through ``mapInPandas``. Each request has a time-out, and transient
failures (time-outs, connection errors, 429 and 5xx) are retried with exponential back-off
up to a bound. Spark may run a task again after a lost executor, so callers write the
output once (see ``jsonweave.jobs.fetch_urls``) and read that table instead of re-running
the plan.
"""

from __future__ import annotations

import datetime as _dt
import sys
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonweave.schemas import FETCH

# (url, timeout seconds) -> (status or None, body or None, error or None)
Transport = Callable[[str, float], tuple]

RETRY_STATUS = {429, 500, 502, 503, 504}
# Error prefix of a host name that does not resolve; retrying it does not help.
NO_HOST = "name resolution failed"
# Error prefix of a url that cannot be requested at all.
NOT_REQUESTED = "not requested"
# Urls whose bodies are held at once in a task.
CHUNK = 64


def http_transport(url: str, timeout: float) -> tuple:
    """GET with the standard library; a non-2xx answer keeps its status, and a 404 its body.

    Whatever goes wrong comes back as an error, malformed urls and broken answers included.
    Only http and https are followed, as urls come from crawled documents. A body that is
    not UTF-8 is an error too, since its text could not be kept as received.
    """
    import http.client
    import socket
    import urllib.error
    import urllib.request

    if not url.lower().startswith(("http://", "https://")):
        return None, None, f"{NOT_REQUESTED}: not an http or https url"
    try:
        request = urllib.request.Request(url, headers={"Accept": "application/json"})
        with urllib.request.urlopen(request, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8"), None
    except urllib.error.HTTPError as e:
        body = e.read().decode("utf-8", errors="replace") if e.code == 404 and e.fp is not None else None
        return e.code, body, f"HTTP {e.code}"
    except UnicodeDecodeError:
        return None, None, "body is not UTF-8"
    except http.client.InvalidURL as e:
        return None, None, f"{NOT_REQUESTED}: {e}"
    except http.client.HTTPException as e:
        return None, None, f"broken answer: {type(e).__name__}"
    except ValueError as e:
        return None, None, f"{NOT_REQUESTED}: {e}"
    except (socket.timeout, TimeoutError):
        return None, None, f"read timeout after {timeout:g}s"
    except urllib.error.URLError as e:
        if isinstance(e.reason, socket.gaierror):
            return None, None, f"{NO_HOST}: {e.reason}"
        return None, None, f"connection error: {e.reason}"
    except OSError as e:
        return None, None, f"connection error: {e}"


def fetch_one(url: str, transport: Transport, timeout: float, retries: int,
              backoff: float) -> list[tuple]:
    """All attempts for one URL: failed attempts are kept as rows, the last one ends it."""
    rows = []
    for attempt in range(retries + 1):
        at = _dt.datetime.now(_dt.timezone.utc)
        status, body, error = transport(url, timeout)
        rows.append((url, at, status, body, error))
        if status is not None and status not in RETRY_STATUS:
            break
        if status is None and error is not None and error.startswith((NO_HOST, NOT_REQUESTED)):
            break
        if attempt < retries:
            time.sleep(backoff * (2 ** attempt))
    return rows


def _fetcher(transport: Transport, concurrency: int, timeout: float, retries: int,
             backoff: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            for batch in batches:
                for start in range(0, len(batch), CHUNK):
                    results = pool.map(
                        lambda u: fetch_one(u, transport, timeout, retries, backoff),
                        batch["url"].iloc[start:start + CHUNK],
                    )
                    rows = [r for attempts in results for r in attempts]
                    yield pd.DataFrame(rows, columns=[f.name for f in FETCH.fields])
    return run


def fetch(urls: DataFrame, transport: Transport = http_transport, partitions: int | None = None,
          concurrency: int = 8, timeout: float = 30.0, retries: int = 3,
          backoff: float = 0.5) -> DataFrame:
    """Fetch rows (url, fetched_at, status, body, error) for the distinct non-null ``url``
    values; one row per attempt, so requests per URL can be measured."""
    spark = urls.sparkSession
    # Ship this module's code with the task, so Python workers need not import the package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    n = partitions or spark.sparkContext.defaultParallelism
    distinct = urls.select("url").where(F.col("url").isNotNull()).distinct().repartition(n, "url")
    return distinct.mapInPandas(_fetcher(transport, concurrency, timeout, retries, backoff), FETCH)
