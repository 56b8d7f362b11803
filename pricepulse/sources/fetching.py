"""Fetch catalogs on the executors, with retries, and keep the bodies with their run.

Requests are rows, so Spark deals endpoints to tasks.  How a request is
answered is a function that the caller may replace: ``over_http`` asks the
endpoint itself, ``from_record`` replays answers that a row brings along.
"""

from __future__ import annotations

import heapq
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCHED = "run_id string, source_endpoint string, fetched_at timestamp, body string, tries int, error string"
FETCHED_ARROW = pa.schema([("run_id", pa.string()), ("source_endpoint", pa.string()), ("fetched_at", pa.timestamp("us", "UTC")),
                           ("body", pa.string()), ("tries", pa.int32()), ("error", pa.string())])
BATCH_CHARS = 4_000_000  # fetched text that a task holds before it passes the rows on


@dataclass(frozen=True)
class Answer:
    """An endpoint's answer; ``status`` is null if none came."""

    status: int | None
    body: str | None
    seconds: float


@dataclass(frozen=True)
class Retry:
    """How often a request is made, and how long to wait in between: twice as long each time, up to a cap."""

    tries: int = 4
    first_wait: float = 60.0
    longest_wait: float = 900.0
    timeout: float = 30.0

    def wait_after(self, tries: int) -> float:
        return min(self.longest_wait, self.first_wait * 2 ** (tries - 1))


Transport = Callable[[dict[str, Any], int, float], Answer]


def over_http(request: dict[str, Any], attempt: int, timeout: float) -> Answer:
    """Ask ``source_endpoint`` with a plain GET."""
    start = time.monotonic()
    try:
        with urllib.request.urlopen(request["source_endpoint"], timeout=timeout) as response:
            status, body = response.status, response.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as error:
        status, body = error.code, None
    except OSError:
        status, body = None, None
    return Answer(status, body, time.monotonic() - start)


def from_record(request: dict[str, Any], attempt: int, timeout: float) -> Answer:
    """The answer in ``answers`` (try_number, http_status, elapsed_ms, body) to this attempt; none if there is no such row."""
    for answer in request["answers"]:
        if answer["try_number"] == attempt:
            status = answer["http_status"]
            return Answer(None if status is None else int(status), answer["body"], answer["elapsed_ms"] / 1000)
    return Answer(None, None, timeout)


def failure(answer: Answer, timeout: float) -> str | None:
    """Why an answer can't be used, or null.  An empty catalog can."""
    if answer.status is None or answer.seconds > timeout:
        return "timeout"
    if answer.status >= 400:
        return f"http_{answer.status}"
    try:
        catalog = json.loads(answer.body or "")
    except (ValueError, RecursionError):
        return "malformed_payload"
    if not isinstance(catalog, list):
        return "not_an_array"
    return None if all(isinstance(product, dict) for product in catalog) else "not_an_object"


class Requests(Sequence):
    """The rows of an Arrow batch, each made into Python values only while it is in use."""

    def __init__(self, batch: pa.RecordBatch):
        self.batch = batch

    def __len__(self) -> int:
        return self.batch.num_rows

    def __getitem__(self, i: int) -> dict[str, Any]:
        return self.batch.slice(i, 1).to_pylist()[0]


def fetch_all(requests: Sequence[dict[str, Any]], transport: Transport, retry: Retry, sleep: Callable[[float], None],
              clock: Callable[[], float]) -> Iterator[tuple]:
    """Rows of ``FETCHED``, as requests are done.  While one waits for its next try, others are made."""
    started, queue = clock(), [(0.0, i, 1, 0.0) for i in range(len(requests))]
    while queue:
        due, i, attempt, spent = heapq.heappop(queue)
        if (pause := due - (clock() - started)) > 0:
            sleep(pause)
        request = requests[i]
        answer = transport(request, attempt, retry.timeout)
        error = failure(answer, retry.timeout)
        spent += min(answer.seconds, retry.timeout)
        if error and attempt < retry.tries:
            wait = retry.wait_after(attempt)
            heapq.heappush(queue, (clock() - started + wait, i, attempt + 1, spent + wait))
            continue
        at = request["requested_at"] + timedelta(seconds=spent)
        yield request["run_id"], request["source_endpoint"], at, None if error else answer.body, attempt, error


def in_batches(rows: Iterable[tuple], most: int = BATCH_CHARS) -> Iterator[pa.RecordBatch]:
    """Rows of ``FETCHED`` as Arrow batches, each passed on once it holds ``most`` characters of bodies."""
    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), FETCHED_ARROW)], schema=FETCHED_ARROW)

    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[3] or "")
        if size >= most:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def fetch_catalogs(requests: DataFrame, transport: Transport = over_http, retry: Retry = Retry(),
                   sleep: Callable[[float], None] = time.sleep, clock: Callable[[], float] = time.monotonic) -> DataFrame:
    """One row per request: the body and the time it was there, or the last error after all tries.

    ``requests`` has ``run_id``, ``source_endpoint``, ``requested_at`` and what
    ``transport`` needs.  Write the result once; each further use would fetch again.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from in_batches(fetch_all(Requests(batch), transport, retry, sleep, clock))

    return requests.mapInArrow(run, FETCHED)


def recorded_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """``requests`` with the recorded answers of their runs, at most one per try, for ``from_record``."""
    answers = responses.distinct().groupBy("run_id").agg(
        F.collect_list(F.struct("try_number", "http_status", "elapsed_ms", "body")).alias("answers"))
    return requests.join(answers, "run_id", "left").withColumn("answers", F.coalesce("answers", F.array()))
