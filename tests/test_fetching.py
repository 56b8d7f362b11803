"""Fetching with retries.  Answers and endpoints are made up for the tests; no port is opened."""

import datetime as dt

import pytest
from pricepulse.sources.fetching import Answer, Retry, fetch_all, fetch_catalogs, from_record, in_batches, recorded_requests
from pricepulse.sources.tables import FEED_RESPONSES

AT = dt.datetime(2026, 6, 2, 6, 0)


class Clock:
    def __init__(self):
        self.now, self.pauses = 0.0, []

    def sleep(self, seconds):
        self.pauses.append(seconds)
        self.now += seconds


def test_waits_double_up_to_the_cap():
    clock = Clock()
    down = lambda request, attempt, timeout: Answer(503, None, 0.0)
    requests = [{"run_id": "r", "source_endpoint": "e", "requested_at": AT}]
    rows = list(fetch_all(requests, down, Retry(), clock.sleep, lambda: clock.now))
    assert clock.pauses == [60, 120, 240]
    assert rows == [("r", "e", AT + dt.timedelta(minutes=7), None, 4, "http_503")]
    assert [Retry(tries=9).wait_after(i) for i in range(1, 7)] == [60, 120, 240, 480, 900, 900]


def test_other_requests_are_made_while_one_waits():
    clock, asked = Clock(), []

    def answer(request, attempt, timeout):
        asked.append((request["run_id"], clock.now))
        return Answer(200, "[]" if attempt == 2 or request["run_id"] == "b" else "<html>", 1.0)

    requests = [{"run_id": r, "source_endpoint": "e", "requested_at": AT} for r in "ab"]
    assert [r[0] for r in fetch_all(requests, answer, Retry(), clock.sleep, lambda: clock.now)] == ["b", "a"]
    assert asked == [("a", 0.0), ("b", 0.0), ("a", 60.0)]


def test_bodies_are_passed_on_while_others_are_fetched():
    made = []
    rows = (made.append(i) or (f"r{i}", "e", AT, "[" + " " * 98 + "]", 1, None) for i in range(10))
    batches = in_batches(rows, most=300)
    assert next(batches).num_rows == 3 == len(made)
    assert [b.num_rows for b in batches] == [3, 3, 1]


@pytest.mark.parametrize("status, body, milliseconds, error", [
    (200, '[{"id": 1}]', 5, None), (203, "[]", 5, None), (200, "[]", 30_001, "timeout"), (None, None, 30_000, "timeout"),
    (404, "[]", 5, "http_404"), (200, "[1, 2", 5, "malformed_payload"), (200, None, 5, "malformed_payload"),
    (200, "null", 5, "not_an_array"), (200, '{"id": 1}', 5, "not_an_array"), (200, '[{"id": 1}, 2]', 5, "not_an_object")])
def test_answers_that_can_be_used(spark, status, body, milliseconds, error):
    requests = spark.createDataFrame([("r", "e", AT)], "run_id string, source_endpoint string, requested_at timestamp")
    responses = spark.createDataFrame([("r", 1, status, milliseconds, body)] * 2 + [("other", 1, 200, 1, "[]")], FEED_RESPONSES)
    row = fetch_catalogs(recorded_requests(requests, responses), from_record, Retry(tries=1)).first()
    assert (row["error"], row["body"]) == (error, None if error else body)
