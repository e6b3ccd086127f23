"""The paged service reader: paging rules, failures, request budget and key handling."""

from __future__ import annotations

import datetime
import io
import json
import urllib.error

import pytest
from pyspark.errors import PySparkException

from recallkit.operators.service import full_month_responses, page_records, stored_pages, unreadable_windows
from recallkit.schema import RESPONSES_SCHEMA
from recallkit.sources import paged_service
from recallkit.sources.paged_service import LiveService, RecallServiceReader, month_windows, read_window


class StandIn:
    """Takes the place of the service, within the test's process: ``n`` records in every window."""

    def __init__(self, n, fail_at=None):
        self.n, self.fail_at, self.asked = n, fail_at, []

    def fetch(self, endpoint, start, end, skip, limit):
        self.asked.append((endpoint, start, skip))
        if self.fail_at is not None and skip >= self.fail_at:
            return 500, None
        if skip >= self.n:
            return 404, '{"error": {"code": "NOT_FOUND"}}'
        return 200, _page(skip, min(limit, self.n - skip))


def _page(first, n):
    return json.dumps({"results": [{"recall_number": f"F-{i}"} for i in range(first, first + n)]})


@pytest.mark.parametrize("n, skips", [(0, [0]), (99, [0]), (100, [0, 100]), (250, [0, 100, 200])])
def test_pages_advance_by_records_received(n, skips):
    rows = list(read_window(StandIn(n), "food/enforcement", "20240101", "20240131"))
    assert [row[3] for row in rows] == skips
    assert sum(paged_service.records_on(row[7]) for row in rows) == n


def test_failed_page_ends_its_window_and_is_reported():
    rows = list(read_window(StandIn(250, fail_at=100), "e", "20240101", "20240131"))
    assert [(row[3], row[6]) for row in rows] == [(0, 200), (100, 500)]
    assert paged_service.records_on("{'results': [1]}") == paged_service.records_on("[1]") == 0


def test_lanes_share_the_request_budget(monkeypatch):
    """Every window is read once, also behind a failed one, and all lanes together keep to the budget."""
    options = {"url": "https://service.invalid", "start": "20230101", "end": "20231231",
               "endpoints": "food/enforcement,drug/enforcement", "requests_per_minute": "120", "lanes": "3"}
    reader, service, pauses = RecallServiceReader(options), StandIn(130, fail_at=100), []
    monkeypatch.setattr(paged_service, "LiveService", lambda url, key, pause: pauses.append(pause) or service)
    lanes = reader.partitions()
    rows = [row for lane in lanes for row in reader.read(lane)]
    assert len({row[:2] for row in rows}) == 24 and len(rows) == 48
    assert len(lanes) == 3 and sum(60 / pause for pause in pauses) == pytest.approx(120)


def test_month_windows_cover_the_whole_range():
    assert month_windows("20240115", "20240303") == [
        ("20240115", "20240131"), ("20240201", "20240229"), ("20240301", "20240303")]
    assert month_windows("20240601", "20240615") == [("20240601", "20240615")]
    assert month_windows("20240615", "20240601") == []
    assert month_windows("20231201", "20240131")[0] == ("20231201", "20231231")


@pytest.fixture()
def waits(monkeypatch):
    found = []
    monkeypatch.setattr(paged_service.time, "sleep", found.append)
    return found


class Answer(io.BytesIO):
    status = 200


def test_requests_name_the_window_and_hide_the_key(monkeypatch, waits):
    # The key below is made up for the test.
    monkeypatch.setenv("RECALLKIT_TEST_KEY", "secret-key-123")
    asked = []

    def answer(url, timeout):
        asked.append(url)
        if len(asked) == 1:
            raise urllib.error.HTTPError(url, 429, "busy", None, io.BytesIO(b"{}"))
        return Answer(b'{"results": [], "request": "api_key=secret-key-123"}')

    monkeypatch.setattr(paged_service.urllib.request, "urlopen", answer)
    service = LiveService("https://service.invalid/api", "RECALLKIT_TEST_KEY", pause=0.5)
    status, body = service.fetch("food/enforcement", "20240101", "20240131", 200, 100)
    assert status == 200 and "secret" not in body
    assert "skip=200" in asked[1] and "limit=100" in asked[1] and "secret-key-123" in asked[1]
    # A repeated request waits too.
    assert len(waits) == 2 and min(waits) >= 0.5


def test_service_that_does_not_answer(monkeypatch, waits):
    monkeypatch.setenv("RECALLKIT_TEST_KEY", "secret-key-123")  # made up for the test

    def refuse(url, timeout):
        raise urllib.error.URLError(f"cannot reach {url}")

    monkeypatch.setattr(paged_service.urllib.request, "urlopen", refuse)
    service = LiveService("https://service.invalid/api", "RECALLKIT_TEST_KEY", retries=2)
    assert service.fetch("food/enforcement", "20240101", "20240131", 0, 100) == (503, None)
    assert len(waits) == 3


def test_stored_pages_leave_out_only_unreadable_windows(spark):
    """Part-months and pages behind a short one are read; a failed page drops its window alone."""
    at = datetime.datetime(2024, 4, 1, tzinfo=datetime.timezone.utc)
    pages = [  # crawl, window, skip, status, body
        (1, "20240301", "20240315", 0, 200, _page(0, 3)), (1, "20240301", "20240315", 100, 200, _page(100, 2)),
        (2, "20240201", "20240229", 0, 200, _page(0, 3)), (2, "20240201", "20240229", 100, 500, None),
        (3, "20240101", "20240131", 0, 404, "{}"),
        (4, "20240401", "20240430", 0, 200, _page(0, 3) + " junk"),
        (5, "20240001", "20240031", 0, 200, _page(0, 3)),
        (6, "20240501", "20240531", 0, 200, "{'results': []}"), (7, "20240601", "20240630", 0, 200, '{"results": [NaN]}'),
    ]
    rows = [(i, crawl, "food/enforcement", start, end, skip, 100, at + datetime.timedelta(seconds=i), status, body)
            for i, (crawl, start, end, skip, status, body) in enumerate(pages)]
    stored = stored_pages(spark.createDataFrame(rows, RESPONSES_SCHEMA), "food/enforcement")
    found = [(r.window_start, r.skip, r.position) for r in page_records(stored).collect()]
    assert sorted(found) == [("20240301", 0, i) for i in range(3)] + [("20240301", 100, i) for i in range(2)]
    assert {r.window_start for r in unreadable_windows(stored).collect()} == {"20240201", "20240401", "20240501", "20240601"}
    with pytest.raises(PySparkException):
        page_records(stored, fail_on_unreadable=True).collect()


def test_only_whole_months_count_as_months(spark):
    windows = [("20240101", "20240131"), ("20240201", "20240229"), ("20240201", "20240228"), ("20240001", "20240031"),
               ("20240102", "20240131"), ("20240101", "20240229"), ("2024-1-1", "20240131")]
    found = full_month_responses(spark.createDataFrame(windows, "window_start string, window_end string")).collect()
    assert sorted(str(r.month) for r in found) == ["2024-01-01", "2024-02-01"]
