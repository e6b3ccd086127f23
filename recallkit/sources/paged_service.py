"""Reader for the paged recall search service, as a Python Data Source.

The service answers ``limit``/``skip`` pages of records for a report-date
window.  The reader returns each answer as it came, one row per page with
status and body, in the layout in which crawls are stored; judging and
unwrapping them is the same Spark code for live and stored pages.

Windows are calendar months.  They are dealt to a few lanes, one task each,
and every lane waits between its requests, retries included, so that all tasks
together stay within ``requests_per_minute`` however many windows there are.  A
lane goes on with its next window whatever a window answers.

This module imports only the standard library and pyspark, so that its classes
can be shipped to Python workers by value.
"""

from __future__ import annotations

import calendar
import datetime
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_SCHEMA = ("endpoint string, window_start string, window_end string, skip int, page_limit int, "
               "requested_at timestamp, http_status int, body string")


def month_windows(start: str, end: str) -> list[tuple[str, str]]:
    """[start, end] cut at month ends: (first day, last day) as yyyyMMdd."""
    lo = datetime.datetime.strptime(start, "%Y%m%d").date()
    hi = datetime.datetime.strptime(end, "%Y%m%d").date()
    windows = []
    year, month = lo.year, lo.month
    while (year, month) <= (hi.year, hi.month):
        first = datetime.date(year, month, 1)
        last = datetime.date(year, month, calendar.monthrange(year, month)[1])
        first, last = max(first, lo), min(last, hi)
        if first <= last:
            windows.append((first.strftime("%Y%m%d"), last.strftime("%Y%m%d")))
        year, month = (year + 1, 1) if month == 12 else (year, month + 1)
    return windows


class LiveService:
    """Requests pages over HTTP, no faster than one every ``pause`` seconds."""

    def __init__(self, base_url: str, api_key_env: str | None = None, pause: float = 0.3,
                 timeout: float = 60.0, retries: int = 3):
        self.base_url = base_url.rstrip("/")
        self.api_key = os.environ.get(api_key_env) if api_key_env else None
        self.pause, self.timeout, self.retries = pause, timeout, retries

    def _text(self, data: bytes) -> str:
        text = data.decode("utf-8", "replace")
        return text.replace(self.api_key, "***") if self.api_key else text

    def _request(self, url: str) -> tuple[int, str | None]:
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as answer:
                return answer.status, self._text(answer.read())
        except urllib.error.HTTPError as err:
            return err.code, self._text(err.read()) if err.fp else None
        except OSError:  # No answer; its message could hold the address with the key.
            return 503, None

    def fetch(self, endpoint: str, window_start: str, window_end: str, skip: int, limit: int) -> tuple[int, str | None]:
        """Status and body of one page; busy or failing servers are asked again, 503 stands for no answer."""
        params = {"search": f"report_date:[{window_start} TO {window_end}]", "limit": limit, "skip": skip}
        if self.api_key:
            params["api_key"] = self.api_key
        url = f"{self.base_url}/{endpoint}.json?{urllib.parse.urlencode(params)}"
        for attempt in range(self.retries + 1):
            time.sleep(self.pause if not attempt else max(self.pause, 2.0 ** attempt))
            status, body = self._request(url)
            if status != 429 and status < 500:
                break
        return status, body


def records_on(body: str | None) -> int:
    """Number of records of a page; none if the body cannot be read."""
    try:
        page = json.loads(body or "")
    except ValueError:
        return 0
    results = page.get("results") if isinstance(page, dict) else None
    return len(results) if isinstance(results, list) else 0


def read_window(service, endpoint: str, window_start: str, window_end: str, page_size: int = 100):
    """Yield the rows of ``PAGE_SCHEMA`` for one window.

    The next page starts behind the records received.  Reading ends with an
    answer other than 200, an empty page or one with fewer than ``page_size`` records.
    """
    skip = 0
    while True:
        status, body = service.fetch(endpoint, window_start, window_end, skip, page_size)
        yield (endpoint, window_start, window_end, skip, page_size,
               datetime.datetime.now(datetime.timezone.utc), status, body)
        received = records_on(body) if status == 200 else 0
        if received < page_size:
            return
        skip += received


class Lane(InputPartition):
    """Windows (endpoint, first day, last day) that one task reads one after the other."""

    def __init__(self, windows: list[tuple[str, str, str]]):
        super().__init__(0)
        self.windows = windows


class RecallServiceReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        self.page_size = int(options.get("page_size", 100))
        self.lanes = int(options.get("lanes", 4))
        self.pause = self.lanes * 60.0 / float(options.get("requests_per_minute", 200))

    def partitions(self):
        windows = [(endpoint.strip(), *window) for window in month_windows(self.options["start"], self.options["end"])
                   for endpoint in self.options.get("endpoints", "food/enforcement").split(",")]
        return [Lane(windows[n::self.lanes]) for n in range(self.lanes)]

    def read(self, partition):
        service = LiveService(self.options["url"], self.options.get("api_key_env"), self.pause)
        for window in partition.windows:
            yield from read_window(service, *window, self.page_size)


class RecallServiceDataSource(DataSource):
    """``spark.read.format("recall_service")`` over one report-date range.

    Options: ``url``, ``start`` and ``end`` (yyyyMMdd), ``endpoints`` (comma
    list), ``api_key_env`` (name of the environment variable holding the service
    key), ``page_size``, ``requests_per_minute`` and ``lanes`` (tasks that share them).
    """

    @classmethod
    def name(cls):
        return "recall_service"

    def schema(self):
        return PAGE_SCHEMA

    def reader(self, schema):
        return RecallServiceReader(self.options)


def service_pages(spark, url: str, start: str, end: str, endpoints=("food/enforcement",),
                  api_key_env: str | None = None, requests_per_minute: int = 200):
    """Pages of the live service for a report-date range, one row for each answer."""
    spark.dataSource.register(RecallServiceDataSource)
    reader = spark.read.format("recall_service").options(
        url=url, start=start, end=end, endpoints=",".join(endpoints), requests_per_minute=requests_per_minute)
    return (reader.option("api_key_env", api_key_env) if api_key_env else reader).load()
