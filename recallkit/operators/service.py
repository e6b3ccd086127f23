"""Stored answers of the paged search service: unwrap, choose, audit.

A stored answer is one row per HTTP request with its status and raw body.
Bodies are parsed once with ``from_json`` against the envelope schema;
cut-off or invalid JSON parses to NULL and yields no records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recallkit.functions import compact_date
from recallkit.schema import ENVELOPE_SCHEMA, RECORD_SCHEMA, STRICT_JSON

_END = "end of body"


def is_json_object(body: str = "body") -> Column:
    """True when the text is a complete, valid JSON object."""
    return is_json(body) & F.coalesce(F.col(body).rlike(r"^\s*\{"), F.lit(False))


def is_json(body: str = "body") -> Column:
    """True when the text is one complete, valid JSON value and nothing else.

    The JSON functions stop after the first value.  Read as the first of two
    array elements, a text with anything behind its value does not parse or
    gives another number of elements.
    """
    listed = F.from_json(F.concat(F.lit("["), F.col(body), F.lit(f',"{_END}"]')), "array<string>", STRICT_JSON)
    return F.coalesce((F.size(listed) == 2) & (F.get(listed, F.lit(1)) == _END), F.lit(False))


def parse_envelope(df: DataFrame, body: str = "body", output: str = "envelope") -> DataFrame:
    """Add the parsed envelope; NULL where the body is not a JSON object."""
    return df.withColumn(
        output, F.when(is_json_object(body), F.from_json(F.col(body), ENVELOPE_SCHEMA)))


def unwrap_results(responses: DataFrame, body: str = "body",
                   keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """One row per element of each body's ``results`` array.

    Adds ``position`` (0-based) and the record's fields; bodies without a
    results array give no rows and never fail the job.  An element that is not
    an object is a row without values.
    """
    parsed = parse_envelope(responses.select(*keep, body), body)
    elements = parsed.select(*keep, F.posexplode(F.col("envelope.results")).alias("position", "element"))
    return elements.withColumn("record", F.from_json("element", RECORD_SCHEMA)).select(*keep, F.col("position").cast("int").alias("position"), "record.*")


def page_summaries(responses: DataFrame) -> DataFrame:
    """Per request: usable flag, record count and the reported total, body dropped."""
    parsed = parse_envelope(responses)
    usable = (F.col("http_status") == 200) & is_json_object("body")
    results = F.col("envelope.results")
    return parsed.select(
        *[c for c in responses.columns if c != "body"],
        usable.alias("usable"),
        F.when(usable, F.coalesce(F.size(results), F.lit(0))).otherwise(0).cast("long").alias("n_results"),
        F.col("envelope.meta.results.total").alias("reported_total"),
        ((F.col("http_status") == 200) & ~is_json_object("body")).alias("bad_body"),
    )


def latest_per_skip(pages: DataFrame, keys=("crawl_id", "skip")) -> DataFrame:
    """Each (crawl, skip)'s latest request: greatest requested_at, ties greater request_id."""
    keys = list(keys)
    other = [c for c in pages.columns if c not in keys and c not in ("requested_at", "request_id")]
    best = F.max(F.struct("requested_at", "request_id", *other))
    return pages.groupBy(*keys).agg(best.alias("_b")).select(*keys, "_b.*")


def crawl_completeness(responses: DataFrame) -> DataFrame:
    """Per crawl: pages, records fetched against the reported total, failure and completeness."""
    chosen = latest_per_skip(page_summaries(responses))
    failed_page = (~F.col("http_status").isin(200, 404)) | F.col("bad_body")
    per_crawl = chosen.groupBy("crawl_id").agg(
        F.min("endpoint").alias("endpoint"),
        F.min("window_start").alias("window_start"),
        F.min("skip").alias("first_skip"),
        F.count(F.lit(1)).cast("int").alias("pages"),
        F.sum("n_results").cast("long").alias("fetched"),
        F.min(F.when(F.col("usable"), F.struct("skip", "reported_total"))).alias("_first_usable"),
        F.max(failed_page.cast("int")).alias("_failed"),
        F.max(F.col("usable").cast("int")).alias("_any_usable"),
        F.min((F.col("http_status") == 404).cast("int")).alias("_all_404"),
    )
    total = F.col("_first_usable.reported_total")
    failed = F.col("_failed") == 1
    complete = F.when(failed, False).when(
        F.col("_any_usable") == 0, F.col("_all_404") == 1
    ).otherwise(F.coalesce(F.col("fetched") == total - F.col("first_skip"), F.lit(False)))
    return per_crawl.select(
        "crawl_id", "endpoint", "window_start", "first_skip", "pages", "fetched",
        total.alias("reported_total"), failed.alias("failed"), complete.alias("complete"))


def api_error_summary(responses: DataFrame) -> DataFrame:
    """Per endpoint and status: requests, crawls, unreadable bodies and retried requests."""
    w = Window.partitionBy("crawl_id", "skip").orderBy("requested_at", "request_id")
    marked = responses.select(
        "endpoint", "http_status", "crawl_id",
        (~is_json("body")).alias("unreadable"),
        (F.row_number().over(w) > 1).alias("retried"),
    )
    return marked.groupBy("endpoint", "http_status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("crawl_id").alias("crawls"),
        F.count(F.when(F.col("unreadable"), 1)).alias("unreadable"),
        F.count(F.when(F.col("retried"), 1)).alias("retried"),
    )


def valid_windows(responses: DataFrame) -> DataFrame:
    """Requests whose report-date window has two valid dates, with those dates parsed."""
    return responses.withColumns({
        "_window_from": compact_date("window_start"),
        "_window_to": compact_date("window_end"),
    }).where(F.col("_window_from").isNotNull() & F.col("_window_to").isNotNull())


WINDOW = ("endpoint", "window_start", "window_end")


def latest_crawl_pages(responses: DataFrame, window: tuple[str, ...] = WINDOW) -> DataFrame:
    """One row per ``window`` and skip: the latest request of the window's chosen crawl.

    The crawl whose first request is latest is chosen, of equal ones that with
    the greater id.
    """
    crawls = responses.groupBy(*window, "crawl_id").agg(F.min("requested_at").alias("_started"))
    chosen = crawls.groupBy(*window).agg(
        F.max(F.struct("_started", "crawl_id")).getField("crawl_id").alias("crawl_id"))
    return latest_per_skip(responses.join(chosen, [*window, "crawl_id"], "left_semi"), (*window, "crawl_id", "skip"))


def page_is_readable(valid_body: Column) -> Column:
    """Whether a page can be used: 404 means that nothing is there, 200 needs a valid body."""
    status = F.col("http_status")
    return F.coalesce((status == 404) | ((status == 200) & valid_body), F.lit(False))


def with_readable(pages: DataFrame) -> DataFrame:
    """``pages`` with ``readable``, false for all pages of a window if one of them cannot be used."""
    return pages.withColumn("readable", F.min(page_is_readable(is_json("body"))).over(Window.partitionBy(*WINDOW)))


def stored_pages(responses: DataFrame, endpoint: str, start: str | None = None,
                 end: str | None = None) -> DataFrame:
    """Pages of an endpoint's windows inside [start, end], from each window's latest crawl.

    One row per window and skip, its latest request, with ``readable``: false
    for all pages of a window if any of them has a status other than 200 or
    404, or a 200 body that is not valid JSON.  Without a start or an end the
    range is open on that side.
    """
    rows = responses.where(F.col("endpoint") == endpoint)
    if start is not None:
        rows = rows.where(F.col("window_start") >= start)
    if end is not None:
        rows = rows.where(F.col("window_end") <= end)
    rows = valid_windows(rows).where("_window_from <= _window_to").select(responses.columns)
    return with_readable(latest_crawl_pages(rows))


def full_month_responses(responses: DataFrame) -> DataFrame:
    """Requests for one whole calendar month, with ``month`` (its first day)."""
    first, last = F.col("_window_from"), F.col("_window_to")
    return valid_windows(responses).where((first == F.trunc(first, "MM")) & (last == F.last_day(first))).withColumn(
        "month", first).drop("_window_from", "_window_to")


def service_lag_by_month(responses: DataFrame) -> DataFrame:
    """Per endpoint and whole calendar month: crawls, when one first fetched it completely, and how long after its end.

    A crawl that starts behind the first record is never complete.  The lag is
    zero or negative where the month was complete before it was over.
    """
    rows = full_month_responses(responses)
    crawls = rows.groupBy("endpoint", "month", "crawl_id").agg(F.max("requested_at").alias("finished"))
    complete = crawl_completeness(rows.drop("month")).where("complete and first_skip = 0").select(
        "crawl_id", F.lit(True).alias("complete"))
    finished = F.min(F.when(F.col("complete"), F.col("finished")))
    return crawls.join(complete, "crawl_id", "left").groupBy("endpoint", "month").agg(
        F.countDistinct("crawl_id").alias("crawls"), finished.alias("first_complete_at")).withColumn(
        "lag_days", F.datediff(F.date_from_unix_date(F.floor(F.unix_seconds("first_complete_at") / 86400).cast("int")),
                               F.last_day("month")))


def record_lines(results: Column, page_size: int = 100) -> Column:
    """The records of a page as texts that each are one JSON array of at most ``page_size`` of them."""
    # Objects are JSON text already; any other element is written as a JSON value.
    value = lambda e: F.when(e.startswith("{"), e).otherwise(F.regexp_replace(F.to_json(F.array(e)), r"^\[|\]$", ""))
    starts = F.when(F.size(results) > 0, F.sequence(F.lit(1), F.size(results), F.lit(page_size)))
    return F.transform(starts, lambda at: F.concat(
        F.lit("["), F.array_join(F.transform(F.slice(results, at, page_size), value), ","), F.lit("]")))


def unreadable_windows(pages: DataFrame) -> DataFrame:
    """The windows of ``stored_pages`` that cannot be read in full."""
    return pages.where(~F.col("readable")).select("endpoint", "window_start", "window_end").distinct()


def page_records(pages: DataFrame, fail_on_unreadable: bool = False) -> DataFrame:
    """Records of the readable windows of ``stored_pages``, by window_start, skip and position.

    An unreadable window gives no rows, or fails the read if asked to.
    """
    readable = F.col("readable")
    if fail_on_unreadable:
        readable = F.when(readable, True).otherwise(F.raise_error(F.concat(
            F.lit("unreadable window "), "window_start", F.lit("-"), "window_end")).cast("boolean"))
    return unwrap_results(pages.where(readable).where(F.col("http_status") == 200), keep=("window_start", "skip"))


def service_records(responses: DataFrame, endpoint: str | None = None) -> DataFrame:
    """Records of all 200 answers with a JSON object body, tagged with the window month."""
    rows = responses if endpoint is None else responses.where(F.col("endpoint") == endpoint)
    rows = valid_windows(rows.where(F.col("http_status") == 200))
    return unwrap_results(rows, keep=("request_id", "_window_from")).withColumn(
        "month", F.trunc("_window_from", "MM"))
