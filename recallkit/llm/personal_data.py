"""Find personal data by fixed forms, and by contexts learned from what those find.

Entities of a fixed form (e-mail and IP addresses, card and phone numbers) are
the seeds.  The words before a seed, or the key in front of it as in
``phone=``, are patterns.  Patterns and the identifiers they introduce form a
graph whose scores Spark computes in rounds: a pattern is as good as the share
of its distinct identifiers that are known to be of one kind, and an unknown
identifier as good as its best pattern.  Patterns that stay reliable mark
identifiers that no fixed form covers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallkit.session import checkpointed

KINDS = ["email", "ip", "card", "phone"]
ROUNDS = 3
# A pattern marks identifiers from this score and this many distinct seeds on.
MIN_SCORE = 0.8
MIN_SEEDS = 10

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT_TOKEN = re.compile(r"[0-9]\S*")
CONTEXT = 48


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Check digit test of card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost, longest address at each @ that has a name before and a dotted domain after it."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = at + 1
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", free)


def fixed_forms(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all entities of a fixed form, by kind and start."""
    found = [("email", *span) for span in emails(text)]
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in m.group().split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = _digits(m.group())
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m.group())) <= 15]
    return found


def contexts(text: str, start: int) -> list[str]:
    """Patterns before a place: a key with its sign, or the last word and the last two words."""
    before = text[max(0, start - CONTEXT):start].lower()
    key = re.search(r"([^\s=:]+\s?[=:])\s*[\"'(]?$", before)
    if key:
        return [re.sub(r"[0-9]+", "0", key.group(1))]
    words = re.sub(r"[0-9]+", "0", before).split()[-2:]
    return [w for w in {" ".join(words[-1:]), " ".join(words)} if w]


def identifiers(text: str, known: list[tuple[str, int, int]]) -> Iterator[tuple[str | None, int, int]]:
    """Seeds, and other tokens with digits that could be identifiers: (kind or None, start, end)."""
    yield from known
    taken = sorted((s, e) for _, s, e in known)
    i, free = 0, 0
    for m in DIGIT_TOKEN.finditer(text):
        head = text[free:m.start()]
        head = head.rsplit(None, 1)[-1] if head[-1:].strip() else ""
        start = m.start() - len(head) + 1 + max(map(head.rfind, "=:\"'("))
        end = start + len(text[start:m.end()].rstrip(".,;:!?)\"'"))
        free = m.end()
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        if end - start >= 6 and not (i < len(taken) and taken[i][0] < end):
            yield None, start, end


SPAN = "struct<kind:string,start:int,end:int>"
MENTION = "struct<kind:string,start:int,end:int,identifier:string,patterns:array<string>>"


def text_key() -> Column:
    """Number that tells (doc_id, text) pairs apart, nulls included."""
    return F.xxhash64("doc_id", "text")


def _scanned(docs: DataFrame) -> DataFrame:
    """(row, key, doc_id, base spans, mentions) of every text; no text is carried along.

    ``key`` is a hash of id and text, ``row`` numbers the rows.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    mention = pa.struct([*span, ("identifier", pa.string()), ("patterns", pa.list_(pa.string()))])

    def run(batches):
        for batch in batches:
            base, mentions = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                found = fixed_forms(text)
                base.append([dict(zip(("kind", "start", "end"), f)) for f in found])
                mentions.append([
                    {"kind": kind, "start": s, "end": e, "identifier": text[s:e], "patterns": contexts(text, s)}
                    for kind, s, e in identifiers(text, found)])
            yield pa.RecordBatch.from_arrays([
                batch.column(2), batch.column(0), pa.array(base, pa.list_(span)), pa.array(mentions, pa.list_(mention))],
                names=["key", "doc_id", "base", "mentions"])

    found = docs.select(F.col("doc_id").cast("long"), "text", text_key().alias("key")).mapInArrow(
        run, f"key long, doc_id long, base array<{SPAN}>, mentions array<{MENTION}>")
    return checkpointed(found.withColumn("row", F.monotonically_increasing_id()))


def reliable_patterns(mentions: DataFrame) -> DataFrame:
    """(pattern, kind) that introduce unknown identifiers reliably.

    ``mentions`` has kind (null if unknown), identifier and patterns.  Scores
    count distinct identifiers, so one that is repeated very often weighs once.
    Identifiers that reliable patterns introduce become seeds themselves and
    may lead to further patterns, until there is no new one.
    """
    edges = checkpointed(mentions.select(F.explode("patterns").alias("pattern"), "identifier", "kind").groupBy(
        "pattern", "identifier").agg(F.max("kind").alias("kind")))
    known = 0
    while True:
        found = checkpointed(scored_patterns(edges))
        size = found.count()
        if size <= known:
            return found
        known = size
        learned = edges.where("kind is null").drop("kind").join(found, "pattern").groupBy("identifier").agg(
            F.min("kind").alias("learned"))
        edges = checkpointed(edges.join(learned, "identifier", "left").select(
            "pattern", "identifier", F.coalesce("kind", "learned").alias("kind")))


def scored_patterns(edges: DataFrame) -> DataFrame:
    """(pattern, kind) with a high score in the graph of ``edges`` (pattern, identifier, kind or null)."""
    seeds = edges.where("kind is not null").groupBy("pattern", "kind").agg(F.count(F.lit(1)).alias("seeds")).where(
        F.col("seeds") >= MIN_SEEDS)
    size = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("size"))
    candidates = checkpointed(seeds.join(size, "pattern"))
    unknown = edges.where("kind is null").select("pattern", "identifier")
    scores = candidates.withColumn("score", F.col("seeds") / F.col("size"))
    for _ in range(ROUNDS):
        if candidates.isEmpty():
            break
        linked = unknown.join(scores, "pattern")
        belief = linked.groupBy("identifier", "kind").agg(F.max("score").alias("belief"))
        support = linked.select("pattern", "identifier", "kind").join(belief, ["identifier", "kind"]).groupBy(
            "pattern", "kind").agg(F.sum("belief").alias("support"))
        # What a pattern says of its own identifiers must not lift it: only a half of it counts.
        scores = checkpointed(candidates.join(support, ["pattern", "kind"], "left").withColumn(
            "score", (F.col("seeds") + F.coalesce("support", F.lit(0.0)) / 2) / F.col("size")))
    best = scores.where(F.col("score") >= MIN_SCORE).groupBy("pattern").agg(
        F.max(F.struct("score", "kind")).alias("best"))
    return best.select("pattern", F.col("best.kind").alias("kind"))


def by_kind_and_start(spans: Column) -> Column:
    """Spans in the order of ``KINDS``, then by start."""
    kinds = F.array(*map(F.lit, KINDS))
    keyed = F.sort_array(F.transform(spans, lambda s: F.struct(
        F.array_position(kinds, s["kind"]).alias("order"), s["start"].alias("start"), s["end"].alias("end"),
        s["kind"].alias("kind"))))
    return F.transform(keyed, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, key, base, spans) of every row of ``docs`` (doc_id, text).

    base holds the entities of a fixed form, spans those and the ones that
    learned patterns add; both are arrays of (kind, start, end) in code points,
    end exclusive, ordered by kind and start; key is the row's :func:`text_key`.  A null text is empty and has
    none.  Repeated rows come back each.
    """
    scanned = _scanned(docs)
    mentions = scanned.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    patterns = reliable_patterns(mentions.select("kind", "identifier", "patterns"))
    added = mentions.where("kind is null").select(
        "row", "start", "end", F.explode("patterns").alias("pattern")).join(patterns, "pattern").groupBy(
        "row", "start", "end").agg(F.min("kind").alias("kind")).groupBy("row").agg(
        F.collect_list(F.struct("kind", "start", "end")).alias("added"))
    spans = F.when(F.col("added").isNull(), F.col("base")).otherwise(
        by_kind_and_start(F.concat("base", F.col("added"))))
    return scanned.select("row", "key", "doc_id", "base").join(added, "row", "left").select(
        "doc_id", "key", "base", spans.alias("spans"))


def masked(text: str, spans) -> str:
    """``text`` with every span replaced by its kind in brackets; of overlapping ones the first stays."""
    out, at = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= at:
            out += [text[at:span["start"]], f"[{span['kind'].upper()}]"]
        at = max(at, span["end"])
    return "".join([*out, text[at:]])


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` masked; rows and columns stay."""
    spans = personal_data(docs).where(F.size("spans") > 0).groupBy(
        F.col("key").alias("_key")).agg(F.max("spans").alias("_spans"))
    names, at = docs.columns, docs.columns.index("text")

    def run(batches):
        for batch in batches:
            texts = [t if s is None or t is None else masked(t, s)
                     for t, s in zip(batch["text"].to_pylist(), batch["_spans"].to_pylist())]
            columns = [batch[n] for n in names]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.withColumn("_key", text_key()).join(spans, "_key", "left").mapInArrow(run, docs.schema)
