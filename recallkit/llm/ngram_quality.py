"""Text quality by shape rules and a hashed n-gram log-likelihood ratio.

Two multinomials over hashed words and word pairs are counted: one over a
trusted set of texts, one over the whole corpus.  A text's score is the mean
log-ratio of its n-grams, so long and short texts compare.  Text that looks
like the trusted set scores around zero or above; markup debris, shouting and
symbol runs, which the trusted set lacks, score far below.  The buckets grow
with the corpus, so that ordinary wording and debris do not come to share them.
Everything is SQL expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallkit.llm.words import bind, word_array
from recallkit.session import checkpointed

# Buckets whose weights are stored in one row; a model has a multiple of them.
SLICE = 1 << 16
# Parts in which the buckets are counted; more if one had over ``MOST_SLICES`` slices.
PARTS = 32
MOST_SLICES = 128
# Bytes of text for each bucket.
BUCKET_BYTES = 96
# Most buckets whose weights go to every task; beyond, n-grams are joined with them.
MOST_SENT = 1 << 24
# Most trusted ids that go to every task; beyond, texts are joined with them.
MOST_IDS_SENT = 2_000_000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Lowest mean log-ratio of a text that is kept.
MIN_SCORE = -0.25


def word_buckets(words: Column, buckets: int) -> Column:
    """Bucket of each word."""
    return F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(buckets)).cast("int"))


def pair_buckets(words: Column, buckets: int) -> Column:
    """Bucket of each pair of neighbours (the last word pairs with nothing)."""
    # ``words`` must be bound or a plain column: it is read for each element.
    return F.transform(words, lambda w, i: F.pmod(F.xxhash64(w, F.get(words, i + 1)), F.lit(buckets)).cast("int"))


def ngram_buckets(words: Column, buckets: int) -> Column:
    """Buckets of each word and each pair of neighbours; ``words`` as in :func:`pair_buckets`."""
    return F.concat(word_buckets(words, buckets), pair_buckets(words, buckets))


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Ids of all texts rated good and not toxic."""
    good = labels.where((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
                        & F.col("doc_id").isNotNull())
    return good.select("doc_id").distinct()


def bucket_count(docs: DataFrame) -> int:
    """Buckets for the n-grams of ``docs``: one for each ``BUCKET_BYTES`` of text, in whole slices."""
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return SLICE * max(1, -(-size // (BUCKET_BYTES * SLICE)))


def place_digits(width: int) -> int:
    """Hexadecimal digits of a place among ``width`` buckets, at least five."""
    return max(5, len(f"{width - 1:x}"))


def as_digits(at: Column, digits: int) -> Column:
    """``at`` as so many hexadecimal digits."""
    return F.substring(F.hex(at + F.lit(1 << 4 * digits)), 2, digits)


def packed_pairs(words: Column, buckets: int, width: int) -> Column:
    """For each part of ``width`` buckets the places of a text's word pairs in it, as digits without gaps."""
    # A border, an even number, sorts before the odd numbers of its part's buckets.
    borders = F.transform(F.sequence(F.lit(0), F.lit((buckets - 1) // width)), lambda p: p.cast("long") * (2 * width))
    found = F.transform(pair_buckets(words, buckets), lambda b: b.cast("long") * 2 + 1)
    digits = F.transform(F.sort_array(F.concat(borders, found)), lambda b: F.when(
        b % 2 == 0, F.lit(",")).otherwise(as_digits(F.shiftright(b, 1) % width, place_digits(width))))
    return F.split(F.substring(F.array_join(digits, ""), 2, 2**31 - 1), ",")


def bucket_counts(marked: DataFrame, buckets: int, width: int) -> DataFrame:
    """(part, at, corpus, target): how often each bucket occurs in all texts and in trusted ones.

    ``marked`` has each text's ``words`` and its ``target`` (1 if trusted).
    Words recur, so they are counted before they move.  Most word pairs do not:
    those of a text move together, as one row for each part of the buckets.
    """
    digits = place_digits(width)
    words = marked.select("target", F.explode(word_buckets(F.col("words"), buckets)).alias("bucket")).groupBy(
        "bucket").agg(F.count(F.lit(1)).alias("corpus"), F.sum("target").alias("target")).select(
        F.floor(F.col("bucket") / width).cast("int").alias("part"), "corpus", "target",
        F.unhex(as_digits(F.col("bucket") % width, digits)).alias("places"))
    pairs = marked.select("target", F.posexplode(packed_pairs(F.col("words"), buckets, width)).alias("part", "found")).where(
        "found != ''").select("part", F.lit(1).cast("long").alias("corpus"), "target", F.unhex("found").alias("places"))
    # An odd number of digits got a zero in front.  Cutting bytes is faster than cutting text.
    each = bind(F.hex("places").cast("binary"), lambda found: F.transform(
        F.sequence(F.length(found) % digits + 1, F.length(found), F.lit(digits)), lambda i: F.substring(found, i, digits)))
    return pairs.unionByName(words).repartitionById(-(-buckets // width), "part").select(
        "part", "corpus", "target", F.explode(each).alias("place")).groupBy("part", "place").agg(
        F.sum("corpus").alias("corpus"), F.sum("target").alias("target")).select(
        "part", F.conv(F.col("place").cast("string"), 16, 10).cast("int").alias("at"), "corpus", "target")


def ngram_weights(docs: DataFrame, trusted: DataFrame, buckets: int | None = None) -> DataFrame:
    """(slice, weights): the log-ratio of each bucket, trusted over corpus, ``SLICE`` buckets in a row.

    Counts cover every text of ``docs`` and every one that ``trusted`` (doc_id)
    names.  ``buckets`` is rounded up to whole slices; by default it follows the
    size of the texts.  Both counts start at one, so a bucket without trusted
    text has a finite weight.  Without trusted texts all weights are zero:
    nothing is known against any text.  The rows are stored once.
    """
    slices = -(-(buckets or bucket_count(docs)) // SLICE)
    buckets = slices * SLICE
    ids = trusted.select("doc_id", F.lit(1).alias("trusted")).distinct()
    if ids.count() <= MOST_IDS_SENT:
        ids = F.broadcast(ids)
    # Parts of the model that are counted apart, each of whole slices.
    width = SLICE * min(MOST_SLICES, -(-slices // PARTS))
    marked = docs.select("doc_id", "text").join(ids, "doc_id", "left").select(
        F.coalesce("trusted", F.lit(0)).cast("long").alias("target"), word_array(F.col("text")).alias("words"))
    counts = bucket_counts(marked, buckets, width)
    # At most ``SLICE`` elements; a bucket that is missing has a ratio of one to one.
    ratio = (F.log(F.col("target") + 1) - F.log(F.col("corpus") + 1)).cast("float")
    counted = counts.groupBy("part", F.floor(F.col("at") / SLICE).cast("int").alias("place")).agg(
        F.sum("corpus").alias("corpus"), F.sum("target").alias("target"),
        F.sort_array(F.collect_list(F.struct((F.col("at") % SLICE).alias("at"), ratio.alias("ratio")))).alias("found")
    ).withColumn("slice", (F.col("part") * (width // SLICE) + F.col("place")).cast("int"))
    nothing = lambda size: F.array_repeat(F.lit(0).cast("float"), size)
    place = lambda found, i: F.coalesce(F.get(found, i)["at"], F.lit(-1))
    dense = bind(F.col("found"), lambda found: F.flatten(F.concat(
        F.transform(found, lambda r, i: F.concat(nothing(r["at"] - place(found, i - 1) - 1), F.array(r["ratio"]))),
        F.array(nothing(SLICE - 1 - place(found, F.size(found) - 1))))))
    stored = checkpointed(counted.select("slice", "corpus", "target", dense.alias("ratios")))
    total = stored.agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target")).first()
    known = bool(total["target"])
    shift = math.log(((total["corpus"] or 0) + buckets) / ((total["target"] or 0) + buckets))
    every = docs.sparkSession.range(slices).select(F.col("id").cast("int").alias("slice"))
    weight = F.transform(F.coalesce("ratios", nothing(SLICE)), lambda r: (r + shift if known else r * 0).cast("float"))
    return every.join(stored, "slice", "left").select("slice", weight.alias("weights"))


def joined_ratios(docs: DataFrame, weights: DataFrame, buckets: int) -> DataFrame:
    """(_text, _ratio): the mean weight of each text's n-grams, by a hash of the text.

    For models too large to send to every task.  Copies of a text add the same
    n-grams again, which leaves the mean as it is.
    """
    found = bind(word_array(F.col("text")), lambda words: ngram_buckets(words, buckets))
    single = weights.select("slice", F.posexplode("weights").alias("at", "weight")).select(
        (F.col("slice") * SLICE + F.col("at")).alias("bucket"), "weight")
    return docs.select(F.xxhash64("text").alias("_text"), F.explode(found).alias("bucket")).join(
        single, "bucket").groupBy("_text").agg(F.avg("weight").alias("_ratio"))


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that the text holds at least twice."""
    grams = F.slice(F.transform(words, lambda w, i: F.xxhash64(
        w, F.get(words, i + 1), F.get(words, i + 2))), 1, F.greatest(F.size(words) - 2, F.lit(0)))
    in_order = lambda found: F.sort_array(F.transform(
        found, lambda g, i: F.struct(g.alias("gram"), i.alias("start"))))
    same = lambda a, b: F.coalesce(a["gram"] == b["gram"], F.lit(False))
    starts = lambda order: F.sort_array(F.transform(
        F.filter(order, lambda g, i: same(g, F.get(order, i + 1)) | same(g, F.get(order, i - 1))),
        lambda g: g["start"]))
    covered = lambda at: F.aggregate(
        F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3)))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    # Most texts repeat no window and need no sorting.
    return bind(grams, lambda found: F.when(
        F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("long")).otherwise(
        bind(in_order(found), lambda order: bind(starts(order), covered))))


def quality_verdicts(docs: DataFrame, weights: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` with its quality figures and verdict.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (under 50 words, or over half of them repeated), ``ratio`` (the
    mean log-ratio; null without words) and kept.  A null or empty text has no
    words and fails.  Repeated rows are judged alike, each on its own; columns
    of ``docs`` with these names are replaced, other columns stay.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit("[^\\x20\\x09-\\x0D]")))

    buckets = weights.count() * SLICE
    sent = buckets <= MOST_SENT
    if sent:
        model = weights.agg(F.flatten(F.transform(
            F.sort_array(F.collect_list(F.struct("slice", "weights"))), lambda s: s["weights"])))
        docs = docs.withColumn("_weights", model.scalar())
    else:
        docs = docs.withColumn("_text", F.xxhash64("text")).join(joined_ratios(docs, weights, buckets), "_text", "left")

    def of_words(words: Column) -> Column:
        ratio = F.col("_ratio") if not sent else bind(ngram_buckets(words, buckets), lambda found: F.aggregate(
            found, F.lit(0.0), lambda s, b: s + F.get("_weights", b)) / F.size(found))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).alias("n_repeat_words"),
            F.when(F.size(words) > 0, ratio).alias("ratio"))

    figures = docs.withColumn("_figures", bind(word_array(F.col("text")), of_words)).drop("_weights", "_text", "_ratio")
    failed = lambda f: (f["n_words"] < MIN_WORDS) | (100 * f["n_repeat_words"] > MAX_REPEATED_PERCENT * f["n_words"])
    # A filter on the verdict then computes the figures once, not for each part of the condition.
    kept = bind(F.col("_figures"), lambda f: ~failed(f) & (F.coalesce(f["ratio"], F.lit(0.0)) >= min_score))
    return figures.withColumns({
        "n_words": F.col("_figures.n_words"), "word_chars": F.col("_figures.word_chars"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": bind(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long"),
        "n_repeat_words": F.col("_figures.n_repeat_words"), "base_failed": failed(F.col("_figures")),
        "ratio": F.col("_figures.ratio"), "kept": kept}).drop("_figures")
