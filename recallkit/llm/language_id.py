"""Language identification that scores words first and backs off to letters.

Each known word adds its log frequency per language.  A word the model has not
seen is scored by the longest character n-grams it knows: n starts at
``LONGEST_GRAM`` and shrinks where none of that length is known.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallkit.llm.words import Memo
from recallkit.session import checkpointed

UNKNOWN = "und"
LONGEST_GRAM = 4
# Most texts of one language that the model learns from.
TEXTS_PER_LANGUAGE = 2_000
# Most words, and most n-grams of each length, that the model keeps for each language.
ENTRIES_PER_LANGUAGE = 12_500


def plain_word(token: str) -> str:
    """Lower-case token without what surrounds its letters; empty where it has none."""
    token = token.lower()
    if token.isalpha():
        return token
    letters = [i for i, c in enumerate(token) if c.isalpha()]
    return token[letters[0]:letters[-1] + 1] if letters else ""


def grams(word: str, n: int) -> list[str]:
    """Character n-grams of a word with its edges marked; a single letter for n = 1."""
    padded = word if n == 1 else f" {word} "
    return [padded[i:i + n] for i in range(len(padded) - n + 1)]


class LanguageModel:
    """Log frequencies of words and character n-grams per language."""

    def __init__(self, counts: dict[tuple[int, str], dict[str, int]], languages: list[str]):
        """``counts``: (n, entry) to counts by language, n = 0 for whole words."""
        self.languages = languages
        column = {lang: i for i, lang in enumerate(languages)}
        self.tables: list[dict[str, np.ndarray]] = [{} for _ in range(LONGEST_GRAM + 1)]
        for n in range(LONGEST_GRAM + 1):
            entries = [e for m, e in counts if m == n]
            table = np.full((len(entries), len(languages)), 0.5)
            for i, e in enumerate(entries):
                for lang, count in counts[n, e].items():
                    table[i, column[lang]] += count
            if len(entries):
                logs = np.log(table / table.sum(axis=0))
                # Only differences between languages matter; a mean of zero keeps lengths comparable.
                table = logs - logs.mean(axis=1, keepdims=True)
            self.tables[n] = dict(zip(entries, table.astype(np.float32)))
        self._none = np.zeros(len(languages), np.float32)

    def word_scores(self, word: str) -> np.ndarray:
        """Score of one plain word for each language."""
        known = self.tables[0].get(word)
        if known is not None:
            return known
        for n in range(LONGEST_GRAM, 0, -1):
            found = [s for g in grams(word, n) if (s := self.tables[n].get(g)) is not None]
            if found:
                return np.mean(found, axis=0)
        return self._none

    def predictor(self):
        """Function from a text to (language, score between 0 and 1)."""
        # Row numbers of token scores; rows are reused once the memo starts afresh.
        limit = min(600_000, 100_000 + 8_000_000 // max(1, len(self.languages)))
        rows = np.zeros((limit + 1, len(self.languages)), np.float32)

        def remember(token: str) -> int:
            at = len(memo)
            rows[at] = self.word_scores(plain_word(token))
            return at

        memo = Memo(remember)

        def predict(text: str | None) -> tuple[str, float]:
            if not text or not self.languages or not any(map(str.isalpha, text)):
                return UNKNOWN, 0.0
            tokens, total = text.split(), np.zeros(len(self.languages))
            for at in range(0, len(tokens), 20_000):
                some = tokens[at:at + 20_000]
                if len(memo) + len(some) > limit:
                    memo.clear()
                total += rows[np.fromiter(map(memo.__getitem__, some), np.int64, len(some))].sum(axis=0)
            best = int(total.argmax())
            return self.languages[best], float(1 / np.exp(np.minimum(total - total[best], 0)).sum())

        return predict


def learned_counts(rated: DataFrame) -> DataFrame:
    """(n, entry, lang, count) over the texts of ``rated`` (text, lang), counted in parallel."""
    def run(frames):
        for frame in frames:
            found: dict[tuple[int, str, str], int] = Counter()
            words: dict[str, Counter] = {}
            for text, lang in zip(frame["text"], frame["lang"]):
                words.setdefault(lang, Counter()).update(text.split())
            for lang, tokens in words.items():
                for token, times in tokens.items():
                    word = plain_word(token)
                    if word:
                        found[0, word, lang] += times
                        for n in range(1, LONGEST_GRAM + 1):
                            for gram in grams(word, n):
                                found[n, gram, lang] += times
            yield pd.DataFrame([(*key, times) for key, times in found.items()], columns=["n", "entry", "lang", "count"])

    counted = rated.select("text", "lang").mapInPandas(run, "n int, entry string, lang string, count long")
    return counted.groupBy("n", "entry", "lang").agg(F.sum("count").alias("count"))


def train(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from the non-null texts and languages of ``docs`` (doc_id, text, lang).

    Takes about ``per_language`` texts of each language, chosen by a hash of the
    id, and keeps the most frequent entries of each kind, ``ENTRIES_PER_LANGUAGE``
    for each language, so the model's size follows the number of languages and
    not that of texts.
    """
    usable = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    # A language with more texts than wanted is thinned by its own share, without ranking its texts.
    share = usable.groupBy("lang").agg((per_language / F.count(F.lit(1))).alias("_share"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40)
    languages = sorted(r["lang"] for r in share.collect())
    sample = usable.select("doc_id", "text", "lang").join(F.broadcast(share), "lang").where(place < F.col("_share"))
    counts = learned_counts(sample)
    entries = checkpointed(counts.groupBy("n", "entry").agg(
        F.sum("count").alias("total"), F.map_from_entries(F.collect_list(F.struct("lang", "count"))).alias("by_lang")))
    most = ENTRIES_PER_LANGUAGE * max(1, len(languages))
    kept = [entries.where(F.col("n") == n).orderBy(F.desc("total"), "entry").limit(most) for n in range(LONGEST_GRAM + 1)]
    table = {(r["n"], r["entry"]): r["by_lang"] for part in kept for r in part.select("n", "entry", "by_lang").toLocalIterator()}
    return LanguageModel(table, languages)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) of every row of ``docs`` (doc_id, text); only the text counts.

    A text that is null or has no letter is ``und`` with score 0.  Repeated
    rows come back each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = shared.value
        # Kept with the model, and with its memory of words, for the later tasks of a process.
        predict = model.__dict__.setdefault("_predict", None) or model.predictor()
        model._predict = predict
        for batch in batches:
            found = [predict(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([f[0] for f in found], pa.string()),
                pa.array([f[1] for f in found], pa.float64())], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double")


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: crc32 of its id leaves 1 modulo 3."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))
