"""Cut passages that already stand earlier in the corpus, located by repeated-phrase automata.

A phrase is ``PHRASE`` consecutive words of one document.  A phrase that also
starts earlier (in a document with a smaller id, or before in the same one) is
a repeat, and each word it covers goes.

1. Every phrase contains an anchor, the shorter run of words with the least
   hash in it, so a repeated phrase repeats its anchor.  Anchors are counted as
   bare hashes.
2. Phrases around recurring anchors are counted exactly; what recurs is
   confirmed, with the document that holds it first.
3. Documents are dealt into blocks of bounded size.  Each block compiles one
   Aho-Corasick automaton from the anchors of the confirmed phrases it holds,
   one copy of each, and streams all its documents through.  Around every
   anchor that the automaton finds, the phrases are compared with the confirmed
   ones.
"""

from __future__ import annotations

from itertools import product

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from recallkit.llm.row_keys import with_row_keys
from recallkit.llm.words import run_hashes, split_words, word_bounds, word_hashes

PHRASE = 20
ANCHOR = 10
# Recurring anchors are kept as bits of a fixed number, whatever the corpus; a
# set bit only lets a phrase through to the exact count.
FILTER_BITS = 1 << 27
FILTER_PARTS = 64
BLOCK_BYTES = 3_000_000


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values."""
    out, span = values, 1
    while span * 2 <= width:
        out = pick(out[:-span], out[span:])
        span *= 2
    rest = width - span
    return pick(out[: len(out) - rest], out[rest:]) if rest else out


def phrase_anchors(hashes: np.ndarray, phrase: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """(anchor of each phrase, anchors once for each place where they stand)."""
    if len(hashes) < phrase:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    runs, width = run_hashes(hashes, anchor), phrase - anchor + 1
    least = _sliding(runs, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    # A run is an anchor if it is the least of any phrase around it.
    chosen = _sliding(np.concatenate([edge, least, edge]), width, np.maximum) == runs
    return least, runs[chosen]


def recurring_anchor_bits(docs: DataFrame, phrase: int, anchor: int) -> np.ndarray:
    """Bit set (as bytes) of the anchors that stand in at least two places."""
    def run(batches):
        for batch in batches:
            found = [phrase_anchors(word_hashes(t.as_py()), phrase, anchor)[1] for t in batch.column(0)]
            values = np.concatenate(found) if found else np.empty(0, np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64))], names=["anchor"])

    again = docs.select("text").mapInArrow(run, "anchor long").groupBy("anchor").count().where("count > 1")
    bit = F.col("anchor").bitwiseAND(F.lit(FILTER_BITS - 1))
    size = FILTER_BITS // FILTER_PARTS

    def bits(group: pd.DataFrame) -> pd.DataFrame:
        part = np.zeros(size, bool)
        part[group["bit"].to_numpy() % size] = True
        return pd.DataFrame({"part": [int(group["bit"].iloc[0]) // size], "bits": [np.packbits(part).tobytes()]})

    # FILTER_BITS / 8 bytes in all, for any corpus.
    parts = again.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / size)).applyInPandas(
        bits, "part int, bits binary").collect()
    out = np.zeros((FILTER_PARTS, size // 8), np.uint8)
    for part in parts:
        out[part["part"]] = np.frombuffer(part["bits"], np.uint8)
    return out.reshape(-1)


def repeated_phrases(docs: DataFrame, phrase: int = PHRASE, anchor: int = ANCHOR) -> DataFrame:
    """(doc_id, start, first_doc): one place in each document that repeats a phrase.

    Phrases are compared by 64-bit hashes; first_doc is the smallest id that
    holds the phrase.
    """
    shared = docs.sparkSession.sparkContext.broadcast(recurring_anchor_bits(docs, phrase, anchor))

    def run(batches):
        bits = shared.value
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = word_hashes(text.as_py())
                least = phrase_anchors(words, phrase, anchor)[0]
                bit = least & np.uint64(FILTER_BITS - 1)
                starts = np.flatnonzero(bits[bit >> np.uint64(3)] >> (7 - (bit & np.uint64(7))).astype(np.uint8) & 1)
                if len(starts):
                    found, at, times = np.unique(run_hashes(words, phrase)[starts], return_index=True, return_counts=True)
                    out.append((found, np.full(len(found), doc_id), starts[at], times))
            columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64)] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0].view(np.int64)), *(pa.array(c.astype(t)) for c, t in zip(
                    columns[1:], (np.int64, np.int32, np.int32)))], names=["phrase", "doc_id", "start", "times"])

    # One shuffle serves the count and the join, which therefore read the same columns.
    # A phrase has at most one row per document there, so no key stands out among the many.
    places = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInArrow(
        run, "phrase long, doc_id long, start int, times int").repartition("phrase")
    confirmed = places.groupBy("phrase").agg(
        F.sum("times").alias("all_times"), F.min("doc_id").alias("first_doc"), F.max("start").alias("last")).where(
        "all_times > 1 and last >= 0").select("phrase", "first_doc")
    # The only place in its first document is no repeat.
    return places.join(confirmed, "phrase").where("doc_id <> first_doc or times > 1").select(
        "doc_id", "start", "first_doc")


class BlockWords(dict):
    """Codes of ``size`` letters for the words of a block, equal exactly for equal words.

    The automaton looks through a node's branches one by one.  With a code of
    several letters, each place with ``BASE`` letters of its own, no node has
    more than ``BASE`` branches however many words there are.
    """

    BASE = 128

    def __init__(self, texts: list[str | None]):
        super().__init__()
        # A word and the space behind it take two characters at least.
        most, self.size = sum(len(t) // 2 + 1 for t in texts if t), 3
        if most > self.BASE ** self.size:
            most = len({word for t in texts for word in split_words(t)})
        while most > self.BASE ** self.size:
            self.size += 1
        self._codes = map("".join, product(*(
            [chr(place * self.BASE + i) for i in range(self.BASE)] for place in range(self.size))))

    def __missing__(self, word: bytes) -> str:
        code = self[word] = next(self._codes)
        return code

    def encode(self, words: list[bytes]) -> str:
        return "".join(map(self.__getitem__, words))

    def hashes(self, codes: str) -> np.ndarray:
        """64-bit hash of each word of an encoded text."""
        letters = np.frombuffer(codes.encode("utf-32-le"), np.uint32).reshape(-1, self.size).astype(np.int64)
        places = np.arange(self.size)
        if len(self._table) < len(self):
            self._table = np.fromiter(map(xxhash.xxh3_64_intdigest, self), np.uint64, len(self))
        # Codes are given in order, with the last letter changing first.
        return self._table[(letters - places * self.BASE) @ self.BASE ** places[::-1]]

    _table = np.empty(0, np.uint64)


class PhraseAutomaton:
    """Finds the confirmed phrases of a block in its documents."""

    def __init__(self, phrase: int, anchor: int, words: BlockWords):
        self._phrase, self._anchor, self._words = phrase, anchor, words
        self._machine = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        self._known: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, codes: str, starts: np.ndarray, first_docs: np.ndarray) -> None:
        """Add the phrases that start at ``starts`` of a document, each with the document it stands in first."""
        hashes = self._words.hashes(codes)
        runs = run_hashes(hashes, self._anchor)
        around = starts[:, None] + np.arange(self._phrase - self._anchor + 1)
        for at in np.unique(starts + runs[around].argmin(axis=1)).tolist():
            self._machine.add_word(codes[at * self._words.size:(at + self._anchor) * self._words.size])
        self._known.append((run_hashes(hashes, self._phrase)[starts], first_docs))

    def compile(self) -> None:
        phrases, first = (np.concatenate(part) for part in zip(*self._known))
        self._phrases, at = np.unique(phrases, return_index=True)
        self._first = first[at]
        self._machine.make_automaton()

    def repeats(self, doc_id: int, codes: str) -> np.ndarray:
        """Which words of a document stand in a phrase that starts earlier."""
        size = len(codes) // self._words.size
        covered = np.zeros(size + 1, np.int64)
        found = np.array([end for end, _ in self._machine.iter(codes)], np.int64) // self._words.size - self._anchor + 1
        if len(found):
            starts = np.unique(found[:, None] - np.arange(self._phrase - self._anchor + 1))
            starts = starts[(starts >= 0) & (starts <= size - self._phrase)]
            phrases = run_hashes(self._words.hashes(codes), self._phrase)[starts]
            at = np.minimum(np.searchsorted(self._phrases, phrases), len(self._phrases) - 1)
            known = self._phrases[at] == phrases
            starts, at = starts[known], at[known]
            # The first occurrence of all is the first one in the first document.
            earliest = np.zeros(len(starts), bool)
            earliest[np.unique(at, return_index=True)[1]] = True
            starts = starts[~(earliest & (self._first[at] == doc_id))]
            np.add.at(covered, starts, 1)
            np.add.at(covered, starts + self._phrase, -1)
        return np.cumsum(covered)[:-1] > 0


def cut_words(text: str, gone: np.ndarray) -> str:
    """``text`` without the marked words and the white space after them."""
    data = text.encode("utf-8", "surrogatepass")
    starts = [*word_bounds(data)[0].tolist(), len(data)]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
    out, at = [], 0
    for first, after in zip(edges[::2], edges[1::2]):
        out.append(data[at:starts[first]])
        at = starts[after]
    return b"".join([*out, data[at:]]).decode("utf-8", "surrogatepass")


def without_repeated_passages(docs: DataFrame, phrase: int = PHRASE, anchor: int = ANCHOR) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, plus n_words and n_removed.

    Phrases are judged on the texts as given, not on what is left.  Spacing
    between kept words stays.  A null text stays null with no words; a text
    shorter than a phrase stays whole.  Rows that repeat both doc_id and text count
    as the same place, so neither is cut for the other; of different texts under
    one id either may come first, and rows without an id come last.  Other
    columns are kept; columns named n_words or n_removed are replaced.
    """
    docs = docs.drop("n_words", "n_removed")
    keyed = with_row_keys(docs)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = F.lit(int(size // BLOCK_BYTES) + 1)
    block = lambda key: F.pmod(F.xxhash64(F.col(key)), blocks)
    phrases = repeated_phrases(keyed.select(F.col("_row").alias("doc_id"), "text"), phrase, anchor).withColumn(
        "_block", block("doc_id"))
    schema = StructType([*docs.schema.fields, StructField("n_words", LongType()), StructField("n_removed", LongType())])
    names = docs.columns

    def locate(texts: pa.Table, wanted: pa.Table) -> pa.Table:
        ids, column = texts["_row"].to_pylist(), texts["text"].to_pylist()
        block_words = BlockWords(column)
        words = [block_words.encode(split_words(t)) for t in column]
        sizes = [len(w) // block_words.size for w in words]
        removed = [0] * len(ids)
        if wanted.num_rows:
            machine, place = PhraseAutomaton(phrase, anchor, block_words), dict(zip(ids, words))
            wanted = wanted.sort_by([("doc_id", "ascending"), ("start", "ascending")])
            owners, starts, first = (wanted[c].to_numpy() for c in ("doc_id", "start", "first_doc"))
            edges = np.flatnonzero(np.diff(owners, prepend=owners[0] - 1, append=owners[-1] + 1))
            for begin, end in zip(edges, edges[1:]):
                machine.add(place[int(owners[begin])], starts[begin:end].astype(np.int64), first[begin:end])
            machine.compile()
            for i, doc_id in enumerate(ids):
                if sizes[i] >= phrase:
                    gone = machine.repeats(doc_id, words[i])
                    if gone.any():
                        removed[i], column[i] = int(gone.sum()), cut_words(column[i], gone)
        out = texts.select(names).set_column(names.index("text"), "text", pa.array(column, texts["text"].type))
        return out.append_column("n_words", pa.array(sizes, pa.int64())).append_column(
            "n_removed", pa.array(removed, pa.int64()))

    return keyed.withColumn("_block", block("_row")).groupBy("_block").cogroup(phrases.groupBy("_block")).applyInArrow(
        locate, schema)
