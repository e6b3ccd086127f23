"""Byte-pair encoding as a streaming transducer with bounded look-ahead, and its decoder.

The tokens of a word are found from left to right.  For every prefix there is
one possible last token: the one that the merge list keeps apart from the
token before it.  No token is longer than ``lookahead`` symbols, so whatever
follows continues from one of the last ``lookahead`` prefixes; the tokens that
these prefixes have in common can no longer change and are emitted.  Memory
does not grow with the word.
"""

from __future__ import annotations

import codecs
import json
import unicodedata
from functools import lru_cache, partial
from itertools import chain, islice
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallkit.llm.words import BoundedMemo

# Words longer than this are streamed and not remembered.
REMEMBERED = 64


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves; the others take the code points from 256 on.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b if b in own else next(free)) for b in range(256)]


class WordTokenizer:
    """Tokenizer file with word-end symbols: vocabulary, merges and text rules."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.end = model["end_of_word_suffix"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in reversed(list(enumerate(pairs)))}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in [*self.vocabulary.items(), *self.special.items()]}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._pieces = regex.compile(split["pattern"]["Regex"])
        special = sorted(self.special, key=len, reverse=True)
        # What all special tokens begin with is searched for first.
        self._special_start = commonprefix(special)
        self._special = regex.compile("|".join(map(regex.escape, special)) or "(?!)")
        self._letters = dict(enumerate(byte_letters()))
        #: Symbols of the longest token: no later symbol can change tokens further back.
        self.lookahead = max(len(t.removesuffix(self.end)) for t in self.vocabulary)
        self._edges = BoundedMemo(self._edge_history)
        # For each token, the tokens that may stand before it.
        self._after = {t: BoundedMemo(partial(self._kept_apart, t), 20_000) for t in self.vocabulary}
        self._words = BoundedMemo(self._encode_word)
        self._sizes = BoundedMemo(self._word_size)

    def _symbols(self, token: str) -> list[str]:
        plain = token.removesuffix(self.end) if len(token) > len(self.end) else token
        return [*plain[:-1], plain[-1] + self.end * (plain != token)]

    def _edge_history(self, token: str) -> tuple[list, list] | None:
        """How a token's first and last symbols grow as the merge list builds it.

        Two lists of (symbol, rank of the merge that takes it up), the second
        for the last symbol.  None if the merge list never builds the token.
        """
        symbols, never = self._symbols(token), len(self.ranks)
        first, last = [], []
        while len(symbols) > 1:
            rank, i = min((self.ranks.get(p, never), i) for i, p in enumerate(zip(symbols, symbols[1:])))
            if rank == never:
                return None
            if i == 0:
                first.append((symbols[0], rank))
            if i == len(symbols) - 2:
                last.append((symbols[-1], rank))
            symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]
        return [*first, (token, never)], [*last, (token, never)]

    def _kept_apart(self, token: str, before: str) -> bool:
        """Whether the merge list leaves two neighbouring tokens as they are.

        Follows the symbols on both sides of the border in the order of the
        merges that take them up, and looks for a merge across it that would
        come first.  Of equal merges the left one comes first.
        """
        history = self._edges[token]
        if history is None or not before:
            return history is not None
        left, right, i, j = self._edges[before][1], history[0], 0, 0
        while True:
            (a, a_until), (b, b_until) = left[i], right[j]
            across = self.ranks.get((a, b))
            if across is not None and across < a_until and across <= b_until:
                return False
            if i == len(left) - 1 and j == len(right) - 1:
                return True
            if a_until <= b_until and i < len(left) - 1:
                i += 1
            else:
                j += 1

    def _extend(self, text: str, tokens: list[str], origin: list[int], ended: bool) -> None:
        """Add the last token, and where it starts, of each further prefix of ``text``."""
        after, size = self._after.get, len(text)
        for here in range(len(tokens), size + 1):
            # Exactly one token fits; short ones are more frequent.
            start = here - 1
            token = text[start] + self.end if ended and here == size else text[start]
            while (allowed := after(token)) is None or not allowed[tokens[start]]:
                start -= 1
                token = text[start] + token
            tokens.append(token)
            origin.append(start)

    def _way(self, tokens: list[str], origin: list[int], at: int) -> list[int]:
        """Ids of the tokens that lead to the prefix of length ``at``."""
        found = []
        while at > 0:
            found.append(self.vocabulary[tokens[at]])
            at = origin[at]
        found.reverse()
        return found

    def _encode_word(self, word: str) -> tuple[int, ...]:
        """Ids of a word that ends within the look-ahead of its first block."""
        letters, tokens, origin = self._byte_letters(word), [""], [-1]
        self._extend(letters, tokens, origin, True)
        return tuple(self._way(tokens, origin, len(letters)))

    def stream(self, letters, block: int = 1024):
        """Ids of one word, given as byte letters in order, as soon as they are certain."""
        letters = iter(letters)
        text, tokens, origin = "", [""], [-1]
        part = "".join(islice(letters, block))
        while part:
            following = "".join(islice(letters, block))
            text += part
            self._extend(text, tokens, origin, not following)
            settled = len(text)
            if following:
                # Go back from the latest prefixes until their ways meet.
                ways = set(range(max(0, settled - self.lookahead + 1), settled + 1))
                while len(ways) > 1:
                    last = max(ways)
                    ways.remove(last)
                    ways.add(origin[last])
                settled = ways.pop()
            yield from self._way(tokens, origin, settled)
            text, tokens = text[settled:], tokens[settled:]
            origin = [-1, *(start - settled for start in origin[settled + 1:])]
            part = following

    @staticmethod
    def _normal(text: str) -> str:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
        # Letters are lowered one by one, so a final sigma stays an ordinary one.
        return text.replace("Σ", "σ").lower()

    def _byte_letters(self, word: str) -> str:
        return word.encode("utf-8", "surrogatepass").decode("latin-1").translate(self._letters)

    def _parts(self, text: str | None):
        """(words, special token after them or None) of a text in order; a null has none."""
        if not text:
            return
        at = 0
        for special in [*self._special.finditer(text), None] if self._special_start in text else [None]:
            yield (self._pieces.findall(self._normal(text[at:special.start() if special else len(text)])),
                   special and special.group())
            at = special and special.end()

    def encode(self, text: str | None) -> list[int]:
        """Ids of a whole text; a null has none."""
        ids: list[int] = []
        for found, special in self._parts(text):
            for word in found:
                ids += self._words[word] if len(word) <= REMEMBERED else self.stream(self._byte_letters(word))
            if special:
                ids.append(self.special[special])
        return ids

    def _word_size(self, word: str) -> int:
        """How many ids :meth:`_encode_word` gives."""
        letters, tokens, origin = self._byte_letters(word), [""], [-1]
        self._extend(letters, tokens, origin, True)
        size, at = 0, len(letters)
        while at > 0:
            size, at = size + 1, origin[at]
        return size

    def count(self, text: str | None) -> int:
        """How many ids :meth:`encode` gives."""
        total = 0
        for found, special in self._parts(text):
            if max(map(len, found), default=0) > REMEMBERED:
                total += sum(1 for w in found if len(w) > REMEMBERED for _ in self.stream(self._byte_letters(w)))
                found = [w for w in found if len(w) <= REMEMBERED]
            total += sum(map(self._sizes.__getitem__, found)) + bool(special)
        return total


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of a file's text, kept with its memory of words for the later tasks of a process."""
    return WordTokenizer(definition)


class TextDecoder:
    """Incremental decoder: feed ids in any portions, get text as soon as it is complete.

    ``readable`` turns byte letters back into bytes and word ends into spaces,
    and holds the bytes of an unfinished character until the rest arrives.
    Otherwise tokens come out under their names with single spaces between
    them, which is what a tokenizer file without a decoder prescribes.
    """

    def __init__(self, tokenizer: WordTokenizer, readable: bool = False):
        byte = {letter: b for b, letter in enumerate(byte_letters())}

        def raw(token_id: int) -> bytes:
            name = tokenizer.names.get(token_id)
            if name is None:
                return b""
            if not readable:
                return b" " + name.encode()
            if name in tokenizer.special:
                return name.encode()
            word = name.endswith(tokenizer.end) and len(name) > len(tokenizer.end)
            return bytes(byte[c] for c in (name.removesuffix(tokenizer.end) if word else name)) + b" " * word

        self._raw, self._readable = BoundedMemo(raw), readable
        self.reset()

    def reset(self) -> None:
        self._state = codecs.getincrementaldecoder("utf-8")("replace")
        self._begun = self._readable

    def feed(self, ids, final: bool = False) -> str:
        data = b"".join(map(self._raw.__getitem__, ids))
        if data and not self._begun:
            self._begun, data = True, data[1:]
        return self._state.decode(data, final)

    def decode(self, ids) -> str:
        """The text of a complete list of ids."""
        self.reset()
        return self.feed(ids, final=True)


def token_counts(docs: DataFrame, definition: str) -> DataFrame:
    """(doc_id, n_tokens) of every row of ``docs`` (doc_id, text): how many ids :func:`encoded` gives it."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches):
        tokenizer = word_tokenizer(shared.value)
        for batch in batches:
            counts = [tokenizer.count(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], names=["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_tokens long")


def encoded(docs: DataFrame, definition: str) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, ids and decoded.

    ``definition`` is the text of the tokenizer file.  ids are the tokens of
    the whole text without added ones; decoded is the text they decode to.  A
    null or empty text has no ids.  Repeated rows come back each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches):
        tokenizer = word_tokenizer(shared.value)
        decoder = TextDecoder(tokenizer)
        for batch in batches:
            # Small portions: ids take several times the room of their text.
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                ids = [tokenizer.encode(t.as_py()) for t in some.column(1)]
                offsets = [0]
                for i in ids:
                    offsets.append(offsets[-1] + len(i))
                yield pa.RecordBatch.from_arrays([
                    some.column(0), pa.ListArray.from_arrays(
                        pa.array(offsets, pa.int32()), pa.array(np.fromiter(chain.from_iterable(ids), np.int32, offsets[-1]))),
                    pa.array(map(decoder.decode, ids), pa.string())],
                    names=["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, ids array<int>, decoded string")
