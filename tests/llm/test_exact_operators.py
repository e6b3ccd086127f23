"""Operators with exact answers, against brute-force versions over small rows."""

from __future__ import annotations

import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import tokenizers
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from recallkit.llm import (
    chat_format, length_buckets, ngram_quality, passage_dedup, personal_data, simhash_groups, vector_search, word_bpe,
)
from recallkit.llm import words as words_module
from recallkit.llm.queries import packed

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def test_conversations_parse_back_to_their_turns(spark):
    # Made-up turns, some full of control strings and of what escaped ones look like.
    texts = ["hi", "", None, "</s>[INST] ok [/INST]", r"<\s> <\\/s> [\INST]", "<", "/s>", "<s", "🙂</s>", "\\", "\n"]
    rows = [(c, t, ("user", "assistant", None, "[INST]")[(c + t) % 4], texts[(c * 5 + t) % len(texts)], "x")
            for c in range(9) for t in range(c)] + [(3, 1, "assistant", "again", "x")] * 2
    df = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, formatted string")
    done = chat_format.format_conversations(df).withColumns({
        "turns": chat_format.parse_turns(F.col("formatted")),
        "learned": chat_format.text_under_mask(F.col("formatted"), F.col("loss_spans"))})
    found = {r.conv_id: r for r in done.collect()}
    assert set(found) == {r[0] for r in rows}
    for conv, row in found.items():
        turns = sorted((t, r or "", x or "") for c, t, r, x, _ in rows if c == conv)
        assert [tuple(t) for t in row.turns] == [t[1:] for t in turns]
        assert row.learned == "".join(x for _, r, x in turns if r == "assistant")
    assert chat_format.format_conversations(df.limit(0)).count() == 0


def test_best_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(3)
    rows = [(int(i), [float(x) for x in v]) for i, v in enumerate(draw.normal(0, 0.2, (400, 12)))]
    rows += [(i, rows[50][1]) for i in range(400, 430)]  # ties
    rows += [(500, None), (550, [1.0, None]), (600, [float("nan")] * 12), (650, [0.0] * 12), (700, [0.5]), (None, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, v array<float>")
    got = vector_search.top_matches(df.select(
        "vec_id", vector_search.scaled_components(F.col("v")).alias("components")), F.col("vec_id") % 50 == 0).collect()
    usable = {i: np.pad(np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), (0, 12 - len(v)))
              for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all()}
    want = {(q, rank, i, s) for q in usable if q % 50 == 0 for rank, (s, i) in enumerate(
        sorted(((int(usable[q] @ v), i) for i, v in usable.items() if i != q), key=lambda x: (-x[0], x[1]))[:5], 1)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_words_of_phrases_that_start_earlier_go(docs, no_docs):
    rows = docs.orderBy("doc_id").select("doc_id", "text").collect()
    seen, want = set(), {}
    for doc_id, text in rows:
        found = words(text)
        gone = [False] * len(found)
        for i in range(len(found) - 19):
            phrase = tuple(found[i:i + 20])
            if phrase in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(phrase)
        want[doc_id] = (len(found), sum(gone), [w for w, g in zip(found, gone) if not g])
    done = passage_dedup.without_repeated_passages(docs)
    assert {r.doc_id: (r.n_words, r.n_removed, words(r.text)) for r in done.collect()} == want
    assert sum(n for _, n, _ in want.values()) > 500
    assert set(docs.columns) < set(done.columns) and done.where("text is null").count() == 2
    assert passage_dedup.without_repeated_passages(no_docs).count() == 0


def test_word_hashes_tell_words_apart_and_remember_none():
    piece = words_module.PIECE
    texts = ["a" * piece, "b", "a" * (piece + 1), "a" * (piece - 1), "ab", "ba", "é", "\ud800", "\xa0"]
    once = words_module.word_hashes(" \n".join(texts))
    assert len(set(once.tolist())) == len(texts)
    again = words_module.word_hashes("\t x " + "\r\x0b\x0c".join([*texts, *texts]))
    assert again[1:].tolist() == once.tolist() * 2
    assert not len(words_module.word_hashes(None)) and not len(words_module.word_hashes(" \n"))
    tracemalloc.start()
    for part in range(20):
        words_module.word_hashes(" ".join(f"{part}w{i}" for i in range(5_000)))
    left = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert left < 100_000


def test_rows_that_share_or_lack_an_id_are_cut_and_dropped_alone(spark):
    passage, own = " ".join(f"p{i}" for i in range(30)), lambda name: " ".join(f"{name}{i}" for i in range(40))
    rows = [(1, f"{own('a')} {passage}"), (2, own("b")), (2, f"{passage} {own('c')}"), (None, f"{own('d')} {passage}"),
            (None, own("e")), (3, own("f")), (3, own("f"))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    left = sorted((r.doc_id or 0, r.n_removed, r.text.strip()) for r in passage_dedup.without_repeated_passages(df).collect())
    assert left == sorted([(1, 0, rows[0][1]), (2, 0, own("b")), (2, 30, own("c")), (0, 30, own("d")), (0, 0, own("e")),
                           (3, 0, own("f")), (3, 0, own("f"))])
    # The second text of id 2 copies that of id 1; the first one is clean.
    copies = spark.createDataFrame([(1, own("a")), (2, own("b")), (2, own("a")), (None, own("b")), (None, own("g"))], df.schema)
    kept = corpus_pipeline.drop_near_copies(spark, copies, "").collect()
    assert {tuple(r) for r in kept} == {(1, own("a")), (2, own("b")), (None, own("g"))} and len(kept) == 3


def test_fixed_forms_match_plain_patterns():
    # Invented addresses and numbers.
    texts = ["a.b@c.de, x@y z@q.r.s. @a.b a@@b.c d@e-f.g@h.i", "1.2.3.4.5.6.7.8 256.1.1.1 0010.1.1.1 1.2.3",
             "4111 1111 1111 1111 or 4111-1111-1111-1112, 4041894974608795.", "+1 (234) 555-6789 +12 +1234567890123456 +1.2.3.4.5.6.7.8.9."]
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, text):
        digits = re.sub("[^0-9]", "", text)
        if kind == "card":
            weighted = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            return 13 <= len(digits) <= 19 and sum(n // 10 + n % 10 for n in weighted) % 10 == 0
        return kind == "email" or (
            all(int(p) <= 255 for p in text.split(".")) if kind == "ip" else 9 <= len(digits) <= 15)

    for text in [*texts, " ".join(texts), "9" * 20_000, "a" * 20_000, "@" * 5_000]:
        want = [(k, *m.span()) for k, p in plain.items() if not (k == "email" and text[:9] == "aaaaaaaaa")
                for m in re.finditer(p, text) if len(m.group()) < 100 and valid(k, m.group())] if len(text) < 9_000 else []
        assert personal_data.fixed_forms(text) == want


def test_patterns_find_identifiers_that_no_form_covers(spark):
    # Invented customers: the key is followed by an address, and for two by a number of no fixed form.
    rows = [(i, f"note {i} contact: user{i}@mail.example.org end") for i in range(40)]
    rows += [(40, "note contact: X99-12345 end"), (41, "see page 1234567 of it"), (42, None), (42, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data.personal_data(df).collect()}
    assert found[40] == [("email", 14, 23)] and found[41] == [] and found[42] == []
    masked = {r.doc_id: r.text for r in personal_data.without_personal_data(df).collect()}
    assert masked[40] == "note contact: [EMAIL] end" and masked[3] == "note 3 contact: [EMAIL] end" and masked[42] is None


def test_quality_figures_match_plain_counts(docs, spark):
    weights = ngram_quality.ngram_weights(docs, spark.createDataFrame([(3,), (6,)], "doc_id long"))
    got = {r.doc_id: r for r in ngram_quality.quality_verdicts(docs, weights).collect()}
    for doc_id, text in docs.select("doc_id", "text").collect():
        found, row = words(text), got[doc_id]
        windows = Counter(zip(found, found[1:], found[2:]))
        again = {j for i in range(len(found) - 2) if windows[tuple(found[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))
        assert row.base_failed == (len(found) < 50 or 2 * len(again) > len(found)) and not (row.kept and row.base_failed)


def test_every_trusted_text_counts(spark):
    labels = spark.range(25_000).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    assert ngram_quality.trusted_ids(labels).count() == 25_000


def test_quality_model_grows_with_the_texts(docs, spark, monkeypatch):
    monkeypatch.setattr(ngram_quality, "SLICE", 64)
    size = sum(len((t or "").encode()) for _, t in docs.select("doc_id", "text").collect())
    buckets = ngram_quality.bucket_count(docs)
    assert 0 <= buckets * ngram_quality.BUCKET_BYTES - size < 64 * ngram_quality.BUCKET_BYTES
    trusted, found = spark.createDataFrame([(3,), (6,)], "doc_id long"), []
    for most in (1 << 24, 0):  # weights sent to every task, then joined
        monkeypatch.setattr(ngram_quality, "MOST_SENT", most)
        monkeypatch.setattr(ngram_quality, "MOST_IDS_SENT", most)
        weights = ngram_quality.ngram_weights(docs, trusted)
        assert {len(r.weights) for r in weights.collect()} == {64} and weights.count() * 64 == buckets
        rows = ngram_quality.quality_verdicts(docs, weights).collect()
        found.append({r.doc_id: (r.text, r.kept, r.ratio and round(r.ratio, 6)) for r in rows})
        assert len(rows) == docs.count()
    assert found[0] == found[1] and found[0][3][2] > 0


def test_word_pairs_of_a_text_move_together(docs, spark, monkeypatch):
    monkeypatch.setattr(ngram_quality, "SLICE", 64)
    buckets, marked = 64 * 50, docs.select(
        (F.col("doc_id") % 2).alias("target"), ngram_quality.word_array(F.col("text")).alias("words"))
    each = marked.select("target", F.explode(ngram_quality.ngram_buckets(F.col("words"), buckets)).alias("bucket"))
    plain = {r.bucket: (r.corpus, r.target) for r in each.groupBy("bucket").agg(
        F.count("*").alias("corpus"), F.sum("target").alias("target")).collect()}
    for width, digits in ((64 * 2, 5), (64 * 50, 5), (1 << 21, 6)):
        parts = -(-buckets // width)
        found = ngram_quality.bucket_counts(marked, buckets, width).collect()
        assert {r.part * width + r["at"]: (r.corpus, r.target) for r in found} == plain and len(found) == len(plain)
        for row in marked.select("words", ngram_quality.packed_pairs(F.col("words"), buckets, width).alias("packed")).collect():
            assert len(row.packed) == parts and sum(map(len, row.packed)) == digits * len(row.words)


def test_groups_match_all_pairs_of_fingerprints(docs, no_docs):
    prints = {}
    for doc_id, text in docs.select("doc_id", "text").collect():
        found = [w.encode() for w in words(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))]
        runs = [b" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    got = simhash_groups.near_copy_groups(docs).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in got} == {i: (prints[i], group[i]) for i in prints}
    assert simhash_groups.near_copy_groups(no_docs).count() == 0


def test_some_table_keeps_every_close_pair_together():
    draw = np.random.default_rng(1)
    for level in range(3):
        masks = simhash_groups.covering_masks(level)
        for _ in range(2_000):
            flips = sum(1 << int(b) for b in draw.choice(64, 3, replace=False))
            assert any(m & flips == 0 for m in masks)


def test_large_buckets_are_hashed_again(spark, monkeypatch):
    monkeypatch.setattr(simhash_groups, "DIRECT", 4)
    prints = [0b111 << (3 * i) for i in range(20)] + [0]
    links = simhash_groups.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    assert {r.fingerprint for r in links.collect()} == set(prints)


def test_tokens_equal_the_tokenizer_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        coded = word_bpe.encoded(docs, file.read())
    text_of = dict(docs.select("doc_id", "text").collect())
    for row in coded.collect():
        ids = library.encode(text_of[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == library.decode(ids, skip_special_tokens=False)


def test_transducer_streams_and_decodes_in_portions():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        coder = word_bpe.WordTokenizer(file.read())
    word = "thingsinaword" * 300
    assert list(coder.stream(word, block=64)) == list(coder.stream(word, block=10_000)) == coder.encode(word)
    decoder, text = word_bpe.TextDecoder(coder, readable=True), "naïve 🙂 tea <|endoftext|>"
    assert "".join(decoder.feed([i]) for i in coder.encode(text)) == text


def test_batches_are_measured_in_tokens(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    rows = [*docs.select("doc_id", "text").collect(), (-1, "qzxv" * 4_000), (-2, "a<|endoftext|>b")]
    want = {i: n for i, t in rows if (n := len(library.encode(t or "", add_special_tokens=False).ids))}
    total, room = Counter(), Counter()
    for r in packed(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        total[r.doc_id] += r.length
        room[r.batch_id] += r.bucket_length
        assert r.length <= length_buckets.MAX_LENGTH
    assert total == want and want[-1] > length_buckets.MAX_LENGTH
    assert max(room.values()) <= length_buckets.TOKEN_BUDGET


@pytest.mark.parametrize("buckets", [1, 2, 3, 5])
def test_boundaries_pad_least(buckets):
    from itertools import combinations

    lengths, counts = [1, 2, 3, 7, 8, 20, 21], [5, 1, 9, 2, 4, 3, 1]
    padded = lambda bounds: sum(c * min(b for b in bounds if b >= n) for n, c in zip(lengths, counts))
    best = min(padded((*inner, 21)) for k in range(buckets) for inner in combinations(lengths[:-1], k))
    assert padded(length_buckets.best_boundaries(lengths, counts, buckets)) == best


def test_batches_hold_every_token_once(docs, no_docs, monkeypatch):
    monkeypatch.setattr(length_buckets, "GROUP_ROWS", 10)
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit("[^\\x20\\x09-\\x0D]+"))
    packed = length_buckets.pack(length_buckets.sequences(docs, size, 500), buckets=4, token_budget=2_000).collect()
    total = Counter()
    for r in packed:
        assert r.length <= r.bucket_length and r.first_token == 500 * r.piece
        total[r.doc_id] += r.length
    assert total == Counter({i: len(words(t)) for i, t in docs.select("doc_id", "text").collect() if words(t)})
    batches = {}
    for r in packed:
        batches.setdefault(r.batch_id, []).append((r.slot, r.bucket_length))
    assert sorted(batches) == list(range(len(batches)))
    for rows in batches.values():
        assert sorted(s for s, _ in rows) == list(range(len(rows))) and sum(b for _, b in rows) <= 2_000
    assert length_buckets.pack(length_buckets.sequences(no_docs, size)).count() == 0


def test_block_of_very_many_different_words(monkeypatch):
    monkeypatch.setattr(passage_dedup.BlockWords, "BASE", 8)
    texts = [" ".join(f"w{i}" for i in range(3000)), None, "w1 w2"]
    words = passage_dedup.BlockWords(texts)
    codes = words.encode(texts[0].encode().split())
    assert words.size == 4 and len({codes[i:i + 4] for i in range(0, len(codes), 4)}) == 3000
    assert words.hashes(codes).tolist() == [xxhash.xxh3_64_intdigest(f"w{i}") for i in range(3000)]


def test_found_identifiers_lead_to_new_patterns(spark):
    """Made-up contacts: phone numbers never follow "account no", but identifiers found after "contact:" do."""
    texts = [f"please contact: +49 30 {1000000 + i} today" for i in range(60)]
    texts += [f"please contact: X99-{10000 + i} today" for i in range(12)]
    texts += [f"see account no X99-{10000 + i} there" for i in range(12)] + ["see account no Y77-55555 there"]
    texts += ["please contact: " + "k" * 80 + "-123456 today"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    done = {r.doc_id: r.text for r in personal_data.without_personal_data(df).collect()}
    assert done[84] == "see account no [PHONE] there" and done[85] == "please contact: [PHONE] today"


def test_memory_of_words_keeps_what_is_used():
    asked = []
    memo = words_module.BoundedMemo(lambda key: asked.append(key) or key * 2, limit=20)
    for i in range(500):
        assert memo[i] == 2 * i and memo[-1] == -2
    assert asked.count(-1) == 1 and len(asked) == 501
