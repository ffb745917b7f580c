"""Ranked search, repeated passages and token alignment against brute force; all rows are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import alignment, ranked, repeats
from tillroll.llm.shared import stored

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _prose(pick: random.Random, n: int) -> str:
    return " ".join(pick.choice(["alpha", "be", "Gamma", "de", "été", "th", "น้ำ"]) + str(pick.randint(0, 99)) for _ in range(n))


# ranked search

def _ranked(docs: list, items: list, k: int) -> list:
    terms = {row: Counter(TERM.findall((text or "").translate(LOWER))) for row, (_, text) in enumerate(docs)}
    terms = {row: c for row, c in terms.items() if c}
    n_docs, total = len(terms), sum(c.total() for c in terms.values())
    df = Counter(t for c in terms.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for row, c in terms.items():
            length = 75 + 25 * c.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 12 * length)) for t in TERM.findall((text or "").translate(LOWER)))
            if score > 0:
                scores.append((-score, docs[row][0] is None, docs[row][0]))
        out += [(item, rank + 1, doc, -s) for rank, (s, _, doc) in enumerate(sorted(scores)[:k])]
    return out


def test_ranking_equals_scoring_every_document(spark, monkeypatch):
    pick = random.Random(1)
    docs = [(k, _prose(pick, pick.randint(0, 60))) for k in range(900)]
    docs += [(900, None), (901, ""), (902, "..."), (903, docs[5][1]), (904, docs[5][1]), (905, _prose(pick, 30_000)), (None, docs[7][1])]
    items = [(k, docs[k][1][:80]) for k in range(40)] + [(40, None), (41, "!"), (42, "nowhere"), (43, "ALPHA1 alpha1 ALPHA1")]
    monkeypatch.setattr(ranked, "BLOCK_ITEMS", 17)
    found = ranked.best_documents(
        spark.createDataFrame([(d, t, "clash") for d, t in docs], "doc_id long, text string, score string").repartition(3),
        spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc_id int"), k=5)
    key = lambda row: (row[0], row[1])
    assert sorted(map(tuple, found.collect()), key=key) == sorted(_ranked(docs, items, 5), key=key)


def test_ranking_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "a b")], "doc_id long, item_id long, text string")
    assert ranked.best_documents(none, some).count() == 0
    assert ranked.best_documents(some, none).count() == 0


# repeated passages

def _without_repeats(rows: list, length: int) -> list:
    seen, out = set(), []
    for doc, text in rows:
        raw = (text or "").encode()
        cut = bytearray(len(raw))
        for i in range(len(raw) - length + 1):
            if raw[i:i + length] in seen:
                cut[i:i + length] = b"\1" * length
            seen.add(raw[i:i + length])
        out.append((doc, len(raw), sum(cut), bytes(b for b, c in zip(raw, cut) if not c)))
    return out


def test_repeats_equal_a_search_for_every_string(spark, monkeypatch):
    monkeypatch.setattr(repeats, "PART", 5000)  # so that long texts are read in parts
    monkeypatch.setattr(repeats, "RANGE_ROWS", 500)
    pick = random.Random(3)
    base = [_prose(pick, 200) for _ in range(6)]
    rows = [(0, None), (1, ""), (2, "a" * 99), (3, "a" * 1000), (4, "a" * 150), (5, "ab" * 400), (6, "b" + "ab" * 400)]
    for k in range(7, 200):  # passages of all lengths between new text, many of them shared by most documents
        parts = []
        for _ in range(pick.randint(1, 4)):
            text = pick.choice(base)
            start = pick.randint(0, len(text) - 10)
            parts += [text[start:start + pick.randint(20, 900)], _prose(pick, pick.randint(0, 30))]
        rows.append((k, " ".join(parts)))
    rows += [(200, "x" * 50 + base[0] * 20), (201, _prose(pick, 4000))]
    rows.append((202, rows[-1][1][77:]))
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, place int").repartition(5)
    found = [(r.doc_id, r.n_bytes, sum(s.stop - s.start for s in r.removed), bytes(r.kept))
             for r in repeats.remove_repeats(docs).collect()]
    assert sorted(found) == sorted(_without_repeats(rows, 100))


def test_repeats_with_odd_ids(spark):
    text, other = "0123456789" * 9 + _prose(random.Random(5), 40), _prose(random.Random(6), 40)
    rows = [(1, text), (1, text), (2, text), (3, other), (3, other + " and more"), (None, other), (None, None)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = Counter((r.doc_id, bytes(r.kept)) for r in found)
    assert kept[1, text.encode()] == 2 and kept[2, b""] == 1 and kept[None, b""] == 2
    assert sum(len(r.kept) for r in found if r.doc_id == 3) in (len((other + " and more").encode()), len(other.encode()) + 100 + 8)
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


# tokens of two tokenizers

def _linked(texts: list[str | None], byte_tokens: Tokenizer, pieces: sentencepiece.SentencePieceProcessor) -> list:
    as_byte = alignment._byte_characters()
    rows, documents = [], Counter()
    for text in texts:
        a = byte_tokens.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        sides = [[bytes(as_byte[c] for c in byte_tokens.id_to_token(i)) for i in a],
                 [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
                  for i in b]]
        groups, links = [], Counter()
        if text and all(b"".join(side) == f" {text}".encode() for side in sides):
            ends = [[sum(map(len, side[:k + 1])) for k in range(len(side))] for side in sides]
            start = 0
            for end in sorted(set(ends[0]) & set(ends[1])):
                left, right = ([i for i, e in zip(ids, of) if start < e <= end] for ids, of in zip((a, b), ends))
                groups.append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
                links.update((x, y) for x in left for y in right)
                start = end
        else:
            a = b = []
        documents.update(list(links))
        rows.append((len(a), len(b), len(groups), links, ";".join(groups)))
    most = Counter()
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    return [(*row[:3], row[3].total(), sum(m for k, m in row[3].items() if documents[k] == most[k[0]]),
             sum(m * documents[k] for k, m in row[3].items()), row[4]) for row in rows]


@pytest.mark.parametrize("frequent", [alignment.FREQUENT_PAIRS, 50])
def test_alignment_equals_comparing_all_ends(spark, frequent):
    pick = random.Random(9)
    texts = [None, "", " ", "\n\n", "a▁b", "<s> <|endoftext|> </s>", "-" * 301, "=" * 50 + " " * 31 + "x", "น้ำตาล 🙂 \x00 x", "a▁b"]
    texts += [_prose(pick, pick.randint(1, 80)) for _ in range(60)] + [_prose(pick, 2000)]
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, links int").repartition(3)
    found = stored(alignment.align(docs, *files).withColumn("row", F.monotonically_increasing_id()))
    found = alignment.with_counts(found, stored(alignment.link_counts(found)), frequent=frequent)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    byte_tokens = Tokenizer.from_file(files[0])
    byte_tokens.encode_special_tokens = True
    wanted = _linked(texts, byte_tokens, sentencepiece.SentencePieceProcessor(model_file=files[1]))
    assert sorted(map(tuple, found.select(columns).collect())) == [(k, *row) for k, row in enumerate(wanted)]


def test_alignment_of_an_empty_table(spark):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    found = stored(alignment.align(spark.createDataFrame([], "doc_id long, text string"), *files).withColumn("row", F.lit(1)))
    assert alignment.with_counts(found, alignment.link_counts(found)).count() == 0
