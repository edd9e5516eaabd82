"""Token ids, files and packing against whole-text encoding with the same library."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitchlake.llm.encoder import Encoder, default_tokenizer, description, encoder
from pitchlake.llm.packing import fill_plan, pack, packed_sequences, token_pieces
from pitchlake.llm.tokenfiles import read_tokens, token_digests, write_tokens

TEXTS = ["", None, "Hello world", " lead", "trail ", "two  spaces", "three   spaces", "a \n b\n\n c", "tab\t x", "don't 12 €5.",
         "<|endoftext|> here", "é ñandú größe.", "a  b", "\n", "   ", "x " * 3000, "word, other. more." * 900, "end. \n", "a\n  b", "One.\nTwo\n\nthree\nfour five.\n", "a\n\tb\nc"]


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_words_give_the_ids_of_whole_texts(ids):
    encode = encoder(description(None)).encode
    for text in TEXTS:
        assert np.frombuffer(encode(text), "<u4").tolist() == ids(text), text


def test_words_in_use_stay_remembered(ids, monkeypatch):
    monkeypatch.setattr("pitchlake.llm.encoder._REMEMBERED", 10)
    words = Encoder(description(None))
    encoded = []
    monkeypatch.setattr(words.later, "_word", lambda word, encode=words.later._word: encoded.append(word) or encode(word))
    # Made-up words: one recurs among many that occur once.
    text = "start" + "".join(f" often {a}{b}x" for a in "abcdefgh" for b in "klmnop")
    assert np.frombuffer(words.encode(text), "<u4").tolist() == ids(text)
    assert encoded.count("often") == 1 and len(words.later) <= 10


def test_more_words_are_remembered_where_asked(ids, monkeypatch):
    monkeypatch.setattr("pitchlake.llm.encoder._REMEMBERED", 10)
    words = Encoder(description(None), remembered=100)
    encoded = []
    monkeypatch.setattr(words.later, "_word", lambda word, encode=words.later._word: encoded.append(word) or encode(word))
    # Made-up words, the whole list twice.
    text = "start" + "".join(f" {a}{b}x" for a in "abcdefgh" for b in "klmnop") * 2
    assert np.frombuffer(words.encode(text), "<u4").tolist() == ids(text)
    assert len(encoded) == 48


def documents(spark):
    return spark.createDataFrame([(i * 3, t) for i, t in enumerate(TEXTS)], "doc_id long, text string") \
        .withColumn("length", F.lit("other")).repartition(3)


def test_files_hold_every_document_in_order(spark, scratch_dir, ids):
    write_tokens(documents(spark), f"{scratch_dir}/tokens")
    tokens = read_tokens(spark, f"{scratch_dir}/tokens")
    start = 0
    for row, text in zip(token_digests(tokens).orderBy("doc_id").collect(), TEXTS, strict=True):
        expected = np.array([*ids(text), 0], "<u4")
        assert row[1:] == (start, len(expected), zlib.crc32(expected.tobytes()))
        start += len(expected)
    assert tokens.where("doc_id = 6").first()["ids"] == [*ids("Hello world"), 0]
    assert tokens.where("length = 'other'").count() == len(TEXTS) and "text" not in tokens.columns


def test_sequences_are_gapless_and_whole(spark, ids):
    rows = packed_sequences(documents(spark), window=64).collect()
    parts = defaultdict(dict)
    for row in rows:
        assert 0 < len(row.ids) <= 64
        assert [p.offset for p in row.documents] == [sum(q.length for q in row.documents[:i]) for i in range(len(row.documents))]
        for p in row.documents:
            parts[p.doc_id][p.start] = row.ids[p.offset:p.offset + p.length]
    for i, text in enumerate(TEXTS):
        assert [x for _, piece in sorted(parts[i * 3].items()) for x in piece] == [*ids(text), 1]


def test_repeated_rows_and_null_ids_are_packed_once_each(spark, ids):
    texts = [(1, "x y " * 90), (1, "x y " * 90), (None, "no id"), (None, "no id"), (None, "other")]
    rows = packed_sequences(spark.createDataFrame(texts, "doc_id long, text string").repartition(2), window=64).collect()
    assert all(len(r.ids) == sum(p.length for p in r.documents) <= 64 for r in rows)
    assert sorted(x for r in rows for x in r.ids) == sorted(x for _, t in texts for x in [*ids(t), 1])
    assert sum(p.doc_id is None for r in rows for p in r.documents) == 3


def test_plan_uses_each_piece_once_with_little_padding():
    rng = np.random.default_rng(3)
    lengths = np.concatenate([np.minimum(rng.geometric(0.002, 20000), 2048), np.full(7000, 700)])
    histogram = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True)), strict=True))
    used, sequences = defaultdict(int), 0
    for need, times in fill_plan(histogram):
        assert times > 0 and sum(k * m for k, m in need.items()) <= 2048
        sequences += times
        for k, m in need.items():
            used[k] += m * times
    assert used == histogram
    assert lengths.sum() / (sequences * 2048) > 0.98


def test_empty_table(spark):
    pieces = token_pieces(spark.createDataFrame([], "doc_id long, text string"))
    assert pack(pieces).collect() == []
