"""Folded merges against the tiktoken library, and the round trip back to bytes."""

from __future__ import annotations

import tiktoken
from pyspark.sql import functions as F

from pitchlake.llm.mergefold import PIECES, decoded, encode_documents, read_ranks

TEXTS = ["", None, "Hello world's  end.\n\n next", "é ñandú größe 12345 €!!", "   ", "a b   c", "unbelievablyness thhaheandtion " * 5,
         "\t\ttabs\r\n", "<|endoftext|>", "日本語 テキスト 🙂", "don't we'll",
         "a\x1cb \x1f\x85c\u00a0\u2028 d\u200b", "a" * 41, "=" * 333, "aaahaaaahaah" * 9, "etaoinshrdluhte" * 80, " lead", "trail ", "two  spaces   three", "a \n b\n\n c", "end. \n", "a\n  b", "\n "]


def test_ids_and_round_trip(spark):
    tokens = read_ranks()
    library = tiktoken.Encoding("check", pat_str=PIECES, special_tokens={},
                                mergeable_ranks={t.encode("latin-1"): i for i, t in enumerate(tokens)})
    docs = spark.createDataFrame([*enumerate(TEXTS), (2, TEXTS[2])], "doc_id long, text string").withColumn("place", F.lit("x"))
    rows = encode_documents(docs, block_bytes=2000).select("*", decoded(F.col("ids"), tokens).alias("bytes")).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text), text
        assert bytes(row.bytes) == text.encode()
    assert encode_documents(docs.limit(0)).collect() == []
