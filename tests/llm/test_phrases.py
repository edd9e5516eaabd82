"""Collocations equal a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from pitchlake.llm.phrases import collocations

DOCS = "text string, lang string, n long, score string"


def plain_collocations(docs, top, least):
    counts, total = defaultdict(Counter), Counter()
    for text, lang, *_ in docs:
        lower = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            total["und" if lang is None else lang] += len(words)
            for size in range(1, 6):
                counts["und" if lang is None else lang].update(words[i:i + size] for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        whole = {q[i:j] for q, c in f.items() if len(q) > 2 and c >= least
                 for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) and f[q[i:j]] == c}
        rows = []
        for p, a in f.items():
            if len(p) > 1 and a >= least and p not in whole:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def invented_texts(rows: int, seed: int):
    """Made-up texts: common and rare words, set phrases, odd spacing and marks, repeated words."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["É", "ß-x", "A", "a", "\x00", "\x1c"]
    weights = [1 / (i + 1) for i in range(len(words))]
    phrases = ["red kite over the hill", "kite over", "no no no no no no", "New York City"]
    for _ in range(rows):
        parts = [rng.choice(phrases) if rng.random() < 0.2 else rng.choices(words, weights)[0] for _ in range(rng.randrange(40))]
        yield "".join(p + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b"]) for p in parts), rng.choice(["en", "en", "fr", None, ""]), 1, "x"


@pytest.mark.parametrize("top, least", [(5, 10), (40, 6), (3000, 8)])
def test_best_phrases(spark, top, least):
    docs = [*invented_texts(500, top), (None, "en", None, None), ("", None, None, None), (" . ", "de", None, None),
            ("long text " * 20_000, "es", None, None)]
    got = collocations(spark.createDataFrame(docs, DOCS).repartition(3), top, least, filter_bits=1 << 12)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == plain_collocations(docs, top, least)


@pytest.mark.parametrize("docs", [[], [(None, None, None, None)], [("one two", "en", None, None)]])
def test_hardly_any_text(spark, docs):
    assert collocations(spark.createDataFrame(docs, DOCS), least=1).count() == (docs != [] and docs[0][0] is not None)
