"""Spelling variants against brute force. All texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from clickcredit.llm import spelling


def _near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(texts):
    runs = Counter(w for t in texts if t for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)))
    n = {w: c for w, c in runs.items() if len(w) >= 5 and c >= 3}
    near = {w: sorted((v for v in n if _near(v, w)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: near[w][0] if near[w] and n[near[w][0]] >= 2 * n[w] else None for w in n}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("part_bytes", [4_000_000, 3_000])
def test_variants_against_all_pairs(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(spelling, "PART_BYTES", part_bytes)
    draw = random.Random(5)
    words = []
    for _ in range(60):
        word = "".join(draw.choices("eenatiéxÉ", k=draw.randint(5, 9)))
        for _ in range(8):  # a chain of misspellings, each rarer than the one before
            words.append(word)
            at = draw.randrange(len(word))
            word = draw.choice([word[:at] + word[at + 1 :], word[:at] + draw.choice("enaÿ") + word[at:], word[:at] + draw.choice("tio") + word[at + 1 :]])
    texts = [" ".join(w.upper() if w.isascii() and k % 2 else w for w in words for k in range(draw.choice([1, 3, 8, 20, 50]))), None, "", "a b, c", "x" * 300_000 + " " + "x" * 300_001]
    texts += texts[-1:] * 3
    found = spelling.spelling_variants(spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n int")).collect()
    assert {r.word: tuple(r)[1:] for r in found} == _expected(texts)
    assert len(found) == len({r.word for r in found})


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).collect() == []
