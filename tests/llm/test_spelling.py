"""Spelling variants against a version that compares every pair of words."""

import random
import re
from collections import Counter

import pytest

from retailstar.llm import spelling

DOCS = "text string, word int, n string"


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts):
    """Sorted rows of word, form, root, n, n_near and form_n."""
    counts = Counter()
    for text in texts:
        counts.update(run.encode().lower().decode() for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    near = {word: [other for other in words if one_edit_apart(word, other)] for word in words}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-words[other], other), default=None)
        if best and words[best] >= 5 * words[word]:
            forms[word] = best
    found = []
    for word, n in words.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        found.append((word, form, root, n, len(near[word]), words.get(form)))
    return sorted(found, key=str)


def made_up_texts():
    """Texts of invented words, many of them edits of each other."""
    draw = random.Random(5)
    texts = [None, "", "Éclair éclair ECLAIR " * 9, "× ÷÷÷÷÷÷ " * 5, "漢字漢字漢字漢字 " * 6, ("y" * 9_000 + " ") * 5 + ("y" * 9_001 + "-") * 26]
    for _ in range(40):
        word = "".join(draw.choices("abcé", k=draw.randrange(5, 15)))
        texts.append(f"{word.upper()} " * 130)
        for n in (26, 5, 26, 4):
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(["", "b", "c" + word[at], "ü"]) + word[at + 1 :]
            texts.append(f"{word}, " * n)
    return texts


@pytest.mark.parametrize("block_chars", [spelling.BLOCK_CHARS, 30])
def test_variants_equal_those_of_all_pairs(spark, monkeypatch, block_chars):
    monkeypatch.setattr(spelling, "BLOCK_CHARS", block_chars)
    texts = made_up_texts()
    docs = spark.createDataFrame([(text, 1, "x") for text in texts], DOCS)
    found = sorted((tuple(row) for row in spelling.spelling_variants(docs).collect()), key=str)
    assert found == plain_variants(texts)
    assert any(form and form != root for _, form, root, *_ in found)


def test_an_empty_table_has_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], DOCS)).count() == 0
