"""Spelling variants against brute force, on words made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import spelling
from tidemark.llm.spelling import near_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain_variants(texts: list[str | None]) -> dict[str, tuple]:
    runs = (w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in runs if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: sorted((-counts[v], v) for v in counts if one_edit(w, v)) for w in counts}
    form = {w: v[0][1] for w, v in near.items() if v and -v[0][0] >= 10 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), counts[w], len(near[w]), counts.get(form.get(w))) for w in counts}


def misspelt(rng: random.Random, word: str) -> str:
    k = rng.randrange(len(word))
    return word[:k] + rng.choice(["", "é", "a", word[k] + "b"]) + word[k + 1 :]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = ["".join(rng.choices("abé", k=rng.randrange(7, 13))) for _ in range(60)]
    rare = [misspelt(rng, w) for w in base for _ in range(4)]
    rarest = [misspelt(rng, w) for w in rare]
    words = base * 250 + rare * 22 + rarest * 2 + ["Aaaaaaa", "ÀÉÎÕÜàé", "short", "once" * 3, "x" * 5000, "x" * 5000, "x" * 4999, "x" * 4999]
    rng.shuffle(words)
    return [None, "", "12 - ?", *[", ".join(words[k::40]) for k in range(40)]]


@pytest.mark.parametrize("cell", [16, 4096])
def test_variants_match_brute_force(spark, texts, monkeypatch, cell):
    """Also when groups of words are dealt over several tiles."""
    monkeypatch.setattr(spelling, "CELL", cell)
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n long")
    found = spelling_variants(docs).collect()
    expected = plain_variants(texts)
    assert {r.word: tuple(r)[1:] for r in found} == expected and len(found) == len(expected)
    assert any(form and root != form for form, root, *_ in expected.values())


def test_blocks_mark_single_edits(monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK", 7)
    rng = random.Random(5)
    words = sorted({"".join(rng.choices("ab", k=rng.choice([6, 7]))) for _ in range(90)})
    table = np.concatenate(list(near_words(words, 7)))
    assert table.any() and (table == [[one_edit(a, b) and len(a + b) > 12 for b in words] for a in words]).all()


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).collect() == []
