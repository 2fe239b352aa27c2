"""SimHash groups against brute force, on rows made up for the tests."""

import random
import re

import pytest
from xxhash import xxh64_intdigest

from tidemark.llm import simhash
from tidemark.llm.simhash import close_fingerprints, simhash_groups


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints: dict[int, int], bits: int) -> dict[int, int]:
    group = {k: k for k in prints}
    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= bits and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = [f"w{k}" for k in range(500)] + ["Été", " x", "漢字"]
    long = rng.choices(words, k=3000)
    near = [" ".join([*long[:k], "changed", *long[k + 1 :]]) for k in range(0, 3000, 500)]
    texts = [None, "", " \n\t", "One", "one", "one two", "a\x0bb\x0cc d", " ".join(long), *near, " ".join(long).upper(), " ".join(rng.choices(words, k=70_000))]
    return [*[(k, t, "x", k) for k, t in enumerate(texts)], (3, "one", None, None)]


def test_groups_match_brute_force(spark, rows):
    docs = spark.createDataFrame([*rows, (None, "One", None, None)], "doc_id long, text string, id string, print long")
    found = simhash_groups(docs).collect()
    prints = {k: plain_fingerprint(t) for k, t, *_ in rows}
    groups = components(prints, 2)
    assert groups[8] == 7  # one word of 3,000 changed
    expected = [(k, f"{prints[k]:016x}", groups[k]) for k, *_ in rows] + [(None, f"{prints[3]:016x}", 3)]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("meeting", [4, 512])
def test_all_close_pairs_are_found(spark, monkeypatch, meeting):
    """Also where many fingerprints agree on the same blocks."""
    monkeypatch.setattr(simhash, "MEETING", meeting)
    rng = random.Random(9)
    centres = [rng.getrandbits(64) for _ in range(20)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(4))) for c in centres for _ in range(30)}
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    found = close_fingerprints(spark.createDataFrame([(p,) for p in prints], "print long"), 2)
    expected = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    assert expected and {tuple(r) for r in found.collect()} == expected and found.count() == len(expected)
