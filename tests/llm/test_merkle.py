"""Dataset manifests against a plain rebuild of the tree, on rows made up for the tests."""

from hashlib import sha256

import pytest

from tidemark.llm.merkle import dataset_manifest, verify_rows

SCHEMA = "doc_id long, source string, text string, node long, hash string"  # the last two clash with inner names
COLUMNS = ["doc_id", "source", "text"]


def h(parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return h("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3])


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a tree, and for each leaf what stands before and after it on each level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, k in zip(paths, at):
            low = k // 3 * 3
            path.append(("".join(nodes[low:k]), "".join(nodes[k + 1 : low + 3])))
        at = [k // 3 for k in at]
        nodes = [h(nodes[k : k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0], paths


def plain_check(rows, received) -> list[tuple]:
    groups = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = []
    for group in groups:
        members = sorted((r for r in rows if r[1] == group), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees.append((members, *climb([leaf(r) for r in members])))
    root, upper = climb([top for _, top, _ in trees])
    out = []
    for (members, top, paths), rest in zip(trees, upper):
        for row, path in zip(members, paths):
            folded = leaf(received[row]) if row in received else None
            for before, after in path + rest:
                folded = folded and h([before, folded, after])
            out.append((row[0], leaf(row), top, root, h(b + a for b, a in path + rest), folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("sizes", [[1], [2, 1], [3, 1, 4], [28, 1, 9, 2, 10]])
def test_proofs_match_a_plain_tree(spark, sizes):
    names = [None, "b", "é", "", "Z"]
    rows = [(k * 7 % 31 + 100 * g, names[g], [None, "", "a\nb", "漢 x"][k % 4], k, "x") for g, n in enumerate(sizes) for k in range(n)]
    received = {r: (*r[:2], r[2] and r[2].replace("\n", ""), *r[3:]) for r in rows if len(rows) < 5 or r[3] != 1}
    manifest = dataset_manifest(spark.createDataFrame(rows, SCHEMA), COLUMNS)
    found = verify_rows(manifest, spark.createDataFrame(list(received.values()), SCHEMA), COLUMNS).collect()
    assert sorted(map(tuple, found), key=str) == plain_check(rows, received)


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a", "x", 0, ""), (1, "a", "x", 1, ""), (1, "b", "y", 2, ""), (None, "a", "z", 3, ""), (None, None, None, 4, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = verify_rows(dataset_manifest(docs, COLUMNS), docs, COLUMNS)
    assert found.count() == len(rows) and found.where("not verified").isEmpty()


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    manifest = dataset_manifest(docs, COLUMNS)
    assert manifest.root is None and verify_rows(manifest, docs, COLUMNS).isEmpty()
