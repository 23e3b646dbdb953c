"""The manifest against a tree folded in plain Python, and proofs that tell changed rows."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from pricetape.llm import manifest
from tests.llm.conftest import ODD, SCHEMA


def plain(text):
    return sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """The root of a tree and, for each leaf, its siblings level by level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, proof in enumerate(proofs):
            first = at[i] // 3 * 3
            proof.append(("".join(nodes[first:at[i]]), "".join(nodes[at[i] + 1:first + 3])))
            at[i] //= 3
        nodes = [plain("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


def test_a_multiproof_gives_every_leaf_its_own_proof():
    rng = random.Random(2)
    for count in [*range(1, 30), 81, 82, 500]:
        leaves = [plain(str(i)) for i in range(count)]
        root, proofs = plain_tree(leaves)
        levels = [leaves]
        while len(levels[-1]) > 1:
            levels.append(manifest.fold(levels[-1]))
        low = rng.randrange(count)
        high = rng.randint(low + 1, count)
        wanted = manifest.missing_nodes(low, high, count)
        assert len(wanted) <= 4 * len(levels)
        found = manifest.expand(leaves[low:high], low, count, {(level, i): levels[level][i] for level, i in wanted})
        assert found == (root, proofs[low:high])
        assert all(manifest.root_from(leaf, proof) == root for leaf, proof in zip(leaves[low:high], found[1], strict=True))


@pytest.mark.parametrize("levels", [1, 8])
def test_rows_are_verified_against_the_root(spark, make_docs, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 3 ** levels)
    texts = [*ODD, *map(str, range(30))]
    docs = make_docs([(t, [None, "", "b", "ß"][i * i % 4] if i % 3 else "large") for i, t in enumerate(texts)])
    hashed = manifest.leaf_hash(F.col("doc_id"), F.col("source"), F.col("text"))
    present = F.when(F.col("doc_id") == 3, F.lit(plain("changed"))).when(F.col("doc_id") != 4, hashed)
    rows = docs.withColumns({"leaf": hashed, "present": present, "tree": F.lit(1), "number": F.lit(2), "key": F.lit(3)})
    found = {r["doc_id"]: r for r in manifest.prove(rows).collect()}

    groups = {}
    for r in docs.orderBy("doc_id").collect():
        values = (r["doc_id"], r["source"], r["text"])
        groups.setdefault(r["source"], []).append((r["doc_id"], plain("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [plain_tree([leaf for _, leaf in groups[name]]) for name in names]
    root, tops = plain_tree([subroot for subroot, _ in trees])
    for name, (subroot, proofs), top in zip(names, trees, tops, strict=True):
        for (i, leaf), proof in zip(groups[name], proofs, strict=True):
            r = found.pop(i)
            assert (r["leaf"], r["subroot"], r["root"]) == (leaf, subroot, root)
            assert r["proof_sha256"] == plain("".join(a + b for a, b in proof + top))
            assert r["verified"] == (i not in (3, 4)) and (r["folded_root"] == root) == r["verified"]
            assert (r["folded_root"] is None) == (i == 4)
    assert not found


def test_repeated_rows_are_leaves_of_their_own_and_no_rows_give_none(spark):
    docs = spark.createDataFrame([(1, "same", "en", "a", 4)] * 4 + [(None, None, None, None, None)], SCHEMA)
    hashed = manifest.leaf_hash(F.col("doc_id"), F.col("text"))
    rows = docs.withColumns({"leaf": hashed, "present": hashed})
    found = manifest.prove(rows).collect()
    assert len(found) == 5 and all(r["verified"] for r in found)
    assert manifest.prove(rows.limit(0)).collect() == []
