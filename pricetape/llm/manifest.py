"""A Merkle manifest of a dataset: which rows it has, and whether a row is still as it was.

Each row is a leaf. The leaves of a group (a source) lie in order, and while several
nodes remain, every three neighbours become one node, the hash of their hashes; a last
run may be shorter, even one node. The groups' roots are folded into one root alike. A
row's proof is what has to be known besides its hash to work out the root: the others of
its run on each level.

Proofs of neighbouring rows share most of their nodes. So the leaves are dealt in blocks,
and each block works out which nodes all of its proofs need and its own leaves do not
give (a multiproof), gets these few once, makes the nodes between by itself, and takes
every row's proof from them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetape.llm.tables import saved
from pricetape.operators.ordered import numbered

ARITY = 3
# Levels that one block folds; it has up to ARITY ** LEVELS leaves.
LEVELS = 8
BLOCK = ARITY ** LEVELS

Siblings = tuple[str, str]


def leaf_hash(*values: Column) -> Column:
    """SHA-256 in hexadecimal of the values one after the other: ``-`` for null, else byte count, colon and text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts)), 256)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def fold(nodes: Sequence[str]) -> list[str]:
    """The nodes one level above ``nodes``."""
    return [digest("".join(nodes[i:i + ARITY])) for i in range(0, len(nodes), ARITY)]


def missing_nodes(low: int, high: int, count: int) -> list[tuple[int, int]]:
    """(level, number) of the nodes that the proofs of leaves ``low`` to ``high - 1`` need and these leaves do not give.

    ``count`` is the number of leaves of the whole tree.
    """
    missing, level = [], 0
    while count > 1:
        runs = range(low // ARITY * ARITY, min(-(-high // ARITY) * ARITY, count))
        missing += [(level, i) for i in runs if not low <= i < high]
        low, high, count, level = low // ARITY, -(-high // ARITY), -(-count // ARITY), level + 1
    return missing


def expand(leaves: Sequence[str], low: int, count: int, fetched: Mapping[tuple[int, int], str]) -> tuple[str, list[list[Siblings]]]:
    """The root, and each leaf's proof: on every level, the hashes before and after it in its run."""
    levels: list[list[Siblings]] = []
    nodes, level = dict(enumerate(leaves, low)), 0
    while count > 1:
        own = sorted(nodes)
        nodes |= {i: node for (at, i), node in fetched.items() if at == level}
        beside = []
        for i in own:
            first = i // ARITY * ARITY
            beside.append(("".join(nodes[k] for k in range(first, i)), "".join(nodes[k] for k in range(i + 1, min(first + ARITY, count)))))
        levels.append(beside)
        above = range(own[0] // ARITY, own[-1] // ARITY + 1)
        nodes = {i: digest("".join(nodes[k] for k in range(i * ARITY, min((i + 1) * ARITY, count)))) for i in above}
        count, level = -(-count // ARITY), level + 1
    proofs = []
    for i in range(low, low + len(leaves)):
        proofs.append([beside[i // ARITY ** k - low // ARITY ** k] for k, beside in enumerate(levels)])
    return nodes[low // ARITY ** level], proofs


def root_from(leaf: str, proof: Iterable[Siblings]) -> str:
    for before, after in proof:
        leaf = digest(before + leaf + after)
    return leaf


def _upper_nodes(leaves: DataFrame) -> DataFrame:
    """The top node of every block of leaves and all nodes above them: tree, level, number, node.

    ``leaves`` has tree, number and leaf. Blocks are folded side by side; then their
    tops are dealt in blocks again, until each tree has one node.
    """
    def folding(lowest: int) -> Callable[[tuple, pa.Table], pa.Table]:
        def run(key: tuple, block: pa.Table) -> pa.Table:
            tree, number = (k.as_py() for k in key)
            nodes, made, rows = block.sort_by("number").column("leaf").to_pylist(), 0, []
            # A tree's only block ends with its root; of several, each goes up all levels.
            while len(nodes) > 1 or (number and made < LEVELS):
                nodes, made = fold(nodes), made + 1
                rows += [(lowest + made, number * ARITY ** (LEVELS - made) + i, node) for i, node in enumerate(nodes)]
            if not lowest:
                rows = [(LEVELS, number, nodes[0])]
            return pa.Table.from_pylist([{"tree": tree, "level": level, "number": i, "node": node} for level, i, node in rows],
                                        pa.schema([("tree", pa.string()), ("level", pa.int32()), ("number", pa.int64()), ("node", pa.string())]))
        return run

    tops, lowest, nodes = leaves, 0, None
    while True:
        blocks = tops.groupBy("tree", F.floor(F.col("number") / BLOCK).alias("block"))
        made = saved(blocks.applyInArrow(folding(lowest), "tree string, level int, number long, node string"), "manifest_nodes")
        nodes = made if nodes is None else nodes.unionByName(made)
        lowest += LEVELS
        tops = made.where(F.col("level") == lowest).select("tree", "number", F.col("node").alias("leaf"))
        if tops.where("number > 0").isEmpty():
            return nodes


def _blocks(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """Every block of leaves (tree, block) with its tree's last number and the nodes that it needs from outside."""
    counts = leaves.groupBy("tree").agg(F.max("number").alias("last"))
    blocks = counts.withColumn("block", F.explode(F.sequence(F.lit(0), F.floor(F.col("last") / BLOCK))))

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [{"tree": r["tree"], "block": r["block"], "level": level, "number": number} for r in batch.to_pylist()
                     for level, number in missing_nodes(r["block"] * BLOCK, min((r["block"] + 1) * BLOCK, r["last"] + 1), r["last"] + 1)]
            yield pa.RecordBatch.from_pylist(found, pa.schema([("tree", pa.string()), ("block", pa.int64()), ("level", pa.int32()), ("number", pa.int64())]))

    fetched = (blocks.select("tree", "block", "last").mapInArrow(wanted, "tree string, block long, level int, number long")
               .join(nodes, ["tree", "level", "number"])
               .groupBy("tree", "block").agg(F.collect_list(F.struct("level", "number", "node")).alias("nodes")))
    return saved(blocks.join(fetched, ["tree", "block"], "left"), "manifest_blocks")


def _with_proofs(leaves: DataFrame, blocks: DataFrame, finish: Callable[[pa.Table, dict, str, list], pa.Table], schema: str) -> DataFrame:
    """Expands the proofs of each block's leaves; ``finish`` makes the result from the rows, the block, its root and the proofs."""
    def run(rows: pa.Table, known: pa.Table) -> pa.Table:
        rows, block = rows.sort_by("number"), known.to_pylist()[0]
        fetched = {(n["level"], n["number"]): n["node"] for n in block["nodes"] or ()}
        root, proofs = expand(rows.column("leaf").to_pylist(), block["block"] * BLOCK, block["last"] + 1, fetched)
        return finish(rows, block, root, proofs)

    dealt = leaves.withColumn("block", F.floor(F.col("number") / BLOCK))
    return dealt.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(run, schema)


def _group_proofs(roots: DataFrame) -> DataFrame:
    """The root over the roots of all trees (tree, leaf), and the proof of each: tree, root, proof."""
    leaves = numbered(roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "leaf"), ["tree"], ["name"], "number")
    proof = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))

    def finish(rows: pa.Table, block: dict, root: str, proofs: list) -> pa.Table:
        levels = [[{"before": before, "after": after} for before, after in levels] for levels in proofs]
        return pa.table({"tree": rows.column("name"), "root": pa.array([root] * len(levels), pa.string()), "proof": pa.array(levels, proof)})

    return _with_proofs(leaves, _blocks(leaves, _upper_nodes(leaves)), finish,
                        "tree string, root string, proof array<struct<before string, after string>>")


def prove(rows: DataFrame, group: str = "source", order: str = "doc_id") -> DataFrame:
    """Builds the manifest of ``rows`` and verifies the rows as they are now against it.

    ``rows`` has ``order``, ``group``, ``leaf`` (see ``leaf_hash``) and ``present``,
    the hash of what is there now, null where nothing is. Other columns are ignored.
    Null groups and nulls in ``order`` come first; rows of equal ``order`` follow by
    leaf; repeated rows are leaves of their own. No rows give none.

    Returns ``order``, leaf, subroot (of the group), root, proof_sha256 (the hash of the
    proof's nodes from bottom to top, left to right), folded_root (worked out from
    ``present`` and the proof) and verified: whether that is the root.
    """
    tree = F.when(F.col(group).isNull(), "").otherwise(F.concat(F.lit("="), F.col(group)))
    leaves = numbered(rows.select(tree.alias("tree"), F.col(order).alias("key"), "leaf", "present"), ["tree"], ["key", "leaf"], "number")
    nodes = _upper_nodes(leaves)
    above = _group_proofs(nodes.groupBy("tree").agg(F.max_by("node", "level").alias("leaf")))

    def finish(rows: pa.Table, block: dict, subroot: str, proofs: list) -> pa.Table:
        top = [(level["before"], level["after"]) for level in block["proof"]]
        proofs = [proof + top for proof in proofs]
        folded = [None if leaf is None else root_from(leaf, proof) for leaf, proof in zip(rows.column("present").to_pylist(), proofs, strict=True)]
        return pa.table({
            order: rows.column("key"), "leaf": rows.column("leaf"), "subroot": [subroot] * len(proofs), "root": [block["root"]] * len(proofs),
            "proof_sha256": [digest("".join(before + after for before, after in proof)) for proof in proofs],
            "folded_root": pa.array(folded, pa.string()), "verified": [f == block["root"] for f in folded]})

    kind = rows.schema[order].dataType.simpleString()
    return _with_proofs(leaves, _blocks(leaves, nodes).join(saved(above, "manifest_groups"), "tree"), finish,
                        f"`{order}` {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
