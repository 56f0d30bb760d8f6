"""Merkle manifest of a dataset: one digest that vouches for every row, and a proof for each.

Rows of a source are leaves in the order of their ids; up to three neighbours
make a node, until one is left.  The sources' roots make one more tree.

Trees are persistent: a changed leaf gives a new version, which copies the
leaf's ancestors and shares every other node with the original.  A tree is
cut into aligned blocks of 3^8 leaves, each held by one task at a time.  The
blocks' roots are the leaves of the next tree, built in the same way, so no
task and not the driver ever sees a whole source; a version that leaves its
block goes on through the nodes that the block was handed from above.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from hashlib import sha256
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweeplab.operators.ordered import ordered_positions
from sweeplab.session import materialize

FANOUT = 3
BLOCK_LEVELS = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ABOVE = "array<struct<left: string, right: string>>"


class Node(NamedTuple):
    """A node of a version; versions share the children that they have in common."""

    digest: str
    children: tuple[Node, ...] = ()


def parent(children: tuple[Node, ...]) -> Node:
    return Node(sha256("".join(c.digest for c in children).encode()).hexdigest(), children)


def build(leaves: list[str], levels: int | None = None) -> tuple[Node, int]:
    """Root of the leaves and its height: ``levels``, or as many as it takes to leave one node."""
    nodes, height = [Node(leaf) for leaf in leaves], 0
    while height < levels if levels is not None else len(nodes) > 1:
        nodes = [parent(tuple(nodes[i:i + FANOUT])) for i in range(0, len(nodes), FANOUT)]
        height += 1
    return nodes[0], height


def with_leaf(node: Node, height: int, place: int, leaf: str) -> Node:
    """The version of the tree below ``node`` with another leaf at ``place``."""
    if not height:
        return Node(leaf)
    branch, place = divmod(place, FANOUT ** (height - 1))
    changed = with_leaf(node.children[branch], height - 1, place, leaf)
    return parent((*node.children[:branch], changed, *node.children[branch + 1:]))


def siblings(node: Node, height: int, place: int) -> list[tuple[str, str]]:
    """Digests to the left and to the right of the leaf at ``place`` and of its ancestors, the leaf's own first."""
    found = []
    while height:
        height -= 1
        branch, place = divmod(place, FANOUT ** height)
        found.append(("".join(c.digest for c in node.children[:branch]),
                      "".join(c.digest for c in node.children[branch + 1:])))
        node = node.children[branch]
    return found[::-1]


def risen(digest: str, above: list[tuple[str, str]]) -> str:
    """Root of the version whose node ``digest`` has the siblings ``above``."""
    for left, right in above:
        digest = sha256(f"{left}{digest}{right}".encode()).hexdigest()
    return digest


def in_blocks(nodes: DataFrame, levels: int, *more: str) -> DataFrame:
    """Stored blocks of ``nodes`` (tree, place, digest and ``more``): tree, block, members in order of their places."""
    members = F.array_sort(F.collect_list(F.struct("place", "digest", *more)))
    block = F.floor(F.col("place") / FANOUT ** levels).cast("long")
    return materialize(nodes.groupBy("tree", block.alias("block")).agg(members.alias("members")))


def block_roots(blocks: DataFrame, levels: int) -> DataFrame:
    """(tree, block, alone, raised): a block's root as a whole tree, and as a node among others of its tree."""
    @F.pandas_udf("alone string, raised string")
    def roots(rows: pd.Series) -> pd.DataFrame:
        found = [[digest.hex() for digest in digests] for digests in rows]
        return pd.DataFrame([(build(f)[0].digest, build(f, levels)[0].digest) for f in found], columns=["alone", "raised"])

    return blocks.select("tree", "block", roots("members.digest").alias("roots")).select("tree", "block", "roots.*")


def with_above(blocks: DataFrame, levels: int) -> DataFrame:
    """What lies above every block: tree, block, height (of the block), above (siblings up to the root) and root."""
    roots = materialize(block_roots(blocks, levels))
    large = roots.where("block > 0").select("tree").distinct().withColumn("large", F.lit(True))
    roots = materialize(roots.join(large, "tree", "left"))
    whole = roots.where("large is null").select("tree", "block", F.lit(None).cast("int").alias("height"),
                                                F.array().cast(ABOVE).alias("above"), F.col("alone").alias("root"))
    if roots.where("large").isEmpty():
        return whole
    nodes = roots.where("large").select("tree", F.col("block").alias("place"), F.unhex("raised").alias("digest"))
    upper = paths(nodes, levels).withColumnRenamed("place", "block")
    return whole.unionByName(upper.withColumn("height", F.lit(levels)))


def paths(nodes: DataFrame, levels: int) -> DataFrame:
    """(tree, place, above, root) of all ``nodes`` (tree, place, digest): their siblings up to the root."""
    blocks = in_blocks(nodes, levels)

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples(index=False):
                top, height = build([m["digest"].hex() for m in b.members], None if pd.isna(b.height) else int(b.height))
                above = [(a["left"], a["right"]) for a in b.above]
                yield pd.DataFrame([{"tree": b.tree, "place": m["place"], "root": b.root,
                                     "above": [{"left": x, "right": y} for x, y in [*siblings(top, height, i), *above]]}
                                    for i, m in enumerate(b.members)])

    joined = blocks.join(with_above(blocks, levels), ["tree", "block"])
    return materialize(joined.mapInPandas(of, f"tree string, place long, root string, above {ABOVE}"))


def leaf_digest(columns: Mapping[str, Column]) -> Column:
    """SHA-256 of a row: each field's length in bytes, a colon and its value; a dash for null."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.unhex(F.sha2(F.concat(*map(part, columns.values())), 256))


def audit(docs: DataFrame, found: Mapping[str, Column], levels: int = BLOCK_LEVELS) -> DataFrame:
    """Manifest of ``docs``, and whether rows with the fields ``found`` instead of their own still pass it.

    ``found`` has the fields that may have changed since the manifest was
    made.  Returns for each row: doc_id, leaf, subroot (of its source), root,
    proof_sha256 (digest of all siblings, from the leaf up), folded_root (the
    root that the row as found leads to) and verified (whether that is the
    root).  A null source is a source of its own and comes first, and so do
    null ids in it.  Rows that repeat an id lie side by side in the order of
    their digests.  An empty table has no rows and no root.
    """
    fields = {name: F.col(name) for name in FIELDS}
    leaf, now = leaf_digest(fields), leaf_digest(fields | dict(found))
    # A source's key begins with a sign, so that the null source has a key too and stays first.
    rows = docs.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"),
                       F.col("doc_id").cast("long").alias("doc_id"), leaf.alias("digest"), now.alias("now"))
    rows = rows.withColumn("now", F.when(F.col("now") != F.col("digest"), F.col("now")))
    order = [F.col("doc_id").asc_nulls_first(), F.col("digest").asc(), F.col("now").asc_nulls_first()]
    placed = ordered_positions(rows, ["tree"], order, out="place").withColumn("place", F.col("place") - 1)
    blocks = in_blocks(placed, levels, "doc_id", "now")
    in_source = materialize(with_above(blocks, levels))

    sources = in_source.select("tree", F.col("root").alias("subroot")).distinct()
    numbered = materialize(ordered_positions(sources, [], [F.col("tree").asc()], out="place"))
    forest = paths(numbered.select(F.lit("").alias("tree"), (F.col("place") - 1).alias("place"),
                                   F.unhex("subroot").alias("digest")), levels)
    over = numbered.select("tree", (F.col("place") - 1).alias("place")).join(
        forest.select("place", "root", F.col("above").alias("beyond")), "place")

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples(index=False):
                top, height = build([m["digest"].hex() for m in b.members], None if pd.isna(b.height) else int(b.height))
                above = [(a["left"], a["right"]) for a in b.above]
                proof_above = "".join(left + right for left, right in above)
                result = []
                for i, m in enumerate(b.members):
                    proof = "".join(left + right for left, right in siblings(top, height, i)) + proof_above
                    folded = b.root
                    if m["now"] is not None:
                        folded = risen(with_leaf(top, height, i, m["now"].hex()).digest, above)
                    result.append((m["doc_id"], m["digest"].hex(), b.subroot, b.root,
                                   sha256(proof.encode()).hexdigest(), folded, folded == b.root))
                yield pd.DataFrame(result, columns=NAMES).astype({"doc_id": "Int64"})

    known = in_source.withColumnRenamed("root", "subroot").join(over.drop("place"), "tree")
    known = known.withColumn("above", F.concat("above", "beyond")).drop("beyond")
    return blocks.join(known, ["tree", "block"]).mapInPandas(of, RESULT)


RESULT = ("doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
          "verified boolean")
NAMES = [column.split()[0] for column in RESULT.split(", ")]
