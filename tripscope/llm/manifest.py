"""A Merkle manifest of a dataset, and what becomes of its root when documents change.

Every document is a leaf. Each group of documents has a tree over its leaves in order of doc_id, in which
every run of eight nodes has one parent, and a last tree joins the roots of all groups. Nodes are written
as hexadecimal SHA-256.

Trees are cut into aligned blocks of 4,096 nodes. A task builds the layers inside a block; the roots of
the blocks are the nodes of the next, far smaller table, until one node is left. On the way back down
each block learns the siblings on its way to the root. A changed leaf then makes a new version of the
tree: only its ancestors are copied, first those inside the block, then those above it, and all other
nodes are shared with the first version.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.llm.running_totals import totals_before

RUN = 8
#: Layers inside a block, and the nodes at its foot.
LAYERS = 4
BLOCK = RUN ** LAYERS

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODE = "tree string, place long, digest string, total long"
PATH = "tree string, place long, before array<string>, after array<string>, subroot string, root string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(fields: Sequence[Column]) -> Column:
    """The digest of a row: each field as its length in bytes, a colon and its value, or ``-`` for NULL."""
    written = [F.coalesce(F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"), f.cast("string")), F.lit("-"))
               for f in fields]
    return F.sha2(F.concat(*written).cast("binary"), 256)


class Block:
    """The layers of a block: up to the root of its tree, or to the one node that stands for the block."""

    def __init__(self, nodes: list[str], is_whole_tree: bool):
        self.layers = [nodes]
        while len(self.layers[-1]) > 1 or not (is_whole_tree or len(self.layers) > LAYERS):
            below = self.layers[-1]
            self.layers.append([digest(*below[i:i + RUN]) for i in range(0, len(below), RUN)])

    @property
    def root(self) -> str:
        return self.layers[-1][0]

    def siblings(self, place: int) -> Iterator[tuple[str, str]]:
        """What stands before and after a node and each of its ancestors, in their runs."""
        for layer in self.layers[:-1]:
            start = place - place % RUN
            yield "".join(layer[start:place]), "".join(layer[place + 1:start + RUN])
            place //= RUN


def _block(rows: pa.Table) -> tuple[pa.Table, Block]:
    rows = rows.sort_by("place")
    return rows, Block(rows["digest"].to_pylist(), rows["total"][0].as_py() <= BLOCK)


def _block_root(rows: pa.Table) -> pa.Table:
    rows, block = _block(rows)
    return pa.table({
        "tree": rows["tree"][:1], "place": [rows["place"][0].as_py() // BLOCK], "digest": [block.root],
        "total": [-(-rows["total"][0].as_py() // BLOCK)]})


def _paths(rows: pa.Table, above: pa.Table) -> pa.Table:
    """The way to the root for every node of a block, from the way of the block itself."""
    rows, block = _block(rows)
    path = above.to_pylist()[0]
    found = []
    for i, place in enumerate(rows["place"].to_pylist()):
        before, after = zip(*block.siblings(i)) if len(block.layers) > 1 else ((), ())
        found.append({**path, "place": place, "before": [*before, *path["before"]], "after": [*after, *path["after"]]})
    return pa.Table.from_pylist(found, above.schema)


def _versions(rows: pa.Table, above: pa.Table) -> pa.Table:
    """Proof and new root for every leaf of a block: a changed leaf copies its ancestors, one for each layer."""
    rows, block = _block(rows)
    path = above.to_pylist()[0]
    upper = list(zip(path["before"], path["after"]))
    proofs, roots = [], []
    for i, node in enumerate(rows["changed"].to_pylist()):
        way = [*block.siblings(i), *upper]
        for before, after in way:
            node = digest(before, node, after)
        roots.append(node)
        proofs.append(digest(*(part for pair in way for part in pair)))
    count = rows.num_rows
    return pa.table({
        "doc_id": rows["doc_id"], "leaf": rows["digest"], "subroot": [path["subroot"]] * count,
        "root": [path["root"]] * count, "proof_sha256": proofs, "folded_root": roots,
        "verified": [root == path["root"] for root in roots]})


def _in_blocks(nodes: DataFrame):
    return nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))


def _tables_up(nodes: DataFrame) -> list[DataFrame]:
    """``nodes``, the roots of their blocks, and so on up to one node for each tree."""
    tables = [nodes]
    most = nodes.agg(F.max("total")).first()[0] or 0
    while most > 1:
        tables.append(_in_blocks(tables[-1].select("tree", "place", "digest", "total")).applyInArrow(
            _block_root, NODE).checkpoint())
        most = -(-most // BLOCK)
    return tables


def _down(tables: list[DataFrame], paths: DataFrame) -> DataFrame:
    """The ways of the nodes in the lowest of ``tables``, from those of the roots in ``paths``."""
    for nodes in reversed(tables):
        paths = _in_blocks(nodes).cogroup(_by_place(paths)).applyInArrow(_paths, PATH)
    return paths


def _by_place(paths: DataFrame):
    return paths.groupBy("tree", F.col("place").alias("block"))


def merkle_manifest(documents: DataFrame, changes: Mapping[str, Column], group: str = "lang",
                    fields: Sequence[str] = FIELDS) -> DataFrame:
    """The manifest of ``documents``, and for each row the root that its changed form leads to.

    ``changes`` maps columns to what they hold now; a row whose fields all stay as they were is verified.
    Returns doc_id, leaf, subroot (of its ``group``), root, proof_sha256 (the digest of all siblings on the
    way from leaf to root), folded_root (from the changed leaf and the siblings of the manifest) and
    verified (whether the two roots are equal).

    NULL is a group of its own and comes first, as does a NULL doc_id within its group. Rows with the same
    doc_id stand in the order of their leaves; equal rows are leaves of their own. A single document is its
    own root. Other columns of ``documents`` play no part. Without documents the result is empty.
    """
    columns = [F.col(name) for name in fields]
    changed = [changes.get(name, F.col(name)) for name in fields]
    same = F.lit(True)
    for name, value in changes.items():
        same = same & value.eqNullSafe(F.col(name))
    hashed = documents.select(
        "doc_id", F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"), leaf(columns).alias("digest"),
        F.when(~same, leaf(changed)).alias("changed"))
    leaves = (totals_before(hashed, "tree", ["doc_id", "digest", "changed"], F.lit(1))
              .withColumnRenamed("before", "place").withColumn("changed", F.coalesce("changed", "digest")))

    tables = _tables_up(leaves)
    subroots = tables[-1].select("tree", "digest")
    upper = _tables_up(totals_before(subroots.withColumn("all", F.lit("")), "all", ["tree"], F.lit(1)).select(
        F.col("all").alias("tree"), F.col("before").alias("place"), "digest", "total", F.col("tree").alias("own")))
    none = F.array().cast("array<string>")
    top = upper[-1].select("tree", "place", none.alias("before"), none.alias("after"), F.lit("").alias("subroot"),
                           F.col("digest").alias("root"))
    named = upper[0].select(F.col("place").alias("at"), F.col("own"), F.col("digest").alias("own_digest"))
    paths = _down(upper[:-1], top).join(named, F.col("place") == F.col("at")).select(
        F.col("own").alias("tree"), F.lit(0).cast("long").alias("place"), "before", "after",
        F.col("own_digest").alias("subroot"), "root")
    paths = _down(tables[1:-1], paths)
    result = (f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, leaf string, subroot string, root string, "
              "proof_sha256 string, folded_root string, verified boolean")
    return _in_blocks(leaves).cogroup(_by_place(paths)).applyInArrow(_versions, result)
