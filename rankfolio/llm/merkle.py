"""Merkle trees over any number of digests, built using only Spark's string functions.

A tree's nodes are partitioned into aligned blocks. A block stores each level as one string of concatenated hex digests,
so a parent is the hash of a fixed-width substring, and a node's siblings are the substrings on either side of it within
its group. Block roots become the nodes of the next tier of blocks. No task or group ever holds more than one block.

A proof is a list of steps from a node up to the root, each holding the ``left`` and ``right`` siblings.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfolio.llm.text import let
from rankfolio.operators.skew import skew_join
from rankfolio.sources.scratch import materialize

PROOF_TYPE = "array<struct<left: string, right: string>>"
_DIGEST_WIDTH = 64


@dataclass(frozen=True)
class TreeShape:
    """Branching factor and block layout of a Merkle tree.

    Attributes:
        arity: Number of consecutive nodes hashed into one parent. The last group in a level may be smaller.
        block_levels: Number of levels per block. Affects the query plan but not the digests.
    """

    arity: int = 8
    block_levels: int = 3

    def __post_init__(self) -> None:
        if self.arity < 2 or self.block_levels < 1:
            raise ValueError(
                "a tree needs an arity of at least 2, and blocks of at least one level"
            )

    @property
    def block_size(self) -> int:
        """The number of leaf nodes in a full block."""
        return self.arity**self.block_levels

    def block(self) -> Column:
        """Return the index of the block containing ``position``."""
        return F.expr(f"position div {self.block_size}").alias("block")


def digest(value: Column) -> Column:
    """Return the SHA-256 digest as lowercase hex."""
    return F.sha2(value, 256)


def compute_root_from_proof(node: Column | str, proof: Column | str) -> Column:
    """Compute the Merkle root from a node and its inclusion proof."""
    return F.aggregate(
        proof,
        node,
        lambda acc, step: digest(F.concat(step["left"], acc, step["right"])),
    )


def proof_siblings(proof: Column | str) -> Column:
    """Concatenate a proof's sibling digests into one string, level by level and from left to right."""
    return F.array_join(
        F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""
    )


def _pack_level(digests: Column) -> Column:
    # Cast to binary: Spark scans a string from the start to locate a substring, but indexes directly into bytes.
    return F.array_join(digests, "").cast("binary")


def _slice_level(level: Column, start: Column, count: Column | int) -> Column:
    return F.substring(level, start * _DIGEST_WIDTH + 1, count * _DIGEST_WIDTH).cast(
        "string"
    )


def _node_indexes(level: Column, stride: int = 1) -> Column:
    return F.sequence(
        F.lit(0), (F.length(level) / _DIGEST_WIDTH).cast("int") - 1, F.lit(stride)
    )


def _hash_blocks(nodes: DataFrame, shape: TreeShape) -> DataFrame:
    """Return one row per ``tree`` and ``block``, with its ``levels`` from the input nodes up to the block root."""

    def build_parent_level(level: Column) -> Column:
        group_starts = _node_indexes(level, shape.arity)
        return _pack_level(
            F.transform(
                group_starts,
                lambda start: digest(_slice_level(level, start, shape.arity)),
            )
        )

    def add_level(levels: Column, _height: Column) -> Column:
        top_level = F.element_at(levels, -1)
        # If block 0 reduces to one node early, it is the whole tree. In later blocks, that level has other nodes too.
        is_whole_tree = (F.col("block") == 0) & (F.length(top_level) == _DIGEST_WIDTH)
        return F.when(is_whole_tree, levels).otherwise(
            F.concat(levels, F.array(let(top_level, build_parent_level)))
        )

    sorted_nodes = F.sort_array(F.collect_list(F.struct("position", "node")))
    blocks = nodes.groupBy("tree", shape.block()).agg(
        _pack_level(sorted_nodes["node"]).alias("bottom")
    )
    levels = F.aggregate(
        F.lit(list(range(shape.block_levels))), F.array("bottom"), add_level
    )
    return blocks.select("tree", "block", levels.alias("levels"))


def _non_root_levels() -> Column:
    """Return a block's levels below its root. Each evaluation copies them, so bind them before looping over nodes."""
    return F.slice("levels", 1, F.size("levels") - 1)


def _build_proof(offset: Column, levels: Column, shape: TreeShape) -> Column:
    """Build a node's proof: its siblings at each level of the block, followed by the proof of the block root."""

    def build_step(level: Column, height: Column) -> Column:
        index = F.floor(offset / F.pow(F.lit(shape.arity), height)).cast("int")
        n_left = index % shape.arity
        left = _slice_level(level, index - n_left, n_left)
        right = _slice_level(level, index + 1, shape.arity - 1 - n_left)
        return F.struct(left.alias("left"), right.alias("right"))

    return F.concat(F.transform(levels, build_step), "proof")


def build_node_proofs(blocks: DataFrame, shape: TreeShape) -> DataFrame:
    """Return ``tree``, ``position``, ``proof``, ``subroot`` and ``root`` per leaf of ``build_tree_blocks`` output."""

    def build_proof_struct(offset: Column, levels: Column) -> Column:
        position = F.col("block") * shape.block_size + offset
        return F.struct(
            position.alias("position"),
            _build_proof(offset, levels, shape).alias("proof"),
        )

    offsets = _node_indexes(F.col("levels")[0])
    node_proofs = let(
        _non_root_levels(),
        lambda levels: F.transform(
            offsets, lambda offset: build_proof_struct(offset, levels)
        ),
    )
    return blocks.select("tree", F.inline(node_proofs), "subroot", "root")


def with_proofs(df: DataFrame, blocks: DataFrame, shape: TreeShape) -> DataFrame:
    """Add ``proof``, ``subroot`` and ``root`` to rows that are unique by ``tree`` and ``position``.

    A proof is much larger than its node, so rows are joined to their blocks first to avoid shuffling proofs.
    """

    def attach_proof(row: Column, levels: Column) -> Column:
        return row.withField(
            "proof", _build_proof(row.position % shape.block_size, levels, shape)
        )

    rows_by_block = df.groupBy("tree", shape.block()).agg(
        F.collect_list(F.struct(*df.columns)).alias("members")
    )
    joined_blocks = skew_join(rows_by_block, blocks.hint("merge"), ["tree", "block"])
    rows_with_proofs = let(
        _non_root_levels(),
        lambda levels: F.transform("members", lambda row: attach_proof(row, levels)),
    )
    return joined_blocks.select(F.inline(rows_with_proofs), "subroot", "root")


def stand_alone(tops: DataFrame) -> DataFrame:
    """Use each tree's top node as its root, with an empty proof. This is the anchor for trees with no parent tree."""
    return tops.withColumns(
        {
            "proof": F.array().cast(PROOF_TYPE),
            "subroot": F.col("node"),
            "root": F.col("node"),
        }
    )


def build_tree_blocks(
    nodes: DataFrame,
    max_leaves: int,
    shape: TreeShape,
    anchor: Callable[[DataFrame], DataFrame] = stand_alone,
) -> DataFrame:
    """Build a Merkle tree per ``tree`` value from the ``node`` digests, ordered by zero-based ``position``.

    Returns the leaf-level blocks, each with its ``levels``, the ``proof`` of its block root, its tree's top node as
    ``subroot``, and the ``root``.

    Args:
        max_leaves: The number of input nodes in the largest tree.
        anchor: Adds ``proof``, ``subroot`` and ``root`` to the top ``node`` of every tree.
    """
    blocks = materialize(_hash_blocks(nodes, shape), "blocks")
    block_roots = blocks.selectExpr(
        "tree", "block AS position", "string(element_at(levels, -1)) AS node"
    )
    if max_leaves <= shape.block_size:
        root_proofs = anchor(block_roots)
    else:
        root_proofs = build_node_proofs(
            build_tree_blocks(
                block_roots, math.ceil(max_leaves / shape.block_size), shape, anchor
            ),
            shape,
        )
    block_proofs = root_proofs.select(
        "tree", F.col("position").alias("block"), "proof", "subroot", "root"
    )
    return skew_join(blocks, block_proofs.hint("merge"), ["tree", "block"])
