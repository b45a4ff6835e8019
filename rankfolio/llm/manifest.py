"""Dataset manifests: a Merkle root that commits to every row, with a compact inclusion proof per row.

Each row is hashed to a leaf. The leaves of a shard, such as a language, are sorted by ``doc_id`` and form a Merkle tree
whose root is the shard's subroot. The subroots, ordered by shard, form the top-level tree. Anyone with its root can
verify a row, a shard or a full copy of the dataset, and identify which rows changed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfolio.llm.merkle import (
    TreeShape,
    digest,
    compute_root_from_proof,
    build_tree_blocks,
    build_node_proofs,
    with_proofs,
)
from rankfolio.operators.ordering import with_group_rank
from rankfolio.operators.reshape import union_with_label
from rankfolio.operators.skew import skew_join
from rankfolio.sources import filesystem
from rankfolio.sources.scratch import materialize

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(fields: Sequence[str]) -> Column:
    """Hash the given columns, encoding each as ``<byte length>:<value>``, or as ``-`` if it is null."""
    values = [F.col(field).cast("string") for field in fields]
    encoded_values = [
        F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
        for value in values
    ]
    return digest(F.concat(*encoded_values)).alias("leaf")


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle manifest, as returned by ``build_manifest``.

    Attributes:
        entries: The ``doc_id`` and ``leaf`` of each row, with its shard as ``tree`` and its ``position`` in the shard.
        blocks: The Merkle tree blocks, which take about 80 bytes per dataset row.
    """

    entries: DataFrame
    blocks: DataFrame
    fields: Sequence[str]
    shape: TreeShape

    def root(self) -> str | None:
        """Return the root digest to publish, or None for an empty dataset."""
        block = self.blocks.select("root").first()
        return block and block.root

    def proofs(self, doc_ids: DataFrame | None = None) -> DataFrame:
        """Return the entries with their ``proof``, ``subroot`` and ``root``, optionally filtered to ``doc_ids``."""
        if doc_ids is None:
            return with_proofs(self.entries, self.blocks, self.shape)
        requested_entries = skew_join(
            self.entries, doc_ids.select("doc_id").distinct(), ["doc_id"], "left_semi"
        )
        return with_proofs(requested_entries, self.blocks, self.shape)

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify a copy of the dataset, returning the ``proofs`` with ``folded_root`` and ``verified`` added.

        ``folded_root`` is recomputed from an entry's proof and the row in ``docs`` with its id, or is null if there is
        none. Ids are matched null-safely. For duplicate ids, an unchanged row is preferred, then the smallest leaf.
        Duplicate row counts are not checked; compare with the root of the copy's own manifest for that.
        """
        actual_leaves = materialize(
            docs.select("doc_id", leaf_digest(self.fields)).distinct(), "received"
        )
        exact_leaves = actual_leaves.withColumn("unchanged", F.col("leaf"))
        fallback_leaves = actual_leaves.groupBy("doc_id").agg(
            F.min("leaf").alias("changed")
        )
        joined_entries = skew_join(
            self.entries, exact_leaves.hint("merge"), ["doc_id", "leaf"], "left"
        )
        entries_to_verify = skew_join(
            joined_entries, fallback_leaves.hint("merge"), ["doc_id"], "left"
        ).select(
            *self.entries.columns, F.coalesce("unchanged", "changed").alias("claimed")
        )
        with_computed_root = with_proofs(
            entries_to_verify, self.blocks, self.shape
        ).withColumn("folded_root", compute_root_from_proof("claimed", "proof"))
        return with_computed_root.withColumn(
            "verified", F.col("folded_root").eqNullSafe(F.col("root"))
        ).drop("claimed")

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``leaf`` of each added or modified row in a copy of the dataset."""
        actual_leaves = docs.select("doc_id", leaf_digest(self.fields))
        return skew_join(
            actual_leaves,
            self.entries.select("leaf").distinct().hint("merge"),
            ["leaf"],
            "left_anti",
        )

    def changes_since(self, previous: "Manifest") -> DataFrame:
        """Return each ``doc_id`` whose rows differ between two releases, with ``n_added`` and ``n_removed`` counts.

        A modified row counts as one of each, duplicates count individually, and null ids form one group. No text is
        read, and only leaves in blocks with different roots are compared. Equal manifests, even empty, return no rows.
        """
        if (tuple(self.fields), self.shape) != (tuple(previous.fields), previous.shape):
            raise ValueError(
                "only manifests with the same fields and tree shape can be compared"
            )
        labeled_entries = union_with_label(
            {1: self._entries_unlike(previous), -1: previous._entries_unlike(self)},
            "side",
        )
        leaf_deltas = (
            labeled_entries.groupBy("doc_id", "leaf")
            .agg(F.sum("side").alias("gain"))
            .filter("gain != 0")
        )
        totals = F.expr("sum(greatest(gain, 0)) AS n_added"), F.expr(
            "sum(greatest(-gain, 0)) AS n_removed"
        )
        return leaf_deltas.groupBy("doc_id").agg(*totals)

    def _entries_unlike(self, other: "Manifest") -> DataFrame:
        """Return the entries in blocks that are missing from ``other`` or have a different root there."""
        block_roots, other_block_roots = (
            manifest.blocks.selectExpr("tree", "block", "element_at(levels, -1) top")
            for manifest in (self, other)
        )
        changed_blocks = skew_join(
            block_roots,
            other_block_roots.hint("merge"),
            block_roots.columns,
            "left_anti",
        )
        block_entries = self.entries.select(
            "doc_id", "leaf", "tree", self.shape.block()
        )
        return skew_join(
            block_entries, changed_blocks.hint("merge"), ["tree", "block"], "left_semi"
        )

    def save(self, path: str) -> None:
        """Write the manifest to a new directory. The header is written last, so a partial write cannot be loaded."""
        self.entries.write.parquet(filesystem.join(path, "entries"))
        self.blocks.write.parquet(filesystem.join(path, "blocks"))
        settings = {
            "fields": list(self.fields),
            "arity": self.shape.arity,
            "block_levels": self.shape.block_levels,
        }
        header = [F.lit(value).alias(name) for name, value in settings.items()]
        self.blocks.sparkSession.range(0, 1, 1, 1).select(*header).write.parquet(
            filesystem.join(path, "header")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load a manifest written by ``save``."""
        header = spark.read.parquet(filesystem.join(path, "header")).first()
        entries, blocks = (
            spark.read.parquet(filesystem.join(path, name))
            for name in ("entries", "blocks")
        )
        return cls(
            entries, blocks, header.fields, TreeShape(header.arity, header.block_levels)
        )


def _with_global_rank(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``rank_pos``, each row's global position, using a distributed sort."""
    return with_group_rank(df.withColumn("table", F.lit(0)), ["table"], order_by).drop(
        "table", "group_size"
    )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    shard_col: str = "lang",
    shape: TreeShape = TreeShape(),
) -> Manifest:
    """Build a manifest over the ``fields`` of every row. Texts are read once, in full, and only digests are shuffled.

    Null and the empty string hash differently. Shards are sorted by their UTF-8 bytes, nulls first. Within a shard,
    rows are sorted by id (nulls first) and then by leaf, and each duplicate row gets its own leaf. A single-row shard
    has that leaf as its subroot, and with only one shard the subroot is the root. Other columns are ignored, and
    empty input produces a manifest with no entries.
    """
    # A unique tiebreaker lets the sort split a heavily duplicated row across partitions.
    tiebreaker = F.monotonically_increasing_id().alias("serial")
    leaves = materialize(
        docs.select(
            "doc_id", F.col(shard_col).alias("tree"), leaf_digest(fields), tiebreaker
        ),
        "leaves",
    )
    ranked_leaves = _with_global_rank(leaves, ["tree", "doc_id", "leaf", "serial"])
    shard_ranges = ranked_leaves.groupBy("tree").agg(
        F.min("rank_pos").alias("first"), F.count("*").alias("size")
    )
    shards = materialize(shard_ranges, "shards")
    n_shards, max_shard_size = shards.agg(
        F.count("*"), F.zeroifnull(F.max("size"))
    ).first()
    indexed_leaves = skew_join(ranked_leaves, shards, ["tree"]).selectExpr(
        "doc_id", "tree", "rank_pos - first AS position", "leaf"
    )
    entries = materialize(indexed_leaves, "entries")

    def build_subroot_proofs(subroots: DataFrame) -> DataFrame:
        ranked_subroots = _with_global_rank(subroots, ["tree"]).withColumnRenamed(
            "node", "subroot"
        )
        nodes = ranked_subroots.selectExpr(
            "0 AS tree", "rank_pos AS position", "subroot AS node"
        )
        proofs = build_node_proofs(build_tree_blocks(nodes, n_shards, shape), shape)
        return ranked_subroots.join(
            proofs.selectExpr("position AS rank_pos", "proof", "root").hint("merge"),
            "rank_pos",
        )

    blocks = build_tree_blocks(
        entries.withColumnRenamed("leaf", "node"),
        max_shard_size,
        shape,
        build_subroot_proofs,
    )
    return Manifest(entries, materialize(blocks, "manifest"), tuple(fields), shape)
