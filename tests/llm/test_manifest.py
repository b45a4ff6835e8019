"""Test the manifest against a pure-Python Merkle tree reference implementation."""

import hashlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from rankfolio.llm.manifest import Manifest, build_manifest
from rankfolio.llm.merkle import TreeShape, compute_root_from_proof, proof_siblings
from rankfolio.llm.queries import audit_copy
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    make_documents_df,
    make_document_rows,
)
from tests.support import assert_rows, create_df, collect_rows


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    doc_id, text, lang, source, n_chars = row
    values = doc_id, source, lang, n_chars, text
    return sha256_hex(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def reference_merkle_tree(
    nodes: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root and each leaf's inclusion proof, as (left, right) siblings per level."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for leaf_index, proof in enumerate(proofs):
            group, pos = divmod(leaf_index // span, arity)
            proof.append(
                ("".join(groups[group][:pos]), "".join(groups[group][pos + 1 :]))
            )
        nodes, span = [sha256_hex("".join(group)) for group in groups], span * arity
    return nodes[0], proofs


def reference_manifest(rows: list[tuple], arity: int = 8) -> list[tuple]:
    """Return (row, subroot, root, proof) for each row."""
    shards = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row))
    ):
        shards[row[2] is not None, (row[2] or "").encode()].append(row)
    trees = [
        (shard_rows, *reference_merkle_tree(list(map(leaf_of, shard_rows)), arity))
        for _, shard_rows in sorted(shards.items())
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for _, subroot, _ in trees], arity
    )
    return [
        (row, subroot, root, proof + subroot_proof)
        for (shard_rows, subroot, proofs), subroot_proof in zip(trees, subroot_proofs)
        for row, proof in zip(shard_rows, proofs)
    ]


def reference_audit(rows: list[tuple], transform_row=lambda row: row) -> list[tuple]:
    audit_rows = []
    for row, subroot, root, proof in reference_manifest(rows):
        computed_root = leaf_of(transform_row(row))
        for left, right in proof:
            computed_root = sha256_hex(left + computed_root + right)
        audit_rows.append(
            (
                row[0],
                leaf_of(row),
                subroot,
                root,
                sha256_hex("".join(map("".join, proof))),
                computed_root,
                computed_root == root,
            )
        )
    return audit_rows


def make_sharded_documents(shard_sizes: dict) -> list[tuple]:
    langs = [lang for lang, size in shard_sizes.items() for _ in range(size)]
    return [
        make_document(index * 7919 % 10_007, f"text {index}", lang)
        for index, lang in enumerate(langs)
    ]


@pytest.fixture(scope="module")
def small_manifest(spark):
    return build_manifest(
        make_documents_df(spark, make_document_rows("abcdefghijk")),
        shape=TreeShape(3, 2),
    )


def test_sample_corpus_audit_matches_reference(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    assert_rows(audit_copy(docs, docs), reference_audit(collect_rows(docs)))


def test_edge_case_rows_with_conflicting_column_names_match_reference(odd_docs):
    assert_rows(audit_copy(odd_docs, odd_docs), reference_audit(EDGE_CASE_DOCUMENTS))


@pytest.mark.parametrize("shape", [TreeShape(8, 1), TreeShape(2, 2)], ids=str)
def test_multi_tier_proofs_match_reference_at_block_boundaries(splitting_spark, shape):
    sizes = {
        None: 1,
        "": 2,
        "a": 4,
        "b": 5,
        "c": 8,
        "d": 9,
        "e": 16,
        "f": 17,
        "￮": 64,
        "😀": 65,
    }
    proofs = build_manifest(
        make_documents_df(splitting_spark, make_sharded_documents(sizes)), shape=shape
    ).proofs()
    expected = [
        (row[0], *rest)
        for row, *rest in reference_manifest(make_sharded_documents(sizes), shape.arity)
    ]
    assert_rows(proofs.select("doc_id", "subroot", "root", "proof"), expected)


def test_single_leaf_is_root_and_empty_table_has_no_root(spark):
    single_row_manifest = build_manifest(
        make_documents_df(spark, make_document_rows(["only"]))
    )
    assert_rows(
        single_row_manifest.proofs().select("root", proof_siblings("proof")),
        [(leaf_of(make_document(0, "only")), "")],
    )
    empty_manifest = build_manifest(make_documents_df(spark, []))
    assert (
        empty_manifest.root() is None
        and empty_manifest.verify(
            make_documents_df(spark, make_document_rows(["only"]))
        ).isEmpty()
    )


def test_distinguishes_modified_missing_and_added_rows(spark, small_manifest):
    # Row 1 is modified, row 2 is removed, and row 11 is added.
    modified_docs = make_documents_df(spark, make_document_rows("aXcdefghijkl")).filter(
        "doc_id != 2"
    )
    failed = small_manifest.verify(modified_docs).filter("NOT verified")
    assert_rows(
        failed.select("doc_id", F.isnull("folded_root")), [(1, False), (2, True)]
    )
    assert_rows(small_manifest.unlisted(modified_docs).select("doc_id"), [(1,), (11,)])


def test_reloaded_manifest_returns_proofs_for_selected_rows(
    spark, small_manifest, tmp_path
):
    small_manifest.save(str(tmp_path / "manifest"))
    loaded = Manifest.load(spark, str(tmp_path / "manifest"))
    proofs = loaded.proofs(
        create_df(spark, [(3,), (10,), (10,), (99,)], "doc_id bigint")
    )
    assert_rows(
        proofs.select("doc_id", compute_root_from_proof("leaf", "proof")),
        [(n, small_manifest.root()) for n in (3, 10)],
    )


def test_tree_shape_rejects_arity_of_one():
    with pytest.raises(ValueError, match="arity"):
        TreeShape(arity=1)


def test_changes_between_releases_match_row_level_diff(spark):
    def reference_diff(old_rows: list[tuple], new_rows: list[tuple]) -> list[tuple]:
        added_rows = Counter(new_rows) - Counter(old_rows)
        removed_rows = Counter(old_rows) - Counter(new_rows)
        added, removed = (
            Counter(doc_id for doc_id, *_ in rows.elements())
            for rows in (added_rows, removed_rows)
        )
        return [(doc_id, added[doc_id], removed[doc_id]) for doc_id in added | removed]

    old_rows = [
        *EDGE_CASE_DOCUMENTS,
        *[make_document(doc_id, "kept") for doc_id in range(100, 160)],
    ]
    edited_rows = [
        make_document(150, "edited") if row[0] == 150 else row for row in old_rows
    ]
    churned_rows = [
        *old_rows[3:],
        old_rows[9],
        make_document(None, "new"),
        make_document(999, None),
    ]
    old_manifest, *new_manifests = (
        build_manifest(make_documents_df(spark, rows), shape=TreeShape(2, 4))
        for rows in (old_rows, edited_rows, churned_rows)
    )
    for rows, new_manifest in zip((edited_rows, churned_rows), new_manifests):
        assert_rows(
            new_manifest.changes_since(old_manifest), reference_diff(old_rows, rows)
        )
    assert (
        old_manifest.changes_since(old_manifest).isEmpty()
        and new_manifests[0]._entries_unlike(old_manifest).count() <= 16
    )
    with pytest.raises(ValueError, match="same fields"):
        old_manifest.changes_since(replace(old_manifest, fields=["text"]))
