"""Test manifests against an in-memory reference Merkle tree."""

from collections import Counter
from hashlib import sha256

import pytest
from pyspark.errors import AnalysisException

from tallyworks.llm.manifest import build_manifest, open_manifest
from tallyworks.llm.merkle_blocks import TreeShape
from tests.llm.support import make_edge_case_rows, table
from tests.support import final_plan, settings

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"
CONFLICTING_COLUMNS = (
    "leaf tree position block levels proof root subroot serial n_nodes digest count"
)


def hash_parts(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return hash_parts(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(nodes, arity):
    """Return the Merkle root and an inclusion proof for each input node."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for proof, pos in zip(proofs, positions):
            start = pos - pos % arity
            proof.append(
                ("".join(nodes[start:pos]), "".join(nodes[pos + 1 : start + arity]))
            )
        nodes = [
            hash_parts(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
        positions = [pos // arity for pos in positions]
    return nodes[0], proofs


def reference_manifest(rows, arity=16):
    """Yield each row with its leaf hash, subroot, root and inclusion proof."""
    sources = sorted(
        {row[1] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, plain_leaf(row))
    )
    groups = [[row for row in sorted_rows if row[1] == source] for source in sources]
    trees = [
        reference_merkle_tree([*map(plain_leaf, group)], arity) for group in groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], arity
    )
    for group, (subroot, proofs), subroot_proof in zip(groups, trees, subroot_proofs):
        for row, proof in zip(group, proofs):
            yield row, plain_leaf(row), subroot, root, (*proof, *subroot_proof)


def compute_root_from_proof(node, proof):
    for left, right in proof:
        node = hash_parts(left, node, right)
    return node


def assert_proofs(manifest, rows, arity=16):
    actual = (
        manifest.proofs().select("doc_id", "leaf", "subroot", "root", "proof").collect()
    )
    expected = Counter(
        (row[0], *rest) for row, *rest in reference_manifest(rows, arity)
    )
    assert (
        Counter((*row[:4], tuple(map(tuple, row.proof))) for row in actual) == expected
    )


def make_source_rows(sizes):
    return [
        (7 * i - 20, f"s{size}", "en", i, f"text {i}")
        for size in sizes
        for i in range(size)
    ]


def test_proofs_match_reference_for_boundary_sizes_and_edge_case_rows(
    spark, losing_executors
):
    rows = make_source_rows([1, 2, 15, 16, 17, 255, 256, 257, 272, 273, 513])
    sources = [None, "", "Z", "a", "é", "\uffff", "😀"]
    rows += [
        (doc_id, source, None, None, text)
        for source in sources
        for doc_id, text in make_edge_case_rows()
    ]
    rows += [
        (905, "a", "de", -1, "the same id"),
        (1, "a", "1:x", 0, "-"),
        (1, "a", "1:x", 0, None),
    ]
    assert_proofs(
        build_manifest(table(spark, SCHEMA, rows, CONFLICTING_COLUMNS).repartition(5)),
        rows,
    )


@pytest.mark.usefixtures("tiny_tasks")
@pytest.mark.parametrize("shape", [TreeShape(3, 1), TreeShape(2, 3)], ids=str)
def test_proofs_match_reference_across_multiple_block_tiers(spark, shape):
    rows = make_source_rows([*range(1, 11), 28, 65])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_proofs(
            build_manifest(table(spark, SCHEMA, rows), shape=shape), rows, shape.arity
        )


def test_single_leaf_is_the_root(spark):
    row = (1, "only", None, 0, "")
    (actual,) = (
        build_manifest(table(spark, SCHEMA, [row]))
        .verify(table(spark, SCHEMA, [row]))
        .collect()
    )
    assert (actual.subroot, actual.root, actual.proof, actual.verified) == (
        plain_leaf(row),
        plain_leaf(row),
        [],
        True,
    )


def test_saved_manifest_detects_modified_missing_and_added_rows(spark, tmp_path):
    rows = [(i, f"s{i % 3}", "en", 4, f"Text {i}") for i in range(60)] + [
        (None, None, None, None, "no id")
    ]
    manifest_dir = str(tmp_path / "a [manifest]")
    build_manifest(table(spark, SCHEMA, rows), manifest_dir)
    modified = [(0, "s0", "en", 4, "text 0"), (1, "moved", "en", 4, "Text 1")]
    added = [(3, "s0", "en", 4, "a second row"), (99, "s0", None, None, None)]
    tampered_df = table(
        spark, SCHEMA, [*modified, *rows[3:], *rows[3:], *added], CONFLICTING_COLUMNS
    )

    manifest = open_manifest(spark, manifest_dir)
    audit_df = manifest.verify(tampered_df)
    assert not any(
        operator in final_plan(audit_df)
        for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )
    proofs = {row[0]: proof for row, *_, proof in reference_manifest(rows)}
    invalid_roots = {
        row[0]: compute_root_from_proof(plain_leaf(row), proofs[row[0]])
        for row in modified
    } | {2: None}
    assert Counter(
        (row.doc_id, row.folded_root, row.verified) for row in audit_df.collect()
    ) == Counter(
        (doc_id, invalid_roots.get(doc_id, manifest.root), doc_id not in invalid_roots)
        for doc_id in proofs
    )
    assert sorted(row.doc_id for row in manifest.unlisted(tampered_df).collect()) == [
        0,
        1,
        3,
        99,
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        build_manifest(tampered_df, manifest_dir)


def test_empty_manifest_has_no_root(spark):
    manifest = build_manifest(table(spark, SCHEMA, []))
    assert (manifest.root, manifest.n_rows) == (None, 0)
    assert (
        manifest.verify(table(spark, SCHEMA, [(1, "s", None, None, "added")])).collect()
        == []
    )
