import hashlib
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from courtcast.llm.manifest import MerkleFrontier, Manifest, TreeShape
from courtcast.llm.queries import read_table, verify_against_manifest
from tests.llm.corpus import EDGE_CASE_TEXTS, add_conflicting_columns
from tests.support import assert_same_rows, make_df

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "source": "string",
    "lang": "string",
    "n_chars": "bigint",
    "text": "string",
}


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def build_merkle_tree(nodes, fan_out):
    """Build a Merkle tree bottom-up and return the root and each leaf's witness (inclusion proof)."""
    witnesses = [[] for _ in nodes]
    leaves_per_node = 1
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for leaf_index, witness in enumerate(witnesses):
            group_index, offset = divmod(leaf_index // leaves_per_node, fan_out)
            witness.append(
                (
                    "".join(groups[group_index][:offset]),
                    "".join(groups[group_index][offset + 1 :]),
                )
            )
        nodes, leaves_per_node = [
            digest(*group) for group in groups
        ], leaves_per_node * fan_out
    return nodes[0], witnesses


def reference_manifest(rows, fan_out=8):
    """Return the expected ID, leaf hash, subtree root, root and witness for each row."""
    subtrees = []
    for lang in sorted(
        {row[2] for row in rows}, key=lambda v: (v is not None, (v or "").encode())
    ):
        leaves = ((row[0], hash_leaf(row)) for row in rows if row[2] == lang)
        leaves = sorted(
            leaves, key=lambda pair: (pair[0] is not None, pair[0] or 0, pair[1])
        )
        subtrees.append(
            (leaves, *build_merkle_tree([leaf for _, leaf in leaves], fan_out))
        )
    root, subroot_witnesses = build_merkle_tree(
        [subroot for _, subroot, _ in subtrees], fan_out
    )
    return [
        (*pair, subroot, root, witness + subroot_witness)
        for (leaves, subroot, witnesses), subroot_witness in zip(
            subtrees, subroot_witnesses, strict=True
        )
        for pair, witness in zip(leaves, witnesses, strict=True)
    ]


def collect_witnesses(manifest):
    return [
        (*row[:4], list(map(tuple, row.witness)))
        for row in manifest.witnesses().collect()
    ]


def make_corpus_rows(counts_by_lang):
    langs = [lang for lang, count in counts_by_lang.items() for _ in range(count)]
    random.Random(0).shuffle(langs)
    return [
        (index - 5, "web", lang, 3, f"t{index}") for index, lang in enumerate(langs)
    ]


def test_witnesses_match_reference_across_blocks_and_tiers(spark):
    rows = make_corpus_rows(
        {"en": 82, "de": 81, "fr": 10, "es": 9, "": 4, None: 3, "Ä": 2, "z": 1}
    )
    rows += [(7, None, lang, None, "x") for lang in ("￿", "😀", "E")]
    rows += [(1000, "", "odd", -1, text) for text in EDGE_CASE_TEXTS]
    rows += [rows[-1], (None, None, "odd", None, None)]
    docs = add_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows)).repartition(5)
    assert_same_rows(
        collect_witnesses(Manifest.of(docs, shape=TreeShape(3, 2))),
        reference_manifest(rows, 3),
    )


def test_append_matches_full_rebuild(spark):
    rows = [
        (-9, "web", "old", 1, "a"),
        *make_corpus_rows({"en": 60, "de": 12}),
        (99, "web", None, 1, "b"),
    ]
    manifest = Manifest.of(
        make_df(spark, DOCUMENT_SCHEMA, rows[:40]), shape=TreeShape(3, 2)
    )
    assert manifest.root() == reference_manifest(rows[:40], 3)[0][3]
    assert_same_rows(
        collect_witnesses(manifest.append(make_df(spark, DOCUMENT_SCHEMA, rows[40:]))),
        reference_manifest(rows, 3),
    )
    with pytest.raises(ValueError, match="greater ids"):
        manifest.append(make_df(spark, DOCUMENT_SCHEMA, rows[39:]))


def test_loaded_manifest_supports_append_and_proofs_for_selected_documents(
    spark, tmp_path
):
    rows = make_corpus_rows({"en": 50, None: 12})
    selected_ids = [-5, 3, 3, 56, 999, None]
    with pytest.raises(FileNotFoundError):
        Manifest.load(spark, str(tmp_path))
    Manifest.of(make_df(spark, DOCUMENT_SCHEMA, rows[:40]), shape=TreeShape(3, 2)).save(
        str(tmp_path)
    )
    updated = Manifest.load(spark, str(tmp_path)).append(
        make_df(spark, DOCUMENT_SCHEMA, rows[40:])
    )
    proofs = updated.witnesses_of(
        make_df(spark, {"doc_id": "bigint"}, zip(selected_ids))
    ).collect()
    expected = [row for row in reference_manifest(rows, 3) if row[0] in selected_ids]
    assert_same_rows(
        [(*row[:4], list(map(tuple, row.witness))) for row in proofs], expected
    )


def test_append_does_not_read_or_rewrite_saved_leaves(spark, tmp_path):
    rows = [(-9, "web", None, 1, "a"), *make_corpus_rows({"en": 30})]
    path = str(tmp_path / "manifest")
    Manifest.of(make_df(spark, DOCUMENT_SCHEMA, rows[:10]), shape=TreeShape(3, 2)).save(
        path
    )
    loaded = Manifest.load(spark, path)
    without_saved_leaves = replace(loaded, folders=(f"{path}/absent",)).append(
        make_df(spark, DOCUMENT_SCHEMA, rows[10:11])
    )
    replace(
        without_saved_leaves.append(make_df(spark, DOCUMENT_SCHEMA, rows[11:])),
        folders=loaded.folders,
    ).save(path)
    assert [spark.read.parquet(f"{path}/v00000{n}/leaves").count() for n in (1, 2)] == [
        10,
        21,
    ]

    Manifest.load(spark, path).save(str(tmp_path / "copy"))
    copy = Manifest.load(spark, str(tmp_path / "copy"))
    assert copy.folders == (f"{tmp_path}/copy/v000001",)
    assert_same_rows(collect_witnesses(copy), reference_manifest(rows, 3))


def test_differences_reports_missing_modified_and_added_rows(spark):
    rows = [*make_corpus_rows({"en": 6}), *[(None, None, None, None, None)] * 2]
    # Simulate data corruption.
    corrupted_rows = [
        (*rows[1][:4], "forged"),
        *rows[2:-1],
        rows[3],
        (70, "web", "en", 1, "x"),
    ]
    corrupted_df = add_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, corrupted_rows)
    )
    differences = (
        Manifest.of(make_df(spark, DOCUMENT_SCHEMA, rows))
        .differences(corrupted_df)
        .collect()
    )
    assert_same_rows(
        differences, [(-5, 1, 0), (-4, 1, 1), (-2, 0, 1), (70, 0, 1), (None, 1, 0)]
    )


def test_frontier_extends_witness_as_sibling_subtrees_complete():
    frontier = MerkleFrontier(2, 2)
    witness = frontier.append("a")
    assert (
        witness == [] and frontier.append("b") == [("a", "")] and witness == [("", "b")]
    )
    frontier.append("c")
    assert len(witness) == 1 and frontier.close() == digest(digest("ab"), digest("c"))
    assert witness == [("", "b"), ("", digest("c"))]


def test_only_unmodified_copies_pass_verification(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").select(*DOCUMENT_SCHEMA)
    # Simulate tampering.
    copy_text = F.when(F.col("doc_id") % 4 == 0, "forged").otherwise(F.col("text"))
    rows_by_id = {row.doc_id: row for row in docs.collect()}
    expected = []
    for doc_id, leaf, subroot, root, witness in reference_manifest(rows_by_id.values()):
        computed_hash = (
            leaf if doc_id % 4 else hash_leaf([*rows_by_id[doc_id][:4], "forged"])
        )
        for left_siblings, right_siblings in witness:
            computed_hash = digest(left_siblings, computed_hash, right_siblings)
        proof_digest = digest(*map("".join, witness))
        expected.append(
            (doc_id, leaf, subroot, root, proof_digest, computed_hash, doc_id % 4 > 0)
        )
    assert_same_rows(
        verify_against_manifest(docs.withColumn("copy_text", copy_text)).collect(),
        expected,
    )


def test_single_leaf_is_root_and_empty_table_has_no_root(spark):
    row = (1, "web", "en", 1, "a")
    assert collect_witnesses(Manifest.of(make_df(spark, DOCUMENT_SCHEMA, [row]))) == [
        (1, *[hash_leaf(row)] * 3, [])
    ]
    empty = Manifest.of(make_df(spark, DOCUMENT_SCHEMA, []))
    assert empty.root() is None and collect_witnesses(empty) == []
