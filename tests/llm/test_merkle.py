from collections import defaultdict
from hashlib import sha256

import pytest

from tideway.llm import merkle, queries


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """Root of a list of leaves, and the siblings of each from the leaf upwards."""
    proofs, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            run = i // 8 * 8
            proofs[leaf].append(("".join(nodes[run:i]), "".join(nodes[i + 1:run + 8])))
        nodes = [digest("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
        at = [i // 8 for i in at]
    return nodes[0], proofs


def plain_manifest(rows):
    """(tree, order, leaf) to the expected (leaf, subroot, root, proof) of each."""
    trees = defaultdict(list)
    for tree, order, leaf in rows:
        trees[tree].append((order is not None, order or 0, leaf))
    names = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    built = [plain_tree([leaf for *_, leaf in sorted(trees[t])]) for t in names]
    root, top = plain_tree([subroot for subroot, _ in built])
    return sorted((leaf, subroot, root, proof + top[i]) for i, (name, (subroot, proofs)) in enumerate(zip(names, built))
                  for (*_, leaf), proof in zip(sorted(trees[name]), proofs))


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 8, None: 9}, {"é": 3, "z": 65, "": 1}, {None: 4096, "b": 4100, "c": 2},
                                   {f"t{i}": i % 3 + 1 for i in range(70)}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = [(tree, None if i == 1 else i * 7 % 5000, digest(f"{tree}{i % 4000}")) for tree, n in sizes.items() for i in range(n)]
    frame = spark.createDataFrame(rows, "tree string, at long, leaf string").withColumnRenamed("at", "size").repartition(5)
    out = merkle.prove_rows(frame, "tree", "size", "leaf")
    assert out.where(merkle.fold_proof(out["row.leaf"], out["proof"]) != out["root"]).count() == 0
    assert sorted((r.row.leaf, r.subroot, r.root, [tuple(p) for p in r.proof]) for r in out.collect()) == plain_manifest(rows)


def test_empty_table_has_no_proofs(spark):
    assert merkle.prove_rows(spark.createDataFrame([], "tree string, at long, leaf string"), "tree", "at", "leaf").collect() == []


def test_manifest_tells_changed_documents(spark, tmp_path):
    rows = [(1, "Some Text", "en", "web", 9), (2, None, None, None, None), (3, "", "en", "é", 0), (4, "UPPER " * 9000, "en", "web", 54000),
            (5, "same", "de", "web", 4), (5, "same", "de", "web", 4), (None, "No id", "de", "web", 5), (12, "Other Text", "fr", "web", 10)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.document_manifest(spark, str(tmp_path)).collect()

    def leaf(row, text):
        doc_id, _, lang, source, n_chars = row
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))

    assert sorted(r.leaf for r in got) == sorted(leaf(row, row[1]) for row in rows)
    from zlib import crc32
    for r in got:
        text = next(row[1] for row in rows if row[0] == r.doc_id)
        changed = r.doc_id is not None and crc32(str(r.doc_id).encode()) % 3 == 0 and text is not None and text != text.lower()
        assert r.verified == (not changed)
    assert {r.verified for r in got} == {True, False}
