"""The corpus manifest against trees built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest

from vitrine.llm.manifest import RUN, ranked, verify_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, found string, rank int, tree string"


def _digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(*fields) -> str:
    return _digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in fields))


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each node what stands left and right of its way up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at, strict=True):
            start = i - i % RUN
            path.append(("".join(nodes[start:i]), "".join(nodes[i + 1 : start + RUN])))
        nodes = [_digest(*nodes[i : i + RUN]) for i in range(0, len(nodes), RUN)]
        at = [i // RUN for i in at]
    return nodes[0], paths


def _expected(rows: list[tuple]) -> dict:
    by_source = {}
    for doc_id, source, lang, n_chars, text, found, *_ in rows:
        by_source.setdefault(source, {})[doc_id] = [_leaf(doc_id, source, lang, n_chars, x) for x in (text, found)]
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [_tree([by_source[s][i][0] for i in sorted(by_source[s])]) for s in order]
    root, upper = _tree([t[0] for t in trees])
    out = {}
    for source, (subroot, paths), above in zip(order, trees, upper, strict=True):
        for doc_id, path in zip(sorted(by_source[source]), paths, strict=True):
            leaf, node = by_source[source][doc_id]
            for left, right in path + above:
                node = _digest(left, node, right)
            proof = _digest(*(a + b for a, b in path + above))
            out[doc_id] = (leaf, subroot, root, proof, node, node == root)
    return out


def _rows() -> list[tuple]:
    """Made-up documents: one large source, many small ones, ids of any sign and size, nulls."""
    ids = [*range(-5, 4500), *range(1 << 40, (1 << 40) + 300, 7), -(1 << 62), (1 << 63) - 1]
    rows = [(i, "large", "en", 3, f"text {i}", f"text {i}", 1, "x") for i in ids]
    rows += [(10_000 + i, f"s{i % 40}é", None, None, None if i % 9 == 0 else "A", None if i % 7 == 0 else "A", 0, None) for i in range(130)]
    rows += [(20_000, None, "de", 0, "", "", 1, ""), (20_001, "", "de", 0, "", "tampered", 1, "")]
    return rows


def test_proofs_match_plain_trees(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {r.doc_id: tuple(r)[1:] for r in verify_documents(docs, "found").collect()}
    assert got == _expected(rows)


def test_siblings_are_the_proof(spark):
    docs = spark.createDataFrame(_rows()[:40], SCHEMA)
    assert all(_digest(r.siblings) == r.proof_sha256 and r.verified for r in verify_documents(docs, siblings=True).collect())


def test_repeated_and_missing_ids(spark):
    one, other = (1, "a", "en", 1, "x", "x", 0, ""), (1, "a", "en", 1, "y", "y", 0, "")
    rows = [one, one, other, (2, "a", "en", 1, "z", "z", 0, ""), (None, "a", "en", 1, "x", "x", 0, "")]
    got = verify_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    first = min(_leaf(*x[:5]) for x in (one, other))
    assert len(got) == 5
    assert {(r.doc_id, r.verified) for r in got if r.doc_id != 1} == {(2, True), (None, False)}
    assert all(r.verified == (r.leaf == first) for r in got if r.doc_id == 1)


def test_empty_table(spark):
    assert verify_documents(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("items", [[-(1 << 63), -1, 0, 63, 64, 1 << 24, 1 << 45, (1 << 63) - 1], []])
def test_ranks(spark, items):
    rows = spark.createDataFrame([("t", i) for i in items] + [("t", None), ("u", 5)], "tree string, item long")
    got = {r["item"]: (r["rank"], r["size"]) for r in ranked(rows).where("tree = 't'").collect()}
    assert got == {i: (n, len(items)) for n, i in enumerate(sorted(items))}
