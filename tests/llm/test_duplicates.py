"""Components, SimHash groups and near embeddings against brute force on small tables."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from gaffer.llm import embeddings, simhash
from gaffer.operators.components import connected_components

DOCS = "doc_id long, text string, score string"


def smallest_reachable(nodes, linked):
    """Plain search over every pair."""
    roots = {}
    for start in sorted(nodes):
        if start in roots:
            continue
        found, todo = {start}, [start]
        while todo:
            one = todo.pop()
            new = {n for n in nodes if n not in found and linked(one, n)}
            found |= new
            todo.extend(new)
        roots |= dict.fromkeys(found, start)
    return roots


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(3)
    pairs = [(k, k + 1) for k in range(100, 160)] + [(500, k) for k in range(501, 620)] + [(7, 7), (9, 8), (8, 9)]
    pairs += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(130)]
    rng.shuffle(pairs)
    edges = {frozenset(p) for p in pairs}
    nodes = {n for a, b in pairs if a != b for n in (a, b)}
    want = smallest_reachable(nodes, lambda a, b: frozenset((a, b)) in edges)
    got = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {r.node: r.root for r in got if r.node != r.root} == {n: r for n, r in want.items() if n != r}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text: str) -> int:
    """The definition, bit by bit."""
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for white in "\t\n\v\f\r":
        lower = lower.replace(white, " ")
    words = [w for w in lower.split(" ") if w]
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_the_definition():
    texts = ["", " \n", "One", "one TWO", "a b c", "É é Été\x0bx\x1fy z", "w " * 500, "x y z q r s t"]
    for text in texts:
        assert simhash.fingerprint(text.encode(), 3) == plain_fingerprint(text)


@pytest.mark.parametrize("max_bits,bucket_rows", [(2, 128), (2, 2), (1, 128), (1, 2), (0, 128)])
def test_fingerprint_links_join_the_same_groups_as_all_pairs(spark, max_bits, bucket_rows):
    rng = random.Random(5)
    values = {0, 1, 3, 7, 15}
    for _ in range(12):
        one = rng.getrandbits(64)
        values |= {one}
        for _ in range(12):
            for _ in range(rng.randrange(1, 4)):
                one ^= 1 << rng.randrange(64)
            values.add(one)
    signed = {v - (1 << 64) if v >> 63 else v for v in values}

    def differing(a, b):
        return ((a ^ b) & (1 << 64) - 1).bit_count()

    want = smallest_reachable(signed, lambda a, b: differing(a, b) <= max_bits)
    fps = spark.createDataFrame([(v,) for v in signed], "fp long")
    links = [(r.a, r.b) for r in simhash.fingerprint_links(fps, max_bits, bucket_rows).collect()]
    assert all(differing(a, b) <= max_bits for a, b in links)
    joined = {frozenset(p) for p in links}
    assert smallest_reachable(signed, lambda a, b: frozenset((a, b)) in joined) == want


def test_near_copies_of_odd_documents(spark):
    long = " ".join(f"word{k}" for k in range(3000))
    rows = [(5, long, "a"), (2, long, "b"), (9, None, "c"), (4, "", "d"), (7, "all alone here", "e"), (7, "all alone here", "e")]
    docs = spark.createDataFrame(rows, DOCS)
    found = {(r.doc_id, r.component_id) for r in simhash.simhash_groups(docs).collect()}
    assert found == {(5, 2), (2, 2), (9, 4), (4, 4), (7, 7)}
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.score) for r in kept.collect()) == [(2, "b"), (4, "d"), (7, "e")]
    assert simhash.drop_near_copies(docs.limit(0)).count() == 0


def test_one_row_of_every_group_stays_whatever_its_id(spark):
    rows = [(None, "no id and all alone", "a"), (None, "a copy without id", "b"), (None, "a copy without id", "b")]
    rows += [(3, "one text under this id", "c"), (3, "and quite another one", "d"), (None, "one text under this id", "e")]
    kept = simhash.drop_near_copies(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(r.score for r in kept) == ["a", "b", "c", "d"]


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(60, 24))
    vectors = [c + rng.normal(scale=0.12, size=24) for c in centres for _ in range(rng.integers(1, 9))]
    vectors += [vectors[0]] * 3 + [2.5 * vectors[4]]
    unit = np.array([v / np.linalg.norm(v) for v in np.array(vectors, np.float32).astype(float)])
    near = unit @ unit.T >= 0.95
    rows = [(k, [float(x) for x in np.float32(v)], 1) for k, v in enumerate(vectors)]
    size = len(rows)
    nan, infinite = float("nan"), float("inf")
    odd = [None, [], [0.0] * 24, [nan] * 24, [infinite] + [0.0] * 23, [None] + [1.0] * 23, [1.0, 2.0]]
    rows += [(size + k, v, None) for k, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n_links int")
    found = {r.vec_id: r for r in embeddings.near_vectors(table).collect()}
    assert len(found) == len(rows)
    links = sum(found[k].n_links for k in range(size))
    assert 0.97 * (near.sum() - size) <= links <= near.sum() - size
    assert all(found[k].n_links <= near[k].sum() - 1 for k in range(size))
    want = smallest_reachable(set(range(size)), lambda a, b: near[a, b])
    assert np.mean([found[k].component_id == want[k] for k in range(size)]) > 0.97
    assert all(found[k].n_links == 0 and found[k].kept for k in range(size, len(rows)))
    assert embeddings.near_vectors(table.limit(0)).count() == 0


def test_full_buckets_are_compared_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 8)
    rng = np.random.default_rng(2)
    rows = [(k, [float(x) for x in 1 + rng.normal(scale=0.01, size=16)]) for k in range(90)]
    found = embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(89, 0)}
