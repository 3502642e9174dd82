"""SimHash groups against a comparison of all pairs."""

import random

import pytest
import xxhash

from pricebars.llm import near_copies
from pricebars.llm.components import _star, components


def plain_fingerprint(text, k=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    runs = [b" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest id reachable for each id, over all pairs of fingerprints."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for n, i in enumerate(ids):
        for j in ids[n + 1 :]:
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(3)
    words = [f"w{i}" for i in range(80)]
    out = {0: None, 1: "", 2: " \n", 3: "One", 4: "one", 5: "É É", 6: "é é", 7: "a b", 8: "long " * 70_000}
    for i in range(10, 200, 10):
        text = chance.choices(words, k=300)
        for j in range(6):
            out[i + j] = " ".join(text)
            text = [*text]
            text[chance.randrange(300)] = "changed"
    return out


def test_groups_equal_all_pairs(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, component_id string")
    got = {r.doc_id: r for r in near_copies.near_copy_groups(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in got.items()} == plain_groups(prints)


@pytest.mark.parametrize("crowded", [1, 4, 1000])
def test_links_do_not_depend_on_how_crowded_points_are_linked(spark, crowded):
    chance = random.Random(5)
    prints = set()
    for _ in range(12):
        at = chance.getrandbits(64)
        for _ in range(25):
            prints.add(at)
            at ^= 1 << chance.randrange(64)
            at ^= (1 << chance.randrange(64)) * chance.randrange(2)
    signed = {p - (1 << 64) * (p >> 63): p for p in prints}
    found = near_copies.links(spark.createDataFrame([(p,) for p in signed], "bits long"), crowded)
    assert all((signed[r.node] ^ signed[r.other]).bit_count() <= 2 for r in found.collect())
    got = {r.node: r.component for r in components(found).collect()}
    want = plain_groups(signed)
    assert {p: got.get(p, p) for p in signed} == want


def test_repeated_and_null_ids(spark):
    docs = spark.createDataFrame([(5, "a b c d"), (5, "a b c d"), (None, "a b c d"), (9, "q r s t u")], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.component_id) for r in near_copies.near_copy_groups(docs).collect())
    assert got == [("5", 5), ("5", 5), ("9", 9), ("None", 5)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_copies.near_copy_groups(docs).collect() == []


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(1, 200).selectExpr("id as node", "id - 1 as other")
    assert {(r.node, r.component) for r in components(chain).collect()} == {(i, 0) for i in range(200)}


def test_fingerprints_are_not_gathered_in_one_place(spark):
    assert "Broadcast" not in near_copies.links(spark.range(3).selectExpr("id as bits"))._jdf.queryExecution().toString()


def test_edges_are_not_gathered_in_one_place(spark):
    # Half a round, as components() stores its rounds.
    edges = spark.createDataFrame([(1, 2), (2, 1)], "node long, other long")
    assert "Broadcast" not in _star(edges, larger=True)._jdf.queryExecution().toString()
