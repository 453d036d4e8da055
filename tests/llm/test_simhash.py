import random

import pytest
from xxhash import xxh64_intdigest

from marketlens.llm import simhash
from tests.llm.tables import write


def slow_fingerprint(text, k=3):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(
        {c: " " for c in range(9, 14)}).split(" ") if w]
    grams = [" ".join(words[i:i + k]) for i in range(len(words) - k + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(prints, ids, bits=2):
    roots = {i: i for i in range(len(prints))}
    changed = True
    while changed:
        changed = False
        for a in roots:
            for b in roots:
                if (prints[a] ^ prints[b]).bit_count() <= bits and roots[a] != roots[b]:
                    roots[a] = roots[b] = min(roots[a], roots[b])
                    changed = True
    return [min(ids[b] for b in roots if roots[b] == roots[a]) for a in roots]


def test_groups_equal_all_pairs(spark, tmp_path):
    rng = random.Random(2)
    texts = [None, "", " \t\n", "One", "one", "Two Words", "É é x", "wide " * 40_000]
    for _ in range(12):
        words = [f"w{rng.randrange(50)}" for _ in range(120)]
        for copies in range(rng.randint(1, 5)):
            texts.append(" ".join(words))
            words[rng.randrange(120)] = f"changed{copies}"
    rng.shuffle(texts)
    rows = [(3 * i, t) for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in simhash.simhash_groups(spark, write(spark, tmp_path, documents=rows)).collect()}
    prints = [slow_fingerprint(t) for t in texts]
    assert [found[i].fingerprint for i, _ in rows] == [f"{p:016x}" for p in prints]
    assert [found[i].component_id for i, _ in rows] == slow_components(prints, [i for i, _ in rows])
    assert simhash.simhash_groups(spark, write(spark, tmp_path / "empty", documents=[])).count() == 0


@pytest.mark.parametrize("crowded", [4096, 50])
def test_links_connect_chains_and_crowded_lists(spark, crowded):
    """A chain of single-bit steps, and a thousand fingerprints that differ only in their last two bytes."""
    base = 0x0123456789ABCDEF
    chain = [base ^ ((1 << k) - 1) << 16 for k in range(40)]
    crowd = [0x7700000000000000 + k for k in range(0, 3000, 3)]
    prints = spark.createDataFrame([(v,) for v in chain + crowd], "print long")
    links = simhash.linked(prints, 2, crowded)
    roots = {r.node: r.root for r in simhash.connected_components(links).collect()}
    assert {roots[v] for v in chain} == {min(chain)}
    expected = slow_components(crowd[:300], crowd[:300])
    assert len({roots[v] for v in crowd[:300]}) == len(set(expected))


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3, 4])
def test_no_link_is_lost(spark, max_bits):
    """Random fingerprints and copies with bits changed anywhere, in short and in cut lists."""
    rng = random.Random(max_bits)
    values = {rng.getrandbits(63) for _ in range(40)}
    values |= {v ^ 1 << rng.randrange(63) ^ 1 << rng.randrange(63) ^ 1 << rng.randrange(63) for v in values} | {
        v ^ 1 << rng.randrange(63) for v in values}
    values = sorted(values)
    prints = spark.createDataFrame([(v,) for v in values], "print long")
    for crowded in (4096, 1):
        roots = {r.node: r.root for r in simhash.connected_components(simhash.linked(prints, max_bits, crowded)).collect()}
        assert [roots.get(v, v) for v in values] == slow_components(values, values, max_bits)


def test_one_document_of_each_group_stays(spark):
    text = "a b c d e f g h"
    rows = [(5, text, "x"), (2, text, "y"), (2, text, "y"), (9, "other words here now", "z"), (None, "no id", "n"), (None, "no id", "n")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = simhash.keep_first(documents)
    assert kept.columns == documents.columns
    assert sorted(map(str, kept.select("doc_id").toPandas()["doc_id"].astype("Int64"))) == ["2", "9", "<NA>"]
    assert simhash.keep_first(documents.limit(0)).count() == 0


def test_texts_that_share_an_id_are_told_apart(spark):
    tide = " ".join(f"tide{k}" for k in range(60))
    ship = " ".join(f"ship{k}" for k in range(60))
    town = " ".join(f"town{k}" for k in range(60))
    rows = [(1, tide), (2, tide.upper()), (2, ship), (None, town), (None, town.upper()), (None, ship.upper())]
    kept = simhash.keep_first(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept) == [(0, town), (1, tide), (2, ship)]
