"""SimHash groups against brute force. All rows are made up."""

import random
import re

import numpy as np
import pytest
import xxhash

from reviewlens.llm import heavy_keys, simhash
from reviewlens.llm.components import connected_components

SCHEMA = "doc_id long, text string, fingerprint string, component_id long"


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(ids, values):
    close = np.bitwise_count(values[:, None] ^ values[None]) <= 3
    component, before = np.array(ids), None
    while before is None or (component != before).any():
        before, component = component, np.array([component[row].min() for row in close])
    return component.tolist()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = [f"{a}{b}" for a in "klmnprst" for b in ("a", "É", "Or", "umb")]
    base = [rng.choice(words) for _ in range(400)]
    out = ["", None, " \t\n", "one", "ONE", "one two", "x " * 200_000]
    for _ in range(40):  # near copies
        copy = list(base)
        copy[rng.randrange(400)] = rng.choice(words)
        out.append("  ".join(copy))
    return out + [" ".join(base)] * 30 + [" ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(60)]


def test_groups_equal_brute_force(spark, texts, monkeypatch):
    rows = [(i * 3 % 137 + 1, text, "other", 7) for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(3)
    values = np.array([fingerprint(t) for _, t, _, _ in rows], np.uint64)
    ids = [r[0] for r in rows]
    expected = sorted(zip(ids, values.view(np.int64).tolist(), components(ids, values), strict=True))
    assert len({c for _, _, c in expected}) < len(ids) - 60
    assert sorted(map(tuple, simhash.simhash_duplicates(documents).collect())) == expected
    # Large groups are cut further, with the same result.
    monkeypatch.setattr(simhash, "GROUP_ROWS", 2)
    monkeypatch.setattr(heavy_keys, "HEAVY_SHARE", 20)
    assert sorted(map(tuple, simhash.simhash_duplicates(documents).collect())) == expected


def test_close_fingerprints_are_all_connected(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_ROWS", 8)
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(50)}
    for value in list(values)[:25]:
        for _ in range(12):
            for _ in range(rng.randint(1, 4)):
                value ^= 1 << rng.randrange(64)
            values.add(value)
    values = np.array(sorted(values), np.uint64)
    signed = values.view(np.int64)
    table = spark.createDataFrame([(v,) for v in signed.tolist()], "fingerprint long")
    found = {r.node: r.component for r in connected_components(simhash.close_fingerprints(table)).collect()}
    assert [found.get(v, v) for v in signed.tolist()] == components(signed, values)


def test_rows_without_id_and_repeated_rows(spark):
    rows = [(None, "a b c"), (5, "a b c"), (5, "a b c"), (5, None), (None, "quite another text")]
    found = simhash.simhash_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 5), (5, 5), (5, 5), (5, 5)]
    assert simhash.simhash_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_chains_are_connected(spark):
    chain = spark.range(300).selectExpr("id as a", "id + 1 as b")
    assert [tuple(r) for r in connected_components(chain).groupBy("component").count().collect()] == [(0, 301)]
