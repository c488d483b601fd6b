"""Source divergence against brute force. All rows are made up."""

import collections
import random
import re

import numpy as np

from reviewlens.llm import source_terms

SCHEMA = "text string, lang string, source string, term string, group string, value int"


def expected_rows(rows):
    held, used, groups = (collections.defaultdict(collections.Counter) for _ in range(2)), None, set()
    held, used = held
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        key = lang or "", source or ""
        groups.add(key)
        held[key[0]].update(set(terms))
        used[key].update(terms)
    out = []
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in held[lang].items() if n >= 10]
        sources = [s for g, s in groups if g == lang]

        def share(counts, kept=kept):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def distance(p, q):
            return (p - q) ** 2 // (p + q)

        by_source = {s: share(used[lang, s]) for s in sources}
        whole = share(sum((used[lang, s] for s in sources), collections.Counter()))
        for s, own in by_source.items():
            pairs = [(sum(distance(own[t], by_source[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(distance(own[t], whole[t]), t) for t in kept if used[lang, s][t] and own[t] > whole[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, 10)):
                ranked = sorted(items, key=lambda i: (-i[0], i[1].encode()))[:most]
                out += [(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


def found_rows(spark, rows):
    table = spark.createDataFrame([(*r, "own", "own", 1) for r in rows], SCHEMA).repartition(3)
    return sorted(map(tuple, source_terms.source_divergence(table).collect()))


def test_equals_brute_force(spark, monkeypatch):
    rng = random.Random(4)
    words = ["Haus", "haus,", "(HAUS)", "well-known", "well", "a1b", "42", "É", "é", "naïve", "don't", "--", "z" * 50]
    rows = [(None, None, None), ("", "x", "only"), ("haus " * 90_000, "de", "s1")]
    for _ in range(150):
        text = rng.choice((" ", "\n", " \t ")).join(rng.choices(words, k=rng.randint(0, 25)))
        rows.append((text, rng.choice(("de", "fr", None)), rng.choice(("s1", "s1", "s2", "s3", None))))
    rows += rows[-20:]
    expected = expected_rows(rows)
    assert {r[2] for r in expected} == {"pair", "term"}
    assert found_rows(spark, rows) == expected
    # The stretches in which documents are counted and the partitions taken together make no difference.
    monkeypatch.setattr(source_terms, "_STRETCH_BYTES", 200)
    monkeypatch.setattr(source_terms, "_PARTITIONS_TOGETHER", 2)
    monkeypatch.setattr(source_terms, "_BATCH_ROWS", 3)
    monkeypatch.setattr(source_terms, "_STRETCH_DOCUMENTS", 4)
    assert found_rows(spark, rows) == expected


def test_counts_beyond_64_bits_of_billionths(spark):
    expected = 1 + 10**9 * 20_000_000_002 // 30_000_000_010
    assert source_terms.share(np.array([20_000_000_000]), 30_000_000_000, 5).tolist() == [expected]
    row = spark.createDataFrame([(20_000_000_000, 30_000_000_000, 5)], "count long, total long, terms long")
    columns = source_terms.share(row["count"], row.total, row.terms, source_terms._div)
    assert row.select(columns).first()[0] == expected


def test_without_terms_or_rows(spark):
    rows = [("1 2 3", "de", "b"), (None, "de", "a"), ("rare", "de", "a")]
    assert found_rows(spark, rows) == [("de", "a", "pair", "b", 0, 1), ("de", "b", "pair", "a", 0, 1)]
    assert found_rows(spark, []) == []
