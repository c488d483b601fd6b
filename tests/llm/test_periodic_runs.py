"""Periodic runs against brute force. All rows are made up."""

import random
import re

import numpy as np
import pytest

from reviewlens.llm import periodic_runs


def runs_by_lag(words):
    found = {}
    for lag in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - lag + 1):
            if i == len(words) - lag or words[i] != words[i + lag]:
                if i - start + lag >= max(24, 3 * lag):
                    found.setdefault((start, i - start + lag), lag)
                start = i + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def repetitive(rng, letters="abcdefghi"):
    words = []
    while len(words) < rng.randint(10, 250):
        pattern = [rng.choice(letters[: rng.choice((2, 3, 9))]) for _ in range(rng.randint(1, 12))]
        words += (pattern * 12)[: rng.randint(1, 90)]
    return words


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    out = [None, "", " \n\t", "one", "so " * 23, "so " * 24, "so " * 300_000, "A a " * 12]
    return out + [rng.choice((" ", "\n\n", " \x0b")).join(repetitive(rng)) for _ in range(150)]


def test_runs_and_collapsed_texts_equal_brute_force(spark, texts, monkeypatch):
    rows = [(str(i // 2), text, "mine") for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id string, text string, runs string").repartition(2)
    expected = []
    for doc_id, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 1, len(words))] if len(words) > 10_000 else runs_by_lag(words)
        repeated = {i for start, period, length in runs for i in range(start + period, start + length)}
        expected.append((doc_id, runs, " ".join(w for i, w in enumerate(words) if i not in repeated)))
    assert sum(len(runs) for _, runs, _ in expected) > 100

    def found():
        rows = periodic_runs.periodic_runs(documents).collect()
        return sorted((r.doc_id, [(x.start, x.period, x.length) for x in r.runs], r.collapsed) for r in rows)

    assert found() == sorted(expected)
    monkeypatch.setattr(periodic_runs, "_SLICE_BYTES", 500)
    assert found() == sorted(expected)


def test_rare_words_split_segments_until_nothing_changes():
    # 7 is too rare, and once it has split the text, 9 is too rare on either side.
    words = np.array([0, 1, 2] * 8 + [9, 9, 7, 9, 9] + [3] * 20)
    assert periodic_runs.repetitive_segments(words, np.zeros(len(words), int)) == [(0, 24)]


def test_report_takes_the_run_with_most_periods(spark):
    once = " ".join("abcdefgh" * 3)  # three periods of 8
    more = " ".join("klmnop" * 5)  # five periods of 6
    rows = [(1, f"{once} - {more} = {more}"), (2, None)]
    report = periodic_runs.run_report(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(report[0])[:6] == (1, 3, 25, 30, 6, 5000)
    assert tuple(report[1])[:6] == (2, 0, None, None, None, None)
    assert periodic_runs.run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
