"""Find stretches of a text that repeat with a fixed period, and collapse them.

A run is a longest stretch of consecutive words in which every word equals the
one a period before it. It must hold at least three periods and 24 words.

1. Every word of a run occurs in it at least three times. So words that occur less often
   within a segment split it, starting with the whole text. In the smaller
   segments more words are too rare, so this goes on until nothing changes.
   Ordinary prose has nothing left then.
2. The remaining segments are scanned at each lag up to a third of their length.
   The scan first compares neighbouring blocks of that length by their hashes,
   as a run of three periods always holds two equal blocks. Only where such
   blocks aren't part of a run with a shorter period, words are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.word_lists import split_words, text_slices

LEAST_WORDS = 24
LEAST_PERIODS = 3

_SLICE_BYTES = 1 << 22
_BASE = 0x9E3779B97F4A7C15
_RUN = "struct<start:long,length:long,period:long>"


def repetitive_segments(words: np.ndarray, texts: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) of the segments in which every word occurs often enough to be in a run.

    ``words`` are numbers of words and ``texts`` the ascending numbers of the texts that hold them.
    """
    places, segment = np.arange(len(words)), texts
    while len(places):
        numbers = segment * (words.max() + np.int64(1)) + words[places]
        _, word, counts = np.unique(numbers, return_inverse=True, return_counts=True)
        often = counts[word] >= LEAST_PERIODS
        places, before = places[often], segment[often]
        new = np.concatenate([[False], (np.diff(places) != 1) | (np.diff(before) != 0)])[: len(places)]
        segment = np.cumsum(new)
        long_enough = np.bincount(segment)[segment] >= LEAST_WORDS if len(places) else often[:0]
        places, segment = places[long_enough], segment[long_enough]
        if often.all() and long_enough.all():
            break
    firsts = np.flatnonzero(np.diff(segment, prepend=-1)) if len(places) else places
    ends = np.append(firsts[1:], len(places)) - 1
    return list(zip(places[firsts].tolist(), (places[ends] + 1).tolist())) if len(places) else []


def runs_in_segment(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in a segment, by period."""
    n = len(words)
    powers = np.full(n + 1, _BASE, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    values = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    sums = np.zeros(n + 1, np.uint64)
    # Sums in which the first word has the highest power, so that blocks compare after one multiplication.
    np.cumsum(values * powers[:n], out=sums[1:])
    found: list[tuple[int, int, int]] = []
    # How far the runs that are known so far go on from each word.
    reach = np.zeros(n, np.int64)
    for lag in range(1, n // LEAST_PERIODS + 1):
        blocks = np.diff(sums[::lag])
        first = np.flatnonzero(blocks[:-1] * powers[lag] == blocks[1:]) * lag
        if not len(first) or (reach[first] >= first + 2 * lag).all():
            continue
        differ = np.flatnonzero(words[lag:] != words[:-lag])
        starts = np.concatenate([[0], differ + 1])
        lengths = np.concatenate([differ, [n - lag]]) - starts + lag
        for i in np.flatnonzero(lengths >= max(LEAST_WORDS, LEAST_PERIODS * lag)).tolist():
            start, length = int(starts[i]), int(lengths[i])
            if reach[start] < start + length:
                found.append((start, length, lag))
                np.maximum(reach[start : start + length], start + length, out=reach[start : start + length])
    return found


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in text_slices(batches, _SLICE_BYTES):
        words, bounds = split_words(rows["text"])
        numbers = words.dictionary_encode().indices.to_numpy()
        text_of = np.repeat(np.arange(len(rows)), np.diff(bounds))
        kept = np.ones(len(words), bool)
        runs = [[] for _ in range(len(rows))]
        for start, end in repetitive_segments(numbers, text_of):
            text = int(text_of[start])
            for first, length, period in runs_in_segment(numbers[start:end]):
                kept[start + first + period : start + first + length] = False
                runs[text].append({"start": start + first - int(bounds[text]), "length": length, "period": period})
        ends = np.concatenate([[0], np.cumsum(kept)])[bounds]
        left = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), words.filter(pa.array(kept)))
        run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        yield pa.RecordBatch.from_arrays(
            [
                *(rows[c].combine_chunks() for c in rows.column_names if c != "text"),
                pa.array([sorted(found, key=lambda r: (r["start"], r["period"])) for found in runs], run_type),
                pc.binary_join(left, pa.scalar(" ", pa.large_string())).cast(pa.string()),
            ],
            names=[*(c for c in rows.column_names if c != "text"), "runs", "collapsed"],
        )


def periodic_runs(documents: DataFrame) -> DataFrame:
    """doc_id, ``runs`` and ``collapsed`` for every row of ``documents`` (doc_id, text).

    ``runs`` lists start (a word's number from 0), length and smallest period in words, by start, then period.
    ``collapsed`` has the text's words with one space between them, less those that a
    run repeats after its first period. Null and empty texts have no runs and collapse to empty text.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        _find_runs, f"doc_id {id_type}, runs array<{_RUN}>, collapsed string"
    )


def _more_periods(run: Column, other: Column) -> Column:
    """Below 0 if ``run`` holds more periods than ``other``, exactly; ties go to the smaller start, then period."""
    difference = other.length * run.period - run.length * other.period
    return (
        F.when(difference != 0, F.signum(difference.cast("double")))
        .when(run.start != other.start, F.signum((run.start - other.start).cast("double")))
        .otherwise(F.signum((run.period - other.period).cast("double")))
        .cast("int")
    )


def run_report(documents: DataFrame) -> DataFrame:
    """For every document the number of runs, the one with the most periods, and digests of runs and collapsed text."""
    found = periodic_runs(documents)
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    most = F.try_element_at(F.array_sort("runs", _more_periods), F.lit(1))
    return found.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.call_function("div", F.col("most.length") * 1000, F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
