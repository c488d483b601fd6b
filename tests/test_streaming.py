"""Streaming ingest and counts survive restarts and agree with batch runs.
Files and reviews here are made up for the tests."""

import os

from fixtures import EDGE_ROWS, T_2021_02_01
from reviewlens.operators import cleaning, reports
from reviewlens.schema import REVIEW_SCHEMA
from reviewlens.streaming import counts, ingest


def _write(path, lines, stamp):
    path.write_text("".join(line + "\n" for line in lines))
    os.utime(path, (stamp, stamp))


FILE_1 = [
    '{"rating": 5, "text": "great", "asin": "A", "timestamp": 1685210158240}',
    '{"rating": 5, "text": "great", "asin": "A", "timestamp": 1685210158240}',
    '{"rating": 0, "text": "bad rating", "asin": "A"}',
    "<html>oops</html>",
]
FILE_2 = ['{"rating": 2, "text": "   ", "asin": "B"}', '{"rating": 3, "text": "ok", "asin": "B", "helpful_vote": null}']
FILE_3 = [FILE_1[0], '{"rating": 4, "text": "fine", "asin": "C", "timestamp": "2023-01-02 03:04:05"}']


def test_small_files_share_tasks(spark, tmp_path, monkeypatch):
    inbox = tmp_path / "incoming"
    inbox.mkdir()
    for i in range(60):
        _write(inbox / f"f{i}.jsonl", [f'{{"rating": 4, "text": "review {i}", "asin": "A"}}'], 1_700_000_000 + i)
    runs = []

    def run_and_note(query):
        runs.append(str(query.runId))
        counts.run_to_completion(query)

    monkeypatch.setattr(ingest, "run_to_completion", run_and_note)
    keys = ("spark.sql.sources.parallelPartitionDiscovery.parallelism", "spark.sql.files.openCostInBytes")
    settings = [spark.conf.get(key) for key in keys]
    paths = ingest.IngestPaths(str(tmp_path / "out"))
    ingest.run_ingest(spark, str(inbox), paths, state_partitions=2)

    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(job) for run in runs for job in tracker.getJobIdsForGroup(run)]
    stages = [tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds]
    tasks = [stage.numTasks for stage in stages if stage]
    assert tasks and max(tasks) <= 2 * spark.sparkContext.defaultParallelism
    assert [spark.conf.get(key) for key in keys] == settings
    assert ingest.read_clean(spark, paths).count() == 60


def test_files_read_together_give_the_audit_of_files_read_one_at_a_time(spark, tmp_path):
    inbox = tmp_path / "incoming"
    inbox.mkdir()
    shared = [f'{{"rating": 4, "text": "shared {i}", "asin": "S"}}' for i in range(40)]
    # The first file by name is the last to arrive.
    for i, name in enumerate(("c", "b", "a")):
        own = [f'{{"rating": {i}, "text": "own {name}", "asin": "O"}}', "", f"broken {name}"]
        _write(inbox / f"{name}.jsonl", own + shared[: 20 * (i + 1)], 1_700_000_000 + i)
    _write(inbox / "empty-lines.jsonl", ["", ""], 1_700_000_009)
    found = []
    for files_per_batch in (1, 1000):
        paths = ingest.IngestPaths(str(tmp_path / f"out-{files_per_batch}"))
        ingest.run_ingest(spark, str(inbox), paths, state_partitions=2, files_per_batch=files_per_batch)
        batches = len(list((tmp_path / f"out-{files_per_batch}" / "clean_reviews").glob("batch_id=*")))
        rows = ingest.read_arrival_audit(spark, paths).collect()
        audit = {(os.path.basename(r.file_name), r.step): (r.rows_before, r.rows_after) for r in rows}
        found.append((batches, audit, ingest.read_clean(spark, paths).count()))
    assert [batches for batches, _, _ in found] == [4, 1]
    assert found[0][1:] == found[1][1:]
    audit = found[1][1]
    assert [audit[(f"{name}.jsonl", "duplicates")] for name in "cba"] == [(22, 22), (42, 22), (42, 2)]
    assert [audit[(f"{name}.jsonl", "rating")] for name in "cba"] == [(22, 20), (22, 21), (2, 1)]
    assert audit[("empty-lines.jsonl", "duplicates")] == (0, 0)



def test_running_counts_match_batch_after_restart(spark, tmp_path):
    feed = tmp_path / "feed"
    feed.mkdir()
    first, second = EDGE_ROWS[:10], EDGE_ROWS[10:] + EDGE_ROWS[:3]
    spark.createDataFrame(first, REVIEW_SCHEMA).coalesce(1).write.parquet(str(feed / "a"))
    out = str(tmp_path / "out")

    def run():
        stream = counts.monthly_counts(counts.clean_review_stream(counts.review_feed(spark, str(feed) + "/*")))
        counts.run_to_completion(
            counts.start_running_counts(stream, out + "/counts", out + "/ck", state_partitions=2)
        )

    run()
    spark.createDataFrame(second, REVIEW_SCHEMA).coalesce(1).write.parquet(str(feed / "b"))
    run()
    got = {(r.year, r.month): r.review_count for r in counts.read_running_counts(spark, out + "/counts", ["year", "month"]).collect()}
    batch = reports.review_trends_year_month(cleaning.clean_reviews(spark.createDataFrame(first + second, REVIEW_SCHEMA)))
    assert got == {(r.year, r.month): r.review_count for r in batch.collect()}


def test_daily_counts_drop_rows_behind_the_cutoff(spark, tmp_path):
    feed = tmp_path / "feed"
    feed.mkdir()
    day = 86_400_000

    def row(ts, text):
        return ("A", "P", 5.0, "t", text, ts, "U", 0, True, [])

    base = T_2021_02_01
    spark.createDataFrame([row(base, "a"), row(base + 40 * day, "b")], REVIEW_SCHEMA).coalesce(1).write.parquet(str(feed / "1"))
    out = str(tmp_path / "out")

    def run():
        stream = counts.daily_counts_with_cutoff(counts.review_feed(spark, str(feed) + "/*"), lateness="10 days")
        counts.run_to_completion(counts.start_running_counts(stream, out + "/c", out + "/ck", state_partitions=1))

    run()
    late_and_fresh = [row(base + 1 * day, "late"), row(base + 39 * day, "fresh"), row(base + 40 * day, "b")]
    spark.createDataFrame(late_and_fresh, REVIEW_SCHEMA).coalesce(1).write.parquet(str(feed / "2"))
    run()
    got = {str(r.day): r.review_count for r in counts.read_daily_counts(spark, out + "/c").collect()}
    assert got == {"2021-02-01": 1, "2021-03-12": 1, "2021-03-13": 1}


def test_replayed_batch_after_a_crash_is_not_stored_twice(spark, tmp_path):
    inbox = tmp_path / "incoming"
    inbox.mkdir()
    _write(inbox / "f1.jsonl", FILE_1, 1_700_000_000)
    _write(inbox / "f2.jsonl", FILE_2, 1_700_000_100)
    paths = ingest.IngestPaths(str(tmp_path / "out"))
    ingest.run_ingest(spark, str(inbox), paths, state_partitions=2)
    before = sorted(map(tuple, ingest.read_clean(spark, paths).select("asin", "text").collect()))

    # As if the job died after writing its last batch but before committing it.
    for name in ("clean", "arrivals"):
        commits = tmp_path / "out" / "_checkpoints" / name / "commits"
        last = max((p for p in commits.iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
        last.unlink()
        checksum = commits / f".{last.name}.crc"
        if checksum.exists():
            checksum.unlink()
    ingest.run_ingest(spark, str(inbox), paths, state_partitions=2)
    after = sorted(map(tuple, ingest.read_clean(spark, paths).select("asin", "text").collect()))
    assert after == before
    audit = ingest.read_arrival_audit(spark, paths)
    assert audit.where("step = 'duplicates'").count() == 2


def test_compacted_counts_read_the_same(spark, tmp_path):
    feed = tmp_path / "feed"
    feed.mkdir()
    out = str(tmp_path / "out")

    def run():
        stream = counts.product_counts(counts.clean_review_stream(counts.review_feed(spark, str(feed) + "/*")))
        counts.run_to_completion(counts.start_running_counts(stream, out + "/c", out + "/ck", state_partitions=1))

    spark.createDataFrame(EDGE_ROWS[:8], REVIEW_SCHEMA).coalesce(1).write.parquet(str(feed / "a"))
    run()
    before = sorted(map(tuple, counts.read_running_counts(spark, out + "/c", ["asin"]).collect()), key=repr)
    upto = counts.compact_running_counts(spark, out + "/c", ["asin"])
    assert upto is not None
    assert sorted(map(tuple, counts.read_running_counts(spark, out + "/c", ["asin"]).collect()), key=repr) == before
    spark.createDataFrame(EDGE_ROWS[8:], REVIEW_SCHEMA).coalesce(1).write.parquet(str(feed / "b"))
    run()
    got = {r.asin: r.review_count for r in counts.read_running_counts(spark, out + "/c", ["asin"]).collect()}
    batch = reports.product_popularity(cleaning.clean_reviews(spark.createDataFrame(EDGE_ROWS, REVIEW_SCHEMA)))
    assert got == {r.asin: r.review_count for r in batch.collect()}
