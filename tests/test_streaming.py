"""Stream jobs over a small inbox of hand-made feed files: the stream equals the batch
parse, headerless and CRLF files lose nothing, and restarts neither lose nor repeat rows."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tabflow import students as S
from tabflow.operators import feed
from tabflow.plans.feed import load_inbox
from tabflow.session import job_dir
from tabflow.sources.feed_inbox import read_inbox, read_inbox_stream
from tabflow.streaming import feed as stream

HEADER = ";".join(S.RECORD_FIELDS)


def _row(i: int, g3: str = "12") -> str:
    # A made-up record line in the feed's format: quoted categories and G1/G2, bare numbers.
    values = ['"GP"', '"F"', "16", '"U"', '"GT3"', '"T"', "2", "2", '"other"', '"services"', '"course"',
              '"mother"', "1", "2", "0", '"no"', '"yes"', '"no"', '"yes"', '"yes"', '"yes"', '"yes"', '"no"',
              "4", "3", "3", "1", "2", "5", str(i % 10), f'"{10 + i % 6}"', f'"{11 + i % 5}"', g3]
    return ";".join(values)


def _write(root: str, name: str, lines: list[str], mtime: int, crlf: bool = False,
           terminated: bool = False) -> None:
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    end = "\r\n" if crlf else "\n"
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(end.join(lines) + (end if terminated else ""))
    os.utime(path, (mtime, mtime))


@pytest.fixture()
def inbox():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    box = os.path.join(root, "inbox")
    _write(box, "D001/2025/feed_a.csv", [HEADER] + [_row(i) for i in range(5)], 1_700_000_000, crlf=True)
    _write(box, "D002/2025/feed_b.csv", [_row(i, "") for i in range(4)] + [""], 1_700_000_100, terminated=True)
    _write(box, "D001/2025/feed_c.csv", [_row(i) for i in range(3)] + [_row(9)[:40]], 1_700_000_200)
    return root, box


def _files(spark):
    rows = [("D001/2025/feed_a.csv", "D001"), ("D002/2025/feed_b.csv", "D002"), ("D001/2025/feed_c.csv", "D001"),
            ("D003/2025/feed_d.csv", "D003")]
    return spark.createDataFrame(rows, "file_name string, district string").withColumn(
        "arrived_at", F.to_timestamp(F.lit("2025-01-01 00:00:00")))


def test_inbox_lines_keep_numbers_and_carriage_returns(spark, inbox):
    _, box = inbox
    lines = {(r.file_name, r.line_no): r.line for r in read_inbox(spark, box).collect()}
    assert lines[("D001/2025/feed_a.csv", 1)] == HEADER + "\r"
    assert ("D001/2025/feed_a.csv", 6) in lines and not lines[("D001/2025/feed_a.csv", 6)].endswith("\r")
    assert lines[("D002/2025/feed_b.csv", 5)] == ""
    assert len(lines) == 6 + 5 + 4


def test_large_files_are_read_by_several_tasks_with_the_same_numbers(spark, tmp_path):
    # Made-up lines of uneven length, blank ones and both line ends among them.
    box = tmp_path / "inbox"
    (box / "in").mkdir(parents=True)
    lines = {f"in/{name}.csv": ["x" * (i * 7 % 90) + ("\r" if i % 3 else "") for i in range(n)] for name, n in (("big +1", 4_000), ("small", 5))}
    for name, held in lines.items():
        (box / name).write_bytes("\n".join(held).encode())
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = read_inbox(spark, str(box)).withColumn("part", F.spark_partition_id())
        found = {(r.file_name, r.line_no): r.line for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert found == {(name, i + 1): line for name, held in lines.items() for i, line in enumerate(held)}


def test_loading_the_inbox_again_gives_the_same_table(spark, tmp_path):
    # Made-up deliveries: one file, its copy, and one that is not registered and has a short line.
    row = ";".join(['"GP"', '"F"', "15", *["1"] * 30])
    box, tables = tmp_path / "inbox", tmp_path / "tables"
    box.mkdir()
    for name, text in (("a.csv", f"{row}\n{row}\n"), ("a_copy.csv", f"{row}\n{row}\n"), ("new.csv", f"{row}\r\nshort;line\r\n")):
        (box / name).write_text(text, newline="")
    day = lambda d: datetime(2025, 1, d)
    files = [("a.csv", "D1", 2024, day(1), day(2), 2), ("a_copy.csv", "D1", 2024, day(3), day(4), 2)]
    spark.createDataFrame(files, "file_name string, district string, school_year int, sent_at timestamp, arrived_at timestamp, declared_rows int").write.parquet(str(tables / "feed_files.parquet"))
    for _ in range(2):
        rows = load_inbox(spark, str(tables), str(box)).collect()
        assert sorted((r.file_name, r.district, r.arrived_at, r.school, r.age, r.G3) for r in rows if r.district) == [("a.csv", "D1", day(2), 0, 15, 1)] * 2
        assert [(r.file_name, r.school_year) for r in rows if not r.district] == [("new.csv", None)]
    out = job_dir(spark, "load_inbox", str(tables))
    assert [tuple(r) for r in spark.read.parquet(f"{out}/left_out").collect()] == [("a_copy.csv", "a.csv")]
    assert [tuple(r) for r in spark.read.parquet(f"{out}/quarantine").collect()] == [("new.csv", 2, 2, "short;line")]


def test_stream_equals_batch_and_restart_is_exact(spark, inbox):
    root, box = inbox
    out, ck = os.path.join(root, "out"), os.path.join(root, "ck")
    files = _files(spark)
    stream.ingest(read_inbox_stream(spark, box, 1), files, out, ck)
    # A new file arrives after the first run; the restarted query takes only that one.
    _write(box, "D003/2025/feed_d.csv", [_row(i) for i in range(2)], 1_700_000_300)
    stream.ingest(read_inbox_stream(spark, box, 1), files, out, ck)
    # A failure after the sink wrote the last batch but before it was committed: the batch
    # runs again on restart and replaces its own output.
    last = max(int(n) for n in os.listdir(os.path.join(ck, "commits")) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        path = os.path.join(ck, "commits", name)
        if os.path.exists(path):
            os.remove(path)
    stream.ingest(read_inbox_stream(spark, box, 1), files, out, ck)

    got = stream.read_batches(spark, f"{out}/parsed", stream.PARSED_SCHEMA).drop("arrived_at")
    batch = feed.parse_lines(read_inbox(spark, box))
    assert got.count() == batch.count() == 5 + 4 + 3 + 2
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0
    bad = stream.read_batches(spark, f"{out}/quarantine", stream.QUARANTINE_SCHEMA).collect()
    assert [(r.file_name, r.line_no) for r in bad] == [("D001/2025/feed_c.csv", 4)]


def test_rows_of_files_registered_later_get_their_arrival_time(spark, inbox):
    root, box = inbox
    out, files = os.path.join(root, "out"), _files(spark)
    stream.ingest(read_inbox_stream(spark, box, 1), files.where("district = 'D002'"), out, f"{out}/ck")
    arrived = lambda known: {(r.file_name, r.arrived_at is not None) for r in stream.parsed_rows(spark, out, known).collect()}
    early = {("D001/2025/feed_a.csv", False), ("D002/2025/feed_b.csv", True), ("D001/2025/feed_c.csv", False)}
    assert arrived(files.limit(0)) == early
    assert arrived(files) == {(name, True) for name, _ in early}


def test_clean_features_stream_equals_batch(spark, inbox):
    root, box = inbox
    path, ck = os.path.join(root, "features"), os.path.join(root, "ck2")
    stream.to_table(stream.clean_features(read_inbox_stream(spark, box, 2)), path, ck)
    got = spark.read.parquet(path)
    want = stream.clean_features(read_inbox(spark, box))
    assert got.count() == want.count() > 0
    assert got.select("file_name", "line_no", "G3").exceptAll(want.select("file_name", "line_no", "G3")).count() == 0
    assert got.where(F.col("G3").isNull()).count() == 4  # the unmarked file is kept for scoring


def test_counts_take_the_facts_of_files_registered_later(spark, inbox):
    root, box = inbox
    out, ck = os.path.join(root, "districts"), os.path.join(root, "ck3")
    stream.file_counts(read_inbox_stream(spark, box, 1), out, ck)
    known = _files(spark).withColumn("sent_at", F.col("arrived_at") - F.expr("interval 2 days"))
    _write(box, "D004/2025/feed_e.csv", [_row(1, "3")], 1_700_000_400)
    stream.file_counts(read_inbox_stream(spark, box, 1), out, ck)
    counts = stream.read_batches(spark, f"{out}/counts", stream.FILE_COUNT_SCHEMA)
    by_district = lambda files: {r.district: r[1:] for r in stream.pass_fail_by_district(counts, files).collect()}
    assert by_district(known) == {"D001": (8, 8, 0, 0), "D002": (4, 0, 0, 4), None: (1, 0, 1, 0)}
    assert [tuple(r)[1:] for r in stream.arrivals_hourly(counts, known).collect()] == [(3, 12, 3)]
    late = known.union(known.limit(1).withColumns({"file_name": F.lit("D004/2025/feed_e.csv"), "district": F.lit("D004")}))
    assert by_district(late)["D004"] == (1, 0, 1, 0)
    assert [tuple(r)[1:] for r in stream.arrivals_hourly(counts, late).collect()] == [(4, 13, 4)]


def test_console_shows_the_first_rows_and_counts_all(spark, inbox, capsys):
    root, box = inbox
    _write(box, "D005/2025/feed_f.csv", [_row(i) for i in range(40)], 1_700_000_500)
    for rows, shown in ((20, 20), (100, 40)):
        out = os.path.join(root, f"console-{rows}")
        stream.console(stream.projection(read_inbox_stream(spark, box, 1)), out, f"{out}/ck", rows=rows)
        seen = spark.read.parquet(f"{out}/seen")
        assert seen.count() == 4 and seen.agg(F.sum("rows")).first()[0] == 52
        assert capsys.readouterr().out.count("feed_f.csv") == shown


def test_row_sink_hands_over_every_row(spark, inbox):
    root, box = inbox
    out, ck = os.path.join(root, "rows"), os.path.join(root, "ck4")
    rows = stream.projection(read_inbox_stream(spark, box, 1))
    stream.each_row(rows, stream.json_line, f"file://{out}", ck)
    got = spark.read.schema("file_name string, line_no int, school string, sex string").json(f"{out}/*")
    assert got.count() == 12
    stream.each_row(rows, lambda row: row["file_name"] if row["line_no"] == 2 else None, f"{out}-some", f"{ck}-some")
    assert spark.read.text(f"{out}-some/*").count() == 3
    assert got.where((F.col("school") != "0") | (F.col("sex") != "0")).count() == 0


def test_file_names_with_spaces_plus_and_percent(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    box = os.path.join(root, "in box")
    _write(box, "D 1/a+b%c.csv", ["x", "y"], 1_700_000_000)
    assert {r.file_name for r in read_inbox(spark, box).collect()} == {"D 1/a+b%c.csv"}
    out, ck = os.path.join(root, "out"), os.path.join(root, "ck")
    stream.to_table(read_inbox_stream(spark, box, 1), out, ck)
    assert {r.file_name for r in spark.read.parquet(out).collect()} == {"D 1/a+b%c.csv"}


def test_file_facts_attach_per_batch(spark):
    batch = spark.createDataFrame([("a.csv", 1), ("a.csv", 2), ("zz.csv", 1)], "file_name string, line_no int")
    files = spark.createDataFrame(
        [("a.csv", "2025-01-01 10:00:00"), ("b.csv", "2025-01-02 10:00:00")], "file_name string, arrived_at string"
    ).withColumn("arrived_at", F.to_timestamp("arrived_at"))
    got = {(r.file_name, r.line_no): r.arrived_at for r in stream.with_file_facts(batch, files).collect()}
    assert got[("a.csv", 1)] is not None and got[("a.csv", 2)] == got[("a.csv", 1)]
    assert got[("zz.csv", 1)] is None
    assert len(got) == 3


def test_small_files_share_micro_batches(spark, inbox):
    root, box = inbox
    for i in range(60):
        _write(box, f"D004/2025/feed_{i}.csv", [_row(i)], 1_700_001_000 + i)
    query = stream.to_table(read_inbox_stream(spark, box, max_bytes_per_trigger=1 << 20), f"{root}/t", f"{root}/ck")
    assert spark.read.parquet(f"{root}/t").count() == 6 + 5 + 4 + 60
    assert len([p for p in query.recentProgress if p.numInputRows]) == 1


def test_files_of_a_batch_are_looked_up_by_few_tasks(spark, tmp_path):
    key, files = "spark.sql.sources.parallelPartitionDiscovery.parallelism", 40 * spark.sparkContext.defaultParallelism
    before = spark.conf.get(key)
    for i in range(files):
        _write(str(tmp_path), f"inbox/D{i}/feed.csv", [_row(i)], 1_700_000_000 + i)
    lines = read_inbox_stream(spark, str(tmp_path / "inbox"), max_bytes_per_trigger=1 << 30)
    query = stream.to_table(stream.projection(lines), str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert 0 < max(s.numTasks for s in stages if s) < files // 2
    assert spark.read.parquet(str(tmp_path / "table")).count() == files
    assert spark.conf.get(key) == before
