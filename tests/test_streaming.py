"""Streams, merges and loads on the small edge clickstream delivered in three files.

After every file the kept tables must equal the batch analyses over all rows received so far.
The second file brings a late purchase that turns an abandoned visit into a purchasing one, and
copies of rows from the first; the third repeats a row of the second. Rerunning with nothing
new, replaying a batch and reading a file with the wrong column types are checked too. The
whole-table runs are compared with their SQL statements on the shared tables.
"""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoptrail.plans.campaign_table import visit_summary
from shoptrail.plans.funnel import product_stats
from shoptrail.sources import ingest, sinks
from shoptrail.sources.tables import EVENT_COLUMNS, load_clickstream
from shoptrail.streaming import jobs, versions
from shoptrail.streaming.source import event_stream
from shoptrail.streaming.visits import (
    compact_visit_summary,
    merge_visit_batch,
    product_stats_table,
    stored_rows,
    visit_summary_table,
)
from tests.conftest import as_multiset, duck_rows
from tests.edge_fixture import edge_clickstream, event_rows

ARROW_SCHEMA = pa.schema(
    [
        ("visit_id", pa.string()),
        ("cookie_id", pa.string()),
        ("page_id", pa.int32()),
        ("event_type", pa.int32()),
        ("sequence_number", pa.int32()),
        ("event_time", pa.timestamp("us")),
        ("received_at", pa.timestamp("us")),
    ]
)


def _received(row, when):
    return (*row[:6], when)


def _batches():
    """Three files in arrival order: each file's rows are received after the previous file's."""
    rows = event_rows()
    v1_purchase = next(r for r in rows if r[0] == "v1" and r[3] == 3)
    first = [r for r in rows if r[0] in ("v1", "v2", "v3", "v4") and r != v1_purchase]
    # v1's purchase arrives over seven days late (left out of the hourly counts only); v5
    # arrives exactly seven days late (still counted); v6's page view eight days late.
    second = [_received(v1_purchase, datetime(2020, 1, 19)), *first[:3]]
    second += [_received(r, r[5] + timedelta(days=7)) for r in rows if r[0] == "v5"]
    second += [
        _received(r, r[5] + timedelta(days=8)) if r[3] == 1 else r for r in rows if r[0] == "v6"
    ]
    third = [_received(r, datetime(2020, 2, 11)) for r in rows if r[0] in ("v7", "v8")]
    third.append(second[0])
    return [first, second, third]


def _land(folder, index, rows):
    columns = list(zip(*rows))
    table = pa.table(
        {name: list(col) for name, col in zip(EVENT_COLUMNS, columns)}, schema=ARROW_SCHEMA
    )
    pq.write_table(table, f"{folder}/part-{index:04d}.parquet")


def _same(actual, expected):
    return as_multiset(actual.select(*expected.columns).collect()) == as_multiset(
        expected.collect()
    )


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    """Land the files one at a time and keep a snapshot of every table after each."""
    landing = tmp_path_factory.mktemp("landing")
    root = str(tmp_path_factory.mktemp("visits"))
    counts_root = str(tmp_path_factory.mktemp("counts"))
    dedupe_root = str(tmp_path_factory.mktemp("dedupe"))
    ingest_root = str(tmp_path_factory.mktemp("ingest"))
    cs = edge_clickstream(spark)
    received, snapshots = [], []
    for i, rows in enumerate(_batches()):
        _land(landing, i, rows)
        received += rows
        jobs.keep_visit_tables(cs, str(landing), root)
        stream = event_stream(spark, str(landing))
        jobs.event_counts(stream, f"{counts_root}/counts", f"{counts_root}/_checkpoint")
        stream = event_stream(spark, str(landing))
        jobs.dedupe_events(stream, f"{dedupe_root}/events", f"{dedupe_root}/_checkpoint")
        ingest.ingest_events(cs, str(landing), ingest_root)
        snapshots.append(
            {
                "received": list(received),
                "summary": visit_summary_table(spark, root).collect(),
                "products": product_stats_table(spark, root).collect(),
                "counts": jobs.event_counts_table(spark, f"{counts_root}/counts").collect(),
                "dedupe": spark.read.parquet(f"{dedupe_root}/events")
                .select(*EVENT_COLUMNS)
                .collect(),
                "clean": ingest.clean_events(spark, ingest_root).collect(),
                "quarantine": ingest.quarantined_events(spark, ingest_root).collect(),
            }
        )
    return cs, str(landing), root, counts_root, ingest_root, snapshots


def test_visit_summary_after_every_batch(spark, runs):
    cs, _, _, _, _, snapshots = runs
    for snap in snapshots:
        expected = visit_summary(edge_clickstream(spark, snap["received"]))
        assert as_multiset(snap["summary"]) == as_multiset(expected.collect())


def test_late_purchase_moves_adds_to_purchased(spark, runs):
    _, _, _, _, _, snapshots = runs
    for snap in snapshots:
        expected = product_stats(edge_clickstream(spark, snap["received"]))
        assert as_multiset(snap["products"]) == as_multiset(expected.collect())
    v1_before = [r for r in snapshots[0]["summary"] if r["visit_id"] == "v1"]
    v1_after = [r for r in snapshots[1]["summary"] if r["visit_id"] == "v1"]
    assert v1_before[0]["purchase_flag"] == 0 and v1_after[0]["purchase_flag"] == 1


def test_event_counts_leave_out_rows_over_seven_days_late(spark, runs):
    _, _, _, _, _, snapshots = runs
    final = snapshots[-1]
    frames_cs = edge_clickstream(spark, final["received"])
    expected = duck_rows(
        jobs.EVENT_COUNTS_STREAM_SQL,
        frames={
            "shop_users": frames_cs.users.toPandas(),
            "visit_events": frames_cs.events.toPandas(),
            "page_hierarchy": frames_cs.pages.toPandas(),
            "event_identifier": frames_cs.event_types.toPandas(),
            "campaign_identifier": frames_cs.campaigns.toPandas(),
        },
    )[1]
    assert as_multiset(final["counts"]) == as_multiset(expected)
    v5_hour = {r["event_type"]: r["num_events"] for r in final["counts"]
               if r["window_start"] == datetime(2020, 2, 1, 10)}
    assert v5_hour == {1: 1, 2: 1, 3: 2}
    assert not [r for r in final["counts"] if r["window_start"] == datetime(2020, 1, 13, 10)]


def test_dedupe_and_ingest_keep_each_row_once(runs):
    _, _, _, _, _, snapshots = runs
    for snap in snapshots:
        distinct = set(snap["received"])
        assert sorted(map(tuple, snap["dedupe"])) == sorted(distinct)
        clean = [tuple(r)[:7] for r in snap["clean"]]
        assert len(clean) == len(set(clean))
        assert len(clean) + len(snap["quarantine"]) == len(distinct)
        assert all(r["event_date"] == r["event_time"].date() for r in snap["clean"])
    reasons = {r["reason"] for r in snapshots[-1]["quarantine"]}
    assert reasons <= {"null_page", "unknown_page", "unknown_event_type"}


def test_rerun_without_new_files_changes_nothing(spark, runs):
    cs, landing, root, _, ingest_root, snapshots = runs
    jobs.keep_visit_tables(cs, landing, root)
    ingest.ingest_events(cs, landing, ingest_root)
    assert as_multiset(visit_summary_table(spark, root).collect()) == as_multiset(
        snapshots[-1]["summary"]
    )
    assert as_multiset(ingest.clean_events(spark, ingest_root).collect()) == as_multiset(
        snapshots[-1]["clean"]
    )


def test_replaying_a_batch_is_idempotent(spark, tmp_path):
    cs = edge_clickstream(spark)
    root = str(tmp_path / "replay")
    batches = _batches()
    for i, rows in enumerate(batches):
        frame = edge_clickstream(spark, rows).events
        merge_visit_batch(cs, frame, root, i)
        if i == 1:
            merge_visit_batch(cs, frame, root, i)
    received = [r for rows in batches for r in rows]
    expected = visit_summary(edge_clickstream(spark, received))
    assert _same(visit_summary_table(spark, root), expected)
    assert _same(product_stats_table(spark, root), product_stats(edge_clickstream(spark, received)))
    stored = versions.all_versions(spark, f"{root}/events", EVENT_COLUMNS)
    assert stored.count() == len(set(received))


def test_compaction_keeps_the_content(spark, tmp_path, monkeypatch):
    cs, root = edge_clickstream(spark), str(tmp_path)
    batches = _batches()

    def merge(i):
        merge_visit_batch(cs, edge_clickstream(spark, batches[i]).events, root, i, products=False)
        received = [r for rows in batches[: i + 1] for r in rows]
        return visit_summary(edge_clickstream(spark, received))

    merge(0)
    expected = merge(1)
    files = len(visit_summary_table(spark, root).inputFiles())

    def stops_midway(df, location):
        materialized(df, location)
        raise RuntimeError("stopped")

    materialized = sinks.materialize
    monkeypatch.setattr(sinks, "materialize", stops_midway)
    with pytest.raises(RuntimeError, match="stopped"):
        compact_visit_summary(spark, root)
    monkeypatch.undo()
    assert _same(visit_summary_table(spark, root), expected)

    compact_visit_summary(spark, root)
    table = visit_summary_table(spark, root)
    assert _same(table, expected)
    compacted = versions.all_versions(spark, f"{root}/visit_summary", ["visit_id"])
    assert compacted.count() == expected.count()  # no superseded rows are left
    written = sorted(tmp_path.rglob("visit_summary_compacted/**/*.parquet"))
    compact_visit_summary(spark, root)
    assert sorted(tmp_path.rglob("visit_summary_compacted/**/*.parquet")) == written
    assert len([f for f in written if "through_1" in str(f)]) == 2 <= files  # the stopped run's and this one's

    merge(1)  # delivered again
    assert _same(visit_summary_table(spark, root), expected)
    expected = merge(2)
    assert _same(visit_summary_table(spark, root), expected)
    compact_visit_summary(spark, root)
    assert _same(visit_summary_table(spark, root), expected)


def test_file_with_other_column_types_fails_the_load(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    wrong = pa.table({"visit_id": ["x"], "page_id": ["not a number"]})
    pq.write_table(wrong, str(landing / "part-0000.parquet"))
    with pytest.raises(Exception):
        ingest.ingest_events(edge_clickstream(spark), str(landing), str(tmp_path / "out"))


WHOLE_TABLE_RUNS = [
    ("ingest_visit_events", ingest.ingest_visit_events_job, ingest.INGEST_VISIT_EVENTS_SQL),
    ("dedupe_events_stream", jobs.dedupe_events_stream_job, jobs.DEDUPE_EVENTS_STREAM_SQL),
    ("event_counts_stream", jobs.event_counts_stream_job, jobs.EVENT_COUNTS_STREAM_SQL),
    ("compact_visit_summary", jobs.compact_visit_summary_job, jobs.VISITS_PER_DAY_SQL),
]


@pytest.mark.parametrize("name,job,sql", WHOLE_TABLE_RUNS, ids=[r[0] for r in WHOLE_TABLE_RUNS])
def test_whole_table_runs_match_sql(spark, data_root, name, job, sql):
    path = str(data_root / "sf0.001")
    df = job(spark, path)
    columns, expected = duck_rows(sql, path=path)
    assert df.columns == columns
    assert as_multiset(df.collect()) == as_multiset(expected)


def test_visit_streams_match_batch_tables(spark, data_root):
    from shoptrail.sources.tables import load_clickstream

    path = str(data_root / "sf0.001")
    cs = load_clickstream(spark, path)
    assert _same(jobs.visit_summary_stream_job(spark, path), visit_summary(cs))
    assert _same(jobs.visit_summary_upsert_job(spark, path), visit_summary(cs))
    assert _same(jobs.product_stats_stream_job(spark, path), product_stats(cs))


def test_merge_reads_only_the_days_of_its_visits(spark, tmp_path):
    root = str(tmp_path)
    rows = edge_clickstream(spark).events
    # A visit that goes on 40 days after it began, made up for the test.
    later = rows.where("visit_id = 'v1'").limit(1).selectExpr(
        *(c for c in EVENT_COLUMNS if c not in ("sequence_number", "event_time")),
        "99 AS sequence_number", "event_time + INTERVAL 40 DAYS AS event_time",
    )
    events = rows.unionByName(later)
    merge_visit_batch(edge_clickstream(spark), events, root, 0)
    own = events.where("visit_id = 'v1'")
    stored = stored_rows(spark, root, own.select("visit_id").distinct(), before=1)
    assert _same(stored, own.distinct())
    days = {str(d) for (d,) in own.select(F.to_date("event_time")).distinct().collect()}
    plan = stored._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "PartitionFilters: [" in line and "event_date" in line)
    read = set(re.findall(r"\d{4}-\d\d-\d\d", scan.split("PartitionFilters: [")[1].split("]")[0]))
    assert read == days and len(days) == 2


def test_late_rows_are_kept_and_late_copies_are_not(spark, tmp_path):
    """A new row that lands days behind the newest one is stored and counted, its copy isn't."""
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing_old").mkdir()
    new, old, other = event_rows()[:3]
    newest = _received(new, datetime(2020, 6, 1))
    late = _received(old, old[5] + timedelta(hours=1))
    _land(tmp_path / "landing_old", 0, [other])  # a sibling folder that isn't read
    for i, rows in enumerate([[newest], [late], [late, newest]]):
        _land(tmp_path / "landing", i, rows)
        for run in (jobs.dedupe_events, jobs.event_counts):
            name = run.__name__
            stream = event_stream(spark, f"{tmp_path}/landing")
            run(stream, f"{tmp_path}/{name}", f"{tmp_path}/{name}_checkpoint")
    stored = spark.read.parquet(f"{tmp_path}/dedupe_events").select(*EVENT_COLUMNS)
    assert sorted(map(tuple, stored.collect())) == sorted([newest, late])
    counts = jobs.event_counts_table(spark, f"{tmp_path}/event_counts")
    assert counts.agg(F.sum("num_events")).first()[0] == 1  # the newest came over 7 days late


def test_rejected_row_is_stored_once(spark, tmp_path):
    """A row without a page that is delivered in two batches is quarantined once."""
    cs, row = edge_clickstream(spark), event_rows()[0]
    bad = (*row[:2], None, *row[3:])
    (tmp_path / "landing").mkdir()
    for i in range(2):
        _land(tmp_path / "landing", i, [bad, row])
        ingest.ingest_events(cs, f"{tmp_path}/landing", f"{tmp_path}/tables")
    rejected = ingest.quarantined_events(spark, f"{tmp_path}/tables").collect()
    assert [r["reason"] for r in rejected] == ["null_page"]
    assert ingest.clean_events(spark, f"{tmp_path}/tables").count() == 1


@pytest.mark.parametrize("column", EVENT_COLUMNS)
def test_file_without_a_column_fails_the_load(spark, tmp_path, column):
    (tmp_path / "landing").mkdir()
    _land(tmp_path / "landing", 0, event_rows()[:2])
    path = f"{tmp_path}/landing/part-0000.parquet"
    pq.write_table(pq.read_table(path).drop_columns([column]), path)
    with pytest.raises(Exception, match=f"no column {column}"):
        ingest.ingest_events(edge_clickstream(spark), f"{tmp_path}/landing", f"{tmp_path}/tables")


def test_files_per_date_do_not_follow_the_tasks(spark, tmp_path):
    day = F.to_date(F.lit("2020-01-01"))
    rows = spark.range(1000).repartition(50).withColumn("event_date", day)
    versions.write_version(rows, f"{tmp_path}/t", 0, ["event_date"])
    assert len(list(tmp_path.rglob("part-*.parquet"))) == 1


def test_a_backlog_of_files_is_merged_in_a_few_batches(spark, tmp_path, data_root, monkeypatch):
    path = str(data_root / "sf0.001")
    for name in ("shop_users", "page_hierarchy", "event_identifier", "campaign_identifier"):
        (tmp_path / f"{name}.parquet").symlink_to(data_root / "sf0.001" / f"{name}.parquet")
    load_clickstream(spark, path).events.repartition(9).write.parquet(str(tmp_path / "visit_events.parquet"))
    merged = []

    def merge(cs, batch, root, batch_id, *rest):
        merged.append(batch_id)
        merge_visit_batch(cs, batch, root, batch_id, *rest)

    monkeypatch.setattr(jobs, "merge_visit_batch", merge)
    found = jobs.visit_summary_upsert_job(spark, str(tmp_path))
    assert _same(found, visit_summary(load_clickstream(spark, path)))
    assert merged == [0, 1, 2]
