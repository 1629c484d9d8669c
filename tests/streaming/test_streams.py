"""Tests that streams match a single batch run despite out-of-order input and restarts."""

import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from dimlake.jobs.web_sales import load_sales
from dimlake.lake import LakeTable
from dimlake.plans.dimensions import dim_customer_history
from dimlake.queries import streams
from dimlake.sources.schemas import ORDERS, Field, Schema
from dimlake.sources.tables import read_table, stream_table, table_path
from dimlake.streaming import upkeep
from dimlake.streaming.inbox import TriggerConfig, ParquetSink, apply_batches
from dimlake.streaming.ingest import ingest_lines, stream_text_files
from tests.support.odd_tables import EDGE_CASE_ROWS, create_arrow_table
from tests.support.results import assert_matches_sql, assert_rows


class FileStreamSource:
    """A test source that appends one Parquet file per chunk and reads one file per micro-batch."""

    def __init__(self, spark, folder, name):
        self.name = name
        self.path = Path(table_path(folder, name))
        self.path.mkdir()
        self.stream = stream_table(spark, folder, name, files_per_batch=1)

    def deliver(self, *chunks):
        for rows in chunks:
            temp_path = self.path / "_unfinished"
            pq.write_table(create_arrow_table(self.name, rows), temp_path)
            temp_path.rename(self.path / f"{len(list(self.path.iterdir()))}.parquet")

    def pieces(self, num_chunks=3):
        rows = random.Random(1).sample(
            EDGE_CASE_ROWS[self.name], len(EDGE_CASE_ROWS[self.name])
        )
        return [rows[start::num_chunks] for start in range(num_chunks)]


def remove_last_checkpoint_commit(folder):
    """Delete the latest checkpoint commit to simulate a crash just before the batch completed."""
    commits_dir = Path(folder, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def interrupt_before_commit(run_stream, table):
    def fail_commit(pending_commit):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table.log, "commit", fail_commit)
        run_stream()


def test_lines_are_ingested_exactly_once_across_restarts(spark, datasets, folder):
    source = FileStreamSource(spark, folder, "landing_lines")
    target_path = f"{folder}/orders"
    orders_df = source.stream.filter("dataset = 'orders'").drop("dataset")
    first_chunk, *remaining_chunks = source.pieces()
    source.deliver(first_chunk)
    ingest_lines(orders_df, ORDERS, target_path)
    remove_last_checkpoint_commit(target_path)
    source.deliver(*remaining_chunks)
    valid_df, quarantine_df = ingest_lines(orders_df, ORDERS, target_path)

    assert_matches_sql(
        valid_df.toArrow(), datasets["odd"], streams.STREAM_INGEST_FILES_SQL
    )
    input_rows = [row for row in EDGE_CASE_ROWS["landing_lines"] if row[2] == "orders"]
    assert valid_df.count() + quarantine_df.count() == len(input_rows)


def test_plain_text_files_are_ingested(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.tbl").write_text("1|\nx|\n")
    lines_df = stream_text_files(spark, f"{tmp_path}/landing")
    valid_df, quarantine_df = ingest_lines(
        lines_df, Schema(Field("k", "int")), f"{tmp_path}/table"
    )
    assert_rows(valid_df, [("a.tbl", 1)])
    assert_rows(quarantine_df, [("a.tbl", "k", "bad_number", "x|")])


def test_late_changes_do_not_overwrite_newer_rows_or_undo_deletes(
    spark, datasets, folder
):
    source = FileStreamSource(spark, folder, "web_sales_changes")
    sales = load_sales(
        read_table(spark, datasets["odd"], "web_sales"), f"{folder}/sales", True
    )

    def run_stream():
        return upkeep.apply_sale_changes(source.stream, sales, f"{folder}/inbox")

    changes = EDGE_CASE_ROWS["web_sales_changes"]
    latest_changes = [change for change in changes if change[0] in (10, 20, 32)]
    source.deliver(latest_changes)
    interrupt_before_commit(run_stream, sales)
    remove_last_checkpoint_commit(f"{folder}/inbox")
    source.deliver([change for change in changes if change not in latest_changes])
    quarantine_df = run_stream()

    assert_matches_sql(
        sales.read().toArrow(), datasets["odd"], streams.STREAM_APPLY_CHANGES_SQL
    )
    assert_rows(quarantine_df.select("operation"), [(None,), ("u",), ("X",)])
    run_stream()
    assert sales.version == 3


def test_customer_scd2_is_independent_of_batch_boundaries(spark, datasets, folder):
    source = FileStreamSource(spark, folder, "customer_history")
    customers_df, history_df = (
        read_table(spark, datasets["odd"], t) for t in ("oltp_customer", source.name)
    )
    dimension = LakeTable.create_from(
        dim_customer_history(customers_df, history_df.limit(0)), f"{folder}/dim"
    )

    def run_stream():
        upkeep.maintain_customer_history(source.stream, dimension, f"{folder}/inbox")

    first_chunk, *remaining_chunks = source.pieces()
    source.deliver(first_chunk)
    run_stream()
    remove_last_checkpoint_commit(f"{folder}/inbox")
    source.deliver(*remaining_chunks)
    run_stream()

    versions_df = dimension.read().select(
        "customer_key", "segment", "valid_from", "valid_to", "is_current"
    )
    assert_matches_sql(
        versions_df.toArrow(), datasets["odd"], streams.STREAM_SCD2_MAINTAIN_SQL
    )
    assert dimension.version == 4


def test_running_stream_applies_batches_as_they_arrive(spark, folder):
    source = FileStreamSource(spark, folder, "region")
    seen = []
    deadline = time.monotonic() + 120

    def process_batch(batch_df, batch):
        seen.append(batch_df.first().r_name)
        if len(seen) == 1:
            source.deliver([(1, "second")])

    source.deliver([(0, "first")])
    trigger = TriggerConfig(
        lambda: len(seen) < 2 and time.monotonic() < deadline, poll_seconds=0.2
    )
    apply_batches(
        source.stream, f"{folder}/inbox", process_batch, lambda stream_id: -1, trigger
    )
    assert seen == ["first", "second"]
    assert not spark.streams.active


def test_idle_polls_do_not_invoke_sink_callback(spark, folder):
    source = FileStreamSource(spark, folder, "region")
    counts = []
    idle_polls = iter(range(20, -1, -1))
    sink = ParquetSink(source.stream, f"{folder}/sink", [])
    deadline = time.monotonic() + 120

    def should_continue():
        return next(idle_polls) if 1 in counts else time.monotonic() < deadline

    source.deliver([(0, "only")])
    sink.fill(
        TriggerConfig(should_continue, poll_seconds=0.1),
        lambda: counts.append(sink.read().count()),
    )
    assert counts[-1] == 1 and len(counts) <= 3
