from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tabflow import cli
from tabflow.operators.calls import call_rate, call_totals
from tabflow.plans.monitoring import live_panels
from tabflow.sources.frames import read_dataset
from tabflow.streaming.live_table import LiveTable
from tests.support import assert_same_rows, collect_sorted_rows


def write_and_stream_calls(workspace, calls_df):
    calls_df.coalesce(1).write.mode("append").parquet(
        workspace.path("api_calls.parquet")
    )
    return live_panels.stream_calls(
        workspace.spark, workspace.root.path, files_per_batch=1
    )


def test_panels_match_batch_results_after_late_data_and_restart(
    spark, workspace, tiny_dir
):
    calls_df = read_dataset(spark, tiny_dir, "api_calls")
    for bucket in (0, 1):
        write_and_stream_calls(
            workspace, calls_df.filter(pmod(F.hash("logged_at"), lit(2)) == bucket)
        )
        assert (
            cli.main(
                [
                    "--workspace",
                    workspace.root.path,
                    "monitor-calls",
                    workspace.path("api_calls.parquet"),
                    "--once",
                ]
            )
            == 0
        )
    for name, aggregation in live_panels.PANELS.items():
        assert_same_rows(
            live_panels.get_panel(workspace, name).read().collect(),
            aggregation.of(calls_df).collect(),
        )


@pytest.mark.parametrize("fatal", [0, 1], ids=["before compaction", "after compaction"])
def test_batch_replay_and_compaction_do_not_double_count(
    workspace, table, monkeypatch, fatal
):
    live_table = LiveTable(
        workspace, "totals", call_totals({"status": "status"}), compact_every=2
    )
    original_store = LiveTable._store
    for statuses in ([200, 500], [200], [404]):
        stream_df = write_and_stream_calls(
            workspace,
            table(
                live_panels.CALLS_SCHEMA, [{"status": status} for status in statuses]
            ),
        )

    def store_then_fail(self, batch_df, batch_id):
        original_store(self, batch_df, batch_id)
        if batch_id == fatal:
            raise OSError("the application died")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(LiveTable, "_store", store_then_fail)
        live_table.follow(stream_df).awaitTermination()
    live_table.follow(stream_df).awaitTermination()
    assert collect_sorted_rows(
        live_table.read(), "label", "calls", "share_percent"
    ) == [("200", 2, 50), ("404", 1, 25), ("500", 1, 25)]


def test_late_call_is_counted_statelessly_and_rewrites_only_its_partition(
    workspace, table
):
    live_table = LiveTable(workspace, "rate", call_rate([]), compact_every=1)
    noon = datetime(2025, 1, 1, 12, tzinfo=UTC)
    file_sets = []
    for day_offsets in ([0, 1, 400], [0]):
        calls_df = table(
            live_panels.CALLS_SCHEMA,
            [{"started_at": noon + timedelta(days=offset)} for offset in day_offsets],
        )
        query = live_table.follow(write_and_stream_calls(workspace, calls_df))
        query.awaitTermination()
        file_sets.append(set(live_table.read().inputFiles()))
    assert [row[1] for row in collect_sorted_rows(live_table.read())] == [2, 1, 1]
    assert (len(file_sets[0]), len(file_sets[1]), len(file_sets[0] & file_sets[1])) == (
        3,
        3,
        2,
    )
    assert query.lastProgress["stateOperators"] == []
