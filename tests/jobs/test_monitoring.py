from millrace.jobs.monitoring import queries
from millrace.sources.tables import TIP_LOG
from tests.support.rows import collect_tuples


def test_runtime_metrics_report_input_rows_and_state_size_per_stream(spark, data):
    metrics_df = queries.runtime_metrics(spark, data)
    record_count = TIP_LOG.read(spark, data).count()
    input_rows = dict(
        collect_tuples(metrics_df.groupBy("stream_name").sum("input_rows"))
    )
    assert input_rows == {"tips_ingest": record_count, "tips_counts": record_count}
    state_bytes = dict(
        collect_tuples(metrics_df.groupBy("stream_name").max("state_memory_bytes"))
    )
    assert state_bytes["tips_counts"] > state_bytes["tips_ingest"] == 0
    state_rows = dict(
        collect_tuples(metrics_df.groupBy("stream_name").max("state_rows"))
    )
    assert state_rows["tips_counts"] > state_rows["tips_ingest"] == 0


def test_console_streams_print_batches_and_report_plans(spark, data, capsys):
    report = {
        name: details
        for name, *details in collect_tuples(queries.console_watch(spark, data))
    }
    stateful_operators = {
        "window_counts": "StateStoreSave",
        "unique_users": "StreamingDeduplicate",
        "order_lines": "StreamingSymmetricHashJoin",
    }
    assert all(
        operator in report[name][-1] for name, operator in stateful_operators.items()
    )
    assert report["window_counts"][:2] == ["update", TIP_LOG.read(spark, data).count()]
    stdout = capsys.readouterr().out
    assert all(column in stdout for column in ("tip_count|", "user_id|", "product_id|"))
