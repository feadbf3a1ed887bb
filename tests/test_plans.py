"""Physical plans: built-in expressions only, one shuffle for the bar
aggregate, pruned and pushed-down scans, top-k without a full sort."""

import datetime as dt

from tickbars.operators import bars as bar_ops
from tickbars.plans import batch


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_no_python_in_any_batch_job(spark, sf001):
    for job in (batch.trades_normalized, batch.frames_to_bars, batch.batch_counts, batch.bars_reconcile,
                batch.partial_bar_audit, batch.late_trades, batch.frame_kind_counts):
        text = plan(job(spark, sf001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_bar_aggregate_is_one_hash_aggregate_with_one_shuffle(spark, sf001):
    text = plan(bar_ops.ohlcv(spark.read.parquet(f"{sf001}/trade_ticks.parquet")))
    assert text.count("Exchange hashpartitioning") == 1
    assert "HashAggregate" in text and "SortAggregate" not in text
    assert "ReadSchema: struct<seq:bigint,s:string,p:double,t:bigint,v:double>" in text


def test_top_k_reads_do_not_sort_the_table(spark, sf001):
    assert "TakeOrderedAndProject" in plan(batch.bars_latest(spark, sf001))
    text = plan(batch.bars_latest_for_symbol(spark, sf001))
    assert "TakeOrderedAndProject" in text and "PushedFilters: [IsNotNull(symbol), EqualTo(symbol," in text


def test_decoding_runs_once_per_message(spark, sf001):
    text = optimized(batch.accepted_trades(spark, sf001))
    assert text.count("parseJson") == 1
