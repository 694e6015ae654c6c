"""Streaming upserts over several micro-batches and a restart equal the batch result."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shopvalue import jobs
from shopvalue.streaming import jobs as sj

from tests.conftest import data_dir


def _diff(a, b):
    return a.exceptAll(b).count() + b.exceptAll(a).count()


def test_batches_in_any_order_with_restart(spark, scratch_dir):
    source = data_dir("sf0.001")
    events = jobs.events(spark, source)
    arrivals = os.path.join(scratch_dir, "arrivals")
    # Later shards arrive first, so late rows and re-sent copies land out of order.
    quarter = F.date_format(F.try_to_date(F.substring("source_table", -8, 8), "yyyyMMdd"), "yyyyQ")
    parts = sorted(r[0] or "none" for r in events.select(quarter).distinct().collect())[::-1]
    state = os.path.join(scratch_dir, "stream-state")
    base = traffic = None
    for i, part in enumerate(parts):
        chunk = events.where(F.coalesce(quarter, F.lit("none")) == part)
        chunk.write.mode("error").parquet(os.path.join(arrivals, f"part={i:03d}"))
        if i in (len(parts) // 2, len(parts) - 1):
            base = sj.streaming_transaction_base(spark, arrivals, state, max_files_per_trigger=2)
            traffic = sj.streaming_monthly_traffic(spark, arrivals, state, max_files_per_trigger=2)
    want = jobs.transaction_base(spark, source).drop("transaction_event_key")
    assert _diff(base.drop("transaction_event_key").select(*want.columns), want) == 0
    assert _diff(traffic, jobs.monthly_traffic(spark, source)) == 0
