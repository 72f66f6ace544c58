"""Streams of site and app events: each event is stored once, also across restarts."""

from __future__ import annotations

from datetime import datetime, timedelta

from chronofeat.session import new_run_dir
from chronofeat.sources.tables import INTERACTIONS
from chronofeat.streaming import interactions

START = datetime(2022, 1, 1)


def event(event_id: int, day: float, text: str = "", customer: int | None = 1, received: float | None = None):
    """A made-up event of a day, received at once or on another day."""
    at = START + timedelta(days=day)
    return (event_id, customer, "s", "view", None, at, START + timedelta(days=day if received is None else received), None, "web", text)


def land(spark, rows, folder: str, name: str) -> None:
    spark.createDataFrame(rows, INTERACTIONS).repartition(3).write.parquet(f"{folder}/{name}")


def test_each_event_is_stored_once(spark):
    run = new_run_dir(spark, "test-interactions")
    batches = [[event(1, 1, "first"), event(1, 1, "again", received=2), event(2, 1, customer=None), event(2, 1, "later", received=1.5)],
               [event(1, 1, "next batch", received=3), event(3, 0, "late", received=3), event(3, 0, "late again", received=3.5)],
               [], [event(4, 8), event(2, 1, received=8), event(1, 1, "memory is over", received=20)]]
    for k, rows in enumerate(batches):
        land(spark, rows, f"{run}/landing", f"batch{k}")
        # Started anew for each batch, as after a stop.
        interactions.start_interaction_ingest(spark, f"{run}/landing/*", f"{run}/events", f"{run}/checkpoint").awaitTermination()
    stored = sorted((r.event_id, r.search_text) for r in interactions.read_interactions(spark, f"{run}/events").collect())
    assert stored == [(1, "first"), (1, "memory is over"), (2, ""), (3, "late"), (4, "")]


def test_replayed_batch_replaces_itself(spark):
    path = new_run_dir(spark, "test-replay")
    for batch_id, rows in ((0, [event(1, 1)]), (1, [event(1, 1, received=2), event(2, 2)]), (1, [event(1, 1, received=2), event(2, 2)])):
        interactions.add_batch(spark.createDataFrame(rows, INTERACTIONS), batch_id, path)
    assert sorted(r.event_id for r in interactions.read_interactions(spark, path).collect()) == [1, 2]
