"""Events put back in order: a buffer per key that event-time timers release.

Messages arrive late and out of order.  ``in_order`` holds each key's events in
the state store until the watermark has passed them, and then hands them, in
order, to a step function that keeps one small state per key.  So the results
don't depend on the order of arrival or on where a micro-batch ends, as long as
no event is later than the allowed lateness.  A restart finds buffer, state and
timers in the checkpoint.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

from shaftwatch.streaming.runner import run_available_now

#: (state or None, event) -> (new state, output rows)
Step = Callable[[tuple | None, Row], tuple[tuple, Iterable[Row]]]
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class _Buffer(StatefulProcessor):
    """Buffer and states of a group of keys; ``current`` lists the keys' states, of which a key's last one holds."""

    def __init__(self, event_schema: StructType, state_schema: str, key: str, order: list[str], step: Step):
        self.event_schema, self.state_schema, self.key = event_schema, state_schema, key
        self.order, self.step = order, step

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", self.event_schema)
        self.current = handle.getListState("current", f"state_key string, {self.state_schema}")

    def _wake_at(self, microseconds: int) -> None:
        self.handle.registerTimer(max(microseconds // 1000 + 1, 1))

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        names = self.event_schema.fieldNames()
        new = [tuple(row[name] for name in names) for row in rows if row["us"] is not None]
        if new:
            self.waiting.appendList(new)
            self._wake_at(min(event[names.index("us")] for event in new))
        return iter(())

    def handleExpiredTimer(self, key: Any, timerValues: Any, expiredTimerInfo: Any) -> Iterator[Row]:
        passed, names = timerValues.getCurrentWatermarkInMs() * 1000, self.event_schema.fieldNames()
        us, kind = names.index("us"), Row(*names)
        ready, later = [], []
        for event in self.waiting.get():
            (ready if event[us] < passed else later).append(event)
        if not ready:
            return
        if later:
            self.waiting.put(later)
            self._wake_at(min(event[us] for event in later))
        else:
            self.waiting.clear()
        places = [names.index(c) for c in self.order]
        ready.sort(key=lambda event: [(event[i] is None, event[i]) for i in places])  # ids of different keys may be null
        stored = list(self.current.get())
        states, changed = {name: tuple(state) for name, *state in stored}, {}
        for event in map(lambda values: kind(*values), ready):
            name = event[self.key]
            changed[name], out = self.step(changed.get(name, states.get(name)), event)
            yield from out
        states |= changed
        if len(stored) + len(changed) > 2 * len(states):
            self.current.put([(name, *state) for name, state in states.items()])
        else:
            self.current.appendList([(name, *state) for name, state in changed.items()])


def in_order(events: DataFrame, key: str, order: list[str], step: Step, state: str, output: str,
             lateness: str | None = "3 days", groups: int | None = None) -> DataFrame:
    """Stream of what ``step`` makes of each key's ``events``, taken in ``order``.

    ``events`` has the column at, the event time that moves the watermark, and
    us, the microseconds at which an event counts; ``order`` starts with us and
    has no nulls.  Rows without us only move the clock.  ``lateness`` is None
    for events that have a watermark already.

    Every group of keys costs some calls to the state store and a timer.  By
    default each key is a group; many keys with few events each are better dealt
    out to a fixed number of ``groups``.
    """
    kept = StructType([f for f in events.schema if f.name != "at"])
    timed = events.withWatermark("at", lateness) if lateness else events
    group = F.pmod(F.xxhash64(key), F.lit(groups)) if groups else F.col(key)
    return (timed.withColumn("key_group", group).groupBy("key_group")
            .transformWithState(_Buffer(kept, state, key, order, step), output, "append", "EventTime"))


def cool_down(seconds: float, id_column: str, output: Row) -> Step:
    """Step that drops events less than ``seconds`` after the last one kept.

    The state is time and id of the last event kept; further rows of the same event are kept with it.
    """
    gap = round(seconds * 1_000_000)

    def step(state: tuple | None, event: Row) -> tuple[tuple | None, Iterable[Row]]:
        now = event.us, event[id_column]
        if state and now != tuple(state) and event.us - state[0] < gap:
            return state, ()
        return now, [output(*[event[c] for c in output])]

    return step


def clock(spark: SparkSession, out_dir: str, key: str) -> DataFrame:
    """A stream of the times that ``advance_clock`` states, to be added to the events.

    Where no message comes any more, timers would wait for ever; the clock lets them expire.
    """
    path = os.path.join(out_dir, "clock")
    advance_clock(spark, out_dir, "1970-01-01 00:00:00")  # the folder must exist; an old time changes nothing
    return spark.readStream.schema("at timestamp").parquet(path).withColumn(key, F.lit(""))


def advance_clock(spark: SparkSession, out_dir: str, time: str) -> None:
    """State that it is ``time`` (UTC): events at or after it less the lateness may no longer be older."""
    at = datetime.fromisoformat(time).replace(tzinfo=timezone.utc)
    (spark.createDataFrame([(int(at.timestamp()) * 1_000_000,)], "us long").select(F.timestamp_micros("us").alias("at"))
     .coalesce(1).write.mode("append").parquet(os.path.join(out_dir, "clock")))


def run_in_order(stream: DataFrame, out_dir: str, on_batch: Callable[[DataFrame, int], None]) -> None:
    """Process what is available now with buffers, states and timers in RocksDB."""
    conf = stream.sparkSession.conf
    before = conf.get(_PROVIDER, None)
    conf.set(_PROVIDER, _ROCKSDB)
    try:
        run_available_now(stream, os.path.join(out_dir, "_checkpoint"), on_batch)
    finally:
        if before is None:
            conf.unset(_PROVIDER)
        else:
            conf.set(_PROVIDER, before)
