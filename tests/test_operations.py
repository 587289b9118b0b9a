import datetime as dt
import json
import os

import pytest

from shaftwatch.plans import operations as O
from tests.conftest import data_root
from tests.support import assert_same_rows, duck, spark_rows


def _brute(base):
    rows = duck(base).execute("""SELECT msg_offset, ingest_ts, payload FROM sensor_messages
        WHERE starts_with(topic, 'mine/sensor/data/') ORDER BY ingest_ts, msg_offset""").fetchall()
    state, last_note, out = 0, None, []
    for off, ingest, payload in rows:
        try:
            doc = json.loads(payload)
        except (TypeError, ValueError):
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("timestamp"), str):
            continue
        try:
            ts = dt.datetime.fromisoformat(doc["timestamp"])
        except ValueError:
            continue
        ingest = ingest.astimezone(dt.timezone.utc).replace(tzinfo=None)
        delay = (ingest - ts) // dt.timedelta(milliseconds=1)
        new = 1 if delay > 5000 else (0 if delay <= 2500 else state)
        if new != state:
            state = new
            notified = last_note is None or (ingest - last_note).total_seconds() >= 300
            if notified:
                last_note = ingest
            out.append((off, ingest, "RAISE" if new else "CLEAR", delay, notified))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_delay_alarm_matches_brute_force(spark, folder):
    base = os.path.join(data_root(), folder)
    want = _brute(base)
    assert_same_rows(spark_rows(O.feed_delay_alarm(spark, base)), want)
    assert want
