"""Greedy, order-dependent folds: cooldown suppression and sustained runs.

Both are sequential per key.  They are made parallel in two ways:

* cooldown - split into time chunks; each chunk's effect is summarised for
  every state it can be entered in, a walk over the small summaries fixes the
  actual entry of each chunk, and each chunk is then marked independently
  (see ``cooldown_flags``);
* sustained runs - split and summarised in the same way.  In the exact mode
  the break points are found with chunked window scans (``operators.scan``),
  and each segment between them is folded by itself.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shaftwatch.operators.scan import running_last


def _segment_scan(df: DataFrame, group_cols: list[str], ts_col: str,
                  id_col: str, step, init, out_schema: T.StructType,
                  partitions: int | None = None) -> DataFrame:
    """Run ``step`` over every group of ``group_cols`` in (ts, id) order.

    ``step(state, t_us, row_index, pdf) -> (state, keep, extra)`` is called
    per row; ``init()`` gives the state at the start of a group.  Only numpy
    and pandas are used on executors.
    """
    n = partitions or int(df.sparkSession.conf.get(
        "spark.sql.shuffle.partitions"))
    ordered = (df.repartition(n, *group_cols)
               .sortWithinPartitions(*group_cols, ts_col, id_col))
    names = [f.name for f in out_schema.fields]

    def scan(batches):
        last_key, state = None, None
        for pdf in batches:
            if pdf.empty:
                continue
            naive = pd.to_datetime(pdf[ts_col], utc=True).dt.tz_convert(None)
            t = naive.to_numpy().astype("datetime64[us]").astype("int64")
            # A null key arrives as NaN, which never equals itself.
            keys = list(zip(*[[None if v != v else v for v in pdf[c].tolist()]
                              for c in group_cols]))
            keep = np.zeros(len(pdf), dtype=bool)
            extra = [None] * len(pdf)
            for i in range(len(pdf)):
                if keys[i] != last_key:
                    last_key, state = keys[i], init()
                state, keep[i], extra[i] = step(state, t[i], i, pdf)
            out = pdf[keep].copy()
            out["_extra"] = [e for e, k in zip(extra, keep) if k]
            yield out.reindex(columns=names[:-1] + ["_extra"]).rename(
                columns={"_extra": names[-1]})

    return ordered.mapInPandas(scan, out_schema)


def _batch_helpers():
    """Helpers for the chunked folds, created per call so that executors
    receive them by value and need only numpy, pandas and pyarrow.
    """
    def _groups(batches, group_cols: list[str]):
        """Whole groups of sorted Arrow batches: (table, start of each group, end of the last).

        The last group of a batch may go on in the next one, so it is carried over.
        """
        carry = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if carry is not None:
                table = pa.concat_tables([carry, table])
            if not table.num_rows:
                continue
            change = np.zeros(table.num_rows, dtype=bool)
            change[0] = True
            for c in group_cols:
                v = table[c].to_pandas().to_numpy()
                change[1:] |= (v[1:] != v[:-1]) & ~(pd.isna(v[1:]) & pd.isna(v[:-1]))
            starts = np.flatnonzero(change)
            carry = table.slice(starts[-1])
            if len(starts) > 1:
                yield table.slice(0, starts[-1]), starts[:-1]
        if carry is not None:
            yield carry, np.array([0])

    def _micros(table: pa.Table, column: str) -> np.ndarray:
        return table[column].cast(pa.int64()).to_numpy()

    return _groups, _micros


def _with_entries(rows: DataFrame, entries: DataFrame, grp: list[str], order: list[str]) -> DataFrame:
    """Sorted rows with how their chunk is entered.

    ``rows`` are dealt out by ``grp`` already, so only the few entries move.
    """
    return (rows.join(entries.hint("shuffle_hash"), grp, "left")
            .sortWithinPartitions(*grp, *order))


def cooldown_flags(df: DataFrame, keys: list[str], ts_col: str, id_col: str,
                   seconds: float, flag: str = "emitted") -> DataFrame:
    """Add ``flag``: true when the row is emitted by a greedy cooldown.

    A row is emitted when no row of its key was emitted before, or the last
    emitted one is at least ``seconds`` older; suppressed rows do not reset
    the clock.  Rows are taken in (ts, id) order.

    Exact and split into time chunks (hours, or days for cooldowns over five
    minutes), so neither a key nor a long burst is folded by one task.  All
    rows are dealt out once, by key and chunk:

    1. chunks with rows near one of their borders give a small summary: the
       clock on leaving, for each way in which the chunk can be entered;
    2. a walk over each key's summaries finds the chunks that are entered with
       the clock running, and how many of their first rows it suppresses;
    3. per chunk, the emitted chain from that entry is marked.
    """
    _groups, _micros = _batch_helpers()
    gap_us = int(round(seconds * 1_000_000))
    unit, length_us = ("hour", 3_600_000_000) if seconds <= 300 else ("day", 82_800_000_000)
    part_keys = list(keys) if keys else ["_all"]
    d = df.withColumn("_chunk", F.date_trunc(unit, F.col(ts_col)))
    if not keys:
        d = d.withColumn("_all", F.lit(0))
    grp = [*part_keys, "_chunk"]
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = d.repartition(n_parts, *grp)
    key_fields = [d.schema[c] for c in grp]
    longs = T.ArrayType(T.LongType())

    def summarize(batches):
        for table, starts in _groups(batches, grp):
            t, chunk_us = _micros(table, ts_col), _micros(table, "_chunk")
            ends = np.append(starts[1:], table.num_rows)
            near = ((t[starts] < chunk_us[starts] + gap_us)
                    | (t[ends - 1] + gap_us > chunk_us[starts] + length_us))
            heads, exits = [], []
            for a, b in zip(starts[near], ends[near]):
                tt = t[a:b]
                n = len(tt)
                h = int(np.searchsorted(tt, chunk_us[a] + gap_us, side="left"))
                nxt = np.searchsorted(tt, tt + gap_us, side="left").tolist()
                last = list(range(n))
                for i in range(n - 1, -1, -1):
                    if nxt[i] < n:
                        last[i] = last[nxt[i]]
                heads.append(tt[:h].tolist())
                exits.append([int(tt[last[j]] + gap_us) if j < n else -1 for j in range(h + 1)])
            out = table.select(grp).take(pa.array(starts[near]))
            out = (out.append_column("head", pa.array(heads, pa.list_(pa.int64())))
                   .append_column("exits", pa.array(exits, pa.list_(pa.int64()))))
            yield from out.combine_chunks().to_batches()

    def walk(batches):
        key, tau = None, None
        for pdf in batches:
            entered = []
            for now, head, exit_ in zip(zip(*[pdf[c] for c in part_keys]), pdf["head"], pdf["exits"]):
                if now != key:
                    key, tau = now, None
                j = 0 if tau is None else bisect_left(head, tau)
                entered.append(j)
                tau = tau if exit_[j] == -1 else int(exit_[j])
            pdf = pdf[grp].assign(_entry=np.array(entered, dtype="int64"))
            yield pdf[pdf["_entry"] > 0]

    def mark(batches):
        for table, starts in _groups(batches, grp):
            t = _micros(table, ts_col)
            entry = table["_entry"].fill_null(0).to_numpy()
            # A row that long after the one before is emitted whatever came earlier.
            first = np.ones(len(t), dtype=bool)
            first[1:] = t[1:] - t[:-1] >= gap_us
            first[starts] = True
            for a in starts[entry[starts] > 0]:
                first[a] = False
                if a + entry[a] < len(t):
                    first[a + entry[a]] = True
            emitted = first.copy()
            begin = np.flatnonzero(first)
            end = np.append(begin[1:], len(t))
            for a, b in zip(begin[end - begin > 1], end[end - begin > 1]):
                # Rows that the clock suppresses on entering the next chunk end this one.
                stop = np.searchsorted(starts, a, side="right")
                b = min(b, starts[stop]) if stop < len(starts) else b
                i = a
                while i < b:
                    emitted[i] = True
                    i += int(np.searchsorted(t[i:b], t[i] + gap_us, side="left"))
            table = table.drop_columns(["_entry"]).append_column(flag, pa.array(emitted))
            yield from table.combine_chunks().to_batches()

    summaries = rows.sortWithinPartitions(*grp, ts_col, id_col).mapInArrow(
        summarize, T.StructType(key_fields + [T.StructField("head", longs), T.StructField("exits", longs)]))
    entries = (summaries.repartition(n_parts, *part_keys).sortWithinPartitions(*grp)
               .mapInPandas(walk, T.StructType(key_fields + [T.StructField("_entry", T.LongType())])))
    # The join puts the chunk's keys first.
    marked = _with_entries(rows, entries, grp, [ts_col, id_col]).select(*d.columns, "_entry")
    result = marked.mapInArrow(mark, T.StructType(list(d.schema.fields) + [T.StructField(flag, T.BooleanType())]))
    return result.drop("_chunk", *([] if keys else ["_all"]))


def sustained_firings(df: DataFrame, keys: list[str], ts_col: str,
                      id_col: str, holds_col: str, duration_col: str,
                      mode: str = "at_least",
                      max_duration_s: float = 3600.0) -> DataFrame:
    """Rows at which a condition has held for ``duration`` seconds.

    A run is a stretch of consecutive rows (per key, in (ts, id) order) whose
    condition holds.  With ``mode="at_least"`` a row fires when the run so
    far has at least 2 rows and its first ts is not after ts - duration.
    ``mode="exact"`` keeps only the run's points of the last ``duration``
    seconds and fires when at least 2 are kept and the oldest lies exactly at
    ts - duration (the platform's own behaviour).  Either way the run then
    restarts with the next holding row.  Returns the firing rows with
    ``run_start`` (first ts of the run since its last restart).

    In the default mode keys are cut into time chunks at least ten times the
    longest duration (``max_duration_s``) and folded like the cooldown: per
    chunk the exit state for every entry state, a walk over the summaries,
    then per-chunk marking - so no run of a hot key is one task.
    """
    if mode not in ("at_least", "exact"):
        raise ValueError("mode must be 'at_least' or 'exact'")
    if mode == "at_least":
        return _sustained_chunked(df, keys, ts_col, id_col, holds_col,
                                  duration_col, max_duration_s)
    hour = F.date_trunc("hour", F.col(ts_col))
    marked = df.withColumn("_brk", F.when(~F.col(holds_col), F.col(id_col)))
    runs = running_last(marked, keys, hour, [ts_col, id_col], ["_brk"],
                        suffix="_run")
    holding = runs.where(F.col(holds_col)).drop("_brk")
    out_schema = T.StructType(
        list(holding.schema.fields)
        + [T.StructField("run_start", T.TimestampType())])
    dur_idx = holding.columns.index(duration_col)

    def step(state, t, i, pdf):
        start, kept = state
        start = t if start is None else start
        dur_us = float(pdf.iat[i, dur_idx]) * 1_000_000
        kept = [k for k in [*kept, t] if k >= t - dur_us]
        if len(kept) >= 2 and kept[0] == t - dur_us:
            return (None, []), True, pd.Timestamp(int(start), unit="us", tz="UTC")
        return (start, kept), False, None

    scanned = _segment_scan(holding, [*keys, "_brk_run"], ts_col, id_col,
                            step, lambda: (None, []), out_schema)
    return scanned.drop("_brk_run")


def _sustained_chunked(df: DataFrame, keys: list[str], ts_col: str,
                       id_col: str, holds_col: str, duration_col: str,
                       max_duration_s: float) -> DataFrame:
    """Chunked exact fold of sustained runs (see ``sustained_firings``).

    All rows are dealt out once, by key and chunk.  State between chunks is
    "free" (the next holding row starts a run) or "run started at s".  Exit
    codes in summaries: -2 keep the incoming state, -1 free, otherwise the
    start time of the open run.
    """
    _groups, _micros = _batch_helpers()
    columns = df.columns
    unit = "hour" if max_duration_s * 10 <= 3600 else "day"
    grp = [*keys, "_chunk"]
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    d = df.where(F.col(holds_col).isNotNull()).withColumn("_chunk", F.date_trunc(unit, F.col(ts_col)))
    rows = d.repartition(n_parts, *grp)
    key_fields = [d.schema[c] for c in grp]
    longs = T.ArrayType(T.LongType())

    def fold(t, i, end, d_us):
        """Firings of the run that starts at row i, and of those after it up to end; the state then."""
        fired = []
        while i < end:
            f = max(i + 1, i + int(np.searchsorted(t[i:end], t[i] + d_us, side="left")))
            if f >= end:
                return fired, int(t[i])
            fired.append((f, int(t[i])))
            i = f + 1
        return fired, -1

    def columns_of(table):
        return (_micros(table, ts_col), table[holds_col].to_numpy(),
                np.rint(table[duration_col].cast(pa.float64()).to_numpy() * 1_000_000).astype("int64"))

    def summarize(batches):
        for table, starts in _groups(batches, grp):
            t, holds, d_us = columns_of(table)
            chunk_us, ends = _micros(table, "_chunk"), np.append(starts[1:], table.num_rows)
            failing = np.flatnonzero(~holds)
            heads, exits, frees = [], [], []
            for a, b in zip(starts.tolist(), ends.tolist()):
                x, y = np.searchsorted(failing, [a, b])
                lead = int(failing[x]) if x < y else b  # end of the run that the chunk begins with
                h = int(np.searchsorted(t[a:lead], chunk_us[a] + d_us[a], side="left"))
                if x < y:  # the run after the last failing row decides, however the chunk is entered
                    free = fold(t, int(failing[y - 1]) + 1, b, d_us[a])[1]
                    codes = [free] * (h + 1)
                else:
                    free = fold(t, a, b, d_us[a])[1]
                    codes = [-2 if a + j >= b else fold(t, a + j + 1, b, d_us[a])[1] for j in range(h + 1)]
                heads.append(t[a:a + h].tolist())
                exits.append(codes)
                frees.append(free)
            out = table.select(grp).take(pa.array(starts))
            for name, values, kind in (("head", heads, pa.list_(pa.int64())), ("exits", exits, pa.list_(pa.int64())),
                                       ("free_exit", frees, pa.int64()), ("d_us", d_us[starts], pa.int64())):
                out = out.append_column(name, pa.array(values, kind))
            yield from out.combine_chunks().to_batches()

    def walk(batches):
        key, s = None, None
        for pdf in batches:
            entered = []
            for now, head, exit_, free, d_us in zip(zip(*[pdf[c] for c in keys]), pdf["head"], pdf["exits"],
                                                    pdf["free_exit"], pdf["d_us"]):
                if now != key:
                    key, s = now, None
                if s is None:
                    entered.append((-1, 0))
                    code = int(free)
                else:
                    j = bisect_left(head, s + d_us)
                    entered.append((j, s))
                    code = int(exit_[j])
                s = s if code == -2 else None if code == -1 else code
            pdf = pdf[grp].assign(_entry=np.array([e for e, _ in entered], dtype="int64"),
                                  _s_in=np.array([s_in for _, s_in in entered], dtype="int64"))
            yield pdf[pdf["_entry"] >= 0]

    def mark(batches):
        for table, starts in _groups(batches, grp):
            t, holds, d_us = columns_of(table)
            entry, s_in = (table[c].fill_null(-1).to_numpy() for c in ("_entry", "_s_in"))
            new = np.zeros(len(t), dtype=bool)
            new[starts] = True
            begin = np.flatnonzero(holds & (new | ~np.append(False, holds[:-1])))
            end = np.flatnonzero(holds & np.append(new[1:] | ~holds[1:], True)) + 1
            entered = new[begin] & (entry[begin] >= 0)
            fired = []
            long_enough = (end - begin > 1) & (t[end - 1] - t[begin] >= d_us[begin])
            for k in np.flatnonzero(entered | long_enough):
                a, b = int(begin[k]), int(end[k])
                if entered[k]:
                    at = a + int(entry[a])
                    if at < b:
                        fired.append((at, int(s_in[a])))
                    a = at + 1
                fired += fold(t, a, b, d_us[begin[k]])[0]
            out = table.select(columns).take(pa.array([f for f, _ in fired], pa.int64()))
            out = out.append_column("run_start", pa.array([s for _, s in fired], pa.timestamp("us", tz="UTC")))
            yield from out.combine_chunks().to_batches()

    summaries = rows.sortWithinPartitions(*grp, ts_col, id_col).mapInArrow(summarize, T.StructType(key_fields + [
        T.StructField("head", longs), T.StructField("exits", longs), T.StructField("free_exit", T.LongType()),
        T.StructField("d_us", T.LongType())]))
    entries = (summaries.repartition(n_parts, *keys).sortWithinPartitions(*grp)
               .mapInPandas(walk, T.StructType(key_fields + [T.StructField("_entry", T.LongType()),
                                                             T.StructField("_s_in", T.LongType())])))
    return _with_entries(rows, entries, grp, [ts_col, id_col]).mapInArrow(
        mark, T.StructType(list(df.schema.fields) + [T.StructField("run_start", T.TimestampType())]))
