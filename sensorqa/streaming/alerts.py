"""Live frozen-sensor alerts from readings arriving as a stream.

Per probe, a state machine keeps the largest time seen, the readings that may
still be reordered, and the current run.  A reading is late, and ignored,
when it is more than ``lateness`` before the largest time among earlier
arrivals of its probe.  A buffered reading becomes final once it lies more
than ``lateness`` before that largest time: no later, non-late reading can
precede it any more.  Final readings are walked in time then ingestion order;
a run is a stretch of one non-NULL temperature, and the ``min_run``-th reading
of a run raises one alert.  Alerts are appended once decided and never
withdrawn; the state lives in the checkpoint, so restarts neither lose nor
repeat alerts.

Readings still buffered when the input pauses wait for later readings of the
probe.  :func:`end_of_input_markers` builds one far-future reading per probe
that releases everything when a finite input is complete.

The per-probe step is vectorised with NumPy over each micro-batch; Spark
shuffles the readings by probe and keeps the state.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sensorqa.schema import DEFAULT_RULES, RAW_COLUMNS
from sensorqa.streaming.sources import run_available

# Times leave Python as epoch microseconds, so no time zone is applied on the way.
ALERT_SCHEMA = "probe_id int, raw_temp_c decimal(5,2), run_start bigint, alert_ts bigint, alert_ingestion_id bigint"
STATE_SCHEMA = ("max_ts long, last_temp long, run_len long, run_start long, "
                "buf_ts array<long>, buf_id array<long>, buf_temp array<long>")
HOUR_MICROS = 3_600_000_000
# Time of the end-of-input markers: far ahead of any reading, within pandas' timestamp range.
END_OF_INPUT = datetime(2200, 1, 1, tzinfo=timezone.utc)
_NULL_TEMP = np.iinfo(np.int64).min


def alert_step(min_run: int, lateness_micros: int, end_micros: int = int(END_OF_INPUT.timestamp()) * 1_000_000):
    """The per-probe state transition used by ``applyInPandasWithState``.

    Everything the step needs is defined inside it, so it is shipped to the
    Python workers by value.
    """

    def _whole(values):
        """Whole numbers of a column that may have gaps, which pandas gives as floats or objects."""
        if values.dtype == np.int64:
            return values
        gaps = pd.isna(values)
        return np.where(gaps, _NULL_TEMP, np.where(gaps, 0, values).astype(np.int64))

    def _walk_runs(probe, f_ts, f_id, f_temp, last_temp, run_len, run_start, min_run):
        """Runs over final readings in order, continuing the stored run; returns alerts, if any, and the new run state."""
        present = f_temp != _NULL_TEMP
        prev = np.concatenate([[_NULL_TEMP if last_temp is None else last_temp], f_temp[:-1]])
        cont = present & (f_temp == prev)
        group = np.cumsum(~cont)  # 0 while the stored run continues
        idx = np.arange(len(f_temp))
        first = np.maximum.accumulate(np.where(~cont, idx, 0))
        carried = np.where(group == 0, run_len, 0)
        length = np.where(present, carried + idx - np.where(group == 0, 0, first) + 1, 0)
        start_ts = np.where(group == 0, run_start if run_start is not None else 0, f_ts[first])
        hit = present & (length == min_run)
        alerts = None if not hit.any() else pd.DataFrame({
            "probe_id": np.full(int(hit.sum()), probe, dtype=np.int32),
            "raw_temp_c": [Decimal(int(v)).scaleb(-2) for v in f_temp[hit]],
            "run_start": start_ts[hit],
            "alert_ts": f_ts[hit],
            "alert_ingestion_id": f_id[hit],
        })
        last = len(f_temp) - 1
        if present[last]:
            new_state = (int(f_temp[last]), int(length[last]), int(start_ts[last]))
        else:
            new_state = (None, 0, None)
        return alerts, new_state

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        probe = key[0]
        if state.exists:
            max_ts, last_temp, run_len, run_start, b_ts, b_id, b_temp = state.get
            b_ts = np.asarray(b_ts, dtype=np.int64)
            b_id = np.asarray(b_id, dtype=np.int64)
            b_temp = np.asarray([_NULL_TEMP if t is None else t for t in b_temp], dtype=np.int64)
        else:
            max_ts, last_temp, run_len, run_start = None, None, 0, None
            b_ts = b_id = b_temp = np.empty(0, dtype=np.int64)
        parts = [(b["ts_us"].to_numpy(dtype=np.int64), b["ingestion_id"].to_numpy(dtype=np.int64), _whole(b["temp_c100"].to_numpy())) for b in batches]
        ts, ids, temps = parts[0] if len(parts) == 1 else map(np.concatenate, zip(*parts))
        arrived = np.argsort(ids, kind="stable")
        ts, ids, temps = ts[arrived], ids[arrived], temps[arrived]

        # A marker releases what is buffered and leaves no trace of its own time.
        real = ts < end_micros
        flush = not real.all()
        ts, ids, temps = ts[real], ids[real], temps[real]

        # Late rows: more than the allowed lateness before the largest earlier arrival.
        seen = np.maximum.accumulate(ts)
        prev_max = np.concatenate([[np.iinfo(np.int64).min], seen])[:len(seen)]
        if max_ts is not None:
            prev_max = np.maximum(prev_max, max_ts)
        keep = ~((prev_max != np.iinfo(np.int64).min) & (ts < prev_max - lateness_micros))
        if keep.any():
            new_max = int(ts[keep].max())
            max_ts = new_max if max_ts is None else max(max_ts, new_max)
        b_ts = np.concatenate([b_ts, ts[keep]])
        b_id = np.concatenate([b_id, ids[keep]])
        b_temp = np.concatenate([b_temp, temps[keep]])
        if flush and len(b_ts):
            max_ts = max(max_ts, int(b_ts.max()) + lateness_micros + 1)  # later readings go on from here

        alerts = None
        if max_ts is not None and len(b_ts):
            final = b_ts < max_ts - lateness_micros
            order = np.lexsort((b_id[final], b_ts[final]))
            f_ts, f_id, f_temp = b_ts[final][order], b_id[final][order], b_temp[final][order]
            if len(f_ts):
                alerts, (last_temp, run_len, run_start) = _walk_runs(
                    probe, f_ts, f_id, f_temp, last_temp, run_len, run_start, min_run)
            b_ts, b_id, b_temp = b_ts[~final], b_id[~final], b_temp[~final]
        state.update((max_ts, last_temp, int(run_len), run_start, b_ts.tolist(), b_id.tolist(),
                      [None if t == _NULL_TEMP else t for t in b_temp.tolist()]))
        if alerts is not None:
            yield alerts

    return step


def frozen_alerts(readings: DataFrame, min_run: int = DEFAULT_RULES.min_run,
                  lateness_micros: int = HOUR_MICROS) -> DataFrame:
    """Streaming alerts: one row when a probe's temperature has repeated ``min_run`` times.

    Times go to Python as epoch microseconds and temperatures as whole
    hundredths, so the state step works on plain integer arrays.
    """
    compact = readings.select(
        "probe_id", "ingestion_id", F.unix_micros("timestamp_utc").alias("ts_us"),
        (F.col("raw_temp_c") * F.lit(100)).cast("long").alias("temp_c100"))
    alerts = compact.groupBy("probe_id") \
        .applyInPandasWithState(alert_step(min_run, lateness_micros), ALERT_SCHEMA, STATE_SCHEMA, "append",
                                GroupStateTimeout.NoTimeout)
    return alerts.withColumns({c: F.timestamp_micros(c) for c in ("run_start", "alert_ts")})


def run_frozen_alerts(spark: SparkSession, stream: DataFrame, sink_dir: str, checkpoint: str,
                      min_run: int = DEFAULT_RULES.min_run, lateness_micros: int = HOUR_MICROS) -> DataFrame:
    """Appends the alerts decided from everything available to ``sink_dir``; returns all alerts."""
    writer = frozen_alerts(stream, min_run, lateness_micros).writeStream.format("parquet") \
        .option("path", sink_dir).outputMode("append")
    run_available(writer, checkpoint)
    return spark.read.parquet(sink_dir)


def end_of_input_markers(probes: DataFrame, after_id: int) -> DataFrame:
    """One far-future reading without measurements per probe, ids after ``after_id``.

    Appended as the last input, they make all buffered readings final; they
    never start a run.  A stream that goes on later continues after those readings.
    """
    return probes.select("probe_id").distinct().select(
        (F.lit(after_id + 1) + F.monotonically_increasing_id()).cast("long").alias("ingestion_id"),
        F.col("probe_id").cast("int"),
        F.lit(END_OF_INPUT).alias("timestamp_utc"),
        F.lit(None).cast("decimal(5,2)").alias("raw_moisture_pct"),
        F.lit(None).cast("decimal(5,2)").alias("raw_temp_c"),
        F.lit(Decimal("4.00")).cast("decimal(4,2)").alias("battery_v"),
    ).select(*RAW_COLUMNS)
