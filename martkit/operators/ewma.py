"""Exact exponentially weighted moving average as a distributed scan.

Recurrence, per series in order: ``e1 = x1`` (first non-NULL value),
``et = alpha * xt + (1 - alpha) * e(t-1)``; a NULL ``xt`` keeps ``e(t-1)``;
rows before the first value get NULL.

Spark has no recursive window function, and one series (a sales channel) can
hold a third of all rows, so the scan never gives a series to one task:

1. Rows are range-partitioned and sorted by (series, order, tiebreak). The
   tiebreak is a row id, so even a run of identical rows (copies) is split
   across partitions by the range bounds.
2. The sorted layout is checkpointed to the shared checkpoint folder, which
   fixes the partition boundaries for both passes and survives executor loss.
3. Pass 1 (``mapInPandas``): each partition reports its first and last series
   key and, for its last run, the run as an affine map of its start state,
   ``end = A * start + B`` with ``A = (1 - alpha)^n_valid``, plus the end state
   when the run starts with no value yet. One small row per partition.
4. The driver chains those per-partition rows in partition order (one row per
   partition, not per data row) into the state each partition starts with.
5. Pass 2 (``mapInPandas``): each partition replays its rows from that start
   state with pandas' vectorized ``ewm(adjust=False, ignore_na=True)``.

The result is exact (up to floating-point rounding) and independent of how the
input was split or ordered in storage.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.session import scan_partitions, shared_dir

_X = "_ewma_x"
_TB = "_ewma_tb"


def _key_json(values: Sequence) -> str:
    clean = [None if (v is None or (isinstance(v, float) and np.isnan(v)) or v is pd.NaT) else v for v in values]
    # A batch that also holds NULLs delivers integers as floats.
    clean = [int(v) if isinstance(v, float | np.floating) and float(v).is_integer() else v for v in clean]
    return json.dumps(clean, default=str)


def _run_starts(pdf: pd.DataFrame, keys: Sequence[str]) -> np.ndarray:
    """Boolean array: True where a row starts a new run of equal series keys."""
    n = len(pdf)
    starts = np.zeros(n, dtype=bool)
    if n == 0:
        return starts
    starts[0] = True
    for k in keys:
        col = pdf[k]
        prev = col.shift(1)
        same = (col == prev) | (col.isna() & prev.isna())
        starts |= ~same.to_numpy(dtype=bool, na_value=False)
    starts[0] = True
    return starts


def _ewm(values: np.ndarray, alpha: float, start: float | None) -> np.ndarray:
    """EWMA of ``values`` (NaN = missing) from ``start`` (None = no value yet)."""
    if len(values) == 0:
        return values
    if start is None:
        s = pd.Series(values)
        return s.ewm(alpha=alpha, adjust=False, ignore_na=True).mean().to_numpy()
    s = pd.Series(np.concatenate([[start], values]))
    return s.ewm(alpha=alpha, adjust=False, ignore_na=True).mean().to_numpy()[1:]


def _last_state(e: np.ndarray) -> float | None:
    if len(e) == 0 or np.isnan(e[-1]):
        return None
    return float(e[-1])


def ewma(
    df: DataFrame,
    value: str,
    order_by: Sequence[str],
    series: Sequence[str] = (),
    alpha: float = 0.2,
    out: str = "ewma",
    num_partitions: int | None = None,
) -> DataFrame:
    """Adds ``out``: the EWMA of ``value`` per ``series`` in ``order_by`` order.

    Rows that tie on (series, order) are taken in an arbitrary but fixed order,
    which is harmless for whole copies of a row.
    """
    spark = df.sparkSession
    shared_dir(spark)  # make sure a reliable checkpoint folder is registered
    # Ship this module's helpers with the tasks, so executors need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    n = num_partitions or scan_partitions(df)
    keys = [*series, *order_by]
    tagged = df.withColumn(_TB, F.monotonically_increasing_id()).withColumn(_X, F.col(value).cast("double"))
    sort_cols = [*keys, _TB]
    ordered = tagged.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
    frozen = ordered.checkpoint(eager=True)

    series_cols = list(series)
    alpha = float(alpha)
    decay = 1.0 - alpha

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid = TaskContext.get().partitionId()
        first_key = None
        last_key = None
        runs = 0
        n_valid = 0
        from_zero = 0.0
        from_none: float | None = None
        for pdf in batches:
            if len(pdf) == 0:
                continue
            starts = _run_starts(pdf, series_cols)
            idx = np.flatnonzero(starts)
            head_key = _key_json([pdf[k].iloc[0] for k in series_cols])
            if first_key is None:
                first_key = head_key
                runs = 1
                if len(idx) > 1:
                    runs += len(idx) - 1
            else:
                new_run_at_head = head_key != last_key
                runs += len(idx) - (0 if new_run_at_head else 1)
                if new_run_at_head:
                    n_valid, from_zero, from_none = 0, 0.0, None
            last_start = int(idx[-1])
            if last_start > 0:
                n_valid, from_zero, from_none = 0, 0.0, None
            x = pdf[_X].to_numpy(dtype=float, na_value=np.nan)[last_start:]
            n_valid += int(np.count_nonzero(~np.isnan(x)))
            from_zero = float(_ewm(x, alpha, from_zero)[-1])
            from_none = _last_state(_ewm(x, alpha, from_none)) if not np.all(np.isnan(x)) else from_none
            last_key = _key_json([pdf[k].iloc[-1] for k in series_cols])
        if first_key is None:
            return
        yield pd.DataFrame(
            {
                "pid": [pid],
                "first_key": [first_key],
                "last_key": [last_key],
                "single_run": [runs == 1],
                "a": [decay**n_valid],
                "b": [from_zero],
                "u": [from_none],
            }
        )

    summary_schema = T.StructType(
        [
            T.StructField("pid", T.IntegerType()),
            T.StructField("first_key", T.StringType()),
            T.StructField("last_key", T.StringType()),
            T.StructField("single_run", T.BooleanType()),
            T.StructField("a", T.DoubleType()),
            T.StructField("b", T.DoubleType()),
            T.StructField("u", T.DoubleType()),
        ]
    )
    # One row per non-empty partition: this is partition metadata, not data.
    summaries = sorted(frozen.mapInPandas(summarize, summary_schema).collect(), key=lambda r: r["pid"])
    carries: dict[int, tuple[str, float]] = {}
    prev_key = None
    prev_end: float | None = None
    for r in summaries:
        continues = prev_key is not None and r["first_key"] == prev_key
        carry = prev_end if continues else None
        if carry is not None:
            carries[r["pid"]] = (r["first_key"], carry)
        if r["single_run"] and carry is not None:
            end = r["a"] * carry + r["b"]
        elif r["single_run"] and continues:
            end = r["u"]
        else:
            end = r["u"]
        prev_key = r["last_key"]
        prev_end = end

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid = TaskContext.get().partitionId()
        carry = carries.get(pid)
        cur_key = None
        state: float | None = None
        started = False
        for pdf in batches:
            if len(pdf) == 0:
                yield pdf.assign(**{out: pd.Series(dtype=float)}).drop(columns=[_X])
                continue
            starts = _run_starts(pdf, series_cols)
            head_key = _key_json([pdf[k].iloc[0] for k in series_cols])
            if not started:
                state = carry[1] if (carry is not None and carry[0] == head_key) else None
                started = True
            elif head_key != cur_key:
                state = None
            starts[0] = False  # the head segment continues the current run
            run_id = np.cumsum(starts)
            x = pdf[_X].to_numpy(dtype=float, na_value=np.nan)
            result = np.empty(len(x), dtype=float)
            head_len = int(np.argmax(run_id > 0)) if run_id.any() else len(x)
            head_vals = _ewm(x[:head_len], alpha, state)
            result[:head_len] = head_vals
            if head_len < len(x):
                rest = pd.Series(x[head_len:])
                groups = run_id[head_len:]
                # Run ids increase along the rows, so the grouped result is in row order.
                rest_e = rest.groupby(groups, sort=True).ewm(alpha=alpha, adjust=False, ignore_na=True).mean()
                result[head_len:] = rest_e.to_numpy()
            state = _last_state(result)
            cur_key = _key_json([pdf[k].iloc[-1] for k in series_cols])
            yield pdf.assign(**{out: result}).drop(columns=[_X])

    out_fields = [f for f in frozen.schema.fields if f.name != _X] + [T.StructField(out, T.DoubleType())]
    result = frozen.mapInPandas(finish, T.StructType(out_fields))
    return result.drop(_TB)
