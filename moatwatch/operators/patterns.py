"""Multi-step pattern matching over event sequences, implemented as a table function (UDTF).

A *chain* is an event that matches some step, preceded by the latest earlier event that matches the
previous step, and so on. The UDTF scans sorted partitions of bounded size, so a hot key is split
across partitions. Of the chains that cross a boundary, each partition emits only the few that can
affect the result. A second pass of the same UDTF over their events merges these partial chains.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udtf,
    col,
    expr,
    forall,
    get,
    posexplode,
    reverse,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from moatwatch.operators.sequences import OrderedGroups
from moatwatch.session import register_pickle_by_value
from moatwatch.workspace import stage

register_pickle_by_value(__name__)

_MAX_STEPS = 31
_ORDER_COLUMNS = ("micros", "seq")
_EVENT_COLUMNS = ("key", *_ORDER_COLUMNS)


def match_pattern(
    events: DataFrame, by: str, steps: Sequence[Column], within: int
) -> DataFrame:
    """Return one row per match, with ``by`` and ``steps`` (each step's event ``ts`` and ``seq``).

    Events are ordered within each ``by`` key by ``ts``, then by the unique ``seq``; all three must
    be non-null. A match is a chain that covers all steps and spans at most ``within``
    microseconds. Its events need not be consecutive, and an event may match several steps. If
    several matches start with the same event, only the one that ends first is returned.
    """
    if not 2 <= len(steps) <= _MAX_STEPS:
        raise ValueError(f"a pattern has 2 to {_MAX_STEPS} steps")
    step_mask = sum(
        when(step, 1 << index).otherwise(0) for index, step in enumerate(steps)
    )
    candidates = events.select(
        by, unix_micros("ts"), col("seq").cast("bigint"), step_mask
    )
    candidates = stage(candidates.toDF(*_EVENT_COLUMNS, "fits").where(col("fits") > 0))
    num_steps = len(steps)
    key_type = events.schema[by].dataType.simpleString()

    @arrow_udtf(returnType=f"key {key_type}, micros array<bigint>, seq array<bigint>")
    class Chains(_ChainFinder):
        def __init__(self):
            _ChainFinder.__init__(self, num_steps, within)

    partitioned = OrderedGroups(candidates, ["key"], _ORDER_COLUMNS).with_piece()
    chains = stage(
        Chains(
            partitioned.asTable()
            .partitionBy("piece")
            .orderBy("group_hash", *_EVENT_COLUMNS)
        )
    )
    is_complete = forall("seq", lambda seq: seq.isNotNull())
    boundary_events = _explode_chains(chains.where(~is_complete))
    merged_chains = Chains(
        boundary_events.asTable().partitionBy("key").orderBy(*_ORDER_COLUMNS)
    )

    def to_step_struct(event: Column) -> Column:
        return struct(timestamp_micros(event.micros).alias("ts"), event.seq)

    earliest_ending = reverse(F.min(reverse(arrays_zip(*_ORDER_COLUMNS))))
    return (
        chains.union(merged_chains)
        .where(is_complete)
        .groupBy(col("key").alias(by), get("seq", 0))
        .agg(transform(earliest_ending, to_step_struct).alias("steps"))
        .select(by, "steps")
    )


def _explode_chains(chains: DataFrame) -> DataFrame:
    """Explode chains into distinct events, each with a bitmask of the steps it fills in them."""
    exploded = chains.select(
        "key", posexplode(arrays_zip(*_ORDER_COLUMNS)).alias("step", "event")
    )
    events = exploded.select("key", "event.*", "step").where(col("seq").isNotNull())
    return events.groupBy(*_EVENT_COLUMNS).agg(
        expr("bit_or(shiftleft(1, step))").alias("fits")
    )


class _ChainFinder:
    """Emits the chains in one sorted partition, with nulls for missing steps.

    The output consists of complete matches, the first key's chains that end but do not start in
    this partition, and the last key's latest chain for each step except the final one.
    """

    def __init__(self, num_steps: int, within: int):
        self._num_steps, self._within = num_steps, within
        self._first_key = self._carried = self._unfinished = None

    def eval(self, events: pa.RecordBatch) -> Iterator[pa.Table]:
        events = pa.table({name: events[name] for name in (*_EVENT_COLUMNS, "fits")})
        if self._carried is None:
            self._first_key = events["key"][0]
        else:
            events = pa.concat_tables([self._carried, events])
        (events,) = events.combine_chunks().to_batches()
        group_ids = events["key"].dictionary_encode().indices.to_numpy()
        latest = self._latest_fitting(events["fits"].to_numpy(), group_ids)

        last_step = self._num_steps - 1
        end_indices = np.flatnonzero(latest[last_step] == np.arange(len(events)))
        chains = self._traced(end_indices, last_step, latest, group_ids)
        num_missing = (chains < 0).sum(axis=1)
        micros = events["micros"].to_numpy()
        matches = chains[
            (num_missing == 0)
            & (micros[end_indices] - micros[chains[:, 0]] <= self._within)
        ]
        yield _chains_to_table(
            events, matches[_first_occurrence_indices(matches[:, 0])]
        )
        if events["key"][0] == self._first_key:
            # Chains missing the same steps will get the same prefix, so emit only the first.
            is_truncated = (num_missing > 0) & (group_ids[end_indices] == 0)
            yield _chains_to_table(
                events,
                chains[is_truncated][
                    _first_occurrence_indices(num_missing[is_truncated])
                ],
            )

        partial_chains = [
            self._traced(latest[step, -1:], step, latest, group_ids)
            for step in range(last_step)
        ]
        self._remember(events, np.concatenate(partial_chains))

    def terminate(self) -> Iterator[pa.Table]:
        if self._unfinished is not None:
            yield self._unfinished

    def _latest_fitting(
        self, step_masks: np.ndarray, group_ids: np.ndarray
    ) -> np.ndarray:
        """Return, per step and event, the index of the key's latest matching event so far, or -1."""
        matches_step = (step_masks >> np.arange(self._num_steps)[:, None]) & 1
        latest = np.maximum.accumulate(
            np.where(matches_step, np.arange(len(step_masks)), -1), axis=1
        )
        return np.where(group_ids[latest] == group_ids, latest, -1)

    def _traced(
        self,
        end_indices: np.ndarray,
        last_step: int,
        latest: np.ndarray,
        group_ids: np.ndarray,
    ) -> np.ndarray:
        """Backtrack from each end event to get its chain's indices, with -1 for missing steps."""
        chains = np.full((len(end_indices), self._num_steps), -1)
        chains[:, last_step] = end_indices
        for step in reversed(range(last_step)):
            next_indices = chains[:, step + 1]
            prev_indices = np.maximum(next_indices - 1, 0)
            has_predecessor = (next_indices > 0) & (
                group_ids[prev_indices] == group_ids[next_indices]
            )
            chains[:, step] = np.where(has_predecessor, latest[step, prev_indices], -1)
        return chains

    def _remember(self, events: pa.RecordBatch, partial_chains: np.ndarray) -> None:
        """Buffer the events of the partial chains, to be prepended to the next batch."""
        step_masks = np.zeros(len(events), np.int32)
        for step, indices in enumerate(partial_chains.T):
            step_masks[indices[indices >= 0]] |= 1 << step
        tagged_events = pa.table(
            {**{name: events[name] for name in _EVENT_COLUMNS}, "fits": step_masks}
        )
        self._carried, self._unfinished = tagged_events.filter(
            step_masks > 0
        ), _chains_to_table(events, partial_chains)


def _first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_index=True)[1]


def _chains_to_table(events: pa.RecordBatch, chains: np.ndarray) -> pa.Table:
    indices = pa.array(chains.ravel(), mask=chains.ravel() < 0)
    offsets = np.arange(len(chains) + 1, dtype=np.int32) * chains.shape[1]
    list_arrays = (
        pa.ListArray.from_arrays(offsets, events[name].take(indices))
        for name in _ORDER_COLUMNS
    )
    return pa.table(
        [events["key"].take(np.maximum(chains.max(axis=1), 0)), *list_arrays],
        _EVENT_COLUMNS,
    )
