"""Custom numpy or Arrow aggregates that support partial aggregation.

Spark's Python aggregate functions receive all rows of a group at once, which fails on hot keys.
Here each task reduces its own rows to partial *states*, and only those are shuffled and merged.
States are plain columns, so they can also be persisted and merged incrementally with new data.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from moatwatch.session import register_pickle_by_value

register_pickle_by_value(__name__)


class MergingAggregate(ABC):
    """Base class for aggregates whose three steps are each vectorized over Arrow arrays.

    If ``merge`` is associative and commutative, results are independent of partitioning and order.
    """

    # The Spark types of the state and the result, as DDL strings.
    state_type: str
    result_type: str

    @abstractmethod
    def start(self, *columns: pa.Array) -> pa.Array:
        """Return the initial state for each input row."""

    @abstractmethod
    def merge(self, states: pa.Array, group_ids: np.ndarray) -> pa.Array:
        """Merge into one state per group. ``group_ids`` has each state's dense, 0-based group ID."""

    @abstractmethod
    def finish(self, states: pa.Array) -> pa.Array:
        """Convert each state to its final result."""

    def partial_states(self, df: DataFrame, by: str, *columns: Column) -> DataFrame:
        """Pre-aggregate to one ``by`` and ``state`` row per key and Arrow batch, with no shuffle."""

        def aggregate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                yield self._merged(by, batch[0], self.start(*batch.columns[1:]))

        inputs = (
            column.alias(f"_input_{index}") for index, column in enumerate(columns)
        )
        return df.select(by, *inputs).mapInArrow(
            aggregate_batches, self._schema(df, by)
        )

    def merge_states(self, states: DataFrame, by: str) -> DataFrame:
        """Return one ``state`` per key, including the null key, using a streaming merge."""

        def merge_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pending = []
            for batch in filter(len, batches):
                batch = pa.concat_batches([*pending, self._merged(by, *batch.columns)])
                merged = self._merged(by, *batch.columns)
                pending = [merged[-1:]]
                yield merged[:-1]
            yield from pending

        sorted_states = (
            states.select(by, "state").repartition(by).sortWithinPartitions(by)
        )
        return sorted_states.mapInArrow(merge_batches, self._schema(states, by))

    def result(self) -> Column:
        """Return a column that computes the final result from each row's ``state``."""
        return arrow_udf(lambda states: self.finish(states), self.result_type)("state")

    def per_key(self, df: DataFrame, by: str, *columns: Column) -> DataFrame:
        """Aggregate the columns per key, returning ``by`` and ``result``."""
        states = self.merge_states(self.partial_states(df, by, *columns), by)
        return states.select(by, self.result().alias("result"))

    def _merged(self, by: str, keys: pa.Array, states: pa.Array) -> pa.RecordBatch:
        encoded_keys = keys.dictionary_encode(null_encoding="encode")
        merged = self.merge(states, encoded_keys.indices.to_numpy())
        return pa.record_batch({by: encoded_keys.dictionary, "state": merged})

    def _schema(self, df: DataFrame, by: str) -> str:
        return f"{by} {df.schema[by].dataType.simpleString()}, state {self.state_type}"


class DecayingSum(MergingAggregate):
    """An exponentially decaying sum of non-negative integer weights with a given ``half_life``.

    The inputs are two non-null columns: a timestamp in microseconds and a weight. The result is
    the ``last`` timestamp and the ``value`` of the sum at that time.

    Floating-point sums are order-dependent, so time is bucketed into periods of one half-life. The
    state holds an integer sum per period, of the weights scaled to the period's start and rounded
    to a millionth. This makes the result bit-for-bit identical under any partitioning.
    """

    state_type = "struct<last: bigint, periods: array<bigint>, sums: array<bigint>>"
    result_type = "struct<last: bigint, value: double>"

    _FRACTION_BITS = 20
    # After this many periods a 64-bit sum decays below double precision, which bounds state size.
    _PERIODS_KEPT = 128

    def __init__(self, half_life: int):
        if half_life < 1:
            raise ValueError("half_life must be positive")
        self.half_life = half_life

    def start(self, micros: pa.Array, weights: pa.Array) -> pa.Array:
        periods, elapsed = np.divmod(micros.to_numpy(), self.half_life)
        scales = np.rint(
            np.exp2(elapsed / self.half_life + self._FRACTION_BITS)
        ).astype(np.int64)
        return self._states(
            micros, np.arange(len(micros)), periods, scales * weights.to_numpy()
        )

    def merge(self, states: pa.Array, group_ids: np.ndarray) -> pa.Array:
        timestamps, parent_indices, periods, sums = self._fields(states)
        last_ts = np.full(group_ids.max() + 1, timestamps.min())
        np.maximum.at(last_ts, group_ids, timestamps)
        last_period = last_ts // self.half_life
        entry_groups = group_ids[parent_indices].astype(np.int64)
        age = last_period[entry_groups] - periods
        is_recent = age < self._PERIODS_KEPT
        buckets, bucket_indices = np.unique(
            (entry_groups * self._PERIODS_KEPT + age)[is_recent], return_inverse=True
        )
        totals = np.zeros(len(buckets), np.int64)
        np.add.at(totals, bucket_indices, sums[is_recent])
        entry_groups, age = np.divmod(buckets, self._PERIODS_KEPT)
        return self._states(
            pa.array(last_ts), entry_groups, last_period[entry_groups] - age, totals
        )

    def finish(self, states: pa.Array) -> pa.Array:
        last_ts, parent_indices, periods, sums = self._fields(states)
        half_lives = (
            last_ts[parent_indices] - periods * self.half_life
        ) / self.half_life
        values = np.bincount(
            parent_indices,
            sums * np.exp2(-half_lives - self._FRACTION_BITS),
            len(last_ts),
        )
        return pa.StructArray.from_arrays([last_ts, values], ["last", "value"])

    @staticmethod
    def _states(
        last_ts: pa.Array, parent_indices: np.ndarray, *entries: np.ndarray
    ) -> pa.Array:
        offsets = np.searchsorted(parent_indices, np.arange(len(last_ts) + 1)).astype(
            np.int32
        )
        list_arrays = [pa.ListArray.from_arrays(offsets, values) for values in entries]
        return pa.StructArray.from_arrays(
            [last_ts, *list_arrays], ["last", "periods", "sums"]
        )

    @staticmethod
    def _fields(states: pa.Array) -> list[np.ndarray]:
        """Return each state's last timestamp, then each entry's parent index, period and sum."""
        last_ts, periods, sums = states.flatten()
        fields = [
            last_ts,
            periods.value_parent_indices(),
            periods.flatten(),
            sums.flatten(),
        ]
        return [field.to_numpy() for field in fields]
