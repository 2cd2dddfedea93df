"""Detect high-severity attacks that follow probing, using a time-bounded stream-stream join."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from moatwatch.functions.cells import is_high, is_probe
from moatwatch.functions.measures import sum_counts
from moatwatch.functions.numbers import floor_to_multiple
from moatwatch.functions.times import DAY, SECOND, time_bucket_start
from moatwatch.operators.joins import lookup
from moatwatch.operators.rows import (
    deduplicate_within_batches,
    expand_dimensions,
    empty_dataframe,
)
from moatwatch.sources.load_folders import (
    Load,
    LoadFolders,
    StoredTable,
    partition_by_period,
)
from moatwatch.sources.records import filter_valid_events
from moatwatch.streaming.jobs import LiveTable
from moatwatch.workspace import stage

HORIZON_SECONDS = 300

_OBSERVATION_COLUMNS = ["client_ip", "second", "is_strike"]

OBSERVATIONS = StoredTable(
    "sightings",
    "client_ip string, second timestamp, is_strike boolean",
    partition_by_period("second", "day", DAY),
    combine=lambda observations: observations.distinct(),
)
CUTOFF = StoredTable("cutoff", "epoch_second bigint", is_rewritten=True)


def detect_escalations(
    events: DataFrame, horizon_seconds: int = HORIZON_SECONDS
) -> DataFrame:
    """Return each strike preceded by a probe from the same IP within ``horizon_seconds``.

    A strike is a high-severity event and a probe is an info- or low-severity event, on any
    application. Timestamps are truncated to seconds, so duplicate and re-exported rows do not
    affect the result.
    """
    observations = _extract_observations(events).distinct()
    return _aggregate_by_strike(
        _with_probe_metrics(
            _join_strikes_to_probes(observations, observations, horizon_seconds)
        )
    )


def _aggregate_by_strike(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("client_ip", "strike_at").agg(
        F.min("first_probe_at").alias("first_probe_at"),
        F.max("last_probe_at").alias("last_probe_at"),
        *sum_counts("probing_seconds"),
    )


class ProbedStrikes(LiveTable):
    """Incrementally maintains the result of ``detect_escalations``, regardless of arrival order.

    A probe-strike pair is emitted as soon as both events have arrived. The stream-stream join
    handles pairs whose probe is after the cutoff, which lags the stream by ``lateness_seconds``,
    and evicts older state. All other pairs are recovered from the stored ``sightings`` table,
    reading only the daily partitions affected by late events.

    A backlog would be loaded into the state store row by row, only to be evicted immediately. To
    avoid this, on startup the job advances the cutoff based on all pending input, and handles
    earlier events with a batch join, as it does late events.

    The cutoff never falls behind Spark's watermark and never decreases, so each pair counts once.
    """

    arrival_order = "ts"
    fixed_settings = ("horizon_seconds",)
    output_mode = "append"
    table = StoredTable(
        "probed_strikes",
        "client_ip string, strike_at timestamp, first_probe_at timestamp, last_probe_at timestamp, "
        "probing_seconds bigint",
        combine=_aggregate_by_strike,
    )
    side_tables = (OBSERVATIONS, CUTOFF)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        horizon_seconds: int = HORIZON_SECONDS,
        lateness_seconds: int = 3600,
    ):
        if horizon_seconds < 1 or lateness_seconds < 0:
            raise ValueError(
                "horizon_seconds must be positive, and lateness_seconds not negative"
            )
        super().__init__(spark, path)
        self.horizon_seconds = horizon_seconds
        self.lateness_seconds = lateness_seconds
        self._backlog = LoadFolders(spark, f"{self.path}/backlog")

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Scan the backlog before building the writers, as the plan depends on its latest time."""
        writer = (
            _extract_observations(stream_df)
            .select("second")
            .writeStream.foreachBatch(self._note_backlog)
        )
        checkpoint_path = f"{self.path}/progress/backlog"
        backlog_query = writer.trigger(availableNow=True).start(
            checkpointLocation=checkpoint_path
        )
        try:
            backlog_query.awaitTermination()
        finally:
            backlog_query.stop()
        return super().writers(stream_df)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Union the joined pairs with all observations, which skip the watermark to keep late rows."""
        backlog_range = _read_cutoff(self.folders) + 1, _read_cutoff(self._backlog)
        is_backlog = unix_seconds("second").between(*backlog_range)
        strikes, probes = (
            deduplicate_within_batches(
                _extract_observations(stream_df.where(severity_filter)).where(
                    ~is_backlog
                )
            )
            .withWatermark("second", f"{self.lateness_seconds} seconds")
            .dropDuplicates()
            for severity_filter in (is_high(), is_probe())
        )
        pairs = _join_strikes_to_probes(strikes, probes, self.horizon_seconds)
        return _extract_observations(stream_df).unionByName(
            pairs, allowMissingColumns=True
        )

    def condense(self, batch_df: DataFrame) -> DataFrame:
        """Deduplicate observations and aggregate each strike's new probes after the cutoff."""
        probe_at = when(unix_seconds("probe_at") > self._cutoff(), col("probe_at"))
        return batch_df.groupBy(*_OBSERVATION_COLUMNS).agg(
            F.min(probe_at).alias("first_probe_at"),
            F.max(probe_at).alias("last_probe_at"),
            count(probe_at).alias("probing_seconds"),
        )

    def absorb(self, load: Load, batch_df: DataFrame) -> None:
        cutoff = self._cutoff()
        stream_matches = batch_df.where("probing_seconds > 0").withColumnRenamed(
            "second", "strike_at"
        )
        late_matches = self._recovered(batch_df.select(*_OBSERVATION_COLUMNS), cutoff)
        load.write(
            self.table, stream_matches.drop("is_strike").unionByName(late_matches)
        )
        load.write(OBSERVATIONS, batch_df)
        load.write(CUTOFF, self._advanced(cutoff, batch_df))

    def _note_backlog(self, observations: DataFrame, _batch_id: int) -> None:
        with self._backlog.load() as load:
            load.write(
                CUTOFF, self._advanced(_read_cutoff(self._backlog), observations)
            )

    def _advanced(self, cutoff: int, observations: DataFrame) -> DataFrame:
        candidate_cutoff = F.max(unix_seconds("second")) - self.lateness_seconds
        return observations.agg(
            greatest(candidate_cutoff, lit(cutoff)).alias("epoch_second")
        )

    def _cutoff(self) -> int:
        return max(_read_cutoff(self.folders), _read_cutoff(self._backlog))

    def _recovered(self, batch_df: DataFrame, cutoff: int) -> DataFrame:
        """Aggregate by strike the newly completed pairs whose probe is at or before the cutoff."""
        horizon = self.horizon_seconds
        second = unix_seconds("second")
        is_late = second <= cutoff + horizon * col("is_strike").cast("bigint")
        late_df = batch_df.where(is_late)
        if late_df.isEmpty():
            return empty_dataframe(self.spark, self.table.schema)

        bucket = _time_bucket(horizon).alias("span")
        bucket_offsets = expand_dimensions(
            late_df.select(bucket).distinct(), shift=(-horizon, 0, horizon)
        )
        buckets = stage(
            bucket_offsets.select((col("span") + col("shift")).alias("span")).distinct()
        )
        bucket_end = col("span") + horizon - 1
        daily_timestamps = array_append(
            sequence("span", bucket_end, lit(DAY // SECOND)), bucket_end
        )
        days = buckets.select(explode(daily_timestamps)).select(
            timestamp_seconds("col").alias("second")
        )
        stored_df = self.folders.read(
            OBSERVATIONS, OBSERVATIONS.split.touched_by(days) & is_late
        )
        stored_df = lookup(
            stored_df.select("*", bucket), buckets, ["span"], "left_semi"
        )
        existing_df = stage(stored_df.select(*_OBSERVATION_COLUMNS))
        new_df = stage(late_df.join(existing_df, _OBSERVATION_COLUMNS, "left_anti"))
        new_strike_matches = _aggregate_by_strike(
            _with_probe_metrics(
                _join_strikes_to_probes(new_df, existing_df.union(new_df), horizon)
            )
        )
        return new_strike_matches.union(
            _aggregate_by_strike(
                _with_probe_metrics(
                    _join_strikes_to_probes(existing_df, new_df, horizon)
                )
            )
        )


def _read_cutoff(folders: LoadFolders) -> int:
    """Return the stored cutoff in epoch seconds, defaulting to 0 like Spark's watermark."""
    (epoch_second,) = folders.read(CUTOFF).first() or (0,)
    return epoch_second


def _extract_observations(events: DataFrame) -> DataFrame:
    """Return the IP and timestamp, truncated to the second, of every probe and strike."""
    second = time_bucket_start(col("ts"), SECOND).alias("second")
    relevant_events = filter_valid_events(events.where(is_high() | is_probe()))
    return relevant_events.select("client_ip", second, is_high().alias("is_strike"))


def _time_bucket(horizon: int) -> Column:
    return floor_to_multiple(unix_seconds("second"), horizon)


def _join_strikes_to_probes(
    strikes: DataFrame, probes: DataFrame, horizon: int
) -> DataFrame:
    """Join each strike to the probes from the same IP in the preceding ``horizon`` seconds.

    Both inputs must be deduplicated observations. The join key includes a time bucket as wide as
    the horizon, which spreads a hot IP across tasks and compares each strike only to nearby probes.
    """
    bucket = _time_bucket(horizon)
    probes = probes.where("NOT is_strike").select(
        col("client_ip").alias("prober"),
        col("second").alias("probe_at"),
        explode(array(bucket, bucket + horizon)).alias("reached_span"),
    )
    join_condition = expr(
        "client_ip = prober AND span = reached_span AND second > probe_at "
        f"AND second <= probe_at + INTERVAL {horizon} SECONDS"
    )
    strikes = strikes.where("is_strike").withColumn("span", bucket)
    return strikes.join(probes, join_condition).select(
        *_OBSERVATION_COLUMNS, "probe_at"
    )


def _with_probe_metrics(pairs: DataFrame) -> DataFrame:
    bounds = dict.fromkeys(["first_probe_at", "last_probe_at"], col("probe_at"))
    return pairs.withColumns(
        {"strike_at": col("second"), **bounds, "probing_seconds": lit(1)}
    )
