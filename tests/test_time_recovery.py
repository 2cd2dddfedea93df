"""Events with unreadable times are dated by their spelling, or else by their neighbours."""

from datetime import datetime

from moatwatch.plans.ingest.queries import DECLARED_TIME_FORMATS
from moatwatch.plans.ingest.recovery import store_dated_events
from moatwatch.sources.tables import read_events
from tests.support import rows_of
from tests.tables import event, datetime_at

ISO_TIMESTAMPS = {
    "20240305T100000Z": datetime(2024, 3, 5, 10),
    "2024-03-05": datetime(2024, 3, 5),
    "2024-03-05 10-0130": datetime(2024, 3, 5, 11, 30),
    "2024-03-05T10:30+03": datetime(2024, 3, 5, 7, 30),
    "2024-03-05T10:00:00,1234567": datetime(2024, 3, 5, 10, 0, 0, 123456),
    "2024-02-29T24:00": datetime(2024, 3, 1),
    "2020-W53-7": datetime(2021, 1, 3),
    "2025W011T05": datetime(2024, 12, 30, 5),
    "2024366": datetime(2024, 12, 31),
}

UNPARSEABLE_TIMESTAMPS = [
    *(
        None,
        "",
        "2024-03",
        "2024-W10",
        "2024-W53-1",
        "2024-W00-1",
        "2023-366",
        "2024-000",
    ),
    *("2024-03-05T24:01", "2024-03-05T25", "2024-03-05T23:59:60", "2024-03-05Z"),
    *("20240230", "0000-00-00 00:00:00", " 2024-03-05", "30.02.2024 10:00:00"),
    *(
        "12.03.2024 24:00:00",
        "12.03.2024 14:05:09 ",
        "2.03.2024 14:05:09",
        "2024-03-05T10+19",
    ),
]


def test_timestamps_are_recovered_by_first_applicable_method(spark, data, tmp_path):
    cases = [
        (event("soon"), "next", datetime_at(50)),
        (event(50), None, None),
        (event(7), None, None),
        *((event(text), "iso", ts) for text, ts in ISO_TIMESTAMPS.items()),
        (event("12.03.2024 14:05:09"), "declared", datetime(2024, 3, 12, 14, 5, 9)),
        *((event(text), "previous", datetime_at(7)) for text in UNPARSEABLE_TIMESTAMPS),
        (event("2024-03-05", export_id=2), "iso", datetime(2024, 3, 5)),
        (event("soon", export_id=2), "none", None),
    ]
    events_df = read_events(spark, data(events=[row for row, *_ in cases]))
    for _ in range(2):
        recovered_df = store_dated_events(
            events_df, str(tmp_path), DECLARED_TIME_FORMATS
        )
    expected = [(row["event_time"], method, ts) for row, method, ts in cases if method]
    assert [row[2:] for row in rows_of(recovered_df)] == expected
    assert spark.read.parquet(str(tmp_path / "dated_events")).count() == len(cases) - 1
    undated_df = spark.read.parquet(str(tmp_path / "undated_events"))
    assert rows_of(undated_df) == [(len(cases), *cases[-1][0].values())]
