from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from farelane.periods import RunWindow, as_utc
from farelane.sources.manifest import MonthlyFile, list_required_files

DATETIME_STRATEGY = st.datetimes(datetime(2021, 1, 1), datetime(2023, 1, 1))


def test_converts_timezone_offset_to_utc():
    assert as_utc("2022-01-10T23:30:00-05:00") == datetime(2022, 1, 11, 4, 30)
    assert as_utc(date(2022, 1, 10)) == datetime(2022, 1, 10)


@pytest.mark.parametrize(
    ("start", "end"), [(None, "2022-02-01"), ("2022-01-01", None), ("", "")]
)
def test_window_requires_start_and_end(start, end):
    with pytest.raises(ValueError, match="both a start and an end"):
        RunWindow.of(start, end)


def test_window_lists_overlapping_and_partial_days():
    window = RunWindow.of("2022-01-10 12:00", "2022-01-13")
    assert window.days == [date(2022, 1, 10), date(2022, 1, 11), date(2022, 1, 12)]
    assert window.partial_days == [date(2022, 1, 10)]


def test_required_files_include_end_month_when_window_ends_on_month_start():
    files = list_required_files(["green"], RunWindow.of("2021-12-15", "2022-01-01"))
    assert [file.name for file in files] == [
        "green_tripdata_2021-12.parquet",
        "green_tripdata_2022-01.parquet",
    ]


def test_reversed_window_is_empty():
    window = RunWindow.of("2022-03-01", "2022-01-01")
    assert window.days == window.months == window.split_by_month() == []


@pytest.mark.parametrize(
    "name",
    [
        "notes.txt",
        "yellow_tripdata_2022-13.parquet",
        "yellow_tripdata_2022-01.parquet.1",
    ],
)
def test_parse_returns_none_for_invalid_file_names(name):
    assert MonthlyFile.parse(name) is None


@given(st.lists(DATETIME_STRATEGY, min_size=2, max_size=2, unique=True).map(sorted))
def test_split_by_month_covers_window_exactly(bounds):
    parts = RunWindow(*bounds).split_by_month()
    assert [part.start for part in parts] + [bounds[1]] == [bounds[0]] + [
        part.end for part in parts
    ]
    assert all(len({(day.year, day.month) for day in part.days}) == 1 for part in parts)
