"""Tests for fetching files. URLs, HTTP responses and corrupt files are synthetic; no connection is opened."""

import io
import threading
import urllib.error
import urllib.request

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farelane.periods import RunWindow
from farelane.schemas import PAYMENT_LOOKUP
from farelane.sources.fetch import fetch_files
from farelane.sources.seeds import read_seed
from farelane.sources.transfer import IncompleteDownloadError, land_parquet, open_source
from tests.compare import values

SOURCE_URL = "https://publisher.example/file"


class Answer(io.BytesIO):
    def __init__(self, status: int, body: bytes = b""):
        super().__init__(body)
        self.status = status


def mock_urlopen(monkeypatch, response: Answer | Exception) -> None:
    def urlopen(_url, timeout):
        if isinstance(response, Exception):
            raise response
        return response

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)


def test_fetch_reports_status_for_each_requested_file(spark, tmp_path):
    valid_file, empty_file, truncated_file = (
        tmp_path / f"green_tripdata_2022-0{month}.parquet" for month in (1, 2, 3)
    )
    pq.write_table(pa.table({"VendorID": [1, 1, 2]}), valid_file)
    pq.write_table(pa.table({"VendorID": pa.array([], "int64")}), empty_file)
    truncated_file.write_bytes(valid_file.read_bytes()[:50])
    landing = tmp_path / "landing"

    report = fetch_files(
        spark,
        str(tmp_path),
        str(landing),
        ["green"],
        RunWindow.of("2022-01-15", "2022-04-01"),
    )
    assert [row[-2:] for row in values(report)] == [
        ("ok", 3),
        ("empty", 0),
        ("unreadable", None),
        ("missing", None),
    ]
    landed_files = {path.name: path.read_bytes() for path in landing.iterdir()}
    assert landed_files == {
        path.name: path.read_bytes()
        for path in (valid_file, empty_file, truncated_file)
    }


def test_multipart_fetch_is_atomic_and_resumable(spark, tmp_path):
    name = "green_tripdata_2022-01.parquet"
    landing = tmp_path / "landing"
    (tmp_path / name).mkdir()
    for part, vendors in {"first": [1, 2], "second": [3], "third": []}.items():
        pq.write_table(
            pa.table({"VendorID": pa.array(vendors, "int64")}), tmp_path / name / part
        )

    def fetch_with_timeout_on(failing_part: str) -> list:
        def opener(location, timeout):
            if location.endswith(failing_part):
                raise TimeoutError(location)
            return open_source(location, timeout)

        window = RunWindow.of_day("2022-01-15")
        report = fetch_files(
            spark, str(tmp_path), str(landing), ["green"], window, opener=opener
        )
        return values(report, "status", "row_count")

    assert fetch_with_timeout_on("second") == [("unreachable", None)]
    assert not (landing / name).exists()
    assert (
        fetch_with_timeout_on("first") == fetch_with_timeout_on("second") == [("ok", 3)]
    )
    assert values(spark.read.parquet(str(landing / name))) == [1, 2, 3]


def test_reversed_window_fetches_nothing(spark, tmp_path):
    window = RunWindow.of("2022-03-01", "2022-01-01")
    assert fetch_files(
        spark, str(tmp_path), str(tmp_path / "landing"), ["green"], window
    ).isEmpty()


@pytest.mark.parametrize(
    ("answer", "status"),
    [
        (urllib.error.HTTPError(SOURCE_URL, 404, "Not Found", None, None), "missing"),
        (Answer(204), "missing"),
        (urllib.error.URLError("no route"), "unreachable"),
        (Answer(200, b"<html>maintenance</html>"), "unreadable"),
    ],
)
def test_http_responses_map_to_fetch_statuses(monkeypatch, tmp_path, answer, status):
    mock_urlopen(monkeypatch, answer)
    assert land_parquet(SOURCE_URL, str(tmp_path / "file"), 5, open_source) == (
        status,
        None,
    )


def test_stalled_download_times_out_and_leaves_no_partial_file(tmp_path):
    release_event = threading.Event()

    class StallingStream(io.BytesIO):
        def read(self, size):
            if self.tell():
                release_event.wait(10)
            return super().read(size)

    result = land_parquet(
        SOURCE_URL,
        str(tmp_path / "file"),
        0.2,
        lambda *_: StallingStream(b"first half"),
    )
    release_event.set()
    assert result == ("unreachable", None)
    assert list(tmp_path.iterdir()) == []


def test_reads_seed_from_url(spark, monkeypatch):
    mock_urlopen(
        monkeypatch, Answer(200, b"payment_type_id,payment_type_name\n1,card\n")
    )
    assert values(read_seed(spark, SOURCE_URL, PAYMENT_LOOKUP)) == [(1, "card")]


def test_truncated_download_raises_for_seed_and_marks_parquet_unreadable(
    spark, monkeypatch, tmp_path
):
    def mock_truncated_response():
        response = Answer(200, b"payment_type_id,payment_type_name\n1,card\n2,ca")
        response.headers = {"Content-Length": "70"}
        mock_urlopen(monkeypatch, response)

    mock_truncated_response()
    with pytest.raises(IncompleteDownloadError):
        read_seed(spark, SOURCE_URL, PAYMENT_LOOKUP)
    mock_truncated_response()
    assert land_parquet(SOURCE_URL, str(tmp_path / "file"), 5, open_source) == (
        "unreadable",
        None,
    )
