import shlex
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farelane.catalog import QUERIES, TABLES
from farelane.cli import main
from tests.builders import ZONES, profile_line, make_trip, write_seeds, write_trips
from tests.compare import values

JANUARY_ARGS = "--start 2022-01-01 --end 2022-02-01"


@pytest.fixture
def farelane(spark, tmp_path, monkeypatch, capsys):
    """Provide a function that runs a CLI command in ``tmp_path``, asserts its exit status, and returns stdout."""
    monkeypatch.chdir(tmp_path)

    def run(command: str, status: int = 0) -> str:
        assert main(shlex.split(command)) == status
        return capsys.readouterr().out

    return run


def test_end_to_end_workflow(spark, farelane, tmp_path):
    write_seeds(tmp_path)
    write_trips(
        tmp_path / "yellow_tripdata_2022-01.parquet",
        [make_trip(), make_trip(), make_trip("2022-01-11", payment_type=2)],
    )
    assert "missing" in farelane(f"fetch --trips . --landing landed {JANUARY_ARGS}")
    assert (
        farelane(f"run --warehouse w --trips landed --seeds . {JANUARY_ARGS}").count(
            ": ok"
        )
        == 8
    )
    assert "|staging.trips" in farelane("counts --warehouse w")

    farelane(
        "sql --warehouse w --output answer 'SELECT payment_type_name, trip_count FROM reports.trips_report'"
    )
    assert values(spark.read.parquet(str(tmp_path / "answer"))) == [
        ("card", 1),
        ("cash", 1),
    ]

    farelane(
        "query top_payment_types --data w --start 2022-01-11 --end 2022-01-12 --output top"
    )
    assert values(spark.read.parquet(str(tmp_path / "top"))) == [(1, "cash", 1)]

    stdout = farelane(
        f"report --warehouse w {JANUARY_ARGS} --tables reports.borough_report"
    )
    assert "reports.borough_report: ok" in stdout and "trips_report" not in stdout
    attach_args = (
        "--attach staging.trips three_trips 3 'SELECT count(*) FROM staging.trips'"
    )
    stdout = farelane(f"refresh --warehouse w {JANUARY_ARGS} {attach_args}", status=1)
    assert (
        "three_trips on staging.trips observed 2" in stdout
        and stdout.count("blocked") == 3
    )
    assert "Metered miles" in farelane("describe --warehouse w")
    assert "days: 0" in farelane(
        "retract --warehouse w --extracted-from 2001-01-01 --extracted-until 2001-01-02"
    )

    check_command = "check --warehouse w --tables staging.trips --expect compact 2 'SELECT count(*) FROM ingestion.trips'"
    assert "compact: failed (observed 3)" in farelane(check_command, status=1)
    assert "rows: 3 -> 2" in farelane("compact --warehouse w --months 2022-01")
    farelane(check_command)

    write_seeds(tmp_path, ZONES + ZONES)
    assert "unique" in farelane(
        "relabel --warehouse w --zones zone_lookup.csv", status=1
    )
    farelane("seed --warehouse w --seeds .", status=1)
    assert "ingestion.zone_lookup: failed" in farelane(
        f"refresh --warehouse w {JANUARY_ARGS}", status=1
    )


def test_failed_checks_return_nonzero_exit_status(farelane, tmp_path):
    write_seeds(tmp_path)
    write_trips(
        tmp_path / "green_tripdata_2022-01.parquet",
        [make_trip(), make_trip(pu_location_id=None)],
    )
    farelane("seed --warehouse w --seeds .")
    assert "green_tripdata_2022-01.parquet: loaded" in farelane(
        f"ingest --warehouse w --trips . {JANUARY_ARGS}"
    )
    assert ": loaded" in farelane(
        f"ingest-new --warehouse w --landing . {JANUARY_ARGS}"
    )
    for command in (
        "refresh --full-refresh",
        "backfill --name first",
        "refresh-stale --since 2022-01-01",
        "report",
    ):
        stdout = farelane(f"{command} --warehouse w {JANUARY_ARGS}", status=1)
        assert "not_null on staging.trips.pu_location_id observed 1" in stdout
        assert stdout.count("blocked") == 3
    farelane(f"quarantine --warehouse w {JANUARY_ARGS}")
    assert "pu_location_id.not_null" in farelane(
        "sql --warehouse w 'SELECT * FROM quarantine.failed_trips'"
    )


def test_players_batch_and_streaming_commands(farelane, tmp_path):
    (tmp_path / "feed").mkdir()
    lines = [
        profile_line(index, player_id=index, name=name)
        for index, name in enumerate(["Ann", "Bo"])
    ]
    (tmp_path / "feed" / "profiles.json").write_text("".join(lines))
    assert "dataset.player_stats: ok (5 checks)" in farelane(
        "players --warehouse w --profiles feed"
    )
    farelane("stream players --once --warehouse w --landing feed")
    assert "Ann" in farelane(
        "sql --warehouse w 'SELECT name FROM dataset.current_player_stats'"
    )


def test_streams_can_be_chained(farelane, tmp_path):
    write_seeds(tmp_path)
    source_columns = {
        ("tpep_" if name.endswith("datetime") else "") + name: [value]
        for name, value in make_trip().items()
    }
    pq.write_table(
        pa.table(source_columns | {"passenger_count": [1.0]}),
        tmp_path / "yellow_tripdata_2022-01.parquet",
    )
    farelane("seed --warehouse w --seeds .")
    farelane("stream files --once --warehouse w --landing .")
    farelane(
        "stream trips-report --once --warehouse w --landing w/ingestion/streamed_trips"
    )
    assert "card" in farelane("sql --warehouse w 'SELECT * FROM reports.trips_report'")


def test_runs_built_in_query(farelane, data_dir):
    assert "trip_count" in farelane(
        f"query top_payment_types --data {shlex.quote(data_dir)}"
    )


def test_docs_list_every_query_and_table():
    docs_dir = Path(__file__).parent.parent / "docs"
    jobs_doc, tables_doc = (
        (docs_dir / name).read_text() for name in ("jobs.md", "tables.md")
    )
    assert [name for name in QUERIES if f"`{name}`" not in jobs_doc] == []
    assert [
        spec.name for spec in TABLES if f".{spec.short_name}`" not in tables_doc
    ] == []


def test_usage_errors_are_reported_without_traceback(farelane):
    for command in (
        "refresh --end 2022-02-01",
        f"refresh {JANUARY_ARGS}",
        "run",
        f"run --trips mistyped {JANUARY_ARGS}",
    ):
        with pytest.raises(SystemExit) as exc_info:
            farelane(f"{command} --warehouse w")
        assert exc_info.value.code == 2
