from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, desc, raise_error, upper, when

from farelane.operators.ranking import deduplicate_by_key
from farelane.periods import DaySet, RunWindow
from farelane.schemas import TEXT, TIMESTAMP, schema
from farelane.storage.files import FileSystem
from farelane.storage.merge import merge
from farelane.storage.table import Partitioning, WriteDistribution, Table, TableSpec
from tests.builders import SimulatedCrash, at, make_frame, stop
from tests.compare import counting_jobs, data_files, values

COLUMNS = {"moment": TIMESTAMP, "label": TEXT}
DAILY_SPEC = TableSpec(
    "test.daily",
    schema(**COLUMNS),
    Partitioning.by_day("day", "moment"),
    WriteDistribution.BY_SIZE,
)
UNPARTITIONED_SPEC = TableSpec("test.flat", schema(**COLUMNS))


@pytest.fixture
def rows(spark):
    """Return a DataFrame factory taking label=time pairs, where a time such as '10 06:00' is in January 2022."""
    return lambda **times_by_label: make_frame(
        spark,
        [
            (time and at(f"2022-01-{time}"), label)
            for label, time in times_by_label.items()
        ],
        **COLUMNS,
    )


@pytest.fixture
def table(warehouse, rows):
    table = warehouse[DAILY_SPEC]
    table.replace(
        rows(
            a="10 06:00",
            b="10 12:00",
            c="11 12:00",
            d="12 17:59",
            e="12 18:00",
            f="13 12:00",
        )
    )
    return table


def labels(table: Table, partitions=None) -> str:
    return "".join(values(table.read(partitions), "label"))


def test_missing_table_reads_as_empty_but_raises_when_required(warehouse):
    assert labels(warehouse[DAILY_SPEC]) == ""
    with pytest.raises(FileNotFoundError, match="test.daily"):
        warehouse.existing(DAILY_SPEC)


@pytest.mark.parametrize(
    "spec", [DAILY_SPEC, UNPARTITIONED_SPEC], ids=lambda spec: spec.name
)
def test_empty_table_preserves_schema_for_external_readers(
    spark, warehouse, rows, spec
):
    warehouse[spec].replace(rows())
    stored_df = spark.read.parquet(warehouse.existing(spec).path)
    assert (stored_df.dtypes[:2], stored_df.count()) == (rows().dtypes, 0)


def test_full_overwrite_clears_all_other_partitions(table, rows):
    table.append(rows(n=None))
    assert labels(table, [None, date(2022, 1, 11)]) == "cn"
    table.replace(rows(x="11 08:00"))
    assert labels(table) == "x"


def test_replace_period_respects_exact_window_bounds_and_skips_other_partitions(
    table, rows
):
    unaffected_files = data_files(f"{table.path}/day=2022-01-13")
    for _ in range(2):
        incoming_df = rows(
            x="10 12:00", y="12 10:00", outside="12 18:00", elsewhere="13 01:00"
        )
        table.replace_period(
            incoming_df, RunWindow.of("2022-01-10 12:00", "2022-01-12 18:00")
        )
        assert labels(table) == "aefxy"
    assert data_files(f"{table.path}/day=2022-01-13") == unaffected_files


def test_replace_period_with_empty_input_clears_period(table, rows):
    table.replace_period(rows(), RunWindow.of("2022-01-10 11:00", "2022-01-10 13:00"))
    table.replace_period(rows(), DaySet([date(2022, 1, 11), date(2022, 1, 13)]))
    assert labels(table) == "ade"


@pytest.mark.parametrize(
    "spec", [DAILY_SPEC, UNPARTITIONED_SPEC], ids=lambda spec: spec.name
)
def test_failed_write_leaves_table_unchanged(warehouse, rows, spec):
    table = warehouse[spec]
    table.replace(rows(a="10 06:00"))
    label_expr = when(col("label") == "bad", raise_error("bad row")).otherwise(
        col("label")
    )
    failing_df = (
        rows(x="10 07:00", bad="11 07:00")
        .repartition(2)
        .withColumn("label", label_expr)
    )
    for write in (table.replace, table.append, table.rewrite):
        with pytest.raises(PySparkException, match="bad row"):
            write(failing_df)
        assert labels(table) == "a"


def test_rewrite_crash_during_directory_swap_does_not_lose_rows(
    spark, table, rows, monkeypatch
):
    partitions = [date(2022, 1, 10)]

    def delete_old_files_and_crash(*_):
        for path in data_files(f"{table.path}/day=2022-01-10"):
            path.unlink()
        stop()

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "_empty", delete_old_files_and_crash)
        table.rewrite(
            table.read(partitions).withColumn("label", upper("label")), partitions
        )
    assert labels(table) == "ABcdef"
    assert labels(table, partitions) == "AB"

    table.append(rows(x="10 20:00"))
    assert (
        labels(table)
        == "".join(values(spark.read.parquet(table.path), "label"))
        == "ABcdefx"
    )


def test_rewrite_crash_between_renames_does_not_lose_or_duplicate_rows(
    spark, table, monkeypatch
):
    original_rename = FileSystem.rename

    def crash_on_one_partition(fs, source, target):
        stop() if "day=2022-01-12" in target else original_rename(fs, source, target)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(FileSystem, "rename", crash_on_one_partition)
        table.rewrite(table.read().withColumn("label", upper("label")))
    assert labels(table) == "ABCDEF"
    table.rewrite(table.read().filter("label != 'A'"))
    assert (
        labels(table)
        == "".join(values(spark.read.parquet(table.path), "label"))
        == "BCDEF"
    )


def test_merge_appends_new_keys_and_rewrites_only_partitions_with_updated_rows(
    table, rows
):
    def merge_and_get_changed_days(**updates):
        files_before = data_files(table.path)
        merge(
            table,
            rows(**updates),
            ["moment"],
            lambda df: deduplicate_by_key(df, ["moment"], [desc("label")]),
        )
        files_after = data_files(table.path)
        return [
            sorted(path.parent.name[-2:] for path in files)
            for files in (files_after - files_before, files_before - files_after)
        ]

    updates = {"z": "10 12:00", "m": "11 13:00", "A": "12 18:00", "n": "14 12:00"}
    assert merge_and_get_changed_days(**updates) == [["10", "11", "14"], ["10"]]
    assert labels(table) == "acdefmnz"
    assert merge_and_get_changed_days(**updates) == [[], []]


def test_clearing_partitions_takes_one_job_and_none_when_repeated(
    spark, warehouse, rows
):
    def count_overwrite_jobs():
        with counting_jobs(spark) as jobs:
            warehouse[DAILY_SPEC].replace(rows(x="31 12:00"))
        return len(jobs)

    warehouse[DAILY_SPEC].replace(
        rows(**{f"day{day}": f"{day:02} 12:00" for day in range(1, 31)})
    )
    assert count_overwrite_jobs() - 1 == count_overwrite_jobs() <= 3
    assert values(spark.read.parquet(warehouse[DAILY_SPEC].path), "label") == ["x"]


def test_read_lists_only_files_in_requested_partition(table):
    assert all(
        "day=2022-01-11" in path
        for path in table.read([date(2022, 1, 11)]).inputFiles()
    )


def test_partition_values_support_special_characters(spark, tmp_path, rows):
    partitions = [
        "it's",
        "back\\slash",
        "a,b",
        "a/b=c",
        "{braces}",
        "100%",
        "naïve name",
    ]
    spec = TableSpec(
        "test.labelled",
        schema(**COLUMNS),
        Partitioning("label", TEXT, lambda: col("label")),
    )
    table = Table(spark, str(tmp_path / "odd, folder"), spec)
    table.replace(rows(**dict.fromkeys(partitions, "10 06:00")))
    table.replace(rows(), partitions[::2])
    assert (
        values(table.read(partitions), "label")
        == values(table.read(), "label")
        == sorted(partitions[1::2])
    )
