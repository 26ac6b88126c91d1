"""Tests for the player jobs. All profiles, including the malformed ones, are synthetic."""

import json

from farelane import schemas
from farelane.plans import players
from farelane.quality.suite import read_check_results
from farelane.session import create_small_dataframe
from farelane.sources.profiles import parse_profiles, get_rejected_records
from farelane.storage.warehouse import PLAYER_STATS
from tests.builders import at, profile_line
from tests.compare import values

INVALID_PAYLOADS = [
    None,
    "",
    "null",
    "7",
    "<html>gateway timed out</html>",
    '{"player_id": 1, "name": "cut o',
    '{"player_id": 1, "name": "unclosed"',
    '[{"player_id": 1}]',
    '{"player_id": 1} trailing',
    '{"player_id": 1}{"player_id": 2}',
    '{"player_id": 1},{"player_id": 2}',
    '{"player_id": 1}],"x":[2',
    '{"player_id": 2}],"complete":true} junk',
    '{"player_id": 2},{"seal":0}]} junk',
    '1],"objects":[{"seal":0},{"player_id": 2}',
    "{'player_id': 1}",
    '{"player_id": "1"}',
    '{"player_id": 1.5}',
    '{"player_id": 99999999999999999999}',
    '{"inner": {"player_id": 1}}',
]


def profile_record_frame(spark, payloads):
    rows = [
        (index, at("2023-03-20"), payload) for index, payload in enumerate(payloads)
    ]
    return create_small_dataframe(spark, rows, schemas.PROFILE_RECORD)


def player_frame(spark, rows, schema=schemas.PLAYER):
    return create_small_dataframe(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def test_profile_requires_single_valid_json_object_with_integer_id(spark):
    records_df = profile_record_frame(spark, [' {"player_id": 1}\n', *INVALID_PAYLOADS])
    assert values(parse_profiles(records_df), "fetch_id") == [0]
    assert get_rejected_records(records_df).count() == len(INVALID_PAYLOADS)


def test_type_mismatch_does_not_affect_other_fields(spark):
    invalid_values = [
        "12",
        "many",
        1.5,
        True,
        [1],
        {"total": 3, "name": "inner"},
        10**30,
        None,
        "",
    ]
    payloads = [
        {"followers": value, "joined": value, "name": 'Zoë "Z"', "player_id": 1}
        for value in invalid_values
    ]
    parsed_df = parse_profiles(profile_record_frame(spark, map(json.dumps, payloads)))
    assert values(parsed_df, "player_id", "name", "followers", "joined") == [
        (1, 'Zoë "Z"', None, None)
    ] * len(payloads)


def test_epoch_seconds_are_parsed_as_utc_timestamps(spark):
    parsed_df = parse_profiles(
        profile_record_frame(
            spark, ['{"player_id": 1, "joined": -1, "last_online": 1647138600}']
        )
    )
    assert values(parsed_df, "joined", "last_online") == [
        (at("1969-12-31 23:59:59"), at("2022-03-13 02:30"))
    ]


def test_player_refresh_quarantines_invalid_records_and_is_idempotent(
    warehouse, tmp_path
):
    names = ["Ann", "Ann", "ann", "", "null", None]
    lines = [
        profile_line(index, player_id=1, name=name) for index, name in enumerate(names)
    ]
    landing_path = tmp_path / "profiles.json"
    landing_path.write_text(
        "".join([*lines, profile_line(9, error="not found"), "not even a record\n"])
    )
    for _ in range(2):
        result = players.refresh_player_tables(warehouse, str(landing_path))
    assert values(warehouse[PLAYER_STATS].read()) == [
        ("", 1),
        ("Ann", 2),
        ("ann", 1),
        ("null", 1),
        (None, 1),
    ]
    assert values(warehouse[players.REJECTED_PROFILES].read(), "unreadable_line") == [
        "not even a record",
        None,
    ]
    assert [(check.column_name, check.check_name) for check in result.failures] == [
        ("name", "not_null")
    ]
    assert read_check_results(warehouse).count() == 5


def test_upsert_replaces_entire_row_with_latest_fetch_regardless_of_batch_order(
    spark, warehouse
):
    export_df = player_frame(
        spark,
        [
            {
                "player_id": 1,
                "name": "old",
                "country": "XX",
                "last_online": at("2030-01-01"),
            },
            {"player_id": 2, "name": "earlier", "last_online": at("2023-01-01")},
            {"player_id": 2, "name": "later", "last_online": at("2023-02-01")},
            {"player_id": 2, "name": "never online"},
        ],
    )
    newer_batch = [
        {"fetch_id": 1, "fetched_at": at("2023-03-22"), "player_id": 1, "name": "tied"},
        {"fetch_id": 2, "fetched_at": at("2023-03-22"), "player_id": 1, "name": "new"},
        {"fetch_id": 3, "fetched_at": at("2023-03-22"), "player_id": 3},
    ]
    late_batch = [
        {
            "fetch_id": 4,
            "fetched_at": at("2023-03-21"),
            "player_id": 1,
            "name": "landed late",
        }
    ]
    players.seed_current_players(warehouse, export_df)
    for batch in (newer_batch, late_batch, newer_batch):
        players.upsert_profiles(
            warehouse, player_frame(spark, batch, schemas.FETCHED_PROFILE)
        )
    outcomes_df = players.classify_upsert_outcomes(
        export_df, warehouse[players.CURRENT_PLAYERS].read()
    )
    assert values(outcomes_df, "player_id", "name", "country", "outcome") == [
        (1, "new", None, "replaced"),
        (2, "later", None, "kept"),
        (3, None, None, "inserted"),
    ]


def test_name_variants_are_grouped_by_normalized_name(spark):
    names = [
        (1, "Zoë"),
        (1, "Zoë"),
        (1, "zoë "),
        (2, "zoë "),
        (2, "Zoe"),
        (3, " \t"),
        (4, None),
    ]
    df = player_frame(
        spark, [{"player_id": player_id, "name": name} for player_id, name in names]
    )
    assert values(players.summarize_name_variants(df)) == [
        ("zoe", 1, 1, 1, "Zoe"),
        ("zoë", 4, 2, 2, "Zoë"),
    ]
