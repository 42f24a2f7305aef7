"""Tests for reading and loading CSV files. All data, including malformed lines, is synthetic."""

import gzip
from datetime import date

import pytest
from pyspark.sql import functions as F

from courtcast.operators.profiles import team_averages
from courtcast.plans.ingest import audit_box_scores, load_files
from courtcast.sources import inputs
from courtcast.sources.csv_files import read_csv_with_metadata, read_lines
from courtcast.sources.datasets import read_dataset
from courtcast.sources.deliveries import BOX_SCORE_LAYOUT, MATCHUP_LAYOUT, ROSTER_LAYOUT
from courtcast.sources.listing import Listing
from courtcast.sources.reports import write_csv
from courtcast.sources.tables import VersionedTable
from tests.odd_tables import BOX_SCORE_HEADER, STAT_VALUES_CSV, MATCHUP_HEADER
from tests.support import (
    assert_same_rows,
    make_df,
    settings,
    stop_before_commit,
    write_lines,
)


@pytest.mark.parametrize(
    "read",
    [inputs.read_box_scores, inputs.read_matchups, inputs.read_rosters, read_lines],
)
def test_missing_path_raises(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError):
        read(spark, str(tmp_path / "absent.csv"))


@pytest.mark.parametrize(
    ("read", "missing"),
    [
        (inputs.read_box_scores, "team_score"),
        (inputs.read_matchups, "rest_days_Home"),
        (inputs.read_rosters, "region"),
    ],
)
def test_missing_column_raises(spark, tmp_path, read, missing):
    with pytest.raises(ValueError, match=missing):
        read(spark, write_lines(tmp_path / "short.csv", "game_id,team", "g,ash"))


def test_box_score_columns_are_resolved_by_name(spark, tmp_path):
    header = f"rest_days,{BOX_SCORE_HEADER}".upper()
    values = f"NA,g,ash,home,62.0,68,{STAT_VALUES_CSV}"
    reversed_lines = (", ".join(line.split(",")[::-1]) for line in (header, values))
    row = inputs.read_box_scores(
        spark, write_lines(tmp_path / "a.csv", *reversed_lines)
    ).first()
    assert (row.team, row.team_score, row.opponent_team_score) == ("ash", 62, 68)
    assert row.rest_days is None


def test_mismatched_headers_are_rejected(spark, tmp_path):
    write_lines(tmp_path / "a.csv", "team,region", "oak,North")
    write_lines(tmp_path / "b.csv", "region,team", "East,ash")
    with pytest.raises(Exception, match="header does not conform"):
        inputs.read_rosters(spark, str(tmp_path)).collect()


def test_extra_fields_raise_and_missing_fields_are_null(spark, tmp_path):
    short_path = write_lines(
        tmp_path / "short.csv", "team,region", '"bay a,m,x"', '"bay a,m",North'
    )
    rows = inputs.read_rosters(spark, short_path).select("team", "region").collect()
    assert_same_rows(rows, [("bay a,m,x", None), ("bay a,m", "North")])
    with pytest.raises(Exception, match="too many fields: bay a,m,North"):
        inputs.read_rosters(
            spark, write_lines(tmp_path / "a.csv", "team,region", "bay a,m,North")
        )


def test_format_is_inferred_from_files_not_directory_names(spark, tmp_path):
    single_file = write_lines(
        tmp_path / "flat/season=2025.csv", "team,region", "oak,North"
    )
    write_lines(tmp_path / "csv/season=2025/a.csv", "team,region", "oak,North")
    partitioned = inputs.read_source(spark, str(tmp_path / "csv"))
    partitioned.write.parquet(str(tmp_path / "parquet"), partitionBy="season")
    for path in (single_file, tmp_path / "flat"):
        assert inputs.read_source(spark, str(path)).collect() == [("oak", "North")]
    assert inputs.read_source(spark, str(tmp_path / "parquet")).first() == (
        "oak",
        "North",
        2025,
    )


DIRECTORY_LAYOUTS = {
    "nested": ["2024/a.csv", "2025/a.csv", "2025/late/b.csv"],
    "mixed": ["a.csv", "season=2025/b.csv", "sub dir/c.csv"],
}


@pytest.mark.parametrize("names", DIRECTORY_LAYOUTS.values(), ids=DIRECTORY_LAYOUTS)
def test_box_scores_are_read_recursively(spark, tmp_path, names):
    for name in names:
        write_lines(
            tmp_path / name, BOX_SCORE_HEADER, f"{name},ash,home,2,1,{STAT_VALUES_CSV}"
        )
    rows = inputs.read_box_scores(spark, str(tmp_path)).collect()
    assert sorted(row.game_id for row in rows) == names


@pytest.mark.parametrize("names", DIRECTORY_LAYOUTS.values(), ids=DIRECTORY_LAYOUTS)
def test_matchups_are_read_recursively_in_order(spark, tmp_path, names):
    for name in names:
        write_lines(tmp_path / name, MATCHUP_HEADER, f'{name},"z\nz"', f"{name},a")
    matchups = inputs.read_matchups(spark, str(tmp_path)).orderBy("matchup_pos")
    expected = [(name, text) for name in names for text in ("z\nz", "a")]
    assert matchups.select("game_id", "description").collect() == expected


@pytest.mark.parametrize("names", DIRECTORY_LAYOUTS.values(), ids=DIRECTORY_LAYOUTS)
def test_rosters_are_read_recursively_one_per_file(spark, tmp_path, names):
    for name in names:
        write_lines(tmp_path / name, "team,region", f"oak,{name}", f"ash,{name}")
    rosters = (
        inputs.read_rosters(spark, str(tmp_path))
        .orderBy("roster_pos")
        .drop("roster_pos")
    )
    expected = [
        (n, team, name) for n, name in enumerate(names, 1) for team in ("oak", "ash")
    ]
    assert rosters.collect() == expected


@pytest.mark.parametrize("name", ["bay a&m", "two\nlines"])
def test_reads_spreadsheet_exports_alongside_empty_and_compressed_files(
    spark, tmp_path, name
):
    export = f'team,region\r\n"{name}",North\r\n\r\nöak,East\r\n'.encode("utf-8-sig")
    uncompressed = {"a.csv": b"", "b.csv": export, "c.csv": b"team,region"}
    for filename, content in (
        uncompressed | {"d.csv.gz": gzip.compress(export)}
    ).items():
        (tmp_path / filename).write_bytes(content)
    rosters = (
        inputs.read_rosters(spark, str(tmp_path))
        .orderBy("roster_pos")
        .drop("roster_pos")
    )
    teams = (name, "North"), ("öak", "East")
    assert rosters.collect() == [
        (roster_id, *team) for roster_id in (1, 2) for team in teams
    ]


def test_glob_characters_in_paths_are_literal(spark, tmp_path):
    write_lines(tmp_path / "week[1]/a.csv", "team,region", "oak,North")
    write_lines(tmp_path / "week1/a.csv", "team,region", "ash,East")
    path = f"{tmp_path}/week[1]"
    assert [row.team for row in inputs.read_rosters(spark, path).collect()] == ["oak"]
    assert read_lines(spark, path).where("line_id = 2").first().line_text == "oak,North"


def test_parquet_is_read_recursively_and_mixed_formats_are_rejected(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no data files"):
        inputs.read_source(spark, str(tmp_path))
    for subdir in ("2024", "2025/late"):
        spark.range(2).write.parquet(str(tmp_path / subdir))
    assert inputs.read_source(spark, str(tmp_path)).count() == 4
    write_lines(tmp_path / "2023/a.csv", "id", "7")
    with pytest.raises(ValueError, match="2023/a.csv"):
        inputs.read_source(spark, str(tmp_path))


def test_file_added_after_listing_raises(spark, tmp_path):
    write_lines(tmp_path / "a.csv", "team,region")
    listing = Listing.of(spark, str(tmp_path))
    write_lines(tmp_path / "b.csv", "team,region")
    with pytest.raises(ValueError, match="b.csv came or went"):
        read_csv_with_metadata(listing)


def test_only_files_with_multiline_fields_are_read_unsplit(
    spark, tmp_path, many_partitions
):
    lines = [f"team {number},North" for number in range(600)]
    write_lines(tmp_path / "a b.csv", "team,region", '"two\nlines",East', *lines)
    write_lines(tmp_path / "c.csv", "team,region", *lines)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2048"}):
        raw_pdf = read_csv_with_metadata(Listing.of(spark, str(tmp_path))).toPandas()
        rosters = (
            inputs.read_rosters(spark, str(tmp_path)).orderBy("roster_pos").collect()
        )
    assert list(raw_pdf.groupby("_file")["_offset"].nunique()) == [1, 5]
    assert [f"{row.team},{row.region}" for row in rosters] == [
        "two\nlines,East",
        *lines,
        *lines,
    ]


def test_box_scores_round_trip_through_csv(spark, small_dir, tmp_path):
    source_df = read_dataset(spark, small_dir, "team_games")
    reloaded_df = inputs.read_box_scores(
        spark, write_csv(source_df, f"{tmp_path}/games", ["game_id"])
    )
    assert reloaded_df.dtypes == source_df.dtypes
    # The reader trims leading spaces because some files have them after each comma.
    trimmed_cols = {
        name: F.ltrim(name) for name, dtype in source_df.dtypes if dtype == "string"
    }
    assert_same_rows(
        reloaded_df.collect(),
        source_df.withColumns(trimmed_cols).replace("", None).collect(),
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_malformed_number_raises(spark, tmp_path, ansi):
    path = write_lines(
        tmp_path / "a.csv", BOX_SCORE_HEADER, f"g,ash,home,1O,68,{STAT_VALUES_CSV}"
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        Exception, match="1O"
    ):
        inputs.read_box_scores(spark, path).collect()


def test_round_trip_preserves_special_characters_and_order(
    spark, odd_dir, tmp_path, many_partitions
):
    columns = ["matchup_pos", *MATCHUP_LAYOUT.required]
    matchups = read_dataset(spark, odd_dir, "matchups").select(columns)
    output_dir = write_csv(
        matchups, f"{tmp_path}/matchups", ["matchup_pos"], omit=["matchup_pos"]
    )
    reloaded_df = inputs.read_matchups(spark, output_dir).select(matchups.columns)
    # Empty CSV fields are read as null.
    written = sorted(matchups.replace("", None).collect())
    renumbered = [(position, *row[1:]) for position, row in enumerate(written, 1)]
    assert_same_rows(reloaded_df.collect(), renumbered)


def test_line_order_is_preserved_across_file_splits(spark, tmp_path, many_partitions):
    for name in ("a.csv", "deep/b.csv"):
        write_lines(tmp_path / name, *map(str, range(1, 3001)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2048"}):
        lines = read_lines(spark, str(tmp_path)).collect()
    assert len(lines) == 6000
    assert all(line.line_text == str(line.line_id) for line in lines)


def test_incremental_load_skips_unchanged_files_and_replaces_changed_ones(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "store")

    def load():
        rows = load_files(spark, str(input_dir), BOX_SCORE_LAYOUT, output_dir).collect()
        quarantined = (
            VersionedTable(spark, f"{output_dir}/quarantine/games").read().collect()
        )
        return sorted(row.team for row in rows), sorted(
            row.reason for row in quarantined
        )

    valid = f"1/5/2024,g,ash,home,2,1,{STAT_VALUES_CSV}"
    extra_field = f"{valid},1"
    malformed = ",g,elm,home,--"
    write_lines(
        input_dir / "a.csv",
        f"game_date,{BOX_SCORE_HEADER}",
        valid,
        valid,
        extra_field,
        malformed,
    )
    write_lines(input_dir / "b.csv", BOX_SCORE_HEADER.replace(",blk", ""))
    line_errors = ["bad_value: team_score", "too_many_fields"]
    with stop_before_commit(f"{output_dir}/files"):
        load()
    assert (
        load()
        == load()
        == (["ash", "ash"], sorted([*line_errors, "missing_columns: blk"]))
    )

    write_lines(
        input_dir / "b.csv", BOX_SCORE_HEADER, f"g,oak,away,1,2,{STAT_VALUES_CSV}"
    )
    assert load() == (["ash", "ash", "oak"], line_errors)
    stored = inputs.read_box_scores(spark, f"{output_dir}/games")
    assert {row.game_date for row in stored.collect()} == {date(2024, 1, 5), None}
    assert dict(team_averages(stored).select("team", "games").collect()) == {
        "ash": 2,
        "oak": 1,
    }


def test_mixed_directory_loads_each_layout_into_shared_output(spark, tmp_path):
    write_lines(tmp_path / "in/a.csv", "team,region", "oak,North")
    write_lines(tmp_path / "in/b.csv", MATCHUP_HEADER, "g,,oak,ash,1,1,1,1")
    write_lines(
        tmp_path / "in/c.csv", BOX_SCORE_HEADER, f"g,oak,away,1,2,{STAT_VALUES_CSV}"
    )
    for layout in (ROSTER_LAYOUT, MATCHUP_LAYOUT, BOX_SCORE_LAYOUT):
        assert (
            load_files(spark, str(tmp_path / "in"), layout, str(tmp_path)).count() == 1
        )
        assert (
            VersionedTable(spark, f"{tmp_path}/files/{layout.kind}").read().count() == 3
        )


def test_loaded_matchups_are_read_in_file_order(spark, tmp_path):
    write_lines(tmp_path / "in/b.csv", MATCHUP_HEADER, "third")
    write_lines(
        tmp_path / "in/a.csv", f"seed_home,{MATCHUP_HEADER}", "4,first", "x,second"
    )
    load_files(spark, str(tmp_path / "in"), MATCHUP_LAYOUT, str(tmp_path))
    stored = inputs.read_matchups(spark, str(tmp_path / "matchups"))
    rows = sorted(stored.select("matchup_pos", "game_id", "seed_home").collect())
    assert rows == [(1, "first", 4), (2, "second", None), (3, "third", None)]


def test_roster_id_is_assigned_per_file_for_raw_and_loaded_sources(spark, tmp_path):
    write_lines(tmp_path / "in/a.csv", "team,region", "oak,North", "ash,West")
    write_lines(tmp_path / "in/b.csv", "team,region", "ash,East")
    load_files(spark, str(tmp_path / "in"), ROSTER_LAYOUT, str(tmp_path))
    for source in ("in", "rosters"):
        rosters = inputs.read_rosters(spark, str(tmp_path / source))
        rows = rosters.orderBy("roster_id", "roster_pos").drop("roster_pos").collect()
        assert rows == [(1, "oak", "North"), (1, "ash", "West"), (2, "ash", "East")]


def test_union_of_clean_and_quarantined_rows_equals_input(spark, odd_dir, tmp_path):
    quarantined = audit_box_scores(
        spark, f"{odd_dir}/team_games.parquet", str(tmp_path)
    )
    union_df = quarantined.drop("faults").unionByName(
        VersionedTable(spark, f"{tmp_path}/clean").read()
    )
    assert_same_rows(
        union_df.collect(), read_dataset(spark, odd_dir, "team_games").collect()
    )


def test_fingerprint_ignores_row_order_but_not_duplicates_or_null_position(spark):
    def digest(*rows):
        return inputs.compute_fingerprint(
            make_df(spark, {"a": "int", "b": "int"}, rows)
        )

    assert digest((1, None), (2, 3)) == digest((2, 3), (1, None))
    assert (
        len({digest((1, None)), digest((None, 1)), digest((1, None), (1, None))}) == 3
    )
