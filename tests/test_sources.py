"""Tests for CSV extracts and safe table updates."""

from pathlib import Path

import pytest

from lendwright.datamart.stages import LoadConfig, run_stages
from lendwright.sources import files
from lendwright.sources.extracts import read_csv, read_extract, write_csv
from lendwright.sources.schemas import EXTRACTS, small_frame
from lendwright.sources.tables import MONTH_PARTITION_COLUMNS, Table
from tests.support import (
    FEBRUARY,
    JANUARY,
    MARCH,
    SimulatedCrash,
    assert_same_rows,
    list_data_files,
    get_executed_plan,
)

NOTES_SCHEMA = {"key": "int", "note": "string", "snapshot_date": "date"}
EXISTING_ROWS = [
    (1, "old", JANUARY),
    (1, "old", FEBRUARY),
    (1, "copy", FEBRUARY),
    (2, "old", FEBRUARY),
]


@pytest.fixture
def table(spark, tmp_path) -> Table:
    notes_table = Table(
        spark, str(tmp_path / "notes"), NOTES_SCHEMA, MONTH_PARTITION_COLUMNS
    )
    assert notes_table.replace(small_frame(spark, EXISTING_ROWS, NOTES_SCHEMA)) == 4
    return notes_table


@pytest.mark.parametrize("name", EXTRACTS)
def test_extracts_round_trip_exactly(spark, sql, extracts_dir, name):
    assert_same_rows(
        read_extract(spark, extracts_dir, name, multi_line=EXTRACTS), sql[name]
    )


@pytest.mark.parametrize("name", ["loan_ledger", "clickstream"])
def test_large_extracts_are_split_across_partitions(
    spark, data, tmp_path, settings, name
):
    single_line_df = data[name].filter(r"not contains(concat_ws('', *), '\n')")
    assert not write_csv(single_line_df, f"{tmp_path}/{name}.csv")
    settings({"spark.sql.files.maxPartitionBytes": "64k"})
    df = read_extract(spark, str(tmp_path), name)
    assert df.rdd.getNumPartitions() > 10 * len(df.inputFiles())
    assert_same_rows(df, single_line_df)


@pytest.mark.parametrize("multi_line", [False, True])
@pytest.mark.parametrize(
    "endings", [("\r\n", "\n"), ("\n", "\r\n")], ids=["crlf first", "lf first"]
)
def test_mixed_line_endings_preserve_all_rows(spark, tmp_path, multi_line, endings):
    lines = [
        ",".join(NOTES_SCHEMA),
        *(f'{key},"a, b",2023-01-01' for key in range(300)),
    ]
    (tmp_path / "notes.csv").write_bytes(
        "".join(line + endings[i > 100] for i, line in enumerate(lines)).encode()
    )
    assert read_csv(spark, str(tmp_path), NOTES_SCHEMA, multi_line).collect() == [
        (key, "a, b", JANUARY) for key in range(300)
    ]


@pytest.mark.parametrize(
    ("stage", "name"),
    [("bronze_ledger", "loan_ledger"), ("bronze_attributes", "customer_attributes")],
)
@pytest.mark.parametrize(
    "damage", ['"{},2023-02-01', "{}", "{},1,2023-02-01", "{},February"]
)
def test_malformed_record_fails_load_and_preserves_existing_rows(
    mart, tmp_path, stage, name, damage
):
    dummy_fields = ",".join("1" * (len(EXTRACTS[name]) - 1))
    lines = [
        ",".join(EXTRACTS[name]),
        *(
            f"{dummy_fields},{month}"
            for month in (JANUARY, FEBRUARY, MARCH)
            for _ in range(9)
        ),
    ]
    (tmp_path / f"{name}.csv").write_text("\n".join(lines))
    run_stages(mart, LoadConfig(str(tmp_path)), stage)
    files_before, lines[12] = list_data_files(mart[stage].path), damage.format(
        dummy_fields
    )
    (tmp_path / f"{name}.csv").write_text("\n".join(lines))
    with pytest.raises(Exception, match="(?i)malformed"):
        run_stages(mart, LoadConfig(str(tmp_path)), stage)
    assert (
        list_data_files(mart[stage].path) == files_before
        and mart[stage].read().count() == 27
    )


def test_trailing_carriage_return_is_stripped_from_last_field(spark, tmp_path):
    (tmp_path / "notes.csv").write_bytes(
        b'key,note\r\n1,plain\r\n2,"two\r\nlines"\r\n3,\r\n4,""\r\n'
    )
    df = read_csv(
        spark, str(tmp_path), {"key": "int", "note": "string"}, multi_line=True
    )
    assert df.collect() == [(1, "plain"), (2, "two\r\nlines"), (3, None), (4, "")]


def test_edge_case_strings_round_trip_in_any_column(spark, tmp_path):
    schema = {"first": "string", "last": "string"}
    # Synthetic test strings that are deliberately malformed.
    values = [
        "",
        " ",
        '""',
        '\\"',
        "#",
        "a\rb",
        "a\r\nb",
        "\n",
        "\ufeffa",
        "\x00",
        "x" * 100_000,
        None,
    ]
    df = small_frame(
        spark, [(first, last) for first in values for last in values], schema
    )
    assert write_csv(df, str(tmp_path / "texts"))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "texts"), schema, multi_line=True), df
    )


def test_columns_are_resolved_by_name_and_invalid_values_become_null(spark, tmp_path):
    (tmp_path / "notes.csv").write_text(
        "Note,Extra,Key,Snapshot_Date\nkept,x,seven,2023-01-01\n,,7,\n"
    )
    assert read_csv(spark, str(tmp_path), NOTES_SCHEMA).collect() == [
        (None, "kept", JANUARY, "x"),
        (7, None, None, None),
    ]


def test_missing_columns_or_inconsistent_headers_raise(spark, tmp_path):
    (tmp_path / "first.csv").write_text("key,note,snapshot_date\n7,kept,2023-01-01\n")
    (tmp_path / "second.csv").write_text("note,key,snapshot_date\nkept,7,2023-01-01\n")
    with pytest.raises(ValueError, match="lacks the columns amount"):
        read_csv(spark, str(tmp_path), NOTES_SCHEMA | {"amount": "double"})
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), NOTES_SCHEMA).collect()


def test_replace_months_overwrites_only_target_partitions(spark, table):
    files_before = list_data_files(f"{table.path}/snapshot_date={JANUARY}")
    df = small_frame(
        spark, [(3, "new", month) for month in (JANUARY, FEBRUARY)], NOTES_SCHEMA
    )
    assert table.replace_months(df, [FEBRUARY, MARCH]) == {FEBRUARY: 1, MARCH: 0}
    assert sorted(table.read().collect()) == [EXISTING_ROWS[0], (3, "new", FEBRUARY)]
    assert list_data_files(f"{table.path}/snapshot_date={JANUARY}") == files_before


def test_replace_months_with_empty_input_clears_partition(spark, table):
    assert table.replace_months(small_frame(spark, [], NOTES_SCHEMA), [FEBRUARY]) == {
        FEBRUARY: 0
    }
    assert table.read().collect() == EXISTING_ROWS[:1]


def test_upsert_replaces_all_matching_rows_and_inserts_new_keys(spark, table):
    updates = [(1, None, FEBRUARY), (5, "late", MARCH)]
    table.upsert(small_frame(spark, updates, NOTES_SCHEMA), ["key", "snapshot_date"])
    assert_same_rows(
        table.read(),
        small_frame(
            spark, [EXISTING_ROWS[0], EXISTING_ROWS[3], *updates], NOTES_SCHEMA
        ),
    )
    assert not list(Path(table.path).glob("_rewrite-*"))


def test_crash_during_partition_swap_recovers_without_data_loss(
    spark, table, monkeypatch
):
    def clear_partition_and_crash(self, staged_copy):
        self.replace_months(small_frame(spark, [], NOTES_SCHEMA), [FEBRUARY])
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "_publish", clear_partition_and_crash)
        patch.setattr(Table, "recover", lambda self: None)
        table.upsert(
            small_frame(spark, [(1, "new", FEBRUARY)], NOTES_SCHEMA),
            ["key", "snapshot_date"],
        )
    table.recover()
    assert sorted(table.read().collect()) == [
        (1, "new", FEBRUARY),
        EXISTING_ROWS[0],
        EXISTING_ROWS[3],
    ]


def test_recovering_interrupted_upsert_does_not_revert_later_reload(
    spark, table, monkeypatch
):
    def crash_on_publish(self, staged_copy):
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "_publish", crash_on_publish)
        table.upsert(
            small_frame(spark, [(1, "new", FEBRUARY)], NOTES_SCHEMA),
            ["key", "snapshot_date"],
        )
    table.replace_months(
        small_frame(spark, [(9, "reloaded", FEBRUARY)], NOTES_SCHEMA), [FEBRUARY]
    )
    table.recover()
    assert sorted(table.read().collect()) == [
        EXISTING_ROWS[0],
        (9, "reloaded", FEBRUARY),
    ]


def test_append_once_is_idempotent_after_crash(spark, table, tmp_path, monkeypatch):
    def move_one_partition_and_crash(spark, source, target):
        original_move(
            spark, f"{source}/snapshot_date={MARCH}", f"{target}/snapshot_date={MARCH}"
        )
        raise SimulatedCrash

    new_rows = [(7, "new", FEBRUARY), (7, "new", MARCH)]
    marker_path = str(tmp_path / "note")
    original_move = files.move_data_files
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "move_data_files", move_one_partition_and_crash)
        table.append_once(
            lambda: small_frame(spark, new_rows, NOTES_SCHEMA), marker_path, 0
        )
    for batch_id, num_batches in [(0, 1), (0, 1), (1, 2), (1, 2)]:
        table.append_once(
            lambda: small_frame(spark, new_rows, NOTES_SCHEMA), marker_path, batch_id
        )
        assert sorted(table.read().collect()) == sorted(
            EXISTING_ROWS + num_batches * new_rows
        )


def test_extra_columns_are_preserved_across_loads_and_upserts(spark, tmp_path):
    table = Table(
        spark,
        str(tmp_path / "notes"),
        NOTES_SCHEMA,
        MONTH_PARTITION_COLUMNS,
        keeps_further=True,
    )
    table.replace(
        small_frame(spark, EXISTING_ROWS[2:], NOTES_SCHEMA).selectExpr(
            "*", "key as `odd. name`"
        )
    )
    table.replace_months(small_frame(spark, EXISTING_ROWS, NOTES_SCHEMA), [JANUARY])
    table.upsert(
        small_frame(spark, [(1, "new", FEBRUARY)], NOTES_SCHEMA),
        ["key", "snapshot_date"],
    )
    assert sorted(table.read().collect()) == [
        (1, "new", FEBRUARY, None),
        (*EXISTING_ROWS[0], None),
        (*EXISTING_ROWS[3], 2),
    ]


def test_arbitrary_partition_values_round_trip_and_support_pruning(spark, tmp_path):
    partition_values = [
        "",
        "~",
        " ",
        "a/b=c",
        "%41+",
        "007",
        "__HIVE_DEFAULT_PARTITION__",
        "é",
        None,
    ]
    table = Table(spark, str(tmp_path / "notes"), NOTES_SCHEMA, ("note",))
    table.replace(
        df := small_frame(
            spark, [(1, value, JANUARY) for value in partition_values], NOTES_SCHEMA
        )
    )
    assert_same_rows(table.read(), df)
    assert "PartitionFilters: []" not in get_executed_plan(
        table.read().filter("note = ''")
    )


@pytest.mark.parametrize("note", ["one line", "two\nlines"])
def test_compressed_csv_round_trips(spark, tmp_path, note):
    df = small_frame(spark, [*EXISTING_ROWS, (9, note, MARCH)], NOTES_SCHEMA)
    output_dir = tmp_path / "notes.csv"
    multi_line = write_csv(df, str(output_dir), compressed=True)
    assert {file.suffix for file in output_dir.glob("part-*")} == {".gz"}
    assert_same_rows(read_csv(spark, str(output_dir), NOTES_SCHEMA, multi_line), df)
