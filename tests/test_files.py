"""Test reading and writing CSV and JSON files, and loading tables from them."""

import csv
import json
from pathlib import Path

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException

from tests.shop import EDGE_CASE_LABELS
from tests.support import assert_rows_equal, collect_rows, session_settings
from touchledger.frames import create_local_df
from touchledger.plans.ingest import SOURCE_TABLES, load_extracts
from touchledger.plans.training import inspect_training_files
from touchledger.scratch import new_scratch_path
from touchledger.sources.constraints import ConstraintViolation
from touchledger.sources.csv_files import read_csv, write_csv, write_single_csv
from touchledger.sources.inputs import Inputs
from touchledger.sources.json_files import read_json_arrays, write_json_arrays
from touchledger.sources.schemas import REPORT, TRAINING, TableSpec
from touchledger.sources.tables import Table

NOTES = TableSpec(
    "notes", {"first": "STRING", "number": "INT", "amount": "DOUBLE", "last": "STRING"}
)
EDGE_CASE_TEXTS = [
    *EDGE_CASE_LABELS,
    None,
    "\r",
    "\n",
    '"',
    '""',
    '\\"',
    "#note",
    " ",
    "007",
    "\\N",
    "﻿a",
]


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(
            st.none() | st.text(),
            st.none() | st.floats(allow_nan=False, allow_infinity=False),
        ),
        min_size=40,
    )
)
@example([(text, 10.0**power) for power, text in enumerate(EDGE_CASE_TEXTS, start=-9)])
def test_values_round_trip_through_each_file_format(spark, values):
    rows = [(text, i, amount, text) for i, (text, amount) in enumerate(values)]
    notes_df = create_local_df(spark, rows, NOTES.ddl)
    scratch_dir = new_scratch_path(spark)
    write_csv(notes_df, f"{scratch_dir}/csv")
    write_json_arrays(notes_df, f"{scratch_dir}/json", notes_df.columns)
    single_csv_path = write_single_csv(notes_df, scratch_dir, "notes.csv", ["number"])
    for reloaded_df in (
        read_csv(spark, f"{scratch_dir}/csv", NOTES),
        read_csv(spark, single_csv_path, NOTES),
        read_json_arrays(spark, f"{scratch_dir}/json", NOTES),
    ):
        assert collect_rows(reloaded_df.orderBy("number")) == rows


def test_single_csv_is_sorted_standard_csv_without_scientific_notation(spark, tmp_path):
    for amount in (1.0, 12345678.9):
        notes_df = create_local_df(
            spark, [('b, "c"\n', 2, amount, ""), ("a", 1, 0.0001, None)], NOTES.ddl
        )
        path = write_single_csv(notes_df, str(tmp_path), "notes.csv", ["number"])
    with open(path, newline="", encoding="utf-8") as file:
        assert list(csv.reader(file)) == [
            list(NOTES.columns),
            ["a", "1", "0.0001", ""],
            ['b, "c"\n', "2", "12345678.9", ""],
        ]
    assert [entry.name for entry in tmp_path.glob("[!.]*")] == ["notes.csv"]


@pytest.mark.parametrize(
    "text",
    ["number,first,amount,last\n1,2,3,4\n", "first,number,amount,last\na,many,3,b\n"],
)
def test_invalid_csv_header_or_value_raises(spark, tmp_path, text):
    (tmp_path / "notes.csv").write_text(text)
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_csv(spark, str(tmp_path / "notes.csv"), NOTES).collect()


def test_extracts_load_unchanged(spark, awkward_dir, tmp_path, output_dir):
    original_inputs = Inputs(spark, awkward_dir)
    for spec in SOURCE_TABLES:
        write_csv(original_inputs.read(spec), f"{tmp_path}/{spec.name}.csv")
    counts_df = load_extracts(spark, str(tmp_path), output_dir=output_dir)
    assert_rows_equal(
        counts_df,
        [("session_sources", 440), ("conversions", 92), ("session_costs", 330)],
    )
    for spec in SOURCE_TABLES:
        assert_rows_equal(
            Inputs(spark, output_dir).read(spec), original_inputs.read(spec)
        )


def write_extracts(
    extract_dir: Path, cost_lines: list[str], line_ending: str = "\n"
) -> str:
    table_lines = (
        ["s1,u,2023-08-01,10:00:00,Referral,0,1,0"],
        ["007,u,2023-08-02,10:00:00,9.5"],
        cost_lines,
    )
    for spec, lines in zip(SOURCE_TABLES, table_lines):
        (extract_dir / f"{spec.name}.csv").write_bytes(
            line_ending.join([",".join(spec.columns), *lines, ""]).encode()
        )
    return str(extract_dir)


def test_load_extracts_accepts_crlf_line_endings(spark, tmp_path, output_dir):
    load_extracts(
        spark,
        write_extracts(tmp_path, ["s1,", "s2,1.5"], "\r\n"),
        output_dir=output_dir,
    )
    assert_rows_equal(Inputs(spark, output_dir).costs, [("s1", None), ("s2", 1.5)])


@pytest.mark.parametrize("costs", [["s1,1", "s1,2"], [",1"]])
def test_constraint_violation_in_one_extract_aborts_entire_load(
    spark, tmp_path, output_dir, costs
):
    with pytest.raises(ConstraintViolation, match="session_costs"):
        load_extracts(spark, write_extracts(tmp_path, costs), output_dir=output_dir)
    assert all(Table(spark, output_dir, spec).version is None for spec in SOURCE_TABLES)


def test_training_inspection_counts_duplicates_and_flags_incomplete_records(
    spark, tmp_path
):
    complete_record = dict(
        zip(TRAINING.columns, ["007", "0001", "2023-8-9 7:00", " Mail ", 1, 0, 1, 2])
    )
    incomplete_record = {"conversion_id": "c", "session_id": None}
    (tmp_path / "a.json").write_text(
        json.dumps([complete_record, incomplete_record], indent=2)
    )
    (tmp_path / "b.json").write_text(
        json.dumps([complete_record, {"conversion_id": "c"}, complete_record])
    )
    (tmp_path / "c.json").write_text("[]")
    assert_rows_equal(
        inspect_training_files(spark, str(tmp_path)),
        [(*complete_record.values(), 3, True), ("c", *[None] * 7, 2, False)],
    )


@pytest.mark.parametrize("count", [1, 8, 9])
def test_json_arrays_are_split_at_records_per_file_limit(spark, output_dir, count):
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        write_json_arrays(
            spark.range(count, 0, -1), output_dir, ["id"], ["id"], records_per_file=4
        )
    arrays = [
        json.loads(file.read_text()) for file in sorted(Path(output_dir).glob("part-*"))
    ]
    assert max(map(len, arrays)) <= 4
    assert [record["id"] for array in arrays for record in array] == list(
        range(1, count + 1)
    )


def test_json_files_from_multiple_tasks_are_globally_sorted(spark, output_dir):
    write_json_arrays(
        spark.range(22_000, 0, -1), output_dir, ["id"], ["id"], records_per_file=3_000
    )
    files = sorted(Path(output_dir).glob("part-*"))
    assert len({file.name.split("-")[1] for file in files}) > 1
    assert [
        record["id"] for file in files for record in json.loads(file.read_text())
    ] == list(range(1, 22_001))


def test_empty_dataframe_is_written_as_empty_json_array(spark, output_dir):
    write_json_arrays(
        create_local_df(spark, [], TRAINING.ddl),
        output_dir,
        list(TRAINING.columns),
        ["conversion_id"],
    )
    assert [
        json.loads(file.read_text()) for file in Path(output_dir).glob("part-*")
    ] == [[]]
    records_df = inspect_training_files(spark, output_dir)
    assert (
        records_df.columns == [*TRAINING.columns, "copies", "is_complete"]
        and records_df.isEmpty()
    )


def test_missing_training_file_raises(spark, tmp_path):
    with pytest.raises(AnalysisException):
        inspect_training_files(spark, str(tmp_path / "absent.json"))


def test_crlf_csv_table_preserves_embedded_line_breaks(spark, tmp_path):
    lines = [",".join(REPORT.columns), '"Radio\r\nSpot\n",2023-08-29,1.5,1,2', ""]
    (tmp_path / f"{REPORT.name}.csv").write_bytes("\r\n".join(lines).encode())
    assert_rows_equal(
        Inputs(spark, str(tmp_path)).read(REPORT),
        [("Radio\r\nSpot\n", "2023-08-29", 1.5, 1.0, 2.0)],
    )
