from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from reelcart.functions.parsing import BYTE_ORDER_MARK as BOM
from reelcart.ratings.ingest import ingest_occupations
from reelcart.sources.csv import parse_csv_files, parse_csv_lines, read_csv
from reelcart.sources.text import profile_files, read_lines
from tests.support import rows_of, settings, sorted_rows, text_lines


def test_read_lines_accepts_file_directory_or_path_list(spark, tmp_path):
    (tmp_path / "deep").mkdir()
    root_file = tmp_path / "a b+c.txt"
    nested_file = tmp_path / "deep" / "b.txt"
    root_file.write_bytes(f"{BOM}one\r\n \t\r\nthr{BOM}ee".encode())
    nested_file.write_bytes(b"one\n\n")
    assert read_lines(spark, str(nested_file)).count() == 2
    for paths in (str(tmp_path), [str(nested_file), str(root_file)]):
        profile_df = profile_files(read_lines(spark, paths)).drop("folder")
        assert sorted_rows(profile_df) == [
            ("a b+c.txt", 3, 1, 10, 5),
            ("b.txt", 2, 1, 3, 3),
        ]


def test_line_id_preserves_order_across_files_and_partitions(spark, tmp_path):
    lines = [f"{n % 3},name {n}" for n in range(3000)]
    (tmp_path / "1.txt").write_text("\n".join(lines[:500]))
    (tmp_path / "2.txt").write_text("\n".join(lines[500:]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        lines_df = read_lines(spark, str(tmp_path))
        assert [row.line for row in lines_df.orderBy("line_id").collect()] == lines
        expected_latest = [(0, "name 2997"), (1, "name 2998"), (2, "name 2999")]
        assert sorted_rows(ingest_occupations(lines_df)) == expected_latest


def test_read_csv_infers_schema_from_all_files(spark, tmp_path):
    header = "line_id;unit.price;sold at;note;blank\n"
    (tmp_path / "1.csv").write_text(
        f"{BOM}{header}+7;1;2024-01-02 03:04:05;12;\n", "utf-8"
    )
    (tmp_path / "2.csv").write_text(f'{header}8;2.5;;"a;""b"""\n')
    df = read_csv(spark, str(tmp_path))
    assert df.columns == header.strip().split(";")
    column_types = [dtype for _, dtype in df.dtypes]
    assert column_types == ["bigint", "double", "timestamp_ntz", "string", "string"]
    first_row = (7, 1.0, datetime(2024, 1, 2, 3, 4, 5), "12", None)
    assert sorted_rows(df) == [first_row, (8, 2.5, None, 'a;"b"', None)]


def test_read_csv_with_explicit_schema_casts_invalid_values_to_null(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2.50\n1.0,free\n")
    df = read_csv(spark, str(tmp_path), sep=",", schema="id int, price decimal(4,2)")
    assert rows_of(df) == [(1, Decimal("2.50")), (None, None)]


def test_parse_csv_lines_and_files_return_same_records(spark, tmp_path):
    lines = ['a;"b;c"', '1;" x "', "", '"";y;surplus', "3", 'a;"b;c"', "#4;\\"]
    (tmp_path / "1.csv").write_text("\r\n".join(lines))
    expected = [["1", " x "], [None, "y"], ["3", None], ["a", "b;c"], ["#4", "\\"]]
    from_lines = parse_csv_lines(text_lines(spark, lines), ["in"])["in"]
    for parsed in (from_lines, parse_csv_files(spark, str(tmp_path))):
        assert parsed.header == ["a", "b;c"]
        assert [
            row.cells for row in parsed.records.orderBy("line_id").collect()
        ] == expected
