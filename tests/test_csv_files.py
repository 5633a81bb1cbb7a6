"""Test CSV reading and parsing. All data is synthetic, and some inputs are intentionally malformed."""

import gzip
from itertools import product
from random import Random
from threading import get_ident

import pytest

from joulebook.functions import csv_cells
from joulebook.model import EDUCATION_FEED, ENERGY_FEED
from joulebook.plans.file_loads import validate_files
from joulebook.session import settings
from joulebook.sources.csv_files import (
    explode_errors,
    parse_records,
    read_inbox,
    read_paths,
    select_feed_records,
    scan_csv,
)
from joulebook.sources.files import ManagedFolder, list_data_files
from joulebook.sources.tables import create_literal_table
from joulebook.sources.unpacking import unpack_files
from tests.awkward_data import csv_text
from tests.support import (
    assert_rows_equal,
    build_inbox_rows,
    get_physical_plan,
    table,
    collect_tuples,
)


def reference_split_csv_line(line: str) -> list[str]:
    cells, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else "quoted"
            cells[-1] += character.strip('"')
        elif character == '"' and state in ("start", "closed"):
            cells[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == ",":
            cells, state = [*cells, ""], "start"
        else:
            cells[-1] += character
            state = "plain"
    return cells


def evaluate_expression(spark, build_expr, texts) -> dict:
    return dict(
        collect_tuples(
            create_literal_table(spark, {"text": "string"}, zip(texts)).selectExpr(
                "text", build_expr("text")
            )
        )
    )


def test_split_cells_matches_reference_for_all_short_lines(spark):
    lines = [
        "".join(line) for length in range(8) for line in product('a," ', repeat=length)
    ]
    assert evaluate_expression(spark, csv_cells.split_cells, lines) == {
        line: reference_split_csv_line(line) for line in lines
    }


def test_long_quoted_cell_does_not_overflow_the_stack(spark):
    line = '"' + 'ab"",' * 200_000 + '",end'
    assert evaluate_expression(spark, csv_cells.split_cells, [line])[line] == [
        'ab",' * 200_000,
        "end",
    ]


def test_split_lines_handles_bom_blank_lines_and_line_endings(spark):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    expected = {
        None: [],
        "": [],
        bom: [],
        f"{bom}a\r\n \r\n\nb": ["a", "b"],
        f"{bom}{bom}a\n": [f"{bom}a"],
        "a\rb\r\r\n\t\nc\r": ["a\rb\r", "\t", "c\r"],
    }
    assert evaluate_expression(spark, csv_cells.split_lines, expected) == expected


def test_first_line_matches_split_lines_for_all_short_texts(spark):
    characters = "a \r\n\N{ZERO WIDTH NO-BREAK SPACE}"
    texts = [
        None,
        *(
            "".join(text)
            for length in range(6)
            for text in product(characters, repeat=length)
        ),
    ]
    expected = {
        text: next(iter(lines), None)
        for text, lines in evaluate_expression(
            spark, csv_cells.split_lines, texts
        ).items()
    }
    assert evaluate_expression(spark, csv_cells.first_line, texts) == expected


def test_read_integer_parses_valid_values_and_returns_null_otherwise(spark):
    valid_cases = {
        "2010": 2010,
        " +007 ": 7,
        "-2147483648": -(2**31),
        "0" * 30 + "1": 1,
    }
    expected = valid_cases | dict.fromkeys(
        ["2010.5", "2010.0", "1e3", "2147483648", "", " ", "-", "1 0", "\t1", "1\n"]
    )
    assert evaluate_expression(spark, csv_cells.read_integer, expected) == expected


def test_read_decimal_parses_valid_values_and_returns_null_otherwise(spark):
    valid_cases = {
        " 1.5E+02": 150.0,
        "-.5": -0.5,
        "5.": 5.0,
        "9.9e14": 9.9e14,
        "1e-999": 0.0,
    }
    expected = valid_cases | dict.fromkeys(
        ["7,5", "Infinity", "inf", "1d", "0x1p3", ".", "1e", "1e15", "-1e999", "1\r"]
    )
    assert evaluate_expression(spark, csv_cells.read_decimal, expected) == expected


def test_read_decimal_enforces_magnitude_limit_without_exponent(spark):
    valid_cases = {
        "9" * 14 + ".999": 1e14,
        "9" * 15: 1e15 - 1,
        "0" * 20 + "1.5": 1.5,
        "-7.": -7.0,
    }
    expected = valid_cases | dict.fromkeys(
        ["1" + "0" * 15, "9" * 15 + ".999", "1.2.3", "1-", "--1", "1.5\n"]
    )
    assert evaluate_expression(spark, csv_cells.read_decimal, expected) == expected


def test_quoted_line_is_tokenized_only_once(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'note,country,year,gas_production\n"a, ""b""","Korea, ""S""" x,"2001","NA"'
    )
    records_df = select_feed_records(
        parse_records(read_paths(spark, str(tmp_path), ENERGY_FEED)), ENERGY_FEED
    )
    assert get_physical_plan(records_df).count("regexp_extract_all(") == 1
    assert collect_tuples(records_df, "country", "year", "gas_production") == [
        ('Korea, "S" x', 2001, None)
    ]


def test_directory_listing_makes_fewer_jvm_calls_than_files(
    spark, tmp_path, monkeypatch
):
    files = [tmp_path / f"{i} a\n.csv" for i in range(500)]
    for file in files:
        file.touch()
    client = spark.sparkContext._gateway._gateway_client
    caller_thread_ids = []
    original_send_command = client.send_command

    def spy_send_command(*args, **kwargs):
        caller_thread_ids.append(get_ident())
        return original_send_command(*args, **kwargs)

    monkeypatch.setattr(client, "send_command", spy_send_command)
    assert sorted(list_data_files(spark, str(tmp_path))) == sorted(
        file.as_uri() for file in files
    )
    assert 0 < caller_thread_ids.count(get_ident()) < len(files)


def test_columns_are_resolved_from_each_file_header(spark):
    texts = [
        "country,year,coal_production\nPeru,2000,1.5",
        'x,year,"country",year\n?,2001,"Korea, Rep.",1999',
    ]
    records_df = scan_csv(
        table(spark, "csv_files", build_inbox_rows("energy", *texts)), ENERGY_FEED
    )
    assert_rows_equal(
        collect_tuples(
            records_df,
            "file_id",
            "record_no",
            "country",
            "year",
            "coal_production",
            "wind_production",
        ),
        [(1, 1, "Peru", 2000, 1.5, None), (2, 1, "Korea, Rep.", 2001, None, None)],
    )


def test_each_error_type_is_reported_with_its_location(spark):
    texts = [
        "year,pop\n2000,ignored",
        "country,year,gas_production\nA,2000,1,2\nB\nC,2000,lots",
        "country,year",
    ]
    parsed_df = parse_records(
        read_inbox(table(spark, "csv_files", build_inbox_rows("energy", *texts)))
    )
    assert_rows_equal(
        collect_tuples(
            explode_errors(parsed_df),
            "file_id",
            "record_no",
            "fault",
            "column_name",
            "cell",
        ),
        [
            (1, 0, "absent_column", "country", None),
            (2, 1, "long_record", None, "A,2000,1,2"),
            (2, 2, "missing_value", "year", None),
            (2, 3, "bad_number", "gas_production", "lots"),
        ],
    )
    validation_results = collect_tuples(
        validate_files(parsed_df), "file_id", "records", "sound"
    )
    assert_rows_equal(validation_results, [(1, 1, False), (2, 3, False), (3, 0, True)])


@pytest.mark.parametrize("lines_per_block", [1, 3])
def test_block_size_does_not_affect_parsed_records(spark, lines_per_block):
    texts = [None, *(csv_text(Random(seed), EDUCATION_FEED, 0.4) for seed in range(20))]
    inbox_df = table(spark, "csv_files", build_inbox_rows("education", *texts))
    parsed_df = parse_records(read_inbox(inbox_df, [EDUCATION_FEED], lines_per_block))
    assert_rows_equal(
        select_feed_records(parsed_df, EDUCATION_FEED),
        collect_tuples(scan_csv(inbox_df, EDUCATION_FEED)),
    )


def test_read_paths_matches_read_inbox_for_split_and_compressed_files(spark, tmp_path):
    texts = [
        *(csv_text(Random(seed), EDUCATION_FEED, 0.4) for seed in range(12)),
        "",
        " \n\n",
        "\r",
    ]
    trailing_cr_texts = [
        "year\r",
        "year\r\n1\r\n1\r",
        "year\n1\n \r",
        "year\r\n" + "1\r\n" * 300 + "1\r",
    ]
    texts += [
        bom + text
        for text in trailing_cr_texts
        for bom in ("", "\N{ZERO WIDTH NO-BREAK SPACE}")
    ]
    for file_id, text in enumerate(texts, 1):
        content = text.encode()
        file_name, content = (
            (f"{file_id} a.csv.gz", gzip.compress(content))
            if file_id < 3
            else (f"{file_id} a.csv", content)
        )
        (tmp_path / file_name).write_bytes(content)
    inbox_records_df = parse_records(
        read_inbox(
            table(spark, "csv_files", build_inbox_rows("education", *texts)),
            [EDUCATION_FEED],
        )
    )
    compared_columns = ["record_no", *EDUCATION_FEED.columns, "to_json(faults)"]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        storage_records_df = parse_records(
            read_paths(spark, str(tmp_path), EDUCATION_FEED)
        )
        file_id = r"bigint(regexp_extract(file_name, r'/(\d+)[^/]*$'))"
        assert_rows_equal(
            storage_records_df.selectExpr(file_id, *compared_columns),
            collect_tuples(inbox_records_df.selectExpr("file_id", *compared_columns)),
        )


def test_unpacked_files_are_byte_identical(spark, tmp_path):
    text = "\N{ZERO WIDTH NO-BREAK SPACE}country,year\r\nS\N{LATIN SMALL LETTER A WITH TILDE}o Dune,2000\r"
    chunks = [
        {"piece_id": n, "bulk_id": 1, "feed": "education", "piece": chunk}
        for n, chunk in enumerate(text)
    ]
    inbox_df = table(
        spark,
        "csv_files",
        [
            *build_inbox_rows("energy", text, None),
            *build_inbox_rows("other", text, first_id=3),
        ],
    )
    paths = unpack_files(
        inbox_df,
        table(spark, "bulk_csv", chunks[::-1]).repartition(3),
        tmp_path.as_uri(),
    )
    assert paths == {
        feed: f"{tmp_path.as_uri()}/{feed}" for feed in ("energy", "education")
    }
    assert {
        str(file.relative_to(tmp_path)): file.read_bytes().decode()
        for file in tmp_path.glob("*/*")
    } == {
        "energy/file_1.csv": text,
        "energy/file_2.csv": "",
        "education/bulk_1.csv": text,
    }


def test_large_file_is_written_in_parts_by_multiple_tasks(
    spark, tmp_path, as_if_large, monkeypatch
):
    part_sizes = []
    original_remove = ManagedFolder.remove

    def record_sizes_and_remove(folder):
        part_sizes.extend(part.stat().st_size for part in tmp_path.glob("_parts-*/*"))
        original_remove(folder)

    monkeypatch.setattr(ManagedFolder, "remove", record_sizes_and_remove)
    chunks = [
        {"piece_id": n, "bulk_id": int(n % 10 > 0), "feed": "energy", "piece": f"{n},"}
        for n in range(2000)
    ]
    bulk_df = table(
        spark, "bulk_csv", Random(3).sample(chunks, len(chunks))
    ).repartition(3)
    unpack_files(table(spark, "csv_files"), bulk_df, tmp_path.as_uri())
    expected_texts = {
        f"bulk_{n}.csv": "".join(row["piece"] for row in chunks if row["bulk_id"] == n)
        for n in (0, 1)
    }
    assert {
        file.name: file.read_text() for file in tmp_path.glob("*/*")
    } == expected_texts
    assert (
        sum(part_sizes) == sum(map(len, expected_texts.values()))
        and max(part_sizes) < sum(part_sizes) / 4
    )
