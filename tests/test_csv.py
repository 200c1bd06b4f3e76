"""Test CSV handling on disk and in the inbox, using synthetic malformed and edge-case input."""

import csv
import io
import random

import pytest

from martwright.operators.cleaning import missing_to_null, drop_metadata_columns
from martwright.plans.staging import load_staging
from martwright.quality.files import profile_files, profile_csv_folder
from martwright.runtime.literals import create_local_dataframe
from martwright.schema import REVIEWS, SELLERS
from martwright.sources.csv_files import read_csv, write_csv
from martwright.sources.csv_records import read_lines
from martwright.sources.export import CSV_NAME_TEMPLATE, Export
from martwright.sources.inbox import (
    extract_entity_records,
    parse_files,
    read_inbox_folder,
)
from tests.comparison import assert_same_rows, get_executed_plan

SPECIAL_TOKENS = [
    '"',
    '""',
    ",",
    "\n",
    "\r",
    "\r\n",
    "\\",
    " ",
    "\t",
    "a",
    "#",
    "\x00",
    "\N{PACKAGE}",
    "\x85",
    "'",
]


@pytest.fixture
def small_splits(settings):
    with settings({"spark.sql.files.maxPartitionBytes": "1000"}):
        yield


def make_fuzz_rows(count: int) -> list[list[str]]:
    rng = random.Random(3)
    return [
        ["".join(rng.choices(SPECIAL_TOKENS, k=rng.randrange(6))) for _ in range(3)]
        for _ in range(count)
    ]


def collect_in_file_order(df) -> list[tuple]:
    return [
        tuple(row) for row in drop_metadata_columns(df.orderBy("line_no")).collect()
    ]


def parse_csv_texts(spark, *texts: str):
    files = [
        (file_id, "order_reviews_1.csv", text) for file_id, text in enumerate(texts)
    ]
    return parse_files(
        create_local_dataframe(
            spark, files, "file_id bigint, file_name string, file_text string"
        )
    )


def test_round_trip_preserves_characters_and_row_order_across_files(
    spark, tmp_path, many_partitions
):
    rows = [tuple(value or None for value in row) for row in make_fuzz_rows(2000)]
    raw_df = create_local_dataframe(
        spark,
        [(*row, n) for n, row in enumerate(rows)],
        "a string, b string, c string, line_no long",
    )
    write_csv(raw_df.repartition(3), str(tmp_path / "out"))
    assert len(list((tmp_path / "out").glob("*.csv"))) > 1
    assert collect_in_file_order(read_csv(spark, str(tmp_path / "out"))) == rows


def test_split_read_preserves_row_order_without_shuffle(spark, tmp_path, small_splits):
    (tmp_path / "big.csv").write_text("n\n" + "".join(f"{n}\n" for n in range(3000)))
    df = read_csv(spark, str(tmp_path / "big.csv"))
    assert df.rdd.getNumPartitions() > 5 and "FileScan csv" in get_executed_plan(df)
    assert collect_in_file_order(df) == [(str(n),) for n in range(3000)]


@pytest.mark.parametrize("line_breaks", [True, False])
def test_split_read_handles_arbitrary_quoted_values(
    spark, tmp_path, small_splits, line_breaks
):
    records = [
        *make_fuzz_rows(700),
        ["a value longer than a split\n" * 200, "", "x"],
        *make_fuzz_rows(300),
    ]
    if not line_breaks:
        records = [
            [value.replace("\r", "").replace("\n", "") for value in record]
            for record in records
        ]
    with open(tmp_path / "in.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows([["a", "b", "c"], *records])
    assert read_lines(spark, str(tmp_path)).select("block").distinct().count() > 10
    assert collect_in_file_order(read_csv(spark, str(tmp_path))) == [
        tuple(value or None for value in row) for row in records
    ]
    assert_same_rows(
        profile_csv_folder(spark, str(tmp_path)),
        [("in.csv", "ok", len(records), 3, "a|b|c")],
    )


@pytest.mark.parametrize(("written", "value"), [("x", "x"), ('"x\r\ny"', "x\r\ny")])
def test_reads_mixed_line_endings_within_and_across_files(
    spark, tmp_path, written, value
):
    (tmp_path / "1.csv").write_text(f"a,b\n1,SP\r\n2,\r\n3,{written}\r4,\n", newline="")
    (tmp_path / "2.csv").write_text("a,b\r\n5,SP\n6,", newline="")
    expected = [
        ("1", "SP"),
        ("2", None),
        ("3", value),
        ("4", None),
        ("5", "SP"),
        ("6", None),
    ]
    assert collect_in_file_order(read_csv(spark, str(tmp_path))) == expected


def test_whitespace_lines_and_repeated_headers_are_read_as_records(spark, tmp_path):
    (tmp_path / "in.csv").write_text("\n\na,b\n \na,b\n")
    assert collect_in_file_order(read_csv(spark, str(tmp_path))) == [
        (" ", None),
        ("a", "b"),
    ]


@pytest.mark.parametrize("end", ["\n", "\r\n", "\r"])
def test_handles_line_endings_bom_and_short_records(spark, tmp_path, end):
    lines = ["\N{BYTE ORDER MARK} A ,B", '"x\r\ny\nz",1', "", "short", ""]
    (tmp_path / "in.csv").write_text(end.join(lines), encoding="utf-8", newline="")
    df = read_csv(spark, str(tmp_path / "in.csv"))
    assert df.columns == ["a", "b", "line_no"]
    assert collect_in_file_order(df) == [("x\r\ny\nz", "1"), ("short", None)]


@pytest.mark.parametrize(
    "damage",
    [
        's,1,"open,SP',
        's,1,12" nail,SP\ns,2,15" nail,SP',
        's,1,"x"y,SP',
        "a,b,c,d,,x",
        "a,b,c,d,",
        None,
    ],
)
def test_malformed_or_empty_file_fails_load_and_preserves_existing_table(
    spark, tmp_path, store, damage
):
    lines = [
        ",".join(SELLERS.fields),
        "s0,1,x,SP",
        damage,
        *(f"s{n},1,x,SP" for n in range(100)),
    ]
    (tmp_path / "raw_sellers.csv").write_text("\n".join(lines) if damage else "")
    store.save(SELLERS.staging_table, spark.range(7))
    assert (
        load_staging(Export(spark, str(tmp_path), CSV_NAME_TEMPLATE), store, [SELLERS])
        .first()
        .status
        == "failed"
    )
    assert store.table(SELLERS.staging_table).read().count() == 7


@pytest.mark.parametrize("value", ["1", '"1\n"'])
def test_rejects_mismatched_headers_across_files(spark, tmp_path, value):
    (tmp_path / "1.csv").write_text(f"a,b\n{value},2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|Different headers"):
        read_csv(spark, str(tmp_path)).collect()


def test_split_read_profile_matches_whole_file_profile(spark, tmp_path):
    rng = random.Random(5)
    tokens = ['"', '""', ",", ",", "\n", "\r", "\r\n", "a", " ", '"b\nc"']
    texts = [
        "",
        *(
            rng.choice(["", "x,y,z\n"]) + "".join(rng.choices(tokens, k=n % 9))
            for n in range(250)
        ),
    ]
    for file_id, text in enumerate(texts):
        (tmp_path / f"{file_id} +%[ç].csv").write_text(
            text, encoding="utf-8", newline=""
        )
    (tmp_path / "other.CSV").write_text("a\n")
    (tmp_path / "folder.csv").mkdir()
    profile_exprs = (
        "status",
        "row_count",
        "column_count",
        r"regexp_replace(column_names, '\r\n?', '\n')",
    )
    expected_df = profile_files(parse_csv_texts(spark, *texts)).selectExpr(
        "file_id || ' +%[ç].csv'", *profile_exprs
    )
    assert_same_rows(profile_csv_folder(spark, str(tmp_path)), expected_df)


def test_with_parts_profiles_part_file_directory_as_one_file(spark, tmp_path):
    # The malformed part files are synthetic test data.
    texts = {
        "single.csv": "a\n1\n",
        "in +parts.csv/0": "a,b\n",
        "in +parts.csv/1": 'a,b\n"x\ny",1\na,b\n',
        "in +parts.csv/2.csv": "a,b\nshort\n",
        "in +parts.csv/_hidden": '"',
        "quote.csv/0": "a\n1\n",
        "quote.csv/1": 'a\n"\n',
        "wide.csv/0": "a\n1\n",
        "wide.csv/1": "a\n1,2\n",
        "headers.csv/0": "a\n1\n",
        "headers.csv/1": "b\n1\n",
        "unfinished.csv/_started": "",
        "other.csv.tmp/0": "a\n1\n",
    }
    for name, text in texts.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    single_file_profile = ("single.csv", "ok", 1, 1, "a")
    multipart_profile = ("in +parts.csv", "ok", 3, 2, "a|b")
    malformed_profiles = [
        (f"{name}.csv", "broken", None, None, None)
        for name in ("quote", "wide", "headers")
    ]
    assert_same_rows(
        profile_csv_folder(spark, str(tmp_path), with_parts=True),
        [single_file_profile, multipart_profile, *malformed_profiles],
    )
    assert_same_rows(profile_csv_folder(spark, str(tmp_path)), [single_file_profile])


def test_inbox_parses_csv_writer_output(spark):
    records = [*make_fuzz_rows(300), ['"' * 200_000, "x" * 200_000, ""]]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([["a", "b", "c"], *records])
    assert parse_csv_texts(spark, buffer.getvalue()).first()["records"] == records


def test_inbox_reports_defect_for_malformed_files(spark):
    expected_defects = {
        "": "no_header",
        "\N{BYTE ORDER MARK}\r\n\n": "no_header",
        'a\n"open': "bad_quoting",
        'a\nx"y"': "bad_quoting",
        'a\n"x" ': "bad_quoting",
        "a\n1,": "record_too_long",
        'a\n""\n \n': None,
    }
    assert (
        dict(
            parse_csv_texts(spark, *expected_defects)
            .select("file_text", "defect")
            .collect()
        )
        == expected_defects
    )


def test_inbox_matches_columns_by_name(spark):
    files_df = parse_csv_texts(
        spark, 'Review_Score ,extra,review_id,review_id\n5,x,"NA",second\n4\n'
    )
    expected = [
        (0, 1, None, None, "5", None, None, None),
        (0, 2, None, None, "4", None, None, None),
    ]
    assert_same_rows(
        missing_to_null(extract_entity_records(files_df, REVIEWS)), expected
    )


def test_reads_folder_as_inbox(spark, tmp_path):
    (tmp_path / "one.csv").write_text("ç,b\n1,2\n", encoding="utf-8")
    (tmp_path / "notes.txt").write_text("not a table")
    files_df = parse_files(read_inbox_folder(spark, str(tmp_path)))
    assert_same_rows(files_df.select("file_name", "header"), [("one.csv", ["ç", "b"])])


def test_single_block_is_repartitioned_even_within_multiline_values(
    spark, tmp_path, many_partitions
):
    (tmp_path / "notes.csv").write_text(
        "id,note\n" + "".join(f'{n},"a\nb\nc"\n' for n in range(12_000))
    )
    df = read_csv(spark, str(tmp_path / "notes.csv"))
    assert max(spark.read.parquet(file).count() for file in df.inputFiles()) < 30_000
    ordered_rows = df.orderBy("line_no").select("id", "note").collect()
    assert ordered_rows == [(str(n), "a\nb\nc") for n in range(12_000)]
