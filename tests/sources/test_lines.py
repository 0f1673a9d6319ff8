import gzip

from cabledger.feeds import GREEN, YELLOW
from cabledger.session import temporary_settings
from cabledger.sources.landing import LandingFolder, get_monthly_file_path
from cabledger.sources.lines import read_landed_lines
from tests.support.compare import to_multiset, get_physical_plan
from tests.support.rows import LINE_COLUMNS, make_df, month, make_line_rows

DECEMBER = month("2020-12")
JANUARY = month("2021-01")
# Synthetic input with blank lines, duplicates and a repeated header.
LINES = ["header", "", " ", "header", *(f"line {n % 150},é" for n in range(200)), ""]


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    raw_bytes = "".join(f"{line}\n" for line in LINES).encode()
    files = {
        get_monthly_file_path(YELLOW, JANUARY): gzip.compress(raw_bytes),
        get_monthly_file_path(GREEN, JANUARY).removesuffix(".gz"): raw_bytes,
    }
    for path, content in (
        files | {get_monthly_file_path(GREEN, DECEMBER): gzip.compress(raw_bytes)}
    ).items():
        (tmp_path / path).parent.mkdir(parents=True)
        (tmp_path / path).write_bytes(content)

    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        lines_df = read_landed_lines(LandingFolder(spark, str(tmp_path)), [JANUARY])

    assert "hashpartitioning" not in get_physical_plan(lines_df)
    assert to_multiset(lines_df) == {
        (path, *line): 1 for path in files for line in enumerate(LINES, start=1)
    }


def test_part_files_are_read_as_one_file_with_single_header(spark, folder):
    input_df = make_df(
        spark,
        LINE_COLUMNS,
        make_line_rows({get_monthly_file_path(YELLOW, JANUARY): LINES}),
    )
    landing = LandingFolder(spark, folder)
    landing.receive(input_df, lines_per_part=50)

    lines_df = read_landed_lines(landing)

    assert sorted(lines_df.select("line_no", "line").collect()) == list(
        enumerate(LINES, start=1)
    )


def test_empty_landing_folder_returns_no_lines(spark, folder):
    assert read_landed_lines(LandingFolder(spark, folder)).collect() == []
