"""Tests that CSV files round-trip exactly, whether read whole or in splits."""

import gzip
from pathlib import Path
from random import Random

import pytest

from tests.build import (
    MONDAY,
    TUESDAY,
    create_df,
    write_landing_file,
    listed,
    ordered,
    payment,
    write_csv,
)
from tillbook.sources.csv_files import (
    SALES_HEADERS,
    Header,
    csv_reader,
    create_csv_writer,
    read_headers,
    read_sales_csv,
)
from tillbook.sources.daily_files import (
    ROWS_PER_DAY,
    list_daily_files,
    read_payments_csv,
)
from tillbook.sources.large_csv import FILE_LIMIT_SETTING, split_csv_files
from tillbook.sources.schemas import PAYMENT_COLUMNS
from tillbook.storage import get_java_class


def generate_csv_edge_cases(seed: int, count: int) -> list[str]:
    """Generate random strings of CSV special characters, mixed with plain values."""
    rng = Random(seed)
    parts = [
        '"',
        '""',
        ",",
        "\n",
        "\n\n",
        "\r\n",
        '","',
        " ",
        "\\",
        "#",
        "é😊",
        "a plain line\n",
    ]
    fuzzed_values = (
        "".join(rng.choices(parts, k=rng.randrange(1, 12))) for _ in range(count)
    )
    return [rng.choice([value, "plain"]) for value in fuzzed_values]


@pytest.fixture
def tiny_blocks(configure):
    configure(FILE_LIMIT_SETTING, "1000")
    configure("spark.sql.files.maxPartitionBytes", "300")


def read_landing(spark, landing_dir, run_dates=None):
    return read_payments_csv(
        spark, list_daily_files(spark, str(landing_dir), run_dates)
    )[0]


def get_bytes_read(spark) -> int:
    statistics = get_java_class(
        spark, "org.apache.hadoop.fs.FileSystem"
    ).getAllStatistics()
    return sum(fs_stats.getBytesRead() for fs_stats in statistics)


def test_read_headers_avoids_full_file_scan(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "64m")
    configure("spark.sql.files.minPartitionNum", "1")
    rows = [payment()] * 50_000
    paths = [
        write_csv(tmp_path / f"part {n}.csv", PAYMENT_COLUMNS, rows) for n in range(4)
    ]
    bytes_before = get_bytes_read(spark)
    assert read_headers(spark, paths) == {
        f"file:{path}": Header(PAYMENT_COLUMNS) for path in paths
    }
    assert 0 < get_bytes_read(spark) - bytes_before < Path(paths[0]).stat().st_size / 2
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "64m"


def test_dataframes_created_after_read_headers_use_caller_session(spark, tmp_path):
    rdd = spark.sparkContext.emptyRDD()
    session = rdd.toDF("n int").sparkSession
    read_headers(spark, [write_csv(tmp_path / "payments.csv", PAYMENT_COLUMNS, [])])
    assert rdd.toDF("n int").sparkSession is session


@pytest.mark.parametrize("most_tasks", ["1", "100"])
def test_read_headers_handles_edge_case_files_even_in_shared_partition(
    spark, configure, tmp_path, most_tasks
):
    configure("spark.sql.files.maxPartitionNum", most_tasks)
    # Synthetic files: name -> (content, expected header).
    files = {
        "100% plain.csv": (b"a,b\n1,2\n1,2\n,\n", Header(("a", "b"))),
        "marked.csv": (b"\xef\xbb\xbfa,a\r\n1,2\r\n", Header(("a", "a_"), crlf=True)),
        "after lf.csv": (b"\n\nc\n1\n", Header(("c",))),
        "after crlf.csv": (
            b"\r\n\r\nd\r\n1\r\n",
            Header(("d",), crlf=True, after_blanks=True),
        ),
        "only cr.csv": (b"e\r1\r", Header(("e",))),
        "unended.csv": (b"f", Header(("f",))),
        "packed.csv.gz": (gzip.compress(b"g\n1\n"), Header(("g",))),
        "blank.csv": (b"\r\n" * 50, None),
        "empty.csv": (b"", None),
    }
    for name, (content, _) in files.items():
        (tmp_path / name).write_bytes(content)
    expected = {
        f"file:{tmp_path / name}": header
        for name, (_, header) in files.items()
        if header
    }
    assert read_headers(spark, [str(tmp_path)]) == expected


def test_arbitrary_text_round_trips(spark, tmp_path):
    rows = list(enumerate([*generate_csv_edge_cases(1, 300), "a\rb", "a\r\nb", None]))
    create_csv_writer(create_df(spark, "n int, text string", rows)).csv(
        str(tmp_path / "files")
    )
    assert (
        ordered(csv_reader(spark).csv(str(tmp_path / "files"), "n int, text string"))
        == rows
    )


@pytest.mark.usefixtures("tiny_blocks")
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_daily_files_preserve_rows_and_order(spark, tmp_path, line_end):
    long_text = "no quote for several blocks\n" * 40
    texts_by_day = {
        MONDAY: [
            *generate_csv_edge_cases(2, 60),
            long_text,
            *generate_csv_edge_cases(3, 60),
        ],
        TUESDAY: ["a", "b\nc"],
    }
    write_landing_file(
        tmp_path,
        MONDAY,
        map(payment, texts_by_day[MONDAY]),
        line_end=line_end,
        encoding="utf-8-sig",
    )
    write_landing_file(
        tmp_path,
        TUESDAY,
        [payment(text)[::-1] for text in texts_by_day[TUESDAY]],
        PAYMENT_COLUMNS[::-1],
    )
    rows = listed(
        read_landing(spark, tmp_path).orderBy("row_id"), "run_date", "id_contrato"
    )
    assert rows == [
        (day, text) for day, texts in texts_by_day.items() for text in texts
    ]


@pytest.mark.usefixtures("tiny_blocks")
def test_unescaped_quotes_do_not_break_split_boundaries(spark, tmp_path):
    path = tmp_path / "stray.csv"
    lines = (f'{n},a 5" disk\n{n},"two\nlines"\n{n},""\n' for n in range(80))
    path.write_text("n,text\n" + "".join(lines))
    splits_dir = split_csv_files(spark, [str(path)])
    assert len(list(Path(splits_dir).glob("part-*"))) > 5
    assert ordered(csv_reader(spark).csv(splits_dir)) == ordered(
        csv_reader(spark).csv(str(path))
    )


@pytest.mark.usefixtures("tiny_blocks")
def test_large_sales_export_is_split_for_parallel_reads(spark, tmp_path):
    texts = generate_csv_edge_cases(4, 80)
    path = write_csv(
        tmp_path / "sales.csv", SALES_HEADERS, [[text] + [""] * 18 for text in texts]
    )
    sales_df = read_sales_csv(spark, path)
    assert len(sales_df.inputFiles()) > 3
    assert ordered(sales_df, "id_venda") == [(text,) for text in sorted(texts)]


def test_row_ids_are_contiguous_across_same_day_files(spark, tmp_path):
    write_landing_file(tmp_path, MONDAY, [payment("other day")])
    write_landing_file(
        tmp_path, TUESDAY, [payment("first"), payment("second")], name="part 9.csv"
    )
    write_landing_file(
        tmp_path,
        TUESDAY,
        [payment("third")[::-1]],
        PAYMENT_COLUMNS[::-1],
        "part 10.csv",
    )
    hidden_file = Path(
        write_landing_file(
            tmp_path, TUESDAY, [payment("fourth")], name="_uploading.csv"
        )
    )
    hidden_file.with_name("part 11.csv.gz").write_bytes(
        gzip.compress(hidden_file.read_bytes())
    )

    tuesday_rows = ordered(
        read_landing(spark, tmp_path, [TUESDAY]), "row_id", "id_contrato"
    )
    positions = [(row_id % ROWS_PER_DAY, text) for row_id, text in tuesday_rows]
    assert positions == list(enumerate(["first", "second", "third", "fourth"], 1))
    assert (
        ordered(read_landing(spark, tmp_path), "row_id", "id_contrato")[1:]
        == tuesday_rows
    )


def test_preserves_quoted_line_breaks_in_crlf_files(spark, tmp_path):
    partition_dir = tmp_path / f"run_date={MONDAY}"
    partition_dir.mkdir()
    header = "id_contrato,cpf_cliente,valor_pago"
    lines = ["", header, '"a\r\nb",,"c\r\n"', "", "d,,", "e,f", "g,, 1 "]
    (partition_dir / "payments.csv").write_bytes("\r\n".join([*lines, ""]).encode())
    payments_df = read_landing(spark, tmp_path).orderBy("row_id")
    assert listed(payments_df, "id_contrato", "cpf_cliente", "valor_pago") == [
        ("a\r\nb", None, "c\r\n"),
        ("d", None, None),
        ("e", "f", None),
        ("g", None, " 1 "),
    ]
    sale = ["a\r\nb"] + [""] * 18
    path = write_csv(tmp_path / "sales.csv", SALES_HEADERS, [sale], line_end="\r\n")
    assert listed(read_sales_csv(spark, path), "id_venda") == [("a\r\nb",)]
