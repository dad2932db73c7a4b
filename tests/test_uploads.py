"""Tests for loading CSV files from disk into the input tables, using synthetic statements."""

from pathlib import Path

import pytest

from hearthbook.plans.statements.queries import statement_csv_ingest
from hearthbook.sources.inputs import InputReader
from hearthbook.sources.uploads import add_uploads, read_uploads
from tests.compare import collect_rows


def write_upload_file(
    upload_dir: Path, source_name: str, layout: str, content: bytes
) -> str:
    partition_dir = upload_dir / f"source_name={source_name}" / f"layout={layout}"
    partition_dir.mkdir(parents=True)
    (partition_dir / "明細 1+5%.csv").write_bytes(content)
    return str(upload_dir)


@pytest.mark.parametrize("encoding", ["utf-8", "cp932"])
def test_uploads_are_ingested_as_typed_lines_exactly_once(spark, tmp_path, encoding):
    inputs = InputReader(spark, str(tmp_path / "data"))
    text = "店,日付,金額\r\n表ソフト①,2026/1/5,300\r\n\r\nｶﾌｪ,2026/1/6,40"
    for source_name in ("007", "008"):
        upload_dir = write_upload_file(
            tmp_path / "csv", source_name, "card_c", text.encode(encoding)
        )
        add_uploads(inputs, read_uploads(spark, upload_dir, encoding))
    lines = statement_csv_ingest(spark, inputs.folder.path)
    expected = [
        (name, *line)
        for name in ("007", "008")
        for line in [(2, "表ソフト①"), (4, "ｶﾌｪ")]
    ]
    assert collect_rows(lines, "source_name", "line_no", "merchant_raw") == expected
    assert inputs.verified("statement_lines").count() == 8
    assert (
        collect_rows(inputs.verified("statement_files"), "file_name")
        == [("明細 1+5%.csv",)] * 2
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    texts = [f"line {line_no}" * (line_no % 7) for line_no in range(1, 3000)]
    upload_dir = write_upload_file(
        tmp_path, "bank_1", "bank_a", "\n".join(texts).encode()
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    lines = read_uploads(session, upload_dir).lines
    assert collect_rows(lines, "line_no", "line_text") == list(
        enumerate(texts, start=1)
    )
