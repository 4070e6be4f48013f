"""Delivery folders: numbered lines whatever the blocks in which files are read."""

import os

import pytest
from revmine.sources.files import load_files

# made-up file contents, some malformed on purpose
FILES = {
    "day 1/a+b%20.json": "{}\nsecond\r\n\n  padded \nsame\nsame\n",
    "day 1/é.json": "no line feed at the end",
    "day 2/a.json": "".join(f"line {i}\n" for i in range(5000)),
    "day 2/empty.json": "",
}


@pytest.fixture()
def folder(workdir):
    for name, content in FILES.items():
        path = os.path.join(workdir, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as f:
            f.write(content)
    return workdir


def expected(content):
    lines = content.split("\n")
    return lines[:-1] if lines[-1] == "" else lines


def test_load_keeps_delivered_lines(spark, folder, workdir):
    output = os.path.join(workdir, "tables")
    load_files(spark, output, review_lines=os.path.join(folder, "day 1"), delivery_lines=os.path.join(folder, "day 2"))
    late = spark.read.parquet(f"{output}/review_lines.parquet")
    assert late.columns == ["line_id", "file_name", "line"] and late.count() == 7
    assert spark.read.parquet(f"{output}/delivery_lines.parquet").count() == 5000
