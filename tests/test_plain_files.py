"""Files of given names: exact contents, replacement, and no traces of failed writes. Texts are made up."""

from __future__ import annotations

import os

import pytest

from confsift.sources.plain_files import read_files, write_files

SCHEMA = "file_name string, body string"
FILES = {"sample_data_a.x.jsonl": "{}\r\n\n{}", "ä b+%20&.md": " é\x85 \n", "_hidden.md": "", ".dot": "x", "run/1/c.md": "sub", "big": "word " * 300_000}


def test_files_keep_names_and_contents(spark, tmp_path):
    folder = str(tmp_path / "out")
    assert read_files(spark, folder).count() == 0
    write_files(spark.createDataFrame(list(FILES.items()), SCHEMA).repartition(4), folder)
    assert {r.file_name: r.body for r in read_files(spark, folder).collect()} == FILES
    for name, body in FILES.items():
        assert (tmp_path / "out" / name).read_bytes() == body.encode()
    write_files(spark.createDataFrame([("big", None), ("new", "n")], SCHEMA), f"file://{folder}")
    assert {r.file_name: r.body for r in read_files(spark, folder).collect()} == FILES | {"big": "", "new": "n"}


@pytest.mark.parametrize("name", ["../out", "/etc/x", "a//b", "", None])
def test_failed_write_leaves_nothing(spark, tmp_path, name):
    folder = tmp_path / "out"
    write_files(spark.createDataFrame([("kept", "1")], SCHEMA), str(folder))
    with pytest.raises(Exception, match="not a name"):
        write_files(spark.createDataFrame([("kept", "2"), ("other", "2"), (name, "2")], SCHEMA).repartition(3), str(folder))
    assert os.listdir(folder) == ["kept"] and (folder / "kept").read_text() == "1"
