"""Tests for listing directories and reading files on the executors."""

from __future__ import annotations

import random
import tracemalloc
import zipfile

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.helpers import values
from tests.odd_tables import make_zip
from tests.test_files import write_file
from tillbook import storage
from tillbook.sources import access, landing
from tillbook.sources.archives import inflate, unzip
from tillbook.sources.listing import list_files, read_text


def test_list_files_does_not_collect_to_driver(spark, tmp_path, monkeypatch):
    files = {"top.txt": b"1", "_a/.hidden": b"22", "b/c/d/e/[empty] %20": b""}
    files |= {f"site {n}/masters/x/allminmax.csv": b"policy" for n in range(20)}
    for path, content in files.items():
        write_file(tmp_path, path, content)
    with monkeypatch.context() as patch:
        patch.delattr(storage, "walk")
        for collect_method in ("collect", "toLocalIterator", "toArrow", "toPandas"):
            patch.setattr(DataFrame, collect_method, None)
        all_files_df = list_files(spark, str(tmp_path))
        policies_df = list_files(spark, str(tmp_path), landing.POLICIES, landing.DUMPS)
    assert dict(values(all_files_df, "file_path", "n_bytes")) == {
        p: len(files[p]) for p in files
    }
    assert policies_df.count() == 20


@pytest.mark.parametrize("split_bytes", [1, 64, 1 << 20])
def test_read_text_is_independent_of_split_size(spark, tmp_path, split_bytes):
    lines = [
        "" if n % 7 == 3 else f"\ufeffé{n}" * (n % 5 * 6 + 1) for n in range(20)
    ] + ["last"]
    write_file(tmp_path, "a.csv", "\r\n".join(lines).encode("utf-8-sig"))
    write_file(tmp_path, "empty.csv", b"")
    write_file(tmp_path, "other.csv", b"not asked for")
    selected_df = list_files(spark, str(tmp_path)).where("file_path <> 'other.csv'")
    expected = [("a.csv", *numbered_line) for numbered_line in enumerate(lines, 1)]
    assert values(read_text(selected_df, split_bytes).lines) == expected


def test_unzip_selects_top_ranked_readable_archive_and_opens_each_once(
    spark, tmp_path, monkeypatch
):
    log_path = tmp_path / "opened"
    original_open = access.Opener.__call__

    class RecordingOpener(access.Opener):
        def __call__(self, source):
            with log_path.open("a") as log_file:
                print(source["path"], file=log_file)
            return original_open(self, source)

    monkeypatch.setattr("tillbook.sources.archives.Opener", RecordingOpener)
    for name in ("a1", "a2", "a3", "b1"):
        zip_bytes = make_zip(dump=name.encode())
        write_file(
            tmp_path, f"in/{name}", zip_bytes[:-9] if name == "a3" else zip_bytes
        )
    files_df = list_files(spark, f"{tmp_path}/in").selectExpr(
        "*", "left(file_path, 1) AS site"
    )
    text, archives_df = unzip(files_df, one_per=["site"], rank=["file_path"])
    assert values(text.lines) == [("a2", 1, "a2"), ("b1", 1, "b1")]
    statuses = values(archives_df.selectExpr("file_path", "defect IS NULL", "chosen"))
    assert [row[1:] for row in statuses] == [(1, 0), (1, 1), (0, 0), (1, 1)]
    assert sorted(log_path.read_text().split()) == ["a1", "a2", "a3", "b1"]


def test_inflate_uses_bounded_memory(tmp_path):
    with zipfile.ZipFile(tmp_path / "large.zip", "w") as archive:
        archive.writestr("dump.csv", random.Random(1).randbytes(20 << 20).hex("\n", 40))
    tracemalloc.start()
    blocks = inflate(access.Opener()({"root": f"file:{tmp_path}", "path": "large.zip"}))
    n_lines = sum(block["n_lines"] for block in blocks)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_lines == (20 << 20) // 40 and peak_bytes < 3 << 20


def test_storage_error_is_not_treated_as_corrupt_archive():
    class FailingStream:
        def seek(self, offset, whence):
            return 1000

        def readinto(self, buffer):
            raise OSError("timed out")

        def close(self):
            pass

    with pytest.raises(access.StorageError):
        list(inflate(access._StoredFile(FailingStream())))
