"""Tests for reading a folder's files in full or by byte range. All files are synthetic."""

import bz2
import gzip
import random
import zlib
from contextlib import nullcontext

import pytest

from halfstar.sources import lines as text_lines
from halfstar.sources.filesystem import read_first_bytes
from halfstar.sources.folders import InputFolder, build_file_pushdown_filter, inventory
from halfstar.sources.lines import UnreadableFilesError, read_lines
from halfstar.sources.ranges import ByteRanges
from tests.support import (
    mounted,
    reference_archive_lines,
    get_physical_plan,
    settings,
    collect_sorted,
    create_zip_archive,
)

BOM = "\ufeff"
SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "100000"}


def write_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)


@pytest.mark.parametrize("is_mounted", [False, True], ids=["local", "mounted"])
def test_every_file_is_read_or_reported_as_skipped(spark, tmp_path, is_mounted):
    names = [
        "a",
        "_b.dat",
        ".c d+é%20,{x}",
        "sub/a",
        "sub/deep/_e",
        "day=1/f",
        "_k=v",
        "_g.gz",
    ]
    texts = {
        name: f"{BOM * (n % 3 > 0)}{n}\r\n{BOM}{n}\r{n}" for n, name in enumerate(names)
    }
    texts |= {
        "h.bz2": f"{BOM}{BOM}h",
        "é +.txt": f"{BOM}\n",
        "x": "y",
        "empty": "",
        "_none": "",
    }
    compressors = {"gz": gzip.compress, "bz2": bz2.compress}
    files = {
        n: compressors.get(n.rpartition(".")[2], bytes)(t.encode())
        for n, t in texts.items()
    }
    excluded_names = [
        "_SUCCESS",
        ".gone.crc",
        "_temporary/0/_x",
        "_p=1/y",
        "sub/late._COPYING_",
    ]
    write_files(tmp_path, files | dict.fromkeys(excluded_names, b"other"))

    with (
        mounted(spark, tmp_path) if is_mounted else nullcontext(f"{tmp_path}/")
    ) as location:
        folder = InputFolder(spark, location)
        lines = [
            (name, line) for name, text in texts.items() for line in text.splitlines()
        ]
        assert collect_sorted(read_lines(folder)) == sorted(lines)
        sizes = {name: len(content) for name, content in files.items()}
        assert dict(collect_sorted(folder.files().select("file", "size"))) == sizes
        assert collect_sorted(folder.skipped()) == [
            ("_p=1", "hidden_folder"),
            ("_temporary", "hidden_folder"),
            ("sub/late._COPYING_", "still_copying"),
        ]


def test_bom_is_restored_only_on_first_duplicate_line_without_shuffle(spark, tmp_path):
    write_files(tmp_path, dict.fromkeys("ab", (BOM + "same\n" * 70_000).encode()))
    with settings(spark, SMALL_SPLITS_CONF):
        lines = read_lines(InputFolder(spark, str(tmp_path)))
        assert collect_sorted(lines.groupBy("line").count()) == [
            ("same", 139_998),
            (f"{BOM}same", 2),
        ]
        assert "hashpartitioning" not in get_physical_plan(lines)


def test_only_files_with_bom_are_processed_in_python(spark, tmp_path, monkeypatch):
    def check_only_bom_files(batches, key_first_lines=text_lines._key_first_lines):
        for batch in key_first_lines(batches):
            if set(batch["file"].to_pylist()) != {"marked"}:
                raise ValueError("an unmarked file reached Python")
            yield batch

    monkeypatch.setattr(text_lines, "_key_first_lines", check_only_bom_files)
    write_files(
        tmp_path, {"marked": f"{BOM}1\n2".encode(), "plain": b"3", "_hidden": b"4"}
    )
    assert collect_sorted(read_lines(InputFolder(spark, str(tmp_path)))) == [
        ("_hidden", "4"),
        ("marked", "2"),
        ("marked", f"{BOM}1"),
        ("plain", "3"),
    ]


def test_files_sharing_a_bucket_with_bom_files_are_read_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("halfstar.sources.folders._NAME_BUCKETS", 3)
    texts = {f"{n} é%20": f"{BOM * (n < 2)}{n}" for n in range(20)}
    write_files(tmp_path, {name: text.encode() for name, text in texts.items()})
    assert collect_sorted(read_lines(InputFolder(spark, str(tmp_path)))) == sorted(
        texts.items()
    )


def test_pushdown_filter_matches_all_selected_files_with_few_false_positives(spark):
    files = spark.range(100_000).selectExpr("id", "concat(id, '.zip') AS file")
    matched_df = files.where(
        build_file_pushdown_filter(files.where("id < 1000"), "file")
    )
    assert matched_df.where("id < 1000").count() == 1000
    assert matched_df.count() < 3000
    assert files.where(build_file_pushdown_filter(files.limit(0), "file")).isEmpty()


@pytest.mark.parametrize("opening", ["", BOM], ids=["plain", "marked"])
def test_invalid_utf8_is_decoded_the_same_as_in_archives(spark, tmp_path, opening):
    # Deliberately corrupted text: a Latin-1 title followed by random bytes.
    random_bytes = random.Random(4).randbytes(50_000)
    content = opening.encode() + "5::Café::Drama\n".encode("latin-1") + random_bytes
    write_files(tmp_path, {"movies.dat": content})
    lines = read_lines(InputFolder(spark, str(tmp_path))).selectExpr("binary(line)")
    expected = [
        (line.encode(),)
        for *_, line in reference_archive_lines(
            1, create_zip_archive({"movies.dat": content})
        )
    ]
    assert collect_sorted(lines) == sorted(expected)


def test_header_probe_reads_only_leading_bytes(spark, tmp_path):
    # Reading this deliberately truncated file to its end would raise.
    truncated_gzip = gzip.compress(b"abc" + random.Random(1).randbytes(2_000_000))[
        :-1000
    ]
    write_files(tmp_path, {"cut.gz": truncated_gzip, "short": b"z"})
    headers = InputFolder(spark, str(tmp_path)).openings(3)
    assert collect_sorted(headers.select("opening")) == [(b"abc",), (b"z",)]


def test_header_probe_batches_files_per_task_and_preserves_paths(spark, tmp_path):
    write_files(tmp_path, {f"{n:03}": f"{n:03} and more".encode() for n in range(100)})
    probes = read_first_bytes(spark, [str(tmp_path)], 3, {})
    assert probes.rdd.getNumPartitions() < 10
    headers = InputFolder(spark, str(tmp_path)).openings(3)
    actual = collect_sorted(headers.selectExpr("right(path, 3)", "string(opening)"))
    assert actual == [(f"{n:03}", f"{n:03}") for n in range(100)]


def test_inventory_detects_format_regardless_of_extension(spark, tmp_path):
    line = "1::5::4::0"
    files = {
        "a b+é%20.zip": (create_zip_archive({"ratings.dat": line}), "zip"),
        "_hidden.dat": (create_zip_archive({}), "zip"),
        "error.zip": (b"<html>", "markup"),
        "sub/wide.dat": (line.encode("utf-16"), "utf16"),
        "marked.dat.gz": (gzip.compress((BOM + line).encode()), "utf8_with_mark"),
        "packed.dat": (gzip.compress(line.encode()), "gzip"),
        "nothing.gz": (gzip.compress(b""), "empty"),
        "nothing.bz2": (bz2.compress(b""), "empty"),
        "nothing.deflate": (zlib.compress(b""), "empty"),
        "error.dat.gz": (b"<html>", "unreadable"),
        "_unpacked.bz2": (line.encode() * 500, "unreadable"),
        "cut.gz": (gzip.compress(line.encode())[:10], "unreadable"),
        "nothing": (b"", "empty"),
        "short": (b"1", "plain"),
    }
    write_files(
        tmp_path,
        {name: content for name, (content, _) in files.items()} | {"_t/x": b"x"},
    )
    expected = [
        (name, len(content), file_format, None)
        for name, (content, file_format) in files.items()
    ]
    with mounted(spark, tmp_path) as folder:
        actual = collect_sorted(inventory(spark, folder))
    assert actual == sorted([*expected, ("_t", None, None, "hidden_folder")])


def test_decompression_error_reports_unreadable_files(spark, tmp_path):
    write_files(
        tmp_path,
        {"a.gz": gzip.compress(b"1"), "b.gz": b"<html>" * 9, "c.bz2": b"<html>"},
    )
    with pytest.raises(UnreadableFilesError, match=r"2 file\(s\), first 'b.gz'"):
        read_lines(InputFolder(spark, str(tmp_path)))


def test_glob_pattern_is_read_like_a_folder(spark, tmp_path):
    write_files(tmp_path, {"a.dat": f"{BOM}1".encode(), "b.txt": b"2"})
    assert collect_sorted(read_lines(InputFolder(spark, f"{tmp_path}/*.dat"))) == [
        ("a.dat", f"{BOM}1")
    ]


def test_glob_pattern_handles_hidden_paths_and_duplicate_basenames(spark, tmp_path):
    included_names = ["jan/a.dat", "feb/a.dat", "feb/_b.dat", "feb/more.dat/.c"]
    excluded_names = ["_x.dat", "feb/_b.txt", "_temporary/a.dat"]
    write_files(
        tmp_path,
        {name: (BOM + name).encode() for name in included_names + excluded_names},
    )
    folder = InputFolder(spark, f"{tmp_path}/*/*.dat")
    assert collect_sorted(read_lines(folder)) == sorted(
        (name, BOM + name) for name in included_names
    )
    assert collect_sorted(folder.skipped()) == [("_temporary", "hidden_folder")]


def test_byte_range_reads_preserve_arbitrary_binary_content(
    spark, tmp_path, as_if_huge
):
    rng = random.Random(3)
    files = {
        "noise": rng.randbytes(700_000),
        "_marked": BOM.encode() + rng.randbytes(300_000) + b"\n",
        "no line feed": b"\r\xff" * 300_000,
        "only line feeds": b"\n" * 200_001,
    }
    write_files(tmp_path, files)
    with settings(spark, SMALL_SPLITS_CONF):
        folder = InputFolder(spark, str(tmp_path))
        files_df = folder.files()
        ranges_expr = "stack(2, 0L, size, size - 9, size - 2) AS (start, stop)"
        chunks = ByteRanges.of(folder, files_df, "size > 0").fetch(
            files_df.selectExpr("*", ranges_expr)
        )
        actual = {}
        for row in sorted(chunks.collect(), key=lambda row: row.offset):
            range_bytes = row.data[
                max(row.start - row.offset, 0) : row.stop - row.offset
            ]
            actual.setdefault((row.file, row.start, row.stop), bytearray()).extend(
                range_bytes
            )
    assert len(actual) == 2 * len(files)
    assert all(
        data == files[name][start:stop] for (name, start, stop), data in actual.items()
    )
