"""Tests for reading zip archives. All archives, including the corrupt ones, are synthetic."""

import os
import random
import zipfile
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from halfstar.plans.loading import scan_zip_member
from halfstar.sources.archives import unpack_archives, unpack_folder
from halfstar.sources.folders import InputFolder
from tests.support import (
    create_df,
    mounted,
    reference_archive_lines,
    get_sample_data_dir,
    settings,
    collect_sorted,
    create_zip_archive,
)


def unpack(spark, *contents):
    rows = [
        (archive_id, "upload.zip", content)
        for archive_id, content in enumerate(contents, start=1)
    ]
    return unpack_archives(create_df(spark, "archives", rows))


def test_sample_archives_match_reference_reader(spark):
    data_dir = get_sample_data_dir("sf0.01")
    archives = pq.read_table(f"{data_dir}/archives.parquet").to_pylist()
    expected = [
        line
        for a in archives
        for line in reference_archive_lines(a["archive_id"], a["content"])
    ]
    assert collect_sorted(scan_zip_member(spark, data_dir)) == sorted(expected)


def test_line_endings_and_encoding(spark):
    texts = [
        b"a\r\nb\rc\n\n d ",
        b"a\n",
        b"\n",
        b"",
        b"\xff\xe2\x82x\x0b\xe2\x80\xa8\x00",
    ]
    lines = collect_sorted(
        unpack(
            spark, *(create_zip_archive({"ratings.dat": text}) for text in texts)
        ).lines()
    )
    assert [(archive_id, line_no, line) for archive_id, _, line_no, line in lines] == [
        *[
            (1, line_no, line)
            for line_no, line in enumerate(["a", "b", "c", "", " d "], start=1)
        ],
        (2, 1, "a"),
        (3, 1, ""),
        (5, 1, "\ufffd\ufffdx\x0b\u2028\x00"),
    ]


def test_line_numbers_are_preserved_across_blocks(spark):
    rng = random.Random(1)
    fragments = ["", "é" * 30, "x" * 40_000, "\r", "\n", "\r\n"]
    text = "".join(rng.choices(fragments, [9, 900, 1, 300, 300, 300], k=30_000))
    content = create_zip_archive({"ratings.dat": text})
    unpacked = unpack(spark, content)
    assert unpacked.blocks.count() > 10
    assert collect_sorted(unpacked.lines()) == list(reference_archive_lines(1, content))


def test_large_archive_is_parsed_by_multiple_tasks(spark):
    text = random.Random(1).randbytes(8_000_000).hex("\n", 40)
    lines = unpack(
        spark, create_zip_archive({"ratings.dat": text}, zipfile.ZIP_STORED)
    ).lines()
    partition_sizes = [
        n for _, n in lines.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 200_000 and max(partition_sizes) < 120_000


def test_reads_only_first_member_with_exact_basename(spark):
    names = [
        "old_ratings.dat",
        "Ratings.dat",
        "ratings.dat/x",
        "a/b/ratings.dat",
        "ratings.dat",
    ]
    lines = unpack(spark, create_zip_archive({name: name for name in names})).lines()
    assert collect_sorted(lines) == [(1, "ratings.dat", 1, "a/b/ratings.dat")]


def test_corruption_is_reported_and_intact_members_are_read(spark):
    intact = create_zip_archive(
        {"movies.dat": "m", "ratings.dat": "r\n" * 50_000 + "end"}, zipfile.ZIP_STORED
    )
    corrupt = intact.replace(b"end", b"END")
    unpacked = unpack(
        spark,
        None,
        b"<html>",
        intact[:-30],
        corrupt,
        create_zip_archive({"movies.dat": "m"}),
    )
    assert collect_sorted(unpacked.lines()) == [
        (4, "movies.dat", 1, "m"),
        (5, "movies.dat", 1, "m"),
    ]
    problems = unpacked.problems.where("member = 'ratings.dat'").select(
        "archive_id", "reason"
    )
    assert collect_sorted(problems) == [
        (1, "empty_archive"),
        (2, "unreadable_archive"),
        (3, "unreadable_archive"),
        (4, "damaged_member"),
        (5, "missing_member"),
    ]


def test_corrupt_byte_at_any_offset_does_not_fail_job(spark):
    intact = create_zip_archive(
        {"x/ratings.dat": "1::2::3::4\n" * 20, "x/movies.dat": "2::t::g\n"}
    )
    contents = [
        intact[:offset] + bytes([b ^ 0xFF]) + intact[offset + 1 :]
        for offset, b in enumerate(intact)
    ]
    expected = [
        line
        for n, c in enumerate(contents, start=1)
        for line in reference_archive_lines(n, c)
    ]
    assert collect_sorted(unpack(spark, *contents).lines()) == sorted(expected)


def test_corruption_handling_matches_for_loaded_and_streamed_files(spark, tmp_path):
    members = {"ratings.dat": "1::2::3::4\n" * 20, "movies.dat": "2::t::g\n"}
    contents = [
        intact[:offset] + bytes([byte ^ 0xFF]) + intact[offset + 1 :]
        for intact in (
            create_zip_archive(members),
            create_zip_archive(members, zipfile.ZIP_BZIP2),
        )
        for offset, byte in list(enumerate(intact))[::5]
    ]
    for archive_id, content in enumerate(contents):
        (tmp_path / f"{archive_id}.zip").write_bytes(content)
    loaded, streamed = (
        unpack_folder(spark, str(tmp_path), max_loaded_bytes=n) for n in (10**6, 1)
    )
    expected = sorted(
        line for n, c in enumerate(contents) for line in reference_archive_lines(n, c)
    )
    assert (
        collect_sorted(loaded.lines()) == collect_sorted(streamed.lines()) == expected
    )
    assert collect_sorted(loaded.problems) == collect_sorted(streamed.problems) != []


def test_archive_truncated_at_any_offset_returns_no_lines(spark):
    inner = create_zip_archive({"ratings.dat": "inner"})
    nested = create_zip_archive(
        {"old.zip": inner, "ratings.dat": "outer"}, zipfile.ZIP_STORED
    )
    commented = inner[:-2] + b"\x09\x00a comment"
    truncated = [
        intact[:length]
        for intact in (nested, commented)
        for length in range(len(intact))
    ]
    lines = unpack(spark, nested, commented, b"#!/bin/sh\n" + inner, *truncated).lines()
    assert collect_sorted(lines.select("archive_id", "line")) == [
        (1, "outer"),
        (2, "inner"),
        (3, "inner"),
    ]


def test_oversized_lines_are_reported_and_other_lines_are_read(spark, monkeypatch):
    monkeypatch.setattr("halfstar.sources.archives.MAX_LINE_BYTES", 80_000)
    texts = ["a", "x" * 80_001, "é" * 40_000, "", "é" * 40_001]
    unpacked = unpack(
        spark, create_zip_archive({"ratings.dat": "\n".join(texts), "movies.dat": ""})
    )
    assert [row[2:] for row in collect_sorted(unpacked.lines())] == [
        (1, "a"),
        (3, texts[2]),
        (4, ""),
    ]
    assert (
        collect_sorted(unpacked.problems.select("reason")) == [("oversized_line",)] * 2
    )


def test_lines_are_reassembled_across_block_boundaries(spark):
    lengths = [n * 16 * 1024 + delta for n in (1, 2, 3) for delta in (-1, 0, 1)]
    texts = [
        f"{prefix}{'😀' * length}{suffix}"
        for length in lengths
        for prefix, suffix in (
            ("", ""),
            ("", "\r\n"),
            ("a\n", "\rb"),
            ("\n", "\n\n" + "c" * length),
        )
    ]
    contents = [create_zip_archive({"ratings.dat": text}) for text in texts]
    expected = [
        line
        for n, c in enumerate(contents, start=1)
        for line in reference_archive_lines(n, c)
    ]
    assert collect_sorted(unpack(spark, *contents).lines()) == expected


def test_reads_line_larger_than_256_mib(spark):
    line = b"0123456789abcdefg" * 2**24
    lines = unpack(
        spark, create_zip_archive({"ratings.dat": b"a\n" + line + b"\nb"})
    ).lines()
    actual = collect_sorted(
        lines.selectExpr("line_no", "octet_length(line)", "crc32(line)")
    )
    assert actual == [
        (n, len(data), zlib.crc32(data)) for n, data in enumerate([b"a", line, b"b"], 1)
    ]


def test_late_corruption_drops_only_affected_member_despite_duplicate_ids(spark):
    intact = create_zip_archive(
        {"ratings.dat": "r\n" * 20_000 + "x" * 50_000 + "end"}, zipfile.ZIP_STORED
    )
    rows = [
        (1, "same.zip", content) for content in (intact.replace(b"end", b"END"), intact)
    ]
    lines = unpack_archives(create_df(spark, "archives", rows)).lines()
    assert collect_sorted(lines) == list(reference_archive_lines(1, intact))


def test_full_and_range_reads_match_on_mounted_folder(spark, tmp_path):
    rng = random.Random(2)
    ratings = {"x/ratings.dat": rng.randbytes(700_000).hex("\n", 40)}
    members = {
        "noise": rng.randbytes(600_000),
        **ratings,
        "movies.dat": "m\r" * 200_000,
    }
    deflated = create_zip_archive(members)
    stored = create_zip_archive(members, zipfile.ZIP_STORED)
    many_members = create_zip_archive(
        {"ratings.dat": "first", **{f"{n:0400}": "" for n in range(3000)}}
    )
    nested = create_zip_archive({"old.zip": deflated}, zipfile.ZIP_STORED)
    contents = [
        deflated,
        stored,
        many_members,
        b"\xef\xbb\xbf" + deflated,
        b"\xef\xbb\xbf",
        deflated[:-2] + b"\x01\x00\n",
        deflated[:-10] + (1_200_000).to_bytes(4, "little") + deflated[-6:],
        stored[:1_900_000] + b"?" + stored[1_900_001:],
        nested[: nested.index(b"PK\x05\x06") + 22],
    ]
    for archive_id, content in enumerate(contents):
        (tmp_path / f"{archive_id}.zip").write_bytes(content)
    expected = sorted(
        line
        for n, c in enumerate(contents[:-1])
        for line in reference_archive_lines(n, c)
    )

    small_split_conf = {"spark.sql.files.maxPartitionBytes": "500000"}
    with mounted(spark, tmp_path) as folder, settings(spark, small_split_conf):
        full_read, range_read = (
            unpack_folder(spark, folder, max_loaded_bytes=n) for n in (10**8, 0)
        )
        for unpacked in (full_read, range_read):
            lines = unpacked.lines().toArrow()
            assert sorted(zip(*lines.to_pydict().values())) == expected
    assert collect_sorted(full_read.problems) == collect_sorted(range_read.problems)
    problems = range_read.problems.where("member = 'ratings.dat'").select(
        "archive_id", "reason"
    )
    assert dict(collect_sorted(problems)) == {
        4: "unreadable_archive",
        6: "unreadable_archive",
        7: "damaged_member",
        8: "unreadable_archive",
    }


@pytest.mark.parametrize("max_loaded_bytes", [10**6, 1])
def test_unpacks_folder_of_loaded_or_streamed_files(spark, tmp_path, max_loaded_bytes):
    for name in (
        "12.zip",
        "012.zip",
        "a b+c%20é.zip",
        "_b é.zip",
        ".c.zip",
        "notes.txt",
    ):
        (tmp_path / name).write_bytes(create_zip_archive({"ratings.dat": name}))
    (tmp_path / "no bytes.zip").write_bytes(b"")
    (tmp_path / "page.ZIP").write_bytes(b"<html>")
    unpacked = unpack_folder(spark, str(tmp_path), ["ratings.dat"], max_loaded_bytes)

    ids = {
        line: archive_id for archive_id, _, _, line in collect_sorted(unpacked.lines())
    }
    assert sorted(ids) == [".c.zip", "012.zip", "12.zip", "_b é.zip", "a b+c%20é.zip"]
    assert ids["12.zip"] == 12 and len(set(ids.values())) == 5
    assert collect_sorted(unpacked.problems.select("file_name", "reason")) == [
        ("no bytes.zip", "empty_archive"),
        ("page.ZIP", "unreadable_archive"),
    ]
    assert collect_sorted(unpacked.skipped_files) == [("notes.txt", "not_a_zip")]


@pytest.mark.parametrize("names_collide", [False, True])
@pytest.mark.parametrize("max_loaded_bytes", [10**6, 1])
def test_reads_only_new_archives_from_single_listing(
    spark, tmp_path, monkeypatch, max_loaded_bytes, names_collide
):
    def upload(name, mtime):
        (tmp_path / name).write_bytes(create_zip_archive({"ratings.dat": name}))
        os.utime(tmp_path / name, (mtime, mtime))

    def list_files_then_upload(folder, list_files=InputFolder.files):
        listing = list_files(folder)
        upload("late.zip", 4000)
        return listing

    upload("old.zip", 1000)
    upload("recent.zip", 3000)
    known_archives = unpack_folder(spark, str(tmp_path)).archives
    upload("_new.zip", 2000)
    # A deliberately invalid .crc sidecar makes Hadoop fail any task that reads the archive.
    for skipped_name in ["old.zip"] if names_collide else ["old.zip", "recent.zip"]:
        (tmp_path / f".{skipped_name}.crc").write_bytes(b"crc\0\0\0\2\0????")
    if names_collide:
        monkeypatch.setattr("halfstar.sources.folders._NAME_BUCKETS", 1)

    monkeypatch.setattr(InputFolder, "files", list_files_then_upload)
    unpacked = unpack_folder(
        spark, str(tmp_path), ["ratings.dat"], max_loaded_bytes, known_archives
    )
    assert collect_sorted(unpacked.lines().select("line")) == [("_new.zip",)]
    assert [row.file for row in unpacked.archives.orderBy("modified").collect()] == [
        "old.zip",
        "_new.zip",
        "recent.zip",
    ]
