"""Landed files: each line once, broken files set aside whole, repeats without effect."""

import gzip
import os

from ripple.streaming.files import LandedFiles, ingest_landing


def names(folder):
    return sorted(f for _, _, files in os.walk(folder) for f in files if f.endswith((".txt", ".gz", ".ignore")))


def lines(spark, out):
    return sorted(row.line for row in spark.read.parquet(out).select("line").collect())


def test_truncated_file_is_set_aside_and_the_rest_archived(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "one.txt").write_text("a\nb\n")
    (landing / "two [x].txt").write_text("c\n")
    (landing / "copy.ignore").write_text("never read\n")
    # Deliberately damaged for the test: a compressed file that ends half-way.
    whole = gzip.compress("\n".join(f"line {i * i}" for i in range(5000)).encode())
    (landing / "half.txt.gz").write_bytes(whole[:len(whole) // 2])
    archive, out, rejects = (str(tmp_path / n) for n in ("archive", "out", "rejects"))

    ingest_landing(spark, str(landing), archive, out, rejects, str(tmp_path / "cp"), "*.{txt,gz}").awaitTermination()
    assert lines(spark, out) == ["a", "b", "c"]
    assert names(archive) == ["one.txt", "two [x].txt"]
    assert names(rejects) == ["half.txt.gz"]
    assert names(landing) == ["copy.ignore"]

    (landing / "three.txt").write_text("d\n")
    ingest_landing(spark, str(landing), archive, out, rejects, str(tmp_path / "cp"), "*.{txt,gz}").awaitTermination()
    assert lines(spark, out) == ["a", "b", "c", "d"]


def test_repeated_batch_changes_nothing(spark, tmp_path):
    first = tmp_path / "first.txt"
    first.write_bytes(b"good\nbad \xff\n")
    archive, out, rejects = (str(tmp_path / n) for n in ("archive", "out", "rejects"))
    landed = LandedFiles(spark, archive, out, rejects)
    for _ in range(2):
        landed.take([str(first)], 0)
        assert lines(spark, out) == ["good"]
        assert lines(spark, rejects + "/lines") == [b"bad \xff"]
        assert names(archive) == ["first.txt"]


def test_batch_cut_off_before_the_move_is_finished(spark, tmp_path):
    first = tmp_path / "first.txt"
    first.write_text("a\n")
    landed = LandedFiles(spark, *(str(tmp_path / n) for n in ("archive", "out", "rejects")))
    landed._write([str(first)], 0)
    landed.take([str(first)], 0)
    assert lines(spark, str(tmp_path / "out")) == ["a"] and names(tmp_path / "archive") == ["first.txt"]
