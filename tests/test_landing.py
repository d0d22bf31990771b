"""Landing folder sources on files the test writes: archives, suffix scans, recompression, ingest.

All records below are made up for the test, including the odd ones (thousands separators, junk, NULLs).
"""

import bz2
import gzip
import io
import os
import tarfile
import zipfile

from pyspark.sql import functions as F
from lakeforge.sources.landing import archive_lines, read_lines, recompress_dataset, scan_files

HEADER = "Id Vínculo;Município;Motivo Desligamento;Mês Desligamento;Vl Remun Média (SM);Vl Rem Março SC"
ROWS = [
    "1000000000001;355030;0;{ñ cls};0000001669,38;1.234,56",
    "1000000000002;110020;11;07;12,5;",
    "1000000000003;;12;7.0; 1234,5 ;0000000000,00",
    "1000000000004;abc;;13;x;1,5",
]
UPPER = HEADER.upper()


def write(path, text, codec=None):
    data = text.encode("latin-1")
    opener = {"gzip": gzip.open, "bzip2": bz2.open}.get(codec, open)
    with opener(path, "wb") as fh:
        fh.write(data)


def landing(folder):
    os.makedirs(folder, exist_ok=True)
    write(os.path.join(folder, "emp_norte_000.txt.gz"), HEADER + "\n" + "\n".join(ROWS[:2]) + "\n", "gzip")
    write(os.path.join(folder, "emp_sul_000.txt.bz2"), UPPER + "\n" + ROWS[2] + "\n", "bzip2")
    write(os.path.join(folder, "emp_sp_000.txt"), HEADER + "\n" + ROWS[3] + "\n")
    write(os.path.join(folder, "notes.md"), "not data\n")
    return folder


def test_scan_files_by_suffix(spark, scratch):
    folder = landing(os.path.join(scratch, "l"))
    got = {r.file_name for r in scan_files(spark, folder, ".gz").collect()}
    assert got == {"emp_norte_000.txt.gz"}


def test_archives_expand_in_parallel(spark, scratch):
    folder = os.path.join(scratch, "a")
    os.makedirs(folder)
    with zipfile.ZipFile(os.path.join(folder, "batch_a.zip"), "w") as zf:
        zf.writestr("emp_norte_000.txt", (HEADER + "\n" + "\n".join(ROWS[:2]) + "\n").encode("latin-1"))
        zf.writestr("emp_sp_000.txt", (HEADER + "\n" + ROWS[3] + "\n").encode("latin-1"))
    with tarfile.open(os.path.join(folder, "batch_b.tar.xz"), "w:xz") as tf:
        data = (UPPER + "\n" + ROWS[2] + "\n").encode("latin-1")
        info = tarfile.TarInfo("emp_sul_000.txt")
        info.size = len(data)
        tf.addfile(info, io.BytesIO(data))
    write(os.path.join(folder, "notes.md"), "skip me\n")
    zipped = archive_lines(spark, folder, ".zip").where(F.col("line_no") > 1)
    assert {(r.member_name, r.n) for r in zipped.groupBy("member_name").agg(F.count("*").alias("n")).collect()} == {
        ("emp_norte_000.txt", 2), ("emp_sp_000.txt", 1)}
    tarred = archive_lines(spark, folder, ".tar.xz").collect()
    assert [r.line for r in tarred] == [UPPER, ROWS[2]]


def test_recompress_keeps_header_and_lines(spark, scratch):
    src = os.path.join(scratch, "plain")
    os.makedirs(src)
    write(os.path.join(src, "emp_norte_000.txt"), HEADER + "\n" + "\n".join(ROWS) + "\n")
    write(os.path.join(src, "emp_sul_000.txt"), UPPER + "\n" + ROWS[2] + "\n")
    dst = os.path.join(scratch, "raw")
    summary = {r.file_stem: (r.data_lines, r.header) for r in recompress_dataset(spark, src, dst, rows_per_part=2).collect()}
    assert summary == {"emp_norte_000": (4, HEADER), "emp_sul_000": (1, UPPER)}
    parts = [os.path.join(d, f) for d, _, fs in os.walk(dst) for f in fs if f.endswith(".gz")]
    assert len(parts) == 3
    lines = []
    for p in parts:
        with gzip.open(p) as fh:
            text = fh.read().decode("latin-1").splitlines()
        assert text[0] in (HEADER, UPPER)
        lines += text[1:]
    assert sorted(lines) == sorted(ROWS + [ROWS[2]])
    assert sorted(r.line for r in read_lines(spark, src).collect()) == sorted([HEADER, UPPER] + ROWS + [ROWS[2]])


def test_archives_are_read_in_small_pieces(spark, scratch):
    # Made-up archives: noise and line breaks in stored data, a name with a space, and a line break as the last byte.
    from lakeforge.sources import landing as source

    folder = os.path.join(scratch, "pieces")
    os.makedirs(folder)
    noise = b"\n\r\n\n" + os.urandom(300_000) + b"\n\n"
    with zipfile.ZipFile(os.path.join(folder, "made up.zip"), "w") as zf:
        zf.writestr("noise.bin", noise)
        zf.writestr("emp_norte_000.txt", (HEADER + "\n" + "\n".join(ROWS) + "\n").encode("latin-1"))
        zf.comment = b"ends with a line break\n"
    with tarfile.open(os.path.join(folder, "b.tar.gz"), "w:gz") as tf:
        info = tarfile.TarInfo("emp_sul_000.txt")
        info.size = len(UPPER) + 1
        tf.addfile(info, io.BytesIO((UPPER + "\n").encode("latin-1")))
    assert [(r.archive_name, r.line_no, r.line) for r in source.archive_lines(spark, folder, ".zip").collect()] == [
        ("made up.zip", i, line) for i, line in enumerate([HEADER, *ROWS], 1)]
    assert [r.line for r in source.archive_lines(spark, folder, ".tar.gz").collect()] == [UPPER]
    plan = source.archive_lines(spark, folder, ".zip")._jdf.queryExecution().toString()
    assert "binaryFile" not in plan  # which would hold an archive in a single row
    with open(os.path.join(folder, "made up.zip"), "rb") as fh:
        whole = fh.read()
    got = []
    import pyarrow as pa
    pieces = whole[:-1].split(b"\n")
    batches = [pa.RecordBatch.from_pydict({"path": ["x/a.zip"] * len(p), "size": [len(whole)] * len(p), "piece": p})
               for p in (pieces[:3], pieces[3:])]
    for name, file in source._archive_files(iter(batches)):
        got.append((name, file.read()))
    assert got == [("a.zip", whole)]
