"""The landing folder as a table: select files by suffix, expand archives, recompress text.

Archives are expanded in parallel, one archive per task: Spark reads each archive's bytes in small pieces through the
cluster file system, and a ``mapInArrow`` function puts them together in a temporary file and streams each member's
lines out in bounded Arrow batches, so neither an archive nor a member is ever held whole in memory.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.config import Dialect
from lakeforge.sources.sevenzip import members as sevenzip_members
from lakeforge.workspace import run_dir

# The archive decoders run inside Python workers; ship them by value so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ARCHIVE_LINE_SCHEMA = "archive_name string, member_name string, line_no bigint, line string"

# Rows per Arrow batch yielded while streaming an archive member.
BATCH_ROWS = 8192


def scan_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Files in ``folder`` whose names end with ``suffix`` (case-sensitive): file_name, path, length.

    Only file metadata is read; the content column of ``binaryFile`` is pruned away.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{suffix}")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return files.select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"), F.col("path"), F.col("length")
    ).where(F.col("file_name").endswith(suffix))


def first_matching_file(spark: SparkSession, folder: str, glob: str) -> str:
    """Path of the first file (by path) in ``folder`` matching ``glob``; raises if none matches."""
    row = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .load(folder)
        .agg(F.min("path").alias("p"))
        .first()
    )
    if row is None or row["p"] is None:
        raise FileNotFoundError(f"no file matching {glob!r} in {folder}")
    return row["p"]


def _member_lines(name: str, stream, encoding: str):
    import io

    text = io.TextIOWrapper(stream, encoding=encoding, newline="")
    for line_no, line in enumerate(text, start=1):
        yield line_no, line.rstrip("\r\n")


def _open_members(archive_name: str, source):
    """Yield (member_name, binary stream) for every file member of the archive in the file ``source``."""
    import tarfile
    import zipfile

    lower = archive_name.lower()
    if lower.endswith(".zip"):
        with zipfile.ZipFile(source) as zf:
            for info in zf.infolist():
                if not info.is_dir():
                    with zf.open(info) as member:
                        yield info.filename.rsplit("/", 1)[-1], member
    elif lower.endswith((".tar", ".tar.gz", ".tgz", ".tar.bz2", ".tar.xz")):
        with tarfile.open(fileobj=source, mode="r:*") as tf:
            for info in tf:
                if info.isfile():
                    yield info.name.rsplit("/", 1)[-1], tf.extractfile(info)
    elif lower.endswith(".7z"):
        for name, member in sevenzip_members(source):
            yield name.rsplit("/", 1)[-1], member
    else:
        raise ValueError(f"unsupported archive type: {archive_name}")


def _archive_files(batches):
    """Name and contents of every archive, as a temporary file, from its pieces (``path``, ``size``, ``piece``) in order."""
    import itertools
    import tempfile
    from urllib.parse import unquote

    def runs():
        for batch in batches:
            rows = zip(batch.column("path").to_pylist(), batch.column("size").to_pylist(), batch.column("piece").to_pylist())
            for (path, size), group in itertools.groupby(rows, key=lambda row: row[:2]):
                yield path, size, b"\n".join(piece for _, _, piece in group)

    for (path, size), parts in itertools.groupby(runs(), key=lambda run: run[:2]):
        with tempfile.TemporaryFile() as file:
            for i, (_, _, data) in enumerate(parts):
                file.write(b"\n" + data if i else data)
            if file.tell() == size - 1:  # the reader leaves out a line break at the very end
                file.write(b"\n")
            file.seek(0)
            yield unquote(path.rsplit("/", 1)[-1]), file  # the path is a URI


def _expand_batches(batches, encoding: str, member_suffixes: tuple[str, ...]):
    import pyarrow as pa

    names = ["archive_name", "member_name", "line_no", "line"]

    def flush(buf):
        return pa.RecordBatch.from_arrays(
            [pa.array(col, type=t) for col, t in zip(buf, [pa.string(), pa.string(), pa.int64(), pa.string()])],
            names=names,
        )

    for archive_name, file in _archive_files(batches):
        for member_name, stream in _open_members(archive_name, file):
            if member_suffixes and not member_name.endswith(member_suffixes):
                continue
            buf = ([], [], [], [])
            for line_no, line in _member_lines(member_name, stream, encoding):
                for col, v in zip(buf, (archive_name, member_name, line_no, line)):
                    col.append(v)
                if len(buf[0]) >= BATCH_ROWS:
                    yield flush(buf)
                    buf = ([], [], [], [])
            if buf[0]:
                yield flush(buf)


def archive_lines(
    spark: SparkSession,
    folder: str,
    suffix: str = ".zip",
    dialect: Dialect = Dialect(),
    member_suffixes: tuple[str, ...] = (".txt",),
) -> DataFrame:
    """Every line of every data member of the archives in ``folder``: archive, member, line number, text."""
    # Bytes between two line breaks make one row, whatever they hold, so archives may be of any size.
    pieces = spark.read.option("lineSep", "\n").option("pathGlobFilter", f"*{suffix}").text(folder).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"),
        F.col("value").cast("binary").alias("piece"),
    )
    # Archives are not splittable: all pieces of one go to the same task, in order.
    archives = pieces.repartition("path").sortWithinPartitions("path", "block", "seq").select("path", "size", "piece")
    encoding = dialect.charset
    return archives.mapInArrow(
        lambda it: _expand_batches(it, encoding, member_suffixes), ARCHIVE_LINE_SCHEMA
    )


def read_archives(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    suffix: str = ".zip",
    dialect: Dialect = Dialect(),
    member_suffixes: tuple[str, ...] = (".txt",),
) -> DataFrame:
    """Archive members parsed as delimited text under a pinned schema (header lines dropped), with lineage."""
    lines = archive_lines(spark, folder, suffix, dialect, member_suffixes)
    data = lines.where(F.col("line_no") > 1) if dialect.header else lines
    parsed = data.select(
        "archive_name",
        "member_name",
        "line_no",
        F.from_csv("line", schema.toDDL(), {"sep": dialect.sep}).alias("r"),
    )
    return parsed.select("archive_name", "member_name", "line_no", "r.*")


def recompress_dataset(
    spark: SparkSession,
    src: str,
    dst: str,
    dialect: Dialect = Dialect(),
    codec: str = "gzip",
    rows_per_part: int = 1_000_000,
    glob: str | None = None,
) -> DataFrame:
    """Rewrite delimited text files as compressed text, keeping each file's header, rows and field values.

    Lines are copied verbatim. Every input file becomes one or more output parts (``rows_per_part`` lines at most, on
    average), each starting with that file's own header line, all in the folder ``dst`` itself and named ``*.txt``
    plus the codec's suffix, so the load reads ``dst`` like a landing folder. Returns one row per input file:
    file_stem, data_lines, header.

    The text is read twice: once to find each file's header and size, once to write it.
    """
    lines = read_lines(spark, src, dialect, glob).select(
        F.col("_metadata.file_path").alias("path"),
        F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("seq")).alias("at"),
        "line",
    )
    files = _write_text_parts(lines, dst, dialect, codec, rows_per_part)
    stem = F.regexp_replace(F.element_at(F.split("path", "/"), -1), r"\.txt(\.[A-Za-z0-9]+)?$", "")
    return files.select(stem.alias("file_stem"), "data_lines", "header")


def unpack_archives(
    spark: SparkSession,
    src: str,
    dst: str,
    suffix: str = ".7z",
    dialect: Dialect = Dialect(),
    codec: str = "gzip",
    rows_per_part: int = 1_000_000,
    member_suffixes: tuple[str, ...] = (".txt",),
) -> DataFrame:
    """Rewrite the text members of the archives in ``src`` as compressed text in ``dst``, as ``recompress_dataset`` does
    with text files: verbatim lines, and each part begins with its own member's header.

    Returns one row per member: archive_name, member_name, data_lines, header. Every archive is unpacked once, into a
    working table. ``dst`` is replaced, so a rerun gives the same parts.
    """
    work = run_dir(spark, "unpack")
    archive_lines(spark, src, suffix, dialect, member_suffixes).write.parquet(work)
    # No file name holds a slash, so it keeps equally named members of different archives apart.
    lines = spark.read.schema(ARCHIVE_LINE_SCHEMA).parquet(work).select(
        F.concat_ws("/", "archive_name", "member_name").alias("path"),
        F.struct(F.lit(0).cast("bigint").alias("block"), F.col("line_no").alias("seq")).alias("at"), "line")
    files = _write_text_parts(lines, dst, dialect, codec, rows_per_part)
    names = F.split("path", "/")
    return files.select(names[0].alias("archive_name"), names[1].alias("member_name"), "data_lines", "header")


def _write_text_parts(lines: DataFrame, dst: str, dialect: Dialect, codec: str, rows_per_part: int) -> DataFrame:
    """Write ``lines`` (``path``, ``at``, ``line``) to ``dst``: one or more parts per path, each led by the path's first
    line. Returns one row per path with its ``data_lines`` and ``header``."""
    spark = lines.sparkSession
    summary_dir = run_dir(spark, "recompress")
    lines.groupBy("path").agg(
        F.min("at").alias("first"), F.min_by("line", "at").alias("header"), (F.count("*") - 1).alias("data_lines")
    ).withColumn(
        "parts", F.greatest(F.lit(1), F.ceil(F.col("data_lines") / rows_per_part)).cast("int")
    ).withColumn("last_part", F.sum("parts").over(Window.orderBy("path"))).write.parquet(summary_dir)
    files = spark.read.parquet(summary_dir)  # one row per file
    parts = files.agg(F.max("last_part")).first()[0]
    if parts:
        first_part = (F.col("last_part") - F.col("parts")).cast("int")
        # The file list is bounded by the number of files; broadcasting it keeps the text from being shuffled by file.
        placed = lines.join(F.broadcast(files.select("path", "first", "parts", "last_part")), "path")
        body = placed.where(F.col("at") != F.col("first")).select(
            (first_part + F.pmod(F.col("at.seq"), F.col("parts")).cast("int")).alias("part"), "at", "line")
        heads = files.select(
            F.explode(F.sequence(first_part, F.col("last_part").cast("int") - 1)).alias("part"),
            F.lit(None).cast(body.schema["at"].dataType).alias("at"), F.col("header").alias("line"))
        out = heads.unionByName(body).repartitionById(int(parts), "part").sortWithinPartitions(F.asc_nulls_first("at"))
        write_lines(out.select("line"), dst, dialect, codec)
    return files


def write_lines(
    df: DataFrame, path: str, dialect: Dialect = Dialect(), codec: str = "gzip"
) -> None:
    """Write the ``line`` column verbatim as text in the dialect's charset (the plain text writer is UTF-8 only).

    The CSV writer is used with one column and quoting and trimming switched off, so each value is one line.
    """
    (
        df.write.mode("overwrite")
        .option("encoding", dialect.charset)
        .option("compression", codec)
        .option("sep", "\u0001")
        .option("quote", "")
        .option("escape", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("extension", "txt")
        .csv(path)
    )


def read_lines(spark: SparkSession, path: str, dialect: Dialect = Dialect(), glob: str | None = None) -> DataFrame:
    """Every line of text files verbatim, decoded with the dialect's charset (the text reader is UTF-8 only)."""
    reader = (
        spark.read.schema("line string")
        .option("encoding", dialect.charset)
        .option("sep", "\u0001")
        .option("quote", "")
        .option("escape", "")
        .option("header", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "\u0002")
    )
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.csv(path)
