"""Read and write staging CSV files of detection records, each with its own header.

Spark's CSV source maps columns by position using one header for all files, doesn't expose a
record's position in its file, and reads a file with quoted line breaks in a single task. Staging
needs per-file headers, record numbers and splittable reads, so small files are read whole with
``binaryFile`` and parsed with column expressions, entirely in the JVM. Large files are read line
by line with the ``text`` source. Python tasks read only large files that aren't line-delimited,
which are split into record-aligned byte ranges, and files whose names Spark can't open.
"""

import codecs
import re
import uuid
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    lag,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract,
    sequence,
    transform,
    when,
)

from framelake.functions.cells import (
    RECORD_PATTERN,
    CSV_WRITE_OPTIONS,
    cell_texts,
    csv_fields,
    split_csv_records,
)
from framelake.operators.staging_files import (
    header_fields,
    is_staging_file,
    required_column_names,
    with_header_validation,
)
from framelake.schema import RECORD_COLUMNS, RECORD_TYPES, ddl
from framelake.scratch import materialize
from framelake.sources.folders import (
    FILE_SCHEMA,
    is_plain_uri,
    list_files,
    move_file,
    open_file,
    scan_files,
    repartition_by_bytes,
)
from framelake.sources.storage import StoragePath
from framelake.tasks import flat_map_rows

BLOCK_BYTES = 16 << 20
# Keeps staging files written by this library smaller than one block.
RECORDS_PER_FILE = 40_000
# Maximum files per scan, since their headers are broadcast together. Larger inputs use more scans.
MAX_SCANNED_FILES = 100_000

_PARSE_STATS_TYPE = "struct<first_record: bigint, records: bigint, ends_in_quotes: int>"
_BLOCK_SCHEMA = f"{FILE_SCHEMA}, places array<int>, start bigint, outside {_PARSE_STATS_TYPE}, inside {_PARSE_STATS_TYPE}"


def list_staging(spark: SparkSession, folder: str) -> DataFrame:
    """List the staging files in ``folder``."""
    return list_files(spark, folder).filter(
        is_staging_file(StoragePath(spark, folder).name)
    )


def _read_header_lines(files: Iterator[dict]) -> Iterator[dict]:
    for file in files:
        with open_file(file["uri"]) as stream:
            line = stream.readline().removeprefix(codecs.BOM_UTF8)
            while line in (b"\n", b"\r\n"):
                line = stream.readline()
            yield {
                **file,
                "line": line.decode(errors="replace"),
                "body_start": stream.tell(),
            }


def inspect_headers(files: DataFrame) -> DataFrame:
    """Read and validate only the header line of each listed file. The result is materialized."""
    schema = f"{FILE_SCHEMA}, line string, body_start bigint"
    # Hash partitioning keeps a file in the same task even if the listing changes before a retry.
    partitioned = files.repartition(
        files.sparkSession.sparkContext.defaultParallelism, "uri"
    )
    lines = flat_map_rows(partitioned, _read_header_lines, schema)
    headers = lines.withColumn("header", header_fields(col("line"))).drop("line")
    return materialize(with_header_validation(headers))


def _read_lines(block: dict) -> tuple[int, bytes]:
    """Return the offset and bytes of the complete lines that start in a block."""
    with open_file(block["uri"]) as stream:
        stream.seek(block["start"] - 1)
        stream.readline()
        offset = stream.tell()
        lines = stream.read(max(block["stop"] - offset, 0))
        if lines and not lines.endswith(b"\n"):
            lines += stream.readline()
    return offset, lines


def _count_records_by_quote_state(blocks: Iterator[dict]) -> Iterator[dict]:
    """Count each block's records for both initial states: outside and inside a quoted field."""
    record_regex = re.compile(RECORD_PATTERN.encode())
    for block in blocks:
        offset, lines = _read_lines(block)
        for quote_state, prefix in (("outside", b""), ("inside", b'"')):
            text = prefix + lines
            spans = [match.span() for match in record_regex.finditer(text)]
            block_spans = spans[len(prefix) :]
            block[quote_state] = {
                "first_record": (
                    offset + block_spans[0][0] - len(prefix) if block_spans else None
                ),
                "records": len(block_spans),
                "ends_in_quotes": int(bool(spans) and spans[-1][1] == len(text)),
            }
        yield block


def _record_ranges(files: DataFrame, block_bytes: int, total_bytes: int) -> DataFrame:
    """Split large files into record-aligned byte ranges, and count the records before each.

    Whether a block starts inside quotes depends on all preceding blocks. If both parses of a
    block end in the same quote state, that state is known; from there, only the number of blocks
    that flip the state matters. Window functions over one row per block can therefore select the
    correct parse.
    """
    starts = explode(sequence("body_start", "size_bytes", lit(block_bytes)))
    blocks = files.withColumn("start", starts).withColumn(
        "stop", col("start") + block_bytes
    )
    parse_stats = flat_map_rows(
        repartition_by_bytes(blocks, total_bytes),
        _count_records_by_quote_state,
        _BLOCK_SCHEMA,
    )

    file_window = Window.partitionBy("file_path").orderBy("start")
    running_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    from_outside = col("outside.ends_in_quotes")
    from_inside = col("inside.ends_in_quotes")
    known_parity = when(from_outside == from_inside, from_outside + col("turns"))
    last_known_parity = coalesce(
        last(known_parity, ignorenulls=True).over(running_window), lit(0)
    )
    starts_in_quotes = lag("state", default=0).over(file_window) == 1
    resolved_blocks = (
        parse_stats.withColumn(
            "turns", count_if(from_outside > from_inside).over(running_window)
        )
        .withColumn("state", (last_known_parity + col("turns")) % 2)
        .withColumn(
            "reading", when(starts_in_quotes, col("inside")).otherwise(col("outside"))
        )
        .filter("reading.records > 0")
    )
    return resolved_blocks.select(
        "uri",
        "file_path",
        "places",
        col("reading.first_record").alias("start"),
        coalesce(lead("reading.first_record").over(file_window), "size_bytes").alias(
            "stop"
        ),
        (F.sum("reading.records").over(running_window) - col("reading.records")).alias(
            "records_before"
        ),
    )


def _read_ranges(ranges: Iterator[dict]) -> Iterator[dict]:
    for byte_range in ranges:
        with open_file(byte_range["uri"]) as stream:
            stream.seek(byte_range["start"])
            yield {
                **byte_range,
                "content": stream.read(byte_range["stop"] - byte_range["start"]),
            }


def _parse_cells(chunks: DataFrame) -> DataFrame:
    """Split each chunk's ``content`` into records and select cells by the indexes in ``places``."""
    indexed_records = posexplode(
        split_csv_records(col("content").cast("string"))
    ).alias("index", "record")
    records = chunks.select("file_path", "places", "records_before", indexed_records)
    fields = records.withColumn("fields", csv_fields(col("record")))
    return fields.withColumn("cells", cell_texts("fields")).selectExpr(
        "file_path",
        "records_before + index + 1 AS record_number",
        *(
            f"get(cells, get(places, {i})) AS {name}"
            for i, name in enumerate(RECORD_COLUMNS)
        ),
    )


def _scan_whole_files(files: DataFrame, uris: list[str]) -> DataFrame:
    """Read whole files in the JVM and return their content after the header."""
    contents = scan_files(files.sparkSession, "binaryFile", uris)
    with_metadata = contents.join(broadcast(files), col("path") == col("uri"), "left")
    return with_metadata.selectExpr(
        "coalesce(file_path, raise_error('unlisted staging file ' || path)) AS file_path",
        "places",
        "0L AS records_before",
        "substr(content, body_start + 1) AS content",
    )


def _scan_lines(spark: SparkSession, uris: list[str]) -> DataFrame:
    """Return each line's ``value`` (without the LF), file ``uri`` and split ``start`` offset."""
    lines = scan_files(spark, "text", uris, lineSep="\n")
    return lines.selectExpr(
        "_metadata.file_path uri", "_metadata.file_block_start start", "value"
    )


def _find_line_delimited_files(files: DataFrame, uris: list[str]) -> list[str]:
    """Find files with no quoted line break and no trailing CR, which would be read as a CRLF."""
    line = col("value")
    record = regexp_extract(concat(line, lit("\n")), RECORD_PATTERN, 0)
    lines = _scan_lines(files.sparkSession, uris).withColumn(
        "id", monotonically_increasing_id()
    )
    splits = lines.groupBy("uri", "start").agg(
        bool_or(line.contains('"') & record.endswith("\n")).alias("breaks_in_quotes"),
        F.max(when(line.endswith("\r"), col("id")))
        .eqNullSafe(F.max("id"))
        .alias("ends_in_cr"),
        F.sum(octet_length(line) + 1).alias("bytes"),
    )
    # The text source strips the BOM. Any other size difference means the trailing LF is missing.
    ends_in_lf = (F.max("size_bytes") - F.sum("bytes")).isin(0, len(codecs.BOM_UTF8))
    is_line_delimited = ~bool_or("breaks_in_quotes") & (
        ends_in_lf | ~max_by("ends_in_cr", "start")
    )
    file_checks = splits.join(files, "uri").groupBy("uri").agg(is_line_delimited)
    return [uri for uri, line_delimited in file_checks.collect() if line_delimited]


def _scan_line_records(files: DataFrame, uris: list[str]) -> DataFrame:
    """Split and read line-delimited files in the JVM, returning one chunk per record."""
    non_empty = _scan_lines(files.sparkSession, uris).filter(
        ~col("value").isin("", "\r")
    )
    # IDs are consecutive within a split. Materialize so counting and numbering see the same IDs.
    lines = materialize(non_empty.withColumn("id", monotonically_increasing_id()))
    splits = lines.groupBy("uri", "start").agg(
        F.max("id").alias("last"), F.count("*").alias("n")
    )
    running_count = F.sum("n").over(Window.partitionBy("uri").orderBy("start"))
    id_offsets = splits.select(
        "uri", "start", (running_count - col("last")).alias("shift")
    )
    with_offsets = lines.join(
        materialize(id_offsets.join(files, "uri")), ["uri", "start"]
    )
    # Line 1 is the header.
    return with_offsets.filter("id + shift > 1").select(
        "file_path",
        "places",
        expr("id + shift - 2").alias("records_before"),
        concat("value", lit("\n")).cast("binary").alias("content"),
    )


def _plan_scans(
    files: DataFrame, uris: list[str]
) -> Iterator[tuple[DataFrame, list[str]]]:
    """Batch plain ``uris`` into scans, each paired with the ``files`` rows in its URI range."""
    sorted_uris = sorted(uris)
    for start in range(0, len(sorted_uris), MAX_SCANNED_FILES):
        batch_uris = sorted_uris[start : start + MAX_SCANNED_FILES]
        yield files.filter(
            col("uri").between(batch_uris[0], batch_uris[-1])
        ), batch_uris


def _fetch_record_ranges(
    files: DataFrame, block_bytes: int, total_bytes: int, max_file_bytes: int
) -> DataFrame:
    """Read record-aligned byte ranges in Python tasks."""
    is_large = col("size_bytes") > block_bytes
    ranges = files.filter(~is_large).selectExpr(
        "uri",
        "file_path",
        "places",
        "body_start start",
        "size_bytes stop",
        "0L records_before",
    )
    if max_file_bytes > block_bytes:
        ranges = ranges.unionByName(
            _record_ranges(files.filter(is_large), block_bytes, total_bytes)
        )
    schema = (
        "file_path string, places array<int>, records_before bigint, content binary"
    )
    return flat_map_rows(
        repartition_by_bytes(ranges, total_bytes), _read_ranges, schema
    )


def read_records(inspected: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Read the accepted files as ``file_path``, ``record_number`` and 28 string columns.

    Columns are resolved by name against each file's header. Missing values, including those
    absent from a short record, are null; all other text is preserved exactly. Files larger than
    ``block_bytes`` are read by multiple tasks.
    """
    column_indexes = transform(
        required_column_names(), lambda name: array_position("header", name) - 1
    )
    files = inspected.filter("accepted").select(
        "uri",
        "file_path",
        "size_bytes",
        "body_start",
        column_indexes.cast("array<int>").alias("places"),
    )
    listing = files.select("uri", "size_bytes", is_plain_uri()).collect()
    small_uris = [
        uri for uri, size, is_plain in listing if is_plain and size <= block_bytes
    ]
    large_uris = [
        uri for uri, size, is_plain in listing if is_plain and size > block_bytes
    ]
    line_delimited_uris = [
        uri
        for scan in _plan_scans(files, large_uris)
        for uri in _find_line_delimited_files(*scan)
    ]
    chunks = [_scan_whole_files(*scan) for scan in _plan_scans(files, small_uris)]
    chunks += [
        _scan_line_records(*scan) for scan in _plan_scans(files, line_delimited_uris)
    ]

    scanned_uris = {*small_uris, *line_delimited_uris}
    if sizes := [size for uri, size, _ in listing if uri not in scanned_uris]:
        is_small = is_plain_uri() & (col("size_bytes") <= block_bytes)
        remaining_files = files.filter(
            ~is_small & ~col("uri").isin(line_delimited_uris)
        )
        chunks.append(
            _fetch_record_ranges(remaining_files, block_bytes, sum(sizes), max(sizes))
        )
    return _parse_cells(
        reduce(DataFrame.union, chunks or [_scan_whole_files(files, [])])
    )


def read_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of every staging file in ``folder`` that has all the required columns."""
    return read_records(inspect_headers(list_staging(spark, folder)))


class StagingDelivery:
    """An idempotent write of records to the staging folder, keyed by ``name``.

    Files are written to a draft subfolder that loads ignore, then moved into staging once all are
    complete. The emptied draft folder remains as a commit marker, so a retry after a crash only
    finishes the move.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str | None = None):
        self._spark = spark
        self._folder = StoragePath(spark, folder)
        self._drafts = self._folder / "_deliveries" / (name or uuid.uuid4().hex)
        self._complete = self._drafts / "complete"

    def is_drafted(self) -> bool:
        return self._complete.exists()

    def draft(self, records: DataFrame) -> int:
        """Write ``records`` as UTF-8 CSV with a header, partitioned by ``run_id``.

        Each task writes its own files. A run without records produces no files. Returns the
        record count, which is observed during the write.
        """
        attempt_id = uuid.uuid4().hex
        observation = Observation()
        observed = records.observe(observation, F.count("*").alias("rows"))
        rows = observed.select("run_id", *RECORD_COLUMNS)
        writer = rows.write.partitionBy("run_id").options(**CSV_WRITE_OPTIONS)
        writer.option("maxRecordsPerFile", RECORDS_PER_FILE).csv(
            str(self._drafts / attempt_id)
        )
        self._complete.create_text(attempt_id)
        return observation.get["rows"]

    def release(self) -> None:
        """Move the draft files into staging as ``run_<run_id>_part-<unique>.csv``."""
        attempt_dir = str(self._drafts / self._complete.read_text())
        folder = str(self._folder)

        def move_to_staging(files: Iterator[dict]) -> Iterator[dict]:
            for file in files:
                run_dir, file_name = file["uri"].split("/")[-2:]
                move_file(
                    file["uri"],
                    f"{folder}/run_{run_dir.removeprefix('run_id=')}_{file_name}",
                )
                yield file

        listing = list_files(self._spark, attempt_dir, recursive=True)
        part_files = listing.filter(
            col("file_path").rlike(r"\A[^/]+/run_id=[^/]+/part-[^/]+\z")
        )
        # Hash partitioning keeps a file in the same task even if a retry finds some already moved.
        partitioned = part_files.repartition(
            self._spark.sparkContext.defaultParallelism, "uri"
        )
        flat_map_rows(partitioned, move_to_staging, "uri string").write.format(
            "noop"
        ).mode("append").save()


def write_staging(records: DataFrame, folder: str) -> int:
    """Append records with a ``run_id`` to the staging folder as new files; return the row count."""
    delivery = StagingDelivery(records.sparkSession, folder)
    count = delivery.draft(records)
    delivery.release()
    return count


def read_written_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``write_staging`` in ``folder`` as typed records with their ``run_id``."""
    folders = [folder] if StoragePath(spark, folder).exists() else []
    records = spark.read.csv(
        folders,
        ddl(RECORD_TYPES),
        pathGlobFilter="run_*_part-*.csv",
        **CSV_WRITE_OPTIONS,
    )
    run_id = regexp_extract("_metadata.file_name", "run_(.*)_part-", 1)
    return records.withColumn("run_id", run_id)
