"""Write pages to WARC files and read them back, reassembling segmented records.

A large record is stored as a first segment plus continuation records, which may span several files.
The reader groups segments by origin ID, sorts them by segment number, validates the total length
and decodes the chunked transfer encoding. Unsegmented records are never shuffled.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from relval.execution import scratch_table
from relval.llm import warc_format
from relval.llm.frames import SLICE_ROWS, SLICE_SIZE, text_or_empty, join_lookup_columns
from relval.llm.warc_format import MalformedDataError, number, payload_digest, record_id
from relval.sources.files import StorageFolder

_METADATA_SCHEMA = "file string, record_id string, record_type string, url string, page_id long, refers_to_id string"
_SEGMENT_SCHEMA = f"""{_METADATA_SCHEMA}, stated_digest string, is_http boolean, problem string, block binary,
    origin_id string, segment long, total_length long"""
_RECORD_SCHEMA = (
    f"{_METADATA_SCHEMA}, payload_bytes long, payload_digest string, problem string"
)
# Characters that don't need percent-encoding in a URI.
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"


def _flat_map(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], schema: str, size_column: str
) -> DataFrame:
    """Flat-map ``func`` over the rows, limiting each output batch by the total bytes in ``size_column``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                for result in (
                    result
                    for row in batch.slice(start, SLICE_ROWS).to_pylist()
                    for result in func(row)
                ):
                    buffer.append(result)
                    buffer_bytes += len(result.get(size_column) or b"")
                    if buffer_bytes >= SLICE_SIZE or len(buffer) >= SLICE_ROWS:
                        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                        buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_batches, schema)


def _build_page_records(
    page: dict, warc_date: str, segment_bytes: int, chunk_bytes: int
) -> Iterable[bytes]:
    page_key = page["name"]
    original_key = page["original"] or page["name"]
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id(
            page_key, warc_date, digest := payload_digest(page["payload"])
        ),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page_key["url"] or "about:blank", _URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_key["page_id"],
        "Content-Type": warc_format.HTTP_RESPONSE,
    }
    if page_key == original_key:
        block = warc_format.HTTP_HEAD + warc_format.encode_chunked(
            page["payload"], chunk_bytes
        )
        return warc_format.segments(fields, block, segment_bytes)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": warc_format.REVISIT_PROFILE,
        "WARC-Refers-To": record_id(original_key, warc_date, digest),
    }
    return [warc_format.record(fields, warc_format.HTTP_HEAD)]


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    segment_bytes: int = 2**14,
    chunk_bytes: int = 2**12,
    file_bytes: int = 2**26,
    captured_at: datetime | None = None,
) -> None:
    """Write a record per row of ``pages`` (page_id, url, html) to ``.warc.gz`` files in a new ``output_dir``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID becomes the
    response record and the others become revisit records that refer to it. Ties go to the larger URL, and
    duplicate rows produce identical records. Null html becomes an empty payload, a null URL becomes
    ``about:blank``, and a null ID sorts lowest. Blocks longer than ``segment_bytes`` are segmented, so no
    file is much larger than ``file_bytes`` before compression. Other columns are ignored, and an empty
    input produces an archive with no records.
    """
    if not 0 < segment_bytes <= 2**23 or chunk_bytes < 1:
        raise ValueError(
            "Chunks need at least a byte, and segments from one byte to 8 MiB"
        )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    page_key = F.struct(
        F.col("page_id").cast("long").alias("page_id"),
        text_or_empty("url").alias("url"),
    )
    pages = pages.select(
        page_key.alias("name"), text_or_empty("html").cast("binary").alias("payload")
    )
    payload_hash = F.unhex(F.sha2("payload", 256))
    duplicate_payloads = (
        pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy(payload_hash.alias("key"))
        .agg(F.max("name").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )

    def build_gzip_members(page: dict) -> Iterator[dict]:
        for record in _build_page_records(page, warc_date, segment_bytes, chunk_bytes):
            for start in range(0, len(record), 2**24 - 1):
                yield {
                    "member": zlib.compress(
                        record[start : start + 2**24 - 1], 1, wbits=31
                    )[:-1]
                }

    # Spark's text writer passes bytes through and commits files safely when tasks fail or run twice. It always
    # appends a line separator, so use that for the trailing zero byte of each gzip member (under 16 MiB).
    with_original = join_lookup_columns(
        pages,
        payload_hash,
        duplicate_payloads,
        lambda row: {"original": row["original"]},
    )
    members = _flat_map(
        with_original, build_gzip_members, "member binary", "member"
    ).select(F.col("member").cast("string"))
    writer = members.write.option(
        "maxRecordsPerFile", max(file_bytes // segment_bytes, 1)
    )
    writer.text(output_dir, compression="none", lineSep="\0")
    storage = StorageFolder(pages.sparkSession, output_dir)
    for part_file in storage.glob("part-*.txt"):
        storage.rename(part_file, part_file.removesuffix(".txt") + ".warc.gz")


def _read_raw_records(file: dict) -> Iterator[dict]:
    """Yield a file's raw records, followed by a ``problem`` row if parsing fails before the end of the file."""
    try:
        for fields, block in warc_format.parse_records(file["content"]):
            yield {
                "is_segment": "warc-segment-number" in fields,
                "file": file["path"],
                "record_id": fields.get("warc-record-id"),
                "record_type": fields.get("warc-type"),
                "url": fields.get("warc-target-uri"),
                "page_id": number(fields.get("page-id")),
                "refers_to_id": fields.get("warc-refers-to"),
                "stated_digest": fields.get("warc-payload-digest"),
                "is_http": fields.get("content-type", "").startswith(
                    "application/http"
                ),
                "block": block,
                "origin_id": fields.get(
                    "warc-segment-origin-id", fields.get("warc-record-id")
                ),
                "segment": number(fields.get("warc-segment-number")),
                "total_length": number(fields.get("warc-segment-total-length")),
            }
    except MalformedDataError as error:
        yield {"is_segment": False, "file": file["path"], "problem": str(error)}


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Reassemble one record per first segment. Orphaned continuations produce a row with ``problem`` set."""
    header = F.struct(
        *StructType.fromDDL(_METADATA_SCHEMA).names, "stated_digest", "is_http"
    )
    is_contiguous = F.col("parts.segment") == F.sequence(
        F.lit(1).cast("long"), F.size("parts").cast("long")
    )
    expected_length = F.element_at("parts.total_length", -1)
    problem = F.when(
        ~is_contiguous | expected_length.isNull(), "missing or conflicting segments"
    ).when(expected_length != F.length("block"), "wrong total length")
    return (
        # Deduplicate segments first so that a group is never larger than one record.
        segments.groupBy("origin_id", "segment", "total_length", "block")
        .agg(F.min(header).alias("head"), F.count("*").alias("copies"))
        .groupBy("origin_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("segment", "total_length", "block"))
            ).alias("parts"),
            F.min_by("head", "segment").alias("head"),
            F.min_by("copies", "segment").cast("int").alias("copies"),
        )
        .withColumn(
            "block",
            F.concat_ws("", F.col("parts.block").cast("array<string>")).cast("binary"),
        )
        .select(
            "head.*",
            "block",
            problem.alias("problem"),
            F.explode(F.array_repeat(F.lit(True), "copies")),
        )
        .drop("col")
    )


def _extract_payload(record: dict) -> dict:
    """Add the block's payload to the record, validating it against the declared Base32 SHA-1 digest, if any."""
    if record.get("problem") or record["record_type"] == "revisit":
        return record
    try:
        payload = (
            warc_format.extract_http_payload(record["block"])
            if record["is_http"]
            else record["block"]
        )
    except MalformedDataError as error:
        return record | {"problem": str(error)}
    digest = payload_digest(payload)
    algorithm, _, expected = (record["stated_digest"] or "").upper().partition(":")
    problem = (
        "wrong payload digest"
        if algorithm == "SHA1" and len(expected) == 32 and expected != digest
        else None
    )
    return record | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
        "problem": problem,
    }


def read_archives(
    spark: SparkSession, input_dir: str, payloads: bool = True
) -> DataFrame:
    """Read complete records from the ``.warc`` and ``.warc.gz`` files in ``input_dir``, without splitting files.

    Each record has ``file``, ``record_id``, ``record_type``, ``url``, ``page_id`` and ``refers_to_id``.
    Non-revisit records also have ``payload``, ``payload_bytes`` and ``payload_digest``. Corruption is
    always reported in ``problem``, either on the record that failed validation or on an extra row for
    a file that could not be fully read. If ``payloads`` is false, payloads are still decoded and
    validated, but the ``payload`` column is omitted.
    """

    def read_segments(file: dict) -> Iterator[dict]:
        return (record for record in _read_raw_records(file) if record["is_segment"])

    def read_unsegmented_records(file: dict) -> Iterator[dict]:
        return (
            _extract_payload(record)
            for record in _read_raw_records(file)
            if not record["is_segment"]
        )

    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    files = reader.load(input_dir).select("path", "content")
    schema = f"{_RECORD_SCHEMA}, payload binary" if payloads else _RECORD_SCHEMA
    reassembled = _reassemble_segments(
        _flat_map(files, read_segments, _SEGMENT_SCHEMA, "block")
    )
    decoded = _flat_map(
        reassembled, lambda record: [_extract_payload(record)], schema, "payload"
    )
    return _flat_map(files, read_unsegmented_records, schema, "payload").union(decoded)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response, copying the payload columns and adding the response's page ID as ``refers_to``.

    Drop ``payload`` from the input if only its size and digest are needed. A revisit with no matching
    response is flagged in ``problem``.
    """
    records = scratch_table(records)
    inherited_columns = [
        name
        for name in ("payload", "payload_bytes", "payload_digest", "problem")
        if name in records.columns
    ]
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit)
    responses = non_revisits.selectExpr(
        "record_id AS response_id", "page_id AS refers_to", *inherited_columns
    )
    # Materialize the responses as a plain table so Spark can split skewed join partitions when one has many revisits.
    responses = scratch_table(responses.dropDuplicates(["response_id"]))
    revisits = (
        records.where(is_revisit)
        .drop(*inherited_columns)
        .join(responses, F.col("refers_to_id") == F.col("response_id"), "left")
        .withColumn(
            "problem",
            F.when(F.col("response_id").isNull(), "missing response").otherwise(
                F.col("problem")
            ),
        )
        .drop("response_id")
    )
    return non_revisits.unionByName(revisits, allowMissingColumns=True)
