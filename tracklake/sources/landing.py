"""Read and write the landing folder of single-line or multiline JSON playlist files.

Documents come from a file's first JSON value, which must be an object or an array of objects.
Trailing text is ignored. A blank file yields no documents. Any other file is malformed and yields
one all-null document, so that it is still recorded in bronze.

Jobs operate on a DataFrame of files (``schemas.FILES_SCHEMA``), which may come from a folder, a
file stream or an archive table.
"""

import uuid
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tracklake.errors import LakeError
from tracklake.functions.keys import quote_identifier
from tracklake.schemas import DOCUMENT_SCHEMA, STRING, extend_schema
from tracklake.session import scan_with_settings
from tracklake.sources.filesystem import Location

WHITESPACE = " \t\r\n"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
WRITABLE_SCHEMES = ("file", "hdfs", "viewfs", "s3a", "gs", "abfs", "abfss")

FOLDER_SCAN_SETTINGS = {
    # Landing files are small. With the default 4 MB open cost, a task would read only 32 of them.
    "spark.sql.files.openCostInBytes": "16k",
    # Cap the partition size so that a larger folder gets more tasks rather than longer ones.
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.sources.ignoreDataLocality": "true",
    # Exports have no Hadoop checksum files, and the lookup fails if a file name contains a colon.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def read_folder(
    spark: SparkSession, folder: str, *, with_empty_files: bool = False
) -> DataFrame:
    """Read a folder as one row per file, in partitions of up to 128 MiB.

    Spark scans skip zero-byte files. These contain no documents, so only jobs that account for
    every file need ``with_empty_files``, which costs one metadata lookup per empty file.
    """

    def scan(session: SparkSession) -> DataFrame:
        return _decode_binary_files(session.read.format("binaryFile").load(folder))

    files = scan_with_settings(spark, FOLDER_SCAN_SETTINGS, scan)
    return files.union(_list_empty_files(files, folder)) if with_empty_files else files


def stream_folder(spark: SparkSession, folder: str, batch_bytes: int) -> DataFrame:
    """Stream a folder's files as they arrive, in micro-batches of about ``batch_bytes``."""

    def scan(session: SparkSession) -> DataFrame:
        reader = session.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
        # A late-arriving export may keep its old modification time and must still be read.
        return _decode_binary_files(
            reader.load(folder, maxFileAge="36500d", maxBytesPerTrigger=batch_bytes)
        )

    return scan_with_settings(spark, FOLDER_SCAN_SETTINGS, scan)


def write_folder(files: DataFrame, folder: str) -> None:
    """Write each row of ``files`` as a file in ``folder``. Task retries are idempotent.

    Tasks write through PyArrow, which takes its credentials from the executors' environment.
    """
    default_fs = files.sparkSession._jsc.hadoopConfiguration().get("fs.defaultFS")
    if (
        scheme := urlsplit(folder).scheme or urlsplit(default_fs).scheme
    ) not in WRITABLE_SCHEMES:
        raise LakeError(
            f"files can be unpacked to {', '.join(WRITABLE_SCHEMES)}, not to {scheme}"
        )
    target = Location.of(files.sparkSession, folder)
    target.make_folder()
    uri = target.uri.replace("s3a://", "s3://", 1)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = FileSystem.from_uri(uri)
        temp_path = f"{base_path}/.{uuid.uuid4().hex}"
        for batch in batches:
            for name, content in zip(*batch.columns):
                if "/" in name.as_py():
                    raise ValueError(f"{name} is not a plain file name")
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                filesystem.move(temp_path, f"{base_path}/{name.as_py()}")
        return iter(())

    write_df = files.select("file_name", "content").mapInArrow(
        write_files, "file_name string"
    )
    write_df.write.format("noop").mode("append").save()


def first_non_whitespace_char() -> Column:
    """Return a file's first non-whitespace character, or an empty string for a blank file."""
    return F.substring(F.ltrim("content", F.lit(WHITESPACE)), 1, 1)


def parse_files(files: DataFrame, schema: StructType = DOCUMENT_SCHEMA) -> DataFrame:
    """Parse each file into a ``documents`` array column, which is null if blank or malformed.

    Spark returns partial results for a malformed object, which must not count as a document. The
    corrupt record column flags these, so a valid object is parsed only once. Arrays have no such
    column, and a type mismatch, which only nulls the value, also populates it. Those cases are
    validated by a second parse with an empty schema, which cannot return partial results.
    """
    parse_schema = extend_schema(schema, _damage=STRING)
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_damage"}
    first_char = F.col("_opening")
    parsed_df = files.withColumn("_opening", first_non_whitespace_char()).withColumns(
        {
            "_object": F.when(
                first_char == "{", F.from_json("content", parse_schema, options)
            ),
            "_array": F.when(
                first_char == "[",
                F.from_json("content", ArrayType(parse_schema), options),
            ),
        }
    )
    is_well_formed = F.from_json(
        "content", ArrayType(StructType()), STRICT_JSON_OPTIONS
    ).isNotNull()
    is_valid_object = F.isnotnull("_object") & (
        F.isnull("_object._damage") | is_well_formed
    )
    is_valid_array = F.forall("_array", F.isnotnull) & is_well_formed
    documents = F.when(is_valid_object, F.array("_object")).when(
        is_valid_array, F.col("_array")
    )
    return parsed_df.select(*files.columns, documents.alias("documents"))


def read_documents(files: DataFrame, schema: StructType = DOCUMENT_SCHEMA) -> DataFrame:
    """Return one row per document with its file name, arrival time and ``position`` in the file."""
    parsed_df = parse_files(files.filter(first_non_whitespace_char() != ""), schema)
    documents = parsed_df.selectExpr(
        "file_name",
        "modified_at",
        "posexplode(coalesce(documents, array(NULL))) AS (position, document)",
    )
    fields = [f"document.{quote_identifier(name)}" for name in schema.names]
    return documents.selectExpr(*fields, "file_name", "modified_at", "position")


def _list_empty_files(files: DataFrame, folder: str) -> DataFrame:
    """Return the zero-byte files that the scan lists but skips. The full listing stays in the JVM."""
    spark = files.sparkSession
    jvm = spark._jvm
    location = Location.of(spark, folder)
    input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files._jdf.inputFiles()
    )
    uris = spark._jsparkSession.createDataset(input_files, jvm.Encoders.STRING())
    name = (
        "url_decode(replace(substring_index(value, '/', -1), '+', '%2B')) AS file_name"
    )
    skipped_df = (
        DataFrame(uris.toDF(), spark)
        .selectExpr(name)
        .join(files, "file_name", "left_anti")
    )
    empty_files = [
        (name, location.child(name).modified())
        for (name,) in skipped_df.toLocalIterator()
    ]
    empty_files_df = spark.createDataFrame(
        empty_files, "file_name string, millis bigint"
    )
    return empty_files_df.selectExpr("file_name", "timestamp_millis(millis)", "''")


def _decode_binary_files(binary_files: DataFrame) -> DataFrame:
    return binary_files.selectExpr(
        "substring_index(path, '/', -1) AS file_name",
        "modificationTime AS modified_at",
        "CAST(content AS STRING) AS content",
    )
