"""Read CSV files of any size as text chunks of bounded size.

Quoted line breaks make CSV hard to split: a task that starts in the middle of a file cannot tell
whether it is inside a quoted field. Small files are therefore read whole, without a shuffle. Large
files are read in parallel as chunks of lines. Each chunk is scanned for both possible starting
quote states, and a window over these small summaries resolves the actual state. Chunks are then
aligned to record boundaries and prefixed with their file's header. Both paths yield the same
records.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    inline,
    lag,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nvl,
    octet_length,
    sort_array,
    struct,
    substr,
    when,
    zeroifnull,
)

from cardsieve.functions import csv_text
from cardsieve.operators.skew import join_lookup
from cardsieve.runtime import checkpoint
from cardsieve.sources.folders import small_file_reader
from cardsieve.sources.records import FILE

CSV_TEXT = "csv_text"

WHOLE_FILE_BYTES = 32 * 1024 * 1024
CHUNK_LINES = 10_000


def read_csv_texts(
    spark: SparkSession,
    folder: str,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    chunk_lines: int = CHUNK_LINES,
) -> DataFrame:
    """Read a folder as (`file`, `csv_text`): one row per small file, several per large file."""
    path = col("_metadata.file_path")
    is_large = col("_metadata.file_size") > whole_file_bytes
    small_files = (
        small_file_reader(spark)
        .text(folder, wholetext=True, recursiveFileLookup=True)
        .filter(~is_large)
        .select(path.alias(FILE), col("value").alias(CSV_TEXT))
    )
    lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).filter(
        is_large
    )
    if lines.isEmpty():
        return small_files
    return small_files.union(
        _prepend_headers(_align_to_record_boundaries(_chunk_lines(lines, chunk_lines)))
    )


def _chunk_lines(lines: DataFrame, chunk_lines: int) -> DataFrame:
    """Concatenate consecutive lines into chunks; `chunk` is the sort key within each file."""
    numbered = lines.select(
        col("_metadata.file_path").alias(FILE),
        col("_metadata.file_size").alias("file_size"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
        concat("value", lit("\n")).alias("text"),
    )
    chunk_key = struct("block", expr(f"line div {chunk_lines}").alias("run"))
    chunked = numbered.withColumn("chunk", chunk_key)
    return checkpoint(_concat_texts(chunked, ["file_size", "chunk"], "line"))


def _concat_texts(df: DataFrame, group_cols: list[str], order_col: str) -> DataFrame:
    sorted_texts = sort_array(collect_list(struct(order_col, "text")))
    return df.groupBy(FILE, *group_cols).agg(
        array_join(sorted_texts["text"], "").alias("text")
    )


def _align_to_record_boundaries(chunks: DataFrame) -> DataFrame:
    """Move each chunk's leading partial record to the chunk where that record starts."""
    text = col("text")
    quote_prefixed = concat(lit('"'), text)
    chunk_summaries = chunks.select(
        FILE,
        "chunk",
        "file_size",
        octet_length(text).alias("n_bytes"),
        length(text).alias("length"),
        csv_text.has_unpaired_quote(text).alias("can_close"),
        csv_text.ends_inside_quotes(text).cast("int").alias("opens"),
        csv_text.ends_inside_quotes(quote_prefixed).cast("int").alias("stays_open"),
        (csv_text.first_record_length(quote_prefixed) - 1).alias("rest_of_record"),
    )
    # If `opens` equals `stays_open`, a chunk's final quote state is independent of its initial one.
    # From the last such chunk on, each `opens` toggles the state. Windows see one small row per chunk.
    file_window = Window.partitionBy(FILE)
    running_window = file_window.orderBy("chunk")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    opens = col("opens")
    chunk = col("chunk")
    head_len = col("head")
    flips_before_reset = F.max(when(opens == col("stays_open"), col("flips") - opens))
    ends_in_quotes = (
        col("flips") - zeroifnull(flips_before_reset.over(running_window))
    ) % 2 == 1
    # An unclosed quote invalidates only its own record and does not extend over later lines.
    is_closed_later = chunk <= F.max(when(col("can_close"), chunk)).over(file_window)
    starts_in_quotes = lag("ends_inside").over(running_window) & is_closed_later
    # A newline was appended to every line. The file size shows whether the last line originally had
    # one, allowing for an optional three-byte BOM, which Spark's reader strips.
    lacks_final_newline = (F.sum("n_bytes").over(file_window) - col("file_size")).isin(
        1, 1 - 3
    )
    trim_len = (lacks_final_newline & (chunk == F.max(chunk).over(file_window))).cast(
        "int"
    )
    boundaries = (
        chunk_summaries.withColumn("flips", F.sum(opens).over(running_window))
        .withColumn("ends_inside", ends_in_quotes)
        .withColumn(
            "head", when(starts_in_quotes, nvl("rest_of_record", "length")).otherwise(0)
        )
        .withColumn(
            "owner", F.max(when(head_len < col("length"), chunk)).over(preceding_window)
        )
        .select(FILE, "chunk", "head", "owner", (col("length") - trim_len).alias("end"))
    )
    original_text = left(text, col("end"))
    head_and_tail = array(
        struct(
            col("owner").alias("piece"), left(original_text, head_len).alias("text")
        ),
        struct(chunk.alias("piece"), substr(original_text, head_len + 1).alias("text")),
    )
    parts = chunks.join(boundaries, [FILE, "chunk"]).select(
        FILE, "chunk", inline(head_and_tail)
    )
    return checkpoint(_concat_texts(parts.filter(text != ""), ["piece"], "chunk"))


def _prepend_headers(chunks: DataFrame) -> DataFrame:
    """Prepend each file's header to every chunk after the one that contains it."""
    headers = checkpoint(
        chunks.select(FILE, "piece", csv_text.first_record(col("text")).alias("record"))
        .filter(col("record").isNotNull())
        .groupBy(FILE)
        .agg(
            F.min("piece").alias("first_piece"),
            min_by("record", "piece").alias("header"),
        )
    )
    header_prefix = when(col("piece") > col("first_piece"), col("header"))
    return join_lookup(chunks, headers, [FILE], spread_by="piece").select(
        FILE, concat_ws("\r\n", header_prefix, "text").alias(CSV_TEXT)
    )
