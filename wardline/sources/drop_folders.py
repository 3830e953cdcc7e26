"""Load CSV files into a DataFrame of file contents, with the schema ``operators.drops`` expects.

Each reader takes ``opened``, a predicate on ``folder`` and ``file_name``. Files that do not match
are listed with an empty ``file_text`` and are never opened.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions import csv_text
from wardline.functions.columns import union_by_name, with_columns_evaluated_once
from wardline.runtime import materialize
from wardline.sources.storage import Storage, escape_glob, list_input_files, read_lines

# Files up to this size become one row. Larger ones are read in parallel and split into parts,
# preserving their records. Rows are kept small, as parsing takes ten times the raw text's memory.
WHOLE_FILE_BYTES = 2 << 20
LINES_PER_PART = 5_000


def read_site_roots(
    spark: SparkSession, parent: str, opened: Column | None = None
) -> DataFrame:
    """Read the files of multiple sites, laid out as ``<parent>/<site number>/<folder>/<file>``."""
    site_dir = _path_segment(-3)
    invalid_site_error = F.raise_error(
        F.concat(F.lit("A site's folder must be a number, not "), site_dir)
    )
    return _read_files(
        spark,
        parent,
        3,
        F.coalesce(site_dir.try_cast("bigint"), invalid_site_error),
        opened,
    )


def read_raw_root(
    spark: SparkSession, root: str, site_id: int = 0, opened: Column | None = None
) -> DataFrame:
    """Read the files of one site, laid out as ``<root>/<folder>/<file>``."""
    return _read_files(spark, root, 2, F.lit(site_id), opened)


def read_folder(
    spark: SparkSession, path: str, site_id: int = 0, opened: Column | None = None
) -> DataFrame:
    """Read the files in a single directory."""
    return _read_files(spark, path, 1, F.lit(site_id), opened)


def _read_files(
    spark: SparkSession, root: str, depth: int, site_id: Column, opened: Column | None
) -> DataFrame:
    """Read the files exactly ``depth`` levels below ``root``."""
    storage = Storage(spark)
    location = escape_glob(storage.require(root, "folder of CSV drops"))
    path_suffix = F.substring_index("path", "/", -depth)
    at_depth = F.col("path") == F.concat(F.lit(storage.plain(root) + "/"), path_suffix)
    path_columns = {"folder": _path_segment(-2), "file_name": _path_segment(-1)}

    # Predicates that use only file metadata are pushed down to the file listing.
    binary_files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location)
    )
    uri = F.col("_metadata.file_path")
    is_small = F.col("_metadata.file_size") <= WHOLE_FILE_BYTES
    with_metadata = binary_files.withColumns(
        {"uri": uri, "path": _uri_to_path(uri), "is_small": is_small}
    )
    selected_files = with_metadata.withColumns(path_columns).filter(
        at_depth if opened is None else at_depth & opened
    )
    files = selected_files.filter("is_small").selectExpr(
        "path", "string(content) AS file_text", "bigint(0) AS records_before"
    )
    if not (large_files := selected_files.filter("NOT is_small")).isEmpty():
        parts = _add_record_offsets(
            _align_to_record_boundaries(
                _pieces(read_lines(large_files, _decode_uri(F.col("uri"))))
            )
        )
        # Checkpoint because jobs read their files several times and splitting takes two shuffles.
        files = union_by_name(
            [files, materialize(parts.withColumn("path", _uri_to_path(F.col("path"))))]
        )

    # Scans skip empty files, but they still count as delivered.
    listed_paths = (
        list_input_files(binary_files)
        .select(_uri_to_path(F.col("uri")).alias("path"))
        .filter(at_depth)
    )
    unread_paths = materialize(listed_paths.subtract(selected_files.select("path")))
    return union_by_name([files, unread_paths]).select(
        site_id.cast("bigint").alias("site_id"),
        *(segment.alias(name) for name, segment in path_columns.items()),
        F.zeroifnull("records_before").alias("records_before"),
        F.coalesce("file_text", F.lit("")).alias("file_text"),
    )


def _uri_to_path(uri: Column) -> Column:
    """Return the decoded path of a URI, without scheme or host."""
    return _decode_uri(F.regexp_replace(uri, "^[^/]*:(?://[^/]*)?", ""))


def _decode_uri(uri: Column) -> Column:
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _path_segment(position: int) -> Column:
    return F.element_at(F.split("path", "/"), position)


def _pieces(lines: DataFrame) -> DataFrame:
    """Group consecutive lines into ``text`` chunks, ordered within each file by ``piece``."""
    numbered_lines = lines.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line_no"),
        F.concat("value", F.lit("\n")).alias("line"),
    )
    chunk_id = F.call_function("div", F.col("line_no"), F.lit(LINES_PER_PART))
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    return numbered_lines.groupBy(
        "path", F.struct("block", chunk_id.alias("run")).alias("piece")
    ).agg(F.array_join(sorted_lines["line"], "").alias("text"))


def _align_to_record_boundaries(chunks: DataFrame) -> DataFrame:
    """Regroup chunks into parts that contain whole records and start with the file's header."""
    text = F.col("text")
    continuation_length = (
        F.length(csv_text.first_record(F.concat(F.lit('"'), text))) - 1
    )
    with_split_offset = chunks.join(
        _resolve_chunk_start_states(chunks), ["path", "piece"]
    ).withColumn("cut", F.when(F.col("opens_inside"), continuation_length).otherwise(0))

    # When a record spans chunks, assign its continuation to the part where the record started.
    head = F.struct(
        F.col("earlier_part").alias("part"), F.left(text, "cut").alias("text")
    )
    tail_with_header = F.concat_ws("\n", "header", F.substr(text, F.col("cut") + 1))
    tail = F.struct(F.col("part"), tail_with_header.alias("text"))
    fragments = with_split_offset.select(
        "path", "piece", F.inline(F.array(head, tail))
    ).dropna(subset="part")
    sorted_fragments = F.sort_array(F.collect_list(F.struct("piece", "text")))
    return fragments.groupBy("path", "part").agg(
        F.array_join(sorted_fragments["text"], "").alias("file_text")
    )


def _add_record_offsets(parts: DataFrame) -> DataFrame:
    """Replace ``part`` with ``records_before``, the count of valid records earlier in the file."""
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    text = csv_text.without_byte_order_mark(F.col("file_text"))
    with_width = with_columns_evaluated_once(
        parts, width=csv_text.cell_count(csv_text.first_record(text))
    )
    valid_records = F.filter(
        csv_text.data_records(text),
        lambda r: csv_text.cell_count(r) <= with_width.width,
    )
    counts = with_width.select("path", "part", F.size(valid_records).alias("records"))
    offsets = counts.select(
        "path", "part", F.sum("records").over(preceding_window).alias("records_before")
    )
    return parts.join(offsets, ["path", "part"]).drop("part")


def _resolve_chunk_start_states(chunks: DataFrame) -> DataFrame:
    """Determine whether each chunk starts inside a quoted field, plus its header and part numbers.

    The quote state depends on all preceding text in the file. Each chunk is therefore evaluated
    for both start states in parallel, and only the transitions, one small row per chunk, are
    composed in file order. Chunks after an unterminated quote are not assigned to a part, because
    only the first line of that record is reported.
    """
    text = F.col("text")
    with_open_quote = F.concat(F.lit('"'), text)
    transitions = chunks.select(
        "path",
        "piece",
        csv_text.ends_inside_quotes(text).cast("int").alias("from_outside"),
        csv_text.ends_inside_quotes(with_open_quote).cast("int").alias("from_inside"),
        (
            F.length(csv_text.first_record(with_open_quote)) < F.length(with_open_quote)
        ).alias("ends_open_record"),
        csv_text.first_record(text).alias("first_record"),
    )
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    # A chunk preserves, flips or resets the quote state. The start state is therefore the value
    # of the last reset, inverted once for each flipping chunk since.
    last_reset = F.last(
        F.when(from_outside == from_inside, from_outside - F.col("flips")),
        ignorenulls=True,
    )
    starts_in_quotes = (
        F.zeroifnull(last_reset.over(preceding_window)) + F.col("flips")
    ) % 2 == 1
    starts_part = ~F.col("opens_inside") | F.col("ends_open_record")
    preceding_part_count = F.count_if(starts_part).over(preceding_window)
    last_closing_chunk = F.max(F.when(F.col("ends_open_record"), F.col("piece")))
    is_terminated = F.col("piece") <= last_closing_chunk.over(
        Window.partitionBy("path")
    )
    return (
        transitions.withColumn(
            "flips", F.count_if(from_outside > from_inside).over(preceding_window)
        )
        .withColumn("opens_inside", starts_in_quotes)
        .select(
            "path",
            "piece",
            "opens_inside",
            F.first("first_record", ignorenulls=True)
            .over(preceding_window)
            .alias("header"),
            F.when(
                F.col("opens_inside") & is_terminated, preceding_part_count - 1
            ).alias("earlier_part"),
            F.when(starts_part, preceding_part_count).alias("part"),
        )
    )
