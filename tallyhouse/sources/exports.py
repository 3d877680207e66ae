"""Read and write CSV exports, preserving source row order.

An export is `<folder>/<table>.csv`: either a single file or a directory of part files ordered by
name. The directory may also use Hive-style partition naming, `<column>=<table>.csv`.
`folders` is a path or a glob pattern, so multiple drop folders can be loaded in one job.

The text is scanned once. State that depends on earlier input splits (a line's number and whether
it starts inside quotes) is derived from running sums over one summary row per split.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    url_decode,
    when,
    xxhash64,
)

from tallyhouse.functions.csv import is_well_formed, join_fields
from tallyhouse.functions.measures import as_flag, or_zero
from tallyhouse.functions.text import delete, remove_suffix
from tallyhouse.operators.ordered import with_preceding_aggregates
from tallyhouse.schemas import SRC_ORDER, TableSpec
from tallyhouse.sources import files
from tallyhouse.sources.scratch import materialize, create_small_df

_SPLIT_KEYS = ["file", "split_start"]
_LINES_SCHEMA = "folder string, export long, src_order long, is_header boolean, line string, fits boolean"


def export_file_name(spec: TableSpec) -> str:
    return f"{spec.name}.csv"


def export_glob(folders: str, spec: TableSpec) -> str:
    return f"{folders}/{{{export_file_name(spec)},*={export_file_name(spec)}}}"


def _simplify_glob(folders: str) -> str:
    """Return a glob pattern of the same depth that uses only `*` wildcards."""
    return re.sub(
        r"\{([^,}]*)[^}]*\}|[?\[]", r"*\1", re.sub(r"\\.", "_", folders)
    ).rstrip("/")


def _folder_name_depth(folders: str) -> int:
    """Return the number of path segments in a drop folder's name.

    The name starts at the first wildcard, which keeps `jan/drop` distinct from `feb/drop`.
    """
    return _simplify_glob(folders).partition("*")[2].count("/") + 1


def list_drop_folders(spark: SparkSession, folders: str) -> DataFrame:
    """Return the name of each matching `folder` that contains at least one file."""
    if not files.matches_any(spark, folders):
        return create_small_df(spark, [], "folder string")
    depth = files.depth(spark, _simplify_glob(folders))
    name_depth = _folder_name_depth(folders)
    segments = split(regexp_replace("path", "^[^:/]+:(//[^/]*)?/", ""), "/")
    file_listing = spark.read.load(folders, "binaryFile", recursiveFileLookup=True)
    folder_name = array_join(F.slice(segments, depth - name_depth + 1, name_depth), "/")
    return (
        file_listing.filter(size(segments) > depth)
        .select(folder_name.alias("folder"))
        .distinct()
    )


def with_file_metadata(df: DataFrame) -> DataFrame:
    """Add each row's source file path and split offset to a batch or streaming file scan."""
    return df.withColumns(
        {
            "file": col("_metadata.file_path"),
            "split_start": col("_metadata.file_block_start"),
        }
    )


def _line_without_cr() -> Column:
    return remove_suffix(col("value"), "\r")


def _is_well_formed_line(spec: TableSpec) -> Column:
    return is_well_formed(_line_without_cr(), len(spec.data_columns))


def _sum_preceding(column: Column | str, window: WindowSpec) -> Column:
    return or_zero(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def _with_preceding_count(rows: DataFrame, name: str, flag: Column) -> DataFrame:
    """Add a count of preceding rows in the partition whose `flag` is 1, avoiding a window shuffle.

    Flagged rows are duplicated and row IDs reassigned. The difference between the new ID and the
    original one in `read` is the count.
    """
    exploded = rows.withColumn("copy", explode(sequence(lit(0), flag.cast("int"))))
    with_count = exploded.withColumn(name, monotonically_increasing_id() - col("read"))
    return with_count.filter(col("copy") == 0).drop("copy")


def _with_quote_state(text_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add a row ID (`read`) and the quote state accumulated over preceding lines in the partition.

    `odd_seen` counts lines with an odd number of quotes. `inside_seen` counts lines that start
    inside quotes, assuming the partition's first line doesn't.
    """
    quote_count = octet_length("value") - octet_length(delete(col("value"), '"'))
    lines = text_df.withColumns(
        {"read": monotonically_increasing_id(), "odd_quotes": quote_count % 2}
    )
    lines = _with_preceding_count(lines, "odd_seen", col("odd_quotes"))
    lines = _with_preceding_count(lines, "inside_seen", col("odd_seen") % 2)
    return lines.withColumn("fits", _is_well_formed_line(spec))


def _compute_split_offsets(
    lines: DataFrame, folders: str, spec: TableSpec, multiline: bool
) -> DataFrame:
    """Return each input split's export and its line-number and quote-parity offsets."""
    folder_path = regexp_extract(
        "file", rf"(.*)/([^/]*=)?{re.escape(export_file_name(spec))}(/|$)", 1
    )
    splits = lines.groupBy(_SPLIT_KEYS).agg(
        count("*").alias("lines"),
        F.sum("odd_quotes").alias("odd_lines"),
        F.min("read").alias("first_read"),
        F.min("odd_seen").alias("first_odd_seen"),
        min_by("odd_quotes", "read").alias("first_is_odd"),
        min_by(xxhash64("value"), "read").alias("first_line"),
    )
    splits = splits.withColumns(
        {"all": lit(0), "path": folder_path, "name_length": length("file")}
    )
    sort_keys = ["name_length", *_SPLIT_KEYS]
    export_window = Window.partitionBy("path")
    ordered_window = export_window.orderBy(sort_keys)
    if "*" in _simplify_glob(folders):
        with_offsets = with_preceding_aggregates(
            splits, ["all"], ["path", *sort_keys], sums={"before": col("lines")}
        )
    else:
        with_offsets = splits.withColumn(
            "before", _sum_preceding("lines", ordered_window)
        )

    starts_later_part = (col("split_start") == 0) & (
        row_number().over(ordered_window) > 1
    )
    repeats_header = starts_later_part & (
        col("first_line") == first("first_line").over(ordered_window)
    )
    start_line = col("before") + 1
    odd_seen_at_start = col("first_odd_seen") + col("skipped") * col("first_is_odd")
    folder_name = substring_index("path", "/", -_folder_name_depth(folders))
    return with_offsets.withColumn(
        "skipped", as_flag(repeats_header & multiline)
    ).select(
        *_SPLIT_KEYS,
        url_decode(replace(folder_name, lit("+"), lit("%2B"))).alias("folder"),
        F.min(start_line).over(export_window).alias("export"),
        (col("first_read") + col("skipped")).alias("first_kept"),
        (start_line - col("first_read") - F.sum("skipped").over(ordered_window)).alias(
            "shift"
        ),
        (_sum_preceding("odd_lines", ordered_window) - odd_seen_at_start).alias(
            "odd_shift"
        ),
        F.sum("odd_lines").over(export_window).alias("odd_in_export"),
    )


def _merge_multiline_records(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Reassemble multiline records in exports whose quoting is valid throughout.

    Each line is validated first, after adding the quotes that open or close on other lines. A stray
    quote therefore leaves the export's lines unmerged instead of merging the rest into one record.
    """
    continuation_flag = col("continues")
    ends_in_quotes = continuation_flag != col("odd_quotes")
    closed_line = when(ends_in_quotes, concat("value", lit('"'))).otherwise(
        _line_without_cr()
    )
    inside_count = col("inside_seen")
    prior_continuations = when(col("odd_shift") % 2 == 0, inside_count).otherwise(
        col("read") - inside_count
    )
    annotated = (
        lines.withColumn("continues", (col("odd_seen") + col("odd_shift")) % 2)
        .withColumn("is_piece", (continuation_flag == 1) | ends_in_quotes)
        .withColumn("joined", prior_continuations + continuation_flag)
        .withColumn(
            "valid",
            is_well_formed(concat(repeat(lit('"'), continuation_flag), closed_line)),
        )
    )
    export_window = Window.partitionBy("export")
    continuations_before_split = _sum_preceding(
        F.sum(continuation_flag), export_window.orderBy(F.min(SRC_ORDER))
    )
    splits = annotated.groupBy("export", *_SPLIT_KEYS).agg(
        F.min(bool_and("valid")).over(export_window).alias("is_sound"),
        (continuations_before_split - F.min(prior_continuations)).alias("joined_shift"),
    )
    merged_line_count = when(
        col("is_sound"), col("joined_shift") + col("joined")
    ).otherwise(0)
    renumbered = annotated.join(materialize(splits), ["export", *_SPLIT_KEYS])
    renumbered = renumbered.withColumn(SRC_ORDER, col(SRC_ORDER) - merged_line_count)

    is_fragment = col("is_sound") & col("is_piece")
    fragments = sort_array(
        collect_list(struct(merged_line_count.alias("order"), "value"))
    )["value"]
    records = (
        renumbered.filter(is_fragment)
        .groupBy("folder", "export", SRC_ORDER)
        .agg(array_join(fragments, "\n").alias("value"))
        .withColumn("fits", _is_well_formed_line(spec))
    )
    return (
        renumbered.filter(~is_fragment)
        .select(records.columns)
        .union(materialize(records, compact=True))
    )


def number_lines(
    text_df: DataFrame, folders: str, spec: TableSpec, multiline: bool = False
) -> DataFrame:
    """Assign consecutive `src_order` numbers to a text scan returned by `with_file_metadata`.

    Each row has the `line` (trailing CR removed), its `folder`, `export` (the src_order of the
    export's first line), `is_header`, and `fits` (valid CSV with the table's field count).

    With `multiline`, each row is a complete record. Quoted line breaks are preserved if the
    export's quoting is valid throughout; otherwise every line break ends a record. In this mode,
    each part file may repeat the header.
    """
    lines = materialize(_with_quote_state(text_df, spec), compact=True)
    splits = materialize(_compute_split_offsets(lines, folders, spec, multiline))
    lines = lines.join(splits, _SPLIT_KEYS).filter(col("read") >= col("first_kept"))
    lines = lines.withColumn(SRC_ORDER, col("read") + col("shift"))

    may_be_multiline = (col("odd_in_export") > 0) & (col("odd_in_export") % 2 == 0)
    if multiline and not splits.filter(may_be_multiline).isEmpty():
        records = _merge_multiline_records(lines.filter(may_be_multiline), spec)
        lines = lines.filter(~may_be_multiline).select(records.columns).union(records)
    is_header = (col(SRC_ORDER) == col("export")).alias("is_header")
    return lines.select(
        "folder",
        "export",
        SRC_ORDER,
        is_header,
        _line_without_cr().alias("line"),
        "fits",
    )


def read_lines(
    spark: SparkSession, folders: str, spec: TableSpec, multiline: bool = False
) -> DataFrame:
    """Read a table's exports and apply `number_lines`. Return an empty DataFrame if none exist."""
    pattern = export_glob(folders, spec)
    if not files.matches_any(spark, pattern):
        return create_small_df(spark, [], _LINES_SCHEMA)
    text_df = with_file_metadata(spark.read.text(pattern, lineSep="\n"))
    return number_lines(text_df, folders, spec, multiline)


def write_export(
    raw_df: DataFrame, folder: str, spec: TableSpec, compression: str = "none"
) -> None:
    """Write a raw table as a new export of part files in source order, with a header in the first.

    Records are serialized before sorting and quoted only where needed. The header is fully quoted
    so that no record can be mistaken for a repeated header. Part files written with `compression`,
    such as gzip, are read like any others, but with one task per file.
    """
    header_line = ",".join(f'"{name}"' for name in spec.data_columns)
    record = join_fields([col(name) for name in spec.data_columns])
    records = raw_df.select(lit(True).alias("in_body"), SRC_ORDER, record.alias("line"))
    header = raw_df.sparkSession.range(0, 1, 1, 1).select(
        lit(False), lit(None), lit(header_line)
    )
    sorted_lines = records.union(header).orderBy(SRC_ORDER, "in_body")
    # Readers strip a BOM at the start of a part file, so quote any first field that starts with one.
    quoted_line = regexp_replace("line", r"\A[^,]*", '"$0"')
    line = when(col("line").startswith("\ufeff"), quoted_line).otherwise(col("line"))
    sorted_lines.select(line).write.text(
        f"{folder}/{export_file_name(spec)}", compression
    )
