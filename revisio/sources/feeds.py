"""Landed daily rate files, stored one text line per row: CSV, CSV after a free-text preamble,
and JSON documents.

Files are parsed with DataFrame operations over all lines at once. The only per-file facts (the
header line and its position) come from ``groupBy(file_id)`` aggregates, which Spark combines
map-side, so a very large file costs no more than many small ones. They meet the lines in hash joins,
which hold only these facts in memory and never sort the lines. Cells are read with built-in
string functions: '.', 'NA', blanks and junk such as '1.5x' become null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revisio.functions.clean import finite, parse_number, strip_ws
from revisio.functions.dates import try_date
from revisio.session import cut_lineage

# Feeds written as plain header CSV, as CSV after a free-text preamble, and as JSON documents.
CSV_FEEDS = ["dff", "ffr_hist", "dgs3mo", "dtb3"]
PREAMBLE_FEEDS = ["gsw"]
JSON_FEEDS = ["effr_json"]
PREAMBLE_HEADER_PREFIX = "Date,"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"

RATE_DOC_SCHEMA = T.StructType([T.StructField("refRates", T.ArrayType(T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("effectiveDate", T.StringType()),
    T.StructField("percentRate", T.StringType()),
])))])


def _text(c: str = "line") -> Column:
    """The line without a leading byte-order mark."""
    return F.regexp_replace(F.col(c), r"^\x{FEFF}", "")


def _cells(text: Column) -> Column:
    """Comma-separated cells, each trimmed (used on header lines, one per file)."""
    return F.transform(F.split(text, ",", -1), lambda x: strip_ws(x))


def _cell(parts: Column, pos: Column | int) -> Column:
    """The trimmed cell at 1-based ``pos`` of an already split line, null when absent."""
    p = F.lit(pos) if isinstance(pos, int) else pos
    return strip_ws(F.try_element_at(parts, p))


def file_headers(lines: DataFrame) -> DataFrame:
    """Per file: the first non-blank line (CSV header) and the first line starting with 'Date,'. Files with
    neither have no row.

    Their numbers are found first, because Spark would sort all lines to aggregate texts."""
    text = _text()
    blank = strip_ws(text) == ""
    pre = text.startswith(PREAMBLE_HEADER_PREFIX)
    no = F.col("line_no")
    first = lines.groupBy("file_id").agg(F.min(F.when(~blank, no)).alias("_csv"), F.min(F.when(pre, no)).alias("_pre"))
    found = lines.select("file_id", "line_no", "line").join(first.hint("shuffle_hash"), "file_id")
    line = F.struct(no.alias("no"), text.alias("text"))
    return found.filter((no == F.col("_csv")) | (no == F.col("_pre"))).groupBy("file_id").agg(
        F.max(F.when(no == F.col("_csv"), line)).alias("csv_header"),
        F.max(F.when(no == F.col("_pre"), line)).alias("pre_header"))


def parse_csv_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Typed rows of plain CSV files: ``file_id, area, feed, line_no, series, date, value``.

    The header is the first non-blank line; ``series`` is its second name. Lines after it whose
    first cell reads as a yyyy-MM-dd date are kept; the second cell is a finite double or null.
    """
    csv = lines.filter(F.col("feed").isin(CSV_FEEDS))
    headers = file_headers(csv) if headers is None else headers
    h = headers.select("file_id", F.col("csv_header.no").alias("_hno"),
                       F.try_element_at(_cells(F.col("csv_header.text")), F.lit(2)).alias("series"))
    rows = csv.withColumn("_parts", F.split(_text(), ",", -1)).join(h.hint("shuffle_hash"), "file_id", "inner")
    rows = rows.filter(F.col("line_no") > F.col("_hno"))
    # each parsed cell becomes a column once, so later checks reuse it instead of re-parsing
    cells = rows.select("file_id", "area", "feed", "line_no", "series",
                        _cell(F.col("_parts"), 1).alias("_c1"), _cell(F.col("_parts"), 2).alias("_c2"))
    parsed = cells.select("file_id", "area", "feed", "line_no", "series",
                          try_date(F.col("_c1"), ISO_DATE, "yyyy-MM-dd").alias("date"),
                          parse_number(F.col("_c2")).alias("_v"))
    out = parsed.filter(F.col("date").isNotNull()).select(
        "file_id", "area", "feed", "line_no", "series", "date", finite("_v").alias("value"))
    return out


def parse_preamble_lines(lines: DataFrame, headers: DataFrame | None = None,
                         columns: tuple[str, str] = ("SVENY01", "SVENY02"),
                         names: tuple[str, str] = ("rate_1y", "rate_2y")) -> DataFrame:
    """Rows of files with a free-text preamble: everything before the first 'Date,' line is
    ignored; ``columns`` are located by header position. Files without that header give nothing."""
    pre = lines.filter(F.col("feed").isin(PREAMBLE_FEEDS))
    headers = file_headers(pre) if headers is None else headers
    hcells = _cells(F.col("pre_header.text"))
    h = (headers.filter(F.col("pre_header").isNotNull())
                .select("file_id", F.col("pre_header.no").alias("_hno"),
                        *[F.array_position(hcells, c).cast("int").alias(f"_pos{i}") for i, c in enumerate(columns)]))
    rows = pre.withColumn("_parts", F.split(_text(), ",", -1)).join(h.hint("shuffle_hash"), "file_id", "inner")
    rows = rows.filter((F.col("line_no") > F.col("_hno")) & (strip_ws(_text()) != ""))

    def cell(i: int) -> Column:
        pos = F.col(f"_pos{i}")
        return F.when(pos > 0, _cell(F.col("_parts"), pos))

    cells = rows.select("file_id", "area", "line_no", _cell(F.col("_parts"), 1).alias("_c0"),
                        *[cell(i).alias(f"_c{i + 1}") for i in range(len(names))])
    parsed = cells.select("file_id", "area", "line_no",
                          try_date(F.col("_c0"), ISO_DATE, "yyyy-MM-dd").alias("date"),
                          *[parse_number(F.col(f"_c{i + 1}")).alias(f"_v{i}") for i in range(len(names))])
    return parsed.filter(F.col("date").isNotNull()).select(
        "file_id", "area", "line_no", "date", *[finite(f"_v{i}").alias(n) for i, n in enumerate(names)])


def parse_json_lines(lines: DataFrame, rate_type: str = "EFFR") -> DataFrame:
    """Dated rates of one type from JSON rate documents, one document per line.

    A line that does not parse gives nothing; elements without a readable date are dropped.
    """
    js = lines.filter(F.col("feed").isin(JSON_FEEDS))
    doc = F.from_json(_text(), RATE_DOC_SCHEMA)
    el = js.select("file_id", "area", "line_no", F.explode(doc["refRates"]).alias("r"))
    el = el.filter(F.col("r.type") == rate_type)
    cells = el.select("file_id", "area", "line_no", strip_ws(F.col("r.effectiveDate")).alias("_d"),
                      strip_ws(F.col("r.percentRate")).alias("_r"))
    parsed = cells.select("file_id", "area", "line_no", try_date(F.col("_d"), ISO_DATE, "yyyy-MM-dd").alias("date"),
                          parse_number(F.col("_r")).alias("_v"))
    return parsed.filter(F.col("date").isNotNull()).select("file_id", "area", "line_no", "date",
                                                             finite("_v").alias("rate"))


def read_feed_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of every rate file below ``folder``: ``file_id`` (the path), ``area``, ``feed``, ``line_no``, ``line``.

    Folders named ``area=<area>`` and ``feed=<feed>`` on a file's path say what it holds; special characters
    may be escaped as Spark does when it writes such folders. Lines end in LF or
    CRLF. Spark splits large files over tasks, which know only their own lines, so a line's number is its
    place in its split after the lines of the file's earlier splits. The lines are read once and kept in
    the shared folder, so all numbers come from one reading.
    """
    split = ["file_id", "_split"]
    path = F.col("_metadata.file_path")

    def level(name: str) -> Column:
        value = F.regexp_extract(path, f"/{name}=([^/]*)/", 1)
        for _ in range(2):  # the path escapes a folder's name, which may hold escapes of its own
            value = F.url_decode(F.replace(value, F.lit("+"), F.lit("%2B")))
        return value.alias(name)

    text = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
    lines = cut_lineage(text.select(
        path.alias("file_id"), level("area"), level("feed"), F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_at"), F.regexp_replace("value", r"\r$", "").alias("line")))
    splits = lines.groupBy(*split).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_id").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(*split, (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return (lines.join(splits.hint("shuffle_hash"), split).withColumn("line_no", F.col("_at") + F.col("_shift"))
            .select("file_id", "area", "feed", "line_no", "line"))
