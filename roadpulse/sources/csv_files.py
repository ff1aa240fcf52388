"""Landed CSV report files stored as text lines: parsing into typed report
rows, and detection of files that repeat another file exactly.

A file arrives as rows (source_key, line_no, line). Parsing follows standard
CSV quoting, where a quoted field may hold commas, doubled quotes and line
breaks, so a record can span lines. A line starts a new record exactly when
it starts outside a quoted field. For each line it is worked out how it ends
when it starts outside and when it starts inside one; these two-state steps
are combined per block of `block_lines` lines and then within each block, so
no file is gathered into a single task however large it is.

Everything runs on Spark's built-in expressions: field splitting is one
regular expression, binding by header name is an array lookup, and values
are checked with strict patterns before a safe cast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse import schema

BYTE_ORDER_MARK = "﻿"

# One CSV field and the comma before it: a quoted field (doubled quotes
# inside), or an unquoted run without commas. Records are matched with a comma
# put in front, so every match consumes its separator and an empty first
# field is kept. Possessive quantifiers keep the Java regex engine from
# backtracking through long descriptions.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*+)'

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DOUBLE_PATTERN = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"
BOOLEAN_VALUES = ("true", "false")


def clean_line(keep_returns: bool = False) -> Column:
    """A line without its trailing carriage return, and line 1 without a
    leading byte-order mark."""
    text = F.col("line") if keep_returns else F.regexp_replace(F.col("line"), r"\r\z", "")
    return F.when(F.col("line_no") == 1, F.regexp_replace(text, f"^{BYTE_ORDER_MARK}", "")).otherwise(text)


# A line that starts outside a quoted field and ends inside one: whole fields,
# then a quote that nothing closes. A quote opens a field only at its start.
OPEN_AT_END = r'^(?:(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|),)*+"(?:[^"]++|"")*+$'


def _with_states(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Adds, for every row, whether it starts inside a quoted field, given that
    the first row of its `keys` starts outside (`after_outside`) or inside
    (`after_inside`) one.

    `ends_outside_start` and `ends_inside_start` say whether a row ends inside
    a quoted field for either start. Where both agree the row settles the
    state; otherwise it passes the state on or flips it. So the state of a row
    is that of the last settling row before it, turned by the flips between."""
    rows = Window.partitionBy(*keys).orderBy(order)
    before, upto = (rows.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0))
    plain, quoted = F.col("ends_outside_start"), F.col("ends_inside_start")
    flipped = df.withColumn("_flips", F.sum((plain & ~quoted).cast("int")).over(upto))
    settled = F.last(F.when(plain == quoted, F.struct(plain.alias("state"), F.col("_flips").alias("flips"))), True)
    stepped = (flipped.withColumn("_settled", settled.over(before))
               .withColumn("_turns", F.coalesce(F.lag("_flips").over(rows), F.lit(0))
                           - F.coalesce(F.col("_settled.flips"), F.lit(0))))
    odd = F.col("_turns") % 2 == 1
    return (stepped.withColumn("after_outside", F.coalesce(F.col("_settled.state"), F.lit(False)) != odd)
            .withColumn("after_inside", F.coalesce(F.col("_settled.state"), F.lit(True)) != odd)
            .drop("_flips", "_settled", "_turns"))


def file_lines(spark: SparkSession, path: str) -> DataFrame:
    """The text lines of CSV files as (source_key, line_no, line), the shape in
    which landed files are stored; source_key is the file's path.

    Files are read in parallel parts. Lines are counted per part, and each part
    starts its numbers where the part before it ends, so that records which cross
    parts come together as any other. What is broadcast is one row per part."""
    part = ["source_key", "start"]
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("source_key"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
    parts = lines.groupBy(*part).agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    before = Window.partitionBy("source_key").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*part, "first", F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("before"))
    return (lines.join(F.broadcast(parts), part)
            .select("source_key", (F.col("before") + F.col("place") - F.col("first") + 1).alias("line_no"), "line"))


def assemble_records(lines: DataFrame, block_lines: int = 100_000, keep_returns: bool = False) -> DataFrame:
    """Joins the physical lines of each file into CSV records.

    Returns (source_key, line_no, text, unterminated): line_no is the record's
    first line, text its lines joined by line breaks. A byte-order mark at
    the start of line 1 and a carriage return at the end of any line are
    removed (unless `keep_returns`), and blank lines between records are
    skipped. Line 1 is the header and a record of its own whatever its quotes,
    so no record is lost to a broken one. A record may have any length. One whose quote is still open at the end of its file comes
    back as unterminated and without text: its lines, which may be most of the
    file, are not gathered.

    Lines are read in blocks, so no task orders a whole file; what the blocks
    pass on is worked out from one row per block."""
    text, body = clean_line(keep_returns), F.col("line_no") > 1
    base = lines.select(
        "source_key", "line_no", text.alias("text"),
        F.floor((F.col("line_no") - 1) / F.lit(block_lines)).alias("block"),
        (body & text.rlike(OPEN_AT_END)).alias("ends_outside_start"),
        (body & F.concat(F.lit('"'), text).rlike(OPEN_AT_END)).alias("ends_inside_start"))
    scanned = _with_states(base, ["source_key", "block"], "line_no")

    def after(state: str) -> Column:
        return F.when(F.col(state), F.col("ends_inside_start")).otherwise(F.col("ends_outside_start"))

    def last_start(state: str) -> Column:
        return F.max(F.when(~F.col(state), F.col("line_no")))

    ends = F.max(F.struct("line_no", after("after_outside").alias("plain"), after("after_inside").alias("quoted")))
    blocks = (scanned.groupBy("source_key", "block")
              .agg(ends.alias("ends"), last_start("after_outside").alias("start_plain"),
                   last_start("after_inside").alias("start_quoted"))
              .select("source_key", "block", "start_plain", "start_quoted",
                      F.col("ends.plain").alias("ends_outside_start"), F.col("ends.quoted").alias("ends_inside_start")))
    in_file = Window.partitionBy("source_key").orderBy("block")
    blocks = (_with_states(blocks, ["source_key"], "block")
              .withColumn("inside", F.col("after_outside"))
              .withColumn("start", F.when(F.col("inside"), F.col("start_quoted")).otherwise(F.col("start_plain")))
              .withColumn("carried", F.max("start").over(in_file.rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("file_start", F.max("start").over(Window.partitionBy("source_key")))
              .withColumn("file_open", F.max(F.struct("block", after("inside").alias("open")))
                          .over(Window.partitionBy("source_key"))["open"])
              .select("source_key", "block", "inside", "carried", "file_start", "file_open"))

    upto_line = (Window.partitionBy("source_key", "block").orderBy("line_no")
                 .rowsBetween(Window.unboundedPreceding, 0))
    placed = (scanned.join(blocks, ["source_key", "block"])
              .withColumn("is_start", ~F.when(F.col("inside"), F.col("after_inside")).otherwise(F.col("after_outside")))
              .withColumn("record_start", F.coalesce(
                  F.max(F.when(F.col("is_start"), F.col("line_no"))).over(upto_line), F.col("carried")))
              .withColumn("unterminated", F.col("file_open") & (F.col("record_start") == F.col("file_start"))))
    kept = placed.filter(~(F.col("is_start") & (F.col("text") == "")))
    records = kept.groupBy("source_key", "record_start", "unterminated").agg(
        F.array_sort(F.collect_list(F.when(~F.col("unterminated"), F.struct("line_no", "text")))).alias("parts"))
    joined = F.array_join(F.transform("parts", lambda p: p["text"]), "\n")
    return records.select("source_key", F.col("record_start").alias("line_no"),
                          F.when(~F.col("unterminated"), joined).alias("text"), "unterminated")


def split_fields(text: Column) -> Column:
    """The raw fields of one record, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)


def _fully_split(text: Column, fields: Column) -> Column:
    """True when the fields joined by commas give back the record exactly,
    i.e. no stray text sat between a closing quote and the next comma."""
    return F.array_join(fields, ",") == text


def unquote(field: Column, keep_empty: bool = False) -> Column:
    """Field value: outer quotes removed and doubled quotes undone; an empty
    field is NULL, with `keep_empty` only if it has no quotes."""
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - F.lit(2)), F.lit('""'), F.lit('"'))
    value = F.when(field.startswith('"') & (F.length(field) >= 2), inner).otherwise(field)
    return F.when((field if keep_empty else value) == "", F.lit(None).cast("string")).otherwise(value)


def header_names(header_text: Column) -> Column:
    """Standard column names from a header record."""
    names = F.transform(split_fields(header_text), lambda f: unquote(f))
    return F.transform(names, lambda n: F.replace(
        F.regexp_replace(F.lower(n), r"\(([^)]*)\)", "_$1"), F.lit("%"), F.lit("perc")))


def parse_value(raw: Column, data_type: T.DataType) -> tuple[Column, Column]:
    """(typed value, parses) for one field; NULL input parses to NULL."""
    if isinstance(data_type, T.IntegerType):
        ok = raw.rlike(INTEGER_PATTERN)
        value = F.when(ok, raw.try_cast("int"))
    elif isinstance(data_type, T.DoubleType):
        ok = raw.rlike(DOUBLE_PATTERN)
        value = F.when(ok, raw.try_cast("double"))
    elif isinstance(data_type, T.TimestampNTZType):
        ok = raw.rlike(TIMESTAMP_PATTERN)
        value = F.when(ok, raw.try_cast("timestamp_ntz"))
    elif isinstance(data_type, T.BooleanType):
        value = F.when(F.lower(raw) == "true", F.lit(True)).when(F.lower(raw) == "false", F.lit(False))
    else:
        value = raw
    parses = raw.isNull() | value.isNotNull()
    return value, parses


def file_headers(lines: DataFrame) -> DataFrame:
    """(source_key, text) of each file's first line, its header. A header
    never spans lines, so it is read from the lines directly."""
    return lines.filter(F.col("line_no") == 1).select("source_key", clean_line().alias("text"))


def parse_records(records: DataFrame, header_lines: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Binds each record to its file's header and types its fields.

    Returns (valid rows with the 46 report columns, source_key and line_no;
    quarantined records with source_key, line_no and reason). A record is
    valid when its file's header names the 46 columns once each, it has
    exactly 46 fields, and every non-empty field parses."""
    expected = sorted(schema.REPORT_COLUMNS)
    header_lines = records.filter(F.col("line_no") == 1) if header_lines is None else header_lines
    headers = header_lines.select("source_key", header_names(F.col("text")).alias("header"))
    headers = headers.select(
        "source_key", "header",
        (F.array_sort(F.col("header")) == F.array(*[F.lit(c) for c in expected])).alias("header_ok"),
        F.array(*[F.array_position(F.col("header"), F.lit(c)).cast("int") - 1
                  for c in schema.REPORT_COLUMNS]).alias("positions"))
    # Fields are split before the header join, so the checks after the join
    # read the column instead of running the expression again.
    body = (records.filter(F.col("line_no") > 1)
            .withColumn("fields", split_fields(F.col("text")))
            .join(headers, "source_key", "left"))

    # Each file's header gives, once per file, the position of every standard
    # column; records then pick their fields by position. Typing happens in a
    # separate projection so every generated method stays small.
    reason = (F.when(F.coalesce(F.array_join("header", ""), F.lit("")) == "", F.lit("missing_header"))
              .when(~F.col("header_ok"), F.lit("bad_header"))
              .when(F.col("unterminated") | ~_fully_split(F.col("text"), F.col("fields")), F.lit("malformed_quotes"))
              .when(F.size("fields") != len(schema.REPORT_COLUMNS), F.lit("wrong_field_count")))
    checked = body.select("source_key", "line_no", reason.alias("reason"), "positions", "fields")
    well_formed = checked.filter(F.col("reason").isNull())
    # One array transform unquotes every field in standard order; keeping it
    # a single expression keeps the generated code of the stage small.
    ordered = F.transform(F.col("positions"), lambda pos: unquote(F.get(F.col("fields"), pos)))
    raw_columns = (well_formed.select("source_key", "line_no", ordered.alias("raw"))
                   .select("source_key", "line_no",
                           *[F.col("raw")[i].alias(f"_raw_{i}") for i in range(len(schema.REPORT_COLUMNS))]))
    typed_parts, ok_parts = [], []
    for i, (name, data_type) in enumerate(schema.REPORT_FIELDS):
        value, parses = parse_value(F.col(f"_raw_{i}"), data_type)
        typed_parts.append(value.alias(name))
        ok_parts.append(F.when(~parses, F.lit(name)))
    # `inline` makes plain columns of the parsed values. Otherwise the optimizer carries
    # all parsing expressions into every later filter and runs out of memory.
    typed = raw_columns.select("source_key", "line_no", F.inline(F.array(F.struct(
        *typed_parts, F.coalesce(*ok_parts).alias("_bad")))))
    valid = (typed.filter(F.col("_bad").isNull())
             .select(*schema.REPORT_COLUMNS, "source_key", "line_no"))
    quarantined = (checked.filter(F.col("reason").isNotNull()).select("source_key", "line_no", "reason")
                   .unionByName(typed.filter(F.col("_bad").isNotNull())
                                .select("source_key", "line_no",
                                        F.concat(F.lit("unparsable:"), F.col("_bad")).alias("reason"))))
    return valid, quarantined


def ingest_csv_lines(lines: DataFrame, block_lines: int = 100_000) -> tuple[DataFrame, DataFrame]:
    """Landed CSV text to (typed report rows, quarantined records). Line numbers
    keep the type they have in `lines`."""
    return parse_records(assemble_records(lines, block_lines), file_headers(lines))


def ingest_counts(valid: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Valid and quarantined records per file."""
    both = (valid.select("source_key", F.lit(1).alias("v"), F.lit(0).alias("q"))
            .unionByName(quarantined.select("source_key", F.lit(0).alias("v"), F.lit(1).alias("q"))))
    return both.groupBy("source_key").agg(F.sum("v").cast("long").alias("valid_records"),
                                          F.sum("q").cast("long").alias("quarantined_records"))


def duplicate_files(lines: DataFrame) -> DataFrame:
    """Files whose line sequence equals another file's: (source_key,
    original, copies), where original is the smallest key of the set.

    Each file gets a fingerprint from sums of per-line hashes that include the
    line number (order-sensitive, no file gathered in one place); files that
    share a fingerprint are then confirmed line by line against the group's
    smallest key with an equi-join on line number, so the answer is exact."""
    h1 = F.xxhash64(F.col("line_no"), F.col("line"))
    h2 = F.xxhash64(F.col("line"), F.col("line_no"), F.lit("second"))
    lane = F.lit(0xFFFFFFFF).cast("long")
    prints = lines.groupBy("source_key").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(h1.bitwiseAND(lane)).alias("a"), F.sum(F.shiftrightunsigned(h1, 32)).alias("b"),
        F.sum(h2.bitwiseAND(lane)).alias("c"), F.sum(F.shiftrightunsigned(h2, 32)).alias("d"))
    fp = ["n_lines", "a", "b", "c", "d"]
    groups = prints.groupBy(*fp).agg(F.min("source_key").alias("original"),
                                     F.count(F.lit(1)).alias("members"))
    candidates = (prints.join(groups.filter(F.col("members") >= 2), fp)
                  .select("source_key", "original", "n_lines"))
    mine = lines.join(candidates.filter(F.col("source_key") != F.col("original")), "source_key")
    # Only the files that others may repeat are read on the other side.
    originals = candidates.select(F.col("original").alias("source_key")).distinct()
    theirs = (lines.join(originals, "source_key", "left_semi")
              .select(F.col("source_key").alias("original"), "line_no", F.col("line").alias("their_line")))
    matched = (mine.join(theirs, ["original", "line_no"])
               .filter(F.col("line") == F.col("their_line"))
               .groupBy("source_key", "original", "n_lines").agg(F.count(F.lit(1)).alias("same")))
    confirmed = matched.filter(F.col("same") == F.col("n_lines")).select("source_key", "original")
    with_original = confirmed.unionByName(confirmed.select(F.col("original").alias("source_key"), "original"))
    counted = with_original.distinct()
    per_original = counted.groupBy("original").agg(F.count(F.lit(1)).alias("copies"))
    return counted.join(per_original, "original").select("source_key", "original", "copies")
