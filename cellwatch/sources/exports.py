"""Parsing and validation of raw CSV ticket export records.

Each record arrives as one text value with its file name and record number.
Parsing stays in the JVM: a regular expression checks that the whole record is
a sequence of comma-separated fields, where a field is either quoted (it may
hold commas, line breaks and doubled quotes) or plain; a second expression
extracts the fields.  Typed conversion uses Spark's own parsers.  Records that
fail any check go to a quarantine table with the reason, not to the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from cellwatch.constants import EXPORT_COLUMNS, EXPORT_TIME_PATTERN, MISSING_TOKENS
from cellwatch.session import work_path

# The 11 export fields in header order, with the types they are converted to.
EXPORT_SCHEMA = StructType([
    StructField("ticket_id", StringType()),
    StructField("reported", TimestampNTZType()),
    StructField("equipment_type", StringType()),
    StructField("equipment_index", StringType()),
    StructField("degraded_kpi", StringType()),
    StructField("root_cause", StringType()),
    StructField("alarm_count", LongType()),
    StructField("status", StringType()),
    StructField("severity", StringType()),
    StructField("cleared", TimestampNTZType()),
    StructField("description", StringType()),
])

# A quoted field ("..." with "" for a quote, written as an unrolled loop with
# possessive quantifiers so long fields never recurse per character), a plain
# field (no leading quote, no comma) or an empty field.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_PLAIN = r'[^,"][^,]*+'
_FIELD = r"(?:" + _QUOTED + "|" + _PLAIN + "|)"
# A whole record: fields separated by commas, nothing left over (an unclosed quote fails).
RECORD_PATTERN = r"^" + _FIELD + r"(?:," + _FIELD + r")*+\z"
# One field after a leading comma; records get a comma prepended so every match is non-empty.
FIELD_PATTERN = r",(" + _QUOTED + "|" + _PLAIN + "|)"
# A line of a file that leaves a quoted field open: whole fields, then a quote that nothing closes.
_OPEN = r'"[^"]*+(?:""[^"]*+)*+\z'
OPEN_LINE_PATTERN = r"^(?:(?:" + _QUOTED + "|" + _PLAIN + "|),)*+" + _OPEN
# A quoted field that goes on to the end of the line, and one whose closing quote is followed by something else than a comma.
STILL_QUOTED_PATTERN = "^" + _OPEN
BAD_CLOSE_PATTERN = "^" + _QUOTED + "[^,]"
WHOLE_NUMBER = r"^-?[0-9]+$"

QUARANTINE_COLUMNS = ("file_name", "line_no", "line", "reason")


def _clean_field(x):
    """Unquote one field and turn the missing tokens into null (also when quoted)."""
    unquoted = F.when(x.startswith('"'),
                      F.regexp_replace(F.substring(x, F.lit(2), F.length(x) - 2), '""', '"')).otherwise(x)
    return F.when(~unquoted.isin(*MISSING_TOKENS), unquoted)


def _parse_time(c, pattern: str):
    ok = F.try_to_timestamp(c, F.lit(pattern)).isNotNull()
    return F.when(ok, F.to_timestamp_ntz(c, F.lit(pattern)))


def parse_export_records(records: DataFrame, time_pattern: str = EXPORT_TIME_PATTERN) -> DataFrame:
    """All non-empty, non-header records with typed fields and a ``reason`` (null when good).

    Each step is its own projection over an array of fields, cleaned once with
    ``transform``, so every record is scanned by each expression only once.
    """
    body = records.where((F.col("line_no") != 1) & (F.col("line") != F.lit("")))
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("line")), F.lit(FIELD_PATTERN), 1)
    split = body.select("file_name", "line_no", "line",
                        F.col("line").rlike(RECORD_PATTERN).alias("_wellformed"),
                        F.transform(fields, _clean_field).alias("_v"))
    named = split.select("file_name", "line_no", "line", "_wellformed", F.size("_v").alias("_n"),
                         *[F.get("_v", i).alias(f.name) for i, f in enumerate(EXPORT_SCHEMA.fields)])
    typed = named.select(
        "*", _parse_time(F.col("reported"), time_pattern).alias("_rep"), _parse_time(F.col("cleared"), time_pattern).alias("_clr"),
        F.when(F.col("alarm_count").rlike(WHOLE_NUMBER), F.col("alarm_count").try_cast("bigint")).alias("_alarms"))
    reason = (F.when(~F.col("_wellformed"), F.lit("malformed_quotes"))
              .when(F.col("_n") != 11, F.lit("field_count"))
              .when(F.col("reported").isNotNull() & F.col("_rep").isNull(), F.lit("bad_reported"))
              .when(F.col("cleared").isNotNull() & F.col("_clr").isNull(), F.lit("bad_cleared"))
              .when(F.col("alarm_count").isNotNull() & F.col("_alarms").isNull(), F.lit("bad_alarm_count")))
    out = []
    for f in EXPORT_SCHEMA.fields:
        c = {"reported": F.col("_rep"), "cleared": F.col("_clr"), "alarm_count": F.col("_alarms")}.get(
            f.name, F.col(f.name))
        out.append(c.cast(f.dataType).alias(f.name))
    return typed.select(*out, "file_name", "line_no", "line", reason.alias("reason"))


def good_records(parsed: DataFrame) -> DataFrame:
    """Typed rows of the records that passed validation."""
    return parsed.where(F.col("reason").isNull()).select(*EXPORT_COLUMNS, "file_name", "line_no")


def bad_records(parsed: DataFrame) -> DataFrame:
    """Records that failed validation, with their file, number, text and reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def _stored_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the files under ``path`` with their place, and what each does to quoting, written to the work folder.

    ``from_plain`` and ``from_quoted`` say whether a quoted field is open behind
    the line if none or one was open before it.  A line that an open field can't
    have reached, since its first closing quote is in the wrong place, is read as a new record.
    """
    at = F.col("_metadata")
    lines = spark.read.text(path, lineSep="\n").select(
        at.file_path.alias("path"), at.file_name.alias("file_name"), at.file_block_start.alias("part"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    inside = F.concat(F.lit('"'), F.col("line"))
    plain, badly = F.col("line").rlike(OPEN_LINE_PATTERN), inside.rlike(BAD_CLOSE_PATTERN)
    stored = work_path(spark, "csv_lines")
    lines.select("*", plain.alias("from_plain"), F.when(badly, plain).otherwise(inside.rlike(OPEN_LINE_PATTERN)).alias("from_quoted"),
                 F.when(~inside.rlike(STILL_QUOTED_PATTERN), badly).alias("badly_closed")).write.parquet(stored)
    return spark.read.parquet(stored)


def _with_quoting(steps: DataFrame, key: list[str], at: str) -> DataFrame:
    """``steps`` with what is known of quoting before and behind each one, in the order of ``at`` within ``key``.

    A step either fixes the state, keeps it or turns it over.  So the state is the
    last fixed one (``before`` and ``behind``, null if there is none yet), turned
    over if the number of turns is odd (``turned_before`` and ``turned_behind``).
    Fixed states are stored with the turns up to them taken out.
    """
    order = Window.partitionBy(*key).orderBy(at)
    past, turns = order.rowsBetween(Window.unboundedPreceding, -1), F.col("from_plain") & ~F.col("from_quoted")
    counted = steps.withColumn("turned_behind", F.sum(turns.cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0)) % 2 == 1)
    fixed = F.when(F.col("from_plain") == F.col("from_quoted"), F.col("from_plain") != F.col("turned_behind"))
    return (counted.withColumn("fixed", fixed)
            .withColumn("before", F.last("fixed", ignorenulls=True).over(past))
            .withColumn("behind", F.coalesce("fixed", "before"))
            .withColumn("turned_before", F.col("turned_behind") != turns))


def csv_file_records(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no, line) for every record of the CSV files under ``path``.

    ``line_no`` is the line on which the record starts.  Quoted fields may span
    lines.  A quote that is never closed, or whose closing quote neither a comma
    nor a line end follows, spoils its record only up to the next line end; the
    records behind it are read as usual.

    A large file is read in parts by many tasks.  Each part reports how it
    changes quoting, how many lines it has and how its first quoted field would end; running totals
    over the parts of a file, one row each, then tell every part where its records start.
    """
    part = ["path", "part"]
    order = Window.partitionBy(*part).orderBy("at")
    onwards = Window.partitionBy(*part).orderBy(F.desc("at"))
    lines = (_with_quoting(_stored_lines(spark, path), part, "at").withColumn("n", F.row_number().over(order))
             .withColumn("bad_end", F.last("badly_closed", ignorenulls=True).over(onwards.rowsBetween(Window.unboundedPreceding, 0))))
    final = lambda entry: F.coalesce("behind", F.lit(entry)) != F.col("turned_behind")
    starts = lambda entry, later: ((F.coalesce("before", entry) == F.col("turned_before")) | F.coalesce("bad_end", later))
    cases = [(entry, later) for entry in (False, True) for later in (False, True)]
    parts = lines.groupBy(*part).agg(
        F.max("n").alias("lines"), F.max_by(final(False), "n").alias("from_plain"), F.max_by(final(True), "n").alias("from_quoted"),
        F.min_by("bad_end", "n").alias("first_end"),
        *[F.max(F.when(starts(F.lit(e), F.lit(l)), F.col("n"))).alias(f"last_start_{e}_{l}") for e, l in cases])
    file = Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("path").orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    entries = _with_quoting(parts, ["path"], "part").select(
        "*", (F.coalesce("before", F.lit(False)) != F.col("turned_before")).alias("entry"),
        F.coalesce(F.sum("lines").over(file), F.lit(0)).alias("lines_before"),
        # A field that is still open at the end of the file is as bad as a badly closed one.
        F.coalesce(F.last("first_end", ignorenulls=True).over(later), F.lit(True)).alias("later_end"))
    last_start = F.coalesce(*[F.when((F.col("entry") == e) & (F.col("later_end") == l), F.col(f"last_start_{e}_{l}")) for e, l in cases])
    entries = entries.select(*part, "entry", "later_end", "lines_before",
                             F.last(last_start + F.col("lines_before"), ignorenulls=True).over(file).alias("open_start"))
    number = F.col("n") + F.col("lines_before")
    begun = F.last(F.when(starts(F.col("entry"), F.col("later_end")), number), ignorenulls=True).over(order)
    placed = lines.join(entries, part).select("path", "file_name", F.coalesce(begun, "open_start").alias("line_no"), number.alias("n"), "line")
    whole = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("n", "line"))), lambda x: x["line"]), "\n")
    return placed.groupBy("path", "file_name", "line_no").agg(whole.alias("line")).drop("path")
