"""Landed feed files, one row per physical line.

Files land under ``landing/flights/`` (header ``passengerId,flightId,from,to,date``)
and ``landing/passengers/`` (three or five columns, CSV quoting).  A file may be
delivered more than once; a delivery is one ``(file_name, received_at)``.

Two readings are offered:

* the *reader* view (:func:`load_flight_files`, :func:`load_passenger_files`)
  binds every line of every delivery by position the way a schema-driven CSV
  reader does: nothing is rejected, unparsable ids become null;
* the *ingest* view (:func:`flight_feed_lines`, :func:`passenger_feed_lines`)
  validates each data line of each delivery and names the first rule it
  breaks; ingestion keeps the valid lines of each file's earliest delivery.

Lines are split with built-in string and regex functions, so parsing stays in
the JVM and in whole-stage codegen.  The header of a passenger delivery sets
its width; it is looked up with a join on the delivery that deals a file's lines
over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.functions.dates import WRITTEN_MONTH_SQL, WRITTEN_YEAR_SQL, written_month, written_year, year_month_label
from wayfare.operators.graph import spread_join

FLIGHTS_PREFIX = "landing/flights/"
PASSENGERS_PREFIX = "landing/passengers/"
DELIVERY = ["file_name", "received_at"]

# A comma and the CSV field after it: double-quoted (quotes inside doubled) or a run of non-commas.
# The possessive quantifiers never step back, so a field's length is no limit.
CSV_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'
DECIMAL_INTEGER = r"^[+-]?[0-9]+\z"
ASCII_DIGITS = r"^[0-9]+\z"
FEED_DATE_PREFIX = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"


def line_text(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def split_plain(text: Column) -> Column:
    """Fields of a line split on every comma."""
    return F.split(text, ",", -1)


def split_csv(text: Column) -> Column:
    """Raw fields of a CSV line (quotes still on); an empty line has one empty field."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(CSV_FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Remove enclosing double quotes and undouble the quotes inside."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def empty_to_null(field: Column) -> Column:
    return F.when(field == "", F.lit(None).cast("string")).otherwise(field)


def decimal_long(field: Column) -> Column:
    """A decimal integer with optional sign within 64 bits, else null."""
    return F.when(field.rlike(DECIMAL_INTEGER), field.try_cast("long"))


def decimal_int(field: Column) -> Column:
    """A decimal integer with optional sign within 32 bits, else null."""
    return F.when(field.rlike(DECIMAL_INTEGER), field.try_cast("int"))


def digits_long(field: Column) -> Column:
    """ASCII digits only, with a value below 2^63, else null."""
    return F.when(field.rlike(ASCII_DIGITS), field.try_cast("long"))


def _field(arr: Column, i: int) -> Column:
    return F.get(arr, i - 1)


def earliest_deliveries(feed: DataFrame) -> DataFrame:
    """Lines of each file's earliest delivery only (smallest ``received_at``)."""
    first = feed.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    return spread_join(feed, first, DELIVERY).select(feed.columns)


def _data_lines(feed: DataFrame) -> DataFrame:
    """Lines after the header that are not empty once one trailing CR is removed."""
    return feed.withColumn("text", line_text(F.col("line"))).where((F.col("line_no") > 1) & (F.col("text") != ""))


def load_flight_files(feed: DataFrame) -> DataFrame:
    """Every data line of every flight-file delivery, bound by position to the flight schema."""
    lines = _data_lines(feed.where(F.col("file_name").startswith(FLIGHTS_PREFIX)))
    f = split_plain(F.col("text"))
    return lines.select(
        "file_name",
        "line_no",
        "received_at",
        decimal_long(_field(f, 1)).alias("passenger_id"),
        decimal_long(_field(f, 2)).alias("flight_id"),
        empty_to_null(_field(f, 3)).alias("origin"),
        empty_to_null(_field(f, 4)).alias("destination"),
        empty_to_null(_field(f, 5)).alias("flight_date"),
    )


def _passenger_fields(lines: DataFrame) -> DataFrame:
    raw = split_csv(F.col("text"))
    fields = F.transform(raw, unquote)
    return lines.withColumn("__raw", raw).withColumn("__f", fields)


def load_passenger_files(feed: DataFrame) -> DataFrame:
    """Every data line of every passenger-file delivery, bound by position with CSV quoting.

    Three-column files give null age and gender; unparsable ids and ages are null.
    """
    lines = _passenger_fields(_data_lines(feed.where(F.col("file_name").startswith(PASSENGERS_PREFIX))))
    f = F.col("__f")
    return lines.select(
        "file_name",
        "line_no",
        "received_at",
        decimal_long(_field(f, 1)).alias("passenger_id"),
        empty_to_null(_field(f, 2)).alias("first_name"),
        empty_to_null(_field(f, 3)).alias("last_name"),
        decimal_int(_field(f, 4)).alias("age"),
        empty_to_null(_field(f, 5)).alias("gender"),
    )


def deliveries(feed: DataFrame) -> DataFrame:
    """One row per delivery: the ``width`` of a passenger file's header, and whether it is a ``redelivery``."""
    header = (F.col("line_no") == 1) & F.col("file_name").startswith(PASSENGERS_PREFIX)
    first_at = F.min("received_at").over(Window.partitionBy("file_name"))
    return (
        feed.groupBy(*DELIVERY)
        .agg(F.max(F.when(header, F.size(split_csv(line_text(F.col("line")))))).alias("width"))
        .withColumn("redelivery", F.col("received_at") > first_at)
    )


def flight_line_fault(text: Column) -> Column:
    """First rule that a flight line breaks: ``field_count``, ``bad_id`` or ``bad_value``; null when valid.

    A valid line has exactly five comma-separated fields, ASCII-digit ids below
    2^63 and a date starting ``yyyy-m-d``.
    """
    f = split_plain(text)
    return (
        F.when(F.size(f) != 5, F.lit("field_count"))
        .when(digits_long(_field(f, 1)).isNull() | digits_long(_field(f, 2)).isNull(), F.lit("bad_id"))
        .when(~_field(f, 5).rlike(FEED_DATE_PREFIX), F.lit("bad_value"))
    )


def passenger_line_fault(text: Column, width: Column) -> Column:
    """First rule that a passenger line breaks, given the ``width`` of its file's header; null when valid.

    A valid line has exactly that many CSV fields (3 or 5, well-formed quoting),
    an ASCII-digit id below 2^63 and an age that is empty or a 32-bit decimal
    integer.
    """
    raw = split_csv(text)
    age = F.when(width == 5, unquote(_field(raw, 4)))
    right_width = width.isin(3, 5) & (F.size(raw) == width) & (F.array_join(raw, ",") == text)
    return (
        F.when(~F.coalesce(right_width, F.lit(False)), F.lit("field_count"))
        .when(digits_long(unquote(_field(raw, 1))).isNull(), F.lit("bad_id"))
        .when((age != "") & decimal_int(age).isNull(), F.lit("bad_value"))
    )


def checked_lines(feed: DataFrame) -> DataFrame:
    """Every line with its delivery's facts, whether it is a data line (``is_data``) and its fault (``reason``).

    Data lines follow the header and are not empty once one trailing carriage
    return is removed.  Lines of files under neither landing folder have the
    reason ``unknown_file``.
    """
    text, file_name = line_text(F.col("line")), F.col("file_name")
    reason = (
        F.when(file_name.startswith(FLIGHTS_PREFIX), flight_line_fault(text))
        .when(file_name.startswith(PASSENGERS_PREFIX), passenger_line_fault(text, F.col("width")))
        .otherwise(F.lit("unknown_file"))
    )
    lines = spread_join(feed.select(*DELIVERY, "line_no", "line"), deliveries(feed), DELIVERY)
    return lines.withColumn("is_data", (F.col("line_no") > 1) & (text != "")).withColumn("reason", reason)


def flight_feed_lines(feed: DataFrame) -> DataFrame:
    """Data lines of flight deliveries with their typed fields and ``reason`` (see :func:`flight_line_fault`)."""
    lines = _data_lines(feed.where(F.col("file_name").startswith(FLIGHTS_PREFIX)))
    f = split_plain(F.col("text"))
    return lines.select(
        "file_name",
        "line_no",
        "received_at",
        "line",
        digits_long(_field(f, 1)).alias("passenger_id"),
        digits_long(_field(f, 2)).alias("flight_id"),
        empty_to_null(_field(f, 3)).alias("origin"),
        empty_to_null(_field(f, 4)).alias("destination"),
        empty_to_null(_field(f, 5)).alias("flight_date"),
        flight_line_fault(F.col("text")).alias("reason"),
    )


def passenger_feed_lines(feed: DataFrame) -> DataFrame:
    """Data lines of passenger deliveries with typed fields and ``reason`` (see :func:`passenger_line_fault`)."""
    files = feed.where(F.col("file_name").startswith(PASSENGERS_PREFIX))
    lines = spread_join(_data_lines(files), deliveries(files).select(*DELIVERY, "width"), DELIVERY)
    f, width = F.col("__f"), F.col("width")
    return _passenger_fields(lines).select(
        "file_name",
        "line_no",
        "received_at",
        "line",
        digits_long(_field(f, 1)).alias("passenger_id"),
        empty_to_null(_field(f, 2)).alias("first_name"),
        empty_to_null(_field(f, 3)).alias("last_name"),
        F.when(width == 5, decimal_int(_field(f, 4))).alias("age"),
        F.when(width == 5, empty_to_null(_field(f, 5))).alias("gender"),
        passenger_line_fault(F.col("text"), width).alias("reason"),
    )


def ingest_flight_rows(feed: DataFrame) -> DataFrame:
    """Valid flight lines of each file's earliest delivery, typed, with ``received_at``."""
    return (
        flight_feed_lines(earliest_deliveries(feed))
        .where(F.col("reason").isNull())
        .select("file_name", "line_no", "received_at", "passenger_id", "flight_id", "origin", "destination", "flight_date")
    )


def ingest_passenger_rows(feed: DataFrame) -> DataFrame:
    """Valid passenger lines of each file's earliest delivery, typed, with ``received_at``."""
    return (
        passenger_feed_lines(earliest_deliveries(feed))
        .where(F.col("reason").isNull())
        .select("file_name", "line_no", "received_at", "passenger_id", "first_name", "last_name", "age", "gender")
    )


def quarantine_feed_lines(feed: DataFrame) -> DataFrame:
    """Every invalid data line of each file's earliest delivery, with the first rule it breaks."""
    invalid = F.col("is_data") & ~F.col("redelivery") & F.col("reason").isNotNull()
    return checked_lines(feed).where(invalid).select("file_name", "line_no", "line", "reason")


def feed_delivery_audit(feed: DataFrame) -> DataFrame:
    """Per delivery: all lines, data lines, rejected data lines and whether it is a redelivery."""
    return (
        checked_lines(feed)
        .groupBy(*DELIVERY)
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("is_data")).alias("data_lines"),
            F.count_if(F.col("is_data") & F.col("reason").isNotNull()).alias("rejected"),
            F.bool_or("redelivery").alias("redelivery"),
        )
    )


def late_feed_rows(feed: DataFrame, max_days: int = 62) -> DataFrame:
    """Valid flight lines whose delivery landed more than ``max_days`` days after the flight day."""
    from wayfare.functions.dates import lenient_day

    rows = ingest_flight_rows(feed).withColumn("flight_day", lenient_day("flight_date"))
    days = F.datediff(F.to_date("received_at"), F.col("flight_day"))
    return rows.where(days > max_days).select(
        "file_name", "line_no", "flight_day", "received_at", days.cast("int").alias("days_late")
    )


def monthly_count_restatements(feed: DataFrame) -> DataFrame:
    """How the distinct flights and the lines of each flight month grew with the months in which files came in.

    One row per ``year_month`` (as written) and ``known_month`` in which a line of
    it arrived: ``flight_count`` and ``legs`` known by the end of that month.  A
    flight counts from the first month that shows it, so months only add up.
    """
    rows = ingest_flight_rows(feed)
    month = year_month_label(written_year("flight_date"), written_month("flight_date"))
    per_flight = rows.groupBy(month.alias("year_month"), "flight_id", F.date_format("received_at", "yyyy-MM").alias("known_month"))
    per_flight = per_flight.agg(F.count(F.lit(1)).alias("legs"))
    earlier = F.lag("known_month").over(Window.partitionBy("year_month", "flight_id").orderBy("known_month"))
    arrived = per_flight.withColumn("new", F.when(earlier.isNull(), 1).otherwise(0)).groupBy("year_month", "known_month")
    arrived = arrived.agg(F.sum("new").alias("new"), F.sum("legs").alias("legs"))
    so_far = Window.partitionBy("year_month").orderBy("known_month")  # one row a month
    return arrived.select(
        "year_month", "known_month", F.sum("new").over(so_far).alias("flight_count"), F.sum("legs").over(so_far).alias("legs")
    )


_FLIGHT_LINES_SQL = """
t AS (SELECT file_name, line_no, received_at, line, regexp_replace(line, '\\r$', '') AS text FROM {src}
      WHERE starts_with(file_name, 'landing/flights/') AND line_no > 1),
d AS (SELECT *, string_split(text, ',') AS f FROM t WHERE text <> ''),
fl AS (SELECT file_name, line_no, received_at, line,
              CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS passenger_id,
              CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS flight_id,
              nullif(f[3], '') AS origin, nullif(f[4], '') AS destination, nullif(f[5], '') AS flight_date,
              len(f) AS nf, f[5] AS raw_date
       FROM d),
flv AS (SELECT *, CASE WHEN nf <> 5 THEN 'field_count' WHEN passenger_id IS NULL OR flight_id IS NULL THEN 'bad_id'
                       WHEN NOT regexp_matches(raw_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN 'bad_value' END AS reason
        FROM fl)
"""

_PASSENGER_LINES_SQL = """
pt AS (SELECT file_name, line_no, received_at, line, regexp_replace(line, '\\r$', '') AS text FROM {src}
       WHERE starts_with(file_name, 'landing/passengers/')),
ph AS (SELECT file_name, received_at, len(regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1)) AS width
       FROM pt WHERE line_no = 1),
pr AS (SELECT pt.*, ph.width, regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw
       FROM pt LEFT JOIN ph USING (file_name, received_at) WHERE line_no > 1 AND text <> ''),
pf AS (SELECT *, list_transform(raw, lambda x: CASE WHEN len(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                               THEN replace(x[2:-2], '""', '"') ELSE x END) AS f FROM pr),
pl AS (SELECT file_name, line_no, received_at, line, width, raw, text,
              CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS passenger_id,
              nullif(f[2], '') AS first_name, nullif(f[3], '') AS last_name,
              CASE WHEN width = 5 THEN f[4] END AS age_text, CASE WHEN width = 5 THEN nullif(f[5], '') END AS gender
       FROM pf),
plv AS (SELECT *, CASE WHEN regexp_full_match(age_text, '[+-]?[0-9]+') THEN TRY_CAST(age_text AS INT) END AS age,
               CASE WHEN array_to_string(raw, ',') <> text OR len(raw) <> width OR width NOT IN (3, 5) THEN 'field_count'
                    WHEN passenger_id IS NULL THEN 'bad_id'
                    WHEN NOT (age_text IS NULL OR age_text = ''
                              OR (regexp_full_match(age_text, '[+-]?[0-9]+') AND TRY_CAST(age_text AS INT) IS NOT NULL))
                         THEN 'bad_value' END AS reason
        FROM pl)
"""

_FIRST_DELIVERY_SQL = """
fd AS (SELECT f.* FROM feed_lines f JOIN (SELECT file_name, min(received_at) AS received_at FROM feed_lines GROUP BY 1) m
       USING (file_name, received_at))
"""

LOAD_FLIGHT_FILES_SQL = "WITH " + _FLIGHT_LINES_SQL.replace("{src}", "feed_lines").replace("'[0-9]+') THEN TRY_CAST(f[1]", "'[+-]?[0-9]+') THEN TRY_CAST(f[1]").replace("'[0-9]+') THEN TRY_CAST(f[2]", "'[+-]?[0-9]+') THEN TRY_CAST(f[2]") + """
SELECT file_name, line_no, received_at, passenger_id, flight_id, origin, destination, flight_date FROM fl
"""

LOAD_PASSENGER_FILES_SQL = "WITH " + _PASSENGER_LINES_SQL.replace("{src}", "feed_lines").replace("'[0-9]+') THEN TRY_CAST(f[1]", "'[+-]?[0-9]+') THEN TRY_CAST(f[1]") + """
SELECT file_name, line_no, received_at, passenger_id, first_name, last_name, age, gender FROM plv
"""

INGEST_FLIGHT_FEED_SQL = "WITH " + _FIRST_DELIVERY_SQL + "," + _FLIGHT_LINES_SQL.replace("{src}", "fd") + """
SELECT file_name, line_no, passenger_id, flight_id, origin, destination, flight_date FROM flv WHERE reason IS NULL
"""

INGEST_PASSENGER_FEED_SQL = "WITH " + _FIRST_DELIVERY_SQL + "," + _PASSENGER_LINES_SQL.replace("{src}", "fd") + """
SELECT file_name, line_no, passenger_id, first_name, last_name, age, gender FROM plv WHERE reason IS NULL
"""

QUARANTINE_FEED_LINES_SQL = "WITH " + _FIRST_DELIVERY_SQL + "," + _FLIGHT_LINES_SQL.replace("{src}", "fd") + "," + _PASSENGER_LINES_SQL.replace("{src}", "fd") + """
SELECT file_name, line_no, line, reason FROM flv WHERE reason IS NOT NULL
UNION ALL SELECT file_name, line_no, line, reason FROM plv WHERE reason IS NOT NULL
UNION ALL SELECT file_name, line_no, line, 'unknown_file' FROM fd
  WHERE NOT starts_with(file_name, 'landing/flights/') AND NOT starts_with(file_name, 'landing/passengers/')
    AND line_no > 1 AND regexp_replace(line, '\\r$', '') <> ''
"""

FEED_DELIVERY_AUDIT_SQL = "WITH " + _FLIGHT_LINES_SQL.replace("{src}", "feed_lines") + "," + _PASSENGER_LINES_SQL.replace("{src}", "feed_lines") + """,
r AS (SELECT file_name, received_at, reason FROM flv UNION ALL SELECT file_name, received_at, reason FROM plv
      UNION ALL SELECT file_name, received_at, 'unknown_file' FROM feed_lines
      WHERE NOT starts_with(file_name, 'landing/flights/') AND NOT starts_with(file_name, 'landing/passengers/')
        AND line_no > 1 AND regexp_replace(line, '\\r$', '') <> ''),
ra AS (SELECT file_name, received_at, COUNT(*) AS data_lines, SUM(CASE WHEN reason IS NOT NULL THEN 1 ELSE 0 END) AS rejected
       FROM r GROUP BY 1, 2),
dl AS (SELECT file_name, received_at, COUNT(*) AS lines FROM feed_lines GROUP BY 1, 2),
fm AS (SELECT file_name, min(received_at) AS first_at FROM feed_lines GROUP BY 1)
SELECT dl.file_name, dl.received_at, dl.lines, CAST(coalesce(ra.data_lines, 0) AS BIGINT) AS data_lines,
       CAST(coalesce(ra.rejected, 0) AS BIGINT) AS rejected, dl.received_at > fm.first_at AS redelivery
FROM dl LEFT JOIN ra USING (file_name, received_at) JOIN fm USING (file_name)
"""

LATE_FEED_ROWS_SQL = "WITH " + _FIRST_DELIVERY_SQL + "," + _FLIGHT_LINES_SQL.replace("{src}", "fd") + """,
v AS (SELECT file_name, line_no, received_at, {day} AS flight_day FROM flv WHERE reason IS NULL)
SELECT file_name, line_no, flight_day, received_at, CAST(CAST(received_at AS DATE) - flight_day AS INT) AS days_late
FROM v WHERE CAST(received_at AS DATE) - flight_day > 62
"""


def _late_sql() -> str:
    from wayfare.functions.dates import LENIENT_DAY_SQL

    return LATE_FEED_ROWS_SQL.replace("{day}", LENIENT_DAY_SQL)


LATE_FEED_ROWS_SQL = _late_sql()

FEED_LINE_LINEAGE_SQL = "WITH " + _FIRST_DELIVERY_SQL + "," + _FLIGHT_LINES_SQL.replace("{src}", "fd") + """
SELECT file_name, line_no, received_at, line, passenger_id, flight_id, origin, destination, flight_date FROM flv WHERE reason IS NULL
"""

MONTHLY_COUNT_RESTATEMENTS_SQL = "WITH " + _FIRST_DELIVERY_SQL + "," + _FLIGHT_LINES_SQL.replace("{src}", "fd") + f""",
v AS (SELECT printf('%04d-%02d', {WRITTEN_YEAR_SQL}, {WRITTEN_MONTH_SQL}) AS year_month,
             strftime(received_at, '%Y-%m') AS known_month, flight_id FROM flv WHERE reason IS NULL)
SELECT a.year_month, a.known_month, COUNT(DISTINCT v.flight_id) AS flight_count, COUNT(*) AS legs
FROM (SELECT DISTINCT year_month, known_month FROM v) a
JOIN v ON v.year_month = a.year_month AND v.known_month <= a.known_month GROUP BY 1, 2
"""
