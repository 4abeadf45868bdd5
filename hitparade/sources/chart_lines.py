"""Parsing delivered chart CSV files from their stored lines.

``chart_lines`` holds every physical line of every delivered file
(``file_id``, ``line_no``, ``line``). Line 1 is the header; its nine names
say which field is which, in any order. Parsing is a join of each data line
with its file's header (one row per file, broadcast by adaptive execution
when small) followed by column expressions: no Python runs per line.

A data line is quarantined, with the first reason that applies, when

* ``bad_header``: its file's header lacks one of the nine names;
* ``unclosed_quote``: a quoted field never closes;
* ``field_count``: it does not have nine fields;
* ``bad_integer``: rank or streams, after nulling missing-value tokens, is
  neither NULL nor a plain optionally signed decimal integer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from hitparade.functions.csvfields import INTEGER, quotes_closed, split_fields
from hitparade.functions.missing import null_tokens

# Header name -> loaded column name, in the order of the loaded rows.
HEADER_TO_COLUMN = {
    "title": "title", "rank": "rank", "date": "chart_date", "artist": "artist",
    "url": "track_url", "region": "region", "chart": "chart", "trend": "trend",
    "streams": "streams",
}
HEADER_NAMES = tuple(HEADER_TO_COLUMN)
LOADED_COLUMNS = ("file_id", "line_no", "title", "rank", "chart_date", "artist", "track_url",
                  "region", "chart", "trend", "streams")
N_FIELDS = len(HEADER_NAMES)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Lines stored twice (same file_id and line_no) are identical: keep one.

    A whole-row ``distinct`` is a hash aggregate combined in each task.
    """
    return lines.select("file_id", "line_no", "line").distinct()


def headers(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("line_no") == 1).select(
        "file_id", split_fields(F.col("line")).alias("_header"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines after the header."""
    return lines.where((F.col("line_no") > 1) & (F.col("line") != ""))


def field(name: str) -> Column:
    """The value of header ``name`` on a split line, tokens nulled."""
    pos = F.array_position(F.col("_header"), F.lit(name)).cast("int")
    return null_tokens(F.try_element_at(F.col("_fields"), F.nullif(pos, F.lit(0))))


def integer_ok(text: Column, cast_type: str) -> Column:
    """NULL, or an optionally signed decimal integer that fits ``cast_type``."""
    return text.isNull() | (text.rlike(INTEGER) & text.try_cast(cast_type).isNotNull())


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its fields split and mapped, and ``reason`` (NULL when good).

    Lines are de-duplicated first; data lines whose file has no header line
    cannot be mapped and are left out.
    """
    lines = distinct_lines(lines)
    return parse_with_headers(data_lines(lines), headers(lines))


def parse_with_headers(data: DataFrame, file_headers: DataFrame) -> DataFrame:
    """Parse data lines against per-file headers (``file_id``, ``_header``)."""
    parsed = (data.join(file_headers, "file_id", "inner")
              .withColumn("_closed", quotes_closed(F.col("line")))
              .withColumn("_fields", F.when(F.col("_closed"), split_fields(F.col("line")))))
    values = {HEADER_TO_COLUMN[h]: field(h) for h in HEADER_NAMES}
    named = F.size(F.array_intersect("_header", F.array(*map(F.lit, HEADER_NAMES)))) == N_FIELDS
    parsed = parsed.select("file_id", "line_no", "line", "_closed", named.alias("_named"),
                           F.size("_fields").alias("_n"),
                           *[v.alias(k) for k, v in values.items()])
    reason = (F.when(~F.col("_named"), "bad_header").when(~F.col("_closed"), "unclosed_quote")
              .when(F.col("_n") != N_FIELDS, "field_count")
              .when(~(integer_ok(F.col("rank"), "int") & integer_ok(F.col("streams"), "bigint")),
                    "bad_integer"))
    return parsed.withColumn("reason", reason)


def good_rows(parsed: DataFrame) -> DataFrame:
    """Typed chart rows of the good lines."""
    return (parsed.where(F.col("reason").isNull())
            .withColumn("rank", F.col("rank").try_cast("int"))
            .withColumn("streams", F.col("streams").try_cast("bigint"))
            .select(*LOADED_COLUMNS))


def quarantined(parsed: DataFrame) -> DataFrame:
    """Bad lines with file_id, line_no, reason and the raw line."""
    return parsed.where(F.col("reason").isNotNull()).select("file_id", "line_no", "reason", "line")


def load_lines(lines: DataFrame) -> DataFrame:
    return good_rows(parse_lines(lines))
