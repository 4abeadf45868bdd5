"""Chart file delivery: parse raw CSV lines, audit deliveries and load new files once.

The delivery tables are ``chart_files`` (the manifest: one row per delivery
of a file name) and ``chart_lines`` (the physical lines of each delivery).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from hitparade.functions.csvfields import BOOLEAN, DOUBLE, INTEGER
from hitparade.functions.missing import MISSING_TOKENS
from hitparade.operators.ordering import top_k
from hitparade.plans.cleaned import clean_entries
from hitparade.plans.sqlparts import CLEAN_HISTORY
from hitparade.session import new_folder
from hitparade.sources import chart_lines as cl, export_files
from hitparade.sources.sinks import exists, list_dirs, write_parquet, write_text
from hitparade.sources.split_csv import read_records
from hitparade.sources.tables import chart_exports, chart_files, chart_lines

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _tok(expr: str) -> str:
    return f"CASE WHEN {expr} IN ({_TOKENS}) THEN NULL ELSE {expr} END"


# A field in the reference statement's own terms: quoted text, or text without comma and first quote.
_SQL_FIELD = '"(?:[^"]|"")*"|(?:[^,"][^,]*)?'
_NAMES = "['title', 'rank', 'date', 'artist', 'url', 'region', 'chart', 'trend', 'streams']"

_UNQUOTE = ("lambda f: CASE WHEN starts_with(f, '\"') "
            "THEN replace(substring(f, 2, length(f) - 2), '\"\"', '\"') ELSE f END")

# Every distinct data line with its fields mapped by header name (text), and
# the quarantine reason (NULL for a good line).
PARSED_LINES_SQL = f"""
WITH l AS (SELECT DISTINCT file_id, line_no, line FROM chart_lines),
h AS (SELECT file_id, list_transform(regexp_extract_all(',' || line, ',({_SQL_FIELD})', 1), {_UNQUOTE}) AS hdr
      FROM l WHERE line_no = 1),
d AS (SELECT l.file_id, l.line_no, l.line, h.hdr,
             regexp_full_match(',' || l.line, '(?:,(?:{_SQL_FIELD}))+') AS closed
      FROM l JOIN h ON l.file_id = h.file_id WHERE l.line_no > 1 AND l.line <> ''),
s AS (SELECT *, CASE WHEN closed THEN list_transform(regexp_extract_all(',' || line, ',({_SQL_FIELD})', 1),
                                                     {_UNQUOTE}) END AS flds FROM d),
v AS (SELECT file_id, line_no, line, closed, len(flds) AS n, list_has_all(hdr, {_NAMES}) AS named,
             {_tok("flds[list_position(hdr, 'title')]")} AS title,
             {_tok("flds[list_position(hdr, 'rank')]")} AS rank,
             {_tok("flds[list_position(hdr, 'date')]")} AS chart_date,
             {_tok("flds[list_position(hdr, 'artist')]")} AS artist,
             {_tok("flds[list_position(hdr, 'url')]")} AS track_url,
             {_tok("flds[list_position(hdr, 'region')]")} AS region,
             {_tok("flds[list_position(hdr, 'chart')]")} AS chart,
             {_tok("flds[list_position(hdr, 'trend')]")} AS trend,
             {_tok("flds[list_position(hdr, 'streams')]")} AS streams
      FROM s)
SELECT *, CASE WHEN NOT named THEN 'bad_header' WHEN NOT closed THEN 'unclosed_quote' WHEN n <> 9 THEN 'field_count'
   WHEN NOT ((rank IS NULL OR (regexp_full_match(rank, '{INTEGER}') AND TRY_CAST(rank AS INTEGER) IS NOT NULL))
         AND (streams IS NULL OR (regexp_full_match(streams, '{INTEGER}') AND TRY_CAST(streams AS BIGINT) IS NOT NULL)))
   THEN 'bad_integer' END AS reason
FROM v
"""

CHART_CSV_LOAD_SQL = f"""
SELECT file_id, line_no, title, CAST(rank AS INTEGER) AS rank, chart_date, artist, track_url,
       region, chart, trend, CAST(streams AS BIGINT) AS streams
FROM ({PARSED_LINES_SQL}) WHERE reason IS NULL
"""


def chart_csv_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Parse every delivered line into typed chart rows; quarantine the bad lines.

    Writes ``rows`` and ``quarantine`` under ``target`` (a new work folder by
    default) and returns the rows as written.
    """
    target = target or new_folder(spark, "chart_csv_load")
    parsed = cl.parse_lines(chart_lines(spark, data_dir)).checkpoint()
    write_parquet(cl.quarantined(parsed), f"{target}/quarantine")
    write_parquet(cl.good_rows(parsed), f"{target}/rows")
    return spark.read.parquet(f"{target}/rows")


CHART_LINE_QUARANTINE_SUMMARY_SQL = f"""
SELECT file_id, reason, count(*) AS n_lines, min(line_no) AS first_line_no
FROM ({PARSED_LINES_SQL}) WHERE reason IS NOT NULL GROUP BY file_id, reason
"""


def chart_line_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined lines per file and reason, with the first such line number."""
    bad = cl.quarantined(cl.parse_lines(chart_lines(spark, data_dir)))
    return (bad.groupBy("file_id", "reason")
            .agg(F.count("*").alias("n_lines"), F.min("line_no").alias("first_line_no")))


def _inference_sql() -> str:
    parts = []
    for h in cl.HEADER_NAMES:
        col = cl.HEADER_TO_COLUMN[h]
        bad_int = (f"count(*) FILTER (WHERE {col} IS NOT NULL AND NOT coalesce(regexp_full_match({col}, "
                   f"'{INTEGER}') AND TRY_CAST({col} AS BIGINT) IS NOT NULL, false))")
        bad_dbl = f"count(*) FILTER (WHERE {col} IS NOT NULL AND NOT regexp_full_match({col}, '{DOUBLE}'))"
        bad_bool = f"count(*) FILTER (WHERE {col} IS NOT NULL AND NOT regexp_full_match({col}, '{BOOLEAN}'))"
        parts.append(
            f"SELECT '{h}' AS column_name, CASE WHEN count({col}) = 0 THEN 'string' "
            f"WHEN {bad_int} = 0 THEN 'bigint' WHEN {bad_dbl} = 0 THEN 'double' "
            f"WHEN {bad_bool} = 0 THEN 'boolean' ELSE 'string' END AS inferred_type, "
            f"count({col}) AS non_null, count(*) - count({col}) AS n_null "
            f"FROM ({PARSED_LINES_SQL}) WHERE closed AND n = 9")
    return "\nUNION ALL\n".join(parts)


CHART_CSV_SCHEMA_INFERENCE_SQL = _inference_sql()


def chart_csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type a schema-less read would give each chart CSV field, from all lines.

    One aggregate over the well-shaped lines computes, per field, how many
    present values fail to parse as bigint, double and boolean.
    """
    from hitparade.functions.csvfields import BOOLEAN as B, DOUBLE as D
    parsed = cl.parse_lines(chart_lines(spark, data_dir)).where(
        F.col("_closed") & (F.col("_n") == cl.N_FIELDS))
    aggs, rows = [], []
    for i, h in enumerate(cl.HEADER_NAMES):
        c = F.col(cl.HEADER_TO_COLUMN[h])
        aggs += [F.count(c).alias(f"nn{i}"), F.count("*").alias(f"all{i}"),
                 F.count_if(c.isNotNull() & ~cl.integer_ok(c, "bigint")).alias(f"bi{i}"),
                 F.count_if(c.isNotNull() & ~c.rlike(D)).alias(f"bd{i}"),
                 F.count_if(c.isNotNull() & ~c.rlike(B)).alias(f"bb{i}")]
        kind = (F.when(F.col(f"nn{i}") == 0, "string").when(F.col(f"bi{i}") == 0, "bigint")
                .when(F.col(f"bd{i}") == 0, "double").when(F.col(f"bb{i}") == 0, "boolean")
                .otherwise("string"))
        rows.append(F.struct(F.lit(h).alias("column_name"), kind.alias("inferred_type"),
                             F.col(f"nn{i}").alias("non_null"),
                             (F.col(f"all{i}") - F.col(f"nn{i}")).alias("n_null")))
    return parsed.agg(*aggs).select(F.inline(F.array(*rows)))


def data_line_counts(lines: DataFrame) -> DataFrame:
    """Per delivered file_id: its distinct non-empty lines after the header (no parsing)."""
    return cl.distinct_lines(lines).groupBy("file_id").agg(
        F.count_if((F.col("line_no") > 1) & (F.col("line") != "")).alias("data_lines"))


def delivery_stats(lines: DataFrame) -> DataFrame:
    """Per delivered file_id: data lines and bad lines."""
    bad = (cl.quarantined(cl.parse_lines(lines)).groupBy("file_id")
           .agg(F.count("*").alias("bad_lines")))
    return data_line_counts(lines).join(bad, "file_id", "left").fillna(0, ["bad_lines"])


def latest_deliveries(files: DataFrame) -> DataFrame:
    """Per file name, the listed delivery with the latest delivered_at (ties: larger file_id)."""
    return (top_k(files, ["file_name"], [F.col("delivered_at").desc(), F.col("file_id").desc()], 1)
            .drop("position"))


CHART_DELIVERY_RECONCILIATION_SQL = f"""
WITH st AS (SELECT file_id, count(*) FILTER (WHERE line_no > 1 AND line <> '') AS data_lines
            FROM (SELECT DISTINCT file_id, line_no, line FROM chart_lines) GROUP BY file_id),
bad AS (SELECT file_id, count(*) AS bad_lines FROM ({PARSED_LINES_SQL}) WHERE reason IS NOT NULL
        GROUP BY file_id),
lat AS (SELECT file_id FROM chart_files
        QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY delivered_at DESC, file_id DESC) = 1)
SELECT coalesce(f.file_id, st.file_id) AS file_id, f.file_name, f.declared_rows,
       coalesce(st.data_lines, 0) AS data_lines, coalesce(bad.bad_lines, 0) AS bad_lines,
       CASE WHEN st.file_id IS NULL THEN 'missing' WHEN f.file_id IS NULL THEN 'unlisted'
            WHEN st.data_lines < f.declared_rows THEN 'short'
            WHEN st.data_lines > f.declared_rows THEN 'long' ELSE 'ok' END AS status,
       coalesce(f.file_id IN (SELECT file_id FROM lat), false) AS is_latest
FROM chart_files f FULL OUTER JOIN st ON f.file_id = st.file_id
LEFT JOIN bad ON bad.file_id = coalesce(f.file_id, st.file_id)
"""


def chart_delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivery checked against the manifest: missing, unlisted, short, long or ok."""
    files = chart_files(spark, data_dir)
    stats = delivery_stats(chart_lines(spark, data_dir)).withColumn("_seen", F.lit(True))
    latest = latest_deliveries(files).select("file_id", F.lit(True).alias("is_latest"))
    joined = (files.withColumn("_listed", F.lit(True)).join(stats, "file_id", "full_outer")
              .join(latest, "file_id", "left"))
    status = (F.when(F.col("_seen").isNull(), "missing")
              .when(F.col("_listed").isNull(), "unlisted")
              .when(F.col("data_lines") < F.col("declared_rows"), "short")
              .when(F.col("data_lines") > F.col("declared_rows"), "long")
              .otherwise("ok"))
    return joined.select(
        "file_id", "file_name", "declared_rows",
        F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
        F.coalesce("bad_lines", F.lit(0)).cast("bigint").alias("bad_lines"),
        status.alias("status"), F.coalesce("is_latest", F.lit(False)).alias("is_latest"))


CHART_REDELIVERY_CHANGES_SQL = """
WITH l AS (SELECT DISTINCT file_id, line_no, line FROM chart_lines),
p AS (SELECT * FROM (SELECT file_id, file_name, lag(file_id) OVER (PARTITION BY file_name ORDER BY delivered_at, file_id) AS prev
                     FROM chart_files WHERE file_id IN (SELECT file_id FROM l)) WHERE prev IS NOT NULL),
t AS (SELECT file_id, line, count(*) AS n FROM l GROUP BY file_id, line)
SELECT file_id, file_name, prev AS previous_file_id,
       NOT EXISTS (SELECT line_no, line FROM l WHERE l.file_id = p.file_id EXCEPT SELECT line_no, line FROM l WHERE l.file_id = p.prev)
       AND NOT EXISTS (SELECT line_no, line FROM l WHERE l.file_id = p.prev EXCEPT SELECT line_no, line FROM l WHERE l.file_id = p.file_id)
         AS identical,
       CAST((SELECT coalesce(sum(greatest(a.n - coalesce(b.n, 0), 0)), 0) FROM t a LEFT JOIN t b ON b.file_id = p.prev AND a.line = b.line
             WHERE a.file_id = p.file_id) AS BIGINT) AS added_lines,
       CAST((SELECT coalesce(sum(greatest(a.n - coalesce(b.n, 0), 0)), 0) FROM t a LEFT JOIN t b ON b.file_id = p.file_id AND a.line = b.line
             WHERE a.file_id = p.prev) AS BIGINT) AS removed_lines
FROM p
"""


def chart_redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each repeated delivery of a file name against the one before: the same file, or how many lines changed.

    Only lines of repeated deliveries are read as text. A line counts +1 in
    the new delivery and -1 in the previous one; what is left per text is
    added or removed, and what is left per line number shows any change.
    """
    lines = chart_lines(spark, data_dir)
    arrived = chart_files(spark, data_dir).join(lines.select("file_id"), "file_id", "left_semi")
    order = Window.partitionBy("file_name").orderBy("delivered_at", "file_id")
    again = (arrived.select("file_id", "file_name", F.lag("file_id").over(order).alias("previous_file_id"))
             .where("previous_file_id IS NOT NULL"))
    sides = again.select("*", F.explode(F.create_map(F.lit(1), F.col("file_id"), F.lit(-1), F.col("previous_file_id")))
                         .alias("side", "source"))
    key = ["file_id", "file_name", "previous_file_id"]
    per_line = (sides.join(cl.distinct_lines(lines).withColumnRenamed("file_id", "source"), "source")
                .groupBy(*key, "line", "line_no").agg(F.sum("side").alias("left")))
    per_text = per_line.groupBy(*key, "line").agg(F.sum("left").alias("left"), F.max(F.abs("left")).alias("moved"))
    return per_text.groupBy(*key).agg(
        (F.max("moved") == 0).alias("identical"), F.sum(F.greatest("left", F.lit(0))).alias("added_lines"),
        F.sum(F.greatest(-F.col("left"), F.lit(0))).alias("removed_lines"))


# --- incremental loading -------------------------------------------------------------

CHART_CSV_INCREMENTAL_LOAD_SQL = f"""
WITH st AS (SELECT file_id, count(*) FILTER (WHERE line_no > 1 AND line <> '') AS data_lines
            FROM (SELECT DISTINCT file_id, line_no, line FROM chart_lines) GROUP BY file_id),
chosen AS (SELECT f.file_id, f.file_name FROM chart_files f JOIN st ON f.file_id = st.file_id
           WHERE st.data_lines = f.declared_rows
           QUALIFY row_number() OVER (PARTITION BY f.file_name
                                      ORDER BY f.delivered_at DESC, f.file_id DESC) = 1)
SELECT r.file_id, r.line_no, c.file_name, r.title, r.rank, r.chart_date, r.artist, r.track_url,
       r.region, r.chart, r.trend, r.streams
FROM ({CHART_CSV_LOAD_SQL}) r JOIN chosen c ON r.file_id = c.file_id
"""


def chosen_deliveries(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file name, its latest complete delivery (data lines equal to declared rows).

    Completeness only needs line counts, so nothing is parsed here; the
    parser later runs on the chosen deliveries alone.
    """
    stats = data_line_counts(lines)
    complete = (files.join(stats, "file_id", "inner")
                .where(F.col("data_lines") == F.col("declared_rows")))
    return latest_deliveries(complete).select("file_id", "file_name")


class IncrementalLoad:
    """Loads each file name once, from its latest complete delivery, exactly once.

    State lives under ``root``:

    * ``runs/<run>/rows``, ``runs/<run>/quarantine``, ``runs/<run>/loaded``,
      ``runs/<run>/unloaded``: what one run wrote (typed rows, bad lines,
      loaded deliveries, file names still lacking a complete delivery);
    * ``commits/<run>``: written last; a run without it never happened.

    A stopped run leaves an uncommitted folder that readers ignore, and the
    next run loads the same deliveries again under a new run id, so a file
    is neither skipped nor repeated. A newer complete delivery of a file
    name that was already loaded replaces it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def committed_runs(self) -> list[str]:
        runs = list_dirs(self.spark, f"{self.root}/runs")
        return sorted(r for r in runs if exists(self.spark, f"{self.root}/commits/{r}"))

    def _read(self, part: str, schema: str) -> DataFrame:
        paths = [f"{self.root}/runs/{r}/{part}" for r in self.committed_runs()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    LOADED_SCHEMA = "file_name string, file_id bigint, run string"

    def loaded(self) -> DataFrame:
        """The delivery currently loaded for each file name."""
        runs = self._read("loaded", self.LOADED_SCHEMA)
        return (top_k(runs, ["file_name"], [F.col("run").desc()], 1)
                .select("file_name", "file_id"))

    def run(self, files: DataFrame, lines: DataFrame, stop_before_commit: bool = False) -> str | None:
        """Load the deliveries not loaded yet; returns the run id, or None if nothing was new."""
        chosen = chosen_deliveries(files, lines)
        todo = chosen.join(self.loaded(), ["file_name", "file_id"], "left_anti").checkpoint()
        if todo.isEmpty():
            return None
        run = f"{len(self.committed_runs()):08d}-{uuid.uuid4().hex[:8]}"
        out = f"{self.root}/runs/{run}"
        parsed = (cl.parse_lines(lines.join(todo.select("file_id"), "file_id", "left_semi"))
                  .join(todo, "file_id", "inner").checkpoint())
        write_parquet(cl.quarantined(parsed), f"{out}/quarantine")
        write_parquet(cl.good_rows(parsed).join(todo, "file_id", "inner")
                      .select("file_id", "line_no", "file_name", *cl.LOADED_COLUMNS[2:]),
                      f"{out}/rows")
        write_parquet(todo.select("file_name", "file_id", F.lit(run).alias("run")), f"{out}/loaded")
        write_parquet(self.unloaded(files, lines), f"{out}/unloaded")
        if stop_before_commit:
            return run
        write_text(self.spark, f"{self.root}/commits/{run}", run)
        return run

    ROW_SCHEMA = ("file_id bigint, line_no int, file_name string, title string, rank int, "
                  "chart_date string, artist string, track_url string, region string, "
                  "chart string, trend string, streams bigint")

    def rows(self) -> DataFrame:
        """The loaded chart rows: those of the current delivery of each file name."""
        current = self.loaded().select("file_id")
        return self._read("rows", self.ROW_SCHEMA).join(current, "file_id", "left_semi")

    def unloaded_report(self) -> DataFrame:
        """The file names the latest committed run found without a complete delivery."""
        runs = self.committed_runs()
        if not runs:
            return self.spark.createDataFrame([], "file_name string")
        return self.spark.read.parquet(f"{self.root}/runs/{runs[-1]}/unloaded")

    def unloaded(self, files: DataFrame, lines: DataFrame) -> DataFrame:
        """File names listed in the manifest that have no complete delivery."""
        chosen = chosen_deliveries(files, lines).select("file_name")
        return files.select("file_name").distinct().join(chosen, "file_name", "left_anti")


def chart_csv_incremental_load(spark: SparkSession, data_dir: str,
                               state_root: str | None = None) -> DataFrame:
    """Load newly delivered chart files once per file name and return the loaded rows."""
    loader = IncrementalLoad(spark, state_root or new_folder(spark, "chart_csv_incremental"))
    loader.run(chart_files(spark, data_dir), chart_lines(spark, data_dir))
    return loader.rows()


def chart_csv_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported chart files as typed records, from files written and read back.

    Beside the records the run's folder gets two reports: ``types`` (what each
    column's values would be read as) and ``rejected`` (files left out, and why).
    """
    root = new_folder(spark, "chart_csv_file_scan")
    export_files.write_files(chart_exports(spark, data_dir), f"{root}/files")
    export_files.read_files(spark, f"{root}/files").write.parquet(f"{root}/records")
    rows = spark.read.parquet(f"{root}/records")
    export_files.column_types(rows).write.parquet(f"{root}/types")
    rows.where("rejected is not null").select("export_id", "rejected").write.parquet(f"{root}/rejected")
    return export_files.typed(rows, "export_id", "pos")


CHARTS_FILE_EXPORT_SQL = f"""
SELECT {_tok('title')} AS title, CAST(rank AS BIGINT) AS rank, {_tok('chart_date')} AS date, {_tok('artist')} AS artist,
       {_tok('track_url')} AS url, {_tok('region')} AS region, {_tok('chart')} AS chart, {_tok('trend')} AS trend, streams
FROM ({CLEAN_HISTORY})
"""


def charts_file_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the clean chart history as one CSV file for the dashboards, and return what loading it gives.

    ``path`` is where the file goes (by default a new work folder). Text that
    looks like a missing value, such as a title ``NA``, is loaded as null.
    """
    path = path or f"{new_folder(spark, 'charts_file')}/charts.csv"
    export_files.write_one_file(
        clean_entries(spark, data_dir).select(*(F.col(cl.HEADER_TO_COLUMN[n]).alias(n) for n in export_files.EXPORT_ORDER)), path)
    return export_files.typed(export_files.named_fields(*read_records(spark, path)))
