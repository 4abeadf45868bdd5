"""Reading a headed CSV file the way a dataframe library's default reader does.

* A doubled quote inside a quoted field is one quote (``escape='"'``; Spark's
  default backslash escape would split such fields and shift later columns).
* Any of the missing-value tokens becomes NULL in every column, text
  included, so a title ``NA`` is missing. The tokens are a parameter.
* Without a schema, each column gets the first of bigint, double, boolean,
  string that all its present values parse as, decided by one aggregate
  over the whole file after nulling the tokens. Dates stay text.
* Quoted fields holding newlines need ``multi_line=True``, which stops Spark
  from splitting a file across tasks; it is off by default.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import StructType

from hitparade.functions.csvfields import BOOLEAN, DOUBLE, INTEGER
from hitparade.functions.missing import MISSING_TOKENS, null_tokens
from hitparade.functions.names import col


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             tokens=MISSING_TOKENS, multi_line: bool = False, mode: str = "PERMISSIVE") -> DataFrame:
    raw = (spark.read.option("header", True).option("escape", '"').option("quote", '"')
           .option("multiLine", multi_line).option("mode", mode)
           .option("inferSchema", False).option("nullValue", None)
           .option("emptyValue", "").option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False).csv(path))
    nulled = raw.select(*[null_tokens(col(c), tokens).alias(c) for c in raw.columns])
    if schema is not None:
        target = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        typed = Column.cast if mode == "FAILFAST" else Column.try_cast  # a bad value is null, or stops the read
        return nulled.select(*[typed(col(f.name), f.dataType).alias(f.name) for f in target.fields])
    return nulled.select(*[col(c).cast(t).alias(c) for c, t in infer_types(nulled).items()])


def infer_types(df: DataFrame) -> dict[str, str]:
    """Column -> SQL type: the first of bigint, double, boolean, string that fits all values."""
    aggs = []
    for i, c in enumerate(df.columns):
        v = col(c)
        aggs += [F.count(v).alias(f"n{i}"),
                 F.count_if(v.isNotNull() & ~(v.rlike(INTEGER) & v.try_cast("bigint").isNotNull()))
                 .alias(f"i{i}"),
                 F.count_if(v.isNotNull() & ~v.rlike(DOUBLE)).alias(f"d{i}"),
                 F.count_if(v.isNotNull() & ~v.rlike(BOOLEAN)).alias(f"b{i}")]
    row = df.agg(*aggs).first()
    types = {}
    for i, c in enumerate(df.columns):
        if row[f"n{i}"] == 0:
            types[c] = "string"
        elif row[f"i{i}"] == 0:
            types[c] = "bigint"
        elif row[f"d{i}"] == 0:
            types[c] = "double"
        elif row[f"b{i}"] == 0:
            types[c] = "boolean"
        else:
            types[c] = "string"
    return types


def with_position(df: DataFrame, name: str = "pos") -> DataFrame:
    """Add a dense 0-based row position in file order.

    Right after the scan, (file, split start, id within the task) orders rows
    as they appear in the files. Rows per split are counted in a small table
    (one row per split) whose running totals give each split's offset; no
    window spans the data. The tagged rows are checkpointed so both passes
    see the same ids.
    """
    tagged = (df.withColumn("_file", F.col("_metadata.file_path"))
                .withColumn("_start", F.col("_metadata.file_block_start"))
                .withColumn("_seq", F.monotonically_increasing_id())
                .checkpoint())
    splits = (tagged.groupBy("_file", "_start")
              .agg(F.count("*").alias("_n"), F.min("_seq").alias("_first")))
    before = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (tagged.join(splits.select("_file", "_start", "_offset", "_first"), ["_file", "_start"])
            .withColumn(name, (F.col("_offset") + F.col("_seq") - F.col("_first")).cast("bigint"))
            .drop("_file", "_start", "_seq", "_offset", "_first"))
