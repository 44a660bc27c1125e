"""Write CSV and line-based text as directories of self-contained part files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from concordat.operators.joins import union_by_name
from concordat.sources.csv_files import COMMA, Dialect

# Each file has to be uploaded whole, so keep files small.
ROWS_PER_FILE = 500_000

# Lower bound on rows per file when splitting output further to use idle cores.
MIN_ROWS_PER_FILE = 25_000


def write_csv(df: DataFrame, path: str, dialect: Dialect = COMMA) -> None:
    """Write a DataFrame as CSV that round-trips through `sources.csv_files`."""
    writer = df.write.options(**dialect.options, maxRecordsPerFile=ROWS_PER_FILE)
    # Without a header, an unquoted first value could be mistaken for a byte order mark.
    writer.csv(path, quoteAll=not dialect.header)


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType, dialect: Dialect
) -> DataFrame:
    """Read back `write_csv` output. Part files are small and well-formed, so each is read whole."""
    reader = spark.read.schema(schema).options(
        **dialect.options, emptyValue=dialect.null_token
    )
    return reader.csv(path, multiLine=True, mode="FAILFAST", lineSep="\n")


def add_to_packages(
    df: DataFrame, output_dir: str, partition_col: str, file_name: str
) -> None:
    """Write a sorted file `file_name` to one subdirectory per value of `partition_col`.

    The format is CSV if the name ends in `.csv`, otherwise text lines from the only other column.
    Large partitions are written by multiple tasks. Concurrent writes to `output_dir` are not safe.
    """
    data_cols = [f"`{column}`" for column in df.columns if column != partition_col]
    rebalanced_df = df.withColumn("file", lit(file_name)).hint(
        "rebalance", partition_col
    )
    writer = rebalanced_df.sortWithinPartitions(
        partition_col, "file", *data_cols
    ).write.mode("append")
    writer = writer.partitionBy(partition_col, "file").option(
        "maxRecordsPerFile", ROWS_PER_FILE
    )
    if file_name.endswith(".csv"):
        writer.options(**COMMA.options).csv(output_dir)
    else:
        writer.text(output_dir)


def write_lines(
    df: DataFrame,
    path: str,
    header: str | None = None,
    footer: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write the `line` column as sorted UTF-8 text, with `header` and `footer` in every file.

    Rows are hash-partitioned across files on all columns. Multiline values stay together. Empty
    input still produces one file.
    """
    spark, row_count = df.sparkSession, df.count()
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // MIN_ROWS_PER_FILE
    )
    file_count = max(1, parallelism, math.ceil(row_count / rows_per_file))
    file_id = pmod(xxhash64(*df.columns), lit(file_count))
    sections = [df.select(file_id.alias("id"), lit(1).alias("section"), "line")]
    file_ids_df = spark.range(file_count, numPartitions=1)
    for section, text in ((0, header), (2, footer)):
        if text is not None:
            sections.append(
                file_ids_df.withColumns({"section": lit(section), "line": lit(text)})
            )
    partitioned_df = union_by_name(*sections).repartitionById(
        file_count, col("id").cast("int")
    )
    lines_df = partitioned_df.sortWithinPartitions("section", "line").select("line")
    lines_df.write.option("maxRecordsPerFile", 0).text(path)
