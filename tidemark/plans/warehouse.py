"""Where the warehouse keeps its tables, and how jobs read the source tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import schemas
from tidemark.sources.tables import empty_table, read_source, table_scan

# Growing tables are stored in parts by a hash of their key, each part a folder `_part=<i>-of-<n>`.  The
# changed keys alone tell which parts a refresh batch has to read and rewrite.
PART_COLUMN = "_part"
PART_KEYS = {
    ("silver", "customer"): ("customer_id",),
    ("gold", "dim_customer"): ("customer_id",),
    ("silver", "store_sales"): ("ticket_number", "item_id"),
    ("gold", "fact_store_sales"): ("ticket_number", "item_id"),
}

# Up to so many parts, each task that writes a table makes a file of a good size for every part.
FEW_PARTS = 32


def part_count(spark: SparkSession) -> int:
    """How many parts a new table gets: the session's `tidemark.parts`, 16 by default.

    A part should hold about a gigabyte.  Existing tables keep their number.
    """
    return int(spark.conf.get("tidemark.parts", "16"))


def piece_count(spark: SparkSession) -> int:
    """Into how many pieces a merge deals a table's keys: a multiple of the parts, at least one for each shuffle partition."""
    parts = part_count(spark)
    return parts * -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // parts)


def part_name(keys: Sequence[str], count: int) -> Column:
    """The part that a row belongs to."""
    return F.format_string(f"%05d-of-{count:05d}", F.pmod(F.xxhash64(*keys), F.lit(count)))


def write_table(df: DataFrame, path: str, key: tuple[str, str], count: int | None = None, dealt: bool = False) -> None:
    """Write a table, in `count` parts when it is stored that way.

    Before a write in many parts the rows are rebalanced by part: adaptive execution keeps a part's
    rows together, splits a large one into pieces of the advisory partition size and merges
    small ones, so each part gets a few well-sized files instead of one file per task.  With few parts,
    a file per task and part is large enough, and the table isn't shuffled.  Rows that are `dealt` into parts
    already are written as they are, too.
    """
    if key in PART_KEYS:
        count = count or part_count(df.sparkSession)
        parted = df.withColumn(PART_COLUMN, part_name(PART_KEYS[key], count))
        parted = parted if dealt or count <= FEW_PARTS else parted.hint("rebalance", PART_COLUMN)
        parted.write.mode("overwrite").option("compression", "zstd").partitionBy(PART_COLUMN).parquet(path)
    else:
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)


DDL = {(layer, name): ddl for layer, name, ddl in schemas.WAREHOUSE_TABLES}


def read_declared(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Scan a written table and return its columns in declared order and types."""
    df = table_scan(spark, path, ddl)
    return df.select([F.col(n).cast(t).alias(n) for n, t in schemas.columns(ddl)])


@dataclass(frozen=True)
class Sources:
    """The source tables of one data set, read with their declared schemas."""

    spark: SparkSession
    source_dir: str

    def customer(self) -> DataFrame:
        return read_source(self.spark, self.source_dir, "customer_src", schemas.CUSTOMER_SRC)

    def item(self) -> DataFrame:
        return read_source(self.spark, self.source_dir, "item_src", schemas.ITEM_SRC)

    def store(self) -> DataFrame:
        return read_source(self.spark, self.source_dir, "store_src", schemas.STORE_SRC)

    def store_sales(self) -> DataFrame:
        return read_source(self.spark, self.source_dir, "store_sales_src", schemas.STORE_SALES_SRC)

    def date_dim(self) -> DataFrame:
        return read_source(self.spark, self.source_dir, "date_dim", schemas.DATE_DIM)

    def time_dim(self) -> DataFrame:
        return read_source(self.spark, self.source_dir, "time_dim", schemas.TIME_DIM)

    def task_history(self) -> DataFrame:
        return read_source(self.spark, self.source_dir, "task_history", schemas.TASK_HISTORY)

    def feed(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name, schemas.FEED_SCHEMAS[name])

    def feed_path(self, name: str) -> str:
        return f"{self.source_dir.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class Warehouse:
    """A folder holding the twelve tables as <root>/<layer>/<table>."""

    spark: SparkSession
    root: str

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def write(self, layer: str, name: str, df: DataFrame, dealt: bool = False) -> DataFrame:
        write_table(df, self.path(layer, name), (layer, name), dealt=dealt)
        return self.read(layer, name)

    def create_empty(self) -> None:
        """Create the twelve tables without rows, with their declared columns."""
        for layer, name, ddl in schemas.WAREHOUSE_TABLES:
            self.write(layer, name, empty_table(self.spark, ddl))

    def read(self, layer: str, name: str) -> DataFrame:
        return read_declared(self.spark, self.path(layer, name), DDL[(layer, name)])
