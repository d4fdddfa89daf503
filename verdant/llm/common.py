"""Column expressions for words and the stored intermediate tables of the corpus jobs."""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.session import checkpoint_dir

# Words are runs of characters other than ASCII white space (space, tab to carriage return).
WHITE_SPACE = r"[\x20\x09-\x0D]+"
SPACED_WORD = r"[^\x20\x09-\x0D]+"
# Letters and digits as licence and benchmark matching see them: everything non-ASCII counts.
NON_ALNUM = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only, so that no character changes its length."""
    return F.translate(text, UPPER, LOWER)


def split_words(text: Column, separator: str) -> Column:
    """The non-empty pieces between separators; null text has no words."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separator), "")


def with_value(value: Column, use) -> Column:
    """``use(value)``, with ``value`` evaluated once however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), 0)


def running_total(values: Column) -> Column:
    """For an array of numbers, the sum of all elements before each one.

    Sums are built in blocks of 256, so that a long array costs far less than the square
    of its length.
    """
    block = 256

    def before(xs: Column, start: Column) -> Column:
        return F.aggregate(
            xs, F.struct(start.alias("next"), F.array().cast("array<bigint>").alias("out")),
            lambda acc, x: F.struct((acc["next"] + x).alias("next"), F.concat(acc["out"], F.array(acc["next"])).alias("out")),
            lambda acc: acc["out"])

    def total(longs: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.greatest(F.size(longs) - 1, F.lit(0)), F.lit(block)),
                             lambda s: F.slice(longs, s + 1, block))
        sums = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0).cast("bigint"), lambda a, x: a + x))
        return F.flatten(F.zip_with(blocks, before(sums, F.lit(0).cast("bigint")), before))

    return with_value(values.cast("array<bigint>"), total)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder in the storage that the driver and all executors share."""
    return f"{checkpoint_dir(spark).rstrip('/')}/corpus/{name}-{uuid.uuid4().hex}"


@contextmanager
def freed_shuffles(spark: SparkSession):
    """Within this block, a query's shuffle files go when it ends. For writes, which no one runs again."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


_made: ContextVar[tuple[list[str], ...]] = ContextVar("made", default=())  # tables of each open ``passing_tables``


def stored(df: DataFrame, name: str, compression: str = "snappy", lasting: bool = False) -> DataFrame:
    """Write ``df`` as Parquet in shared storage and read it back.

    Later steps then neither repeat the work nor depend on any one executor's disk. A ``lasting``
    table outlives the innermost :func:`passing_tables`.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    with freed_shuffles(spark):
        df.write.parquet(path, compression=compression)
    for tables in _made.get()[:-1][-1:] if lasting else _made.get()[-1:]:
        tables.append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession):
    """The tables that :func:`stored` makes within this block go when it ends, but for lasting ones."""
    made: list[str] = []
    outer = _made.set((*_made.get(), made))
    try:
        yield
    finally:
        _made.reset(outer)
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs
    for path in made:
        folder = fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def only_result(spark: SparkSession, job, name: str) -> DataFrame:
    """Store what ``job()`` returns, and remove the tables that it stored on the way."""
    with passing_tables(spark):
        return stored(job(), name, "zstd", lasting=True)
