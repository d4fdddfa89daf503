"""Composite storage as fixed-size blocks per variable, partitioned by month and zone."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from verdant.functions.radiometry import BAND_NODATA, INDEX_NODATA
from verdant.operators.composite import INDEX_NAMES
from verdant.operators.raster import BANDS

BLOCK = 16
NODATA = {**{b: BAND_NODATA for b in BANDS}, **{i: INDEX_NODATA for i in INDEX_NAMES}}

STORED = StructType([
    StructField("variable", StringType()),
    StructField("row0", IntegerType()),
    StructField("col0", IntegerType()),
    StructField("values", ArrayType(IntegerType())),
    StructField("year_month", StringType()),
    StructField("epsg", IntegerType()),
])

REGION = 4096  # pixels along each side of what one task writes
PARTITION = ["year_month", "epsg"]
POINTER = "year_month string, epsg int, call string"
BLOCK_COLUMNS = ["epsg", "year_month", "variable", "row0", "col0", "values"]


def to_blocks(composites: DataFrame) -> DataFrame:
    """16 x 16 row-major blocks per variable; pixels without a composite row hold nodata.

    A block is one partitioning cell of the zone lattice, so grouping by block stays
    inside the partitions of the composite when the cell columns are present.
    """
    cells = [c for c in ("cell_r", "cell_c") if c in composites.columns]
    pairs = F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).cast("int").alias("value"),
                               F.lit(NODATA[v]).alias("nodata")) for v in (*BANDS, *INDEX_NAMES)])
    long = composites.select("epsg", "year_month", *cells, "row", "col", F.inline(pairs))
    long = long.withColumn("row0", F.expr(f"floor(row / {BLOCK}) * {BLOCK}").cast("int")) \
               .withColumn("col0", F.expr(f"floor(col / {BLOCK}) * {BLOCK}").cast("int"))
    pos = (F.col("row") - F.col("row0")) * BLOCK + (F.col("col") - F.col("col0"))
    grouped = long.groupBy("epsg", "year_month", *cells, "variable", "row0", "col0").agg(
        F.map_from_entries(F.collect_list(F.struct(pos.alias("k"), F.col("value").alias("v")))).alias("_m"),
        F.first("nodata").alias("_nd"))
    values = F.transform(F.sequence(F.lit(0), F.lit(BLOCK * BLOCK - 1)),
                         lambda i: F.coalesce(F.element_at("_m", i), F.col("_nd")))
    return grouped.select("epsg", "year_month", "variable", "row0", "col0", values.alias("values"))


def write_version(spark: SparkSession, blocks: DataFrame, path: str) -> None:
    """Store blocks by month and zone in a new folder, then let the pointer lead to its partitions.

    Partitions that this call does not write stay as they are, under the folder of an earlier call. Nothing
    is overwritten, so readers of an earlier version are not disturbed, and a call that stops
    leaves the pointer where it was. Blocks of a region are brought together, for few files.
    """
    call = uuid.uuid4().hex
    region = [F.floor(F.col(c) / REGION) for c in ("row0", "col0")]
    (blocks.repartition(*PARTITION, *region).write.mode("errorifexists").partitionBy("year_month", "epsg")
     .parquet(f"{path}/blocks/call={call}"))
    written = spark.read.schema(STORED).parquet(f"{path}/blocks/call={call}").select(*PARTITION).distinct().withColumn("call", F.lit(call))
    latest, highest = _versions(spark, f"{path}/pointer")
    if latest is not None:
        earlier = spark.read.schema(POINTER).parquet(f"{path}/pointer/v={latest}")
        written = written.unionByName(earlier.join(written, PARTITION, "left_anti"))
    written.coalesce(1).write.mode("errorifexists").parquet(f"{path}/pointer/v={0 if highest is None else highest + 1}")


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks that the pointer leads to now; later calls do not change what is read."""
    latest, _ = _versions(spark, f"{path}/pointer")
    if latest is None:
        return spark.createDataFrame([], STORED).select(*BLOCK_COLUMNS)
    # One row for each month and zone. As a condition on partition columns, it prunes the folders to read.
    current = [f"{r.year_month}/{r.epsg}/{r.call}" for r in spark.read.schema(POINTER).parquet(f"{path}/pointer/v={latest}").collect()]
    stored = spark.read.schema(StructType([*STORED, StructField("call", StringType())])).parquet(f"{path}/blocks")
    return stored.where(F.concat_ws("/", *PARTITION, "call").isin(current)).select(*BLOCK_COLUMNS)


def load(spark: SparkSession, path: str, epsg: int | None = None, rows: tuple[int, int] | None = None,
         cols: tuple[int, int] | None = None, months: list[str] | None = None,
         variables: list[str] | None = None) -> DataFrame:
    """Stored values for a pixel box, months and variables; nodata becomes NULL.

    Month and zone filters prune partitions; the box filter skips blocks before decoding.
    """
    b = read_blocks(spark, path)
    if epsg is not None:
        b = b.where(F.col("epsg") == epsg)
    if months is not None:
        b = b.where(F.col("year_month").isin(list(months)))
    if variables is not None:
        b = b.where(F.col("variable").isin(list(variables)))
    if rows is not None:
        b = b.where((F.col("row0") <= rows[1]) & (F.col("row0") + BLOCK - 1 >= rows[0]))
    if cols is not None:
        b = b.where((F.col("col0") <= cols[1]) & (F.col("col0") + BLOCK - 1 >= cols[0]))
    nodata = F.when(F.col("variable").isin(*INDEX_NAMES), F.lit(INDEX_NODATA)).otherwise(F.lit(BAND_NODATA))
    px = (b.select("epsg", "year_month", "variable", "row0", "col0", F.posexplode("values").alias("i", "v"))
          .select("epsg", "year_month", "variable",
                  (F.col("row0") + F.expr(f"i div {BLOCK}")).cast("int").alias("row"),
                  (F.col("col0") + F.expr(f"i % {BLOCK}")).cast("int").alias("col"),
                  F.when(F.col("v") != nodata, F.col("v")).alias("value")))
    if rows is not None:
        px = px.where(F.col("row").between(*rows))
    if cols is not None:
        px = px.where(F.col("col").between(*cols))
    return px


def append_new(spark: SparkSession, rows: DataFrame, path: str, key: str) -> None:
    """Append the rows whose ``key`` the table at ``path`` does not hold yet.

    Several runs may append at once. Each writes its rows to a folder of its own, which joins the
    table with the next numbered commit file. Only one run can create that file; any other
    compares its rows with the table again. What a stopped run has written is never read.
    """
    rows = rows.dropDuplicates([key])
    while True:
        number, call = len(_commits(spark, path)), uuid.uuid4().hex
        known = read_appended(spark, path)
        new = rows if known is None else rows.join(known.select(key), key, "left_anti").select(*rows.columns)
        new.write.mode("errorifexists").parquet(f"{path}/rows/call={call}")
        if _commit(spark, path, number, call):
            return


def read_appended(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows that finished calls of :func:`append_new` have added, or None before the first."""
    if not _commits(spark, path):
        return None
    calls = [r.value for r in spark.read.text(f"{path}/commits").collect()]  # one for each call
    return spark.read.parquet(*[f"{path}/rows/call={c}" for c in calls])


def _commits(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the commit files, from 0 without gaps."""
    if not _hadoop_exists(spark, f"{path}/commits"):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/commits")
    names = [st.getPath().getName() for st in _file_system(spark, folder).listStatus(folder)]
    return sorted(int(n) for n in names if n.isdigit())


def _commit(spark: SparkSession, path: str, number: int, call: str) -> bool:
    """Create commit file ``number``, naming ``call``, unless it exists; say whether it was created.

    The file is written under another name first, so it is never seen unfinished. Local folders
    get it by a hard link, others by a rename, which HDFS refuses where the target exists.
    """
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    draft, final = path_of(f"{path}/commits/_{call}"), path_of(f"{path}/commits/{number}")
    fs = _file_system(spark, draft)
    out = fs.create(draft, False)
    out.write(bytearray(call.encode()))
    out.close()
    if fs.getUri().getScheme() != "file":
        return fs.rename(draft, final)
    try:
        os.link(draft.toUri().getPath(), final.toUri().getPath())
    except FileExistsError:
        return False
    return True


def _file_system(spark: SparkSession, path):
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _hadoop_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def upsert_index(spark: SparkSession, incoming: DataFrame, path: str) -> DataFrame:
    """Merge registrations into the stored index and return the new current index.

    Each merge writes a new numbered version beside the old ones (plain Parquet has no
    in-place update); readers take the highest complete version, marked by Spark's
    ``_SUCCESS`` file. The winner per task is a maximum, so merging the same rows again
    gives an identical table.
    """
    from verdant.operators.datasets import upsert_winners

    latest, highest = _versions(spark, path)
    rows = incoming.select("product", "tile_id", "year_month", "dataset_id", "uri", "indexed_at")
    if latest is not None:
        rows = rows.unionByName(spark.read.parquet(f"{path}/v={latest}"))
    # A version folder left by a stopped merge is never reused or removed.
    target = f"{path}/v={0 if highest is None else highest + 1}"
    upsert_winners(rows).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def _versions(spark: SparkSession, path: str) -> tuple[int | None, int | None]:
    """Highest complete version (with ``_SUCCESS``) and highest version folder of any state."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None, None
    done, seen = [], []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("v="):
            seen.append(int(name[2:]))
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                done.append(int(name[2:]))
    return (max(done) if done else None), (max(seen) if seen else None)


def to_tile_blocks(composites: DataFrame, block: int = BLOCK) -> DataFrame:
    """Tile composites as ``block`` x ``block`` row-major blocks per variable, keyed by
    (year_month, tile_id, variable, row0, col0); absent pixels hold the variable's nodata."""
    pairs = F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).cast("int").alias("value"),
                               F.lit(NODATA[v]).alias("nodata")) for v in (*BANDS, *INDEX_NAMES)])
    long = composites.select("tile_id", "year_month", "row", "col", F.inline(pairs))
    long = (long.withColumn("row0", (F.floor(F.col("row") / block) * block).cast("int"))
            .withColumn("col0", (F.floor(F.col("col") / block) * block).cast("int")))
    pos = (F.col("row") - F.col("row0")) * block + (F.col("col") - F.col("col0"))
    grouped = long.groupBy("tile_id", "year_month", "variable", "row0", "col0").agg(
        F.map_from_entries(F.collect_list(F.struct(pos.alias("k"), F.col("value").alias("v")))).alias("_m"),
        F.first("nodata").alias("_nd"))
    values = F.transform(F.sequence(F.lit(0), F.lit(block * block - 1)),
                         lambda i: F.coalesce(F.element_at("_m", i), F.col("_nd")))
    return grouped.select("tile_id", "year_month", "variable", "row0", "col0", values.alias("values"))


TILE_BLOCKS = "variable string, row0 int, col0 int, values array<int>, year_month string, tile_id string"


def write_tile_composites(composites: DataFrame, tasks: DataFrame, path: str) -> None:
    """Store the composites of ``tasks`` as blocks in the new folder ``path``, by month and tile.

    A task whose scenes have no pixel in its tile gets one block of nodata for each variable, so
    every task has a folder to register.
    """
    spark = composites.sparkSession
    to_tile_blocks(composites).write.mode("errorifexists").partitionBy("year_month", "tile_id").parquet(path)
    written = spark.read.schema(TILE_BLOCKS).parquet(path).select("year_month", "tile_id").distinct()
    empty = F.array(*[F.struct(F.lit(v).alias("variable"), F.lit(0).alias("row0"), F.lit(0).alias("col0"),
                               F.array_repeat(F.lit(nodata), BLOCK * BLOCK).alias("values")) for v, nodata in NODATA.items()])
    (tasks.select("year_month", "tile_id").distinct().join(written, ["year_month", "tile_id"], "left_anti")
     .select("year_month", "tile_id", F.inline(empty))
     .write.mode("append").partitionBy("year_month", "tile_id").parquet(path))
