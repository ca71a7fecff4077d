"""An indexed copy of the review store: look up ids and search texts without reading every file.

Reviews are partitioned by a hash of their id, so a look-up reads only the partitions of its ids. Beside
them, every file has a Bloom filter of the three-letter strings in its texts, so a search reads only
files that can hold what it looks for. Both return what a scan of the whole table would.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.sources.files import finished, write_once

BUCKET = "_bucket"
ROWS_PER_FILE = 1 << 17
GRAM = 3
FILTER_PARTS, PART_BITS = 8, 32768  # a file's filter is kept as bitmaps of the size that Spark builds


def fingerprint(spark: SparkSession, path: str) -> str:
    """Changes whenever a file of the table at ``path`` does."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listFiles(folder, True)
    seen = []
    while files.hasNext():
        file = files.next()
        seen.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return sha256("\n".join(sorted(seen)).encode()).hexdigest()


def _gram_places(text: Column) -> Column:
    """The places in a filter of all three-letter strings of a text in lower case."""
    letters = F.array(F.split(F.lower(text), ""))  # the outer array lets the inner function use the letters by name
    grams = F.transform(letters, lambda c: F.transform(F.slice(c, 1, F.greatest(F.size(c) - (GRAM - 1), F.lit(0))), lambda x, i: F.concat(x, c[i + 1], c[i + 2])))
    return F.array_distinct(F.transform(grams[0], lambda g: F.pmod(F.xxhash64(g), F.lit(FILTER_PARTS * PART_BITS))))


def _file_filters(written: DataFrame) -> DataFrame:
    """The filter of every file, in parts: ``file``, ``part`` and ``bits``.

    A file's texts have far more strings than its filter has places. So places are made distinct first, under
    a short name of the file: a task then holds each place of its files once, however many texts there are.
    """
    file = F.col("_metadata.file_path")
    places = written.select(F.xxhash64(file).alias("name"), F.explode(_gram_places(F.col("text"))).alias("place")).distinct()
    part = (F.col("place") / PART_BITS).cast("int").alias("part")
    filters = places.groupBy("name", part).agg(F.bitmap_construct_agg(F.col("place") % PART_BITS).alias("bits"))
    files = written.select(file.alias("file")).distinct().withColumn("name", F.xxhash64("file"))
    return filters.join(files, "name").drop("name")


class ReviewIndex:
    """The indexed copy under ``path``; :meth:`build` makes it unless that is done already."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def build(self, reviews: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> ReviewIndex:
        if self._filters() is None:
            buckets = reviews.count() // rows_per_file + 1
            bucket = F.pmod(F.hash("review_id"), F.lit(buckets))
            rows = reviews.withColumn(BUCKET, bucket).repartition(BUCKET).sortWithinPartitions(BUCKET, "review_id")
            written = self.spark.read.parquet(write_once(rows, f"{self.path}/reviews", partition_by=[BUCKET]))
            write_once(_file_filters(written).withColumn("buckets", F.lit(buckets)), f"{self.path}/filters")
        return self

    def _filters(self) -> DataFrame | None:
        done = finished(self.spark, f"{self.path}/filters/attempt=*")
        return self.spark.read.parquet(done[0]) if done else None

    def reviews(self) -> DataFrame:
        return self.spark.read.parquet(finished(self.spark, f"{self.path}/reviews/attempt=*")[0])

    def look_up(self, requested: DataFrame) -> DataFrame:
        """The reviews whose ``review_id`` occurs in ``requested``, once each."""
        wanted = requested.select("review_id").distinct()
        reviews = self.reviews()
        buckets = self._filters().agg(F.max("buckets")).first()[0]
        if buckets:
            # At most one number per partition comes to the driver.
            numbers = wanted.select(F.pmod(F.hash("review_id"), F.lit(buckets)).alias(BUCKET)).distinct().collect()
            reviews = reviews.where(F.col(BUCKET).isin([r[BUCKET] for r in numbers]))
        return reviews.drop(BUCKET).join(wanted, "review_id", "left_semi")

    def files_with(self, query: str) -> list[str] | None:
        """The files whose texts can hold ``query`` in any case; None if it is too short to tell."""
        places = self.spark.range(1).select(F.explode(_gram_places(F.lit(query))).alias("place")).collect()
        if not places:
            return None
        # A query has few three-letter strings; each is looked up in its part of every file's filter.
        wanted = self.spark.createDataFrame([(p // PART_BITS, p % PART_BITS) for (p,) in places], "part int, bit int")
        byte = F.conv(F.hex(F.expr("substring(bits, bit div 8 + 1, 1)")), 16, 10).cast("int")
        found = self._filters().join(F.broadcast(wanted), "part").where(F.getbit(byte, F.col("bit") % 8) == 1)
        files = found.groupBy("file").count().where(F.col("count") == len(places))
        return [r["file"] for r in files.select("file").collect()]

    def candidates(self, query: str) -> DataFrame:
        """All reviews of the files that can hold ``query``."""
        files = self.files_with(query)
        if files is None:
            return self.reviews().drop(BUCKET)
        return self.spark.read.schema(self.reviews().drop(BUCKET).schema).parquet(*files) if files else self.reviews().drop(BUCKET).limit(0)
