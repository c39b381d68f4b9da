"""Cross-site boilerplate removal: drop lines that many different sites carry.

The number of sites of a line is estimated from HyperLogLog sketches, which merge by
aggregation and stay small however often a line occurs. Only lines whose estimate lies
within the sketch's error of the threshold get an exact count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.session import ensure_checkpoint_dir

#: log2 of the sketch registers, and the relative error at three standard deviations.
SKETCH_BITS = 12
SKETCH_ERROR = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)


def boilerplate_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """The ``line`` hashes found on at least ``min_sites`` distinct sites, from rows of (line, site)."""
    spread = (lines.groupBy("line").agg(F.hll_sketch_agg("site", SKETCH_BITS).alias("sketch"))
              .select("line", F.hll_sketch_estimate("sketch").alias("sites"))
              .where(F.col("sites") >= min_sites * (1 - SKETCH_ERROR) - 1))
    sure = F.col("sites") > min_sites * (1 + SKETCH_ERROR) + 1
    exact = (lines.select("line", "site").distinct()
             .join(spread.where(~sure).select("line"), "line", "left_semi")
             .groupBy("line").count().where(F.col("count") >= min_sites))
    return spread.where(sure).select("line").union(exact.select("line"))


def remove_boilerplate(docs: DataFrame, text: str = "text", site: str = "source",
                       min_sites: int = 10) -> DataFrame:
    """``docs`` without their boilerplate lines, and ``removed_lines``, the number taken from each text.

    Lines are compared without white space at their ends; blank lines always stay. All texts of
    equal lines count as one text on one of their sites, so that a text copied to many sites does
    not pass for boilerplate; texts that differ in any line count each. A text may lose all its
    lines. Documents without a site count as one site. A missing text stays missing. Repeated
    rows are treated alike. An input column named ``removed_lines`` is replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"),
                       F.xxhash64(F.coalesce(F.col(site).cast("string"), F.lit(""))).alias("site"))
    # Rows are spread by all their columns, so copies of one text do not meet in one task.
    rows = rows.withColumn("key", F.xxhash64("row"))
    split = F.split("text", "\n")
    bare = lambda line: F.trim(line, F.lit(" \t\r"))
    hashes = F.transform(split, lambda line: F.when(bare(line) != "", F.xxhash64(bare(line))))
    lines = (rows.select("key", "site", hashes.alias("hashes"))
             .select("key", "site", F.xxhash64("hashes").alias("copy"), F.posexplode("hashes").alias("place", "line"))
             .where("line is not null").checkpoint())
    # The site that stands for a text's copies is picked by hash, so that texts mirrored on the
    # same sites are spread over them.
    counted = lines.groupBy("line", "copy").agg(F.min_by("site", F.xxhash64("copy", "site")).alias("site"))
    found = (lines.join(boilerplate_lines(counted, min_sites), "line")
             .groupBy("key").agg(F.array_sort(F.collect_set("place")).alias("cut")))

    # What lies between two neighbouring cuts stays.
    bounds = F.concat(F.array(F.lit(-1)), F.col("cut"), F.array(F.size("lines")))
    kept = F.flatten(F.transform(
        F.sequence(F.lit(0), F.size("cut")),
        lambda i: F.slice("lines", F.get("bounds", i) + 2, F.get("bounds", i + 1) - F.get("bounds", i) - 1)))
    cut = (rows.join(found, "key", "left").withColumn("lines", F.when(F.col("cut").isNotNull(), split))
           .withColumn("bounds", bounds))
    return cut.select(
        F.col("row")
        .withField(text, F.when(F.col("cut").isNotNull(), F.array_join(kept, "\n")).otherwise(F.col("text")))
        .withField("removed_lines", F.when(F.col("cut").isNotNull(), F.size("cut")).otherwise(0).cast("long"))
        .alias("row")).select("row.*")
