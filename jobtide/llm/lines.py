"""Removal of boilerplate lines: lines that stand on many distinct sites.

Short lines such as "Read more" are written anew on many sites, so they need many to count. Nobody
writes a long line twice, so a second site already makes it a copied passage.

Each line's sites are counted by a HyperLogLog sketch, which aggregation merges line by line. A
sketch can be off by a few percent, so lines whose estimate lies near the threshold get an exact
distinct count. A boilerplate line then stays only in the document with the smallest key among
those that hold it, so no text vanishes altogether. All of this is DataFrame work; the texts
themselves are split once to find the lines and moved once to drop them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.sources.workspace import new_workspace

#: A line on this many distinct sites is boilerplate.
MIN_SITES = 10
#: A line of more than LONG_WORDS words, parted by white space, is boilerplate on this many distinct sites.
MIN_SITES_LONG = 2
LONG_WORDS = 50
#: A sketch has 2**LG_BUCKETS buckets; its relative standard error is about 1.04 / 2**(LG_BUCKETS / 2).
LG_BUCKETS = 10
#: Estimates within so many standard errors of the threshold are counted exactly.
NEAR_ERRORS = 4

_LINE = ["line", "check"]


def _lines_of(text: Column) -> Column:
    return F.split(text, "\n")


def boilerplate_lines(lines: DataFrame, folder: str, min_sites: int = MIN_SITES, min_sites_long: int = MIN_SITES_LONG) -> DataFrame:
    """The lines found on at least `min_sites` distinct sites, with the smallest key that holds each.

    `lines` has key, site, long, and line and check, two hashes that together stand for a line. Lines
    that are long need `min_sites_long` sites. A null site is not counted as a site. Lines that come near the threshold are kept in `folder` on the
    way, so that Spark knows their size when it joins them with all lines.
    """
    spread = lines.groupBy(_LINE).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", LG_BUCKETS)).alias("sites"), F.min("key").alias("first"),
        F.when(F.max("long"), min_sites_long).otherwise(min_sites).alias("wanted"), (F.min("site") < F.max("site")).alias("several"))
    margin = F.greatest(F.lit(1.0), F.col("wanted") * (NEAR_ERRORS * 1.04 / 2 ** (LG_BUCKETS / 2)))
    # Most long lines stand on one site, which needs no count.
    possible = (F.col("sites") >= F.col("wanted") - margin) & (F.col("several") | (F.col("wanted") < 2))
    spread.where(possible).write.parquet(f"{folder}/candidates")
    candidates = lines.sparkSession.read.parquet(f"{folder}/candidates")
    near = candidates.where(F.col("sites") <= F.col("wanted") + margin)
    exact = (lines.join(near.select(_LINE), _LINE, "left_semi").select(*_LINE, "site").distinct()
             .groupBy(_LINE).agg(F.count("site").alias("exact")))
    return candidates.join(exact, _LINE, "left").where(F.coalesce("exact", "sites") >= F.col("wanted")).select(*_LINE, "first")


def remove_boilerplate(docs: DataFrame, key: str = "doc_id", text: str = "text", site: str = "source",
                       min_sites: int = MIN_SITES, min_sites_long: int = MIN_SITES_LONG) -> DataFrame:
    """Drops boilerplate lines from `text` and adds `n_removed`, the number of lines dropped.

    Lines are compared without white space at their ends; blank lines are never boilerplate. Every
    document stays: one that held nothing else gets an empty text, and a null text stays null. Rows
    that share a key are documents of their own; each line stays in those with the smallest key.
    """
    folder = new_workspace(docs.sparkSession, "lines")
    line = F.regexp_replace("col", r"^\s+|\s+$", "")
    row = F.xxhash64(text)  # tells rows apart that share a key
    (docs.select(F.col(key).alias("key"), row.alias("row"), F.col(site).cast("string").alias("site"), F.posexplode(_lines_of(F.col(text))))
     .withColumn("col", line).where("col != ''")
     .select("key", "row", "site", "pos", F.xxhash64("col").alias("line"), F.hash("col").alias("check"),
             (F.size(F.split("col", r"\s+")) > LONG_WORDS).alias("long"))
     .write.parquet(f"{folder}/lines"))
    lines = docs.sparkSession.read.parquet(f"{folder}/lines")
    boilerplate_lines(lines, folder, min_sites, min_sites_long).write.parquet(f"{folder}/boilerplate")
    boilerplate = docs.sparkSession.read.parquet(f"{folder}/boilerplate")
    dropped = (lines.join(boilerplate, _LINE).where("key != first").groupBy(F.col("key").alias("_key"), F.col("row").alias("_hash")).agg(F.collect_set("pos").alias("_dropped")))
    split = (docs.withColumns({"_lines": _lines_of(F.col(text)), "_text": row}).drop(text)
             .join(dropped, (F.col(key) == F.col("_key")) & (F.col("_text") == F.col("_hash")), "left"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_dropped")
    whole = F.array_join("_lines", "\n")
    cut = F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n")
    columns = [c for c in docs.columns if c not in (text, "n_removed")]
    return split.select(*columns, F.when(F.col("_dropped").isNull(), whole).otherwise(cut).alias(text),
                        F.coalesce(F.size("_dropped"), F.lit(0)).alias("n_removed")).select(
        *[c for c in docs.columns if c != "n_removed"], "n_removed")


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without their boilerplate lines: doc_id, source, n_removed, text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return remove_boilerplate(docs).select("doc_id", "source", "n_removed", "text")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops boilerplate lines and brings n_chars up to date; every document stays."""
    whole = docs.select("doc_id", "text", "source", F.struct("*").alias("_row"))
    size = F.when(F.col("n_removed") > 0, F.length("text").cast("bigint")).otherwise(F.col("_row.n_chars"))
    return remove_boilerplate(whole).select(F.col("_row").withField("text", F.col("text")).withField("n_chars", size).alias("_row")).select("_row.*")
