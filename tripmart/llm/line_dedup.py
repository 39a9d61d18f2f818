"""Remove boilerplate lines that many sites share.

The spread of a line is its number of different sites.  HyperLogLog sketches
estimate it in one aggregation whose size doesn't grow with the sites; only lines
near the threshold are counted exactly.  The first document with a line keeps it,
so text that was merely copied between sites survives once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import documents, stored

#: log2 of the registers of a sketch; the standard error is about 1.04 / sqrt(2 ** SKETCH_BITS).
SKETCH_BITS = 10
#: Relative distance from the threshold, over four standard errors, within which lines are counted exactly.
NEAR = 0.15


def _line_key(line: Column) -> Column:
    """Hash of a line without white space at its ends, in lower case."""
    return F.xxhash64(F.lower(F.btrim(line, F.lit(" \t\r"))))


def _has_text(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r")) != ""


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Lines on at least ``min_sites`` different sites, with the smallest id that has them.

    ``lines`` has the columns line (a hash), site and id.  Null sites don't count.
    """
    sketched = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"), F.min("id").alias("first_id")
    )
    margin = NEAR * min_sites + 1
    candidates = stored(sketched.filter(F.col("sites") >= min_sites - margin), "spread-lines")
    near = candidates.filter(F.col("sites") <= min_sites + margin).select("line")
    exact = lines.join(near, "line", "left_semi").groupBy("line").agg(F.count_distinct("site").alias("exact_sites"))
    counted = candidates.join(exact, "line", "left")
    return counted.filter(F.coalesce("exact_sites", "sites") >= min_sites).select("line", "first_id")


def remove_shared_lines(
    docs: DataFrame, min_sites: int = 10, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source"
) -> DataFrame:
    """Take lines that at least ``min_sites`` sites share out of all documents but the first.

    The first is the one with the smallest id.  Returns the rows of ``docs`` with
    the remaining lines as text and lines_removed, which replaces a column of that
    name.  Null texts stay null.  Lines of rows without an id are counted, but such
    rows keep all their lines.  Repeated rows are treated alike.
    """
    keys = F.transform(F.filter(F.split(text_col, "\n"), _has_text), _line_key)
    lines = docs.select(
        F.col(id_col).alias("id"), F.col(site_col).alias("site"), F.explode(F.array_distinct(keys)).alias("line")
    )
    lines = stored(lines, "lines")
    wide = widespread_lines(lines, min_sites)
    hits = lines.join(wide, "line").filter(F.col("id") > F.col("first_id"))
    unwanted = hits.groupBy("id").agg(F.collect_set("line").alias("unwanted"))
    rows = docs.select(F.struct(*[c for c in docs.columns if c.lower() != "lines_removed"]).alias("row"))
    joined = rows.join(unwanted, F.col(f"row.{id_col}") == F.col("id"), "left")
    before = F.split(F.col(f"row.{text_col}"), "\n")
    after = F.filter(before, lambda line: ~(F.array_contains("unwanted", _line_key(line)) & _has_text(line)))
    changed = F.col("unwanted").isNotNull()
    return joined.select(
        F.when(changed, F.col("row").withField(text_col, F.array_join(after, "\n"))).otherwise(F.col("row")).alias("row"),
        F.when(changed, F.size(before) - F.size(after)).otherwise(0).alias("lines_removed"),
    ).select("row.*", "lines_removed")


def remove_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without lines that ten or more sources share, and how many lines each lost."""
    return remove_shared_lines(documents(spark, folder))
