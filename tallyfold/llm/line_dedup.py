"""Removal of boilerplate lines, told by how many of a site's pages contain them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.session import new_path, save_table, table_path

#: Menus and footers often belong to one section of a site, and a large site has sections with a hundredth of its pages.
#: A line of content stands on one page or a few.
BOILERPLATE_RATIO = 0.01
#: A page with a smaller share of text of its own is a near copy of another.
OWN_TEXT = 0.05


def _line_keys(text: Column) -> Column:
    """Hashes of the distinct lines of a text that are not blank."""
    lines = F.filter(F.transform(F.split(text, "\n"), lambda line: F.trim(line)), lambda line: line != "")
    return F.transform(F.array_distinct(lines), lambda line: F.xxhash64(line))


def _sketched_lines(text: Column) -> Column:
    """Length and hash of the distinct lines of a text that are not blank, and two hashes that mostly outlast an edit.

    These are the smallest and the largest hash of the line's runs of three words.
    """
    def runs(words: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - 2, F.lit(1))), lambda i: F.xxhash64(F.slice(words, i, 3)))

    lines = F.filter(F.transform(F.split(text, "\n"), lambda line: F.trim(line)), lambda line: line != "")
    # A line is split once here; inside the next step it would be split again for each of its words.
    split = F.transform(F.array_distinct(lines), lambda line: F.struct(line.alias("text"), F.split(line, " +").alias("words")))
    hashed = F.transform(split, lambda line: F.struct(
        F.char_length(line["text"]).alias("size"), F.xxhash64(line["text"]).alias("line"), runs(line["words"]).alias("runs")))
    return F.transform(hashed, lambda line: F.struct(
        line["size"].alias("size"), line["line"].alias("line"), F.array_min(line["runs"]).alias("low"), F.array_max(line["runs"]).alias("high")))


def _frequent_lines(pages: DataFrame, ratio: float, min_pages: int) -> DataFrame:
    """Lines on more than ``ratio`` of a site's pages and on ``min_pages`` at least: source, boilerplate (line hashes)."""
    totals = pages.groupBy(F.col("source").alias("site")).agg(F.count("*").alias("pages"))
    counts = pages.select("source", F.explode("lines.line").alias("line")).groupBy("source", "line").agg(F.count("*").alias("n"))
    return (counts.where(F.col("n") >= min_pages).join(totals, F.col("source").eqNullSafe(F.col("site")))
            .where(F.col("n") > ratio * F.col("pages"))
            .groupBy("source").agg(F.collect_list("line").alias("boilerplate")))


def _without_near_copies(pages: DataFrame, frequent: DataFrame) -> DataFrame:
    """One page of each group of near copies, and all other pages.

    A page has text of its own in lines that are neither frequent nor edited
    versions of lines on other pages.  Pages with hardly any are near copies if
    they have the longest of their frequent lines in common.  Where that line was
    edited, the next one leads to the group, as it stands on copies with the
    longest line too.
    """
    def size(lines: Column) -> Column:
        return F.aggregate(lines, F.lit(0).cast("long"), lambda sum_, line: sum_ + line["size"])

    site = F.col("source").eqNullSafe(F.col("site"))
    listed = F.coalesce(F.array_intersect("lines.line", "boilerplate"), F.array().cast("array<bigint>"))
    marked = save_table(
        pages.join(frequent.withColumnRenamed("source", "site"), site, "left").select(*pages.columns, listed.alias("listed"))
        .withColumn("shared", F.filter("lines", lambda line: F.array_contains("listed", line["line"])))
        .withColumn("suspect", 2 * size(F.col("shared")) > size(F.col("lines"))), new_path(pages.sparkSession, "marked"))
    # Lines of which a hash stands on several pages are versions of one line.
    lines = marked.where("suspect").select("source", "copy", "listed", F.explode("lines").alias("line"))
    hashes = lines.select("source", "copy", F.explode(F.array("line.low", "line.high")).alias("run"))
    several = (hashes.groupBy(F.col("source").alias("site"), "run").agg(F.min("copy").alias("first"), F.max("copy").alias("last"))
               .where("first < last").select("site", "run"))
    edited = (lines.where(~F.array_contains("listed", F.col("line.line")))
              .select("source", "copy", "line", F.explode(F.array("line.low", "line.high")).alias("run"))
              .join(several.withColumnRenamed("run", "known"), site & (F.col("run") == F.col("known")), "left_semi")
              .select("source", "copy", "line").distinct()
              .groupBy(F.col("source").alias("site"), F.col("copy").alias("page")).agg(F.sum("line.size").alias("edited")))
    own = size(F.col("lines")) - size(F.col("shared")) - F.coalesce("edited", F.lit(0))
    judged = (marked.join(edited, site & (F.col("copy") == F.col("page")), "left")
              .withColumn("longest", F.when(F.col("suspect") & (own < OWN_TEXT * size(F.col("lines"))), F.array_max("shared"))))
    copies = judged.where("longest is not null")
    groups = (copies.select(F.col("source").alias("site"), F.explode("shared").alias("line"), "longest")
              .groupBy("site", "line").agg(F.max("longest").alias("group")))
    page = F.min(F.struct("copy", "lines")).alias("page")
    merged = (copies.groupBy("source", "longest").agg(page)
              .join(groups, site & (F.col("longest") == F.col("line")))
              .groupBy("source", "group").agg(F.min("page").alias("page")))
    return judged.where("longest is null").select("source", "copy", "lines").union(merged.select("source", "page.copy", "page.lines"))


def boilerplate_lines(docs: DataFrame, ratio: float, min_pages: int) -> DataFrame:
    """Lines on more than ``ratio`` of a site's pages and on ``min_pages`` at least: source, boilerplate (line hashes).

    Copies and near copies of a page count once, so a page that was crawled
    often, or stands there in many versions, is not boilerplate.  A site has at
    most its mean number of lines divided by ``ratio`` such lines, whatever its
    size.
    """
    spark = docs.sparkSession
    pages = save_table(docs.select("source", F.xxhash64("text").alias("copy"), _sketched_lines(F.col("text")).alias("lines"))
                       .groupBy("source", "copy").agg(F.first("lines").alias("lines")), new_path(spark, "pages"))
    n_pages = pages.count()
    while True:
        frequent = save_table(_frequent_lines(pages, ratio, min_pages), new_path(spark, "boilerplate"))
        # With fewer pages left, smaller groups of near copies exceed the ratio.
        pages = save_table(_without_near_copies(pages, frequent), new_path(spark, "pages"))
        n_before, n_pages = n_pages, pages.count()
        if n_pages == n_before:
            return frequent


def drop_boilerplate_lines(docs: DataFrame, ratio: float = BOILERPLATE_RATIO, min_pages: int = 3) -> DataFrame:
    """Remove the lines of ``text`` that are boilerplate on their site (column ``source``).

    All columns stay, with ``n_removed``, the number of lines taken out, added
    or replaced.  Lines are compared without surrounding spaces; blank ones
    stay.  A null text stays null, a null source is a site of its own, and
    repeated rows are treated alike.
    """
    # As a written table its size is known, so it is only sent to all executors where it is small.
    found = boilerplate_lines(docs, ratio, min_pages)
    rows = docs.select(F.struct("*").alias("page"))
    lines = F.split("page.text", "\n")
    listed = F.coalesce(F.array_intersect(_line_keys(F.col("page.text")), "boilerplate"), F.array().cast("array<bigint>"))
    kept = F.filter(lines, lambda line: ~F.array_contains("listed", F.xxhash64(F.trim(line))))
    cleaned = (rows.join(found, F.col("page.source").eqNullSafe(F.col("source")), "left")
               .select("page", listed.alias("listed"))
               .select("page", F.when(F.size("listed") > 0, kept).otherwise(lines).alias("kept")))
    return cleaned.select(*[F.array_join("kept", "\n").alias(c) if c == "text" else F.col(f"page.`{c}`")
                            for c in docs.columns if c != "n_removed"],
                          F.coalesce(F.size(lines) - F.size("kept"), F.lit(0)).cast("long").alias("n_removed"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the boilerplate lines of its source, and how many lines were removed."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return drop_boilerplate_lines(docs).select("doc_id", "source", "text", "n_removed")
