"""Fingerprints of documents that tell which paragraphs differ between two versions.

A fingerprint is an invertible Bloom lookup sketch.  Every paragraph's digest is
combined by exclusive or into one cell of each third of the sketch.  Combining
two sketches cell by cell cancels what both texts share.  A cell left with a
single digest reveals it, which is then taken out of its other cells, until the
sketch is empty.  If that gets stuck, there were too many differences: the
digests are divided by hash among several sketches, which together make a larger
one, and only those that fail again are divided further.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.session import new_path, save_table

THIRDS = 3
#: Cells in each third of a sketch.
CELLS = 24
#: Digests of both texts that a part of a larger sketch is meant for.
PART_DIGESTS = 32
#: Paragraphs longer than this count as several, so that an edit doesn't change all of a long one.
PARAGRAPH_WORDS = 24
#: Rounds of taking out digests after which a sketch counts as stuck.
ROUNDS = 12

LOW_BITS = 0xFFFF
DIGESTS = "array<bigint>"


def _with_check(value: Column) -> Column:
    """A digest whose lowest 16 bits are a hash of the others, so that a combination of several is recognised."""
    high = value.bitwiseAND(F.lit(~LOW_BITS))
    return high.bitwiseOR(F.xxhash64(high).bitwiseAND(F.lit(LOW_BITS)))


def _place(digest: Column, third: int) -> Column:
    """The digest's cell in a third of the sketch; each third looks at 16 other bits."""
    return F.shiftrightunsigned(digest, 16 * (third + 1)).bitwiseAND(F.lit(LOW_BITS)) % CELLS


def paragraph_digests(text: Column) -> Column:
    """Digests of the distinct paragraphs of a text; a null text has none."""
    paragraphs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(rf"(?:\S++[^\S\n]*+){{1,{PARAGRAPH_WORDS}}}+"), F.lit(0))
    return F.array_distinct(F.transform(paragraphs, lambda p: _with_check(F.xxhash64(F.trim(p)))))


def sketch(digests: Column) -> Column:
    """The cells of a sketch of some digests, as an array of longs."""
    def third(number: int) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(CELLS - 1)), lambda cell: F.aggregate(
            digests, F.lit(0).cast("long"),
            lambda sum_, d: F.when(_place(d, number) == cell, sum_.bitwiseXOR(d)).otherwise(sum_)))

    return F.concat(*[third(number) for number in range(THIRDS)])


def fingerprint_text(cells: Column) -> Column:
    """A sketch written as text, sixteen hexadecimal digits for each cell; equal texts have equal ones."""
    return F.array_join(F.transform(cells, lambda c: F.lower(F.lpad(F.hex(c), 16, "0"))), "")


def differing_digests(cells: Column, other: Column) -> Column:
    """The digests that only one of two sketches holds, or null if they can't be recovered."""
    def find_single(state: Column) -> Column:
        single = F.array_distinct(F.filter(state["cells"], lambda c: (c != 0) & (_with_check(c) == c)))
        return F.struct(state["cells"].alias("cells"), single.alias("single"), state["found"].alias("found"))

    def take_out(state: Column) -> Column:
        def third(number: int) -> Column:
            return F.transform(F.slice(state["cells"], 1 + number * CELLS, CELLS), lambda cell, i: F.aggregate(
                state["single"], cell,
                lambda sum_, d: F.when(_place(d, number) == i, sum_.bitwiseXOR(d)).otherwise(sum_)))

        taken = F.struct(F.concat(*[third(number) for number in range(THIRDS)]).alias("cells"),
                         F.array().cast(DIGESTS).alias("single"), F.concat(state["found"], state["single"]).alias("found"))
        return F.when(F.size(state["single"]) == 0, state).otherwise(taken)

    start = F.struct(F.zip_with(cells, other, lambda a, b: a.bitwiseXOR(b)).alias("cells"),
                     F.array().cast(DIGESTS).alias("single"), F.array().cast(DIGESTS).alias("found"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(2 * ROUNDS)), start,
                       lambda state, step: F.when(step % 2 == 1, find_single(state)).otherwise(take_out(state)),
                       lambda end: F.when(F.forall(end["cells"], lambda c: c == 0), end["found"]))


def compare_digests(pairs: DataFrame) -> DataFrame:
    """How alike two texts are, by the paragraphs that only one of them has: pair, n_differing, likeness.

    Takes ``pair`` (unique, any type), the digests ``a`` and ``b`` of both
    texts and their sketches ``cells_a`` and ``cells_b``.  Pairs whose sketches
    get stuck are retried with larger ones until all are solved.  Likeness is
    shared paragraphs by all paragraphs, from 0 to 1; two texts without any are
    alike.
    """
    spark = pairs.sparkSession
    found = F.array_size(differing_digests(F.col("cells_a"), F.col("cells_b"))).alias("n")
    total = (F.size("a") + F.size("b")).alias("total")
    tried = save_table(pairs.select("pair", total, F.lit(0).cast("long").alias("part"), "a", "b", found), new_path(spark, "compared"))
    attempts = [tried]
    while not (stuck := tried.where("n is null")).isEmpty():
        parts = F.greatest(F.lit(2 ** len(attempts)), F.ceil((F.size("a") + F.size("b")) / PART_DIGESTS))
        side = stuck.select("pair", "total", "part", parts.alias("parts"), "a", "b")
        rows = reduce(DataFrame.union, [side.select("pair", "total", "part", "parts", F.lit(s).alias("side"), F.explode(s).alias("d"))
                                        for s in ("a", "b")])
        divided = (rows.groupBy("pair", "total", F.xxhash64("part", F.pmod(F.xxhash64("d", F.lit(len(attempts))), "parts")).alias("part"))
                   .agg(*[F.collect_list(F.when(F.col("side") == s, F.col("d"))).alias(s) for s in ("a", "b")])
                   .withColumns({"cells_a": sketch(F.col("a")), "cells_b": sketch(F.col("b"))}))
        tried = save_table(divided.select("pair", "total", "part", "a", "b", found), new_path(spark, "compared"))
        attempts.append(tried)
    solved = reduce(DataFrame.union, [t.where("n is not null").select("pair", "total", "n") for t in attempts])
    differing = F.col("n_differing")
    return (solved.groupBy("pair").agg(F.max("total").alias("total"), F.sum("n").alias("n_differing"))
            .select("pair", "n_differing", F.when(F.col("total") == 0, 1.0)
                    .otherwise((F.col("total") - differing) / (F.col("total") + differing)).alias("likeness")))


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprints of two versions of each document, and how alike the versions and neighbouring documents are.

    Takes doc_id (unique), text, edited and next_id, the document to compare
    with.  Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next.  Null texts count as empty.
    """
    spark = versions.sparkSession
    digests = save_table(versions.select(
        "doc_id", "next_id", F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited", F.lit("")).cast("binary"), 256).alias("edited_sha256"),
        paragraph_digests(F.col("text")).alias("own"), paragraph_digests(F.col("edited")).alias("edited")),
        new_path(spark, "digests"))
    cells = save_table(digests.withColumns({"own_cells": sketch(F.col("own")), "edited_cells": sketch(F.col("edited"))}),
                       new_path(spark, "sketches"))
    following = cells.select(F.col("doc_id").alias("next_id"), F.col("own").alias("b"), F.col("own_cells").alias("cells_b"))
    pairs = cells.select(F.struct("doc_id", F.lit("edited").alias("to")).alias("pair"), F.col("own").alias("a"),
                         F.col("edited").alias("b"), F.col("own_cells").alias("cells_a"), F.col("edited_cells").alias("cells_b"))
    pairs = pairs.union(cells.join(following, "next_id").select(
        F.struct("doc_id", F.lit("next").alias("to")), F.col("own").alias("a"), "b", F.col("own_cells").alias("cells_a"), "cells_b"))
    near = (compare_digests(pairs).groupBy(F.col("pair.doc_id").alias("doc_id"))
            .agg(*[F.max(F.when(F.col("pair.to") == to, F.col("likeness"))).alias(f"near_{to}") for to in ("edited", "next")]))
    return (cells.join(near, "doc_id")
            .select("doc_id", "n_chars", "edited_sha256", fingerprint_text(F.col("own_cells")).alias("fingerprint"),
                    fingerprint_text(F.col("edited_cells")).alias("edited_fingerprint"), "near_edited", "near_next"))
