"""Near-duplicate detection with 64-bit SimHash fingerprints.

Texts with one fingerprint are one class, so only classes are compared.  The
64 bits lie in a ring of segments, one more than the allowed number of
differing bits.  By the pigeonring principle, two fingerprints within that
distance have a segment from which every chain of consecutive segments differs
in fewer bits than it has segments.  Its first segment is therefore equal, and
the second differs in at most one bit, so one half of it is equal too.
Fingerprints meet in a join on those equal parts; longer chains prune the
pairs before the full distance is taken.
"""

from __future__ import annotations

from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyfold.llm.components import smallest_reachable
from tallyfold.session import new_path, save_table, table_path

SEED = 42
BITS = 64
#: Shingles whose bits are counted at once.
COUNTED_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The bits that are set in over half of the shingle hashes, as a signed 64-bit integer.

    Words are split at ASCII white space and A-Z is lower-cased.  A shorter text is one shingle; one without
    words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), "<u8", n)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, COUNTED_AT_ONCE):
        block = hashes[i:i + COUNTED_AT_ONCE].view(np.uint8).reshape(-1, BITS // 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Fingerprint of a text as a long; a null text has fingerprint zero."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t or b"", shingle_words) for t in texts.cast(pa.binary()).to_pylist()], pa.int64())

    return prints(text)


def near_pairs(prints: DataFrame, max_distance: int) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints (column ``fingerprint``) within ``max_distance`` bits of each other."""
    segments = max_distance + 1
    if not 1 <= max_distance < BITS // 4:
        raise ValueError(f"the distance must lie between 1 and {BITS // 4 - 1} bits")
    bounds = [BITS * i // segments for i in range(segments + 1)]
    starts = list(range(segments))

    def part(column: Column, first: int, end: int) -> Column:
        return F.shiftrightunsigned(column, first).bitwiseAND(F.lit((1 << end - first) - 1))

    keys = []
    for start in starts:
        low, high = bounds[(start + 1) % segments], bounds[(start + 1) % segments + 1]
        middle = (low + high) // 2
        opening = part(F.col("fingerprint"), bounds[start], bounds[start + 1])
        for half, (first, end) in enumerate([(low, middle), (middle, high)]):
            keys.append(F.struct(F.lit(start).alias("start"), F.lit(half).alias("half"), opening.alias("opening"),
                                 part(F.col("fingerprint"), first, end).alias("beside")))
    keyed = prints.select("fingerprint", F.explode(F.array(*keys)).alias("key")).select("fingerprint", "key.*")
    a, b = keyed.alias("a"), keyed.select(F.col("fingerprint").alias("other"), "start", "half", "opening", "beside").alias("b")
    changed = F.col("a.fingerprint").bitwiseXOR(F.col("b.other"))
    differing = [F.bit_count(part(changed, bounds[i], bounds[i + 1])) for i in starts]

    def within_budgets(start: int) -> Column:
        ring = [differing[(start + i) % segments] for i in range(segments)]
        return reduce(Column.__and__, [reduce(Column.__add__, ring[:n]) < n for n in range(1, segments + 1)])

    same_key = reduce(Column.__and__, [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("start", "half", "opening", "beside")])
    chained = reduce(Column.__or__, [(F.col("a.start") == s) & within_budgets(s) for s in starts])
    return (a.join(b, same_key & (F.col("a.fingerprint") < F.col("b.other")) & chained
                   & (F.bit_count(changed) <= max_distance))
            .select(F.col("a.fingerprint").alias("a"), F.col("b.other").alias("b")).distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Fingerprint and group of every document: doc_id, fingerprint (long), component_id.

    Documents are linked when their fingerprints differ in at most
    ``max_distance`` bits; a group is what links reach, named by its smallest
    doc_id.  Null and empty texts have fingerprint zero and are linked like any
    other.  Repeated rows are returned as often as they occur; a row without
    doc_id belongs to its group but never names it.
    """
    spark = docs.sparkSession
    prints = save_table(docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")),
                        new_path(spark, "fingerprints"))
    # The smallest of these structs in a group has its smallest doc_id; texts without any come last but still link others.
    name = F.struct(F.min("doc_id").isNull().alias("unnamed"), F.min("doc_id").alias("doc_id"), F.col("fingerprint"))
    classes = save_table(prints.groupBy("fingerprint").agg(name.alias("name")), new_path(spark, "classes"))
    pairs = near_pairs(classes.select("fingerprint"), max_distance)
    links = (pairs.join(classes.select(F.col("fingerprint").alias("a"), F.col("name").alias("u")), "a")
             .join(classes.select(F.col("fingerprint").alias("b"), F.col("name").alias("v")), "b")
             .select("u", "v"))
    reached = smallest_reachable(links).select("node.fingerprint", F.col("smallest.doc_id").alias("smallest"))
    named = (classes.join(reached, "fingerprint", "left")
             .select("fingerprint", F.coalesce("smallest", "name.doc_id").alias("component_id")))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Keep the document with the smallest doc_id of each group; columns are unchanged.

    Rows that repeat a doc_id are the same document, and one of them stays at
    most.  Of rows without doc_id, one stays for each distinct text.
    """
    groups = near_duplicates(docs, shingle_words, max_distance)
    copies = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("copy_id")).distinct()
    kept = docs.join(copies, docs["doc_id"] == copies["copy_id"], "left_anti")
    # Only the rows of repeated ids are shuffled with their texts.
    repeated = docs.groupBy(F.col("doc_id").alias("repeated_id")).agg(F.count("*").alias("times")).where("times > 1").select("repeated_id")
    same = kept["doc_id"].eqNullSafe(repeated["repeated_id"])
    rows = kept.join(repeated, same, "left_semi").select(F.struct("*").alias("row"))
    key = [F.col("row.doc_id").alias("id"), F.when(F.col("row.doc_id").isNull(), F.col("row.text")).alias("unnamed_text")]
    return kept.join(repeated, same, "left_anti").union(rows.groupBy(*key).agg(F.first("row").alias("row")).select("row.*"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint in hexadecimal digits and near-duplicate group of every document."""
    groups = near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
