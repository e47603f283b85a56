"""Document fingerprints by one-permutation MinHash.

Every word shingle is hashed once.  The top bits of the hash name a bin, and each
bin keeps its smallest hash.  An empty bin copies the value of a filled one, drawn
by a hash of both bins, so that equal sets fill it alike.  A fingerprint stores the
low bits of each bin; likeness is the share of equal bins, less what low bits have
in common by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.order import let, with_next
from shoplake.llm.tables import read_table

BIN_BITS, KEPT_BITS = 7, 8
BINS = 1 << BIN_BITS


def shingle_hashes(text: Column, words: int = 5) -> Column:
    """Hashes of all runs of ``words`` words; of the whole text if it has fewer."""
    found = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    return let(F.transform(found, lambda w: F.xxhash64(w)), lambda h: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(h) - words, F.lit(0))),
        lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(words)))))


def bins(hashes: Column) -> Column:
    """The low bits of each bin's smallest hash, as an array of ``BINS`` integers."""
    bin_of = lambda h: F.shiftright(h, 63 - BIN_BITS).cast("int")
    low = (1 << KEPT_BITS) - 1
    # Sorted, non-negative hashes hold the bins in order, the smallest of each first.
    placed = F.sort_array(F.transform(hashes, lambda h: F.shiftrightunsigned(h, 1)))
    least = let(placed, lambda s: F.filter(s, lambda h, i: (i == 0) | (bin_of(F.get(s, i - 1)) != bin_of(h))))
    gap = lambda n: F.array_repeat(F.lit(None).cast("int"), n)
    spaced = lambda s: F.concat(gap(bin_of(s[0])), F.flatten(F.transform(s, lambda h, i: F.concat(
        F.array(h.bitwiseAND(low).cast("int")),
        gap(F.coalesce(bin_of(F.get(s, i + 1)), F.lit(BINS)) - bin_of(h) - 1)))))
    # The draw stands above the kept bits, so that the smallest number has both.
    drawn = lambda i, s: F.array_min(F.transform(s, lambda h: F.xxhash64(i, bin_of(h)).bitwiseAND(~low)
                                                 .bitwiseOR(h.bitwiseAND(low)))).bitwiseAND(low).cast("int")
    return let(least, lambda s: F.when(F.size(s) == BINS, F.transform(s, lambda h: h.bitwiseAND(low).cast("int")))
               .otherwise(F.transform(spaced(s), lambda v, i: F.coalesce(v, drawn(i, s)))))


def packed(values: Column) -> Column:
    """A fingerprint as text: two hexadecimal digits for each bin."""
    return F.array_join(F.transform(values, lambda v: F.lpad(F.hex(v), KEPT_BITS // 4, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of the shingle sets behind two arrays of bins."""
    chance = 2.0**-KEPT_BITS
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda e: e)) / BINS
    return F.greatest(F.lit(0.0), (same - chance) / (1 - chance))


def fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprint of each of ``documents`` (doc_id, text).  A NULL text counts as empty."""
    return documents.select("doc_id", packed(bins(shingle_hashes(F.col("text")))).alias("fingerprint"))


def edit_survival(spark: SparkSession, folder: str) -> DataFrame:
    """How fingerprints take an edit, over all documents.

    The edited text has its last quarter replaced by the beginning of the next
    document, in ascending doc_id.  ``near_edited`` and ``near_next`` are the
    likeness of a document's fingerprint to those of its edited text and of the
    next document.
    """
    texts = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(texts, "doc_id", "text", "next_text").withColumn("n_chars", F.length("text").cast("long"))
    cut = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.col("text").substr(F.lit(1), F.col("n_chars").cast("int") - cut),
                      F.col("next_text").substr(F.lit(1), cut))
    inside = Window.partitionBy("__block").orderBy("__place")
    rows = (rows.withColumn("edited", edited)
            .select("doc_id", "n_chars", "__block", "__place", "__guest",
                    F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                    bins(shingle_hashes(F.col("text"))).alias("own"),
                    F.when(~F.col("__guest"), bins(shingle_hashes(F.col("edited")))).alias("changed"))
            .withColumn("next", F.lead("own").over(inside)))
    return rows.where(~F.col("__guest")).select(
        "doc_id", "n_chars", "edited_sha256", packed(F.col("own")).alias("fingerprint"),
        packed(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"))
