"""Document fingerprints by I-Match over randomised lexicons.

Terms that are neither common nor rare (an inverse document frequency band)
say what a text is about. A text's distinct terms in that band are sorted, and
one hash is taken per randomised lexicon. Each lexicon is thinned by halves
until only few of the text's terms are left, and the hash covers exactly
those, so long and short texts are treated alike and an edit changes only some
hashes. Two fingerprints are as alike as the share of their hashes that agree.

Everything is built-in column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopdeck.llm.frames import constant_array, range_number

LEXICON_BITS = 21
LEXICONS = 16
ROWS_PER_BLOCK = 500
MOST_BLOCKS = 8192


def terms(text: Column) -> Column:
    """Hashes of a text's distinct lower-case terms, cut at white space and punctuation."""
    found = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+"))
    return F.transform(F.filter(found, lambda t: t != ""), lambda t: F.xxhash64(t))


def _slot(term: Column) -> Column:
    return F.shiftrightunsigned(term, 64 - LEXICON_BITS)


def lexicon(texts: DataFrame, least_share: float = 0.001, most_share: float = 0.02) -> Column:
    """The terms that between `least_share` and `most_share` of all texts hold (an
    inverse document frequency of about 4 to 7), as a constant table of flags of
    fixed size. A term shares its flag with the few others of the same slot."""
    total = texts.count()
    counts = texts.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").count()
    kept = counts.where(F.col("count").between(math.ceil(total * least_share), max(math.floor(total * most_share), 2)))
    flags = kept.select(_slot(F.col("term")).alias("slot")).groupBy(F.shiftright("slot", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("flags"))
    table = [0] * (1 << (LEXICON_BITS - 6))
    for row in flags.collect():
        table[row["at"]] = row["flags"]
    return constant_array(table)


def fingerprint(text: Column, flags: Column) -> Column:
    """An array of one hash per randomised lexicon. A text without terms in the band
    is judged by all its terms; one without terms has zeros."""

    def in_band(term):
        slot = _slot(term)
        word = F.element_at(flags, (F.shiftright(slot, 6) + 1).cast("int"))
        return F.getbit(word, slot.bitwiseAND(F.lit(63)).cast("int")) == 1

    def hashed(sorted_terms, number):
        def halvings(term):
            return F.floor(F.log2(F.shiftrightunsigned(F.xxhash64(term, F.lit(number)), 1) + F.lit(1.0)))

        thinnest = F.array(F.array_min(F.transform(sorted_terms, halvings)))
        return F.element_at(F.transform(thinnest, lambda least: F.when(
            least.isNull(), F.lit(0).cast("long")).otherwise(
            F.xxhash64(F.filter(sorted_terms, lambda t: halvings(t) == least)))), 1)

    banded = F.transform(F.array(terms(text)), lambda all_: F.struct(all_.alias("all"), F.filter(all_, in_band).alias("band")))
    chosen = F.transform(banded, lambda t: F.array_sort(F.when(F.size(t["band"]) > 0, t["band"]).otherwise(t["all"])))
    return F.element_at(F.transform(chosen, lambda t: F.array(*[hashed(t, k) for k in range(LEXICONS)])), 1)


def likeness(a: Column, b: Column) -> Column:
    """The share of hashes, 0 to 1, that agree."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.lit(float(LEXICONS))


def beside_next(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Add next_<column>: the value in the row that follows by descending doc_id
    (ties by text; after the last row comes the first).

    Rows are dealt to blocks of consecutive ids; the first row of each block also
    goes to the block before it, so each block finds its answers alone.
    """
    total = rows.count()
    key = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    block, blocks = range_number(rows, key, min(total // ROWS_PER_BLOCK + 1, MOST_BLOCKS))
    rows = rows.withColumn("_block", block)
    heads = sorted((r["_block"], r["head"]) for r in rows.groupBy("_block").agg(F.max(key).alias("head")).collect())
    if not heads:
        return rows.drop("_block").withColumns({f"next_{c}": F.col(c) for c in columns})
    before = {b: heads[k - 1][0] for k, (b, _) in enumerate(heads)}
    table = constant_array([before.get(b, 0) for b in range(blocks)])
    first = key.isin([head for _, head in heads])
    own = F.struct(F.col("_block").alias("block"), F.lit(False).alias("guest"))
    guest = F.struct(F.get(table, F.col("_block")).cast("int").alias("block"), F.lit(True).alias("guest"))
    dealt = rows.withColumn("_seat", F.explode(F.when(first, F.array(own, guest)).otherwise(F.array(own))))
    order = Window.partitionBy("_seat.block").orderBy("_seat.guest", key.desc(), F.xxhash64("text"))
    found = dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
    return found.where(~F.col("_seat.guest")).drop("_block", "_seat")


def fingerprinted(documents: DataFrame) -> DataFrame:
    """Every row of `documents` (doc_id, text): doc_id, text and `hashes`, an array of
    one I-Match hash per randomised lexicon. Null texts count as empty; equal
    texts get equal hashes; other columns are ignored."""
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.withColumn("hashes", fingerprint(F.col("text"), lexicon(rows)))


def imatch_job(spark, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how they change when the last third of a text
    gives way to the start of the next document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    flags = lexicon(rows)
    rows = beside_next(rows.withColumn("hashes", fingerprint(F.col("text"), flags)), ["text", "hashes"])
    size = F.length("text")
    cut = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - cut), F.substring("next_text", F.lit(1), cut))
    rows = rows.select("doc_id", size.cast("long").alias("n_chars"), "hashes", "next_hashes", edited.alias("edited"))
    rows = rows.withColumn("edited_hashes", fingerprint(F.col("edited"), flags))
    shown = lambda hashes: F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
    return rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), shown("hashes").alias("fingerprint"),
                       shown("edited_hashes").alias("edited_fingerprint"), likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
                       likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next"))
