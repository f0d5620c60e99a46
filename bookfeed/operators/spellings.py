"""Fuzzy payee matching that avoids an all-pairs comparison within each book.

Both searches work on normalized payees, or *forms* (see :func:`~bookfeed.functions.text.normalize_payee`), so
spellings that differ only in case, digits or whitespace are processed once.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookfeed.functions.text import normalize_payee, trigrams
from bookfeed.operators.graphs import with_connected_component
from bookfeed.operators.joins import skew_safe_join
from bookfeed.storage import materialize

_FORM = ("book_id", "form")
# Floating-point tolerance that keeps a mathematically integer bound from being rounded up to the next integer.
_ROUNDING_SLACK = 1e-9

# Maximum LSH false-negative rate for a pair exactly at the threshold; it is far lower for more similar pairs.
MISS_RATE = 0.01
MINIMA_PER_BAND = 3
# A band with more known forms than this is salted to spread it across tasks.
FORMS_PER_SALT = 1000


def _masked_segments(forms: DataFrame) -> DataFrame:
    """Explode each form into segments, with the segment's text and a hash of the surrounding text as ``context``.

    A form is segmented at its own length and, to match as the shorter side of a deletion, at length + 1. Forms
    one edit apart share the context of the segment containing the edit. Segment width is about the square root
    of the length, which keeps the cost for very long payees well below quadratic.
    """
    sized = forms.select(
        *_FORM, F.explode(F.array(F.lit(0), F.lit(1))).alias("shortfall")
    )
    sized = sized.withColumn("size", F.length("form") + F.col("shortfall"))
    sized = sized.withColumn("step", F.ceil(F.sqrt("size")).cast("int"))
    segments = sized.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.col("size") - 1, "step"))
    )
    segments = segments.withColumn(
        "width", F.least("step", F.col("size") - F.col("start"))
    )

    context_text = F.concat(
        F.left("form", "start"),
        F.right("form", F.col("size") - F.col("start") - F.col("width")),
    )
    return segments.select(
        F.struct(*_FORM).alias("node"),
        "shortfall",
        "width",
        F.unhex(
            F.sha2(F.concat_ws(":", "book_id", "size", "start", context_text), 256)
        ).alias("context"),
        F.substr("form", F.col("start") + 1, F.col("width") - F.col("shortfall")).alias(
            "segment"
        ),
    )


def find_one_edit_links(forms: DataFrame) -> DataFrame:
    """Return edges between distinct ``(book_id, form)`` nodes, with the same connectivity as all pairs one edit apart.

    Forms that differ only by a substituted or missing character at one position are all at edit distance one.
    Each member of such a group is linked only to the group's first member, rather than to every other.
    """
    segments = materialize(_masked_segments(forms))
    shared_contexts = segments.groupBy("context").count().filter("count > 1")
    edit_positions = skew_safe_join(
        segments, shared_contexts, ["context"], "left_semi"
    ).withColumn("gap", F.explode(F.sequence(F.lit(1), "width")))
    remaining_text = F.overlay("segment", F.lit(""), "gap", 1 - F.col("shortfall"))
    signatures = edit_positions.select(
        "node", "context", "gap", remaining_text.alias("rest")
    )

    signature_keys = ["context", "gap", "rest"]
    groups = signatures.groupBy(*signature_keys).agg(
        F.min("node").alias("first"), F.count("*").alias("members")
    )
    return skew_safe_join(
        signatures, groups.filter("members > 1"), signature_keys
    ).select("node", "first")


def group_payee_aliases(journal: DataFrame, min_length: int = 8) -> DataFrame:
    """Per book and payee, return its alias group's most frequent spelling (``canonical``) and size (``members``).

    Payees are linked if they normalize to the same text, or to texts of at least ``min_length`` code points that
    are one edit apart. Each group is a connected component of those links.
    """
    payees = (
        journal.filter(F.isnotnull("payee"))
        .groupBy("book_id", "payee")
        .agg(F.count("*").alias("postings"))
    )
    payees = materialize(payees.withColumn("form", normalize_payee("payee")))
    long_forms = (
        payees.filter(F.length("form") >= max(min_length, 1)).select(*_FORM).distinct()
    )
    grouped = with_connected_component(
        payees, F.struct(*_FORM), find_one_edit_links(long_forms)
    )
    # Payees that normalize to an empty string, such as bare numbers, are unrelated, so each gets its own group.
    grouped = grouped.withColumn("loner", F.when(F.col("form") == "", F.col("payee")))

    group_keys = ["component", "loner"]
    summaries = grouped.groupBy(*group_keys).agg(
        F.min_by("payee", F.struct(F.negative("postings"), "payee")).alias("canonical"),
        F.count("*").alias("members"),
    )
    return skew_safe_join(grouped, summaries, group_keys).select(
        "book_id", "payee", "canonical", "members"
    )


def _with_minhash_bands(forms: DataFrame, threshold: float) -> DataFrame:
    """Add each form's hashed trigrams as ``grams``, and the keys of its MinHash ``bands``.

    ``bitmap`` toggles one of 64 bits per trigram, so the Hamming distance is a lower bound on differing trigrams.
    """

    def minhash(seed: Column) -> Column:
        return F.array_min(F.transform("grams", lambda gram: F.xxhash64(seed, gram)))

    def band_key(band: Column) -> Column:
        return F.xxhash64(
            *(minhash(band * MINIMA_PER_BAND + row) for row in range(MINIMA_PER_BAND))
        )

    def toggle_bit(bitmap: Column, gram: Column) -> Column:
        return bitmap.bitwiseXOR(
            F.call_function(
                "shiftleft", F.lit(1).cast("bigint"), gram.bitwiseAND(63).cast("int")
            )
        )

    band_miss_rate = 1 - threshold**MINIMA_PER_BAND
    bands = F.sequence(
        F.lit(1),
        F.lit(math.ceil(math.log(MISS_RATE, band_miss_rate)) if band_miss_rate else 1),
    )
    hashed = forms.withColumn(
        "grams", F.transform(trigrams("form"), lambda gram: F.xxhash64("book_id", gram))
    )
    bitmap = F.aggregate("grams", F.lit(0).cast("bigint"), toggle_bit)
    return hashed.withColumns({"bands": F.transform(bands, band_key), "bitmap": bitmap})


def _explode_bands(forms: DataFrame, side: str) -> DataFrame:
    return forms.select(
        F.explode("bands").alias("band"),
        F.col("form_id").alias(f"{side}_id"),
        F.size("grams").alias(f"{side}_size"),
        F.col("bitmap").alias(f"{side}_bitmap"),
    )


def _find_similar_pairs(
    new_forms: DataFrame, known_forms: DataFrame, threshold: float
) -> DataFrame:
    """Find similar pairs of a new and a known form that share an LSH band. Skewed bands are salted, never dropped.

    Trigrams are only compared for pairs that pass the bitmap filter of Sandes et al. (2020), which has no false negatives.
    """
    new_bands = _explode_bands(new_forms, "new")
    known_bands = _explode_bands(known_forms, "known")
    all_bands = new_bands.select("band", F.lit(False).alias("is_known")).union(
        known_bands.select("band", F.lit(True))
    )
    num_salts = F.ceil(F.count_if("is_known") / FORMS_PER_SALT).alias("salts")
    band_salts = all_bands.groupBy("band").agg(
        num_salts, F.bool_and("is_known").alias("all_known")
    )
    band_salts = materialize(
        band_salts.filter("salts > 0 AND NOT all_known").drop("all_known")
    )
    new_bands = skew_safe_join(new_bands, band_salts, ["band"]).withColumn(
        "salt", F.explode(F.sequence(F.lit(1), "salts"))
    )
    known_bands = skew_safe_join(known_bands, band_salts, ["band"]).withColumn(
        "salt", F.pmod(F.xxhash64("known_id"), "salts") + 1
    )

    total_size = F.col("new_size") + F.col("known_size")
    max_overlap = (
        total_size - F.bit_count(F.col("new_bitmap").bitwiseXOR(F.col("known_bitmap")))
    ) / 2
    required_overlap = total_size * (threshold / (1 + threshold)) - _ROUNDING_SLACK
    # Force a sort-merge join: Spark estimates size from the unexploded forms and could broadcast far too many rows.
    band_matches = new_bands.hint("merge").join(known_bands, ["band", "salt"])
    candidates = band_matches.filter(
        F.least("new_size", "known_size", max_overlap) >= required_overlap
    )

    overlap = F.size(F.array_intersect("new_grams", "known_grams"))
    return (
        candidates.select("new_id", "known_id", "new_size", "known_size")
        .distinct()
        .join(new_forms.selectExpr("form_id AS new_id", "grams AS new_grams"), "new_id")
        .join(
            known_forms.selectExpr("form_id AS known_id", "grams AS known_grams"),
            "known_id",
        )
        .select(
            "new_id", "known_id", (overlap / (total_size - overlap)).alias("similarity")
        )
        .filter(F.col("similarity") >= threshold)
    )


def find_similar_known_payees(
    statement_payees: DataFrame, journal: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """For each payee in ``statement_payees`` that is new to its book, find that book's similar ``known_payee`` values.

    ``similarity`` is the Jaccard index of the normalized payees' trigrams, and is at least ``threshold``. The score
    is exact, but up to :data:`MISS_RATE` of the pairs near the threshold may be missed.
    """
    journal_payees = journal.select("book_id", "payee", F.lit(False).alias("is_new"))
    all_payees = journal_payees.union(
        statement_payees.select("book_id", "payee", F.lit(True))
    )
    payees = all_payees.groupBy("book_id", "payee").agg(
        F.bool_and("is_new").alias("is_new")
    )
    payees = payees.withColumn("form", normalize_payee("payee"))
    payees = materialize(
        payees.withColumn("form_id", F.unhex(F.sha1(F.concat_ws(":", *_FORM))))
    )

    books = payees.filter("is_new").select("book_id").distinct()
    forms = (
        skew_safe_join(
            payees.filter(F.length("form") >= 3), books, ["book_id"], "left_semi"
        )
        .drop("payee")
        .distinct()
    )
    forms = materialize(_with_minhash_bands(forms, threshold))
    similar_pairs = _find_similar_pairs(
        forms.filter("is_new"), forms.filter("NOT is_new"), threshold
    )

    new_payees = payees.filter("is_new").selectExpr(
        "book_id", "payee", "form_id AS new_id"
    )
    known_payees = payees.filter("NOT is_new").selectExpr(
        "payee AS known_payee", "form_id AS known_id"
    )
    payee_pairs = similar_pairs.join(new_payees, "new_id").join(
        known_payees, "known_id"
    )
    return payee_pairs.select("book_id", "payee", "known_payee", "similarity")
