"""Queries that run each operator on a full table from a data directory, using production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookfeed.llm.best_fit import chunk_documents, pack_sequences
from bookfeed.llm.embedding_dedup import CosineSearch, all_finite, similar_vector_groups
from bookfeed.llm.fill_in_middle import apply_fim, invert_fim
from bookfeed.llm.language_model import score_documents
from bookfeed.llm.license_scan import scan_licenses
from bookfeed.llm.minhash import MinHashConfig, near_duplicate_groups
from bookfeed.llm.mixing import Mixture, plan_mixture
from bookfeed.llm.packing import tokenize_and_split, pack_pieces
from bookfeed.llm.secret_scan import PATTERN_KINDS, find_secrets
from bookfeed.llm.sharding import write_shards
from bookfeed.llm.tables import read_documents, read_embeddings, read_labels
from bookfeed.llm.top_k import MetricIndex, quantize
from bookfeed.llm.toxicity import THRESHOLD, ToxicityModel, score_toxicity
from bookfeed.llm.whitening import Whitening
from bookfeed.storage import materialize, new_checkpoint_path

SHARD_BYTES = 16 << 20

# High-quality text is weighted by language; low-quality text is a separate domain.
LOW_QUALITY = "low_quality"
DOMAIN_WEIGHTS = {"en": 0.48, "de": 0.16, "fr": 0.16, "es": 0.11, LOW_QUALITY: 0.09}

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_ID = 1

BYTE_TOKENIZER = "byte_bpe_50k.json"
SHORT_SEQUENCE_TOKENS = 1024
BYTE_END_ID = 2

# Scale and zero point used to convert embeddings to fixed point before whitening.
FIXED_POINT_SCALE = 1024
FIXED_POINT_ORIGIN = 100_000
REPORTED_COMPONENTS = 8

# Licence notices that the report also counts separately.
CORE_NOTICES = ("mit license", "apache license", "general public license")


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def top_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each vector whose id is divisible by 100, find the top 10 other vectors by quantised inner product."""
    vectors = quantize(read_embeddings(spark, sf_dir), scale=1024)
    return MetricIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % 100 == 0), k=10
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's matches and duplicate cluster within its label, at a cosine similarity threshold of 0.98."""
    return similar_vector_groups(
        read_embeddings(spark, sf_dir), CosineSearch(threshold=0.98)
    )


def text_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard similarity threshold of 0.8."""
    return near_duplicate_groups(
        read_documents(spark, sf_dir), MinHashConfig(shingle_words=4, threshold=0.8)
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's probability under a language model trained on 90% of the documents."""
    return score_documents(read_documents(spark, sf_dir), trains=_fold_id(10) != 0)


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the pattern-based matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(read_documents(spark, sf_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels."""
    docs = read_documents(spark, sf_dir)
    is_held_out = _fold_id(3) == 1
    scored = score_toxicity(
        docs, ToxicityModel.fit(docs, read_labels(spark, sf_dir).filter(~is_held_out))
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted,
        F.size("clauses").alias("n_clauses"),
    )


def document_shards(
    spark: SparkSession, sf_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the documents to shards of at most 16 MiB of text and return each document's shard assignment."""
    shards = write_shards(
        read_documents(spark, sf_dir),
        output_path or new_checkpoint_path(spark, "shards"),
        SHARD_BYTES,
    )
    return shards.select("document.doc_id", "shard", "depth", "n_bytes")


def load_domain_labels(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the ``domain`` of each document that has a quality label."""
    domain = F.when(F.col("quality") == 0, LOW_QUALITY).when(
        F.col("quality") == 1, F.col("lang")
    )
    labels = (
        read_labels(spark, sf_dir)
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    return labels.join(docs.select("doc_id", "lang"), "doc_id").select(
        "doc_id", domain.alias("domain")
    )


def mixture_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's domain posterior, sampling rate and copy count for a budget equal to the corpus size."""
    docs = read_documents(spark, sf_dir)
    plan = plan_mixture(
        docs, load_domain_labels(spark, docs, sf_dir), Mixture(DOMAIN_WEIGHTS)
    )
    posterior_cols = (
        F.col("posterior")[index].alias(f"p_{domain}")
        for index, domain in enumerate(DOMAIN_WEIGHTS)
    )
    return plan.select(
        "doc_id", "n_rows", "n_tokens", *posterior_cols, "rate", "copies"
    )


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's detected licences, with the count and word positions of its core notices."""
    findings = scan_licenses(read_documents(spark, sf_dir))
    core_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*CORE_NOTICES)
    )
    return findings.select(
        "doc_id",
        "n_words",
        F.size(core_notices).cast("long").alias("n_base"),
        F.array_min(core_notices["word"]).alias("first_word"),
        F.array_max(core_notices["word"]).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(core_notices["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
        "restriction",
    )


def _resolve_tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenise documents into pieces of at most 2048 tokens and add a CRC32 checksum of each piece's ``ids``."""
    pieces = tokenize_and_split(
        docs, _resolve_tokenizer_path(TOKENIZER, tokenizer_dir), SEQUENCE_TOKENS, END_ID
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sequence id and offset of each document piece after packing."""
    return pack_pieces(
        tokenize_with_checksums(read_documents(spark, sf_dir)).drop("ids"),
        SEQUENCE_TOKENS,
    )


def tightly_packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into as few 1024-token sequences as the packer can find and return each piece's position."""
    docs = read_documents(spark, sf_dir)
    tokenizer_file = _resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    pieces = chunk_documents(docs, tokenizer_file, SHORT_SEQUENCE_TOKENS, BYTE_END_ID)
    return pack_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        SHORT_SEQUENCE_TOKENS,
    )


def infilling_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle (FIM) split, with digests of the transformed and restored text."""
    return apply_fim(read_documents(spark, sf_dir)).select(
        "doc_id",
        F.col("n_chars").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(invert_fim(F.col("text"), F.col("form")), 256).alias("restored_sha256"),
    )


def _load_fixed_point_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the finite embeddings as fixed-point vectors.

    The result is materialised because the conversion costs more than any downstream pass over it.
    """

    def to_fixed_point(value: Column) -> Column:
        return (
            F.least(
                F.floor(value * FIXED_POINT_SCALE),
                F.lit(2**63 - 1 - FIXED_POINT_ORIGIN),
            )
            + FIXED_POINT_ORIGIN
        )

    embedding = F.col("embedding").cast("array<double>")
    finite_vectors = read_embeddings(spark, sf_dir).filter(all_finite(embedding))
    return materialize(
        finite_vectors.select(
            "vec_id", F.transform(embedding, to_fixed_point).alias("embedding")
        )
    )


def _scaled_squared_deviation(vectors: DataFrame, count: int) -> Column:
    """Return the squared distance from the mean, scaled by ``count**2`` to keep it an integer, or null on overflow."""
    elements = vectors.select(
        F.posexplode(F.col("embedding").cast("array<decimal(28,0)>"))
    )
    dimension_sums = [
        total
        for _, total in sorted(
            elements.groupBy("pos").agg(F.sum("col").try_cast("long")).collect()
        )
    ]

    def scaled_deviation(value: Column, total: Column) -> Column:
        return F.try_subtract(
            F.try_multiply(F.coalesce(value, F.lit(0)), F.lit(count)), total
        )

    deviations = F.zip_with(
        "embedding", F.lit(dimension_sums).cast("array<long>"), scaled_deviation
    )
    return F.aggregate(
        deviations,
        F.lit(0).cast("long"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )


def whitened_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's top eight whitened components, with explained variance ratios and the whitening error."""
    vectors = _load_fixed_point_vectors(spark, sf_dir)
    whitening = Whitening.fit(vectors, REPORTED_COMPONENTS)
    whitened = whitening.apply(
        vectors.withColumn(
            "deviation", _scaled_squared_deviation(vectors, whitening.moments.count)
        )
    )
    return whitened.select(
        "*", F.posexplode("embedding").alias("index", "whitened")
    ).select(
        "vec_id",
        (F.col("index") + 1).alias("component"),
        F.lit(whitening.moments.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(
            F.lit(whitening.explained.tolist()).cast("array<double>"), F.col("index")
        ).alias("explained"),
        F.lit(whitening.identity_error(vectors)).alias("identity_error"),
    )
