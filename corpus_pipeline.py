"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last keep
the document columns. Each result is written to shared storage, so executor loss never recomputes an earlier stage.

Every stage reads long texts without truncation, accepts null ids and extra columns with any name, and returns
empty output for empty input.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookfeed.llm.minhash import MinHashConfig, drop_near_duplicates
from bookfeed.llm.mixing import Mixture, resample_documents
from bookfeed.llm.packing import assemble_sequences, pack_pieces
from bookfeed.llm.queries import (
    DOMAIN_WEIGHTS,
    SEQUENCE_TOKENS,
    tokenize_with_checksums,
    load_domain_labels,
)
from bookfeed.llm.runtime import workspace
from bookfeed.llm.secret_scan import redact_secrets
from bookfeed.llm.tables import read_documents, read_labels
from bookfeed.llm.toxicity import ToxicityModel, drop_toxic
from bookfeed.session import create_session
from bookfeed.storage import glob_paths, release_materialized

# Mixing runs after deduplication, so only downsample: upsampling would reintroduce duplicates.
MIXTURE = Mixture(DOMAIN_WEIGHTS, budget=0.7, max_rate=1.0)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. Without labels, the model
    falls back to the built-in list of insults.
    """
    return drop_toxic(docs, ToxicityModel.fit(docs, read_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group whose five-word shingles are at least 80% similar.

    Null and empty texts never match another document and are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, MinHashConfig(shingle_words=5, threshold=0.8))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker, and recompute ``n_chars`` if the column exists.

    All rows are kept, including duplicates. Rows with a null text keep their original ``n_chars``.
    """
    updated_columns = (
        {"n_chars": F.coalesce(F.length("text").cast("long"), "n_chars")}
        if "n_chars" in docs.columns
        else {}
    )
    return redact_secrets(docs).withColumns(updated_columns)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that each domain's expected token share matches its target weight.

    Null and empty texts are sampled using the domain prior, and duplicate rows are kept or dropped together.
    """
    return resample_documents(docs, load_domain_labels(spark, docs, sf_dir), MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its token ids and position in a sequence.

    A null or empty text yields one piece containing the EOS token id. Duplicate rows each get their own pieces.
    """
    return pack_pieces(tokenize_with_checksums(docs), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", remove_secrets),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Null and empty texts are treated as clean, and empty input produces empty output.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        with workspace(spark) as materialize_result:
            result = materialize_result(stage(spark, docs, sf_dir))
        release_materialized(docs)
        docs = result
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line, and write one row of padded token ids per training sequence."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("folder", help="holds documents.parquet and labels.parquet")
    parser.add_argument("out", help="a new folder for the sequences")
    args = parser.parse_args(argv)
    spark = create_session()
    if glob_paths(spark, args.out):
        parser.error(f"{args.out} exists already")
    assemble_sequences(run(spark, args.folder), SEQUENCE_TOKENS).write.parquet(args.out)


if __name__ == "__main__":
    main()
