"""Best-fit packing: use as few training sequences as the search can find, without splitting documents that fit in one.

:func:`chunk_documents` tokenises each text once. :func:`pack_sequences` builds a histogram of chunk lengths, computes
a packing plan with :mod:`bookfeed.llm.bin_completion`, and assigns each chunk a slot by its rank among chunks of the
same length. :func:`bookfeed.llm.packing.assemble_sequences` then concatenates their token ids.
"""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookfeed.llm.arrays import to_binary_column, expand_ranges, slice_text_batches
from bookfeed.llm.bin_completion import MAX_FILLINGS, solve_bin_completion
from bookfeed.llm.packing import pack_with_planner
from bookfeed.llm.packing_plan import PackingPattern
from bookfeed.llm.runtime import Batches, map_batches
from bookfeed.llm.token_ids import encoder_for

logger = logging.getLogger(__name__)


def chunk_documents(
    docs: DataFrame, tokenizer_file: str, window: int, end_id: int
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split it into ``window``-sized chunks, with the remainder first.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32). The tokenizer file must be at the same path on all executors.

    A null or empty text yields one chunk containing only ``end_id``, and long texts are not truncated. Duplicate rows
    and rows with a null ``doc_id`` each get their own chunks. Other columns are dropped regardless of their names,
    and empty input returns an empty DataFrame.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        texts,
        _chunk_batches,
        schema,
        tokenizer_file=tokenizer_file,
        window=window,
        end_id=end_id,
    )


def _chunk_batches(
    batches: Batches, tokenizer_file: str, window: int, end_id: int
) -> Batches:
    for batch in slice_text_batches(batches):
        token_ids, token_counts = encoder_for(tokenizer_file).encode(batch["text"])
        n_full_windows = token_counts // window
        first_chunk_lengths = token_counts % window + 1
        doc_indexes = np.repeat(np.arange(len(batch)), n_full_windows + 1)
        chunk_indexes = expand_ranges(
            np.zeros(len(batch), np.int64), n_full_windows + 1
        )
        lengths = np.where(chunk_indexes == 0, first_chunk_lengths[doc_indexes], window)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indexes),
                "piece": chunk_indexes.astype(np.int32),
                "start": first_chunk_lengths[doc_indexes]
                + chunk_indexes * window
                - lengths,
                "length": lengths,
                "ids": to_binary_column(
                    np.insert(token_ids, np.cumsum(token_counts), end_id).astype(
                        "<u4", copy=False
                    ),
                    lengths,
                ),
            }
        )


def pack_sequences(
    chunks: DataFrame, window: int, max_fillings: int = MAX_FILLINGS
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks with ``doc_id``, ``start`` and a ``length`` from 1 to ``window``.

    Never produces more sequences than best-fit decreasing would over the whole dataset. ``max_fillings`` limits the
    search for a better plan, and the result is logged. Chunks of equal length are assigned in a deterministic order
    derived from ``doc_id`` and ``start``. Existing ``sequence_id`` and ``offset`` columns are overwritten and all
    others are preserved. Empty input returns an empty DataFrame.
    """

    def plan_packing(histogram: np.ndarray) -> list[PackingPattern]:
        plan = solve_bin_completion(histogram, max_fillings)
        logger.info(
            "Packed into %d sequences; no plan has fewer than %d",
            plan.n_sequences,
            plan.lower_bound,
        )
        return plan.patterns

    return pack_with_planner(chunks, window, plan_packing)
