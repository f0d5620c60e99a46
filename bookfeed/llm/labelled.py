"""Size-bounded sampling of labelled documents for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookfeed.llm.expressions import uniform_draw
from bookfeed.storage import materialize


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_examples`` labelled documents, sampled by id hash.

    ``labels`` has ``doc_id`` and ``label``. Null ids and labels are ignored, and duplicate ids resolve to the maximum
    label and text. Ids are sampled first, so only the sample is broadcast and no unsampled text is shuffled.
    """
    unique_labels = (
        labels.filter(F.col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    matched_ids = materialize(
        unique_labels.join(docs.select("doc_id").distinct(), "doc_id")
    )
    sample_key = uniform_draw("doc_id")
    # A limit collects the top rows of every partition, so downsample to about twice the target size first.
    candidate_ids = matched_ids.filter(
        sample_key < (2 * max_examples + 100) / max(matched_ids.count(), 1)
    )
    sampled_ids = candidate_ids.orderBy(sample_key, "doc_id").limit(max_examples)
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_ids), "doc_id"
    )
    return sampled_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
