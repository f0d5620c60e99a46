"""A backoff classifier that prefers the most specific features and falls back to more general ones.

Each row has hashed features (*cues*) at several levels, such as its payee within its book, its payee across books,
and the payee's tokens. Each feature votes for its most frequent label, weighted by that label's share of its
examples. Votes are interpolated level by level, as in Witten-Bell smoothing: a frequent feature with few distinct
labels leaves little weight for the lower levels.

The model is a table, trained by aggregation and applied with a join. Neither the features nor the labels
have to fit in a single process's memory, which matters because every book defines its own accounts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookfeed.functions.text import ColumnOrName
from bookfeed.operators.joins import skew_safe_join

# Smoothing pseudo-count added for each distinct label of a feature.
SMOOTHING_PER_LABEL = 2
# Scores are summed as fixed-point integers so that results don't depend on task completion order.
_FIXED_POINT_SCALE = 10**9


def cue(*cols: ColumnOrName) -> Column:
    """Build a level with a single feature: the hash of the given columns."""
    return F.array(F.xxhash64(*cols))


def cues(levels: Sequence[Column]) -> Column:
    """Build a row's feature array from one array per level, ordered most specific first."""

    def hash_level_features(level: int, values: Column) -> Column:
        level_col = F.lit(level)
        return F.transform(
            values,
            lambda value: F.struct(
                level_col.alias("level"), F.xxhash64(level_col, value).alias("cue")
            ),
        )

    return F.concat(
        *(
            hash_level_features(level, F.array_distinct(values))
            for level, values in enumerate(levels)
        )
    )


def train(examples: DataFrame, features: Column) -> DataFrame:
    """Build the model table from examples with a ``label``, a ``copies`` count and an integer ``weight``.

    The table has one row per feature, plus a row with a null ``cue`` for the prior over all examples. ``copies``
    determines a feature's interpolation weight (``trust``), and ``weight`` determines which label it votes for.
    """
    exploded_features = F.explode(
        F.array_append(features["cue"], F.lit(None).cast("bigint"))
    ).alias("cue")
    label_counts = (
        examples.select("label", "copies", "weight", exploded_features)
        .groupBy("cue", "label")
        .agg(F.sum("copies").alias("copies"), F.sum("weight").alias("weight"))
    )
    return label_counts.groupBy("cue").agg(
        F.max(F.struct("weight", "label"))["label"].alias("label"),
        (F.max("weight") / F.sum("weight")).alias("share"),
        F.sum("copies").alias("support"),
        (
            F.sum("copies") / (F.sum("copies") + F.count("*") * SMOOTHING_PER_LABEL)
        ).alias("trust"),
    )


def predict(
    model: DataFrame, df: DataFrame, features: Column, default_label: str
) -> DataFrame:
    """Add ``predicted`` and ``confidence`` (0 to 1) columns, scoring each distinct feature set once.

    Rows with no known features get the most frequent label overall, or ``default_label`` if the model is empty.
    """
    featurized_df = df.withColumn("cues", features).withColumn(
        "cue_set", F.xxhash64("cues")
    )
    matched_df = skew_safe_join(
        featurized_df.select("cue_set", "cues")
        .distinct()
        .select("cue_set", F.inline("cues")),
        model,
        ["cue"],
    )
    level_window = Window.partitionBy("cue_set").orderBy("level")
    same_level = level_window.rangeBetween(0, 0)
    higher_levels = level_window.rangeBetween(Window.unboundedPreceding, -1)
    # Within a level, features that strongly favor a single label get the most weight.
    feature_weight = F.ceil(F.col("trust") * F.pow("share", 2) * _FIXED_POINT_SCALE)
    weighted_df = matched_df.withColumns(
        {
            "trust": F.max("trust").over(same_level),
            "say": feature_weight / F.sum(feature_weight).over(same_level),
            "peers": F.count("*").over(same_level),
        }
    )
    backoff_weight = F.exp(
        F.zeroifnull(
            F.sum(F.log1p(F.negative("trust")) / F.col("peers")).over(higher_levels)
        )
    )
    votes = weighted_df.withColumn(
        "vote",
        F.floor(
            backoff_weight
            * F.col("trust")
            * F.col("say")
            * F.col("share")
            * _FIXED_POINT_SCALE
        ),
    )
    scores = votes.groupBy("cue_set", "label").agg(F.sum("vote").alias("score"))
    top_labels = scores.groupBy("cue_set").agg(
        F.min_by("label", F.struct(F.negative("score"), "label")).alias("predicted"),
        F.round(F.max("score") / _FIXED_POINT_SCALE, 6).alias("confidence"),
    )
    prior_label, prior_share = model.filter(F.isnull("cue")).select(
        "label", F.round("share", 6)
    ).first() or (default_label, 0.0)
    predictions = skew_safe_join(
        featurized_df.drop("cues"), top_labels, ["cue_set"], "left"
    ).drop("cue_set")
    return predictions.fillna({"predicted": prior_label, "confidence": prior_share})
