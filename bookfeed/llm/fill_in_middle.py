"""Fill-in-the-middle (FIM) transformation of training texts (Bavarian et al., 2022).

Each text is split at two code point offsets into prefix, middle and suffix, and the middle is moved to the end. Split
points are located in the UTF-8 buffer of a whole batch with an :class:`~bookfeed.llm.exception_index.ExceptionIndex`,
so no text is decoded. All random choices are derived from a hash of the document id, and no shuffle is needed.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bookfeed.llm.arrays import split_utf8_at, slice_text_batches, get_utf8_buffers
from bookfeed.llm.exception_index import ExceptionIndex
from bookfeed.llm.expressions import let
from bookfeed.llm.runtime import Batches, map_batches

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

_PREFIX, _MIDDLE, _SUFFIX = range(3)
_SEGMENT_ORDERS = {
    PLAIN: (_PREFIX, _MIDDLE, _SUFFIX),
    PREFIX_FIRST: (_PREFIX, _SUFFIX, _MIDDLE),
    SUFFIX_FIRST: (_SUFFIX, _PREFIX, _MIDDLE),
}
_DIGITS_PER_DRAW = 8
_RESULT_SCHEMA = "doc_id long, n_chars long, form string, prefix_chars long, middle_chars long, text string"


@dataclass(frozen=True)
class FimConfig:
    """Configuration for the FIM transformation.

    Attributes:
        percent: Percentage of texts to transform.
        suffix_first_percent: Percentage of transformed texts that use suffix-prefix-middle (SPM) order.
        markers: Sentinel tokens inserted before the prefix, middle and suffix.
        seed: Random seed. Change it to get different split points, e.g. for each epoch.
    """

    percent: int = 90
    suffix_first_percent: int = 20
    markers: tuple[str, str, str] = ("<P>", "<M>", "<S>")
    seed: int = 1

    def __post_init__(self) -> None:
        for (i, marker), (j, other) in product(enumerate(self.markers), repeat=2):
            if (i != j and marker in other) or any(
                other.startswith(marker[pos:]) for pos in range(1, len(marker))
            ):
                raise ValueError(
                    f"the markers {marker!r} and {other!r} can overlap, so texts couldn't be restored"
                )


def apply_fim(
    docs: DataFrame, config: FimConfig = FimConfig(), keep: Sequence[str] = ()
) -> DataFrame:
    """Apply the FIM transformation, returning one row per input row.

    The output has ``doc_id``, the transformed ``text``, its ``form``, and lengths in code points: ``n_chars`` for the
    original text and, unless the form is ``plain``, ``prefix_chars`` and ``middle_chars``. A text stays plain if it is
    not sampled, is empty or already contains a marker. Columns listed in ``keep`` are passed through unchanged, which
    avoids a shuffle to join them back. On a name collision, the result column takes precedence.

    Null text is treated as empty, invalid UTF-8 is replaced with U+FFFD, and long texts are not truncated. Equal split
    points give an empty middle. Duplicate rows give identical output, and a null id is hashed as an empty string. All
    other columns are dropped regardless of name, and empty input gives empty output.
    """
    text = F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    passthrough = {
        f"kept_{i}": name
        for i, name in enumerate(keep)
        if name.lower() not in result_schema.names
    }
    input_df = docs.select(
        F.col("doc_id").cast("long"),
        text,
        *(docs[name].alias(alias) for alias, name in passthrough.items()),
    )
    first_cut, second_cut, sample_draw, order_draw = _random_draws(config.seed)
    is_ineligible = reduce(
        or_,
        (F.col("text").contains(marker) for marker in config.markers),
        F.col("text") == "",
    )
    form = (
        F.when(is_ineligible | (sample_draw % 100 >= config.percent), PLAIN)
        .when(order_draw % 100 < config.suffix_first_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )
    prepared_df = input_df.withColumns(
        {"form": form, "first_cut": first_cut, "second_cut": second_cut}
    )
    schema = StructType(
        [*result_schema, *(input_df.schema[alias] for alias in passthrough)]
    ).toDDL()
    transformed_df = map_batches(
        prepared_df,
        _apply_fim_batches,
        schema,
        markers=config.markers,
        kept=[*passthrough],
    )
    return transformed_df.toDF(*result_schema.names, *passthrough.values())


def _random_draws(seed: int) -> list[Column]:
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    hex_chunks = (
        F.substring(digest, 1 + i * _DIGITS_PER_DRAW, _DIGITS_PER_DRAW)
        for i in range(4)
    )
    return [F.conv(chunk, 16, 10).cast("long") for chunk in hex_chunks]


def _apply_fim_batches(
    batches: Batches, markers: tuple[str, str, str], kept: Sequence[str]
) -> Batches:
    for batch in slice_text_batches(batches):
        utf8, byte_offsets = get_utf8_buffers(batch["text"])
        index = ExceptionIndex.of(utf8)
        char_offsets = index.to_code_points(byte_offsets)
        n_chars = np.diff(char_offsets)
        draws = np.column_stack(
            [batch["first_cut"].to_numpy(), batch["second_cut"].to_numpy()]
        )
        split_points = np.sort(draws % (n_chars[:, None] + 1), axis=1)
        segment_starts = np.column_stack(
            [byte_offsets[:-1], index.to_bytes(char_offsets[:-1, None] + split_points)]
        )
        segments = split_utf8_at(utf8, segment_starts.ravel())

        is_plain = pc.equal(batch["form"], PLAIN).to_numpy(zero_copy_only=False)
        orders = np.array([*_SEGMENT_ORDERS.values()])[
            pc.index_in(batch["form"], pa.array([*_SEGMENT_ORDERS])).to_numpy()
        ]
        output_parts = []
        for segment_idx in orders.T:
            output_parts.append(
                pa.array([*markers, ""]).take(
                    np.where(is_plain, len(markers), segment_idx)
                )
            )
            output_parts.append(
                segments.take(np.arange(len(batch)) * len(markers) + segment_idx)
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_chars": n_chars,
                "form": batch["form"],
                "prefix_chars": pa.array(split_points[:, 0], mask=is_plain),
                "middle_chars": pa.array(
                    split_points[:, 1] - split_points[:, 0], mask=is_plain
                ),
                "text": pc.binary_join_element_wise(*output_parts, ""),
            }
            | {name: batch[name] for name in kept}
        )


def invert_fim(text: Column, form: Column, config: FimConfig = FimConfig()) -> Column:
    """Reconstruct the original text using only the transformed text and its form."""

    def restore_order(segments: Column, order: tuple[int, ...]) -> Column:
        return F.concat(
            *(
                F.get(segments, 1 + order.index(segment_idx))
                for segment_idx in _SEGMENT_ORDERS[PLAIN]
            )
        )

    def reassemble(segments: Column) -> Column:
        branches = (
            F.when(form == name, restore_order(segments, _SEGMENT_ORDERS[name]))
            for name in (PREFIX_FIRST, SUFFIX_FIRST)
        )
        return F.coalesce(*branches)

    marker_pattern = "|".join(map(re.escape, config.markers))
    return F.when(form == PLAIN, text).otherwise(
        let(F.split(text, marker_pattern), reassemble)
    )
