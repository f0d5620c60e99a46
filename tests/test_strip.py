"""Test whitespace stripping, which is applied to every input line and cell."""

from pyspark.sql import functions as F

from bookfeed.functions.text import strip
from tests.helpers import get_executed_plan


def test_strip_removes_exactly_unicode_whitespace_without_regex(spark):
    chars = [chr(code_point) for code_point in (*range(0x3100), 0xFEFF, 0x1F600)]
    padded_rows = [(f"{char} {char}a{char}b{char}",) for char in chars]
    texts_df = spark.createDataFrame([*padded_rows, ("",), (None,)], "text string")
    regex_stripped = F.regexp_replace("text", r"(?U)\A\s++|(?<!\s)\s++\z", "")
    assert texts_df.filter(~strip("text").eqNullSafe(regex_stripped)).isEmpty()
    assert "regexp" not in get_executed_plan(
        texts_df.select(strip("text").alias("stripped"))
    )
