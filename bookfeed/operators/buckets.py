"""Hash buckets of books and files, used to partition tables so that a run reads only the partitions it needs.

A bucket is named after the leading bits of its books' hashes, such as ``b011``. Data written with different bit counts
can therefore be read together, and each load can choose a partition granularity that suits its size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET = "book_bucket"
MIN_BITS, MAX_BITS = 3, 12
ROWS_PER_BUCKET = 2_000_000

FILE_BUCKET = "file_bucket"
MAX_FILE_BITS = 14


def bucket_bits(n_rows: int) -> int:
    """Return the number of hash bits that splits ``n_rows`` into buckets averaging at most :data:`ROWS_PER_BUCKET` rows."""
    return min(max((n_rows // ROWS_PER_BUCKET).bit_length(), MIN_BITS), MAX_BITS)


def book_bucket(bits: int) -> Column:
    """Return the bucket name for a row's ``book_id``."""
    hash_prefix = F.shiftrightunsigned(
        F.xxhash64(F.col("book_id").cast("bigint")), 64 - bits
    )
    return F.concat(F.lit("b"), F.lpad(F.bin(hash_prefix), bits, "0"))


def bucket_filter(df: DataFrame) -> Column:
    """Build a filter for the buckets that may contain the books in ``df``, listed as literals for partition pruning."""
    finest_buckets = [
        name for (name,) in df.select(book_bucket(MAX_BITS)).distinct().collect()
    ]
    bucket_names = {
        name[: bits + 1]
        for name in finest_buckets
        for bits in range(MIN_BITS, MAX_BITS + 1)
    }
    return F.expr(
        f"{BUCKET} IN ({', '.join(map(repr, sorted(bucket_names))) or 'NULL'})"
    )


def file_bucket(bits: Column) -> Column:
    """Return the bucket for a row's ``file_id`` as an integer: a 1 bit followed by the first ``bits`` bits of its hash."""
    finest_bucket = (
        F.shiftrightunsigned(
            F.xxhash64(F.col("file_id").cast("bigint")), 64 - MAX_FILE_BITS
        )
        + 2**MAX_FILE_BITS
    )
    return F.call_function(
        "shiftright", finest_bucket.cast("int"), MAX_FILE_BITS - bits
    )


def candidate_file_buckets() -> Column:
    """Return all buckets that may contain a row's ``file_id``, one per bit count."""
    return F.transform(F.sequence(F.lit(0), F.lit(MAX_FILE_BITS)), file_bucket)
