"""Table fingerprints that are independent of row order and file layout.

A file checksum would change whenever Spark partitions the same rows differently. The sum of the row
hashes is stable and needs no sort. It detects accidental changes, not deliberate tampering.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.columns import quoted
from rollbook.functions.numbers import sum_or_zero


def row_hash(columns: Iterable[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of a row's values. Different seeds give independent hashes."""
    # xxhash64 skips nulls, so prefix each value with a null flag to preserve its column position.
    hash_args = (f"isnull({name}), {name}" for name in map(quoted, columns))
    return F.expr(f"xxhash64({seed}, {', '.join(hash_args)})")


def fingerprint(hashes: Column, weight: Column | int = 1) -> Column:
    """Aggregate to ``<row count>:<sum of row hashes>``, counting each row ``weight`` times."""
    weighted_hashes = hashes.cast("decimal(19,0)") * weight
    return F.concat_ws(
        ":",
        sum_or_zero(F.lit(weight)),
        sum_or_zero(weighted_hashes.cast("decimal(38,0)")),
    )
