"""Order-independent checksums, computed without sorting or collecting a group's rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, isnull, lit, md5, xxhash64

_SEEDS = (1, 2)


def fingerprint(*columns: str) -> Column:
    """Aggregate rows into a 32-digit hex checksum that counts duplicates but ignores row order.

    Two 64-bit hashes per row are summed without overflow, so duplicates do not cancel out and
    partial aggregation runs before the shuffle. Spark's hash skips nulls, so null flags are also
    hashed to distinguish ``(null, 1)`` from ``(1, null)``.
    """
    hash_inputs = [*columns, *(isnull(name) for name in columns)]
    sums = [
        F.sum(xxhash64(lit(seed), *hash_inputs).cast("decimal(28,0)"))
        for seed in _SEEDS
    ]
    return md5(concat_ws(":", count("*"), *sums))
