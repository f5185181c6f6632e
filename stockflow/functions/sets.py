"""Fingerprints for comparing sets of rows without collecting them."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def set_fingerprint(*columns: str) -> Column:
    """Aggregate function: fingerprint a group's set of rows, which must be distinct on ``columns``.

    XORs the row hashes for each of three 64-bit hash seeds. The result is order-independent and
    supports partial aggregation for groups of any size; 192 bits make accidental collisions negligible.
    """
    return F.struct(
        *[F.bit_xor(F.xxhash64(F.lit(seed), *columns)) for seed in range(3)]
    )
