"""Deterministic random numbers from a seed and ``doc_id``, stable across reruns and retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(seed: int | str) -> Column:
    """Return a uniform value in (0, 1) from the first 32 bits of the SHA-256 of ``seed:doc_id``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32


def gumbel(seed: int | str) -> Column:
    """Return Gumbel noise; add it to log weights and take the top k to sample without replacement."""
    return -F.log(-F.log(uniform(seed)))
