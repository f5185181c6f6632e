"""Find pairs of texts at edit distance 1 without a cross join.

Two such texts become equal after deleting one character from one or both (symmetric delete). Each
text is therefore hashed once in full and once per single-character deletion, and an equi-join on
these signatures generates candidate pairs with no false negatives.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import alias_columns
from stockflow.operators.joins import lookup_join

# Each deletion rehashes only its own block; the prefix and suffix are hashed once per block.
BLOCK_SIZE = 64


def _generate_signatures(texts: DataFrame, id_col: str, text_col: str) -> DataFrame:
    start = F.col("start")
    blocks = texts.withColumn(
        "start",
        F.explode(F.sequence(F.lit(1), F.length(text_col) + 1, F.lit(BLOCK_SIZE))),
    ).select(
        id_col,
        *alias_columns(
            before=F.xxhash64(F.left(text_col, start - 1)),
            block=F.substr(text_col, start, F.lit(BLOCK_SIZE)),
            after=F.xxhash64(F.substr(text_col, start + BLOCK_SIZE)),
            after_short_block=F.xxhash64(F.substr(text_col, start + BLOCK_SIZE - 1)),
        ),
    )
    # Position 0 denotes the full text, split to align with the deletion variants of a longer text.
    full_hash = F.xxhash64(
        "before", F.left("block", F.lit(BLOCK_SIZE - 1)), "after_short_block"
    )
    deletion_hash = F.xxhash64(
        "before", F.overlay("block", F.lit(""), "position", 1), "after"
    )
    positions = blocks.withColumn(
        "position", F.explode(F.sequence(F.lit(0), F.length("block")))
    )
    # Deleting any character in a run of repeats gives the same text, so delete only the first.
    position = F.col("position")
    char = F.substring("block", position, 1)
    prev_char = F.substring("block", position - 1, 1)
    is_repeat = (position > 1) & (char == prev_char)
    signature = F.when(position == 0, full_hash).otherwise(deletion_hash)
    return positions.where(~is_repeat).select(id_col, signature.alias("signature"))


def find_pairs_one_edit_apart(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the pairs whose texts differ by one inserted, deleted or substituted code point.

    Each input has two columns, a unique id and a unique text; all four column names must differ.
    The result has those four columns. Only ids are shuffled with the signatures, never the texts.
    """
    (left_id, left_text), (right_id, right_text) = left.columns, right.columns
    # Force a sort-merge join: signatures far outnumber texts, which Spark's size estimate misses.
    right_signatures = _generate_signatures(right, right_id, right_text).hint(
        "shuffle_merge"
    )
    candidates = (
        _generate_signatures(left, left_id, left_text)
        .join(right_signatures, "signature")
        .select(left_id, right_id)
        .distinct()
    )
    pairs = lookup_join(
        lookup_join(candidates, left, left_id, "inner"), right, right_id, "inner"
    )
    return pairs.where(F.levenshtein(left_text, right_text, 1) == 1)
