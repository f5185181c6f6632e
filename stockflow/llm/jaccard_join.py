"""An exact Jaccard self-join on word shingles, with size-banded tiles and bitmap signatures.

1. **Sketch.** Each document's shingle set is summarized by its size, a digest, a bitmap and its join
   keys. Sets that meet the threshold must share one of their rarest shingles (prefix filtering; Xiao
   and others, WWW 2008), so the keys are the prefix shingles that also occur in another document.
   Most documents have none. Documents with identical sets are deduplicated before the next step.
2. **Tile.** The documents sharing a key are bucketed into bands of compatible set sizes, then split
   into tiles of bounded size. Within a tile, the Hamming distance between two bitmaps gives an upper
   bound on the overlap of their sets (Sandes, Teodoro and Melo, 2017).
3. **Verify.** Pairs that pass the bound are intersected exactly, as sorted arrays of hashes.

Only connected components are needed, so documents already known to be connected are not compared,
and large groups of near-duplicates are first linked through their most typical member. If a
document's candidates in a tile still exceed the quota, the best are verified first and the rest are
deferred to a later round, unless they are connected by then. No edge between components is lost.

Several corpora can be self-joined independently in one call. They are sketched sequentially and
share the many short Spark jobs of the later steps.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from stockflow.functions.columns import alias_columns
from stockflow.llm.arrays import (
    ArrowColumn,
    lengths_to_offsets,
    changes,
    from_binary,
    concat_ranges,
    combine_chunks,
)
from stockflow.llm.corpus import documents
from stockflow.llm.shards import ShardEntries, Shards, unit_counts, summed
from stockflow.llm.tasks import Columns, iter_chunks, rows_to_columns, map_chunks
from stockflow.llm.words import Words, rolling_hashes
from stockflow.operators.components import connected_components, relabel
from stockflow.operators.joins import semi_join, lookup_join
from stockflow.operators.unions import union_by_name
from stockflow.sources.scratch import materialize, release, materialize_and_release

BITMAP_BITS = 1024
TILE = 384
# A key shared by more documents than this is a hot key. Also the first round's candidate quota.
CROWD = 16

# Frequencies are only used to order the shingles, so some hash collisions are acceptable.
_SPARE_BITS = 4
_SKETCHES_SCHEMA = (
    "doc_id bigint, size bigint, digest binary, shared bigint, keys array<bigint>, "
    "typicality double, bitmap binary, text string"
)
_CANDIDATES_SCHEMA = "x bigint, y bigint, a bigint, b bigint, over_quota boolean"


def compute_shingle_sets(texts: ArrowColumn, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit shingle hashes of each text."""
    words = Words.of(pc.ascii_lower(texts))
    shingles = rolling_hashes(words.hashes, width)
    for start, stop in pairwise(words.bounds.tolist()):
        if stop - start < width:
            yield rolling_hashes(words.hashes[start:stop], max(stop - start, 1))
        else:
            doc_shingles = np.sort(shingles[start : stop - width + 1])
            yield doc_shingles[changes(doc_shingles)]


def build_bitmap(shingles: np.ndarray) -> bytes:
    """Build the bitmap signature of a shingle set.

    Each shingle flips one bit, so the Hamming distance between two bitmaps never exceeds the size
    of the symmetric difference of their sets.
    """
    flips = np.bincount(
        (shingles >> 32).astype(np.int64) % BITMAP_BITS, minlength=BITMAP_BITS
    )
    return np.packbits(flips & 1).tobytes()


def overlap(x: np.ndarray, y: np.ndarray) -> int:
    """Return the size of the intersection of two sorted arrays of distinct values."""
    return int(np.count_nonzero(y.take(np.searchsorted(y, x), mode="clip") == x))


@dataclass(frozen=True)
class _JaccardMatcher:
    """The executor-side steps of the join, for a given shingle width and threshold."""

    width: int
    threshold: Fraction

    def reached(
        self, intersection: np.ndarray | int, size_sum: np.ndarray | int
    ) -> np.ndarray | bool:
        union = size_sum - intersection
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )

    def entries(self, shard: pa.Table, mask: int) -> ShardEntries:
        sets = [
            shingles
            for chunk in iter_chunks(shard)
            for shingles in compute_shingle_sets(chunk["text"], self.width)
        ]
        hashes = np.concatenate(sets)
        return ShardEntries(
            hashes & mask,
            unit_counts(hashes),
            np.array([len(shingles) for shingles in sets]),
            hashes,
        )

    def sketch(
        self, corpus: int, shard: pa.Table, entries: ShardEntries, totals: np.ndarray
    ) -> Columns:
        """Sketch each document, salting digests and keys with ``corpus`` to keep corpora separate."""
        rows = []
        for text, (start, stop) in zip(
            shard["text"], pairwise(lengths_to_offsets(entries.counts).tolist())
        ):
            shingles = entries.extra[start:stop]
            frequencies = totals[start:stop, 0]
            size = stop - start
            digest = xxh3_128_digest(shingles, seed=corpus) if size else None
            n_shared = np.count_nonzero(frequencies > 1)
            min_overlap = ceil(size * self.threshold)
            if not size or n_shared < min_overlap:
                rows.append((size, digest, n_shared, None, None, None, None))
                continue
            prefix = np.argsort(frequencies, kind="stable")[: size - min_overlap + 1]
            keys = shingles[prefix[size - n_shared :]].view(np.int64) ^ corpus
            tie_break = int.from_bytes(digest) / 2**148
            typicality = np.log(frequencies[prefix]).mean() + tie_break
            rows.append(
                (
                    size,
                    digest,
                    n_shared,
                    keys,
                    typicality,
                    build_bitmap(shingles),
                    text.as_py(),
                )
            )
        return shard["doc_id"], *rows_to_columns(rows, 7)

    def candidates(self, tiles: pa.Table) -> Columns:
        member_lists = combine_chunks(tiles["members"])
        members = member_lists.flatten()
        set_id, label, size, suffix_size, is_row = (
            members.field(name).to_numpy(zero_copy_only=False)
            for name in ("set_id", "label", "size", "rest", "is_row")
        )
        bitmaps = from_binary(members.field("bitmap"), np.uint64)[0].reshape(
            len(members), -1
        )
        quota, tile_pairs = tiles["quota"][0].as_py(), []
        for start, stop in pairwise(
            lengths_to_offsets(member_lists.value_lengths().to_numpy()).tolist()
        ):
            x = start + np.flatnonzero(is_row[start:stop])[:, None]
            y = start + np.flatnonzero(~is_row[start:stop])
            # Positional filter: if this is the first key two sets share, only their suffixes can overlap.
            can_match = self.reached(
                np.minimum(suffix_size[x], suffix_size[y]), size[x] + size[y]
            )
            row, column = np.nonzero(can_match & (label[x] != label[y]))
            x, y = x[row, 0], y[column]
            size_sum = size[x] + size[y]
            max_overlap = (
                size_sum - np.bitwise_count(bitmaps[x] ^ bitmaps[y]).sum(1, np.int64)
            ) // 2
            eligible = np.flatnonzero(self.reached(max_overlap, size_sum))
            ranked = eligible[
                np.lexsort((-(max_overlap / size_sum)[eligible], row[eligible]))
            ]
            best = ranked[concat_ranges(0, np.bincount(row[ranked])) < quota]
            tile_pairs.append(
                (x[best], y[best], np.full(len(best), len(best) < len(ranked)))
            )
        x, y, over_quota = map(np.concatenate, zip(*tile_pairs))
        x, y = np.where(set_id[x] < set_id[y], [x, y], [y, x])
        return set_id[x], set_id[y], label[x], label[y], over_quota

    def verify(self, pairs: pa.Table) -> Columns:
        set_pairs = zip(
            *[
                compute_shingle_sets(pairs[side], self.width)
                for side in ("x_text", "y_text")
            ]
        )
        is_similar = [
            self.reached(overlap(x, y), len(x) + len(y)) for x, y in set_pairs
        ]
        return pairs.select(["a", "b"]).filter(is_similar).columns


def _verify_pairs(
    pairs: DataFrame, candidate_docs: DataFrame, matcher: _JaccardMatcher
) -> DataFrame:
    """Return the labels ``a`` and ``b`` of the document pairs (``x``, ``y``) that meet the threshold."""
    for side in ("x", "y"):
        texts = candidate_docs.select("set_id", "text").toDF(side, f"{side}_text")
        pairs = lookup_join(pairs, texts, side, "inner")
    return map_chunks(pairs, matcher.verify, "a bigint, b bigint")


def _label_hot_key_documents(
    candidate_docs: DataFrame, matcher: _JaccardMatcher
) -> DataFrame:
    """Label the documents that are similar to the representative (most typical) document of their hot keys."""
    postings = candidate_docs.select(
        "set_id", "typicality", F.explode("keys").alias("key")
    )
    key_stats = postings.groupBy("key").agg(
        *alias_columns(holders=F.count("*"), y=F.max_by("set_id", "typicality"))
    )
    hot_postings = lookup_join(
        postings, key_stats.where(F.col("holders") > CROWD), "key", "inner"
    )
    pairs = hot_postings.groupBy(F.col("set_id").alias("x")).agg(
        F.mode("y", deterministic=True).alias("y")
    )
    pairs = pairs.select("x", "y", *alias_columns(a="x", b="y"))
    return _verify_pairs(pairs, candidate_docs, matcher).toDF("node", "component")


def _find_unresolved_keys(postings: DataFrame) -> DataFrame:
    """Return the keys that span several labels, with the most common (``main``) label and tile counts.

    Keys that occur in exactly the same documents are deduplicated, keeping the rarest.
    """
    aggregates = alias_columns(
        holders=F.count("*"), roll=F.bit_xor(F.xxhash64("set_id")), rest=F.sum("rest")
    )
    keys = postings.groupBy("key", "label").agg(*aggregates).groupBy("key")
    keys = keys.agg(
        *alias_columns(
            main=F.max_by("label", "holders"),
            rows=F.ceil((F.sum("holders") - F.max("holders")) / TILE),
            columns=F.ceil(F.sum("holders") / TILE),
            roll=F.bit_xor("roll"),
            rest=F.sum("rest"),
        )
    )
    rarest = F.max(F.struct("rest", "key", "main", "rows", "columns")).alias("rarest")
    return (
        keys.where(F.col("rows") > 0)
        .groupBy("roll")
        .agg(rarest)
        .select("rarest.*")
        .drop("rest")
    )


def _generate_candidate_pairs(
    members: DataFrame, matcher: _JaccardMatcher, quota: int
) -> DataFrame:
    """For each key, pair the documents outside its main label with all of its documents, in tiles."""
    postings = members.select(
        "set_id", "label", "shared", F.posexplode("keys").alias("rank", "key")
    )
    postings = postings.select(
        "set_id", "label", "key", (F.col("shared") - F.col("rank")).alias("rest")
    )
    keys = materialize(_find_unresolved_keys(postings))
    postings = lookup_join(postings, keys, "key", "inner")
    postings = lookup_join(
        postings, members.select("set_id", "size", "bitmap"), "set_id", "inner"
    )

    def assign_tiles(hashed_axis: str, replicated_axis: str) -> Column:
        def build_position(index: Column) -> Column:
            coords = {
                hashed_axis: F.pmod(F.xxhash64("set_id"), hashed_axis),
                replicated_axis: index,
            }
            is_row = F.lit(hashed_axis == "rows")
            return F.struct(
                *alias_columns(
                    row=coords["rows"], column=coords["columns"], is_row=is_row
                )
            )

        return F.transform(
            F.sequence(F.lit(0), F.col(replicated_axis) - 1), build_position
        )

    # Similar sets fall in the same or adjacent size bands, so replicate each set to the next band.
    band = F.floor(F.log("size") / log(1.001 / matcher.threshold))
    row_tiles = F.when(
        F.col("label") != F.col("main"), assign_tiles("rows", "columns")
    ).otherwise(F.array())
    assigned = postings.select(
        "*", F.inline(F.concat(row_tiles, assign_tiles("columns", "rows")))
    )
    assigned = assigned.withColumn("band", F.explode(F.array(band, band + 1)))
    member = F.struct("set_id", "label", "size", "rest", "is_row", "bitmap")
    tile_cols = ["key", "band", "row", "column"]
    tiles = (
        assigned.repartition(*tile_cols)
        .groupBy(*tile_cols)
        .agg(F.collect_list(member).alias("members"))
    )
    pairs = map_chunks(
        tiles.withColumn("quota", F.lit(quota)), matcher.candidates, _CANDIDATES_SCHEMA
    )
    return materialize_and_release(keys, pairs.distinct())


def _assign_components(
    candidate_docs: DataFrame, matcher: _JaccardMatcher
) -> DataFrame:
    """Map each candidate's ``digest`` to ``first``, the smallest document id in its component."""
    members = candidate_docs.drop("text").withColumn("label", F.col("set_id"))
    labels = _label_hot_key_documents(candidate_docs, matcher)
    quota = CROWD
    is_complete = False
    while not is_complete:
        members = materialize_and_release(members, relabel(members, "label", labels))
        release(labels)
        candidate_pairs = _generate_candidate_pairs(members, matcher, quota)
        labels = connected_components(
            _verify_pairs(candidate_pairs, candidate_docs, matcher)
        )
        quota = 4 * quota
        is_complete = not candidate_pairs.where("over_quota").count()
        release(candidate_pairs)
    labelled = relabel(members.select("doc_id", "digest", "label"), "label", labels)
    min_doc_ids = labelled.groupBy("label").agg(*alias_columns(first=F.min("doc_id")))
    components = materialize(
        lookup_join(labelled, min_doc_ids, "label").select("digest", "first")
    )
    release(members, labels)
    return components


def _build_sketches(
    docs: DataFrame, corpus: int, n_corpora: int, matcher: _JaccardMatcher
) -> DataFrame:
    """Materialize the sketches of one corpus, each with a ``set_id`` that is unique across corpora."""
    shards = Shards.of(documents(docs))
    build_entries = partial(matcher.entries, mask=shards.key_mask(_SPARE_BITS))
    sketches = shards.tally(
        build_entries, summed, partial(matcher.sketch, corpus), _SKETCHES_SCHEMA
    )
    set_id = F.monotonically_increasing_id() * n_corpora + corpus
    return materialize(
        sketches.select("*", *alias_columns(corpus=F.lit(corpus), set_id=set_id))
    )


def cluster_documents_per_corpus(
    corpora: Sequence[DataFrame], threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Return the ``cluster_similar_documents`` rows for each corpus, with its index as ``corpus``.

    Documents from different corpora are never linked, and may have the same ids.
    """
    if not corpora or not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "give a corpus, a threshold above 0 and at most 1, and a positive width"
        )
    matcher = _JaccardMatcher(width, Fraction(threshold).limit_denominator())
    corpus_sketches = [
        _build_sketches(docs, corpus, len(corpora), matcher)
        for corpus, docs in enumerate(corpora)
    ]
    sketches = union_by_name(*corpus_sketches)

    # Exact duplicates share all of their shingles, so they always have keys and pass this filter.
    with_keys = sketches.where(F.isnotnull("typicality"))
    canonical_ids = with_keys.groupBy("digest").agg(
        *alias_columns(set_id=F.min_by("set_id", "doc_id"))
    )
    candidate_docs = materialize(semi_join(with_keys, canonical_ids, "set_id"))
    components = _assign_components(candidate_docs, matcher)
    output_cols = alias_columns(
        n_shingles="size", component_id=F.coalesce("first", "doc_id")
    )
    clusters = materialize(
        lookup_join(sketches, components, "digest").select(
            "corpus", "doc_id", *output_cols
        )
    )
    release(*corpus_sketches, candidate_docs, components)
    return clusters


def cluster_similar_documents(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the smallest id in its cluster.

    A document's shingles are its distinct n-grams of ``width`` words, after ASCII lowercasing; a
    shorter document is a single shingle. Two documents are linked if their Jaccard similarity is
    greater than or equal to ``threshold``, and clusters are the connected components. A text that
    is null or has no words is never linked. A very long text is shingled whole in one task, and
    sent again for each of its candidate pairs. Other columns are ignored, and empty input gives
    empty output. See ``corpus`` for null and duplicate ids.
    """
    return cluster_documents_per_corpus([docs], threshold, width).drop("corpus")
