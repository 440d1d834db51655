"""Group near-duplicate documents using a Hamming join on their MinHash signatures.

Only the groups are needed, so pairwise comparisons are skipped wherever they cannot affect the result:

1. Documents with identical shingle sets are deduplicated, keeping the lowest id.
2. Signatures are bucketed by :mod:`filingworks.llm.hamming`. Most documents share no bucket and need no further work.
3. The rest are compared with their *anchor*, the best-connected document in their buckets. This
   resolves any number of near-duplicates of a text with one comparison each.
4. Pairs in the same bucket that step 3 did not connect are joined on signature distance. The number of
   shingles unique to a document bounds its overlap with any other, which prunes pairs that share
   only boilerplate.
5. The remaining candidates are verified on the full sets, and the links are grouped into connected components.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingworks.functions.expressions import (
    with_sql_columns,
    aliased_columns,
    evaluate_once,
)
from filingworks.llm.batches import (
    make_arrow_udf,
    limit_batch_bytes,
    sanitize_text,
    rebatch_by_key,
    with_struct_fields,
)
from filingworks.llm.hamming import (
    MatchCriteria,
    SignatureLayout,
    hamming_join,
    find_shared_buckets,
)
from filingworks.llm.joins import join_narrow, anti_join_ids
from filingworks.llm.minhash import (
    SHINGLE_SET_TYPE,
    SKETCH_TYPE,
    compute_distance_limit,
    full_sets,
    sketches,
)
from filingworks.llm.ragged import from_list_array, offsets_to_segment_ids, run_offsets
from filingworks.operators.keyed import first_per_key, skew_join, repartition_by_key
from filingworks.operators.traversal import connected_components
from filingworks.scratch import materialize

_HOME_PAIR_KEY = ["low_home", "high_home"]
# Must stay below 2^24 so that float32 sums of this many 0/1 indicators are exact.
_FLAGS_AT_ONCE = 1 << 21


def _meets_jaccard_threshold(
    percent: int, overlap: np.ndarray, total_size: np.ndarray
) -> np.ndarray:
    return 100 * overlap >= percent * (total_size - overlap)


def _could_be_similar(
    percent: int, members: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    sizes = members["n_shingles"].to_numpy()
    n_shared = members["n_shared"].to_numpy()
    return _meets_jaccard_threshold(
        percent, np.minimum(n_shared[left], n_shared[right]), sizes[left] + sizes[right]
    )


def _compute_intersection_sizes(
    shingle_sets: pa.Array, left: slice, right: slice
) -> np.ndarray:
    """Return the intersection size of every ``left`` shingle set with every ``right`` shingle set.

    This is a product of two indicator matrices, computed in column blocks over the shingles found in multiple sets.
    """
    shingles, offsets = from_list_array(shingle_sets)
    codes = pd.factorize(shingles)[0]
    is_shared = np.bincount(codes) > 1
    shared_mask = is_shared[codes]
    rows = offsets_to_segment_ids(offsets)[shared_mask]
    block_ids, columns = np.divmod(
        (np.cumsum(is_shared) - 1)[codes[shared_mask]],
        _FLAGS_AT_ONCE // len(shingle_sets) + 1,
    )
    sort_order = np.argsort(block_ids, kind="stable")
    overlaps = 0
    for block in np.split(sort_order, run_offsets(block_ids[sort_order])[1:-1]):
        indicators = np.zeros(
            (len(shingle_sets), columns[block].max(initial=0) + 1), np.float32
        )
        indicators[rows[block], columns[block]] = 1
        overlaps += (indicators[left] @ indicators[right].T).astype(np.int64)
    return overlaps


def _find_spanning_links(
    percent: int, closeness: MatchCriteria, candidates: pa.RecordBatch
) -> Iterator[tuple[int, int]]:
    """Yield verified links within one ``home`` shard or between two, skipping pairs that are already connected.

    ``candidates`` must be sorted by ``home``.
    """
    ids, shards, sizes = (
        candidates[name].to_numpy() for name in ("id", "home", "n_shingles")
    )
    groups = candidates["group"].to_numpy().copy()
    n_left = (shards == shards[0]).sum()
    left_rows = slice(n_left)
    right_rows = slice(n_left % len(ids), None)
    is_similar = _meets_jaccard_threshold(
        percent,
        _compute_intersection_sizes(candidates["shingles"], left_rows, right_rows),
        sizes[left_rows, None] + sizes[right_rows],
    )
    left, right = np.nonzero(
        is_similar & (groups[left_rows, None] != groups[right_rows])
    )
    is_match = closeness.holds(candidates, left, right + right_rows.start)
    left = left[is_match]
    right = right[is_match] + right_rows.start
    for start, stop in pairwise(run_offsets(left)):
        row, neighbors = left[start], right[start:stop]
        unconnected = neighbors[groups[neighbors] != groups[row]]
        merged_groups, first_indices = np.unique(groups[unconnected], return_index=True)
        yield from (
            (ids[row], neighbor_id) for neighbor_id in ids[unconnected[first_indices]]
        )
        groups[np.isin(groups, merged_groups)] = groups[row]


def _verify_candidates(
    percent: int, closeness: MatchCriteria, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, _HOME_PAIR_KEY):
        key_ranges = pairwise(
            run_offsets(*(batch[name].to_numpy() for name in _HOME_PAIR_KEY))
        )
        links = [
            link
            for start, stop in key_ranges
            for link in _find_spanning_links(percent, closeness, batch[start:stop])
        ]
        yield pa.record_batch(
            list(np.array(links, np.int64).reshape(-1, 2).T), ["a", "b"]
        )


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links documents whose word shingle sets have a Jaccard similarity of at least ``min_percent`` percent.

    Every link is verified on the full sets, stored as 64-bit hashes. Every pair whose signatures are
    within ``layout.radius`` is a candidate; with the defaults, the false negative rate exactly at the
    threshold is six in a million (see :func:`filingworks.llm.minhash.miss_probability`). ``tile_size``,
    ``home_documents`` and ``home_shingles`` limit the work per task and don't affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 75
    layout: SignatureLayout = SignatureLayout()
    tile_size: int = 2048
    home_documents: int = 256
    home_shingles: int = 500_000
    id_column: str = "doc_id"
    text_column: str = "text"

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return one row per integer id with ``n_shingles``, ``component_id`` and ``kept``.

        ``component_id`` is the lowest id in the document's connected component, and ``kept`` is true for that id.
        Text that is null or has no words has no shingles and is never linked. Rows with a null id are
        dropped. Rows with the same id are deduplicated, keeping the text with the most shingles.
        Texts are never truncated, and empty input yields an empty DataFrame.
        """
        limit_batch_bytes(docs.sparkSession)
        texts = (
            docs.select(F.col(self.id_column).cast("long"), self.text_column)
            .toDF("id", "text")
            .dropna(subset="id")
        )
        doc_sketches = _materialize_shingle_features(
            texts, partial(sketches, self.shingle_words, self.layout), SKETCH_TYPE
        )
        distinct_sketches = materialize(
            first_per_key(doc_sketches.where("n_shingles > 0"), ["digest"], ["id"])
        )
        postings = materialize(find_shared_buckets(distinct_sketches, self.layout))
        # Recomputing shingles for the few documents that share a bucket is cheaper than storing every shingle set.
        candidate_texts = join_narrow(
            texts, materialize(_select_anchors(postings)), ["id"]
        )
        shingle_sets = _materialize_shingle_features(
            candidate_texts, partial(full_sets, self.shingle_words), SHINGLE_SET_TYPE
        )
        anchor_links = materialize(self._links_to_anchors(shingle_sets))
        members = materialize(
            self._members(shingle_sets, anchor_links, distinct_sketches)
        )
        components = connected_components(
            anchor_links.union(self._further_links(postings, members, shingle_sets))
        )

        digest_components = skew_join(
            distinct_sketches.selectExpr("digest", "id AS node"),
            components,
            ["node"],
            "left",
        )
        component_id = F.coalesce("component", "node", "id")
        return skew_join(
            doc_sketches.drop("signature"), digest_components, ["digest"], "left"
        ).select(
            F.col("id").alias(self.id_column),
            "n_shingles",
            component_id.alias("component_id"),
            (component_id == F.col("id")).alias("kept"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` whose id is null or the lowest in its group."""
        duplicate_ids = materialize(
            self.groups(docs).where("NOT kept").select(self.id_column)
        )
        return anti_join_ids(docs, duplicate_ids, self.id_column)

    def _links_to_anchors(self, shingle_sets: DataFrame) -> DataFrame:
        candidates = shingle_sets.where("id <> anchor")
        anchors = shingle_sets.selectExpr("id AS anchor", "shingles AS anchor_shingles")
        anchors = join_narrow(
            anchors, candidates.select("anchor"), ["anchor"], "left_semi"
        )
        overlap = evaluate_once(
            "bigint(size(array_intersect(shingles, anchor_shingles)))"
        )
        pairs = with_sql_columns(
            skew_join(candidates, anchors, ["anchor"]), overlap=overlap
        )
        is_similar = f"100 * overlap >= {self.min_percent:d} * (n_shingles + size(anchor_shingles) - overlap)"
        return pairs.where(is_similar).selectExpr("id AS a", "anchor AS b")

    def _members(
        self,
        shingle_sets: DataFrame,
        anchor_links: DataFrame,
        distinct_sketches: DataFrame,
    ) -> DataFrame:
        """Return the documents with enough shared shingles to be linked, with the columns the Hamming join needs.

        Each is assigned a shard (``home``), so its shingle set is later shuffled once per shard in which it has
        candidates rather than once per candidate. An anchor's linked and unlinked documents form separate
        shards, which are split further if they are large.
        """
        unique_shingle_counts = (
            shingle_sets.selectExpr("id", "explode(shingles) AS shingle")
            .groupBy("shingle")
            .agg(*aliased_columns(n_docs="count(*)", id="min(id)"))
            .where("n_docs = 1")
            .groupBy("id")
            .agg(*aliased_columns(n_private="count(*)"))
        )
        with_links = shingle_sets.select("id", "anchor", "n_shingles").join(
            anchor_links.toDF("id", "linked_to"), "id", "left"
        )
        flagged = with_sql_columns(with_links, is_linked="linked_to IS NOT NULL")
        group_keys = ["anchor", "is_linked"]
        n_shards_expr = f"ceil(greatest(count(*) / {self.home_documents:d}, sum(n_shingles) / {self.home_shingles:d}))"
        enriched = (
            skew_join(
                flagged,
                flagged.groupBy(*group_keys).agg(
                    *aliased_columns(n_homes=n_shards_expr)
                ),
                group_keys,
            )
            .join(distinct_sketches.select("id", "signature"), "id")
            .join(unique_shingle_counts, "id", "left")
        )
        return enriched.selectExpr(
            "id",
            "signature",
            "coalesce(linked_to, id) AS group",
            "xxhash64(anchor, is_linked, pmod(hash(id), n_homes)) AS home",
            "n_shingles",
            "n_shingles - coalesce(n_private, 0) AS n_shared",
        ).where(f"100 * n_shared >= {self.min_percent:d} * n_shingles")

    def _further_links(
        self, postings: DataFrame, members: DataFrame, shingle_sets: DataFrame
    ) -> DataFrame:
        max_distance = compute_distance_limit(self.layout, self.min_percent / 100)
        closeness = MatchCriteria(
            self.layout, max_distance, partial(_could_be_similar, self.min_percent)
        )
        matches = hamming_join(postings, members, closeness, self.tile_size)
        candidate_ids = materialize(
            matches.groupBy(
                *aliased_columns(
                    low_home="least(home, partner_home)",
                    high_home="greatest(home, partner_home)",
                )
            )
            .agg(*aliased_columns(ids="array_distinct(flatten(collect_list(ids)))"))
            .selectExpr(*_HOME_PAIR_KEY, "explode(ids) AS id")
        )
        candidate_sets = join_narrow(
            shingle_sets.select("id", "shingles"),
            candidate_ids.select("id"),
            ["id"],
            "left_semi",
        )
        candidates = candidate_sets.join(members, "id")
        partitioned = repartition_by_key(
            skew_join(candidate_ids, candidates, ["id"]), _HOME_PAIR_KEY
        ).sortWithinPartitions(*_HOME_PAIR_KEY, "home", "id")
        return partitioned.mapInArrow(
            partial(_verify_candidates, self.min_percent, closeness), "a long, b long"
        )


def _materialize_shingle_features(
    texts: DataFrame, compute_features: Callable[[pa.Array], pa.Array], result_type: str
) -> DataFrame:
    """Materialize one row per id, replacing the text with features of its shingle set."""
    features = with_struct_fields(
        texts, make_arrow_udf(compute_features, result_type)(sanitize_text("text"))
    ).drop("text")
    return materialize(first_per_key(features, ["id"], ["n_shingles DESC", "digest"]))


def _select_anchors(postings: DataFrame) -> DataFrame:
    """Select an ``anchor`` for each ``id``: among the documents in its buckets, the one with the largest total bucket size."""
    weighted = with_sql_columns(
        postings, weight="sum(bucket_size) OVER (PARTITION BY id)"
    )
    bucket_anchors = weighted.groupBy("bucket").agg(
        *aliased_columns(best="min(struct(-weight, id))")
    )
    return (
        skew_join(postings.drop("bucket_size"), bucket_anchors, ["bucket"])
        .groupBy("id")
        .agg(*aliased_columns(anchor="min(best).id"))
    )
