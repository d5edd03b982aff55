"""Exact Jaccard similarity self-join over word shingle sets, using a forest of signature trees.

1. Deduplicate identical shingle sets, so exact duplicates are compared only once.
2. Apply prefix filtering. With shingles ordered by frequency, two similar sets must share several
   of their rarest shingles (their *prefix*). Sets with too few shared prefix shingles are pruned.
3. Group the remaining sets into trees of bounded size by their most widely shared prefix shingle.
   A tree's root is the union of its prefixes with their size ranges, stored as one row per set
   bit, so an equi-join finds the candidate pairs of roots with enough overlap.
4. Traverse candidate trees together in a task (see `signature_trees`), which emits only link
   counts and one link per set. A large cluster of near-duplicates is therefore spread over many
   tasks, and its pairs are never materialized as rows.

Shingles are compared by 64-bit hashes. Nothing else is approximate: the ordering in step 2 and the
grouping in step 3 affect performance, but not the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    greatest,
    monotonically_increasing_id,
)

from hammerlot.functions.rules import alias_columns
from hammerlot.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    to_list_array,
    mix64,
    lengths_to_offsets,
    slice_batches,
    run_start_mask,
    hash_words,
)
from hammerlot.llm.signature_trees import local_components, find_similar_pairs
from hammerlot.llm.steps import Batches, hint_shuffle_hash, count_slots, stored_steps
from hammerlot.operators.graphs import connected_components, to_undirected
from hammerlot.operators.joins import lookup
from hammerlot.session import (
    discard,
    materialize,
    materialize_with_count,
    shuffle_partitions,
)

# Each time a set grows by this many shingles, its prefix is extended by one and one more match is
# required. This separates near-duplicates from texts that only share a phrase.
_SHINGLES_PER_EXTRA_MATCH = 32


@dataclass(frozen=True)
class JoinSettings:
    """Similarity threshold and partitioning settings for the join.

    Only ``shingle_words`` and ``percent`` affect the result. Shingle frequencies are kept in
    ``2 ** counter_bits`` counters, the only data that is broadcast; larger corpora benefit from
    more. Each tree is limited to roughly ``tree_sets`` sets or ``tree_shingles`` shingles.
    """

    shingle_words: int = 5
    percent: int = 80
    counter_bits: int = 20
    tree_sets: int = 1024
    tree_shingles: int = 1 << 19

    def __post_init__(self):
        if not (0 < self.percent <= 100 and self.shingle_words > 0):
            raise ValueError(
                "percent must be from 1 to 100, and shingle_words positive."
            )

    def prefix_length(self, size: int) -> int:
        """Return the prefix length: the shingles a similar set may lack, plus required matches."""
        return (
            size * (100 - self.percent) // 100 + 1 + size // _SHINGLES_PER_EXTRA_MATCH
        )

    def fill(self) -> Column:
        """Return the number of trees a group of sets fills, summed as a decimal for determinism."""
        fraction_sql = (
            f"greatest(1 / {self.tree_sets}, size / {self.tree_shingles}, 1e-6)"
        )
        return expr(f"sum(CAST({fraction_sql} AS decimal(18,6)))")

    def needed_matches(self, size_col: str) -> Column:
        """Return the minimum prefix overlap between a set of the given size and any similar set."""
        return expr(
            f"1 + {size_col} * {self.percent} DIV {100 * _SHINGLES_PER_EXTRA_MATCH}"
        )


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    word_hashes, offsets = hash_words(texts)
    lengths = np.diff(offsets)
    # Zero-pad each text so that one shorter than the shingle width yields exactly one shingle.
    padded = np.insert(word_hashes, np.repeat(offsets[1:], width - 1), 0)
    windows = padded[: len(padded) - width + 1].copy()
    for shift in range(1, width):
        windows *= GOLDEN_RATIO_64
        windows += padded[shift : shift + len(windows)]
    windows = mix64(windows)
    starts = offsets[:-1] + (width - 1) * np.arange(len(texts))
    ends = starts + np.maximum(lengths - width + 1, lengths > 0)
    sorted_shingles = (
        np.sort(windows[a:b])
        for a, b in zip(starts.tolist(), ends.tolist(), strict=True)
    )
    return [shingles[run_start_mask(shingles)] for shingles in sorted_shingles]


def _digest_sets(sets: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [blake2b(shingles, digest_size=16).digest() for shingles in sets], pa.binary()
    )


def _summarise_documents(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Compute the ``size``, ``digest`` and ``prefix`` of each document's shingle set."""
    shift = 64 - settings.counter_bits

    def iter_counter_slots(batches: Batches) -> Iterator[np.ndarray]:
        for batch in slice_batches(batches):
            sets = _build_shingle_sets(batch["text"], settings.shingle_words)
            yield (np.concatenate(sets) >> shift).view(np.int64)

    counts = count_slots(
        docs.select("text"), 1 << settings.counter_bits, iter_counter_slots
    )
    ranks = np.unique(counts, return_inverse=True)[1]
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(
        ranks.astype(np.min_scalar_type(ranks.max()))
    )

    def select_prefix(shingles: np.ndarray) -> np.ndarray:
        rarest_first = broadcast_ranks.value[
            (shingles >> shift).view(np.int64)
        ].argsort(kind="stable")
        return shingles[rarest_first[: settings.prefix_length(len(shingles))]].view(
            np.int64
        )

    def summarise_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            sets = _build_shingle_sets(batch["text"], settings.shingle_words)
            prefixes = [select_prefix(shingles) for shingles in sets]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": [len(shingles) for shingles in sets],
                    "digest": _digest_sets(sets),
                    "prefix": to_list_array(
                        np.concatenate(prefixes),
                        lengths_to_offsets([*map(len, prefixes)]),
                    ),
                }
            )

    return docs.mapInArrow(
        summarise_batches, "doc_id long, size long, digest binary, prefix array<long>"
    )


def _deduplicate_sets(members: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty set, using its smallest ``row_id`` as ``set_id``."""
    return (
        members.filter("size > 0")
        .groupBy("digest", "size")
        .agg(
            *alias_columns(
                set_id="min(row_id)", doc_id="min(doc_id)", n_docs="count(*)"
            )
        )
    )


def _shared_prefix_shingles(summaries: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the (``shingle``, ``set_id``) postings of shingles in ``n_sets`` > 1 prefixes."""
    postings = summaries.selectExpr("row_id AS set_id", "explode(prefix) AS shingle")
    repeated_shingles = materialize(
        postings.groupBy("shingle").count().filter("count > 1").select("shingle")
    )
    set_postings = materialize(
        postings.join(
            hint_shuffle_hash(repeated_shingles), "shingle", "left_semi"
        ).join(hint_shuffle_hash(sets), "set_id", "left_semi")
    )
    set_counts = (
        set_postings.groupBy("shingle")
        .agg(*alias_columns(n_sets="count(*)"))
        .filter("n_sets > 1")
    )
    shared_postings = materialize(
        lookup(set_postings, hint_shuffle_hash(set_counts), "shingle")
    )
    discard(repeated_shingles, set_postings)
    return shared_postings


def _assign_trees(
    shared_postings: DataFrame, sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Prune sets with too few shared prefix shingles and assign each remaining set a ``tree``."""
    candidates = (
        shared_postings.groupBy("set_id")
        .agg(
            *alias_columns(
                n_shared="count(*)", anchor="max(struct(n_sets, shingle)).shingle"
            )
        )
        .join(sets, "set_id")
        .filter(col("n_shared") >= settings.needed_matches("size"))
    )
    tree_counts = candidates.groupBy("anchor").agg(
        ceil(settings.fill()).alias("n_trees")
    )
    return lookup(candidates, tree_counts, "anchor").select(
        *sets.columns,
        *alias_columns(tree="xxhash64(anchor, pmod(xxhash64(digest), n_trees))"),
    )


def _find_candidate_tree_pairs(
    shared_postings: DataFrame, leaves: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return the tree pairs ``a`` < ``b`` whose roots pass the size and prefix overlap filters."""
    roots = (
        shared_postings.join(hint_shuffle_hash(leaves), "set_id")
        .groupBy("shingle", "tree")
        .agg(*alias_columns(least="min(size)", most="max(size)"))
    )
    return (
        roots.toDF("shingle", "a", "least_a", "most_a")
        .join(roots.toDF("shingle", "b", "least_b", "most_b"), "shingle")
        .withColumn("larger", greatest("least_a", "least_b"))
        .filter(f"a < b AND 100 * least(most_a, most_b) >= {settings.percent} * larger")
        .groupBy("a", "b")
        .agg(*alias_columns(overlap="count(*)", size="min(larger)"))
        .filter(col("overlap") >= settings.needed_matches("size"))
        .select("a", "b")
    )


def _assign_tasks(
    pairs: DataFrame, leaves: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Assign each ``tree`` to its comparison tasks, which are keyed by ``host`` and ``party``.

    The larger tree of a pair is the ``host`` and the smaller is the ``guest``. A host's guests are
    bucketed by ``party`` into batches of about one full tree, so the host is not shuffled once per
    small neighbour. ``party`` -1 compares the host with itself.
    """
    trees = leaves.groupBy("tree").agg(
        *alias_columns(fill=settings.fill(), n_sets="count(*)")
    )
    for side in "ab":
        pairs = lookup(
            pairs,
            trees.selectExpr(f"tree {side}", f"struct(fill, tree) of_{side}"),
            side,
        )
    ordered_pairs = pairs.selectExpr(
        "greatest(of_a, of_b).tree AS host", "least(of_a, of_b) AS guest"
    )
    bucket_counts = ordered_pairs.groupBy("host").agg(
        *alias_columns(n_parties="ceil(sum(guest.fill))")
    )
    cross_tree_tasks = lookup(ordered_pairs, bucket_counts, "host").selectExpr(
        "host",
        "pmod(guest.tree, n_parties) AS party",
        "explode(array(host, guest.tree)) AS tree",
    )
    return cross_tree_tasks.distinct().union(
        trees.filter("n_sets > 1").selectExpr("tree", "-1L", "tree")
    )


def _with_shingles(
    docs: DataFrame, leaves: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Add each leaf's full shingle set, recomputed from its text, which is cheaper to shuffle."""

    def compute_shingles(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            sets = _build_shingle_sets(batch["text"], settings.shingle_words)
            packed = to_binary_array(
                np.concatenate(sets), lengths_to_offsets([*map(len, sets)])
            )
            shingled = batch.select(["tree", "set_id", "n_docs"]).append_column(
                "shingles", packed
            )
            yield shingled.filter(pc.equal(batch["digest"], _digest_sets(sets)))

    texts = docs.join(hint_shuffle_hash(leaves), "doc_id")
    texts = texts.select("tree", "set_id", "n_docs", "digest", "text")
    return texts.mapInArrow(
        compute_shingles, "tree long, set_id long, n_docs long, shingles binary"
    )


def _find_links(leaves: DataFrame, tasks: DataFrame, percent: int) -> DataFrame:
    """Return the linked document count and local component ``root`` per task and linked set."""

    def traverse_trees(table: pa.Table) -> pa.Table:
        table = table.sort_by([("is_guest", "ascending"), ("set_id", "ascending")])
        table = table.filter(run_start_mask(table["set_id"].to_numpy()))
        set_ids = table["set_id"].to_numpy()
        n_docs = table["n_docs"].to_numpy()
        sets = [
            np.frombuffer(packed, np.uint64) for packed in table["shingles"].to_pylist()
        ]
        left, right = find_similar_pairs(
            sets, table["is_guest"].to_pylist().count(False), percent
        )
        n_links = np.zeros(len(set_ids), np.int64)
        np.add.at(n_links, left, n_docs[right])
        np.add.at(n_links, right, n_docs[left])
        roots = set_ids[local_components(len(set_ids), left, right)]
        return pa.table({"set_id": set_ids, "root": roots, "n_links": n_links}).filter(
            n_links > 0
        )

    return (
        leaves.join(hint_shuffle_hash(tasks), "tree")
        .selectExpr(
            "host", "party", "tree != host AS is_guest", "set_id", "n_docs", "shingles"
        )
        .repartition(shuffle_partitions(leaves.sparkSession), "host", "party")
        .groupBy("host", "party")
        .applyInArrow(traverse_trees, "set_id long, root long, n_links long")
    )


def _label_components(links: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the ``component_id`` and ``n_links`` for each ``digest``.

    Most components are contained in a single task, so distributed connected components runs only
    on the local roots that are connected through a shared set.
    """
    linked_sets = links.groupBy("set_id").agg(
        *alias_columns(node="min(root)", n_links="sum(n_links)")
    )
    root_pairs = (
        links.select("set_id", "root")
        .join(linked_sets, "set_id")
        .filter("root != node")
    )
    edges, n_edges = materialize_with_count(
        to_undirected(root_pairs.selectExpr("node", "root AS neighbour")).distinct()
    )
    if n_edges:
        labelled_sets = lookup(linked_sets, connected_components(edges), "node", "left")
        linked_sets = labelled_sets.withColumn("node", coalesce("label", "node"))
    discard(edges)
    members = sets.join(linked_sets, "set_id", "left").withColumn(
        "node", coalesce("node", "set_id")
    )
    component_ids = members.groupBy("node").agg(
        *alias_columns(component_id="min(doc_id)")
    )
    return lookup(members, component_ids, "node").select(
        "digest",
        "component_id",
        *alias_columns(n_links="coalesce(n_links, 0) + n_docs - 1"),
    )


def jaccard_components(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Cluster documents by the Jaccard similarity of their shingles; return one row per document.

    ``n_shingles`` is the size of the document's shingle set, ``n_links`` is the number of other
    documents linked to it, and ``component_id`` is the smallest ``doc_id`` in its connected
    component.

    The similarity threshold is inclusive. A ``text`` shorter than the shingle width is treated as
    a single shingle; a null or blank text has no shingles and no links. Rows with a null ``doc_id``
    are dropped, and duplicate rows count once. Different texts with the same id each get their own
    row and links. Other columns are ignored.
    """
    docs = docs.select(col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")
    with stored_steps(docs.sparkSession):
        summaries = materialize(
            _summarise_documents(docs, settings).withColumn(
                "row_id", monotonically_increasing_id()
            )
        )
        members = materialize(
            summaries.groupBy("digest", "doc_id", "size").agg(
                *alias_columns(row_id="min(row_id)")
            )
        )
        sets = materialize(_deduplicate_sets(members))
        shared_postings = _shared_prefix_shingles(summaries, sets)
        discard(summaries)
        leaves = materialize(_assign_trees(shared_postings, sets, settings))
        tasks = materialize(
            _assign_tasks(
                _find_candidate_tree_pairs(shared_postings, leaves, settings),
                leaves,
                settings,
            )
        )
        links = materialize(
            _find_links(_with_shingles(docs, leaves, settings), tasks, settings.percent)
        )
        discard(shared_postings, leaves, tasks)
        labels = _label_components(links, sets)
    return lookup(members, labels, "digest", "left").select(
        "doc_id",
        *alias_columns(
            n_shingles="size",
            component_id="coalesce(component_id, doc_id)",
            n_links="coalesce(n_links, 0)",
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each cluster, preserving all columns.

    Rows with a null id or no words belong to no cluster and are kept. The result is deduplicated
    on id and text. Different texts with the same id are all kept if that id is the smallest in any
    of their clusters.
    """
    components = jaccard_components(docs, settings)
    keep_flags = components.groupBy("doc_id").agg(
        *alias_columns(stays="bool_or(doc_id = component_id)")
    )
    with stored_steps(docs.sparkSession):
        duplicate_ids = materialize(keep_flags.filter("NOT stays").select("doc_id"))
    retained_docs = docs.join(
        hint_shuffle_hash(duplicate_ids),
        docs["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )
    return retained_docs.dropDuplicates(["doc_id", "text"])
