"""Related items based on wishlist co-occurrence.

Enumerating item pairs is quadratic in list length, so a single bot's wishlist could make it
prohibitively expensive. Pairs are therefore enumerated only for short lists. Long lists still count
in full: items on exactly the same long lists form an equivalence *class* and differ only by id, so
classes are compared instead of items, in blocks (see `overlaps`).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, greatest, least

from hammerlot.functions.rules import alias_columns
from hammerlot.operators.joins import lookup, repartition_for_fanout, union_by_name
from hammerlot.operators.ordered import top_k_per_key
from hammerlot.operators.overlaps import top_k_overlaps
from hammerlot.session import materialize

MAX_RELATED_ITEMS = 5

# Each long list can double the number of classes, so the length threshold is chosen to leave only
# this many long lists, then clamped to the given range.
TARGET_LONG_LIST_COUNT = 10
SHORT_LIST_RANGE = (256, 2048)

_PAIR_KEY_COLUMNS = ["item_id", "other_item_id"]


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))


def _top_k_partners(pairs: DataFrame, key: str, k: int) -> DataFrame:
    return top_k_per_key(pairs, [key], [desc("n_common"), "other_item_id"], k)


def _count_short_list_pairs(entries: DataFrame) -> DataFrame:
    """Count the lists containing each item pair. The smaller id comes first in each pair."""
    wishlists = entries.groupBy("user_id").agg(
        *alias_columns(items="sort_array(collect_list(item_id))")
    )
    return (
        repartition_for_fanout(wishlists)
        .selectExpr("items", "posexplode(items) AS (place, other_item_id)")
        .selectExpr("explode(slice(items, 1, place)) AS item_id", "other_item_id")
        .groupBy(*_PAIR_KEY_COLUMNS)
        .agg(*alias_columns(n_common="count(*)"))
    )


def _build_list_profiles(entries: DataFrame) -> DataFrame:
    """Compute each item's list count, ``longest`` list and a 128-bit hash of its set of lists."""
    list_set_hash = (
        "struct(bit_xor(xxhash64(1, user_id)), bit_xor(xxhash64(2, user_id)))"
    )
    return entries.groupBy("item_id").agg(
        *alias_columns(
            n_lists="count(*)", longest="max_by(user_id, struct(list_length, user_id))"
        ),
        expr(list_set_hash).alias("class"),
    )


def _get_long_list_candidates(
    entries: DataFrame, profiles: DataFrame, k: int
) -> DataFrame:
    """Return candidate pairs for each item's top ``k``, based on long lists only.

    Ties are broken by the smaller id, so only the first ``k + 1`` items of a class can appear in
    any item's top ``k``.
    """
    multi_list_items = profiles.filter("n_lists >= 2")
    top_class_items = materialize(
        top_k_per_key(multi_list_items, ["class"], ["item_id"], k + 1)
    )
    class_lists = entries.join(top_class_items.filter("position = 1"), "item_id")
    overlaps = top_k_overlaps(
        class_lists.select("item_id", "longest", "user_id"), k + 1
    )
    representatives = top_class_items.filter("position = 1").select("class", "item_id")
    candidates = lookup(
        overlaps.join(representatives, "item_id"),
        _with_other_prefix(representatives),
        "other_item_id",
    )
    candidates = lookup(
        candidates.select("class", "other_class", "n_common"),
        _with_other_prefix(top_class_items.select("class", "item_id")),
        "other_class",
    )
    return (
        lookup(multi_list_items, _top_k_partners(candidates, "class", k + 1), "class")
        .filter("item_id != other_item_id")
        .select(
            *alias_columns(
                item_id=least(*_PAIR_KEY_COLUMNS),
                other_item_id=greatest(*_PAIR_KEY_COLUMNS),
            )
        )
    )


def _count_shared_lists(
    pairs: DataFrame, entries: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Count the lists in ``entries`` containing each pair, joining on the rarer item first."""
    list_counts = profiles.select("item_id", "n_lists")
    pairs_with_counts = lookup(
        lookup(pairs, list_counts, "item_id"),
        _with_other_prefix(list_counts),
        "other_item_id",
    )
    probes = pairs_with_counts.selectExpr(
        *_PAIR_KEY_COLUMNS,
        "if(n_lists <= other_n_lists, item_id, other_item_id) AS rarer",
        "if(n_lists <= other_n_lists, other_item_id, item_id) AS commoner",
    )
    return (
        probes.join(entries.selectExpr("item_id AS rarer", "user_id"), "rarer")
        .join(
            entries.selectExpr("item_id AS commoner", "user_id"),
            ["commoner", "user_id"],
        )
        .groupBy(*_PAIR_KEY_COLUMNS)
        .agg(*alias_columns(n_common="count(*)"))
    )


def _add_long_list_counts(
    short_list_pairs: DataFrame, entries: DataFrame, k: int
) -> DataFrame:
    """Sum the short-list and long-list counts for every pair that could be in an item's top ``k``."""
    profiles = materialize(_build_list_profiles(entries))
    short_list_pairs = materialize(short_list_pairs)
    long_list_pairs = materialize(_get_long_list_candidates(entries, profiles, k))
    candidates = (
        short_list_pairs.select(*_PAIR_KEY_COLUMNS).union(long_list_pairs).distinct()
    )
    counts = union_by_name(
        [short_list_pairs, _count_shared_lists(candidates, entries, profiles)]
    )
    return counts.groupBy(*_PAIR_KEY_COLUMNS).agg(
        *alias_columns(n_common="sum(n_common)")
    )


def _count_pairs(
    wishlist: DataFrame, k: int, short_list_range: tuple[int, int]
) -> DataFrame:
    """Count common watchers per item pair, covering at least every item's top ``k`` pairs."""
    list_lengths = wishlist.groupBy("user_id").agg(
        *alias_columns(list_length="count(*)")
    )
    longest_lists = list_lengths.orderBy(desc("list_length")).take(
        TARGET_LONG_LIST_COUNT + 1
    )
    target_threshold = (
        longest_lists[-1].list_length
        if len(longest_lists) > TARGET_LONG_LIST_COUNT
        else 0
    )
    threshold = min(max(target_threshold, short_list_range[0]), short_list_range[1])

    entries = lookup(wishlist, list_lengths, "user_id")
    pairs = _count_short_list_pairs(entries.filter(f"list_length <= {threshold}"))
    if longest_lists and longest_lists[0].list_length > threshold:
        return _add_long_list_counts(
            pairs, materialize(entries.filter(f"list_length > {threshold}")), k
        )
    return pairs


def also_watched(
    wishlist: DataFrame,
    listings: DataFrame,
    k: int = MAX_RELATED_ITEMS,
    short_list_range: tuple[int, int] = SHORT_LIST_RANGE,
) -> DataFrame:
    """Return each item's top ``k`` related items by number of common watchers (at least two).

    ``similarity`` is the Jaccard similarity of the two items' watcher sets. ``short_list_range``
    only controls how the work is split and does not affect the result.
    """
    valid_entries = wishlist.join(listings, "item_id", "left_semi").distinct()
    watcher_counts = materialize(
        valid_entries.groupBy("item_id")
        .agg(*alias_columns(n_watchers="count(*)"))
        .filter("n_watchers >= 2")
    )
    eligible_entries = materialize(
        wishlist.join(watcher_counts, "item_id", "left_semi").distinct()
    )
    pairs = _count_pairs(eligible_entries, k, short_list_range).filter("n_common >= 2")

    symmetric_pairs_expr = "stack(2, item_id, other_item_id, other_item_id, item_id) AS (item_id, other_item_id)"
    top_pairs = _top_k_partners(
        pairs.selectExpr(symmetric_pairs_expr, "n_common"), "item_id", k
    )
    return lookup(
        top_pairs.join(watcher_counts, "item_id"),
        _with_other_prefix(watcher_counts),
        "other_item_id",
    ).selectExpr(
        "item_id",
        "position",
        "other_item_id",
        "n_common",
        "n_common / (n_watchers + other_n_watchers - n_common) AS similarity",
    )
