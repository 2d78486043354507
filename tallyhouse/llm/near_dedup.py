"""Near-duplicate detection with bottom-k MinHash sketches (Broder, 1997).

1. Hash each shingle with a single hash function and keep the smallest values as the document's sketch.
   Documents with identical shingle sets are deduplicated to one representative.
2. Build an inverted index of the sketch values to find overlapping sketches. Similar sketches share most of
   their values, so each only needs to be indexed under its rarest ones (prefix filtering).
3. Estimate each pair's similarity and discard pairs far below the threshold. The smallest values in the union
   of two sketches are a random sample of the union of the sets; the estimate is the fraction found in both.
4. Link the remaining pairs if the exact Jaccard similarity of their full sets reaches the threshold.

The members of a posting list are first compared only with its leader. Those that match the leader are already
connected and are never compared with each other, so a large cluster of near-duplicates costs about one comparison
per member. The other members are compared with the rest of their list in blocks, using bitmap filters that
introduce no false negatives.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import (
    filter_by_ids,
    select_texts,
    exclude_by_ids,
    working_tables,
)
from tallyhouse.llm.sketches import (
    BITMAP_WORDS,
    exact_overlaps,
    max_sketch_mismatches,
    sketch_texts,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.skew import (
    broadcast_if_small,
    salted_lookup,
    repartition_for_compute,
)
from tallyhouse.storage import Materialiser, stored

# Longer posting lists are split into blocks of about this many members. Each pair of blocks has its own join key.
BLOCK_MEMBERS = 1_000


@dataclass(frozen=True)
class SimilarityRule:
    """Similarity threshold and sketch settings for near-duplicate detection.

    Documents are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``percent``. ``miss_rate`` bounds the false negative rate for a pair exactly at the threshold, given
    sketches of ``sketch_size`` values. A pair whose union fits into one sketch is never missed.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle has at least one word, and the similarity lies between 1 and 100 percent."
            )
        if self.allowance >= self.sketch_size:
            raise ValueError(
                "The sketches are too small for this similarity and miss rate."
            )

    @property
    def allowance(self) -> int:
        """The maximum number of mismatches in the union sketch of two near-duplicates, regardless of set size."""
        return max_sketch_mismatches(
            self.sketch_size, self.percent / 100, self.miss_rate
        )

    def spare_values(self, size: Column) -> Column:
        """Return how many sketch values of a set of ``size`` shingles may be missing from a near-duplicate's sketch."""
        return F.least(
            F.lit(self.allowance), F.floor(size * (100 - self.percent) / self.percent)
        )

    def unshared_values(self, size_a: Column, size_b: Column) -> Column:
        """Return the maximum number of mismatches in the union sketch of near-duplicates with these set sizes."""
        return F.least(
            F.lit(self.allowance),
            F.floor((size_a + size_b) * (100 - self.percent) / (100 + self.percent)),
        )


def find_near_duplicates(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. A text shorter
    than a shingle counts as one shingle; a text without words matches nothing. Duplicate input rows each
    produce an output row.
    """
    texts = select_texts(documents)
    with working_tables(documents.sparkSession, "near-dedup") as store:
        sketches = store(sketch_texts(texts, rule.shingle_words, rule.sketch_size))
        by_set = sketches.groupBy("fingerprint", "n_shingles", "bitmap")
        distinct_sets = store(
            by_set.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("documents"))
        )
        members = store(
            _with_posting_list_leaders(
                store(_build_prefix_postings(sketches, distinct_sets, rule, store)),
                rule,
                store,
            )
        )

        leader_candidates = members.filter("like_leader").select("leader_id", "doc.id")
        leader_edges = _verify_pairs(leader_candidates, sketches, texts, rule, store)
        unresolved_lists = store(
            _find_unresolved_lists(members, leader_edges, sketches, store)
        )
        member_edges = _verify_pairs(
            _generate_candidate_pairs(unresolved_lists, rule),
            sketches,
            texts,
            rule,
            store,
        )

        labelled = distinct_sets.join(
            _assign_component_ids(leader_edges.union(member_edges), store),
            "doc_id",
            "left",
        )
        labels = store(
            labelled.select(
                "fingerprint",
                "documents",
                F.coalesce("smallest", "doc_id").alias("label"),
            )
        )
        docs = sketches.select("doc_id", "n_shingles", "fingerprint")
        docs = salted_lookup(
            docs, labels, "fingerprint", "documents", spread_by="doc_id"
        )
        component_id = F.when(F.col("n_shingles") > 0, F.col("label")).otherwise(
            F.col("doc_id")
        )
        is_canonical = component_id == F.col("doc_id")
        return stored(
            docs.select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                is_canonical.alias("kept"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with all their columns."""
    return exclude_by_ids(
        documents,
        find_near_duplicates(documents, rule).filter("NOT kept").select("doc_id"),
    )


def _build_prefix_postings(
    sketches: DataFrame,
    distinct_sets: DataFrame,
    rule: SimilarityRule,
    store: Materialiser,
) -> DataFrame:
    """Index each distinct set under its rarest sketch values, taking one more than a near-duplicate may be missing.

    All sets use the same frequency order, so near-duplicates both appear in the posting list of their first shared
    value. ``own_values`` counts the values unique to a sketch, which sort first and need no posting list.
    """
    postings = filter_by_ids(sketches, distinct_sets.select("doc_id")).select(
        "doc_id", F.explode("sketch").alias("value")
    )
    frequencies = store(
        postings.groupBy("value")
        .agg(F.count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    with_frequency = salted_lookup(
        postings, frequencies, "value", "frequency", spread_by="doc_id"
    )
    rarest_first = F.sort_array(F.collect_set(F.struct("frequency", "value")))["value"]
    # A set has at most sketch_size postings, spread across all tasks, so map-side aggregation gains nothing.
    by_set = with_frequency.repartition("doc_id").groupBy("doc_id")
    shared_values = by_set.agg(rarest_first.alias("shared")).join(
        distinct_sets, "doc_id"
    )

    n_unique = F.least("n_shingles", F.lit(rule.sketch_size)) - F.size("shared")
    prefix_length = F.greatest(
        rule.spare_values(F.col("n_shingles")) + 1 - n_unique, F.lit(0)
    ).cast("int")
    entries = F.transform(
        F.slice("shared", 1, prefix_length),
        lambda value, index: F.struct(
            value.alias("value"), F.get("shared", index - 1).alias("previous")
        ),
    )
    doc = F.struct(
        F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), "bitmap"
    )
    return shared_values.select(
        doc.alias("doc"), n_unique.alias("own_values"), F.inline(entries)
    )


def _with_posting_list_leaders(
    postings: DataFrame, rule: SimilarityRule, store: Materialiser
) -> DataFrame:
    """Join each non-leader posting to the leader of its list.

    The leader is the set with the fewest values unique to its sketch, which makes it the most representative.
    """
    leaders = postings.groupBy("value").agg(
        F.min(F.struct("own_values", "doc"))["doc"].alias("leader"),
        (F.count("*") - 1).alias("members"),
    )
    with_leaders = salted_lookup(
        postings,
        store(leaders.filter("members > 0")),
        "value",
        "members",
        spread_by="doc.id",
    )
    members = with_leaders.filter("doc.id != leader.id")
    may_match_leader = _passes_bitmap_filter(F.col("doc"), F.col("leader"), rule).alias(
        "like_leader"
    )
    return members.select(
        "value",
        "previous",
        "doc",
        "members",
        F.col("leader.id").alias("leader_id"),
        may_match_leader,
    )


def _find_unresolved_lists(
    members: DataFrame,
    leader_edges: DataFrame,
    sketches: DataFrame,
    store: Materialiser,
) -> DataFrame:
    """Return the members of posting lists where not every member matches the leader; ``linked`` flags those that do."""
    join_condition = (F.col("a") == F.col("leader_id")) & (
        F.col("b") == F.col("doc.id")
    )
    flagged = members.filter("members > 1").join(
        broadcast_if_small(leader_edges), join_condition, "left"
    )
    flagged = flagged.select(
        "value", "previous", "doc", "members", F.isnotnull("a").alias("linked")
    )
    list_sizes = store(
        flagged.filter("NOT linked")
        .groupBy("value", "members")
        .agg(F.count("*").alias("unlinked"))
    )
    unresolved = salted_lookup(
        flagged.drop("members"), list_sizes, "value", "members", spread_by="doc.id"
    )
    with_parity = unresolved.join(
        sketches.select("doc_id", "parity"), F.expr("doc_id = doc.id")
    )
    return with_parity.withColumn(
        "doc", F.col("doc").withField("parity", F.col("parity"))
    ).drop("doc_id", "parity")


def _generate_candidate_pairs(
    unresolved_lists: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Pair each unlinked member with the others in its posting list, pruning with the bitmap and parity filters."""

    def assign_block(count_column: str) -> Column:
        return F.pmod(F.xxhash64("doc.id"), F.ceil(F.col(count_column) / BLOCK_MEMBERS))

    def explode_blocks(count_column: str) -> Column:
        return F.explode(
            F.sequence(F.lit(0), F.ceil(F.col(count_column) / BLOCK_MEMBERS) - 1)
        )

    probes = unresolved_lists.filter("NOT linked").select(
        "value",
        assign_block("unlinked").alias("row"),
        explode_blocks("members").alias("column"),
        "previous",
        "doc",
    )
    targets = unresolved_lists.select(
        "value",
        explode_blocks("unlinked").alias("row"),
        assign_block("members").alias("column"),
        F.col("previous").alias("other_previous"),
        F.col("doc").alias("other"),
        "linked",
    )
    doc, other = F.col("doc"), F.col("other")
    is_canonical_pair = F.col("linked") | (doc["id"] < other["id"])
    shares_previous_list = F.coalesce(
        F.col("previous") == F.col("other_previous"), F.lit(False)
    )
    join_keys = ["value", "row", "column"]
    pairs = repartition_for_compute(probes, *join_keys).join(
        repartition_for_compute(targets, *join_keys), join_keys
    )
    pairs = pairs.filter(
        is_canonical_pair
        & ~shares_previous_list
        & _passes_bitmap_filter(doc, other, rule)
        & _passes_parity_filter(doc, other, rule)
    )
    return pairs.select(F.least("doc.id", "other.id"), F.greatest("doc.id", "other.id"))


def _passes_parity_filter(left: Column, right: Column, rule: SimilarityRule) -> Column:
    """Check whether the Hamming distance between two parity bitmaps is small enough for near-duplicates.

    Each differing bit implies a shingle that only one set contains, so there are no false negatives.
    This bound (after Sandes, Teodoro and Melo, 2020) is nearly tight. In a large cluster of similar texts, it
    rejects pairs just below the threshold, which sampling cannot distinguish from true matches. If one bitmap is
    twice as long as the other, its halves are XORed together.
    """
    left_is_shorter = left["size"] <= right["size"]
    shorter = F.when(left_is_shorter, left["parity"]).otherwise(right["parity"])
    longer = F.when(left_is_shorter, right["parity"]).otherwise(left["parity"])

    def count_differing_bits(word: Column, index: Column) -> Column:
        folded = longer[index].bitwiseXOR(
            F.coalesce(F.get(longer, index + F.size(shorter)), F.lit(0))
        )
        return F.bit_count(word.bitwiseXOR(folded))

    distance = F.aggregate(
        F.transform(shorter, count_differing_bits), F.lit(0), lambda acc, x: acc + x
    )
    within_bound = (100 + rule.percent) * distance <= (100 - rule.percent) * (
        left["size"] + right["size"]
    )
    return (F.size(longer) > 2 * F.size(shorter)) | within_bound


def _passes_bitmap_filter(left: Column, right: Column, rule: SimilarityRule) -> Column:
    """Check whether the sizes and sketch bitmaps of two sets are close enough for near-duplicates.

    A bit set in only one bitmap implies an unshared value, so the bitmap check only rejects pairs that the
    union sketch would also reject.
    """

    def count_exclusive_bits(first: Column, second: Column) -> Column:
        differences = (
            first["bitmap"][i].bitwiseAND(F.bitwise_not(second["bitmap"][i]))
            for i in range(BITMAP_WORDS)
        )
        return sum(map(F.bit_count, differences))

    min_size = F.least(left["size"], right["size"])
    max_size = F.greatest(left["size"], right["size"])
    left_only = count_exclusive_bits(left, right)
    right_only = count_exclusive_bits(right, left)
    mismatches = F.when(max_size <= rule.sketch_size, left_only + right_only).otherwise(
        F.greatest(left_only, right_only)
    )
    return (100 * min_size >= rule.percent * max_size) & (
        mismatches <= rule.unshared_values(min_size, max_size)
    )


def _verify_pairs(
    pairs: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    rule: SimilarityRule,
    store: Materialiser,
) -> DataFrame:
    """Return the id pairs ``(a, b)`` whose exact Jaccard similarity reaches the threshold.

    Texts are fetched only for pairs that pass the sketch estimate.
    """
    pairs = store(pairs.toDF("a", "b").distinct())
    if pairs.isEmpty():
        return pairs
    with_sketches = _join_pair_attributes(
        pairs,
        filter_by_ids(
            sketches.select("doc_id", "n_shingles", "sketch"), _explode_pair_ids(pairs)
        ),
    )
    union_sketch = F.slice(
        F.sort_array(F.array_union("sketch_a", "sketch_b")), 1, rule.sketch_size
    )
    mismatches = F.size(
        F.array_except(union_sketch, F.array_intersect("sketch_a", "sketch_b"))
    )
    max_mismatches = rule.unshared_values(F.col("n_shingles_a"), F.col("n_shingles_b"))
    candidates = store(
        with_sketches.filter(mismatches <= max_mismatches).select("a", "b")
    )

    overlaps = exact_overlaps(
        _join_pair_attributes(
            candidates, store(filter_by_ids(texts, _explode_pair_ids(candidates)))
        ),
        rule.shingle_words,
    )
    return store(
        overlaps.filter(100 * F.col("both") >= rule.percent * F.col("either")).select(
            "a", "b"
        )
    )


def _explode_pair_ids(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")))


def _join_pair_attributes(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join ``attributes`` to both sides of each pair, suffixing the columns with ``_a`` and ``_b``.

    Leaders can be hot keys on side ``a``. That side is joined last, when the rows are wide enough for
    adaptive query execution to detect and split the skewed partitions.
    """
    for side in ("b", "a"):
        pairs = pairs.join(
            attributes.toDF(
                side, *(f"{name}_{side}" for name in attributes.columns[1:])
            ),
            side,
        )
    return pairs


def _assign_component_ids(edges: DataFrame, store: Materialiser) -> DataFrame:
    components = store(connected_components(edges))
    component_stats = store(
        components.groupBy("component").agg(
            F.min("node").alias("smallest"), F.count("*").alias("nodes")
        )
    )
    labelled = salted_lookup(
        components, component_stats, "component", "nodes", spread_by="node"
    )
    return labelled.select(F.col("node").alias("doc_id"), "smallest")
