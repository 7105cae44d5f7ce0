"""Near-duplicate document clustering using an exact Jaccard similarity join on word shingles.

The join uses prefix filtering: with shingles in one global order, rarest first, two similar sets must have a
shingle in common among their first few (their prefixes).

1. A statistics pass filters out documents whose prefix shingles occur nowhere else, which is most of them.
2. The rest are deduplicated to one node per distinct set, and their shingles are sorted by frequency.
3. Each node is indexed in one size-bounded block, alongside nodes with similar prefixes, and probes the blocks
   that index one of its prefix shingles. A pair is compared only once, in the block of its smaller set.
4. Large clusters of near duplicates are indexed in waves of increasing size. A node skips blocks that earlier waves
   already connected it to, so a well-connected cluster costs far less than an all-pairs comparison.
"""

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklake.llm.frames import materialize_and_clean_shuffles, with_shard
from docklake.llm.jaccard_blocks import link_similar_sets
from docklake.llm.shingles import SHINGLE_BITS, compute_shingle_stats, shingle_set
from docklake.operators.frames import create_local_frame
from docklake.operators.graph import connected_components
from docklake.operators.lookup import lookup_join
from docklake.session import get_threshold as session_threshold

BLOCK_SHINGLES_SETTING = "spark.docklake.jaccard.blockShingles"
DEFAULT_BLOCK_SHINGLES = 300_000
# Fixed weight per set, added to its shingle count. This bounds the number of pairs in a block of tiny sets.
SET_OVERHEAD = 1000
WAVE_GROWTH = 16
MAX_BROADCAST_SHINGLES = 100_000
MAX_FREQUENCY_CLASS = 127


def _order_tokens_by_frequency(
    shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Encode each node's shared shingles as integer ``tokens`` that sort rarest first. Drop nodes with too few."""
    entries = shingle_sets.select(
        "node", "size", F.explode("shingles").alias("shingle")
    )
    frequency_class = F.least(F.floor(4 * F.log2("count")), F.lit(MAX_FREQUENCY_CLASS))
    token = F.shiftleft(frequency_class, SHINGLE_BITS) + F.col("shingle")
    shared_shingles = materialize_and_clean_shuffles(
        entries.groupBy("shingle")
        .count()
        .filter("count > 1")
        .select(token.alias("token"), "count")
    )
    shared_shingles = shared_shingles.withColumn(
        "shingle", F.col("token") % (1 << SHINGLE_BITS)
    )

    # At most MAX_BROADCAST_SHINGLES shingles can be this frequent. Broadcast them to keep hot keys out of the shuffle.
    total_shingles = shingle_sets.agg(F.sum("size")).first()[0] or 0
    frequent_shingles = F.broadcast(
        shared_shingles.filter(
            F.col("count") * MAX_BROADCAST_SHINGLES >= total_shingles
        )
    )
    infrequent_entries = entries.join(frequent_shingles, "shingle", "anti").join(
        shared_shingles, "shingle"
    )
    tokens = entries.join(frequent_shingles, "shingle").unionByName(infrequent_entries)
    sorted_tokens = tokens.groupBy("node", "size").agg(
        F.sort_array(F.collect_list("token")).alias("tokens")
    )
    return sorted_tokens.filter(F.size("tokens") >= _min_overlap(threshold))


def _min_overlap(threshold: Fraction) -> Column:
    """Return the minimum number of shingles that a set of a given ``size`` must share with any similar set."""
    numerator, denominator = threshold.as_integer_ratio()
    return F.expr(f"(size * {numerator} + {denominator - 1}) div {denominator}")


def _build_prefixes(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per prefix ``token``, with the largest candidate size for which it can be the first match."""
    numerator, denominator = threshold.as_integer_ratio()
    shared_count = F.size("tokens").cast("bigint")
    prefix = F.slice(
        "tokens", 1, (shared_count - _min_overlap(threshold) + 1).cast("int")
    )
    entries = nodes.select(
        "node",
        "size",
        shared_count.alias("shared"),
        F.posexplode(prefix).alias("place", "token"),
    )
    max_candidate_size = F.expr(
        f"(shared - place) * {numerator + denominator} div {numerator} - size"
    )
    return entries.select(
        "node", "size", "token", max_candidate_size.alias("max_partner")
    )


def _filter_index_prefixes(prefixes: DataFrame) -> DataFrame:
    """Keep the shorter index prefixes, which are sufficient to match probe sets of equal or greater size."""
    return prefixes.filter("max_partner >= size")


def _assign_shards(nodes: DataFrame, *keys: str) -> DataFrame:
    limit = session_threshold(nodes, BLOCK_SHINGLES_SETTING, DEFAULT_BLOCK_SHINGLES)
    return with_shard(nodes, keys, "node", F.col("size") + SET_OVERHEAD, limit)


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return lookup_join(rows, components, ["node"], "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _assign_buckets(prefixes: DataFrame) -> DataFrame:
    """Assign each indexed node a bucket (``home``) and the ``wave`` in which it is indexed.

    The bucket key is the smallest node id that shares one of the node's index prefix tokens.
    """
    index_prefixes = _filter_index_prefixes(prefixes)
    min_nodes = index_prefixes.groupBy("token").agg(F.min("node").alias("home"))
    buckets = (
        lookup_join(index_prefixes, min_nodes, ["token"])
        .groupBy("node", "size")
        .agg(F.min("home").alias("home"))
    )
    wave = F.ceil(F.log(float(WAVE_GROWTH), F.col("shard") + 1))
    return _assign_shards(materialize_and_clean_shuffles(buckets), "home").select(
        "node", "size", "home", wave.alias("wave")
    )


def _assign_blocks_by_component(
    residents: DataFrame, components: DataFrame
) -> DataFrame:
    """Split oversized buckets into blocks. A large component gets dedicated blocks, which its own nodes can skip."""
    limit = session_threshold(residents, BLOCK_SHINGLES_SETTING, DEFAULT_BLOCK_SHINGLES)
    residents = _with_component(residents, components)
    is_large = F.sum(F.col("size") + SET_OVERHEAD) >= limit / 2
    large_components = (
        residents.groupBy("home", "component")
        .agg(is_large.alias("is_large"))
        .filter("is_large")
    )
    group_key = F.xxhash64("home", F.when(F.col("is_large"), F.col("component")))
    groups = lookup_join(
        residents, large_components, ["home", "component"], "left"
    ).withColumn("quarter", group_key)
    return _assign_shards(materialize_and_clean_shuffles(groups), "quarter").select(
        "node", F.xxhash64("quarter", "shard").alias("block")
    )


def _candidate_blocks(
    prefixes: DataFrame, residents: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the blocks that may contain a match for each node, pruned by token, size, position and component."""
    postings = _filter_index_prefixes(prefixes).join(
        _with_component(residents, components), "node"
    )
    single_component = F.when(
        F.min("component") == F.max("component"), F.min("component")
    )
    block_stats = materialize_and_clean_shuffles(
        postings.groupBy("token", "block").agg(
            F.struct(single_component.alias("component")).alias("held_by"),
            F.min("size").alias("smallest"),
            F.max("max_partner").alias("largest_visitor"),
        )
    )
    is_candidate = (
        F.col("size").between(F.col("smallest"), F.col("largest_visitor"))
        & (F.col("smallest") <= F.col("max_partner"))
        & ~F.col("held_by.component").eqNullSafe(F.col("component"))
    )
    # Filter at the component level first, so a node prunes all blocks of its own component in one step.
    component_stats = block_stats.groupBy("token", "held_by").agg(
        F.min("smallest").alias("smallest"),
        F.max("largest_visitor").alias("largest_visitor"),
    )
    token_matches = _with_component(
        lookup_join(prefixes, component_stats, ["token"]), components
    )
    candidates = token_matches.filter(is_candidate).drop("smallest", "largest_visitor")
    probes = lookup_join(candidates, block_stats, ["token", "held_by"]).filter(
        is_candidate
    )
    return probes.select("block", "node", "size").distinct()


def _links(
    nodes: DataFrame, residents: DataFrame, visits: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return edges between components. A block with many probes is replicated, with one shard of probes per replica."""
    probes = _assign_shards(visits, "block").select(
        "block", "shard", "node", F.lit(True).alias("is_visit")
    )
    replicas = (
        probes.select("block", "shard")
        .distinct()
        .join(residents, "block")
        .withColumn("is_visit", F.lit(False))
    )
    members = probes.unionByName(replicas).groupBy("block", "shard", "node")
    members = members.agg(
        F.bool_or("is_visit").alias("visits"),
        F.bool_or(~F.col("is_visit")).alias("resides"),
    )

    def link_block(rows: pa.Table) -> pa.Table:
        return link_similar_sets(rows, threshold)

    return (
        nodes.join(members, "node")
        .groupBy("block", "shard")
        .applyInArrow(link_block, "source bigint, target bigint")
    )


def _similarity_components(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that is similar to at least one other node."""
    spark = nodes.sparkSession
    prefixes = materialize_and_clean_shuffles(_build_prefixes(nodes, threshold))
    buckets = _assign_buckets(prefixes)
    edges = create_local_frame(spark, [], "source bigint, target bigint")
    components = edges.toDF("node", "component")
    for wave in sorted(row.wave for row in buckets.select("wave").distinct().collect()):
        indexed_nodes = buckets.filter(F.col("wave") == wave)
        if wave == 0:
            indexed_nodes = indexed_nodes.select("node", F.col("home").alias("block"))
        else:
            indexed_nodes = _assign_blocks_by_component(indexed_nodes, components)
        probes = materialize_and_clean_shuffles(
            _candidate_blocks(prefixes, indexed_nodes, components)
        )
        edges = edges.union(
            materialize_and_clean_shuffles(
                _links(
                    _with_component(nodes, components), indexed_nodes, probes, threshold
                )
            )
        )
        components = connected_components(
            edges.withColumn("region", F.least("source", "target"))
        )
    return components


def jaccard_components(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    n: int = 5,
    similarity: float = 0.8,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_rows`` per document.

    Text is split on ASCII whitespace, and A to Z are lowercased. Two documents are linked if the Jaccard
    similarity of their sets of ``n``-word shingles is at least ``similarity``; shingles are compared by 56-bit
    hashes. ``component_id`` is the smallest id in the document's connected component, including its own.

    A text with fewer than ``n`` words is one shingle. A null text or one without words has no shingles and is never
    linked. The ``n_rows`` rows that share an id count as one document, using their lexicographically greatest text.
    Rows with a null id are excluded, and other columns are ignored.
    """
    threshold = Fraction(similarity).limit_denominator(10_000)
    if n < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the similarity must be above 0 and at most 1."
        )
    documents = (
        documents.select(F.col(id_col).cast("bigint"), text_col)
        .toDF("doc_id", "text")
        .dropna(subset="doc_id")
    )
    shingle_stats = materialize_and_clean_shuffles(compute_shingle_stats(documents, n))
    has_shared_prefix = (F.col("size") > 0) & (
        F.col("size") - F.col("private") >= _min_overlap(threshold)
    )
    candidate_ids = shingle_stats.filter(
        has_shared_prefix | (F.col("rows") > 1)
    ).select("doc_id")

    texts = (
        lookup_join(documents, candidate_ids, ["doc_id"], "semi")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    sets = texts.select("doc_id", shingle_set("text", n).alias("set")).select(
        "doc_id", "set.*"
    )
    sets = materialize_and_clean_shuffles(
        sets.withColumn("size", F.size("shingles").cast("bigint")),
        {"parquet.enable.dictionary": "false"},
    )
    node_ids = materialize_and_clean_shuffles(
        sets.groupBy("digest").agg(F.min("doc_id").alias("node"))
    )
    distinct_sets = lookup_join(
        sets.withColumnRenamed("doc_id", "node"),
        node_ids.select("node"),
        ["node"],
        "semi",
    )
    components = _similarity_components(
        materialize_and_clean_shuffles(
            _order_tokens_by_frequency(distinct_sets, threshold)
        ),
        threshold,
    )

    members = _with_component(
        lookup_join(sets.select("doc_id", "size", "digest"), node_ids, ["digest"]),
        components,
    )
    component = F.when(F.col("size") > 0, F.col("component"))
    members = members.select(
        "doc_id", F.col("size").alias("set_size"), component.alias("component")
    )
    return shingle_stats.join(members, "doc_id", "left").select(
        "doc_id",
        F.coalesce("set_size", "size").alias("n_shingles"),
        F.coalesce("component", "doc_id").alias("component_id"),
        F.col("rows").alias("n_rows"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    n: int = 5,
    similarity: float = 0.8,
) -> DataFrame:
    """Keep one row per ``jaccard_components`` cluster, the one with the smallest id. Rows with a null id are kept."""
    components = materialize_and_clean_shuffles(
        jaccard_components(documents, id_col, text_col, n, similarity)
    )
    is_canonical = F.col("doc_id") == F.col("component_id")
    has_duplicate_id = F.col("n_rows") > 1
    rows = documents.select(F.col(id_col).cast("bigint"), F.struct("*")).toDF(
        "doc_id", "row"
    )
    deduped = lookup_join(
        rows,
        components.filter(~is_canonical | has_duplicate_id).select("doc_id"),
        ["doc_id"],
        "anti",
    )
    duplicate_ids = components.filter(is_canonical & has_duplicate_id).select("doc_id")
    if not duplicate_ids.isEmpty():
        max_row = F.max_by("row", F.coalesce(F.col("row")[text_col], F.lit("")))
        deduped = deduped.union(
            lookup_join(rows, duplicate_ids, ["doc_id"], "semi")
            .groupBy("doc_id")
            .agg(max_row)
        )
    return deduped.select("row.*")
