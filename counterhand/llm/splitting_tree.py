"""Allocate block quotas to shards as a global shuffle would, using only counts.

Each tree node holds a shard range and its block count per source. The left child gets a
multivariate hypergeometric sample of those counts and the right child gets the remainder, so every
quota is met exactly and shard sizes differ by at most one block. Sampling uses seeded hashes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    ceil,
    col,
    collect_list,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    when,
    xxhash64,
    zip_with,
)

from counterhand.functions.arrays import let, record
from counterhand.llm.running_sums import add_exclusive_prefix_sum
from counterhand.operators.skew import number_rows
from counterhand.sources.storage import checkpoint

# Number of tree levels a task computes before the nodes are repartitioned.
_LEVELS_PER_STAGE = 6


def _hash_to_uniform(*keys: Column) -> Column:
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def sample_hypergeometric(
    total: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample the success count in ``draws`` draws without replacement, seeded by ``key``.

    The population has ``total`` items, of which ``successes`` count as a success. A single pass
    derives each outcome's probability from the previous one and selects an outcome by weighted
    reservoir sampling. Tail outcomes too unlikely for a 53-bit random number are skipped.
    """
    mean = draws * (successes / total)
    max_deviation = 5 * sqrt(least(successes, draws, total - successes, total - draws))
    lower_bound = greatest(
        lit(0), draws + successes - total, floor(mean - max_deviation)
    )
    upper_bound = least(successes, draws, ceil(mean + max_deviation))

    def update_reservoir(acc: Column, k: Column) -> Column:
        mass = acc.mass + acc.weight
        ratio = (
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (total - successes - draws + k + 1)
        )
        sample = when(_hash_to_uniform(key, k) * mass < acc.weight, k).otherwise(
            acc.pick
        )
        return record(weight=acc.weight * ratio, mass=mass, pick=sample)

    initial = record(weight=lit(1.0), mass=lit(0.0), pick=lower_bound)
    return aggregate(sequence(lower_bound, upper_bound), initial, update_reservoir).pick


def _sample_multivariate_hypergeometric(
    quotas: Column, total: Column, draws: Column, key: Column
) -> Column:
    """Sample per-source block counts that sum to ``draws``, with one conditional draw each."""

    def sample_source(acc: Column, quota: Column) -> Column:
        return let(
            sample_hypergeometric(
                acc.total, quota.n_draws, acc.drawn, xxhash64(key, quota.source)
            ),
            lambda n: record(
                total=acc.total - quota.n_draws,
                drawn=acc.drawn - n,
                taken=array_append(acc.taken, n),
            ),
        )

    initial = record(total=total, drawn=draws, taken=array().cast("array<long>"))
    return aggregate(quotas, initial, sample_source).taken


def _shard_range_capacity(low: Column, high: Column, n_shards: int) -> Column:
    """Count a tree's blocks that global round-robin would assign to shards ``[low, high)``."""

    def count_in_prefix(n_blocks: Column) -> Column:
        full_rounds = call_function("div", n_blocks, lit(n_shards))
        remainder = least(greatest(n_blocks % n_shards, low), high) - low
        return full_rounds * (high - low) + remainder

    return count_in_prefix(col("before") + col("n_blocks")) - count_in_prefix(
        col("before")
    )


def _split_nodes(nodes: DataFrame, n_shards: int, seed: int) -> DataFrame:
    low = col("low")
    high = col("high")
    quotas = col("quotas")
    mid = shiftright(low + high, 1)

    def build_node(start: Column, end: Column, node_quotas: Column) -> Column:
        return record(
            low=start, high=end, quotas=F.filter(node_quotas, lambda q: q.n_draws > 0)
        )

    def subtract_draws(quota: Column, n: Column) -> Column:
        return record(
            source=quota.source,
            first_draw=quota.first_draw + n,
            n_draws=quota.n_draws - n,
        )

    def build_children(counts: Column) -> Column:
        left = zip_with(quotas, counts, lambda quota, n: quota.withField("n_draws", n))
        children = array(
            build_node(low, mid, left),
            build_node(mid, high, zip_with(quotas, counts, subtract_draws)),
        )
        return F.filter(children, lambda node: size(node.quotas) > 0)

    sizes = _shard_range_capacity(low, high, n_shards), _shard_range_capacity(
        low, mid, n_shards
    )
    left_counts = _sample_multivariate_hypergeometric(
        quotas, *sizes, xxhash64(lit(seed), low, high)
    )
    return nodes.select("before", "n_blocks", inline(let(left_counts, build_children)))


def split_quotas(
    quotas: DataFrame, n_shards: int, seed: int, sources_per_tree: int = 256
) -> DataFrame:
    """Distribute each ``source``'s ``quota`` of blocks across the shards.

    Returns ``shard``, ``source``, ``first_draw`` and ``n_draws``. A source's draw ranges are
    disjoint and cover 0 to its quota. Each node must fit in one row, so every group of
    ``sources_per_tree`` sources uses a separate tree, which fills its portion of each shard.
    """
    numbered = number_rows(
        quotas.filter("quota > 0").select("source", "quota"), None, ["source"]
    )
    full_quota = record(
        source="source", first_draw=lit(0).cast("long"), n_draws="quota"
    )
    trees = numbered.groupBy(floor(col("ord") / sources_per_tree).alias("tree")).agg(
        sort_array(collect_list(full_quota)).alias("quotas"),
        F.sum("quota").alias("n_blocks"),
    )
    roots = trees.withColumns({"low": lit(0), "high": lit(n_shards)})
    nodes = add_exclusive_prefix_sum(roots, "low", ["tree"], "n_blocks")
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = _split_nodes(nodes, n_shards, seed)
        if level % _LEVELS_PER_STAGE == 0:
            nodes = checkpoint(nodes.repartition("before", "low"))
    return checkpoint(nodes.select(col("low").alias("shard"), inline("quotas")))
