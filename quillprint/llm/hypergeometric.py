"""Multivariate hypergeometric sampling by recursive binary splitting, in SQL expressions.

Randomly assigning blocks to equal-sized shards gives each shard a random number of blocks from
each source. A binary tree samples these counts without shuffling the blocks: the root holds all
quotas, and each node samples without replacement the blocks for the first half of its shards.
Nodes omit sources with no blocks, which keeps the many nodes near the leaves small.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quillprint.functions import let
from quillprint.llm.expressions import prefix_scan
from quillprint.session import materialize

_LEVELS_PER_STAGE = 6


def split_quotas(quotas_df: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Distribute the ``blocks`` of each source, keyed by ``source_index``, across shards.

    Returns ``shard``, ``source_index``, ``first`` and ``blocks``: the shard is assigned ``blocks``
    of the source's draws, starting at offset ``first``. Each draw is assigned exactly once, and
    shard totals differ by at most one.
    """
    shares_col = expr(
        "sort_array(collect_list((source_index, 0L AS first, blocks))) AS shares"
    )
    root_df = quotas_df.filter("blocks > 0").agg(shares_col)
    nodes_df = root_df.selectExpr("0 AS shard", f"{num_shards:d} AS width", "shares")
    for level in range((num_shards - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            num_partitions = quotas_df.sparkSession.sparkContext.defaultParallelism
            nodes_df = materialize(nodes_df).repartition(num_partitions, "shard")
        nodes_df = nodes_df.selectExpr(f"inline({_child_nodes(seed)})")
    return nodes_df.selectExpr("shard", "inline(shares)")


def _child_nodes(seed: int) -> str:
    """Build SQL for a node's two children, omitting empty ones (e.g. a single shard's left child)."""

    def build_child(shard: str, width: str, first: str, blocks: str) -> str:
        share = f"(share.source_index AS source_index, {first} AS first, {blocks} AS blocks)"
        shares = f"filter(zip_with(shares, half, (share, gone) -> {share}), it -> it.blocks > 0)"
        return f"(int({shard}) AS shard, int({width}) AS width, {shares} AS shares)"

    left = build_child("shard", "width DIV 2", "share.first", "gone")
    right = build_child(
        "shard + width DIV 2",
        "width - width DIV 2",
        "share.first + gone",
        "share.blocks - gone",
    )
    children = f"filter(array({left}, {right}), child -> size(child.shares) > 0)"
    return let("half", _sample_first_half_counts(seed), children)


def _sample_first_half_counts(seed: int) -> str:
    """Build SQL that samples each source's block count for the first half of a node's shards.

    One hypergeometric sample splits the count between the two halves of a range of sources.
    Recursively bisecting these ranges takes O(n log n) steps for n sources.
    """
    left_count = _sample_hypergeometric(
        "(before[middle] - before[run.low])",
        "(before[run.high] - before[run.low])",
        "run.drawn",
        f"{seed:d}, shard, width, middle",
    )
    subranges = """array(
        named_struct('low', run.low, 'high', middle, 'drawn', earlier),
        named_struct('low', middle, 'high', run.high, 'drawn', run.drawn - earlier))"""
    bisected = let(
        "middle",
        "int((run.low + run.high) DIV 2)",
        let("earlier", left_count, subranges),
    )
    counts = f"""aggregate(
        sequence(0, int(log2(size(before)))),
        array(named_struct(
            'low', 0,
            'high', size(shares),
            'drawn', element_at(before, -1) * (width DIV 2) DIV width)),
        (runs, depth) ->
            flatten(transform(runs, run -> IF(run.high - run.low > 1, {bisected}, array(run))))
    ).drawn"""
    return let(
        "before", prefix_scan("concat(array(0L), shares.blocks)", "{} + {}"), counts
    )


def _sample_hypergeometric(
    successes: str, population: str, draws: str, seed: str
) -> str:
    """Build SQL that samples the number of successes in ``draws`` draws without replacement.

    Computes log probabilities by recurrence and selects an outcome with the Gumbel-max trick.
    Only a window around the mean is evaluated; outcomes outside it are too unlikely to be
    resolved by a 53-bit random number.
    """
    mean = f"(double({successes}) * {draws} / greatest({population}, 1))"
    radius = f"(5 * sqrt(least({successes}, {draws})) + 1)"
    lower_bound = (
        f"greatest(0, {draws} - ({population} - {successes}), floor({mean} - {radius}))"
    )
    upper_bound = f"least({successes}, {draws}, ceil({mean} + {radius}))"
    uniform = f"(shiftrightunsigned(xxhash64({seed}, met), 12) + 0.5D) / {2**52}L"
    pmf_ratio = f"""double({successes} - met) * ({draws} - met)
        / ((met + 1D) * ({population} - {successes} - {draws} + met + 1))"""
    step = f"""named_struct(
        'log_weight', walk.log_weight + ln({pmf_ratio}),
        'best', greatest(walk.best, named_struct(
            'score', walk.log_weight - ln(-ln({uniform})), 'met', met)))"""
    return f"""aggregate(
        sequence({lower_bound}, {upper_bound}),
        named_struct('log_weight', 0D, 'best', named_struct('score', double('-inf'), 'met', 0L)),
        (walk, met) -> {step}).best.met"""
