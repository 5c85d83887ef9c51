"""Re-Pair grammar compression (Larsson and Moffat) over the word ids of a single text."""

import heapq
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from itertools import count, pairwise

Pair = tuple[int, int]

_NO_VALUE = -1


def re_pair(
    ids: Sequence[int], pair_counts: Counter[Pair]
) -> tuple[dict[int, Pair], list[int]]:
    """Replace the most frequent adjacent pair with a new symbol until no pair repeats.

    Ids must be less than ``len(ids)``, where the numbering of new symbols starts. Returns the rules
    in dependency order and the remaining sequence. Frequency ties are broken in insertion order,
    which keeps the grammar of a long repeat shallow.
    """
    symbols = [*ids, _NO_VALUE]
    next_pos = list(range(1, len(ids) + 2))
    prev_pos = list(range(-1, len(ids)))
    rules: dict[int, Pair] = {}
    queue: list[tuple[int, int, Pair, list[int]]] = []
    insertion_order = count()

    def enqueue_repeated_pairs(positions_by_pair: Mapping[Pair, list[int]]) -> None:
        for pair, positions in positions_by_pair.items():
            if len(positions) > 1:
                heapq.heappush(
                    queue, (-len(positions), next(insertion_order), pair, positions)
                )

    occurrences = defaultdict(list)
    for pos, pair in enumerate(pairwise(ids)):
        if pair_counts[pair] > 1:
            occurrences[pair].append(pos)
    enqueue_repeated_pairs(occurrences)

    while queue:
        priority, _, pair, queued_positions = heapq.heappop(queue)
        valid_positions = [
            pos
            for pos in queued_positions
            if (symbols[pos], symbols[next_pos[pos]]) == pair
        ]
        positions: list[int] = []
        for pos in valid_positions:
            if not positions or next_pos[positions[-1]] != pos:
                positions.append(pos)
        # Counts only decrease, so update them lazily when a pair is popped, not on every change.
        if len(positions) < -priority:
            if len(positions) > 1:
                heapq.heappush(
                    queue,
                    (-len(positions), next(insertion_order), pair, valid_positions),
                )
            continue
        symbol = len(ids) + len(rules)
        rules[symbol] = pair
        for pos in positions:
            right_pos = next_pos[pos]
            symbols[pos], symbols[right_pos] = symbol, _NO_VALUE
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
        occurrences = defaultdict(list)
        for pos in positions:
            if symbols[prev_pos[pos]] != symbol:
                occurrences[symbols[prev_pos[pos]], symbol].append(prev_pos[pos])
            occurrences[symbol, symbols[next_pos[pos]]].append(pos)
        enqueue_repeated_pairs(occurrences)
    return rules, [symbol for symbol in symbols if symbol != _NO_VALUE]
