"""Which lengths fill one sequence together, and how often: a configuration linear program.

Everything here works on the histogram of lengths, which has at most as many rows as a sequence
has tokens, however many pieces there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Configurations that the linear program mixes at most, and the lengths priced at a time.
LP_STEPS = 500
PRICED_LENGTHS = 100
# Share of what a configuration could take of its scarcest length that one step takes.
LP_SHARE = 0.8
# How strongly a length's price falls as more of it is covered.
LEARNING_RATE = 0.5

Configuration = dict[int, int]


def _copies(count: int, length: int, capacity: int) -> Iterator[int]:
    """Bundle sizes 1, 2, 4 ... that add up to every number of copies that exist and fit."""
    most, bundle = min(count, capacity // length), 1
    while most > 0:
        yield min(bundle, most)
        most -= bundle
        bundle *= 2


def dearest_configuration(prices: dict[int, float], counts: dict[int, int], capacity: int) -> Configuration:
    """The fitting configuration of highest total price: a knapsack by dynamic programming."""
    best, taken = np.zeros(capacity + 1), []
    for length, price in prices.items():
        for bundle in _copies(counts[length], length, capacity):
            size = length * bundle
            more = best[: capacity + 1 - size] + price * bundle
            better = np.zeros(capacity + 1, dtype=bool)
            better[size:] = more > best[size:] + 1e-12
            best[size:] = np.maximum(best[size:], more)
            taken.append((length, bundle, better))
    room, out = int(best.argmax()), {}
    for length, bundle, better in reversed(taken):
        if better[room]:
            out[length] = out.get(length, 0) + bundle
            room -= length * bundle
    return out


def solve_program(counts: dict[int, int], capacity: int) -> list[tuple[Configuration, float]]:
    """A fractional solution of the configuration program by multiplicative weights.

    Prices start in proportion to length, which is the optimum where sequences can be filled to
    the last token, and fall for lengths that are already covered. Each step prices the lengths
    that are worth most for their size, and adds the dearest configuration.
    """
    lengths = np.array(sorted(counts), dtype=np.int64)
    number = np.array([counts[length] for length in lengths.tolist()], dtype=float)
    covered, weights, solution = np.zeros(len(lengths)), np.ones(len(lengths)), []
    index = {length: i for i, length in enumerate(lengths.tolist())}
    for _ in range(LP_STEPS):
        left = number - covered
        open_lengths = np.flatnonzero(left >= 1)
        if not len(open_lengths):
            break
        # Of equally priced lengths the longer ones come first: they are the harder to place.
        order = open_lengths[np.lexsort((-lengths[open_lengths], -weights[open_lengths]))]
        spread = order[np.unique(np.linspace(0, len(order) - 1, PRICED_LENGTHS).astype(int))]
        chosen = np.unique(np.concatenate([order[: PRICED_LENGTHS // 2], spread]))
        prices = {int(lengths[i]): float(lengths[i] * weights[i]) for i in chosen}
        configuration = dearest_configuration(prices, {int(lengths[i]): int(left[i]) for i in chosen}, capacity)
        at = np.array([index[length] for length in configuration])
        each = np.array(list(configuration.values()), dtype=float)
        times = LP_SHARE * float((left[at] / each).min())
        covered[at] += each * times
        weights[at] *= np.exp(-LEARNING_RATE * each * times / number[at])
        solution.append((configuration, times))
    return solution


def fullest_configuration(counts: dict[int, int], capacity: int) -> Configuration:
    """The longest length left with lengths that fill the rest best, long ones first.

    Short pieces are kept for later, when they are needed to fill what nothing else fits.
    """
    longest = max(counts)
    rest = dict(counts)
    rest[longest] -= 1
    reachable, steps = 1, []
    mask, full = (1 << (capacity - longest + 1)) - 1, 1 << (capacity - longest)
    for length in sorted(rest, reverse=True):
        if reachable & full:
            break
        for bundle in _copies(rest[length], length, capacity - longest):
            steps.append((length, bundle, reachable))
            reachable |= (reachable << (length * bundle)) & mask
    room, out = reachable.bit_length() - 1, {longest: 1}
    for length, bundle, before in reversed(steps):
        size = length * bundle
        if room >= size and before >> (room - size) & 1:
            out[length] = out.get(length, 0) + bundle
            room -= size
    return out


def pack_lengths(counts: dict[int, int], capacity: int) -> list[tuple[Configuration, int]]:
    """Configurations and how many sequences use each; together they use every piece once.

    The fractional solution is rounded down. What it leaves is placed longest length first, each
    configuration as often as the pieces last, so that every step uses up some length or nearly so.
    """
    left = {length: count for length, count in counts.items() if count > 0}
    solution: list[tuple[Configuration, int]] = []

    def use(configuration: Configuration, times: int) -> None:
        for length, each in configuration.items():
            left[length] -= each * times
            if not left[length]:
                del left[length]
        solution.append((configuration, times))

    for configuration, times in solve_program(left, capacity):
        full = sum(length * each for length, each in configuration.items()) == capacity
        if full and int(times) and all(left.get(k, 0) >= each * int(times) for k, each in configuration.items()):
            use(configuration, int(times))
    while left:
        configuration = fullest_configuration(left, capacity)
        use(configuration, min(left[length] // each for length, each in configuration.items()))
    return solution
