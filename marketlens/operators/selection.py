"""The rows at chosen positions of an order, found by repeated counting instead of sorting.

A score band ends, and a quantile lies, at known positions of the order of all customers.
To find what stands there, rows are counted by the leading characters of their sort key. The
part that holds a wanted position is kept and counted by more characters, until so few rows are
left that they can be looked at one by one. Each pass reads the rows once, and Spark adds up the
counts before it shuffles them, so neither the rows nor a value that many of them share is ever
sorted or sent to one task.

The sort key of a row is a whole number, then an id that tells equal numbers apart.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of the sort key that each pass adds.
STEP = 3
#: Once a part holds at most so many rows, it is read instead of counted further.
FEW_ROWS = 5_000


@dataclass
class Search:
    """The part of one order that holds a wanted position, as the leading characters of its keys."""

    name: str
    position: int
    size: int
    part: str = ""
    before: int = 0
    ended: bool = False

    def narrow(self, parts: list[str], sizes: list[int], depth: int) -> None:
        """Moves to the one of the part's own parts, in their order, that holds the position."""
        upto = list(accumulate(sizes))
        i = bisect_left(upto, self.position - self.before)
        self.part, self.size, self.before = parts[i], sizes[i], self.before + upto[i] - sizes[i]
        self.ended = len(self.part) < depth  # the keys have no further characters: all rows of the part are equal


def in_parts(searches: list[Search]) -> Column:
    """Whether a key lies in a part that one of the searches has come to."""
    found = F.lit(False)
    for length in {len(x.part) for x in searches}:
        parts = {f"{x.name}:{x.part}" for x in searches if len(x.part) == length}
        found = found | F.concat("name", F.lit(":"), F.substring("key", 1, length)).isin(parts)
    return found


def select_positions(
    rows: DataFrame, keys: Mapping[str, Column], tiebreak: str, positions: Callable[[str, int], Mapping], group: str | None = None
) -> tuple[dict, dict[tuple, tuple[int, str]]]:
    """How many rows each key has, and the (key, ``tiebreak``) at each of its wanted positions.

    ``keys`` are whole-number expressions; a row whose key is null isn't part of that order. ``positions``
    names the wanted 1-based positions for a key's name and number of rows; those outside the order are left out.
    With the text column ``group``, of which there are few values, each of them has orders of its own, and results
    are found under (name, group) instead of the name. ``rows`` is read several times and should be stored.
    """
    limits = [f(key).alias(f"{f.__name__}_{name}") for name, key in keys.items() for f in (F.min, F.max, F.count)]
    stats = rows.groupBy(*([group] if group else [])).agg(*limits).collect()
    order = lambda name, row: (name, row[group]) if group else name
    counts = {order(name, row): row[f"count_{name}"] for row in stats for name in keys}
    used = {name: [row for row in stats if row[f"count_{name}"]] for name in keys}
    least = {name: min(row[f"min_{name}"] for row in found) for name, found in used.items() if found}
    width = {name: len(f"{max(row[f'max_{name}'] for row in used[name]) - least[name]:x}") for name in least}
    searches = {
        (order(name, row), label): Search(f"{name} {row[group]}" if group else name, position, row[f"count_{name}"])
        for name in least
        for row in used[name]
        for label, position in positions(name, row[f"count_{name}"]).items()
        if 1 <= position <= row[f"count_{name}"]
    }
    if not searches:
        return counts, {}
    full_name = lambda name: F.concat(F.lit(f"{name} "), F.coalesce(group, F.lit("None"))) if group else F.lit(name)
    texts = [
        F.struct(full_name(name).alias("name"), F.concat(F.lpad(F.hex(keys[name] - F.lit(least[name])), width[name], "0"), tiebreak).alias("key"))
        for name in least
    ]
    ordered = rows.select(F.inline(F.array(*texts))).where("key IS NOT NULL")
    depth = 0
    while active := [x for x in searches.values() if x.size > FEW_ROWS and not x.ended]:
        depth += STEP
        counted = ordered.where(in_parts(active)).groupBy("name", F.substring("key", 1, depth).alias("part")).count()
        inside = {}
        for name, part, size in sorted(tuple(row) for row in counted.collect()):  # at most one row for each continuation of a wanted part
            inside.setdefault((name, part[: depth - STEP]), []).append((part, size))
        for search in active:
            search.narrow(*map(list, zip(*inside[search.name, search.part], strict=True)), depth)
    rest = {}
    for name, key in sorted(tuple(row) for row in ordered.where(in_parts([x for x in searches.values() if not x.ended])).collect()):
        rest.setdefault(name, []).append(key)
    places = {}
    for target, search in searches.items():
        name = target[0][0] if group else target[0]
        first = bisect_left(rest.get(search.name, []), search.part)
        key = search.part if search.ended else rest[search.name][first + search.position - search.before - 1]
        places[target] = (int(key[: width[name]], 16) + least[name], key[width[name] :])
    return counts, places


def around(shares: Mapping[str, float], n: int) -> dict[tuple[str, str], int]:
    """The positions among ``n`` rows between which each quantile lies."""
    low = {label: math.floor(share * (n - 1)) + 1 for label, share in shares.items()}
    return {(label, "low"): at for label, at in low.items()} | {(label, "high"): min(at + 1, n) for label, at in low.items()}


def interpolated(low: float, high: float, share: float, n: int) -> float:
    """The quantile between its two neighbours, as common statistics libraries define it."""
    over = share * (n - 1) % 1
    return high - (high - low) * (1 - over) if over >= 0.5 else low + (high - low) * over


def quantiles(
    rows: DataFrame, keys: Mapping[str, Column], tiebreak: str, shares: Mapping[str, float], units: Mapping[str, int], group: str | None = None
) -> dict[tuple, float]:
    """Linearly interpolated quantiles of each key; a key in ``units`` counts so many parts of one, such as cents.

    Keys without values have no quantile. ``group`` is that of ``select_positions``.
    """
    counts, found = select_positions(rows, keys, tiebreak, lambda _, n: around(shares, n), group)
    value = lambda order, place: found[order, place][0] / units.get(order[0] if group else order, 1)
    return {
        (order, label): interpolated(value(order, (label, "low")), value(order, (label, "high")), share, count)
        for order, count in counts.items()
        for label, share in shares.items()
        if count
    }
