"""Ordered sets of places that can be united."""

from __future__ import annotations

from bisect import bisect_right

#: Places in a block before it is halved; adding a place moves at most so many others.
BLOCK_PLACES = 2048


class OrderedPlaces:
    """Ascending numbers, kept in blocks."""

    __slots__ = ("blocks", "firsts", "size")

    def __init__(self, place: int):
        self.blocks, self.firsts, self.size = [[place]], [place], 1

    def __iter__(self):
        for block in self.blocks:
            yield from block

    def around(self, place: int) -> tuple[int | None, int | None]:
        """The nearest members before and after a place that is none."""
        at = bisect_right(self.firsts, place) - 1
        if at < 0:
            return None, self.firsts[0]
        block = self.blocks[at]
        i = bisect_right(block, place)
        if i < len(block):
            return block[i - 1], block[i]
        return block[-1], self.firsts[at + 1] if at + 1 < len(self.firsts) else None

    def add(self, place: int) -> None:
        at = max(0, bisect_right(self.firsts, place) - 1)
        block = self.blocks[at]
        block.insert(bisect_right(block, place), place)
        self.firsts[at] = block[0]
        self.size += 1
        if len(block) > BLOCK_PLACES:
            half = len(block) // 2
            self.blocks[at : at + 1] = [block[:half], block[half:]]
            self.firsts[at : at + 1] = [block[0], block[half]]

    def unite(self, other: OrderedPlaces) -> list[tuple[int, int]]:
        """Take in the places of another set, which has none in common with this one.

        Returns the pairs that are neighbours now and came from different sets.
        """
        pairs, last, places = [], None, [*other, None]
        for place, following in zip(places, places[1:]):
            before, after = self.around(place)
            if before is not None and before != last:
                pairs.append((before, place))
            if after is not None and (following is None or after < following):
                pairs.append((place, after))
            self.add(place)
            last = place
        return pairs
