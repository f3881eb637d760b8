"""Online best-fit bin packing in bounded space.

See Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First" (2001).
"""

from collections import defaultdict
from itertools import count


class OpenBins:
    """Best-fit packer that keeps at most ``limit`` bins of size ``capacity`` open.

    Free space is tracked in a bitset where bit ``n`` is set if an open bin has exactly ``n`` free.
    The lowest set bit gives the fullest bin or, after shifting by an item's length, the best fit.
    """

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._free_spaces = 0
        self._bins_by_free_space = defaultdict(list)
        self._open = 0
        self._numbers = count()

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to the best-fitting bin and return the bin id and the item's offset.

        If no bin fits, open a new one, first closing the fullest if the limit would be exceeded.
        """
        if not 0 < length <= self._capacity:
            raise ValueError(f"cannot pack a length of {length} into {self._capacity}")
        if candidate_bits := self._free_spaces >> length:
            free_space = length + _lowest_bit(candidate_bits)
            bin_id = self._take(free_space)
        else:
            if self._open == self._limit and length < self._capacity:
                self._take(_lowest_bit(self._free_spaces))
            bin_id = next(self._numbers)
            free_space = self._capacity
        if remaining := free_space - length:
            self._bins_by_free_space[remaining].append(bin_id)
            self._free_spaces |= 1 << remaining
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_free_space[free_space]
        if len(bins) == 1:
            self._free_spaces ^= 1 << free_space
        self._open -= 1
        return bins.pop()


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
