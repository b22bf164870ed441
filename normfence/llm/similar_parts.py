"""Similar parts of many pairs of shingle sequences, found for all pairs of a batch at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Places of all pairs compared at once: few enough to stay in a core's cache.
_CELLS = 1 << 15
# Pairs numbered at once, which take the upper 12 bits of a 64-bit key.
MOST_PAIRS = 1 << 12

Parts = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _densest_runs(shared: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray]:
    """The run of each row of ``shared`` flags with most hits beyond the wanted ``share``, as ``(start, end)``."""
    gain = np.zeros((len(shared), shared.shape[1] + 1))
    np.cumsum(np.where(shared, 1 - share, -share), axis=1, out=gain[:, 1:])
    lowest = np.minimum.accumulate(gain, axis=1)
    end = (gain - lowest).argmax(axis=1)
    return (gain == lowest[np.arange(len(end)), end][:, None]).argmax(axis=1), end


class _Ranges:
    """Pairs of ranges side by side: a row for each, with the numbers of their shingles.

    No two rows have a number in common. Places behind the end of a range have the number ``none``.
    """

    def __init__(self, own: np.ndarray, other: np.ndarray, ranges: np.ndarray, first: np.ndarray):
        count = first[ranges[0] + 1] - first[ranges[0]]
        self.starts = np.cumsum(count) - count
        self.none = int(count.sum())
        shift = self.starts - first[ranges[0]]
        self.own = self._rows(own, ranges[1], ranges[2], shift)
        self.other = self._rows(other, ranges[3], ranges[4], shift)

    def _rows(self, numbers: np.ndarray, low: np.ndarray, high: np.ndarray, shift: np.ndarray) -> np.ndarray:
        at = low[:, None] + np.arange((high - low).max())
        return np.where(at < high[:, None], numbers[np.minimum(at, len(numbers) - 1)] + shift[:, None], self.none)

    def held(self, rows: np.ndarray) -> np.ndarray:
        """Which numbers occur in ``rows``."""
        found = np.zeros(self.none + 1, bool)
        found[rows] = True
        found[self.none] = False
        return found

    def part(self, rows: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Which numbers occur in ``rows`` from ``start`` to ``end``."""
        at = np.arange(rows.shape[1])
        return self.held(np.where((at >= start[:, None]) & (at < end[:, None]), rows, self.none))

    def counts(self, found: np.ndarray) -> np.ndarray:
        """How many of the numbers of each pair are ``found``."""
        return np.add.reduceat(found[:-1], self.starts, dtype=np.int64)

    def narrowed(self, similarity: float, least: int) -> np.ndarray:
        """The places that may be in a similar part: ``row, start, end, other start, other end``.

        A similar part has few shingles that the other range lacks. Each stretch of ``least`` or more places
        with so few of them comes with the places between which the other range has its shingles.
        """
        room = 1 / similarity - 1
        mine, theirs = self.held(self.own), self.held(self.other)
        flat, width = self.own.ravel(), self.own.shape[1]
        at = np.arange(flat.size)
        first = np.empty(self.none + 1, np.int64)
        first[flat[::-1]] = at[::-1]
        # Each foreign shingle counts once, where it comes first; places behind the end count as foreign.
        shared = theirs[flat]
        foreign = ~shared & ((first[flat] == at) | (flat == self.none))
        shared, foreign = shared.reshape(self.own.shape), foreign.reshape(self.own.shape)
        total = np.zeros((len(shared), width + 1), np.int64)
        np.cumsum(foreign, axis=1, out=total[:, 1:])
        few = (total[:, least:] - total[:, :-least]).min(axis=1) <= self.counts(mine & theirs) * room + 1e-6

        # The last place up to which a stretch can reach, from each place where shared shingles begin.
        spare = np.zeros(total.shape)
        np.cumsum(shared * room - foreign, axis=1, out=spare[:, 1:])
        begins = shared & few[:, None]
        begins[:, 1:] &= ~shared[:, :-1]
        row, start = np.nonzero(begins)
        apart = np.arange(len(spare)) * (4.0 * (width + 1) * (1 + room))
        falling = apart[:, None] - np.maximum.accumulate(spare[:, ::-1], axis=1)[:, ::-1]
        reach = np.searchsorted(falling.ravel(), apart[row] - spare[row, start] + 1e-6, "right") - 1 - row * (width + 1)
        reach = np.minimum(reach, np.count_nonzero(self.own != self.none, axis=1)[row])
        long = reach - start >= least
        row, start, reach = row[long], start[long], reach[long]
        if not len(row):
            return np.empty((5, 0), np.int64)
        reached = np.maximum.accumulate(row * (width + 1) + reach)
        new = np.flatnonzero(np.append(True, (row * (width + 1) + start)[1:] > reached[:-1]))
        row, start, end = row[new], start[new], reached[np.append(new[1:], len(reached)) - 1] - row[new] * (width + 1)

        others = self.other.ravel()
        column = np.tile(np.arange(self.other.shape[1]), len(self.other))
        lowest, highest = np.full(self.none + 1, self.other.shape[1]), np.full(self.none + 1, -1)
        lowest[others[::-1]] = column[::-1]
        highest[others] = column
        lowest[self.none], highest[self.none] = self.other.shape[1], -1
        bounds = np.stack([row * width + start, row * width + end], axis=1).ravel()
        numbers = np.append(flat, self.none)
        return np.stack([
            row, start, end,
            np.minimum.reduceat(lowest[numbers], bounds)[::2], np.maximum.reduceat(highest[numbers], bounds)[::2] + 1,
        ])

    def split(self, chosen: np.ndarray) -> np.ndarray:
        """The ``chosen`` rows cut at the widest gap between aligned shingles: ``row, start, end, other start, other end``.

        Of several places at which the other range has a shingle, the one that best continues the nearest
        unrepeated shingles counts.
        """
        own, other = self.own[chosen], self.other[chosen]
        width = other.shape[1]
        theirs = other.ravel()
        order = np.argsort(theirs, kind="stable")
        column = order % width
        counts = np.bincount(theirs, minlength=self.none + 1)
        before = np.cumsum(counts) - counts
        counts[self.none] = 0
        row, place = np.nonzero(counts[own] > 0)
        if not len(row):
            return np.empty((5, 0), np.int64)
        number = own[row, place]
        found = column[before[number]]
        sure, unsure = np.flatnonzero(counts[number] == 1), np.flatnonzero(counts[number] > 1)
        if len(sure) and len(unsure):
            keys = theirs[order] * width + column
            lowest, highest = before[number[unsure]], before[number[unsure]] + counts[number[unsure]] - 1
            near = np.searchsorted(sure, unsure)
            guides = [sure[np.clip(near - 1, 0, None)], sure[np.minimum(near, len(sure) - 1)]]
            usable = [(near > 0) & (row[guides[0]] == row[unsure]), (near < len(sure)) & (row[guides[1]] == row[unsure])]
            expected = [place[unsure] + found[g] - place[g] for g in guides]
            options, distances = [], []
            for wanted in expected:
                after = np.searchsorted(keys, number[unsure] * width + np.clip(wanted, 0, width - 1))
                for at in (after - 1, after):
                    option = column[np.clip(at, lowest, highest)]
                    gaps = [np.where(use, np.abs(option - e), np.iinfo(np.int64).max // width) for e, use in zip(expected, usable)]
                    options.append(option)
                    distances.append(np.minimum(*gaps))
            best = np.argmin(np.stack(distances) * width + np.stack(options), axis=0)
            guided = usable[0] | usable[1]
            found[unsure[guided]] = np.stack(options)[best, np.arange(len(unsure))][guided]
        gap = np.maximum(np.diff(place), np.abs(np.diff(found)))
        gap[np.diff(row) != 0] = 0
        # The widest gap of each row, the first of equal ones.
        ranked = np.lexsort((np.arange(len(gap)), -gap, row[1:]))
        widest = ranked[np.concatenate([[True], np.diff(row[1:][ranked]) != 0])] if len(gap) else ranked
        widest = widest[gap[widest] > 1] + 1
        starts = np.unique(np.concatenate([[0], np.flatnonzero(np.diff(row)) + 1, widest]))
        ends = np.append(starts[1:], len(row)) - 1
        lowest, highest = np.minimum.reduceat(found, starts), np.maximum.reduceat(found, starts)
        pieces = np.stack([chosen[row[starts]], place[starts], place[ends] + 1, lowest, highest + 1])
        return pieces[:, np.isin(row[starts], row[widest])]


def _pieces(ranges: np.ndarray, least: int) -> Iterator[np.ndarray]:
    """``ranges`` of ``least`` or more places, those of about the same length together."""
    sizes = np.stack([ranges[2] - ranges[1], ranges[4] - ranges[3]])
    long = sizes.min(axis=0) >= least
    ranges, size = ranges[:, long], sizes.max(axis=0)[long]
    order = np.argsort(size, kind="stable")
    ranges, size = ranges[:, order], size[order]
    at = 0
    while at < len(size):
        near = size[at : at + max(1, _CELLS // int(size[at]))]
        end = at + max(1, int(np.count_nonzero(near * np.arange(1, len(near) + 1) <= _CELLS)))
        yield ranges[:, at:end]
        at = end


def _search(own: np.ndarray, other: np.ndarray, ranges: np.ndarray, first: np.ndarray, similarity: float, least: int) -> Iterator[Parts]:
    """Similar parts within ``ranges``, which are columns of ``pair, start, end, other start, other end``."""
    swap = [0, 3, 4, 1, 2]
    while ranges.shape[1]:
        for a, b in ((own, other), (other, own)):
            narrowed = [np.empty((5, 0), np.int64)]
            for piece in _pieces(ranges, least):
                row, *places = _Ranges(a, b, piece, first).narrowed(similarity, least)
                narrowed.append(np.stack([piece[0, row], *(p + piece[k, row] for p, k in zip(places, (1, 1, 3, 3)))]))
            ranges = np.concatenate(narrowed, axis=1)[swap]
        waiting = [np.empty((5, 0), np.int64)]
        for piece in _pieces(ranges, least):
            found, left = _compare(own, other, piece, first, similarity, least)
            yield from found
            waiting += left
        ranges = np.concatenate(waiting, axis=1)


def _compare(own: np.ndarray, other: np.ndarray, ranges: np.ndarray, first: np.ndarray, similarity: float, least: int):
    """Similar parts of ``ranges``, at most one in each, and the ranges that are still to be searched."""
    found, waiting = [], []
    for share in (similarity / 2, similarity, 0.99):
        rows = _Ranges(own, other, ranges, first)
        a, b = _densest_runs(rows.held(rows.other)[rows.own], share)
        ours = rows.part(rows.own, a, b)
        c, d = _densest_runs(ours[rows.other], share)
        theirs = rows.part(rows.other, c, d)
        common, union = rows.counts(ours & theirs), rows.counts(ours | theirs)
        similar = (np.minimum(b - a, d - c) >= least) & (common >= similarity * union)
        pair, low, high, other_low, other_high = ranges[:, similar]
        a, b, c, d = a[similar] + low, b[similar] + low, c[similar] + other_low, d[similar] + other_low
        found.append((np.stack([pair, a, b, c, d]), common[similar] / union[similar]))
        waiting += [np.stack([pair, low, a, other_low, other_high]), np.stack([pair, b, high, other_low, other_high])]
        if similar.all():
            return found, waiting
        if share < 0.99:
            ranges = ranges[:, ~similar]
    row, start, end, other_start, other_end = rows.split(np.flatnonzero(~similar))
    pair, low, _, other_low, _ = ranges[:, row]
    waiting.append(np.stack([pair, low + start, low + end, other_low + other_start, other_low + other_end]))
    return found, waiting


def similar_parts(
    own: np.ndarray, own_ends: np.ndarray, other: np.ndarray, other_ends: np.ndarray, similarity: float, least: int, both: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Parts of pairs of shingle sequences that are similar enough.

    All sequences stand one behind the other in ``own`` and ``other``, up to their ends; there are at most
    ``MOST_PAIRS`` pairs. Returns columns of ``pair, start, end, other start, other end``, and the similarities.

    The longest well-shared part is tried first, then parts with fewer gaps; what lies before and
    after a part is searched again. If none is similar enough, the sequences are split at the widest
    gap between aligned shingles in either of them, and both pieces are searched. With ``both``, what
    is then left of the other sequence, which may have a passage twice, is searched as well.
    """
    pairs = np.arange(len(own_ends))
    own_starts, other_starts = np.append(0, own_ends[:-1]), np.append(0, other_ends[:-1])
    of_pair = np.concatenate([np.repeat(pairs, own_ends - own_starts), np.repeat(pairs, other_ends - other_starts)]).astype(np.uint64)
    keys = (of_pair << np.uint64(52)) | (np.concatenate([own, other]).astype(np.uint64) >> np.uint64(12))
    known, numbers = np.unique(keys, return_inverse=True)
    first = np.searchsorted(known >> np.uint64(52), np.arange(len(pairs) + 1).astype(np.uint64))
    ours, theirs = numbers[: len(own)], numbers[len(own) :]

    found = list(_search(ours, theirs, np.stack([pairs, own_starts, own_ends, other_starts, other_ends]), first, similarity, least))
    if both:
        # Sequences follow each other, so each one's end also is where the next one is searched from.
        c = np.concatenate([*(parts[3] for parts, _ in found), other_ends])
        d = np.concatenate([*(parts[4] for parts, _ in found), other_ends])
        pair = np.concatenate([*(parts[0] for parts, _ in found), pairs])
        order = np.lexsort((d, c))
        c, d, pair = c[order], d[order], pair[order]
        reached = np.append(0, np.maximum.accumulate(d)[:-1])
        rest = np.stack([pair, reached, c, own_starts[pair], own_ends[pair]])
        swapped = _search(theirs, ours, rest, first, similarity, least)
        found += [(parts[[0, 3, 4, 1, 2]], alike) for parts, alike in swapped]
    parts = np.concatenate([np.empty((5, 0), np.int64), *(parts for parts, _ in found)], axis=1)
    parts[1:3] -= own_starts[parts[0]]
    parts[3:5] -= other_starts[parts[0]]
    return parts, np.concatenate([np.empty(0), *(alike for _, alike in found)])


def shared_parts(own: np.ndarray, other: np.ndarray, similarity: float, least: int) -> Iterator[tuple[int, int, int, int, float]]:
    """Similar parts of two shingle sequences: ``(start, end, other start, other end, similarity)``."""
    parts, alike = similar_parts(own, np.array([len(own)]), other, np.array([len(other)]), similarity, least, both=False)
    yield from zip(*parts[1:].tolist(), alike.tolist())
