"""Cover trees over pages of unit vectors, and all close pairs between two of them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Bounds on distances give way by this much, so that rounding never decides about a pair.
SLACK = 1e-7

#: Groups of at most so many vectors are compared directly.
LEAF = 64


@dataclass
class CoverTree:
    """Nested balls over the rows of ``points``, reordered so that each ball is a slice of them.

    Ball ``i`` reaches from row ``start[i]`` to ``end[i]``, all within
    ``radius[i]`` of row ``centre[i]``.  The balls inside it follow it
    directly and have half its radius or less; ``after[i]`` is the first ball
    that isn't inside.  A ball without others inside is a leaf.  Several trees
    may follow each other.
    """

    points: np.ndarray
    start: np.ndarray
    end: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    after: np.ndarray

    def inside(self, ball: int) -> list[int]:
        return self._following(ball + 1, self.after[ball])

    def tops(self) -> list[int]:
        """The balls that aren't inside of any other."""
        return self._following(0, len(self.after))

    def _following(self, at: int, end: int) -> list[int]:
        found = []
        while at < end:
            found.append(int(at))
            at = self.after[at]
        return found


def side_by_side(trees: list[CoverTree]) -> CoverTree:
    """The rows of all ``trees``, which stay apart."""
    rows = np.cumsum([0, *(len(t.points) for t in trees)])
    balls = np.cumsum([0, *(len(t.after) for t in trees)])
    moved = [[t.start + r, t.end + r, t.centre + r, t.radius, t.after + b] for t, r, b in zip(trees, rows, balls)]
    return CoverTree(np.concatenate([t.points for t in trees]), *(np.concatenate(part) for part in zip(*moved)))


def distances(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Distances of unit vectors from the unit vector ``to``."""
    return np.sqrt(np.maximum(2 - 2 * (points @ to), 0.0))


def build(points: np.ndarray) -> tuple[np.ndarray, CoverTree]:
    """The order in which the tree takes the rows of ``points``, and the tree."""
    order: list[np.ndarray] = []
    balls: list[list] = []
    placed = 0

    def add(rows: np.ndarray, centre: int, reach: np.ndarray) -> None:
        """Add the ball of ``rows``, whose distances from ``centre`` are ``reach``."""
        nonlocal placed
        ball = [placed, placed + len(rows), centre, float(reach.max()), 0]
        balls.append(ball)
        half = 2.0 ** np.floor(np.log2(ball[3])) / 2 if ball[3] > SLACK else 0.0
        if len(rows) <= LEAF or not half:
            order.append(rows)
            placed += len(rows)
        else:
            # Rows with no other within half of the radius are balls of their own.  Of the rest the
            # ball's own centre comes first, then whatever row the balls so far leave out.
            least = 1 - half * half / 2
            crowded = np.concatenate([(points[part] @ points[rows].T >= least).sum(axis=1) > 1 for part in np.array_split(rows, -(-len(rows) // 512))])
            alone = [rows[~crowded]]
            rows, reach = rows[crowded], reach[crowded]
            while len(rows):
                near = reach <= half
                if near.sum() > 1:
                    add(rows[near], centre, reach[near])
                else:
                    alone.append(rows[near])
                rows = rows[~near]
                if len(rows):
                    centre = int(rows[0])
                    reach = distances(points[rows], points[centre])
                    reach[0] = 0.0
            single = np.concatenate(alone)
            if len(single):
                balls.append([placed, placed + len(single), int(single[0]), 0.0, len(balls) + 1])
                balls[-1][3] = float(distances(points[single], points[single[0]]).max())
                order.append(single)
                placed += len(single)
        ball[4] = len(balls)

    everything = np.arange(len(points))
    add(everything, 0, distances(points, points[0]))
    taken = np.concatenate(order)
    place = np.empty(len(taken), np.int64)
    place[taken] = everything
    start, end, centre, radius, after = (np.array(x) for x in zip(*balls))
    return taken, CoverTree(points[taken], start, end, place[centre], radius, after)


def _leaders(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` rows, the smallest row that links ``a - b`` lead to."""
    least = np.arange(size)
    while len(a):
        low, high = np.minimum(least[a], least[b]), np.maximum(least[a], least[b])
        np.minimum.at(least, high, low)
        while (least[least] != least).any():
            least = least[least]
        open_ = least[a] != least[b]
        a, b = a[open_], b[open_]
    return least


def links(
    first: CoverTree, second: CoverTree | None, cosine: float, tops: list[tuple[int, int]] | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """``(counts, leaders)`` of the rows of both trees, those of ``second`` numbered on.

    Two rows of different trees are linked if their inner product is at least
    ``cosine``; without ``second``, two rows of ``first``.  ``counts`` are the
    links of each row, ``leaders`` the smallest row that links lead to.
    ``tops`` are the pairs of balls to look at, by default the first of each.

    Both trees are walked together.  Pairs of balls too far apart are left
    out, pairs so close that all their rows are linked are counted whole, and
    of others the larger ball is opened.  Only leaves are compared row by row.
    """
    same = second is None
    other = first if same else second
    shift = 0 if same else len(first.points)
    counts = np.zeros(shift + len(other.points), np.int64)
    ends: list[tuple[np.ndarray, np.ndarray]] = []
    limit = np.sqrt(2 - 2 * cosine)
    open_first: dict[int, list[int]] = {}
    open_other = open_first if same else {}
    waiting = [(0, 0)] if tops is None else list(tops)
    while waiting:
        p, q = waiting.pop()
        a, b = slice(first.start[p], first.end[p]), slice(other.start[q], other.end[q])
        one = same and p == q
        apart = 0.0 if one else float(distances(first.points[first.centre[p]], other.points[other.centre[q]]))
        reach = first.radius[p] + other.radius[q]
        if apart - reach > limit + SLACK:
            continue
        if apart + reach < limit - SLACK:
            counts[a] += b.stop - b.start - one
            if not one:
                counts[shift + b.start : shift + b.stop] += a.stop - a.start
            rows_a, rows_b = np.arange(a.start, a.stop), np.arange(b.start, b.stop) + shift
            ends += [(rows_a, np.full(len(rows_a), rows_b[0])), (rows_b, np.full(len(rows_b), rows_a[0]))]
            continue
        if p not in open_first:
            open_first[p] = first.inside(p)
        if q not in open_other:
            open_other[q] = other.inside(q)
        below_p, below_q = open_first[p], open_other[q]
        if one and below_p:
            waiting += [(x, y) for n, x in enumerate(below_p) for y in below_p[n:]]
        elif below_p and (first.radius[p] >= other.radius[q] or not below_q):
            waiting += [(x, q) for x in below_p]
        elif below_q:
            waiting += [(p, y) for y in below_q]
        else:
            for at in range(a.start, a.stop, 1024):  # many single rows may form one leaf
                close = first.points[at : min(at + 1024, a.stop)] @ other.points[b].T >= cosine
                i, j = np.nonzero(close)
                i, j = i + at, j + b.start
                if one:
                    i, j = i[i < j], j[i < j]
                if len(i):
                    counts += np.bincount(i, minlength=len(counts)) + np.bincount(j + shift, minlength=len(counts))
                    ends.append((i, j + shift))
    a, b = (np.concatenate(side) for side in zip(*ends)) if ends else (np.zeros(0, np.int64),) * 2
    return counts, _leaders(len(counts), a, b)
