"""Suffix trees of number sequences, and how far two suffixes agree in constant time."""

from __future__ import annotations

import numpy as np

END = 0


class SuffixTree:
    """Ukkonen's suffix tree of a sequence of positive numbers, built from left to right.

    ``children`` maps, for each node, the first number of an edge to the node it leads to; ``start`` and
    ``end`` give the edge into a node, and ``suffix`` the start of a leaf's suffix (-1 for inner nodes). The sequence is
    closed with ``END``, which is smaller than every other number.
    """

    def __init__(self, numbers: list[int]) -> None:
        self.text = text = [*numbers, END]
        open_end = len(text)
        self.children = children = [{}]
        self.start, self.end, self.suffix = start, end, suffix = [0], [0], [-1]
        link = [0]
        node = edge = length = waiting = 0
        for i, number in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = i
                below = children[node].get(text[edge])
                if below is None:
                    children[node][text[edge]] = len(start)
                    parent = node
                else:
                    size = min(end[below], i + 1) - start[below]
                    if length >= size:
                        edge += size
                        length -= size
                        node = below
                        continue
                    split = start[below] + length
                    if text[split] == number:
                        if unlinked:
                            link[unlinked] = node
                        length += 1
                        break
                    parent = len(start)
                    children[node][text[edge]] = parent
                    children.append({text[split]: below, number: parent + 1})
                    start.append(start[below])
                    end.append(split)
                    suffix.append(-1)
                    link.append(0)
                    start[below] = split
                children.append({})
                start.append(i)
                end.append(open_end)
                suffix.append(i - waiting + 1)
                link.append(0)
                if unlinked:
                    link[unlinked] = parent
                unlinked = parent if below is not None else 0
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1

    def tour(self, falling: bool = False) -> tuple[list[int], list[int]]:
        """Walk around the tree; the depth at every leaf and every return to an inner node, and where each suffix comes.

        Suffixes come in lexicographic order, or in that of the reversed alphabet if ``falling``;
        a suffix comes before those it begins in both.
        """
        children, start, end, suffix = self.children, self.start, self.end, self.suffix
        depth = [0] * len(start)
        walked: list[int] = []
        place = [0] * len(self.text)
        stack = [0]
        while stack:
            node = stack.pop()
            if node < 0:
                walked.append(~node)
            elif suffix[node] >= 0:
                place[suffix[node]] = len(walked)
                walked.append(depth[node])
            else:
                here = depth[node]
                numbers = sorted(children[node], reverse=not falling)
                if falling and numbers[0] == END:
                    numbers = [*numbers[1:], END]
                for number in numbers:
                    below = children[node][number]
                    depth[below] = here + end[below] - start[below]
                    stack += (below, ~here)
                stack.pop()
        return walked, place


class CommonPrefixes:
    """Length of the longest common prefix of any two suffixes: the depth of their lowest common ancestor.

    It is the least depth on the walk between the two leaves. The walk is cut into
    blocks; least values from each place to both ends of its block, and over every
    power of two of blocks, answer each question with a few look-ups.
    """

    BLOCK = 32

    def __init__(self, tree: SuffixTree) -> None:
        walked, place = tree.tour()
        self.place = np.array(place)
        most = len(tree.text)
        depths = np.full((-(-len(walked) // self.BLOCK), self.BLOCK), most, np.int32)
        depths.ravel()[: len(walked)] = walked
        self.depths = depths.ravel()
        self.before = np.minimum.accumulate(depths, axis=1).ravel()
        self.after = np.minimum.accumulate(depths[:, ::-1], axis=1)[:, ::-1].ravel()
        self.levels = [depths.min(axis=1)]
        while (width := 1 << (len(self.levels) - 1)) * 2 <= len(depths):
            last = self.levels[-1]
            self.levels.append(np.minimum(last[:-width], last[width:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For suffixes starting at ``a`` and ``b``, which must differ pair by pair."""
        one, two = self.place[a], self.place[b]
        first, last = np.minimum(one, two), np.maximum(one, two)
        found = np.minimum(self.after[first], self.before[last])
        left, right = first // self.BLOCK + 1, last // self.BLOCK
        for level, least in enumerate(self.levels):
            at = np.flatnonzero((right - left >> level) == 1)
            inner = np.minimum(least[left[at]], least[right[at] - (1 << level)])
            found[at] = np.minimum(found[at], inner)
        same = np.flatnonzero(left > right)
        found[same] = self.depths[first[same]]
        for step in range(1, self.BLOCK):
            same = same[first[same] + step <= last[same]]
            found[same] = np.minimum(found[same], self.depths[first[same] + step])
        return found
