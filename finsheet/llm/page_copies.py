"""Find a page's nearest non-duplicate neighbours, skipping any number of duplicates in between."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import islice
from operator import itemgetter

DUPLICATE_OVERLAP_THRESHOLD = 0.8


def is_duplicate_page(page: dict, other: dict) -> bool:
    """Return whether ``other`` contains all of the page's text, or most of it if the titles match, in any order."""
    other_hashes = set(other["hashes"])
    overlap_size = sum(
        size
        for line_hash, size in zip(page["hashes"], page["sizes"])
        if line_hash in other_hashes
    )
    return overlap_size >= sum(page["sizes"]) * (
        DUPLICATE_OVERLAP_THRESHOLD if page["title"] == other["title"] else 1
    )


def get_common_content(pages: list[dict]) -> dict:
    """Return the title and line hashes shared by all ``pages``. If these duplicate a page, so does every input page."""
    titles = {page["title"] for page in pages}
    common_hashes = set(pages[0]["hashes"]).intersection(
        *(page["hashes"] for page in pages[1:])
    )
    return {
        "title": titles.pop() if len(titles) == 1 else None,
        "hashes": list(common_hashes),
    }


class PageNeighbourIndex:
    """Index of one host's pages, or of the common content of each of its slices, sorted by ``key``."""

    def __init__(
        self, pages: Iterable[dict], key: tuple[str, ...] = ("place", "digest")
    ):
        self._key = itemgetter(*key)
        self.pages = sorted(pages, key=self._key)
        self._backward, self._forward = _GallopingSearch(
            self.pages[::-1]
        ), _GallopingSearch(self.pages)

    def different(self, page: dict, limit: int) -> list[list[dict]]:
        """Return the non-duplicate neighbours before and after ``page``, nearest first, up to ``limit`` per side."""
        left, right = (
            bisect(self.pages, self._key(page), key=self._key)
            for bisect in (bisect_left, bisect_right)
        )
        sides = self._backward.different(
            page, len(self.pages) - left
        ), self._forward.different(page, right)
        return [list(islice(side, limit)) for side in sides]


class _GallopingSearch:
    """Skips runs of duplicates in doubling strides, testing the common content of the pages in each stride."""

    def __init__(self, pages: list[dict]):
        self._pages, self._cores = pages, {}

    def different(self, page: dict, index: int) -> Iterator[dict]:
        stride = 1
        while index < len(self._pages):
            if is_duplicate_page(page, self._core(index, stride)):
                index += stride
                stride *= 1 if index % (2 * stride) else 2
            elif stride > 1:
                stride //= 2
            else:
                yield self._pages[index]
                index += 1

    def _core(self, index: int, stride: int) -> dict:
        if stride == 1:
            return self._pages[index]
        if (index, stride) not in self._cores:
            half_starts = range(
                index, min(index + stride, len(self._pages)), stride // 2
            )
            self._cores[index, stride] = get_common_content(
                [self._core(start, stride // 2) for start in half_starts]
            )
        return self._cores[index, stride]
