"""Extract the main text of web pages by diffing each page against its nearest neighbours in URL order.

Pages on the same host with adjacent paths share a template. Their lines are aligned by longest common subsequence
(LCS), and the shared lines are removed. Where available, markup handles two cases that a diff cannot: marked-up
boilerplate is removed even if it varies between pages (a rotating advert), and prose in the marked-up article is kept
even if a neighbour also contains it (a licence line).

Pages are parsed once and deduplicated per host. Only their outlines (line hashes and sizes) are paired, and these are
range-partitioned by URL into slices, so a large host spans many tasks. Each slice also receives a few pages from just
beyond its boundaries. If a page's duplicates extend past that overlap, the search continues in the host's other
slices, so its neighbours do not depend on the slice boundaries. The results are then joined back to every page's lines.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched, chain, groupby, zip_longest
from operator import itemgetter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    lower,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest, xxh128_digest

from finsheet.llm.batches import iter_bounded_slices, sanitize_text
from finsheet.llm.html_lines import LineRole, extract_page_lines
from finsheet.llm.page_copies import PageNeighbourIndex, get_common_content
from finsheet.operators.lookup import Lookup
from finsheet.session import materialize, ship_library, union_all

NUM_NEIGHBOURS = 2
"""Each page is aligned with its nearest non-duplicate neighbour, plus a second to confirm the template lines."""
SAMPLE_PER_SLICE = 128
MAX_SAMPLE_SIZE = 1_000_000
SLICES_PER_PARTITION = 4
PAGES_PER_BATCH = 256
LINES_PER_STRIP = 8192

_URL_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
_OUTLINE_SCHEMA = "digest binary, place string, path string, page_id bigint, title bigint, hashes array<bigint>"
_PAGE_SCHEMA = f"{_OUTLINE_SCHEMA}, host string, roles binary, sizes array<int>"
_PARSED_SCHEMA = f"{_PAGE_SCHEMA}, url string, lines array<string>"
_SLICED_SCHEMA = f"{_PAGE_SCHEMA}, slice int, is_own boolean"
_PAIRED_SCHEMA = f"digest binary, nearest_page_id bigint, shared_lines int, keeps array<boolean>, seeker struct<{_SLICED_SCHEMA}>"


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main ``text`` and its length ``n_chars`` for each (``page_id``, ``url``, ``html``) row.

    Text blocks are separated by a blank line. ``nearest_page_id`` is the neighbour the page was aligned with,
    ``shared_lines`` counts the lines matched there, and ``deleted_lines`` counts those removed solely because they
    matched. Any number of duplicates are skipped when choosing neighbours, and identical pages on a host all get the
    result of the first in URL order. Extraction relies on markup alone if the host has no non-duplicate page, or if
    the URL is null or has no host.

    Null or empty HTML gives an empty string. Duplicate rows and null ids are preserved; other columns are ignored.
    """
    host = lower(regexp_extract(sanitize_text("url"), _URL_PATTERN, 1))
    path = regexp_extract(sanitize_text("url"), _URL_PATTERN, 2)
    sort_key = concat_ws("\x01", host, path, F.hex(xxhash64("url", "page_id")))
    columns = {
        "place": sort_key,
        "host": host,
        "path": path,
        "page_id": col("page_id").cast("long"),
    }
    columns |= {
        "url": make_valid_utf8(col("url").cast("string")),
        "html": sanitize_text("html"),
    }
    keyed_pages = pages.select([column.alias(name) for name, column in columns.items()])
    schema = _ddl_to_arrow_schema(_PARSED_SCHEMA)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_bounded_slices(batch["html"]):
                yield pa.RecordBatch.from_pylist(
                    [_parse_page(page) for page in batch[row_slice].to_pylist()], schema
                )

    ship_library(pages.sparkSession)
    parsed = materialize(
        keyed_pages.mapInArrow(parse_partition, _PARSED_SCHEMA).withColumn(
            "row_id", monotonically_increasing_id()
        )
    )
    result_columns = {
        name: name for name in ("nearest_page_id", "shared_lines", "keeps")
    }
    paired = Lookup(_pair_pages(_deduplicate_pages(parsed)), "digest").attach(
        parsed, "digest", ["row_id"], **result_columns
    )
    paired = paired.withColumn(
        "kept", expr("filter(lines, (line, at) -> coalesce(get(keeps, at), true))")
    )
    return paired.withColumn("text", array_join("kept", "\n\n")).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "nearest_page_id",
        "coalesce(shared_lines, 0) AS shared_lines",
        "size(lines) - size(kept) AS deleted_lines",
    )


def longest_common_subsequence(left: list[int], right: list[int]) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence with ``right``, in linear memory (Hirschberg)."""
    common_lines = set(left) & set(right)
    indices = [i for i, line in enumerate(left) if line in common_lines]
    a, b = [left[i] for i in indices], [line for line in right if line in common_lines]
    prefix_len = len(commonprefix([a, b]))
    suffix_len = len(commonprefix([a[prefix_len:][::-1], b[prefix_len:][::-1]]))
    a, b, middle = (
        a[prefix_len : len(a) - suffix_len],
        b[prefix_len : len(b) - suffix_len],
        [],
    )
    if len(a) == 1:
        middle = [0] if a[0] in b else []
    elif a and b:
        split_a = len(a) // 2
        split_b = int(
            (
                _compute_lcs_lengths(a[:split_a], b)
                + _compute_lcs_lengths(a[split_a:][::-1], b[::-1])[::-1]
            ).argmax()
        )
        middle = longest_common_subsequence(a[:split_a], b[:split_b]) + [
            split_a + i for i in longest_common_subsequence(a[split_a:], b[split_b:])
        ]
    return (
        indices[:prefix_len]
        + [indices[prefix_len + i] for i in middle]
        + indices[len(indices) - suffix_len :]
    )


def _compute_lcs_lengths(a: list[int], b: list[int]) -> np.ndarray:
    """Return the LCS length of ``a`` and each prefix of ``b``.

    Consecutive lengths differ by 0 or 1, so they are stored as a bit vector that is updated with one addition per line
    of ``a`` (Crochemore et al., IPL 2001). ``b`` is processed in strips to bound the size of the bit masks.
    """
    deltas, carries = [0], [0] * len(a)
    for strip in batched(b, LINES_PER_STRIP):
        masks = dict.fromkeys(strip, 0)
        for i, line in enumerate(strip):
            masks[line] |= 1 << i
        bit_vector = full_mask = (1 << len(strip)) - 1
        for row, line in enumerate(a):
            matched = bit_vector & masks.get(line, 0)
            total = bit_vector + matched + carries[row]
            bit_vector, carries[row] = (
                total | (bit_vector ^ matched)
            ) & full_mask, total >> len(strip)
        deltas += [bit == "0" for bit in reversed(f"{bit_vector:0{len(strip)}b}")]
    return np.cumsum(deltas)


def _deduplicate_pages(parsed: DataFrame) -> DataFrame:
    """Return the outlines of pages that have a host, keeping the first page in URL order for each ``digest``."""
    outlines = parsed.where("host != ''").drop("url", "lines")
    digest_stats = outlines.groupBy("digest").agg(
        min_by("row_id", "place").alias("first_id"), count("*").alias("copies")
    )
    duplicate_lookup = Lookup(
        materialize(digest_stats.where("copies > 1").drop("copies")), "digest"
    )
    with_first_id = duplicate_lookup.attach(
        outlines, "digest", ["row_id"], first_id="first_id"
    )
    return with_first_id.where("row_id = coalesce(first_id, row_id)").drop(
        "row_id", "first_id"
    )


def _pair_pages(outlines: DataFrame) -> DataFrame:
    """Return ``nearest_page_id``, ``shared_lines`` and the ``keeps`` line mask (null keeps all) per ``digest``."""
    samples_per_slice = SAMPLE_PER_SLICE
    sampled_keys = outlines.sparkSession.sparkContext.broadcast(
        _sample_sort_keys(outlines)
    )
    last_slice_id = len(sampled_keys.value) // samples_per_slice

    def pair_slice(pages: list[dict]) -> Iterator[dict]:
        slice_id = pages[0]["slice"]
        sort_key = itemgetter("place")
        first_host = min(pages, key=sort_key)["host"]
        last_host = max(pages, key=sort_key)["host"]
        for host, host_pages in _group_by_host(pages):
            neighbour_index = PageNeighbourIndex(host_pages)
            host_continues = [
                host == first_host and slice_id > 0,
                host == last_host and slice_id < last_slice_id,
            ]
            pages_with_text = (
                page
                for page in neighbour_index.pages
                if page["is_own"] and any(page["sizes"])
            )
            yield from (
                _align_with_neighbours(page, neighbour_index, host_continues)
                for page in pages_with_text
            )

    sliced = _map_pages(
        outlines,
        lambda page: _assign_to_slices(page, sampled_keys.value, samples_per_slice),
        _SLICED_SCHEMA,
    )
    results = [
        materialize(_map_groups(sliced.groupBy("slice"), pair_slice, _PAIRED_SCHEMA))
    ]
    if not (unresolved := _get_unresolved_pages(results[0])).isEmpty():
        results += _pair_across_slices(unresolved, sliced.where("is_own"))
    return union_all(results).where("seeker IS NULL").drop("seeker")


def _get_unresolved_pages(paired: DataFrame) -> DataFrame:
    return paired.where("seeker IS NOT NULL").select("seeker.*")


def _pair_across_slices(unresolved: DataFrame, pages: DataFrame) -> Iterator[DataFrame]:
    """Widen the search until every page is resolved, skipping slices whose common content duplicates the page.

    Only hosts at slice boundaries have unresolved pages, so the broadcast holds just a few common-content summaries
    per slice, regardless of the number of hosts.
    """
    pages = materialize(
        pages.join(broadcast(unresolved.select("host").distinct()), "host", "semi")
    )
    summary_ddl = "host string, slice int, title bigint, hashes array<bigint>"
    summaries = _map_groups(
        pages.groupBy("host", "slice"),
        lambda group: [group[0] | get_common_content(group)],
        summary_ddl,
    )
    index_by_host = {
        host: PageNeighbourIndex(group, ("slice",))
        for host, group in _group_by_host(summaries.toArrow().to_pylist())
    }
    broadcast_indexes = pages.sparkSession.sparkContext.broadcast(index_by_host)

    def route_to_slices(search_width: int, page: dict) -> Iterator[dict]:
        sides = broadcast_indexes.value[page["host"]].different(page, search_width + 1)
        target_slices = [
            page["slice"],
            *(summary["slice"] for side in sides for summary in side[:search_width]),
        ]
        yield page | {
            "visits": target_slices,
            "goes_on": [len(side) > search_width for side in sides],
        }

    def align_page(page: dict) -> Iterator[dict]:
        yield _align_with_neighbours(
            page, PageNeighbourIndex(page["others"]), page["goes_on"]
        )

    search_width = NUM_NEIGHBOURS
    while not unresolved.isEmpty():
        routed = _map_pages(
            unresolved,
            partial(route_to_slices, search_width),
            f"{_SLICED_SCHEMA}, visits array<int>, goes_on array<boolean>",
        )
        paired = materialize(
            _map_pages(
                _find_neighbours_in_slices(materialize(routed), pages),
                align_page,
                _PAIRED_SCHEMA,
            )
        )
        yield paired
        unresolved, search_width = _get_unresolved_pages(paired), 4 * search_width


def _find_neighbours_in_slices(routed: DataFrame, pages: DataFrame) -> DataFrame:
    """Add an ``others`` column with the page's nearest non-duplicate neighbours from each slice in ``visits``.

    Each cogroup pairs one source slice with one target slice, which avoids skew at the end of a long run of duplicates.
    """
    output_ddl = f"digest binary, others array<struct<{_OUTLINE_SCHEMA}>>"
    schema = _ddl_to_arrow_schema(output_ddl)
    group_keys = ["host", "visited", "slice"]

    def find_neighbours(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        neighbour_index = PageNeighbourIndex(candidates.to_pylist())
        rows = [
            page
            | {"others": [*chain(*neighbour_index.different(page, NUM_NEIGHBOURS))]}
            for page in queries.to_pylist()
        ]
        return pa.Table.from_pylist(rows, schema)

    queries = routed.withColumn("visited", explode("visits")).drop("visits")
    candidates = pages.withColumnRenamed("slice", "visited").join(
        queries.select(group_keys).distinct(), ["host", "visited"]
    )
    neighbours = (
        queries.groupBy(group_keys)
        .cogroup(materialize(candidates).groupBy(group_keys))
        .applyInArrow(find_neighbours, output_ddl)
    )
    return routed.join(
        neighbours.groupBy("digest").agg(
            flatten(collect_list("others")).alias("others")
        ),
        "digest",
    )


def _group_by_host(pages: list[dict]) -> Iterator[tuple[str, Iterator[dict]]]:
    return groupby(sorted(pages, key=itemgetter("host")), itemgetter("host"))


def _ddl_to_arrow_schema(columns: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(columns))


def _map_pages(
    pages: DataFrame, func: Callable[[dict], Iterable[dict]], columns: str
) -> DataFrame:
    schema = _ddl_to_arrow_schema(columns)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch.slice(offset, PAGES_PER_BATCH)
            for batch in batches
            for offset in range(0, len(batch), PAGES_PER_BATCH)
        )
        for sub_batch in sub_batches:
            yield pa.RecordBatch.from_pylist(
                [row for page in sub_batch.to_pylist() for row in func(page)], schema
            )

    return pages.mapInArrow(process_partition, columns)


def _map_groups(
    groups: GroupedData, func: Callable[[list[dict]], Iterable[dict]], columns: str
) -> DataFrame:
    schema = _ddl_to_arrow_schema(columns)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(list(func(group.to_pylist())), schema)

    return groups.applyInArrow(process_group, columns)


def _sample_sort_keys(pages: DataFrame) -> list[str]:
    """Return a sorted sample of sort keys, sized by the shuffle partition count. It affects only the partitioning."""
    num_partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = min(
        num_partitions * SLICES_PER_PARTITION * SAMPLE_PER_SLICE, MAX_SAMPLE_SIZE
    )
    fraction = min(1.0, sample_size / max(pages.count(), 1))
    return sorted(
        set(
            pages.select("place")
            .sample(fraction, seed=0)
            .toArrow()["place"]
            .to_pylist()
        )
    )


def _assign_to_slices(
    page: dict, sampled_keys: list[str], samples_per_slice: int
) -> Iterator[dict]:
    """Yield the page for its own slice and for any adjacent slice fewer than ``NUM_NEIGHBOURS`` sampled keys away."""
    left = bisect_left(sampled_keys, page["place"])
    right = bisect_right(sampled_keys, page["place"])
    own_slice_id = right // samples_per_slice
    for slice_id in {
        own_slice_id,
        max(left - NUM_NEIGHBOURS, 0) // samples_per_slice,
        (right + NUM_NEIGHBOURS) // samples_per_slice,
    }:
        yield page | {"slice": slice_id, "is_own": slice_id == own_slice_id}


def _parse_page(page: dict) -> dict:
    """Parse the HTML and hash every line for alignment. Only non-boilerplate lines keep their text and size."""
    title, lines = extract_page_lines(page.pop("html"))
    content = {
        "title": _hash_text(title),
        "hashes": [_hash_text(text) for text, _ in lines],
        "roles": bytes(role for _, role in lines),
    }
    return {
        **page,
        **content,
        "digest": xxh128_digest(repr((page["host"], content)).encode()),
        "sizes": [len(text) * (role != LineRole.CHROME) for text, role in lines],
        "lines": [text for text, role in lines if role != LineRole.CHROME],
    }


def _hash_text(text: str) -> int:
    return xxh64_intdigest(text.encode()) >> 1


def _common_path_prefix(page: dict, other: dict) -> str:
    return commonprefix([page["path"], other["path"]])


def _align_with_neighbours(
    page: dict, neighbour_index: PageNeighbourIndex, goes_on: list[bool]
) -> dict:
    """Return the page's alignment result, or the page itself in ``seeker`` if it is unresolved.

    A page is unresolved if it has too few neighbours on a side where ``goes_on`` indicates the host may have more pages.
    """
    sides = neighbour_index.different(page, NUM_NEIGHBOURS)
    result = {"digest": page["digest"]}
    if any(
        has_more and len(side) < NUM_NEIGHBOURS
        for side, has_more in zip(sides, goes_on)
    ):
        return result | {"seeker": page}
    neighbours = sorted(
        filter(None, chain(*zip_longest(*sides))),
        key=lambda other: -len(_common_path_prefix(page, other)),
    )
    if not neighbours:
        return result
    nearest, second_nearest, *_ = *neighbours, None
    shared_indices = set(longest_common_subsequence(page["hashes"], nearest["hashes"]))
    # Two articles can share a non-template line, so confirm against a second page from the same directory.
    if second_nearest and _common_path_prefix(page, second_nearest).count(
        "/"
    ) == _common_path_prefix(page, nearest).count("/"):
        shared_indices &= set(
            longest_common_subsequence(page["hashes"], second_nearest["hashes"])
        )
    keep_mask = [
        i not in shared_indices or role == LineRole.PROSE
        for i, role in enumerate(page["roles"])
        if role != LineRole.CHROME
    ]
    result |= {
        "nearest_page_id": nearest["page_id"],
        "shared_lines": len(shared_indices),
    }
    return result | {"keeps": None if all(keep_mask) else keep_mask}
