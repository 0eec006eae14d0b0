import html
import re
from collections import Counter
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from finsheet.llm import page_differencing
from finsheet.llm.html_lines import LineRole, extract_page_lines
from finsheet.llm.page_differencing import longest_common_subsequence, extract_main_text
from finsheet.llm.queries import page_main_text
from tests.llm.corpus import prose, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def article(n):
    return [" ".join(prose(f"{n}/{part}", 25).split()) for part in range(3)]


def make_non_semantic_page(host, directory, lines):
    """Build a page with no semantic markup to distinguish the template from the article."""
    blocks = [
        f"Welcome to {host}",
        f"All about {directory}",
        lines[0],
        "Try our offers",
        *lines[1:],
        f"Run by {host}",
    ]
    return f"<title>{lines[0]}</title>" + "".join(
        f"<div>{block}</div>" for block in blocks
    )


@pytest.mark.parametrize("strip", [3, page_differencing.LINES_PER_STRIP])
@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(*[st.lists(st.integers(0, 5), max_size=25)] * 2)
def test_alignment_is_a_longest_common_subsequence(strip, a, b):
    @cache
    def lcs_length(i, j):
        if i == len(a) or j == len(b):
            return 0
        return (
            1 + lcs_length(i + 1, j + 1)
            if a[i] == b[j]
            else max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(page_differencing, "LINES_PER_STRIP", strip)
        indices = longest_common_subsequence(a, b)
        b_iter = iter(b)
    assert indices == sorted(set(indices))
    assert len(indices) == lcs_length(0, 0)
    assert all(a[index] in b_iter for index in indices)


@pytest.mark.parametrize(
    "markup, expected",
    [
        (
            "<p>a &amp;amp; b&nbsp;&#233;\n <b>c</b>d<br>e<p>f &lt;p&gt;",
            ["a &amp; b é cd e", "f <p>"],
        ),
        (
            '<script>var t="</p>x"</script><style>p{}</style><!-- <p>x</p> --><p>a</p><![odd x]>',
            ["a"],
        ),
        (
            "<header>x</header><nav>x</nav><div>a</div><aside>x</aside><form>x</form><footer>x",
            ["a"],
        ),
        (
            '<div class="top ad">x</div><div id="cookie-notice">x</div><div class="has-sidebar headline">a</div>',
            ["a"],
        ),
        (
            '<div>x</div><article><header><h1>a</h1><p>x</header><p>b<div class="comments"><article>x',
            ["a", "b"],
        ),
        (
            '<form><div>x</div><main><p>a <span hidden>x</span><span class="ad">x</span>b</main></form>',
            ["a b"],
        ),
        (
            '<ul><li class="ad">x<li>a<li><a href="/">x</a></ul><table><tr><td>b<td>c</table>',
            ["a", "b", "c"],
        ),
        (
            "<div>" * 20_000 + "a" + "<b>" * 20_000 + "<p>b</p>" * 20_000,
            ["a"] + ["b"] * 20_000,
        ),
    ],
    ids=["text", "code", "tags", "names", "article", "main", "lists", "deep"],
)
def test_extracts_content_lines_from_markup(markup, expected):
    assert [
        text for text, role in extract_page_lines(markup)[1] if role != LineRole.CHROME
    ] == expected


@pytest.mark.parametrize("sample_per_slice", [4, 128])
def test_removes_per_directory_template_regardless_of_slice_boundaries(
    spark, monkeypatch, sample_per_slice
):
    monkeypatch.setattr(page_differencing, "SAMPLE_PER_SLICE", sample_per_slice)
    sites = (
        [("large.example", "cars")] * 150
        + [("large.example", "food")] * 48
        + [("small.example", "cars")] * 2
    )
    lines = [
        article(n) + ["A saying that some quote."] * (n in (20, 21))
        for n in range(len(sites))
    ]
    rows = [
        (
            n,
            f"https://{site[0]}/{site[1]}/{n:03}",
            make_non_semantic_page(*site, lines[n]),
        )
        for n, site in enumerate(sites)
    ]
    rows.append((7, rows[7][1] + "?from=feed", rows[7][2]))
    result = extract_main_text(spark.createDataFrame(rows, PAGES_SCHEMA)).collect()
    assert sorted(row[:3] for row in result) == sorted(
        (n, url, "\n\n".join(lines[n])) for n, url, _ in rows
    )
    assert all(
        row.deleted_lines == 4 and abs(row.nearest_page_id - row.page_id) == 1
        for row in result
    )


@pytest.mark.parametrize("sample_per_slice", [4, 128])
def test_removes_template_from_long_runs_of_duplicate_pages(
    spark, monkeypatch, sample_per_slice
):
    monkeypatch.setattr(page_differencing, "SAMPLE_PER_SLICE", sample_per_slice)
    long_article = [line for n in range(10, 14) for line in article(n)]
    duplicates_by_host = {
        "equal.example": [article(0)] * 30,
        "near.example": [[*article(0), f"Visit {n}"] for n in range(150)],
        # Each page omits a different line, so a run of them shares too few lines to be skipped as a whole.
        "edited.example": [
            long_article[: 1 + n % 11] + long_article[2 + n % 11 :] + [f"No. {n}"]
            for n in range(80)
        ],
    }
    cases = []
    for host, duplicates in duplicates_by_host.items():
        paths = ["a", *(f"b?ref={n:03}" for n in range(len(duplicates)))]
        for path, lines in zip(paths, [article(1), *duplicates]):
            cases.append(
                (
                    (
                        len(cases),
                        f"https://{host}/cars/{path}",
                        make_non_semantic_page(host, "cars", lines),
                    ),
                    lines,
                )
            )
    cases += [cases[5]] * 6
    result = extract_main_text(
        spark.createDataFrame([row for row, _ in cases], PAGES_SCHEMA)
    ).collect()
    assert sum(row.deleted_lines != 4 for row in result) == 0
    assert Counter(row[:3] for row in result) == Counter(
        (*row[:2], "\n\n".join(lines)) for row, lines in cases
    )


def test_keeps_article_paragraphs_and_removes_shared_boilerplate(spark):
    template = "<div class=ad>Offer {0}</div><article><p>{1}<div>Print this page</div><p>Free to copy.</article>"
    rows = [
        (n, f"http://a.example/{n}", template.format(n, article(n)[0]))
        for n in range(4)
    ]
    result = extract_main_text(spark.createDataFrame(rows, PAGES_SCHEMA)).collect()
    assert all(
        row.text == f"{article(row.page_id)[0]}\n\nFree to copy." for row in result
    )


def test_handles_edge_case_rows(spark):
    long_page_lines = [f"line {n}" for n in range(20_000)]
    cases = [
        ((1, None, "<p>same<p>one"), "same\n\none"),
        ((2, "not a url", "<p>same<p>two"), "same\n\ntwo"),
        ((3, "http://a.example/", None), ""),
        ((4, "http://a.example/", ""), ""),
        ((None, "http://b.example/x", "👩‍💻 plain"), "👩‍💻 plain"),
        (
            (5, "http://c.example/1", "<p>".join(long_page_lines)),
            "\n\n".join(long_page_lines),
        ),
        *[((6, "http://d.example/", "<p>repeated"), "repeated")] * 7,
    ]
    result = extract_main_text(
        with_clashing_columns(
            spark.createDataFrame([row for row, _ in cases], PAGES_SCHEMA)
        )
    )
    assert Counter(row[:4] for row in result.collect()) == Counter(
        (*row[:2], text, len(text)) for row, text in cases
    )
    assert extract_main_text(spark.createDataFrame([], PAGES_SCHEMA)).collect() == []


def test_query_extracts_article_text_from_each_page(spark, data_dir):
    input_dir, expected = str(data_dir / "sf0.1"), {}
    for page in spark.read.parquet(f"{input_dir}/pages.parquet").collect():
        blocks = re.split(
            "</?(?:p|h1)>",
            re.sub("<br?>", "", re.search("(?s)<article>(.*)</article>", page.html)[1]),
        )
        expected[page.page_id] = "\n\n".join(
            filter(None, (" ".join(html.unescape(text).split()) for text in blocks))
        )
    result = page_main_text(spark, input_dir)
    assert result.dtypes[:4] == [
        ("page_id", "bigint"),
        ("url", "string"),
        ("text", "string"),
        ("n_chars", "bigint"),
    ]
    assert {row.page_id: row.text for row in result.collect()} == expected
