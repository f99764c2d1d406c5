"""Tests for article extraction on synthetic sites with known article text."""

from __future__ import annotations

import html
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import prose
from ticktrail.llm import queries
from ticktrail.llm.html_lines import extract_page_lines
from ticktrail.llm.page_differencing import extract_articles, find_shared_lines
from ticktrail.session import create_local_dataframe
from ticktrail.sources.tables import read_table

FRAGMENTS = "<p> </p> <li> <td> <h1> <main> <article> <![ <! < > &# a".split()
LAYOUTS = {
    "bare": "<p>Home<p>We use cookies<p>{title}</p>{body}<p>Imprint",
    "anonymous": """<div class=a1><h1>The Site</h1><div>Home</div><div>About</div></div>
        <div class=a2>Offer {rotating}</div><div class=a3><h2>{title}</h2>{body}</div>
        <div class=a4><a href=/x>{own}</a></div><div class=a5>Imprint</div>""",
    "table": """<table><tr><td class=l>Home<br>About<td class=m><h1>{title}</h1>{body}
        <tr><td class=r><b>Readers say</b><p>{own}</table>""",
    "named": """<body class=has-sidebar><form id=page><div class="layout sidebar-left">
        <div id=mainMenu>Home</div><div class=content><h1>{title}</h1>{body}
        <div class=ad-slot>{own}</div></div><div class=sidebar>{own}</div>
        <div class=comments><p>{own}</div></div></form>""",
    "wrapped": """<form><nav>Home</nav><div><h2>{title}</h2>{body}</div>
        <p> <span class=sponsored>{own}</span></form>""",
    "semantic": """<head><title>{title}</title><script>a = "</p>{own}"</script></head>
        <header><h1>The Site</h1></header><nav>Home</nav><main><article><header><h1>{title}</h1>
        </header>{body}<div class=x9>Tell your friends</div><aside>{own}</aside>
        <section><article><p>{own}</p></article></section></article><p>{own}</p></main>""",
}


def collect_articles(spark, rows):
    pages = create_local_dataframe(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3)
    return extract_articles(
        pages.selectExpr("*", "0 AS text", "0 AS host", "0 AS rank")
    ).collect()


@settings(deadline=None, max_examples=300)
@given(st.text("abcd", max_size=14), st.text("abce", max_size=14))
def test_shared_lines_are_a_longest_common_subsequence(page_lines, neighbour_lines):
    @cache
    def lcs_length(left, right):
        if not left or not right:
            return 0
        if left[0] == right[0]:
            return 1 + lcs_length(left[1:], right[1:])
        return max(lcs_length(left[1:], right), lcs_length(left, right[1:]))

    indices = find_shared_lines(page_lines, neighbour_lines)
    remaining = iter(neighbour_lines)
    assert all(page_lines[index] in remaining for index in indices)
    assert len(indices) == lcs_length(page_lines, neighbour_lines)


@pytest.mark.parametrize(
    "page, lines",
    [
        ("<p> a \n\t b&nbsp;c <b>d</b>e<br>f", ["a b c de", "f"]),
        ("&lt;p&gt; &amp;amp; &#233;&#x1F600; 1 < 2", ["<p> &amp; é😀 1 < 2"]),
        (
            "<style>p{}</style><!-- <p>x --><p title='>'>a</i></div>b<![odd[c]]>",
            ["a", "b"],
        ),
        ("<p hidden>a<p style='display: none'>b</p>c<button>d</button>", ["c"]),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=["white space", "references", "broken", "hidden", "deep"],
)
def test_extracts_visible_text_lines(page, lines):
    assert [line["text"] for line in extract_page_lines(page)] == lines


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_parser_handles_malformed_markup(fragments):
    assert all(line["text"] for line in extract_page_lines("".join(fragments)))


def test_extracts_articles_from_every_layout(spark):
    rows, expected = [], {}
    for site, layout in LAYOUTS.items():
        for number in range(6):
            page_id = len(rows)
            title, *body = [
                prose(4 + 20 * line, 10 * page_id + line) for line in range(3)
            ]
            paragraphs = "".join(f"<p>{line}</p>" for line in body)
            page_fields = {"own": f"Own {page_id}", "rotating": number % 2}
            markup = layout.format(title=title, body=paragraphs, **page_fields)
            rows.append((page_id, f"https://{site}.example.org/news/{number}", markup))
            expected[page_id] = "\n".join([title, *body])
    assert {row.page_id: row.text for row in collect_articles(spark, rows)} == expected


def test_splitting_large_host_preserves_neighbours(spark):
    # Only the two pages in the same URL directory share a template.
    rows = [
        (
            n,
            f"http://BIG.example:80/{(n + 1) // 2:03}/{n}?x",
            f"<p>{(n + 1) // 2}<div>Text {n}",
        )
        for n in range(1, 201)
    ]
    assert {(row.page_id, row.text) for row in collect_articles(spark, rows)} == {
        (n, f"Text {n}") for n in range(1, 201)
    }


def test_handles_duplicates_single_page_hosts_and_nulls(spark):
    story = "<p>Menu<p>Story"
    other = "<p>Menu<p>Other"
    long_body = "".join(f"<p>Line {n}" for n in range(20_000))
    rows = [
        (1, "http://a.example/1", story),
        (1, "http://a.example/1", story),
        (2, "http://a.example/1/print", story),
        (3, "http://a.example/2", other),
        (4, "http://a.example/3", f"<p>Menu{long_body}"),
        (5, "http://b.example", "<nav>Menu</nav><p>Alone"),
        (6, None, story),
        (7, None, other),
        (None, "http://a.example/0", None),
    ]
    result = collect_articles(spark, rows)
    assert len(result) == len(rows) and all(
        row.n_chars == len(row.text) for row in result
    )
    assert {row.page_id: row.text for row in result} == {
        1: "Story",
        2: "Story",
        3: "Other",
        4: "\n".join(f"Line {n}" for n in range(20_000)),
        5: "Alone",
        6: "Menu\nStory",
        7: "Menu\nOther",
        None: "",
    }


def test_duplicates_refetches_and_empty_pages_do_not_exhaust_neighbour_limit(spark):
    cases = {
        "tracked": ("/1?utm={n}", "<p>Menu<p>Story", "Story"),
        "mirrored": ("/1/{n}", "<script>{n}</script><p>Menu<p>Story", "Story"),
        "advertised": ("/1/{n}", "<p>Menu<p>Story<aside>Offer {n}</aside>", "Story"),
        "edited": (
            "/1?utm_source={n}",
            "<p>Menu<p>Story<p>Update {n}",
            "Story\nUpdate {n}",
        ),
        "blank": ("/1/{n}", "<script>{n}</script>", ""),
        "hollow": ("/1/{n}", "<nav>Page {n}</nav>", ""),
    }
    pages = []
    for site, templates in cases.items():
        site_pages = [
            ("/0", "<p>Menu<p>First", "First"),
            ("/2", "<p>Menu<p>Other", "Other"),
        ]
        site_pages += [
            [template.format(n=n) for template in templates] for n in range(60)
        ]
        pages += [
            (f"http://{site}.example{path}", page, text)
            for path, page, text in site_pages
        ]
    result = collect_articles(
        spark, [(n, url, page) for n, (url, page, _) in enumerate(pages)]
    )
    assert [row.text for row in sorted(result)] == [text for _, _, text in pages]


def test_urls_differing_only_in_query_string_are_neighbours(spark):
    rows = [
        (n, f"http://a.example/index.php?id={n}#top", f"<p>Menu<p>Story {n}<p>Imprint")
        for n in range(30)
    ]
    assert [row.text for row in sorted(collect_articles(spark, rows))] == [
        f"Story {n}" for n in range(30)
    ]


def test_extracts_full_article_across_sibling_containers(spark):
    layouts = [
        "<div><h1>{}</h1><p>{}</div><div><p>{}<p>{}<p>{}</div>",
        "<section><h1>{}</h1><p>{}</section>" + "<section><p>{}</section>" * 3,
        "<div><h1>{}</h1><p>{}</div><div><div>0 comments</div><p>{}<p>{}<p>{}</div>",
        "<div><h1>{}</h1><p>{}</div><div><p>{}<p>{}<p>{}</div><div><h3>2 Comments</h3>{own}</div>",
    ]
    rows, expected = [], []
    for site, layout in enumerate(layouts):
        for page_id in range(3 * site, 3 * site + 3):
            lines = [prose(50 if line else 4, 10 * page_id + line) for line in range(5)]
            markup = "<p>Menu</p>" + layout.format(*lines, own=f"Own {page_id}")
            rows.append((page_id, f"http://site{site}.example/{page_id}", markup))
            expected.append("\n".join(lines))
    assert [row.text for row in sorted(collect_articles(spark, rows))] == expected


def test_empty_table(spark):
    assert collect_articles(spark, []) == []


def test_page_articles_query_on_sample_data(spark, sample_data):
    def extract_expected_text(page):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = read_table(spark, sample_data, "pages").collect()
    result = queries.page_articles(spark, sample_data).collect()
    assert {row.page_id: row.text for row in result} == {
        p.page_id: extract_expected_text(p.html) for p in pages
    }
    boilerplate_counts = {page.page_id: page.html.count("<li>") + 2 for page in pages}
    assert {
        row.page_id: row.n_shared_lines + row.n_marked_lines for row in result
    } == boilerplate_counts
    # Most sample hosts vary their template per page. Alignment detects it where it is stable.
    assert any(row.n_shared_lines and not row.n_marked_lines for row in result)
