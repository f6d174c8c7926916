"""Tests for main-text extraction and boilerplate removal. All sites and pages are synthetic."""

import re
from html import unescape

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import random_text, read_table_rows
from tripmill.llm import queries
from tripmill.llm.layout import Page
from tripmill.llm.site_style import extract_main_text


def extract(spark, pages):
    rows = [(page_id, url, html) for page_id, (url, html) in enumerate(pages)]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return [
        row.text for row in extract_main_text(pages_df).orderBy("page_id").collect()
    ]


def make_article_blocks(seed):
    return [
        random_text(5, seed),
        *(random_text(30, f"{seed} {i}") for i in range(1 + seed % 4)),
    ]


def to_html_paragraphs(blocks):
    return "".join(f"<p>{block}</p>" for block in blocks)


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a <b>b</b>c<br>d\n &amp;lt; &#233;&nbsp;e<p>f", ["a bc d &lt; é e", "f"]),
        (
            "<title>t</title><script>'</p>'</SCRIPT><style>s</style>a<!-- <p>b -->c",
            ["ac"],
        ),
        ("<p title='a > b'>1 < 2</p></div></span>x", ["1 < 2", "x"]),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>f", list("abcdef")),
        (
            "<p>a<span hidden>b<span>c</span>d</span>e<button>f</button></p><p hidden>g",
            ["ae"],
        ),
        ("a&#" + "9" * 5_000 + ";b&#xD800;", ["a\ufffdb\ufffd"]),
        ("<div>" * 5_000 + "deep<script>never closed", ["deep"]),
    ],
    ids=[
        "inline",
        "unrendered",
        "stray",
        "implied ends",
        "hidden",
        "references",
        "deep",
    ],
)
def test_html_parsing_matches_browser_rendering(html, blocks):
    assert [text for _, text in Page(html).blocks] == blocks


def test_entropy_detects_boilerplate_without_semantic_markup(spark):
    motto = random_text(12, "motto")
    small_print = random_text(400, "small print")

    def make_page(seed):
        title, *body = make_article_blocks(seed)
        return (
            f"<div>{motto}</div><div><div><h2>{title}</h2></div>"
            f"<div>{to_html_paragraphs(body)}<div>Tell your friends</div></div></div>"
            f"<div><p>{small_print}</p><p>Page {seed}</p></div>"
        )

    pages = [
        (f"https://{'WWW' if n % 2 else 'www'}.a.test:{n}/{n}", make_page(n))
        for n in range(6)
    ]
    other_site_page = ("https://b.test/", f"<div>{motto}</div>")
    expected = ["\n\n".join(make_article_blocks(seed)) for seed in range(6)]
    assert extract(spark, [*pages, other_site_page]) == [*expected, motto]


def test_single_page_site_uses_markup_heuristics(spark):
    title, *body = make_article_blocks(3)
    html = f"""<body class="sidebar"><form><div class="has-sidebar">
        <header><h1>Site</h1></header><nav>Home</nav><div id="cookie-notice">Accept</div>
        <article><header><h1>{title}</h1></header>{to_html_paragraphs(body)}<div class="ad-3">Buy</div>
        <ul><li>first<li><a href="/x">second</a></ul><footer>Filed under</footer></article>
        <section class="comments"><article>{random_text(900, 1)}</article></section>
        <div><a href="/y">More</a></div><aside>Elsewhere</aside></div></form>"""
    assert extract(spark, [("a.test/1", html)]) == [
        "\n\n".join([title, *body, "first", "second"])
    ]


def test_drops_content_outside_article_except_headline(spark):
    def make_page(seed):
        title, *body = make_article_blocks(seed)
        sibling = f"<div>{random_text(60, f'reply {seed}')}</div>"
        return f"<main><h1>{title}</h1><article>{to_html_paragraphs(body)}</article>{sibling}</main>"

    actual = extract(spark, [(f"a.test/{seed}", make_page(seed)) for seed in range(4)])
    assert actual == ["\n\n".join(make_article_blocks(seed)) for seed in range(4)]


def test_preserves_repeated_text_inside_articles(spark):
    shared_line = "A line that every article ends with"
    articles = [[*make_article_blocks(seed), shared_line] for seed in (1, 1, 2, 3)] + [
        []
    ]
    pages = [
        (
            f"http://{host}/{n}",
            f"<article>{to_html_paragraphs(blocks)}</article><div>1999</div><!--{n}-->",
        )
        for host, host_articles in (("a.test", articles), ("mirror.test", articles[:2]))
        for n, blocks in enumerate(host_articles)
    ]
    assert extract(spark, pages) == [
        "\n\n".join(blocks) for blocks in articles + articles[:2]
    ]


def test_handles_edge_case_rows(spark):
    paragraphs = [random_text(20, seed) for seed in range(20_000)]
    rows = [(1, "a.test", None, ""), (1, "a.test", "", ""), (None, None, "<p>x", "x")]
    rows += [(None, "", "<p>y", "y"), (2, "b.test", "z", "z"), (2, "b.test", "z", "z")]
    rows += [(3, "c.test", to_html_paragraphs(paragraphs), "\n\n".join(paragraphs))]
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string, site string"
    )
    actual = extract_main_text(pages_df.withColumn("text", F.lit("stale"))).collect()
    assert [row.text == row.site for row in actual] == [True] * len(rows)


def test_query_extracts_article_from_each_page(spark, medium_tables):
    expected = set()
    for row in read_table_rows(medium_tables, "pages"):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        blocks = (
            " ".join(unescape(part).split()) for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.add((row["page_id"], row["url"], text, len(text)))
    assert (
        set(map(tuple, queries.html_main_text(spark, medium_tables).collect()))
        == expected
    )
