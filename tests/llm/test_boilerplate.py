import html
import re

import pytest

from factorloom.llm import boilerplate, jobs
from factorloom.llm.html_blocks import ARTICLE, FURNITURE, UNMARKED, extract_blocks
from tests.llm.corpus import (
    make_documents_df,
    get_executed_plan,
    generate_text,
    read_sample_rows,
)

PAGE_SCHEMA = "page_id long, url string, html string"


def wrap_in_divs(*blocks: str) -> str:
    return "".join(f"<div>{block}</div>" for block in blocks)


def extract_page_texts(spark, rows, **kwargs) -> dict:
    results = boilerplate.extract_main_text(
        make_documents_df(spark, rows, PAGE_SCHEMA), **kwargs
    ).collect()
    assert len(results) == len(rows)
    return {row.page_id: row.text for row in results}


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            "<p>a<b>b</b>\n c<br>d<P>&lt;e&gt;&#233;&amp;amp; 1 < 2",
            ["ab c d", "<e>é&amp; 1 < 2"],
        ),
        (
            '<title>t</title><script>"</p>x"</script><STYLE>y</STYLE><!-- <p>z -->a',
            ["a"],
        ),
        (
            "<p title=\"x>y\" data-z='>'>a<span hidden>b</span><svg/>c<button>d</button>",
            ["ac"],
        ),
        ("<![odd]>a<?b?></nothing>c<div <<", ["ac"]),
        ("a<!-- never closed <p>b", ["a"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
        ("<div>" * 50_000 + "deep" + "</i><a " * 50_000, ["deep"]),
    ],
    ids=range(7),
)
def test_extract_blocks_handles_markup_edge_cases(page, expected):
    assert extract_blocks(page) == [(text, UNMARKED) for text in expected]


def test_extract_blocks_classifies_zones():
    page = """<body class="has-sidebar"><header>a</header><div><a href=x>b</a> | </div>c
        <article><header><h1>d</h1></header><p class="ad">e<p>f<form>g</form>
        <section id="comments"><article>h</article></section>i</article><aside>j</aside>"""
    zones = {ARTICLE: "dfi", UNMARKED: "c", FURNITURE: "abeghj"}
    expected = sorted(
        (letter, zone) for zone, letters in zones.items() for letter in letters
    )
    assert [(text[0], zone) for text, zone in extract_blocks(page)] == expected


def test_job_extracts_only_article_text_and_parses_once(spark, sample_dir):
    result_df = jobs.main_texts(spark, sample_dir)
    actual = {
        row.page_id: (row.url, row.text, row.n_chars) for row in result_df.collect()
    }
    for page_id, url, page in read_sample_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        assert actual[page_id] == (url, text, len(text))
    assert (
        get_executed_plan(result_df).partition("Initial Plan")[0].count("MapInArrow")
        == 1
    )


@pytest.mark.parametrize("pages_per_shard", [7, 1000])
def test_detects_boilerplate_by_frequency_regardless_of_sharding(
    spark, pages_per_shard
):
    menu = "home news sport shop help".split()
    footer, at_threshold, below_threshold = (generate_text(n, 12) for n in (1, 2, 3))
    rows, expected = [], {}
    for n in range(150):
        # A block on three pages exactly meets the boilerplate threshold; one on two does not.
        article = [
            generate_text(1000 + n, 30),
            f"short {n}",
            *[below_threshold] * (n in (5, 6)),
        ]
        page = wrap_in_divs(
            *menu, *[at_threshold] * (n < 3), *article, f"{footer} page {n}"
        )
        rows.append(
            (n, f"https://user@{'BIG' if n % 2 else 'big'}.example:80/{n}", page)
        )
        expected[n] = "\n\n".join(article)
    rows.append(
        (200, "http://other.example/", wrap_in_divs(generate_text(7, 20), footer))
    )
    expected[200] = f"{generate_text(7, 20)}\n\n{footer}"
    assert extract_page_texts(spark, rows, pages_per_shard=pages_per_shard) == expected


def test_keeps_quotes_and_duplicate_articles_but_removes_sitewide_text(spark):
    sitewide_text = generate_text(-1, 12)
    quote = generate_text(-2, 12)
    for wrapper in ("<article>{}</article>", "{}"):
        bodies = [
            f"{generate_text(100 + max(n, 3), 30)} {quote * (n % 2)}".strip()
            for n in range(10)
        ]
        pages = [wrapper.format(wrap_in_divs(body, sitewide_text)) for body in bodies]
        rows = [(n, "http://a.example", page) for n, page in enumerate(pages)]
        assert extract_page_texts(spark, rows) == dict(enumerate(bodies))


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 300_000)
    shared_text = generate_text(2, 20)
    rows = [
        (1, "http://a.example", None),
        (2, "http://b.example", ""),
        (None, "::", "<p>x"),
    ]
    rows += [(3, "http://a.example", wrap_in_divs(long_text))] + [
        (4, "http://c.example", shared_text)
    ] * 6
    rows += [(n, None, wrap_in_divs(shared_text, f"own {n}")) for n in range(10, 20)]
    expected = {1: "", 2: "", None: "x", 3: long_text, 4: shared_text}
    expected |= {n: f"{shared_text}\n\nown {n}" for n in range(10, 20)}
    assert extract_page_texts(spark, rows, pages_per_shard=4) == expected
    assert extract_page_texts(spark, []) == {}
