"""Tests for main text extraction. All pages and hostnames are synthetic."""

import pytest

from staylens.llm.templates import extract_main_text, extract_host, find_site_templates
from tests.comparison import collect_rows, collect_values
from tests.llm.texts import COLLIDING_COLUMNS, PAGE, TextGenerator

EXPECTED_TEXT_BY_HTML = {
    None: "",
    "": "",
    "plain  text\n only": "plain text only",
    "<p>a &amp; b&nbsp;&#233; &lt;p&gt;<P>one<br>two <b>bo</b>ld": "a & b é <p>\n\none two bold",
    '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c -->left': "left",
    "<nav>m</nav><header>h</header><p>body</p><aside>s</aside><form>f</form><footer>f": "body",
    '<div class="top ad">x</div><div id=comments><article>y</article></div><p>z': "z",
    '<div class="has-sidebar loaded" title="a>b">kept</div><p hidden>no</p>': "kept",
    "<p>out</p><article><header><h1>T</h1></header><p><b>a<br><p>b</article>": "T\n\na\n\nb",
    "<form><main><p>inside</p></main></form>": "inside",
    "<p><button>Go</button> read <svg><text>x</text></svg>on</p>": "read on",
    "<ul><li>1<li>2<ul><li>3</ul></ul><table><tr><td>4<td>5<tr><td>6": "\n\n".join(
        "123456"
    ),
    '<article class="post category-social tag-cookies"><p>body</article>': "body",
    "<div class=category-menu>m</div><div class='hentry tag-ads'>body</div>": "body",
    "<div class=content-sidebar-wrap><article>body</article><p class=sidebar-wrap>s": "body",
    "<form>Search <nav>m</nav><article><p>body</p><form>Reply</form></article></form>": "body",
    "<p class=hasSidebar>body<div ID=siteFooter>f</div><div class=cookieBanner>c</div>": "body",
    "<article><p>body<div id=disqus_thread>c</div><ol class=commentlist><li>d</ol>": "body",
    "<h2 id=social-media>Media</h2><pre>x <i class=hl-comment># why</i></pre>": "Media\n\nx # why",
    "<p>out</p><main><h1>T</h1><p>body</p><article>more</article></main>": "T\n\nbody\n\nmore",
    "<main><h1>Blog</h1><article><h1>T</h1><p>body</article></main>": "T\n\nbody",
    "<svg><title/></svg><script>x</script y><!--><p>a</br>b<!-- c --!> d": "a b d",
    "1 < 2 </i></div><a href='cut": "1 < 2",
    "&#" + "0" * 5000 + "65;&#" + "9" * 5000 + ";": "A�",
    "<div><b>" * 20_000 + "deep": "deep",
    "<p>long</p>" * 20_000: "\n\n".join(["long"] * 20_000),
}


def extract_text_by_page_id(pages) -> dict:
    return dict(collect_rows(extract_main_text(pages).select("page_id", "text")))


def make_non_semantic_page(page_id: int, article: str) -> str:
    menu = f'<div data-page="{page_id}"><div>Home</div><div>Shop</div></div>'
    return f"<body>{menu}<div><p>{article}</p><p>Subscribe today</p></div><div>Imprint</div></body>"


def test_parses_html_like_a_browser(table):
    text_by_id = extract_text_by_page_id(
        table(PAGE, [(n, None, html) for n, html in enumerate(EXPECTED_TEXT_BY_HTML)])
    )
    assert [text_by_id[n] for n in range(len(text_by_id))] == list(
        EXPECTED_TEXT_BY_HTML.values()
    )


def test_removes_template_only_on_host_where_it_repeats(table):
    articles = [TextGenerator(seed).text(30) for seed in range(13)]
    urls = ["https://a.example/"] * 10 + [
        "http://A.example:80/x",
        "https://b.example/",
        None,
    ]
    pages = [(n, urls[n], make_non_semantic_page(n, articles[n])) for n in range(13)]
    text_by_id = extract_text_by_page_id(table(PAGE, pages))
    assert [text_by_id[n] for n in range(11)] == articles[:11]
    for n in (11, 12):
        assert (
            text_by_id[n]
            == f"Home\n\nShop\n\n{articles[n]}\n\nSubscribe today\n\nImprint"
        )


def test_mirrored_pages_and_quoted_paragraphs_are_not_treated_as_templates(table):
    def make_page_row(page_id: int, *paragraphs: str) -> tuple:
        article = "".join(
            f"<p>{paragraph}</p>" for paragraph in [*paragraphs, "Share this"]
        )
        return (
            page_id,
            "https://a.example/",
            f"<div class=ad>{page_id}</div><article>{article}",
        )

    unique_pages = [
        make_page_row(n, f"own {n}", *["quote"] * (n < 5)) for n in range(10)
    ]
    text_by_id = extract_text_by_page_id(
        table(
            PAGE,
            [*unique_pages, *(make_page_row(n, "mirrored") for n in range(10, 90))],
        )
    )
    assert (text_by_id[0], text_by_id[9], text_by_id[50]) == (
        "own 0\n\nquote",
        "own 9",
        "mirrored",
    )


def test_applies_learned_templates_to_new_pages_preserving_rows_and_columns(
    table, cluttered
):
    known_pages = table(
        PAGE,
        [(n, "//a.example", make_non_semantic_page(n, f"own {n}")) for n in range(3)],
    )
    new_pages = cluttered(
        PAGE, [(None, "//a.example", make_non_semantic_page(9, "new"))] * 2
    )
    result = extract_main_text(
        new_pages.withColumn("text", new_pages.url), find_site_templates(known_pages)
    )
    assert result.columns == [*new_pages.columns, "text", "n_template_blocks"]
    assert [row[3:] for row in collect_rows(result)] == [
        ("mine",) * len(COLLIDING_COLUMNS) + ("new", 4)
    ] * 2


@pytest.mark.parametrize(
    ("url", "host"),
    [("https://me@Ex.org:8/a@b", "ex.org"), ("no url", None), ("http://", None)],
)
def test_extracts_host_from_url(table, url, host):
    assert collect_values(
        table("url string", [(url,)]).select(extract_host("url"))
    ) == [host]
