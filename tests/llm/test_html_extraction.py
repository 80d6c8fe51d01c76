"""Test article extraction on synthetic websites."""

import pytest

from sendledger.llm.dom import parse_page
from sendledger.llm.html_extraction import extract_articles
from sendledger.llm.wrappers import SiteTemplate
from tests.llm.corpora import sort_rows, prose, with_conflicting_columns
from tests.support import collect_sorted_rows


def make_text_blocks(page_no):
    return [
        " ".join(prose((page_no, n), 4 + 20 * bool(n)).split())
        for n in range(2 + page_no % 5)
    ]


def unmarked_page(page_no):
    """Build a page with no semantic markup to distinguish the article from boilerplate."""
    title, *paragraphs = make_text_blocks(page_no)
    offer = "<div><p>Offer of the week</p></div>" * (page_no % 2)
    return (
        f"<div><p>{prose('greeting', 200)}</p></div>{offer}"
        f"<div><div><a href=/{page_no}>Link {page_no}</a></div>"
        f"<div><h2>{title}</h2><p>{'<p>'.join(paragraphs)}<p>Tell your friends!</div>"
        f"<div>Visitor {page_no}</div></div><div>{prose('imprint', 80)}</div>"
    )


def make_html_page(page_no):
    """Build a page with semantic markup and boilerplate that varies from page to page."""
    title, *paragraphs = make_text_blocks(page_no)
    noise = prose(page_no, 150)
    return (
        f"<html><head><title>{noise}</title><script>'</p>{noise}'</script><body class=has-sidebar>"
        f"<header><h1>Site</h1></header><nav>{noise}</nav><div class=cookieNotice>{noise}</div>"
        f"<article><header><h1>{title}</h1><p>Day {page_no}</header><p><b>{'<br><p>'.join(paragraphs)}"
        f"<div class='ad-slot'>{noise}</div><form>{noise}</form></article>"
        f"<section id=comments><article>{noise}</article></section><footer>{noise}"
    )


def articles(*pages):
    trees = list(map(parse_page, pages))
    return list(map(SiteTemplate(trees).article_of, trees))


def test_strips_template_nodes_and_extracts_varying_content():
    page_numbers = range(8)
    assert articles(*map(unmarked_page, page_numbers)) == [
        "\n".join(make_text_blocks(n)) for n in page_numbers
    ]


def test_template_only_page_yields_empty_article():
    template_only_page = (
        f"<div><p>{prose('greeting', 200)}</p></div><div>{prose('imprint', 80)}</div>"
    )
    assert articles(*map(unmarked_page, range(8)), template_only_page)[-1] == ""


def test_preserves_paragraph_shared_by_two_articles():
    pages = [
        f"<article><p>Same start<p>End {n}<p class=note>Print</article>"
        for n in range(2)
    ]
    assert articles(*pages) == ["Same start\nEnd 0", "Same start\nEnd 1"]


def test_preserves_article_duplicated_across_pages():
    pages = [
        f"<nav>{n}</nav><article><h1>Title</h1><p>Body</article>" for n in range(9)
    ]
    assert articles(*pages) == ["Title\nBody"] * 9


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a &amp;amp; &lt;b&gt;\n&#233;<i>t</i>&eacute;<br>c <!--x-->",
            "a &amp; <b> été c",
        ),
        (
            "<article>a<ul><li>b<li>c</ul>d<table><tr><td>e<td>f</article>",
            "a\nb\nc\nd\ne\nf",
        ),
        (
            "<p>a <span hidden><span>x</span>y</span>b<button>z</button> c<style>p{}",
            "a b c",
        ),
        ("<form><main><p>Inside a form</main></form>", "Inside a form"),
        ("<nav>Menu</nav><article></article>", ""),
        ("<h2 id=related-work>a</h2><p class=css-1ad9f>b<p id=ad2>c", "a\nb"),
        (
            f"1 < 2 <![odd]> </div> &#{'9' * 5000}; end",
            "1 < 2 \N{REPLACEMENT CHARACTER} end",
        ),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=[
        "references",
        "blocks",
        "hidden",
        "wrapped",
        "no article",
        "names",
        "broken",
        "deep",
    ],
)
def test_single_page_extraction_uses_dom_structure(html, text):
    assert articles(html) == [text]


def test_does_not_truncate_long_pages():
    pages = [
        "".join(f"<h2>{page} {n}</h2><p>{n} {page}</p>" for n in range(2000))
        for page in "ab"
    ]
    assert [text.count("\n") for text in articles(*pages)] == [3999, 3999]


@pytest.mark.usefixtures("as_if_large")
def test_extracts_article_for_every_row_using_host_template(spark):
    rows = [(n, f"https://Big.example:80/{n}", unmarked_page(n), n) for n in range(90)]
    rows += [
        (n, f"http://small.example/{n}", make_html_page(n), n) for n in (90, 91, 91)
    ]
    rows += [
        (None, None, make_html_page(92), 92),
        (93, "no url", make_html_page(93), 93),
    ]
    expected = [
        (page_id, url, "\n".join(make_text_blocks(n))) for page_id, url, _, n in rows
    ]
    empty_pages = [(94, "https://big.example/", None), (95, None, "")]
    schema = "page_id long, url string, html string"
    pages_df = with_conflicting_columns(
        spark.createDataFrame([row[:3] for row in rows] + empty_pages, schema)
    )

    articles_df = extract_articles(pages_df, pages_per_cohort=30)

    assert collect_sorted_rows(articles_df) == sort_rows(
        expected + [(*row[:2], "") for row in empty_pages]
    )
    assert extract_articles(pages_df.limit(0)).isEmpty()
