"""Main text of pages that the tests build around a known article."""

import html
import os
import random
import re

import pytest

from anomalog.llm.html_text import extract_text, main_text
from anomalog.llm.queries import page_texts

ARTICLE = [
    "A title, of the article",
    "The first paragraph is long enough, has commas, and says what the article is about in several words.",
    "Short.",
    "Another paragraph with 5 < 7 & \"quotes\", which follows the short one and carries on for a while longer.",
]
AROUND = """<html><head><title>No</title><style>p{}</style></head><body class="has-sidebar"><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies, and more cookies, and yet more of them, on every page of this site.</div>%s
<div id=comments><p>A reader comment, which is long, has commas, and would score well if it were not left out, surely.</p></div>
<form><p>Search, subscribe, and so on</p></form><script>var x = "<p>no</p>"</script><footer>&copy; 2020, all rights</footer></body></html>"""


@pytest.mark.parametrize("box", ["<article>%s</article>", "<div class=content>%s</div>", "<main><div><section>%s</section></div></main>", "%s"])
def test_the_article_alone_is_kept(box):
    title, *rest = map(html.escape, ARTICLE)
    inner = f"<h1>{title}</h1>\n" + "".join(f"<p>{p.replace(' ', '  ')}<br>" for p in rest)
    assert main_text(AROUND % (box % inner)) == "\n".join(ARTICLE)


def test_an_unclosed_inline_element_leaves_out_no_more_than_its_block():
    assert main_text('<article><p>Find <i class="icon-search"/>it here</p><p>and there</p></article>') == "Find it here\nand there"
    assert main_text('<article><p>One<span class="share">Share</p><p>two</p><div>three</div></article>') == "One\ntwo\nthree"
    assert main_text('<article><p>One <span class="share">Share <span>this</span></span>two</p></article>') == "One two"


def test_short_sections_beside_a_long_one_are_kept():
    long = "".join(f"<p>{ARTICLE[1]}</p>" for _ in range(12))
    page = AROUND % f"<div><div><div>{long}</div></div><div><div><h3>End</h3><p>A short closing section.</p></div></div><div><a href=x>More pages</a></div></div>"
    assert main_text(page) == "\n".join([ARTICLE[1]] * 12 + ["End", "A short closing section."])


def test_names_alone_leave_out_no_part_of_an_article():
    kept = '<h2 id="search">Search</h2><section id="related-work"><h3>Related work</h3><p>Others did this too.</p></section><p class="notice-period">A month.</p>'
    left_out = '<div class="share">Share this</div><div class="related"><p><a href=x>Another page</a></p></div><div class="newsletter"><p>Subscribe</p><form>Go</form></div>'
    assert main_text(f"<article>{kept}{left_out}</article>") == "Search\nRelated work\nOthers did this too.\nA month."


def test_pictures_do_not_end_a_sentence():
    assert main_text('<p>See <svg class="icon"/> the rest of this paragraph</p>') == "See the rest of this paragraph"
    assert main_text("<p>If <math><mi>x</mi></math> grows, <svg><svg/><text>no</text></svg>so does y</p>") == "If grows, so does y"


def test_comments_adverts_and_notices_are_no_part_of_an_article():
    """Reader comments and adverts made up for the test."""
    for name in ('class="comments"', 'id="comments"', 'class="box advert"', 'class="cookie-notice"', "class=notice"):
        assert main_text(f"<article><p>The text.</p><div {name}><p>Some other words.</p></div><p>The end.</p></article>") == "The text.\nThe end."
        assert main_text(f"<div><p>The text, on a page without an article.</p><div {name}><p>Some other words.</p></div></div>") == "The text, on a page without an article."


def test_odd_pages(spark):
    pages = {
        None: "", "": "", "   ": "", "plain text,  no markup": "plain text, no markup", "<p>cut off at the ta<b": "cut off at the ta",
        "<p>a &lt; b &am": "a < b &am", "<script>only code": "", "<p>one</div></p></p><p>two": "one\ntwo", "<nav>menu</nav>": "",
        "<div>" * 3000 + "deep": "deep", "<p>" + "word " * 50000: ("word " * 50000).strip(), "<!-- <p>no</p> --><p>yes</p>": "yes",
    }
    rows = [(i, None, page, 1) for i, page in enumerate(pages)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).orderBy("page_id").collect()
    assert [r.text for r in found] == list(pages.values())
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_a_whole_table_keeps_articles_and_nothing_else(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    source = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    rows = page_texts(spark, folder).collect()
    assert len(rows) == len(source)
    for row in rows:
        article = re.search(r"<article>(.*?)(</article>|$)", source[row.page_id], re.S)[1]
        words = html.unescape(re.sub(r"<[^>]*>?", " ", article)).split()
        assert row.text.split() == words and row.n_chars == len(row.text)


def test_random_markup_never_fails():
    chance = random.Random(3)
    parts = ["<p>", "</p>", "<div class='ad'>", "</div>", "<a href=x>", "</a>", "text, ", "<li>", "<table><tr><td>", "</table>", "<", ">", "&", "<!--", "<br/>", "'", '"']
    for _ in range(2000):
        main_text("".join(chance.choices(parts, k=30)))
