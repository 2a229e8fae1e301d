"""Main text of web pages; all pages here are made up for the tests."""

import pytest

from marketlens.llm.html_text import with_main_text
from marketlens.llm.page_blocks import page_blocks

WORDS = "stone river bridge carried leaves towards a grey sea while the old keeper wrote letters by lamplight".split()


def prose(seed, n):
    return " ".join(WORDS[(seed * 7 + i * i) % len(WORDS)] for i in range(n)) + "."


def soup(seed, n):
    """A page without telling tags: only its site's other pages show where the text stands."""
    text = [f"Title {seed}", prose(seed, n), prose(seed + 1, n)]
    body = f'<div class="x{seed}"><h1>{text[0]}</h1><div class="k"><p>{text[1]}<p>{text[2]}</div></div><div class="z">{prose(seed + 5, 14)}</div>'
    return f'<body><div class="m"><a href="/">Home</a><a href="/news">News</a></div>{body}</body>', " ".join(text)


ARTICLE = """<!DOCTYPE html><html><head><title>T &amp; more</title><style>p{}</style></head><body class="has-sidebar">
<header><h1>The Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookieNotice"><p>We use cookies.</p></div>
<main><article class="post-17"><header><h1>A &lt;title&gt;</h1><span>by someone</span></header>
<p>First&nbsp; <b>bo</b>ld<br>line<p>Second<script>var t = "</p>";</script> one.<ul><li>a</li><li>b <a href='x>y'>link</a></ul>
<form><p>Your mail</p><button>Send</button></form><aside>Elsewhere</aside><div id="comments"><article><p>Nice!</p></article></div>
<!-- <p>hidden</p> --><table><tr><td>1<td>2</table>5 < 6</article></main><div class="sidebar-right">Popular</div><footer>&copy; us</footer>"""


@pytest.fixture(scope="module")
def texts(spark):
    made = [soup(i, 30 + i) for i in range(40)] + [soup(40, 3)]
    rows = [(i, f"https://soup.example/{i}", page, text) for i, (page, text) in enumerate(made)]
    rows += [(i, url, ARTICLE, "A <title> First bold line Second one. a b link 1 2 5 < 6") for i, url in ((100, "https://News.example/a"), (101, None))]
    rows += [(102, "https://soup.example/n", None, ""), (103, "x", "", ""), (104, None, "just text", "just text"), (105, "http://long.example", "<p>" + "word " * 200_000, ("word " * 200_000).strip())]
    rows += [rows[0], rows[0]]
    pages = spark.createDataFrame([(*row[:3], "old", row[3]) for row in rows], "page_id long, url string, html string, text string, expected string")
    return with_main_text(pages).collect()


def test_main_text_of_every_page(texts):
    assert len(texts) == 49
    for row in texts:
        assert row.text == row.expected, row.page_id


def test_no_pages(spark):
    assert with_main_text(spark.createDataFrame([], "url string, html string")).count() == 0


@pytest.mark.parametrize("page", ["<![foo[ x", "<", "<a", '<a href="', "</", "<!--", "<script>", "</div></p>x", "<!x", "<p" * 50, "<div>" * 5000 + "x", '<a "' * 5001, "&#xffffffff; &bogus;"])
def test_broken_markup_is_read(page):
    assert all(block.text for block in page_blocks(page))
