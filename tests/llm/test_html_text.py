import html
import random
import re
import time
from itertools import product

import pytest

from touchline.llm.html_text import extract_main_text, main_text, minimum_cut, split_blocks, train_classifier

# Made-up pages with the parts that a reader would skip.
PAGE = """<html><head><title>T</title><script>if (a < b) "</p>"</script></head><body><header><h1>Site</h1></header>
<nav><ul><li><a href=/a>Home</a><li><a href="/b>">News</a></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>A&nbsp;title</h1><p>First <b>bold</b>
 line &amp;amp; more<br>end.<p>Second.<div class="ad">Buy!</div><form><label>Mail</label><input></form>
<p>Third &lt;p&gt;.</p><section id="comments"><p>Nice post!</p></section></article><aside>Other</aside><footer>&copy; 2020"""


def test_parts_of_a_page():
    weights = train_classifier([PAGE])
    assert main_text(PAGE, weights) == "A title\nFirst bold line &amp; more end.\nSecond.\nThird <p>."
    assert main_text("", weights) == "" and main_text("<p", weights) in ("", "<p")


def test_text_after_raw_elements_is_kept():
    raw = [
        "<script>for(i=0;i<n;i++){f(i)}</script>",
        "<SCRIPT>if(a<b)c='</p>'</Script >",
        """<script><!-- write("<script>a<b</script>") //--></script>""",
        "<script><!-- hide\nif(a<b)c() </script>",
        "<style>/* a<b */</style>",
        "<textarea>a<b</textarea>",
        "<template><script>x<y;s='</script></template>",
        "<svg><title>a</svg>",
    ]
    for each in raw:
        page = f"<article><p>Before.</p>{each}<p>After.</p></article><script>last()</script>"
        assert [block.text for block in split_blocks(page)] == ["Before.", "After."], each
    assert [block.text for block in split_blocks("<title>i<n</title><p>Text.</p><script>i<n")] == ["Text."]


def test_page_without_marks_keeps_its_long_text():
    weights = train_classifier([PAGE.replace("Second.", "A long sentence with many words stands here. " * 9)] * 5)
    prose = "Here stands a long sentence that tells the reader something. " * 6
    page = f"<div><a href=x>Home</a></div><div><p>{prose}</p><p>{prose}</p></div><div><a href=y>Imprint</a></div>"
    assert prose.strip() in main_text(page, weights)


def test_minimum_cut_is_the_best_labelling():
    draw = random.Random(5)
    for _ in range(60):
        size = draw.randint(1, 7)
        scores = [draw.uniform(-2, 2) for _ in range(size)]
        edges = [(a, b, draw.random()) for a in range(size) for b in range(a) if draw.random() < 0.6]

        def cost(labels):
            against = sum(abs(score) for score, label in zip(scores, labels) if label != (score > 0))
            return against + sum(weight for a, b, weight in edges if labels[a] != labels[b])

        best = min(map(cost, product([False, True], repeat=size)))
        assert abs(cost(minimum_cut(scores, edges)) - best) < 1e-6


def test_articles_of_all_pages(spark, odd_dir):
    pages = spark.read.parquet(f"{odd_dir}/pages.parquet")
    found = {row["page_id"]: row for row in extract_main_text(pages).collect()}
    for row in pages.collect():
        article = re.search(r"(?s)<article>(.*?)</article>", row["html"] or "")
        parts = re.split(r"</?(?:p|h1)>", re.sub(r"</?b>|<br>", " ", article[1])) if article else []
        expected = "\n".join(" ".join(html.unescape(part).split()) for part in parts if part.strip())
        assert found[row["page_id"]]["text"] == expected
        assert found[row["page_id"]]["n_chars"] == len(expected)


def test_long_page_is_handled_whole():
    page = "<article>" + "".join(f"<p>Paragraph {i}.</p>" for i in range(20000)) + "</article>"
    assert len(split_blocks(page)) == 20000
    assert main_text(page, train_classifier([PAGE])).count("\n") == 19999


@pytest.mark.parametrize("names", ["layout has-sidebar", "page no-sidebar", "post share-enabled", "site-header-fixed content", "widget"])
def test_wrappers_with_misleading_names_keep_the_article(names):
    page = PAGE.replace("<body>", f'<body><div class="{names}">').replace("<aside>", "</div><aside>")
    assert main_text(page, train_classifier([PAGE])) == main_text(PAGE, train_classifier([PAGE]))


def test_articles_in_side_parts_stay_out():
    extra = '<div class="comments"><article><p>Me too!</p></article></div><nav><article>Teaser</article></nav></article>'
    page = PAGE.replace("</article>", extra)
    assert main_text(page, train_classifier([PAGE])) == main_text(PAGE, train_classifier([PAGE]))


@pytest.mark.parametrize("part", ["<a ", "<a \"", "<a '>' ", "<!x ", "<", "<a href=\"x'> ", "<p>'\"", "<?"])
def test_broken_markup_takes_linear_time(part):
    start = time.process_time()
    split_blocks(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 10


def test_unclosed_quote_does_not_swallow_the_page():
    assert [block.text for block in split_blocks('<p>One.</p><a href="x>link</a><p>Two.</p>')] == ["One.", "link", "Two."]


def test_empty_table_and_clashing_columns(spark, odd_dir):
    pages = spark.read.parquet(f"{odd_dir}/pages.parquet").limit(20).persist()
    assert extract_main_text(pages.limit(0)).collect() == []
    more = pages.selectExpr("*", "1 AS text", "2 AS order", "3 AS row", "4 AS n_chars")
    assert sorted(map(tuple, extract_main_text(more).collect())) == sorted(map(tuple, extract_main_text(pages).collect()))
