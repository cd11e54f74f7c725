"""Main text of pages with unusual wrappers, made up for the tests."""

import pytest

from tokoflow.llm import html_text

TEXT = "A long enough story about a river and its stones."


@pytest.mark.parametrize(
    "page",
    [
        f"<body><div class='site has-sidebar'><article><p>{TEXT}</p></article><div class=sidebar>Other things</div></div></body>",
        f"<body><article class='post no-comments'><p>{TEXT}</p><div class=share>Share it</div></article></body>",
        f"<body><form action=x><div><p>{TEXT}</p></div><div class=search>Find</div></form></body>",
        f"<body><main><div id=search-page><p>{TEXT}</p></div></main></body>",
        f"<body><article><p>{TEXT}</p></article><div id=comments><article>Me too</article></div></body>",
    ],
)
def test_a_name_does_not_condemn_the_article(page):
    assert html_text.main_text(page, frozenset()) == TEXT


def test_a_notice_that_a_site_repeats_inside_its_articles_is_left_out(spark):
    story = "<p>Story {0} on <a href=x>river {0}</a> and <b>stones</b></p>"
    pages = [(i, f"http://a.example/{i}", f"<article>{story.format(i)}<div class=x1>Read our magazine</div></article>") for i in range(12)]
    copied = "<article><p>One story under many addresses</p></article><footer>{0}</footer>"
    pages += [(i, f"http://b.example/{i}", copied.format(i)) for i in range(12, 24)]
    found = html_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    want = {i: f"Story {i} on river {i} and stones" if i < 12 else "One story under many addresses" for i in range(24)}
    assert {row.page_id: row.text for row in found} == want
