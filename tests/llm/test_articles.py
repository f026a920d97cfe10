"""Article extraction from pages made up for the tests."""

import time

import pytest

from gemfin.llm.pages import extract_articles, main_text

PART = ("A long part of the article, with some marks, and more. " * 9).strip()


def test_a_form_around_the_page_keeps_the_article_and_loses_its_controls():
    inner = f"<nav>Menu</nav><h1>Title</h1><div><p>{PART}</p><p>Short.</p></div>"
    page = f"<body><form action=/>{inner}<select><option>One</select><button>Go</button><textarea>Say it</textarea></form>"
    assert main_text(page) == f"Title\n\n{PART}\n\nShort."
    assert main_text(f"<body><article><h1>Title</h1><p>{PART}</p></article><form><p>Your name, please.</p><input></form>") == f"Title\n\n{PART}"


@pytest.mark.parametrize("depth", [1, 3, 5, 12])
def test_plain_elements_inside_an_article_only_group_its_parts(depth):
    assert main_text(f"<body><article><p>{PART}</p>{'<div>' * depth}<p>Deep one.</p>{'</div>' * depth}</article>") == f"{PART}\n\nDeep one."


def test_deep_pages_take_time_in_proportion():
    begun = time.perf_counter()
    assert main_text(f"<body>{'<div>' * 5000}{PART}{'</div>' * 5000}") == PART
    assert main_text("<ul><li>" * 5000 + PART) == PART
    assert time.perf_counter() - begun < 2


def test_one_row_per_page(spark):
    pages = spark.createDataFrame([(1, "u", f"<p>{PART}", "x"), (2, None, None, "x"), (3, "v", "", "x")], "page_id long, url string, html string, text string")
    assert sorted(map(tuple, extract_articles(pages).collect())) == [(1, "u", PART, len(PART)), (2, None, "", 0), (3, "v", "", 0)]
    assert extract_articles(pages.limit(0)).collect() == []
