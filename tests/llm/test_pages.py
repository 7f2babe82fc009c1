"""Reading the elements of odd pages (made up for these tests)."""

from __future__ import annotations

import time

import pytest

from vitrine.llm.main_text import Page, sample_sentences


def _texts(html: str) -> list[str]:
    return [text for _, text, _ in Page(html).blocks]


@pytest.mark.parametrize("part", ["a<b ", "<b x='", "<!a ", "</b ", '<p "', "<script ", "<b '\"", "< ", "<!-- <a "])
@pytest.mark.parametrize("end", ["", "'>", ">"])
def test_a_megabyte_of_unclosed_tags_is_read_in_one_pass(part, end):
    start = time.process_time()
    Page(part * (1_000_000 // len(part)) + end)
    assert time.process_time() - start < 20


def test_text_that_only_looks_like_a_tag_stays():
    assert _texts("<p>1 <2 and a</p>x <b") == ["1 <2 and a", "x <b"]
    assert _texts("<p title='a>b'>one</p><p title=\"open>two</p>") == ["one", "two"]
    assert _texts("<p>one</p><!-- never closed <p>two") == ["one"]


def test_only_code_titles_and_controls_are_unread():
    html = "<title>t</title><p>x <math><mi>y</mi></math> <svg><text>z</text></svg></p><noscript>n</noscript><script>s</script><select>o</select>"
    assert _texts(html) == ["x y z", "n"]


def test_sample_is_bounded_and_distinct(spark):
    rows = [(f"<p>Page {i % 50}.</p>",) for i in range(500)] + [(None,)]
    pages = spark.createDataFrame(rows, "html string")
    assert len(sample_sentences(pages, 20)) == 20
    assert sorted(sample_sentences(pages)) == sorted(f"Page {i}." for i in range(50))
