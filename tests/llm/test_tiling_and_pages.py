"""Greedy string tiling against a plain version, and main texts of pages without an article element."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np

from reelstar.llm import decontamination, extraction
from reelstar.llm.words import word_numbers


def plain_tiling(a: list[str], b: list[str], n: int) -> float:
    free_a, free_b = [True] * len(a), [True] * len(b)
    while True:
        best = (0, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                k = 0
                while i + k < len(a) and j + k < len(b) and a[i + k] == b[j + k] and free_a[i + k] and free_b[j + k]:
                    k += 1
                if k > best[0]:
                    best = (k, i, j)
        k, i, j = best
        if k < n:
            return 1 - sum(free_a) / len(a)
        free_a[i:i + k], free_b[j:j + k] = [False] * k, [False] * k


def test_coverage_equals_plain_tiling():
    r = random.Random(7)
    for turn in range(150):
        letters = "ab" if turn % 3 == 0 else "abcde"
        a, b = (r.choices(letters, k=r.randint(1, 40)) for _ in range(2))
        cut = r.randint(0, len(a))
        b = b[:10] + a[cut:] + b[10:20] + a[:cut] if turn % 2 else b
        found = decontamination.coverage(word_numbers(" ".join(a)), word_numbers(" ".join(b)), 3)
        assert abs(found - plain_tiling(a, b, 3)) < 1e-9, (a, b)


def test_repetitive_texts_take_little_memory():
    item, text = word_numbers("again " * 200), word_numbers("again " * 200_000)
    tracemalloc.start()
    assert decontamination.coverage(item, text) == 1
    assert tracemalloc.get_traced_memory()[1] < 300e6
    tracemalloc.stop()
    assert decontamination.coverage(np.empty(0, np.uint64), text) == 0


LONG = "This is a paragraph of the article that has quite a few words in it and goes on for a while."


def test_notices_adverts_and_comments_go():
    for aside in ('section id="comments"', 'div class="comments-section"', 'div class="user-comments"',
                  'div class="banner-ad"', 'div class="cookie-consent"'):
        page = f"<main><article><h1>Title</h1><p>{LONG}</p><{aside}><p>{LONG[:60]}</p></{aside.split()[0]}></article></main>"
        assert extraction.main_text(page) == f"Title\n{LONG}", aside


def test_page_without_an_article_element():
    page = f"""<body><div class="top-nav"><a href=x>Home</a></div><div class="post"><h1><a href="/a">A linked headline</a></h1>
      <p>{LONG}</p><p><a href="/b">A paragraph that is for the most part a link</a> to read.</p></div>
      <div class="ad">Buy these shoes now</div><p>Copyright 2020 Someone</p><p>&copy; Someone</p></body>"""
    assert extraction.main_text(page).split("\n") == [
        "A linked headline", LONG, "A paragraph that is for the most part a link to read."]
