"""Spelling variants against all pairs compared; words are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

from quire.llm.spelling import choose_pivots, group_spellings

ODD = [None, "", " 12 ", "a" * 70_000, "anana " * 3, "ananan Ananan ANANAN×ananan", "Élévation élévation", "x. y"]


def one_edit_apart(one: str, two: str) -> bool:
    short, long = sorted((one, two), key=len)
    if len(short) == len(long):
        return sum(a != b for a, b in zip(short, long, strict=True)) == 1
    return len(long) - len(short) == 1 and any(long[:at] + long[at + 1 :] == short for at in range(len(long)))


def expected(texts: list[str | None], min_length: int, min_count: int) -> set[tuple]:
    runs = re.findall("[A-Za-zÀ-ÿ]+", "\n".join(text or "" for text in texts))
    counts = Counter(re.sub("[A-Z]", lambda letter: letter[0].lower(), run) for run in runs)
    counts = {word: n for word, n in counts.items() if n >= min_count and len(word) >= min_length}
    near = {word: [] for word in counts}
    for one, two in combinations(counts, 2):
        if one_edit_apart(one, two):
            near[one].append(two)
            near[two].append(one)
    forms = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda other: (-counts[other], other), default=None)
        if best and counts[best] >= 5 * n:
            forms[word] = best

    def root(word: str) -> str:
        return root(forms[word]) if word in forms else word

    return {(w, forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}


def test_variants_equal_brute_force(spark):
    draw = random.Random(5)
    words = ["".join(draw.choices("abcé", k=draw.randint(4, 9))) for _ in range(60)]
    for word in list(words):
        at = draw.randrange(len(word))
        words += [word[:at] + word[at + 1 :], word[:at] + "d" + word[at:], word[:at] + "a" + word[at + 1 :]]
    words += ["chainaa", "chainab", "chainbb", "chaincb"]  # forms of forms
    times = [draw.choice([1, 2, 10, 11, 60]) for _ in words[:-4]] + [1, 6, 40, 300]
    texts = [" ".join([word] * n) for word, n in zip(words, times, strict=True)] + ODD
    docs = spark.createDataFrame([(text, 1, "x") for text in texts], "text string, n long, word string")
    for least in ((4, 1), (6, 5)):
        assert {tuple(row) for row in group_spellings(docs, *least).collect()} == expected(texts, *least)
    twice = group_spellings(docs.union(docs), 6, 5)
    assert {tuple(row) for row in twice.collect()} == expected(texts * 2, 6, 5)


def test_without_words(spark):
    docs = spark.createDataFrame([(None,), ("one two",)], "text string")
    assert group_spellings(docs).collect() == group_spellings(docs.limit(0)).collect() == []


def test_pivots_are_the_lightest_pair_apart():
    draw = random.Random(6)
    for _ in range(300):
        firsts, lasts = ({place: draw.randint(0, 9) for place in draw.sample(range(8), 3)} for _ in range(2))
        pairs = [(firsts[one] + lasts[two]) for one in firsts for two in lasts if two - one > 1]
        if pairs:
            one, two = choose_pivots(firsts, lasts)
            assert two - one > 1
            assert firsts[one] + lasts[two] == min(pairs)
