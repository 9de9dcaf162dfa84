"""Spelling variants: each rare word is traced to the frequent word it misspells.

Two words are near if one inserted, deleted or replaced letter parts them. A word's
bigrams are ordered by rarity. The rarest three are its prefix, and two of them that
don't overlap are its pivots, chosen for the least frequency. One edit leaves a pivot
whole, and with it all letters on the far side of the edit: either the left pivot with
everything before it, or the right pivot with everything behind it. So a pivot is looked
up among other words' prefixes together with these letters, which fixes its position too.
Only pairs found in this way are compared letter by letter.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters of a word, as a character class: Latin with the accents of Western Europe.
LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 6
MIN_COUNT = 5
#: A word is the form of another if it occurs so many times as often.
FORM_RATIO = 5
GRAM = 2
#: Bigrams of which two never overlap.
PREFIX_GRAMS = GRAM + 1
HASH_PRIME = (1 << 61) - 1


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences, for runs of letters with only A-Z lower-cased.

    A null text has no words. Columns of ``docs`` other than ``text`` are not read.
    """
    runs = docs.select(F.explode(F.split("text", f"[^{LETTERS}]+")).alias("run"))
    counted = runs.filter(F.length("run") >= min_length).groupBy("run").count()
    word = F.translate("run", string.ascii_uppercase, string.ascii_lowercase).alias("word")
    return counted.groupBy(word).agg(F.sum("count").alias("n")).filter(F.col("n") >= min_count)


def grams(word: str) -> list[str]:
    return [word[start : start + GRAM] for start in range(len(word) - GRAM + 1)]


def choose_pivots(firsts: dict[int, int], lasts: dict[int, int]) -> tuple[int, int]:
    """One of ``firsts`` and one of ``lasts`` behind it that don't overlap, of the least total weight.

    Both give a weight to each place where a gram stands. The lightest first gram that ends
    before each last one is carried along.
    """
    best = lightest = None
    waiting = sorted(firsts, reverse=True)
    for place in sorted(lasts):
        while waiting and waiting[-1] + GRAM <= place:
            first = waiting.pop()
            lightest = min(lightest or (firsts[first], first), (firsts[first], first))
        if lightest:
            pair = lightest[0] + lasts[place], lightest[1], place
            best = min(best or pair, pair)
    return best[1:]


def _running_hashes(letters: Iterable[str], start: int) -> list[int]:
    """A hash of the first letters, up to each one."""
    hashes = accumulate(map(ord, letters), lambda value, letter: (value * 0x100000001B3 + letter) % HASH_PRIME, initial=start)
    return list(hashes)


def signature(word: str, rarity: dict[str, int]) -> tuple[int, list[int], list[int]]:
    """The rank that ends the word's prefix, its keys as the pivots' owner, and those as the prefix's owner.

    A key stands for a gram with all letters on one side of it. Of a gram that stands in
    several places, the first counts with what comes before and the last with what comes
    behind: an edit elsewhere leaves them the first and the last.
    """
    spelled = grams(word)
    last = sorted([rarity[gram] for gram in spelled])[PREFIX_GRAMS - 1]
    rare = {gram: rarity[gram] for gram in set(spelled) if rarity[gram] <= last}
    firsts = {word.index(gram): rank for gram, rank in rare.items()}
    lasts = {word.rindex(gram): rank for gram, rank in rare.items()}
    left, right = choose_pivots(firsts, lasts)
    heads, tails, size = _running_hashes(word, 1), _running_hashes(reversed(word), 2), len(word)
    prefix = [heads[place + GRAM] for place in firsts] + [tails[size - place] for place in lasts]
    return last, [heads[left + GRAM], tails[size - right]], prefix


def _count_grams(words: DataFrame) -> dict[str, int]:
    """In how many places of all words each gram stands: at most the square of the number of letters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter(gram for batch in batches for word in batch.column("word").to_pylist() for gram in grams(word))
        yield pa.record_batch({"gram": pa.array(counts, pa.string()), "n": pa.array(counts.values(), pa.int64())})

    counted = words.select("word").mapInArrow(run, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return {row.gram: row.n for row in counted.collect()}


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``near`` and ``near_n`` for all pairs that one edit parts, both ways round.

    ``words`` holds distinct words of four letters or more and their counts.
    """
    counts = _count_grams(words)
    rarity = {gram: rank for rank, gram in enumerate(sorted(counts, key=lambda gram: (counts[gram], gram)))}

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = [signature(word, rarity) for word in batch.column("word").to_pylist()]
            lasts, pivots, prefixes = zip(*signed, strict=True) if signed else ((), (), ())
            kind = pa.list_(pa.int64())
            added = {"last": pa.array(lasts, pa.int32()), "pivots": pa.array(pivots, kind)}
            columns = {name: batch.column(name) for name in ("word", "n")}
            yield pa.record_batch(columns | added | {"prefix": pa.array(prefixes, kind)})

    schema = "word string, n long, last int, pivots array<long>, prefix array<long>"
    signed = words.select("word", "n").mapInArrow(sign, schema).checkpoint()
    own = signed.select("word", "n", "last", F.explode("pivots").alias("key"))
    others = signed.select(
        F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("last").alias("near_last"), F.explode("prefix").alias("key")
    )
    alike = (
        (F.col("last") <= F.col("near_last"))
        & (F.abs(F.length("word") - F.length("near")) <= 1)
        & (F.levenshtein("word", "near", 1) == 1)
    )
    found = own.join(others, "key").filter(alike).select("word", "n", "near", "near_n")
    columns = ["word", "n", "near", "near_n"]
    turned = F.struct(*(F.col(found_as).alias(name) for found_as, name in zip(columns[2:] + columns[:2], columns)))
    return found.select(F.inline(F.array(F.struct(*columns), turned))).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Follow each ``word`` from form to form to the last; the steps double from round to round."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = roots.join(onward, "root", "left").select("word", "root", "further").checkpoint()
        if moved.filter("further is not null").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("further", "root").alias("root"))


def group_spellings(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Every frequent enough word with its near words and the form that it is a variant of.

    ``form`` is the near word of largest count (ties: first in code-point order), if that
    is at least ``FORM_RATIO`` times the word's own; else null. ``root`` is the end of the
    chain of forms, or the word itself. ``n_near`` counts near words, ``form_n`` is the
    form's count. Empty tables and texts without words give no rows.
    """
    words = count_words(docs, min_length, min_count).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    nearest = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.order") >= F.col("n") * FORM_RATIO
    judged = (
        words.join(nearest, "word", "left")
        .select(
            "word",
            F.when(is_form, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, -F.col("best.order")).alias("form_n"),
        )
        .checkpoint()
    )
    rooted = judged.join(_roots(judged.filter("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
