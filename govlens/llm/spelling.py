"""Spelling variants: words of a corpus grouped under their usual form.

Two words are near if they differ by exactly one inserted, deleted or replaced code
point. A word is a variant of its most frequent near word if that is much more
frequent, and forms are followed up to the root.

Near words are found in sorted lists. Each word is compared with the list by the
edit matrix, of which only the three cells around the diagonal can stay below two.
Words of the list that share a prefix share the matrix rows of that prefix, so a row
is computed once for the whole range, and a range is skipped as soon as its row
holds nothing below two. Numpy does this for many words at a time, one code point
after another.

One edit touches one third of a word and leaves the other two. So the list is
divided into many short ones, of words that have two thirds in common, and Spark
spreads these over its tasks.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from govlens.llm.shared import cut_lineage, text_of

WORD = "[A-Za-zÀ-ÿ]+"
MIN_LENGTH, MIN_COUNT = 5, 3
#: A word's form occurs at least so many times as often.
RATIO = 2
#: Words looked up at once in a sorted list.
_AT_ONCE = 20_000


def word_runs(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """doc_id and word for each run of letters in ``docs`` (doc_id, text) of at least
    ``min_length`` code points. Only A to Z are put in lower case. A null text has
    no words."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all(text_of(), F.lit(WORD), F.lit(0))).alias("word"))
    lower = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return runs.where(F.length("word") >= min_length).withColumn("word", F.when(F.col("word").rlike("[A-Z]"), lower).otherwise(F.col("word")))


def vocabulary(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """word and n, how often it occurs in ``words``, for words of some length and
    frequency. Null words don't count."""
    return words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _lists(known: DataFrame) -> DataFrame:
    """Every word in each sorted list that it belongs to.

    A list is for pairs whose shorter word has ``size`` code points, and for one third
    of it, in which the edit lies. Its words agree in what is before and after that
    third; ``rest`` is the third itself, one longer in the longer word of a pair."""
    places = []
    for longer in (0, 1):
        size = F.length("word") - longer
        for third in range(3):
            start, end = F.floor(size * third / 3).cast("int"), F.floor(size * (third + 1) / 3).cast("int")
            before = F.substring("word", F.lit(1), start)
            after = F.substring("word", end + longer + 1, F.length("word"))
            rest = F.substring("word", start + 1, end + longer - start)
            places.append(F.struct(size.alias("size"), F.concat_ws("\n", F.lit(third), size, before, after).alias("list"), rest.alias("rest")))
    return known.select("word", "n", F.explode(F.array(*places)).alias("at")).where("at.size > 0").select("at.list", "at.rest", "word", "n")


def near_in_lists(lists: np.ndarray, rests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places i < j of all pairs in the same list whose rests are one edit apart.
    Both arrays are sorted by list, then rest, and no rest repeats in its list."""
    count = len(rests)
    sizes = np.fromiter(map(len, rests), np.int64, count)
    letters = np.frombuffer("".join(rests).encode("utf-32-le"), np.uint32)
    letters = np.append(letters, np.uint32(0))
    offsets = np.cumsum(sizes) - sizes

    def letter(word: np.ndarray, at: int) -> np.ndarray:
        """The letter of each word at a place, 0 outside the word."""
        inside = (at >= 0) & (at < sizes[word])
        return np.where(inside, letters[np.where(inside, offsets[word] + at, -1)], 0)

    # Where a range of words with the same first letters begins, for each number of letters.
    everywhere = np.arange(count)
    begins = np.concatenate([[True], lists[1:] != lists[:-1]])
    ranges = [np.flatnonzero(begins)]
    for depth in range(int(sizes.max(initial=0))):
        here = letter(everywhere, depth)
        begins = begins | np.concatenate([[True], here[1:] != here[:-1]])
        ranges.append(np.flatnonzero(begins & (sizes > depth)))

    found = []
    for first in range(0, count, _AT_ONCE):
        word = everywhere[first : first + _AT_ONCE]
        low = ranges[0][np.searchsorted(ranges[0], word, "right") - 1]
        high = np.append(ranges[0], count)[np.searchsorted(ranges[0], word, "right")]
        # The matrix row: cells left of, on and right of the diagonal.
        row = np.tile(np.array([[2], [0], [1]], np.int8), len(word))
        for depth in range(len(ranges)):
            # The range's first word may end here; its distance is the word's last cell.
            ends = sizes[low] == depth
            cell = sizes[word] - depth + 1
            near = ends & (low > word) & (cell >= 0) & (cell <= 2)
            near[near] = row[cell[near], np.flatnonzero(near)] == 1
            found.append((word[near], low[near]))
            if depth + 1 == len(ranges):
                break
            nexts = ranges[depth + 1]
            begin, end = np.searchsorted(nexts, low), np.searchsorted(nexts, high)
            parent = np.repeat(np.arange(len(word)), end - begin)
            child = np.arange(len(parent)) - np.repeat(np.cumsum(end - begin) - end, end - begin)
            low = nexts[child]
            high = np.minimum(np.append(nexts, count)[child + 1], high[parent])
            word, (left, middle, right) = word[parent], row[:, parent]
            here = letter(low, depth)
            new_left = np.minimum(left + (here != letter(word, depth - 1)), middle + 1)
            new_middle = np.minimum(np.minimum(middle + (here != letter(word, depth)), right + 1), new_left + 1)
            new_right = np.minimum(right + (here != letter(word, depth + 1)), new_middle + 1)
            row = np.minimum(np.stack([new_left, new_middle, new_right]), 2).astype(np.int8)
            # Skip ranges beyond one edit, and those before the word, which find it themselves.
            keep = (row.min(axis=0) < 2) & (high - 1 > word)
            word, low, high, row = word[keep], low[keep], high[keep], row[:, keep]
    return np.concatenate([a for a, _ in found] or [everywhere]), np.concatenate([b for _, b in found] or [everywhere])


def _pairs(rows: pd.DataFrame) -> pd.DataFrame:
    """Near words within sorted lists, both ways."""
    lists = rows["list"].to_numpy()
    same = np.concatenate([[False], lists[1:] == lists[:-1], [False]])
    rows = rows[same[1:] | same[:-1]]
    lists, rests, words, n = (rows[c].to_numpy() for c in ("list", "rest", "word", "n"))
    a, b = near_in_lists(lists, rests)
    sizes = np.fromiter(map(len, rests), np.int64, len(rests))
    shorter, longer = np.where(sizes[a] <= sizes[b], a, b), np.where(sizes[a] <= sizes[b], b, a)
    keep = np.ones(len(a), bool)
    for i, (s, l) in enumerate(zip(shorter, longer)):
        third, size = lists[s].split("\n", 2)[:2]
        if len(words[s]) > int(size):
            # Two words of the longer size: their own list reports them.
            keep[i] = False
        elif sizes[s] < sizes[l] and third != "2" and rests[l].startswith(rests[s]):
            # The letter added after this third is also added before the next, which reports it.
            keep[i] = False
    a, b = a[keep], b[keep]
    return pd.DataFrame({"word": np.append(words[a], words[b]), "near": np.append(words[b], words[a]), "near_n": np.append(n[b], n[a])})


def near_words(known: DataFrame) -> DataFrame:
    """word, near and near_n for all pairs of words in ``known`` (word, n; each word
    once) that differ by exactly one code point inserted, deleted or replaced."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for rows in batches:
            # The last list may go on in the next batch.
            if rows.empty:
                continue
            newest = rows["list"].iloc[-1]
            last = int((rows["list"] == newest).to_numpy().argmax())
            if last or (held and held[-1]["list"].iloc[-1] != newest):
                yield _pairs(pd.concat([*held, rows.iloc[:last]], ignore_index=True))
                held = []
            held.append(rows.iloc[last:])
        if held:
            yield _pairs(pd.concat(held, ignore_index=True))

    return _lists(known).repartition("list").sortWithinPartitions("list", "rest").mapInPandas(scan, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """word and root, the end of its chain of forms, for ``forms`` (word, form). Each
    round doubles the steps taken; a chain has few, as counts at least double."""
    reached = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = cut_lineage(reached.join(further, "root", "left"))
        if longer.where("further is not null").isEmpty():
            return reached
        reached = longer.select("word", F.coalesce("further", "root").alias("root"))


def spelling_forms(known: DataFrame, ratio: float = RATIO) -> DataFrame:
    """For each word of ``known`` (word, n): form, root, n, n_near and form_n.

    The form is the near word with the largest n (of equals, the first in code-point
    order), if that is at least ``ratio`` times the word's own; else null, as is
    form_n. The root is the last word on the way from form to form, the word itself
    if it has none. An empty input gives no row.
    """
    known = cut_lineage(known)
    usual: Column = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    best = near_words(known).groupBy("word").agg(F.count("*").alias("n_near"), usual.alias("usual"))
    is_form = -F.col("usual.less") >= ratio * F.col("n")
    found = cut_lineage(
        known.join(best, "word", "left").select(
            "word",
            F.when(is_form, F.col("usual.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, -F.col("usual.less")).alias("form_n"),
        )
    )
    roots = _roots(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
