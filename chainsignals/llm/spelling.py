"""Spelling variants: words that differ by one character, and the common form that each stands for.

All near pairs of a vocabulary are found by composing three finite-state machines: the minimised
acceptor of the vocabulary, a transducer that makes exactly one edit, and the acceptor again.

The composition is split by its initial state. Two words that are one edit apart agree either in the
first half of the shorter one or in the last half. So words are dealt out by length and by the state
that their first half leads to, and once more in reverse by their last half. Every part has an acceptor
of its own, and each near pair is accepted by exactly one part.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsignals.plans.workspace import materialize

#: A run of letters, accented Latin ones included.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Words that one part may hold before it is split.
PART_WORDS = 20_000


class Acceptor:
    """The smallest automaton that accepts exactly the given words, sorted and without repeats.

    A state is a number; ``arcs[state]`` has the next state for each letter, and ``ends[state]`` says
    whether a word may end there. States from which the same endings follow are one state.
    """

    def __init__(self, words: Iterable[str]):
        self.arcs: list[dict[str, int]] = []
        self.ends: list[bool] = []
        self._known: dict[tuple, int] = {}
        self._meeting: dict[tuple[int, int], bool] = {}
        # States along the latest word; later words can still add arcs to them.
        ends, arcs, last = [False], [{}], ""

        def settle(depth: int) -> None:
            while len(arcs) > depth + 1:
                state = self._state(ends.pop(), arcs.pop())
                arcs[-1][last[len(arcs) - 1]] = state

        for word in words:
            common = len(commonprefix((last, word)))
            settle(common)
            for _ in range(len(word) - common):
                ends.append(False)
                arcs.append({})
            ends[-1], last = True, word
        settle(0)
        self.start = self._state(ends[0], arcs[0])

    def _state(self, ends: bool, arcs: dict[str, int]) -> int:
        state = self._known.setdefault((ends, *arcs.items()), len(self.arcs))
        if state == len(self.arcs):
            self.arcs.append(arcs)
            self.ends.append(ends)
        return state

    def steps(self, one: int, two: int) -> list[tuple[str, int, int]]:
        """Letters that both states accept, with the states that follow."""
        of_two = self.arcs[two]
        return [(a, after, of_two[a]) for a, after in self.arcs[one].items() if a in of_two]

    def meet(self, one: int, two: int) -> bool:
        """Whether any ending leads from both states to the end of a word."""
        known, todo = self._meeting, [(one, two)]
        while todo:
            pair = todo[-1]
            if pair not in known:
                if pair[0] == pair[1] or self.ends[pair[0]] and self.ends[pair[1]]:
                    known[pair] = True
                else:
                    after = [(x, y) for _, x, y in self.steps(*pair)]
                    if any(map(known.get, after)):
                        known[pair] = True
                    elif new := next((p for p in after if p not in known), None):
                        todo.append(new)
                        continue
                    else:
                        known[pair] = False
            todo.pop()
        return known[one, two]

    def shared_endings(self, one: int, two: int) -> Iterator[str]:
        """All endings that lead from both states to the end of a word."""
        path: list[str] = []
        todo = [(one, two, 0, "")] if self.meet(one, two) else []
        while todo:
            one, two, depth, letter = todo.pop()
            path[max(0, depth - 1) :] = letter
            if self.ends[one] and self.ends[two]:
                yield "".join(path)
            todo += [(x, y, depth + 1, a) for a, x, y in self.steps(one, two) if self.meet(x, y)]


def one_edit_pairs(words: Iterable[str]) -> Iterator[tuple[str, str]]:
    """Pairs of sorted distinct words that differ by one replaced or one inserted letter, each pair once.

    The transducer copies letters, makes its edit, and copies again. While it copies, both acceptors
    are in the same state. After the edit they accept what endings their states share. An inserted
    letter is taken to be the first that differs, so a doubled letter gives one pair.
    """
    machine, path = Acceptor(words), []
    todo = [(machine.start, 0, "")]
    while todo:
        state, depth, letter = todo.pop()
        path[max(0, depth - 1) :] = letter
        arcs = list(machine.arcs[state].items())
        for i, (a, after_a) in enumerate(arcs):
            todo.append((after_a, depth + 1, a))
            for b, after_b in arcs[i + 1 :]:
                for rest in machine.shared_endings(after_a, after_b):
                    before = "".join(path)
                    yield before + a + rest, before + b + rest
            for rest in machine.shared_endings(state, after_a):
                if rest[:1] != a:
                    before = "".join(path)
                    yield before + rest, before + a + rest


def half(length: Column | int) -> Column | int:
    """Letters that two words one edit apart must share at one end, where the shorter has ``length``."""
    return length // 2 if isinstance(length, int) else F.floor(length / 2).cast("int")


def part_pairs(length: int, reverse: bool, words: list[tuple[str, int, int]], cell: tuple[int, int]) -> Iterator[tuple]:
    """Near pairs (word, near, n of near), both ways, that belong to one part.

    ``words`` has (word, n, piece). A pair belongs here if its shorter word has ``length`` letters, if its
    pieces are those of the ``cell``, and in a reversed part only if the first halves differ.
    """
    counts = {w: (n, piece) for w, n, piece in words}
    turn = (lambda w: w[::-1]) if reverse else (lambda w: w)
    for one, two in one_edit_pairs(sorted(map(turn, counts))):
        one, two = turn(one), turn(two)
        if min(len(one), len(two)) != length or reverse and one[: half(length)] == two[: half(length)]:
            continue
        (n_one, piece_one), (n_two, piece_two) = counts[one], counts[two]
        if (min(piece_one, piece_two), max(piece_one, piece_two)) == cell:
            yield one, two, n_two
            yield two, one, n_one


def compose_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs in rows (length, reverse, key, low, high, piece, word, n) that are sorted by part."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    found: list[tuple] = []

    def flush() -> pa.RecordBatch:
        columns = list(zip(*found)) or [(), (), ()]
        made = [pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.string(), pa.int64()), strict=True)]
        found.clear()
        return pa.RecordBatch.from_arrays(made, names=["word", "near", "near_n"])

    for (length, reverse, _, low, high), part in groupby(rows(), key=lambda r: r[:5]):
        words = [(r[6], r[7], r[5]) for r in part]
        if len(words) > 1:
            for pair in part_pairs(length, reverse, words, (low, high)):
                found.append(pair)
                if len(found) >= 10_000:
                    yield flush()
    yield flush()


def near_words(vocabulary: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """All pairs (word, near, near_n) of ``vocabulary`` (word, n) that are one edit apart, both ways.

    ``vocabulary`` should be a saved table without repeated or empty words. A part with more than
    ``part_words`` words is cut into pieces, and every two pieces are composed in a task of their own.
    """
    length = F.char_length("word")
    places = F.array(
        *(
            F.struct((length - longer).alias("length"), F.lit(reverse).alias("reverse"))
            for longer in (0, 1)
            for reverse in (False, True)
        )
    )
    size = half(F.col("place.length"))
    end = F.when(F.col("place.reverse"), F.substring("word", length - size + 1, size)).otherwise(F.substring("word", F.lit(1), size))
    dealt = vocabulary.withColumn("place", F.explode(places)).where("place.length > 0").select("place.*", end.alias("key"), "word", "n")
    part = ["length", "reverse", "key"]
    sizes = dealt.groupBy(*part).agg(F.ceil(F.count("*") / part_words).cast("int").alias("pieces"))
    large = sizes.where("pieces > 1")
    cut = dealt.join(large, part, "left").withColumn("pieces", F.coalesce("pieces", F.lit(1)))
    piece = F.pmod(F.xxhash64("word"), F.col("pieces")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    cells = cut.withColumn("piece", piece).withColumn("other", other)
    low, high = F.least("piece", "other").alias("low"), F.greatest("piece", "other").alias("high")
    rows = cells.select(*part, low, high, "piece", "word", "n")
    order = [*part, "low", "high"]
    return rows.repartition(*order).sortWithinPartitions(*order).mapInArrow(compose_parts, "word string, near string, near_n long")


def final_forms(forms: DataFrame, steps: int) -> DataFrame:
    """Follow ``forms`` (word, form) to the last word of each chain of at most ``steps``: (word, root)."""
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    for _ in range(math.ceil(math.log2(max(1, steps)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root")))
    return roots


def occurrences(docs: DataFrame) -> DataFrame:
    """Every run of letters in the whole texts of ``docs``, lower-cased in A-Z, as (doc_id, word).

    A null text has none.
    """
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))
    plain = F.octet_length("run") == F.char_length("run")
    upper = "".join(map(chr, range(65, 91)))
    return runs.select("doc_id", F.when(plain, F.lower("run")).otherwise(F.translate("run", upper, upper.lower())).alias("word"))


def spelling_variants(
    words: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10, part_words: int = PART_WORDS
) -> DataFrame:
    """Distinct words of ``words`` (one row for each occurrence) with the common word each is a variant of.

    Columns: word, form, root, n, n_near, form_n. Words have at least ``min_length`` letters and occur
    ``n`` times, at least ``min_count``. ``n_near`` counts the words one edit apart. The ``form`` is the most
    common of them (of equals the first in code-point order), if it is at least ``ratio`` times as common as the
    word, and ``form_n`` is its count; else both are null. ``root`` is where forms lead in the end, the word
    itself if it has no form. Null and empty words don't count. No words give no rows.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, so that forms never lead back")
    counts = words.where(F.char_length("word") >= max(1, min_length)).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = materialize(counts.where(F.col("n") >= min_count))
    most = vocabulary.agg(F.max("n")).first()[0] or 1
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(vocabulary, part_words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = -F.col("best.rank") >= F.col("n") * ratio
    found = materialize(
        vocabulary.join(near, "word", "left").select(
            "word", F.when(common, F.col("best.near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(common, -F.col("best.rank")).alias("form_n"),
        )
    )
    # Every step leads to a word that is `ratio` times as common, which bounds the chains.
    roots = final_forms(found.where("form IS NOT NULL"), steps=int(math.log(most, ratio)) + 1)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
