"""Keeping documents by their share of content, with lines labelled by a conditional random field.

Each line of a text is content or boilerplate. A linear-chain conditional random field scores a
line by what it is made of (capitals, digits, signs, word length) and by the label of the line before, and
Viterbi decoding finds the best sequence of labels for the whole text. The field learns from
documents that are labelled good or bad as a whole.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsignals.llm.ordering import even_hash
from chainsignals.llm.text import blank_words, map_texts, read_corpus

# Kinds of bytes: small letters and leading bytes of non-ASCII characters, capitals, digits, white
# space, sentence marks, exclamation marks, symbols, other signs, following bytes.
SMALL, CAPITAL, DIGIT, SPACE, MARK, CRY, SYMBOL, OTHER, FOLLOWING = range(9)
SYMBOLS = b"#*$%&|<>"


def _kind(c: int) -> int:
    char = chr(c)
    if c >= 128:
        return FOLLOWING if c < 0xC0 else SMALL
    if char.isalpha():
        return SMALL if char.islower() else CAPITAL
    if char.isdigit():
        return DIGIT
    if c == 32 or 9 <= c <= 13:
        return SPACE
    if c in SYMBOLS:
        return SYMBOL
    return CRY if char == "!" else MARK if char in ".,;:?'\"()-" else OTHER


KINDS = np.array([_kind(c) for c in range(256)], np.int64)
#: Per line: shares of capitals, digits, marks, !, symbols and other signs; average word; a constant.
#: Length is left out: headings and short closing lines of good texts would look like boilerplate.
FEATURES = 8


def count_kinds(text: bytes) -> np.ndarray:
    """Bytes of each kind in every \\n-separated line."""
    data = np.frombuffer(text, np.uint8)
    ends = np.flatnonzero(data == 10)
    line = np.repeat(np.arange(len(ends) + 1), np.diff([0, *(ends + 1), len(data)]))
    return np.bincount(line * 9 + KINDS[data], minlength=9 * (len(ends) + 1)).reshape(-1, 9)


def line_features(kinds: np.ndarray) -> np.ndarray:
    """Features of every line that isn't blank. A few characters in a short line say little, so its
    shares are taken of 30 characters more."""
    chars = kinds[:, :SPACE].sum(axis=1) + kinds[:, MARK:FOLLOWING].sum(axis=1)
    kinds, chars = kinds[chars > 0], chars[chars > 0]
    words = kinds[:, SPACE] + 1
    shares = kinds[:, [CAPITAL, DIGIT, MARK, CRY, SYMBOL, OTHER]] / (chars[:, None] + 30)
    more = [np.minimum(chars / words, 20) / 20, np.ones(len(words))]
    return np.column_stack([np.sqrt(shares), *more])


@dataclass
class LineField:
    """``weights`` score a line as content over boilerplate; ``moves[a, b]`` scores b after a."""

    weights: np.ndarray
    moves: np.ndarray

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The most likely labels of a text's lines, true for content."""
        scores = (features @ self.weights).tolist()
        (bb, bc), (cb, cc) = self.moves.tolist()
        boiler, content = 0.0, 0.0
        from_content = []
        for i, score in enumerate(scores):
            if i:
                to_b, to_c = content + cb > boiler + bb, content + cc >= boiler + bc
                from_content.append((to_b, to_c))
                boiler, content = (content + cb if to_b else boiler + bb), (content + cc if to_c else boiler + bc)
            content += score
        labels = [content >= boiler] if scores else []
        for back in reversed(from_content):
            labels.append(back[labels[-1]])
        return np.array(labels[::-1], bool)


def fit_field(features: np.ndarray, labels: np.ndarray, chains: int = 64, steps: int = 250, penalty: float = 1e-3) -> LineField:
    """Maximum likelihood with a penalty on large weights, by gradient steps with momentum.

    The lines, in order, are cut into equal chains (a rest of fewer lines than chains is left out),
    which are summed over together by the forward-backward algorithm.
    """
    length = len(labels) // chains
    field = LineField(np.zeros(FEATURES), np.zeros((2, 2)))
    if length < 2:
        return field
    x = features[: chains * length].reshape(chains, length, -1)
    y = labels[: chains * length].reshape(chains, length).astype(int)
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[:, :-1].ravel(), y[:, 1:].ravel()), 1)
    speed, turn = np.zeros(FEATURES), np.zeros((2, 2))
    for _ in range(steps):
        score = np.exp(np.clip(np.stack([np.zeros(y.shape), x @ field.weights], axis=2), -30, 30))
        move = np.exp(field.moves)
        ahead, behind = np.empty_like(score), np.empty_like(score)
        ahead[:, 0], behind[:, -1] = score[:, 0], 1
        for t in range(1, length):
            ahead[:, t] = (ahead[:, t - 1] / ahead[:, t - 1].sum(axis=1, keepdims=True)) @ move * score[:, t]
            after = score[:, -t] * behind[:, -t]
            behind[:, -t - 1] = after / after.sum(axis=1, keepdims=True) @ move.T
        each = ahead * behind
        content = (each / each.sum(axis=2, keepdims=True))[:, :, 1]
        pair = ahead[:, :-1, :, None] * move * (score * behind)[:, 1:, None, :]
        pair /= pair.sum(axis=(2, 3), keepdims=True)
        speed = 0.9 * speed + np.einsum("ct,ctf->f", y - content, x) / y.size - penalty * field.weights
        turn = 0.9 * turn + (seen - pair.sum(axis=(0, 1))) / y.size - penalty * field.moves
        field = LineField(field.weights + speed, field.moves + turn)
    return field


def train(docs: DataFrame, labels: DataFrame, sample: int = 2000, most_lines: int = 1000) -> LineField:
    """A field learned from ``docs`` (doc_id, text) whose ``labels`` (doc_id, quality) are 0 or 1.

    About ``sample`` labelled documents, which ids decide, are used in their natural shares. A document with more
    than ``most_lines`` lines teaches by that many consecutive ones, from a place that its content decides, so at
    most 32 bytes times ``sample`` times ``most_lines`` reach the driver. Of rows that share a doc_id, one is used.
    The documents follow one another in an order that mixes both, so changes of label
    are learned too. Without both qualities the field keeps every line.
    """
    marked = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sizes = [r["count"] for r in marked.groupBy("quality").count().collect()]
    if len(sizes) < 2:
        return LineField(np.zeros(FEATURES), np.zeros((2, 2)))
    chosen = marked.where(even_hash(F.lit(31), F.col("doc_id")) < sample / sum(sizes)).withColumnRenamed("doc_id", "_id")
    texts = docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("_id"))
    texts = texts.groupBy("doc_id", "quality").agg(F.min("text").alias("text"))

    def start() -> Callable[[bytes], tuple]:
        def features(text: bytes) -> tuple:
            lines = line_features(count_kinds(text)).astype(np.float32)
            first = crc32(text) % max(1, len(lines) - most_lines + 1)
            return (lines[first : first + most_lines].tobytes(),)

        return features

    rows = map_texts(texts, "text", ["doc_id", "quality"], "lines binary", start).collect()
    rows.sort(key=lambda r: (r["doc_id"] * 2654435761 % (1 << 32), bytes(r["lines"])))
    lines = [np.frombuffer(r["lines"], np.float32).reshape(-1, FEATURES) for r in rows]
    if not lines:
        return LineField(np.zeros(FEATURES), np.zeros((2, 2)))
    return fit_field(np.concatenate(lines), np.repeat([r["quality"] for r in rows], [len(x) for x in lines]))


def repeated_words(words: list[bytes], run: int = 5) -> int:
    """Words that lie in a run of ``run`` words found more than once, its first place included."""
    count = len(words) - run + 1
    if count < 2:
        return 0
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.uint64, len(words))
    mixed = np.zeros(count, np.uint64)
    for i in range(run):
        mixed = (mixed ^ ids[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
    order = np.argsort(mixed, kind="stable")
    same = mixed[order][1:] == mixed[order][:-1]
    if not same.any():
        return 0
    twice = np.zeros(count, np.int64)
    twice[order[1:][same]] = twice[order[:-1][same]] = 1
    return int((np.convolve(twice, np.ones(run, np.int64)) > 0).sum())


def judge(text: bytes, field: LineField, min_share: float) -> tuple:
    """Counts of one text, and whether its lines are content for the most part."""
    words = blank_words(text)
    kinds = count_kinds(text)
    total = kinds.sum(axis=0)
    lines = [x for x in text.split(b"\n") if x.strip()]
    repeats = repeated_words(words)
    failed = len(words) < 10 or 100 * repeats > 20 * len(words)
    content = field.decode(line_features(kinds))
    sizes = np.array([len(x) for x in lines], np.int64)
    share = float(sizes[content].sum() / sizes.sum()) if len(lines) else 0.0
    characters = int(len(text) - total[SPACE] - total[FOLLOWING])
    return (
        len(words), characters, int(total[SYMBOL]), len(lines) - len(set(lines)), repeats,
        failed, share, not failed and share >= min_share,
    )


def keep_by_content(docs: DataFrame, field: LineField, min_share: float = 0.5) -> DataFrame:
    """For every row of ``docs``: doc_id, counts of its whole text, content_share and kept.

    ``kept`` is false for texts under 10 words, for texts with over a fifth of the words in repeated
    5-word runs (base_failed), and where content lines hold under ``min_share`` of the bytes. Null
    and blank texts have no words. Repeated rows are judged one by one.
    """
    sent = docs.sparkSession.sparkContext.broadcast(field)

    def start() -> Callable[[bytes], tuple]:
        known = sent.value
        return lambda text: judge(text, known, min_share)

    fields = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, content_share double, kept boolean"
    )
    return map_texts(docs, "text", ["doc_id"], fields, start)


def content_lines(text: str, field: LineField) -> list[tuple[str, bool]]:
    """The lines of a text that aren't blank, each with true for content."""
    lines = [x for x in text.encode().split(b"\n") if x.strip()]
    labels = field.decode(line_features(count_kinds(text.encode())))
    return [(x.decode(), bool(y)) for x, y in zip(lines, labels, strict=True)]


def quality_by_lines(spark, root: str) -> DataFrame:
    """Which documents of a corpus are mostly content, by labels of their lines."""
    docs = read_corpus(spark, root)
    return keep_by_content(docs, train(docs, read_corpus(spark, root, "labels")))
