"""Token counts of a document's sections, from encoding the document once.

Encoding each section by itself gives other tokens than the model sees. Here the whole text is
encoded, each token gets its span of bytes, and token spans are joined to section spans. A token that
crosses a border goes to one section by a stated rule, so counts add up to the document's own.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable

import numpy as np
import regex
from pyspark.sql import DataFrame

from chainsignals.llm.text import map_texts, read_corpus

#: How the vocabulary splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that the pattern would be slow to match, or unable to.
LONG_BLANK = regex.compile(r"\p{White_Space}{1000,}+")
RULES = ("first", "last", "most")


def load_encoder(ranks: bytes) -> tuple[Callable[[str], np.ndarray], np.ndarray]:
    """A function from text to token ids, and each id's length in bytes, from a file of token ranks."""
    import tiktoken

    known = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
    encoding, whole = (
        tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=known, special_tokens={})
        for name, pattern in (("ranks", PATTERN), ("whole", r"[\s\S]+"))
    )
    sizes = np.zeros(max(known.values(), default=-1) + 1, np.int64)
    for token, rank in known.items():
        sizes[rank] = len(token)

    def encode(text: str) -> np.ndarray:
        """Long runs of white space are one piece each, but for a last sign that may belong to the next word."""
        tokens, at = [], 0
        for run in LONG_BLANK.finditer(text):
            end = run.end() if run.end() == len(text) else run.end() - 1
            tokens += encoding.encode_ordinary(text[at : run.start()]) + whole.encode_ordinary(text[run.start() : end])
            at = end
        return np.array(tokens + encoding.encode_ordinary(text[at:]), np.int64)

    return encode, sizes


def attribute(ends: np.ndarray, borders: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section; section i has the bytes from borders[i] to borders[i + 1].

    ``first`` gives a token to the section of its first byte, ``last`` to that of its last byte, and
    ``most`` to the one with most of its bytes, the earlier of equals.
    """
    starts = np.concatenate([[0], ends[:-1]])
    first = np.searchsorted(borders, starts, side="right") - 1
    last = np.searchsorted(borders, ends, side="left") - 1
    owner = last.copy() if rule == "last" else first.copy()
    if rule == "most":
        for t in np.flatnonzero(first != last):
            cuts = np.clip(borders[first[t] : last[t] + 2], starts[t], ends[t])
            owner[t] = first[t] + int(np.diff(cuts).argmax())
    return np.bincount(owner, minlength=len(borders) - 1)


def line_borders(text: bytes) -> tuple[list[str], np.ndarray]:
    """Sections of plain text: its first line, and each later line with the break before it."""
    breaks = np.flatnonzero(np.frombuffer(text, np.uint8) == 10)
    return ["title", *["line"] * len(breaks)], np.concatenate([[0], breaks, [len(text)]]).astype(np.int64)


def count_section_tokens(
    docs: DataFrame,
    ranks_path: str,
    rule: str = "most",
    sections: Callable[[bytes], tuple[list[str], np.ndarray]] = line_borders,
) -> DataFrame:
    """For every row: doc_id, n_tokens of the whole text, and sections (name, start, stop, n_tokens).

    ``sections`` names consecutive sections of a UTF-8 text and gives the byte where each starts, and
    at last the text's length. ``start`` and ``stop`` count bytes. The sections' n_tokens add up to
    the document's. Null and empty texts have no tokens and one empty section. Repeated rows stay.
    ``ranks_path`` is a rank file on the driver, or in any store that Spark reads; its few hundred
    kilobytes are sent to each executor once.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    spark = docs.sparkSession
    if os.path.exists(ranks_path):
        with open(ranks_path, "rb") as f:
            ranks = f.read()
    else:
        ranks = bytes(spark.read.format("binaryFile").load(ranks_path).first()["content"])
    sent = spark.sparkContext.broadcast(ranks)

    def start() -> Callable[[bytes], tuple]:
        encode, sizes = load_encoder(sent.value)

        def count(text: bytes) -> tuple:
            names, borders = sections(text)
            tokens = encode(text.decode()) if text else np.empty(0, np.int64)
            ends = np.cumsum(sizes[tokens])
            counts = attribute(ends, borders, rule) if len(tokens) else np.zeros(len(names), int)
            found = zip(names, borders[:-1].tolist(), borders[1:].tolist(), counts.tolist(), strict=True)
            return len(tokens), [dict(zip(("name", "start", "stop", "n_tokens"), s, strict=True)) for s in found]

        return count

    kinds = "n_tokens long, sections array<struct<name: string, start: long, stop: long, n_tokens: long>>"
    return map_texts(docs, "text", ["doc_id"], kinds, start)


def section_tokens(spark, root: str, ranks_path: str | None = None) -> DataFrame:
    """Tokens of each document of a corpus by title and later lines, with the lines listed.

    ``ranks_path`` defaults to byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_section_tokens(read_corpus(spark, root), path)
