"""Language identification with error-correcting output codes.

Every language gets a codeword of +1 and -1. One binary classifier over byte n-grams learns each
bit. A text's language is the one whose codeword has the smallest loss against the classifiers'
outputs, where a bit counts for a language by how well it was learned there. If another codeword is
nearly as close, the answer is flagged as ambiguous.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsignals.llm.ordering import even_hash
from chainsignals.llm.text import map_texts, read_corpus

#: Hashed n-gram features.
BINS = 4096
LETTER = regex.compile(r"\p{L}")
#: ASCII other than letters to a space.
_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def ngram_profile(text: str) -> np.ndarray:
    """Square roots of the shares of hashed 1- to 4-byte runs of the lower-cased letters."""
    runs = text.lower().encode("utf-8", "replace").translate(_LETTERS).split()
    data = np.frombuffer(b" " + b" ".join(runs) + b" ", np.uint8).astype(np.uint32)
    counts, gram = np.zeros(BINS), np.zeros(len(data), np.uint32)
    for n in range(1, 5):
        if len(data) < n:
            break
        gram = gram[: len(data) - n + 1] * np.uint32(257) + data[n - 1 :]
        counts += np.bincount((gram * np.uint32(2654435761) + np.uint32(n)) >> np.uint32(20), minlength=BINS)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 for each language: all ways to split up to 6, well-spaced random rows beyond."""
    if languages < 2:
        return np.zeros((languages, 0), np.float32)
    if languages <= 6:
        bits = [b for b in product((-1, 1), repeat=languages) if b[:1] == (1,) and -1 in b]
        return np.array(bits, np.float32).T
    rng = np.random.default_rng(5)
    tries = rng.choice(np.array([-1, 1], np.float32), (200, languages, math.ceil(15 * math.log2(languages))))
    apart = [(t @ t.T - 10 * len(t[0]) * np.eye(languages)).max() for t in tries]
    return tries[int(np.argmin(apart))]


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Language, its probability and whether a second language is more than half as likely.

        ``und``, 0 and true for a text without a letter, or where no language is known.
        """
        if not self.languages or not LETTER.search(text):
            return "und", 0.0, True
        outputs = ngram_profile(text) @ self.weights + self.bias
        loss = (self.trust * np.logaddexp(0, -self.codes * outputs)).sum(axis=1)
        chance = np.exp(loss.min() - loss)
        first = int(loss.argmin())
        second = max(np.delete(chance, first), default=0.0)
        return self.languages[first], float(1 / chance.sum()), bool(second > 0.5)


def fit(profiles: np.ndarray, labels: list[str], steps: int = 300, penalty: float = 1e-4) -> LanguageModel:
    """Logistic regression for each bit, trained together by gradient steps with momentum."""
    languages = sorted(set(labels))
    of = np.array([languages.index(x) for x in labels], int)
    codes = codewords(len(languages))
    count, bits = len(labels), codes.shape[1] if languages else 0
    weights, bias = np.zeros((BINS, bits), np.float32), np.zeros(bits, np.float32)
    if bits:
        want, move, shift = codes[of], np.zeros_like(weights), np.zeros_like(bias)
        share = ((1 / np.bincount(of))[of, None] * count / len(languages)).astype(np.float32)
        for _ in range(steps):
            pull = share * want / (1 + np.exp(want * (profiles @ weights + bias)))
            move = 0.95 * move + (pull.T @ profiles).T / count - penalty * weights
            shift = 0.95 * shift + pull.mean(axis=0)
            weights, bias = weights + 2 * move, bias + 2 * shift
        right = (profiles @ weights + bias) * want > 0
        trust = np.array([right[of == k].mean(axis=0) + 1e-6 for k in range(len(languages))])
        trust *= bits / trust.sum(axis=1, keepdims=True)
    else:
        trust = np.ones((len(languages), 0))
    return LanguageModel(languages, codes, weights, bias, trust)


def train(docs: DataFrame, usable: Column | None = None, per_language: int = 250, max_languages: int = 200, max_documents: int = 6000) -> LanguageModel:
    """A model of the languages in ``docs`` (doc_id, text, lang), from a sample that ids decide.

    About ``per_language`` documents of each language are used, or all if there are fewer, and of
    each also the first words, so that short texts are learned too. ``usable`` says which rows may
    be learned from. Rows without a language or a letter teach nothing. Only the sample's n-gram
    profiles reach the driver, 32 KB for each document. With many languages each gets fewer documents, so that there
    are about ``max_documents`` in all; more than ``max_languages`` languages are an error.
    """
    known = docs.where(F.col("lang").isNotNull())
    known = known if usable is None else known.where(usable)
    sizes = known.groupBy("lang").count().limit(max_languages + 1).collect()
    if len(sizes) > max_languages:
        raise ValueError(f"more than {max_languages} languages")
    if not sizes:
        return fit(np.zeros((0, BINS), np.float32), [])
    share = min(per_language, max_documents / len(sizes))
    rates = F.create_map(*(F.lit(x) for r in sizes for x in (r["lang"], share / r["count"])))
    sample = known.where(even_hash(F.lit(29), F.col("doc_id")) < rates[F.col("lang")])

    def start() -> Callable[[bytes], tuple]:
        def profiles(text: bytes) -> tuple:
            whole = text.decode()
            parts = [whole, " ".join(whole[:400].split()[:6])]
            return ([ngram_profile(p).tobytes() for p in parts if LETTER.search(p)],)

        return profiles

    rows = map_texts(sample, "text", ["lang"], "parts array<binary>", start).collect()
    pairs = sorted((r["lang"], bytes(p)) for r in rows for p in r["parts"])
    if not pairs:
        return fit(np.zeros((0, BINS), np.float32), [])
    return fit(np.stack([np.frombuffer(p, np.float32) for _, p in pairs]), [x for x, _ in pairs])


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (default: doc_id) with lang_pred, score (0 to 1) and ambiguous, for each row.

    Whole texts are read. Null texts and texts without a letter are ``und``. Repeated rows stay.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def start() -> Callable[[bytes], tuple]:
        known = sent.value
        return lambda text: known.predict(text.decode())

    return map_texts(docs, "text", keep or ["doc_id"], "lang_pred string, score double, ambiguous boolean", start)


def language_of_documents(spark, root: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read_corpus(spark, root).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs, train(docs, usable=~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
