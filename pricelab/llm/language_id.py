"""Language identification by cross-parsing.

For each language, labelled text is turned into a suffix automaton, which
accepts every substring of it. A document is then cut, from left to right, into
the longest phrases found in that text. Text in the automaton's own language
needs few phrases; the language that needs fewest wins.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelab.llm.arrays import slices
from pricelab.llm.common import body
from pricelab.llm.samples import by_class, fold

UNKNOWN = "und"
REFERENCE_CHARS = 24_000  # of labelled text in each language's automaton
SAMPLE_DOCS = 128  # of each language, which this text comes from
SEGMENT = 1024  # parsed side by side; costs one phrase more at most for each


class Transitions:
    """A sparse table of state by symbol: ``table[state, symbol]`` is the next state, -1 for none.

    The rows of all states lie over one another in one array, each moved by its
    ``base`` to where its entries meet free cells; ``owner`` tells whose a cell is.
    It takes memory for the transitions that exist, however many symbols there are.
    """

    def __init__(self, base: np.ndarray, owner: np.ndarray, target: np.ndarray):
        self.base, self.owner, self.target = base, owner, target

    def __getitem__(self, at: tuple) -> np.ndarray:
        state, symbol = at
        cell = self.base[state] + symbol
        return np.where(self.owner[cell] == state, self.target[cell], -1)

    @classmethod
    def packed(cls, step: list[dict[int, int]], symbols: int) -> Transitions:
        """The table of each state's transitions, given as {symbol: next state}."""
        size = 2 * sum(map(len, step)) + symbols
        base = np.zeros(len(step), np.int32)
        owner, target = np.full((2, size + symbols), -1, np.int32)
        rng = np.random.default_rng(0)
        # States with many transitions are placed while most cells are free.
        for state in sorted((i for i, out in enumerate(step) if len(out) > 1), key=lambda i: -len(step[i])):
            own = np.fromiter(step[state], np.int64)
            while (owner[own + (at := int(rng.integers(size - symbols + 1)))] >= 0).any():
                pass
            base[state], owner[own + at], target[own + at] = at, state, list(step[state].values())
        single = np.array([(i, *next(iter(out.items()))) for i, out in enumerate(step) if len(out) == 1], np.int64).reshape(-1, 3)
        free = symbols + np.flatnonzero(owner[symbols:size] < 0)[: len(single)]
        base[single[:, 0]], owner[free], target[free] = free - single[:, 1], single[:, 0], single[:, 2]
        return cls(base, owner, target)

    @classmethod
    def joined(cls, tables: list[Transitions], first: np.ndarray) -> Transitions:
        """One table for all, where the states of each count from its ``first``."""
        cells = np.cumsum([0, *(len(t.owner) for t in tables)])
        moved = lambda states, by: np.where(states < 0, -1, states + by).astype(np.int32)
        return cls(
            np.concatenate([t.base + c for t, c in zip(tables, cells)]),
            np.concatenate([moved(t.owner, f) for t, f in zip(tables, first)]),
            np.concatenate([moved(t.target, f) for t, f in zip(tables, first)]),
        )


def suffix_automaton(text: list[int], symbols: int) -> Transitions:
    """The transitions of a suffix automaton of a text of symbols below ``symbols``."""
    step, link, length, last = [{}], [-1], [0], 0
    for symbol in text:
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in step[at]:
            step[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = step[at][symbol]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(step)
                step.append(dict(step[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and step[at].get(symbol) == target:
                    step[at][symbol] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    return Transitions.packed(step, symbols)


def _spread(text: str, chars: int, pieces: int = 4) -> str:
    """``chars`` characters of a text, in pieces from its beginning to its end."""
    if len(text) <= chars:
        return text
    size = chars // pieces
    return " ".join(text[i * (len(text) - size) // (pieces - 1) :][:size] for i in range(pieces))


class LanguageModel:
    """Suffix automata of labelled text, one for each language."""

    def __init__(self, sample: pd.DataFrame, reference_chars: int = REFERENCE_CHARS):
        self.languages = sorted(sample.label.unique())
        texts = {}
        for language in self.languages:
            own = [" ".join("".join(c if c.isalpha() else " " for c in t.lower()).split()) for t in sample.text[sample.label == language]]
            share = reference_chars // max(1, len(own)) + 1
            texts[language] = " ".join(_spread(t, share) for t in own)[:reference_chars]
        letters = sorted({c for t in texts.values() for c in t} | {" "})
        # Symbol 0 stands for letters that no reference has; each of the others has its own.
        self.symbol = np.zeros(0x110000, np.int32)
        self.symbol[[c for c in range(0x110000) if not chr(c).isalpha()]] = 1 + letters.index(" ")
        self.symbol[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        tables = [suffix_automaton(self.symbol[[ord(c) for c in texts[x]]].tolist(), len(letters) + 1) for x in self.languages]
        self.root = np.cumsum([0, *(len(t.base) for t in tables)])[:-1].astype(np.int32)
        self.table = Transitions.joined(tables, self.root) if tables else None
        # A longer reference explains any text a little better; phrases cost their pointer's length.
        self.cost = np.log2([max(2, len(texts[x])) for x in self.languages])

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Normalised phrases of each text (rows) in each language (columns)."""
        texts = [t.lower() for t in texts]
        sizes = np.array([len(t) for t in texts], np.int64)
        symbols = self.symbol[np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)]
        pieces = -(-sizes // SEGMENT)
        doc = np.repeat(np.arange(len(texts)), pieces)
        nth = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = (np.cumsum(sizes) - sizes)[doc] + nth * SEGMENT
        length = np.minimum(SEGMENT, sizes[doc] - nth * SEGMENT)
        order = np.argsort(-length, kind="stable")
        doc, start, length = doc[order], start[order], length[order]
        root = self.root[:, None]
        state, count = np.repeat(root, len(doc), 1), np.ones((len(root), len(doc)), np.int32)
        active = np.searchsorted(-length, -np.arange(1, SEGMENT + 1), "right")
        for i in range(int(length[0]) if len(length) else 0):
            m = active[i]
            symbol = symbols[start[:m] + i]
            onward = self.table[state[:, :m], symbol]
            ends = onward < 0
            count[:, :m] += ends
            state[:, :m] = np.where(ends, np.maximum(self.table[root, symbol], root), onward)
        total = np.array([np.bincount(doc, row, len(texts)) for row in count]).reshape(len(root), len(texts))
        return (total * self.cost[:, None]).T / np.maximum(sizes, 1)[:, None]

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language of each text and how clearly it leads, from 0 to 1."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        cost = np.sort(costs := self.phrases(texts), axis=1)
        lead = 1 - cost[:, 0] / np.maximum(cost[:, 1], 1e-9) if len(self.languages) > 1 else np.ones(len(texts))
        return [self.languages[i] for i in costs.argmin(axis=1)], np.clip(lead, 0, 1)


def identify_languages(docs: DataFrame, learn: Column | None = None, reference_chars: int = REFERENCE_CHARS) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` for each whole text.

    Learns from ``text`` and non-null ``lang`` of the documents where ``learn``
    holds (all by default): ``reference_chars`` characters of each language,
    drawn from all over SAMPLE_DOCS documents. A text that is null or has no letters is
    ``und`` with score 0, as is every text if nothing can be learned. Rows stay
    as they are; columns of the two names are replaced.
    """
    sample = by_class(docs, "lang", F.lit(True) if learn is None else learn, SAMPLE_DOCS, 4 * reference_chars // SAMPLE_DOCS)
    model = docs.sparkSession.sparkContext.broadcast(LanguageModel(sample, reference_chars))
    kept = docs.drop("lang_pred", "score")
    names = kept.columns

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text", 1_500_000):
            found, score = model.value.predict(batch.column("_text").to_pylist())
            letters = batch.column("_letters").to_pylist()
            columns = [pa.array([x if ok else UNKNOWN for x, ok in zip(found, letters)], pa.string()), pa.array(score * np.array(letters))]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *columns], [*names, "lang_pred", "score"])

    schema = kept.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    ready = kept.withColumns({"_text": body(), "_letters": body().rlike(r"\p{L}")})
    return ready.mapInArrow(predict, schema)


def held_out_languages(docs: DataFrame) -> DataFrame:
    """Predicted language of every document, learned without a quarter of them.

    Returns doc_id, held_out (the document was not learned from), lang_pred and score.
    """
    held_out = fold("doc_id", 4) == 2
    found = identify_languages(docs.select("doc_id", "text", "lang"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def keep_known_languages(docs: DataFrame, languages: Sequence[str] | None = None) -> DataFrame:
    """``docs`` without the documents that aren't in one of ``languages``.

    By default these are all that ``docs`` names, and only texts without letters go: a
    small lead marks texts that mix languages, not bad ones. The columns stay as
    they are, whatever their names.
    """
    row = docs.select(F.struct("*").alias("row"), "doc_id", "text", "lang")
    known = F.col("lang_pred").isin(list(languages)) if languages is not None else F.col("lang_pred") != UNKNOWN
    return identify_languages(row).where(known).select("row.*")
