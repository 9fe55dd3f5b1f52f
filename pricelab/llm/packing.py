"""Pack tokenized documents into sequences of one length with little padding.

A document is cut where it is longer than a sequence, and once near its end. The pieces are then
dealt to windows by multiway differencing (Karmarkar and Karp): every partial
solution is a row of window loads, and the two most uneven ones are merged with
the heaviest loads of one on the lightest of the other, until one solution is
left. Its windows are nearly equal, so that with just enough windows each is
nearly full. If one still exceeds the capacity, one more window is used.

Documents are tokenized once and written; groups of pieces are packed side by
side from their lengths, whatever their documents.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelab.llm.arrays import ranges, slices
from pricelab.llm.common import body, materialize

CAPACITY = 4096
LOOSE = 64
GROUP_PIECES = 4_000  # packed together; about one window of each group is padding
KNOWN_WORDS = 600_000


class Numbering(dict):
    """Numbers keys from 0 as they are first looked up."""

    def __missing__(self, key: bytes) -> int:
        number = self[key] = len(self)
        return number


class WordEncoder:
    """Token ids of whole texts, looked up word by word.

    No token of the vocabulary spans white space, so a text has the ids of its
    words in turn. The tokenizer sees each word once, as long as no more than
    KNOWN_WORDS are remembered.
    """

    END = b" "  # no word has a space

    def __init__(self, vocabulary: str, end_id: int):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.end_id, self.tails = end_id, {b"": []}
        self._forget()

    def _forget(self) -> None:
        self.numbers = Numbering({self.END: 0})
        self.ids, self.sizes = np.array([self.end_id], np.int32), np.array([1])

    def _tokenize(self, words: list[bytes]) -> list[list[int]]:
        """The ids of each word.

        The tokenizer lower-cases and parts letters from other characters. Where that
        is all there is to do, the vocabulary's merges are applied directly.
        """
        model, found, rest = self.tokenizer.model, [], []
        for i, word in enumerate(words):
            stem = word.rstrip(b".,;:!?")
            tail = word[len(stem) :]
            if not stem.isalpha():  # of bytes: ASCII letters only
                rest.append(i)
            elif tail not in self.tails:
                self.tails[tail] = self.tokenizer.encode(tail.decode(), add_special_tokens=False).ids
            found.append([token.id for token in model.tokenize(stem.lower().decode())] + self.tails[tail] if stem.isalpha() else [])
        coded = self.tokenizer.encode_batch_fast([words[i].decode() for i in rest], add_special_tokens=False)
        for i, own in zip(rest, coded):
            found[i] = own.ids
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, the end id behind each, and how many each has."""
        if len(self.numbers) > KNOWN_WORDS:
            self._forget()
        words, ends = [], []
        for raw in texts.cast(pa.binary()).to_pylist():
            words += raw.split()  # of bytes: at the six ASCII white space characters
            words.append(self.END)
            ends.append(len(words))
        order = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        found = self._tokenize(list(islice(self.numbers, len(self.sizes), None)))
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.int32))
        self.sizes = np.append(self.sizes, np.fromiter(map(len, found), np.int64))
        sizes = self.sizes[order]
        counts = np.diff(np.append(0, np.cumsum(sizes)[np.array(ends, int) - 1]))
        return self.ids[ranges((np.cumsum(self.sizes) - self.sizes)[order], sizes)], counts


_ENCODERS: dict[Broadcast, WordEncoder] = {}


def _encoder(vocabulary: Broadcast) -> WordEncoder:
    """This worker's encoder, kept from task to task with the words that it knows."""
    if vocabulary not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        _ENCODERS.clear()
        _ENCODERS[vocabulary] = WordEncoder(*vocabulary.value)
    return _ENCODERS[vocabulary]


def cut(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Where documents of ``counts`` ids, one after another, begin, are cut and end.

    A document gives full sequences first. What is left of it is cut once more, so
    that its last ids, fewer than LOOSE, can even out windows of larger pieces.
    """
    ends = np.cumsum(counts)
    full = counts // capacity
    blocks = np.repeat(ends - counts, full) + capacity * (1 + ranges(np.zeros(len(counts), np.int64), full))
    return np.unique(np.concatenate([[0], blocks, ends - counts % capacity % LOOSE, ends]))


def token_pieces(
    docs: DataFrame, vocabulary_path: str | None = None, end_id: int = 2, capacity: int = CAPACITY, with_ids: bool = True
) -> DataFrame:
    """Each whole text as pieces of at most ``capacity`` token ids, ``end_id`` at its end.

    The vocabulary file of the tokenizers library is read where the job is started
    and defaults to word_bpe_49k.json in TOKENIZER_DIR; another one has to lower-case
    and to part letters, digits and other characters as that does. A null or empty text has
    the end id only. Repeated rows are documents of their own. Returns doc_id,
    start (ids of the document before the piece), length, ids_crc32 (of little-endian
    unsigned 32-bit ids), doc_tokens and, unless told otherwise, ids.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        shared = partial(_encoder, docs.sparkSession.sparkContext.broadcast((file.read(), end_id)))
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *(["ids"] if with_ids else [])]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared()
        for batch in slices(batches, "text", 2_000_000):
            ids, counts = encoder.encode(batch.column("text"))
            edges = cut(counts, capacity)
            length, doc = np.diff(edges), np.searchsorted(np.cumsum(counts), edges[:-1], "right")
            start = edges[:-1] - (np.cumsum(counts) - counts)[doc]
            raw = memoryview(ids.astype("<u4").tobytes())
            crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(edges.tolist(), edges[1:].tolist())]
            columns = [batch.column("doc_id").take(pa.array(doc)), *(pa.array(c, pa.int64()) for c in (start, length, crc, counts[doc]))]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids, pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint" + (", ids array<int>" if with_ids else "")
    return docs.select("doc_id", body().alias("text")).mapInArrow(encode, schema)


def difference(sizes: np.ndarray, windows: int) -> list[np.ndarray]:
    """Deal ``sizes`` to at most ``windows`` windows of nearly equal sums; the places in each.

    A partial solution keeps the loads of its windows, heaviest first, and the
    first and last item of the chain in each; loads of 0 are left out.
    """
    after = np.full(len(sizes), -1)
    heap = [(-int(n), i, np.array([n]), np.array([i]), np.array([i])) for i, n in enumerate(sizes.tolist())]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, name, load, first, last = heapq.heappop(heap)
        _, _, load2, first2, last2 = heapq.heappop(heap)
        alone = min(len(load2), windows - len(load))  # the heaviest of the second find empty windows
        shared = len(load2) - alone
        if shared:
            light, heavy = slice(len(load) - shared, None), slice(alone, None)
            load[light] += load2[heavy][::-1]
            after[last[light]] = first2[heavy][::-1]
            last[light] = last2[heavy][::-1]
        load, first, last = (np.concatenate([a, b[:alone]]) for a, b in ((load, load2), (first, first2), (last, last2)))
        order = np.argsort(-load, kind="stable")
        load, first, last = load[order], first[order], last[order]
        spread = int(load[0]) - (int(load[-1]) if len(load) == windows else 0)
        heapq.heappush(heap, (-spread, name, load, first, last))
    chains = []
    for item in heap[0][3].tolist() if heap else []:
        chain = []
        while item >= 0:
            chain.append(item)
            item = int(after[item])
        chains.append(np.array(chain))
    return chains


def windows_for(sizes: np.ndarray, capacity: int) -> list[np.ndarray]:
    """As few nearly equal windows as hold all ``sizes``, none above ``capacity``."""
    full = np.flatnonzero(sizes == capacity)
    open_ = np.flatnonzero(sizes < capacity)
    count = -(-int(sizes[open_].sum()) // capacity)
    while True:
        found = difference(sizes[open_], count)
        if all(sizes[open_][w].sum() <= capacity for w in found):
            return [*full[:, None], *(open_[w] for w in found)]
        count += 1


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with the sequence that each lies in and its offset there.

    ``pieces`` has a column length between 1 and ``capacity``; other columns stay as
    they are, but for sequence_id and offset, which are replaced. Groups of
    about ``group_pieces`` rows are packed on their own, dealt by the place of the
    row, so that equal rows spread. No piece gives no sequence.
    """
    placed = pieces.drop("sequence_id", "offset").withColumn("_piece", F.monotonically_increasing_id())
    placed = materialize(placed, "pieces")
    groups = max(1, placed.count() // group_pieces)
    dealt = placed.withColumn("_group", F.pmod(F.xxhash64("_piece"), F.lit(groups)))
    names = [c for c in placed.columns if c != "_piece"]

    def pack(key: tuple, group: pa.Table) -> pa.Table:
        group = group.take(pc.sort_indices(group["_piece"]))
        sizes = group["length"].to_numpy()
        windows = windows_for(sizes, capacity)
        order = np.concatenate(windows)
        counts = [len(w) for w in windows]
        window = np.repeat(np.arange(len(windows)), counts)
        before = np.cumsum(sizes[order]) - sizes[order]
        offset = before - np.repeat(before[np.cumsum(counts) - counts], counts)
        packed = group.select(names).take(pa.array(order))
        sequence = window * groups + key[0].as_py()
        return packed.append_column("sequence_id", pa.array(sequence, pa.int64())).append_column("offset", pa.array(offset, pa.int64()))

    schema = placed.drop("_piece").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return dealt.groupBy("_group").applyInArrow(pack, schema)


def pack_documents(docs: DataFrame, vocabulary_path: str | None = None, end_id: int = 2, capacity: int = CAPACITY) -> DataFrame:
    """Every document's token ids, packed: ``token_pieces`` with sequence_id and offset.

    Sorted by offset, the ids of a sequence follow one another without gaps.
    """
    return pack_pieces(token_pieces(docs, vocabulary_path, end_id, capacity), capacity)
