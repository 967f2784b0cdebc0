"""Byte-level BPE encoding and decoding of whole texts.

Tokens are guessed first: the longest vocabulary entry at each position of a
word. Such a guess is the true encoding if and only if each two adjacent tokens
could stand side by side after merging, which is tested for all pairs of a batch
at once. Only words that fail are merged step by step.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from strata.llm.tables import documents, returning_memory

# How byte-level vocabularies split a text before merging.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
REMEMBERED_WORDS = 250_000
BLOCK_TEXTS = 256
_NEVER = np.int64(1) << 40


def tokenizer_path(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary: itself if printable, else the next one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTable:
    """Joins the byte strings that a sequence of ids stands for."""

    def __init__(self, entries: list[bytes]):
        self._bytes = np.frombuffer(b"".join(entries), np.uint8)
        self._sizes = np.array([len(e) for e in entries], np.int64)
        self._starts = np.cumsum(self._sizes) - self._sizes

    def join(self, ids: np.ndarray) -> bytes:
        out = []
        for start in range(0, len(ids), 1 << 18):
            part = ids[start : start + (1 << 18)]
            sizes = self._sizes[part]
            places = np.repeat(self._starts[part] - (np.cumsum(sizes) - sizes), sizes)
            places += np.arange(len(places))
            out.append(self._bytes[places].tobytes())
        return b"".join(out)


class BytePairCodec:
    """Encodes and decodes with the vocabulary, merges and special tokens of a tokenizer file."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        to_byte = _printable_bytes()
        raw = {token: bytes(map(to_byte.__getitem__, token)) for token in parsed["model"]["vocab"]}
        ids = parsed["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        size = max([*ids.values(), *self.special.values()]) + 1
        entries = [b""] * size
        for token, i in ids.items():
            entries[i] = raw[token]
        for content, i in self.special.items():
            entries[i] = content.encode()
        self.table = ByteTable(entries)
        self.decimals = ByteTable([b"%d," % i for i in range(size)])
        self._left, self._right = np.full(size, -1, np.int64), np.full(size, -1, np.int64)
        self._made = np.full(size, -1, np.int64)  # the merge that makes a token; -1 for a single byte
        self._merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (a, b) in enumerate(m if isinstance(m, list) else m.split(" ") for m in parsed["model"]["merges"]):
            a, b, whole = ids[a], ids[b], ids[a + b]
            self._merges[a, b] = rank, whole
            self._left[whole], self._right[whole], self._made[whole] = a, b, rank
        pairs = np.array([(a << 32) | b for a, b in self._merges], np.int64)
        order = np.argsort(pairs)
        self._pairs = pairs[order]
        self._ranks = order.astype(np.int64)
        # entries that no merge makes are never the result of encoding
        self._ids = {raw[t]: i for t, i in ids.items() if len(raw[t]) == 1 or self._made[i] >= 0}
        self._longest = max(map(len, self._ids))
        self._split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._known: dict[str, bytes] = {}

    def compatible(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether two tokens stay apart when the text of both is merged.

        Merging is followed backwards along the border: the two pieces that touch
        it must be taken up by their own tokens before they would join each other."""
        good = np.ones(len(first), bool)
        rows = np.arange(len(first))
        a, b = first.astype(np.int64), second.astype(np.int64)
        a_taken, b_taken = np.full(len(a), _NEVER), np.full(len(a), _NEVER)
        while len(rows):
            key = (a << 32) | b
            at = np.minimum(np.searchsorted(self._pairs, key), len(self._pairs) - 1)
            joined = np.where(self._pairs[at] == key, self._ranks[at], _NEVER)
            joins = (joined < a_taken) & (joined <= b_taken) & (joined < _NEVER)
            good[rows[joins]] = False
            a_made, b_made = self._made[a], self._made[b]
            undo_a = a_made > b_made
            a_taken, b_taken = np.where(undo_a, a_made, a_taken), np.where(undo_a, b_taken, b_made)
            a, b = np.where(undo_a, self._right[a], a), np.where(undo_a, b, self._left[b])
            more = ~joins & ((a_made >= 0) | (b_made >= 0))
            rows, a, b, a_taken, b_taken = rows[more], a[more], b[more], a_taken[more], b_taken[more]
        return good

    def _guess(self, word: bytes) -> list[int]:
        out, start, size = [], 0, len(word)
        while start < size:
            end = min(size, start + self._longest)
            while (token := self._ids.get(word[start:end])) is None:
                end -= 1
            out.append(token)
            start = end
        return out

    def merge(self, word: bytes) -> list[int]:
        """The encoding by definition: always join the pair of the lowest rank, the leftmost first."""
        tokens = [self._ids[word[i : i + 1]] for i in range(len(word))]
        after = list(range(1, len(tokens) + 1))
        before = list(range(-1, len(tokens) - 1))
        queue = [(self._merges[pair][0], i, pair) for i, pair in enumerate(zip(tokens, tokens[1:])) if pair in self._merges]
        heapq.heapify(queue)
        while queue:
            _, i, pair = heapq.heappop(queue)
            j = after[i]
            if j >= len(tokens) or (tokens[i], tokens[j]) != pair:
                continue
            tokens[i], tokens[j] = self._merges[pair][1], -1
            after[i] = after[j]
            if after[j] < len(tokens):
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(tokens):
                    near = tokens[k], tokens[after[k]]
                    if near in self._merges:
                        heapq.heappush(queue, (self._merges[near][0], k, near))
        return [t for t in tokens if t >= 0]

    def _learn(self, words: list[str]) -> None:
        raw = [w.encode() for w in words]
        guesses = [self._guess(w) for w in raw]
        sizes = np.array([len(g) for g in guesses], np.int64)
        flat = np.fromiter((t for g in guesses for t in g), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(words)), sizes)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        wrong = inside[~self.compatible(flat[inside], flat[inside + 1])]
        for i in np.unique(owner[wrong]):
            guesses[i] = self.merge(raw[i])
        for word, guess in zip(words, guesses):
            self._known[word] = np.array(guess, np.uint32).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        pieces = []
        for text in texts:
            parts = self._split.split(text) if self._split else [text]
            words: list[str] = []
            for i, part in enumerate(parts):
                words += [part] if i % 2 else WORDS.findall(part)
            pieces.append(words)
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        if not self._known:
            self._known |= {content: np.array([i], np.uint32).tobytes() for content, i in self.special.items()}
        known = self._known
        fresh = {w for words in pieces for w in words if w not in known}
        if fresh:
            self._learn(list(fresh))
        return [np.frombuffer(b"".join([known[w] for w in words]), np.uint32) for words in pieces]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        return self.table.join(ids).decode("utf-8", "replace")


def _encoded(docs: DataFrame, path: str, schema: str, columns) -> DataFrame:
    """Map batches of texts with their token ids to result columns. The tokenizer file is a few megabytes."""
    with open(path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def encoded(batches):
        codec = BytePairCodec(definition.value)  # freed with the task, as Spark keeps its Python workers
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_TEXTS):
                part = batch.slice(start, BLOCK_TEXTS)
                ids = codec.encode([t or "" for t in part.column("text").to_pylist()])
                made = columns(codec, ids)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *made.values()], ["doc_id", *made])

    return docs.select("doc_id", "text").mapInArrow(returning_memory(encoded), schema)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every text, as the tokenizer file at ``path`` defines them.

    Special tokens are recognised inside texts and none are added. A null or empty text
    has no tokens. Rows are neither merged nor dropped; other columns are ignored."""

    def columns(codec, ids):
        offsets = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
        values = np.concatenate(ids).astype(np.int32)
        return {"token_ids": pa.ListArray.from_arrays(offsets, values)}

    return _encoded(docs, path, "doc_id long, token_ids array<int>", columns)


def encoding_digests(docs: DataFrame, path: str) -> DataFrame:
    """For every text its number of tokens and digests of its ids and of the text decoded from them.

    ``ids_sha256`` covers the decimal ids joined by commas. Texts are treated as in ``encode_documents``."""

    def columns(codec, ids):
        digest = lambda data: hashlib.sha256(data).hexdigest()
        return {
            "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
            "ids_sha256": pa.array([digest(codec.decimals.join(x)[:-1]) for x in ids]),
            "decoded_sha256": pa.array([digest(codec.decode(x).encode()) for x in ids]),
        }

    return _encoded(docs, path, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", columns)


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and round-trip digests of all documents."""
    return encoding_digests(documents(spark, tables_dir), tokenizer_path("byte_bpe_50k.json"))
