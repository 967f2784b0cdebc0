"""Token counts of whole texts without tokenizing them.

A text's tokens are the tokens of its pre-tokens. Every distinct pre-token of the
corpus is tokenized once; its number of tokens is then joined to the pre-token
frequencies of each document. The commonest pre-tokens, a bounded table, are looked
up where the documents are read; only the rare ones are shuffled.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.byte_pair import tokenizer_path
from strata.llm.tables import documents, stored
from strata.llm.text_arrays import RangeHash, byte_blocks, code_points, letter_tables

# Pre-tokens whose counts are sent to every task: 12 bytes each.
COMMON = 200_000
# Suffixes that are pre-tokens of their own after an apostrophe.
SUFFIXES = ["s", "t", "re", "ve", "m", "ll", "d"]
# From this code point on, characters may combine, so the tokenizer's own normalizer is asked.
_COMBINING = 0x300
_DOTTED_I = 0x130


@cache
def _tokenizer(definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)


def _normal_texts(texts: pa.Array, tokenizer: Tokenizer, special: list[str]) -> tuple[pa.Array, np.ndarray]:
    """The texts, ready to be split, and how many special tokens each of them held."""
    texts = pc.fill_null(texts, "")
    n_special = np.zeros(len(texts), np.int64)
    for content in special:
        n_special += pc.count_substring(texts, content).to_numpy(zero_copy_only=False)
    odd = n_special > 0
    for first, data, offsets in byte_blocks(texts):
        # lead bytes from 0xCC on begin code points from 0x300 on; 0xC4 0xB0 is the dotted capital I
        rare = data >= 0xCC
        rare[:-1] |= (data[:-1] == 0xC4) & (data[1:] == 0xB0)
        odd[first + np.searchsorted(offsets, np.flatnonzero(rare), "right") - 1] = True
    if not odd.any():
        return texts, n_special
    changed = []
    for text in texts.filter(pa.array(odd)).to_pylist():
        parts = [text]
        for content in special:
            parts = [piece for part in parts for piece in part.split(content)]
        changed.append(" ".join(tokenizer.normalizer.normalize_str(part) for part in parts))
    return pc.replace_with_mask(texts, pa.array(odd), pa.array(changed, texts.type)), n_special


def pretokens(texts: pa.Array):
    """For each block: first row, code points in lower case, row, start, end and hash of each pre-token.

    Pre-tokens are runs of letters, single numbers, runs of other characters, and
    an apostrophe with one of the suffixes; white space separates."""
    classes, lower = letter_tables()
    for first, data, offsets in byte_blocks(texts):
        points, offsets = code_points(data, offsets)
        points = lower[points]
        kinds = classes[points]
        border = np.zeros(len(points) + 1, bool)
        border[offsets] = True
        starts = border.copy()
        starts[1:-1] |= kinds[1:] != kinds[:-1]
        starts[:-1] |= kinds == 2
        apostrophes = np.flatnonzero(starts[:-1] & (points == 39))
        padded = np.concatenate((points, np.zeros(3, np.uint32)))
        row_end = offsets[np.searchsorted(offsets, apostrophes, "right")] if len(apostrophes) else apostrophes
        for suffix in SUFFIXES:
            end = apostrophes + 1 + len(suffix)
            match = end <= row_end
            for i, letter in enumerate(suffix):
                match &= padded[np.minimum(apostrophes + 1 + i, len(points))] == ord(letter)
            starts[apostrophes[match] + 1] = False
            starts[end[match]] = True
        places = np.flatnonzero(starts)
        begin, end = places[:-1], places[1:]
        words = kinds[begin] != 3
        begin, end = begin[words], end[words]
        yield first, points, np.searchsorted(offsets, begin, "right") - 1, begin, end, RangeHash(points)(begin, end).view(np.int64)


def count_tokens(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every text, as the tokenizer file at ``path`` splits it.

    Special tokens inside a text count as one token each and none are added. A null
    or empty text has no bytes and no tokens. One row is returned for each row of
    ``docs``, repeated rows included; other columns are ignored."""
    with open(path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    special = [t.content for t in Tokenizer.from_str(definition.value).get_added_tokens_decoder().values()]
    texts = docs.select("doc_id", "text")

    def distinct(batches):
        for batch in batches:
            normal, _ = _normal_texts(batch.column("text"), _tokenizer(definition.value), special)
            hashes, words, counts = [], [], []
            for _, points, _, begin, end, found in pretokens(normal):
                names, at, n = np.unique(found, return_index=True, return_counts=True)
                text = points.tobytes().decode("utf-32-le")
                hashes.append(names)
                counts.append(n)
                words += [text[s:e] for s, e in zip(begin[at].tolist(), end[at].tolist())]
            if words:
                _, at, where = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
                totals = np.bincount(where, np.concatenate(counts)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()).take(pa.array(at)), pa.array(totals)], ["word", "n"])

    def sized(batches):
        tokenizer = _tokenizer(definition.value)
        for batch in batches:
            words = batch.column("word")
            sizes = np.array([len(x.ids) for x in tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False)], np.int64)
            hashes = np.concatenate([RangeHash(p)(o[:-1], o[1:]).view(np.int64) for p, o in (code_points(d, o) for _, d, o in byte_blocks(words))])
            yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(sizes), batch.column("n")], ["hash", "size", "n"])

    words = texts.mapInArrow(distinct, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    sizes = stored(words.mapInArrow(sized, "hash long, size long, n long"), "pretokens")
    common = sizes.orderBy(F.desc("n"), "hash").limit(COMMON).select("hash", "size").toArrow()
    order = np.argsort(common["hash"].to_numpy())
    lookup = docs.sparkSession.sparkContext.broadcast(
        (common["hash"].to_numpy()[order], common["size"].to_numpy()[order].astype(np.int32))
    )
    parts = stored(texts.withColumn("row", F.xxhash64("text")).mapInArrow(_frequencies(lookup, definition, special), _PARTS), "frequencies")
    rare = parts.where("hash is not null").join(sizes.select("hash", "size"), "hash")
    row = ["doc_id", "row"]
    summed = (
        parts.where("hash is null")
        .select(*row, "n_bytes", "n", F.lit(1).alias("copies"))
        .union(rare.select(*row, F.lit(None).cast("long"), F.col("n") * F.col("size"), F.lit(0)))
        .groupBy(*row)
        .agg(F.max("n_bytes").alias("n_bytes"), F.sum("n").alias("n"), F.sum("copies").cast("int").alias("copies"))
    )
    tokens = F.expr("n div copies").alias("n_tokens")
    return summed.select("doc_id", "n_bytes", tokens, F.explode(F.sequence(F.lit(1), "copies"))).drop("col")


_PARTS = "doc_id long, row long, n_bytes long, hash long, n long"


def _frequencies(lookup, definition, special):
    """For each document a row with the tokens of its common pre-tokens, and the frequency of each rare one."""

    def frequencies(batches):
        hashes, sizes = lookup.value
        for batch in batches:
            n_bytes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            normal, tokens = _normal_texts(batch.column("text"), _tokenizer(definition.value), special)
            rare_rows, rare_hashes, rare_counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for first, _, rows, _, _, found in pretokens(normal):
                if not len(found):
                    continue
                names, where = np.unique(found, return_inverse=True)
                at = np.minimum(np.searchsorted(hashes, names), len(hashes) - 1)
                common = hashes[at] == names
                size = np.where(common, sizes[at], 0)[where]
                n = np.bincount(rows, size).astype(np.int64)
                tokens[first : first + len(n)] += n
                rare = ~common[where]
                pairs, n = np.unique(rows[rare] * len(names) + where[rare], return_counts=True)
                rare_rows.append(first + pairs // len(names))
                rare_hashes.append(names[pairs % len(names)])
                rare_counts.append(n)
            rows = np.concatenate(rare_rows)
            chosen = pa.array(np.concatenate((np.arange(batch.num_rows), rows)))
            nothing = pa.nulls(len(rows), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(chosen),
                    batch.column("row").take(chosen),
                    pa.concat_arrays([pa.array(n_bytes), nothing]),
                    pa.concat_arrays([pa.nulls(batch.num_rows, pa.int64()), pa.array(np.concatenate(rare_hashes))]),
                    pa.array(np.concatenate((tokens, *rare_counts))),
                ],
                ["doc_id", "row", "n_bytes", "hash", "n"],
            )

    return frequencies


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than ``limit``."""
    counts = count_tokens(documents(spark, tables_dir), tokenizer_path("word_bpe_49k.json"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
