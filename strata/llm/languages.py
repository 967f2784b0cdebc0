"""Language spans in mixed text: word scores, narrowed by script, and a switching penalty."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.tables import documents, returning_memory
from strata.llm.text_arrays import byte_blocks, code_points, letter_tables, runs

# Up to about so many labelled documents of each language are learned from.
SAMPLE_PER_LANGUAGE = 2000
BUCKETS = 1 << 16
# Log-probability that a change of language between two words costs.
SWITCH = 12.0
# A language writes a script if it holds at least this share of the language's letters.
SCRIPT_SHARE = 0.02
UNKNOWN = "und"

# First code point of each range of letters that belongs to one writing system.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "indic"), (0x0E00, "thai"), (0x0E80, "other"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x3040, "kana"), (0x3100, "han"), (0xA000, "other"), (0xAC00, "hangul"),
    (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"), (0x32000, "other"),
]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
_RANGE_STARTS = np.array([start for start, _ in SCRIPTS])
_RANGE_SCRIPTS = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])


@dataclass
class LanguageModel:
    """Log-probabilities by letter context and language, and which languages write which script."""

    languages: list[str]
    scores: np.ndarray
    writes: np.ndarray


def _words(texts: pa.Array):
    """For each block: first row, offsets of the rows, word starts and ends, their rows, each letter's context bucket, each word's script."""
    classes, lower = letter_tables()
    for first, data, offsets in byte_blocks(texts):
        points, offsets = code_points(data, offsets)
        points = lower[points]
        letters = classes[points] == 1
        starts, ends = runs(letters, offsets)
        rows = np.searchsorted(offsets, starts, "right") - 1
        before, after = np.zeros_like(points), np.zeros_like(points)
        before[1:], after[:-1] = points[:-1], points[1:]
        before[starts], after[ends - 1] = 0, 0
        places = np.flatnonzero(letters)
        context = points[places] * np.uint32(0x9E3779B1) ^ before[places] * np.uint32(0x85EBCA77) ^ after[places] * np.uint32(0xC2B2AE3D)
        context ^= context >> np.uint32(15)
        buckets = (context * np.uint32(0x27D4EB2F)) >> np.uint32(16)
        scripts = _RANGE_SCRIPTS[np.searchsorted(_RANGE_STARTS, points[starts], "right") - 1]
        yield first, offsets, starts, ends, rows, buckets, scripts


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from rows of ``doc_id, text, lang``.

    A sample of about ``SAMPLE_PER_LANGUAGE`` documents of each language is enough,
    chosen by a hash of the id. Rows without a language or an id are left out. The
    model holds a fixed number of values for each language, whatever the input size."""
    labelled = labelled.select("doc_id", "text", "lang").where("lang is not null and doc_id is not null")
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros((len(SCRIPT_NAMES), 0), bool))
    steps = 1 << 20
    chosen = F.lit(False)
    for language in languages:
        share = min(steps, -(-SAMPLE_PER_LANGUAGE * steps // counts[language]))
        chosen |= (F.col("lang") == language) & (F.pmod(F.xxhash64("doc_id"), F.lit(steps)) < share)

    def counted(batches):
        totals = np.zeros((len(languages), BUCKETS + len(SCRIPT_NAMES)), np.int64)
        for batch in batches:
            names = np.array([languages.index(x) for x in batch.column("lang").to_pylist()], np.int64)
            for first, _, starts, ends, rows, buckets, scripts in _words(batch.column("text")):
                of_word = names[first + rows]
                np.add.at(totals, (np.repeat(of_word, ends - starts), buckets), 1)
                np.add.at(totals, (of_word, BUCKETS + scripts), ends - starts)
        language, place = np.nonzero(totals)
        columns = [pa.array(language), pa.array(place), pa.array(totals[language, place])]
        yield pa.RecordBatch.from_arrays(columns, ["language", "place", "n"])

    found = labelled.where(chosen).mapInArrow(returning_memory(counted), "language long, place long, n long")
    table = found.groupBy("language", "place").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros((len(languages), BUCKETS + len(SCRIPT_NAMES)))
    totals[table["language"].to_numpy(), table["place"].to_numpy()] = table["n"].to_numpy()
    letters, scripts = totals[:, :BUCKETS] + 0.05, totals[:, BUCKETS:]
    scores = np.log(letters / letters.sum(axis=1, keepdims=True)).T
    writes = (scripts >= SCRIPT_SHARE * np.maximum(1, scripts.sum(axis=1, keepdims=True))).T
    return LanguageModel(languages, (scores - scores.max(axis=1, keepdims=True)).astype(np.float32), writes)


def best_path(scores: np.ndarray, sizes: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The best label of each word of several texts, of ``sizes`` words each.

    The labels of a text have the highest sum of word scores less ``switch`` for each change (Viterbi).
    All texts advance together, one word at a time, the longest first."""
    kind = np.min_scalar_type(max(scores.shape[1] - 1, 0))  # labels are few, and one is kept for each word and label
    order = np.argsort(-sizes, kind="stable")
    sizes_down = sizes[order]
    firsts = (np.cumsum(sizes) - sizes)[order]
    came_from = np.zeros(scores.shape, kind)
    own = np.arange(scores.shape[1], dtype=kind)
    total = np.zeros((len(sizes), scores.shape[1]), np.float32)
    steps = int(sizes_down[0]) if len(sizes) else 0
    running = np.searchsorted(-sizes_down, -np.arange(steps), "left")  # texts of more than t words
    for t in range(steps):
        n = running[t]
        now, at = total[:n], firsts[:n] + t
        best = now.argmax(axis=1).astype(kind)
        changed = now[np.arange(n), best] - np.float32(switch if t else 0)
        stays = now >= changed[:, None]
        came_from[at] = np.where(stays, own, best[:, None])
        total[:n] = np.where(stays, now, changed[:, None]) + scores[at]
    labels = np.zeros(len(scores), kind)
    label = total.argmax(axis=1).astype(kind)
    for t in range(steps - 1, -1, -1):
        at = firsts[: running[t]] + t
        labels[at] = label[: running[t]]
        label[: running[t]] = came_from[at, labels[at]]
    return labels


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``spans``.

    ``spans`` lists runs of words of one language by their first and last code point
    (the end is exclusive); ``lang_pred`` is the language with the most letters and
    ``score`` its share of them. A text that is null or has no letters, and every text
    if nothing was learned, is ``und`` with score 0 and no spans. Rows are neither merged
    nor dropped; columns of ``docs`` with one of the three names are replaced."""
    added = ["lang_pred", "score", "spans"]
    kept = docs.drop(*added)
    span = T.StructType().add("start", T.LongType()).add("end", T.LongType()).add("lang", T.StringType())
    schema = T.StructType([*kept.schema.fields]).add("lang_pred", "string").add("score", "double").add("spans", T.ArrayType(span))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identified(batches):
        known = shared.value
        names = pa.array([*known.languages, UNKNOWN], pa.string())
        for batch in batches:
            predictions, scores, spans = [], [], []
            for found in _words(batch.column("text")):
                label, score, listed = _spans(known, names, *found[1:])
                predictions.append(names.take(pa.array(label)))
                scores.append(score)
                spans.append(listed)
            if predictions:
                columns = [pa.concat_arrays(predictions), pa.array(np.concatenate(scores)), pa.concat_arrays(spans)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *added])

    return kept.mapInArrow(returning_memory(identified), schema)


def _spans(model, names, offsets, starts, ends, rows, buckets, scripts):
    """Predicted language, its share and the spans, for each row of a block."""
    n_rows = len(offsets) - 1
    count = len(model.languages)
    if count and len(starts):
        sizes = ends - starts
        scores = np.add.reduceat(model.scores[buckets], np.cumsum(sizes) - sizes, axis=0)
        candidates = model.writes[scripts]
        scores[~candidates & candidates.any(axis=1, keepdims=True)] = -1000
        labels = best_path(scores, np.bincount(rows, minlength=n_rows)).astype(np.int64)
        letters = np.bincount(rows * count + labels, sizes, n_rows * count).reshape(n_rows, count)
        totals = letters.sum(axis=1)
        prediction = np.where(totals > 0, letters.argmax(axis=1), count)
        share = letters.max(axis=1) / np.maximum(totals, 1)
        new = np.flatnonzero(np.concatenate(([True], (labels[1:] != labels[:-1]) | (rows[1:] != rows[:-1]))))
        last = np.append(new[1:], len(rows)) - 1
    else:
        prediction, share, new, last, labels = np.full(n_rows, count), np.zeros(n_rows), *np.zeros((3, 0), np.int64)
    text_start = offsets[rows[new]]
    values = pa.StructArray.from_arrays(
        [pa.array(starts[new] - text_start), pa.array(ends[last] - text_start), names.take(pa.array(labels[new]))],
        ["start", "end", "lang"],
    )
    borders = pa.array(np.searchsorted(rows[new], np.arange(n_rows + 1)), pa.int32())
    return prediction, share, pa.ListArray.from_arrays(borders, values)


def held_out():
    """Whether a document is kept for measuring and never learned from: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from labelled documents that are not held out."""
    docs = documents(spark, tables_dir)
    model = learn_languages(docs.where(~held_out()))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
