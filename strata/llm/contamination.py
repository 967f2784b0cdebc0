"""Documents that contain benchmark items, also with edits.

Edits leave short runs of characters between them unchanged. In a copy of an item these
runs lie about as far apart as in the item itself, so that subtracting their places
gives nearly the same begin for all of them. Where enough runs agree on a begin, the
exact edit distance decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import documents, returning_memory
from strata.llm.text_arrays import RangeHash, byte_blocks, code_points, letter_tables
from strata.llm.text_arrays import runs as stretches
from strata.plans.tables import read_table

# For items of at least so many letters and digits: characters of a run, and the share of the item's runs that
# must agree on a begin. With 20% of the characters edited, two to four times as many do.
RUNS = [(20, 4, 0.12), (40, 5, 0.12), (64, 7, 0.07), (128, 8, 0.06)]
# Begins that differ by less count as one, as edits shift them.
BAND = 16
# Longer items are looked for by parts: if an item is within a distance, so is one of its parts.
PART_CHARS = 400
# Equal runs of a part that are compared, so that a repetitive one does not take long.
REPEATS = 4
# Characters of benchmark items that are sent to the executors at a time, and that are compared at a time.
SLICE_CHARS, GROUP_CHARS = 4_000_000, 100_000


@dataclass
class Runs:
    """The sorted runs of some items, with the part of an item and the place in it."""

    size: int
    keys: np.ndarray
    part: np.ndarray
    offset: np.ndarray
    known: np.ndarray
    # for each part: how many runs must agree, its item, and where it begins in the item
    least: np.ndarray
    item: np.ndarray
    begin: np.ndarray


@dataclass
class Items:
    """Benchmark items and their runs."""

    ids: list[int]
    texts: list[str]
    runs: list[Runs]
    # the texts too short for edits to be told from other words: their places in the list, and their hashes by number of words
    short: dict[str, list[int]]
    hashes: dict[int, np.ndarray]


def plain_texts(texts: pa.Array):
    """For each block: first row, lower-case letters and digits with one space for all that lies between, row offsets, places in the text."""
    classes, lower = letter_tables()
    for first, data, offsets in byte_blocks(texts):
        points, offsets = code_points(data, offsets)
        kinds = classes[points]
        solid = (kinds == 1) | (kinds == 2)
        follows = np.concatenate(([False], solid))[:-1] if len(points) else solid
        follows[offsets[:-1][np.diff(offsets) > 0]] = False
        places = np.flatnonzero(solid | follows)
        plain = np.where(solid[places], lower[points[places]], np.uint32(32))
        rows = np.searchsorted(places, offsets)
        yield first, plain, rows, places - np.repeat(offsets[:-1], np.diff(rows))


def _run_keys(plain: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` characters from each place on as one number; eight at most."""
    symbols = np.concatenate((plain.astype(np.uint8), np.zeros(7, np.uint8)))
    return np.ndarray(len(plain), np.uint64, symbols, strides=(1,)) & np.uint64((1 << 8 * size) - 1)


def _buckets(keys: np.ndarray) -> np.ndarray:
    return keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)


def _index_runs(texts: dict[int, str], size: int, share: float) -> Runs:
    parts, keys, part, offset = [], [], [], []
    for i, text in texts.items():
        own = _run_keys(np.frombuffer(text.encode("utf-32-le"), np.uint32), size)[: len(text) - size + 1]
        for piece in np.array_split(np.arange(len(own)), -(-len(own) // PART_CHARS)):
            keys.append(own[piece])
            part.append(np.full(len(piece), len(parts)))
            offset.append(piece - piece[0])
            parts.append((i, piece[0]))
    keys, part, offset = map(np.concatenate, (keys, part, offset))
    order = np.lexsort((offset, part, keys))
    keys, part, offset = keys[order], part[order], offset[order]
    places = np.arange(len(keys))
    begins = np.concatenate(([True], (keys[1:] != keys[:-1]) | (part[1:] != part[:-1])))
    few = places - np.maximum.accumulate(np.where(begins, places, 0)) < REPEATS
    keys, part, offset = keys[few], part[few], offset[few]
    known = np.zeros(1 << 20, bool)
    known[_buckets(keys)] = True
    item, begin = np.array(parts).T
    return Runs(size, keys, part, offset, known, np.bincount(part) * share, item, begin)


def index_items(rows: list[tuple[int, str]]) -> Items:
    """The runs of items given as ``(id, text)``."""
    texts = []
    for _, plain, offsets, _ in plain_texts(pa.array([text for _, text in rows], pa.string())):
        texts += [plain[start:end].tobytes().decode("utf-32-le").strip() for start, end in zip(offsets, offsets[1:])]
    runs = []
    for (least, size, share), most in zip(RUNS, [r[0] for r in RUNS[1:]] + [float("inf")]):
        group, chars = {}, 0
        for i, text in enumerate(texts):
            if least <= len(text) < most:
                group[i] = text
                chars += len(text)
                if chars >= GROUP_CHARS:
                    runs.append(_index_runs(group, size, share))
                    group, chars = {}, 0
        if group:
            runs.append(_index_runs(group, size, share))
    short: dict[str, list[int]] = {}
    hashes: dict[int, list[int]] = {}
    for i, text in enumerate(texts):
        if 0 < len(text) < RUNS[0][0]:
            if text not in short:
                points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
                hashes.setdefault(text.count(" ") + 1, []).append(int(RangeHash(points)(np.array([0]), np.array([len(points)]))[0]))
            short.setdefault(text, []).append(i)
    return Items([i for i, _ in rows], texts, runs, short, {n: np.array(h, np.uint64) for n, h in hashes.items()})


def _whole_words(items: Items, plain: np.ndarray, offsets: np.ndarray):
    """``row, item, start, end`` of short items, wherever the text has the same words."""
    if not items.short:
        return
    starts, ends = stretches(plain != 32, offsets)
    row, hashed = np.searchsorted(offsets, starts, "right") - 1, RangeHash(plain)
    for n, hashes in items.hashes.items():
        first, last = starts[: len(starts) - n + 1], ends[n - 1 :]
        if len(last):
            same_row = row[: len(first)] == row[n - 1 :]
            for i in np.flatnonzero(same_row & np.isin(hashed(first, last), hashes)):
                text = plain[first[i] : last[i]].tobytes().decode("utf-32-le")
                for item in items.short.get(text, ()):
                    yield int(row[i]), item, int(first[i]), int(last[i])


def _firsts(values: np.ndarray) -> np.ndarray:
    """Where each value of a sorted array begins."""
    return np.flatnonzero(np.concatenate((np.ones(min(1, len(values)), bool), values[1:] != values[:-1])))


def _likely_places(runs: Runs, plain: np.ndarray):
    """``item, first, last``: items, and between which places of the text they may begin."""
    keys = _run_keys(plain, runs.size)
    at = np.flatnonzero(runs.known[_buckets(keys)])
    low = np.searchsorted(runs.keys, keys[at], "left")
    count = np.searchsorted(runs.keys, keys[at], "right") - low
    entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
    offset = runs.offset[entry]
    begin = np.repeat(at, count) - offset + PART_CHARS
    # part, band of begins, place in the part; every begin lies in two bands
    found = (runs.part[entry] << 40) + (begin // BAND + 1 << 9) + offset
    found = np.concatenate((found, found - (1 << 9)))
    found.sort()
    bands = found[_firsts(found)] >> 9
    firsts = _firsts(bands)
    count = np.diff(np.append(firsts, len(bands)))
    bands = bands[firsts]
    enough = count >= runs.least[bands >> 31]
    part, band = bands[enough] >> 31, bands[enough] & (1 << 31) - 1
    item, begin = runs.item[part], (band - 1) * BAND - PART_CHARS - runs.begin[part]
    order = np.lexsort((begin, item))
    item, begin = item[order], begin[order]
    apart = np.flatnonzero((np.diff(item) != 0) | (np.diff(begin) > 2 * BAND)) + 1
    for first, end in zip([0, *apart], [*apart, len(item)]):
        if first < end:
            yield int(item[first]), int(begin[first]), int(begin[end - 1]) + 2 * BAND


def closest(pattern: str, text: str) -> tuple[int, int]:
    """The least edit distance between ``pattern`` and any part of ``text``, and where the first such part ends."""
    size = len(pattern)
    full, top = (1 << size) - 1, 1 << (size - 1)
    places: dict[str, int] = {}
    for i, letter in enumerate(pattern):
        places[letter] = places.get(letter, 0) | 1 << i
    up, down, distance = full, 0, size
    best = size, 0
    for i, letter in enumerate(text):  # bit-parallel columns of the distance table
        equal = places.get(letter, 0)
        across = (((equal & up) + up) ^ up) | equal | down
        more, less = down | (full & ~(across | up)), up & across
        distance += bool(more & top) - bool(less & top)
        more, less = more << 1, less << 1
        carried = equal | down
        up, down = (less | (full & ~(carried | more))) & full, more & carried & full
        if distance < best[0]:
            best = distance, i + 1
    return best


def find_items(docs: DataFrame, items: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, item_id, distance, start, end`` for each benchmark item that a document contains.

    Texts are compared by their letters and digits in lower case, with one space for
    whatever lies between. A document contains an item if some part of it is within an
    edit distance of ``100 - percent`` percent of the item's length; ``start`` and ``end``
    are the code points of the closest part. Whole texts are searched.

    Null and empty texts contain nothing, and items without letters and digits are in no text.
    Items of fewer than 20 letters and digits are found only where the same words stand. Repeated rows of ``docs`` are each reported; a null id stays null.
    Columns besides ``doc_id`` and ``text``, or ``item_id`` and ``text``, are ignored."""
    items = items.select("item_id", "text").where("text is not null")
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    slices = max(1, -(-chars // SLICE_CHARS))
    found = None
    for i in range(slices):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == i)
        index = docs.sparkSession.sparkContext.broadcast(index_items([tuple(r) for r in part.collect()]))
        matches = docs.select("doc_id", "text").mapInArrow(returning_memory(_matcher(index, percent)), _SCHEMA)
        found = matches if found is None else found.union(matches)
    return found


_SCHEMA = "doc_id long, item_id long, distance int, start long, end long"


def _matcher(index, percent: int):
    def matched(batches):
        items = index.value
        for batch in batches:
            rows = []
            for first, plain, offsets, places in plain_texts(batch.column("text")):
                for row, *match in _matches(items, plain, offsets, places, percent):
                    rows.append((first + row, *match))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(columns[0], pa.int64())),
                    pa.array(columns[1], pa.int64()),
                    pa.array(columns[2], pa.int32()),
                    pa.array(columns[3], pa.int64()),
                    pa.array(columns[4], pa.int64()),
                ],
                ["doc_id", "item_id", "distance", "start", "end"],
            )

    return matched


def _matches(items: Items, plain: np.ndarray, offsets: np.ndarray, places: np.ndarray, percent: int):
    if not len(plain):
        return
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    for item, first, last in (place for runs in items.runs for place in _likely_places(runs, plain)):
        pattern = items.texts[item]
        slack = len(pattern) * (100 - percent) // 100
        # the middle of the item lies inside the text, even if the item would begin before it
        rows = np.searchsorted(offsets, (first + len(pattern) // 2, last + len(pattern) // 2), "right") - 1
        for row in range(max(rows[0], 0), min(rows[1] + 1, len(offsets) - 1)):
            low, high = max(offsets[row], first - slack), min(offsets[row + 1], last + len(pattern) + slack)
            if high - low < len(pattern) - slack:
                continue
            text = plain[low:high].tobytes().decode("utf-32-le")
            distance, end = closest(pattern, text)
            if distance <= slack and (distance, low + end) < best.get((row, item), (slack + 1, 0))[:2]:
                length = closest(pattern[::-1], text[:end][::-1])[1]
                best[row, item] = distance, int(low + end), int(low + end - length)
    for row, item, start, end in _whole_words(items, plain, offsets):
        best.setdefault((row, item), (0, end, start))
    for (row, item), (distance, end, start) in best.items():
        yield row, items.ids[item], distance, int(places[start]), int(places[end - 1]) + 1


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, with its place and edit distance."""
    return find_items(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
