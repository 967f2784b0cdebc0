"""Replacement of personal data by keyed surrogates of the same kind and format.

Numbers, addresses and keys are encrypted within their format: a keyed permutation of
all values of the same format, so that two different originals never share a
surrogate and an original has the same one everywhere, without any shared table.
Names come from lists by gender and script; names that would collide are found
across the corpus and given the next free one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import documents, stored

_GAP = r"[^\w\n]{0,6}"  # punctuation that may stand between the groups of a number
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
EMAIL = re.compile(r"(?P<email>[\w%+-][\w.%+-]*@[\w-]+(?:\.[\w-]+)+)")
NUMBERS = re.compile(
    rf"(?P<phone>(?:\+\d{{1,3}}{_GAP})?\(\d{{3}}\){_GAP}\d{{3}}[ .-]?\d{{4}}(?!\d)|\+\d{{1,3}}(?:[ .-]?\d{{2,4}}){{3,5}}(?!\d)|(?<![\w.-])\d{{3}}[ .-]\d{{3}}[ .-]\d{{4}}(?![\w-]))"
    rf"|(?<![\w.])(?P<ip>{_OCTET}(?:\.{_OCTET}){{3}})(?!\.?\d)"
    r"|(?<![\w.-])(?P<card>\d(?:[ -]?\d){12,18})(?![\w-])"
    r"|(?<![\w-])(?P<ssn>\d{3}-\d{2}-\d{4})(?![\w-])"
    r"|(?<!\w)(?P<secret>(?=[a-fA-F]*\d)[0-9a-fA-F]{32,128})(?!\w)"
)
# Forms of address by the gender they tell; some tell none.
TITLES = {
    "m": ["Mr", "Herr", "Herrn", "Señor", "Monsieur", "Господин"],
    "f": ["Mrs", "Ms", "Miss", "Frau", "Señora", "Madame", "Mme", "Госпожа"],
    "": ["Dr", "Prof", "Professor", "Doctor"],
}
_TITLE = "(?:" + "|".join(sorted(sum(TITLES.values(), []), key=len, reverse=True)) + ")"
_CAPITAL = r"[^\W\d_a-zß-öø-ÿа-яё]"
_WORD = rf"(?:{_CAPITAL}['’])?{_CAPITAL}[^\W\d_]+(?:[-'’]{_CAPITAL}[^\W\d_]+)*"
_PARTICLE = "(?:von|van|vom|zu|zur|der|den|de|del|della|di|da|dos|du|la|le|y)"
NAME = re.compile(rf"\b(?P<title>{_TITLE}(?:\.? {_TITLE})*)(?P<dot>\.? )(?P<name>(?:{_CAPITAL}(?:\.[ -]?| )|{_WORD} |{_PARTICLE} )*{_WORD})")
# The parts of a name that are replaced: words and initials.
NAME_PART = re.compile(rf"{_WORD}|(?<!\w){_CAPITAL}(?!\w)")
# Given names by script and gender; a made-up second one tells them apart.
GIVEN = {
    ("latin", "m"): "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leon Max Noah Oscar Paul".split(),
    ("latin", "f"): "Anna Bella Clara Diana Emma Flora Greta Helen Irene Julia Klara Laura Maria Nora Olga Paula".split(),
    ("cyrillic", "m"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Марк Олег Павел".split(),
    ("cyrillic", "f"): "Анна Вера Галина Дарья Елена Жанна Ирина Кира Лариса Мария Нина Ольга".split(),
}
# What family names end in, and the letters of the syllables that names are made up from, by script.
ENDINGS = {
    "latin": "berg by dale er ford ham ley man mer more son stein ton well wick wood".split(),
    "cyrillic": "аненко енко ин ский ов овский ук юк".split(),
}
SYLLABLES = {
    "latin": [c + v for c in "bdfghjklmnprstvw" for v in "aeiou"],
    "cyrillic": [c + v for c in "бвгдзклмнпрст" for v in "аеиоу"],
}
# Letters that stand for each other in an address, by their position.
ALPHABETS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþß", "αβγδεζηθικλμνξοπρστυφχψω", "абвгдежзийклмнопрстуфхцчшщъыьэюя"]
_ALPHABET = {letter: letters for letters in ALPHABETS for letter in letters}


def permute(value: int, size: int, key: bytes, purpose: str) -> int:
    """A keyed permutation of the numbers below ``size``: a Feistel network, repeated while the result is too large."""
    half = max(1, (size - 1).bit_length() + 1 >> 1)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for turn in range(6):
            digest = blake2b(f"{purpose}:{size}:{turn}:{right}".encode(), key=key, digest_size=-(-half // 8) if half <= 512 else 64).digest()
            left, right = right, left ^ (int.from_bytes(digest, "big") & mask)
        value = left << half | right
        if value < size:
            return value


def reshape(text: str, key: bytes, purpose: str, alphabet: str | None = None) -> str:
    """Another text of the same format: letters of one alphabet, digits, capitals and all other characters keep their places."""
    letters = [(i, alphabet or _ALPHABET[c.lower()]) for i, c in enumerate(text) if c.lower() in (alphabet or _ALPHABET)]
    value, size = 0, 1
    for i, own in letters:
        value, size = value * len(own) + own.index(text[i].lower()), size * len(own)
    form = "".join(c if c.lower() not in (alphabet or _ALPHABET) else "?" for c in text)
    value = permute(value, size, key, f"{purpose}:{form}") if size > 1 else value
    out = list(text)
    for i, own in reversed(letters):
        value, digit = divmod(value, len(own))
        out[i] = own[digit].upper() if text[i].isupper() else own[digit]
    return "".join(out)


def _check_digit(digits: str) -> int:
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return -total % 10


def _numbers(text: str, replace: Callable[[str], str]) -> str:
    """Replace the digits of a text, leaving all other characters in place."""
    digits = iter(replace(re.sub(r"\D", "", text)))
    return re.sub(r"\d", lambda m: next(digits), text)


def surrogate(kind: str, original: str, key: bytes) -> str:
    """The surrogate of anything but a name."""
    if kind == "email":
        user, _, host = original.rpartition("@")
        *labels, end = host.split(".")
        return f"{reshape(user, key, 'user')}@{'.'.join(reshape(x, key, 'host') for x in labels)}.{end}"
    if kind == "ip":
        value = permute(int.from_bytes(bytes(map(int, original.split("."))), "big"), 1 << 32, key, kind)
        return ".".join(map(str, value.to_bytes(4, "big")))
    if kind == "secret":
        new = reshape(original, key, kind, "0123456789abcdef")
        return new.upper() if original.isupper() else new
    if kind == "card":  # a valid check digit stays valid, a wrong one wrong

        def other(digits: str) -> str:
            body = reshape(digits[:-1], key, kind)
            return body + str((int(digits[-1]) - _check_digit(digits[:-1]) + _check_digit(body)) % 10)

        return _numbers(original, other)
    prefix = re.match(r"\+\d{1,3}(?=\D)", original)
    kept = prefix[0] if prefix else ""
    return kept + _numbers(original[len(kept) :], lambda digits: reshape(digits, key, kind + kept))


def name_surrogate(name: str, kind: str, key: bytes, attempt: int = 0) -> str:
    """Another family name, or given name of the gender ``kind``, in the same script; each attempt gives another one.

    No part of it is the original. Its form is the same for every corpus: family names have some
    700 million values, given names 8 million for each gender."""
    script = "cyrillic" if re.search("[а-яё]", name.lower()) else "latin"
    draw = int.from_bytes(blake2b(f"{kind}:{name.lower()}:{attempt}".encode(), key=key, digest_size=32).digest(), "big")

    def pick(choices: list[str]) -> str:
        nonlocal draw
        draw, i = divmod(draw, len(choices))
        return choices[i]

    syllables = SYLLABLES[script]
    while True:
        if kind == "family":
            new = "".join(pick(syllables) for _ in range(4)) + pick(ENDINGS[script])
            first = ""
        else:
            own = GIVEN[script, kind] if kind else GIVEN[script, "m"] + GIVEN[script, "f"]
            first = pick([x for x in own if x.lower() != name.lower()]) + "-"
            new = "".join(pick(syllables) for _ in range(3))
        if new != name.lower():
            return first + new.capitalize()


def _gender(title: str) -> str:
    words = re.findall(r"\w+", title)
    return next((gender for gender in "mf" if set(words) & set(TITLES[gender])), "")


def name_parts(text: str) -> dict[str, str]:
    """The words of all names after a form of address: family names, and given names with the gender that is told."""
    given, family = {}, {}
    for m in NAME.finditer(text):
        *others, last = NAME_PART.findall(m["name"])
        family[last] = "family"
        for word in others:
            if len(word) > 1:
                given[word] = given.get(word) or _gender(m["title"])
    return given | family


def _role(kind: str) -> str:
    return "family" if kind == "family" else "given"


def _names(docs: DataFrame) -> DataFrame:
    """The distinct words of names after a form of address: ``name, role, kind``, and whether several kinds were told.

    ``kind`` is ``family``, or the gender that most texts give a given name, whatever the title in one of them."""

    def found(batches):
        for batch in batches:
            seen = Counter((word.lower(), kind) for t in batch.column("text").to_pylist() if t for word, kind in name_parts(t).items())
            rows = [{"name": name, "role": _role(kind), "kind": kind, "n": n} for (name, kind), n in seen.items()]
            yield pa.RecordBatch.from_pylist(rows, _NAMES)

    told = docs.select("text").mapInArrow(found, "name string, role string, kind string, n long")
    votes = [F.sum(F.when(F.col("kind") == gender, F.col("n")).otherwise(0)) for gender in "mf"]
    gender = F.when(votes[0] > votes[1], "m").when(votes[0] < votes[1], "f").otherwise("")
    return told.groupBy("name", "role").agg(
        F.when(F.col("role") == "family", "family").otherwise(gender).alias("kind"), (F.min("kind") != F.max("kind")).alias("mixed")
    )


_NAMES = pa.schema([("name", pa.string()), ("role", pa.string()), ("kind", pa.string()), ("n", pa.int64())])


def resolve_names(names: DataFrame, key: bytes) -> dict[tuple[str, str], tuple[str, int]]:
    """Kind and attempt of the names that need to be told: those with several kinds, and those whose surrogate collides.

    Of the names that would share a surrogate the first in order keeps it and the others try again.
    All other names follow from the text alone. Given names told by different titles are at most as
    many as a language has; so few of a million names collide that both fit on the driver."""
    waiting = stored(names, "names")
    taken, attempt = None, 0
    told: dict[tuple[str, str], tuple[str, int]] = {}
    while not waiting.isEmpty():

        def draw(batches, attempt=attempt):
            for batch in batches:
                new = [name_surrogate(n, k, key, attempt) for n, k in zip(batch.column("name").to_pylist(), batch.column("kind").to_pylist())]
                yield batch.append_column("surrogate", pa.array(new, pa.string()))

        tried = stored(waiting.mapInArrow(draw, "name string, role string, kind string, mixed boolean, surrogate string"), "names")
        winners = tried.groupBy("surrogate").agg(F.min(F.struct("name", "role", "kind", "mixed")).alias("first"))
        if taken is not None:
            winners = winners.join(taken, "surrogate", "left_anti")
        won = stored(winners.select("first.*", "surrogate"), "names")
        taken = won.select("surrogate") if taken is None else taken.union(won.select("surrogate"))
        told |= {(r.name, r.role): (r.kind, attempt) for r in (won if attempt else won.where("mixed")).toLocalIterator()}
        waiting, attempt = stored(waiting.join(won, ["name", "role"], "left_anti"), "names"), attempt + 1
    return told


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with ``text`` rewritten, plus ``replaced``: kind, start and end of each surrogate in the new text.

    Found are e-mail addresses, phone, card and social security numbers, IP addresses, hexadecimal
    keys, and names after a form of address, with later mentions of their words in the same text.
    A family name has one surrogate in full and short forms. An original has the same surrogate in all documents,
    and different originals of a kind have different ones. A null text stays null and has nothing
    replaced. Rows are neither merged nor dropped; a column named ``replaced`` is replaced."""
    kept = docs.drop("replaced")
    exceptions = docs.sparkSession.sparkContext.broadcast(resolve_names(_names(docs), key))
    known = lru_cache(100_000)

    def rewritten(batches):
        once = known(surrogate)
        told = exceptions.value

        def other(word: str, kind: str) -> str:
            if len(word) == 1:
                return reshape(word, key, "initial") if word.lower() in _ALPHABET else word
            kind, attempt = told.get((word.lower(), _role(kind)), (kind, 0))
            new = name_surrogate(word.lower(), kind, key, attempt)
            return new.upper() if word.isupper() else new

        def names(text: str):
            """Names after a form of address, and their words wherever else they stand in the text."""
            parts = name_parts(text)
            if not parts:
                return
            for m in NAME.finditer(text):
                new = NAME_PART.sub(lambda p: other(p[0], parts.get(p[0], "")), m["name"])
                yield m.start(), m.end(), "name", m["title"] + m["dot"] + new
            parts = {word.upper(): kind for word, kind in parts.items()} | parts
            words = "|".join(map(re.escape, sorted(parts, key=len, reverse=True)))
            for m in re.finditer(rf"(?<!\w)(?:{words})(?!\w)", text):
                yield m.start(), m.end(), "name", other(m[0], parts[m[0]])

        for batch in batches:
            texts, found = [], []
            for text in batch.column("text").to_pylist():
                matches = []
                if text:
                    matches += names(text)
                    if "@" in text:
                        matches += [(m.start(), m.end(), "email", once("email", m[0], key)) for m in EMAIL.finditer(text)]
                    matches += [(m.start(), m.end(), m.lastgroup, once(m.lastgroup, m[0], key)) for m in NUMBERS.finditer(text)]
                pieces, spans, at, length = [], [], 0, 0
                for begin, end, kind, new in sorted(matches, key=lambda m: (m[0], -m[1])):
                    if begin < at:  # inside an entity that began before
                        continue
                    pieces += [text[at:begin], new]
                    length += begin - at + len(new)
                    spans.append({"kind": kind, "start": length - len(new), "end": length})
                    at = end
                texts.append("".join([*pieces, text[at:]]) if spans else text)
                found.append(spans)
            place = batch.schema.get_field_index("text")
            new = batch.set_column(place, "text", pa.array(texts, pa.string()))
            yield new.append_column("replaced", pa.array(found, _SPANS))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return kept.mapInArrow(rewritten, f"{fields}, replaced array<struct<kind:string,start:int,end:int>>")


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def documents_without_personal_data(spark: SparkSession, tables_dir: str, key: bytes = b"corpus") -> DataFrame:
    """All documents with surrogates in place of personal data."""
    return replace_personal_data(documents(spark, tables_dir).select("doc_id", "text"), key)
