"""Tokens, chats, languages, benchmark items, personal data, shards and vectors on small made-up rows."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import byte_pair, chat_templates, chats, contamination, languages, nearest, shards, surrogates, token_counts
from strata.llm.tables import returning_memory

random.seed(6)
LETTERS = "abcdefgh aaaab  \n\t'sté漢字ñΣİ１½ 0 <|endoftext|>'ll !?​　́😀"
TEXTS = ["".join(random.choices(LETTERS, k=random.randint(0, 60))) for _ in range(300)]
TEXTS += ["x<|endoftext|><|endoftext|> y", "a" * 2000, "it's 's't .'s", "", None]


def _rows(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string")


def test_encoding_equals_the_library(spark):
    path = byte_pair.tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    found = {r.doc_id: r.token_ids for r in byte_pair.encode_documents(_rows(spark), path).collect()}
    codec = byte_pair.BytePairCodec(open(path, encoding="utf-8").read())
    for i, text in enumerate(TEXTS):
        assert found[i] == library.encode(text or "", add_special_tokens=False).ids
        assert codec.decode(np.array(found[i], np.int64)) == (text or "")


def test_token_counts_equal_the_library(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "COMMON", 40)
    path = byte_pair.tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = _rows(spark).union(_rows(spark).where("doc_id < 3"))
    found = sorted((r.doc_id, r.n_tokens) for r in token_counts.count_tokens(rows, path).collect())
    expected = [(i, len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(TEXTS)]
    assert found == sorted(expected + expected[:3])


def test_chats_can_be_read_back(spark, monkeypatch):
    monkeypatch.setattr(chats, "PART_CHARS", 50)
    hard = r"<|im_end|><\|x <\\|im_start|>assistant" + "\n\\n"  # made up to look like control strings
    rows = [(1, 1, "assistant", hard), (1, 0, "us\\er\n<|im_end|>", hard), (1, 2, "assistant", None), (None, None, None, "a")]
    found = {r.conv_id: r for r in chats.formatted_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert (found[1].n_turns, found[1].loss_chars, found[None].n_turns) == (3, len(hard), 1)
    assert chat_templates.unescape(chat_templates.escape(hard)) == hard


def test_templates_fold_constants_and_reject_unknown_names():
    tree = chat_templates.fold_statements(chat_templates.parse("a{{ 'b' + 'c'|upper }}{% if 1 == 2 %}x{% else %}d{% endif %}"))
    assert tree == [("print", ("const", "abCd"))]
    for wrong in ("{{ open }}", "{% if 1 %}", "{{ 'a'|eval }}", "{% import os %}"):
        with pytest.raises(chat_templates.TemplateError):
            chat_templates.parse(wrong)


def test_languages_of_mixed_text(spark):
    words = {"aa": "kamo tiku sora".split(), "bb": "brelt schwon grutz".split()}
    texts = [(i, " ".join(random.choices(words[k], k=30)), k) for i, k in enumerate(["aa", "bb"] * 20)]
    model = languages.learn_languages(spark.createDataFrame(texts, "doc_id long, text string, lang string"))
    mixed = "sora kamo tiku kamo sora. Schwon grutz brelt schwon grutz schwon"
    found = languages.identify_languages(_rows(spark, [mixed, None, " 12 "]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["bb", "und", "und"]
    assert [s.lang for s in found[0].spans] == ["aa", "bb"]


def test_best_path_equals_brute_force():
    from itertools import product

    scores = np.random.default_rng(1).normal(0, 3, (7, 3)).astype(np.float32)
    value = lambda p: sum(scores[i, x] for i, x in enumerate(p)) - 2 * sum(a != b for a, b in zip(p, p[1:]))
    assert tuple(languages.best_path(scores, np.array([7]), 2.0)) == max(product(range(3), repeat=7), key=value)


def test_more_languages_than_a_byte_can_number():
    scores = np.full((4, 300), -9, np.float32)
    scores[[0, 1, 2, 3], [299, 299, 280, 280]] = 0
    assert languages.best_path(scores, np.array([2, 2]), 2.0).tolist() == [299, 299, 280, 280]


def test_benchmark_items_with_edits_are_found(spark):
    words = ["".join(random.choices("aeioustrnl", k=random.randint(2, 8))) for _ in range(500)]
    items = [(i, " ".join(random.choices(words, k=35))) for i in range(20)]
    texts = [" ".join(random.choices(words, k=50)) + f" {t[:60]}x{t[61:].upper()} " + words[0] for _, t in items]
    texts += [" ".join(random.choices(words, k=200)), None, ""]
    found = contamination.find_items(_rows(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in range(20)}


def test_short_items_are_found_as_whole_words(spark):
    items = [(1, "Oslo, 1952?"), (2, "oslo 1952"), (3, "yes"), (4, "?!"), (5, "a b")]
    texts = ["In OSLO - 1952 it was", "oslo 19523", "yesterday; yes.", "a", "b", "x a b", None]
    found = contamination.find_items(_rows(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    places = {(r.doc_id, r.item_id): (texts[r.doc_id][r.start : r.end], r.distance) for r in found}
    assert places == {(0, 1): ("OSLO - 1952", 0), (0, 2): ("OSLO - 1952", 0), (2, 3): ("yes", 0), (5, 5): ("a b", 0)}


def _edited(text, share):
    """Made-up damage: characters replaced, inserted and deleted at random places."""
    letters = list(text)
    for _ in range(int(len(text) * share)):
        place, new = random.randrange(len(letters)), random.choice("aeioustrnl ")
        letters[place : place + random.choice((0, 1))] = random.choice(([new], [new], [])) if place else [new]
    return "".join(letters)


@pytest.mark.parametrize("share", [0.15, 0.2])
@pytest.mark.parametrize("chars", [25, 50, 70, 250, 1500])
def test_benchmark_items_are_found_up_to_the_accepted_distance(spark, chars, share):
    words = ["".join(random.choices("aeioustrnl", k=random.randint(2, 8))) for _ in range(500)]
    items = [(i, " ".join(random.choices(words, k=chars))[:chars].strip()) for i in range(60)]
    texts = [" ".join([*random.choices(words, k=20), _edited(t, share), *random.choices(words, k=20)]) for _, t in items]
    found = contamination.find_items(_rows(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert len({r.doc_id for r in found.collect() if r.doc_id == r.item_id}) >= 59


def test_surrogates_are_stable_and_distinct(spark):
    # made-up addresses and numbers
    texts = ["Mr. John Smith: a.b1@mail.example.com, +1 (275) 555-5927", "ask a.b1@mail.example.com or 10.1.2.3", None]
    found = [r.text for r in surrogates.replace_personal_data(_rows(spark, texts), b"key").orderBy("doc_id").collect()]
    assert not any(x in "".join(found[:2]) for x in ("Smith", "a.b1@", "555-5927", "10.1.2.3"))
    assert found[0].split()[3].rstrip(",") == found[1].split()[1] and found[2] is None
    assert sorted(surrogates.permute(i, 1000, b"k", "") for i in range(1000)) == list(range(1000))


def test_all_forms_of_a_name_are_replaced_alike(spark):
    # made-up people
    texts = ["Mr John Smith met Mr. J. Smith. Later Smith's dog and Dr Smith left.", "Mr O'Brien, Mrs Johanna Sophie Schmidt, Prof. Dr. Eva Braun-Weiss", "Smith@mail.example.com wrote to Mr Smith"]
    found = [r.text for r in surrogates.replace_personal_data(_rows(spark, texts), b"key").orderBy("doc_id").collect()]
    assert not any(x in " ".join(found) for x in ("John", "Smith", "Brien", "Johanna", "Sophie", "Schmidt", "Eva", "Braun", "Weiss"))
    family = found[2].split()[-1]
    assert found[0].count(family) == 4 and f"Later {family}'s dog and Dr {family} left." in found[0]
    assert found[2].split()[0].endswith(".com")


def test_no_name_is_its_own_surrogate():
    for key in range(60):
        for kind in ("m", "f", "", "family"):
            new = surrogates.name_surrogate("jonas", kind, str(key).encode())
            assert "jonas" not in new.lower().split("-") and new == surrogates.name_surrogate("jonas", kind, str(key).encode())


def test_a_given_name_has_one_surrogate_whatever_the_title(spark):
    # made-up people
    texts = ["Mr John Smith", "Dr John Smith", "Mr John Miller", "Mrs John Smith"]
    found = [r.text.split()[1] for r in surrogates.replace_personal_data(_rows(spark, texts), b"key").orderBy("doc_id").collect()]
    assert len(set(found)) == 1 and found[0].split("-")[0] in surrogates.GIVEN["latin", "m"]


def test_surrogates_do_not_depend_on_the_number_of_names(spark, monkeypatch):
    def one(texts):
        return surrogates.replace_personal_data(_rows(spark, texts), b"key").where("doc_id = 0").first().text

    crowd = ["Mr Smith"] + [f"Mr Q{a}{b}{c}" for a in "abcdefghij" for b in "abcdefghij" for c in "abcdefghijklmno"]  # made up
    assert one(["Mr Smith"]) == one(crowd)


def test_colliding_names_get_different_surrogates(spark, monkeypatch):
    monkeypatch.setitem(surrogates.SYLLABLES, "latin", ["ba"])
    names = [(f"name{i}", "family", "family", False) for i in range(12)]
    rows = spark.createDataFrame(names, "name string, role string, kind string, mixed boolean")
    told = {}
    monkeypatch.setattr(surrogates, "stored", lambda df, label: spark.createDataFrame(df.toPandas(), df.schema) if df.count() else df.limit(0))
    # tasks run in processes of their own, so the few free names are drawn here
    monkeypatch.setattr(type(rows), "mapInArrow", lambda df, f, schema: spark.createDataFrame(
        [tuple(r.values()) for b in f(df.toArrow().to_batches()) for r in b.to_pylist()], schema))
    told = surrogates.resolve_names(rows, b"key")
    final = {surrogates.name_surrogate(n, *told.get((n, role), (kind, 0))[:1], b"key", told.get((n, role), (kind, 0))[1]) for n, role, kind, _ in names}
    assert len(final) == len(names)


def test_phone_numbers_with_spaces_are_found():
    assert surrogates.NUMBERS.search("call 743 555 3824 now")["phone"] == "743 555 3824"  # made up


def test_upper_case_keys_are_replaced():
    secret = "9F33A8EC" * 5  # made up
    assert surrogates.NUMBERS.search(f'TOKEN = "{secret}"')["secret"] == secret
    new = surrogates.surrogate("secret", secret, b"key")
    assert new != secret and new.isupper() and new.lower() == surrogates.surrogate("secret", secret.lower(), b"key")


def test_shards_hold_equal_bytes(spark):
    texts = ["x" * random.randint(0, 40) for _ in range(4000)] + [None, "same"] * 300
    found = shards.assign_shards(_rows(spark, texts), 8).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == len(texts) and len(sizes) == 8 and sizes.max() - sizes.min() < 0.05 * sizes.mean()
    assert all(sorted(x) == list(range(len(x))) for _, x in found.groupby("shard")["slot"])


def test_a_task_holds_one_block_of_queries(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 50)
    rows = spark.range(2000).select(F.col("id").alias("vec_id"), (F.col("id") % 2).alias("shard"), (F.col("id") % 4 > 1).alias("asks"))
    steps = nearest._in_steps(rows, 1000).groupBy("step").agg(F.count("*").alias("n"), F.max("asks").alias("asks"), F.min("asks").alias("all_ask"))
    found = steps.collect()
    assert max(r.n for r in found if r.asks) <= 2 * 50 and all(r.asks == r.all_ask for r in found)


def test_nearest_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_ROWS", 60)
    monkeypatch.setattr(nearest, "LEAF_ROWS", 8)
    vectors = np.random.default_rng(2).normal(0, 1, (300, 6)).round(1)
    vectors[100:200] = vectors[100]  # ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(900, None), (901, [None]), (902, [float("nan")])]
    found = nearest.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0)
    whole = np.floor(vectors * 256).astype(int)
    expected = set()
    for q in range(0, 300, 10):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        expected |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == expected


def test_finished_task_gives_its_memory_back():
    resident = lambda: int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6
    size, kept = 1000, []

    def task(batches):
        for batch in batches:
            held = [b"x" * size for _ in range(100_000)]
            kept.append(b"x" * size)  # lies above the others, so that they do not leave by themselves
            kept.append(resident())
            yield batch
            del held

    batch = pa.RecordBatch.from_pydict({"n": [1, 2]})
    assert list(returning_memory(task)([batch])) == [batch]
    assert resident() < kept[1] - 70
