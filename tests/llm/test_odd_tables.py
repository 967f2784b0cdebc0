"""Every corpus operator and the pipeline on empty tables, odd rows and columns with clashing names; all rows are made up."""

import corpus_pipeline
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from strata.llm import byte_pair, chats, contamination, languages, near_duplicates, nearest, shards, similar_lines, surrogates, token_counts
from strata.llm.tables import BATCH_BYTES, BATCH_SETTING, limit_batches

# Names that the operators give to columns of their own.
NAMES = """a b batch bucket component copies count doc dropped end first found group items key kept line main n n_dropped n_items
n_lines n_shingles n_tokens node pairs part parts piece pivot place position replaced row score shard size slot spans start surrogate
token_ids word""".split()
ITEM = "which of these seven old rivers carries the most water to the northern sea in spring"
LINE = "the quick brown fox jumps over the lazy dog near the river bank today"
# Ids are null or repeated, texts null, empty, blank, repeated or very long.
DOCUMENTS = [
    (1, LINE, "en"), (1, LINE, "en"), (1, "another text with the same id", None), (None, LINE, "en"), (None, None, None),
    (2, "", "en"), (3, " \n\t\n", "de"), (4, f"{ITEM}\n{LINE}!", "en"), (5, "der schnelle braune Fuchs springt heute", "de"),
    (6, "word " * 30_000, "en"), (7, "x" * 100_000, None), (8, "Mr. John Smith, a.b@mail.example.com", "en"),
]


def _items(spark):
    return spark.createDataFrame([(1, ITEM), (2, None), (None, ""), (1, ITEM)], "item_id long, text string")


OPERATORS = {
    "items": lambda spark, docs: contamination.find_items(docs, _items(spark)),
    "surrogates": lambda spark, docs: surrogates.replace_personal_data(docs, b"key"),
    "shards": lambda spark, docs: shards.assign_shards(docs, 4),
    "near duplicates": lambda spark, docs: near_duplicates.find_near_duplicates(docs),
    "lines": lambda spark, docs: similar_lines.drop_similar_lines(docs),
    "encoding": lambda spark, docs: byte_pair.encode_documents(docs, byte_pair.tokenizer_path("byte_bpe_50k.json")),
    "languages": lambda spark, docs: languages.identify_languages(docs, languages.learn_languages(docs)),
    "token counts": lambda spark, docs: token_counts.count_tokens(docs, byte_pair.tokenizer_path("word_bpe_49k.json")),
}


def _documents(spark):
    return spark.createDataFrame(DOCUMENTS, "doc_id long, text string, lang string")


def _with_clashes(df):
    return df.select("*", *[F.lit("x").alias(n) for n in NAMES if n not in df.columns])


def _sorted(df, columns):
    return sorted(map(repr, df.select(columns).collect()))


@pytest.mark.parametrize("name", OPERATORS)
def test_clashing_columns_change_nothing(spark, name):
    plain = OPERATORS[name](spark, _documents(spark))
    clashing = OPERATORS[name](spark, _with_clashes(_documents(spark)))
    # where a document keeps its place among equals is free, so shards are compared by their documents
    columns = ["doc_id", "size"] if name == "shards" else plain.columns
    found = _sorted(plain, columns)
    assert _sorted(clashing, columns) == found
    assert name == "items" or len(found) == len(DOCUMENTS)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_give_no_rows(spark, name):
    assert OPERATORS[name](spark, _documents(spark).limit(0)).collect() == []


def test_vectors_and_conversations(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.5]), (1, [0.5, 1.0]), (2, [0.5, 1.0]), (3, None), (None, [1.0, 1.0])], "vec_id long, embedding array<double>")
    turns = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", None), (2, 0, "assistant", "")], "conv_id long, turn long, role string, text string")
    for run, df, rows in (
        (lambda df: nearest.nearest_vectors(df, F.col("vec_id") == 0), vectors, 2),
        (chats.formatted_digests, turns, 2),
    ):
        plain = run(df)
        assert plain.count() == rows
        assert _sorted(run(_with_clashes(df)), plain.columns) == _sorted(plain, plain.columns)
        assert run(df.limit(0)).count() == 0


def _run_pipeline(spark, folder, docs):
    docs.write.parquet(f"{folder}/documents.parquet")
    _items(spark).write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder)).collect()


def test_pipeline_drops_what_its_stages_find(spark, tmp_path):
    found = _run_pipeline(spark, tmp_path, _with_clashes(_documents(spark)))
    ids = {r.doc_id for r in found}
    assert not ids & {2, 3, 4}  # no letters, no letters, a benchmark item
    assert {5, 6, 8} <= ids


def test_pipeline_of_no_documents(spark, tmp_path):
    assert _run_pipeline(spark, tmp_path, _documents(spark).limit(0)) == []


def test_documents_without_any_language_label_are_kept(spark):
    docs = spark.createDataFrame([(1, LINE, None), (2, " 12 ", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()] == [1]


def test_batches_are_limited_by_bytes(spark):
    def text_bytes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([pc.sum(pc.binary_length(batch.column("text"))).as_py()], pa.int64())], ["n"])

    before = spark.conf.get(BATCH_SETTING)
    try:
        for given, expected in (("64m", BATCH_BYTES), ("1m", 1 << 20), ("4096", 4096)):
            spark.conf.set(BATCH_SETTING, given)
            limit_batches(spark)
            sizes = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("text")).mapInArrow(text_bytes, "n long")
            assert spark.conf.get(BATCH_SETTING) in (given, f"{expected}b")
            found = [r.n for r in sizes.collect()]
            assert sum(found) == 30_000_000 and max(found) <= expected + 10_000
    finally:
        spark.conf.set(BATCH_SETTING, before)
