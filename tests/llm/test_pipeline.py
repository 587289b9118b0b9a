import random

import corpus_pipeline
from shaftwatch.llm.tokens import encoding, read_ranks


def test_stages_keep_clean_documents_and_take_effect(spark, tmp_path):
    rng = random.Random(2)

    def prose(n=300):
        return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))

    first, other, third = prose(), prose(), prose()
    secret = "9f86d081884c7d659a2feaa0c55ad015"  # made up for the test
    rows = [(1, first, "en"), (2, first.replace(" ", "\n"), "en"), (3, f"{other} {first[100:400]}", "en"),
            (4, None, "en"), (5, "123 456", None), (6, f"{third} token: {secret}", "de"), (7, "Short.", None)]
    docs = [(i, t, lang, f"s{i}", len(t or "")) for i, t, lang in rows]
    folder = str(tmp_path)
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(f"{folder}/documents.parquet")

    kept = table
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == table.columns
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert texts == {1: first, 3: other + " ", 6: f"{third} token: [secret]", 7: "Short."}

    packed = corpus_pipeline.run(spark, folder).collect()
    join = encoding(read_ranks("byte_bpe_50k.tiktoken")).decode
    for doc_id, text in texts.items():
        pieces = sorted((r.start, bytes(r.ids)) for r in packed if r.doc_id == doc_id)
        ids = b"".join(ids for _, ids in pieces)
        assert join([int.from_bytes(ids[i:i + 4], "little") for i in range(0, len(ids) - 4, 4)]) == text
    assert {r.doc_id for r in packed} == set(texts)


def test_texts_that_no_language_knows_are_dropped(spark):
    rng = random.Random(3)

    def made_up(letters, n):
        return " ".join("".join(rng.choices(letters, k=6)) for _ in range(n))

    words = [made_up("abcdefghij", 1) for _ in range(50)]
    rows = [(i, " ".join(rng.choices(words, k=60)), "en") for i in range(40)]
    rows += [(100, made_up("бвгджзклмн", 60), None), (101, made_up("qrstuvwxyz", 60), None),
             (102, "жук", None), (103, "Qwrt zxy.", None), (104, " ".join(words), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert kept == {*range(40), 102, 103, 104}


def test_unlabelled_and_empty_tables(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long, score int, _removed int, _live int"
    rows = [(i, t, None, None, None, 1, 2, 3) for i, t in enumerate(["Some text.", "жук", None, "12", "Another one"])]
    table = spark.createDataFrame(rows, schema)
    kept = table
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "")
        assert kept.columns == table.columns
    assert {r.doc_id: (r.text, r.score, r._removed, r._live) for r in kept.collect()} \
        == {i: (rows[i][1], 1, 2, 3) for i in (0, 1, 4)}
    table.where("false").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
