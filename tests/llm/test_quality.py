import random
import re
from collections import Counter

from pyspark.sql import functions as F

from shaftwatch.llm.quality import BASE, MEASURES, Policy, ablations, apply_policy, quality_ledger


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    count = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)),
            "n_symbols": len(re.findall(r"[#*$%&|<>]", text)), "n_lines": len(lines),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered),
            "n_capitals": len(re.findall("[A-Z]", text))}


def made_up_texts():
    rng = random.Random(6)
    bits = ["a", "Bb", "é", "😀", "#x", " ", " ", "\n", "\n", "\r\n", "\t", "\x0b", "\x85", "\xa0", "|"]
    texts = ["".join(rng.choices(bits, k=rng.randint(1, 300))) for _ in range(60)]
    few = ["one ", "two ", "three\n"]
    texts += ["".join(rng.choices(few, k=60)) for _ in range(20)]
    return [None, "", "\n", " \n ", "\nx", "x\n", "x\nx", *texts, "same words again and again, eight of them. " * 9]


def test_measures_equal_a_plain_count(spark):
    rows = [(i, t, "old") for i, t in enumerate(made_up_texts())]
    ledger = quality_ledger(spark.createDataFrame(rows, "doc_id long, text string, failures string"))
    for r in ledger.collect():
        want = plain_measures(r.text)
        assert {m: r.measures[m] for m in want} == want, r.text


def test_policies_and_ablations_read_the_bits(spark):
    rows = [(0, 3), (1, 1), (2, 2), (3, 4), (4, 0), (5, 1), (6, 5)]
    ledger = spark.createDataFrame(rows, "doc_id long, failures long")
    assert {r.doc_id for r in apply_policy(ledger, BASE).where("kept").collect()} == {3, 4}
    assert {r.doc_id for r in apply_policy(ledger, Policy("none", ())).where("kept").collect()} == set(range(7))
    got = {r.rule: (r.failed, r.removed_by_it_alone) for r in ablations(ledger, BASE).collect()}
    assert got == {"few_words": (4, 3), "repeated_words": (2, 1)}


def test_kept_and_removed_documents(spark):
    clean = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(100))
    rows = [("clean", clean), ("loud", clean.upper()), ("short", "Too short."), ("symbols", clean.replace(" ", " # ")),
            ("none", None)]
    judged = apply_policy(quality_ledger(spark.createDataFrame(rows, "name string, text string")))
    assert [r.name for r in judged.where("kept").collect()] == ["clean"]
    empty = judged.where(F.lit(False))
    assert empty.count() == 0 and set(MEASURES) == set(judged.schema["measures"].dataType.names)
