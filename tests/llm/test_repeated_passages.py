"""Repeated passages. All texts are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from talentlake.llm import repeated_passages as passages


def plain_removal(texts, window):
    """Kept words of each text, by comparing all windows."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    places = {}
    for number, own in enumerate(words):
        for at in range(len(own) - window + 1):
            places.setdefault(tuple(own[at:at + window]), []).append((number, at))
    gone = {(number, at + nth) for found in places.values() if len(found) > 1 for number, at in found for nth in range(window)}
    return [[word for at, word in enumerate(own) if (number, at) not in gone] for number, own in enumerate(words)]


def made_up_texts(seed):
    draw = random.Random(seed)

    def some(n):
        return "".join(draw.choice(["la", "ra", "été", "x", "the", "of it"]) + draw.choice([" ", " ", "\n", " \t "]) for _ in range(n))

    shared = [some(draw.randint(3, 30)) for _ in range(4)]
    texts = [some(draw.randint(0, 20)) + (draw.choice(shared) if draw.random() < 0.6 else "") + some(draw.randint(0, 20)) for _ in range(60)]
    return texts + [None, "", " \n ", "la " * 40, texts[3], texts[3], "one"]


@pytest.mark.parametrize("common", [1, 3, 2_000])
def test_same_as_comparing_all_windows(spark, common):
    texts = made_up_texts(common)
    docs = spark.createDataFrame([(i, text, "kept", 5) for i, text in enumerate(texts)], "doc_id long, text string, rest string, n_words int")
    rows = {r.doc_id: r for r in passages.drop_repeated_passages(docs, window=7, minimiser=3, common=common).collect()}
    for number, kept in enumerate(plain_removal(texts, 7)):
        row = rows[number]
        assert re.findall(r"[^\x20\x09-\x0D]+", row.text or "") == kept, number
        assert row.n_words - row.n_removed == len(kept) and row.rest == "kept"
        if not row.n_removed:
            assert row.text == texts[number]


def test_repeated_ids_and_rows_without_id(spark):
    long_text = " ".join(f"w{i}" for i in range(40))
    rows = [(1, long_text), (1, "start " + long_text + " end"), (1, "another text"), (None, long_text), (None, None)]
    found = passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text or "", r.n_removed) for r in found) == [
        (0, "", 0), (0, "", 40), (1, "", 40), (1, "another text", 0), (1, "start end", 40)]


def test_very_long_text(spark):
    long_text = " ".join(str(i) for i in range(300_000))
    rows = [(1, long_text), (2, " ".join(str(i) for i in range(1_000, 1_040)))]
    found = passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id")
    assert [r.n_removed for r in found.select("n_removed").collect()] == [40, 40]


def test_empty_table(spark):
    assert passages.drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
