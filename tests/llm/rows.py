"""Small documents with odd rows, invented for the tests."""

import os
import random

#: Columns that clash with names the operators use themselves.
SCHEMA = "doc_id bigint, text string, source string, piece string, length string, fingerprint string, size string, rank string"


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, texts, sources=None):
    rows = [(k, t, (sources or ["a"] * len(texts))[k], "x", "x", "x", "x", "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts(seed=1, count=60):
    """Random words, besides a null, an empty, a blank, a very long and some equal texts."""
    draw = random.Random(seed)
    words = "stone river Éclair naïve lamp 42 of the under_score 日本 x's don't".split()
    plain = [" ".join(draw.choices(words, k=draw.randint(1, 80))) for _ in range(count)]
    return [None, "", " \n\t", "one", " ".join(draw.choices(words, k=6_000)), *plain, *plain[:5], plain[0]]
