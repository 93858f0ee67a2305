"""Let Spark's Python workers import the library from this checkout, and build small tables."""

import os
import random
from pathlib import Path

import pytest

ROOT = str(Path(__file__).resolve().parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, *filter(None, [os.environ.get("PYTHONPATH")])])

SCHEMA = "doc_id bigint, text string, lang string, source string, size string, row int, bucket int, score string"


@pytest.fixture(scope="session")
def rows():
    """Made-up documents: copies, shared passages, repeats, white space, NULLs, and a long text."""
    draw = random.Random(5)
    words = ["alpha", "Beta", "gamma,", "délta", "epsilon", "zeta!", "eta", "theta", "iota", "kappa"]
    text = lambda n: " ".join(draw.choice(words) for _ in range(n))
    shared, base = text(20), text(40)
    texts = [text(30), f"{text(8)}\n{shared} {text(5)}", f"{shared}  {text(9)}", base, base, base + " tail", "ab " * 60]
    texts += ["ab " * 45, None, "", " \t\n", "x", "12 34 !!", text(3000), f"{text(3)} {shared[10:90]} {text(3)}", "é☃ ▁ 你好 <s>"]
    return [(i * 7 % 16, t, "xx" if i % 5 else None, "s" if i % 3 else None, "a", 1, 2, "b") for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
