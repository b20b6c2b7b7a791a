"""Small document tables made up for the tests, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, extra string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdeilmnorst", k=rng.randint(2, 7))) for _ in range(n))


def texts() -> list[str | None]:
    rng = random.Random(4)
    plain = [sentence(rng, rng.randint(1, 160)) + "." for _ in range(40)]
    passage = sentence(rng, 45)
    near = plain[0] + " " + sentence(rng, 80)
    return [*plain, plain[3], plain[3], near, near + " one more", f"{plain[5]} {passage} {plain[6]}", f"{passage}\n{plain[7]}",
            "a b " * 60, None, "", " \n\t ", "x", "é" * 400 + " ü", sentence(rng, 4000), near.replace(" ", "\n", 3)]


def docs(spark, given=None):
    """Documents with a repeated row, a null id, null columns and a column named like an operator's own."""
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", None if t is None else len(t), "kept")
            for i, t in enumerate(texts() if given is None else given)]
    if given is None:
        rows += [rows[4], (None, "no id here but words", None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).withColumnRenamed("extra", "_row2")


def empty(spark):
    return docs(spark, []).limit(0)
