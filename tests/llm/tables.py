"""Small made-up documents for the tests, odd rows included."""

from __future__ import annotations

import random

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 7))) for _ in range(count)]


def documents(spark, texts: dict[int, str | None]):
    rows = [(i, t, None if i % 5 == 0 else "en", f"src{i % 4}", None if t is None else len(t)) for i, t in texts.items()]
    return spark.createDataFrame(rows, COLUMNS)


def varied_texts() -> dict[int, str | None]:
    """Copies, edited copies, shared passages, repeated lines, empty, null and long texts."""
    base, passage = words(1, 300), words(2, 40)
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "one", 4: "One", 5: "a b c d", 6: "A B\tc  d"}
    for i in range(10, 40):
        own = words(100 + i, 60 + 5 * i)
        at = 7 * i % len(own)
        lines = [" ".join(own[k:k + 12]) for k in range(0, len(own), 12)]
        texts[i] = "\n".join(lines) if i % 3 else " ".join(own[:at] + passage + own[at:])
    for i in range(40, 60):
        copy, draw = list(base), random.Random(i)
        for _ in range(i % 10):
            copy[draw.randrange(len(copy))] = f"edit{draw.randrange(50)}"
        texts[i] = " ".join(copy) if i % 2 else "\n".join(" ".join(copy[k:k + 30]) for k in range(0, 300, 30))
    texts[60], texts[61] = texts[41], texts[41] + " " * 3
    texts[62] = " ".join(words(3, 60000))
    texts[63] = "same line here\nsame line here\nsame line here\nsame line here"
    texts[64] = texts[12].upper() + " Ünïcödé ½   x y 'll don't <|endoftext|> 中文"
    return texts
