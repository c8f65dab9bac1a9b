"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import functions as F

from tests.support import table

SYLLABLES = "ka lo mi ren tas vu né dor pi sel ün gra to be fi".split()

# Texts that tend to break tokenizers.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "Two  spaces,\ttabs\n\nand a trailing blank ",
    "It's 3.14, isn't it?!\n'Quoted' (words)... U.S.A.",
    "no\xa0 break\u3000 wide\u2003 em\x85 next e\u0301 \u0301İstanbul ΟΔΟΣ ﬁne",
    "数据 处理。 🙂🙂 \x00\x01 \U0010ffff",
    "before <|endoftext|> glued<|endoftext|>on  <|endoftext|>",
    "a" * 3000,
    " " * 700 + "end",
]


def random_words(count, seed):
    """Generate random words from a vocabulary large enough to avoid chance n-gram repeats."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(count, seed):
    return " ".join(random_words(count, seed))


def create_documents_df(spark, texts, conflicting_columns=()):
    """Create a DataFrame from texts or `(doc_id, text)` pairs, plus dummy `conflicting_columns`."""
    rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    df = table(spark, "doc_id long, text string", rows)
    return df.withColumns({name: F.lit("junk") for name in conflicting_columns})


def by_id(frame):
    rows = frame.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
