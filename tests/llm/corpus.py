"""Test data helpers: text in two synthetic languages, and edge-case rows."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_COLUMNS = "doc_id long, text string, lang string"

_SYLLABLES = {
    "aa": "th er on an re he in ed nd ha".split(),
    "bb": "ción ñ ado que ue ía os ll rr ga".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "ÀB\xa0cd ef \U0001f600\x00 a▁b",
    "12 34 !?",
]


def prose(seed: int, n_words: int = 120, lang: str = "aa") -> str:
    """Generate multiline text with a long-tailed word frequency distribution, as in natural language."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES[lang], k=rng.choice([1, 2, 2, 3])))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 15]) for start in range(0, n_words, 15)
    )


def make_gibberish(
    seed: int, n_words: int = 80, letters: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate gibberish words from random letters."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=7)) for _ in range(n_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, DOCUMENT_COLUMNS, rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's columns, and one whose name needs quoting."""
    return df.withColumns({name: lit("mine") for name in (*names, "_0", "a.b")})
