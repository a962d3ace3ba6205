"""Small synthetic corpora with many edge cases."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from pannier.session import create_local_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "aa": "ka to mi su ra ne ho yu".split(),
    "bb": "sch ung ber lich eit ö ver st".split(),
    "cc": "да ко ми ль ст ов ре ны".split(),
    "unknown": "αν το με πο λι κα ος ει".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f",
    "\n",
    "one",
    "12 34 -- ?",
    "no\u00a0break\u2003here\x1c\x00",
    "\U0001f9fa É İ ▁",
]

# Column names that collide with the operators' internal columns or are difficult to reference.
CONFLICTING_COLUMNS = "id salt data row doc text_hash digest size draw held token _added0 _ADDED1 a.b".split()


def generate_text(n_words: int, seed: object, language: str = "aa") -> str:
    rng = random.Random(f"{seed} {language}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def mutate_text(text: str, n_changes: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"x{rng.randrange(3)}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(create_map(lit(name), lit(1)).alias(name) for name in CONFLICTING_COLUMNS),
    )


def assert_conflicting_columns_preserved(result: DataFrame) -> None:
    row = result.first()
    assert [row[name] for name in CONFLICTING_COLUMNS] == [
        {name: 1} for name in CONFLICTING_COLUMNS
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from `(doc_id, text[, lang[, source]])` rows and add the conflicting columns."""
    padded_rows = ((*row, None, None)[:4] for row in rows)
    return with_conflicting_columns(
        create_local_df(spark, padded_rows, DOCUMENT_SCHEMA).coalesce(3)
    )
