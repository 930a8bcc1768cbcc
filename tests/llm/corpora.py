"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Texts = dict[int, str | None]

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ne", "sa", "ri", "po"],
    "bb": ["sch", "ung", "eit", "ver", "ö", "ach", "zw", "ß"],
    "cc": ["ция", "ов", "при", "на", "ст", "ель", "ка", "ы"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "?!",
    "Ünï\N{COMBINING ACUTE ACCENT}cödé İ ΟΔΟΣ",
    "日本語 \N{GRINNING FACE}\N{NO-BREAK SPACE}end",
    "nul\0inside and <|endoftext|> it's 12.5%",
    None,
]
# Column names that the operators also use for their own columns.
CONFLICTING_COLUMNS = (
    "row row_count rank _salt label content bytes lines digest score kept class_id n_words place "
    "length offset number removed payload original"
).split()


def generate_text(num_words: int, seed: int, language: str = "aa") -> str:
    """Generate random words in a synthetic language."""
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Apply random word substitutions, insertions and deletions to the text."""
    rng, words = random.Random(seed), text.split(" ")
    for edit in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[], [f"new{seed}x{edit}"], [words[pos], f"more{seed}"]]
        )
    return " ".join(words)


def build_corpus(*texts: str | None) -> Texts:
    """Append the edge-case texts and assign ascending IDs, some negative and most beyond 32 bits."""
    return {
        (i - 2) * 3_000_000_019: text
        for i, text in enumerate([*texts, *EDGE_CASE_TEXTS])
    }


def create_corpus_df(spark: SparkSession, texts: Texts) -> DataFrame:
    """Create a DataFrame of the texts in pseudorandom row order."""
    rows = random.Random(0).sample(list(texts.items()), len(texts))
    return spark.createDataFrame(rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those used by the operators."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def create_dirty_corpus_df(spark: SparkSession, texts: Texts) -> DataFrame:
    """Like ``create_corpus_df``, with extra rows and columns that must not affect the result.

    The extra rows are an exact duplicate, the same ID with a null text, and a row with a null ID.
    """
    doc_id, text = next((doc_id, text) for doc_id, text in texts.items() if text)
    dirty_rows = [(doc_id, text), (doc_id, None), (None, text)]
    df = create_corpus_df(spark, texts)
    return with_conflicting_columns(
        df.union(spark.createDataFrame(dirty_rows, df.schema))
    )
