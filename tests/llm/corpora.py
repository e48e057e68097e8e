"""Helpers for building small synthetic test corpora."""

import random
import re
import struct
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from climatally.llm.tokenizer import Encoding
from tests.building import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  padded   words \n\n",
    "no break wide   　x\x85y\x1c",
    "\x00nul \U0001f600\U0001f600 日本語のテキスト é",
    "it's q~ qq~~ we'll 'S 12,345.6",
    "a  <|endoftext|> b<|endoftext|><|endoftext",
]
# Names the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row size count copies rate weight target source_size score kept digest locator others content "
    "text_key length offset draw signal value name payload shingles is_first _right_doc_id "
    "_metadata"
).split()


def generate_prose(n_words: int, seed: object, consonants: str = "bdklmnrst") -> str:
    """Generate sentences and lines of nonsense words. Different seeds share no long n-grams."""
    rng = random.Random(str(seed))

    def random_word() -> str:
        return "".join(
            rng.choice(consonants) + rng.choice("aeiou")
            for _ in range(random_syllable_count())
        )

    def random_syllable_count() -> int:
        return rng.choice([1, 1, 2, 2, 3, 4])

    separators = [" "] * 20 + [", ", ". ", ". ", ".\n"]
    return (
        "".join(random_word() + rng.choice(separators) for _ in range(n_words))
        .strip()
        .capitalize()
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_token_ids(
    texts: Iterable[str | None], encoding: Encoding
) -> list[list[int]]:
    """Tokenize each text in full and append the end-of-text token id."""
    tokenizer = Tokenizer.from_file(encoding.path)
    tokenizer.encode_special_tokens = encoding.specials_as_text
    encoded_texts = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [[*encoded.ids, encoding.end_id] for encoded in encoded_texts]


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of (doc_id, text, lang, source). Omitted trailing values are null."""
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def write_tables(data_dir: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)
