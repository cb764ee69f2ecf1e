"""Small test corpora. All texts, addresses, numbers and keys are synthetic."""

import os
import random
import re

from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tillroll.llm.corpus import TABLES

_SYLLABLES = "ka lo mi ne su ra ti po ve da ri mé ñu zo ßa bel tan".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "bucket block count hub component_id kept score spans start length ids piece quality toxic "
    "item_id sequence_id row key _spans metadata held_out lines"
).split()


def generate_text(seed: int, words: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
    ]
    sentences = [" ".join(tokens[i : i + 12]) for i in range(0, words, 12)]
    return " ".join(f"{sentence[0].upper()}{sentence[1:]}." for sentence in sentences)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def token_ids(file_name: str, texts: dict[int, str | None]) -> dict[int, list[int]]:
    """Encode each full text with the tokenizers library and append token ID 0."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], file_name)
    )
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }


def make_corpus(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    rows = [
        (doc_id, text, "en", "web", text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    return spark.createDataFrame(rows, TABLES["documents"])


def collect_texts(docs: DataFrame) -> dict[int, str | None]:
    return dict(docs.select("doc_id", "text").collect())


EDGE_CASE_TEXTS = {
    -(2**63): generate_text(1, 70),
    -5: None,
    0: "",
    1: " \t\n\v\f\r ",
    2: "one",
    3: "ONE",
    4: generate_text(1, 70),
    5: "   a\u0085 　 b\x00c \x1c ́e İ ΟΔΟΣ 😀 it's  two\n\n\nlines\r\nlines\r\n ",
    6: "x" * 3000,
    7: "same line here\n" * 60,
    8: generate_text(2, 130_000),
    9: "漢字" * 40 + " " + generate_text(1, 70),
    2**63 - 1: generate_text(1, 69) + " end",
}


def make_edge_case_corpus(
    spark: SparkSession, texts: dict[int, str | None] = EDGE_CASE_TEXTS
) -> DataFrame:
    """Build a corpus with null metadata, null and duplicate IDs, and conflicting column names."""
    extra_rows = [
        (None, generate_text(1, 70)),
        (None, None),
        *[(4, texts[4])] * 2,
        (2, "less"),
        (2, None),
    ]
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*texts.items(), *extra_rows]
    ]
    docs = spark.createDataFrame(rows, TABLES["documents"])
    return docs.withColumns({name: docs.lang for name in CONFLICTING_COLUMNS})
