"""Helpers for building small corpus tables. All text here is synthetic test data."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from careerlake.llm.tokenizing import tokenizer_file
from tests.support import to_arrow_table, frame

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

BYTE_BPE, WORD_BPE = map(tokenizer_file, ("byte_bpe_50k.json", "word_bpe_49k.json"))

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = """
    _key _nth _slice _lookup_key accepted count digest draw features fingerprint host ids key length
    node offset order position probability quality rank root row shard slot start term tokens
""".split()


def table(spark, name: str, rows) -> DataFrame:
    """Create a corpus DataFrame with extra columns that must not affect the results."""
    extra_columns = {
        column: lit("extra") for column in (*COLLIDING_COLUMN_NAMES, "a.b")
    }
    return frame(spark, SCHEMAS[name], rows).withColumns(extra_columns)


def write_corpus(directory: Path, **tables) -> str:
    """Write every corpus table to a directory as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(schema, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences that mix random pseudo-words with English stop words."""
    rng = random.Random(seed)
    syllables = "th er on an re he in ed nd ha at en es or nt ea ti st ou ing".split()

    def make_word() -> str:
        if rng.random() < 0.3:
            return rng.choice("the of and to a in is that for it with".split())
        return "".join(rng.choices(syllables, k=rng.randint(1, 3)))

    sentences = (
        [make_word() for _ in range(min(12, num_words - i))]
        for i in range(0, num_words, 12)
    )
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def edge_case_documents() -> list[tuple]:
    """Return rows with null, empty, blank, very long or duplicate text, and null or negative ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, generate_prose(4, 60_000)),
        (5, "x" * 3000),
        (6, "Ünï ΣΟΦΟΣ İ ǅ 😀 a\u00a0b\u2003c \x00 <|endoftext|> it's"),
        (7, generate_prose(7, 40)),
        (7, generate_prose(7, 40)),
        (None, generate_prose(8, 30)),
        (-9, "one"),
    ]


def reference_encode(path: str, texts, end_id: int) -> list[list[int]]:
    """Encode each text with the `tokenizers` library, without chunking, and append `end_id`."""
    non_null_texts = [text or "" for text in texts]
    encodings = Tokenizer.from_file(path).encode_batch(
        non_null_texts, add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]
