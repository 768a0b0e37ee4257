import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import AddedToken, Tokenizer, models, normalizers, pre_tokenizers

from careerlake.llm import tokenizing
from tests.llm.support import BYTE_BPE, WORD_BPE, edge_case_documents, generate_prose

TEXT_FRAGMENTS = [
    *" \n.,'!7aBsé×ÿßİΣ\t\r",
    "  ",
    "\n\n",
    "'ll",
    "e\u0301",
    "\u0301",
    "the",
    "Word",
]
TEXT_FRAGMENTS += [
    "\u00a0",
    "\u0085",
    "\u2003",
    "\u3000",
    "\x1c",
    "\0",
    "😀",
    "中文",
    "<|endoftext|>",
    "<|",
]


def generate_edge_case_texts() -> list[str | None]:
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(4000)
    ]
    codepoint_texts = [
        f"{chr(code)} {chr(code)}a\n{chr(code)}." for code in range(0x20, 0x800)
    ]
    return [
        *random_texts,
        *codepoint_texts,
        *(text for _, text in edge_case_documents()),
    ]


def assert_matches_reference_encoding(
    tokenizer: Tokenizer, *batches: list
) -> tokenizing.MemoizingEncoder:
    encoder = tokenizing.MemoizingEncoder(tokenizer.to_str())
    for texts in batches:
        ids, offsets = encoder.encode(pa.array(["sliced off", *texts], pa.string())[1:])
        for text, actual in zip(texts, np.split(ids, offsets[1:-1]), strict=True):
            assert (
                actual.tolist()
                == tokenizer.encode(text or "", add_special_tokens=False).ids
            )
    return encoder


@pytest.mark.parametrize("path", [BYTE_BPE, WORD_BPE])
def test_cached_word_encoding_matches_full_text_encoding(path):
    batches = generate_edge_case_texts(), generate_edge_case_texts()[:500], [None, ""]
    assert assert_matches_reference_encoding(
        Tokenizer.from_file(path), *batches
    ).word_by_word


@pytest.mark.parametrize("limit", ["MAX_KNOWN_BYTES", "WORD_SLOTS"])
def test_undersized_cache_does_not_change_token_ids(monkeypatch, limit):
    monkeypatch.setattr(tokenizing, limit, 50)
    assert_matches_reference_encoding(
        Tokenizer.from_file(BYTE_BPE), *([generate_prose(n, 90)] for n in range(4))
    )


@pytest.mark.parametrize("change", ["added token", "prefix space", "normalizer"])
def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(change):
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    if change == "added token":
        tokenizer.add_tokens([AddedToken("the Word")])
    elif change == "prefix space":
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    else:
        tokenizer.normalizer = normalizers.Strip()
    texts = ["a the Word, b.", *generate_edge_case_texts()[:300]]
    assert not assert_matches_reference_encoding(tokenizer, texts).word_by_word


@pytest.mark.parametrize("kind", ["mapping", "list"])
@pytest.mark.parametrize(("added", "width"), [([], 2), (["<extra>"], 4)])
def test_selects_uint16_only_if_all_token_ids_fit(tmp_path, kind, added, width):
    vocab = {f"p{token_id}": token_id for token_id in range(2**16)}
    scored_vocab = [(token, -1.0) for token in vocab]
    tokenizer = Tokenizer(
        models.BPE(vocab, []) if kind == "mapping" else models.Unigram(scored_vocab)
    )
    tokenizer.add_special_tokens(added)
    path = str(tmp_path / "tokenizer.json")
    tokenizer.save(path)
    assert tokenizing.select_token_id_dtype(path, 0).itemsize == width
