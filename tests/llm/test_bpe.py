"""Tests comparing the backtracking encoder with reference BPE and the tokenizers library."""

import json
import os
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from halfstar.llm.bpe import BacktrackingEncoder, BytePairCodec
from halfstar.llm.longest_match import LongestMatchAutomaton
from tests.llm.support import collect_sorted_by_doc_id, create_documents_df, prose

FRAGMENTS = [
    *"  \n\t\r\x1c\x85 　'sS.!1²ΣσİßẞÉ😀中̣́\0",
    *',;:?"#$%&*@яЙä',
    *[
        "the",
        "ing",
        "'ll",
        "aaaa",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ],
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_bpe_merge(word, merges):
    tokens = list(word)
    while ranked := [
        (merges.index(p), i) for i, p in enumerate(pairwise(tokens)) if p in merges
    ]:
        _, i = min(ranked)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@pytest.mark.parametrize("n_symbols", [0, 1, 23, 24, 25, 31, 1000])
def test_longest_match_agrees_with_brute_force_at_every_position(n_symbols):
    rng = random.Random(n_symbols)
    random_patterns = {
        "".join(rng.choices("aab", k=rng.randint(2, 6))) for _ in range(25)
    }
    patterns = sorted(random_patterns | {"a", "b", "aaaaaa"})
    automaton = LongestMatchAutomaton(
        {pattern: n for n, pattern in enumerate(patterns)}
    )
    text = "".join(rng.choices("aaab", k=n_symbols))
    pattern_ids = automaton.values(np.array(list(text.encode()), np.uint16))
    assert [patterns[n] for n in pattern_ids] == [
        max((p for p in patterns if text.startswith(p, i)), key=len)
        for i in range(n_symbols)
    ]
    with pytest.raises(ValueError, match="no pattern"):
        automaton.values(np.array([ord("c")]))


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_reference_bpe_on_random_vocabularies(seed):
    rng = random.Random(seed)
    vocab, merges = ["a", "b"], []
    while len(merges) < 25:
        pair = rng.choice(vocab), rng.choice(vocab)
        if "".join(pair) not in vocab and len("".join(pair)) < 7:
            merges.append(pair)
            vocab.append("".join(pair))
    encoder = BacktrackingEncoder({token: n for n, token in enumerate(vocab)}, merges)
    words = ["".join(rng.choices("aab", k=rng.randint(1, 30))) for _ in range(100)]
    for word, token_ids in zip(
        words, encoder.encode(pa.array(words)).to_pylist(), strict=True
    ):
        assert [vocab[token_id] for token_id in token_ids] == reference_bpe_merge(
            word, merges
        )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_tokenizers_library(spark, name):
    rng = random.Random(4)
    unicode_chars = [chr(cp) for cp in range(0x20000) if not 0xD800 <= cp < 0xE000]
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(1500)]
    texts += [" ".join(rng.choices(unicode_chars, k=20)) for _ in range(100)]
    texts += [f"a{chr(cp)}b !{chr(cp)} 1{chr(cp) * 2}  c" for cp in range(0x260)]
    texts += [f"{chr(cp)} {chr(cp)}a A{chr(cp)}\n" for cp in range(0x460)]
    texts += [
        None,
        "",
        prose(1, 50_000),
        "a" * 100_001,
        "".join(rng.choices("theai", k=100_000)),
    ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    codec = BytePairCodec(get_tokenizer_path(name))
    for text, row in zip(
        texts,
        collect_sorted_by_doc_id(codec.round_trip(create_documents_df(spark, texts))),
        strict=True,
    ):
        assert (
            row["ids"] == tokenizer.encode(text or "", add_special_tokens=False).ids
        ), text
        assert row["decoded"] == tokenizer.decode(row["ids"], skip_special_tokens=False)


@pytest.mark.parametrize("cache_bytes", [0, 450, 5000])
def test_cache_eviction_does_not_change_token_ids(spark, cache_bytes):
    texts = [
        None,
        "",
        " ",
        "<|endoftext|>",
        "?",
        "word",
        "word",
        *map(prose, range(30)),
    ]
    path = get_tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    actual = collect_sorted_by_doc_id(
        BytePairCodec(path, cache_bytes).encode(create_documents_df(spark, texts))
    )
    assert [row["ids"] for row in actual] == [encoding.ids for encoding in expected]


def test_matches_alphabetic_special_token_inside_word(spark, tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    path = f"{tmp_path}/own.json"
    tokenizer.add_special_tokens(["MASK"])
    tokenizer.save(path)
    (row,) = collect_sorted_by_doc_id(
        BytePairCodec(path).encode(create_documents_df(spark, ["MASK unMASKed mask"]))
    )
    assert row["ids"] == tokenizer.encode(row["text"], add_special_tokens=False).ids


def test_decode_restores_text_and_skips_invalid_ids(spark):
    codec = BytePairCodec(get_tokenizer_path("byte_bpe_50k.json"))
    (row,) = collect_sorted_by_doc_id(
        codec.encode(create_documents_df(spark, ["Grüße,  😀\n"]))
    )
    id_rows = [(0, row["ids"]), (1, [-5, None, *row["ids"], 10**9]), (2, None), (3, [])]
    decoded = collect_sorted_by_doc_id(
        codec.decode(spark.createDataFrame(id_rows, "doc_id int, ids array<int>"))
    )
    assert [result["decoded"] for result in decoded] == [
        row["text"],
        row["text"],
        "",
        "",
    ]


def test_rejects_tokenizer_with_bpe_dropout(tmp_path):
    spec = json.loads(Path(get_tokenizer_path("word_bpe_49k.json")).read_bytes())
    spec["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="plain BPE"):
        BytePairCodec(str(tmp_path / "random.json"))
