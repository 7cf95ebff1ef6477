"""Test token alignment against full-text encoding by both libraries. All texts are synthetic."""

import base64
import hashlib
import json
import random
from collections import Counter, defaultdict
from functools import cache, partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from halfstar.llm import alignment, vocabularies
from halfstar.llm.alignment import (
    TokenAligner,
    align_texts,
    find_common_boundaries,
    count_links,
    parse_groups,
    score_links,
)
from halfstar.llm.queries import token_alignment, tokenizer_file
from halfstar.llm.vocabularies import PART_BYTES, WINDOW_BYTES, Vocabulary, pretokenize
from tests.llm.support import (
    collect_sorted_by_doc_id,
    create_documents_df,
    prose,
    write_tables,
)
from tests.support import get_sample_data_dir, collect_sorted

A_PATH = tokenizer_file("byte_bpe_50k.json")
B_PATH = tokenizer_file("piece_bpe_32k.model")
ALIGNER = TokenAligner(A_PATH, B_PATH)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a ",
    "  two  spaces   1  \n \n\n x \r\n\t y\u00a0 \u00a0z \u3000 \u2028",
    "it's <|endoftext|> and <s></s> <unk> <0x41>",
    "a piece mark \u2581 cannot be spelled back",
    "naïve 北京 😀 e\u0301 \x00 \ufffd привет мир",
    "ab" * 700,
    prose(1),
    prose(1),
]


@cache
def libraries(a_path):
    tokenizer_a = Tokenizer.from_file(a_path)
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_file=B_PATH)


@cache
def byte_of_letter():
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {
        chr(256 + n): b for n, b in enumerate(remapped)
    }


def reference_token_groups(text, a_path=A_PATH):
    """Encode the full text and group token ids with a two-pointer merge on byte offsets."""
    if not text:
        return []
    tokenizer_a, tokenizer_b = libraries(a_path)
    encoded = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    left = [
        (n, bytes(map(byte_of_letter().get, t)))
        for n, t in zip(encoded.ids, encoded.tokens)
    ]
    right = []
    for n in tokenizer_b.encode(text):
        piece = tokenizer_b.id_to_piece(n)
        piece_bytes = (
            bytes([int(piece[3:5], 16)])
            if tokenizer_b.is_byte(n)
            else piece.replace("▁", " ").encode()
        )
        right.append((n, piece_bytes))
    if any(
        b"".join(token for _, token in side) != f" {text}".encode()
        for side in (left, right)
    ):
        return []
    remaining = (left[::-1], right[::-1])
    offsets = [0, 0]
    groups = []
    while any(remaining):
        if offsets[0] == offsets[1]:
            groups.append(([], []))
        side = int(offsets[1] < offsets[0])
        token_id, token = remaining[side].pop()
        groups[-1][side].append(token_id)
        offsets[side] += len(token)
    return groups


def notation(groups):
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def reference_alignment_stats(rows):
    groups_by_doc = [reference_token_groups(text) for _, text in rows]
    links_by_doc = [
        [(a, b) for left, right in groups for a in left for b in right]
        for groups in groups_by_doc
    ]
    counts = Counter(pair for links in links_by_doc for pair in set(links))
    max_counts = defaultdict(int)
    for (a, _), n in counts.items():
        max_counts[a] = max(max_counts[a], n)
    return sorted(
        (
            doc_id,
            sum(len(left) for left, _ in doc_groups),
            sum(len(right) for _, right in doc_groups),
            len(doc_groups),
            len(doc_links),
            sum(counts[pair] == max_counts[pair[0]] for pair in doc_links),
            sum(counts[pair] for pair in doc_links),
            (
                hashlib.sha256(notation(doc_groups).encode()).hexdigest()
                if doc_groups
                else ""
            ),
        )
        for (doc_id, _), doc_groups, doc_links in zip(rows, groups_by_doc, links_by_doc)
    )


def test_finds_common_token_boundaries():
    assert [
        boundaries.tolist()
        for boundaries in find_common_boundaries([2, 1, 3, 1], [3, 1, 2, 1])
    ] == [
        [0, 2, 3, 4],
        [0, 1, 3, 4],
    ]


def test_sample_documents_match_brute_force(spark):
    docs = pq.read_table(f"{get_sample_data_dir('sf0.001')}/documents.parquet")
    rows = list(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()))
    assert collect_sorted(
        token_alignment(spark, get_sample_data_dir("sf0.001"))
    ) == reference_alignment_stats(rows)


def test_edge_cases_and_duplicates_match_brute_force_without_broadcasts(
    spark, tmp_path, as_if_huge
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "a "), (3, "another text of that id")]
    actual = token_alignment(spark, write_tables(tmp_path, documents=rows))
    assert collect_sorted(actual) == reference_alignment_stats(rows)


def test_splitting_into_words_preserves_tokens(spark):
    rng = random.Random(1)
    pieces = [
        *"    \n\r\t\x0b\x1c\x85\xa0\u180e\u2003\u3000'.;{1é北я",
        "s",
        "ll",
        "the",
        "Å",
        "…",
    ]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(1, 25))) for _ in range(5000)]
    actual = collect_sorted_by_doc_id(
        ALIGNER.align(create_documents_df(spark, texts)).select("doc_id", "groups")
    )
    assert [row["groups"] for row in actual] == [
        notation(reference_token_groups(text)) for text in texts
    ]


@pytest.fixture(scope="module")
def sides(spark):
    return [Vocabulary.load(spark, path) for path in (A_PATH, B_PATH)]


@pytest.mark.parametrize("part_bytes", [2, 3, 7])
def test_splitting_within_words_preserves_tokens(sides, part_bytes, monkeypatch):
    monkeypatch.setattr(vocabularies, "PART_BYTES", part_bytes)
    rng = random.Random(part_bytes)
    pieces = [
        *" \n\t\x00\xa0\u3000\u0301'''.;{=17é北京。のяQ😀§",
        "s",
        "ll",
        "re",
        "the",
        "<s>",
    ]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(1, 30))) for _ in range(4000)]
    texts += EDGE_CASE_TEXTS
    words = pretokenize(pa.array(texts), sides).values.to_pylist()
    assert sum(not word.startswith(" ") for word in words) > len(texts)
    actual = pa.concat_arrays(
        [part["groups"] for part in align_texts(pa.array(texts), sides)]
    )
    assert actual.to_pylist() == [
        notation(reference_token_groups(text)) for text in texts
    ]


def test_long_texts_without_spaces_are_encoded_in_bounded_parts(spark, sides, tmp_path):
    rng = random.Random(3)
    ideographs = "".join(chr(0x4E00 + rng.randrange(300)) for _ in range(PART_BYTES))
    texts = [ideographs, base64.b64encode(rng.randbytes(2 * PART_BYTES)).decode()]
    words = pretokenize(pa.array(texts), sides).values.to_pylist()
    assert max(len(word.encode()) for word in words) < PART_BYTES + 100
    rows = list(enumerate(texts))
    actual = token_alignment(spark, write_tables(tmp_path, documents=rows))
    assert collect_sorted(actual) == reference_alignment_stats(rows)


@pytest.mark.parametrize("window_bytes", [12, 25, 60])
def test_overlapping_windows_preserve_groups_and_links(
    sides, window_bytes, monkeypatch
):
    monkeypatch.setattr(vocabularies, "WINDOW_BYTES", window_bytes)
    monkeypatch.setattr(alignment, "_INDEXED_BYTES", window_bytes)
    monkeypatch.setattr(alignment, "_GROUPS_AT_ONCE", 7 * window_bytes)
    rng = random.Random(window_bytes)
    pieces = [*" \n\t\xa0\u3000\u2581'!.=-017ACGTaé北я😀", "s", "l", "re", "ha", "'l"]
    alphabets = (
        rng.sample(pieces, rng.randrange(1, 5)) for _ in range(10 * window_bytes)
    )
    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(1, 150)))
        for alphabet in alphabets
    ] + EDGE_CASE_TEXTS
    batches = [pa.record_batch(part) for part in align_texts(pa.array(texts), sides)]
    for text, row in zip(texts, pa.concat_batches(batches).to_pylist(), strict=True):
        groups = reference_token_groups(text)
        links = Counter((a, b) for left, right in groups for a in left for b in right)
        assert row["groups"] == notation(groups), repr(text)
        assert sorted(((x["a"], x["b"]), x["n"]) for x in row["links"]) == sorted(
            links.items()
        )


@pytest.mark.parametrize(
    "alphabet", ["ACGT", "0123456789", "a", " ", "\n", "=", "…", "'s"]
)
def test_tokenizer_input_never_exceeds_window_size(sides, alphabet, monkeypatch):
    def encode_spy(encode, words):
        input_sizes.extend(len(word.encode()) for word in words.to_pylist())
        return encode(words)

    input_sizes = []
    for vocab in sides:
        monkeypatch.setattr(
            vocab, "_encode_whole", partial(encode_spy, vocab._encode_whole)
        )
    text = "".join(random.Random(5).choices(alphabet, k=2 * WINDOW_BYTES)) + " and more"
    (actual,) = align_texts(pa.array([text]), sides)
    assert max(input_sizes) <= WINDOW_BYTES
    assert actual["groups"].equals(pa.array([notation(reference_token_groups(text))]))


def test_word_token_ids_match_reference_tokenizer(spark):
    rng = random.Random(2)
    tokenizer_a, _ = libraries(A_PATH)
    tokens = [tokenizer_a.decode([n]) for n in rng.sample(range(50_000), 500)]
    pieces = [*map(chr, range(0x250)), *" \n\t'st" * 40, *tokens]
    words = [
        " " + "".join(rng.choices(pieces, k=rng.randrange(30))) for _ in range(20_000)
    ]
    expected = [
        encoding.ids
        for encoding in tokenizer_a.encode_batch(words, add_special_tokens=False)
    ]
    assert (
        Vocabulary.load(spark, A_PATH).encode(pa.array(words)).to_pylist() == expected
    )


@pytest.mark.parametrize(
    "change", ["tokens may span words", "ids do not follow the merges"]
)
def test_nonstandard_tokenizer_skips_fast_path(spark, tmp_path, change):
    config = json.loads(Path(A_PATH).read_text())
    if change == "tokens may span words":
        config["pre_tokenizer"]["use_regex"] = False
    else:
        config["model"]["merges"].reverse()
    (tmp_path / "unusual.json").write_text(json.dumps(config))
    path = str(tmp_path / "unusual.json")
    actual = collect_sorted_by_doc_id(
        TokenAligner(path, B_PATH).align(create_documents_df(spark, EDGE_CASE_TEXTS))
    )
    assert [row["groups"] for row in actual] == [
        notation(reference_token_groups(t, path)) for t in EDGE_CASE_TEXTS
    ]


@pytest.mark.parametrize(
    "text", ["ha" * 100_000, prose(2, 60_000)], ids=["one word", "prose"]
)
def test_counts_links_in_long_text_without_materializing_them(spark, text):
    groups = reference_token_groups(text)
    (row,) = collect_sorted_by_doc_id(
        score_links(ALIGNER.align(create_documents_df(spark, [text])).drop("text"))
    )
    assert row["groups"] == notation(groups)
    assert row["n_links"] == sum(len(left) * len(right) for left, right in groups)
    assert row["n_links"] == row["n_best"] == row["count_sum"]


def test_groups_round_trip_and_tied_links_are_all_marked_best(spark):
    aligned = ALIGNER.align(create_documents_df(spark, ["2024", None]))
    ((left, right),) = reference_token_groups("2024")
    parsed = collect_sorted_by_doc_id(
        aligned.select("doc_id", parse_groups().alias("parsed"))
    )
    assert [row["parsed"] for row in parsed] == [[{"a": left, "b": right}], []]
    assert collect_sorted(count_links(aligned)) == [
        (left[0], b, 1, True) for b in sorted(set(right))
    ]


def test_texts_without_tokens_have_zero_counts(spark):
    actual = collect_sorted_by_doc_id(
        score_links(ALIGNER.align(create_documents_df(spark, [None, "", "\u2581"])))
    )
    assert {(row["n_links"], row["count_sum"], row["groups"]) for row in actual} == {
        (0, 0, "")
    }
