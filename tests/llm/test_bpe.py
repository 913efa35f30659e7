import hashlib
import json
import os
import random
import tracemalloc
from functools import cache
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sectorsift.llm import bpe, plans
from sectorsift.llm.words import CHUNK_BYTES
from tests.helpers import assert_same_rows, count_python_operators, rows_of, table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_FRAGMENTS = [
    *"aeTs'7!.<| \n\t\x1c\x85\xa0 ΣİẠ̊́각\U00010d50\U000323b0😀",
    *(
        "'re",
        "'ll",
        "the",
        "ing",
        "aaaaaaaa",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
    ),
]
AWKWARD_TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=40
).map("".join)


@cache
def load(name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    vocabulary = bpe.Vocabulary(path)
    return (
        vocabulary,
        bpe.Decoder(*vocabulary.spellings(readable=False)),
        Tokenizer.from_file(str(path)),
    )


def encode_token_ids(vocabulary, text):
    return np.frombuffer(
        b"".join(bpe.Encoder(vocabulary).encode(text)), np.int32
    ).tolist()


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@given(text=AWKWARD_TEXTS, step=st.sampled_from([1, 2, 5, 4096]))
@settings(deadline=None, max_examples=500)
def test_token_ids_match_reference_for_any_step_size(name, text, step):
    vocabulary, _, reference = load(name)
    with patch.object(bpe, "STEP_CHARS", step):
        assert (
            encode_token_ids(vocabulary, text)
            == reference.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@given(ids=st.lists(st.integers(0, 300) | st.integers(0, 51_000), max_size=20))
@settings(deadline=None)
def test_incremental_decoding_matches_reference(name, ids):
    _, decoder, reference = load(name)
    text = "".join(decoder.feed(np.array([token])) for token in ids) + decoder.finish()
    assert text == reference.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@pytest.mark.parametrize("letters", ["a", "ab", "etaoinshr", "漢字の", "!-."])
def test_words_longer_than_lookahead_match_reference(name, letters):
    vocabulary, _, reference = load(name)
    word = "".join(random.Random(1).choices(letters, k=20_001))
    assert (
        encode_token_ids(vocabulary, word)
        == reference.encode(word, add_special_tokens=False).ids
    )


def test_peak_memory_does_not_grow_with_word_length(monkeypatch):
    monkeypatch.setattr(bpe, "STEP_TOKENS", 512)
    encoder = bpe.Encoder(load(TOKENIZER_FILES[0])[0])
    peak_bytes = []
    for word in ("theremin" * 1500, "theremin" * 9000):
        tracemalloc.start()
        assert sum(map(len, encoder.encode(word)))
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peak_bytes[1] < 1.3 * peak_bytes[0]


@pytest.mark.parametrize("seed", range(20))
def test_lookahead_is_sufficient_for_random_merge_lists(seed):
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    while len(merges) < 12:
        left, right = rng.choices(tokens[:6], k=2)
        if left + right not in tokens:
            tokens.append(left + right)
            merges.append((left, right))
    token_to_id = {
        token: index for index, token in enumerate([*bpe.byte_symbols(), *tokens[3:]])
    }
    merge_list = bpe.MergeList(token_to_id, merges)
    data = bytes(rng.choices(b"abc", k=3000))
    assert list(
        merge_list.transduce([(data[:-1], False), (data[-1:], True)])
    ) == merge_list.merge(data)


def test_lookahead_covers_merge_chain_and_rejects_out_of_order_merges():
    assert bpe.compute_lookahead([("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")]) == 4
    assert bpe.compute_lookahead([("a", "b"), ("b", "c"), ("c", "d"), ("d", "e")]) == 1
    with pytest.raises(ValueError, match="later merge"):
        bpe.compute_lookahead([("ab", "c"), ("a", "b")])


def test_rejects_non_streamable_vocabulary(tmp_path):
    spec = json.loads(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILES[0]).read_text())
    (tmp_path / "stripping.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "NFKD"}})
    )
    with pytest.raises(ValueError, match="normalizer"):
        bpe.Vocabulary(tmp_path / "stripping.json")


def test_edge_case_rows_round_trip(spark):
    vocabulary = load(TOKENIZER_FILES[1])[0]
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "one")]
    encoded = bpe.encode(
        with_conflicting_columns(documents(spark, rows), "token_ids"), vocabulary
    )
    decoded = bpe.decode(with_conflicting_columns(encoded, "text"), vocabulary)
    assert_same_rows(
        decoded.select("doc_id", "text"),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).count()
        == 0
    )


@pytest.mark.parametrize("inline", [False, True])
def test_token_ids_stay_aligned_with_rows_across_batches_and_chunks(
    spark, as_if_large, inline
):
    vocabulary, _, reference = load(TOKENIZER_FILES[1])
    texts = [
        generate_text(seed, CHUNK_BYTES // 2 if seed == 20 else seed)
        for seed in range(40)
    ]
    decoded = bpe.decode(
        bpe.encode(documents(spark, texts).coalesce(1), vocabulary, inline), vocabulary
    )
    expected = [
        (n, reference.encode(text, add_special_tokens=False).ids, text)
        for n, text in enumerate(texts)
    ]
    assert len(expected[20][1]) > CHUNK_BYTES
    assert sorted(rows_of(decoded)) == expected


def test_token_digests_use_one_python_worker_per_task(spark, tmp_path):
    documents(spark, ["one text", None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert count_python_operators(plans.token_digests(spark, str(tmp_path))) == 1


def test_filter_and_explode_do_not_reevaluate_udf(spark):
    vocabulary = load(TOKENIZER_FILES[0])[0]
    docs = documents(spark, ["one text", None])
    for result in (
        bpe.encode(docs, vocabulary),
        bpe.decode(bpe.encode(docs, vocabulary, inline=True), vocabulary),
    ):
        assert count_python_operators(result.filter("size(token_ids) > 1")) == 1
        assert count_python_operators(result.selectExpr("explode(token_ids)")) == 1


def test_readable_decoding_skips_null_and_unknown_ids(spark):
    vocabulary = load(TOKENIZER_FILES[0])[0]
    rows = [
        (0, [*encode_token_ids(vocabulary, "Grüße  an ALLE"), None, -1, 10**6]),
        (1, None),
        (2, []),
    ]
    decoded = bpe.decode(
        spark.createDataFrame(rows, "doc_id int, token_ids array<bigint>"),
        vocabulary,
        readable=True,
    )
    assert [row.text for row in sorted(rows_of(decoded))] == ["grüße an alle", "", ""]


def test_sample_digests_match_reference(spark, sample_tables):
    reference = load(plans.VOCABULARY_FILE)[2]
    expected = []
    for doc in table_rows(sample_tables, "documents"):
        ids = reference.encode(doc.text or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc.doc_id,
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    assert_same_rows(plans.token_digests(spark, sample_tables), expected)
