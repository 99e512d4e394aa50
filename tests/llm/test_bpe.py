import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfmark.llm import batches, bpe, jobs
from shelfmark.llm.bpe_vocabulary import DEFAULT_FILE, NO_TOKEN, load_vocabulary
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    document,
    create_documents_df,
    prose,
    write_corpus,
)

EDGE_CASE_FRAGMENTS = [
    *"'s \n\t\xa0　\x1c\x85aé1²!=-中\x00😀",
    "ll",
    "'re",
    "  ",
    "00",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=150, deadline=None)
@given(
    texts=st.lists(
        st.one_of(
            st.text(), st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
        ),
        min_size=1,
    )
)
def test_encode_texts_matches_reference_tokenizer(vocabulary, library, texts):
    assert bpe.encode_texts(pa.array(texts), vocabulary).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


def test_find_invalid_encodings_flags_exactly_the_incorrect_proposals(
    vocabulary, library
):
    words = sorted(
        {
            " " + word.strip(",.")
            for lang in SYLLABLES
            for word in prose(0, 500, lang).split()
        }
    )
    data, offsets = batches.unpack(pa.array(words))
    tokens_by_offset = bpe.propose_greedy_tokens(data, offsets, vocabulary)
    proposals = [
        tokens[tokens != NO_TOKEN].tolist()
        for tokens in np.split(tokens_by_offset, offsets[1:-1])
    ]
    is_invalid = [
        proposal != library.encode(word).ids for word, proposal in zip(words, proposals)
    ]
    assert (
        bpe.find_invalid_encodings(tokens_by_offset, offsets, vocabulary).tolist()
        == is_invalid
    )
    assert 0 < sum(is_invalid) < len(words)


def test_round_trip_matches_reference_on_edge_cases_and_long_texts(
    spark, library, tmp_path
):
    long_word = "".join(random.Random(0).choices("ethano", k=30_000))
    texts = [
        *EDGE_CASE_TEXTS,
        "a<|endoftext|> b",
        long_word,
        "a" * 20_001,
        " " * 5000,
        prose(1, 100_000, "bb"),
    ]
    rows = [document(*id_and_text) for id_and_text in enumerate(texts)]
    rows += [rows[3], (None,) * 5]
    expected = []
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(decoded))
        )
    assert_same_rows(
        jobs.token_round_trip(spark, write_corpus(tmp_path, documents=rows)), expected
    )


def test_decode_handles_malformed_token_lists(spark, vocabulary, library):
    partial_char_ids = library.encode("😀").ids[:1]
    token_lists = [None, [], [64, None, -1, 10**6, 65], [*partial_char_ids, 64]]
    decoded_df = bpe.decode(
        spark.createDataFrame(zip(token_lists), "token_ids array<int>").coalesce(1),
        vocabulary,
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        "",
        "",
        "ab",
        library.decode(token_lists[3]),
    ]


def test_overwrites_conflicting_columns(spark, vocabulary):
    docs_df = create_documents_df(spark, ["ab"]).withColumns(
        {"token_ids": F.lit("mine"), "Decoded": F.lit(1)}
    )
    assert bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary).first()[5:] == (
        [397],
        "ab",
    )


def test_load_vocabulary_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
