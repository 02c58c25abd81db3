import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventstrata.llm.bpe_codec import bpe_encoder, decoded, encode_documents
from eventstrata.llm.token_counts import token_counter, token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(PATH)
PARTS = [" ", "  ", "\n", "\t", "a", "the", "ing", "A", "12", "'s", "'re", "!", "é", " ", "\x1c", "日本", "😀", "<|endoftext|>", "ß", "²"]


@settings(max_examples=500, deadline=None)
@given(st.one_of(st.text(max_size=60), st.lists(st.sampled_from(PARTS), max_size=20).map("".join)))
def test_any_text_encodes_like_the_library(text):
    expected = TOKENIZER.encode(text, add_special_tokens=False).ids
    ids = list(memoryview(bpe_encoder(PATH).encode(text)).cast("i"))
    assert ids == expected
    assert token_counter(PATH).count(text) == len(expected)


def test_counts_and_round_trip_of_odd_rows(table, odd_rows):
    docs = table([*odd_rows, odd_rows[0]])
    counts = {r.doc_id: r for r in token_counts(docs, PATH).collect()}
    ids = encode_documents(docs, PATH)
    rows = ids.withColumn("again", decoded(ids["token_ids"], PATH)).collect()
    assert len(rows) == len(odd_rows) + 1
    for row in rows:
        expected = TOKENIZER.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == expected
        assert row.again == row.decoded == (row.text or "")
        assert (counts[row.doc_id].n_tokens, counts[row.doc_id].over_limit) == (len(expected), len(expected) > 1024)
        assert counts[row.doc_id].n_bytes == len((row.text or "").encode())


@pytest.mark.parametrize("operator", [token_counts, encode_documents])
def test_empty_table(table, operator):
    assert operator(table([]), PATH).count() == 0
