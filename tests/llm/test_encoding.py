import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rowtide.llm.encoding import DEFAULT_TOKENIZER, Encoder

_TRICKY = [
    *" \n\t\r\x1c\x85\xa0",
    "\N{EM SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    "  ",
    "\n\n",
    "'s",
    "'",
]
_VISIBLE = ["the", "É", "à", "42", "?!", "😀", "漢", "<|endoftext|>", "x" * 50]
_PARTS = st.sampled_from(_TRICKY + _VISIBLE) | st.text(max_size=3)
_TEXTS = st.lists(_PARTS, max_size=20).map("".join)


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def both(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(st.lists(_TEXTS, min_size=1, max_size=4))
def test_ids_and_spans_match_reference_tokenizer(both, texts):
    encoder, tokenizer = both
    expected = [tokenizer.encode(text, add_special_tokens=False) for text in texts]
    ids, bounds = encoder.ids(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [
        e.ids for e in expected
    ]

    text_offsets = [len("".join(texts[:i])) for i in range(len(texts))]
    spans = [
        (a + offset, b + offset)
        for e, offset in zip(expected, text_offsets)
        for a, b in e.offsets
    ]
    assert list(zip(*encoder.spans(pa.array(texts)))) == spans
