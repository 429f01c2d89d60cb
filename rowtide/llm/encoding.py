"""Batch tokenization of whole texts using a `tokenizers` definition file."""

import json
import os
from collections.abc import Sequence
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rowtide.llm.arrays import WHITESPACE, ByteBatch, binary_array, lengths_to_offsets
from rowtide.llm.corpus import broadcast_object

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

# Together these limit each Python worker's word cache to about 100 MB.
_MEMO_WORDS, _MEMO_WORD_BYTES = 600_000, 40
_WORDS_PER_PHRASE, _PHRASES_PER_CALL = 8, 16


def broadcast_encoder(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast an `Encoder` for `path`, by default `DEFAULT_TOKENIZER` in $TOKENIZER_DIR."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return broadcast_object(spark, Encoder(file.read_text(encoding="utf-8")))


class Encoder:
    """Produces the same token ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    Byte-level BPE never merges a non-whitespace character with the whitespace after it. Texts are
    therefore split at those boundaries and each distinct word is encoded only once, which is
    several times faster. Other tokenizer types receive the texts unsplit.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level(json.loads(tokenizer_json))
        self._token_bytes = _token_bytes(self._tokenizer)
        self._ends_in_space = _whitespace_suffix_table()
        self._memo: dict[bytes, bytes] = {}

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._by_word:
            return _flatten(
                [encoding.ids for encoding in self._encode(texts.to_pylist())], ID_TYPE
            )
        batch = ByteBatch(texts)
        is_boundary = self._word_edges(batch.data)
        is_boundary[batch.bounds] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(batch.data, word_offsets).dictionary_encode()
        encoded = ByteBatch(self._word_ids(words.dictionary).take(words.indices))
        bounds = (
            encoded.bounds[np.searchsorted(word_offsets, batch.bounds)]
            // ID_TYPE.itemsize
        )
        return encoded.data.view(ID_TYPE), bounds

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and exclusive end character offsets in the concatenated texts.

        A token that contains part of a character spans the whole character.
        """
        if not self._by_word:
            strings = texts.to_pylist()
            encodings = self._tokenizer.encode_batch(strings, add_special_tokens=False)
            spans, bounds = _flatten(
                [encoding.offsets for encoding in encodings], (np.int64, 2)
            )
            text_starts = np.repeat(
                lengths_to_offsets([len(text) for text in strings])[:-1],
                np.diff(bounds),
            )
            return spans[:, 0] + text_starts, spans[:, 1] + text_starts
        byte_offsets = lengths_to_offsets(self._token_bytes[self.ids(texts)[0]])
        char_counts = np.cumsum((ByteBatch(texts).data & 0xC0) != 0x80, dtype=np.int32)
        return char_counts[byte_offsets[:-1]] - 1, char_counts[byte_offsets[1:] - 1]

    def _word_edges(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of byte offsets where a space or newline follows non-whitespace."""
        spaces = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n")))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces + 2] = ~self._ends_in_space[data[spaces], data[spaces + 1]]
        return is_boundary

    def _word_ids(self, words: pa.Array) -> pa.Array:
        cached_ids = pa.array(list(map(self._memo.get, np.asarray(words))), pa.binary())
        new_words = words.filter(cached_ids.is_null())
        new_ids = self._encode_words(ByteBatch(new_words))
        # Frequent words appear early, so nothing is evicted once the cache is full.
        if len(self._memo) < _MEMO_WORDS:
            is_short = pc.binary_length(new_words).to_numpy() <= _MEMO_WORD_BYTES
            self._memo.update(
                zip(np.asarray(new_words)[is_short], np.asarray(new_ids)[is_short])
            )
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), new_ids)

    def _encode_words(self, words: ByteBatch) -> pa.Array:
        """Return the token ids of each word.

        Words that cannot merge are encoded together as a phrase, then split by byte length.
        """
        is_break = ~self._word_edges(words.data)[words.bounds]
        is_break[::_WORDS_PER_PHRASE] = True
        phrases = np.asarray(
            binary_array(words.data, words.bounds[is_break]).cast(pa.string())
        )
        encodings = chain.from_iterable(
            map(self._encode, batched(phrases, _PHRASES_PER_CALL))
        )
        ids, _ = _flatten([encoding.ids for encoding in encodings], ID_TYPE)
        return binary_array(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), words.bounds),
        )

    def _encode(self, texts: Sequence[str]) -> list:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)


def _is_plain_byte_level(config: dict) -> bool:
    """Check for a byte-level tokenizer that never alters the text or looks past a word's end."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or set(token["content"].encode()) & set(WHITESPACE)
            for token in config["added_tokens"]
        )
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token in a byte-level vocabulary, indexed by token id."""
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        lengths[token_id] = len(token.content.encode())
    return lengths


def _whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of whether UTF-8 text may end in whitespace, by its last two bytes."""
    table = np.zeros((256, 256), bool)
    for space in filter(str.isspace, map(chr, range(0x10000))):
        *leading_bytes, last_byte = space.encode()
        table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return table


def _flatten(lists: list[list], dtype) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain(*lists), dtype), lengths_to_offsets(
        [len(items) for items in lists]
    )
