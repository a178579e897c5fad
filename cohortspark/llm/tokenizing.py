"""Batch tokenization within a task, using a vocabulary file from the ``tokenizers`` library."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from cohortspark.llm.texts import (
    Texts,
    lengths_to_offsets,
    iter_chunk_slices,
    is_space,
    expand_ranges,
)

ID_TYPE = np.dtype("<u4")

_MAX_CACHE_ENTRIES = 150_000
_MAX_CACHED_WORD_LENGTH = 64
_WORDS_PER_STRING = 64

# UTF-8 lead bytes of non-ASCII whitespace, plus the ASCII separators that may be treated as whitespace.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3, 0x1C, 0x1D, 0x1E, 0x1F]


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without padding or truncation.

    A byte-level tokenizer never merges across the whitespace before a word, or from a letter into punctuation. Texts
    are split at those boundaries and each distinct word is encoded only once, which is several times faster. Other
    tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self._cuts_words = _is_plain_byte_level(tokenizer)
        self._remembered: dict[bytes, bytes] = {}

        added_tokens = {
            token_id: token.content.encode()
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        id_to_token = {
            token_id: token for token, token_id in tokenizer.get_vocab().items()
        } | added_tokens
        self._token_bytes = np.array(
            [
                len(id_to_token.get(token_id, ""))
                for token_id in range(max(id_to_token) + 1)
            ]
        )
        byte_values = np.arange(256)
        self._is_mark = np.isin(
            byte_values,
            [
                byte
                for byte in b".,;:!?)"
                if byte not in b"".join(added_tokens.values())
            ],
        )
        ambiguous_bytes = [
            *_WHITESPACE_LEAD_BYTES,
            *(token[0] for token in added_tokens.values()),
        ]
        self._opens_word = ~is_space(byte_values) & ~np.isin(
            byte_values, ambiguous_bytes
        )

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all UTF-8 texts and the per-text offsets. Null text has no tokens."""
        texts = Texts.of(column)
        if not self._cuts_words:
            return self._encode_whole(texts)
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        for positions in (
            self._word_starts(texts),
            self._marks_after_letters(texts.data),
            texts.bounds,
        ):
            is_boundary[positions] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = Texts(texts.data, word_offsets).to_arrow().dictionary_encode()
        packed_ids = self._look_up(words.dictionary)

        id_offsets = packed_ids.bounds // ID_TYPE.itemsize
        word_indices = words.indices.to_numpy()
        token_counts = np.diff(id_offsets)[word_indices]
        ids = packed_ids.data.view(ID_TYPE)[
            expand_ranges(id_offsets[word_indices], token_counts)
        ]
        return (
            ids,
            lengths_to_offsets(token_counts)[
                np.searchsorted(word_offsets, texts.bounds)
            ],
        )

    def _word_starts(self, texts: Texts) -> np.ndarray:
        """Return the offsets of whitespace bytes that directly precede a word in the same text."""
        after_space = np.append(False, is_space(texts.data))
        after_space[texts.bounds] = False
        positions = np.flatnonzero(after_space)
        return positions[self._opens_word[texts.data[positions]]] - 1

    def _marks_after_letters(self, data: np.ndarray) -> np.ndarray:
        prev_positions = np.flatnonzero(self._is_mark.take(data[1:]))
        return prev_positions[(data[prev_positions] | 0x20) - ord("a") < 26] + 1

    def _look_up(self, words: pa.Array) -> Texts:
        """Return each word's packed token ids. The first words a task sees are cached, as they tend to be frequent."""
        cached_ids = pa.array(
            list(map(self._remembered.get, words.to_numpy(False))), pa.binary()
        )
        new_words = words.filter(cached_ids.is_null())
        new_ids = self._encode_words(Texts.of(new_words)).to_arrow()
        if len(self._remembered) < _MAX_CACHE_ENTRIES:
            is_cacheable = (
                pc.binary_length(new_words).to_numpy() <= _MAX_CACHED_WORD_LENGTH
            )
            self._remembered.update(
                zip(
                    new_words.to_numpy(False)[is_cacheable],
                    new_ids.to_numpy(False)[is_cacheable],
                )
            )
        return Texts.of(pc.replace_with_mask(cached_ids, cached_ids.is_null(), new_ids))

    def _encode_words(self, words: Texts) -> Texts:
        """Encode concatenated words, which is twice as fast, then recover the word boundaries from token lengths."""
        is_boundary = ~np.isin(words.bounds, self._word_starts(words), kind="table")
        is_boundary[::_WORDS_PER_STRING] = True
        ids, _ = self._encode_whole(Texts(words.data, words.bounds[is_boundary]))
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), words.bounds
        )
        return Texts(ids.view(np.uint8), id_offsets * ID_TYPE.itemsize)

    def _encode_whole(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.to_arrow().cast(pa.string())
        ids_per_text = []
        for chunk in iter_chunk_slices(strings, 2**14):
            encodings = self._tokenizer.encode_batch_fast(
                strings[chunk].to_pylist(), add_special_tokens=False
            )
            ids_per_text += [encoding.ids for encoding in encodings]
        return np.fromiter(
            chain.from_iterable(ids_per_text), ID_TYPE
        ), lengths_to_offsets(list(map(len, ids_per_text)))


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer preserves input bytes exactly and splits with the standard byte-level regex."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and None not in map(model.token_to_id, pre_tokenizer.alphabet())
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(
            character.isspace() for token in added_tokens for character in token.content
        )
    )
