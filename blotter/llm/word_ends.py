"""Batch encoding of individual words with a ``tokenizers`` file, minimizing calls and per-word Python overhead.

The library's cost depends on the number of texts as much as on their size. If the vocabulary has an end-of-word
suffix, alphabetic words are therefore encoded as a single text, and the ids are split at the end-of-word tokens.
"""

import os
from itertools import chain
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from blotter.llm.chunks import ID_DTYPE, decode_chunks, to_id_list_array

WHITESPACE = " \t\n\v\f\r"

_TEST_WORDS = [
    ascii_letters,
    ascii_letters[::-1],
    *ascii_letters,
    "camelCase",
    "HTMLParser",
    "its",
    "The",
]


class WordEncoder:
    """Encodes each word like ``Tokenizer.encode(word, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, definition: str):
        # Spark already runs one task per core, so disable the tokenizer's own parallelism.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._bare_model = _bare_model(self._tokenizer)

    def __call__(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of each chunk, a byte string holding one word with optional leading whitespace."""
        if not self._ends_word.any():
            return self.one_by_one(chunks)
        # The string view and these compute functions all tolerate invalid UTF-8.
        words = pc.ascii_ltrim(chunks.view(pa.string()), WHITESPACE)
        is_alpha = pc.match_substring_regex(words, r"\A\p{L}+\z").to_numpy(
            zero_copy_only=False
        )
        is_fast_path = pc.ascii_is_alpha(words).to_numpy(zero_copy_only=False) & (
            self._bare_model is not None
        )
        fast_path_idx, alpha_idx, other_idx = map(
            np.flatnonzero, (is_fast_path, is_alpha & ~is_fast_path, ~is_alpha)
        )
        encoded = [
            self._together(
                pc.ascii_lower(words.take(fast_path_idx)),
                self._bare_model or self._tokenizer,
            ),
            self._together(words.take(alpha_idx), self._tokenizer),
            self.one_by_one(words.take(other_idx)),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(
                np.concatenate([fast_path_idx, alpha_idx, other_idx]), kind="stable"
            )
        )

    def one_by_one(self, texts: pa.Array) -> pa.Array:
        """Encode arbitrary texts separately, returning a list of token ids for each."""
        encodings = self._tokenizer.encode_batch_fast(
            decode_chunks(texts), add_special_tokens=False
        )
        return to_id_list_array([encoding.ids for encoding in encodings])

    def _together(self, words: pa.Array, tokenizer: Tokenizer) -> pa.Array:
        """Encode alphabetic words as a single text and split the ids at end-of-word tokens.

        Every such word has at least one end-of-word token. If any has several, fall back to encoding them separately.
        """
        text = pc.binary_join(
            pa.ListArray.from_arrays([0, len(words)], words), " "
        ).to_pylist()
        encodings = tokenizer.encode_batch_fast(text, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_DTYPE
        )
        end_offsets = np.flatnonzero(self._ends_word[ids]) + 1
        if len(end_offsets) != len(words):
            return self.one_by_one(words)
        return pa.ListArray.from_arrays(np.append(0, end_offsets).astype(np.int32), ids)


def _bare_model(tokenizer: Tokenizer) -> Tokenizer | None:
    """Return the tokenizer without its normalizer and regex splits if they only lowercase ASCII words, else None."""
    bare_tokenizer = Tokenizer(tokenizer.model)
    bare_tokenizer.pre_tokenizer = CharDelimiterSplit(" ")
    test_text = " ".join(_TEST_WORDS)
    ids_match = (
        bare_tokenizer.encode(test_text.lower()).ids
        == tokenizer.encode(test_text, add_special_tokens=False).ids
    )
    has_alpha_added_tokens = any(
        token.content.isalpha()
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return bare_tokenizer if ids_match and not has_alpha_added_tokens else None
