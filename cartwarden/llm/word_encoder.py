"""Word-level encoding for ``tokenizers`` vocabularies, several times faster than encoding whole texts.

There are two fast paths, each enabled only if it matches the tokenizer's output on probe inputs. If the tokenizer
ignores whitespace, each distinct word is encoded once. If it also uses an end-of-word suffix, plain words are passed
directly to its model.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from cartwarden.llm.arrays import flatten_lists, to_list_array, lengths_to_offsets
from cartwarden.llm.words import INT_LIST_TYPE, WordCache, split_words

# A plain word is Latin-1 letters, which normalisation never merges or splits, plus optional trailing punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_TRAILING_PUNCTUATION = '!"#$%&)*,.:;?'

_WHITESPACE_PROBE = " One  two,\tthree\nfour's 56 \u0301e\r\n(seven) ! ? "
_PLAIN_PROBES = [
    "a",
    "The",
    "end.",
    "GRÖßE,",
    "émigré?!",
    _LETTERS + _TRAILING_PUNCTUATION,
]
_WORDS_PER_CALL = 200
# Cached words are re-indexed on every call, so a larger cache uses much more memory without saving time.
_WORD_CACHE_SIZE = 200_000


class WordEncoder:
    """Encodes texts without special tokens, producing the same ids as the tokenizer defined by ``tokenizer_json``."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._cache = WordCache(_WORD_CACHE_SIZE)
        self._by_word = (
            self._each(_WHITESPACE_PROBE.split()).flatten()
            == self._each([_WHITESPACE_PROBE]).flatten()
        )

        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self._knows_plain = bool(
            suffix and tokenizer.normalizer and tokenizer.pre_tokenizer
        )
        if self._knows_plain:
            self._bare = Tokenizer(tokenizer.model)
            self._bare.pre_tokenizer = CharDelimiterSplit(" ")
            self._spellings = {
                ord(character): self._spelling(character)
                for character in _LETTERS + _TRAILING_PUNCTUATION
            }
            self._word_ends = [
                token_id
                for token, token_id in tokenizer.get_vocab().items()
                if token.endswith(suffix)
            ]
            added_tokens = pa.array(
                [
                    token.content
                    for token in tokenizer.get_added_tokens_decoder().values()
                ],
                pa.string(),
            )
            probes_match = self._plain(pa.array(_PLAIN_PROBES)) == self._each(
                _PLAIN_PROBES
            )
            self._knows_plain = probes_match and not _is_plain(added_tokens).any()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts, and the per-text offsets."""
        if self._by_word:
            return self._cache.expand(split_words(texts), self._words)
        return flatten_lists(self._each(texts.to_pylist()))

    def _words(self, words: pa.Array) -> pa.Array:
        if not self._knows_plain:
            return self._each(words.to_pylist())
        is_plain = _is_plain(words)
        id_lists = pa.concat_arrays(
            [
                self._plain(words.filter(is_plain)),
                self._each(words.filter(~is_plain).to_pylist()),
            ]
        )
        return id_lists.take(
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )

    def _each(self, texts: list[str], tokenizer: Tokenizer | None = None) -> pa.Array:
        # An Encoding object is many times larger than its ids, so keep only one in memory at a time.
        encode = (tokenizer or self._tokenizer).encode_batch_fast
        return pa.array(
            [encode([text], add_special_tokens=False)[0].ids for text in texts],
            INT_LIST_TYPE,
        )

    def _spelling(self, character: str) -> str:
        normalized = self._tokenizer.normalizer.normalize_str(character)
        return "".join(
            part
            for part, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        )

    def _plain(self, words: pa.Array) -> pa.Array:
        pretokenized = pc.replace_substring_regex(
            words, f"[{_TRAILING_PUNCTUATION}]+", r" \0"
        )
        batches = to_list_array(
            pretokenized,
            np.append(np.arange(0, len(words), _WORDS_PER_CALL), len(words)),
        )
        lines = [
            line.translate(self._spellings)
            for line in pc.binary_join(batches, " ").to_pylist()
        ]
        ids = self._each(lines, self._bare).flatten().to_numpy()
        pretoken_offsets = np.append(
            0, np.flatnonzero(np.isin(ids, self._word_ends)) + 1
        )
        word_offsets = lengths_to_offsets(
            pc.count_substring(pretokenized, " ").to_numpy() + 1
        )
        return to_list_array(ids, pretoken_offsets.take(word_offsets, mode="clip"))


def _is_plain(words: pa.Array) -> np.ndarray:
    return np.asarray(
        pc.match_substring_regex(words, f"^[{_LETTERS}]+[{_TRAILING_PUNCTUATION}]*$"),
        bool,
    )
