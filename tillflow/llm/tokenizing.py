"""Batch tokenization using a vocabulary file from the `tokenizers` library.

Words repeat often, so texts are split into fragments at the tokenizer's own boundaries and cached
per worker. Only cache misses are tokenized. The token IDs match those from encoding the full texts.
"""

import codecs
import json
import os
import string
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tillflow.llm.fragment_index import FragmentIndex
from tillflow.llm.ragged import Ragged, lengths_to_offsets

_MAX_CACHED_FRAGMENTS = 1_000_000
_MAX_CACHED_BYTES = 48 << 20
_FRAGMENTS_PER_CALL = 64
# A rare word used to separate fragments. It has a safe split point on both sides.
_SEPARATOR = b" q"
# Pre-tokenizer regex for vocabularies with end-of-word suffixes. Byte-level ones have it built in.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_END = "</w>"
# Matches the bytes of a single word of Latin-1 letters, which the normalizers below only lowercase.
_PLAIN_WORD = r"\A[ \n]?(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+\z"
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path to `filename` in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class Encoder:
    """Encodes texts without adding special tokens, treating special-token strings as plain text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            config_json = file.read()
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(config_json)
        self._splits_words = _splits_words(config)
        supports_plain_words = self._splits_words and _supports_plain_words(config)
        self._plain_words = (
            _PlainWordEncoder(self._tokenizer) if supports_plain_words else None
        )
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._divider = self._encode_each(pa.array([_SEPARATOR])).values
        self._known = FragmentIndex()
        self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array, eos_token_id: int) -> Ragged:
        """Return each text's token IDs followed by `eos_token_id`.

        Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD.
        """
        data = Ragged.from_binary(texts)
        if self._splits_words:
            token_ids = self._by_fragments(data)
        else:
            token_ids = self._encode_each(data.to_binary())
        ids_with_eos = np.insert(token_ids.values, token_ids.offsets[1:], eos_token_id)
        return Ragged(
            ids_with_eos, token_ids.offsets + np.arange(len(token_ids.offsets))
        )

    def _by_fragments(self, data: Ragged) -> Ragged:
        text = _normalize_bytes(data.values) if self._plain_words else data.values
        fragments = Ragged(text, _safe_split_points(data, bool(self._plain_words)))
        cache_indices = self._known.find(fragments)
        miss_indices = np.flatnonzero(cache_indices < 0)
        new_fragments = fragments.take(miss_indices).to_binary().dictionary_encode()
        cache_indices[miss_indices] = (
            len(self._known_ids) + new_fragments.indices.to_numpy()
        )
        new_ids = self._encode_fragments(new_fragments.dictionary).to_binary()
        lookup_table = pa.concat_arrays([self._known_ids, new_ids])
        cache_bytes = (
            lookup_table.nbytes
            + self._known.listed_bytes
            + new_fragments.dictionary.nbytes
        )
        if (
            len(lookup_table) <= _MAX_CACHED_FRAGMENTS
            and cache_bytes <= _MAX_CACHED_BYTES
        ):
            self._known.add(new_fragments.dictionary)
            self._known_ids = lookup_table
        # Arrow copies each row's bytes in bulk, whereas NumPy would copy one token ID at a time.
        packed_ids = Ragged.from_binary(lookup_table.take(cache_indices))
        byte_offsets = packed_ids.offsets[
            np.searchsorted(fragments.offsets, data.offsets)
        ]
        return Ragged(packed_ids.values.view("<u4"), byte_offsets // 4)

    def _encode_fragments(self, fragments: pa.Array) -> Ragged:
        """Encode fragments, using a fast path for plain words where supported.

        The fast path skips normalization and pre-tokenization, which cost more than BPE merges.
        """
        if not self._plain_words:
            return self._encode_in_runs(fragments)
        is_word = pc.match_substring_regex(fragments, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        words = fragments.filter(is_word)
        word_ids = self._plain_words.encode(words)
        # An out-of-vocabulary letter can cause the end-of-word token to be dropped.
        if len(word_ids) != len(words):
            return self._encode_in_runs(fragments)
        return _interleave(
            word_ids, self._encode_in_runs(fragments.filter(~is_word)), ~is_word
        )

    def _encode_in_runs(self, fragments: pa.Array) -> Ragged:
        """Encode fragments in concatenated runs where possible to amortize per-call overhead."""
        data = Ragged.from_binary(fragments)
        has_safe_start = np.isin(data.values[data.offsets[:-1]], list(b" \n.,"))
        joinable_indices = np.flatnonzero(
            has_safe_start & _non_whitespace_end_mask(data.values)[data.offsets[1:] - 1]
        )
        if len(self._divider) != 1 or not len(joinable_indices):
            return self._encode_each(fragments)
        bounds = _batch_bounds(len(joinable_indices))
        delimited_fragments = pc.binary_join_element_wise(
            fragments.take(joinable_indices), b"", _SEPARATOR
        )
        encoded_runs = self._encode_each(
            pc.binary_join(Ragged(delimited_fragments, bounds).to_lists(), b"")
        )

        # A run cannot be split back into fragments if one of them contains the separator token.
        separator_counts = np.diff(
            lengths_to_offsets(encoded_runs.values == self._divider)[
                encoded_runs.offsets
            ]
        )
        is_splittable = separator_counts == np.diff(bounds)
        token_ids = encoded_runs.take(np.flatnonzero(is_splittable)).values
        separator_indices = np.flatnonzero(token_ids == self._divider)
        encoded_fragments = Ragged(
            np.delete(token_ids, separator_indices),
            np.append(0, separator_indices - np.arange(len(separator_indices))),
        )
        needs_fallback = np.ones(len(data), bool)
        needs_fallback[joinable_indices[np.repeat(is_splittable, np.diff(bounds))]] = (
            False
        )
        return _interleave(
            encoded_fragments,
            self._encode_each(fragments.filter(needs_fallback)),
            needs_fallback,
        )

    def _encode_each(self, texts: pa.Array) -> Ragged:
        values, lengths = [np.empty(0, np.uint32)], []
        for batch_start in range(0, len(texts), _FRAGMENTS_PER_CALL):
            batch = texts.slice(batch_start, _FRAGMENTS_PER_CALL).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                [text.decode(errors="replace") for text in batch],
                add_special_tokens=False,
            )
            token_ids = [encoding.ids for encoding in encodings]
            values.append(np.fromiter(chain.from_iterable(token_ids), np.uint32))
            lengths += map(len, token_ids)
        return Ragged(
            np.concatenate(values), lengths_to_offsets(np.array(lengths, np.int64))
        )


class _PlainWordEncoder:
    """Runs only the tokenizer's model, for words that just need mapping to its alphabet."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = Tokenizer(tokenizer.model)
        self._tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[list(vocabulary.values())] = [
            token.endswith(_WORD_END) for token in vocabulary
        ]
        # Map each byte of a letter to the byte-level character used for its lowercase form.
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False)
        byte_to_char = {}
        for letter in filter(
            str.isalpha, [*string.ascii_letters, *map(chr, range(0xC0, 0x100))]
        ):
            ((mapped_chars, _),) = byte_level.pre_tokenize_str(letter.lower())
            byte_to_char.update(zip(letter.encode(), mapped_chars))
        self._alphabet = "".join(byte_to_char.get(byte, " ") for byte in range(256))

    def encode(self, words: pa.Array) -> Ragged:
        """Return the words' token IDs, split after each end-of-word token."""
        runs = pc.binary_join(Ragged(words, _batch_bounds(len(words))).to_lists(), b" ")
        texts = [
            codecs.charmap_decode(run, None, self._alphabet)[0]
            for run in runs.to_pylist()
        ]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        token_ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return Ragged(
            token_ids, np.append(0, np.flatnonzero(self._ends_word[token_ids]) + 1)
        )


@lru_cache(maxsize=1)
def worker_encoder(path: str) -> Encoder:
    """Return this process's cached encoder, with parallelism disabled since a task has one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(path)


def _batch_bounds(count: int) -> np.ndarray:
    return np.append(np.arange(0, count, _FRAGMENTS_PER_CALL), count)


def _interleave(first: Ragged, second: Ragged, is_second: np.ndarray) -> Ragged:
    """Interleave the rows of both arrays in order, taking from `second` where `is_second` is true."""
    row_indices = (
        np.where(is_second, len(first) + np.cumsum(is_second), np.cumsum(~is_second))
        - 1
    )
    return first.followed_by(second).take(row_indices)


def _pipeline_steps(config: dict, component_key: str, steps_key: str) -> list[dict]:
    component = config.get(component_key)
    return component.get(steps_key, [component]) if component else []


def _supports_plain_words(config: dict) -> bool:
    """Return whether plain words reach the model as lowercase bytes and get an end-of-word suffix."""
    pre_tokenizer_steps = _pipeline_steps(config, "pre_tokenizer", "pretokenizers")
    return (
        {"type": "Lowercase"} in _pipeline_steps(config, "normalizer", "normalizers")
        and [step["type"] for step in pre_tokenizer_steps] == ["Split", "ByteLevel"]
        and pre_tokenizer_steps[0]["invert"]
        and config["model"].get("end_of_word_suffix") == _WORD_END
        and all(token["special"] for token in config.get("added_tokens", []))
    )


def _splits_words(config: dict) -> bool:
    """Return whether splitting at `_safe_split_points` is known to preserve this tokenizer's IDs."""

    def is_word_splitter(step: dict) -> bool:
        if step["type"] == "ByteLevel":
            return step.get("use_regex", True)
        return (
            step.get("pattern") == {"Regex": _WORD_PATTERN}
            and step["behavior"] == "Removed"
        )

    pre_tokenizer_steps = _pipeline_steps(config, "pre_tokenizer", "pretokenizers")
    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in _pipeline_steps(config, "normalizer", "normalizers")
        )
        and bool(pre_tokenizer_steps)
        and is_word_splitter(pre_tokenizer_steps[0])
        and not any(step.get("add_prefix_space") for step in pre_tokenizer_steps)
        and all(step["type"] in ("ByteLevel", "Split") for step in pre_tokenizer_steps)
    )


def _normalize_bytes(text: np.ndarray) -> np.ndarray:
    """Replace line feeds with spaces and lowercase A-Z to improve the fragment cache hit rate.

    An uppercase letter before a non-ASCII byte is left unchanged, because a combining accent may
    compose with only one case.
    """
    is_uppercase = (text - ord("A")) < 26
    is_uppercase[:-1] &= text[1:] < 128
    newline_delta = (text == ord("\n")).view(np.uint8) * (ord(" ") - ord("\n"))
    return text + newline_delta + is_uppercase.view(np.uint8) * (ord("a") - ord("A"))


def _safe_split_points(data: Ragged, supports_plain_words: bool) -> np.ndarray:
    """Return byte offsets that no token spans, including all text boundaries.

    Splits occur before a space or line feed that follows a visible character, and before a period
    or comma that follows an ASCII letter. With `supports_plain_words`, the second rule extends to
    any visible ASCII non-letter that follows any Latin-1 letter.
    """
    text = data.values
    is_letter = ((text | 0x20) - ord("a")) < 26
    is_whitespace = (text == ord(" ")) | (text == ord("\n"))
    if supports_plain_words:
        is_delimiter = ((text - ord("!")) < 94) & ~is_letter
        is_letter[1:] |= (
            (text[:-1] == 0xC3) & ((text[1:] >> 6) == 2) & ((text[1:] | 0x20) != 0xB7)
        )
    else:
        is_delimiter = (text == ord(".")) | (text == ord(","))
    is_split_point = np.zeros(len(text) + 1, bool)
    is_split_point[1:-1] = (_non_whitespace_end_mask(text)[:-1] & is_whitespace[1:]) | (
        is_letter[:-1] & is_delimiter[1:]
    )
    is_split_point[data.offsets] = True
    return np.flatnonzero(is_split_point)


def _non_whitespace_end_mask(text: np.ndarray) -> np.ndarray:
    """Return a mask marking the last byte of each known non-whitespace character.

    Covers visible ASCII and two-byte UTF-8 sequences with a lead byte of 0xC3 or higher.
    """
    mask = (text - ord("!")) < 94
    mask[1:] |= ((text[:-1] - 0xC3) < 29) & (text[1:] > 127)
    return mask
