"""Encode batches of text as token ids using a tokenizer file from the `tokenizers` library."""

import json
import re
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from chattide.llm.batches import lengths_to_offsets

# Standard rules for vocabularies with end-of-word markers. They drop all whitespace and never
# match across it.
_PRETOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRETOKEN_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin and Cyrillic without combining marks. NFC leaves these unchanged, and their case mappings
# and character classes are the same in all Unicode versions.
_PLAIN_CHAR_RANGES = "!-~¡-ɏЀ-ѿ"
_LOWERCASE_PLAIN_CHARS = re.sub(
    f"[^{_PLAIN_CHAR_RANGES}]", "", "".join(map(chr, range(0x500)))
).lower()
_LETTERS, _NUMBERS = (
    "".join(filter(predicate, _LOWERCASE_PLAIN_CHARS))
    for predicate in (str.isalpha, str.isnumeric)
)
_PLAIN_PRETOKEN_PATTERN = _PRETOKEN_PATTERN.replace(r"\p{L}", _LETTERS).replace(
    r"\p{N}", _NUMBERS
)
# Byte-level vocabularies map bytes that are not printable Latin-1 to code points from U+0100 up.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = [
    0x100 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b
    for b in range(0x100)
]
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.list_(pa.uint32())})
_MEMO_BYTES = 2**26
_TEXTS_PER_CALL = 256


class TextEncoder:
    """Batch `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    If the tokenizer config shows that words are encoded independently, each distinct word is
    encoded once and cached, which is about ten times faster. Otherwise whole texts are encoded.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._by_word = _encodes_words_independently(config)
        added_tokens = (re.escape(token["content"]) for token in config["added_tokens"])
        self._unusual = "|".join(
            [f"[^{_PLAIN_CHAR_RANGES}]", *(f"(?i:{token})" for token in added_tokens)]
        )
        self._memo = _WORD_CACHE_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._by_word:
            ids = _encode_in_chunks(texts, self._encode_texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        word_ids = self._remember(dict_encoded.dictionary.cast(pa.string()))
        ids, offsets = _gather(word_ids, dict_encoded.indices)
        return ids, offsets[words.offsets.to_numpy()]

    def _remember(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct `words`, appending misses to the cache without copying it."""
        if self._memo.nbytes > _MEMO_BYTES:
            # Evict the newer half of the cache, since frequent words tend to appear early.
            self._memo = self._memo[: len(self._memo) // 2]
        matches = pc.index_in(self._memo["word"], words)
        hits = matches.drop_null().to_numpy()
        cached_ids = self._memo["ids"].filter(matches.is_valid())
        positions = np.full(len(words), -1)
        positions[hits] = np.arange(len(hits))
        misses = np.flatnonzero(positions < 0)
        needs_fallback = np.asarray(
            pc.match_substring_regex(words.take(misses), self._unusual)
        )
        plain_words = words.take(misses[~needs_fallback])
        fallback_words = words.take(misses[needs_fallback])
        positions[np.append(misses[~needs_fallback], misses[needs_fallback])] = len(
            hits
        ) + np.arange(len(misses))
        new_ids = self._encode_plain(plain_words), _encode_in_chunks(
            fallback_words, self._encode_texts
        )
        if len(misses):
            new_entries = pa.table(
                [
                    pa.concat_arrays([plain_words, fallback_words]),
                    pa.concat_arrays(new_ids),
                ],
                _WORD_CACHE_SCHEMA,
            )
            self._memo = pa.concat_tables([self._memo, new_entries])
        return pa.concat_arrays([*cached_ids.chunks, *new_ids]).take(positions)

    def _encode_texts(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        """Pre-tokenize plain words and pass the pieces directly to the tokenizer's model.

        The full pipeline spends most of its time on character offsets, which are not needed here.
        """
        lines = "\n".join([*words.to_numpy(zero_copy_only=False), ""]).lower()
        pieces = pa.array(
            re.findall(f"\n|{_PLAIN_PRETOKEN_PATTERN}", lines), pa.string()
        )
        is_separator = np.asarray(pc.equal(pieces, "\n"))
        dict_encoded = pieces.filter(~is_separator).dictionary_encode()
        piece_ids = _encode_in_chunks(dict_encoded.dictionary, self._encode_pieces)
        ids, offsets = _gather(piece_ids, dict_encoded.indices)
        word_offsets = np.append(
            0, np.flatnonzero(is_separator) - np.arange(len(words))
        )
        return pa.ListArray.from_arrays(offsets[word_offsets], ids)

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        tokenize = self._tokenizer.model.tokenize
        return [
            [token.id for token in tokenize(_to_byte_level(piece))] for piece in pieces
        ]


def _to_byte_level(piece: str) -> str:
    return (
        piece
        if piece.isascii()
        else piece.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
    )


def _encode_in_chunks(texts: pa.Array, encode: Callable) -> pa.ListArray:
    lengths, chunks = [], [np.empty(0, np.uint32)]
    for start in range(0, len(texts), _TEXTS_PER_CALL):
        ids = encode(
            texts.slice(start, _TEXTS_PER_CALL).to_numpy(zero_copy_only=False).tolist()
        )
        lengths.extend(map(len, ids))
        chunks.append(np.fromiter(chain.from_iterable(ids), np.uint32))
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), np.concatenate(chunks))


def _gather(lists: pa.ListArray, indices: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of the lists at `indices` and the offsets that delimit them."""
    offsets = lists.offsets.to_numpy()
    indices = indices.to_numpy()
    lengths = np.diff(offsets).take(indices)
    output_offsets = lengths_to_offsets(lengths)
    positions = np.repeat(offsets.take(indices) - output_offsets[:-1], lengths)
    positions += np.arange(len(positions))
    return lists.values.to_numpy().take(positions), output_offsets


def _encodes_words_independently(config: dict) -> bool:
    """Return whether encoding word by word is guaranteed to match encoding the whole text."""
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRETOKENIZERS
        and all(
            re.fullmatch("[!-~]+", token["content"]) for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )
