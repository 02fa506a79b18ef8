"""Batch encoding and decoding with tokenizer files from the `tokenizers` library.

Token ids are stored as binary values of little-endian unsigned 32-bit integers. This is the layout
a training loader memory-maps, and it is far cheaper for Spark to move than arrays.
"""

import json
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from chalkline.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    to_list_array,
    from_binary_array,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

_REMEMBERED_WORDS = 500_000
_MAX_CACHED_WORD_CHARS = 200

# Normalizers and pre-tokenizers that never use context across the space preceding a word.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL_SPLIT = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
_WORD_SPLITS = [
    _BYTE_LEVEL_SPLIT,
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
]
_WORD_LOCAL_STEPS = [
    *_WORD_SPLITS,
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
]
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Short Latin-script words, whose characters all regex engines classify the same way.
_PLAIN_WORD = re.compile(r"[\t\n\x20-\x7e\xc0-\u024f]{1,200}")
# Bytes that a byte-level vocabulary maps to themselves; the rest map to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialized with the tasks that need it."""

    definition: str = field(repr=False)

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> Self:
        """Read a tokenizer file from a local directory, which defaults to `TOKENIZER_DIR`."""
        return cls(
            Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            )
        )


class Codec:
    """Per-task tokenizer matching the library's ids, without special tokens, truncation or padding.

    If the tokenizer cannot merge across spaces, each distinct word is encoded only once.
    """

    def __init__(self, vocabulary: Vocabulary):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocab_size = self._tokenizer.get_vocab_size()
        self._tokens = pa.array(
            map(self._tokenizer.id_to_token, range(vocab_size)), pa.string()
        )
        self._remembered = pa.record_batch(
            {"word": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
        )

        config = json.loads(vocabulary.definition)
        steps = [
            *_flatten_steps(config["normalizer"]),
            *_flatten_steps(config["pre_tokenizer"]),
        ]
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self._added_token = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")
        self._starts_word = np.zeros(256, bool)
        if _is_word_local(steps, config["added_tokens"]):
            self._starts_word[0x21:] = True
            self._starts_word[
                [*_UNICODE_SPACE_LEAD_BYTES, *(x.encode()[0] for x in added_tokens)]
            ] = False
        is_byte_level = len(steps) == 1 and _matches_any(steps[0], [_BYTE_LEVEL_SPLIT])
        self._by_rank = (
            _build_tiktoken_encoder(config["model"]) if is_byte_level else None
        )

    def encode_text(self, text: str) -> np.ndarray:
        """Encode a single text as token ids."""
        return np.frombuffer(self._by_library([text])[0], TOKEN_ID_DTYPE)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids. Texts must not be null."""
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == 0x20) & self._starts_word.take(data[1:])
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pc.dictionary_encode(to_binary_array(data, boundaries))
        distinct_words = words.dictionary.cast(pa.string())
        ids, word_offsets = get_bytes_and_offsets(
            self._ids_of_words(distinct_words).take(words.indices)
        )
        return to_binary_array(
            ids, word_offsets[np.searchsorted(boundaries, text_offsets)]
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each row of token ids, keeping special tokens and skipping unknown ids."""
        flat_ids, offsets = from_binary_array(ids, TOKEN_ID_DTYPE)
        all_known = not self._tokens.null_count and flat_ids.max(initial=0) < len(
            self._tokens
        )
        if self._tokenizer.decoder is None and all_known:
            return pc.binary_join(
                to_list_array(self._tokens.take(flat_ids), offsets), " "
            )
        rows = [row.tolist() for row in np.split(flat_ids, offsets[1:-1])]
        return pa.array(
            self._tokenizer.decode_batch(rows, skip_special_tokens=False), pa.string()
        )

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        """Encode distinct words, caching the ids in Arrow arrays (far smaller than a `dict`)."""
        cache = self._remembered
        if len(cache) > _REMEMBERED_WORDS:
            # Keep the oldest entries, since frequent words tend to be seen first.
            cache = cache[: _REMEMBERED_WORDS // 2]
        word_indices = pc.index_in(cache["word"], words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_indices >= 0)
        misses = np.delete(np.arange(len(words)), word_indices[hits])
        new_words = words.take(misses)
        new_entries = pa.record_batch(
            {"word": new_words, "ids": self._encode_words(new_words)}
        )
        is_cacheable = pc.less_equal(pc.utf8_length(new_words), _MAX_CACHED_WORD_CHARS)
        self._remembered = pa.concat_batches([cache, new_entries.filter(is_cacheable)])
        ids = pa.concat_arrays([cache["ids"].take(hits), new_entries["ids"]])
        return ids.take(np.argsort(np.concatenate([word_indices[hits], misses])))

    def _encode_words(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        ids, fallback_indices = [None] * len(words), []
        for i, word in enumerate(words):
            if (
                self._by_rank
                and _PLAIN_WORD.fullmatch(word)
                and not self._added_token.search(word)
            ):
                ids[i] = array("I", self._by_rank.encode_ordinary(word)).tobytes()
            else:
                fallback_indices.append(i)
        for i, word_ids in zip(
            fallback_indices, self._by_library([words[i] for i in fallback_indices])
        ):
            ids[i] = word_ids
        return pa.array(ids, pa.binary())

    def _by_library(self, texts: list[str]) -> list[bytes]:
        return [
            array("I", encoding.ids).tobytes()
            for start in range(0, len(texts), 256)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + 256], add_special_tokens=False
            )
        ]


def _flatten_steps(step: dict | None) -> Iterator[dict]:
    if step and step["type"] == "Sequence":
        for child in step.get("normalizers") or step.get("pretokenizers") or []:
            yield from _flatten_steps(child)
    elif step:
        yield step


def _matches_any(step: dict, specs: list[dict]) -> bool:
    return any(
        all(step.get(name) == value for name, value in spec.items()) for spec in specs
    )


def _is_word_local(steps: list[dict], added_tokens: list[dict]) -> bool:
    return (
        all(_matches_any(step, _WORD_LOCAL_STEPS) for step in steps)
        and any(_matches_any(step, _WORD_SPLITS) for step in steps)
        and not any(
            " " in x["content"] or x["rstrip"] or x["normalized"] for x in added_tokens
        )
    )


def _build_tiktoken_encoder(model: dict) -> tiktoken.Encoding | None:
    """Build a faster equivalent of a plain byte-level BPE model, if its ids follow merge order."""
    unsupported_options = [
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    ]
    if model.get("type") != "BPE" or any(map(model.get, unsupported_options)):
        return None
    unprintable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    byte_decoder = dict(enumerate(unprintable_bytes, 0x100))
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokens = [*map(chr, [*_PRINTABLE_BYTES, *byte_decoder]), *merged_tokens]
    ids = list(map(model["vocab"].get, tokens))
    if None in ids or ids[256:] != sorted(set(ids[256:])):
        return None
    ranks = dict(
        zip((token.translate(byte_decoder).encode("latin-1") for token in tokens), ids)
    )
    pattern = (
        r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    )
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
