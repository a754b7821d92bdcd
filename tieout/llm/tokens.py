"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
from tiktoken import Encoding
from tokenizers import Tokenizer

ID_BYTES = 4

# The byte-level pre-tokenizer's split pattern, and the bytes that it maps to their own code points.
_PRETOKENIZE_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_WORD_START_PATTERN = re.compile(r" \S")
_STRETCH = 4096
# Outside Latin script and common punctuation, the libraries may disagree due to differing Unicode versions.
_UNSAFE_CHAR_PATTERN = re.compile(r"[^\x00-\u036f\u2010-\u205e\u20ac]")


class Vocabulary:
    """A serializable tokenizer definition that can be shipped to executors."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        self._definition = definition
        self._added = [token["content"] for token in parsed["added_tokens"]]
        self._ranks = _extract_merge_ranks(parsed)

    def encoder(self) -> Callable[[str], bytes]:
        """Return a function that encodes text to the same ids as ``tokenizers``, without adding special tokens.

        The ids are little-endian unsigned 32-bit integers. A plain byte-level BPE never merges across
        the start of a word, so long text is encoded in chunks. Where it is safe, chunks are encoded
        with ``tiktoken``, which applies the same merges several times faster.
        """
        get_tokenizer = cache(lambda: Tokenizer.from_str(self._definition))
        get_encoding = cache(
            lambda: Encoding(
                "own",
                pat_str=_PRETOKENIZE_PATTERN,
                mergeable_ranks=self._ranks,
                special_tokens={},
            )
        )

        def encode_with_tokenizer(text: str) -> bytes:
            return np.array(
                get_tokenizer().encode(text, add_special_tokens=False).ids, "<u4"
            ).tobytes()

        def encode_chunk(text: str) -> bytes:
            if (
                len(text) > 2 * _STRETCH
                or _UNSAFE_CHAR_PATTERN.search(text)
                or any(token in text for token in self._added)
            ):
                return encode_with_tokenizer(text)
            return (
                get_encoding()
                .encode_to_numpy(text, disallowed_special=())
                .astype("<u4")
                .tobytes()
            )

        return (
            (lambda text: b"".join(map(encode_chunk, _chunk_text(text))))
            if self._ranks
            else encode_with_tokenizer
        )


def _chunk_text(text: str) -> Iterator[str]:
    start = 0
    while start < len(text):
        boundary = _WORD_START_PATTERN.search(text, start + _STRETCH)
        end = boundary.start() if boundary else len(text)
        yield text[start:end]
        start = end


def _extract_merge_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE with ids in merge order; otherwise return None."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_plain_bpe = (
        not any(
            definition.get(step) for step in ("normalizer", "truncation", "padding")
        )
        and pre_tokenizer.items()
        >= {("type", "ByteLevel"), ("use_regex", True), ("add_prefix_space", False)}
        and model.get("type") == "BPE"
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in definition["added_tokens"]
        )
    )
    if not is_plain_bpe:
        return None
    unprintable_bytes = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    byte_decoder = dict(enumerate(unprintable_bytes, 256))
    alphabet = [*map(chr, _PRINTABLE_BYTES), *map(chr, byte_decoder)]
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = [model["vocab"][token] for token in merged]
    if ids != sorted(set(ids)) or not model["vocab"].keys() >= set(alphabet):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): model["vocab"][token]
        for token in alphabet + merged
    }
