"""Encode text as token ids using a published ``tokenizers`` definition."""

import json
from contextlib import suppress
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Pre-tokenization pattern that byte-level BPE applies before merging.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that a byte-level vocabulary maps to themselves; the rest map to code points starting at U+0100.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class Encoder:
    """Produces the same ids as ``tokenizers``, without adding special tokens, truncating or padding.

    Plain byte-level BPE runs on ``tiktoken``, which produces the same ids at a quarter of the cost.
    Other definitions, and texts that contain an added token, fall back to ``tokenizers``.
    """

    def __init__(self, definition: str):
        self._general = Tokenizer.from_str(definition)
        self._general.no_truncation()
        self._general.no_padding()
        config = json.loads(definition)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._fast = (
            _as_tiktoken(config["model"]) if _is_plain_byte_bpe(config) else None
        )

    def ids(self, text: str) -> np.ndarray:
        if self._fast and not any(token in text for token in self._added):
            # tiktoken's regex engine fails on a run of about a million spaces.
            with suppress(ValueError):
                return self._fast.encode_to_numpy(text, disallowed_special=())
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for ``definition``, cached per worker."""
    return Encoder(definition)


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check whether the tokenizer uses only standard byte-level splitting and applies merges in token id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
    ):
        return False
    if pre_tokenizer["add_prefix_space"] or not pre_tokenizer.get("use_regex", True):
        return False
    if any(
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == list(range(256, 256 + len(merged_ids)))


def _as_tiktoken(model: dict) -> tiktoken.Encoding:
    non_printable = sorted(set(range(256)) - set(_PRINTABLE))
    codepoint_to_byte = {
        0x100 + index: byte for index, byte in enumerate(non_printable)
    }
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): token_id
        for token, token_id in model["vocab"].items()
        if token_id < 256 + len(model["merges"])
    }
    return tiktoken.Encoding(
        "byte_level",
        pat_str=_BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens={},
    )
