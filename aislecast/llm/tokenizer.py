"""Encode text as token ids using a ``tokenizers`` definition file."""

import json
from collections.abc import Callable
from functools import cache, lru_cache
from itertools import pairwise

import numpy as np
import tiktoken
from tokenizers import Tokenizer

type Encoder = Callable[[str], np.ndarray]

# Pre-tokenization pattern for byte-level BPE. The group is matched without backtracking.
_BYTE_LEVEL_SPLIT = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> Encoder:
    """Return a function that encodes text as token ids, cached per Python worker.

    No special tokens are added, but any that appear in the text map to their own ids, as in ``tokenizers``. A plain
    byte-level BPE runs on ``tiktoken``, which produces the same ids about seven times as fast.
    """

    @cache
    def get_tokenizer() -> Tokenizer:
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode_with_tokenizers(text: str) -> np.ndarray:
        return np.array(
            get_tokenizer().encode(text, add_special_tokens=False).ids, np.uint32
        )

    def encode_with_tiktoken(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # tiktoken's regex engine overflows its stack on about a million consecutive whitespace characters.
            return encode_with_tokenizers(text)

    config = json.loads(definition)
    ranks = _extract_bpe_ranks(config)
    special_tokens = _extract_literal_tokens(config["added_tokens"])
    if ranks is None or special_tokens is None:
        return encode_with_tokenizers
    encoding = tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
    return encode_with_tiktoken


def _extract_literal_tokens(added_tokens: list[dict]) -> dict[str, int] | None:
    """Return the added tokens' ids if all match literally and no two can match at the same position, else None."""
    ids = {token["content"]: token["id"] for token in added_tokens}
    has_options = any(
        token[option]
        for token in added_tokens
        for option in ("single_word", "lstrip", "rstrip")
    )
    is_single_pass = len({token["normalized"] for token in added_tokens}) <= 1
    has_prefix_conflict = any(
        longer.startswith(shorter) for shorter, longer in pairwise(sorted(ids))
    )
    return (
        ids if is_single_pass and not has_options and not has_prefix_conflict else None
    )


def _extract_bpe_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE whose ids follow merge order; otherwise return None."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_plain_bpe = (
        "merges" in model
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if not is_plain_bpe:
        return None
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    if merged_tokens != sorted(merged_tokens, key=model["vocab"].get):
        return None
    # Printable bytes other than space map to their own code point; the rest map to code points starting at 256.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged_tokens]
    }
