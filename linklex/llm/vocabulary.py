"""Vocabularies for byte-level byte pair encoding (BPE), read from local files.

A vocabulary is loaded on the driver and shipped with the job, so executors do not need a copy of
the file.
"""

from __future__ import annotations

import base64
import json
import os
import re
from dataclasses import dataclass, field
from pathlib import Path

# Pre-tokenization pattern; each match is encoded separately. Matches English contractions, then
# runs of letters, digits or other symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def resolve_tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder of {name}, or set TOKENIZER_DIR")
    return Path(directory, name)


@dataclass(frozen=True)
class Vocabulary:
    """The ids of regular and special tokens. A regular token's id is also its merge rank."""

    ranks: dict[bytes, int]
    specials: dict[str, int] = field(default_factory=dict)

    @classmethod
    def from_rank_file(cls, path: str | Path) -> Vocabulary:
        """Read a ``.tiktoken`` file, which has a Base64-encoded token and its rank on each line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @classmethod
    def from_tokenizer_json(cls, path: str | Path) -> Vocabulary:
        """Read a ``tokenizers`` JSON file, reproducing that library's token ids exactly.

        Raises ``ValueError`` if the file describes anything but plain byte-level BPE.
        """
        config = json.loads(Path(path).read_text("utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{path} is no plain byte-level BPE with ids in the order of merging"
            )
        specials = {token["content"]: token["id"] for token in config["added_tokens"]}
        char_to_byte = _byte_alphabet()
        ranks = {
            bytes(map(char_to_byte.__getitem__, token)): rank
            for token, rank in config["model"]["vocab"].items()
            if token not in specials
        }
        return cls(ranks, specials)

    def split_specials(self, text: str) -> list[str]:
        """Split text on special tokens: ordinary text at even indices, special tokens at odd."""
        found = sorted(
            (special for special in self.specials if special in text), key=len
        )
        return (
            re.split(f"({'|'.join(map(re.escape, found[::-1]))})", text)
            if found
            else [text]
        )


def _byte_alphabet() -> dict[str, int]:
    """Map visible Latin-1 characters to their own byte, and U+0100 onward to the other bytes."""
    visible = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
    remaining = sorted(set(range(0x100)) - set(visible))
    return {chr(b): b for b in visible} | {
        chr(0x100 + n): b for n, b in enumerate(remaining)
    }


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if model["type"] != "BPE" or pre_tokenizer.get("type") != "ByteLevel":
        return False
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer["add_prefix_space"] or not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in config["added_tokens"]
        ),
    ]
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return not any(unsupported_options) and merged_ids == sorted(set(merged_ids))
