"""Byte-level BPE vocabularies in the ``tokenizers`` library format."""

import base64
import json
import os
from dataclasses import dataclass
from pathlib import Path

from tokenizers import Tokenizer, decoders, models, pre_tokenizers

DEFAULT_NAME = "byte_bpe_50k"


def byte_characters() -> list[str]:
    """Return the byte-to-Unicode mapping used in token strings, indexed by byte value.

    Visible Latin-1 characters map to themselves, and other bytes to code points from U+0100 up.
    """
    code_points = iter(range(256, 512))
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return [chr(byte if byte in visible else next(code_points)) for byte in range(256)]


def _locate(path: str | None, suffix: str) -> Path:
    if path:
        return Path(path)
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Give the vocabulary's path, or name its folder in TOKENIZER_DIR."
        )
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_NAME + suffix)


@dataclass(frozen=True)
class Vocabulary:
    """A JSON tokenizer definition, read once and sent to the executors with the job."""

    definition: str

    @classmethod
    def from_json(cls, path: str | None = None) -> "Vocabulary":
        """Read a tokenizer file. Requires lossless byte-level BPE with standard pre-tokenization."""
        definition = _locate(path, ".json").read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        is_standard = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        has_added_words = any(
            not token["special"] for token in config.get("added_tokens", [])
        )
        if (
            not is_standard
            or pre_tokenizer["add_prefix_space"]
            or config.get("normalizer")
            or has_added_words
        ):
            raise ValueError("The tokenizer is not plain byte-level BPE.")
        return cls(definition)

    @classmethod
    def from_ranks(cls, path: str | None = None) -> "Vocabulary":
        """Read a tiktoken rank file. Each line has a base64 token and its rank, which is its id.

        Two tokens can merge if their concatenation is also a token. Lower ranks merge first.
        """
        byte_to_char = byte_characters()
        lines = map(bytes.split, _locate(path, ".tiktoken").read_bytes().splitlines())
        ranks = {
            "".join(byte_to_char[byte] for byte in base64.b64decode(token_b64)): int(
                rank
            )
            for token_b64, rank in filter(None, lines)
        }
        merges = [
            (token[:i], token[i:])
            for token in sorted(ranks, key=ranks.get)
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        tokenizer.decoder = decoders.ByteLevel()
        return cls(tokenizer.to_str())

    def load(self) -> Tokenizer:
        """Build a tokenizer with no truncation or padding that treats special tokens as text."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer
