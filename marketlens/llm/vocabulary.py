"""Load public tokenizer files in a form that can be sent to executors for encoding."""

import hashlib
import json
import os
import re
from array import array
from base64 import b64decode
from collections.abc import Callable
from dataclasses import dataclass, field
from importlib import metadata
from pathlib import Path
from typing import Self

LIBRARY_BY_EXTENSION = {
    ".json": "tokenizers",
    ".model": "sentencepiece",
    ".tiktoken": "tiktoken",
}
END_TOKENS = ("<|endoftext|>", "</s>")
# The characters with Unicode's White_Space property.
WHITESPACE_CHARS = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Byte-level BPE never merges across these piece boundaries, so each piece can be encoded independently and cached.
PIECE_PATTERN = re.compile(
    f"[{WHITESPACE_CHARS}]?[^{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+(?![^{WHITESPACE_CHARS}])"
)
# The byte-level BPE pre-tokenizer pattern, which splits each piece further.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
)
MAX_REMEMBERED_PIECES = 400_000
MAX_REMEMBERED_LENGTH = 40


class Encoder(dict[str, bytes]):
    """Encodes text as token ids of `width` bytes each. The underlying dict caches recently encoded pieces."""

    def __init__(
        self,
        encode_fn: Callable[[str], list[int]],
        size: int,
        end_id: int,
        can_split: Callable[[str], bool],
    ) -> None:
        self._token_ids = encode_fn
        self._by_piece = can_split
        self.end_id = end_id
        self.width, self._code = (2, "H") if max(size - 1, end_id) < 2**16 else (4, "I")

    def encode(self, text: str) -> bytes:
        return b"".join(
            map(
                self.__getitem__,
                PIECE_PATTERN.findall(text) if self._by_piece(text) else [text],
            )
        )

    def __missing__(self, piece: str) -> bytes:
        token_bytes = array(self._code, self._token_ids(piece)).tobytes()
        if len(self) >= MAX_REMEMBERED_PIECES:
            self.clear()
        if len(piece) <= MAX_REMEMBERED_LENGTH:
            self[piece] = token_bytes
        return token_bytes


def _whitespace_split_predicate(config: dict) -> Callable[[str], bool]:
    """Return a predicate that checks whether a text can safely be split on whitespace before encoding.

    The tokenizer must be plain byte-level BPE, and the text must have no special tokens, which also delimit pieces.
    """
    pre_tokenizer = config.get("pre_tokenizer") or {}
    special_tokens = [token["content"] for token in config["added_tokens"]]
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if not is_plain_byte_level or config.get("normalizer"):
        return _always_false
    return lambda text: not any(
        special_token in text for special_token in special_tokens
    )


def _always_false(text: str) -> bool:
    return False


def _load_tokenizers_encoder(content: bytes) -> Encoder:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    vocab_size = tokenizer.get_vocab_size()
    end_id = next(
        (
            token_id
            for token_id in map(tokenizer.token_to_id, END_TOKENS)
            if token_id is not None
        ),
        vocab_size,
    )
    can_split = _whitespace_split_predicate(json.loads(content))
    return Encoder(
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
        vocab_size,
        end_id,
        can_split,
    )


def _load_sentencepiece_encoder(content: bytes) -> Encoder:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)
    vocab_size = processor.vocab_size()
    return Encoder(
        processor.encode,
        vocab_size,
        processor.eos_id() if processor.eos_id() >= 0 else vocab_size,
        _always_false,
    )


def _load_tiktoken_encoder(content: bytes) -> Encoder:
    from tiktoken import Encoding

    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = Encoding(
        "ranks",
        pat_str=BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return Encoder(
        encoding.encode_ordinary, encoding.n_vocab, encoding.n_vocab, lambda text: True
    )


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file: Hugging Face tokenizers `.json`, SentencePiece `.model` or byte-level BPE `.tiktoken` ranks.

    Token ids match the library's default output, without added tokens, truncation or padding.
    """

    suffix: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> Self:
        """Read a local file on the driver. Relative names resolve against `folder`, by default $TOKENIZER_DIR."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", "."), name)
        if path.suffix not in LIBRARY_BY_EXTENSION:
            raise ValueError(f"{path} is none of {', '.join(LIBRARY_BY_EXTENSION)}")
        return cls(path.suffix, path.read_bytes())

    @property
    def version(self) -> str:
        """A digest of everything that determines the token ids: the file content and the library version."""
        library = LIBRARY_BY_EXTENSION[self.suffix]
        return hashlib.sha256(
            f"{library} {metadata.version(library)}\n".encode() + self.content
        ).hexdigest()

    def encoder(self) -> Encoder:
        return {
            ".json": _load_tokenizers_encoder,
            ".model": _load_sentencepiece_encoder,
            ".tiktoken": _load_tiktoken_encoder,
        }[self.suffix](self.content)
