"""Published tokenizer files, in a form that travels to the tasks with their job."""

from __future__ import annotations

import base64
from collections.abc import Callable
from dataclasses import dataclass, field
from pathlib import PurePosixPath

from pyspark.sql import SparkSession

from skyledger.storage.filesystem import escape_glob

Encoder = Callable[[list[str]], list[list[int]]]

# Standard pre-tokenization regex for byte-level BPE. A .tiktoken ranks file does not include its own pattern.
BYTE_BPE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Vocabulary:
    """The content of a ``tokenizers`` (.json), ``tiktoken`` (.tiktoken) or ``sentencepiece`` (.model) file.

    Executors need the matching library installed, but do not need access to the file.
    """

    suffix: str
    content: bytes = field(repr=False)
    pattern: str = BYTE_BPE_PATTERN

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, pattern: str = BYTE_BPE_PATTERN
    ) -> Vocabulary:
        """Load a file from any file system that Spark can access. ``pattern`` applies to .tiktoken files only."""
        suffix = PurePosixPath(path).suffix
        if suffix not in _ENCODER_LOADERS:
            raise ValueError(
                f"A tokenizer file must end in one of {sorted(_ENCODER_LOADERS)}, unlike {path}."
            )
        return cls(
            suffix,
            bytes(
                spark.read.format("binaryFile").load(escape_glob(path)).first().content
            ),
            pattern,
        )

    def encoder(self) -> Encoder:
        """Return a function that encodes texts as token ids.

        No special tokens are added, and special-token strings in the input are encoded as plain text.
        """
        return _ENCODER_LOADERS[self.suffix](self)


def _load_tokenizers_encoder(vocabulary: Vocabulary) -> Encoder:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return lambda texts: [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def _load_tiktoken_encoder(vocabulary: Vocabulary) -> Encoder:
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda texts: [encoding.encode_ordinary(text) for text in texts]


def _load_sentencepiece_encoder(vocabulary: Vocabulary) -> Encoder:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=vocabulary.content, num_threads=1).encode


_ENCODER_LOADERS = {
    ".json": _load_tokenizers_encoder,
    ".tiktoken": _load_tiktoken_encoder,
    ".model": _load_sentencepiece_encoder,
}
