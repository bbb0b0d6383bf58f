"""The two kinds of tokenizer file behind one interface: ``tokenizers`` JSON and SentencePiece."""

import json
import os
import re
from pathlib import Path
from typing import Protocol

import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

# SentencePiece writes a space as this mark.
_SPACE_MARKER = "▁"
# ``normalizer_spec { add_dummy_prefix: false }`` as a protocol buffer, where the last value wins.
_DISABLE_DUMMY_PREFIX = b"\x1a\x02\x18\x00"


class Vocabulary(Protocol):
    """``cuts_at_words`` says that no token joins a word to the space, comma or period after it."""

    cuts_at_words: bool

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text as it stands: no space or special token is added."""

    def token_bytes(self) -> pa.BinaryArray:
        """The bytes that each id stands for."""


def read_vocabulary(file: str, plain_specials: bool = False) -> Vocabulary:
    """A ``.model`` or JSON file. With ``plain_specials``, no text becomes a special token."""
    file = str(file)
    return (
        _SentencePieceVocabulary(file)
        if file.endswith(".model")
        else _JsonVocabulary(file, plain_specials)
    )


class _JsonVocabulary:
    def __init__(self, file: str, plain_specials: bool):
        self._tokenizer = Tokenizer.from_file(file)
        self._plain_specials = plain_specials
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        settings = json.loads(self._tokenizer.to_str())
        splitter = settings["pre_tokenizer"] or {}
        self.cuts_at_words = (
            settings["normalizer"] is None
            and splitter.get("type") == "ByteLevel"
            and splitter["use_regex"]
            and not splitter["add_prefix_space"]
            and not any(
                token["rstrip"]
                or token["single_word"]
                or set(token["content"]) & set(" ,.")
                for token in settings["added_tokens"]
            )
        )

    def encode(self, texts: list[str]) -> list[list[int]]:
        # A task has one core; left alone, the tokenizer would take all those of its machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # This setting does not travel to the workers with the tokenizer.
        self._tokenizer.encode_special_tokens = self._plain_specials
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def token_bytes(self) -> pa.BinaryArray:
        # Byte-level entries write a visible byte as itself, and the others in turn from U+0100 on.
        hidden = (
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        )
        originals = dict(enumerate(hidden, start=256))
        entries = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        return pa.array(
            one.translate(originals).encode("latin-1", "replace") for one in entries
        )


class _SentencePieceVocabulary:
    def __init__(self, file: str):
        self._model = SentencePieceProcessor(
            model_proto=Path(file).read_bytes() + _DISABLE_DUMMY_PREFIX
        )
        joining = re.compile(f"[^{_SPACE_MARKER}]{_SPACE_MARKER}|[A-Za-z][,.]")
        keeps_spaces = (
            self._model.normalize(" a  b ").replace(_SPACE_MARKER, " ") == " a  b "
        )
        self.cuts_at_words = keeps_spaces and not any(
            map(joining.search, self._pieces())
        )

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)

    def token_bytes(self) -> pa.BinaryArray:
        return pa.array(
            (
                bytes.fromhex(piece[3:5])
                if self._model.is_byte(number)
                else piece.replace(_SPACE_MARKER, " ").encode()
            )
            for number, piece in enumerate(self._pieces())
        )

    def _pieces(self) -> list[str]:
        return self._model.id_to_piece(list(range(self._model.vocab_size())))
